"""duelframe: Spark jobs over the event logs of a two-player, turn-based card game.

Raw match logs become typed tables of games, players, plays, draws, choices and
decks; state at any moment is recovered with window functions keyed by game,
and the analyses (win and pick rates, matchups, opening trees, lifts, deck
similarity and clustering, outcome models) are lazy DataFrame transformations.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
