"""Deck and draft outcome analytics on side rows built here (made up for the tests)."""

import math

import pytest

from duelframe.operators import outcomes as O

SIDES = "game_id string, seat int, went_first boolean, own_hero string, own_class string, own_outcome string, own_deck array<string>, opp_hero string, opp_class string, opp_outcome string, opp_deck array<string>"
A = ["a", "b", "c"]
B = ["d", "e", "f"]


def game(gid, deck1, cls1, out1, deck2, cls2, out2):
    return [
        (gid, 1, True, "H1", cls1, out1, deck1, "H2", cls2, out2, deck2),
        (gid, 2, False, "H2", cls2, out2, deck2, "H1", cls1, out1, deck1),
    ]


@pytest.fixture(scope="module")
def sides(spark):
    rows = (
        game("g1", A, "X", "WON", B, "Y", "LOST")
        + game("g2", A, "X", "WON", B, "Y", "LOST")
        + game("g3", A, "X", "LOST", B, "Y", "WON")
        + game("g4", A, "X", "WON", A, "X", "LOST")
        + game("g5", ["a"], "X", "TIED", [], "Y", "TIED")
    )
    return spark.createDataFrame(rows, SIDES)


def test_matchup_rates_of_finished_games_sum_to_one(sides):
    rates = {(r["own_class"], tuple(r["own_deck"]), r["opp_class"], tuple(r["opp_deck"])): (r["win_rate"], r["games"]) for r in O.matchup_rates(sides).collect()}
    ab = rates[("X", tuple(A), "Y", tuple(B))]
    ba = rates[("Y", tuple(B), "X", tuple(A))]
    assert ab == (2 / 3, 3) and math.isclose(ab[0] + ba[0], 1.0)
    assert rates[("X", tuple(A), "X", tuple(A))] == (0.5, 2)
    assert all(len(k[3]) > 0 for k in rates)


def test_deck_win_rates_count_ties_as_half_and_popularity_before_filter(sides):
    got = {r["own_class"]: (r["games"], r["win_rate"], r["popularity"], r["rank"]) for r in O.deck_win_rates(sides, min_games=1).collect()}
    assert got["X"] == (5, 0.6, 5 / 8, 1)
    assert got["Y"][0] == 3 and math.isclose(got["Y"][1], 1 / 3) and got["Y"][3] == 2
    only = O.deck_win_rates(sides, min_games=4).collect()
    assert [(r["own_class"], r["popularity"]) for r in only] == [("X", 5 / 8)]


def test_counter_picks(sides):
    got = [tuple(r) for r in O.counter_picks(sides, deck_min_games=1, matchup_min_games=1).collect()]
    assert got == [("Y", B, 1, A, 2 / 3, 3)]


def test_outcome_crosstab_and_deck_groups(sides):
    cross = {r["own_class"]: tuple(r)[1:] for r in O.outcome_crosstab(sides).collect()}
    assert cross["X"] == (6, 3, 2, 1, 0)
    groups = {(r["own_class"], tuple(r["deck"])): (r["size"], r["kind"], r["sides"]) for r in O.deck_groups(sides).collect()}
    assert groups[("Y", ())] == (0, "empty", 1) and groups[("X", ("a",))] == (1, "partial", 1)
    assert sum(v[2] for v in groups.values()) == 10
