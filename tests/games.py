"""Hand-worked game logs, made up for the tests.

Game ``g1`` is a short balanced game with a late reveal, a redraw, a nested
effect, a discover offer and a replaced hero; ``g2`` leaves a block open and
answers a choice that was never offered; ``g3`` has no second player.
"""

from conftest import packet as p


def game_one():
    g = "g1"
    return [
        p(g, 1, "CREATE_GAME", 1, tags=[("FIRST_PLAYER", 2)]),
        p(g, 2, "PLAYER", 2, tags=[("SEAT", 1), ("HERO_ENTITY", 4), ("PLAYSTATE", "PLAYING")]),
        p(g, 3, "PLAYER", 3, tags=[("SEAT", 2), ("HERO_ENTITY", 5), ("PLAYSTATE", "PLAYING")]),
        p(g, 4, "FULL_ENTITY", 4, "HERO_A", [("ZONE", "PLAY"), ("CONTROLLER", 1), ("HEALTH", 30)]),
        p(g, 5, "FULL_ENTITY", 5, "HERO_B", [("ZONE", "PLAY"), ("CONTROLLER", 2), ("HEALTH", 30)]),
        # Seat 1 deck: 10 (revealed later), 11 (never revealed), 12; seat 2 deck: 20.
        p(g, 6, "FULL_ENTITY", 10, None, [("ZONE", "DECK"), ("CONTROLLER", 1)]),
        p(g, 7, "FULL_ENTITY", 11, None, [("ZONE", "DECK"), ("CONTROLLER", 1)]),
        p(g, 8, "FULL_ENTITY", 12, "CARD_C", [("ZONE", "DECK"), ("CONTROLLER", 1)]),
        p(g, 9, "FULL_ENTITY", 20, None, [("ZONE", "DECK"), ("CONTROLLER", 2)]),
        p(g, 10, "TAG_CHANGE", 1, tags=[("TURN", 1), ("CURRENT_PLAYER", 1)]),
        # Draw of 10, still hidden.
        p(g, 11, "TAG_CHANGE", 10, tags=[("ZONE", "HAND")]),
        # Back to the deck and drawn again, now revealed.
        p(g, 12, "TAG_CHANGE", 10, tags=[("ZONE", "DECK")]),
        p(g, 13, "SHOW_ENTITY", 10, "CARD_A", [("ZONE", "HAND")]),
        # Play of 10 with a POWER block creating 30; a TRIGGER inside creates 31.
        p(g, 14, "BLOCK_START", 10, "CARD_A", block_type="PLAY"),
        p(g, 15, "BLOCK_START", 10, "CARD_A", block_type="POWER"),
        p(g, 16, "BLOCK_START", 12, None, block_type="TRIGGER"),
        p(g, 17, "FULL_ENTITY", 31, "TOKEN_T", [("ZONE", "PLAY"), ("CONTROLLER", 1), ("CREATOR", 12)]),
        p(g, 18, "BLOCK_END"),
        p(g, 19, "FULL_ENTITY", 30, "TOKEN_S", [("ZONE", "PLAY"), ("CONTROLLER", 1), ("CREATOR", 10)]),
        p(g, 20, "BLOCK_END"),
        p(g, 21, "TAG_CHANGE", 1, tags=[("TURN", 2)]),
        p(g, 22, "BLOCK_END"),
        p(g, 23, "TAG_CHANGE", 1, tags=[("CURRENT_PLAYER", 2)]),
        # Discover offer by seat 2 from source 40, options 41 (revealed) and 42 (revealed later).
        p(g, 24, "FULL_ENTITY", 40, "DISC_SRC", [("ZONE", "HAND"), ("CONTROLLER", 2)]),
        p(g, 25, "FULL_ENTITY", 41, "OPT_1", [("ZONE", "SETASIDE"), ("CONTROLLER", 2)]),
        p(g, 26, "FULL_ENTITY", 42, None, [("ZONE", "SETASIDE"), ("CONTROLLER", 2)]),
        p(g, 27, "TAG_CHANGE", 5, tags=[("DAMAGE", 7)]),
        p(g, 28, "CHOICES", 3, choice_id=1, choice_type="GENERAL", source=40, options=[41, 42]),
        p(g, 29, "SEND_CHOICES", 3, choice_id=1, options=[42]),
        p(g, 30, "SHOW_ENTITY", 42, "OPT_2", [("ZONE", "HAND")]),
        # Seat 2's hero is replaced; the starting hero stays HERO_B.
        p(g, 31, "FULL_ENTITY", 6, "HERO_C", [("ZONE", "PLAY"), ("CONTROLLER", 2)]),
        p(g, 32, "TAG_CHANGE", 3, tags=[("HERO_ENTITY", 6)]),
        p(g, 33, "TAG_CHANGE", 2, tags=[("PLAYSTATE", "WON"), ("FATIGUE", 2)]),
        p(g, 34, "TAG_CHANGE", 3, tags=[("PLAYSTATE", "LOST")]),
    ]


def game_two():
    g = "g2"
    return [
        p(g, 1, "CREATE_GAME", 1, tags=[("FIRST_PLAYER", 1)]),
        p(g, 2, "PLAYER", 2, tags=[("HERO_ENTITY", 4)]),
        p(g, 3, "PLAYER", 3, tags=[("HERO_ENTITY", 5)]),
        p(g, 4, "FULL_ENTITY", 9, "CARD_Z", [("ZONE", "HAND"), ("CONTROLLER", 1)]),
        p(g, 5, "BLOCK_START", 9, "CARD_Z", block_type="PLAY"),
        p(g, 6, "SEND_CHOICES", 2, choice_id=7, options=[9]),
    ]


def game_three():
    g = "g3"
    return [
        p(g, 1, "CREATE_GAME", 1, tags=[("FIRST_PLAYER", 1)]),
        p(g, 2, "PLAYER", 2, tags=[("HERO_ENTITY", 4)]),
    ]


def all_games(copies: bool = True):
    rows = game_one() + game_two() + game_three()
    # Repeated packets, as in real logs.
    return rows + (rows[3:8] if copies else [])
