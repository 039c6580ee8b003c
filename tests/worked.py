"""Nine synthetic games with hand-computed expected results. The price log ends on day 366."""

from tests.builders import game, listing, price

HISTORY = [
    price("a", 0, 20.0, 20.0, 0),
    price(
        "a", 30, 16.0, 20.0, 20
    ),  # Starts episode 1, on the last day of the first horizon.
    price("a", 30, 16.0, 20.0, 20),  # Exact duplicate, so not ambiguous.
    price("a", 35, 5.0, 20.0, 120),  # Invalid record; does not split the episode.
    price("a", 44, 15.0, 20.0, 25),  # Gap of exactly 14 days: still episode 1.
    price("a", 58.5, 10.0, 20.0, 50),  # Gap of more than 14 days: starts episode 2.
    price("a", 60, 20.0, 20.0, 0),
    price("a", 61, 5.0, 20.0, 75),
    price(
        "b", 7, 10.0, 10.0, 0
    ),  # The latest first observation that is still eligible.
    price("b", 366, 10.0, 10.0, 0),
    price("c", 305.5, 27.0, 30.0, 10),  # Half a day before release.
    price("d", 0, 9.0, 10.0, 10),  # Two conflicting records with the same timestamp.
    price("d", 0, 10.0, 10.0, 0),
    price("e", -10, 4.0, 5.0, 20),  # An episode that starts too early to be counted...
    price(
        "e", -0.5, 4.0, 5.0, 20
    ),  # ...but lasts long enough for this record to qualify.
    price("f", 0, 0.0, 0.0, 0),
    price("h", 0, 60.0, 60.0, 0),
    price("h", 30.5, 54.0, 60.0, 10),  # Just outside the first horizon.
    price("i", 0, 10.0, 10.0, 0),
    price("i", 5, 8.0, 10.0, 50),  # Invalid: the prices imply a 20% discount.
]

TABLES = {
    "game_list": listing(
        *[(game_id.upper(), game_id) for game_id in "abcdefghi"],
        ("A2", "a"),
        ("?", None)
    ),
    "game_info": [
        *map(game, "abdegh"),
        game("c", released=306),
        game("i", content_type="dlc"),
    ],
    "game_history": HISTORY,
    "plan_requests": [
        {
            "plan_id": 1,
            "tags": [],
            "price_band": "Any",
            "score_from": 0,
            "score_to": 100,
            "early_access": "All",
            "target_days": 90,
            "target_depth": 20,
        }
    ],
}
