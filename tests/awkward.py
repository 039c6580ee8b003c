"""A small catalog dense in edge cases: ties, boundary values, nulls and malformed bodies.

All data is synthetic, including the deliberately corrupted documents.
"""

import json
from random import Random

from saleclock.functions.buckets import PRICE_BANDS
from tests.builders import (
    document,
    game,
    history_entry,
    info_body,
    listing,
    paste,
    price,
    response,
)

EDGE_CASE_TEXTS = [
    "NA",
    "null",
    "\\N",
    'Say "hi", then go',
    "back\\slash\\",
    "Caf\u00e9",
    "Cafe\u0301",
    "\uff5e wave",
    "\U0001f3b2 dice",
    "#1 hit",
]
_TAGS = [
    "Puzzle",
    "puzzle",
    " Puzzle",
    "Co-op",
    "",
    "two\r\nlines",
    *EDGE_CASE_TEXTS[3:9],
]
_IDS = [f"g{i:03d}" for i in range(160)]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    rng = Random(seed)
    release_days = {
        i: rng.choice([None, -4100, -4017, -700, -365, -30, 0, 0, 31, 300])
        for i in _IDS
    }
    title_id_pairs = [(f"Game {i}", i) for i in _IDS[:150]]
    title_id_pairs += [
        (text, rng.choice([None, *_IDS[:4]]))
        for text in [*EDGE_CASE_TEXTS, "", " padded "]
    ]
    titles = (
        [title for title, _ in title_id_pairs]
        + [f"New {i}" for i in range(12)]
        + _IDS[:1]
    )
    return {
        "listing_pastes": _random_pastes(rng, titles),
        "lookup_responses": _random_responses(rng, titles),
        "info_documents": [
            document(i, _serialize_with_corruption(rng, _random_info(rng)))
            for i in _IDS[:20] + _IDS[130:]
        ],
        "history_documents": [
            document(i, _serialize_with_corruption(rng, _entries(rng)))
            for i in _IDS[:15] + _IDS[125:]
        ],
        "game_list": listing(*title_id_pairs),
        "game_info": [
            _random_game(rng, i, release_days[i]) for i in _IDS[:140] + _IDS[155:]
        ],
        "game_tags": [
            {"game_id": i, "title": title, "tag": tag}
            for i in _IDS[5:145]
            for tag in sorted(
                {*rng.sample(_TAGS[:4], 2), *rng.sample(_TAGS, rng.randrange(4))}
            )
            for title in [f"Game {i}", None][: rng.choice([1, 1, 2])]
        ],
        "game_history": _random_history(rng, release_days),
        "plan_requests": _random_plans(rng),
    }


def _random_game(rng: Random, game_id: str, release_day: int | None) -> dict:
    return game(
        game_id,
        release_day,
        title=rng.choice([None, f"Game {game_id}", "Twin"]),
        content_type=rng.choice(["game"] * 12 + ["dlc", "Game", None]),
        steam_score=rng.choice([-1, 0, 29, 30, 49, 50, 69, 70, 84, 85, 100, 101]),
        peak_player_count=rng.choice(
            [None, -3, 0, 7, 7, 200_000, 200_001, rng.randrange(5000)]
        ),
        **{
            flag: rng.choice([None, True, False])
            for flag in ("achievements", "mature", "early_access")
        },
        **{
            name: rng.choice([None, 0, 1000, rng.randrange(1000)])
            for name in ("popularity_rank", "collected", "steam_review_count")
        },
    )


def _random_prices(rng: Random, regular: float) -> tuple:
    """Return a deal price, regular price and discount percentage that are usually consistent."""
    discount_pct = rng.choice([0, 0, 0, 0, 1, 20, 20, 50, 75, 100])
    deal = round(regular * (100 - discount_pct) / 100, 2)
    edge_cases = [
        (None, regular, discount_pct),
        (deal, None, discount_pct),
        (deal, regular, None),
        (-1.0, regular, discount_pct),
        (deal, regular, 120),
        (deal, regular, -5),
        (deal, regular, discount_pct + 1),
        (deal, regular, discount_pct + 2),
        (deal + 0.005, regular, discount_pct),
        (regular + 0.01, regular, 0),
        (regular + 0.02, regular, 0),
        (0.0, 0.0, 0),
    ]
    return (
        rng.choice(edge_cases) if rng.random() < 0.2 else (deal, regular, discount_pct)
    )


def _random_history(rng: Random, release_days: dict) -> list[dict]:
    rows = []
    for game_id in _IDS[2:135] + _IDS[142:]:
        regular = rng.choice([0.0, 0.5, 5.0, 9.99, 10.0, 20.0, 30.0, 60.0, 79.99])
        observed_day = (release_days[game_id] or 0) + rng.choice(
            [-10, -1.001, -1, -0.5, 0, 0, 0, 1, 7, 7.001]
        )
        for _ in range(rng.choice([1, 2, 6, 9, 25])):
            rows.append(
                price(
                    game_id,
                    observed_day,
                    *_random_prices(rng, regular),
                    rng.choice([990, 990, 1000]),
                )
            )
            observed_day += (
                rng.choice([0.25, 1, 14, 14, 14.001, 23, 30, 60])
                if rng.random() > 0.03
                else 0
            )
    # Add a sub-second burst, conflicting records at a single timestamp, and exact duplicates.
    rows += [
        price(_IDS[2], 40 + n / 8_640_000, *_random_prices(rng, 20.0))
        for n in range(40)
    ]
    rows += [price(_IDS[3], 41, *_random_prices(rng, 20.0)) for _ in range(30)]
    rows += [price(_IDS[4], 42, 5.0, 10.0, 50)] * 30
    rows += [
        price("all-null", 5, None, None, None),
        price("negative", 5, -2.0, -2.0, 0),
    ]
    rows += [
        {**row, "deal_price": row["deal_price"] and row["deal_price"] + 1e-9}
        for row in rng.sample(rows, 60)
    ]
    return rng.sample(rows, len(rows))


def _random_plans(rng: Random) -> list[dict]:
    return [
        {
            "plan_id": plan_id,
            "tags": rng.choice([[], [], ["Unused"], [None], rng.sample(_TAGS, 3)]),
            "year_from": rng.choice([None, None, 2023, 2024]),
            "year_to": rng.choice([None, None, 2023, 2024]),
            "price_band": rng.choice(["Any"] * 5 + list(PRICE_BANDS.labels)),
            "score_from": rng.choice([0, 0, 50]),
            "score_to": rng.choice([84, 100, 100]),
            "early_access": rng.choice(["All", "All", "Yes", "No"]),
            "target_days": rng.choice([30, 90, 180, 365]),
            "target_depth": rng.choice([5, 20, 50, 75]),
        }
        for plan_id in range(40)
    ]


def _random_pastes(rng: Random, titles: list[str]) -> list[dict]:
    noise = ["", "-", "Price", "2019", "87.5%", "$9.99", "\u0662\u0660"]
    noise += ["price", "$5%", "-50%", "1."]
    line_endings = [
        "\n",
        "\r",
        "\r\n",
        "\x0b",
        "\x0c",
        "\x1c",
        "\x85",
        "\u2028",
        "\u2029",
    ]
    padding = ["", "", " ", "\t", "\u00a0", "\u3000"]

    def random_line() -> str:
        text = rng.choice(rng.choice([noise, titles[-40:]]))
        return (
            rng.choice(padding) + text + rng.choice(padding) + rng.choice(line_endings)
        )

    return [
        paste(n, "".join(random_line() for _ in range(rng.choice([0, 5, 40]))))
        for n in range(12)
    ]


def _random_responses(rng: Random, titles: list[str]) -> list[dict]:
    rows = [response(100, None, titles[-3:] * 2)]
    for request_id in rng.sample(range(100), 16):
        requested_titles = rng.sample(titles[-45:], 8)
        ids_by_title = {
            title: rng.choice([None, *_IDS[120:]]) for title in requested_titles[:6]
        }
        rows.append(
            response(
                request_id,
                _serialize_with_corruption(rng, ids_by_title),
                requested_titles,
            )
        )
    return rows


def _random_info(rng: Random) -> dict:
    reviews = [
        {
            "source": rng.choice(["Steam", "Steam", "steam", None]),
            "score": score,
            "count": 3,
        }
        for score in rng.sample([None, 29, 30, 84, 85], 3)
    ]
    dates = ["2024-01-01"] * 6 + [
        "2023-02-29",
        "2024-1-1",
        "2024-01-01T00:00",
        "soon",
        "",
        None,
    ]
    body = info_body(
        reviews=rng.choice([None, [], [None, *reviews], reviews, reviews, reviews]),
        releaseDate=rng.choice(dates),
        tags=rng.choice([None, [], [None, "Co-op", "Co-op"], rng.sample(_TAGS, 4)]),
        stats=rng.choice([None, {}, {"rank": 3, "collected": None}]),
        players=rng.choice([None, {"peak": 5_000_000_000}, {"recent": 1}]),
        earlyAccess=rng.choice([None, True, False]),
        extra={"nested": [1, {"type": "other"}]},
    )
    return {key: value for key, value in body.items() if rng.random() > 0.05}


def _entries(rng: Random) -> list:
    entries = [
        history_entry(9 * n, *_random_prices(rng, 10.0))
        for n in range(rng.choice([0, 3, 8]))
    ]
    edge_cases = [
        history_entry("2024-03-01T23:30:00-07:00", 5.0, 10.0, 50),
        history_entry("2024-03-01T10:00:00.250Z", 5.0, 10.0, 50),
        history_entry("2024-03-01T10:00:00", 5.0, 10.0, 50),
        history_entry("2024-02-30T10:00:00Z", 5.0, 10.0, 50),
        history_entry(3, 5.0, 10.0, 50, shop=35, currency="usd"),
        {**history_entry(3, 5.0, 10.0, 50), "deal": None},
        None,
    ]
    return entries + entries[:1] + rng.sample(edge_cases, rng.choice([0, 0, 1]))


def _serialize_with_corruption(rng: Random, body: dict | list) -> str:
    """Serialize the body, occasionally returning malformed JSON or the wrong top-level type."""
    text = json.dumps(
        body, indent=rng.choice([None, 2]), ensure_ascii=rng.random() < 0.5
    )
    wrong_type = f"[{text}]" if isinstance(body, dict) else '{"shop": {"id": 61}}'
    corrupted = [
        "",
        "null",
        "<html>Busy</html>",
        text[:-1],
        text[: len(text) // 2],
        text + " x",
    ]
    return rng.choice([*corrupted, wrong_type]) if rng.random() < 0.2 else text
