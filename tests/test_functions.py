import json
import math
from datetime import UTC, date, datetime

import pytest
from pyspark.sql.functions import lit

from saleclock.functions.buckets import (
    PRICE_BANDS,
    SALE_BINS,
    TIMINGS,
    price_tier,
    review_tier,
)
from saleclock.functions.distributions import chi_square_tail, f_tail, t_tails
from saleclock.functions.documents import STRING_MAP, document_id, parse_whole
from saleclock.functions.prices import (
    DISCOUNT,
    FULL_PRICE,
    INVALID,
    implied_percent,
    record_status,
    to_cents,
)
from saleclock.functions.times import parse_utc_date, parse_iso_timestamp, utc_date
from saleclock.operators.reshape import create_literal_df
from saleclock.sources.schemas import HISTORY_BODY_SCHEMA, INFO_BODY_SCHEMA
from tests.builders import history_entry, info_body


@pytest.fixture
def evaluate(strained_spark):
    """Return a helper that evaluates an expression on each case (a value or tuple of values)."""

    def evaluate_cases(expression, schema, cases):
        rows = [case if isinstance(case, tuple) else (case,) for case in cases]
        result_df = create_literal_df(strained_spark, rows, schema).select(
            expression.alias("result")
        )
        return dict(zip(cases, result_df.toArrow()["result"].to_pylist(), strict=True))

    return evaluate_cases


@pytest.mark.parametrize(
    ("label", "expected"),
    [
        (
            review_tier,
            {29: "Terrible", 30: "Poor", 84: "Good", 85: "Excellent", None: "Unknown"},
        ),
        (
            PRICE_BANDS.label,
            {-1: None, 0: "Under $10", 10: "$10–19.99", 60: "$60+", None: None},
        ),
        (
            price_tier,
            {-1: "under 5", 0: "free", 5: "under 5", 10: "$5-10", 30.01: "$30+"},
        ),
        (
            TIMINGS.label,
            {0: "0–30", 30: "0–30", 30.5: "31–90", 365.5: "366+", None: None},
        ),
        (SALE_BINS.label, {0: None, 0.1: "0-7", 7: "0-7", 365: "150+", 365.1: None}),
    ],
)
def test_bucket_boundaries(evaluate, label, expected):
    assert evaluate(label("x"), "x double", expected) == expected


def test_to_cents_rounds_half_to_even(evaluate):
    expected = {0.125: 12, 0.375: 38, 19.990000001: 1999, -0.004: 0, None: None}
    assert evaluate(to_cents("x"), "x double", expected) == expected


def test_record_status_at_tolerance_boundaries(evaluate):
    expected = {
        (1600, 2000, 20): DISCOUNT,
        (1600, 2000, 21): DISCOUNT,
        (1601, 2000, 21): INVALID,
        (0, 2000, 100): DISCOUNT,
        (0, 2000, 101): INVALID,
        (2000, 2000, 1): DISCOUNT,
        (0, 0, 0): FULL_PRICE,
        (0, 0, 50): INVALID,
        (1999, 2000, 0): FULL_PRICE,
        (2001, 2000, 0): FULL_PRICE,
        (1998, 2000, 0): INVALID,
        (2002, 2000, 0): INVALID,
        (-1, 0, 0): INVALID,
        (0, -1, 0): INVALID,
        (None, 2000, 0): INVALID,
        (2000, None, 0): INVALID,
        (2000, 2000, None): INVALID,
        (2**61, 2**62, 50): DISCOUNT,
    }
    schema = "deal bigint, regular bigint, pct int"
    assert (
        evaluate(record_status("deal", "regular", "pct"), schema, expected) == expected
    )


def test_implied_percent(evaluate):
    expected = {
        (1, 3): 66.67,
        (799, 800): 0.12,
        (797, 800): 0.38,
        (3, 2): -50.0,
        (0, 0): None,
    }
    assert (
        evaluate(implied_percent("d", "r"), "d bigint, r bigint", expected) == expected
    )


def test_parse_iso_timestamp_requires_offset_and_valid_date(evaluate):
    ten_am_utc = datetime(2024, 3, 1, 10, tzinfo=UTC)
    expected = {
        "2024-03-01T10:00:00Z": ten_am_utc,
        "2024-03-01T03:00:00-07:00": ten_am_utc,
        "2024-03-01T15:30:00+0530": ten_am_utc,
        "2024-03-01T12:00+02": ten_am_utc,
        "20240301T100000Z": ten_am_utc,
        "2024-03-01T10:00:07,25Z": ten_am_utc.replace(second=7, microsecond=250_000),
        "2024-03-01T10:00:00": None,
        "2024-03-01": None,
        "2024-02-30T10:00:00Z": None,
        "2024-03-01T25:00:00Z": None,
        "2024-03-01T10:00:00Z\n": None,
        "2024-03-01T10:00:00 Europe/Oslo": None,
        "now": None,
        None: None,
    }
    assert evaluate(parse_iso_timestamp("x"), "x string", expected) == expected


def test_parse_utc_date_requires_full_iso_date(evaluate):
    expected = dict.fromkeys(
        ["2023-02-29", "0000-01-01", "2024-1-1", "2024", " 2024-01-01", ""]
    )
    expected["2024-02-29"] = datetime(2024, 2, 29, tzinfo=UTC)
    assert evaluate(parse_utc_date("x"), "x string", expected) == expected


def test_utc_date_ignores_session_time_zone(evaluate):
    expected = {
        datetime(2023, 12, 31, 23, 59, 59, 999_999, tzinfo=UTC): date(2023, 12, 31),
        datetime(2024, 1, 1, tzinfo=UTC): date(2024, 1, 1),
        datetime(1969, 12, 31, 23, 59, 59, 500_000, tzinfo=UTC): date(1969, 12, 31),
    }
    assert evaluate(utc_date("x"), "x timestamp", expected) == expected


def test_document_id_drops_only_the_last_suffix(evaluate):
    expected = {"a.json": "a", "a.json.json": "a.json", "axjson": "axjson"}
    assert evaluate(document_id("x"), "x string", expected) == expected


@pytest.mark.parametrize(
    ("value", "data_type"),
    [
        ({"A": "a", "B": None}, STRING_MAP),
        (info_body(tags=["x", None], other={"deep": [{"er": 1}]}), INFO_BODY_SCHEMA),
        ([history_entry(0, 5.5, 11.0, 50), None], HISTORY_BODY_SCHEMA),
    ],
)
def test_parse_whole_requires_single_complete_json_value(evaluate, value, data_type):
    def is_valid_body(body: str) -> bool:
        try:
            return isinstance(json.loads(body), type(value))
        except ValueError:
            return False

    # Synthetic corruption: every truncation, every single-character deletion and some trailing text.
    text = json.dumps(value)
    bodies = {text[:end] for end in range(len(text) + 1)}
    bodies |= {text[:index] + text[index + 1 :] for index in range(len(text))}
    bodies |= {
        text + suffix for suffix in (" \n", " x", "]", "}", "]}", ",", text, "," + text)
    }
    bodies |= {
        text + suffix
        for suffix in (',"x":null', "}}", '},"x":{"y":1', '},"parts":{"y":null')
    }
    bodies |= {"null", "{}", "[]", "7", '"text"', text.replace('"', "'")}
    parseable = evaluate(
        parse_whole("x", data_type).isNotNull(), "x string", sorted(bodies)
    )
    assert parseable == {body: is_valid_body(body) for body in bodies}


def test_tail_probabilities_match_closed_forms(evaluate):
    closed_forms = [
        (chi_square_tail("x", lit(2)), lambda x: math.exp(-x / 2)),
        (chi_square_tail("x", lit(1)), lambda x: math.erfc(math.sqrt(x / 2))),
        (f_tail("x", lit(2), lit(6)), lambda x: (1 + x / 3) ** -3),
        (t_tails("x", lit(1)), lambda x: 1 - 2 * math.atan(x) / math.pi),
    ]
    for tail_expr, closed_form in closed_forms:
        expected = {x: closed_form(x) for x in (0.0, 0.3, 21.0, 400.0)}
        assert evaluate(tail_expr, "x double", expected) == pytest.approx(
            expected, rel=1e-9, abs=0
        )
        assert evaluate(tail_expr, "x double", [None]) == {None: None}
