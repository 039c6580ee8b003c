"""Declared schemas for all input and staging tables, and for the JSON bodies they contain."""

from pyspark.sql import DataFrame

from saleclock.functions import all_not_null
from saleclock.functions.buckets import review_tier

_DOCUMENT_SCHEMA = "file_name string, fetched_at timestamp, body string"

PARQUET_TABLES = {
    # Raw landing tables for a collection batch.
    "listing_pastes": "paste_id bigint, file_name string, raw_text string",
    "lookup_responses": (
        "request_id bigint, received_at timestamp, titles array<string>, body string"
    ),
    "info_documents": _DOCUMENT_SCHEMA,
    "history_documents": _DOCUMENT_SCHEMA,
    # Core tables.
    "game_list": "title string, game_id string, list_pos bigint",
    "game_info": (
        "game_id string, title string, content_type string, achievements boolean, mature boolean,"
        " release_date timestamp, popularity_rank int, collected int, steam_score int,"
        " steam_review_count int, early_access boolean, peak_player_count bigint"
    ),
    "game_tags": "game_id string, title string, tag string",
    "game_history": (
        "game_id string, observed_at timestamp, deal_price double, regular_price double,"
        " discount_pct int, fetched_at timestamp"
    ),
    # Dashboard settings.
    "plan_requests": (
        "plan_id bigint, tags array<string>, year_from int, year_to int, price_band string,"
        " score_from int, score_to int, early_access string, target_days int, target_depth int"
    ),
}

# Columns added to a core table when a job writes it.
DERIVED_COLUMNS = {"game_info": "has_release_date boolean, review_tier string"}

# Staging tables that are also read by people and by the collection scripts.
CSV_TABLES = {
    "candidate_titles": "file_name string, title string",
    "unanswered_titles": "title string",
    "staged_metadata": (
        "game_id string, content_type string, achievements boolean, mature boolean,"
        " release_date string, popularity_rank int, collected int, steam_score int,"
        " steam_review_count int, tags array<string>"
    ),
    "metadata_to_fetch": "game_id string, reason string",
    "title_catalog": (
        "title string, game_id string, release_date timestamp, steam_score int,"
        " early_access boolean, tags array<string>"
    ),
}

INFO_BODY_SCHEMA = """struct<
    type: string, achievements: boolean, mature: boolean, earlyAccess: boolean,
    releaseDate: string, tags: array<string>,
    stats: struct<rank: int, collected: int>,
    players: struct<peak: bigint>,
    reviews: array<struct<source: string, score: int, count: int>>
>"""

HISTORY_BODY_SCHEMA = """array<struct<
    timestamp: string,
    shop: struct<id: int>,
    deal: struct<
        price: struct<amount: double, currency: string>, regular: struct<amount: double>, cut: int
    >
>>"""


def with_derived_columns(games: DataFrame) -> DataFrame:
    """Add the game table's `DERIVED_COLUMNS`."""
    return games.withColumns(
        {
            "has_release_date": all_not_null("release_date"),
            "review_tier": review_tier("steam_score"),
        }
    )
