"""Builders for small input tables. Times are given as day offsets from 2024-01-01 UTC."""

import json
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from saleclock.sources.schemas import PARQUET_TABLES


def day(offset: float | None) -> datetime | None:
    return (
        None
        if offset is None
        else datetime(2024, 1, 1, tzinfo=UTC) + timedelta(days=offset)
    )


def price(
    game_id, observed_at, deal_price, regular_price, discount_pct, fetched=1000
) -> dict:
    return {
        "game_id": game_id,
        "observed_at": day(observed_at),
        "deal_price": deal_price,
        "regular_price": regular_price,
        "discount_pct": discount_pct,
        "fetched_at": day(fetched),
    }


def game(game_id, released=0, **columns) -> dict:
    defaults = {"title": f"Game {game_id}", "content_type": "game", "steam_score": 80}
    return {"game_id": game_id, "release_date": day(released), **defaults, **columns}


def listing(*titles_and_ids: tuple[str, str | None]) -> list[dict]:
    return [
        {"title": title, "game_id": game_id, "list_pos": 10 * index}
        for index, (title, game_id) in enumerate(titles_and_ids)
    ]


def paste(paste_id, text) -> dict:
    return {
        "paste_id": paste_id,
        "file_name": f"tier{paste_id % 2}.txt",
        "raw_text": text,
    }


def response(request_id, body, titles=()) -> dict:
    return {
        "request_id": request_id,
        "received_at": day(-request_id),
        "titles": list(titles),
        "body": _as_text(body),
    }


def document(game_id, body) -> dict:
    return {
        "file_name": f"{game_id}.json",
        "fetched_at": day(1000),
        "body": _as_text(body),
    }


def history_entry(
    observed_at, deal_price, regular_price, discount_pct, shop=61, currency="USD"
) -> dict:
    return {
        "timestamp": (
            observed_at
            if isinstance(observed_at, str)
            else day(observed_at).isoformat()
        ),
        "shop": {"id": shop},
        "deal": {
            "price": {"amount": deal_price, "currency": currency},
            "regular": {"amount": regular_price},
            "cut": discount_pct,
        },
    }


def info_body(score=80, **overrides) -> dict:
    reviews = [{"source": "Steam", "score": score, "count": 12}]
    return {
        "type": "game",
        "releaseDate": "2024-01-01",
        "reviews": reviews,
        **overrides,
    }


def table(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(_as_arrow(name, rows))


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write each input table as a single Parquet file. Omitted tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in PARQUET_TABLES:
        pq.write_table(
            _as_arrow(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def deliver(data_dir: Path, name: str, rows: list[dict]) -> str:
    """Atomically add a part file to a table's directory."""
    table_dir = data_dir / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(_as_arrow(name, rows), table_dir / "_landing")
    (table_dir / "_landing").rename(
        table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
    )
    return str(data_dir)


def _as_arrow(name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(
        rows, to_arrow_schema(StructType.fromDDL(PARQUET_TABLES[name]))
    )


def _as_text(body) -> str | None:
    return body if body is None or isinstance(body, str) else json.dumps(body)
