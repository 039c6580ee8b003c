"""Test that validation checks reject bad data and failures leave published tables intact."""

import pytest
from pyspark.sql.functions import col, lit, when

from saleclock.errors import MissingTablesError, DuplicateKeyError
from saleclock.plans.lifecycle.dimension import game_dimension
from saleclock.plans.lifecycle.episodes import discount_records
from saleclock.plans.lifecycle.publish import (
    DIMENSION_TABLE,
    REPORT_TABLE,
    SUMMARY_TABLE,
    build_analysis_tables,
)
from saleclock.plans.lifecycle.records import price_records
from saleclock.plans.lifecycle.summary import game_discount_summary
from saleclock.scratch import materialize
from saleclock.sources.warehouse import read_table, read_tables
from tests import worked
from tests.builders import deliver, game, price, write_tables
from tests.compare import assert_same_rows, run_reference_query, records, sorted_tuples
from tests.faults import InjectedFailure, stopping_before_commit


@pytest.fixture(scope="module")
def sound_tables(spark, tmp_path_factory):
    data_dir = write_tables(tmp_path_factory.mktemp("sound"), **worked.TABLES)
    jobs = {
        "games": game_dimension,
        "prices": price_records,
        "discounts": discount_records,
        "summary": game_discount_summary,
    }
    return {name: materialize(job(spark, data_dir)) for name, job in jobs.items()}


def duplicate_game(game_id):
    return lambda df: df.unionByName(df.where(col("game_id") == game_id))


def drop_game(game_id):
    return lambda df: df.where(col("game_id") != game_id)


def set_game_value(game_id, column, value):
    def overwrite_value(df):
        updated_col = when(col("game_id") == game_id, lit(value)).otherwise(col(column))
        return df.withColumn(column, updated_col)

    return overwrite_value


def published(spark, out_dir) -> list:
    return [
        sorted_tuples(df)
        for df in read_tables(
            spark, out_dir, DIMENSION_TABLE, SUMMARY_TABLE, REPORT_TABLE
        )
    ]


def test_failed_or_interrupted_build_leaves_no_partial_tables(spark, tmp_path, out_dir):
    def write_with_extra_price(subdir: str, extra_price: dict) -> str:
        overrides = {"game_history": [*worked.HISTORY, extra_price]}
        return write_tables(tmp_path / subdir, **{**worked.TABLES, **overrides})

    build_analysis_tables(
        spark, write_tables(tmp_path / "first", **worked.TABLES), out_dir
    )
    before = published(spark, out_dir)

    unlisted_dir = write_with_extra_price(
        "unlisted", price("stranger", 400, 1.0, 1.0, 0)
    )
    assert not build_analysis_tables(spark, unlisted_dir, out_dir).first().published
    assert published(spark, out_dir) == before

    newer_dir = write_with_extra_price("newer", price("g", 1, 1.0, 1.0, 0))
    with stopping_before_commit(SUMMARY_TABLE), pytest.raises(InjectedFailure):
        build_analysis_tables(spark, newer_dir, out_dir)
    assert published(spark, out_dir)[1:] == before[1:]

    assert build_analysis_tables(spark, newer_dir, out_dir).first().published
    assert_same_rows(
        read_table(spark, out_dir, SUMMARY_TABLE),
        run_reference_query(SUMMARY_TABLE, newer_dir),
    )


def test_build_rejects_duplicate_game_ids(spark, tmp_path, out_dir):
    data_dir = write_tables(tmp_path, game_info=[game("a"), game("a", released=5)])
    with pytest.raises(DuplicateKeyError, match="game_info"):
        build_analysis_tables(spark, data_dir, out_dir)


def test_build_reports_all_missing_source_tables(spark, tmp_path):
    with pytest.raises(MissingTablesError, match="game_list, game_tags, game_history"):
        build_analysis_tables(spark, deliver(tmp_path, "game_info", []))
