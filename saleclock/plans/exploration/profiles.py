"""Column-level profiles of the three analysed tables, computed on the data as stored."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from saleclock.functions import all_not_null
from saleclock.operators.profiles import (
    correlate,
    count_categories,
    describe_numbers,
    describe_texts,
    describe_times,
    profile_columns,
)
from saleclock.operators.reshape import union_all
from saleclock.plans.exploration.catalog import with_categories
from saleclock.sources.warehouse import read_table, read_tables

CATEGORICAL_COLUMNS = {
    "game_info": (
        "content_type",
        "achievements",
        "mature",
        "early_access",
        "steam_score",
        "review_tier",
    ),
    "game_tags": ("tag",),
    "game_history": ("discount_pct",),
}
ANALYSED_TABLES = tuple(CATEGORICAL_COLUMNS)


def tally_categories(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count rows per value of each of the `CATEGORICAL_COLUMNS`, given tables keyed by name."""
    tables = {**tables, "game_info": with_categories(tables["game_info"])}
    return union_all(
        count_categories(tables[name], columns)
        for name, columns in CATEGORICAL_COLUMNS.items()
    )


def correlate_attributes(game_info: DataFrame) -> DataFrame:
    """Compute correlations among the integer and Boolean columns and a `has_release_date` flag."""
    columns = [
        name
        for name, dtype in game_info.dtypes
        if dtype in ("boolean", "int", "bigint")
    ]
    variables = {name: col(name) for name in columns}
    return correlate(
        game_info, {**variables, "has_release_date": all_not_null("release_date")}
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data type and completeness of every column."""
    return profile_columns(_read_tables_by_name(spark, data_dir, *ANALYSED_TABLES))


def numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, mean, spread and exact quartiles of every numeric column."""
    return describe_numbers(
        _read_tables_by_name(spark, data_dir, "game_info", "game_history")
    )


def timestamp_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the range and exact quartiles of every timestamp column."""
    return describe_times(
        _read_tables_by_name(spark, data_dir, "game_info", "game_history")
    )


def text_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, distinct count and most frequent value of every string column."""
    return describe_texts(_read_tables_by_name(spark, data_dir, *ANALYSED_TABLES))


def value_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the frequency of each value in the categorical columns."""
    return tally_categories(_read_tables_by_name(spark, data_dir, *ANALYSED_TABLES))


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairwise correlations of the numeric and Boolean game attributes."""
    return correlate_attributes(read_table(spark, data_dir, "game_info"))


def _read_tables_by_name(
    spark: SparkSession, data_dir: str, *names: str
) -> dict[str, DataFrame]:
    return dict(zip(names, read_tables(spark, data_dir, *names)))
