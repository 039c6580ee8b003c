"""Reshaping helpers that let one scan produce several results, plus partitioning utilities."""

import math
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, explode, lit, stack
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from saleclock.functions import ColumnOrName
from saleclock.session import MAX_SHUFFLE_PARTITIONS

TASK_ROWS_SETTING = "spark.saleclock.taskRows"
# Default for the setting: the approximate maximum number of narrow rows a task sorts or groups.
TASK_ROWS = 500_000
# Smaller inputs still use all cores, or at least MIN_WAVE tasks, as long as each task gets enough
# rows to justify its overhead.
MIN_WAVE, MIN_TASK_ROWS = 8, 20_000


def union_all(tables: Iterable[DataFrame]) -> DataFrame:
    return reduce(lambda acc, df: acc.unionByName(df), tables)


def union_with_label(label_col: str, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union the tables, prepending a `label_col` column with each row's source table name."""
    return union_all(
        df.select(lit(name).alias(label_col), "*") for name, df in tables.items()
    )


def explode_cases(
    cases: Mapping[object, ColumnOrName], label_col: str, value_col: str
) -> Column:
    """Build a `select` generator that emits each case's key and value as a row."""
    stack_args = [arg for name, column in cases.items() for arg in (lit(name), column)]
    return stack(lit(len(cases)), *stack_args).alias(label_col, value_col)


def create_literal_df(
    spark: SparkSession, rows: Sequence[tuple], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame via Arrow, which inlines the rows in the plan with no Python task."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def create_label_df(
    spark: SparkSession, label_col: str, labels: Iterable[str]
) -> DataFrame:
    """Create a DataFrame with a single string column using `create_literal_df`."""
    return create_literal_df(
        spark, [(label,) for label in labels], f"{label_col} string"
    )


def fill_missing_groups(
    groups: DataFrame, stats: DataFrame, count_cols: Sequence[str]
) -> DataFrame:
    """Left-join `groups` to `stats`. Empty groups get 0 in `count_cols` and null elsewhere."""
    join_keys = [name for name in groups.columns if name in stats.columns]
    return groups.join(stats, join_keys, "left").fillna(0, list(count_cols))


def with_expensive_column(df: DataFrame, output_col: str, expr: Column) -> DataFrame:
    """Add a column like `withColumn`, but evaluate it once per row even if it is filtered on.

    Catalyst inlines a projected expression into each predicate it pushes down, but does not inline
    the output of a generator.
    """
    return df.withColumn(output_col, explode(array(expr)))


def ensure_min_parallelism(df: DataFrame) -> DataFrame:
    """Repartition across all cores if a scan has too few splits for expensive per-row work."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores) if 2 * df.rdd.getNumPartitions() <= num_cores else df
    )


def repartition_for_training(df: DataFrame, row_count: int, key: str) -> DataFrame:
    """Repartition and sort by a unique key for iterative model training.

    The layout depends only on the data, so the fit is reproducible. Every iteration has a
    per-partition overhead, so the partition count grows slowly with `row_count`: 20 for a million
    rows, 2,000 for ten billion.
    """
    return df.repartition(
        math.ceil(math.sqrt(row_count) / 50), key
    ).sortWithinPartitions(key)


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_rows_per_task(spark: SparkSession) -> int:
    return int(spark.conf.get(TASK_ROWS_SETTING, None) or TASK_ROWS)


def compute_num_partitions(spark: SparkSession, row_count: int) -> int:
    """Return a shuffle partition count that keeps rows per task bounded as `row_count` grows.

    Adaptive query execution only coalesces partitions, and does so by compressed size, which for an
    event log is a small fraction of the memory needed to sort it. It does not change an explicit
    partition count. The minimum is two, because a join would reshuffle a single partition.
    """
    tasks_per_wave = max(spark.sparkContext.defaultParallelism, MIN_WAVE)
    min_partitions = math.ceil(row_count / get_rows_per_task(spark))
    rounded_partitions = min(
        math.ceil(min_partitions / tasks_per_wave) * tasks_per_wave,
        math.ceil(row_count / MIN_TASK_ROWS),
    )
    return min(max(min_partitions, rounded_partitions, 2), MAX_SHUFFLE_PARTITIONS)
