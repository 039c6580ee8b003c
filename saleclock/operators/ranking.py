"""Top-k selection and row numbering for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    lit,
    posexplode,
    sort_array,
    spark_partition_id,
    struct,
)

from saleclock.functions import ColumnOrName
from saleclock.operators.windows import RunningSum, with_window_values
from saleclock.scratch import materialize

RANGE_COLUMN = "_range"


def top_k(df: DataFrame, k: int, score: str, label: str, rank: str) -> DataFrame:
    """Return the top k rows by `score` with a 1-based `rank`, breaking ties by ascending `label`."""
    top_rows = df.orderBy(desc(score), label).limit(k)
    entry = struct(-col(score), label, struct(*df.columns).alias("row"))
    return (
        top_rows.agg(sort_array(collect_list(entry)).alias("entries"))
        .select(posexplode("entries"))
        .select((col("pos") + 1).alias(rank), "col.row.*")
    )


def top_k_per_group(
    df: DataFrame, group_col: str, k: int, score: str, label: str, rank: str
) -> DataFrame:
    """Return the `top_k` rows per group. Spark applies the limit map-side, before the shuffle."""
    row_number = F.row_number().over(
        Window.partitionBy(group_col).orderBy(desc(score), label)
    )
    other_cols = [name for name in df.columns if name != group_col]
    return df.select(group_col, row_number.alias(rank), *other_cols).where(
        col(rank) <= k
    )


def assign_range_ids(df: DataFrame, order_by: Sequence[ColumnOrName]) -> DataFrame:
    """Range-partition by `order_by` into roughly equal partitions and add each row's partition ID.

    Range boundaries come from sampling and are nondeterministic. The input is materialized so it is
    computed only once, and the output is materialized so the IDs stay stable.
    """
    partitioned = materialize(df).repartitionByRange(*order_by)
    return materialize(partitioned.withColumn(RANGE_COLUMN, spark_partition_id()))


def add_row_numbers(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[ColumnOrName],
    output_col: str,
) -> DataFrame:
    """Add 1-based row numbers per group. Apply `assign_range_ids` with the same ordering first."""
    return with_window_values(
        df, {output_col: RunningSum(lit(1))}, group_cols, order_by, RANGE_COLUMN
    ).drop(RANGE_COLUMN)
