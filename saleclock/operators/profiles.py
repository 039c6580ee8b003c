"""Data profiling operators. Each scans a table once, regardless of the number of columns."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    expr,
    grouping,
    lit,
    pmod,
    unix_micros,
    when,
    xxhash64,
)
from pyspark.sql.types import DataType, NumericType, StringType, TimestampType

from saleclock.functions import alias_expressions
from saleclock.operators.quantiles import QUARTILES, FixedWidthBlocks, describe
from saleclock.operators.reshape import (
    explode_cases,
    fill_missing_groups,
    create_literal_df,
    compute_num_partitions,
    union_with_label,
)
from saleclock.scratch import materialize

COLUMN_KEY = ["table_name", "column_name"]

# Columns added by `build_value_counts`.
_TALLIED, _ROWS = "_tallied_column", "_rows"

# Block width for ranking timestamps: six hours, in microseconds.
_TIME_BLOCK_MICROS = 6 * 3600 * 1_000_000
# Enough hash buckets to balance load across tasks. A repeated value yields one row per bucket it
# appears in.
_BUCKETS_PER_TASK = 64


def build_value_counts(df: DataFrame) -> DataFrame:
    """Compute value counts for all columns in one scan and materialize them by column.

    The result can replace `df` in any per-column analysis: every function in this module except
    `correlate`, and any function that reads its input through `select_with_weight`.
    """
    columns = df.columns
    grouped_column = coalesce(*[when(grouping(name) == 0, name) for name in columns])
    grouped = df.groupingSets([[name] for name in columns], *columns)
    counts = grouped.agg(count("*").alias(_ROWS), grouped_column.alias(_TALLIED))
    return materialize(counts, _TALLIED)


def select_with_weight(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select columns from a table or its value counts, adding the source row count as `weight`."""
    if _TALLIED not in df.columns:
        return df.select(*columns, lit(1).cast("long").alias("weight"))
    return df.where(F.col(_TALLIED).isin(*columns)).select(
        *columns, F.col(_ROWS).alias("weight")
    )


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the `data_type`, `total_rows` and `non_null_rows` of every column."""

    def profile_table(df: DataFrame) -> DataFrame:
        dtypes = dict(df.drop(_TALLIED, _ROWS).dtypes)
        times_counted = len(dtypes) if _TALLIED in df.columns else 1
        struct_exprs = [
            f"struct('{name}' AS column_name, '{data_type}' AS data_type,"
            f" nvl(sum(weight) div {times_counted}, 0) AS total_rows,"
            f" nvl(sum(nvl2(`{name}`, weight, 0)), 0) AS non_null_rows)"
            for name, data_type in dtypes.items()
        ]
        return select_with_weight(df, list(dtypes)).selectExpr(
            f"inline(array({', '.join(struct_exprs)}))"
        )

    return union_with_label(
        "table_name", {name: profile_table(df) for name, df in tables.items()}
    )


def describe_numbers(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the count, mean, stddev, min, max and exact quartiles of every numeric column."""
    column_keys, values = _unpivot_columns(
        tables, NumericType, lambda col: col.cast("double")
    )
    return fill_missing_groups(
        column_keys, describe(values, COLUMN_KEY, "value", "weight"), ["n"]
    )


def describe_times(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the count, min, max and exact quartiles of timestamp columns, to the microsecond."""
    spark = next(iter(tables.values())).sparkSession
    num_partitions = compute_num_partitions(
        spark, sum(df.count() for df in tables.values())
    )
    column_keys, micros = _unpivot_columns(
        tables, TimestampType, unix_micros, num_partitions
    )
    stat_cols = {
        "earliest": "min_value",
        **{name: name for name in QUARTILES},
        "latest": "max_value",
    }
    timestamp_exprs = {
        name: f"timestamp_micros(floor({stat_col}))"
        for name, stat_col in stat_cols.items()
    }
    stats = describe(
        micros,
        COLUMN_KEY,
        "value",
        "weight",
        FixedWidthBlocks(_TIME_BLOCK_MICROS, num_partitions),
    )
    return fill_missing_groups(
        column_keys,
        stats.select(*COLUMN_KEY, "n", *alias_expressions(timestamp_exprs)),
        ["n"],
    )


def describe_texts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the count, distinct count and mode (lowest value on ties) of every string column."""
    column_keys, values = _unpivot_columns(tables, StringType, lambda col: col)
    stats = (
        values.where("value IS NOT NULL")
        .groupBy(*COLUMN_KEY, "value")
        .agg(F.sum("weight").alias("count"))
        .groupBy(*COLUMN_KEY)
        .agg(
            expr("sum(count) AS n"),
            expr("count(*) AS distinct_values"),
            expr("min_by(value, struct(-count, value)) AS top_value"),
            expr("max(count) AS top_count"),
        )
    )
    return fill_missing_groups(column_keys, stats, ["n", "distinct_values"])


def count_categories(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the `row_count` of each non-null value in `columns`, with values cast to string."""
    cases = {name: F.col(name).cast("string") for name in columns}
    return (
        select_with_weight(df, columns)
        .select("weight", explode_cases(cases, "column_name", "value_text"))
        .where("value_text IS NOT NULL")
        .groupBy("column_name", "value_text")
        .agg(F.sum("weight").alias("row_count"))
    )


def correlate(df: DataFrame, variables: Mapping[str, Column]) -> DataFrame:
    """Compute pairwise Pearson correlations over the `n` rows where both variables are non-null.

    The correlation is null if either variable is constant. Each pair is computed once and returned
    in both orders.
    """
    numeric_df = df.select(
        *[col.cast("double").alias(name) for name, col in variables.items()]
    )

    def build_pair_sql(a: str, b: str) -> str:
        x, y = sorted((a, b))
        r = f"try_divide(regr_sxy({x}, {y}), sqrt(regr_sxx({x}, {y}) * regr_syy({x}, {y})))"
        return f"struct('{a}' AS column_a, '{b}' AS column_b, count({x}, {y}) AS n, {r} AS r)"

    pairs_sql = ", ".join(build_pair_sql(a, b) for a in variables for b in variables)
    return numeric_df.selectExpr(f"inline(array({pairs_sql}))").selectExpr(
        "column_a", "column_b", "n", "if(abs(r) > 1, sign(r), r) AS correlation"
    )


def _unpivot_columns(
    tables: Mapping[str, DataFrame],
    data_type: type[DataType],
    convert: Callable[[Column], Column],
    num_partitions: int | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Unpivot all `data_type` columns, returning their keys and their `value` and `weight` rows.

    With `num_partitions`, rows are repartitioned and equal values are aggregated within each
    partition. Aggregating in the scan stage would hold all distinct values of a file split in
    memory.
    """
    column_keys, values_by_table = [], {}
    for table_name, df in tables.items():
        fields = df.drop(_TALLIED, _ROWS).schema
        columns = [
            field.name for field in fields if isinstance(field.dataType, data_type)
        ]
        if columns:
            column_keys += [(table_name, name) for name in columns]
            unpivot_expr = explode_cases(
                {name: convert(F.col(name)) for name in columns}, "column_name", "value"
            )
            weighted_df = select_with_weight(df, columns)
            if num_partitions:
                values_by_table[table_name] = _aggregate_value_weights(
                    weighted_df, columns, unpivot_expr, num_partitions
                )
            else:
                values_by_table[table_name] = weighted_df.select("weight", unpivot_expr)
    unpivoted = union_with_label("table_name", values_by_table)
    schema = "table_name string, column_name string"
    return create_literal_df(unpivoted.sparkSession, column_keys, schema), unpivoted


def _aggregate_value_weights(
    df: DataFrame, columns: Sequence[str], unpivot_expr: Column, num_partitions: int
) -> DataFrame:
    bucket = pmod(xxhash64(*columns), lit(_BUCKETS_PER_TASK * num_partitions))
    return (
        df.withColumn("_lot", bucket)
        .repartition(num_partitions, "_lot")
        .select("_lot", "weight", unpivot_expr)
        .groupBy("_lot", "column_name", "value")
        .agg(F.sum("weight").alias("weight"))
        .drop("_lot")
    )
