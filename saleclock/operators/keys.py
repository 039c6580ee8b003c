"""Key validation, deduplication, anti-join and upsert operators."""

from collections.abc import Mapping, Sequence
from operator import methodcaller

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    expr,
    lit,
    max_by,
    min_by,
    row_number,
    struct,
    when,
)

from saleclock.errors import DuplicateKeyError
from saleclock.functions import ColumnOrName, all_not_null, alias_expressions
from saleclock.operators.instants import per_instant
from saleclock.operators.reshape import union_with_label
from saleclock.operators.skew import SkewProfile


def find_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the keys that appear in more than one row, with their `row_count`."""
    return df.groupBy(key).agg(F.count("*").alias("row_count")).where("row_count > 1")


def require_unique(key: str, **tables: DataFrame) -> None:
    """Raise `DuplicateKeyError` if any table has duplicate keys, listing every such table."""
    duplicates = union_with_label(
        "name", {name: find_duplicate_keys(df, key) for name, df in tables.items()}
    )
    violations = duplicates.groupBy("name").agg(F.count("*"), F.min(key)).collect()
    if violations:
        raise DuplicateKeyError(
            "; ".join(
                f"{name} repeats {count} value(s) of {key}, such as {example!r}"
                for name, count, example in sorted(violations)
            )
        )


def audit_key(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return a one-row summary of total and duplicate rows, and null, distinct and duplicate keys."""
    key_counts = (
        df.groupBy(*df.columns)
        .agg(F.count("*").alias("copies"))
        .groupBy(*key_cols)
        .agg(F.sum("copies").alias("n"), F.count("*").alias("variants"))
        .withColumn("complete", all_not_null(*key_cols))
    )
    return key_counts.selectExpr(
        "sum(n) AS total_rows",
        "sum(n) FILTER (WHERE NOT complete) AS null_key_rows",
        "count_if(complete) AS distinct_keys",
        "count_if(complete AND n > 1) AS repeated_keys",
        "max(n) FILTER (WHERE complete) AS max_rows_per_key",
        "sum(n - variants) AS repeated_rows",
    ).fillna(0)


def find_orphan_keys(
    tables: Mapping[str, DataFrame], dependencies: Sequence[tuple[str, str]], key: str
) -> DataFrame:
    """Return the non-null keys in each `child_table` that are missing from its `parent_table`.

    A single shuffle counts rows per key across all tables; `child_rows` is the child's count.
    """
    key_counts = (
        union_with_label(
            "source", {name: df.select(key) for name, df in tables.items()}
        )
        .where(all_not_null(key))
        .groupBy(key)
        .agg(
            *alias_expressions(
                {name: f"count_if(source = '{name}')" for name in tables}
            )
        )
    )
    pairs_sql = ", ".join(
        f"struct('{child}' AS child_table, '{parent}' AS parent_table, {key},"
        f" {child} AS child_rows, {parent} AS parent_rows)"
        for child, parent in dependencies
    )
    pair_counts = key_counts.selectExpr(f"inline(array({pairs_sql}))")
    return pair_counts.where("child_rows > 0 AND parent_rows = 0").drop("parent_rows")


def first_per_key(
    df: DataFrame, key_cols: Sequence[str], *order_by: ColumnOrName
) -> DataFrame:
    """Return the first row per key by `order_by`. Map-side aggregation shrinks hot keys."""
    return _deduplicate_by_key(min_by, df, key_cols, order_by)


def last_per_key(
    df: DataFrame, key_cols: Sequence[str], *order_by: ColumnOrName
) -> DataFrame:
    """Return the last row per key by `order_by`. Map-side aggregation shrinks hot keys."""
    return _deduplicate_by_key(max_by, df, key_cols, order_by)


def _deduplicate_by_key(
    agg_fn, df: DataFrame, key_cols: Sequence[str], order_by: Sequence
) -> DataFrame:
    payload = struct(*[name for name in df.columns if name not in key_cols])
    deduplicated = df.groupBy(*key_cols).agg(
        agg_fn(payload, struct(*order_by)).alias("_picked")
    )
    return deduplicated.select(*key_cols, "_picked.*").select(*df.columns)


def null_safe_anti_join(
    left: DataFrame,
    right: DataFrame,
    key_time_cols: tuple[str, str] | None = None,
    skew: SkewProfile | None = None,
    distinct: bool = False,
) -> DataFrame:
    """Anti-join `left` to `right` on all columns of `right`, using null-safe equality.

    For events, `key_time_cols` names the key and timestamp columns that `per_instant` partitions
    by. In that case both inputs are scanned more than once unless their combined `skew` is given,
    so materialize or cache them first. With `distinct`, the same shuffle also deduplicates the
    result on the join columns.
    """
    payload_cols = [name for name in left.columns if name not in right.columns]
    combined = left.withColumn("_held", lit(False)).unionByName(
        right.withColumn("_held", lit(True)), allowMissingColumns=True
    )

    def keep_unmatched(df: DataFrame) -> DataFrame:
        match_window = Window.partitionBy(*df.drop("_held", *payload_cols).columns)
        if distinct:
            should_drop = col("_held") | (
                row_number().over(match_window.orderBy(desc("_held"))) > 1
            )
        else:
            should_drop = F.max("_held").over(match_window)
        return df.withColumn("_held", should_drop).where("NOT _held")

    deduplicate = methodcaller("distinct") if distinct else None
    unmatched = (
        per_instant(combined, *key_time_cols, keep_unmatched, deduplicate, skew)
        if key_time_cols
        else keep_unmatched(combined)
    )
    return unmatched.drop("_held")


def upsert(target: DataFrame, source: DataFrame, key: str) -> DataFrame:
    """Upsert `source` into `target` and return the result. Both must have one row per key.

    Source values overwrite target values even when null. Target columns missing from `source` are
    preserved. `change_kind` marks each row as 'inserted', 'updated' or 'unchanged'.
    """
    update_cols = [name for name in source.columns if name != key]
    existing = target.withColumn("_old", struct(*update_cols)).drop(*update_cols)
    joined = existing.join(
        source.select(key, struct(*update_cols).alias("_new")), key, "full"
    )
    change_kind = (
        when(col("_old").isNull(), "inserted")
        .when(expr("_new IS NULL OR _new <=> _old"), "unchanged")
        .otherwise("updated")
    )
    merged = joined.withColumns(
        {name: coalesce("_new", "_old")[name] for name in update_cols}
    )
    return merged.select(*target.columns, change_kind.alias("change_kind"))
