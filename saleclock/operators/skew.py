"""Skew detection for event logs: find hot keys and the time slices to split them into.

The first pass counts events per hash bucket of the key. The bucket count is fixed, so the shuffle
stays small regardless of key cardinality. Further passes run only for oversized buckets, counting
by key and then by progressively narrower time slices.

The threshold defaults to at most one task's rows. Only the `MAX_CUTS` largest keys and slices are
split, which bounds the data collected to the driver. Any others cause longer tasks but do not
affect the results.
"""

from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, desc, expr

from saleclock.operators.reshape import get_shuffle_partitions, get_rows_per_task

SLICE_ROWS_SETTING = "spark.saleclock.sliceRows"
# By default, splitting is worthwhile above this row count and this share of a shuffle partition.
MIN_SLICE_ROWS = 100_000
PARTITION_SHARE = 0.25
MAX_SLICE_ROWS = 5_000_000
MAX_CUTS = 32_768

NUM_BUCKETS = 65_536
_MICROS_PER_SECOND = 1_000_000
# In microseconds: a week, ten minutes, a second, a millisecond. Each evenly divides the previous.
SLICE_WIDTHS = (
    604_800 * _MICROS_PER_SECOND,
    600 * _MICROS_PER_SECOND,
    _MICROS_PER_SECOND,
    1_000,
)


@dataclass(frozen=True)
class SkewProfile:
    """The distribution of an event log across keys and time."""

    key: str
    rows: int
    end_micros: int | None
    heavy_keys: list = field(default_factory=list)
    # Maps slice width to the start times of slices where a hot key exceeds the threshold.
    overfull: dict[int, list[int]] = field(default_factory=dict)
    heavy_rows: int = 0

    @property
    def has_pile(self) -> bool:
        """Whether a minimum-width slice is still oversized, e.g. from a heavily duplicated event."""
        return SLICE_WIDTHS[-1] in self.overfull

    @property
    def is_heavy(self) -> Column:
        return col(self.key).isin(self.heavy_keys)

    def of_heavy_keys(self, lookup_df: DataFrame) -> DataFrame:
        """Filter a table with one row per key to the hot keys and broadcast the bounded result."""
        return broadcast(lookup_df.where(self.is_heavy))

    def join(
        self, rows: DataFrame, lookup_df: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Join skewed rows to a table with one row per key, using a broadcast join for hot keys."""
        if not self.heavy_keys:
            return rows.join(lookup_df, self.key, how)
        hot_joined = rows.where(self.is_heavy).join(
            self.of_heavy_keys(lookup_df), self.key, how
        )
        return (
            rows.where(~self.is_heavy)
            .join(lookup_df, self.key, how)
            .unionByName(hot_joined)
        )

    def slice_start(self, time: str) -> Column:
        """Return the start of the widest non-oversized slice containing a hot key's event."""
        *coarser_widths, finest_width = SLICE_WIDTHS[: len(self.overfull) + 1]
        start_sql = _slice_start_sql(time, finest_width)
        for width in reversed(coarser_widths):
            is_split = _in_list_sql(_slice_start_sql(time, width), self.overfull[width])
            start_sql = f"if({is_split}, {start_sql}, {_slice_start_sql(time, width)})"
        return expr(start_sql)


def compute_slice_threshold(rows: int, num_partitions: int) -> int:
    """Return the event count above which to split a key or slice, for a log of `rows` events."""
    return min(
        max(int(PARTITION_SHARE * rows / num_partitions), MIN_SLICE_ROWS),
        MAX_SLICE_ROWS,
    )


def measure_skew(
    events: DataFrame, key: str, time: str, counts: DataFrame | None = None
) -> SkewProfile:
    """Profile the skew of events, which must have a key and time. Triggers at least one Spark job.

    Pass precomputed `counts` (the key, event count `n` and `latest` timestamp) to skip the first
    scan of `events`. They also identify the hot keys, so the second pass can filter out the other
    keys in the scan.
    """
    spark = events.sparkSession
    bucket_sql = f"pmod(xxhash64({key}), {NUM_BUCKETS})"
    event_counts = (
        events.selectExpr(key, "1 AS n", f"{time} AS latest")
        if counts is None
        else counts
    )
    row_count, end_micros, large_buckets = (
        event_counts.groupBy(expr(f"{bucket_sql} AS bucket"))
        .agg(expr("sum(n) AS n"), expr("max(latest) AS latest"))
        .selectExpr(
            "coalesce(sum(n), 0)",
            "unix_micros(max(latest))",
            f"collect_list(struct(bucket, n)) FILTER (WHERE n > {_get_slice_threshold(spark, 0)})",
        )
        .first()
    )
    skew = SkewProfile(key, row_count, end_micros)
    limit = _get_slice_threshold(spark, row_count)
    candidate_buckets = [bucket_id for bucket_id, n in large_buckets if n > limit]
    if not candidate_buckets:
        return skew

    is_candidate = _in_list_sql(bucket_sql, candidate_buckets)
    if counts is not None:
        is_candidate = col(key).isin(
            _find_hot_keys(counts.where(is_candidate), key, limit)
        )
    key_counts, slice_starts = _find_overfull(
        events.where(is_candidate), key, time, 0, limit
    )
    hot_keys = sorted(key_counts)
    oversized_slices = {}
    while slice_starts:
        width = SLICE_WIDTHS[len(oversized_slices)]
        oversized_slices[width] = slice_starts
        if width == SLICE_WIDTHS[-1]:
            break
        skewed_events = events.where(col(key).isin(hot_keys)).where(
            _in_list_sql(_slice_start_sql(time, width), slice_starts)
        )
        _, slice_starts = _find_overfull(
            skewed_events, key, time, len(oversized_slices), limit
        )
    return replace(
        skew,
        heavy_keys=hot_keys,
        overfull=oversized_slices,
        heavy_rows=sum(key_counts.values()),
    )


def _get_slice_threshold(spark: SparkSession, rows: int) -> int:
    """Return the maximum events per key or slice in one task, for a log of `rows` events."""
    setting = spark.conf.get(SLICE_ROWS_SETTING, None)
    return int(
        setting
        or min(
            compute_slice_threshold(rows, get_shuffle_partitions(spark)),
            get_rows_per_task(spark),
        )
    )


def _find_hot_keys(counts: DataFrame, key: str, limit: int) -> list:
    hot_key_counts = counts.groupBy(key).agg(expr("sum(n) AS n")).where(f"n > {limit}")
    return [
        row[key] for row in hot_key_counts.orderBy(desc("n")).limit(MAX_CUTS).collect()
    ]


def _find_overfull(
    events: DataFrame, key: str, time: str, level: int, limit: int
) -> tuple[dict, list[int]]:
    """Find keys and slices with over `limit` events, returning key counts and slice start times."""
    oversized = (
        events.groupBy(
            key, expr(f"{_slice_start_sql(time, SLICE_WIDTHS[level])} AS start")
        )
        .count()
        .groupBy(key)
        .agg(
            expr("sum(count) AS n"),
            expr(
                f"collect_list(struct(count, start)) FILTER (WHERE count > {limit}) AS slices"
            ),
        )
        .where(f"n > {limit}")
        .selectExpr(
            key,
            "inline(array_append(slices, struct(n AS count, bigint(NULL) AS start)))",
        )
    )
    top_rows = oversized.orderBy(desc("count")).limit(MAX_CUTS).collect()
    key_counts = {row[key]: row["count"] for row in reversed(top_rows)}
    return key_counts, sorted({row.start for row in top_rows} - {None})


def _slice_start_sql(time: str, width: int) -> str:
    return f"(unix_micros({time}) - pmod(unix_micros({time}), {width}))"


def _in_list_sql(expression: str, values: list[int]) -> str:
    return f"{expression} IN ({', '.join(map(str, values))})"
