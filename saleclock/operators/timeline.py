"""Deduplicated, time-ordered events per key, with handling for heavily skewed keys.

Every event is shuffled once. Non-skewed keys are partitioned by key; deduplication, windows, joins
on the key and per-key aggregations then share that partitioning and a single sort. Skewed keys are
partitioned by key and time slice, and window values are propagated across slices, so slicing does
not change the results. The partition count scales with the event count to keep task size bounded.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc_nulls_last, broadcast, coalesce, expr, lit

from saleclock.functions import all_not_null, alias_expressions
from saleclock.functions.times import timestamp_literal
from saleclock.operators.reshape import (
    get_shuffle_partitions,
    compute_num_partitions,
    get_rows_per_task,
)
from saleclock.operators.skew import SkewProfile, measure_skew
from saleclock.operators.windows import WindowFunction, with_window_values

# Flag column in every timeline: whether the key's previous event has the same timestamp.
TIED = "tied_with_previous"

# Key filters up to this size are broadcast, so other keys are dropped before the shuffle.
MAX_BROADCAST_KEYS = 200_000

_SLICE = "_slice"


@dataclass(frozen=True, eq=False)
class Timeline:
    """Events partitioned and sorted for per-key processing.

    Transformations return a new timeline; call `rows` to get the resulting DataFrame.
    """

    key: str
    order: tuple[str, ...]
    skew: SkewProfile
    ordinary: DataFrame
    sliced: DataFrame | None

    @classmethod
    def of(
        cls,
        events: DataFrame,
        key: str,
        time: str,
        keys_df: DataFrame | None = None,
        counts: DataFrame | None = None,
        first_by: str | None = None,
        skew: SkewProfile | None = None,
    ) -> "Timeline":
        """Build a timeline from events with a non-null key and time. Skew is measured eagerly.

        Timestamp ties are broken by the remaining columns, from left to right, nulls last.
        `keys_df` holds the distinct keys to keep; `skew` and `end` still describe all events.
        `counts` is passed to `measure_skew`. `first_by` names the last column if duplicates of an
        event may differ in it; the duplicate with the lowest value is kept. Passing the `skew` of
        a log that contains the events skips the measurement, and `end` then refers to that log.
        """
        events = events.where(all_not_null(key, time))
        order = (time, *(name for name in events.columns if name not in (key, time)))
        skew = skew or measure_skew(events, key, time, counts)

        sliced = None
        if skew.heavy_keys:
            skewed_df, events = events.where(skew.is_heavy), events.where(
                ~skew.is_heavy
            )
            if keys_df is not None:
                skewed_df = skewed_df.join(
                    skew.of_heavy_keys(keys_df), key, "left_semi"
                )
            sliced = _presort(_slice(skewed_df, skew, time), key, time)
        timeline = cls(
            key,
            order,
            skew,
            _presort(_repartition_unskewed(events, skew, keys_df), key, time),
            sliced,
        )

        # The events are sorted anyway, so deduplicating with `lag` is much cheaper than `distinct`.
        lag_matches = [
            f"{name} <=> lag({name}) OVER {{window}}"
            for name in order
            if name != first_by
        ]
        flagged = timeline._with_local_columns(
            {TIED: lag_matches[0], "_repeat": " AND ".join(lag_matches)}
        )
        return flagged.transform(lambda df: df.where("NOT _repeat").drop("_repeat"))

    @property
    def end(self) -> Column:
        """The latest event timestamp as a literal, or null if there are no events."""
        return timestamp_literal(self.skew.end_micros)

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> "Timeline":
        """Apply a transformation that processes each key independently."""
        return self._apply(func, func)

    def where(self, condition: Column | str) -> "Timeline":
        return self.transform(lambda df: df.where(condition))

    def subset(self, condition: Column | str) -> "Timeline":
        """Filter like `where`, then recompute the `TIED` flag over the remaining events."""
        time = self.order[0]
        filtered = self.where(condition).transform(lambda df: df.drop(TIED))
        return filtered._with_local_columns(
            {TIED: f"{time} <=> lag({time}) OVER {{window}}"}
        )

    def with_columns(self, **columns: Column) -> "Timeline":
        return self.transform(lambda df: df.withColumns(columns))

    def with_window_values(self, **values: WindowFunction) -> "Timeline":
        """Add window function columns computed over each key's ordered events.

        Each call whose results are used adds another sort of the skewed keys' events, so request
        independent values in a single call.
        """
        window_args = (
            values,
            [self.key],
            [asc_nulls_last(name) for name in self.order],
        )
        return self._apply(
            lambda df: with_window_values(df, *window_args),
            lambda df: with_window_values(df, *window_args, block=_SLICE),
        )

    def with_tie_flag(self, name: str) -> "Timeline":
        """Flag events that share a key and timestamp with another. Ties never span slices."""
        time = self.order[0]
        tie_expr = f"{TIED} OR {time} <=> lead({time}) OVER {{window}}"
        return self._with_local_columns({name: tie_expr})

    def attach(self, attributes: DataFrame) -> "Timeline":
        """Left-join a table with one row per key, broadcasting the rows for the few skewed keys."""
        return self._apply(
            lambda df: df.join(attributes, self.key, "left"),
            lambda df: df.join(self.skew.of_heavy_keys(attributes), self.key, "left"),
        )

    def parts(self) -> list["Timeline"]:
        """Split into non-skewed and skewed timelines whose `rows` preserve their partitioning."""
        if self.sliced is None:
            return [self]
        return [
            replace(self, sliced=None),
            replace(self, ordinary=self.ordinary.limit(0)),
        ]

    def by_instant(self, rows: DataFrame) -> DataFrame:
        """Partition rows derived from one of the `parts` to group by key and time in small tasks.

        Non-skewed rows are already suitably partitioned. Skewed rows have lost their slice column
        and must be repartitioned.
        """
        if self.sliced is None:
            return rows
        num_partitions = compute_num_partitions(rows.sparkSession, self.skew.heavy_rows)
        return rows.repartition(num_partitions, self.key, self.order[0])

    def rows(self) -> DataFrame:
        if self.sliced is None:
            return self.ordinary
        return self.ordinary.unionByName(self.sliced.drop(_SLICE))

    def _with_local_columns(self, templates: Mapping[str, str]) -> "Timeline":
        """Add columns from SQL templates whose `{window}` can be evaluated within one slice."""
        order_by = ", ".join(f"{column} NULLS LAST" for column in self.order)

        def make_transform(partition_by: str) -> Callable[[DataFrame], DataFrame]:
            window = f"(PARTITION BY {partition_by} ORDER BY {order_by})"
            columns = alias_expressions(
                {name: sql.format(window=window) for name, sql in templates.items()}
            )
            return lambda df: df.select("*", *columns)

        return self._apply(
            make_transform(self.key), make_transform(f"{_SLICE}, {self.key}")
        )

    def _apply(self, unskewed_func: Callable, skewed_func: Callable) -> "Timeline":
        sliced = None if self.sliced is None else skewed_func(self.sliced)
        return replace(self, ordinary=unskewed_func(self.ordinary), sliced=sliced)


def _repartition_unskewed(
    ordinary: DataFrame, skew: SkewProfile, keys_df: DataFrame | None
) -> DataFrame:
    """Repartition non-skewed events by key. A semi-join on a large `keys_df` reuses the shuffle."""
    spark = ordinary.sparkSession
    key = skew.key
    row_count = skew.rows - skew.heavy_rows
    # A join would reshuffle the events if they had fewer partitions than the session's setting.
    num_partitions = max(
        compute_num_partitions(spark, row_count), get_shuffle_partitions(spark)
    )
    partition_args = (
        [num_partitions, key] if row_count > get_rows_per_task(spark) else [key]
    )
    if keys_df is None:
        return ordinary.repartition(*partition_args)
    if keys_df.count() <= MAX_BROADCAST_KEYS:
        return ordinary.join(broadcast(keys_df), key, "left_semi").repartition(
            *partition_args
        )
    partitioned_keys = keys_df.repartition(*partition_args).hint("shuffle_hash")
    return ordinary.repartition(*partition_args).join(
        partitioned_keys, key, "left_semi"
    )


def _slice(heavy: DataFrame, skew: SkewProfile, time: str) -> DataFrame:
    """Repartition skewed events by time slice and key, deduplicating first if `skew.has_pile`."""
    if skew.has_pile:
        heavy = heavy.distinct()
    # A non-nullable slice column gets no inferred filters, so all passes reuse the same shuffle.
    slice_start = coalesce(skew.slice_start(time), lit(0))
    num_partitions = compute_num_partitions(heavy.sparkSession, skew.heavy_rows)
    return heavy.withColumn(_SLICE, slice_start).repartition(
        num_partitions, _SLICE, skew.key
    )


def _presort(events: DataFrame, key: str, time: str) -> DataFrame:
    """Cluster events by key in approximate time order, using a single 64-bit sort key.

    This runs as a radix sort and eliminates nearly all full-key comparisons from the exact window
    sort, so the two together are faster than the exact sort alone.
    """
    sort_key = (
        f"shiftleft(bigint(hash({key})), 32) | (unix_seconds({time}) & {2**32 - 1})"
    )
    return events.sortWithinPartitions(expr(sort_key))
