"""Streaming quality reports, one per collection run, covering the log as of that run.

Each run lands as a directory of any number of files, followed by one small marker file. The
stream reads the markers, so it never ingests a partial run.

The report and checks need only per-game counts, min/max values and flags. Aggregates of a run's
new records are merged into the stored ones, so no game's history is sorted again. Stored records
are read once per run to detect both duplicates and timestamp conflicts among the run's rows.
"""

from contextlib import ExitStack

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, unix_micros

from saleclock.functions import all_not_null
from saleclock.functions.times import timestamp_literal
from saleclock.operators.reshape import compute_num_partitions, union_with_label
from saleclock.operators.skew import SkewProfile, measure_skew
from saleclock.plans.lifecycle.dimension import build_game_dimension
from saleclock.plans.lifecycle.publish import Analysis, tallied_activity
from saleclock.plans.lifecycle.records import (
    RECORD_SCHEMA,
    prices_in_dollars,
    build_record_timeline,
    to_records,
)
from saleclock.scratch import caching, materialize
from saleclock.session import run_concurrently
from saleclock.sources import filesystem
from saleclock.sources.incremental import AppendTable
from saleclock.sources.schemas import PARQUET_TABLES
from saleclock.sources.warehouse import Warehouse, open_warehouse
from saleclock.streaming.follower import BYTES_PER_BATCH, Follower, price_events

_ACTIVITY_TABLE = "run_activity"
_REPORT_SCHEMA = (
    "fetched_at timestamp, delivered_rows bigint, new_records bigint, late_records bigint,"
    " distinct_price_records bigint, valid_discount_records bigint, invalid_price_records bigint,"
    " eligible_games bigint, censored_games bigint, cutoff timestamp, checks_passed boolean"
)
# Aggregates that merge a game's metrics across runs. The checks only test whether any duplicate
# rows exist, so max is enough for repeated_rows.
_MERGE_AGGREGATES = {
    "first_price_observed_at": F.min,
    "last_observed_at": F.max,
    "first_discount_at": F.min,
    "has_ambiguous_price_history": F.max,
    "price_record_count": F.sum,
    "invalid_price_record_count": F.sum,
    "price_rows": F.sum,
    "repeated_rows": F.max,
    "valid_discounts": F.sum,
    "discount_rows": F.sum,
    "rows_in_range": F.sum,
}
# Weight for partition sizing: each game row goes through several joins and aggregates in one task.
_ROWS_PER_GAME = 5


class RunReports(Follower):
    """Maintains one report per run, along with the underlying records and per-game activity."""

    name = "run_reports"
    feed = "game_history"

    def __init__(self, tables: Warehouse):
        super().__init__(tables)
        self.records = price_events(tables, "run_records", RECORD_SCHEMA)
        self.reports = AppendTable(tables.commits(self.name), _REPORT_SCHEMA)
        self.notices = tables.path("run_notices")
        self._games: tuple[DataFrame, int] | None = None
        self._cached_games = ExitStack()

    def prepare(self):
        """Land all runs newer than the last landed run in one pass, then write their markers."""
        self._games = None
        self._cached_games.close()
        spark = self.tables.spark
        commits = self.tables.commits("run_deliveries")
        new_df = self.tables.read(self.feed).withColumn(
            "run", unix_micros("fetched_at")
        )
        if landed_runs := self._deliveries():
            new_df = new_df.where(
                col("fetched_at") > timestamp_literal(max(landed_runs))
            )
        if not new_df.isEmpty():
            commit = commits.begin(commits.next_number(), full=False)
            new_df.write.partitionBy("run").parquet(commit.folder)
            commits.finish(commit)

        filesystem.touch(spark, f"{self.notices}/_STARTED")
        existing_markers = filesystem.list_child_names(spark, self.notices)
        for run_id in map(str, self._deliveries()):
            if run_id not in existing_markers:
                filesystem.write_text(spark, f"{self.notices}/{run_id}", run_id)

    def source(self, bytes_per_batch):
        return self.tables.spark.readStream.option("maxFilesPerTrigger", 1).text(
            self.notices
        )

    def apply(self, rows, batch):
        """Ingest the marker's run after any older pending runs, as markers can be out of order."""
        marker_run_id = int(rows.first().value)
        num_committed = self.tables.commits(_ACTIVITY_TABLE).next_number()
        for number, (run_id, run_dir) in enumerate(self._deliveries().items()):
            if number >= num_committed and run_id <= marker_run_id:
                self._take_in(number, run_id, run_dir)

    def result(self):
        return self.reports.read()

    def catch_up(self, bytes_per_batch=BYTES_PER_BATCH):
        with self._cached_games:
            return super().catch_up(bytes_per_batch)

    def _deliveries(self) -> dict[int, str]:
        """Map each landed run's start time in epoch microseconds to its directory, oldest first."""
        run_dirs = {
            int(name.removeprefix("run=")): f"{commit.folder}/{name}"
            for commit in self.tables.commits("run_deliveries").current()
            for name in filesystem.list_child_names(self.tables.spark, commit.folder)
            if name.startswith("run=")
        }
        return dict(sorted(run_dirs.items()))

    def _described_games(self) -> tuple[DataFrame, int]:
        """Return the cached game dimension and its partition count, built once per stream start."""
        if self._games is None:
            games = build_game_dimension(
                *self.tables.read_all("game_list", "game_info")
            )
            dim_df = materialize(
                games.select("game_id", "is_game", "reported_release_date")
            )
            num_partitions = compute_num_partitions(
                self.tables.spark, _ROWS_PER_GAME * dim_df.count()
            )
            cache = self._cached_games.enter_context(caching())
            self._games = (
                cache(dim_df.repartition(num_partitions, "game_id")),
                num_partitions,
            )
        return self._games

    def _take_in(self, number: int, run_id: int, run_dir: str) -> None:
        """Merge the run's new records into the activity table, whose commit completes the run."""
        tables, spark = self.tables, self.tables.spark
        delivered_df = spark.read.schema(PARQUET_TABLES[self.feed]).parquet(run_dir)
        records = to_records(delivered_df)
        games, num_partitions = self._described_games()

        # The per-game tables are co-partitioned, so joins and checks need no shuffle.
        with caching() as cache:
            is_retry = self.records.has_batch(number)
            existing_df = cache(self.records.read_at(records)) if number else None
            new_df, skew = self._store_new(records, number, existing_df)
            new_activity, (prior_activity, late_df) = run_concurrently(
                spark,
                lambda: tallied_activity(
                    build_record_timeline(new_df, skew=skew), tables.read("game_info")
                ),
                lambda: (
                    self._look_back(new_df, existing_df, is_retry)
                    if number
                    else (None, new_df.limit(0))
                ),
            )
            partials = new_activity.select("game_id", *_MERGE_AGGREGATES)
            if prior_activity is not None:
                partials = partials.unionByName(
                    prior_activity.select(*partials.columns)
                )
            agg_exprs = [
                agg_fn(name).alias(name) for name, agg_fn in _MERGE_AGGREGATES.items()
            ]
            merged_df = (
                partials.repartition(num_partitions, "game_id")
                .groupBy("game_id")
                .agg(*agg_exprs)
            )
            draft = tables.draft(_ACTIVITY_TABLE, merged_df)
            activity = cache(draft.rows.repartition(num_partitions, "game_id"))

            totals = _compute_totals(
                activity, delivered=delivered_df, new=new_df, late=late_df
            )
            analysis = Analysis(
                games, activity, timestamp_literal(totals.end_micros), totals.delivered
            )
            summary = analysis.assessed_games()
            report = analysis.report(
                summary, published=not analysis.failures(games, summary)
            )
            run_metrics = {
                "fetched_at": timestamp_literal(run_id),
                "delivered_rows": col("source_price_records"),
                "new_records": lit(totals.new),
                "late_records": lit(totals.late),
                "checks_passed": col("published"),
            }
            self.reports.append(report.withColumns(run_metrics), number)
        draft.publish()

    def _store_new(
        self, records: DataFrame, number: int, held: DataFrame | None
    ) -> tuple[DataFrame, SkewProfile | None]:
        """Store the run's new records and return them with a reusable skew profile, if any."""
        if self.records.has_batch(number):
            return self.records.append_new(records, number), None
        key_cols = ("game_id", "observed_at")
        combined_df = records if held is None else records.unionByName(held)
        skew = measure_skew(combined_df.where(all_not_null(*key_cols)), *key_cols)
        new_df = self.records.append_new(records, number, held, skew)
        # A game that is skewed only by duplicates needs no slicing after deduplication.
        skew_may_be_stale = skew.has_pile or (skew.heavy_keys and held is not None)
        return new_df, None if skew_may_be_stale else skew

    def _look_back(
        self, new: DataFrame, held: DataFrame, is_retry: bool
    ) -> tuple[DataFrame, DataFrame]:
        """Return the stored activity plus new timestamp conflicts, and the late-arriving records.

        If `is_retry`, the new records were stored before the interruption and are already in `held`.
        """
        prior_activity = self.tables.read(_ACTIVITY_TABLE)
        joined_df = new.join(
            prior_activity.select("game_id", "last_observed_at"), "game_id"
        )
        overlap_df = materialize(joined_df.where("observed_at <= last_observed_at"))
        conflicts = _find_timestamp_conflicts(
            held if is_retry else held.unionByName(overlap_df.select(*held.columns))
        )
        late_df = overlap_df.where("observed_at < last_observed_at")
        return prior_activity.unionByName(conflicts, allowMissingColumns=True), late_df


def _compute_totals(activity: DataFrame, **tables: DataFrame) -> Row:
    """Compute each table's row count and the activity's `end_micros` in a single aggregation."""
    labels = union_with_label(
        "name", {name: df.select() for name, df in tables.items()}
    )
    combined_df = labels.unionByName(
        activity.select("last_observed_at"), allowMissingColumns=True
    )
    count_exprs = [f"count_if(name = '{name}') AS {name}" for name in tables]
    return combined_df.selectExpr(
        *count_exprs, "unix_micros(max(last_observed_at)) AS end_micros"
    ).first()


def _find_timestamp_conflicts(records: DataFrame) -> DataFrame:
    """Return one row per game and timestamp with multiple records, to catch cross-run conflicts."""
    return (
        records.where(all_not_null("game_id", "observed_at"))
        .groupBy("game_id", "observed_at", *prices_in_dollars(), "discount_pct")
        .agg(count("*").alias("n"))
        .groupBy("game_id", "observed_at")
        .agg(
            expr("sum(n) > 1 AS has_ambiguous_price_history"),
            expr("sum(n) FILTER (WHERE n > 1) AS repeated_rows"),
        )
        .where("has_ambiguous_price_history")
    )


def stream_run_reports(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Record each collection run's ingestion counts and the quality report as of that run.

    Each run is reported once, so the log should contain only completed runs. Failed checks are
    recorded without stopping the stream.
    """
    return RunReports(open_warehouse(spark, data_dir, out_dir)).catch_up()
