"""Build the two analysis tables using the write-audit-publish pattern."""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from saleclock.errors import FailedChecksError
from saleclock.operators.keys import require_unique
from saleclock.operators.reshape import union_all
from saleclock.operators.timeline import Timeline
from saleclock.plans.lifecycle.checks import check_games, check_records, tally_records
from saleclock.plans.lifecycle.dimension import (
    DIMENSION_COLUMNS,
    build_game_dimension,
    get_release_dates,
    with_tags,
)
from saleclock.plans.lifecycle.episodes import list_discount_records
from saleclock.plans.lifecycle.records import list_price_records, build_price_timeline
from saleclock.plans.lifecycle.summary import (
    COVERAGE_COLUMNS,
    SUMMARY_COLUMNS,
    build_game_summary,
    aggregate_game_activity,
)
from saleclock.scratch import materialize
from saleclock.session import run_concurrently
from saleclock.sources.warehouse import Warehouse, open_warehouse, read_tables

log = logging.getLogger(__name__)

CORE_TABLES = ("game_list", "game_info", "game_tags", "game_history")
DIMENSION_TABLE = "dim_game"
SUMMARY_TABLE = "game_discount_summary"
REPORT_TABLE = "quality_report"


def tallied_activity(timeline: Timeline, game_info: DataFrame) -> DataFrame:
    """Compute per-game activity metrics and validation counts with one price history shuffle."""
    release_dates = get_release_dates(game_info)
    validation_counts = union_all(
        tally_records(
            part.by_instant(list_price_records(part, release_dates)),
            list_discount_records(part, release_dates),
        )
        for part in timeline.parts()
    )
    return aggregate_game_activity(timeline, game_info).join(
        validation_counts, "game_id", "full"
    )


@dataclass(frozen=True)
class Build:
    """The output tables of a build, which are published only if `failures` is empty."""

    dimension: DataFrame
    summary: DataFrame
    report: DataFrame
    failures: dict[str, int]

    def require_published(self) -> "Build":
        if self.failures:
            raise FailedChecksError(
                f"The analysis tables were not replaced: {self.failures}"
            )
        return self


@dataclass(frozen=True, eq=False)
class Analysis:
    """Shared inputs for the tables, checks and report, all smaller than the price history."""

    games: DataFrame
    activity: DataFrame
    cutoff: Column
    source_rows: int

    @classmethod
    def of(
        cls, game_list: DataFrame, game_info: DataFrame, history: DataFrame
    ) -> "Analysis":
        timeline = build_price_timeline(history)
        activity = materialize(tallied_activity(timeline, game_info))
        return cls(
            build_game_dimension(game_list, game_info),
            activity,
            timeline.end,
            timeline.skew.rows,
        )

    def assessed_games(self) -> DataFrame:
        return build_game_summary(self.games, self.activity, self.cutoff)

    def checks(self, dimension: DataFrame, summary: DataFrame) -> DataFrame:
        return check_games(dimension, summary).unionByName(
            check_records(dimension, self.activity)
        )

    def failures(self, dimension: DataFrame, summary: DataFrame) -> dict[str, int]:
        """Return the violation count for each failed check."""
        checks = self.checks(dimension, summary).collect()
        return {
            check.check_name: check.violations for check in checks if not check.passed
        }

    def report(self, summary: DataFrame, published: bool) -> DataFrame:
        """Build the one-row quality report. Record counts include unlisted games."""
        flags = summary.select("game_id", "discount_timing_eligible", "right_censored")
        return flags.unionByName(
            self.activity.drop("game_id"), allowMissingColumns=True
        ).agg(
            expr("count(game_id) AS resolved_games"),
            expr(f"{self.source_rows}L AS source_price_records"),
            expr("coalesce(sum(price_record_count), 0) AS distinct_price_records"),
            expr("coalesce(sum(valid_discounts), 0) AS valid_discount_records"),
            expr(
                "coalesce(sum(invalid_price_record_count), 0) AS invalid_price_records"
            ),
            expr("count_if(discount_timing_eligible) AS eligible_games"),
            expr("count_if(right_censored) AS censored_games"),
            self.cutoff.alias("cutoff"),
            lit(published).alias("published"),
        )

    def publish(self, warehouse: Warehouse) -> Build:
        """Stage the dimension, summary and report tables, and publish them if all checks pass."""
        game_info, game_tags = warehouse.read_all("game_info", "game_tags")
        games = self.assessed_games()
        tagged_games = with_tags(games, game_tags).select(
            *DIMENSION_COLUMNS, *COVERAGE_COLUMNS
        )
        _, dimension, summary = run_concurrently(
            warehouse.spark,
            lambda: require_unique("game_id", game_info=game_info),
            lambda: warehouse.draft(DIMENSION_TABLE, tagged_games),
            lambda: warehouse.draft(SUMMARY_TABLE, games.select(*SUMMARY_COLUMNS)),
        )
        failures = self.failures(dimension.rows, summary.rows)
        report = warehouse.draft(
            REPORT_TABLE, self.report(summary.rows, published=not failures)
        )
        if failures:
            log.error("Not publishing to %s. Violations: %s", warehouse.root, failures)
        else:
            for draft in (dimension, summary, report):
                draft.publish()
        return Build(dimension.rows, summary.rows, report.rows, failures)


def publish_analysis_tables(warehouse: Warehouse) -> Build:
    """Build the analysis tables from the core tables, and publish them if all checks pass."""
    game_list, game_info, _, history = warehouse.read_all(*CORE_TABLES)
    return Analysis.of(game_list, game_info, history).publish(warehouse)


def build_analysis_tables(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build, validate and publish the game dimension and the discount summary.

    Returns the one-row quality report. If a check fails, `published` is false and the existing
    tables and report in `out_dir` are left unchanged.
    """
    return publish_analysis_tables(open_warehouse(spark, data_dir, out_dir)).report


def validate_analysis_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the violation count for each pre-publish data quality check, without publishing."""
    analysis = Analysis.of(
        *read_tables(spark, data_dir, "game_list", "game_info", "game_history")
    )
    return analysis.checks(analysis.games, analysis.assessed_games())
