"""Engagement study report: box plot statistics and one summary row per hypothesis test."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from saleclock.operators.quantiles import QUARTILES, box_stats
from saleclock.operators.reshape import union_all, union_with_label
from saleclock.plans.exploration.catalog import with_categories
from saleclock.plans.exploration.first_sales import (
    FIRST_SALES_TABLE,
    find_first_sales,
    store_first_sales,
)
from saleclock.plans.research.day_one import compare_day_one_peaks, day_one_sample
from saleclock.plans.research.pricing import (
    compare_tier_pairs,
    compare_tiers,
    build_priced_games,
    build_tier_sample,
)
from saleclock.plans.research.releases import (
    compare_flags_with_tiers,
    compare_months,
    describe_monthly_peaks,
)
from saleclock.plans.research.tags import rank_tags_by_peak
from saleclock.scratch import materialize
from saleclock.session import run_concurrently
from saleclock.sources.warehouse import open_warehouse, read_tables

REPORT_COLUMNS = (
    "test_name",
    "games",
    "statistic",
    "df1",
    "df2",
    "p_value",
    "effect_size",
)
# Expressions that map each test type's output to the report columns after `test_name`.
_F_TEST_EXPRS = (
    "games",
    "f_statistic",
    "df_between",
    "double(df_within)",
    "p_value",
    "eta_squared",
)
_CHI_SQUARE_TEST_EXPRS = ("games", "chi_square", "df", "NULL", "p_value", "cramers_v")
_T_TEST_EXPRS = (
    "day_one_games + other_games",
    "t_statistic",
    "df",
    "NULL",
    "p_value",
    "peak_ratio",
)


def compute_peak_boxplots(
    game_info: DataFrame, first_sales: DataFrame, tier_sample: DataFrame
) -> DataFrame:
    """Compute box plot statistics for each group in the three peak player count comparisons."""

    def select_sample(games: DataFrame, group_col: str, value_col: str) -> DataFrame:
        return games.selectExpr(
            f"string({group_col}) AS group_label", f"double({value_col}) AS value"
        )

    samples = {
        "release_month": select_sample(
            with_categories(game_info), "release_month", "peak_player_count"
        ),
        "day_one_sale": select_sample(
            day_one_sample(first_sales), "day_one_sale", "log_peak"
        ),
        "price_tier": select_sample(tier_sample, "price_tier", "log_peak"),
    }
    group_keys = ["comparison", "group_label"]
    stats = box_stats(union_with_label("comparison", samples), group_keys, "value")
    outliers = "outliers_low + outliers_high AS outliers"
    return stats.selectExpr(
        *group_keys, "n", *QUARTILES, "whisker_low", "whisker_high", outliers
    )


def run_hypothesis_tests(
    game_info: DataFrame, first_sales: DataFrame, tier_sample: DataFrame
) -> DataFrame:
    """Run the six tests and return `REPORT_COLUMNS`, with no multiple-comparison correction."""

    def to_report_rows(
        name_expr: str, result: DataFrame, stat_exprs: tuple[str, ...]
    ) -> DataFrame:
        return result.selectExpr(name_expr, *stat_exprs).toDF(*REPORT_COLUMNS)

    flag_tests = compare_flags_with_tiers(game_info).where("test_name <> 'mature'")
    return union_all(
        [
            to_report_rows("'release_month'", compare_months(game_info), _F_TEST_EXPRS),
            to_report_rows("test_name", flag_tests, _CHI_SQUARE_TEST_EXPRS),
            to_report_rows(
                "'day_one_sale'", compare_day_one_peaks(first_sales), _T_TEST_EXPRS
            ),
            to_report_rows("'price_tier'", compare_tiers(tier_sample), _F_TEST_EXPRS),
        ]
    )


def peak_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return box plot statistics: peaks by release month, log peaks by day-one sale and by tier."""
    history, game_info = read_tables(spark, data_dir, "game_history", "game_info")
    tier_sample = build_tier_sample(build_priced_games(history, game_info))
    return compute_peak_boxplots(
        game_info, find_first_sales(history, game_info), tier_sample
    )


def engagement_research_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the hypothesis tests on peak player counts and review scores, returning one row per test.

    Reuses the stored first-sales table, building it if it does not exist. Writes the test results,
    monthly peaks, pairwise price tier comparisons and tag ranking to the warehouse.
    """
    warehouse = open_warehouse(spark, data_dir, out_dir)
    game_info, game_tags, history = warehouse.read_all(
        "game_info", "game_tags", "game_history"
    )
    first_sales, tier_sample = run_concurrently(
        spark,
        lambda: (
            warehouse.read(FIRST_SALES_TABLE)
            if warehouse.has(FIRST_SALES_TABLE)
            else store_first_sales(warehouse)
        ),
        lambda: materialize(build_tier_sample(build_priced_games(history, game_info))),
    )
    outputs = {
        "engagement_tests": run_hypothesis_tests(game_info, first_sales, tier_sample),
        "peak_by_release_month": describe_monthly_peaks(game_info),
        "price_tier_pairwise_tests": compare_tier_pairs(tier_sample),
        "top_tags_by_median_peak": rank_tags_by_peak(game_tags, game_info),
    }
    test_results, *_ = run_concurrently(
        spark, *[partial(warehouse.replace, *entry) for entry in outputs.items()]
    )
    return test_results
