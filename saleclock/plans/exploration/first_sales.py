"""The first reported sale of each game that has a release date.

Time to first sale is a rough, exploratory metric: it does not require a reliable price history and
may be negative. For timing analysis, use `days_to_first_discount` from the discount summary.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from saleclock.functions import null_as_false, all_not_null
from saleclock.functions.buckets import SALE_BINS, review_tier
from saleclock.functions.times import MICROS_PER_DAY, days_between, micros_between
from saleclock.operators.histograms import histograms
from saleclock.operators.quantiles import box_stats, describe
from saleclock.operators.reshape import (
    explode_cases,
    fill_missing_groups,
    create_literal_df,
)
from saleclock.plans.exploration.sales import sale_rows
from saleclock.scratch import materialize
from saleclock.sources.warehouse import (
    Warehouse,
    open_warehouse,
    read_table,
    read_tables,
)

FIRST_SALES_TABLE = "first_sales"
WAIT_BINS = 100
FIRST_YEAR_DAYS = 365
# A few blockbusters above this peak player count would dominate every average.
BLOCKBUSTER_PEAK_THRESHOLD = 200_000

SUBSET_FILTERS = {
    "all": "true",
    "from_release": "first_sale_days >= 0",
    "first_year": f"first_sale_days BETWEEN 0 AND {FIRST_YEAR_DAYS}",
}
# Anomaly rules: rule name -> (column, SQL condition).
PRICE_RULES = {
    "percent_over_100": ("discount_pct", "> 100"),
    "deal_over_70": ("deal_price", "> 70"),
}
FIRST_SALE_RULES = {
    "sale_before_release": ("first_sale_days", "< 0"),
    "sale_after_first_year": ("first_sale_days", f"> {FIRST_YEAR_DAYS}"),
}


def find_first_sales(history: DataFrame, game_info: DataFrame) -> DataFrame:
    """Return the first sale of each game that has a release date and at least one sale."""
    dated_games = game_info.where(all_not_null("release_date"))
    return dated_games.join(_get_first_sale_times(history), "game_id").select(
        "game_id",
        "first_sale_at",
        "release_date",
        "steam_score",
        review_tier("steam_score").alias("review_tier"),
        "peak_player_count",
        days_between("release_date", "first_sale_at").alias("first_sale_days"),
    )


def bin_waits(first_sales: DataFrame) -> DataFrame:
    """Compute a histogram of days to first sale, excluding games on sale before release."""
    durations = first_sales.where(SUBSET_FILTERS["from_release"]).select(
        lit("wait").alias("measure"),
        micros_between("release_date", "first_sale_at").alias("value"),
    )
    histogram_df = histograms(durations, lit(WAIT_BINS), unit=MICROS_PER_DAY)
    return histogram_df.selectExpr("bin_number", "bin_low", "bin_high", "n AS games")


def describe_waits(first_sales: DataFrame) -> DataFrame:
    """Compute box plot statistics of days to first sale for each subset in `SUBSET_FILTERS`.

    Each subset is grouped by review tier, with an additional 'All' rollup.
    """
    subset_exprs = ", ".join(
        f"if({condition}, '{name}', NULL)" for name, condition in SUBSET_FILTERS.items()
    )
    durations = (
        first_sales.withColumn("subset", expr(f"explode(array({subset_exprs}))"))
        .withColumn("review_tier", expr("explode(array(review_tier, 'All'))"))
        .withColumn("wait", micros_between("release_date", "first_sale_at"))
    )
    return box_stats(
        durations, ["subset", "review_tier"], "wait", unit=MICROS_PER_DAY
    ).selectExpr(
        "subset",
        "review_tier",
        "n",
        "mean AS mean_days",
        "stddev AS stddev_days",
        "min_value AS min_days",
        "q1",
        "median",
        "q3",
        "max_value AS max_days",
        "whisker_low",
        "whisker_high",
        "outliers_low + outliers_high AS outliers",
    )


def grid_waits_by_score(first_sales: DataFrame) -> DataFrame:
    """Count games by review score and weeks from release to first sale, for a scatter plot."""
    return (
        first_sales.where(SUBSET_FILTERS["from_release"])
        .groupBy("review_tier", "steam_score", expr("int(first_sale_days / 7) AS week"))
        .agg(count("*").alias("games"))
    )


def grid_first_year_by_score(first_sales: DataFrame) -> DataFrame:
    """Count games by review score and whole days to first sale, up to exactly 365 days."""
    return (
        first_sales.where(SUBSET_FILTERS["first_year"])
        .groupBy("review_tier", "steam_score", expr("int(first_sale_days) AS day"))
        .agg(count("*").alias("games"))
    )


def compare_peaks_by_wait(first_sales: DataFrame) -> DataFrame:
    """Count all games per sale bin and summarize peak player counts of the non-blockbusters."""
    binned = first_sales.select(
        SALE_BINS.number("first_sale_days").alias("bin_number"), "peak_player_count"
    )
    binned = materialize(binned.where(all_not_null("bin_number")))
    game_counts = binned.groupBy("bin_number").agg(count("*").alias("games"))
    non_blockbusters = binned.where(
        col("peak_player_count") <= BLOCKBUSTER_PEAK_THRESHOLD
    )
    peak_stats = describe(
        non_blockbusters, ["bin_number"], "peak_player_count"
    ).selectExpr(
        "bin_number", "n AS capped_games", "mean AS mean_peak", "median AS median_peak"
    )
    bins = create_literal_df(
        first_sales.sparkSession,
        SALE_BINS.numbered_labels(),
        "bin_number int, sale_bin string",
    )
    return fill_missing_groups(
        bins,
        game_counts.join(peak_stats, "bin_number", "left"),
        ["games", "capped_games"],
    )


def detect_anomalies(history: DataFrame, first_sales: DataFrame) -> DataFrame:
    """Return one row per anomaly rule matched by each price record or first sale."""
    price_anomalies_df = _apply_rules(history, "observed_at", PRICE_RULES)
    return price_anomalies_df.unionByName(
        _apply_rules(first_sales, "first_sale_at", FIRST_SALE_RULES)
    )


def _apply_rules(
    df: DataFrame, time_col: str, rules: dict[str, tuple[str, str]]
) -> DataFrame:
    anomalies = df.where(
        " OR ".join(f"{column} {condition}" for column, condition in rules.values())
    )
    amounts = {
        name: expr(f"if({column} {condition}, double({column}), NULL)")
        for name, (column, condition) in rules.items()
    }
    return (
        anomalies.select(
            "game_id", time_col, explode_cases(amounts, "rule_name", "amount")
        )
        .where(all_not_null("amount"))
        .selectExpr("rule_name", "game_id", f"{time_col} AS event_at", "amount")
    )


def flag_early_access(history: DataFrame, game_info: DataFrame) -> DataFrame:
    """Return each game's original and backfilled early-access flag.

    The flag is set for games on sale before release. All other values, even nulls, are unchanged.
    """
    sold_before_release = null_as_false(col("first_sale_at") < col("release_date"))
    return game_info.join(_get_first_sale_times(history), "game_id", "left").select(
        "game_id",
        sold_before_release.alias("sold_before_release"),
        col("early_access").alias("early_access_before"),
        (sold_before_release | col("early_access")).alias("early_access"),
    )


def store_first_sales(warehouse: Warehouse) -> DataFrame:
    first_sales = find_first_sales(*warehouse.read_all("game_history", "game_info"))
    return warehouse.replace(FIRST_SALES_TABLE, first_sales)


def read_first_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return find_first_sales(*read_tables(spark, data_dir, "game_history", "game_info"))


def build_first_sale_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the first sale and its signed offset from release for each game with a release date."""
    return store_first_sales(open_warehouse(spark, data_dir, out_dir))


def first_sale_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of days from release to first sale."""
    return bin_waits(read_first_sales(spark, data_dir))


def first_sale_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize time to first sale, overall and by review tier, with and without extreme values."""
    return describe_waits(read_first_sales(spark, data_dir))


def first_sale_by_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count games by review score and the week after release in which they first went on sale."""
    return grid_waits_by_score(read_first_sales(spark, data_dir))


def first_year_sales_by_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count games by review score and day of first sale within the first year after release."""
    return grid_first_year_by_score(read_first_sales(spark, data_dir))


def engagement_by_sale_bin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize peak player counts by time from release to first sale."""
    return compare_peaks_by_wait(read_first_sales(spark, data_dir))


def price_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return anomalous price records and first sales, labeled by rule, for manual review."""
    history = read_table(spark, data_dir, "game_history")
    return detect_anomalies(history, read_first_sales(spark, data_dir))


def backfill_early_access(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each game's early-access flag, set to true if the game was on sale before release."""
    return flag_early_access(*read_tables(spark, data_dir, "game_history", "game_info"))


def _get_first_sale_times(history: DataFrame) -> DataFrame:
    return (
        sale_rows(history)
        .groupBy("game_id")
        .agg(F.min("observed_at").alias("first_sale_at"))
    )
