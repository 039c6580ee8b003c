"""Equal-width histograms with bin edges computed in exact arithmetic."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast

from saleclock.functions import all_not_null
from saleclock.scratch import materialize


def histograms(
    df: DataFrame, bin_count: Column, unit: int = 1, keep_empty: bool = True
) -> DataFrame:
    """Compute one histogram per `measure`, spanning its minimum to maximum integer `value`.

    `bin_count` may reference the columns `measure`, `low` and `high`. Bins include their lower
    edge, and the last bin also includes its upper edge. Edges are reported in multiples of `unit`,
    such as 100 for values in cents and edges in dollars; a single distinct value gets a range one
    unit wide. The per-measure ranges are broadcast, so the set of measures must be small and fixed.

    Returns measure, bin_number (one-based, same type as bin_count), bin_count, bin_low, bin_high
    and n.
    """
    counts = materialize(
        df.where(all_not_null("value")).groupBy("measure", "value").count()
    )
    # Scale by 2 so that a range padded around a single value also has integer bounds.
    ranges = (
        counts.groupBy("measure")
        .agg(F.min("value").alias("low"), F.max("value").alias("high"))
        .withColumn("bin_count", bin_count)
        .selectExpr(
            "measure",
            "bin_count",
            f"2 * CAST(low AS decimal(20)) - if(low = high, {unit}, 0) AS origin",
            f"2 * if(low = high, {unit}, CAST(high AS decimal(20)) - low) AS span",
        )
    )
    bin_index = "(2 * CAST(value AS decimal(20)) - origin) * bin_count DIV span"
    bins = counts.join(broadcast(ranges), "measure").selectExpr(
        *ranges.columns, f"least({bin_index} + 1, bin_count) AS bin_number", "count"
    )
    if keep_empty:
        all_bins = "explode(sequence(1L, bin_count)) AS bin_number"
        bins = bins.unionByName(ranges.selectExpr("*", all_bins, "0L AS count"))

    def edge_expr(edge_index: str) -> str:
        return f"double(origin * bin_count + span * {edge_index}) / (2D * {unit} * bin_count)"

    return (
        bins.groupBy(*ranges.columns, "bin_number")
        .agg(F.sum("count").alias("n"))
        .selectExpr(
            "measure",
            f"CAST(bin_number AS {dict(ranges.dtypes)['bin_count']}) AS bin_number",
            "bin_count",
            f"{edge_expr('(bin_number - 1)')} AS bin_low",
            f"{edge_expr('bin_number')} AS bin_high",
            "n",
        )
    )
