"""Reporting buckets for review scores, prices and time to first discount."""

from dataclasses import dataclass
from math import inf
from typing import Literal

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, when

from saleclock.functions import ColumnOrName, as_column


@dataclass(frozen=True)
class Buckets:
    """Contiguous buckets, where `labels[i]` names the interval from `edges[i]` to `edges[i + 1]`.

    Null and out-of-range values map to null.
    """

    labels: tuple[str, ...]
    edges: tuple[float, ...]
    closed: Literal["left", "right"] = "right"

    def label(self, value: ColumnOrName) -> Column:
        return self._choose(as_column(value), self.labels)

    def number(self, value: ColumnOrName) -> Column:
        """Return the 1-based index of the value's bucket."""
        return self._choose(as_column(value), tuple(range(1, len(self.labels) + 1)))

    def numbered_labels(self) -> list[tuple[int, str]]:
        return list(enumerate(self.labels, start=1))

    def _choose(self, value: Column, results: tuple) -> Column:
        def within_upper_bound(edge: float) -> Column:
            return value <= edge if self.closed == "right" else value < edge

        case_expr = when(within_upper_bound(self.edges[0]), None)
        for edge, result in zip(self.edges[1:], results, strict=True):
            case_expr = case_expr.when(within_upper_bound(edge), result)
        return case_expr


# Percentage of positive reviews.
REVIEW_TIERS = Buckets(
    ("Terrible", "Poor", "Mixed", "Good", "Excellent"), (-inf, 29, 49, 69, 84, inf)
)
# Launch price in dollars, used by the dashboard filter.
PRICE_BANDS = Buckets(
    ("Under $10", "$10–19.99", "$20–29.99", "$30–59.99", "$60+"),
    (0, 10, 20, 30, 60, inf),
    "left",
)
# Highest regular price of a paid game in dollars, used by the engagement study.
PAID_TIERS = Buckets(
    ("under 5", "$5-10", "$10-20", "$20-30", "$30+"), (-inf, 5, 10, 20, 30, inf)
)
# Days to the first discount, used by the dashboard.
TIMINGS = Buckets(
    ("0–30", "31–90", "91–180", "181–365", "366+"), (-1, 30, 90, 180, 365, inf)
)
# Days to the first sale within the first year, used by the exploratory analysis.
SALE_BINS = Buckets(
    ("0-7", "8-30", "31-90", "91-150", "150+"), (0, 7, 30, 90, 150, 365)
)


def review_tier(score: ColumnOrName) -> Column:
    return coalesce(REVIEW_TIERS.label(score), lit("Unknown"))


def price_tier(dollars: ColumnOrName) -> Column:
    return when(as_column(dollars) == 0, "free").otherwise(PAID_TIERS.label(dollars))
