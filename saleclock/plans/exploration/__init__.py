"""Exploratory profiles and distributions that provide the source table for each chart."""

from saleclock.plans.exploration.catalog import (
    catalog_crosstabs,
    catalog_histograms,
    early_access_by_year,
    release_seasonality,
)
from saleclock.plans.exploration.estimates import (
    approx_games_on_sale,
    approx_price_quantiles,
)
from saleclock.plans.exploration.first_sales import (
    backfill_early_access,
    build_first_sale_table,
    engagement_by_sale_bin,
    first_sale_by_score,
    first_sale_histogram,
    first_sale_spread,
    first_year_sales_by_score,
    price_anomalies,
)
from saleclock.plans.exploration.profiles import (
    column_profile,
    correlation_matrix,
    numeric_summary,
    text_summary,
    timestamp_summary,
    value_frequencies,
)
from saleclock.plans.exploration.report import exploration_report
from saleclock.plans.exploration.sales import (
    discount_depth_histograms,
    discount_range_per_game,
    price_box_stats,
    price_outliers,
    sale_seasonality,
)
from saleclock.plans.exploration.tags import top_tags, top_tags_per_review_tier

__all__ = [
    "approx_games_on_sale",
    "approx_price_quantiles",
    "backfill_early_access",
    "build_first_sale_table",
    "catalog_crosstabs",
    "catalog_histograms",
    "column_profile",
    "correlation_matrix",
    "discount_depth_histograms",
    "discount_range_per_game",
    "early_access_by_year",
    "engagement_by_sale_bin",
    "exploration_report",
    "first_sale_by_score",
    "first_sale_histogram",
    "first_sale_spread",
    "first_year_sales_by_score",
    "numeric_summary",
    "price_anomalies",
    "price_box_stats",
    "price_outliers",
    "release_seasonality",
    "sale_seasonality",
    "text_summary",
    "timestamp_summary",
    "top_tags",
    "top_tags_per_review_tier",
    "value_frequencies",
]
