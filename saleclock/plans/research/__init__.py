"""Statistical tests and models for peak player counts, reviews and early discounts."""

from saleclock.plans.research.day_one import day_one_peak_interval, day_one_sale_test
from saleclock.plans.research.forecast import early_discount_classifier
from saleclock.plans.research.pricing import (
    game_price_tiers,
    peak_regression,
    price_tier_anova,
    price_tier_pairwise_tests,
    price_tier_rank_test,
    top_price_histogram,
)
from saleclock.plans.research.releases import (
    early_access_tiers_since_2013,
    peak_by_release_month,
    release_month_anova,
    review_tier_independence,
)
from saleclock.plans.research.report import engagement_research_report, peak_box_stats
from saleclock.plans.research.seasons import seasonal_sale_clusters
from saleclock.plans.research.tags import tag_pair_engagement, top_tags_by_median_peak
from saleclock.plans.research.timing import (
    first_discount_hazard_model,
    first_discount_survival,
    timing_success_correlation,
)

__all__ = [
    "day_one_peak_interval",
    "day_one_sale_test",
    "early_access_tiers_since_2013",
    "early_discount_classifier",
    "engagement_research_report",
    "first_discount_hazard_model",
    "first_discount_survival",
    "game_price_tiers",
    "peak_box_stats",
    "peak_by_release_month",
    "peak_regression",
    "price_tier_anova",
    "price_tier_pairwise_tests",
    "price_tier_rank_test",
    "release_month_anova",
    "review_tier_independence",
    "seasonal_sale_clusters",
    "tag_pair_engagement",
    "timing_success_correlation",
    "top_price_histogram",
    "top_tags_by_median_peak",
]
