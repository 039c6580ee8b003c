"""Derive price records, sale episodes and each game's time to first discount from price history."""

from saleclock.plans.lifecycle.ageing import discount_depth_by_age
from saleclock.plans.lifecycle.dimension import game_dimension
from saleclock.plans.lifecycle.durations import (
    daily_games_on_sale,
    time_weighted_prices,
)
from saleclock.plans.lifecycle.episodes import discount_episodes, discount_records
from saleclock.plans.lifecycle.publish import (
    build_analysis_tables,
    validate_analysis_tables,
)
from saleclock.plans.lifecycle.records import price_records, regular_price_changes
from saleclock.plans.lifecycle.summary import game_discount_summary, game_price_coverage

__all__ = [
    "build_analysis_tables",
    "daily_games_on_sale",
    "discount_depth_by_age",
    "discount_episodes",
    "discount_records",
    "game_dimension",
    "game_discount_summary",
    "game_price_coverage",
    "price_records",
    "regular_price_changes",
    "time_weighted_prices",
    "validate_analysis_tables",
]
