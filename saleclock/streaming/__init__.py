"""Structured Streaming jobs that incrementally update tables from the landing folders.

Each `stream_*` function processes all available data and returns the result; rerun it with the same
`out_dir` to resume. To run continuously, call `start(every=...)` on the corresponding `Follower`.
"""

from saleclock.streaming.episodes import stream_discount_episodes
from saleclock.streaming.prices import (
    stream_current_prices,
    stream_daily_sale_counts,
    stream_first_discounts,
    stream_price_records,
)
from saleclock.streaming.runs import stream_run_reports

__all__ = [
    "stream_current_prices",
    "stream_daily_sale_counts",
    "stream_discount_episodes",
    "stream_first_discounts",
    "stream_price_records",
    "stream_run_reports",
]
