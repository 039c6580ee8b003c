"""Queries for a dashboard that benchmarks a discount plan against comparable games."""

from saleclock.plans.dashboard.facets import discount_timing_by_facet, facet_domains

__all__ = [
    "discount_timing_by_facet",
    "facet_domains",
]
