"""Analyze the timing and depth of games' first discounts from price logs with Apache Spark."""

__version__ = "0.1.0"
