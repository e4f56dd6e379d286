"""Spark pipelines that derive rentals, returns, statistics and forecasts from bike-share snapshots."""

__version__ = "0.1.0"
