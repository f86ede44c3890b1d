"""Indicator panel analytics on Spark: from landed statistical responses to models and chart tables."""

__version__ = "0.2.0"
