"""Rare-event analytics for card payments on Spark: profile, train, compare, score, explain and monitor."""

__version__ = "0.1.0"
