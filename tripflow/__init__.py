"""Incremental origin-destination analytics for taxi trips, built on PySpark."""

__version__ = "0.2.0"
