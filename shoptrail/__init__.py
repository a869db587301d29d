"""Clickstream and ad-click analytics for a web shop, built on PySpark."""

__version__ = "0.1.0"
