"""Holdfast: customer-retention analytics on Spark, from CSV exports to scores, reports and alerts."""

__version__ = "0.1.0"
