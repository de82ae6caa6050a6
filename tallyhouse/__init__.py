"""Tallyhouse: PySpark nightly ETL, data marts, data quality checks and run logging for an online shop."""

__version__ = "0.1.0"
