"""Barograph: a weather data warehouse on Apache Spark.

Readings are ingested from a weather service through a message topic into an append-only staging
table, then cleaned into hourly and daily fact tables for reports, quality checks and forecasts.
"""

__version__ = "0.1.0"
