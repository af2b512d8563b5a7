"""Hospital capacity and quality data on Spark: ingestion, data quality checks, reports and streaming tables."""

__version__ = "0.1.0"
