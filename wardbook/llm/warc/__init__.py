"""Spark data source and writer job for web archives (WARC, ISO 28500)."""
