"""Batch jobs as DataFrame transformations: loads, data quality checks, reports and analyses."""
