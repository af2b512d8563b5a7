"""Readers and writers for table folders, the warehouse, CSV files and relational databases."""
