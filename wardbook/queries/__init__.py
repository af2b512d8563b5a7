"""Ready-made queries. Each takes a session and a folder of tables, and returns a DataFrame.

The folder is a warehouse or holds ``<table>.parquet`` data sets; it is only ever read. A query
that loads or publishes works in a temporary folder, and returns what it reads back from there.

Where SQL can state a query's result, ``sql/<query>.sql`` does so independently, for DuckDB.
"""
