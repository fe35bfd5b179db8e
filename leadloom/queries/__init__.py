"""Predefined queries. Each takes a SparkSession and a directory of input tables, and returns a DataFrame.

Queries that write tables use a temporary warehouse and return the written rows. To persist the
tables, call the job in `leadloom.plans` or `leadloom.streaming` with your own warehouse.

Each module has a matching `*_sql` module with an independent DuckDB SQL implementation, which the
tests use as a reference.
"""
