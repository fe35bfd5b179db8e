"""Batch jobs that compose operators, write warehouse tables and report metrics.

Every job is idempotent: rerunning it after an interrupted or successful run produces the same tables.
"""
