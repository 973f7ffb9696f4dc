"""Predefined queries. Each takes a SparkSession and a data directory, and returns a DataFrame.

The data directory holds the tables in `schemas.INPUT_TABLES` and is treated as read-only. Queries that write
data use a new scratch warehouse layered on top of it. Each module has a matching NAME_sql.py with independent
reference implementations in DuckDB SQL; the tests compare the two.
"""

from datetime import datetime, timezone

from tidemark.plans.run import Run

# Queries use a fixed timestamp so that their results are reproducible. Pass a different run to change the date.
DEFAULT_RUN = Run(datetime(2026, 1, 15, 12, tzinfo=timezone.utc))
