"""A common quarantine schema for the rows that jobs reject."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tidemark.functions.sql import quoted, struct


def to_quarantine_records(
    df: DataFrame, stage: str, reason_sql: str, fields: Sequence[str]
) -> DataFrame:
    """Convert rows to quarantine records with the rejecting `stage`, the reason, and the row's `fields` as JSON."""
    record_sql = f"to_json({struct(fields)}, map('timeZone', 'UTC'))"
    return df.selectExpr(
        f"{quoted(stage)} AS stage",
        f"{reason_sql} AS reason",
        f"{record_sql} AS record",
    )
