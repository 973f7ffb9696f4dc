"""*Points*: the common output schema of all parsers, regardless of input format.

A point is one published period and value, alongside the metadata columns of its vintage:

    pos                      position within the vintage
    raw_period, raw_value    the original published text
    date, value, footnotes   the parsed fields
    status                   parsed, filtered (not the requested series), missing (marked as such), or a rejection reason
    failure                  why the whole vintage failed to parse, if it did

No rows are dropped during parsing. A vintage without points keeps one row with a null status, so summaries and
quarantine records come from the same single pass as the observations.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tidemark.functions.footnotes import NULL_FOOTNOTES
from tidemark.functions.numbers import to_decimal
from tidemark.functions.sql import case_when, exprs, evaluate_once, is_in
from tidemark.operators.rejects import to_quarantine_records

POINT_COLUMNS = (
    "failure",
    "pos",
    "raw_period",
    "raw_value",
    "date",
    "value",
    "footnotes",
    "status",
)
IS_PARSED = "status = 'parsed'"
IS_REJECTED = is_in("status", ["broken_line", "bad_period", "bad_value"])


def parse_points(
    df: DataFrame,
    metadata_cols: Sequence[str],
    date_expr: str,
    status_rules: Sequence[tuple[str, str]],
    footnotes_expr: str = NULL_FOOTNOTES,
) -> DataFrame:
    """Parse rows with `failure`, `pos`, `raw_period` and `raw_value` columns into points.

    `status_rules` holds format-specific (condition, status) pairs, which take precedence over date and value validation.
    """
    rule_status_expr = case_when(
        (condition, f"'{status}'") for condition, status in status_rules
    )
    parsed_struct = f"""named_struct(
        'date', {date_expr}, 'value', {to_decimal("raw_value")}, 'footnotes', {footnotes_expr}, 'set_aside', {rule_status_expr})"""
    status_expr = """CASE
        WHEN pos IS NULL THEN NULL
        WHEN set_aside IS NOT NULL THEN set_aside
        WHEN date IS NULL THEN 'bad_period'
        WHEN value IS NULL THEN 'bad_value'
        ELSE 'parsed' END"""
    return df.selectExpr("*", evaluate_once(parsed_struct)).selectExpr(
        *metadata_cols, *POINT_COLUMNS[:-1], f"{status_expr} AS status"
    )


def quarantine_invalid_points(
    points_df: DataFrame, vintage_key: Sequence[str] = ("id",)
) -> DataFrame:
    """Build quarantine records for rejected points and for vintages with no parsed observations."""
    rejected_df = to_quarantine_records(
        points_df.filter(IS_REJECTED),
        "point",
        "status",
        [*vintage_key, "pos", "raw_period", "raw_value"],
    )
    empty_vintages_df = (
        points_df.groupBy(*vintage_key, "failure")
        .agg(*exprs(f"count_if({IS_PARSED}) AS parsed"))
        .filter("parsed = 0")
    )
    return rejected_df.union(
        to_quarantine_records(
            empty_vintages_df, "vintage", "coalesce(failure, 'no_rows')", vintage_key
        )
    )
