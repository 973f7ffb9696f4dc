"""Data quality checks. Failures are reported as rows and never raised as exceptions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tidemark.functions.calendar import month_number, quarter_number, week_number
from tidemark.functions.sql import all_not_null, case_when, exprs, is_in, quoted, struct
from tidemark.joins import skew_join
from tidemark.operators.mart import BASIC_METHODS
from tidemark.schemas import (
    FREQUENCIES,
    MONTHLY_FREQUENCIES,
    QUARTERLY_FREQUENCIES,
    SERIES_KEY,
)

# Maps each mart test to the SQL predicate that matches its failing rows.
MART_TESTS = {
    "not_null_id": "id IS NULL",
    "not_null_value": "value IS NULL",
    "not_null_final_metric": "final_metric IS NULL",
    "accepted_values_method": f"NOT {is_in('method', BASIC_METHODS)}",
}


def check_mart(mart_df: DataFrame) -> DataFrame:
    """Run all `MART_TESTS` in a single scan and return one result row per test."""
    failure_flags = [f"{condition} AS {name}" for name, condition in MART_TESTS.items()]
    # Passing rows collapse into one group per method here, which keeps the distinct counts below cheap.
    failing_id_expr = f"IF({' OR '.join(MART_TESTS.values())}, id, NULL) AS id"
    totals_df = (
        mart_df.groupBy(*exprs(failing_id_expr, "method", *failure_flags))
        .agg(*exprs("count(*) AS copies"))
        .selectExpr(
            "coalesce(sum(copies), 0) AS rows_checked",
            "sort_array(collect_set(IF(accepted_values_method, method, NULL))) AS methods",
            *(
                f"coalesce(sum(IF({name}, copies, 0)), 0) AS {name}_rows"
                for name in MART_TESTS
            ),
            *(
                f"count(DISTINCT id) FILTER (WHERE {name}) AS {name}_ids"
                for name in MART_TESTS
            ),
        )
    )
    stack_args = ", ".join(f"'{name}', {name}_rows, {name}_ids" for name in MART_TESTS)
    return totals_df.selectExpr(
        "*",
        f"stack({len(MART_TESTS)}, {stack_args}) AS (test_name, failing_rows, failing_ids)",
    ).selectExpr(
        "test_name",
        "rows_checked",
        "failing_rows",
        "failing_ids",
        "IF(test_name = 'accepted_values_method' AND failing_rows > 0, array_join(methods, ','), NULL) AS offenders",
        "failing_rows = 0 AS passed",
    )


def count_nulls(
    df: DataFrame, table_name: str, required_cols: Sequence[str]
) -> DataFrame:
    """Count nulls in a single scan and return one row per column. Only `required_cols` can fail the check."""
    stack_args = ", ".join(
        f"{quoted(name)}, count(*) - count(`{name}`), {name in required_cols}"
        for name in df.columns
    )
    return df.selectExpr(
        "count(*) AS row_count",
        f"stack({len(df.columns)}, {stack_args}) AS (column_name, null_count, required)",
    ).selectExpr(
        f"{quoted(table_name)} AS table_name",
        "column_name",
        "row_count",
        "null_count",
        "required",
        "NOT required OR null_count = 0 AS passed",
    )


def count_duplicate_keys(
    df: DataFrame, table_name: str, keys: Sequence[str]
) -> DataFrame:
    """Return each duplicate key as JSON with its row count (`copies`), plus one row counting the keys that occur once.

    Rows with a null in any key column are excluded, as in a SQL unique constraint.
    """
    key_counts_df = (
        df.filter(all_not_null(keys))
        .groupBy(*keys)
        .agg(*exprs("count(*) AS copies"))
        .groupBy(
            *exprs(f"IF(copies > 1, to_json({struct(keys)}), NULL) AS key", "copies")
        )
        .agg(*exprs("count(*) AS keys"))
    )
    # Add a row of zeros so that an empty table still appears in the report.
    placeholder_df = df.sparkSession.sql("SELECT NULL, 0L, 0L")
    return key_counts_df.union(placeholder_df).selectExpr(
        f"{quoted(table_name)} AS table_name", "*"
    )


def summarize_key_uniqueness(key_counts_df: DataFrame) -> DataFrame:
    """Aggregate the output of `count_duplicate_keys` into one pass/fail row per table."""
    return key_counts_df.groupBy("table_name").agg(
        *exprs(
            "sum(keys * copies) AS row_count",
            "sum(keys) AS key_count",
            "sum(IF(copies > 1, keys, 0)) AS duplicate_keys",
            "max(copies) AS max_copies",
            "max(copies) <= 1 AS passed",
        )
    )


def find_gaps(staging_df: DataFrame) -> DataFrame:
    """Return the pairs of consecutive dates in each series that have whole periods missing between them."""

    def period_number(date_col: str) -> str:
        return case_when(
            [
                ("frequency = 'weekly'", week_number(date_col)),
                (is_in("frequency", MONTHLY_FREQUENCIES), month_number(date_col)),
                (is_in("frequency", QUARTERLY_FREQUENCIES), quarter_number(date_col)),
            ],
            f"year({date_col})",
        )

    # The set of distinct dates is bounded by the calendar, and is far cheaper to shuffle than the underlying rows.
    date_pairs = (
        "arrays_zip(slice(dates, 1, size(dates) - 1), slice(dates, 2, size(dates)))"
    )
    return (
        staging_df.filter(f"value IS NOT NULL AND {is_in('frequency', FREQUENCIES)}")
        .groupBy(*SERIES_KEY)
        .agg(*exprs("sort_array(collect_set(date)) AS dates"))
        .selectExpr(*SERIES_KEY, f"inline({date_pairs}) AS (last_date, next_date)")
        .selectExpr(
            "*",
            f"{period_number('next_date')} - {period_number('last_date')} - 1 AS missing_periods",
        )
        .filter("missing_periods > 0")
    )


def _get_catalog_series(catalog_df: DataFrame) -> DataFrame:
    return catalog_df.selectExpr(
        "entry_id",
        "indicator",
        "source",
        "code_name AS code",
        "country",
        "freq AS frequency",
    ).filter(all_not_null(SERIES_KEY))


def compare_coverage(catalog_df: DataFrame, staging_df: DataFrame) -> DataFrame:
    """Reconcile cataloged and loaded series, reporting how many days each lags its source and frequency's latest date."""
    non_null_df = staging_df.filter("value IS NOT NULL")
    cataloged_df = (
        _get_catalog_series(catalog_df)
        .groupBy(*SERIES_KEY)
        .agg(*exprs("count(*) AS entries"))
    )
    loaded_df = non_null_df.groupBy(*SERIES_KEY).agg(
        *exprs("count(*) AS found", "min(date) AS first_date", "max(date) AS last_date")
    )
    latest_dates_df = non_null_df.groupBy("source", "frequency").agg(
        *exprs("max(date) AS frontier")
    )
    return (
        cataloged_df.join(loaded_df, list(SERIES_KEY), "full")
        .transform(skew_join, latest_dates_df, ["source", "frequency"], "left")
        .selectExpr(
            *SERIES_KEY,
            "CASE WHEN found IS NULL THEN 'never_loaded' WHEN entries IS NULL THEN 'uncatalogued' ELSE 'loaded' END"
            " AS status",
            "coalesce(entries, 0) AS entry_count",
            "coalesce(found, 0) AS row_count",
            "first_date",
            "last_date",
            "datediff(frontier, last_date) AS days_behind",
        )
    )


def find_key_collisions(catalog_df: DataFrame, staging_df: DataFrame) -> DataFrame:
    """Find catalog entries that share a series key, and count the series' rows that have each entry's indicator."""
    entries_df = _get_catalog_series(catalog_df)
    collisions_df = (
        entries_df.groupBy(*SERIES_KEY)
        .agg(*exprs("min(entry_id) AS first_entry_id", "count(*) AS group_size"))
        .filter("group_size > 1")
    )
    series_counts_df = staging_df.groupBy(*SERIES_KEY).agg(
        *exprs("count(*) AS series_rows")
    )
    indicator_counts_df = staging_df.groupBy(*SERIES_KEY, "indicator").agg(
        *exprs("count(*) AS owned_rows", "max(date) AS last_owned_date")
    )
    return (
        skew_join(
            entries_df,
            collisions_df.join(series_counts_df, list(SERIES_KEY), "left"),
            list(SERIES_KEY),
        )
        .transform(skew_join, indicator_counts_df, [*SERIES_KEY, "indicator"], "left")
        .selectExpr(
            "entry_id",
            "first_entry_id",
            "group_size",
            "coalesce(series_rows, 0) AS series_rows",
            "coalesce(owned_rows, 0) AS owned_rows",
            "last_owned_date",
        )
    )
