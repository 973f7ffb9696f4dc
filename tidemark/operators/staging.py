"""Conform parsed points to the long-format staging table, merge rows into it, and report what each merge changes."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame

from tidemark.functions.calendar import timestamp_literal
from tidemark.functions.footnotes import format_footnotes
from tidemark.functions.sql import CUMULATIVE_FRAME, all_not_null, exprs, over, struct
from tidemark.joins import skew_join
from tidemark.operators.grouping import (
    SERIES_PARTITION_KEY,
    by_group,
    gather,
    join_within_series,
)
from tidemark.operators.ordering import (
    SKEW_THRESHOLD_ROWS,
    first_per_key,
    with_surrogate_ids,
    with_previous_row,
)
from tidemark.operators.points import IS_PARSED
from tidemark.operators.rejects import to_quarantine_records
from tidemark.schemas import SERIES_KEY, STAGING_KEY, STAGING_REQUIRED_COLUMNS
from tidemark.session import materialize_as_table

COLUMNS = (
    "id",
    "date",
    "year",
    "source",
    "code",
    "indicator",
    "value",
    "country",
    "category",
    "frequency",
    "method",
    "sheet_name",
    "unit",
    "footnotes_note",
    "description",
    "processed",
)
REVISABLE_COLUMNS = ("value", "footnotes_note", "processed")
IS_COMPLETE = all_not_null(STAGING_REQUIRED_COLUMNS)

# Metadata columns that a catalog edit can change without changing the identity of the series or indicator.
EDITABLE_COLUMNS = ("category", "method", "sheet_name", "unit", "description")

_LOAD_OUTCOMES = ("rejected", "inserted", "unchanged", "revised")


def conform_to_staging(
    points: DataFrame, processed: datetime, *extra_columns: str
) -> DataFrame:
    """Map parsed points to the staging column names, keeping `store`, `vintage_id` and `pos`."""
    return points.filter(IS_PARSED).selectExpr(
        "store",
        "id AS vintage_id",
        "pos",
        "date",
        "year(date) AS year",
        "source",
        "code_name AS code",
        "indicator",
        "value",
        "country",
        "category",
        "frequency",
        "calc AS method",
        "sheet_name",
        "unit",
        "footnotes AS footnotes_note",
        "description",
        f"{timestamp_literal(processed)} AS processed",
        *extra_columns,
    )


def get_incomplete_rows(df: DataFrame) -> DataFrame:
    """Return quarantine records for rows with a null in a required staging column."""
    null_columns = ", ".join(
        f"IF({name} IS NULL, '{name}', NULL)" for name in STAGING_REQUIRED_COLUMNS
    )
    return to_quarantine_records(
        df.filter(f"NOT {IS_COMPLETE}"),
        "staging",
        f"'null ' || concat_ws(',', {null_columns})",
        ["*"],
    )


def _reorder_key_for_sort(key: Sequence[str]) -> list[str]:
    """Reorder the key with code first and date last, which sorts fastest and keeps each series contiguous."""
    return ["code", *(name for name in key if name not in ("code", "date")), "date"]


def deduplicate_writes(
    df: DataFrame,
    order_by: Sequence[str],
    key: Sequence[str] = STAGING_KEY,
    turns: Sequence[str] = (),
) -> DataFrame:
    """Deduplicate the complete rows to one per key, as if they were upserted in `order_by` order.

    Each row has the labels of its first write and the revisable columns of its last. Skewed series are aggregated both
    before and after the shuffle, however hot a key is, and duplicate rows don't affect the result.

    `first_turn` and `last_turn` are structs of the `order_by` values of those two writes. They compress poorly, so only
    what the expressions in `turns` select from them is returned.
    """
    label_columns = [
        name for name in COLUMNS[1:] if name not in (*key, *REVISABLE_COLUMNS)
    ]
    order_struct = struct(order_by)
    first_last_aggs = exprs(
        f"min({struct([f'{order_struct} AS first_turn', *label_columns])}) AS oldest",
        f"max({struct([f'{order_struct} AS last_turn', *REVISABLE_COLUMNS])}) AS newest",
    )
    deduplicated = by_group(
        df.filter(IS_COMPLETE),
        SERIES_PARTITION_KEY,
        lambda part: part.groupBy(*_reorder_key_for_sort(key)).agg(*first_last_aggs),
    )
    return deduplicated.selectExpr(*key, "oldest.*", "newest.*").selectExpr(
        *key, *label_columns, *REVISABLE_COLUMNS, *turns
    )


def _join_stored_rows(
    incoming: DataFrame, staging: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Left join each incoming row to the `stored` rows with the same key. The highest id has `seniority` 1."""

    def pack_non_key_columns(df: DataFrame, alias: str) -> DataFrame:
        return df.selectExpr(
            *key,
            f"{struct(column for column in df.columns if column not in key)} AS {alias}",
        )

    combined = pack_non_key_columns(incoming, "arrival").unionByName(
        pack_non_key_columns(staging, "stored"), allowMissingColumns=True
    )
    window_spec = (_reorder_key_for_sort(key), "is_stored, stored_id DESC")
    return (
        gather(combined, SERIES_PARTITION_KEY)
        .selectExpr("*", "stored IS NOT NULL AS is_stored", "stored.id AS stored_id")
        .selectExpr(
            *key,
            "stored",
            f"first(arrival) {over(*window_spec, CUMULATIVE_FRAME)} AS arrival",
            f"row_number() {over(*window_spec)} - 1 AS seniority",
            f"lead(true) {over(*window_spec)} IS NULL AS is_last",
        )
        .filter("arrival IS NOT NULL AND (stored IS NOT NULL OR is_last)")
        .select(*key, "arrival.*", "stored", "seniority")
    )


def _assign_insert_ids(changes: DataFrame, key: Sequence[str], after: int) -> DataFrame:
    """Assign an `id` to each insert. Only keys are redistributed for numbering, so rows stay partitioned by series.

    Updates and deletes already have ids, so they bypass the shuffle that joins the inserts to theirs.
    """
    changes = materialize_as_table(changes)
    insert_ids = with_surrogate_ids(changes.select(*key, "change"), key, after).filter(
        "change = 'insert'"
    )
    inserts = join_within_series(
        changes.filter("change = 'insert'").drop("id"),
        insert_ids.select(*key, "id"),
        key,
    )
    return changes.filter("change != 'insert'").unionByName(inserts)


@dataclass(frozen=True)
class MergeConditions:
    """Conditions under which an incoming row updates a stored row.

    `revises` controls the value, footnotes and processing time, and `relabels` controls the labels. Both are SQL
    predicates on the incoming columns and on `stored`, the stored row. The default is a plain upsert.
    """

    revises: str = "true"
    relabels: str = "false"

    def changes(
        self, incoming: DataFrame, staging: DataFrame, after: int, key: Sequence[str]
    ) -> DataFrame:
        """Compute the rows to write, with their `change` type, `old_value` and old footnotes.

        `incoming` must have one row per key. New keys are inserted in full, with ids above `after`. Unchanged rows are
        omitted. If `staging` has duplicates of a key, the highest id is kept and the others are deleted. Extra columns
        are passed through.
        """
        merge_columns = [name for name in staging.columns if name not in ("id", *key)]

        def build_merge_expr(name: str) -> str:
            update_condition = (
                self.revises
                if name in (*REVISABLE_COLUMNS, "last_seq")
                else self.relabels
            )
            return f"IF(stored IS NULL OR ({update_condition}), {name if name in incoming.columns else 'NULL'}, stored.{name})"

        change_expr = "CASE WHEN stored IS NULL THEN 'insert' WHEN seniority = 1 THEN 'update' ELSE 'delete' END AS change"
        is_unchanged = " AND ".join(
            f"{name} <=> stored.{name}" for name in merge_columns
        )
        return (
            _join_stored_rows(incoming, staging, key)
            .selectExpr(
                *(name for name in incoming.columns if name not in merge_columns),
                *(f"{build_merge_expr(name)} AS {name}" for name in merge_columns),
                "stored",
                change_expr,
            )
            .filter(f"change != 'update' OR NOT ({is_unchanged})")
            .drop("id")
            .selectExpr(
                "stored.id AS id",
                "* EXCEPT (stored)",
                "stored.value AS old_value",
                "stored.footnotes_note AS old_footnotes_note",
            )
            .transform(_assign_insert_ids, key, after)
        )


def join_catalog_entries(staging: DataFrame, entries: DataFrame) -> DataFrame:
    """Add the last catalog `entry` for each row's series and indicator, as a struct of its id and editable labels."""
    key = [*SERIES_KEY, "indicator"]
    renamed = entries.withColumnsRenamed(
        {"code_name": "code", "freq": "frequency", "calc": "method"}
    )
    latest_entries = first_per_key(renamed, key, "entry_id DESC").selectExpr(
        *key, f"{struct(['entry_id', *EDITABLE_COLUMNS])} AS entry"
    )
    return skew_join(staging, latest_entries, key, "left")


def build_label_updates(staging: DataFrame, entries: DataFrame) -> DataFrame:
    """Build updates for rows whose labels differ from their catalog entry. `changed` lists the differing columns."""
    changed_columns = ", ".join(
        f"IF({name} <=> entry.{name}, NULL, '{name}')" for name in EDITABLE_COLUMNS
    )
    return (
        join_catalog_entries(staging, entries)
        .selectExpr(
            "*", f"concat_ws(',', {changed_columns}) AS changed", "'update' AS change"
        )
        .filter("entry IS NOT NULL AND changed != ''")
        .selectExpr(f"* EXCEPT (entry, {', '.join(EDITABLE_COLUMNS)})", "entry.*")
    )


def with_footnote_text(staging: DataFrame, *extra_columns: str) -> DataFrame:
    """Select the staging columns and any `extra_columns`, with `footnotes` formatted as one line of text."""
    footnotes_expr = f"{format_footnotes('footnotes_note')} AS footnotes"
    return staging.selectExpr(
        *(footnotes_expr if name == "footnotes_note" else name for name in COLUMNS),
        *extra_columns,
    )


def build_change_log(
    staging: DataFrame, loads: DataFrame, crowded_rows: int = SKEW_THRESHOLD_ROWS
) -> DataFrame:
    """Count each load's rows by outcome when all loads are applied to staging in `seq` order."""
    key = _reorder_key_for_sort(STAGING_KEY)
    tracked_columns = ("value", "processed")
    # Stored rows have a null seq, so they sort first.
    writes = loads.selectExpr(
        *key, *tracked_columns, "seq", "load_id", "CAST(NULL AS bigint) AS id"
    ).union(staging.selectExpr(*key, *tracked_columns, "NULL", "NULL", "id"))
    outcome_expr = """CASE
        WHEN code IS NULL THEN 'rejected'
        WHEN previous IS NULL THEN 'inserted'
        WHEN value = previous.value THEN 'unchanged'
        ELSE 'revised' END"""
    return (
        with_previous_row(writes, key, ["seq", "id"], tracked_columns, crowded_rows)
        .filter("seq IS NOT NULL")
        .selectExpr(
            "load_id",
            f"{outcome_expr} AS effect",
            "code IS NOT NULL AND processed < previous.processed AS stale",
        )
        .groupBy("load_id")
        .agg(
            *exprs(
                "count(*) AS received",
                *(f"count_if(effect = '{name}') AS {name}" for name in _LOAD_OUTCOMES),
                "count_if(stale) AS stale_writes",
            )
        )
    )
