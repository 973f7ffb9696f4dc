"""Extract series from multi-series worksheets: a header row of codes, period labels in column 0, a column per code.

All lookups are joins on the long-format cells table, so a workbook is decoded once however many series it contains.
Each window partition covers the labels of one sheet, which the file formats limit to 1,048,576 rows.

Stored cells compress so well that millions look small enough to broadcast, so joins with them use a sort-merge hint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tidemark.functions.periods import parse_file_period, parse_iso_date
from tidemark.functions.sql import case_when, exprs, matches, over, trim_whitespace
from tidemark.joins import repartition_for_fanout, skew_join
from tidemark.operators.bitmaps import build_join_prefilter
from tidemark.operators.points import parse_points
from tidemark.session import materialize_as_table

EXTENSION = f"lower({trim_whitespace('file_ext')})"
CODE_SEARCH_ROWS = 50
MISS_REPORT_ROWS = 100
PAGE_ROWS = 64

# Patterns for period labels. They check the format only, not whether the period is valid.
DATETIME_LABEL_PATTERN = r"\d{4}-\d{2}-\d{2}\s+\d{2}:\d{2}:\d{2}"
NATIVE_LABEL_PATTERNS = {
    "monthly": r"\d{4}\s+[A-Za-z]{3}",
    "quarterly": r"\d{4}\s+Q\d",
    "annual": r"\d{4}",
}

_WORKBOOK_KEY = ["format", "file_path"]
_SHEET_KEY = [*_WORKBOOK_KEY, "sheet_idx"]

# Series with the same layout key share their labels and their first section of periods.
_LAYOUT_KEY = [*_SHEET_KEY, "code_row", "cadence"]
_CADENCE_EXPR = "coalesce(frequency, '') AS cadence"


def tag_cells_with_format(cells: DataFrame, extension: str) -> DataFrame:
    """Tag decoded cells with a `format`, so that they only join to vintages with that file extension."""
    return cells.selectExpr(
        f"'{extension}' AS format",
        "file_path",
        "sheet",
        "sheet_idx",
        "row_idx",
        "col_idx",
        "text",
    )


def locate_codes(vintages: DataFrame, cells: DataFrame) -> DataFrame:
    """Add each vintage's `sheet_idx`, `code_row` and `code_col`, or a `failure`: unreadable, no_sheet, no_code.

    The named sheet is used, or the first if none is named. The code cell is the first exact match in row-major order.
    """
    sheets = cells.groupBy(*_WORKBOOK_KEY).agg(
        *exprs("collect_set(struct(sheet, sheet_idx)) AS tabs")
    )
    matching_sheets = "filter(tabs, tab -> IF(sheet_name IS NULL, tab.sheet_idx = 0, tab.sheet = sheet_name))"
    header_cells = (
        cells.filter(f"row_idx < {CODE_SEARCH_ROWS}")
        .withColumnRenamed("text", "code_name")
        .filter(build_join_prefilter(vintages, ["file_path", "code_name"]))
        .groupBy(*_SHEET_KEY, "code_name")
        .agg(
            *exprs(
                "min(row_idx) AS code_row",
                "min_by(col_idx, shiftleft(bigint(row_idx), 32) + col_idx) AS code_col",
            )
        )
    )
    failure_expr = case_when(
        [
            ("tabs IS NULL", "'unreadable'"),
            ("sheet_idx IS NULL", "'no_sheet'"),
            ("code_row IS NULL", "'no_code'"),
        ]
    )
    return (
        vintages.selectExpr("*", f"{EXTENSION} AS format")
        .transform(skew_join, sheets, _WORKBOOK_KEY, "left")
        .selectExpr("*", f"array_min({matching_sheets}.sheet_idx) AS sheet_idx")
        .transform(
            skew_join, header_cells.hint("merge"), [*_SHEET_KEY, "code_name"], "left"
        )
        .selectExpr("* EXCEPT (tabs)", f"{failure_expr} AS failure")
    )


def sample_cells_for_missing_codes(located: DataFrame, cells: DataFrame) -> DataFrame:
    """Return the cells at the top of the sheet for each code that wasn't found, to show what is there instead."""
    missing_codes = located.filter("failure = 'no_code'").select(
        "id", "code_name", *_SHEET_KEY
    )
    return skew_join(
        missing_codes, cells.filter(f"row_idx < {MISS_REPORT_ROWS}"), _SHEET_KEY
    )


def mark_first_section(located: DataFrame, cells: DataFrame) -> DataFrame:
    """Return each `label` below each header row, with its row `pos` and an `in_section` flag for the first section.

    A sheet often repeats its periods further down, as percentage changes. The first section runs from
    `first_row` up to `cut_row`, the first later label that isn't a period. `storage` is the format of the dates.
    This is computed once per layout, however many series share it.
    """
    layout_window = over(_LAYOUT_KEY)
    is_datetime = matches("label", DATETIME_LABEL_PATTERN)
    is_native = case_when(
        (
            (f"cadence = '{frequency}'", matches("label", pattern))
            for frequency, pattern in NATIVE_LABEL_PATTERNS.items()
        ),
        "false",
    )
    layouts = (
        located.filter("failure IS NULL")
        .selectExpr(*_SHEET_KEY, "code_row", _CADENCE_EXPR)
        .distinct()
    )
    return (
        cells.filter("col_idx = 0")
        .selectExpr(*_SHEET_KEY, "row_idx AS pos", "text AS label")
        .hint("merge")
        .join(layouts, _SHEET_KEY)
        .filter("pos > code_row")
        .selectExpr(
            "*",
            f"IF(bool_or({is_datetime}) {layout_window}, 'datetime', 'native') AS storage",
        )
        .selectExpr(
            "*", f"IF(storage = 'datetime', {is_datetime}, {is_native}) AS date_like"
        )
        .selectExpr("*", f"min(IF(date_like, pos, NULL)) {layout_window} AS first_row")
        .selectExpr(
            "*",
            f"min(IF(NOT date_like AND pos > first_row, pos, NULL)) {layout_window} AS cut_row",
        )
        .selectExpr(
            "*",
            "(date_like AND (cut_row IS NULL OR pos < cut_row)) IS TRUE AS in_section",
        )
    )


def describe_first_sections(located: DataFrame, cells: DataFrame) -> DataFrame:
    """Return one row per located code, with the bounds and row count of its first section of periods."""
    found_codes = materialize_as_table(located.filter("failure IS NULL"))
    sections = (
        mark_first_section(found_codes, cells)
        .groupBy(*_LAYOUT_KEY, "storage", "first_row", "cut_row")
        .agg(*exprs("count_if(in_section) AS size"))
    )
    return skew_join(
        found_codes.selectExpr("*", _CADENCE_EXPR), sections, _LAYOUT_KEY, "left"
    ).selectExpr(
        "id",
        "coalesce(storage, 'native') AS storage",
        "first_row",
        "cut_row",
        "coalesce(size, 0) AS period_rows",
    )


def _page_index_expr(row_expr: str) -> str:
    return f"floor(({row_expr}) / {PAGE_ROWS})"


def _group_into_pages(
    df: DataFrame, keys: list[str], fields: str, alias: str
) -> DataFrame:
    """Collect `pos` and `fields` into one array of structs per key and `page`."""
    pages = df.groupBy(*keys, expr(f"{_page_index_expr('pos')} AS page"))
    return pages.agg(*exprs(f"collect_list(struct(pos, {fields})) AS {alias}")).hint(
        "merge"
    )


def parse_worksheets(vintages: DataFrame, cells: DataFrame) -> DataFrame:
    """Parse registered workbooks into points. Labels outside the first section of periods are marked `filtered`.

    Series are repartitioned before being exploded into the pages of their sheet, and each page then joins to its labels
    and values on its own join key. This spreads a sheet with thousands of series across all tasks, and a vintage's
    columns are shuffled only once per `PAGE_ROWS` points.
    """
    has_valid_time = matches("right(label, 8)", r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d")
    date_expr = case_when(
        [
            ("storage = 'native'", parse_file_period("label", "cadence")),
            (has_valid_time, parse_iso_date("left(label, 10)")),
        ]
    )
    skip_rules = [
        ("NOT in_section", "filtered"),
        ("coalesce(raw_value, '') = ''", "missing"),
    ]
    last_rows = (
        cells.filter("col_idx = 0")
        .groupBy(*_SHEET_KEY)
        .agg(*exprs("max(row_idx) AS last_row"))
    )
    located = materialize_as_table(
        skew_join(locate_codes(vintages, cells), last_rows, _SHEET_KEY, "left")
    )
    labels = mark_first_section(located, cells).selectExpr(
        "*", "label AS raw_period", f"{date_expr} AS period_start"
    )
    values = cells.selectExpr(
        *_SHEET_KEY, "row_idx AS pos", "col_idx AS code_col", "text"
    )
    pages_expr = f"IF(last_row > code_row, sequence({_page_index_expr('code_row + 1')}, {_page_index_expr('last_row')}), NULL)"
    raw_points = (
        repartition_for_fanout(located, "id")
        .selectExpr("*", _CADENCE_EXPR, f"explode_outer({pages_expr}) AS page")
        .join(
            _group_into_pages(
                labels, _LAYOUT_KEY, "in_section, raw_period, period_start", "labels"
            ),
            [*_LAYOUT_KEY, "page"],
            "left",
        )
        .filter("page IS NULL OR labels IS NOT NULL")
        .join(
            _group_into_pages(values, [*_SHEET_KEY, "code_col"], "text", "cells"),
            [*_SHEET_KEY, "code_col", "page"],
            "left",
        )
        .selectExpr("* EXCEPT (labels)", "inline_outer(labels)")
        .selectExpr(
            "* EXCEPT (cells)",
            "explode_outer(filter(cells, cell -> cell.pos = pos).text) AS raw_value",
        )
    )
    return parse_points(raw_points, vintages.columns, "period_start", skip_rules)
