"""Queries that parse the downloaded CSV files and workbooks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators import csv_series, parsing, worksheets
from tidemark.operators.points import (
    IS_PARSED,
    POINT_COLUMNS,
    quarantine_invalid_points,
)
from tidemark.operators.rejects import to_quarantine_records
from tidemark.session import materialize
from tidemark.sources.folders import read_folder, extract_archive
from tidemark.sources.tables import read_table
from tidemark.sources.warehouse import Warehouse
from tidemark.sources.workbooks import decode_workbooks


def _read_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the file registry columns required by the parsers."""
    registry = read_table(spark, data_dir, "file_registry")
    return registry.select(
        "id", "file_path", "file_ext", "frequency", "code_name", "sheet_name"
    )


def _quarantine_parse_failures(points: DataFrame) -> DataFrame:
    points = materialize(points.selectExpr("id", *POINT_COLUMNS))
    Warehouse.scratch(points.sparkSession).quarantine(quarantine_invalid_points(points))
    return points


def csv_series_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw period and value strings from each line after the preamble of every stored CSV file."""
    files = read_table(spark, data_dir, "stored_files").filter(
        "endswith(lower(file_path), '.csv')"
    )
    lines = csv_series.scan_lines(files).filter("raw_period IS NOT NULL")
    return lines.selectExpr(
        "file_path", "pos AS line_no", "raw_period AS period", "raw_value AS text"
    )


def parse_csv_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each registered CSV file from a download folder, keeping observations at its indicator's frequency."""
    vintages = parsing.filter_by_extension(_read_registry(spark, data_dir), ".csv")
    folder = extract_archive(
        parsing.get_registered_files(
            vintages, ".csv", read_table(spark, data_dir, "stored_files")
        )
    )
    points = _quarantine_parse_failures(
        csv_series.parse_csv(vintages, read_folder(spark, folder))
    )
    return points.filter(IS_PARSED).selectExpr(
        "id AS registry_id", "pos AS line_no", "date", "value"
    )


def workbook_cell_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cells of every .xlsx file in a download folder. Unreadable workbooks are quarantined."""
    archive = read_table(spark, data_dir, "stored_files").filter(
        "endswith(lower(file_path), '.xlsx')"
    )
    # The folder listing skips empty files, so add them back to ensure they are reported.
    files = read_folder(spark, extract_archive(archive)).unionByName(
        archive.filter("length(content) = 0")
    )
    cells = materialize(decode_workbooks(files))
    Warehouse.scratch(spark).quarantine(
        to_quarantine_records(
            cells.filter("error IS NOT NULL"), "workbook", "error", ["file_path"]
        )
    )
    return cells.filter("error IS NULL").select(
        "file_path", "sheet_idx", "row_idx", "col_idx", "sheet", "text"
    )


def _locate_xls_codes(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    cells = worksheets.tag_cells_with_format(
        read_table(spark, data_dir, "sheet_cells"), ".xls"
    )
    return (
        worksheets.locate_codes(
            parsing.filter_by_extension(_read_registry(spark, data_dir), ".xls"), cells
        ),
        cells,
    )


def workbook_code_locate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locate the cell containing each .xls indicator's code. If not found, quarantine the sheet's first rows."""
    code_locations, cells = _locate_xls_codes(spark, data_dir)
    code_locations = materialize(code_locations)
    sample_cells = worksheets.sample_cells_for_missing_codes(code_locations, cells)
    Warehouse.scratch(spark).quarantine(
        to_quarantine_records(
            sample_cells,
            "worksheet",
            "'no_code'",
            ["id", "code_name", "row_idx", "col_idx", "text"],
        )
    )
    status_expr = "CASE WHEN failure IS NULL THEN 'found' WHEN failure = 'no_code' THEN failure ELSE 'no_sheet' END"
    return code_locations.selectExpr(
        "id AS registry_id", f"{status_expr} AS status", "code_row", "code_col"
    )


def first_section_cut(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date storage format and the bounds of the first section of periods for each .xls indicator."""
    return worksheets.describe_first_sections(
        *_locate_xls_codes(spark, data_dir)
    ).withColumnRenamed("id", "registry_id")


def _read_file_stores(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    files = read_table(spark, data_dir, "stored_files")
    return (
        _read_registry(spark, data_dir),
        files,
        read_table(spark, data_dir, "sheet_cells"),
    )


def parse_workbook_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse observations from each indicator's workbook column."""
    points = _quarantine_parse_failures(
        parsing.parse_workbooks(*_read_file_stores(spark, data_dir))
    )
    return points.filter(IS_PARSED).selectExpr(
        "id AS registry_id", "pos AS row_idx", "date", "value"
    )


def file_parse_dispatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse observations from all registered files, selecting the parser by file extension."""
    points = _quarantine_parse_failures(
        parsing.parse_files(*_read_file_stores(spark, data_dir))
    )
    return points.filter(IS_PARSED).selectExpr(
        "id AS registry_id", "pos", "date", "value"
    )


def file_parse_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parsed row count and date range, or the failure reason, for each registered file."""
    return parsing.summarize_files(
        _quarantine_parse_failures(
            parsing.parse_files(*_read_file_stores(spark, data_dir))
        )
    )
