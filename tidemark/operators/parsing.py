"""Route stored API and file vintages to their parsers."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from tidemark.functions.sql import exprs, is_null_or_not_in, is_in
from tidemark.joins import skew_join
from tidemark.operators.csv_series import parse_csv
from tidemark.operators.payloads import DEFAULT_PARSERS, ParserRegistry, parse_payloads
from tidemark.operators.points import IS_PARSED, POINT_COLUMNS
from tidemark.operators.raw_store import latest
from tidemark.operators.worksheets import (
    EXTENSION,
    tag_cells_with_format,
    parse_worksheets,
)
from tidemark.schemas import FILE_INDICATOR_KEY, INDICATOR_KEY
from tidemark.session import materialize, materialize_as_table
from tidemark.sources.envelopes import read_payloads
from tidemark.sources.tables import read_table, spread
from tidemark.sources.workbooks import SheetReader, decode_workbooks

WORKBOOK_FORMATS = (".xls", ".xlsx")
FILE_FORMATS = (".csv", *WORKBOOK_FORMATS)

# Stored files: a DataFrame of `file_path` and `content`, or a function such as `Warehouse.files` that loads them on demand.
FileSource = DataFrame | Callable[[DataFrame, bool], DataFrame]

VINTAGE_COLUMNS = (
    "id",
    "load_at",
    "country",
    "category",
    "indicator",
    "source",
    "code_name",
    "calc",
    "frequency",
    "unit",
    "sheet_name",
    "description",
)


def filter_by_extension(registry_df: DataFrame, *extensions: str) -> DataFrame:
    """Return the registry rows that match any of `extensions`, ignoring case and padding."""
    return registry_df.filter(is_in(EXTENSION, extensions))


def get_registered_files(
    registry_df: DataFrame, extension: str, files: FileSource
) -> DataFrame:
    """Return the stored files that are registered with `extension`."""
    paths_df = filter_by_extension(registry_df, extension).select("file_path")
    return (
        files(paths_df, True)
        if callable(files)
        else files.join(paths_df.distinct(), "file_path", "left_semi")
    )


def decode_missing_xls_cells(
    xls_cells_df: DataFrame, files_df: DataFrame, sheet_reader: SheetReader
) -> DataFrame:
    """Decode the .xls files that have no cells in `xls_cells_df` yet, and return the existing and new cells."""
    pending_df = files_df.join(
        xls_cells_df.select("file_path").distinct(), "file_path", "left_anti"
    )
    decoded_df = (
        decode_workbooks(spread(pending_df), ".xls", sheet_reader)
        .filter("error IS NULL")
        .drop("error")
    )
    return xls_cells_df.unionByName(materialize_as_table(decoded_df))


def parse_workbooks(
    registry_df: DataFrame, files: FileSource, xls_cells_df: DataFrame
) -> DataFrame:
    """Parse registered workbooks into points. Each referenced .xlsx file is decoded once; .xls cells come pre-decoded."""
    decoded_df = decode_workbooks(
        spread(get_registered_files(registry_df, ".xlsx", files))
    )
    xlsx_cells_df = materialize_as_table(decoded_df.filter("error IS NULL"))
    cells_df = tag_cells_with_format(xls_cells_df, ".xls").union(
        tag_cells_with_format(xlsx_cells_df, ".xlsx")
    )
    return parse_worksheets(
        filter_by_extension(registry_df, *WORKBOOK_FORMATS), cells_df
    )


def parse_files(
    registry_df: DataFrame, files: FileSource, xls_cells_df: DataFrame
) -> DataFrame:
    """Parse registered files into points, routing each by its extension. Failures are isolated per file."""
    unknown_format_df = registry_df.filter(
        is_null_or_not_in(EXTENSION, FILE_FORMATS)
    ).selectExpr("*", "'unknown_format' AS failure")
    stored_paths_df = (
        files(registry_df, False) if callable(files) else files
    ).selectExpr("file_path", "true AS is_stored")
    flagged_df = materialize(
        skew_join(registry_df, stored_paths_df, "file_path", "left")
    )
    return (
        parse_csv(
            filter_by_extension(flagged_df, ".csv"),
            get_registered_files(flagged_df, ".csv", files),
        )
        .unionByName(parse_workbooks(flagged_df, files, xls_cells_df))
        .selectExpr(
            "* EXCEPT (is_stored, failure)",
            "IF(is_stored, failure, 'missing_file') AS failure",
        )
        .unionByName(unknown_format_df, allowMissingColumns=True)
    )


def summarize_files(points_df: DataFrame) -> DataFrame:
    """Return each registered file's parse status or failure reason, observation count and date range."""
    return (
        points_df.groupBy("id", "failure")
        .agg(
            *exprs(
                f"count_if({IS_PARSED}) AS row_count",
                f"min(date) FILTER (WHERE {IS_PARSED}) AS first_date",
                f"max(date) FILTER (WHERE {IS_PARSED}) AS last_date",
            )
        )
        .selectExpr(
            "id AS registry_id",
            "IF(row_count > 0, 'parsed', coalesce(failure, 'no_rows')) AS status",
            "* EXCEPT (id, failure)",
        )
    )


def summarize_indicators(points_df: DataFrame) -> DataFrame:
    """Return each indicator's vintage, failed vintage and point counts, and its missing-value `markers` as JSON."""
    missing_marker = "IF(status = 'missing', coalesce(raw_value, ''), NULL)"
    return (
        points_df.groupBy("store", *INDICATOR_KEY, "id", "load_at")
        .agg(
            *exprs(
                "count(raw_period) AS received",
                f"count({missing_marker}) AS missing",
                f"collect_set({missing_marker}) AS markers",
                f"count_if({IS_PARSED}) AS parsed",
            )
        )
        .groupBy("store", *INDICATOR_KEY)
        .agg(
            *exprs(
                "count(*) AS vintages",
                "count_if(parsed = 0) AS failed_vintages",
                "sum(parsed) AS parsed_rows",
                "max_by(parsed, struct(load_at, id)) AS latest_rows",
                "sum(received) AS received",
                "sum(missing) AS missing",
                "to_json(sort_array(array_distinct(flatten(collect_set(markers))))) AS markers",
            )
        )
    )


@dataclass(frozen=True)
class RawStores:
    """Raw inputs: API vintages, file vintages, and the file contents and decoded cells that file vintages reference."""

    payloads: DataFrame
    registry: DataFrame
    files: FileSource
    xls_cells: DataFrame

    @staticmethod
    def read(spark: SparkSession, data_dir: str) -> RawStores:
        """Load the raw stores from `data_dir`."""
        tables = (
            read_table(spark, data_dir, name)
            for name in ("file_registry", "stored_files", "sheet_cells")
        )
        return RawStores(read_payloads(spark, data_dir), *tables)

    def narrow(self, filter_fn: Callable[[DataFrame], DataFrame]) -> RawStores:
        """Return a copy with `filter_fn` applied to both the API and file vintages."""
        return replace(
            self, payloads=filter_fn(self.payloads), registry=filter_fn(self.registry)
        )

    def latest(self, file_key: Sequence[str] = FILE_INDICATOR_KEY) -> RawStores:
        return replace(
            self,
            payloads=latest(self.payloads),
            registry=latest(self.registry, file_key),
        )

    def parse(self, parsers: ParserRegistry = DEFAULT_PARSERS) -> DataFrame:
        """Parse all vintages into points, each tagged with its `store`: api or file."""
        api_points_df = parse_payloads(
            spread(self.payloads, "id"), parsers
        ).withColumnRenamed("freq", "frequency")
        file_points_df = parse_files(self.registry, self.files, self.xls_cells)
        return api_points_df.selectExpr(
            "'api' AS store", *VINTAGE_COLUMNS, *POINT_COLUMNS
        ).union(file_points_df.selectExpr("'file'", *VINTAGE_COLUMNS, *POINT_COLUMNS))
