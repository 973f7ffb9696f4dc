"""Load catalog trees and quarantine invalid files and entries."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tidemark.operators.catalog import quarantine_invalid_entries
from tidemark.operators.ordering import with_global_row_number
from tidemark.operators.rejects import to_quarantine_records
from tidemark.plans.run import Run
from tidemark.session import materialize
from tidemark.sources.catalog_trees import read_catalogs
from tidemark.sources.warehouse import Warehouse


def load_catalog(warehouse: Warehouse, folder: str, run: Run) -> DataFrame:
    """Return all rows of the catalog trees under `folder`, recording unusable files and invalid entries in quarantine."""
    catalog_rows = materialize(read_catalogs(warehouse.spark, folder))
    rejected_files = to_quarantine_records(
        catalog_rows.filter("status != 'loaded'"),
        "catalog_file",
        "status",
        ["file_path"],
    )
    warehouse.quarantine(
        rejected_files.union(
            quarantine_invalid_entries(catalog_rows.filter("status = 'loaded'"))
        ),
        run.id,
        f"{run.id}-catalog",
    )
    return catalog_rows.drop("file_path")


def to_live_catalog(catalog_rows: DataFrame) -> DataFrame:
    """Return the loaded entries, numbered in declaration order and ready to be fetched."""
    entries = with_global_row_number(
        catalog_rows.filter("status = 'loaded'"), ["root", "position"], "entry_id"
    )
    return entries.drop("root", "position", "status")
