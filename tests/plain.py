"""Slow pure-Python reference implementations of steps that SQL can't express, written independently of the library."""

from __future__ import annotations

import hashlib
import io
import json
import re
import zipfile
from collections import defaultdict
from datetime import date, datetime, timedelta
from pathlib import Path
from xml.dom import minidom

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from tests.compare import open_duckdb, run_sql
from tidemark.queries import analytics_sql, fetching_sql


def query_records(connection: duckdb.DuckDBPyConnection, sql: str) -> list[dict]:
    return run_sql(connection, sql).to_pylist()


def _canonical_json(value: object) -> str:
    if isinstance(value, dict):
        return (
            "{"
            + ", ".join(
                f"{_canonical_json(key)}: {_canonical_json(value[key])}"
                for key in sorted(value)
            )
            + "}"
        )
    if isinstance(value, list):
        return "[" + ", ".join(map(_canonical_json, value)) + "]"
    return json.dumps(value)


def checksum(document: object) -> str:
    return hashlib.sha256(_canonical_json(document).encode()).hexdigest()


def _read_sheet_cells(content: bytes) -> list[tuple]:
    archive = zipfile.ZipFile(io.BytesIO(content))

    def find_elements(part: str, tag: str) -> list:
        part_exists = f"xl/{part}" in archive.namelist()
        return (
            minidom.parseString(archive.read(f"xl/{part}")).getElementsByTagName(tag)
            if part_exists
            else []
        )

    def get_text(node: minidom.Element, tag: str) -> str:
        return "".join(
            child.data
            for element in node.getElementsByTagName(tag)
            for child in element.childNodes
        )

    shared_strings = [
        get_text(item, "t") for item in find_elements("sharedStrings.xml", "si")
    ]
    rel_targets = {
        rel.getAttribute("Id"): rel.getAttribute("Target")
        for rel in find_elements("_rels/workbook.xml.rels", "Relationship")
    }
    date_format_ids = {"14"} | {
        item.getAttribute("numFmtId")
        for item in find_elements("styles.xml", "numFmt")
        if "yy" in item.getAttribute("formatCode")
    }
    style_format_ids = [
        style.getAttribute("numFmtId")
        for style in find_elements("styles.xml", "cellXfs")[0].childNodes
    ]
    uses_1904_epoch = (
        find_elements("workbook.xml", "workbookPr")[0].getAttribute("date1904") == "1"
    )
    epoch = datetime(1904, 1, 1) if uses_1904_epoch else datetime(1899, 12, 30)
    cells = []
    for sheet_idx, sheet in enumerate(find_elements("workbook.xml", "sheet")):
        grid = []
        for cell in find_elements(
            rel_targets[sheet.getAttribute("r:id")].removeprefix("/xl/"), "c"
        ):
            cell_text = (
                shared_strings[int(get_text(cell, "v"))]
                if cell.getAttribute("t") == "s"
                else get_text(cell, "t") + get_text(cell, "v")
            )
            if style_format_ids[int(cell.getAttribute("s") or 0)] in date_format_ids:
                cell_text = str(epoch + timedelta(days=float(cell_text)))
            col_letters, row = re.fullmatch(
                r"([A-Z]+)(\d+)", cell.getAttribute("r")
            ).groups()
            if cell_text:
                grid.append((int(row), (len(col_letters), col_letters), cell_text))
        rows, columns = sorted({cell[0] for cell in grid}), sorted(
            {cell[1] for cell in grid}
        )
        cells += [
            (
                sheet_idx,
                rows.index(row),
                columns.index(column),
                sheet.getAttribute("name"),
                cell_text,
            )
            for row, column, cell_text in grid
        ]
    return cells


def with_xlsx_cells(connection: duckdb.DuckDBPyConnection) -> duckdb.DuckDBPyConnection:
    cells = [
        (file["file_path"], *cell)
        for file in query_records(
            connection, "FROM stored_files WHERE file_path ILIKE '%.xlsx'"
        )
        if zipfile.is_zipfile(io.BytesIO(file["content"]))
        for cell in _read_sheet_cells(file["content"])
    ]
    column_names = ["file_path", "sheet_idx", "row_idx", "col_idx", "sheet", "text"]
    connection.register(
        "xlsx_cells", pa.table(list(map(list, zip(*cells))), names=column_names)
    )
    return connection


def build_expected_fetch_tables(
    data_dir: str, output_dir: Path, supersede: bool = True
) -> duckdb.DuckDBPyConnection:
    """Write the tables expected after a fetch and return a connection to them. Inserted records have `is_new` set."""
    connection = open_duckdb(data_dir)
    raw, registry, files = (
        query_records(connection, f"SELECT *, false AS is_new FROM {name}")
        for name in ("raw_api", "file_registry", "stored_files")
    )
    catalog = {
        row["entry_id"]: row
        for row in query_records(connection, "FROM indicator_catalog")
    }

    seen_checksums = {json.loads(row["payload"])["meta"]["checksum"] for row in raw}
    ok_responses_sql = f"""
        SELECT DISTINCT r.* FROM api_responses r JOIN ({fetching_sql.API_FETCH}) USING (response_id)
        WHERE outcome = 'ok' ORDER BY response_id"""
    for response in query_records(connection, ok_responses_sql):
        body = json.loads(response["body"])
        if checksum(body) not in seen_checksums:
            seen_checksums.add(checksum(body))
            envelope = json.dumps(
                {
                    "meta": {
                        **catalog[response["entry_id"]],
                        "checksum": checksum(body),
                    },
                    "source_data": body,
                }
            )
            raw.append(
                {
                    "id": max(row["id"] for row in raw) + 1,
                    "payload": envelope,
                    "load_at": response["fetched_at"],
                    "is_new": True,
                }
            )

    file_fetch_sql = (
        fetching_sql.FILE_FETCH if supersede else fetching_sql.FILE_FETCH_BY_NEWEST_ETAG
    )
    downloads_sql = f"""
        SELECT entry_id, file_ext, r.* FROM ({file_fetch_sql})
        JOIN ({fetching_sql.PLANNED_DOWNLOADS}) USING (entry_id) JOIN indicator_catalog USING (entry_id)
        JOIN ({fetching_sql.LAST_FILE_RESPONSES}) r USING (url)
        WHERE action IN ('downloaded', 'refetched') ORDER BY response_id, entry_id"""
    for new_id, download in enumerate(
        query_records(connection, downloads_sql), max(row["id"] for row in registry) + 1
    ):
        entry = catalog[download["entry_id"]]
        new_record = {
            **entry,
            **download,
            "id": new_id,
            "file_path": f"new/{new_id}{download['file_ext']}",
            "is_new": True,
        }
        if supersede:
            key_cols = ("source", "code_name", "indicator")
            registry = [
                row
                for row in registry
                if row["is_new"] or any(row[name] != entry[name] for name in key_cols)
            ]
        registry.append(
            {
                **new_record,
                "frequency": entry["freq"],
                "load_at": download["fetched_at"],
            }
        )
        files.append(new_record)

    tables = {"raw_api": raw, "file_registry": registry, "stored_files": files}
    for name in (*tables, "sheet_cells", "staging_indicators"):
        input_table = run_sql(connection, f"SELECT *, false AS is_new FROM {name}")
        pq.write_table(
            (
                pa.Table.from_pylist(tables[name], input_table.schema)
                if name in tables
                else input_table
            ),
            output_dir / f"{name}.parquet",
        )
    return with_xlsx_cells(open_duckdb(str(output_dir)))


def compute_monthly_changes(
    connection: duckdb.DuckDBPyConnection,
) -> dict[tuple, dict[date, float]]:
    changes = defaultdict(dict)
    for row in query_records(connection, analytics_sql.MONTHLY_CHANGES):
        changes[tuple(row["series"])][row["month"]] = float(row["change"])
    return changes
