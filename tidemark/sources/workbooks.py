"""Decode Excel workbooks into a long-format table of cells, since Spark has no built-in reader for them.

Only decoding runs in Python, one workbook at a time on the executors. Extracting series from the cells
is handled by `operators.worksheets`.
"""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
from collections.abc import Callable, Iterable, Iterator
from datetime import datetime, timedelta
from xml.etree.ElementTree import Element, fromstring, iterparse

import pyarrow as pa
from pyspark.sql import DataFrame

from tidemark.schemas import SHEET_CELLS_SCHEMA

# Returns a workbook's sheets in tab order, each as its name and its non-empty cells keyed by (row, column).
SheetReader = Callable[[bytes], Iterable[tuple[str, dict[tuple[int, int], str]]]]

# IDs of the built-in date and time number formats (ECMA-376, part 1, 18.8.30).
_BUILT_IN_DATE_FORMATS = {
    *range(14, 23),
    *range(27, 37),
    *range(45, 48),
    *range(50, 59),
}
_FORMAT_LITERALS = re.compile(r'"[^"]*"|\[[^\]]*\]|[\\_*].')
_CELL_TYPES = {
    "sheet": pa.string(),
    "sheet_idx": pa.int32(),
    "row_idx": pa.int32(),
    "col_idx": pa.int32(),
    "text": pa.string(),
    "error": pa.string(),
}
_CELLS_PER_BATCH = 20_000


def _extract_text(item: Element) -> str:
    """Return a plain string's text or the concatenated runs of a rich text string, excluding phonetic hints."""
    return "".join(
        node.text or ""
        for node in (*item.iterfind("{*}t"), *item.iterfind("{*}r/{*}t"))
    )


def _parse_column_number(cell_ref: str) -> int:
    number = 0
    for letter in cell_ref.rstrip("0123456789").upper():
        number = number * 26 + ord(letter) - ord("A") + 1
    return number


def _format_serial_date(serial: str, use_1904_epoch: bool) -> str:
    try:
        days = float(serial)
        # Excel's 1900 date system incorrectly treats 1900 as a leap year.
        epoch = (
            datetime(1904, 1, 1)
            if use_1904_epoch
            else datetime(1899, 12, 31 if days < 60 else 30)
        )
        return (epoch + timedelta(seconds=round(days * 86_400))).isoformat(" ")
    except (ValueError, OverflowError):
        return serial


class _Workbook:
    """A minimal .xlsx parser that loads only the parts needed to read cells as text."""

    def __init__(self, content: bytes):
        self.archive = zipfile.ZipFile(io.BytesIO(content))
        workbook = self._part("xl/workbook.xml")
        relationships = self._part("xl/_rels/workbook.xml.rels")
        parts_by_id, parts_by_type = {}, {}
        for rel in relationships:
            target = posixpath.normpath(
                posixpath.join("/xl", rel.attrib["Target"])
            ).lstrip("/")
            parts_by_id[rel.get("Id")] = parts_by_type[
                rel.get("Type", "").rpartition("/")[2]
            ] = target
        self.sheets = []
        for sheet in workbook.iterfind("{*}sheets/{*}sheet"):
            attributes = {
                name.rpartition("}")[2]: value for name, value in sheet.items()
            }
            self.sheets.append((attributes["name"], parts_by_id[attributes["id"]]))
        self.from_1904 = any(
            item.get("date1904") in ("1", "true")
            for item in workbook.iterfind("{*}workbookPr")
        )
        self.strings = [
            _extract_text(item)
            for item in self._part(parts_by_type.get("sharedStrings")).iterfind("{*}si")
        ]
        self.date_styles = self._date_styles(self._part(parts_by_type.get("styles")))

    def _part(self, name: str | None) -> Element:
        return fromstring(self.archive.read(name)) if name else Element("absent")

    @staticmethod
    def _date_styles(styles: Element) -> set[str]:
        is_date = dict.fromkeys(_BUILT_IN_DATE_FORMATS, True)
        for custom_format in styles.iterfind("{*}numFmts/{*}numFmt"):
            format_code = _FORMAT_LITERALS.sub("", custom_format.get("formatCode", ""))
            is_date[int(custom_format.attrib["numFmtId"])] = bool(
                set(format_code.lower()) & set("ymdhs")
            )
        cell_formats = styles.iterfind("{*}cellXfs/{*}xf")
        return {
            str(style_id)
            for style_id, fmt in enumerate(cell_formats)
            if is_date.get(int(fmt.get("numFmtId", 0)))
        }

    def _text(self, cell: Element, namespace: str) -> str:
        cell_type = cell.get("t", "n")
        if cell_type == "inlineStr":
            return "".join(map(_extract_text, cell.findall(namespace + "is")))
        raw_value = cell.findtext(namespace + "v")
        if not raw_value:
            return ""
        if cell_type == "s":
            return self.strings[int(raw_value)]
        if cell_type == "b":
            return "true" if raw_value == "1" else "false"
        if cell_type == "d":
            return (
                raw_value[:19].replace("T", " ")
                if "T" in raw_value
                else f"{raw_value} 00:00:00"
            )
        is_date = cell_type == "n" and cell.get("s", "0") in self.date_styles
        return _format_serial_date(raw_value, self.from_1904) if is_date else raw_value

    def grid(self, part_name: str) -> dict[tuple[int, int], str]:
        grid, row_number = {}, 0
        for _, row in iterparse(self.archive.open(part_name)):
            if row.tag.rpartition("}")[2] != "row":
                continue
            namespace = row.tag.removesuffix("row")
            row_number = int(row.get("r", row_number + 1))
            column_number = 0
            for cell in row.findall(namespace + "c"):
                column_number = (
                    _parse_column_number(cell.get("r", "")) or column_number + 1
                )
                if text := self._text(cell, namespace):
                    grid[row_number, column_number] = text
            row.clear()
        return grid


def read_xlsx(content: bytes) -> Iterator[tuple[str, dict]]:
    """Read the sheets of an .xlsx (zipped XML) workbook using only the standard library."""
    workbook = _Workbook(content)
    return ((name, workbook.grid(part_name)) for name, part_name in workbook.sheets)


def read_xls(content: bytes) -> Iterator[tuple[str, dict]]:
    """Read the sheets of a legacy binary .xls workbook. Requires the optional xlrd package."""
    import xlrd

    workbook = xlrd.open_workbook(file_contents=content, logfile=io.StringIO())

    def format_cell(cell: xlrd.sheet.Cell) -> str:
        if cell.ctype == xlrd.XL_CELL_DATE:
            return _format_serial_date(repr(cell.value), workbook.datemode == 1)
        return (
            repr(cell.value).removesuffix(".0")
            if cell.ctype == xlrd.XL_CELL_NUMBER
            else cell.value
        )

    supported_types = (xlrd.XL_CELL_TEXT, xlrd.XL_CELL_NUMBER, xlrd.XL_CELL_DATE)
    for sheet in workbook.sheets():
        cells = (
            (row, col, cell)
            for row, row_cells in enumerate(sheet.get_rows())
            for col, cell in enumerate(row_cells)
        )
        yield sheet.name, {
            (row, col): format_cell(cell)
            for row, col, cell in cells
            if cell.ctype in supported_types and format_cell(cell)
        }


def _iter_cells(sheets: Iterable[tuple[str, dict]]) -> Iterator[tuple]:
    for sheet_idx, (name, grid) in enumerate(sheets):
        row_idx = {row: idx for idx, row in enumerate(sorted({row for row, _ in grid}))}
        col_idx = {col: idx for idx, col in enumerate(sorted({col for _, col in grid}))}
        for (row, col), text in grid.items():
            yield name, sheet_idx, row_idx[row], col_idx[col], text, None


def _decode_batches(
    batches: Iterator[pa.RecordBatch], reader: SheetReader
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, content in zip(*batch.columns):
            try:
                cells = list(_iter_cells(reader(content.as_py())))
            except (ImportError, MemoryError):
                raise
            except Exception as exc:
                cells = [(None, None, None, None, None, f"{type(exc).__name__}: {exc}")]
            for start in range(0, len(cells), _CELLS_PER_BATCH):
                chunk = cells[start : start + _CELLS_PER_BATCH]
                columns = [
                    pa.array(values, dtype)
                    for values, dtype in zip(zip(*chunk), _CELL_TYPES.values())
                ]
                yield pa.record_batch(
                    [pa.repeat(path, len(chunk)), *columns],
                    names=["file_path", *_CELL_TYPES],
                )


def decode_workbooks(
    files_df: DataFrame, extension: str = ".xlsx", reader: SheetReader = read_xlsx
) -> DataFrame:
    """Decode files with the given extension into one row per non-empty cell, or one `error` row per corrupt file.

    Row and column indexes are zero-based and skip entirely empty rows and columns. Numbers keep their stored
    representation, except that date-formatted numbers are converted to `yyyy-MM-dd HH:mm:ss`.
    """
    workbooks_df = files_df.filter(f"endswith(lower(file_path), '{extension}')").select(
        "file_path", "content"
    )
    return workbooks_df.mapInArrow(
        lambda batches: _decode_batches(batches, reader),
        f"{SHEET_CELLS_SCHEMA}, error string",
    )
