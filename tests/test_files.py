import sys
from datetime import date
from types import SimpleNamespace

from tests.made_up import (
    make_csv_file,
    as_decimal,
    create_df,
    make_registry_row,
    sheet,
    stored,
    write_tables,
    make_xlsx_file,
)
from tidemark.operators.csv_series import parse_csv
from tidemark.operators.parsing import parse_files, summarize_files
from tidemark.plans.normalize import normalize
from tidemark.queries import DEFAULT_RUN
from tidemark.sources.warehouse import Warehouse
from tidemark.sources.workbooks import decode_workbooks, read_xls


def test_csv_lines_are_parsed_and_classified(spark):
    # The malformed lines are synthetic test data.
    status_by_line = {
        "2023,7.3": "filtered",
        '"2024 JAN","-0.6"': "parsed",
        "2024  FEB, 0.0 ": "parsed",
        "2024 Mar,0.6": "filtered",
        "2024 APR,": "missing",
        "2024 MAY ,1": "filtered",
        '2024 JUN,"1,204.5"': "bad_value",
        '2024 JUN,"1""2"': "bad_value",
        "2024 JUN,1,204.5": "broken_line",
        "2024 FOO,1": "bad_period",
        "": "filtered",
        '"2024 JUL","12': "broken_line",
    }
    files = create_df(
        spark,
        "stored_files",
        [
            stored(
                "a.csv",
                b"\xef\xbb\xbf\xff" + make_csv_file(*status_by_line, newline="\r\n"),
            )
        ],
    )
    registry = create_df(
        spark,
        "file_registry",
        [
            make_registry_row("a.csv", frequency=" Monthly"),
            make_registry_row("a.csv", frequency="annual"),
        ],
    )
    observations = parse_csv(registry, files).orderBy("id", "pos").collect()
    assert [row.status for row in observations if row.id == 1] == list(
        status_by_line.values()
    )
    assert [
        (row.id, row.pos, row.date, row.value)
        for row in observations
        if row.status == "parsed"
    ] == [
        (1, 10, date(2024, 1, 1), as_decimal(-0.6)),
        (1, 11, date(2024, 2, 1), 0),
        (2, 9, date(2023, 1, 1), as_decimal(7.3)),
    ]


def test_workbook_cells_are_decoded_to_text(spark):
    rows_xml = """
        <row r="2"><c r="B2" t="s"><v>0</v></c><c r="C2" t="s"><v>1</v></c>
            <c r="AA2" t="inlineStr"><is><t> </t></is></c></row>
        <row r="3"><c r="A3" s="1"/></row>
        <row r="9"><c r="B9" s="1"><v>45337</v></c><c r="Z9" s="2"><v>45337.75</v></c><c s="3"><v>1.2500</v></c></row>
        <row><c r="B10" s="4"><v>3</v></c><c r="Z10" t="str"><f>A1</f><v>sum</v></c>
            <c r="AA10" s="1"><v>59</v></c></row>"""
    shared_strings = (
        "<si><r><t>Ta</t></r><r><t>ble </t></r><rPh><t>hint</t></rPh></si><si><t/></si>"
    )
    formats = [14, "[$-809]mmm\\ yy", '0.0"days"', "[Red]0\\m"]
    date_row_xml = '<row><c s="1"><v>1</v></c></row>'
    files = [
        stored(
            "a.XLSX",
            make_xlsx_file(
                {"Cover": "", "Data &amp; more": rows_xml}, shared_strings, formats
            ),
        ),
        stored(
            "b.xlsx", make_xlsx_file({"Mac": date_row_xml}, formats=[22], date1904=1)
        ),
        # These files are intentionally corrupt.
        stored("cut.xlsx", make_xlsx_file({"A": date_row_xml})[:-30]),
        stored("half.xlsx", make_xlsx_file({"A": date_row_xml, "B": "<row>"})),
        stored("empty.xlsx", b""),
        stored("other.xls", b"opaque"),
    ]
    cells = decode_workbooks(create_df(spark, "stored_files", files)).collect()
    assert {row.file_path for row in cells if row.error} == {
        "cut.xlsx",
        "half.xlsx",
        "empty.xlsx",
    }
    assert {(row.file_path, row.sheet, row.sheet_idx) for row in cells if row.text} == {
        ("a.XLSX", "Data & more", 1),
        ("b.xlsx", "Mac", 0),
    }
    assert [row.text for row in cells if row.file_path == "b.xlsx"] == [
        "1904-01-02 00:00:00"
    ]
    assert {
        (row.row_idx, row.col_idx): row.text
        for row in cells
        if row.file_path == "a.XLSX"
    } == {
        (0, 0): "Table ",
        (0, 2): " ",
        (1, 0): "2024-02-15 00:00:00",
        (1, 1): "2024-02-15 18:00:00",
        (1, 2): "1.2500",
        (2, 0): "3",
        (2, 1): "sum",
        (2, 2): "1900-02-28 00:00:00",
    }


def test_series_are_extracted_from_worksheets_and_failures_classified(spark):
    two_section_rows = [
        ["Table A"],
        ["", "AAA1", "BBB2", "AAA1"],
        ["2023", "99", "99"],
        ["2024 Q1", "10.5", "0", "7"],
        ["", "note"],
        ["2024 Q7", "1", "1"],
        ["2024 Q2", "", "-3"],
        ["Percentage change"],
        ["2024 Q1", "1.1", "2.2"],
    ]
    datetime_rows = [
        ["", "AAA1"],
        ["2024 Q1", "1", "LATE"],
        ["2024-02-15 00:00:00", "2"],
        ["2024-02-30 00:00:00", "3"],
    ]
    cells = sheet("a.xls", two_section_rows) + sheet(
        "a.xls", datetime_rows, "Dates", 1, top=49
    )
    cases = [
        ({"code_name": "AAA1"}, "parsed"),
        ({"code_name": "BBB2", "file_ext": ".XLS "}, "parsed"),
        ({"code_name": "AAA1", "sheet_name": "Dates"}, "parsed"),
        ({"code_name": "LATE", "sheet_name": "Dates"}, "no_code"),
        ({"code_name": "aaa1"}, "no_code"),
        ({"code_name": "AAA1", "sheet_name": ""}, "no_sheet"),
        ({"code_name": "AAA1", "frequency": "weekly"}, "no_rows"),
        ({"code_name": "AAA1", "file_ext": ".xlsx"}, "unreadable"),
        ({"file_ext": ".csv"}, "no_rows"),
        ({"file_ext": ".ods"}, "unknown_format"),
        ({"file_path": "gone.xls"}, "missing_file"),
        ({"file_path": "gone.csv", "file_ext": ".csv"}, "missing_file"),
    ]
    registry = create_df(
        spark,
        "file_registry",
        [
            {**make_registry_row("a.xls", frequency="quarterly"), **overrides}
            for overrides, _ in cases
        ],
    )
    observations = parse_files(
        registry,
        create_df(spark, "stored_files", [stored("a.xls", b"")]),
        create_df(spark, "sheet_cells", cells),
    )
    assert [row.status for row in sorted(summarize_files(observations).collect())] == [
        status for _, status in cases
    ]
    assert sorted(
        observations.filter("status = 'parsed'")
        .select("id", "pos", "date", "value")
        .collect()
    ) == [
        (1, 3, date(2024, 1, 1), as_decimal(10.5)),
        (2, 3, date(2024, 1, 1), 0),
        (2, 6, date(2024, 4, 1), -3),
        (3, 51, date(2024, 2, 15), 2),
    ]


def test_binary_workbooks_are_staged_using_xls_reader(spark, tmp_path, monkeypatch):
    # Stub xlrd, using its type codes for empty, text, number, date and error cells.
    cell_specs = [
        [(0, ""), (1, "TEA")],
        [(1, "")],
        [(3, 45337.0), (2, 7.0)],
        [(3, 45366.0), (5, 42)],
    ]
    rows = [
        [SimpleNamespace(ctype=cell_type, value=value) for cell_type, value in row]
        for row in cell_specs
    ]
    workbook = SimpleNamespace(
        datemode=0, sheets=lambda: [SimpleNamespace(name="Main", get_rows=lambda: rows)]
    )
    xlrd = SimpleNamespace(
        XL_CELL_TEXT=1,
        XL_CELL_NUMBER=2,
        XL_CELL_DATE=3,
        open_workbook=lambda **kwargs: workbook,
    )
    monkeypatch.setitem(sys.modules, "xlrd", xlrd)
    sheets = list(read_xls(b"opaque"))
    assert sheets[0][1] == {
        (0, 1): "TEA",
        (2, 0): "2024-02-15 00:00:00",
        (2, 1): "7",
        (3, 0): "2024-03-15 00:00:00",
    }

    input_dir = write_tables(
        tmp_path,
        file_registry=[
            make_registry_row("new.xls"),
            make_registry_row("decoded.xls", code_name="JAM"),
        ],
        stored_files=[stored("new.xls", b"opaque"), stored("decoded.xls", b"opaque")],
        sheet_cells=sheet("decoded.xls", [["", "JAM"], ["2024 Jan", "1"]]),
    )
    warehouse = normalize(
        Warehouse.scratch(spark, input_dir),
        DEFAULT_RUN,
        xls_reader=lambda content: sheets,
    )
    staging = warehouse.read("staging_indicators").select("code", "date", "value")
    assert sorted(staging.collect()) == [
        ("JAM", date(2024, 1, 1), 1),
        ("TEA", date(2024, 2, 15), 7),
    ]
