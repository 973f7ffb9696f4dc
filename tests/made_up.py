"""Builders for small input tables. All names, figures and addresses are synthetic test data."""

from __future__ import annotations

import io
import json
import random
import zipfile
from collections.abc import Sequence
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tidemark.schemas import INPUT_TABLES, METHODS


def utc(*parts: int) -> datetime:
    return datetime(*parts, tzinfo=timezone.utc)


def month(offset: int, day: int = 1) -> date:
    """Return the given day of the month that is `offset` months after January 2020."""
    return date(2020 + offset // 12, offset % 12 + 1, day)


def as_decimal(value: object) -> Decimal | None:
    return None if value is None else Decimal(str(value)).quantize(Decimal("0.0001"))


def make_arrow_table(table_name: str, rows: Sequence[dict]) -> pa.Table:
    """Build an input table. Missing columns are null, except the first, which defaults to the 1-based row number."""
    schema = to_arrow_schema(StructType.fromDDL(INPUT_TABLES[table_name]))
    return pa.Table.from_pylist(
        [
            {schema.names[0]: row_number, **row}
            for row_number, row in enumerate(rows, 1)
        ],
        schema,
    )


def create_df(spark: SparkSession, table_name: str, rows: Sequence[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table_name, rows))


def write_tables(data_dir: Path, **tables: Sequence[dict]) -> str:
    """Write all input tables to `data_dir` as Parquet and return its path. Tables not provided are empty."""
    for name in INPUT_TABLES:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def entry(**overrides: object) -> dict:
    return {
        "country": "xa",
        "category": "price",
        "indicator": "Tea",
        "source": "fred",
        "code_name": "TEA",
        "calc": "raw",
        "freq": "monthly",
        "start_year": 2024,
        "start_month": 2,
        "description": "Tea prices",
        **overrides,
    }


def make_staging_row(day: date, value: object, **labels: object) -> dict:
    return {
        "date": day,
        "year": day.year,
        "value": as_decimal(value),
        "source": "fred",
        "code": "TEA",
        "indicator": "Tea",
        "country": "xa",
        "category": "price",
        "frequency": "monthly",
        "method": "raw",
        "description": "Tea prices",
        "processed": utc(2024, 1, 1),
        "load_id": 1,
        **labels,
    }


def make_monthly_series(
    values: Sequence[object], start: int = 0, **labels: object
) -> list[dict]:
    return [
        make_staging_row(month(start + offset), value, **labels)
        for offset, value in enumerate(values)
    ]


def reply(body: object, **overrides: object) -> dict:
    return {
        "entry_id": 1,
        "run_date": date(2026, 1, 15),
        "attempt": 1,
        "fetched_at": utc(2026, 1, 15, 6),
        "http_status": 200,
        "content_type": "application/json",
        "body": json.dumps(body) if isinstance(body, dict) else body,
        **overrides,
    }


def make_fred_body(*observations: tuple[object, object]) -> dict:
    return {
        "observations": [{"date": day, "value": value} for day, value in observations]
    }


def payload(body: object, load_at: datetime = utc(2024, 1, 1), **meta: object) -> dict:
    return {
        "payload": json.dumps(
            {"meta": {**entry(), "checksum": "-", **meta}, "source_data": body}
        ),
        "load_at": load_at,
    }


def make_registry_row(file_path: str, **overrides: object) -> dict:
    return {
        **entry(source="ons"),
        "frequency": "monthly",
        "file_path": file_path,
        "file_ext": Path(file_path).suffix,
        "load_at": utc(2024, 1, 1),
        **overrides,
    }


def stored(file_path: str, content: bytes) -> dict:
    return {"file_path": file_path, "modified_at": utc(2024, 1, 1), "content": content}


def sheet(
    path: str,
    grid: Sequence[Sequence[str]],
    name: str = "Main",
    index: int = 0,
    top: int = 0,
) -> list[dict]:
    return [
        {
            "file_path": path,
            "sheet": name,
            "sheet_idx": index,
            "row_idx": top + row_idx,
            "col_idx": col_idx,
            "text": text,
        }
        for row_idx, row in enumerate(grid)
        for col_idx, text in enumerate(row)
        if text
    ]


def make_csv_file(*lines: str, newline: str = "\n") -> bytes:
    return newline.join(['"Title","Tea"'] * 8 + list(lines)).encode()


def make_xlsx_file(
    sheets: dict[str, str],
    shared_strings: str = "",
    formats: Sequence[int | str] = (),
    date1904: int = 0,
) -> bytes:
    """Build a workbook from each sheet's row XML. Style n + 1 uses `formats[n]`, a built-in ID or a custom code."""
    main_ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rels_ns = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    formats_xml = "".join(
        f"<numFmt numFmtId='{200 + n}' formatCode='{code}'/>"
        for n, code in enumerate(formats)
    )
    styles_xml = "".join(
        f'<xf numFmtId="{code if isinstance(code, int) else 200 + n}"/>'
        for n, code in enumerate(formats)
    )
    parts = {
        "styles": (
            "styles",
            f"<styleSheet {main_ns}><numFmts>{formats_xml}</numFmts><cellXfs><xf/>{styles_xml}</cellXfs></styleSheet>",
        ),
        "strings": ("sharedStrings", f"<sst {main_ns}>{shared_strings}</sst>"),
    }
    sheets_xml = ""
    for sheet_idx, (name, rows_xml) in enumerate(sheets.items()):
        part_name = f"sheet{len(sheets) - sheet_idx}"
        parts[part_name] = (
            "worksheet",
            f"<worksheet {main_ns}><sheetData>{rows_xml}</sheetData></worksheet>",
        )
        sheets_xml += (
            f'<sheet name="{name}" sheetId="{sheet_idx + 1}" r:id="{part_name}"/>'
        )
    rels_xml = "".join(
        f'<Relationship Id="{name}" Type="{rels_ns}/{rel_type}" Target="/xl/{name}.xml"/>'
        for name, (rel_type, _) in parts.items()
    )
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        workbook_xml = (
            f'<workbookPr date1904="{date1904}"/><sheets>{sheets_xml}</sheets>'
        )
        archive.writestr(
            "xl/workbook.xml",
            f'<workbook {main_ns} xmlns:r="{rels_ns}">{workbook_xml}</workbook>',
        )
        archive.writestr(
            "xl/_rels/workbook.xml.rels", f"<Relationships>{rels_xml}</Relationships>"
        )
        for name, (_, part_xml) in parts.items():
            archive.writestr(f"xl/{name}.xml", part_xml)
    return buffer.getvalue()


def fuzz_series_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate random staging rows, loads and backtest requests.

    Key cardinality is low so that ties, duplicates, gaps and conflicts are common.
    """
    rng = random.Random(seed)
    values = [0, 0, 1, -1, 2.5, 100, 100, 100.0001, -40, 9_999_999_999_999.9999]
    footnotes = [
        None,
        None,
        [],
        [{"ref": "P", "text": "early"}],
        [{"ref": "R", "text": "a|b"}, {"ref": "p", "text": "é"}],
    ]
    dates_by_frequency = {
        "weekly": [
            date(2021, 11, 5) + timedelta(days=7 * week + (week % 17 == 0))
            for week in range(70)
        ],
        "monthly": [month(n, day) for n in range(20, 62) for day in (1, 28)]
        + [date(2024, 3, 30), date(2024, 2, 29)],
        "M": [month(n) for n in range(-612, -560)],
        "quarterly": [month(n) for n in range(0, 60, 3)],
        "QSA": [month(n) for n in range(2, 60, 3)],
        "annual": [month(n) for n in range(-48, 60, 12)],
        "Monthly": [month(n) for n in range(24, 30)],
    }
    series_keys = [
        {
            "code": code,
            "country": country,
            "frequency": frequency,
            "method": rng.choice([*METHODS, "YoY"]),
        }
        for code, country in [("A", "xa"), ("A", "xb"), ("a ", "xa"), ("", "all")]
        for frequency in dates_by_frequency
    ]

    def make_row(key: dict, day: date, value: object) -> dict:
        indicator = rng.choice([key["frequency"]] * 9 + ["Öl"])
        category = rng.choice(["price", "trade", "other"])
        unit = rng.choice([None, "", "%"])
        return make_staging_row(
            day,
            value,
            **key,
            indicator=indicator,
            category=category,
            unit=unit,
            footnotes_note=rng.choice(footnotes),
        )

    staging = [
        {
            **make_row(
                key, day, rng.choice([None, *values] + [rng.randrange(90, 110)] * 60)
            ),
            "processed": processed,
        }
        for key in series_keys[2:]
        for day in dates_by_frequency[key["frequency"]]
        for processed in [rng.choice([None, utc(2023, 12, 1), utc(2025, 6, 1)])]
        if rng.random() < 0.95
    ]
    load_days = [
        utc(2023, 12, 31),
        utc(2024, 1, 31),
        utc(2024, 2, 1),
        utc(2024, 9, 9),
        utc(2025, 12, 31),
        utc(2026, 1, 1),
    ]
    load_times = [
        day + timedelta(hours=hour)
        for day in load_days
        for hour in (0, 1, 5, 12, 19, 23)
    ]
    loads = []
    for seq in rng.sample(range(-3_000_000, 9_000_000), 2500):
        is_hot_key = rng.random() < 0.33
        key = series_keys[1] if is_hot_key else rng.choice(series_keys)
        day = (
            month(40)
            if is_hot_key
            else rng.choice(
                dates_by_frequency[key["frequency"]][-12:] + [date(2024, 3, 31)]
            )
        )
        key = {**key, "code": None} if rng.random() < 0.05 else key
        load = {
            **make_row(key, day, rng.choice(values)),
            "seq": seq,
            "load_id": seq // 100_000,
            "processed": rng.choice(load_times),
        }
        loads += [load] * rng.choice([1, 1, 1, 3])
    requests = [
        {
            "country": rng.choice([None, "XA"] + [load["country"]] * 12),
            "indicator": rng.choice([None] + [load["indicator"]] * 12),
            "as_of": rng.choice(
                [
                    None,
                    *load_times,
                    *(ts - timedelta(microseconds=1) for ts in load_times),
                ]
            ),
            "obs_date": rng.choice(
                [None, load["date"], load["date"], date(1999, 1, 1)]
            ),
        }
        for load in rng.choices(loads, k=500)
    ]
    return {
        "staging_indicators": staging,
        "staging_loads": loads,
        "backtest_requests": requests + requests[:20],
    }


_FUZZ_VALUES = [
    "0",
    "1",
    "1.0",
    "-2.5",
    " 7 ",
    "1e2",
    "100",
    "100",
    "-",
    "NA",
    "N/A",
    ".",
    "",
    " ",
    "NaN",
    "1e17",
]
_FUZZ_ROUTES = [
    ("bls", "monthly"),
    ("bls", "annual"),
    ("fred", "monthly"),
    ("fred", "monthly"),
    ("fred", "weekly"),
    ("fred", "quarterly"),
    ("bea", "M"),
    ("bea", "QSA"),
    ("BLS", "monthly"),
    (None, None),
    ("", "M"),
]


def _fuzz_body(rng: random.Random) -> dict:
    """Generate a response body that combines the BLS, BEA and FRED schemas, with occasional wrongly typed values."""

    def random_observations(*periods: str) -> list[tuple]:
        return [
            (rng.choice(periods), rng.choice(_FUZZ_VALUES * 4 + [None, 1.5]))
            for _ in range(rng.randrange(7))
        ]

    footnotes = [
        [],
        [{}],
        [{"code": "P", "text": "early"}, {"code": None, "text": "x"}],
    ]
    bls_data = [
        {
            "year": "2023",
            "period": period,
            "periodName": "",
            "value": value,
            "footnotes": rng.choice(footnotes),
        }
        for period, value in random_observations("M01", "M1", "M02", "M13", "S01")
    ]
    bea_data = [
        {
            "SeriesCode": rng.choice([None, "A", "A", "B"]),
            "TimePeriod": period,
            "DataValue": value,
        }
        for period, value in random_observations(
            "2023M1", "2023M02", "2023MM2", "2023Q1", "2023Q5"
        )
    ]
    return {
        **make_fred_body(
            *random_observations("2023-01-01", "2023-1-1", "2023-02-01", "2023-02-30")
        ),
        "status": "",
        "responseTime": 1,
        "message": [],
        "Results": {"series": [{"seriesID": "A", "data": bls_data}] * 2},
        "BEAAPI": {"Results": {"Data": bea_data, "Notes": [{}]}},
        "extra": [[1, None], {"é": True}],
    }


def _fuzz_csv(rng: random.Random) -> bytes:
    periods = [
        "2023",
        "2023 Q1",
        "2023 JAN",
        '"2023 FEB"',
        "2023  MAR",
        "2023 Apr",
        "2023 JAN ",
        '"2023 MAY',
    ]
    return make_csv_file(
        *(f"{rng.choice(periods)},{rng.choice(_FUZZ_VALUES)}" for _ in range(60))
    )


def _fuzz_grid(rng: random.Random) -> list[list[str]]:
    labels = [
        "2022",
        "2023",
        "2023 Q1",
        "",
        "2023 Q9",
        "2023 Q1",
        "2023 jan",
        "2023 FEB",
        "2023 Foo",
        "Change",
        "2023 MAR",
    ]
    return [["Title"], ["", "A", "B", "A"]] + [
        [label, *rng.choices(_FUZZ_VALUES, k=3)] for label in labels
    ]


def _grid_to_xml_rows(grid: Sequence[Sequence[str]]) -> str:
    format_cell = '<c r="{}{}" t="inlineStr"><is><t>{}</t></is></c>'.format
    rows = (
        "".join(
            format_cell(letter, row_number, text) for letter, text in zip("ABCD", row)
        )
        for row_number, row in enumerate(grid, 1)
    )
    return "".join(f"<row>{cells}</row>" for cells in rows)


def fuzz_catalog_tables(seed: int = 11) -> dict[str, list[dict]]:
    """Generate a random catalog with its selections, responses, vintages and files, using low-cardinality keys."""
    rng = random.Random(seed)
    countries = ["xa", "Xa", "xb", ""]
    indicators = ["Tea", "TEA", "Öl", "öl "]
    codes = [None, "", "A", "B", "C"]
    sources = [
        None,
        "",
        "BLS",
        "bls",
        "bls",
        "fred",
        "fred",
        "bea",
        "bea",
        "ons",
        "ons",
        "ons",
    ]
    urls = [
        None,
        "",
        *(
            f"https://files.example/{name}"
            for name in ("a?FORMAT=csv.xls", "b.XLSX", "c.xls", "d.ods", "e.xls")
        ),
    ]
    etags = [None, "", '"1"', '"2"']
    paths = [
        f"downloads/{name}"
        for name in (
            "a.csv",
            "B.csv",
            "c.xls",
            "é.xlsx",
            "e.ods",
            "gone.csv",
            "gone.xls",
        )
    ]

    def random_labels() -> dict:
        return {
            "country": rng.choice(countries),
            "indicator": rng.choice(indicators),
            "category": rng.choice(["price", "trade"]),
        }

    catalog = [
        entry(
            **random_labels(),
            source=rng.choice(sources),
            code_name=rng.choice(codes + [f"U{n}"] * 3),
            url=rng.choice(urls) if n % 2 else None,
            freq=rng.choice([None, "m", "M", "QSA", "monthly", "monthly"]),
            start_year=rng.choice([None, 0, 2024, 2025, 2026, 2030]),
            start_month=rng.choice([None, 1, 11, 11]),
            dataset=rng.choice([None, "", "ITA", "NIPA", "nipa"]),
            table_name=rng.choice([None, "", f"T{n // 9}"]),
            description=rng.choice([None, ""] + ["x"] * 9),
        )
        for n in range(260)
    ]
    selections = [
        {
            "country": rng.choice([None, None, *countries]),
            "indicator": rng.choice([None, None, "", *indicators]),
            "category": rng.choice([None, "", "price", "Price"]),
            "sources": rng.choice(
                [
                    None,
                    None,
                    [],
                    [None],
                    [""],
                    ["bls", "bls", "ons"],
                    ["BLS"],
                    ["fred", None],
                ]
            ),
        }
        for _ in range(200)
    ]
    valid_body = {
        "status": "REQUEST_SUCCEEDED",
        "Results": {"series": []},
        "observations": [],
        "BEAAPI": {"Results": {"Data": []}},
    }
    bodies = [
        valid_body,
        valid_body,
        valid_body,
        None,
        "",
        "[]",
        "{}",
        '{"observations": []} {}',
        '{"observations": [',
        {**valid_body, "error_code": None},
        {**valid_body, "status": "no", "message": ["the daily threshold"]},
        {"message": ["other", "daily threshold"]},
        {**valid_body, "BEAAPI": {"Results": {"Data": [], "Error": {}}}},
        {"BEAAPI": {"Results": {"Data": [], "Error": [1]}}},
        {"observations": None, "Results": [], "status": "REQUEST_SUCCEEDED"},
    ]
    api_responses = [
        reply(
            rng.choice(bodies),
            response_id=response_id,
            entry_id=rng.choice([rng.randrange(270), rng.randrange(25)]),
            attempt=rng.randrange(1, 5),
            run_date=date(2026, 1, rng.choice([2, 15])),
            fetched_at=utc(2026, 1, 2, rng.randrange(3), rng.randrange(60)),
            http_status=rng.choice(
                [None, 200, 200, 200, 304, 401, 429, 429, 500, 503, 600]
            ),
            content_type=rng.choice(
                [None, "text/json", "Application/JSON; x"] + ["application/json"] * 9
            ),
        )
        for response_id in range(900)
    ]
    file_responses = [
        {
            "response_id": response_id,
            "url": rng.choice(urls[2:]),
            "attempt": rng.randrange(1, 3),
            "fetched_at": utc(2026, 1, 15),
            "http_status": rng.choice([None, 404] + [200] * 7),
            "etag": rng.choice(etags[1:]),
            "content_type": rng.choice([None, "text/html; x", "text/csv", "text/csv"]),
            "content": rng.choice([None, b"", b"1", b"22", b"22"]),
        }
        for response_id in range(14)
    ]
    load_times = [
        utc(2024, 1, 1),
        utc(2024, 1, 1),
        utc(2025, 1, 1),
        utc(2025, 6, 30),
        utc(2025, 7, 1),
    ]
    csv_bytes = _fuzz_csv(rng)
    xlsx_bytes = make_xlsx_file({"Main": _grid_to_xml_rows(_fuzz_grid(rng))})
    return {
        "indicator_catalog": catalog,
        "run_selections": selections,
        "api_responses": api_responses + api_responses[:90],
        "file_responses": file_responses + file_responses[:4],
        "raw_api": [
            payload(
                _fuzz_body(rng),
                rng.choice(load_times),
                **random_labels(),
                source=source,
                freq=freq,
                code_name=rng.choice(codes),
                checksum=str(n),
                calc=rng.choice([None, "raw", "mom", "mom"]),
            )
            for n, (source, freq) in enumerate(rng.choices(_FUZZ_ROUTES, k=600))
        ],
        "file_registry": [
            make_registry_row(
                rng.choice(paths),
                **random_labels(),
                code_name=rng.choice(codes[1:]),
                etag=rng.choice(etags),
                load_at=rng.choice(load_times),
                sheet_name=rng.choice([None, None, "Main", "Other"]),
                frequency=rng.choice(["monthly", "quarterly", "annual", "Monthly"]),
                source=rng.choice(["ons", "fred"]),
            )
            for _ in range(200)
        ],
        "stored_files": [
            stored(*file)
            for file in zip(
                [*paths[:5], "x"],
                [csv_bytes, _fuzz_csv(rng), b"", xlsx_bytes, b"", csv_bytes],
            )
        ],
        "sheet_cells": sheet("downloads/c.xls", _fuzz_grid(rng))
        + sheet("downloads/gone.xls", _fuzz_grid(rng), index=1),
    }
