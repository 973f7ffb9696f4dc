"""Tests that compare query results on small inputs with hand-calculated expected values."""

from datetime import date

import pytest

from tests.compare import assert_same_rows
from tests.made_up import (
    make_csv_file,
    as_decimal,
    make_fred_body,
    month,
    make_monthly_series,
    payload,
    make_registry_row,
    sheet,
    make_staging_row,
    stored,
    utc,
    write_tables,
)
from tidemark.queries import analytics, marts, realtime, vintages


def make_bls_body(*points):
    common_fields = {"year": "2024", "periodName": "", "footnotes": []}
    data = [
        {**common_fields, "period": period, "value": value} for period, value in points
    ]
    return {
        "status": "",
        "responseTime": 1,
        "message": [],
        "Results": {"series": [{"seriesID": "TEA", "data": data}]},
    }


def make_bea_body(*points):
    data = [
        {"SeriesCode": "TEA", "TimePeriod": period, "DataValue": value}
        for period, value in points
    ]
    return {"BEAAPI": {"Results": {"Data": data, "Notes": []}}}


@pytest.fixture(scope="module")
def every_format(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("formats"),
        raw_api=[
            payload(make_bls_body(("M02", "1.5"), ("M13", "-")), source="bls"),
            payload(make_fred_body(("2024-02-10", ".")), freq="weekly"),
            payload(make_bea_body(("2024M2", "1,204.5")), source="bea", freq="M"),
            payload(
                make_bea_body(("2024Q1", "2.5E3")),
                source="bea",
                freq="QSA",
                indicator="Jam",
            ),
        ],
        file_registry=[
            make_registry_row("a.csv", file_ext=".CSV\t"),
            make_registry_row("b.xls", indicator="Jam"),
        ],
        stored_files=[
            stored(
                "a.csv",
                make_csv_file("2024,1", "2024 Q2,2", "2024 FEB,0.00005", "2024 MAR,"),
            ),
            stored("b.xls", b"opaque"),
        ],
        sheet_cells=sheet(
            "b.xls",
            [["", "TEA"], ["2024-02-15 00:00:00", "023"], ["2024-03-15 00:00:00"]],
        ),
    )


def test_normalizes_all_period_label_formats(spark, every_format):
    actual = (
        vintages.period_normalize(spark, every_format)
        .select("source", "raw_period", "date")
        .collect()
    )
    assert sorted(actual) == [
        ("bea", "2024M2", date(2024, 2, 1)),
        ("bea", "2024Q1", date(2024, 3, 1)),
        ("bls", "2024/M02", date(2024, 2, 1)),
        ("bls", "2024/M13", None),
        ("fred", "2024-02-10", date(2024, 2, 10)),
        ("ons", "2024", date(2024, 1, 1)),
        ("ons", "2024 FEB", date(2024, 2, 1)),
        ("ons", "2024 MAR", date(2024, 3, 1)),
        ("ons", "2024 Q2", date(2024, 4, 1)),
        ("ons", "2024-02-15 00:00:00", date(2024, 2, 15)),
        ("ons", "2024-03-15 00:00:00", date(2024, 3, 15)),
    ]


def test_parses_missing_markers_and_values_in_all_formats(spark, every_format):
    assert sorted(vintages.missing_marker_filter(spark, every_format).collect()) == [
        ("api", "bls", "monthly", "-", 1, 1),
        ("api", "fred", "weekly", ".", 1, 1),
        ("file", "ons", "monthly", "", 2, 2),
    ]
    assert sorted(vintages.value_to_decimal(spark, every_format).collect()) == [
        ("api", 1, 0, "1.5", as_decimal(1.5)),
        ("api", 3, 0, "1,204.5", None),
        ("api", 4, 0, "2.5E3", 2500),
        ("file", 1, 11, "0.00005", as_decimal(0.0001)),
        ("file", 2, 1, "023", 23),
    ]
    summary = vintages.parse_summary(spark, every_format)
    assert sorted(
        summary.select(
            "source", "indicator", "received", "parsed_rows", "missing", "markers"
        ).collect()
    ) == [
        ("bea", "Jam", 1, 1, 0, "[]"),
        ("bea", "Tea", 1, 0, 0, "[]"),
        ("bls", "Tea", 2, 1, 1, '["-"]'),
        ("fred", "Tea", 1, 0, 1, '["."]'),
        ("ons", "Jam", 2, 1, 1, '[""]'),
        ("ons", "Tea", 4, 1, 1, '[""]'),
    ]


def test_mart_lags_by_calendar_period_and_emits_one_row_per_match(spark, tmp_path):
    rows = [
        make_staging_row(month(n), value, method="mom")
        for n, value in ((0, -200), (1, -100), (3, 0), (4, 5))
    ]
    rows += [
        make_staging_row(month(n), value, method="yoy", code="Y")
        for n, value in ((0, 80), (12, 100))
    ]
    weekly_values = {month(0, 4): 1, month(0, 11): 3, month(1): 7}
    rows += [
        make_staging_row(day, value, method="net", code="W")
        for day, value in weekly_values.items()
    ]
    mart = marts.indicator_mart(spark, write_tables(tmp_path, staging_indicators=rows))
    expected = [
        (1, None, None),
        (2, -200, -50),
        (3, None, None),
        (4, 0, None),
        (5, None, None),
        (6, 80, 25),
    ]
    expected += [(7, None, None), (8, None, None), (9, 1, 6), (9, 3, 4)]
    assert sorted(mart.select("id", "prev_value", "final_metric").collect()) == expected


def test_single_metric_query_selects_same_peer_as_extended_mart(spark, tmp_path):
    rows = make_monthly_series(
        [50, 60], code="NEW", method="mom"
    ) + make_monthly_series([40], code="ANCIENT", method="mom")
    folder = write_tables(tmp_path, staging_indicators=rows)
    for query in (marts.indicator_mart_extended, marts.pct_change_mom):
        assert query(spark, folder).filter("id = 2").select("prev_value").collect() == [
            (50,)
        ]


def test_release_calendar(spark, tmp_path):
    releases = [
        (0, (2, 10)),
        (1, (3, 11)),
        (0, (3, 20)),
        (2, (4, 15)),
        (3, (5, 13)),
        (3, (5, 13)),
        (4, (6, 20)),
    ]
    loads = [
        make_staging_row(month(n), 1, processed=utc(2020, *month_day, 23))
        for n, month_day in reversed(releases)
    ]
    (row,) = realtime.release_calendar(
        spark, write_tables(tmp_path, staging_loads=loads)
    ).collect()
    # Publication lags are 39, 45, 42 and 50 days; intervals between releases are 35, 28 and 38 days.
    assert row[4:] == (4, date(2020, 6, 20), 42, 35, date(2020, 7, 25))


def test_realtime_growth_compares_first_release_with_revised_values(spark, tmp_path):
    releases = [(0, 100, 2), (0, 80, 3), (1, 88, 3), (0, 110, 4), (1, 99, 5)]
    loads = [
        make_staging_row(month(n), value, processed=utc(2020, release_month, 10))
        for n, value, release_month in releases
    ]
    growth = realtime.realtime_growth(
        spark, write_tables(tmp_path, staging_loads=loads)
    )
    actual = growth.select("date", "first_pct", "final_pct", "sign_flipped").collect()
    assert sorted(actual) == [(month(0), None, None, None), (month(1), 10, -10, True)]


def test_vintage_diff_and_staging_lineage(spark, tmp_path):
    def make_vintage(day, **values):
        points = [(f"2020-{name[1:]}-01", str(value)) for name, value in values.items()]
        return payload(make_fred_body(*points), utc(2024, 1, day))

    folder = write_tables(
        tmp_path,
        raw_api=[
            make_vintage(3, m2=2, m3=30, m4=4),
            make_vintage(1, m1=1, m2=2, m3=3),
            make_vintage(2),
        ],
        staging_indicators=make_monthly_series([9, 2, 3, None, 5]),
    )
    assert sorted(vintages.vintage_diff(spark, folder).collect()) == [
        ("api", 1, 2, 1, 1, 1, 1, month(2)),
        ("api", 2, None, 3, 0, 0, 0, None),
    ]
    assert sorted(vintages.staging_lineage(spark, folder).collect()) == [
        (1, "contradicted", 1, 1, None, None),
        (2, "confirmed", 2, 2, "api", 2),
        (3, "outdated", 2, 30, "api", 2),
        (4, "contradicted", 1, 4, None, None),
        (5, "untraced", 0, None, None, None),
    ]


def test_seasonal_adjustment_removes_december_peak_from_linear_trend(spark, tmp_path):
    rows = make_monthly_series([100 + n + 12 * (n % 12 == 11) for n in range(24)])
    actual = analytics.seasonal_adjustment(
        spark, write_tables(tmp_path, staging_indicators=rows)
    )
    expected = [
        (
            month(n),
            101 + n if 6 <= n < 18 else None,
            11 if n % 12 == 11 else -1,
            101 + n,
        )
        for n in range(24)
    ]
    assert_same_rows(
        actual.select("month", "trend", "seasonal", "adjusted").collect(), expected
    )
