import json
from datetime import date

import pytest

from tests.made_up import as_decimal, create_df, make_fred_body, payload
from tidemark.functions.documents import STRING_CHECK
from tidemark.functions.periods import parse_year
from tidemark.operators.payloads import (
    DEFAULT_PARSERS,
    Parser,
    Publisher,
    parse_payloads,
    point,
    summarize_payloads,
)
from tidemark.operators.points import quarantine_invalid_points
from tidemark.sources.envelopes import parse_envelopes


def parse(spark, payloads, parsers=DEFAULT_PARSERS):
    return parse_payloads(
        parse_envelopes(create_df(spark, "raw_api", payloads)), parsers
    )


def make_bls_point(period="M01", value="3.7", **fields):
    return {
        "year": "2024",
        "period": period,
        "periodName": "",
        "value": value,
        "footnotes": [{}],
        **fields,
    }


def make_bls_body(*series, **fields):
    series_entries = [{"seriesID": "S", "data": data} for data in series]
    return {
        "status": "REQUEST_SUCCEEDED",
        "responseTime": 5,
        "message": [],
        "Results": {"series": series_entries},
        **fields,
    }


def make_bea_body(*points, **fields):
    data = [
        dict(zip(("TimePeriod", "DataValue", "SeriesCode"), point)) for point in points
    ]
    return {"BEAAPI": {"Results": {"Data": data, "Notes": [], **fields}}}


def test_validation_failure_reports_invalid_field_path(spark):
    data_path = "source_data.Results.series[].data[]"
    cases = [
        (
            payload(
                make_bls_body([make_bls_point(latest=None, extra=1)], []), source="bls"
            ),
            None,
        ),
        (payload(make_bls_body([], responseTime=10**25), source="bls"), None),
        (
            payload(make_bls_body([], responseTime="5"), source="bls"),
            "invalid: source_data.responseTime",
        ),
        (
            payload(make_bls_body([], responseTime=5.5), source="bls"),
            "invalid: source_data.responseTime",
        ),
        (
            payload(make_bls_body([], message=[None]), source="bls"),
            "invalid: source_data.message[]",
        ),
        (
            payload(make_bls_body([], message="text"), source="bls"),
            "invalid: source_data.message",
        ),
        (
            payload(
                make_bls_body([make_bls_point(), make_bls_point(value=3.7)]),
                source="bls",
            ),
            f"invalid: {data_path}.value",
        ),
        (
            payload(make_bls_body([make_bls_point(latest=True)]), source="bls"),
            f"invalid: {data_path}.latest",
        ),
        (
            payload(make_bls_body([make_bls_point(footnotes=[None])]), source="bls"),
            f"invalid: {data_path}.footnotes[]",
        ),
        (
            payload(make_bls_body([make_bls_point(footnotes=[[]])]), source="bls"),
            f"invalid: {data_path}.footnotes[]",
        ),
        (payload({"Observations": []}), "invalid: source_data.observations"),
        (payload({"observations": {}}), "invalid: source_data.observations"),
        (payload(make_fred_body(("", ""))), None),
        (
            payload(make_bea_body(Notes=None), source="bea", freq="QSA"),
            "invalid: source_data.BEAAPI.Results.Notes",
        ),
        (
            payload(make_bea_body(), source="bea", freq="M", code_name=None),
            "invalid: meta.code_name",
        ),
        (payload(make_bea_body(), source="bea", freq="QSA", code_name=None), None),
        (payload(make_fred_body(), freq="annual"), "unrouted"),
        (payload({}, source=None), "unrouted"),
    ]
    failures_by_id = dict(
        parse(spark, [row for row, _ in cases])
        .select("id", "failure")
        .distinct()
        .collect()
    )
    assert failures_by_id == {
        row_id: failure for row_id, (_, failure) in enumerate(cases, 1)
    }


def test_each_point_is_assigned_one_status(spark):
    bls_body = make_bls_body(
        [make_bls_point(), make_bls_point("M13"), make_bls_point("S01", "-")],
        [
            make_bls_point("M2", ""),
            make_bls_point(value=" "),
            make_bls_point("4M01", year="202"),
            make_bls_point("1", year="2024/M"),
        ],
    )
    bea_body = make_bea_body(
        ("2024M2", "0", "TEA"),
        ("2024M3", "1", "tea"),
        ("2024M3", "1"),
        ("2024MM3", "1", "TEA"),
        ("2024M4", "NA", "TEA"),
    )
    payloads = [
        payload(bls_body, source="bls"),
        payload(
            make_fred_body(
                ("2024-02-10", "5.33"),
                ("2024-02-30", "."),
                ("2024-02-30", "1"),
                ("2024-02-17", ""),
            ),
            freq="weekly",
        ),
        payload(bea_body, source="bea", freq="M"),
        payload(
            make_bea_body(
                ("2020Q1", "023", "OTHER"), ("2020Q5", "1"), ("2020Q2", "NA")
            ),
            source="bea",
            freq="QSA",
        ),
    ]
    points = parse(spark, payloads).orderBy("id", "pos").collect()
    assert [
        [row.status for row in points if row.id == row_id] for row_id in (1, 2, 3, 4)
    ] == [
        [
            "parsed",
            "bad_period",
            "filtered",
            "missing",
            "bad_value",
            "filtered",
            "filtered",
        ],
        ["parsed", "missing", "bad_period", "bad_value"],
        ["parsed", "filtered", "filtered", "filtered", "bad_value"],
        ["parsed", "bad_period", "missing"],
    ]
    assert [(row.date, row.value) for row in points if row.status == "parsed"] == [
        (date(2024, 1, 1), as_decimal(3.7)),
        (date(2024, 2, 10), as_decimal(5.33)),
        (date(2024, 2, 1), 0),
        (date(2020, 3, 1), 23),
    ]


def test_rejects_and_missing_value_markers_are_reported(spark):
    points_df = parse(
        spark,
        [
            payload(
                make_fred_body(
                    ("2024-01-01", "1"), ("2024-02-01", "1,2"), ("2024-03-01", ".")
                )
            ),
            payload(make_fred_body()),
        ],
    )
    assert sorted(summarize_payloads(points_df).collect()) == [
        (1, "ok", 3, 0, 1, 1, 1, ["."]),
        (2, "ok", 0, 0, 0, 0, 0, []),
    ]
    rejects = sorted(quarantine_invalid_points(points_df).collect())
    assert [
        (stage, reason, json.loads(record)) for stage, reason, record in rejects
    ] == [
        (
            "point",
            "bad_value",
            {"id": 1, "pos": 1, "raw_period": "2024-02-01", "raw_value": "1,2"},
        ),
        ("vintage", "no_rows", {"id": 2}),
    ]


def test_duplicate_json_key_keeps_last_value(spark):
    row = payload(make_fred_body(("2024-01-01", "2")))
    row["payload"] = row["payload"].replace('"value"', '"value": 1, "value"')
    assert parse(spark, [row]).first().value == 2


def test_registers_custom_publisher_alongside_defaults(spark):
    yearbook_publisher = Publisher(
        {"years": [{"y": STRING_CHECK, "v": STRING_CHECK}]},
        f"transform(body.years, item -> {point('item.y', 'item.v')})",
    )
    annual_parser = Parser(parse_year("raw_period"))
    with pytest.raises(ValueError, match="Publisher"):
        DEFAULT_PARSERS.register("yearbook", "annual", annual_parser)
    parsers = DEFAULT_PARSERS.register(
        "yearbook", "annual", Parser("NULL"), yearbook_publisher
    ).register("yearbook", "annual", annual_parser)
    payloads = [
        payload({"years": [{"y": "1999", "v": "7"}]}, source="yearbook", freq="annual"),
        payload(make_fred_body(("2024-01-01", "2"))),
    ]
    assert sorted(
        parse(spark, payloads, parsers).select("date", "value").collect()
    ) == [(date(1999, 1, 1), 7), (date(2024, 1, 1), 2)]
    assert ("yearbook", "annual") not in DEFAULT_PARSERS.routes
