import hashlib
import random
from datetime import date
from decimal import ROUND_HALF_UP, Decimal, localcontext

import pyarrow as pa
import pytest

from tests.made_up import as_decimal, utc
from tidemark.functions import calendar, periods
from tidemark.functions.checksums import json_checksum
from tidemark.functions.documents import json_object
from tidemark.functions.footnotes import format_footnotes, normalize_footnotes
from tidemark.functions.numbers import pct_change, pct_change_millionths, to_decimal
from tidemark.functions.sql import quoted


def evaluate(spark, expression, inputs):
    return (
        spark.createDataFrame(pa.table({"x": list(inputs)}))
        .selectExpr(expression)
        .toArrow()
        .column(0)
        .to_pylist()
    )


def check(spark, expression, cases):
    assert dict(zip(cases, evaluate(spark, expression, cases))) == cases


def test_to_decimal_parses_exactly_and_returns_null_for_invalid_input(spark):
    valid_cases = {
        "023": "23",
        " 1.5 ": "1.5",
        "+2.5E3": "2500",
        "1.": "1",
        "-.5": "-0.5",
        "0.00005": "0.0001",
        "-0.00005": "-0.0001",
        "0.000049": "0",
        "9999999999999999.9999": "9999999999999999.9999",
        "0e77": "0",
        "7e-999999999": "0",
        "1e-5": "0",
        "1e+0002": "100",
        "0." + "3" * 60: "0.3333",
    }
    invalid_inputs = [
        "1,204.5",
        "NaN",
        "Infinity",
        "1e17",
        "1e999999999",
        "−1",
        "１",
        "1_0",
        "",
        " ",
        ".",
        "1\n",
        "1d",
        "9999999999999999.99995",
    ]
    check(
        spark,
        to_decimal("x"),
        {text: as_decimal(value) for text, value in valid_cases.items()}
        | dict.fromkeys(invalid_inputs),
    )


@pytest.mark.parametrize(
    ("read", "dates", "impossible"),
    [
        (
            periods.parse_iso_date,
            {"2024-2-9": (2024, 2, 9), "2024-02-29": (2024, 2, 29)},
            ["2023-02-29", "2024-02", " 2024-02-01", "0000-01-01"],
        ),
        (
            periods.parse_numeric_month,
            {"2024M2": (2024, 2, 1), "1958M12": (1958, 12, 1)},
            ["2024M13", "2024M00", "2024M002", "2024m2"],
        ),
        (
            periods.parse_named_month,
            {"2024 FEB": (2024, 2, 1), "2024 \t dec": (2024, 12, 1)},
            ["2024 FOO", "2024FEB", "2024 FEB\n"],
        ),
        (
            periods.parse_quarter_first_month,
            {"2024 Q4": (2024, 10, 1)},
            ["2024 Q5", "2024Q1"],
        ),
        (
            periods.parse_quarter_last_month,
            {"2024Q1": (2024, 3, 1)},
            ["2024Q0", "2024 Q1"],
        ),
        (periods.parse_year, {"2024": (2024, 1, 1)}, ["24", "20245", "२०२४"]),
    ],
)
def test_parses_period_labels(spark, read, dates, impossible):
    check(
        spark,
        read("x"),
        {label: date(*parts) for label, parts in dates.items()}
        | dict.fromkeys(impossible),
    )


def test_timestamps_are_truncated_in_utc_including_before_epoch(spark):
    end_of_day = utc(2024, 2, 29, 23, 59, 59, 999999)
    pre_epoch = utc(1969, 12, 31, 23, 30)
    check(
        spark,
        calendar.utc_date("x"),
        {end_of_day: end_of_day.date(), pre_epoch: pre_epoch.date()},
    )
    check(
        spark,
        calendar.utc_hour("x"),
        {end_of_day: utc(2024, 2, 29, 23), pre_epoch: utc(1969, 12, 31, 23)},
    )


def test_pct_change_divides_by_signed_base(spark):
    pairs = [
        [as_decimal(value), as_decimal(base)]
        for value, base in [(110, 100), (-25, -50), (5, 0), (None, 1)]
    ]
    assert evaluate(spark, pct_change("x[0]", "x[1]"), pairs) == [10, -50, None, None]


def test_pct_change_rounding_is_exact_at_ties_and_extremes(spark):
    rng = random.Random(1)
    pairs = [
        ("20000.0001", "20000"),
        ("19999.9999", "20000"),
        ("9999999999999999", "0.0001"),
        ("2000000010000", "2000000000000.0001"),
    ]
    pairs += [
        (rng.randrange(-(10**9), 10**9) / 10**4, rng.randrange(1, 10**7) / 10**4)
        for _ in range(200)
    ]
    pairs = [[as_decimal(value), as_decimal(base)] for value, base in pairs]
    with localcontext(prec=80):
        expected = [
            ((value - base) * 10**8 / base).quantize(Decimal(1), ROUND_HALF_UP)
            for value, base in pairs
        ]
    assert evaluate(spark, pct_change_millionths("x[0]", "x[1]"), pairs) == expected


def test_incomplete_footnotes_are_dropped(spark):
    footnotes = [
        [
            {"code": "P", "text": "early"},
            {},
            {"code": "R", "text": ""},
            {"code": "C", "text": "fixed"},
        ],
        [{}],
        [],
        None,
    ]
    assert evaluate(spark, format_footnotes(normalize_footnotes("x")), footnotes) == [
        "P:early|C:fixed",
        None,
        None,
        None,
    ]


def test_json_object_accepts_only_a_single_valid_object(spark):
    valid_inputs = ["{}", ' \n{"a": 1, "a": 2}\t']
    invalid_inputs = [
        "",
        "[]",
        "1",
        '"{}"',
        "{",
        "{} x",
        "{}{}",
        "{},{}",
        "{}]",
        "{},0]",
        "{'a': 1}",
        '{"a": NaN}',
        None,
    ]
    check(
        spark,
        f"{json_object('x')} IS NOT NULL",
        dict.fromkeys(valid_inputs, True) | dict.fromkeys(invalid_inputs, False),
    )


def test_checksum_hashes_canonical_json(spark):
    canonical_by_input = {
        '{"b":[2,1.0,1e2],"a":{"y":null,"x":true}}': '{"a": {"x": true, "y": null}, "b": [2, 1.0, 100.0]}',
        '{"k":1,"k":"é\\/😀\\u000a"}': '{"k": "\\u00e9/\\ud83d\\ude00\\n"}',
    }
    inputs = [*canonical_by_input, "[]", '{"a": NaN}', "{", None]
    actual = (
        spark.createDataFrame(pa.table({"x": inputs}))
        .select(json_checksum("x"))
        .toArrow()
        .column(0)
        .to_pylist()
    )
    assert (
        actual
        == [
            hashlib.sha256(text.encode()).hexdigest()
            for text in canonical_by_input.values()
        ]
        + [None] * 4
    )


def test_quoted_string_literal_round_trips(spark):
    text = 'it\'s a \\d "quote"'
    assert evaluate(spark, quoted(text), [0]) == [text]
