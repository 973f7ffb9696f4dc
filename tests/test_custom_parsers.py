"""Tests for user-defined parsers: the input they receive and how their errors are handled."""

from dataclasses import replace
from datetime import date

from tests.compare import assert_same_rows
from tests.made_up import create_df, make_fred_body, payload, write_tables
from tidemark.operators import vintage_parsers
from tidemark.operators.payloads import DEFAULT_PARSERS, parse_payloads
from tidemark.operators.selections import Selection
from tidemark.operators.vintage_parsers import Observation, make_vintage_parser
from tidemark.plans.normalize import normalize
from tidemark.plans.repair import compare_parsers
from tidemark.queries import DEFAULT_RUN
from tidemark.sources.envelopes import parse_envelopes
from tidemark.sources.warehouse import Warehouse

LENIENT = DEFAULT_PARSERS.register(
    "fred", "monthly", vintage_parsers.read_fred_series_lenient
)


def test_vintage_parser_receives_only_valid_bodies_isolates_errors_and_keeps_footnotes(
    spark, tmp_path
):
    @make_vintage_parser
    def parse_annual(body, labels):
        for obs in body["observations"]:
            yield Observation(
                date(int(obs["date"]), 1, 1),
                obs["value"],
                [("P", labels["code_name"]), ("", "x")],
            )

    bodies = {
        "SOUND": make_fred_body(("2023", "1.5"), ("2024", "n/a")),
        "RAISES": make_fred_body(("2023", "2"), ("later", "3")),
        "MISTYPED": make_fred_body(("2023", 4)),
    }
    vintages = [
        payload(body, code_name=code, freq="annual") for code, body in bodies.items()
    ]
    warehouse = Warehouse.scratch(spark, write_tables(tmp_path, raw_api=vintages))
    normalize(
        warehouse,
        DEFAULT_RUN,
        parsers=DEFAULT_PARSERS.register("fred", "annual", parse_annual),
    )
    staging_df = warehouse.read("staging_indicators").select(
        "code", "year", "value", "footnotes_note"
    )
    assert staging_df.collect() == [("SOUND", 2023, 1.5, [("P", "SOUND")])]
    reasons = sorted(row.reason[:20] for row in warehouse.read("quarantine").collect())
    assert reasons == ["bad_value", "invalid: source_data", "raised: ValueError: "]


def test_dataframe_parser_can_reject_vintage_and_supports_unknown_source(spark):
    def constant_parser(vintages_df):
        df = vintages_df.selectExpr(
            "id",
            "explode(array(0, 1)) AS pos",
            "DATE'2024-01-01' AS date",
            "7 AS value",
        )
        return df.selectExpr("*", "IF(id = 2 AND pos = 1, 'too odd', NULL) AS failure")

    vintages_df = parse_envelopes(
        create_df(spark, "raw_api", [payload({}, source="own")] * 2)
    )
    parsed_df = parse_payloads(
        vintages_df, DEFAULT_PARSERS.register("own", "monthly", constant_parser)
    )
    assert_same_rows(
        parsed_df.select("id", "value", "failure").collect(),
        [(1, 7, None)] * 2 + [(2, None, "too odd")],
    )


def test_compare_parsers_reports_every_outcome_without_modifying_raw_or_staging(
    spark, tmp_path
):
    @make_vintage_parser
    def candidate_parser(body, labels):
        value_map = {"1": "1", "2": "2.5", "3": None, "4,000": "4000"}
        return [(obs["date"], value_map[obs["value"]]) for obs in body["observations"]]

    fred_body = make_fred_body(
        *(
            (f"2024-0{n}-01", value)
            for n, value in enumerate(["1", "2", "3", "4,000"], 1)
        )
    )
    vintages = [
        payload(fred_body),
        payload(make_fred_body(("2024-01-01", "9"))),
        payload({}),
        payload(fred_body, country="xb"),
    ]
    warehouse = Warehouse.scratch(
        spark,
        write_tables(tmp_path, raw_api=[*vintages, payload(fred_body, freq="weekly")]),
    )
    run = replace(DEFAULT_RUN, selection=Selection(country="xa"))
    diff_df = compare_parsers(
        warehouse, run, DEFAULT_PARSERS.register("fred", "monthly", candidate_parser)
    ).orderBy("raw_id", "date")
    assert [row[2:5] for row in diff_df.collect()] == [
        ("same", 1, 1),
        ("changed", 2, 2.5),
        ("dropped", 3, None),
        ("added", None, 4000),
        ("failed", 9, None),
    ]
    assert sorted(row.reason[:7] for row in warehouse.read("quarantine").collect()) == [
        "invalid",
        "raised:",
    ]
    assert (
        warehouse.table("raw_api").version()
        == warehouse.table("staging_indicators").version()
        == 0
    )
