"""Tests for loading parsed points into staging."""

from tests.made_up import make_fred_body, payload, write_tables
from tidemark.operators.payloads import parse_payloads
from tidemark.operators.staging import deduplicate_writes
from tidemark.plans.normalize import WRITE_ORDER, parse_into_staging
from tidemark.queries import DEFAULT_RUN
from tidemark.sources.warehouse import Warehouse


def test_points_are_materialized_as_parquet_for_size_estimates(spark, tmp_path):
    warehouse = Warehouse.scratch(
        spark,
        write_tables(tmp_path, raw_api=[payload(make_fred_body(("2024-01-01", "7")))]),
    )
    points_df = parse_payloads(warehouse.read("raw_api")).selectExpr(
        "*", "'api' AS store", "freq AS frequency"
    )
    input_files = []

    def deduplicate_spy(df):
        input_files.extend(df.inputFiles())
        return deduplicate_writes(df, WRITE_ORDER)

    parse_into_staging(warehouse, DEFAULT_RUN, points_df, deduplicate_spy)
    assert input_files and all(file.endswith(".parquet") for file in input_files)
    assert warehouse.read("staging_indicators").select("value").collect() == [(7,)]
