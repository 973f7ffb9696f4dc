"""Build and parse the JSON envelope that stores an API response body: `{"meta": {...}, "source_data": BODY}`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.functions.sql import evaluate_once, struct
from tidemark.joins import skew_join
from tidemark.sources.tables import read_table

METADATA_COLUMNS = (
    "country",
    "category",
    "indicator",
    "source",
    "code_name",
    "calc",
    "freq",
    "unit",
    "sheet_name",
    "description",
)

_META_SCHEMA = (
    "meta struct<"
    + ", ".join(f"{name} string" for name in (*METADATA_COLUMNS, "checksum"))
    + ">"
)
_JSON_OPTIONS = """map(
    'ignoreNullFields', 'false', 'timeZone', 'UTC', 'timestampFormat', 'yyyy-MM-dd\\'T\\'HH:mm:ss.SSSSSSxxx')"""


def parse_envelopes(raw_df: DataFrame) -> DataFrame:
    """Add each payload's metadata fields and checksum as columns."""
    return raw_df.selectExpr(
        "*", evaluate_once(f"from_json(payload, '{_META_SCHEMA}').meta")
    )


def read_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored API vintages from `data_dir`, with their metadata as columns."""
    return parse_envelopes(read_table(spark, data_dir, "raw_api"))


def build_envelopes(responses_df: DataFrame, catalog_df: DataFrame) -> DataFrame:
    """Wrap each response's unmodified `body` in an envelope with its catalog settings, `fetched_at` and `checksum`."""
    setting_columns = (*METADATA_COLUMNS, "start_year", "start_month")
    meta = f"to_json({struct([*setting_columns, 'fetched_at AS load_at', 'checksum'])}, {_JSON_OPTIONS})"
    payload = f"""concat('{{"meta": ', {meta}, ', "source_data": ', body, '}}')"""
    return (
        responses_df.drop(*setting_columns)
        .transform(
            skew_join, catalog_df.select("entry_id", *setting_columns), "entry_id"
        )
        .selectExpr(
            "* EXCEPT (body, fetched_at)",
            f"{payload} AS payload",
            "fetched_at AS load_at",
        )
    )
