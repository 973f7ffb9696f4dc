"""Readers for catalogs stored as directory trees of YAML files.

    ROOT/catalog.yaml              country -> list of categories
    ROOT/COUNTRY/CATEGORY.yaml     indicator name -> settings

Parsing requires PyYAML on the executors.
"""

from __future__ import annotations

from collections.abc import Callable
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, expr, posexplode
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tidemark.functions.sql import PRECEDING_ROWS_FRAME, over
from tidemark.session import materialize
from tidemark.sources.folders import read_files_by_path, read_folder

INDEX_FILE = "catalog.yaml"

# Maps each column name to its YAML key.
SETTING_KEYS = {
    "source": "source",
    "code_name": "code_name",
    "calc": "calc",
    "freq": "freq",
    "start_year": "start_year",
    "start_month": "start_month",
    "unit": "unit",
    "sheet_name": "sheet_name",
    "description": "description",
    "dataset": "dataset",
    "table_name": "table",
    "line_number": "line_number",
    "url": "url",
}
_INTEGER_SETTINGS = ("start_year", "start_month")
_ENTRY_SCHEMA = ", ".join(
    [
        "indicator string",
        *(
            f"{name} {'int' if name in _INTEGER_SETTINGS else 'string'}"
            for name in SETTING_KEYS
        ),
    ]
)


def _load_mapping(text: str | None) -> dict | None:
    try:
        import yaml
    except ImportError as exc:
        raise RuntimeError("Reading catalog trees needs PyYAML") from exc
    loader_cls = getattr(yaml, "CSafeLoader", yaml.SafeLoader)
    try:
        loader = loader_cls(text or "")
        # Keep these scalars as strings, so Norway's `no` is not parsed as a boolean or line `1.10` as the float 1.1.
        string_constructors = {
            f"tag:yaml.org,2002:{tag}": loader_cls.construct_scalar
            for tag in ("bool", "float", "timestamp")
        }
        loader.yaml_constructors = {**loader.yaml_constructors, **string_constructors}
        document = loader.get_single_data()
    except Exception:
        # A malformed tag or value can raise almost any exception type.
        return None
    return document if isinstance(document, dict) else None


def _text(value: object) -> str | None:
    return (
        str(Decimal(value))
        if isinstance(value, int)
        else value if isinstance(value, str) else None
    )


def _as_int32(value: object) -> int | None:
    return value if isinstance(value, int) and abs(value) < 2**31 else None


def _parse_index(text: str) -> list[tuple[str, str]]:
    pairs = [
        (_text(country), _text(category))
        for country, categories in (_load_mapping(text) or {}).items()
        if isinstance(categories, list)
        for category in categories
    ]
    return [pair for pair in dict.fromkeys(pairs) if None not in pair]


def _parse_entries(text: str | None) -> list[tuple] | None:
    entries = _load_mapping(text)
    if entries is None or not all(
        isinstance(settings, dict) for settings in entries.values()
    ):
        return None
    return [
        (
            _text(name),
            *(
                (_as_int32 if key in _INTEGER_SETTINGS else _text)(settings.get(key))
                for key in SETTING_KEYS.values()
            ),
        )
        for name, settings in entries.items()
    ]


def _make_decoder_udf(
    decode: Callable[[str | None], list | None], return_type: str
) -> Callable[[Column], Column]:
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def decode_batch(texts: pa.Array) -> pa.Array:
        return pa.array([decode(text.as_py()) for text in texts], arrow_type)

    return arrow_udf(decode_batch, return_type)


def flatten_catalogs(
    indexes_df: DataFrame, read_files: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Flatten any number of catalog trees into one row per declared indicator.

    `indexes_df` has the `file_path` and `content` of the index files, and `read_files` returns the same columns for
    the files they list. `position` numbers each root's rows in declaration order. A listed file that can't be loaded
    produces a single row whose `status` is `missing` or `unreadable` instead of `loaded`.
    """
    text = expr("make_valid_utf8(CAST(content AS string))")
    parse_index_udf = _make_decoder_udf(
        _parse_index, "array<struct<country string, category string>>"
    )
    parse_entries_udf = _make_decoder_udf(
        _parse_entries, f"array<struct<{_ENTRY_SCHEMA}>>"
    )
    root = expr(f"left(file_path, length(file_path) - {len(INDEX_FILE) + 1}) AS root")
    listed_files_df = materialize(
        indexes_df.hint("rebalance")
        .select(root, posexplode(parse_index_udf(text)))
        .selectExpr("root", "pos AS file_no", "col.*")
        .selectExpr(
            "*",
            "concat_ws('/', nullif(root, ''), country, category || '.yaml') AS file_path",
        )
    )
    status = "CASE WHEN content IS NULL THEN 'missing' WHEN entries IS NULL THEN 'unreadable' ELSE 'loaded' END"
    # Force a sort-merge join: the planner estimates size from the paths alone and would broadcast all file contents.
    files_df = read_files(listed_files_df.select("file_path").distinct()).hint("merge")
    parsed_df = materialize(
        listed_files_df.join(files_df, "file_path", "left")
        .withColumn("entries", parse_entries_udf(text))
        .selectExpr(*listed_files_df.columns, "entries", f"{status} AS status")
    )
    # Each window partition holds one count per listed file, so its size is bounded by the root's index.
    offsets_df = parsed_df.selectExpr(
        "root", "file_no", "IF(entries IS NULL, 1, size(entries)) AS size"
    ).selectExpr(
        "root",
        "file_no",
        f"coalesce(sum(size) {over(['root'], 'file_no', PRECEDING_ROWS_FRAME)}, 0) AS rows_before",
    )
    return (
        parsed_df.where("entries IS NULL OR size(entries) > 0")
        .join(offsets_df, ["root", "file_no"])
        .selectExpr("*", "posexplode_outer(entries) AS (place, entry)")
        .selectExpr(
            "root",
            "int(rows_before + coalesce(place, 0) + 1) AS position",
            "country",
            "category",
            "entry.indicator",
            "status",
            *(f"entry.{name}" for name in SETTING_KEYS),
            "file_path",
        )
    )


def read_catalogs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Read the catalog trees at or under `base_dir`. Files not listed in an index are never opened."""
    return flatten_catalogs(
        read_folder(spark, base_dir, INDEX_FILE),
        lambda paths_df: read_files_by_path(paths_df, base_dir),
    )


def read_archived_catalogs(archive_df: DataFrame) -> DataFrame:
    """Read the catalog trees from a DataFrame with `file_path` and `content` columns."""
    indexes_df = archive_df.where(
        f"substring_index(file_path, '/', -1) = '{INDEX_FILE}'"
    )
    return flatten_catalogs(indexes_df, lambda paths_df: archive_df)
