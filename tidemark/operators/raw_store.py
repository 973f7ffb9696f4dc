"""Raw store operators: deduplicate payloads, select the latest vintages, and audit stored data."""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, inline

from tidemark.functions.checksums import json_checksum, parse_json_object
from tidemark.functions.sql import exprs, struct
from tidemark.joins import skew_join
from tidemark.operators.ordering import (
    first_per_key,
    with_global_row_number,
    with_previous_row,
)
from tidemark.schemas import FILE_INDICATOR_KEY, INDICATOR_KEY
from tidemark.session import materialize, materialize_as_table
from tidemark.sources.envelopes import build_envelopes

_RESPONSE_KEY = ["response_id", "entry_id", "fetched_at"]
_JSON_TYPES = {
    dict: "object",
    list: "array",
    str: "string",
    int: "number",
    float: "number",
    bool: "boolean",
    type(None): "null",
}


def latest(vintages: DataFrame, key: Sequence[str] = INDICATOR_KEY) -> DataFrame:
    """Return the most recently stored vintage of each indicator, whether or not it can be parsed."""
    return first_per_key(vintages, key, "load_at DESC, id DESC")


def get_latest_with_count(
    vintages: DataFrame, key: Sequence[str], fields: Sequence[str]
) -> DataFrame:
    """Return the `fields` of each indicator's latest vintage, along with its `vintage_count`."""
    latest_sql = f"max_by({struct(fields)}, struct(load_at, id)) AS newest"
    return (
        vintages.groupBy(*key)
        .agg(*exprs(latest_sql, "count(*) AS vintage_count"))
        .selectExpr(*key, "newest.*", "vintage_count")
    )


def select_valid_payloads(classified: DataFrame, responses: DataFrame) -> DataFrame:
    """Return the deduplicated `ok` responses with their bodies and checksums. Only these bodies are hashed."""
    valid = skew_join(
        responses,
        classified.filter("outcome = 'ok'").select("response_id"),
        "response_id",
        "left_semi",
    )
    deduplicated = first_per_key(
        valid.select("response_id", "entry_id", "fetched_at", "body"),
        ["response_id"],
        "entry_id",
    )
    return materialize_as_table(
        deduplicated.withColumn("checksum", json_checksum("body"))
    )


def filter_unseen_payloads(
    candidates: DataFrame, known_checksums: DataFrame
) -> DataFrame:
    """Return the first candidate for each checksum that is not in `known_checksums`, regardless of indicator."""
    return first_per_key(candidates, ["checksum"], "response_id").join(
        known_checksums, "checksum", "left_anti"
    )


def _to_responses(store: DataFrame) -> DataFrame:
    return store.selectExpr("*", "load_at AS fetched_at")


def detect_payload_changes(
    candidates: DataFrame, store: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Add each candidate's `previous_checksum` for its indicator, and set `is_stored` if the checksum changed.

    Unlike `filter_unseen_payloads`, this keeps a payload that reverts to an earlier one or that two indicators share.
    Vintages created from these same candidates are ignored, so reruns are idempotent.
    """
    indicator_key_sql = f"{struct(INDICATOR_KEY)} AS indicator_key"
    stored_checksums = (
        _to_responses(store)
        .join(candidates, _RESPONSE_KEY, "left_anti")
        .selectExpr(indicator_key_sql, "checksum", "load_at", "id")
        .groupBy("indicator_key")
        .agg(*exprs("max_by(checksum, struct(load_at, id)) AS stored_checksum"))
    )
    baselines = (
        catalog.selectExpr("entry_id", indicator_key_sql)
        .transform(skew_join, stored_checksums, "indicator_key")
        .drop("indicator_key")
    )
    return (
        with_previous_row(
            candidates, ["entry_id"], ["fetched_at", "response_id"], ["checksum"]
        )
        .transform(skew_join, baselines, "entry_id", "left")
        .selectExpr(
            *candidates.columns,
            "coalesce(previous.checksum, stored_checksum) AS previous_checksum",
        )
        .selectExpr("*", "NOT checksum <=> previous_checksum AS is_stored")
    )


def filter_unstored_payloads(decisions: DataFrame, store: DataFrame) -> DataFrame:
    """Return the candidates flagged by `detect_payload_changes`, excluding those stored by an earlier attempt."""
    return decisions.filter("is_stored").join(
        _to_responses(store.filter("response_id IS NOT NULL")),
        _RESPONSE_KEY,
        "left_anti",
    )


def repartition_by_country(vintages: DataFrame) -> DataFrame:
    """Rebalance vintages for writing, so that small countries share a file and large ones get their own files."""
    return vintages.hint("rebalance", "country").sortWithinPartitions("country", "id")


def to_vintages(
    selected: DataFrame, responses: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Build raw store rows for the responses selected by `response_id`, with their `checksum` and new `id`.

    Responses are selected and numbered without their bodies, which are only joined in here.
    """
    bodies = skew_join(
        responses.select("response_id", "entry_id", "fetched_at", "body"),
        selected,
        "response_id",
    )
    return repartition_by_country(
        build_envelopes(first_per_key(bodies, ["response_id"], "id"), catalog)
    )


def build_new_vintages(
    selected: DataFrame, responses: DataFrame, catalog: DataFrame, id_offset: int
) -> DataFrame:
    """Assign ids above `id_offset` in `response_id` order, then build the rows with `to_vintages`."""
    numbered = with_global_row_number(
        selected.select("response_id", "checksum"), ["response_id"], "id", id_offset
    )
    return to_vintages(numbered, responses, catalog)


def find_checksum_mismatches(store: DataFrame) -> DataFrame:
    """Return the vintages whose body no longer matches the checksum computed when it was stored."""
    return (
        store.withColumn("actual_checksum", json_checksum("payload", "source_data"))
        .filter("NOT actual_checksum <=> checksum")
        .selectExpr(
            "id AS raw_id",
            "country",
            "indicator",
            "checksum AS stored_checksum",
            "actual_checksum",
        )
    )


def _count_fields(body: dict) -> list[tuple[str, str, int]]:
    counts, stack = Counter(), list(body.items())
    while stack:
        path, value = stack.pop()
        counts[path, _JSON_TYPES[type(value)]] += 1
        if isinstance(value, dict):
            stack += [(f"{path}.{name}", child) for name, child in value.items()]
        elif isinstance(value, list):
            stack += [(f"{path}[]", item) for item in value]
    return [
        (path.encode(errors="replace").decode(), json_type, count)
        for (path, json_type), count in counts.items()
    ]


def profile_fields(store: DataFrame) -> DataFrame:
    """Return occurrence counts and first and last load times per publisher, field path and JSON type.

    Bodies can be nested to any depth, so a Python UDF traverses each one and emits one count per path and type.
    """
    arrow_type = pa.list_(
        pa.struct({"path": pa.string(), "json_type": pa.string(), "found": pa.int64()})
    )

    @arrow_udf("array<struct<path string, json_type string, found bigint>>")
    def count_fields(payloads: pa.Array) -> pa.Array:
        return pa.array(
            [
                _count_fields(parse_json_object(payload.as_py(), "source_data") or {})
                for payload in payloads
            ],
            arrow_type,
        )

    return (
        store.select("source", "load_at", inline(count_fields("payload")))
        .groupBy("source", "path", "json_type")
        .agg(
            *exprs(
                "sum(found) AS occurrences",
                "count(*) AS vintages",
                "min(load_at) AS first_load_at",
                "max(load_at) AS last_load_at",
            )
        )
    )


def reconcile_files(registry: DataFrame, files: DataFrame) -> DataFrame:
    """Return the status of every registered or stored path and, for duplicates, the first path with the same content."""
    digests = materialize(
        files.selectExpr(
            "file_path",
            "CAST(length(content) AS bigint) AS size_bytes",
            "IF(length(content) > 0, sha2(content, 256), NULL) AS digest",
        )
    )
    duplicate_groups = (
        digests.groupBy("digest")
        .agg(*exprs("min(file_path) AS original", "count(*) AS copies"))
        .filter("copies > 1")
    )
    registered = (
        registry.selectExpr("file_path", "1 AS entries", "false AS is_current")
        .union(
            latest(registry, FILE_INDICATOR_KEY).selectExpr("file_path", "0", "true")
        )
        .groupBy("file_path")
        .agg(*exprs("sum(entries) AS entries", "bool_or(is_current) AS is_current"))
    )
    status_sql = """CASE
        WHEN size_bytes IS NULL THEN 'missing'
        WHEN entries IS NULL THEN 'unregistered'
        WHEN size_bytes = 0 THEN 'empty'
        WHEN is_current THEN 'current'
        ELSE 'superseded' END"""
    return (
        skew_join(digests, duplicate_groups, "digest", "left")
        .join(registered, "file_path", "full")
        .selectExpr(
            "file_path",
            "coalesce(entries, 0) AS registry_rows",
            "size_bytes",
            f"{status_sql} AS status",
            "nullif(original, file_path) AS duplicate_of",
        )
    )
