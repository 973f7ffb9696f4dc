"""Checksums of JSON payloads that ignore key order, whitespace and escaping."""

from __future__ import annotations

import hashlib
import json

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, expr


def _reject_json_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


def parse_json_object(text: str | None, field: str | None = None) -> dict | None:
    """Parse `text` and return the JSON object, or the one nested under `field`. Return None if there is none."""
    try:
        document = json.loads(text or "", parse_constant=_reject_json_constant)
    except (ValueError, RecursionError):
        return None
    if field and isinstance(document, dict):
        document = document.get(field)
    return document if isinstance(document, dict) else None


def _canonical_sha256(document: dict | None) -> str | None:
    if document is None:
        return None
    return hashlib.sha256(
        json.dumps(document, sort_keys=True).encode("ascii")
    ).hexdigest()


def json_checksum(text: str, field: str | None = None) -> Column:
    """Return the SHA-256 of a canonicalized JSON object, or of the one under `field`; null for anything else.

    Stored checksums were computed from Python's sorted, ASCII-only serialization. Spark serializes numbers and
    escapes differently (`1` for `1.0`), so this function runs in Python as an Arrow UDF.
    """

    @arrow_udf("string")
    def checksum(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                _canonical_sha256(parse_json_object(value.as_py(), field))
                for value in texts
            ],
            pa.string(),
        )

    # Mark the UDF nondeterministic so the optimizer doesn't copy it into filters and hash every payload twice.
    return checksum.asNondeterministic()(expr(text))
