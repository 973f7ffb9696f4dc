"""Helpers for building small test documents. All text is synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tidemark.llm.corpus import TABLE_SCHEMAS

# Column names that the operators use internally.
CONFLICTING_COLUMNS = """doc row_key score label shard copies node digest bucket start end words point cohort kept tail masked
    _place _key_hash ids text_hash""".split()


def random_words(seed: int, count: int) -> list[str]:
    """Generate random lowercase pseudo-words. Different seeds rarely produce the same word."""
    rng = random.Random(seed)
    syllables = [
        consonant + vowel for consonant in "bdfgklmnprstvz" for vowel in "aeiouéü"
    ]
    return ["".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(count)]


def text(seed: int, count: int) -> str:
    return " ".join(random_words(seed, count))


def create_df(
    spark: SparkSession,
    rows: Iterable[tuple],
    schema: str = "doc_id bigint, text string",
) -> DataFrame:
    column_names = [field.name for field in spark.createDataFrame([], schema).schema]
    rows = [dict(zip(column_names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(rows) if rows else [], schema)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        "*",
        "map(1, 2) AS `a.b`",
        *(f"'extra' AS {name}" for name in CONFLICTING_COLUMNS),
    )


def edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return edge cases: null, empty, blank, long and Unicode texts; null, negative and repeated ids; duplicate rows."""
    return [
        (-5, text(900, 60)),
        (901, None),
        (902, ""),
        (903, " \t\n\x0b\x0c\r "),
        (904, "one"),
        (905, text(905, 60_000)),
        (906, "x" * 100_000),
        (907, text(907, 70)),
        (907, text(907, 70)),
        (907, text(908, 70)),
        (909, "naïve café 東京タワー 😀😀   İstanbul\x00nul \x1c\x85 end"),
        (None, text(910, 70)),
        (None, text(900, 60)),
        (None, None),
    ]


def open_corpus_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        connection.execute(
            f"CREATE VIEW {name} AS FROM '{Path(data_dir, name)}.parquet'"
        )
    return connection
