"""Corpus table schemas and readers, and the document expressions shared by all operators."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from tidemark.functions.sql import exprs
from tidemark.operators.ordering import first_per_key
from tidemark.sources.tables import table_path

TABLE_SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}

DOC_ID = "CAST(doc_id AS bigint)"
TEXT = "coalesce(make_valid_utf8(text), '')"

# Join key that distinguishes rows with null or duplicate ids and spreads duplicate texts across partitions. Null
# fields compare equal. Its type exactly matches the stored type, since a cast in a join would add a shuffle.
ROW_KEY_TYPE = "struct<doc_id: bigint, text_hash: bigint>"
ROW_KEY = f"CAST(struct({DOC_ID}, xxhash64({TEXT})) AS {ROW_KEY_TYPE})"

# Hold out 20% of the documents from the training of every classifier, so that its accuracy can be evaluated.
IS_HELD_OUT = "coalesce(crc32(CAST(doc_id AS string)) % 5 = 0, false)"

ROW_OVERHEAD_BYTES = 64
MIN_TASK_BYTES = 128 << 10


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table listed in `TABLE_SCHEMAS` with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the classifier training labels, excluding the held-out set."""
    return read_corpus_table(spark, data_dir, "labels").filter(f"NOT {IS_HELD_OUT}")


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, replacing null text with an empty string."""
    return docs.selectExpr(f"{DOC_ID} AS doc_id", f"{TEXT} AS text")


def keyed(docs: DataFrame) -> DataFrame:
    """Add `row_key` and nest the input columns in a `doc` struct to avoid name collisions with intermediate columns."""
    return docs.selectExpr(f"{ROW_KEY} AS row_key", "struct(*) AS doc")


def estimate_corpus_bytes(docs: DataFrame) -> int:
    """Return the total text size in bytes, plus a fixed overhead per row."""
    return docs.selectExpr(
        f"coalesce(sum(octet_length(text)), 0) + {ROW_OVERHEAD_BYTES} * count(*)"
    ).first()[0]


def choose_partition_count(
    spark: SparkSession, total_bytes: int, task_bytes: int
) -> int:
    """Return the shuffle partition count, raised to average at most `task_bytes` each, or lowered for tiny inputs."""
    default_count = min(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        total_bytes // MIN_TASK_BYTES,
    )
    return max(default_count, math.ceil(total_bytes / task_bytes), 1)


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, label_col: str, limit: int
) -> DataFrame:
    """Sample at most `limit` labelled documents by id hash, returning `doc_id`, `text` and a 0/1 `label`.

    Null ids and labels are dropped. Multiple labels for one id are resolved by majority vote, with ties going to 1.
    If an id has multiple texts, the first in sort order is kept.
    """
    valid_labels = labels.selectExpr(
        f"{DOC_ID} AS doc_id", f"CAST({label_col} AS int) AS label"
    ).dropna()
    hash_bucket = f"pmod(xxhash64(doc_id), {max(valid_labels.select('doc_id').distinct().count(), 1)})"
    sampled_labels = (
        valid_labels.filter(f"{hash_bucket} < {2 * limit}")
        .groupBy("doc_id")
        .agg(*exprs("CAST(avg(label) >= 0.5 AS int) AS label"))
        .orderBy(*exprs(hash_bucket, "doc_id"))
        .limit(limit)
    )
    return first_per_key(
        select_id_and_text(docs).join(broadcast(sampled_labels), "doc_id"),
        ["doc_id"],
        "text",
    )
