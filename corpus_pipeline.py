"""Turn raw documents into token ids in five stages: filter, deduplicate, decontaminate, redact and encode.

Each stage takes the session, the output of the previous stage, and the data directory containing the labels and
benchmark tables. All stages but the last preserve their input schema, including any extra columns. Texts are never
truncated, and empty input produces empty output.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, SparkSession

from tidemark.llm.bpe import ByteLevelBpe
from tidemark.llm.chunk_reuse import encode_documents
from tidemark.llm.corpus import read_corpus_table, read_training_labels
from tidemark.llm.credentials import redact_credentials
from tidemark.llm.decontamination import Decontaminator
from tidemark.llm.jaccard import JaccardJoin
from tidemark.llm.quality_classifier import QualityClassifier
from tidemark.session import new_scratch_dir
from tidemark.sources.filesystem import StoragePath
from tidemark.sources.tables import spread, table_path


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows the quality classifier rejects. Null text is scored as empty; without labels, all rows are kept."""
    return QualityClassifier.fit(docs, read_training_labels(spark, sf_dir)).keep_good(
        spread(docs)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster. Repeated rows are duplicates, as are null and empty texts."""
    return JaccardJoin().keep_one(spread(docs))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop each row whose text contains a benchmark item, regardless of its id. Null and empty texts are kept."""
    return Decontaminator().keep_clean(
        spread(docs), read_corpus_table(spark, sf_dir, "benchmark")
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials. No rows are dropped, and rows without findings are unchanged."""
    return redact_credentials(spread(docs))


def encode_and_decode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's `doc_id`, `n_tokens`, packed token `ids` and decoded `text`, which is empty for null input."""
    encoded = encode_documents(spread(docs), ByteLevelBpe(spark), round_trip=True)
    return encoded.selectExpr("doc_id", "n_tokens", "ids", "decoded AS text")


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("jaccard_join", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("secret_scan", redact_secrets),
    ("bpe_encoding", encode_and_decode),
]


def _resolve_stage_dir(
    spark: SparkSession, output_dir: str, name: str
) -> tuple[str, bool]:
    """Return `(path, is_complete)` for the stage's completed attempt, or else for the first unused attempt directory."""
    for attempt in count(1):
        path = f"{output_dir}/{name}" + f"-{attempt}" * (attempt > 1)
        if (
            is_complete := StoragePath(spark, f"{path}/_SUCCESS").exists()
        ) or not StoragePath(spark, path).exists():
            return path, is_complete


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table and return the output of the last one.

    Each stage's output is written as Parquet under `output_dir` (by default a new shared scratch directory) and read
    back for the next stage. Rerunning with the same directory and data resumes the pipeline: completed stages are
    reused, and an incomplete stage is retried in a sibling directory.
    """
    output_dir = output_dir or new_scratch_dir(spark, "corpus")
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        path, is_complete = _resolve_stage_dir(spark, output_dir, name)
        if not is_complete:
            stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
