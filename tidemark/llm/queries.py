"""Predefined queries that each run one operator, with default settings, on the full corpus in a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession

from tidemark.llm import quality_classifier, toxicity
from tidemark.llm.bpe import ByteLevelBpe
from tidemark.llm.chunk_reuse import encode_documents
from tidemark.llm.collocations import CollocationMiner
from tidemark.llm.corpus import IS_HELD_OUT, read_corpus_table, read_training_labels
from tidemark.llm.credentials import STRONG_DETECTORS, build_credential_report
from tidemark.llm.decontamination import Decontaminator
from tidemark.llm.importance import ImportanceResampler
from tidemark.llm.jaccard import JaccardJoin
from tidemark.llm.language_model import DeletedInterpolation
from tidemark.llm.quality_classifier import QualityClassifier
from tidemark.llm.quality_rules import QualityRules
from tidemark.llm.substrings import remove_duplicate_substrings
from tidemark.llm.token_files import read_token_files, write_token_files
from tidemark.llm.tool_calls import format_transcripts
from tidemark.llm.toxicity import ToxicityModel
from tidemark.session import new_scratch_dir
from tidemark.sources.filesystem import StoragePath
from tidemark.sources.tables import read_parquet, spread, table_path


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_corpus_table(spark, data_dir, "documents"))


def _verdicts(docs: DataFrame, score: Column, threshold: float) -> DataFrame:
    return docs.select("doc_id", score.alias("score")).selectExpr(
        "doc_id",
        f"{IS_HELD_OUT} AS held_out",
        "score",
        f"CAST(score >= {threshold}D AS int) AS predicted",
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag and locate benchmark items in each document, either verbatim or with changed numbers, names or units."""
    return Decontaminator().report(
        _read_documents(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with boosted trees, and flag whether its label was held out from training."""
    docs = _read_documents(spark, data_dir)
    model = QualityClassifier.fit(docs, read_training_labels(spark, data_dir))
    return _verdicts(docs, model.score(), quality_classifier.THRESHOLD)


def tool_call_transcripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation as a canonical transcript, linking and validating any tool calls.

    Tool definitions (`name` and `parameters`) are read from the data directory's `tools` table, if it exists.
    """
    path = table_path(data_dir, "tools")
    tools = read_parquet(
        spark,
        "name string, parameters string",
        [path] if StoragePath(spark, path).exists() else [],
    )
    return format_transcripts(
        spread(spark.read.parquet(table_path(data_dir, "conversations"))), tools
    )


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus to token files with end-of-document id 0, and read back each document's offset and checksum."""
    output_dir = new_scratch_dir(spark, "tokens")
    write_token_files(
        read_corpus_table(spark, data_dir, "documents"),
        output_dir,
        ByteLevelBpe(spark),
        end_id=0,
    )
    return read_token_files(spark, output_dir).selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and its number of matches (word 5-gram Jaccard >= 0.8)."""
    return JaccardJoin().classes(_read_documents(spark, data_dir))


def credential_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and a hash of each document's strong credential matches, plus the spans of all findings."""

    def format_spans_sql(findings_expr: str) -> str:
        return f"array_join(transform({findings_expr}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"

    return build_credential_report(_read_documents(spark, data_dir)).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(findings, span -> span.kind = '{detector.kind}'))) AS n_{detector.kind}"
            for detector in STRONG_DETECTORS
        ),
        f"sha2({format_spans_sql('filter(findings, span -> NOT span.weak)')}, 256) AS base_sha256",
        f"{format_spans_sql('findings')} AS spans",
        "bigint(size(filter(findings, span -> span.weak))) AS n_linked",
    )


def quality_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the base rules and is typical of its language and source."""
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    quality_df = QualityRules().judge(_read_documents(spark, data_dir))
    return quality_df.select(
        "doc_id", *count_columns, "base_failed", "kept", "distance"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate passages of 20 or more words, and return each document's removed word count and remaining text hash."""
    return remove_duplicate_substrings(_read_documents(spark, data_dir)).selectExpr(
        "doc_id",
        "n_words",
        "n_removed",
        "sha2(text, 256) AS kept_sha256",
        "bigint(size(repeats)) AS n_repeats",
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hashes of each document's token ids and of the text decoded from them."""
    return encode_documents(
        _read_documents(spark, data_dir), ByteLevelBpe(spark), round_trip=True
    ).selectExpr(
        "doc_id",
        "n_tokens",
        "sha2(ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
        "n_chunks",
        "n_shared_chunks",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a learned lexicon, and flag whether its label was held out from training."""
    docs = _read_documents(spark, data_dir)
    model = ToxicityModel.fit(docs, read_training_labels(spark, data_dir))
    return _verdicts(docs, model.score(), toxicity.THRESHOLD)


def importance_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight each document by unigram similarity to the benchmark, and rank those in the 10% sample."""
    target = read_corpus_table(spark, data_dir, "benchmark")
    resampled_df = ImportanceResampler(longest=1).resample(
        _read_documents(spark, data_dir), target
    )
    return resampled_df.select(
        "doc_id", "n_features", "weight", "score", "rank", "n_words"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log probability under unigram and trigram models, both trained on 6/7 of the corpus."""
    model = DeletedInterpolation().fit(
        _read_documents(spark, data_dir), "NOT crc32(string(doc_id)) % 7 <=> 2"
    )
    return model.scores.selectExpr(
        "doc_id",
        "NOT trains AS held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "unigram_score AS base_score",
        "score",
        "deleted_score",
        "perplexity",
    )


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 2,000 bigram and trigram collocations per language, ranked by association score."""
    return CollocationMiner().mine(_read_documents(spark, data_dir))
