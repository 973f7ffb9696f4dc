"""Filter documents with fixed rules and robust multivariate outlier detection per language and source.

Everything runs in Spark SQL. The texts are read once and never shuffled; estimation uses a few statistics per row.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from tidemark.functions.sql import exprs, evaluate_once, quoted
from tidemark.joins import skew_join
from tidemark.llm.corpus import DOC_ID, TEXT
from tidemark.llm.covariance import RobustCovariance, chi_square_quantile
from tidemark.session import materialize_as_table

WORD_PATTERN = quoted(r"[^\x20\x09-\x0D]+")
SYMBOL_PATTERN = quoted(r"[#*$%&|<>]")
REPEAT_NGRAM_SIZE = 3

# Maps each feature, transformed to be roughly normal, to the sampling variance of a Poisson count under that
# transform. The last variance is scaled up because each repeat covers the words of two n-grams.
FEATURE_NOISE = {
    "ln(n_words)": "1 / n_words",
    "ln(word_chars / n_words)": "1 / word_chars",
    "sqrt(n_symbols / word_chars)": "1 / (4 * word_chars)",
    "sqrt(n_dup_lines / n_lines)": "1 / (4 * n_lines)",
    "sqrt(n_repeat_words / n_words)": f"{2 * REPEAT_NGRAM_SIZE} / (4 * n_words)",
}


def _with_repeat_word_count(df: DataFrame, passthrough_cols: list[str]) -> DataFrame:
    """Add `n_repeat_words`, computed from the `words` column.

    N-grams are first sorted by an integer key: a hash with the n-gram's position in its low bits. Only those whose
    hash matches an adjacent key's are built as strings and compared exactly.
    """
    ngram_words = ", ".join(
        f"words[at + {offset}]" for offset in range(REPEAT_NGRAM_SIZE)
    )
    start_words = f"slice(words, 1, greatest(size(words) - {REPEAT_NGRAM_SIZE - 1}, 0))"
    keys = f"sort_array(transform({start_words}, (word, at) -> xxhash64({ngram_words}) & ~place_bits | at))"
    has_hash_match = " OR ".join(
        f"(key ^ get(keys, at + {offset})) & ~place_bits = 0" for offset in (-1, 1)
    )
    position = "CAST(key & place_bits AS int)"
    ngram = f"struct(array_join(slice(words, {position} + 1, {REPEAT_NGRAM_SIZE}), ' ') AS phrase, {position} AS place)"
    candidates = f"sort_array(transform(filter(keys, (key, at) -> {has_hash_match}), key -> {ngram}))"
    is_repeated = (
        "suspect.phrase IN (get(suspects, at - 1).phrase, get(suspects, at + 1).phrase)"
    )
    repeat_positions = (
        f"sort_array(filter(suspects, (suspect, at) -> {is_repeated}).place)"
    )
    newly_covered = f"transform(places, (place, at) -> least(place - get(places, at - 1), {REPEAT_NGRAM_SIZE}))"
    position_mask = "coalesce(shiftleft(1L, length(bin(size(words)))) - 1, 0)"
    return (
        df.selectExpr(
            *passthrough_cols, "words", f"explode(array({position_mask})) AS place_bits"
        )
        .selectExpr("*", f"explode(array({keys})) AS keys")
        .selectExpr(*passthrough_cols, f"explode(array({candidates})) AS suspects")
        .selectExpr(*passthrough_cols, f"explode(array({repeat_positions})) AS places")
        .selectExpr(
            *passthrough_cols,
            f"aggregate({newly_covered}, 0L, (total, more) -> total + more) AS n_repeat_words",
        )
    )


def compute_document_statistics(docs: DataFrame) -> DataFrame:
    """Return each row's `doc_id`, `lang` and `source` with its text statistics, which are all zero for a null text.

    `n_words` counts words split on ASCII whitespace, and `word_chars` their characters. `n_symbols` counts
    `#*$%&|<>`. `n_lines` counts non-blank lines, and `n_dup_lines` those that duplicate an earlier one.
    `n_repeat_words` counts words covered by any trigram that occurs more than once in the text.
    """
    lines = f"filter(split(text, '\\n'), line -> line RLIKE {WORD_PATTERN})"
    count_exprs = {
        "n_words": "size(words)",
        "word_chars": "length(concat_ws('', words))",
        "n_symbols": f"regexp_count(text, {SYMBOL_PATTERN})",
        "n_lines": "size(lines)",
        "n_dup_lines": "size(lines) - size(array_distinct(lines))",
    }
    count_fields = ", ".join(
        f"CAST({expr} AS bigint) AS {name}" for name, expr in count_exprs.items()
    )
    counts_df = (
        docs.selectExpr(
            f"{DOC_ID} AS doc_id",
            "string(lang) AS lang",
            "string(source) AS source",
            f"{TEXT} AS text",
        )
        .selectExpr(
            "*",
            evaluate_once(
                f"struct(regexp_extract_all(text, {WORD_PATTERN}, 0) AS words, {lines} AS lines)"
            ),
        )
        .selectExpr(
            "doc_id",
            "lang",
            "source",
            "words",
            evaluate_once(f"struct({count_fields})"),
        )
    )
    return _with_repeat_word_count(
        counts_df, ["doc_id", "lang", "source", *count_exprs]
    )


@dataclass(frozen=True)
class QualityRules:
    """A quality filter that combines base rules with per-cohort outlier detection.

    A document fails the base rules if it has fewer than `least_words` words, or over `repeat_percent` percent of them
    are in repeated trigrams. The rest are grouped into cohorts by language and source. A document is rejected if its
    Mahalanobis distance within its cohort exceeds the `confidence` quantile for normal data. The estimate uses the
    most concentrated `support` fraction of the cohort, so outliers in the remainder can't mask themselves.

    Documents with identical statistics are deduplicated within a cohort, so copies can't bias the estimate. Each
    cohort's estimate is shrunk towards its language's medians and quartiles, with a prior weight of five documents.
    The prior dominates for a source with one or two documents and fades smoothly as the source grows to dozens.
    A null language or source is grouped like any other value.
    """

    least_words: int = 50
    repeat_percent: int = 50
    confidence: float = 0.9999
    support: float = 0.75

    def judge(self, docs: DataFrame) -> DataFrame:
        """Return `compute_document_statistics` plus `base_failed`, `kept` and `distance` (null if `base_failed`)."""
        estimator = RobustCovariance(len(FEATURE_NOISE), self.support)
        fails_base_rules = f"n_words < {max(self.least_words, 1)} OR 100 * n_repeat_words > {self.repeat_percent} * n_words"
        stats_df = materialize_as_table(
            compute_document_statistics(docs).selectExpr(
                "*", f"{fails_base_rules} AS base_failed"
            )
        )
        features_df = stats_df.selectExpr(
            "*",
            f"IF(base_failed, NULL, array({', '.join(FEATURE_NOISE)})) AS point",
            "xxhash64(to_json(array(lang, source))) AS cohort",
            "xxhash64(to_json(array(lang))) AS language",
        )
        noise_exprs = {
            f"noise{i}": variance for i, variance in enumerate(FEATURE_NOISE.values())
        }
        points_df = materialize_as_table(
            features_df.filter("NOT base_failed")
            .groupBy("language", "cohort", "point")
            .agg(
                *exprs(
                    *(
                        f"max({variance}) AS {name}"
                        for name, variance in noise_exprs.items()
                    )
                )
            )
        )
        priors_df = (
            points_df.groupBy("language", "cohort")
            .agg(
                *exprs(
                    f"array({', '.join(f'avg({name})' for name in noise_exprs)}) AS noise"
                )
            )
            .transform(
                skew_join, estimator.summarise(points_df, "language"), "language"
            )
        )
        cutoff = chi_square_quantile(self.confidence, len(FEATURE_NOISE))
        return (
            skew_join(
                features_df, estimator.fit(points_df, priors_df), "cohort", "left"
            )
            .selectExpr("*", f"{estimator.squared_distance()} AS squared")
            .selectExpr(
                *stats_df.columns,
                f"NOT base_failed AND (squared > {cutoff}) IS NOT TRUE AS kept",
                "sqrt(abs(squared)) AS distance",
            )
        )
