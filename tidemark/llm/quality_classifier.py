"""Score document quality with gradient-boosted trees over features of the full text.

Features are computed on the executors. The trees are fitted on a bounded sample, and scoring is a single pass
without a shuffle. The features use no word list, so they work for any language that separates words with spaces.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from tidemark.llm.arrays import (
    changes,
    row_indices,
    pack_binary,
    remaining_lengths,
    find_runs,
    unpack_binary,
    window_hashes,
)
from tidemark.llm.boosting import GradientBoosting, TreeEnsemble
from tidemark.llm.corpus import TEXT, sample_labelled_docs
from tidemark.llm.texts import CHAR_CLASSES, UPPER, TextBuffer, map_column_slices

MAX_SAMPLE_ROWS = 50_000
THRESHOLD = 0.3

FEATURES = (
    "space_share",
    "lower_share",
    "upper_share",
    "digit_share",
    "punctuation_share",
    "symbol_share",
    "currency_share",
    "other_share",
    "words",
    "mean_word_bytes",
    "word_bytes_variance",
    "short_word_share",
    "capitalised_word_share",
    "doubled_word_share",
    "distinct_word_share",
    "top_word_share",
    "distinct_trigram_share",
    "top_trigram_share",
    "words_per_line",
    "distinct_line_share",
)


def _distinct_and_top_counts(
    hashes: np.ndarray, doc_indices: np.ndarray, n_docs: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each document's number of distinct hashes and the count of its most frequent hash."""
    doc_bits = n_docs.bit_length()
    keys = np.sort(doc_indices.astype(np.uint64) << 64 - doc_bits | hashes >> doc_bits)
    run_starts = np.flatnonzero(changes(keys))
    top_counts = np.zeros(n_docs, np.int64)
    np.maximum.at(
        top_counts, doc_indices[run_starts], np.diff(run_starts, append=len(keys))
    )
    return np.bincount(doc_indices[run_starts], minlength=n_docs), top_counts


def compute_text_features(texts: TextBuffer) -> np.ndarray:
    """Return a matrix with one row of `FEATURES` per text. All features are zero for an empty text."""
    n_docs, classes = len(texts), texts.classes()
    bin_indices = (
        np.repeat(np.arange(n_docs) * len(CHAR_CLASSES), np.diff(texts.offsets))
        + classes
    )
    class_counts = np.bincount(
        bin_indices, minlength=n_docs * len(CHAR_CLASSES)
    ).reshape(n_docs, -1)

    words = texts.words()
    lines = find_runs(texts.data != ord("\n"), texts.offsets)
    doc_indices = row_indices(words.offsets)
    word_lengths = words.ends - words.starts
    hashes = texts.hashes(words.starts, words.ends)
    n_words = np.diff(words.offsets)
    n_lines = np.maximum(np.diff(lines.offsets), 1)
    inv_n_words = 1 / np.maximum(n_words, 1)

    def mean(values: np.ndarray) -> np.ndarray:
        return np.bincount(doc_indices, values, n_docs) * inv_n_words

    return np.column_stack(
        [
            class_counts / np.maximum(np.diff(texts.offsets), 1)[:, None],
            n_words,
            mean(word_lengths),
            mean(word_lengths**2) - mean(word_lengths) ** 2,
            mean(word_lengths <= 3),
            mean(classes[words.starts] == UPPER),
            mean(~changes(hashes) & ~changes(doc_indices)),
            *(_distinct_and_top_counts(hashes, doc_indices, n_docs) * inv_n_words),
            *(
                _distinct_and_top_counts(
                    window_hashes(hashes, remaining_lengths(words.offsets), 3),
                    doc_indices,
                    n_docs,
                )
                * inv_n_words
            ),
            n_words / n_lines,
            _distinct_and_top_counts(
                texts.hashes(lines.starts, lines.ends),
                row_indices(lines.offsets),
                n_docs,
            )[0]
            / n_lines,
        ]
    )


@dataclass(frozen=True)
class QualityClassifier:
    """A classifier that scores documents from 0 to 1 using only their text. A null text is treated as empty."""

    forest: TreeEnsemble

    @staticmethod
    def fit(
        docs: DataFrame,
        labels: DataFrame,
        sample_rows: int = MAX_SAMPLE_ROWS,
        boosting: GradientBoosting = GradientBoosting(),
    ) -> QualityClassifier:
        """Train on `labels.quality` for at most `sample_rows` documents, collecting their features but not their text.

        With no labels, every score is 0.5.
        """

        def extract_features(column: pa.Array) -> pa.Array:
            return pack_binary(
                compute_text_features(TextBuffer(column)).ravel(),
                np.arange(len(column) + 1) * len(FEATURES),
            )

        sample = (
            sample_labelled_docs(docs, labels, "quality", sample_rows)
            .select(
                "doc_id",
                "label",
                map_column_slices(extract_features, "text", "binary").alias(
                    "statistics"
                ),
            )
            .toArrow()
            .sort_by("doc_id")
        )
        features = unpack_binary(sample["statistics"], np.float64)[0].reshape(
            -1, len(FEATURES)
        )
        return QualityClassifier(boosting.fit(features, sample["label"].to_numpy()))

    def score(self) -> Column:
        """Return the predicted probability that the `text` column is of good quality."""

        def predict(column: pa.Array) -> pa.Array:
            return pa.array(
                self.forest.predict(compute_text_features(TextBuffer(column)))
            )

        return map_column_slices(predict, expr(TEXT), "double")

    def keep_good(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Filter to rows that score at least `threshold`, keeping all columns. Rows are scored independently."""
        return docs.filter(self.score() >= threshold)
