"""Sample documents that resemble a target corpus, by importance resampling on hashed n-grams (Xie et al., 2023).

The n-grams of both corpora are hashed into a fixed number of buckets. A bucket's *gain* is the log ratio of its smoothed
frequencies in the target and source corpora, and a document's *weight* is the mean gain of its n-grams. Adding Gumbel
noise and taking the top scores then samples without replacement, in proportion to the exponential of the weight.

Texts are tokenized and dictionary-encoded by Arrow kernels. Python hashes only the distinct words of a slice, and the
distinct (n-gram, next word) pairs. The texts are scanned twice and never shuffled.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tidemark.functions.sql import exprs, quoted
from tidemark.joins import skew_join
from tidemark.llm.arrays import sizes_to_offsets, remaining_lengths
from tidemark.llm.corpus import ROW_KEY_TYPE, TEXT, select_id_and_text, keyed
from tidemark.llm.texts import (
    limit_arrow_batch_size,
    release_memory,
    iter_slices,
    make_table_builder,
)
from tidemark.operators.ordering import with_global_row_number
from tidemark.session import materialize, materialize_as_table

# Matches runs of ASCII characters other than digits and lowercase letters.
SEPARATOR_PATTERN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Gains, weights and scores are natural logs stored as fixed-point thousandths, so their sums are exact in any order.
WEIGHT_SCALE = 1000

_SLICE_BYTES = 4 << 20
_WEIGHTS_SCHEMA = (
    "doc_id bigint, text_hash bigint, n_words bigint, n_features bigint, weight bigint"
)


@dataclass(frozen=True)
class ImportanceResampler:
    """Samples documents using n-gram features of `shortest` to `longest` words, hashed by CRC-32 into `buckets`.

    Words are runs of ASCII digits, lowercased ASCII letters and any non-ASCII characters. The sample contains `percent`
    percent of the documents with at least `least_words` words. The noise depends only on `seed` and the document id.
    """

    shortest: int = 1
    longest: int = 2
    buckets: int = 10_000
    least_words: int = 20
    percent: int = 10
    seed: int = 2024

    def __post_init__(self) -> None:
        if (
            not 1 <= self.shortest <= self.longest
            or self.buckets < 1
            or not 0 <= self.percent <= 100
        ):
            raise ValueError(
                "Needs 1 <= shortest <= longest, a bucket, and a percentage from 0 to 100."
            )

    def count(self, df: DataFrame) -> np.ndarray:
        """Count the features of the `text` column per bucket. Each task emits at most one row per bucket."""

        def count_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            counts = np.zeros(self.buckets, np.int64)
            for texts in (
                batch["text"][row_slice]
                for batch in batches
                for row_slice in iter_slices(batch["text"], _SLICE_BYTES)
            ):
                for buckets, _ in self._features(*self._words(texts)):
                    counts += np.bincount(buckets, minlength=self.buckets)
            release_memory()
            yield pa.record_batch(
                {"bucket": np.flatnonzero(counts), "features": counts[counts > 0]}
            )

        limit_arrow_batch_size(df.sparkSession)
        partial_counts_df = df.selectExpr(f"{TEXT} AS text").mapInArrow(
            count_partition, "bucket bigint, features bigint"
        )
        totals = (
            partial_counts_df.groupBy("bucket")
            .agg(*exprs("sum(features) AS features"))
            .toArrow()
        )
        counts = np.zeros(self.buckets, np.int64)
        counts[totals["bucket"].to_numpy()] = totals["features"].to_numpy()
        return counts

    def gains(self, docs: DataFrame, target: DataFrame) -> np.ndarray:
        """Return each bucket's gain. Counts use add-one smoothing, so an empty source or target is treated as uniform."""
        source_counts = self.count(docs) + 1
        target_counts = self.count(target) + 1
        ratios = (
            target_counts
            * float(source_counts.sum())
            / (source_counts * float(target_counts.sum()))
        )
        return np.floor(WEIGHT_SCALE * np.log(ratios)).astype(np.int64)

    def weigh(self, docs: DataFrame, gains: np.ndarray) -> DataFrame:
        """Return each row's `doc_id`, `text_hash`, `n_words`, `n_features` and `weight`.

        The weight is rounded down, and is 0 for rows without features.
        """
        build_table = make_table_builder(_WEIGHTS_SCHEMA)

        def compute_partition_weights(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunk in (
                batch[row_slice]
                for batch in batches
                for row_slice in iter_slices(batch["text"], _SLICE_BYTES)
            ):
                words, n_words = self._words(chunk["text"])
                n_features, total_gain = np.zeros((2, len(chunk)), np.int64)
                for buckets, ngram_counts in self._features(words, n_words):
                    n_features += ngram_counts
                    total_gain += np.diff(
                        sizes_to_offsets(gains.take(buckets))[
                            sizes_to_offsets(ngram_counts)
                        ]
                    )
                columns = {
                    "n_words": n_words,
                    "n_features": n_features,
                    "weight": total_gain // np.maximum(n_features, 1),
                }
                yield from build_table(
                    {
                        "doc_id": chunk["doc_id"],
                        "text_hash": chunk["text_hash"],
                        **columns,
                    }
                ).to_batches()
            release_memory()

        limit_arrow_batch_size(docs.sparkSession)
        return (
            select_id_and_text(docs)
            .selectExpr("*", "xxhash64(text) AS text_hash")
            .mapInArrow(compute_partition_weights, _WEIGHTS_SCHEMA)
        )

    def draw(self, weights_df: DataFrame) -> DataFrame:
        """Add a `score` to each row, and a 1-based `rank` to the sampled rows. Ties go to the smaller id.

        Only the sampled rows and those tied with them are sorted. The cutoff comes from an exact histogram of scores,
        which has under 120,000 entries because scores are logarithms of 64-bit counts, in thousandths.
        """
        id_hash_expr = f"conv(left(sha2(concat_ws('', {quoted(f'{self.seed}:')}, doc_id), 256), 8), 16, 10)"
        gumbel_noise_expr = f"floor(-{WEIGHT_SCALE} * ln(-ln((double({id_hash_expr}) + 0.5D) / {1 << 32}D)))"
        scored_df = materialize_as_table(
            weights_df.selectExpr("*", f"weight + {gumbel_noise_expr} AS score")
        )
        is_eligible = f"n_words >= {self.least_words}"
        histogram = (
            scored_df.filter(is_eligible)
            .groupBy("score")
            .count()
            .toArrow()
            .sort_by([("score", "descending")])
        )
        cumulative_counts = sizes_to_offsets(histogram["count"].to_numpy())
        sample_size = int(cumulative_counts[-1]) * self.percent // 100
        unranked_df = scored_df.selectExpr("*", "bigint(NULL) AS rank")
        if not sample_size:
            return unranked_df
        meets_cutoff = f"{is_eligible} AND score >= {histogram['score'][np.searchsorted(cumulative_counts, sample_size) - 1]}"
        sort_keys = exprs("-score", "doc_id IS NULL", "doc_id", "n_words", "text_hash")
        return (
            with_global_row_number(scored_df.filter(meets_cutoff), sort_keys, "place")
            .selectExpr(
                *scored_df.columns, f"IF(place <= {sample_size}, place, NULL) AS rank"
            )
            .union(unranked_df.filter(f"NOT ({meets_cutoff})"))
        )

    def resample(self, docs: DataFrame, target: DataFrame) -> DataFrame:
        """Return each row's `doc_id`, `n_words`, `n_features`, `weight`, `score` and `rank` against the target's `text`.

        Null and empty texts have no features and weight 0. Duplicate rows are all counted and get consecutive ranks. A
        null id gets the same noise as an empty id, and sorts last in ties.
        """
        return self.draw(self.weigh(docs, self.gains(docs, target))).drop("text_hash")

    def keep_drawn(self, docs: DataFrame, target: DataFrame) -> DataFrame:
        """Return the rows that `resample` selects, with all their columns and exactly the same row count.

        The cutoff may fall among rows with the same id and text. That tie is broken by their other columns.
        """
        ranked_df = self.draw(self.weigh(docs, self.gains(docs, target)))
        sampled_keys_df = materialize_as_table(
            ranked_df.groupBy(
                *exprs(f"CAST(struct(doc_id, text_hash) AS {ROW_KEY_TYPE}) AS row_key")
            )
            .agg(*exprs("count(rank) AS wanted", "count(*) AS copies"))
            .filter("wanted > 0")
        )
        fully_sampled_df = skew_join(
            keyed(docs), sampled_keys_df.filter("wanted = copies"), "row_key"
        )
        partial_keys_df = sampled_keys_df.filter("wanted < copies")
        if partial_keys_df.isEmpty():
            return fully_sampled_df.select("doc.*")
        tiebreak_cols = ", ".join(
            f"doc.`{name.replace('`', '``')}`"
            for name in docs.columns
            if name != "text"
        )
        # Give each duplicate a unique id so that the sort can spread them across tasks.
        tied_df = skew_join(keyed(docs), partial_keys_df, "row_key").selectExpr(
            "*", "monotonically_increasing_id() AS copy"
        )
        numbered_df = with_global_row_number(
            materialize(tied_df),
            exprs(f"to_json(struct({tiebreak_cols}))", "copy"),
            "place",
        )
        return fully_sampled_df.select("doc.*").union(
            numbered_df.filter("place <= wanted").select("doc.*")
        )

    @staticmethod
    def _words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Tokenize the texts into one flat, dictionary-encoded array of words, and return it with each text's word count."""
        token_lists = pc.split_pattern_regex(pc.ascii_lower(texts), SEPARATOR_PATTERN)
        tokens = pc.list_flatten(token_lists)
        is_word = pc.binary_length(tokens).to_numpy() > 0
        return tokens.filter(is_word).dictionary_encode(), np.diff(
            sizes_to_offsets(is_word)[token_lists.offsets.to_numpy()]
        )

    def _features(
        self, words: pa.DictionaryArray, n_words: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each n-gram length, yield the buckets of all n-grams in order and each text's n-gram count.

        CRC-32 is incremental, so each n-gram is hashed from its prefix's checksum without building the full string.
        """
        vocabulary = words.dictionary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        word_ids = words.indices.to_numpy()
        remaining = remaining_lengths(sizes_to_offsets(n_words))
        positions = np.arange(len(word_ids))
        ngram_ids = word_ids
        checksums = np.fromiter(map(zlib.crc32, vocabulary), np.int64)
        for size in range(1, self.longest + 1):
            if size > 1:
                in_bounds = remaining[positions] >= size
                positions = positions[in_bounds]
                pairs = pa.array(
                    ngram_ids[in_bounds].astype(np.int64) << 32
                    | word_ids[positions + size - 1]
                ).dictionary_encode()
                prefix_ids, last_word_ids = np.divmod(
                    pairs.dictionary.to_numpy(), 1 << 32
                )
                extended_checksums = map(
                    zlib.crc32,
                    (b" " + word for word in vocabulary[last_word_ids]),
                    checksums[prefix_ids].tolist(),
                )
                ngram_ids = pairs.indices.to_numpy()
                checksums = np.fromiter(extended_checksums, np.int64)
            if size >= self.shortest:
                yield (checksums % self.buckets).take(ngram_ids), np.maximum(
                    n_words - size + 1, 0
                )
