"""Score documents with an n-gram language model, smoothed by deleted interpolation (Jelinek and Mercer, 1980).

A token's probability is a mixture of the uniform distribution and the maximum-likelihood estimates of every order.
The mixture weights depend on the token's *bucket*: the order of its longest context seen in training, and that
context's count, binned by powers of two. The weights are fitted leave-one-out: each training document is removed from
the counts in turn, and expectation-maximisation maximises the likelihood of the resulting held-out tokens.

All n-grams are counted, without pruning. The counts grow with the corpus and stay distributed: each shard receives
the corpus totals of its own n-grams only. N-grams are identified by 63-bit hashes.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from tidemark.functions.sql import exprs
from tidemark.llm.arrays import (
    GOLDEN_RATIO_64,
    changes,
    mix64,
    row_indices,
    random_uint64s,
)
from tidemark.llm.corpus import TEXT, select_id_and_text
from tidemark.llm.relay import (
    FANOUT_BITS,
    aggregate_corpus_counts,
    plan_stages_for_shards,
    decode_replies,
)
from tidemark.llm.shards import Shards, explode_copies
from tidemark.llm.texts import Columns, TextBuffer, make_table_builder

MAX_ORDER = 4

# Larger shards pre-aggregate more n-grams before the shuffle.
SHARD_BYTES = 6 << 20

# Unigrams have odd keys and higher-order n-grams even ones. Key 0 is the empty context, shared by all tokens.
_END, *_STARTS = random_uint64s(MAX_ORDER)
_LOW_BIT = np.uint64(1)

_COUNT_BITS = 64
_GRID_LEVELS = 16
_EM_TOLERANCE = 1e-10

_WEIGHTS_SCHEMA = (
    "known_order int, least_count bigint, held_out_tokens bigint, weights array<double>"
)
_SCORES_SCHEMA = """doc_id bigint, copies int, trains boolean, n_tokens bigint, n_known bigint, train_tokens bigint,
    unigram_score double, score double, deleted_score double"""


class _ShardNgrams:
    """A shard's n-grams: the distinct `keys`, and in `places` the key index of the n-gram per order and last token."""

    def __init__(self, rows: pa.Table, texts: TextBuffer, order: int):
        texts = texts.ascii_lower()
        words = texts.words()
        tokens = np.insert(
            texts.hashes(words.starts, words.ends), words.offsets[1:], _END
        )
        self.offsets = words.offsets + np.arange(len(words.offsets))
        self.owner = row_indices(self.offsets)
        self.trains = rows["trains"].to_numpy()[self.owner]
        self.uses = self.trains * rows["copies"].to_numpy()[self.owner]

        ngrams = [tokens | _LOW_BIT]
        for start_token in _STARTS[: order - 1]:
            contexts = np.roll(ngrams[-1], 1)
            contexts[self.offsets[:-1]] = start_token
            ngrams.append(mix64(contexts * GOLDEN_RATIO_64 + tokens) & ~_LOW_BIT)
        self.keys, key_indices = np.unique(
            np.concatenate([np.zeros(1, np.uint64), *ngrams]), return_inverse=True
        )
        self.places = key_indices[1:].reshape(order, -1)

    def training_counts(self) -> np.ndarray:
        counts = sum(
            np.bincount(key_indices, self.uses, len(self.keys))
            for key_indices in self.places
        ).astype(np.int64)
        counts[0] = self.uses.sum()
        return counts

    def estimates(
        self, totals: np.ndarray, vocab_size: int, deleted: bool
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's bucket and its probability at each order from 0. `deleted` holds out its document."""
        counts = totals[self.places]
        doc_starts = self.offsets[:-1]
        context_counts = np.full_like(counts, totals[0])
        n_documents = counts[0, -1]
        if deleted:
            counts -= self.trains * np.array(
                [self._within_document(key_indices) for key_indices in self.places]
            )
            context_counts[0] -= self.trains * np.diff(self.offsets)[self.owner]
            n_documents = n_documents - self.trains[doc_starts]
        # Every token except the end token has a successor, so a context's count is that of the n-gram one token earlier.
        context_counts[1:, 1:] = counts[:-1, :-1]
        context_counts[1:, doc_starts] = n_documents
        known_order = (context_counts > 0).sum(axis=0)
        count_bits = np.frexp(
            context_counts[known_order - 1, np.arange(len(known_order))]
        )[1]
        uniform = np.full(len(known_order), 1 / (vocab_size + 1))
        return known_order * _COUNT_BITS + count_bits, np.vstack(
            [uniform, counts / np.maximum(context_counts, 1)]
        )

    def per_document(self, values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, self.offsets[:-1])

    def _within_document(self, key_indices: np.ndarray) -> np.ndarray:
        """Count the occurrences of each token's n-gram within its own document."""
        sorted_keys = np.sort(key_indices << 32 | np.arange(len(key_indices)))
        token_indices = sorted_keys & 0xFFFFFFFF
        group_ids = np.cumsum(
            changes(sorted_keys >> 32) | changes(self.owner[token_indices])
        )
        counts = np.empty_like(key_indices)
        counts[token_indices] = np.bincount(group_ids)[group_ids]
        return counts


def _count_words(keys: np.ndarray, totals: np.ndarray) -> int:
    return np.count_nonzero(keys[totals > 0] & _LOW_BIT)


def fit_mixture_weights(estimates: np.ndarray, token_counts: np.ndarray) -> np.ndarray:
    """Fit mixture weights by EM. `estimates` has one row per component, with columns weighted by `token_counts`.

    Each component gets a pseudocount of one token, which keeps its weight above zero.
    """
    weights = np.full(len(estimates), 1 / len(estimates))
    prev_weights = 0
    while np.abs(weights - prev_weights).max() > _EM_TOLERANCE:
        joint = estimates * weights[:, None]
        expected_counts = (joint * (token_counts / joint.sum(axis=0))).sum(axis=1) + 1
        weights, prev_weights = expected_counts / expected_counts.sum(), weights
    return weights


class LanguageModel(NamedTuple):
    """The result of `DeletedInterpolation.fit`.

    `weights` has one row per bucket: `known_order`, `least_count` (the lower bound on that order's context count),
    `held_out_tokens`, and the mixture `weights`, from the uniform distribution up to the highest order.

    `scores` has one row per document: `doc_id`, `trains` (whether it is in the training set), `n_tokens`, `n_known`
    (its in-vocabulary tokens), `train_tokens` (the training set size), and three log10 probabilities. `score` uses the
    full model, `unigram_score` an add-one smoothed unigram model, and `deleted_score` the model without the document's
    own counts, which makes training documents comparable with others. `perplexity` is based on `deleted_score`.
    """

    weights: DataFrame
    scores: DataFrame


@dataclass(frozen=True)
class DeletedInterpolation:
    """An n-gram model up to `order`. Texts are tokenized on ASCII whitespace, with an end token appended to each.

    ASCII letters are lowercased. All out-of-vocabulary words share one slot in the uniform distribution.
    `shard_bytes` and `fan_bits` affect performance only, not the result.
    """

    order: int = 3
    shard_bytes: int = SHARD_BYTES
    fan_bits: int = FANOUT_BITS

    def __post_init__(self) -> None:
        if not 1 <= self.order <= MAX_ORDER:
            raise ValueError(f"The order must be from 1 to {MAX_ORDER}.")

    def fit(self, docs: DataFrame, train_condition: str = "true") -> LanguageModel:
        """Train on the rows that match the SQL predicate `train_condition`, and score all rows.

        A null or empty text consists of just the end token. Duplicate rows are all counted, and null ids are preserved.
        With no training rows, every token is out of vocabulary, so all scores are 0.
        """
        shards = Shards.of(
            docs, self.shard_bytes, trains=f"({train_condition}) IS TRUE"
        )
        totals = aggregate_corpus_counts(
            shards, self._count, _count_words, self.fan_bits
        )

        share_cols = [f"share{order}" for order in range(self.order + 1)]
        schema = ", ".join(
            [
                "bucket int, cell bigint",
                *(f"{name} double" for name in ("tokens", *share_cols)),
            ]
        )
        build_weights_table = make_table_builder(_WEIGHTS_SCHEMA)
        weights = (
            shards.visit_with(totals, self._held_out_cells, schema)
            .groupBy("bucket", "cell")
            .agg(
                *exprs(*(f"sum({name}) AS {name}" for name in ("tokens", *share_cols)))
            )
            .groupBy("bucket")
            .applyInArrow(
                lambda cells: build_weights_table(self._fit_bucket(cells)),
                _WEIGHTS_SCHEMA,
            )
        )

        # Attach the weights to each shard's first reply, so that all three passes reuse one plan and its shuffles.
        first_range_end = 1 << plan_stages_for_shards(shards, self.fan_bits)[0].after
        weights_subquery = weights.selectExpr(
            "sort_array(collect_list(struct(known_order, least_count, weights)))"
        ).scalar()
        scores = shards.visit_with(
            totals,
            self._score,
            _SCORES_SCHEMA,
            buckets=when(col("node") < first_range_end, weights_subquery),
        )
        perplexity = "pow(10, -deleted_score / n_tokens) AS perplexity"
        return LanguageModel(
            weights, explode_copies(scores).selectExpr("*", perplexity)
        )

    def score_against(self, docs: DataFrame, trusted_docs: DataFrame) -> DataFrame:
        """Score `docs` with a model trained on the `text` column of `trusted_docs`, which needs no id column.

        `docs` is not used for training, so `trains` and `deleted_score` are dropped. Edge cases behave as in `fit`.
        """
        train_df = trusted_docs.selectExpr(
            "bigint(NULL) AS doc_id", f"{TEXT} AS text", "true AS is_trusted"
        )
        combined_df = train_df.union(select_id_and_text(docs).selectExpr("*", "false"))
        return (
            self.fit(combined_df, "is_trusted")
            .scores.filter("NOT trains")
            .drop("trains", "deleted_score")
        )

    def _count(
        self, rows: pa.Table, texts: TextBuffer
    ) -> tuple[np.ndarray, np.ndarray]:
        ngrams = _ShardNgrams(rows, texts, self.order)
        return ngrams.keys, ngrams.training_counts()

    def _held_out_cells(
        self, rows: pa.Table, texts: TextBuffer, replies: pa.Table
    ) -> Columns:
        """Aggregate a shard's held-out tokens into grid cells.

        The weights depend only on the ratios between a token's estimates, so tokens whose normalised estimates agree
        to within a factor of two are binned together at their mean. This bounds the rows per bucket by the grid size,
        regardless of corpus size.
        """
        ngrams, (other_shard_counts, vocab_size) = _ShardNgrams(
            rows, texts, self.order
        ), decode_replies(replies)
        buckets, estimates = ngrams.estimates(
            ngrams.training_counts() + other_shard_counts, vocab_size, deleted=True
        )
        shares = estimates / estimates.sum(axis=0)
        cells = buckets
        for share in shares:
            cells = (
                cells * _GRID_LEVELS - np.frexp(share.clip(0.5**_GRID_LEVELS, 0.5))[1]
            )
        encoded_cells = pa.array(cells[ngrams.trains]).dictionary_encode()
        token_counts = ngrams.uses[ngrams.trains]
        cells = encoded_cells.dictionary.to_numpy()
        cell_indices = encoded_cells.indices.to_numpy()
        return {
            "bucket": cells // _GRID_LEVELS ** len(shares),
            "cell": cells,
            "tokens": np.bincount(cell_indices, token_counts),
            **{
                f"share{order}": np.bincount(
                    cell_indices, token_counts * share[ngrams.trains]
                )
                for order, share in enumerate(shares)
            },
        }

    @staticmethod
    def _fit_bucket(cells: pa.Table) -> Columns:
        known_order, count_bits = divmod(cells["bucket"][0].as_py(), _COUNT_BITS)
        shares = [cells[f"share{order}"].to_numpy() for order in range(known_order + 1)]
        token_counts = cells["tokens"]
        return {
            "known_order": [known_order],
            "least_count": [1 << count_bits >> 1],
            "held_out_tokens": [int(token_counts.to_numpy().sum())],
            "weights": [fit_mixture_weights(np.array(shares), token_counts.to_numpy())],
        }

    def _weights_by_bucket(self, fitted_buckets: list[dict]) -> np.ndarray:
        """Build the weight lookup table. Empty buckets fall back to the next lower-count bucket, or to equal weights."""
        equal_weights = np.tri(self.order + 1) / np.arange(1, self.order + 2)[:, None]
        weights = np.repeat(equal_weights[:, None], _COUNT_BITS, axis=1)
        for known_order, min_count, bucket_weights in map(dict.values, fitted_buckets):
            weights[known_order, min_count.bit_length() :, : known_order + 1] = (
                bucket_weights
            )
        return weights.reshape(-1, self.order + 1).T

    def _score(self, rows: pa.Table, texts: TextBuffer, replies: pa.Table) -> Columns:
        ngrams, (other_shard_counts, vocab_size) = _ShardNgrams(
            rows, texts, self.order
        ), decode_replies(replies)
        totals = ngrams.training_counts() + other_shard_counts
        weights = self._weights_by_bucket(replies["buckets"].drop_null()[0].as_py())

        def log_probability(deleted: bool) -> np.ndarray:
            buckets, estimates = ngrams.estimates(totals, vocab_size, deleted)
            return ngrams.per_document(
                np.log10(
                    sum(
                        weight[buckets] * prob
                        for weight, prob in zip(weights, estimates)
                    )
                )
            )

        word_counts = totals[ngrams.places[0]]
        return {
            **{name: rows[name] for name in ("doc_id", "copies", "trains")},
            "n_tokens": np.diff(ngrams.offsets),
            "n_known": ngrams.per_document(np.sign(word_counts)),
            "train_tokens": np.full(len(rows), totals[0]),
            "unigram_score": ngrams.per_document(
                np.log10((word_counts + 1) / (totals[0] + vocab_size + 1))
            ),
            "score": log_probability(deleted=False),
            "deleted_score": log_probability(deleted=True),
        }
