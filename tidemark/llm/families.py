"""Prune pairwise comparisons among many similar texts, using exact Jaccard bounds on their full n-gram sets.

Comparing all pairs in a large candidate cluster (`family`) is quadratic, so each text is first compared with the
family's *consensus pattern*: the n-grams found in a majority of a small sample of members. This identifies two kinds
of *comparison group* (`party`), whose internal pairs need no verification.

- In a family's *core*, every pair matches. If two texts lack `m` and `m'` of a pattern's `p` n-grams and add `e` and
  `e'`, their similarity is at least `(p - m - m') / (p + e + e')`. That reaches the threshold if
  `(p - 2m) / (p + 2e)` does for each of them. Pages that differ only in a date or a name are a typical example.
- Among the *outliers*, no pair matches. If `u` of a text's `n` n-grams are unique to it, its similarity with a text
  that has as many unique n-grams is at most `(n - u) / (n + u)`. This rules out texts that share only boilerplate.

Of the remaining texts, those that differ only in an equal number of unique n-grams form an *equivalence group* (`twin`).
They match each other and are equally similar to any third text, so only one representative needs verification. The cost
of a templated page thus depends on the combinations of fields that are filled in, not on the number of copies.

The bounds hold for any pattern, so the choice of sample affects only the remaining work, never which pairs match.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tidemark.functions.sql import exprs
from tidemark.joins import skew_join
from tidemark.llm.arrays import sizes_to_offsets, row_indices
from tidemark.llm.texts import Columns, TextBuffer, map_text_slices
from tidemark.session import materialize_as_table

NgramExtractor = Callable[[TextBuffer], tuple[np.ndarray, np.ndarray]]

OUTLIER_GROUP = -1
CONSENSUS_SAMPLE_SIZE = 15

_COMPARISON_SCHEMA = "node bigint, family bigint, is_core boolean, n_grams bigint, checksum bigint, extras array<bigint>"


def _deduplicate_ngrams(
    ngrams: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Deduplicate n-grams within each row, and return their hashes, row indices and composite keys in row order."""
    row_idx = row_indices(offsets)
    keys = ngrams + row_idx.astype(np.uint64)
    first_idx = np.sort(np.unique(keys, return_index=True)[1])
    return ngrams[first_idx], row_idx[first_idx], keys[first_idx]


def _build_consensus_patterns(
    members_df: DataFrame, extract_ngrams: NgramExtractor
) -> DataFrame:
    def select_majority_ngrams(sample: pa.Table) -> pa.Table:
        ngrams, doc_freqs = np.unique(
            _deduplicate_ngrams(*extract_ngrams(TextBuffer(sample["text"])))[0],
            return_counts=True,
        )
        return pa.table(
            {
                "family": sample["family"][:1],
                "pattern": [ngrams[2 * doc_freqs > len(sample)].view(np.int64)],
            }
        )

    sample_df = members_df.filter(
        f"pmod(xxhash64(node), ceil(family_size / {CONSENSUS_SAMPLE_SIZE})) = 0"
    ).select("family", "text")
    return sample_df.groupBy("family").applyInArrow(
        select_majority_ngrams, "family bigint, pattern array<bigint>"
    )


def _compare_to_patterns(
    members_df: DataFrame,
    patterns_df: DataFrame,
    extract_ngrams: NgramExtractor,
    threshold: float,
) -> DataFrame:
    """Return each member's `is_core` flag, its n-grams outside the family's pattern, and a checksum of all its n-grams."""

    def compare_batch(batch: pa.RecordBatch, texts: TextBuffer) -> Columns:
        ngrams, row_idx, keys = _deduplicate_ngrams(*extract_ngrams(texts))
        pattern_sizes = batch["pattern"].value_lengths().fill_null(0).to_numpy()
        pattern_keys = batch["pattern"].flatten().to_numpy().view(
            np.uint64
        ) + row_indices(sizes_to_offsets(pattern_sizes)).astype(np.uint64)
        is_extra = ~np.isin(keys, pattern_keys, assume_unique=True)
        ngram_counts, extra_counts = (
            np.bincount(idx, minlength=len(batch))
            for idx in (row_idx, row_idx[is_extra])
        )
        missing_counts = pattern_sizes - (ngram_counts - extra_counts)
        is_core = (pattern_sizes - 2 * missing_counts) / (
            pattern_sizes + 2 * extra_counts
        ) >= threshold
        return {
            "node": batch["node"],
            "family": batch["family"],
            "is_core": is_core,
            "n_grams": ngram_counts,
            "checksum": np.bitwise_xor.reduceat(
                ngrams, sizes_to_offsets(ngram_counts)[:-1]
            ).view(np.int64),
            "extras": pa.LargeListArray.from_arrays(
                sizes_to_offsets(extra_counts), ngrams[is_extra].view(np.int64)
            ),
        }

    return map_text_slices(
        skew_join(
            members_df.select("node", "family", "text"), patterns_df, "family", "left"
        ),
        compare_batch,
        _COMPARISON_SCHEMA,
    )


def assign_comparison_groups(
    members_df: DataFrame, extract_ngrams: NgramExtractor, threshold: float
) -> DataFrame:
    """Return the comparison group (`party`) or else the equivalence key (`twin`) of each `node` that has one.

    `party` is the node's family if it is in the core, or `OUTLIER_GROUP` if it is an outlier.

    `members_df` must be a materialized table of `node`, `family`, `family_size` and a `text` with at least one n-gram.
    Equivalence holds only with respect to `members_df`, so it must include every text that the equivalent nodes may be
    compared with. Those additional texts may have a null `family`.
    """
    patterns_df = materialize_as_table(
        _build_consensus_patterns(
            members_df.filter("family IS NOT NULL"), extract_ngrams
        )
    )
    compared_df = materialize_as_table(
        _compare_to_patterns(members_df, patterns_df, extract_ngrams, threshold)
    )
    # Families may overlap, so an n-gram that appears in any pattern is never counted as unique to a text.
    unresolved_node_expr = "IF(is_core OR family IS NULL, NULL, node) AS node"
    occurrences_df = compared_df.selectExpr(
        "explode(extras) AS gram", unresolved_node_expr, "n_grams", "checksum"
    ).union(patterns_df.selectExpr("explode(pattern)", "NULL", "NULL", "NULL"))
    is_outlier = f"(n_grams - own) / (n_grams + own) < {threshold}D"
    non_core_df = (
        occurrences_df.groupBy("gram")
        .agg(
            *exprs(
                "count(*) AS uses",
                *(f"min({name}) AS {name}" for name in ("node", "n_grams", "checksum")),
            )
        )
        .filter("uses = 1 AND node IS NOT NULL")
        .groupBy("node", "n_grams", "checksum")
        .agg(*exprs("count(*) AS own", "bit_xor(gram) AS own_checksum"))
        .selectExpr(
            "node",
            f"IF({is_outlier}, {OUTLIER_GROUP}L, NULL) AS party",
            f"IF({is_outlier}, NULL, xxhash64(checksum ^ own_checksum, n_grams)) AS twin",
        )
    )
    return (
        compared_df.filter("is_core")
        .selectExpr("node", "family AS party", "NULL AS twin")
        .union(non_core_df)
    )
