"""Detect benchmark items in documents, including copies whose numbers, names or units were changed.

Documents and items are tokenized as templates and hash-joined on their token windows. Matches that are consecutive in
both the document and a single item are merged into a passage. A passage is reported if it is long enough and fills the
item's slots consistently: values repeated in the item are repeated in the document, and distinct names stay distinct.
Both sides are also tokenized verbatim, which detects copies that differ in letter case.

A size-bounded Bloom filter drops nearly all document windows during the scan, so the join input is mostly true matches.
Items with the same tokenization are grouped into one `item_class`. A window is joined to its classes only where the
document has enough consecutive matches for a passage, so a prefix shared by many items doesn't cause join fan-out.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tidemark.functions.sql import PRECEDING_ROWS_FRAME, exprs, over
from tidemark.joins import skew_join
from tidemark.llm import templates
from tidemark.llm.arrays import row_indices_at, remaining_lengths, window_hashes
from tidemark.llm.corpus import ROW_KEY, ROW_KEY_TYPE, TEXT, keyed
from tidemark.llm.templates import NAME, WORD, Reading
from tidemark.llm.texts import TextBuffer, map_text_slices
from tidemark.session import materialize_as_table

# One 64-bit word per indexed window, clamped to between 1 MiB and 32 MiB. Overfilling only adds false positives.
_BLOOM_WORD_LIMITS = 1 << 17, 1 << 22

# A template without words would match any table of numbers, so a partial match needs a window with at least two words.
# A full-item match needs none. Both need a window size of at least six, with each word counted twice.
_IS_SPECIFIC = "verbatim OR max(size + words) >= 6 AND (max(words) >= 2 OR {covered} = max(item_tokens))"

_WINDOWS_SCHEMA = f"""row_key {ROW_KEY_TYPE}, verbatim boolean, key bigint, place int, n_tokens int,
    start bigint, end bigint, kinds array<tinyint>, links array<int>"""

# One consistency check per slot that refers back to an earlier slot, in the item or, for names, only in the document.
_CHECKS = f"""filter(
    transform(links, (link, at) -> struct(
        place + at AS slot,
        place + at - CASE WHEN due[at] > 0 THEN due[at]
            WHEN kinds[at] = {NAME} AND link BETWEEN 1 AND item_place + at THEN link END AS antecedent,
        due[at] > 0 AND link BETWEEN 1 AND due[at] + {{gap}} AS holds)),
    check -> check.antecedent IS NOT NULL)"""


def _build_bloom_filter(index_df: DataFrame, num_keys: int) -> np.ndarray:
    """Build a Bloom filter that sets two bits in a single word for each `key`.

    The words are aggregated on the executors, so the driver collects at most one row per word.
    """
    num_words = min(
        max(1 << num_keys.bit_length(), _BLOOM_WORD_LIMITS[0]), _BLOOM_WORD_LIMITS[1]
    )
    bitmask_expr = " | ".join(
        f"shiftleft(1L, CAST(shiftright(key, {shift}) & 63 AS int))"
        for shift in (52, 58)
    )
    nonzero_words = (
        index_df.groupBy(*exprs(f"key & {num_words - 1} AS word"))
        .agg(*exprs(f"bit_or({bitmask_expr}) AS bits"))
        .toArrow()
    )
    bloom_filter = np.zeros(num_words, np.int64)
    bloom_filter[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return bloom_filter


def _bloom_might_contain(bloom_filter: np.ndarray, keys: np.ndarray) -> np.ndarray:
    word = bloom_filter[keys & (len(bloom_filter) - 1)]
    return (word >> (keys >> 52 & 63)) & (word >> (keys >> 58 & 63)) & 1 == 1


def _extract_windows(
    rows: DataFrame,
    window_sizes: list[int],
    window_filter: Callable[[Reading, int, np.ndarray], np.ndarray],
) -> DataFrame:
    """Return the token windows of the given sizes that pass `window_filter`, with their token and character offsets.

    Windows are extracted from both the verbatim and the template tokenization of each text.
    """

    def extract_batch(batch: pa.RecordBatch, texts: TextBuffer) -> pa.Table:
        tables = []
        for verbatim, tokenized in zip((True, False), templates.read(texts)):
            starts, ends, offsets = tokenized.spans
            remaining = remaining_lengths(offsets)
            backrefs = tokenized.links()
            for size in window_sizes:
                keys = window_hashes(tokenized.shapes, remaining, size).view(np.int64)
                positions = np.flatnonzero(
                    (remaining >= size) & window_filter(tokenized, size, keys)
                )
                row_idx = row_indices_at(offsets, positions)
                byte_offsets = np.array(
                    [
                        texts.offsets[row_idx],
                        starts[positions],
                        ends[positions + size - 1],
                    ]
                )
                text_start, start, end = texts.code_points_before(byte_offsets)
                token_idx = (positions[:, None] + np.arange(size)).ravel()
                list_offsets = np.arange(len(positions) + 1) * size
                columns = {
                    "row_key": batch["row_key"].take(row_idx),
                    "verbatim": np.full(len(positions), verbatim),
                    "key": keys[positions],
                    "place": positions - offsets[row_idx],
                    "n_tokens": np.diff(offsets)[row_idx],
                    "start": start - text_start,
                    "end": end - text_start,
                    "kinds": pa.LargeListArray.from_arrays(
                        list_offsets, tokenized.kinds[token_idx]
                    ),
                    "links": pa.LargeListArray.from_arrays(
                        list_offsets, backrefs[token_idx]
                    ),
                }
                tables.append(pa.table(columns))
        return pa.concat_tables(tables)

    return map_text_slices(
        rows.selectExpr(f"{ROW_KEY} AS row_key", f"{TEXT} AS text"),
        extract_batch,
        _WINDOWS_SCHEMA,
    )


def _assign_interval_groups(
    rows: DataFrame, group: list[str], name: str, start: str, end: str, gap: int
) -> DataFrame:
    """Add a column `name` that numbers the runs of intervals at most `gap` apart in each group (gaps and islands)."""
    flagged_df = rows.selectExpr(
        "*",
        f"{start} > max({end}) {over(group, start, PRECEDING_ROWS_FRAME)} + {gap} AS opens",
    )
    return flagged_df.selectExpr(
        "* EXCEPT (opens)", f"count_if(opens) {over(group, start)} AS {name}"
    )


@dataclass(frozen=True)
class Decontaminator:
    """Matches documents against a benchmark with `item_id` and `text` columns.

    Windows have `window` tokens, and matches at most `gap` tokens apart are merged into one passage. A passage must
    cover `passage_tokens` tokens, or all of a shorter item, and its fraction of passing slot checks must exceed
    `consistency`. Every item that a passage matches is listed. A single-word item matches every occurrence of that
    word, so pass questions rather than bare answers. Null and empty items have no tokens and match nothing. Items with
    a null id still flag documents, but are omitted from `item_ids`.
    """

    window: int = 8
    gap: int = 4
    passage_tokens: int = 13
    consistency: float = 0.5

    def passages(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Return each contaminated passage's `row_key`, `start` and `end` in characters, `item_ids` and `verbatim` flag."""
        index_df, class_items_df = self._index(benchmark)
        matches_df = self._matches(docs, index_df)
        group_cols = ["row_key", "verbatim", "item_class"]
        token_bounds = ("place", "place + size")
        diagonal_bounds = ("place - item_place",) * 2
        for name, bounds in (
            ("region", token_bounds),
            ("band", diagonal_bounds),
            ("passage", token_bounds),
        ):
            matches_df = _assign_interval_groups(
                matches_df, group_cols, name, *bounds, self.gap
            )
            group_cols = [*group_cols, name]
        coverage_expr = "least(max(place + size) - min(place), max(item_place + size) - min(item_place))"
        qualifies_expr = f"{coverage_expr} >= min(needed) AND ({_IS_SPECIFIC.format(covered=coverage_expr)}) AS counts"
        return (
            matches_df.groupBy(group_cols)
            .agg(
                *exprs("min(start) AS start", "max(end) AS end", "min(place) AS first"),
                *exprs(qualifies_expr, "flatten(collect_set(checks)) AS checks"),
            )
            .withColumn(
                "checks",
                *exprs(
                    "filter(array_distinct(checks), check -> check.antecedent >= first)"
                ),
            )
            .selectExpr(
                "*",
                "try_divide(size(filter(checks, check -> check.holds)), size(checks)) AS holding",
            )
            .filter(f"counts AND (holding IS NULL OR holding > {self.consistency})")
            .transform(skew_join, class_items_df, "item_class")
            .select("row_key", "start", "end", "item_ids", "verbatim")
        )

    def report(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Return each row's `doc_id`, `contaminated` flag, and matched `item_ids` and `passages`.

        `reparameterised` is true if the row has only template matches. Null and empty texts are reported as clean.
        """
        contaminated_df = (
            self.passages(docs, benchmark)
            .groupBy("row_key")
            .agg(
                *exprs(
                    "bool_or(verbatim) AS verbatim",
                    "flatten(collect_set(item_ids)) AS item_ids",
                ),
                *exprs("sort_array(collect_set(struct(start, end))) AS passages"),
            )
        )
        return skew_join(
            docs.selectExpr(f"{ROW_KEY} AS row_key"),
            materialize_as_table(contaminated_df),
            "row_key",
            "left",
        ).selectExpr(
            "row_key.doc_id",
            "verbatim IS NOT NULL AS contaminated",
            "verbatim IS FALSE AS reparameterised",
            "coalesce(sort_array(array_distinct(item_ids)), array()) AS item_ids",
            "coalesce(passages, array()) AS passages",
        )

    def keep_clean(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Return the uncontaminated rows with all their columns, even those that share an id with a contaminated row."""
        contaminated_keys_df = materialize_as_table(
            self.passages(docs, benchmark).select("row_key").distinct()
        )
        return skew_join(
            keyed(docs), contaminated_keys_df, "row_key", "left_anti"
        ).select("doc.*")

    def _index(self, benchmark: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return an index of the windows of every `item_class`, and a mapping from each class to its `item_ids`.

        An item shorter than `window` is indexed as a single window.
        """

        def matches_window_size(
            tokenized: Reading, size: int, keys: np.ndarray
        ) -> np.ndarray:
            token_counts = np.diff(tokenized.spans.offsets)
            return np.repeat(
                np.minimum(token_counts, self.window) == size, token_counts
            )

        items_df = benchmark.selectExpr("item_id AS doc_id", "text")
        item_cols = ["row_key", "verbatim"]
        windows_df = materialize_as_table(
            _extract_windows(
                items_df, list(range(1, self.window + 1)), matches_window_size
            )
            .distinct()
            .selectExpr(
                "*",
                f"bit_xor(xxhash64(verbatim, place, key, links)) {over(item_cols)} AS item_class",
            )
        )
        index_df = windows_df.selectExpr(
            "item_class",
            "verbatim",
            "key",
            "links AS due",
            "place AS item_place",
            "n_tokens AS item_tokens",
            f"least(n_tokens, {self.passage_tokens}) AS needed",
            f"size(filter(kinds, kind -> kind = {WORD})) AS words",
        )
        class_items_df = windows_df.groupBy("item_class").agg(
            *exprs("sort_array(collect_set(row_key.doc_id)) AS item_ids")
        )
        return materialize_as_table(index_df.distinct()), class_items_df

    def _matches(self, docs: DataFrame, index_df: DataFrame) -> DataFrame:
        """Join each document window that could be part of a passage to every occurrence of it in the index."""
        num_keys, window_sizes = index_df.selectExpr(
            "count(*)", "collect_set(size(due))"
        ).first()
        bloom_broadcast = docs.sparkSession.sparkContext.broadcast(
            _build_bloom_filter(index_df, num_keys)
        )
        windows_df = _extract_windows(
            docs,
            window_sizes or [self.window],
            lambda tokenized, size, keys: _bloom_might_contain(
                bloom_broadcast.value, keys
            ),
        )
        join_keys = ["verbatim", "key"]
        partition_cols = ["row_key", "verbatim"]
        over_run = over([*partition_cols, "run"])
        return (
            skew_join(
                windows_df,
                index_df.groupBy(join_keys).agg(*exprs("min(needed) AS shortest")),
                join_keys,
            )
            .distinct()
            .selectExpr("*", "size(links) AS size")
            .transform(
                _assign_interval_groups,
                partition_cols,
                "run",
                "place",
                "place + size",
                self.gap,
            )
            .selectExpr(
                "*",
                f"max(place + size) {over_run} - min(place) {over_run} >= min(shortest) {over_run} AS is_long",
            )
            .filter("is_long")
            .transform(skew_join, index_df, join_keys)
            .selectExpr("*", f"{_CHECKS.format(gap=self.gap)} AS checks")
        )
