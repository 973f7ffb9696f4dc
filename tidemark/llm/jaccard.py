"""Self-join documents on the Jaccard similarity of their word n-grams, using MinHash LSH.

Identical texts are first deduplicated into one *node*, so exact duplicates add no comparisons. Nodes whose MinHash
signatures agree in a band share a *bucket* and are candidates. Each candidate pair is verified on its full n-gram sets.

Pairs are never materialized as rows. Nodes that share buckets are packed into size-bounded *blocks*, and each pair of
blocks with a common bucket forms a *tile*, which one task verifies as a matrix. A tile returns one row per node, with
its match count (`links`) and the `root` of its component in that tile. Only roots that are connected through a node
in several tiles remain to be merged.

A candidate cluster (`family`) larger than a block is first split into comparison groups (see `families`), whose internal
pairs are resolved by exact bounds in linear time. Only the remaining pairs are distributed over tiles, with one
representative node per equivalence group (`twin`).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tidemark.functions.sql import exprs
from tidemark.joins import skew_join
from tidemark.llm.arrays import (
    GOLDEN_RATIO_64,
    distinct,
    mix64,
    sizes_to_offsets,
    row_indices,
    random_uint64s,
    remaining_lengths,
    window_hashes,
)
from tidemark.llm.corpus import ROW_KEY, ROW_KEY_TYPE, TEXT, keyed
from tidemark.llm.families import OUTLIER_GROUP, assign_comparison_groups
from tidemark.llm.texts import Columns, TextBuffer, map_text_slices, make_table_builder
from tidemark.operators.components import connected_components
from tidemark.operators.ordering import first_per_key
from tidemark.session import materialize_as_table
from tidemark.sources.tables import empty_table

NODES_PER_BLOCK = 256
MAX_EDGES_PER_TASK = 1_000_000

# N-grams per unit of block capacity, so that long texts count as several nodes when sizing blocks.
_GRAMS_PER_PLACE = 1024
_MAX_MATRIX_CELLS = 1 << 22
_SIGNATURES_SCHEMA = (
    f"row_key {ROW_KEY_TYPE}, digest binary, n_grams bigint, buckets array<bigint>"
)
_LINKS_SCHEMA = (
    f"row_key {ROW_KEY_TYPE}, node bigint, root bigint, links bigint, similarity double"
)


@dataclass(frozen=True)
class LshBanding:
    """Splits a MinHash signature into `bands` bands of `rows` hashes each."""

    bands: int
    rows: int

    @staticmethod
    def for_recall(threshold: float, recall: float, max_hashes: int) -> LshBanding:
        """Return the most selective banding within `max_hashes` that achieves `recall` for pairs at the threshold."""
        if not (0 < threshold <= 1 and 0 < recall < 1):
            raise ValueError(
                "The threshold must be in (0, 1] and the recall in (0, 1)."
            )
        for rows in range(max_hashes, 0, -1):
            for bands in range(1, max_hashes // rows + 1):
                if LshBanding(bands, rows).recall(threshold) >= recall:
                    return LshBanding(bands, rows)
        raise ValueError(
            f"{max_hashes} hashes can't reach a recall of {recall} at {threshold}."
        )

    def recall(self, similarity: float) -> float:
        """Return the probability that two sets with this similarity collide in at least one band."""
        return 1 - (1 - similarity**self.rows) ** self.bands

    def buckets(self, ngrams: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return one row of band hashes for each non-empty set of n-gram hashes."""
        values = ngrams.astype(np.uint32)
        permuted = np.empty_like(values)
        multipliers = (
            random_uint64s(self.bands * self.rows).astype(np.uint32) | 1
        ).reshape(self.rows, self.bands)
        buckets = np.repeat(random_uint64s(self.bands)[:, None], len(starts), axis=1)
        for row in multipliers:
            min_hashes = [
                np.minimum.reduceat(
                    np.multiply(values, multiplier, out=permuted), starts
                )
                for multiplier in row
            ]
            buckets = mix64(buckets * GOLDEN_RATIO_64 + np.array(min_hashes))
        return buckets.T


def _pairwise_intersection_sizes(
    ngrams: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the size of each row's n-gram set, and a matrix of its intersection sizes with every other row."""
    num_rows = len(offsets) - 1
    encoded = pa.array(ngrams).dictionary_encode().indices.to_numpy().astype(np.int64)
    ngram_ids, row_idx = np.divmod(
        distinct(encoded * num_rows + row_indices(offsets)), num_rows
    )
    set_sizes = np.bincount(row_idx, minlength=num_rows)

    is_shared = np.bincount(ngram_ids) > 1
    row_idx = row_idx[is_shared[ngram_ids]]
    col_idx = sizes_to_offsets(is_shared)[ngram_ids[is_shared[ngram_ids]]]
    num_shared = is_shared.sum()
    intersections = np.zeros((num_rows, num_rows))
    chunk_width = max(_MAX_MATRIX_CELLS // num_rows, 1)
    for start in range(0, num_shared, chunk_width):
        chunk = slice(*np.searchsorted(col_idx, [start, start + chunk_width]))
        incidence = np.zeros(
            (num_rows, min(chunk_width, num_shared - start)), np.float32
        )
        incidence[row_idx[chunk], col_idx[chunk] - start] = 1
        intersections += incidence @ incidence.T
    return set_sizes, intersections


def _roots(num_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the smallest node in each node's connected component, given the edges from `src` to `dst`."""
    roots = np.arange(num_nodes)
    while not np.array_equal(src, dst):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
        src, dst = roots[src], roots[dst]
    return roots


def _find_components(edges_df: DataFrame, max_task_edges: int) -> DataFrame:
    """Find connected components, avoiding the many passes of `connected_components` if the edges fit in one task."""
    if edges_df.count() > max_task_edges:
        return connected_components(edges_df)

    def label_components(table: pa.Table) -> pa.Table:
        nodes, endpoints = np.unique(
            np.append(table["a"], table["b"]), return_inverse=True
        )
        return pa.table(
            {
                "node": nodes,
                "component": nodes[_roots(len(nodes), *np.split(endpoints, 2))],
            }
        )

    single_group = (
        edges_df.selectExpr("a", "b", "true AS is_edge")
        .repartition(1)
        .groupBy("is_edge")
    )
    return single_group.applyInArrow(label_components, "node bigint, component bigint")


def _link_cliques(nodes_df: DataFrame, group_col: str) -> DataFrame:
    """Treat each group as a clique, and return each node's `root`, `links` and the group's `total` number of copies."""
    totals_df = nodes_df.groupBy(group_col).agg(
        *exprs("min(node) AS root", "sum(copies) AS total")
    )
    return skew_join(nodes_df, totals_df, group_col).selectExpr(
        "row_key", "node", "root", "total - copies AS links", "total"
    )


@dataclass(frozen=True)
class JaccardJoin:
    """Matches texts whose sets of `ngram` consecutive words have a Jaccard similarity of at least `threshold`.

    There are no false positives. A pair at the threshold is found with probability `recall`, and more similar pairs
    with higher probability. Words are split on ASCII whitespace and compared without normalization. A text with fewer
    than `ngram` words is a single n-gram, and a text without words, including null, matches only its exact duplicates.

    `with_similarity` also computes each row's highest match similarity, which requires comparing every pair of
    near-duplicates in a family.
    """

    threshold: float = 0.8
    ngram: int = 5
    recall: float = 0.9999
    max_hashes: int = 192
    block_nodes: int = NODES_PER_BLOCK
    task_edges: int = MAX_EDGES_PER_TASK
    with_similarity: bool = False

    def classes(self, docs: DataFrame) -> DataFrame:
        """Return each row's `doc_id`, `class_id`, `n_links` and, if requested, the highest `similarity` of its matches.

        A class is a connected component of matching rows. `class_id` is its smallest id, or null if all its ids are
        null. `n_links` counts the other rows that reach the threshold, including identical texts and duplicate rows.
        """
        signatures_df, nodes_df = self._classify(docs)
        return skew_join(
            signatures_df.select("row_key", "digest"),
            nodes_df.drop("row_key"),
            "digest",
        ).selectExpr(
            "row_key.doc_id",
            "keeper.doc_id AS class_id",
            "copies - 1 + coalesce(links, 0) AS n_links",
            *(
                ["IF(copies > 1, 1D, similarity) AS similarity"]
                if self.with_similarity
                else []
            ),
        )

    def keep_one(self, docs: DataFrame) -> DataFrame:
        """Deduplicate to one row per class, keeping all columns of the row with the smallest id (nulls last).

        Ties are broken by a hash of the text, and then by the other columns.
        """
        _, nodes_df = self._classify(docs)
        canonical_keys_df = nodes_df.filter("row_key = keeper").select("row_key")
        tiebreak_cols = [
            f"doc.`{name.replace('`', '``')}`"
            for name in docs.columns
            if name != "text"
        ]
        deduplicated_df = first_per_key(
            keyed(docs), ["row_key"], f"to_json(struct({', '.join(tiebreak_cols)}))"
        )
        return deduplicated_df.join(canonical_keys_df, "row_key", "left_semi").select(
            "doc.*"
        )

    def _grams(self, texts: TextBuffer) -> tuple[np.ndarray, np.ndarray]:
        words = texts.words()
        remaining = remaining_lengths(words.offsets)
        word_counts = np.diff(words.offsets)
        is_ngram_start = remaining >= np.repeat(
            np.minimum(word_counts, self.ngram), word_counts
        )
        ngrams = window_hashes(
            texts.hashes(words.starts, words.ends), remaining, self.ngram
        )
        return ngrams[is_ngram_start], sizes_to_offsets(
            np.maximum(word_counts - self.ngram + 1, np.minimum(word_counts, 1))
        )

    def _sign(self, docs: DataFrame) -> DataFrame:
        banding = LshBanding.for_recall(self.threshold, self.recall, self.max_hashes)

        def compute_signatures(batch: pa.RecordBatch, texts: TextBuffer) -> Columns:
            ngrams, offsets = self._grams(texts)
            ngram_counts = np.diff(offsets)
            band_hashes = (
                banding.buckets(ngrams, offsets[:-1][ngram_counts > 0])
                .ravel()
                .view(np.int64)
            )
            buckets = pa.LargeListArray.from_arrays(
                sizes_to_offsets(ngram_counts > 0) * banding.bands, band_hashes
            )
            return {
                "row_key": batch["row_key"],
                "digest": batch["digest"],
                "n_grams": ngram_counts,
                "buckets": buckets,
            }

        texts_df = docs.selectExpr(
            f"{ROW_KEY} AS row_key",
            f"unhex(sha2({TEXT}, 256)) AS digest",
            f"{TEXT} AS text",
        )
        return map_text_slices(texts_df, compute_signatures, _SIGNATURES_SCHEMA)

    def _candidates(self, nodes_df: DataFrame) -> DataFrame:
        """Return the nodes that have `shared` buckets, each assigned a `family` that also holds most of its neighbours."""
        node_buckets_df = nodes_df.selectExpr("explode(buckets) AS bucket", "node")
        shared_buckets_df = (
            node_buckets_df.groupBy("bucket")
            .agg(*exprs("min(node) AS first", "count(*) AS size"))
            .filter("size > 1")
            .drop("size")
        )
        colliding_nodes_df = materialize_as_table(
            skew_join(node_buckets_df, shared_buckets_df, "bucket")
            .groupBy("node")
            .agg(*exprs("min(first) AS via", "collect_list(bucket) AS shared"))
        )
        members_df = skew_join(
            colliding_nodes_df,
            colliding_nodes_df.selectExpr("node AS via", "via AS family"),
            "via",
        )
        family_sizes_df = members_df.groupBy("family").agg(
            *exprs("count(*) AS family_size")
        )
        return (
            skew_join(members_df, family_sizes_df, "family")
            .join(nodes_df, "node")
            .drop("via", "digest")
        )

    def _parties(self, candidates_df: DataFrame, texts_df: DataFrame) -> DataFrame:
        """Assign nodes in oversized families a comparison group (`party`) or else an equivalence key (`twin`), if any.

        Pairs within a comparison group don't need to be verified in a tile.
        """
        is_oversized = f"family_size > {self.block_nodes}"
        if candidates_df.filter(is_oversized).isEmpty():
            return empty_table(
                texts_df.sparkSession, "node bigint, party bigint, twin bigint"
            )
        node_buckets_df = candidates_df.selectExpr(
            "node", "family_size", "explode(shared) AS bucket"
        )
        oversized_buckets_df = (
            node_buckets_df.filter(is_oversized).select("bucket").distinct()
        )
        neighbours_df = (
            skew_join(
                node_buckets_df.filter(f"NOT {is_oversized}"),
                oversized_buckets_df,
                "bucket",
            )
            .select("node")
            .distinct()
        )
        neighbour_texts_df = texts_df.join(
            materialize_as_table(neighbours_df), "node", "left_semi"
        ).drop("family")
        groups_df = assign_comparison_groups(
            texts_df.filter(is_oversized).unionByName(neighbour_texts_df, True),
            self._grams,
            self.threshold,
        )
        return materialize_as_table(
            groups_df.filter(f"party = {OUTLIER_GROUP}")
            if self.with_similarity
            else groups_df
        )

    def _in_blocks(self, candidates_df: DataFrame) -> DataFrame:
        """Assign each node a `block`. Any assignment gives the same matches, but co-locating neighbours saves tiles."""
        keyed_df = candidates_df.selectExpr("*", "xxhash64(family, party) AS circle")
        num_blocks_expr = f"ceil(sum(ceil(n_grams / {_GRAMS_PER_PLACE})) / {self.block_nodes}) AS blocks"
        return skew_join(
            keyed_df, keyed_df.groupBy("circle").agg(*exprs(num_blocks_expr)), "circle"
        ).selectExpr("*", "xxhash64(circle, pmod(xxhash64(node), blocks)) AS block")

    def _seats(self, candidates_df: DataFrame) -> DataFrame:
        """Assign nodes to tiles: return each `node`, its `block` and every `other` block where it has an unresolved pair.

        `other` may be the node's own block. A block is first joined to a comparison group as a single `side`, and only
        then to that group's blocks, so no intermediate row pairs two blocks of the same group.
        """
        bucket_blocks_df = materialize_as_table(
            self._in_blocks(candidates_df)
            .selectExpr("node", "block", "party", "explode(shared) AS bucket")
            .groupBy("bucket", "block", "party")
            .agg(*exprs("sort_array(collect_list(node)) AS nodes"))
        )
        other_blocks_df = bucket_blocks_df.selectExpr(
            "bucket", "coalesce(party, block) AS side", "block AS other"
        )
        return (
            skew_join(
                bucket_blocks_df, other_blocks_df.drop("other").distinct(), "bucket"
            )
            .filter("NOT party <=> side")
            .transform(skew_join, other_blocks_df, ["bucket", "side"])
            .filter("block != other OR size(nodes) > 1")
            .groupBy("block", "other")
            .agg(*exprs("array_distinct(flatten(collect_set(nodes))) AS nodes"))
            .selectExpr("explode(nodes) AS node", "block", "other")
        )

    def _verify(self, tile: pa.Table) -> Columns:
        tile = tile.sort_by("node")
        nodes = tile["node"].to_numpy()
        blocks = tile["block"].to_numpy()
        is_candidate = np.zeros((len(tile), len(tile)), bool)
        for band in (
            tile["buckets"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(len(tile), -1)
            .T
        ):
            is_candidate |= band[:, None] == band
        is_candidate &= (tile["other"].to_numpy()[:, None] == blocks) & (
            nodes[:, None] != nodes
        )

        set_sizes, intersections = _pairwise_intersection_sizes(
            *self._grams(TextBuffer(tile["text"]))
        )
        similarity = np.where(
            is_candidate,
            intersections / (set_sizes[:, None] + set_sizes - intersections),
            0,
        )
        adjacency = similarity >= self.threshold
        has_links = adjacency.any(axis=1)
        return {
            "row_key": tile["row_key"].filter(has_links),
            "node": nodes[has_links],
            "root": nodes[_roots(len(tile), *np.nonzero(adjacency))][has_links],
            "links": (adjacency @ tile["copies"].to_numpy())[has_links],
            "similarity": similarity.max(axis=1)[has_links],
        }

    def _links(self, docs: DataFrame, nodes_df: DataFrame) -> DataFrame:
        """Return one row per node for each tile, family core or equivalence group in which it has matches."""
        candidates_df = materialize_as_table(self._candidates(nodes_df))
        candidate_docs_df = skew_join(
            docs.selectExpr(f"{ROW_KEY} AS row_key", f"{TEXT} AS text"),
            candidates_df,
            "row_key",
        )
        texts_df = materialize_as_table(
            first_per_key(candidate_docs_df.drop("shared"), ["node"], "copies")
        )
        groups_df = self._parties(candidates_df, texts_df)
        assigned_df = candidates_df.join(groups_df, "node", "left")
        core_links_df = _link_cliques(
            assigned_df.filter(f"party != {OUTLIER_GROUP}"), "party"
        ).drop("total")
        if groups_df.filter("twin IS NOT NULL").isEmpty():
            return self._in_tiles(assigned_df, texts_df).unionByName(
                core_links_df, allowMissingColumns=True
            )

        equivalence_links_df = materialize_as_table(
            _link_cliques(assigned_df.filter("twin IS NOT NULL"), "twin").filter(
                "links > 0"
            )
        )
        non_roots_df = equivalence_links_df.filter("node != root")
        weighted_df = texts_df.join(
            equivalence_links_df.select("node", "total"), "node", "left"
        )
        weighted_df = weighted_df.withColumn(
            "copies", *exprs("coalesce(total, copies)")
        )
        tile_links_df = materialize_as_table(
            self._in_tiles(
                assigned_df.join(non_roots_df, "node", "left_anti"), weighted_df
            )
        )
        root_links_df = tile_links_df.groupBy(*exprs("node AS root")).agg(
            *exprs("sum(links) AS links")
        )
        propagated_links_df = skew_join(
            non_roots_df.select("row_key", "node", "root"), root_links_df, "root"
        )
        return tile_links_df.unionByName(
            core_links_df.union(equivalence_links_df.drop("total")).unionByName(
                propagated_links_df
            ),
            True,
        )

    def _in_tiles(self, candidates_df: DataFrame, texts_df: DataFrame) -> DataFrame:
        build_table = make_table_builder(_LINKS_SCHEMA)
        # Force a sort-merge join: near-duplicates compress so well that their on-disk size would trigger a broadcast.
        return (
            self._seats(candidates_df)
            .join(
                texts_df.select("node", "row_key", "copies", "buckets", "text").hint(
                    "merge"
                ),
                "node",
            )
            .selectExpr(
                "*", "least(block, other) AS low", "greatest(block, other) AS high"
            )
            .groupBy("low", "high")
            .applyInArrow(lambda tile: build_table(self._verify(tile)), _LINKS_SCHEMA)
        )

    def _classify(self, docs: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the per-row signatures, and one row per distinct text with its `links` and `keeper`.

        `keeper` is the row key of the canonical row in the text's class.
        """
        min_row_key_expr = "min(struct(row_key.doc_id IS NULL, row_key)).row_key"
        signatures_df = materialize_as_table(self._sign(docs))
        nodes_df = materialize_as_table(
            signatures_df.groupBy("digest", "n_grams", "buckets")
            .agg(*exprs(f"{min_row_key_expr} AS row_key", "count(*) AS copies"))
            .selectExpr("*", "monotonically_increasing_id() AS node")
        )
        linked_nodes_df = materialize_as_table(
            self._links(docs, nodes_df)
            .groupBy("node", "row_key")
            .agg(
                *exprs(
                    "sum(links) AS links",
                    "max(similarity) AS similarity",
                    "collect_set(root) AS roots",
                )
            )
            .selectExpr("*", "array_min(roots) AS root")
        )
        root_edges_df = linked_nodes_df.selectExpr(
            "explode(roots) AS a", "root AS b"
        ).filter("a != b")
        components_df = materialize_as_table(
            _find_components(root_edges_df, self.task_edges).toDF("root", "component")
        )
        members_df = skew_join(
            linked_nodes_df, components_df, "root", "left"
        ).withColumn("root", *exprs("coalesce(component, root)"))
        canonical_keys_df = members_df.groupBy("root").agg(
            *exprs(f"{min_row_key_expr} AS keeper")
        )
        classified_df = skew_join(members_df, canonical_keys_df, "root").select(
            "node", "links", "similarity", "keeper"
        )
        return signatures_df, nodes_df.join(classified_df, "node", "left").selectExpr(
            "digest",
            "row_key",
            "copies",
            "links",
            "similarity",
            "coalesce(keeper, row_key) AS keeper",
        )
