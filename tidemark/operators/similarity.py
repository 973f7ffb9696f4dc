"""Approximate nearest neighbour search over monthly series, without comparing all pairs.

The search uses spherical locality-sensitive hashing (LSH; Andoni et al., 2015). Each hash table (`hashing`) draws about
sqrt(n) / 2 random directions and assigns each series to the bucket (`cell`) of the nearest one. Series in the same
bucket are compared exactly. Hash tables are added until the estimated share of series missing a much better match is
small. Directions are generated from a seed, so nothing is sampled, collected or broadcast, and the fraction of series
that each one is compared with falls as n grows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tidemark.functions.sql import exprs, struct
from tidemark.functions.vectors import distinct_months, to_matrix, normalize_rows
from tidemark.joins import skew_join
from tidemark.operators.series import build_change_vectors
from tidemark.schemas import SERIES_KEY
from tidemark.session import materialize_as_table

TILE_SIZE = 4096

_INITIAL_GROUP_SIZE = 32
_INITIAL_HASH_TABLES = 8
_ROWS_PER_MATMUL = 512
_VECTOR_COLUMNS = ("name", "months", "deviations")
_BEST_MATCH_AGG = "max(struct(similarity, match)) AS best"
_MATCH_SCHEMA = (
    "name string, match string, similarity double, hashing int, compared bigint"
)


def _iter_dense_blocks(
    series: pa.Table | pa.RecordBatch, row_indices: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the selected rows in small dense blocks, as (sorted row indices, months, matrix).

    Rows are grouped by length, so a few long series don't force zero padding on all the others.
    """
    by_length = row_indices[
        np.argsort(
            pc.list_value_length(series["months"]).to_numpy()[row_indices],
            kind="stable",
        )
    ]
    for start in range(0, len(row_indices), _ROWS_PER_MATMUL):
        block_indices = np.sort(by_length[start : start + _ROWS_PER_MATMUL])
        block = series.select(["months", "deviations"]).take(block_indices)
        months = distinct_months(block)
        yield block_indices, months, to_matrix(block, "deviations", months)


def _assign_lsh_buckets(
    vectors: DataFrame, hash_table_ids: range, num_buckets: int
) -> DataFrame:
    """Return each row once per hash table (`hashing`), with its bucket (`cell`) in that table."""

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            blocks = list(_iter_dense_blocks(batch, np.arange(len(batch))))
            months = np.unique(
                np.concatenate([block_months for _, block_months, _ in blocks])
            )
            bucket_ids = np.empty((len(batch), len(hash_table_ids)), np.int32)
            for column, table_id in zip(bucket_ids.T, hash_table_ids):
                directions = np.array(
                    [
                        np.random.default_rng([table_id, month]).normal(
                            size=num_buckets
                        )
                        for month in months
                    ]
                )
                for block_indices, block_months, block in blocks:
                    column[block_indices] = (
                        block @ directions[np.searchsorted(months, block_months)]
                    ).argmax(axis=1)
            offsets = np.arange(
                0, bucket_ids.size + 1, len(hash_table_ids), dtype=np.int32
            )
            yield batch.append_column(
                "cells", pa.ListArray.from_arrays(offsets, bucket_ids.ravel())
            )

    schema = ", ".join(
        f"{name} {dtype}" for name, dtype in [*vectors.dtypes, ("cells", "array<int>")]
    )
    bucketed = vectors.mapInArrow(hash_batches, schema).selectExpr(
        *vectors.columns, "posexplode(cells) AS (turn, cell)"
    )
    return bucketed.selectExpr(
        *vectors.columns, f"turn + {hash_table_ids.start} AS hashing", "cell"
    )


def _search_tile(tile: pa.Table) -> pa.Table:
    """Find the most similar candidate (`is_member`) for each query series (`asks`) in a tile, excluding self-matches."""
    tile = tile.sort_by("name")
    candidate_indices = np.flatnonzero(tile["is_member"].to_numpy())
    query_indices = np.flatnonzero(
        tile["asks"].to_numpy()
        & (len(candidate_indices) > tile["is_member"].to_numpy())
    )
    best_matches = np.zeros(len(tile), np.int64)
    similarities = np.full(len(tile), -np.inf)
    candidate_blocks = [
        (indices, months, normalize_rows(block))
        for indices, months, block in _iter_dense_blocks(tile, candidate_indices)
    ]
    for query_rows, query_months, block in _iter_dense_blocks(tile, query_indices):
        query_vectors = normalize_rows(block)
        for candidate_rows, months, candidate_vectors in candidate_blocks:
            _, query_cols, candidate_cols = np.intersect1d(
                query_months, months, assume_unique=True, return_indices=True
            )
            cosines = (
                query_vectors[:, query_cols] @ candidate_vectors[:, candidate_cols].T
            )
            cosines[query_rows[:, None] == candidate_rows] = -np.inf
            match = candidate_rows[cosines.argmax(axis=1)]
            cosine = cosines.max(axis=1)
            is_better = (cosine > similarities[query_rows]) | (
                cosine == similarities[query_rows]
            ) & (match < best_matches[query_rows])
            best_matches[query_rows[is_better]], similarities[query_rows[is_better]] = (
                match[is_better],
                cosine[is_better],
            )
    return pa.table(
        {
            "name": tile["name"].take(query_indices),
            "match": tile["name"].take(best_matches[query_indices]),
            "similarity": similarities[query_indices],
            "hashing": tile["hashing"].take(query_indices),
            "compared": np.full(len(query_indices), len(candidate_indices)),
        }
    )


def _search_tiles(tiled: DataFrame) -> DataFrame:
    tile_key = ("hashing", "cell", "tile")
    return (
        tiled.select(*_VECTOR_COLUMNS, "asks", "is_member", *tile_key)
        .groupBy(*tile_key)
        .applyInArrow(_search_tile, _MATCH_SCHEMA)
    )


def _find_initial_matches(vectors: DataFrame, num_buckets: int) -> DataFrame:
    """Search small groups drawn from all series, so each gets a match, and from each bucket, to catch near-duplicates."""
    bucketed = _assign_lsh_buckets(vectors, range(1), num_buckets).selectExpr(
        *_VECTOR_COLUMNS, "hashing", "explode(array(-1, cell)) AS cell"
    )
    group_counts = bucketed.groupBy("cell").agg(
        *exprs(f"greatest(count(*) DIV {_INITIAL_GROUP_SIZE}, 1) AS groups")
    )
    with_group_counts = skew_join(bucketed, group_counts, "cell")
    return _search_tiles(
        with_group_counts.selectExpr(
            "*",
            "pmod(xxhash64(name), groups) AS tile",
            "true AS asks",
            "true AS is_member",
        )
    )


def _find_bucket_matches(bucketed: DataFrame, tile_size: int) -> DataFrame:
    """Find each query series' best match in each of its buckets. Oversized buckets are split into a grid of tiles."""
    bucket_key = ["hashing", "cell"]
    grid_sizes = (
        bucketed.groupBy(*bucket_key)
        .agg(
            *exprs(
                f"ceil(count_if(asks) / {tile_size}) AS rows",
                f"ceil(count(*) / {tile_size}) AS columns",
            )
        )
        .filter("rows > 0")
    )
    candidate_tiles = (
        "transform(sequence(0, rows - 1), each -> each * columns + own_column)"
    )
    query_tiles = "IF(asks, sequence(own_row * columns, own_row * columns + columns - 1), array())"
    return _search_tiles(
        skew_join(bucketed, grid_sizes, bucket_key)
        .selectExpr(
            "*",
            "pmod(xxhash64(name), rows) AS own_row",
            "pmod(xxhash64(name), columns) AS own_column",
        )
        .selectExpr(
            "*", f"explode(array_union({candidate_tiles}, {query_tiles})) AS tile"
        )
        .selectExpr(
            "* EXCEPT (asks)",
            "asks AND tile DIV columns = own_row AS asks",
            "tile % columns = own_column AS is_member",
        )
    )


def _select_best_matches(matches: DataFrame) -> DataFrame:
    """Keep each series' best match from the initial pass, the odd hash tables and the even ones, as `hashing` 0, 1 and 2."""
    return (
        matches.groupBy("name", *exprs("IF(hashing = 0, 0, 2 - hashing % 2) AS half"))
        .agg(*exprs(_BEST_MATCH_AGG, "sum(compared) AS compared"))
        .selectExpr(
            "name", "best.match", "best.similarity", "half AS hashing", "compared"
        )
    )


def _summarize_matches(matches: DataFrame) -> DataFrame:
    best_odd, best_even = (
        f"coalesce(max(similarity) FILTER (WHERE hashing = {half}), -1)"
        for half in (1, 2)
    )
    return (
        matches.groupBy("name")
        .agg(
            *exprs(
                _BEST_MATCH_AGG,
                f"abs({best_odd} - {best_even}) AS gap",
                "sum(compared) AS compared",
            )
        )
        .selectExpr("name", "best.*", "gap", "compared")
    )


def _estimate_miss_rate(
    match_summary: DataFrame, num_hash_tables: int, num_buckets: int, tolerance: float
) -> float:
    """Estimate the fraction of series for which the search missed a match that is better by more than `tolerance`.

    The odd and even hash tables form two independent searches. Where they disagree by that much, one of them missed
    such a match. Two series collide in a bucket with a probability of about num_buckets^(similarity - 1), which gives
    the ratio of matches missed by both searches to matches missed by only one.
    """
    miss_probability = (
        f"pow(1 - pow({num_buckets}, least(similarity, 1) - 1), {num_hash_tables // 2})"
    )
    searches_disagree = f"gap > {tolerance} AND similarity < 1 - {tolerance}"
    miss_rate = f"avg(IF({searches_disagree}, {miss_probability} / (1 - pow({miss_probability}, 2)), 0)) / (2 - avg(int({searches_disagree})))"
    return match_summary.selectExpr(f"coalesce({miss_rate}, 0)").first()[0]


def find_nearest_series(
    staging: DataFrame,
    tolerance: float = 0.05,
    recall: float = 0.96,
    min_changes: int = 24,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Find each monthly series' approximate nearest neighbour by its changes, with their exact cosine similarity.

    For a fraction of about `recall` of the series, no other series is more similar by more than `tolerance`.
    `compared` is the number of cosine similarities computed for the series.
    """
    eligible = build_change_vectors(staging, min_changes).filter("varies")
    vectors = materialize_as_table(
        eligible.selectExpr(
            f"to_json({struct(SERIES_KEY)}) AS name", "months", "deviations"
        )
    )
    num_buckets = max(math.isqrt(vectors.count()) // 2, 1)
    matches = materialize_as_table(
        _select_best_matches(_find_initial_matches(vectors, num_buckets))
    )
    num_hash_tables = 0
    while (
        not num_hash_tables
        or _estimate_miss_rate(
            _summarize_matches(matches), num_hash_tables, num_buckets, tolerance
        )
        > 1 - recall
    ):
        converged = (
            _summarize_matches(matches)
            .filter(f"similarity >= 1 - {tolerance}")
            .selectExpr("name", "true AS is_settled")
        )
        flagged_vectors = vectors.join(converged, "name", "left").selectExpr(
            *_VECTOR_COLUMNS, "is_settled IS NULL AS asks"
        )
        hash_table_ids = range(
            num_hash_tables + 1,
            num_hash_tables + max(num_hash_tables // 4 * 2, _INITIAL_HASH_TABLES) + 1,
        )
        matches = materialize_as_table(
            _select_best_matches(
                matches.union(
                    _find_bucket_matches(
                        _assign_lsh_buckets(
                            flagged_vectors, hash_table_ids, num_buckets
                        ),
                        tile_size,
                    )
                )
            )
        )
        num_hash_tables = hash_table_ids[-1]

    key_schema = ", ".join(f"{name} string" for name in SERIES_KEY)
    return (
        _summarize_matches(matches)
        .selectExpr(
            "*",
            f"from_json(name, '{key_schema}') AS own",
            f"from_json(match, '{key_schema}') AS other",
        )
        .selectExpr(
            "own.*",
            *(f"other.{name} AS match_{name}" for name in SERIES_KEY),
            "similarity",
            "compared",
        )
    )
