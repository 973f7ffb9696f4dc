"""Cross-series analysis: per-country common factors (PCA) and seasonal profile clustering (k-means)."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame

from tidemark.functions.sql import exprs
from tidemark.functions.vectors import distinct_months, to_matrix
from tidemark.joins import skew_join
from tidemark.operators.ordering import with_global_row_number
from tidemark.operators.series import (
    MONTH_SQL,
    build_change_vectors,
    compute_monthly_changes,
)
from tidemark.schemas import SERIES_KEY
from tidemark.session import materialize

SERIES_PER_SHARD = 8192
SHARDS_PER_MERGE = 16

_ROWS_PER_STEP = 1024
_SHARD_SCHEMA = "country string, shard bigint, months array<int>, scores array<double>, weight double"


def _compute_r_factor(series: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the months, R factor and weights from a QR decomposition of the series.

    R has at most one row per month and the same principal components as the input. The weights are transformed as an
    extra last column, so the weighted sum of R's rows still equals the unweighted sum of the series. Rows are
    processed in batches, and Q, which is as large as the input, is never materialized.
    """
    batches = [
        series.slice(start, _ROWS_PER_STEP)
        for start in range(0, len(series), _ROWS_PER_STEP)
    ]
    months = np.unique(np.concatenate([distinct_months(batch) for batch in batches]))
    r_factor = np.empty((0, len(months) + 1))
    for batch in batches:
        augmented = np.column_stack(
            [to_matrix(batch, "scores", months), batch["weight"].to_numpy()]
        )
        r_factor = np.linalg.qr(np.vstack([r_factor, augmented]), mode="r")[
            : len(months)
        ]
    return months, r_factor[:, :-1], r_factor[:, -1]


def _reduce_shard(shard: pa.Table) -> pa.Table:
    """Reduce a shard's rows to their R factor and assign it to the parent shard."""
    months, r_factor, weights = _compute_r_factor(shard)
    return pa.table(
        {
            "country": pa.repeat(shard["country"][0], len(r_factor)),
            "shard": np.full(
                len(r_factor), shard["shard"][0].as_py() // SHARDS_PER_MERGE
            ),
            "months": [months] * len(r_factor),
            "scores": list(r_factor),
            "weight": weights,
        }
    )


def _compute_first_component(country: pa.Table) -> pa.Table:
    months, r_factor, weights = _compute_r_factor(country)
    _, singular_values, components = np.linalg.svd(r_factor, full_matrices=False)
    sign = -1 if weights @ r_factor @ components[0] < 0 else 1
    return pa.table(
        {
            "country": pa.repeat(country["country"][0], len(months)),
            "month_no": months,
            "factor": sign * components[0],
            "explained_share": np.full(
                len(months), singular_values[0] ** 2 / (singular_values**2).sum()
            ),
        }
    )


def extract_common_factors(
    staging_df: DataFrame,
    min_changes: int = 24,
    min_series: int = 3,
    series_per_shard: int = SERIES_PER_SHARD,
) -> DataFrame:
    """Compute the first principal component of each country's standardized monthly changes.

    The sign is chosen so that the factor correlates positively with the sum of the series. A large country is split
    into shards that are merged by tree-based QR (TSQR; Demmel et al., 2012), so no task holds more than one shard of
    series and the result is still exact.
    """
    stddev_expr = "sqrt(aggregate(deviations, 0D, (total, item) -> total + item * item) / size(deviations))"
    vectors_df = materialize(
        build_change_vectors(staging_df, min_changes)
        .filter("varies")
        .selectExpr("*", f"explode(array({stddev_expr})) AS deviation")
        .selectExpr(
            *SERIES_KEY,
            "months",
            "transform(deviations, item -> item / deviation) AS scores",
        )
    )
    series_counts_df = (
        vectors_df.groupBy("country")
        .agg(*exprs("count(*) AS series_count"))
        .filter(f"series_count >= {min_series}")
    )
    shard_expr = f"pmod(xxhash64({', '.join(SERIES_KEY)}), ceil(series_count / {series_per_shard})) AS shard"
    sharded_df = skew_join(vectors_df, series_counts_df, "country").selectExpr(
        "country", shard_expr, "months", "scores", "1D AS weight"
    )
    num_shards = math.ceil(
        (series_counts_df.selectExpr("max(series_count)").first()[0] or 0)
        / series_per_shard
    )
    while num_shards > 1:
        sharded_df = sharded_df.groupBy("country", "shard").applyInArrow(
            _reduce_shard, _SHARD_SCHEMA
        )
        num_shards = math.ceil(num_shards / SHARDS_PER_MERGE)
    return (
        sharded_df.groupBy("country")
        .applyInArrow(
            _compute_first_component,
            "country string, month_no int, factor double, explained_share double",
        )
        .join(series_counts_df, "country")
        .selectExpr("country", MONTH_SQL, "factor", "series_count", "explained_share")
    )


def compute_seasonal_profiles(staging_df: DataFrame) -> DataFrame:
    """Compute each series' `profile`: its mean change for each calendar month, centered and L2-normalized."""
    monthly_totals_df = (
        compute_monthly_changes(staging_df)
        .groupBy(*SERIES_KEY, *exprs("month_no % 12 AS season"))
        .agg(*exprs("sum(change) AS total", "int(count(change)) AS changes"))
        .filter("changes >= 2")
    )
    # Cross-multiply to subtract January's mean without rounding error, so equal means give exactly zero.
    mean_diffs_expr = """transform(year, month ->
        double(month.total * year[0].changes - year[0].total * month.changes) / month.changes / year[0].changes)"""
    centered_expr = "transform(lifts, lift -> lift - aggregate(lifts, 0D, (total, item) -> total + item) / 12)"
    norm_expr = "sqrt(aggregate(centred, 0D, (total, item) -> total + item * item))"
    return (
        monthly_totals_df.groupBy(*SERIES_KEY)
        .agg(*exprs("sort_array(collect_list(struct(season, total, changes))) AS year"))
        .filter("size(year) = 12")
        .selectExpr(*SERIES_KEY, f"explode(array({mean_diffs_expr})) AS lifts")
        .filter("array_min(lifts) < array_max(lifts)")
        .selectExpr(*SERIES_KEY, f"{centered_expr} AS centred")
        .selectExpr(
            *SERIES_KEY, f"transform(centred, lift -> lift / {norm_expr}) AS profile"
        )
    )


def _label_by_kmeans(
    profiles_df: DataFrame, num_clusters: int, target_cost: float, restarts: int
) -> DataFrame:
    features_df = profiles_df.withColumn("features", array_to_vector("profile"))
    attempts = []
    for seed in range(restarts):
        model = KMeans(
            k=num_clusters, seed=seed, maxIter=200, tol=1e-4, predictionCol="cluster"
        ).fit(features_df)
        num_empty_clusters = num_clusters - sum(
            size > 0 for size in model.summary.clusterSizes
        )
        attempts.append(((num_empty_clusters, model.summary.trainingCost), model))
        if attempts[-1][0] <= (0, target_cost):
            break
    return min(attempts, key=lambda attempt: attempt[0])[1].transform(features_df)


def cluster_profiles(
    profiles_df: DataFrame,
    num_clusters: int = 6,
    target_cost_ratio: float = 0.7,
    restarts: int = 8,
) -> DataFrame:
    """Assign each profile a k-means `cluster` and its `distance` from that cluster's centroid.

    k-means can converge to a poor local optimum, so it runs up to `restarts` times, until no cluster is empty and the
    cost is at most `target_cost_ratio` of the total sum of squares. If no run qualifies, the best one is used.
    """
    profiles_df = materialize(profiles_df)
    centroid_expr = (
        "array(" + ", ".join(f"avg(profile[{month}])" for month in range(12)) + ")"
    )
    num_profiles, num_distinct, global_centroid = profiles_df.selectExpr(
        "count(*)", "count(DISTINCT profile)", centroid_expr
    ).first()
    if num_distinct <= num_clusters:
        labels_df = with_global_row_number(
            profiles_df.select("profile").distinct(), ["profile"], "label", after=-1
        )
        labeled_df = skew_join(profiles_df, labels_df, "profile").selectExpr(
            "*", "int(label) AS cluster"
        )
    else:
        total_sum_of_squares = num_profiles * (1 - sum(x * x for x in global_centroid))
        labeled_df = _label_by_kmeans(
            profiles_df,
            num_clusters,
            target_cost_ratio * total_sum_of_squares,
            restarts,
        )
    centroids_df = labeled_df.groupBy("cluster").agg(*exprs(f"{centroid_expr} AS mean"))
    distance_expr = (
        "sqrt("
        + " + ".join(f"pow(profile[{month}] - mean[{month}], 2)" for month in range(12))
        + ")"
    )
    # There is one centroid per cluster, so this side is always small enough to broadcast.
    return labeled_df.join(centroids_df.hint("broadcast"), "cluster").selectExpr(
        *SERIES_KEY, "cluster", f"{distance_expr} AS distance"
    )
