import random

import numpy as np
import pytest

from tests.compare import assert_same_rows, assert_same_table, run_sql
from tests.llm.made_up import (
    open_corpus_duckdb,
    create_df,
    edge_case_rows,
    random_words,
    text,
    with_conflicting_columns,
)
from tidemark.llm import queries, queries_sql
from tidemark.llm.covariance import (
    RobustCovariance,
    chi_square_cdf,
    chi_square_quantile,
)
from tidemark.llm.quality_rules import QualityRules, compute_document_statistics

DOCS_SCHEMA = "doc_id bigint, text string, lang string, source string"


def make_listing_text(seed):
    return " ".join(
        f"{word} |" for word in random_words(seed, random.Random(seed).randint(60, 200))
    )


def reference_distances(points, noise, language_points):
    """Return one cohort's regularised robust Mahalanobis distances, sorting all points by distance in each C-step."""
    q1, centre, q3 = np.quantile(language_points, [0.25, 0.5, 0.75], axis=0)
    sample_weight = len(points) / (len(points) + 5)
    pooled = np.vstack([points, [centre] * 5])
    ridge = np.diag((1 - sample_weight) * ((q3 - q1) / 1.349) ** 2 + noise)

    def squared_distances(mean, covariance):
        return ((pooled - mean) @ np.linalg.inv(covariance) * (pooled - mean)).sum(
            axis=1
        )

    def estimate(weights, support_fraction):
        consistency_factor = support_fraction / chi_square_cdf(
            chi_square_quantile(support_fraction, 5), 7
        )
        return (
            np.average(pooled, 0, weights),
            sample_weight
            * consistency_factor
            * np.cov(pooled.T, aweights=weights, ddof=0)
            + ridge,
        )

    q1, median, q3 = np.quantile(pooled, [0.25, 0.5, 0.75], axis=0)
    models = [
        (pooled.mean(0), np.diag(pooled.var(0)) + ridge),
        (median, np.diag(((q3 - q1) / 1.349) ** 2) + ridge),
    ]
    for _ in range(30):
        models = [
            estimate(
                (0.75 * len(pooled) - squared_distances(*m).argsort().argsort()).clip(
                    0, 1
                ),
                0.75,
            )
            for m in models
        ]
    model = min(models, key=lambda model: np.linalg.det(model[1]))
    for _ in range(2):
        model = estimate(
            1.0 * (squared_distances(*model) <= chi_square_quantile(0.975, 5)), 0.975
        )
    return np.sqrt(squared_distances(*model))[: len(points)]


def test_distances_match_reference_without_discontinuity_across_source_sizes(spark):
    rows = []
    for source, size in enumerate([1, 3, 8, 20, 400, 49, 50]):
        for seed in range(size):
            is_listing = size in (49, 50) or seed % 10 == 7
            doc_text = (
                make_listing_text(seed)
                if is_listing
                else text(seed + size, random.Random(seed + size).randint(60, 400))
            )
            rows.append((len(rows), doc_text, "en", str(source)))
    results = QualityRules().judge(create_df(spark, rows, DOCS_SCHEMA)).toPandas()
    results = results.drop_duplicates(
        ["source", "n_words", "word_chars", "n_symbols", "n_repeat_words"]
    )

    def to_features(pdf):
        ratios = (
            pdf.n_symbols / pdf.word_chars,
            pdf.n_dup_lines / pdf.n_lines,
            pdf.n_repeat_words / pdf.n_words,
        )
        return np.column_stack(
            [*np.log([pdf.n_words, pdf.word_chars / pdf.n_words]), *np.sqrt(ratios)]
        )

    for _, group in results.groupby("source"):
        noise = (
            1 / group.n_words,
            1 / group.word_chars,
            0.25 / group.word_chars,
            0.25 / group.n_lines,
            1.5 / group.n_words,
        )
        expected = reference_distances(
            to_features(group), np.mean(noise, axis=1), to_features(results)
        )
        assert group.distance.to_numpy() == pytest.approx(expected, rel=0.03, abs=0.03)
        assert (
            group.kept.tolist()
            == (expected**2 <= chi_square_quantile(0.9999, 5)).tolist()
        )
    assert (
        results[results.source.isin(["5", "6"])].kept.all() and not results.kept.all()
    )


def test_query_matches_sql_and_keeps_high_quality_documents(spark, data_dir):
    result_df = queries.quality_outliers(spark, data_dir)
    expected = run_sql(open_corpus_duckdb(data_dir), queries_sql.DOCUMENT_STATISTICS)
    assert_same_table(result_df.drop("kept", "distance").toArrow(), expected)
    assert result_df.where("base_failed AND kept").isEmpty()

    labelled_df = result_df.where("NOT base_failed").join(
        spark.read.parquet(f"{data_dir}/labels.parquet"), "doc_id"
    )
    keep_rate = dict(
        labelled_df.selectExpr("quality", "int(kept) AS kept")
        .groupBy("quality")
        .avg("kept")
        .collect()
    )
    assert keep_rate[1] > 0.98 and keep_rate[0] < 0.05


def test_statistics_match_hand_computed_values(spark):
    texts = ["a b c x a b c", "a a a a", "é #|\n\n é #|\né #|\n \n ", "a b", None]
    stats_df = compute_document_statistics(
        create_df(
            spark,
            [(doc_id, doc_text, "en", "web") for doc_id, doc_text in enumerate(texts)],
            DOCS_SCHEMA,
        )
    )
    expected = [
        (7, 7, 0, 1, 0, 6),
        (4, 4, 0, 1, 0, 4),
        (6, 9, 6, 3, 1, 6),
        (2, 2, 0, 1, 0, 0),
        (0, 0, 0, 0, 0, 0),
    ]
    assert [row[3:] for row in sorted(stats_df.collect())] == expected


def test_chi_square_quantiles_match_tabulated_values():
    actual = [
        chi_square_quantile(probability, dof)
        for probability, dof in ((0.95, 1), (0.5, 2), (0.975, 5))
    ]
    assert actual == pytest.approx([3.8415, 1.3863, 12.8325], abs=1e-4)


def test_covariance_estimate_is_robust_to_outlier_cluster(spark):
    rng = np.random.default_rng(0)
    covariance = np.array([[1.0, 0.8], [0.8, 1.0]])
    rows = []
    for cohort, centre in enumerate(([0, 0], [50, -20])):
        points = np.vstack(
            [
                rng.multivariate_normal([0, 0], covariance, 4000),
                rng.normal([4, -4], 0.3, (1000, 2)),
            ]
        )
        rows += [(cohort, point.tolist()) for point in points + centre]
    points = create_df(
        spark, [*rows, (2, [1.0, 1.0])], "cohort int, point array<double>"
    )
    array_fields = ", ".join(
        f"{name} array<double>" for name in ("centre", "spread", "noise")
    )
    priors = create_df(
        spark,
        [(cohort, [0.0] * 2, [1.0] * 2, [1e-4] * 2) for cohort in range(3)],
        f"cohort int, {array_fields}",
    )
    models = dict(RobustCovariance(2).fit(points, priors).collect())
    assert models.pop(2).centre == pytest.approx([1 / 3, 1 / 3])
    assert [models[0].centre, models[1].centre] == pytest.approx(
        np.array([[0, 0], [50, -20]]), abs=0.08
    )
    for model in models.values():
        assert np.linalg.inv(np.reshape(model.precision, (2, 2))) == pytest.approx(
            covariance, abs=0.1
        )


def test_outliers_are_detected_per_source(spark):
    rows = [
        (seed, text(seed, random.Random(seed).randint(60, 400)), "en", "news")
        for seed in range(120)
    ]
    rows += [
        (seed, make_listing_text(seed), "en", "tables") for seed in range(200, 225)
    ]
    rows += [(seed, text(0, 55), "en", "news") for seed in range(300, 500)]
    rows += [
        (600, make_listing_text(600), "en", "news"),
        (601, text(601, 200), "en", "tables"),
    ]
    rows += [
        (602, make_listing_text(602), "en", "rare"),
        (603, text(603, 200), "en", "rare"),
        (604, make_listing_text(604), "xx", "rare"),
    ]
    rejected_df = (
        QualityRules().judge(create_df(spark, rows, DOCS_SCHEMA)).where("NOT kept")
    )
    assert sorted(row.doc_id for row in rejected_df.collect()) == [600, 601, 602]


def test_edge_case_rows_and_empty_input(spark):
    docs = with_conflicting_columns(
        create_df(spark, [(*row, None, None) for row in edge_case_rows()], DOCS_SCHEMA)
    )
    word_counts = [
        (doc_id, len((doc_text or "").encode().split()))
        for doc_id, doc_text in edge_case_rows()
    ]
    result_df = (
        QualityRules()
        .judge(docs)
        .selectExpr("doc_id", "n_words", "kept", "distance IS NOT NULL")
    )
    # The very long text is an outlier: the other four scored documents have about 70 words each.
    assert_same_rows(
        result_df.collect(),
        [
            (doc_id, n_words, 50 <= n_words < 100, n_words >= 50)
            for doc_id, n_words in word_counts
        ],
    )
    assert QualityRules().judge(create_df(spark, [], DOCS_SCHEMA)).collect() == []
