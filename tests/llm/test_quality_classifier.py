import zlib

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.made_up import create_df, edge_case_rows, with_conflicting_columns
from tidemark.llm import queries
from tidemark.llm.boosting import GradientBoosting, sigmoid
from tidemark.llm.corpus import read_training_labels
from tidemark.llm.quality_classifier import (
    FEATURES,
    QualityClassifier,
    compute_text_features,
)
from tidemark.llm.texts import TextBuffer

LABELS_SCHEMA = "doc_id bigint, quality int"


def test_trees_learn_feature_interaction_and_predictions_match_reference_traversal():
    rows = np.random.default_rng(0).normal(size=(3000, 4))
    labels = (rows[:, 0] * rows[:, 1] > 0).astype(int)
    forest = GradientBoosting().fit(rows[:2000], labels[:2000])
    assert ((forest.predict(rows[2000:]) > 0.5) == labels[2000:]).mean() > 0.93

    def reference_predict(row):
        margin = forest.base
        for features, thresholds, leaves in zip(
            forest.features, forest.thresholds, forest.leaves
        ):
            node = 0
            while node < len(features):
                node = 2 * node + (2 if row[features[node]] > thresholds[node] else 1)
            margin += leaves[node - len(features)]
        return sigmoid(margin)

    assert forest.predict(rows[:50]) == pytest.approx(
        [reference_predict(row) for row in rows[:50]]
    )


def test_split_gains_match_exhaustive_search_and_leaves_are_newton_steps():
    rng = np.random.default_rng(1)
    estimator = GradientBoosting(trees=4, depth=3)
    rows = rng.integers(0, [1, 2, 7, 30], (200, 4)).astype(float)
    labels = (
        rows[:, 1] * rows[:, 2] + rows[:, 3] / 6 + rng.normal(size=200) > 4
    ).astype(int)
    forest = estimator.fit(rows, labels)
    margins = np.full(len(rows), forest.base)

    def gradient_and_hessian(mask):
        predicted = 1 / (1 + np.exp(-margins[mask]))
        return (
            sum(predicted - labels[mask]),
            sum(predicted * (1 - predicted)) + estimator.ridge,
        )

    def split_node(mask, feature, threshold):
        return mask & (rows[:, feature] <= threshold), mask & (
            rows[:, feature] > threshold
        )

    def split_gain(*split):
        return sum(
            gradient**2 / hessian
            for gradient, hessian in map(gradient_and_hessian, split_node(*split))
        )

    candidate_splits = [
        (feature, value)
        for feature, column in enumerate(rows.T)
        for value in set(column)
    ]
    for features, thresholds, leaves in zip(
        forest.features, forest.thresholds, forest.leaves
    ):
        nodes = [np.ones(len(rows), bool)]
        for chosen_split in zip(features, thresholds):
            mask = nodes.pop(0)
            assert split_gain(mask, *chosen_split) == pytest.approx(
                max(split_gain(mask, *split) for split in candidate_splits)
            )
            nodes += split_node(mask, *chosen_split)
        steps = [
            -estimator.learning_rate * gradient / hessian
            for gradient, hessian in map(gradient_and_hessian, nodes)
        ]
        assert leaves == pytest.approx(steps)
        margins += np.dot(steps, nodes)


def test_text_features_match_hand_computed_values():
    null_features, text_features = compute_text_features(
        TextBuffer(pa.array([None, "Go go go!\nGo go go!"]))
    )
    assert not null_features.any()
    expected = {
        "upper_share": 2 / 19,
        "words": 6,
        "mean_word_bytes": 14 / 6,
        "distinct_word_share": 3 / 6,
        "top_trigram_share": 2 / 6,
        "distinct_line_share": 1 / 2,
    }
    assert {
        name: text_features[FEATURES.index(name)] for name in expected
    } == pytest.approx(expected)


def test_held_out_accuracy(spark, data_dir):
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    rows = (
        queries.quality_scores(spark, data_dir).join(labels, "doc_id", "left").collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in rows
    )
    assert (
        np.mean(
            [
                row.predicted == row.quality
                for row in rows
                if row.held_out and row.quality is not None
            ]
        )
        > 0.95
    )
    held_out = {row.doc_id for row in rows if row.held_out}
    assert held_out.isdisjoint(
        row.doc_id for row in read_training_labels(spark, data_dir).collect()
    )


def test_edge_case_rows(spark):
    docs = with_conflicting_columns(create_df(spark, edge_case_rows()))
    labels = create_df(
        spark,
        [
            (901, 0),
            (902, 0),
            (903, 0),
            (905, 1),
            (907, 1),
            (907, None),
            (None, 1),
            (-5, 1),
        ],
        LABELS_SCHEMA,
    )
    model = QualityClassifier.fit(docs, with_conflicting_columns(labels))
    scores = dict(docs.select("text", model.score()).collect())
    assert scores[None] == scores[""] < 0.3
    filtered_df = model.keep_good(docs)
    assert filtered_df.dtypes == docs.dtypes
    assert (
        filtered_df.count()
        == sum(scores[text] >= 0.3 for _, text in edge_case_rows())
        > 0
    )


def test_empty_labels_and_documents(spark):
    model = QualityClassifier.fit(
        create_df(spark, []), create_df(spark, [], LABELS_SCHEMA)
    )
    assert create_df(spark, [(1, "anything")]).select(model.score()).collect() == [
        (0.5,)
    ]
    assert model.keep_good(create_df(spark, [])).collect() == []
