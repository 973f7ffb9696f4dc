import random
import re

import pytest

from tests.compare import assert_same_rows, assert_same_table, run_sql
from tests.llm.made_up import (
    open_corpus_duckdb,
    create_df,
    edge_case_rows,
    random_words,
    with_conflicting_columns,
)
from tidemark.llm import queries, queries_sql
from tidemark.llm.corpus import read_corpus_table
from tidemark.llm.families import OUTLIER_GROUP, assign_comparison_groups
from tidemark.llm.jaccard import MAX_EDGES_PER_TASK, LshBanding, JaccardJoin


def brute_force_clusters(rows):
    shingle_sets = []
    for _, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        shingle_sets.append(
            {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
            if words
            else {text or ""}
        )
    similarities = [
        [len(left & right) / len(left | right) for right in shingle_sets]
        for left in shingle_sets
    ]
    neighbors = [
        [j for j, value in enumerate(row) if value >= 0.8 and i != j]
        for i, row in enumerate(similarities)
    ]
    for i, (doc_id, _) in enumerate(rows):
        members, frontier = set(), {i}
        while frontier:
            members |= frontier
            frontier = (
                set().union(*(neighbors[member] for member in frontier)) - members
            )
        cluster_id = min(
            (rows[member][0] for member in members if rows[member][0] is not None),
            default=None,
        )
        yield doc_id, cluster_id, len(neighbors[i]), max(
            (similarities[i][j] for j in neighbors[i]), default=None
        )


def apply_random_edits(words, rng, num_edits):
    words = list(words)
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def test_picks_most_selective_banding_that_meets_target_recall():
    banding = LshBanding.for_recall(0.8, 0.9999, 192)
    assert banding == LshBanding(bands=31, rows=6)
    assert (
        LshBanding(30, 6).recall(0.8) < 0.9999 <= banding.recall(0.8)
        and LshBanding(27, 7).recall(0.8) < 0.9999
    )
    with pytest.raises(ValueError):
        LshBanding.for_recall(0.1, 0.9999, 16)


def test_query_matches_sql(spark, data_dir):
    expected = run_sql(open_corpus_duckdb(data_dir), queries_sql.NEAR_DUPLICATE_CLASSES)
    assert_same_table(
        queries.near_duplicate_classes(spark, data_dir).toArrow(), expected
    )


def test_max_similarity_matches_sql(spark, data_dir):
    expected = run_sql(
        open_corpus_duckdb(data_dir), queries_sql.NEAR_DUPLICATE_SIMILARITIES
    )
    docs = read_corpus_table(spark, data_dir, "documents")
    assert_same_table(
        JaccardJoin(with_similarity=True).classes(docs).toArrow(), expected
    )


@pytest.mark.parametrize("task_edges", [0, MAX_EDGES_PER_TASK])
def test_multi_tile_cluster_and_transitive_chain_match_brute_force(spark, task_edges):
    rng = random.Random(1)
    chain_words = random_words(2, 500)
    texts = [
        apply_random_edits(random_words(1, 120), rng, rng.randrange(4))
        for _ in range(150)
    ]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 400, 8)]
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    join = JaccardJoin(block_nodes=16, task_edges=task_edges, with_similarity=True)
    assert_same_rows(
        join.classes(create_df(spark, rows)).collect(), brute_force_clusters(rows)
    )


def test_core_outlier_and_borderline_docs_match_brute_force(spark):
    rng, texts = random.Random(2), []
    for start in (0, 8, 30):
        words = random_words(1, 150)[start : start + 120]
        texts += [
            apply_random_edits(words[rng.randrange(6) :], rng, rng.randrange(6))
            for _ in range(120)
        ]
        texts += [
            " ".join(words + random_words(rng.randrange(10, 70), rng.randrange(40)))
            for _ in range(60)
        ]
    texts += rng.sample(texts, 40)
    rng.shuffle(texts)
    rows = [*enumerate(texts), *enumerate(texts[:20]), (None, texts[0])]
    actual = JaccardJoin(block_nodes=16).classes(create_df(spark, rows))
    assert_same_rows(actual.collect(), [row[:3] for row in brute_force_clusters(rows)])


def test_near_duplicates_form_core_and_shared_footer_docs_are_outliers(spark):
    page = random_words(1, 100)
    footer = random_words(2, 80)
    rows = [
        (node, 0, 3000, " ".join([*page[:50], f"visit{node}", *page[51:]]))
        for node in range(3000)
    ]
    rows += [
        (node, 3000 + node % 2, 1500, " ".join(random_words(node, 20) + footer))
        for node in range(3000, 6000)
    ]
    members = create_df(
        spark, rows, "node bigint, family bigint, family_size bigint, text string"
    )
    groups = assign_comparison_groups(members, JaccardJoin()._grams, 0.8)
    assert_same_rows(
        groups.collect(),
        [(node, 0 if node < 3000 else OUTLIER_GROUP, None) for node in range(6000)],
    )


def test_templated_page_cost_scales_with_distinct_patterns(spark, monkeypatch):
    def render_page(doc_id):
        slots = random.Random(doc_id).sample(range(20, 100, 7), 2)
        return " ".join(
            f"entry{doc_id}" if i in slots else word
            for i, word in enumerate(random_words(1, 120))
        )

    original_method = JaccardJoin._seats
    assignment_counts = []

    def spy(join, candidates):
        assignments = original_method(join, candidates)
        assignment_counts.append(assignments.count())
        return assignments

    monkeypatch.setattr(JaccardJoin, "_seats", spy)
    rows = [(doc_id, render_page(doc_id)) for doc_id in range(600)]
    rows += [
        (900, render_page(3)),
        (901, f"{render_page(4)} and a tail"),
        (902, " ".join(random_words(1, 120))),
    ]
    actual = JaccardJoin(block_nodes=16).classes(create_df(spark, rows))
    assert_same_rows(actual.collect(), [row[:3] for row in brute_force_clusters(rows)])
    assert assignment_counts[0] < len(rows)


def test_similarity_threshold_is_inclusive(spark):
    rows = []
    for pair in range(400):
        words = random_words(pair, 104)
        rows += [
            (2 * pair, " ".join(words)),
            (2 * pair + 1, " ".join(words[: 84 - pair % 2])),
        ]
    link_counts = dict(
        JaccardJoin()
        .classes(create_df(spark, rows))
        .select("doc_id", "n_links")
        .collect()
    )
    assert [link_counts[doc_id] for doc_id in range(800)] == [1, 1, 0, 0] * 200


def test_handles_edge_case_rows(spark):
    docs = with_conflicting_columns(create_df(spark, edge_case_rows()))
    assert_same_rows(
        JaccardJoin(with_similarity=True).classes(docs).collect(),
        brute_force_clusters(edge_case_rows()),
    )

    deduplicated_df = JaccardJoin().keep_one(
        docs.replace("extra", "later", "node").union(docs)
    )
    assert deduplicated_df.dtypes == docs.dtypes
    expected_ids = [-5, 901, 903, 904, 905, 906, 907, 907, 909, None]
    assert_same_rows(
        deduplicated_df.select("doc_id", "node").collect(),
        [(doc_id, "extra") for doc_id in expected_ids],
    )


def test_deduplication_shuffles_rows_once(spark, capsys):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    JaccardJoin().keep_one(
        create_df(session, [(1, "Tea prices rose."), (2, "Tea prices rose.")])
    ).explain()
    # Expect two exchanges: one for the input rows and one for the keys to keep.
    assert (
        len(
            re.findall(
                r"Exchange hashpartitioning\(\S*row_key", capsys.readouterr().out
            )
        )
        == 2
    )


def test_handles_empty_input(spark):
    assert JaccardJoin().classes(create_df(spark, [])).collect() == []
