import hashlib
import math
import re
import zlib
from collections import Counter

import pytest

from tests.compare import assert_same_rows
from tests.llm.made_up import (
    create_df,
    edge_case_rows,
    random_words,
    text,
    with_conflicting_columns,
)
from tidemark.llm import queries
from tidemark.llm.corpus import read_corpus_table
from tidemark.llm.importance import ImportanceResampler

COLUMNS = ("doc_id", "n_words", "n_features", "weight", "score", "rank")


def reference_resample(docs, targets, resampler):
    def tokenize(doc_text):
        return re.findall(rb"[0-9a-z\x80-\xff]+", (doc_text or "").encode().lower())

    def hash_ngrams(doc_text):
        words = tokenize(doc_text)
        sizes = range(resampler.shortest, resampler.longest + 1)
        ngrams = (
            words[i : i + size] for size in sizes for i in range(len(words) - size + 1)
        )
        return [zlib.crc32(b" ".join(ngram)) % resampler.buckets for ngram in ngrams]

    source_counts = Counter(
        bucket for _, doc_text in docs for bucket in hash_ngrams(doc_text)
    )
    target_counts = Counter(
        bucket for doc_text in targets for bucket in hash_ngrams(doc_text)
    )
    n_source = source_counts.total() + resampler.buckets
    n_target = target_counts.total() + resampler.buckets
    log_ratios = {
        b: math.floor(
            1000
            * math.log(
                (target_counts[b] + 1) * n_source / ((source_counts[b] + 1) * n_target)
            )
        )
        for b in source_counts
    }
    rows = []
    for doc_id, doc_text in docs:
        features = hash_ngrams(doc_text)
        weight = sum(map(log_ratios.get, features)) // max(len(features), 1)
        id_hash = int(
            hashlib.sha256(
                f"{resampler.seed}:{'' if doc_id is None else doc_id}".encode()
            ).hexdigest()[:8],
            16,
        )
        gumbel_noise = math.floor(-1000 * math.log(-math.log((id_hash + 0.5) / 2**32)))
        rows.append(
            [
                doc_id,
                len(tokenize(doc_text)),
                len(features),
                weight,
                weight + gumbel_noise,
                None,
            ]
        )
    eligible = [row for row in rows if row[1] >= resampler.least_words]
    eligible.sort(key=lambda row: (-row[4], row[0] is None, row[0] or 0, row[1]))
    for rank, row in enumerate(eligible[: len(eligible) * resampler.percent // 100], 1):
        row[5] = rank
    return rows


def test_query_matches_reference(spark, data_dir):
    docs = (
        read_corpus_table(spark, data_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    targets = [
        row.text for row in read_corpus_table(spark, data_dir, "benchmark").collect()
    ]
    actual = queries.importance_sample(spark, data_dir)
    assert {dtype for _, dtype in actual.dtypes} == {"bigint"}
    assert_same_rows(
        actual.select(*COLUMNS).collect(),
        reference_resample(docs, targets, ImportanceResampler(longest=1)),
    )


@pytest.mark.parametrize(
    "settings",
    [
        ImportanceResampler(longest=3, buckets=97, percent=60),
        ImportanceResampler(shortest=2, least_words=0, percent=100, seed=7),
    ],
)
def test_higher_order_ngrams_on_edge_case_rows_match_reference(spark, settings):
    docs = [*edge_case_rows(), (1, "--Tea, TEA; tea_time É é--")]
    targets = [text(907, 40), None, "", "tea time"]
    target_df = with_conflicting_columns(
        create_df(spark, [(doc_text,) for doc_text in targets], "text string")
    )
    actual = settings.resample(
        with_conflicting_columns(create_df(spark, docs)), target_df
    )
    assert_same_rows(
        actual.select(*COLUMNS).collect(), reference_resample(docs, targets, settings)
    )


def test_sample_size_is_exact_with_ties_at_cutoff(spark):
    docs = create_df(spark, [(1, text(1, 30))] * 25)
    ranks = [
        row.rank
        for row in ImportanceResampler(percent=30).resample(docs, docs).collect()
    ]
    assert Counter(ranks) == {None: 18, **dict.fromkeys(range(1, 8), 1)}


def test_keep_drawn_returns_sampled_rows_with_all_columns(spark):
    rows = edge_case_rows()
    targets = [text(907, 40)]
    resampler = ImportanceResampler(least_words=0, percent=50)
    docs = with_conflicting_columns(create_df(spark, rows))
    sampled_df = resampler.keep_drawn(docs, create_df(spark, [(0, targets[0])]))
    expected = [
        (*row, "extra")
        for row, reference_row in zip(
            rows, reference_resample(rows, targets, resampler)
        )
        if reference_row[-1]
    ]
    assert sampled_df.dtypes == docs.dtypes and len(expected) == 7
    assert_same_rows(sampled_df.select("doc_id", "text", "copies").collect(), expected)


def test_sample_size_is_exact_with_duplicate_rows_at_cutoff(spark):
    rows = [(1, text(1, 30), f"source {i % 5}") for i in range(25)]
    docs = with_conflicting_columns(
        create_df(spark, rows, "doc_id bigint, text string, source string")
    )
    sampled_df = ImportanceResampler(percent=30).keep_drawn(docs, docs)
    assert Counter(row.source for row in sampled_df.collect()) == {
        "source 0": 5,
        "source 1": 2,
    }


def test_sampling_favors_target_distribution(spark):
    docs = create_df(
        spark,
        [
            (doc_id, " ".join(random_words(doc_id % 10, 40)[doc_id % 7 :]))
            for doc_id in range(1000)
        ],
    )
    sampled_df = (
        ImportanceResampler()
        .resample(docs, create_df(spark, [(0, text(3, 40))] * 2000))
        .filter("rank <= 50")
    )
    assert [row.doc_id % 10 for row in sampled_df.collect()].count(3) >= 48


def test_handles_empty_input(spark):
    empty_df = create_df(spark, [])
    docs = [(1, text(1, 30)), (2, None)]
    assert (
        ImportanceResampler().resample(empty_df, create_df(spark, docs)).collect() == []
    )
    assert (
        ImportanceResampler().keep_drawn(empty_df, create_df(spark, docs)).collect()
        == []
    )
    actual = (
        ImportanceResampler()
        .resample(create_df(spark, docs), empty_df)
        .select(*COLUMNS)
    )
    assert_same_rows(
        actual.collect(), reference_resample(docs, [], ImportanceResampler())
    )
