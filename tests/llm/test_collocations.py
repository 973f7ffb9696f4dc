import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import assert_same_rows, assert_same_table, run_sql
from tests.llm.made_up import (
    open_corpus_duckdb,
    create_df,
    edge_case_rows,
    with_conflicting_columns,
)
from tidemark.llm import queries, queries_sql
from tidemark.llm.collocations import CollocationMiner
from tidemark.llm.quotient_filter import (
    PhraseKeyCodec,
    QuotientFilter,
    sum_by_key,
    merge,
)

DOCS_SCHEMA = "doc_id bigint, text string, lang string"


def reference_collocations(rows, miner, top_k):
    counts_by_lang = defaultdict(Counter)
    for _, doc_text, lang in rows:
        for segment in re.split(
            rb"[.,;:!?\n\v\f\r]", (doc_text or "").encode().lower()
        ):
            words = tuple(re.findall(rb"[^ \t]+", segment))
            ngrams = (
                words[i : i + k]
                for k in range(1, miner.longest + 1)
                for i in range(len(words) - k + 1)
            )
            counts_by_lang["und" if lang is None else lang].update(ngrams)
    for lang, freq in counts_by_lang.items():
        candidates = {
            words
            for words in freq
            if len(words) > 1 and freq[words] >= miner.least_count
        }
        subsumed = {
            words[start:end]
            for words in candidates
            for start in range(len(words))
            for end in range(start + 2, len(words) + (start > 0))
            if 100 * freq[words] >= miner.subsumed_percent * freq[words[start:end]]
        }
        scored = []
        total_words = sum(count for words, count in freq.items() if len(words) == 1)
        for words in candidates - subsumed:
            score, split = min(
                (10**6 * freq[words] ** 2 // (freq[words[:k]] * freq[words[k:]]), k)
                for k in range(1, len(words))
            )
            scored.append(
                (
                    -score,
                    -freq[words],
                    b" ".join(words),
                    freq[words[:split]],
                    freq[words[split:]],
                )
            )
        for rank, (score, neg_count, phrase, left_count, right_count) in enumerate(
            sorted(scored)[:top_k], 1
        ):
            yield lang, rank, phrase.decode(), -neg_count, left_count, right_count, total_words, -score


def test_query_matches_sql(spark, data_dir):
    expected = run_sql(open_corpus_duckdb(data_dir), queries_sql.PHRASE_COLLOCATIONS)
    assert expected.num_rows > 100
    assert_same_table(queries.phrase_collocations(spark, data_dir).toArrow(), expected)


@pytest.mark.parametrize(
    ("miner", "top"),
    [
        (CollocationMiner(), 2000),
        (CollocationMiner(7, 2, 70, shard_bytes=100_000, fan_bits=1), 150),
    ],
    ids=["usual", "wide keys and several hops"],
)
def test_edge_case_rows_and_ties_match_reference(spark, miner, top):
    rng = random.Random(3)
    words = [
        "a",
        "A",
        "b",
        "é",
        "É",
        "z",
        "😀",
        "ｚ",
        "New York",
        "new york city",
        "x\ty",
        ".",
        "b,",
        "\n",
        "a\xa0b",
    ]
    rows = [
        (
            doc_id,
            " ".join(rng.choices(words, k=40)),
            rng.choice(["en", "EN", "", "und", None]),
        )
        for doc_id in range(300)
    ]
    rows += [(*row, "de") for row in edge_case_rows()] + [
        (7, "ha ha ha ha. one two three four", "fr")
    ] * 12
    actual = miner.mine(
        with_conflicting_columns(create_df(spark, rows, DOCS_SCHEMA)), top
    )
    assert_same_rows(actual.collect(), reference_collocations(rows, miner, top))


def test_scores_are_exact_beyond_64_bits(spark, monkeypatch):
    phrase_count = 10**15 - 1
    left_count = 10**15
    right_count = 10**15 - 1
    languages = create_df(spark, [("en", 10**17)], "lang string, n bigint")
    words = create_df(
        spark,
        [(0, "en", "a", left_count), (1, "en", "b", right_count)],
        "id long, lang string, word string, count long",
    )
    candidates = create_df(
        spark, [([0, 1], phrase_count)], "ids array<bigint>, count bigint"
    )
    monkeypatch.setattr(
        CollocationMiner, "count", lambda miner, docs: (languages, words, candidates)
    )
    assert CollocationMiner().mine(words).collect() == [
        ("en", 1, "a b", phrase_count, left_count, right_count, 10**17, 999_999)
    ]


@pytest.mark.parametrize(
    "rows",
    [[], [(1, None, None), (2, "too few words", "en")]],
    ids=["no rows", "no phrases"],
)
def test_returns_empty_result_without_collocations(spark, rows):
    assert CollocationMiner().mine(create_df(spark, rows, DOCS_SCHEMA)).collect() == []


@settings(deadline=None, database=None)
@given(st.data(), st.integers(1, 5), st.integers(1, 40))
def test_merging_filters_preserves_phrases_and_counts(data, ngram_size, id_bits):
    codec = PhraseKeyCodec(ngram_size, id_bits)
    phrase_strategy = st.tuples(*[st.integers(0, 2**id_bits - 1)] * ngram_size)
    shard_strategy = st.lists(
        st.tuples(phrase_strategy, st.integers(1, 3) | st.integers(1, 2**45)),
        min_size=1,
    )
    shards = data.draw(st.lists(shard_strategy, min_size=1, max_size=3))
    expected = Counter()
    filters = []
    for shard in shards + shards[:1]:
        phrases, counts = map(np.array, zip(*shard))
        filters.append(
            QuotientFilter.of(
                *sum_by_key(codec.encode(phrases.T), counts), codec.widths
            )
        )
        for ids, count in shard:
            expected[ids] += count
    keys, counts = merge(filters, codec.widths)
    assert keys.T.tolist() == sorted(keys.T.tolist()) and len(counts) == len(expected)
    assert (
        dict(zip(map(tuple, codec.decode(keys).T.tolist()), counts.tolist()))
        == expected
    )


@pytest.mark.parametrize("id_bits", [17, 30])
def test_common_prefix_phrases_hash_uniformly_and_use_fewer_bits_than_raw_ids(id_bits):
    codec, count = PhraseKeyCodec(3, id_bits), 1 << 16
    keys, counts = sum_by_key(
        codec.encode(np.array([[1] * count, [2] * count, range(count)])),
        np.ones(count, np.int64),
    )
    assert np.bincount((keys[0] >> 60).astype(int)).max() < 1.1 * count / 16
    stored_bytes = sum(
        len(field)
        for field in QuotientFilter.of(keys, counts, codec.widths)
        if isinstance(field, bytes)
    )
    assert 8 * stored_bytes / count < 3 * id_bits - 16 + 3.1
