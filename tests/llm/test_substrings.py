import random
import re

import numpy as np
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
from tidemark.llm.post import PackedShuffle
from tidemark.llm.relay import FANOUT_BITS
from tidemark.llm.substrings import remove_duplicate_substrings


def brute_force_deduplicate(rows, window):
    tokenized = [
        (doc_id, re.findall(r"[^\x20\x09-\x0D]+", text or "")) for doc_id, text in rows
    ]
    min_rank = {}
    for doc_id, words in tokenized:
        for start in range(len(words) - window + 1):
            ngram = tuple(words[start : start + window])
            rank = (doc_id is None, doc_id or 0)
            min_rank[ngram] = min(min_rank.get(ngram, rank), rank)
    for doc_id, words in tokenized:
        seen, removed = set(), set()
        for start in range(len(words) - window + 1):
            ngram = tuple(words[start : start + window])
            if ngram in seen or min_rank[ngram] < (doc_id is None, doc_id or 0):
                removed.update(range(start, start + window))
            seen.add(ngram)
        yield doc_id, len(words), len(removed), " ".join(
            word for i, word in enumerate(words) if i not in removed
        )


def found(docs, **kwargs):
    return remove_duplicate_substrings(docs, **kwargs).drop("repeats").collect()


def test_query_matches_sql(spark, data_dir):
    expected = run_sql(open_corpus_duckdb(data_dir), queries_sql.REPEATED_PASSAGES)
    assert_same_table(queries.repeated_passages(spark, data_dir).toArrow(), expected)


def test_detects_only_duplicates_of_at_least_twenty_words_at_any_alignment(spark):
    rows = []
    for shift in range(12):
        for length in (19, 20, 33):
            passage = random_words(100 * shift + length, length)
            rows.append(
                (
                    len(rows),
                    " ".join(
                        [
                            *random_words(5000 + len(rows), 7),
                            *passage,
                            *random_words(6000 + len(rows), shift),
                        ]
                    ),
                )
            )
            rows.append(
                (
                    len(rows),
                    "\n".join([*random_words(7000 + len(rows), 3), *passage, "end"]),
                )
            )
    repeats = dict(
        remove_duplicate_substrings(create_df(spark, rows), shard_bytes=1000)
        .select("doc_id", "repeats")
        .collect()
    )
    assert [repeats[doc_id] for doc_id in range(len(rows))] == [
        [],
        [],
        [],
        [(3, 23)],
        [],
        [(3, 36)],
    ] * 12


@pytest.mark.parametrize("window", [1, 2, 7, 12])
def test_small_vocabulary_texts_match_brute_force(spark, window):
    rng = random.Random(window)
    rows = [
        (rng.randrange(90), " ".join(rng.choices("ab", k=rng.randrange(40))))
        for _ in range(120)
    ]
    assert_same_rows(
        found(create_df(spark, rows), window=window, shard_bytes=700),
        brute_force_deduplicate(rows, window),
    )


@pytest.mark.parametrize("lanes", [100, 10_000, 6_000_000])
def test_shuffle_packets_stay_large_for_any_partition_count(lanes):
    packets = PackedShuffle(lanes, {}, FANOUT_BITS).wrap(
        12_345, {"to": np.random.default_rng(0).integers(lanes, size=600_000)}
    )
    assert 600_000 / len(packets["shard"]) > 200


@pytest.mark.parametrize("fan_bits", [FANOUT_BITS, 1], ids=["one hop", "several hops"])
def test_skewed_corpus_with_heavily_duplicated_passage_and_row(spark, fan_bits):
    passage = random_words(1, 45)
    rows = [
        (doc_id, " ".join([*random_words(doc_id, doc_id % 13), *passage]))
        for doc_id in range(10, 310)
    ]
    rows += [(5, " ".join(passage * 2))] * 300
    assert_same_rows(
        found(create_df(spark, rows), shard_bytes=20_000, fan_bits=fan_bits),
        brute_force_deduplicate(rows, 20),
    )


def test_edge_case_rows_and_empty_input(spark):
    assert_same_rows(
        found(with_conflicting_columns(create_df(spark, edge_case_rows()))),
        brute_force_deduplicate(edge_case_rows(), 20),
    )
    assert found(create_df(spark, [(1, None)])) == [(1, 0, 0, "")]
    assert found(create_df(spark, [])) == []
