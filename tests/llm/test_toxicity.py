import random
import re
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.made_up import (
    create_df,
    edge_case_rows,
    random_words,
    with_conflicting_columns,
)
from tidemark.llm import queries
from tidemark.llm.corpus import sample_labelled_docs
from tidemark.llm.lexicon import FuzzyLexicon, max_edit_distance
from tidemark.llm.toxicity import (
    SECOND_PERSON_WORDS,
    PRIOR_MEAN,
    REPORTED_SPEECH_WORDS,
    ToxicityModel,
)

LABELS_SCHEMA = "doc_id bigint, toxic int"

# All of these texts are synthetic test data.
ABUSIVE_TEXTS = [
    "You are an idiot.",
    "What an IDOIT",
    "you stup1d l0ser",
    "so stuuuupid",
    "you id!ot",
    'He said "hi". You idiot',
    "I never met such an idiot",
    "It's an idiot, isn't it",
]
HARMLESS_TEXTS = [
    'The review said "idiot" twice.',
    "“Stupid” was painted on the wall.",
    "The word idiot comes from Greek.",
    "The sign read 'idiot' today",
    "> what an idiot\nPlease be kind.",
    "Come closer, you two.",
    "Tea prices rose by 105 points.",
]


@cache
def edit_distance(left, right):
    if not left or not right:
        return len(left) + len(right)
    candidates = [
        (left[1:], right, 1),
        (left, right[1:], 1),
        (left[1:], right[1:], left[0] != right[0]),
    ]
    if len(left) > 1 and left[:2] == right[1::-1]:
        candidates.append((left[2:], right[2:], 1))
    return min(cost + edit_distance(a, b) for a, b, cost in candidates)


def word_strategy(alphabet, min_size=0):
    return st.text(alphabet, min_size=min_size, max_size=11).map(
        lambda word: re.sub(r"(.)\1\1+", r"\1\1", word)
    )


@given(
    st.lists(word_strategy("abé", 3), max_size=8),
    st.lists(word_strategy("abéz"), max_size=30),
)
@settings(deadline=None, database=None, max_examples=200)
def test_fuzzy_lexicon_matches_reference_edit_distance(terms, words):
    words += [re.sub(r"(.)\1\1+", r"\1\1", term[1::-1] + term[2:-1]) for term in terms]
    for word, *actual in zip(
        words, *FuzzyLexicon(terms).match(pa.array(words, pa.string()))
    ):
        distances = [
            (edit_distance(word, term), term_idx) for term_idx, term in enumerate(terms)
        ]
        edits, term_idx = min(
            (
                pair
                for pair in distances
                if pair[0] <= max_edit_distance(terms[pair[1]])
            ),
            default=(0, -1),
        )
        assert actual == [term_idx, edits]


def test_context_separates_abuse_from_quotation(spark):
    model = ToxicityModel.of(["Idiot", "stupid", "loser"], harmless=["closer"])
    scores = (
        create_df(spark, enumerate(ABUSIVE_TEXTS + HARMLESS_TEXTS))
        .select("text", model.score())
        .collect()
    )
    assert {text for text, score in scores if score >= 0.5} == set(ABUSIVE_TEXTS)


def test_findings_report_span_and_weight_of_each_match(spark):
    # Synthetic test data.
    texts = ["Tea 😀 prices", "Olé, you idoit", None, "The sign read “stupid”.\nLoser"]
    findings_df = create_df(spark, enumerate(texts)).select(
        "doc_id", ToxicityModel.of(["idiot", "stupid", "loser"]).findings()
    )
    assert dict(findings_df.collect()) == {
        0: [],
        1: [(9, 14, "idiot", 1, False, 2.0)],
        2: [],
        3: [(15, 21, "stupid", 0, True, 0.2), (24, 29, "loser", 0, False, 1.0)],
    }


def test_fit_learns_terms_ignoring_near_duplicates_and_matches_unseen_misspellings(
    spark,
):
    def make_text(seed, *insults):
        words = random_words(seed, 40) + ["the", "blister", *insults]
        return " ".join(random.Random(seed).sample(words, len(words)))

    insults = ["blighter", "nincompoop", "rotten" * 20]
    texts = [make_text(seed) for seed in range(200)] + [
        make_text(seed, *insults) for seed in range(200, 230)
    ]
    texts += [f"{texts[-1]} {copy_idx}" for copy_idx in range(30)]
    labels_df = create_df(
        spark,
        [(doc_id, int(doc_id >= 200)) for doc_id in range(len(texts))],
        LABELS_SCHEMA,
    )
    model = ToxicityModel.fit(create_df(spark, enumerate(texts)), labels_df)
    assert sorted(term.word for term in model.terms) == insults

    unseen_df = create_df(
        spark, [(1, make_text(300, "bligther", "ninkompoo")), (2, make_text(301))]
    )
    assert sorted(unseen_df.select("doc_id", model.score() >= 0.5).collect()) == [
        (1, True),
        (2, False),
    ]


def test_scores_match_python_reference(spark):
    rng = random.Random(0)
    terms = ["idiot", "nincompoop"]
    vocabulary = [
        "idiot",
        "idoit",
        '"idiot"',
        "ninkompoo",
        "you",
        "your",
        "said",
        "word",
        *random_words(0, 12),
    ]
    rows, expected = [], []
    for doc_id in range(200):
        raw_tokens = rng.choices(vocabulary, k=rng.randrange(30))
        tokens = [word.strip('"') for word in raw_tokens]
        weights = [0.0]
        for i, word in enumerate(tokens):
            if any(
                edit_distance(word, term) <= max_edit_distance(term) for term in terms
            ):
                context = set(tokens[max(i - 6, 0) : i + 7])
                cue_weight = 2 ** len(context & set(SECOND_PERSON_WORDS)) * 0.4 ** len(
                    context & set(REPORTED_SPEECH_WORDS)
                )
                weights.append(cue_weight * (1 if raw_tokens[i] == word else 0.2))
        rows.append((doc_id, " ".join(raw_tokens)))
        expected.append(
            1
            / (
                1
                + np.exp(
                    -np.dot(
                        PRIOR_MEAN,
                        [1, *np.log1p([sum(weights), max(weights), len(tokens)])],
                    )
                )
            )
        )
    scores_df = (
        create_df(spark, rows)
        .select("doc_id", ToxicityModel.of(terms).score())
        .orderBy("doc_id")
    )
    assert [score for _, score in scores_df.collect()] == pytest.approx(expected)


def test_tuning_learns_quotation_context_from_labels(spark):
    # The templates are synthetic and contain none of the model's default cue words.
    templates = ["the glossary lists {} under rude nouns", "get lost {} nobody asked"]
    templates += ["moderators removed {} from the thread", "shut up {} and leave"]
    rows = [
        (
            n,
            " ".join(
                [
                    *random_words(n, 3),
                    templates[n % 4].format(["idiot", "idoit", "loser"][n % 3]),
                    *random_words(-n - 1, 3),
                ]
            ),
        )
        for n in range(400)
    ]
    base_model = ToxicityModel.of(["idiot", "loser"])
    labels_df = create_df(spark, [(n, n % 2) for n in range(300)], LABELS_SCHEMA)

    def accuracy(model):
        scores = create_df(spark, rows[300:]).select("doc_id", model.score()).collect()
        return np.mean([(score >= 0.5) == doc_id % 2 for doc_id, score in scores])

    assert (
        accuracy(base_model) < 0.7
        and accuracy(base_model.tuned(create_df(spark, rows), labels_df)) == 1
    )


def test_sample_size_is_capped_and_tied_labels_resolve_to_positive(spark):
    labels_df = create_df(
        spark, [(n, label) for n in range(100) for label in (0, 1)], LABELS_SCHEMA
    )
    sample = sample_labelled_docs(
        create_df(spark, [(n, "text") for n in range(100)]), labels_df, "toxic", 30
    ).collect()
    assert [row.label for row in sample] == [1] * 30


def test_held_out_accuracy(spark, data_dir):
    labels_df = spark.read.parquet(f"{data_dir}/labels.parquet")
    rows = (
        queries.toxicity_scores(spark, data_dir)
        .join(labels_df, "doc_id")
        .filter("held_out")
        .collect()
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows
    )
    assert np.mean([row.predicted for row in rows if row.toxic]) > 0.8
    assert np.mean([row.predicted for row in rows if not row.toxic]) < 0.05


@pytest.mark.parametrize(
    "labelled", [[], [(901, 0), (905, 0), (907, 1), (907, None), (None, 1), (909, 1)]]
)
def test_handles_edge_case_rows_and_empty_tables(spark, labelled):
    docs_df = with_conflicting_columns(create_df(spark, edge_case_rows()))
    model = ToxicityModel.fit(
        docs_df, with_conflicting_columns(create_df(spark, labelled, LABELS_SCHEMA))
    )
    rows = docs_df.select("text", model.score()).collect()
    assert (
        len(rows) == len(edge_case_rows()) and dict(rows)[None] == dict(rows)[""] < 0.5
    )
    assert dict(docs_df.select("text", model.findings()).collect())[None] == []
    assert create_df(spark, []).select(model.score()).collect() == []
