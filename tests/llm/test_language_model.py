import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.compare import assert_same_rows
from tests.llm.made_up import (
    create_df,
    edge_case_rows,
    random_words,
    with_conflicting_columns,
)
from tidemark.llm import queries
from tidemark.llm.corpus import read_corpus_table
from tidemark.llm.language_model import DeletedInterpolation
from tidemark.llm.relay import FANOUT_BITS, plan_stages_for_shards
from tidemark.llm.shards import Shards

START, END = "start", "end"


class ReferenceLanguageModel:
    """Reference deleted interpolation model that keeps separate counters of unhashed n-grams and their contexts."""

    def __init__(self, texts, order):
        self.order, self.texts = order, texts
        self.grams, self.contexts = self.count(texts)
        self.vocabulary = sum(len(gram) == 1 for gram in self.grams)

    def histories(self, text):
        padded = (
            [START] * (self.order - 1) + (text or "").encode().lower().split() + [END]
        )
        return [
            tuple(padded[i : i + self.order])
            for i in range(len(padded) - self.order + 1)
        ]

    def count(self, texts):
        grams = [
            ngram[start:]
            for text in texts
            for ngram in self.histories(text)
            for start in range(self.order)
        ]
        return Counter(grams), Counter(gram[:-1] for gram in grams)

    def events(self, text, deleted=False):
        doc_grams, doc_contexts = self.count([text] * deleted)
        for ngram in self.histories(text):
            estimates = [1 / (self.vocabulary + 1)]
            bucket = (0, 0)
            for gram in (ngram[-size:] for size in range(1, self.order + 1)):
                if context_count := self.contexts[gram[:-1]] - doc_contexts[gram[:-1]]:
                    estimates.append(
                        (self.grams[gram] - doc_grams[gram]) / context_count
                    )
                    bucket = len(gram), 2 ** (context_count.bit_length() - 1)
            yield bucket, estimates

    def fitted_weights(self):
        held_out = defaultdict(list)
        for bucket, estimates in (
            event for text in self.texts for event in self.events(text, deleted=True)
        ):
            held_out[bucket].append(estimates)
        for bucket, estimates in held_out.items():
            estimates, weights = np.array(estimates), 1
            for _ in range(500):
                weights = (
                    estimates
                    * weights
                    / (estimates * weights).sum(axis=1, keepdims=True)
                ).sum(axis=0) + 1
            yield bucket, len(estimates), weights / weights.sum()

    def score(self, text, weights, deleted=False):
        total = 0.0
        for (order, count), estimates in self.events(text, deleted):
            candidates = [
                bucket
                for bucket in weights
                if bucket[0] == order and bucket[1] <= count
            ]
            bucket_weights = (
                weights[max(candidates)]
                if candidates
                else [1 / (order + 1)] * (order + 1)
            )
            total += math.log10(
                sum(
                    weight * estimate
                    for weight, estimate in zip(bucket_weights, estimates, strict=True)
                )
            )
        return total

    def unigram_columns(self, text):
        counts = [self.grams[ngram[-1:]] for ngram in self.histories(text)]
        corpus_size = self.contexts[()]
        score = sum(
            math.log10((count + 1) / (corpus_size + self.vocabulary + 1))
            for count in counts
        )
        return len(counts), sum(count > 0 for count in counts), corpus_size, score


def generate_markov_texts(count):
    """Yield synthetic texts from a noisy second-order Markov chain."""
    rng, words = random.Random(1), random_words(1, 12)
    for _ in range(count):
        chain = [rng.randrange(12), rng.randrange(12)]
        for _ in range(rng.randrange(60)):
            chain.append(
                (chain[-1] + 5 * chain[-2] + 1) % 12
                if rng.random() < 0.8
                else rng.randrange(12)
            )
        rare_words = random_words(rng.random(), rng.randrange(2))
        yield " ".join(
            [
                *(rng.choice([str.title, str])(words[state]) for state in chain),
                *rare_words,
            ]
        )


def assert_matches_reference(spark, rows, estimator):
    def is_train(doc_id):
        return doc_id is not None and doc_id % 4 != 0

    model = estimator.fit(
        with_conflicting_columns(create_df(spark, rows)).selectExpr("*", "1 AS trains"),
        "doc_id % 4 != 0",
    )
    reference = ReferenceLanguageModel(
        [text for doc_id, text in rows if is_train(doc_id)], estimator.order
    )
    fitted = {
        (row.known_order, row.least_count): row for row in model.weights.collect()
    }
    for bucket, n_tokens, weights in reference.fitted_weights():
        assert fitted[bucket].held_out_tokens == n_tokens
        assert fitted[bucket].weights == pytest.approx(weights, abs=0.02)

    weights = {bucket: row.weights for bucket, row in fitted.items()}
    expected = [
        (doc_id, is_train(doc_id), *reference.unigram_columns(text), *scores)
        for doc_id, text in rows
        for scores in [
            (
                reference.score(text, weights),
                reference.score(text, weights, is_train(doc_id)),
            )
        ]
    ]
    assert_same_rows(model.scores.drop("perplexity").collect(), expected, 1e-7)


@pytest.mark.parametrize(
    "settings",
    [
        DeletedInterpolation(1),
        DeletedInterpolation(3, shard_bytes=10_000, fan_bits=1),
        DeletedInterpolation(4),
    ],
    ids=["words", "several hops", "highest order"],
)
def test_weights_and_scores_match_reference(spark, settings):
    assert_matches_reference(
        spark, list(enumerate(generate_markov_texts(240))), settings
    )


def test_edge_case_rows(spark):
    assert_matches_reference(spark, edge_case_rows(), DeletedInterpolation(2))


def test_query_counts_match_reference(spark, data_dir):
    docs = (
        read_corpus_table(spark, data_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    held_out = {
        doc_id for doc_id, _ in docs if zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    reference = ReferenceLanguageModel(
        [text for doc_id, text in docs if doc_id not in held_out], 1
    )
    actual = queries.language_model_scores(spark, data_dir).collect()
    expected = [
        (doc_id, doc_id in held_out, *reference.unigram_columns(text))
        for doc_id, text in docs
    ]
    assert_same_rows([row[:6] for row in actual], expected)
    assert sum(row.score - row.base_score for row in actual if row.held_out) > 0


def test_held_out_texts_have_lower_perplexity_than_shuffled_texts(spark):
    texts = list(generate_markov_texts(600))
    long_docs = [text.split() for text in texts[500:] if len(text.split()) > 30]
    rows = [(0, text) for text in texts[:500]] + [
        (1, " ".join(words)) for words in long_docs
    ]
    rows += [
        (2, " ".join(random.Random(0).sample(words, len(words)))) for words in long_docs
    ]
    scores = (
        DeletedInterpolation()
        .fit(create_df(spark, rows), "doc_id = 0")
        .scores.collect()
    )
    in_order, shuffled = (
        [row.perplexity for row in scores if row.doc_id == group] for group in (1, 2)
    )
    assert max(in_order) < min(shuffled) and np.median(in_order) < 5


def test_scores_documents_against_separate_training_corpus(spark):
    texts = [*generate_markov_texts(60), None]
    rows = [*edge_case_rows(), (None, texts[1])]
    reference = ReferenceLanguageModel(texts, 1)
    train_df = with_conflicting_columns(
        create_df(spark, [(text,) for text in texts], "text string")
    )
    actual = (
        DeletedInterpolation()
        .score_against(with_conflicting_columns(create_df(spark, rows)), train_df)
        .collect()
    )
    assert_same_rows(
        [row[:5] for row in actual],
        [(doc_id, *reference.unigram_columns(text)) for doc_id, text in rows],
    )
    assert all(
        row.perplexity == pytest.approx(10 ** (-row.score / row.n_tokens))
        for row in actual
    )


def test_empty_input_and_empty_training_set(spark):
    assert DeletedInterpolation().fit(create_df(spark, [])).scores.collect() == []
    scores = (
        DeletedInterpolation()
        .fit(create_df(spark, [(1, "a b"), (2, None)]), "false")
        .scores
    )
    assert sorted(scores.collect()) == [
        (1, False, 3, 0, 0, 0, 0, 0, 1),
        (2, False, 1, 0, 0, 0, 0, 0, 1),
    ]


@pytest.mark.parametrize("count", [1, 200, 10_000, 25_000_000])
def test_routing_bounds_fanout_and_colocates_equal_keys_for_any_shard_count(count):
    stages = plan_stages_for_shards(Shards(None, 1, count, count), FANOUT_BITS)
    key = np.array([0xBADC0FFEE0DDF00D], np.uint64)
    assert len(stages) <= 2 and 2 ** sum(stage.bits for stage in stages) >= count
    destinations = set()
    for sender in {0, count // 3, count - 1}:
        for stage in stages:
            nodes, offsets = stage.route(sender, key)
            assert len(nodes) <= 2**FANOUT_BITS
            (sender,) = nodes[np.diff(offsets) > 0].tolist()
        destinations.add(sender)
    assert len(destinations) == 1
