"""Score documents for toxicity using fuzzy lexicon matches and their surrounding context.

Each hit is multiplied by a factor for every word in its context window, and by another if it is quoted. A logistic
regression converts the weighted hits into a score. The lexicon can be supplied or learned from labels. All factors and
weights start from priors (second-person words upweight a hit, reported speech downweights it) and are fitted jointly.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from tidemark.functions.sql import exprs
from tidemark.joins import skew_join
from tidemark.llm.arrays import (
    Spans,
    changes,
    sizes_to_offsets,
    row_indices_at,
    row_indices,
    pack_binary,
    find_runs,
    unpack_binary,
)
from tidemark.llm.boosting import sigmoid
from tidemark.llm.corpus import TEXT, sample_labelled_docs
from tidemark.llm.lexicon import FuzzyLexicon
from tidemark.llm.texts import (
    DIGIT,
    LOWER,
    Columns,
    TextBuffer,
    map_text_slices,
    map_column_slices,
    translate,
)
from tidemark.session import materialize_as_table

SAMPLE_ROWS = 30_000
THRESHOLD = 0.5
CONTEXT_WORDS = 6
CONTEXT_BUCKETS = 1 << 18

# Size limits for words and hits collected to the driver. Fitting raises an error instead of truncating the data.
MAX_LEXICON_BYTES = 32 << 20
MAX_HIT_BYTES = 256 << 20

# Symbols and digits commonly substituted for letters.
LEETSPEAK_TABLE = bytes.maketrans(b"013457@$!", b"oieastasi")
IN_WORD_SYMBOLS = b"@$!*"
QUOTATION_MARKS = '"“”„«»'
SINGLE_QUOTATION_MARKS = "'‘’‚"

# Context cue words in English, German, French and Spanish.
SECOND_PERSON_WORDS = "you your yours yourself u ur dich dir dein deine bist toi vous usted ustedes tú eres".split()
REPORTED_SPEECH_WORDS = """said says wrote writes called calling quote quoted word words term insult slur means reported
    sagte schrieb nannte wort zitat dit écrit mot insulte dijo escribió llamó palabra insulto""".split()

# Prior context factors for second-person words, reported-speech words and quoted hits.
ADDRESSED, REPORTED, QUOTED = 2.0, 0.4, 0.2

# Priors for the intercept and the logs of total evidence, maximum evidence and word count. A single plain insult in
# a sentence scores just above the threshold. More than a handful of labels is enough to outweigh these priors.
PRIOR_MEAN = (-3.0, 7.0, 0.0, -0.5)
PRIOR_VARIANCE = (4.0, 4.0, 1.0, 0.25)
LOG_FACTOR_VARIANCE = 0.1

_STEM_LENGTHS = 4, 8
_NO_CUE = CONTEXT_BUCKETS
_QUOTED_CUE = CONTEXT_BUCKETS + 1
_HIT_DTYPE = np.dtype([("strength", "<f8"), ("cues", "<i4", 2 * CONTEXT_WORDS + 1)])
_SLICE_BYTES = 4 << 20
_FINDINGS_SCHEMA = "array<struct<start: bigint, end: bigint, term: string, edits: int, quoted: boolean, evidence: double>>"
_IS_IN_WORD_SYMBOL = bytes(byte in IN_WORD_SYMBOLS for byte in range(256))


class Term(NamedTuple):
    """A lexicon word, its evidence weight, and the multiplier applied per edit when it is misspelled."""

    word: str
    weight: float = 1.0
    misspelled: float = 1.0


class _LexiconHits(NamedTuple):
    """Token spans for a batch of texts, plus each hit's token index (`places`), text index (`owner`) and context."""

    words: Spans
    places: np.ndarray
    owner: np.ndarray
    terms: np.ndarray
    edits: np.ndarray
    quoted: np.ndarray
    strengths: np.ndarray
    cues: np.ndarray


def _folded(words: pa.Array) -> pa.Array:
    data, offsets = unpack_binary(pc.utf8_lower(words), np.uint8)
    return pc.if_else(
        pc.utf8_is_digit(words),
        words,
        pack_binary(translate(data, LEETSPEAK_TABLE), offsets).cast(words.type),
    )


def _tokenize(texts: TextBuffer) -> tuple[Spans, pa.Array, np.ndarray]:
    """Return the alphanumeric token spans, the normalized vocabulary, and each token's index into it."""
    classes = texts.classes()
    in_word = (classes >= LOWER) & (classes <= DIGIT)
    in_word[1:-1] |= (
        in_word[:-2]
        & in_word[2:]
        & translate(texts.data[1:-1], _IS_IN_WORD_SYMBOL).view(bool)
    )
    spans = find_runs(in_word, texts.offsets)
    words = texts.take(spans.starts, spans.ends).dictionary_encode()
    return spans, _folded(words.dictionary), words.indices.to_numpy()


def _is_in(words: pa.Array, values: Iterable[str]) -> np.ndarray:
    return pc.is_in(words, pa.array(values, words.type)).to_numpy(zero_copy_only=False)


def _hash_context_words(words: pa.Array) -> np.ndarray:
    buffer = TextBuffer(words)
    return (
        buffer.hashes(buffer.offsets[:-1], buffer.offsets[1:]) % CONTEXT_BUCKETS
    ).astype(np.int32)


def _build_prior_factors() -> np.ndarray:
    factors = np.ones(_QUOTED_CUE + 1)
    (
        factors[_hash_context_words(pa.array(SECOND_PERSON_WORDS))],
        factors[_hash_context_words(pa.array(REPORTED_SPEECH_WORDS))],
    ) = (ADDRESSED, REPORTED)
    factors[_QUOTED_CUE] = QUOTED
    return factors


def _find_char_offsets(
    texts: TextBuffer, characters: str
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted start and end byte offsets of every occurrence of the given characters."""
    starts, ends = [], []
    for char_bytes in map(str.encode, characters):
        offsets = np.flatnonzero(texts.data == char_bytes[0])
        for i in range(1, len(char_bytes)):
            offsets = offsets[texts.data[offsets + i] == char_bytes[i]]
        starts.append(offsets)
        ends.append(offsets + len(char_bytes))
    return np.sort(np.concatenate(starts)), np.sort(np.concatenate(ends))


def _is_quoted(texts: TextBuffer, words: Spans, positions: np.ndarray) -> np.ndarray:
    """Check whether each position is on a line starting with `>`, or between paired quotation marks on the same line.

    A single quote is an opening quote before a word, an apostrophe inside a word, and a closing quote elsewhere.
    """
    line_offsets = np.sort(np.append(_find_char_offsets(texts, "\n")[1], texts.offsets))
    line_idx = row_indices_at(line_offsets, positions)
    bounds = [line_offsets[line_idx], positions, line_offsets[line_idx + 1]]
    start_idx, hit_idx, end_idx = np.searchsorted(
        _find_char_offsets(texts, QUOTATION_MARKS)[0], bounds
    )
    quoted = ((hit_idx - start_idx) % 2 == 1) & (end_idx > hit_idx) | (
        texts.data[line_offsets[line_idx]] == ord(">")
    )

    starts, ends = _find_char_offsets(texts, SINGLE_QUOTATION_MARKS)
    is_opening = np.isin(ends, words.starts) & ~np.isin(ends, texts.offsets)
    is_quote = (
        ~is_opening | ~np.isin(starts, words.ends) | np.isin(starts, texts.offsets)
    )
    start_idx, hit_idx, end_idx = np.searchsorted(starts[is_quote], bounds)
    is_opening = np.append(is_opening[is_quote], False)
    return (
        quoted
        | (start_idx < hit_idx)
        & (hit_idx < end_idx)
        & is_opening[hit_idx - 1]
        & ~is_opening[hit_idx]
    )


def _collect_with_size_limit(rows: DataFrame, column: str, max_bytes: int) -> pa.Table:
    """Collect a materialized DataFrame as Arrow, raising if `column` plus per-row overhead exceeds `max_bytes`."""
    if (
        size := rows.selectExpr(
            f"coalesce(sum(octet_length({column}) + 16), 0)"
        ).first()[0]
    ) > max_bytes:
        raise ValueError(
            f"The sample gives {size} bytes of {column}, and {max_bytes} are allowed. Lower sample_rows."
        )
    return rows.toArrow()


def _count_word_usage(rows: pa.RecordBatch, texts: TextBuffer) -> Columns:
    """Count the clean documents containing each word, and hash the word preceding its first use in each toxic one."""
    spans, normalized_words, codes = _tokenize(texts)
    words = normalized_words.dictionary_encode()
    vocabulary = TextBuffer(words.dictionary)
    codes = words.indices.to_numpy()[codes]
    doc_idx = row_indices(spans.offsets)
    occurrences = np.sort(codes.astype(np.int64) << 32 | np.arange(len(codes)))
    positions = occurrences & 0xFFFFFFFF
    first_positions = positions[
        changes(occurrences >> 32) | changes(doc_idx[positions])
    ]
    is_toxic = rows["label"].to_numpy()[doc_idx[first_positions]] == 1
    toxic_positions = first_positions[is_toxic]
    prev_codes = codes[
        np.maximum(toxic_positions - 1, spans.offsets[doc_idx[toxic_positions]])
    ]
    contexts = vocabulary.hashes(
        vocabulary.offsets[prev_codes], vocabulary.offsets[prev_codes + 1]
    ).astype(np.int32)
    return {
        "word": pa.concat_arrays(
            [words.dictionary, words.dictionary.take(codes[toxic_positions])]
        ),
        "clean": np.append(
            np.bincount(codes[first_positions[~is_toxic]], minlength=len(vocabulary)),
            np.zeros_like(toxic_positions),
        ),
        "context": pa.concat_arrays(
            [pa.nulls(len(vocabulary), pa.int32()), pa.array(contexts)]
        ),
    }


def _select_toxic_terms(counts: DataFrame, toxic_rate: float) -> list[Term]:
    """Select mostly toxic words whose association with toxicity is significant, individually or pooled by stem.

    Significance uses a likelihood-ratio test, with a threshold based on the vocabulary size.
    """
    stems_sql = (
        "transform(sequence({}, {}), size -> concat(left(word, size), '-'))".format(
            *_STEM_LENGTHS
        )
    )
    word_stems = counts.selectExpr(
        "*", f"explode(array_union(array(word), {stems_sql})) AS family"
    )
    log_ratio_sql = f"toxic * ln(purity / {toxic_rate}) + IF(clean > 0, clean * ln((1 - purity) / {1 - toxic_rate}), 0) AS ratio"
    toxic_stems = (
        word_stems.groupBy("family")
        .agg(*exprs("sum(toxic) AS toxic", "sum(clean) AS clean"))
        .selectExpr("family", "toxic / (toxic + clean) AS purity", log_ratio_sql)
        .filter(
            f"purity > {(1 + toxic_rate) / 2} AND ratio > {math.log(counts.count() + 1)}"
        )
    )
    toxic_words = (
        skew_join(word_stems.filter("toxic > clean"), toxic_stems, "family")
        .groupBy("word")
        .agg(
            *exprs(
                "max((toxic + purity) / (toxic + clean + 1)) AS weight",
                "max(toxic) AS toxic",
            )
        )
    )
    records = _collect_with_size_limit(
        materialize_as_table(toxic_words), "word", MAX_LEXICON_BYTES
    ).to_pylist()
    return [
        Term(row["word"], row["weight"])
        for row in sorted(records, key=lambda row: (-row["toxic"], row["word"]))
    ]


def _calibrate_fuzzy_matches(
    terms: list[Term], counts: DataFrame
) -> tuple[tuple[Term, ...], dict[str, int]]:
    """Fuzzy-match the sample vocabulary to estimate each term's misspelling weight and allowlist clean matches.

    Unseen fuzzy matches are assumed to behave like those seen exactly once. Returns the calibrated terms and a
    mapping from each allowlisted word to its clean count minus its toxic count.
    """
    lexicon = FuzzyLexicon([term.word for term in terms])

    def find_nearest_term(words: pa.Array) -> pa.Array:
        term_ids, edits = lexicon.match(words)
        return pa.array(term_ids, mask=edits == 0)

    fuzzy_matches = materialize_as_table(
        counts.withColumn(
            "term", map_column_slices(find_nearest_term, "word", "int")
        ).filter("term >= 0")
    )
    singletons_by_term = fuzzy_matches.filter("toxic + clean = 1").groupBy("term")
    misspelling_weights = dict(
        singletons_by_term.agg(*exprs("(sum(toxic) + 1) / (count(*) + 1)")).collect()
    )
    margins = fuzzy_matches.selectExpr("word", "clean - toxic AS margin").filter(
        "margin > 0"
    )
    harmless = (
        _collect_with_size_limit(margins, "word", MAX_LEXICON_BYTES)
        .sort_by("word")
        .to_pydict()
    )
    calibrated_terms = tuple(
        term._replace(misspelled=misspelling_weights.get(term_id, 1.0))
        for term_id, term in enumerate(terms)
    )
    return calibrated_terms, dict(zip(harmless["word"], harmless["margin"]))


def _fit_logistic_regression(rows: np.ndarray, labels: np.ndarray) -> tuple[float, ...]:
    """Fit maximum a posteriori (MAP) coefficients using Newton's method with backtracking line search."""
    prior = np.array(PRIOR_MEAN)
    precision = 1 / np.array(PRIOR_VARIANCE)

    def loss(weights: np.ndarray) -> float:
        return (
            np.logaddexp(0, (1 - 2 * labels) * (rows @ weights)).sum()
            + precision @ (weights - prior) ** 2 / 2
        )

    weights, step = prior, np.ones(len(prior))
    while np.abs(step).max() > 1e-6:
        predicted = sigmoid(rows @ weights)
        hessian = rows.T @ (rows * (predicted * (1 - predicted))[:, None]) + np.diag(
            precision
        )
        step = np.linalg.solve(
            hessian, rows.T @ (predicted - labels) + precision * (weights - prior)
        )
        while loss(weights - step) > loss(weights):
            step /= 2
        weights = weights - step
    return tuple(weights)


def _features(
    doc_idx: np.ndarray, evidence: np.ndarray, n_words: np.ndarray
) -> np.ndarray:
    """Build the feature matrix, with one row per text and columns in `PRIOR_MEAN` order."""
    max_evidence = np.zeros(len(n_words))
    np.maximum.at(max_evidence, doc_idx, evidence)
    raw_features = np.bincount(doc_idx, evidence, len(n_words)), max_evidence, n_words
    return np.column_stack([np.ones(len(n_words)), *np.log1p(raw_features)])


def _fit_weights(
    sample: pa.Table,
) -> tuple[tuple[float, ...], tuple[tuple[int, float], ...]]:
    """Fit MAP coefficients and context factors by alternating optimization over `label`, `n_words` and `hits`.

    The factors are updated in log space, using a scaled gradient step with backtracking line search.
    """
    (hits, offsets), labels = (
        unpack_binary(sample["hits"], _HIT_DTYPE),
        sample["label"].to_numpy(),
    )
    doc_idx = row_indices(offsets)
    n_words = sample["n_words"].to_numpy()
    cues, cue_idx = np.unique(hits["cues"].ravel(), return_inverse=True)
    cue_idx, prior = cue_idx.reshape(hits["cues"].shape), np.log(
        _build_prior_factors()[cues]
    )

    def compute_evidence(log_factors: np.ndarray) -> np.ndarray:
        return hits["strength"] * np.exp(log_factors[cue_idx].sum(axis=1))

    def loss(log_factors: np.ndarray, coefficients: tuple[float, ...]) -> float:
        margins = (1 - 2 * labels) * (
            _features(doc_idx, compute_evidence(log_factors), n_words) @ coefficients
        )
        return np.logaddexp(0, margins).sum() + ((log_factors - prior) ** 2).sum() / (
            2 * LOG_FACTOR_VARIANCE
        )

    def sum_by_cue(values: np.ndarray) -> np.ndarray:
        return np.bincount(
            cue_idx.ravel(), np.repeat(values, cue_idx.shape[1]), len(cues)
        )

    log_factors, improvement = prior, math.inf
    while True:
        evidence = compute_evidence(log_factors)
        features = _features(doc_idx, evidence, n_words)
        coefficients = _fit_logistic_regression(features, labels)
        if improvement < 1e-2:
            return coefficients, tuple(zip(cues.tolist(), np.exp(log_factors).tolist()))
        is_max = np.log1p(evidence) == features[doc_idx, 2]
        predicted = sigmoid(features @ coefficients)
        total_grad, max_grad = (coefficients[1:3] * np.exp(-features[doc_idx, 1:3])).T
        logit_grad = evidence * (total_grad + is_max * max_grad)
        gradient = (
            sum_by_cue(logit_grad * (predicted - labels)[doc_idx])
            + (log_factors - prior) / LOG_FACTOR_VARIANCE
        )
        curvature = (
            sum_by_cue(logit_grad**2 * (predicted * (1 - predicted))[doc_idx])
            + 1 / LOG_FACTOR_VARIANCE
        )
        step = (gradient / curvature * (cues != _NO_CUE)).clip(-1, 1)
        prev_loss = loss(log_factors, coefficients)
        while (improvement := prev_loss - loss(log_factors - step, coefficients)) < 0:
            step /= 2
        log_factors = log_factors - step


@dataclass(frozen=True)
class ToxicityModel:
    """Scores a document from 0 to 1 using only its text. Null text is treated as empty.

    `harmless` is an allowlist of ordinary words that fuzzy-match a term, such as "closer" for "loser".
    `context` holds the learned (cue, factor) pairs, where a cue is a word's hash bucket or the quotation cue.
    """

    terms: tuple[Term, ...]
    harmless: tuple[str, ...] = ()
    coefficients: tuple[float, ...] = PRIOR_MEAN
    context: tuple[tuple[int, float], ...] = ()

    @staticmethod
    def of(terms: Iterable[str], harmless: Iterable[str] = ()) -> ToxicityModel:
        """Build a model from a lexicon of single words. No labels are required."""
        terms, harmless = (
            _folded(pa.array(words, pa.string())).to_pylist()
            for words in (terms, harmless)
        )
        return ToxicityModel(tuple(map(Term, terms)), tuple(harmless))

    @staticmethod
    def fit(
        docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS
    ) -> ToxicityModel:
        """Learn the terms, context factors and weights from `labels.toxic` for at most `sample_rows` documents.

        Toxic occurrences are deduplicated by preceding word, so duplicates of a toxic text don't turn all its words
        into terms. Unless both classes are present, the lexicon is empty and scores reflect the base rate.
        """
        sample = materialize_as_table(
            sample_labelled_docs(docs, labels, "toxic", sample_rows)
        )
        counts = materialize_as_table(
            map_text_slices(
                sample,
                _count_word_usage,
                "word string, clean int, context int",
                _SLICE_BYTES,
            )
            .groupBy("word")
            .agg(*exprs("count(DISTINCT context) AS toxic", "sum(clean) AS clean"))
        )
        toxic_rate = sample.selectExpr(
            "(count_if(label = 1) + 1) / (count(*) + 2)"
        ).first()[0]
        terms, harmless = _calibrate_fuzzy_matches(
            _select_toxic_terms(counts, toxic_rate), counts
        )

        # Avoid leakage: new texts will have unseen harmless words, so no training document may allowlist its own.
        leave_one_out_model = ToxicityModel(
            terms, tuple(word for word, margin in harmless.items() if margin > 1)
        )
        return ToxicityModel(
            terms, tuple(harmless), *leave_one_out_model._weights_for(sample)
        )

    def tuned(
        self, docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS
    ) -> ToxicityModel:
        """Return a copy with context factors and weights refitted on `labels.toxic` for up to `sample_rows` documents."""
        sample = sample_labelled_docs(docs, labels, "toxic", sample_rows)
        return ToxicityModel(self.terms, self.harmless, *self._weights_for(sample))

    def score(self) -> Column:
        """Return the probability that the `text` column is toxic."""
        find_hits = self._finder()

        def predict(column: pa.Array) -> pa.Array:
            hits = find_hits(TextBuffer(column))
            features = _features(
                hits.owner, self._evidence(hits), np.diff(hits.words.offsets)
            )
            return pa.array(sigmoid((features * self.coefficients).sum(axis=1)))

        return map_column_slices(predict, expr(TEXT), "double", _SLICE_BYTES)

    def findings(self) -> Column:
        """Return the hits that explain the `text` column's score, in order. Null and empty texts yield an empty list.

        Each hit has `start` and `end` character offsets, the matched `term`, the edit distance (`edits`), a `quoted`
        flag, and its context-weighted `evidence`.
        """
        find_hits = self._finder()
        term_words = pa.array([term.word for term in self.terms], pa.string())

        def build_findings(column: pa.Array) -> pa.Array:
            texts = TextBuffer(column)
            hits = find_hits(texts)
            bounds = [
                texts.offsets[hits.owner],
                hits.words.starts[hits.places],
                hits.words.ends[hits.places],
            ]
            doc_start, start, end = texts.code_points_before(np.array(bounds))
            evidence = self._evidence(hits)
            records = pa.StructArray.from_arrays(
                [
                    start - doc_start,
                    end - doc_start,
                    term_words.take(hits.terms),
                    hits.edits,
                    hits.quoted,
                    evidence,
                ],
                ["start", "end", "term", "edits", "quoted", "evidence"],
            )
            return pa.LargeListArray.from_arrays(
                sizes_to_offsets(np.bincount(hits.owner, minlength=len(texts))), records
            )

        return map_column_slices(build_findings, expr(TEXT), _FINDINGS_SCHEMA)

    def _evidence(self, hits: _LexiconHits) -> np.ndarray:
        factors = _build_prior_factors()
        factors[[cue for cue, _ in self.context]] = [
            factor for _, factor in self.context
        ]
        return hits.strengths * factors[hits.cues].prod(axis=1)

    def _weights_for(
        self, sample: DataFrame
    ) -> tuple[tuple[float, ...], tuple[tuple[int, float], ...]]:
        find_hits = self._finder()

        def serialize_hits(rows: pa.RecordBatch, texts: TextBuffer) -> Columns:
            hits = find_hits(texts)
            records = np.empty(len(hits.owner), _HIT_DTYPE)
            records["strength"], records["cues"] = hits.strengths, hits.cues
            packed = pack_binary(
                records.view(np.uint8),
                _HIT_DTYPE.itemsize
                * np.searchsorted(hits.owner, np.arange(len(texts) + 1)),
            )
            n_words = np.diff(hits.words.offsets)
            return {
                "doc_id": rows["doc_id"],
                "label": rows["label"],
                "n_words": n_words,
                "hits": packed,
            }

        doc_hits = map_text_slices(
            sample,
            serialize_hits,
            "doc_id bigint, label int, n_words bigint, hits binary",
            _SLICE_BYTES,
        )
        return _fit_weights(
            _collect_with_size_limit(
                materialize_as_table(doc_hits), "hits", MAX_HIT_BYTES
            ).sort_by("doc_id")
        )

    def _finder(self) -> Callable[[TextBuffer], _LexiconHits]:
        """Build a function that finds lexicon hits in texts, with the deduplicated cues in each context window."""
        lexicon = FuzzyLexicon([term.word for term in self.terms])
        harmless = self.harmless
        weights, misspelling_weights = np.array(
            [*(term[1:] for term in self.terms), (0.0, 0.0)]
        ).T

        def find_hits(texts: TextBuffer) -> _LexiconHits:
            spans, words, codes = _tokenize(texts)
            term_ids, edits = lexicon.match(words)
            strengths = (
                weights[term_ids]
                * misspelling_weights[term_ids] ** edits
                * ~_is_in(words, harmless)
            )
            hit_positions = np.flatnonzero((strengths > 0)[codes])
            doc_idx = row_indices_at(spans.offsets, hit_positions)
            quoted = _is_quoted(texts, spans, spans.starts[hit_positions])

            window = hit_positions[:, None] + np.arange(
                -CONTEXT_WORDS, CONTEXT_WORDS + 1
            )
            in_text = (window >= spans.offsets[doc_idx, None]) & (
                window < spans.offsets[doc_idx + 1, None]
            )
            cues = np.where(
                in_text,
                _hash_context_words(words)[codes.take(window, mode="clip")],
                _NO_CUE,
            )
            cues[:, CONTEXT_WORDS] = np.where(quoted, _QUOTED_CUE, _NO_CUE)
            cues.sort(axis=1)
            cues[:, 1:][cues[:, 1:] == cues[:, :-1]] = _NO_CUE
            hit_codes = codes[hit_positions]
            return _LexiconHits(
                spans,
                hit_positions,
                doc_idx,
                term_ids[hit_codes],
                edits[hit_codes],
                quoted,
                strengths[hit_codes],
                cues,
            )

        return find_hits
