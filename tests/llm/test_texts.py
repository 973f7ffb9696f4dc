import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.made_up import create_df
from tidemark.llm.arrays import remaining_lengths, window_hashes
from tidemark.llm.corpus import sample_labelled_docs
from tidemark.llm.texts import (
    CURRENCY,
    DIGIT,
    LOWER,
    PUNCTUATION,
    SPACE,
    SYMBOL,
    UPPER,
    TextBuffer,
    iter_slices,
)

TEXT_LISTS = st.lists(
    st.none()
    | st.text(st.sampled_from("ab \n\t\x00é東😀 ") | st.characters(codec="utf-8"))
)


@given(TEXT_LISTS)
@settings(deadline=None, database=None)
def test_words_are_split_on_ascii_whitespace(column):
    texts = TextBuffer(pa.array(["skipped", *column], pa.string())[1:])
    words = texts.words()
    actual = texts.take(words.starts, words.ends).to_pylist()
    for row, text in enumerate(column):
        assert actual[words.offsets[row] : words.offsets[row + 1]] == re.findall(
            r"[^\x20\x09-\x0D]+", text or ""
        )


def test_word_hashes_do_not_collide_at_any_length():
    words = [
        "a" * length + suffix for length in range(130) for suffix in ("b", "c", "\x00")
    ]
    texts = TextBuffer(pa.array([" ".join(words), " ".join(reversed(words))]))
    hashes = texts.hashes(*texts.words()[:2]).tolist()
    assert len(set(hashes)) == len(words) and hashes == hashes[::-1]


def test_window_hashes_do_not_cross_text_boundaries():
    texts = TextBuffer(pa.array(["a b c", "x y", "b c", "z a b c"]))
    words = texts.words()
    windows = window_hashes(
        texts.hashes(*words[:2]), remaining_lengths(words.offsets), 3
    )
    assert (
        windows[0] == windows[8]
        and windows[1] == windows[5] == windows[9]
        and len(set(windows)) == 6
    )


def test_each_byte_maps_to_its_character_class():
    expected = [
        LOWER,
        UPPER,
        UPPER,
        DIGIT,
        SPACE,
        SPACE,
        PUNCTUATION,
        *[CURRENCY] * 3,
        *[LOWER] * 3,
        *[SYMBOL] * 4,
    ]
    assert TextBuffer(pa.array(["aÉ7 ?€東😀"])).classes().tolist() == expected


def test_slices_cover_each_row_exactly_once():
    column = pa.array(
        ["x" * size if size % 7 else None for size in range(500)] + ["y" * 9000]
    )
    slices = list(iter_slices(column, 2000))
    assert len(slices) > 20 and np.concatenate(
        [np.arange(501)[row_slice] for row_slice in slices]
    ).tolist() == list(range(501))


def test_labelled_sample_respects_limit_and_handles_conflicting_and_null_labels(spark):
    docs = create_df(
        spark,
        [(doc_id, f"text {doc_id}") for doc_id in range(200)] + [(1, "a"), (None, "b")],
    )
    labels = create_df(
        spark, [(doc_id, 1) for doc_id in range(200)], "doc_id bigint, quality int"
    )
    assert sample_labelled_docs(docs, labels, "quality", 25).count() == 25

    noisy_labels = create_df(
        spark,
        [(1, 0), (1, 1), (2, 0), (2, 0), (2, 1), (3, None), (None, 1)],
        "doc_id bigint, quality int",
    )
    assert sorted(
        sample_labelled_docs(docs, noisy_labels, "quality", 25).collect()
    ) == [(1, "a", 1), (2, "text 2", 0)]
