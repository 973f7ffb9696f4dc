import hashlib
import os

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import assert_same_rows
from tests.llm.made_up import create_df, edge_case_rows, text, with_conflicting_columns
from tidemark.llm import bpe, queries
from tidemark.llm.arrays import sizes_to_offsets, unpack_binary
from tidemark.llm.bpe import TOKEN_ID_DTYPE, ByteLevelBpe, unpack_token_ids
from tidemark.llm.chunk_reuse import (
    find_chunk_boundaries,
    encode_documents,
    repair_chunk_boundaries,
)
from tidemark.llm.corpus import read_corpus_table
from tidemark.llm.texts import TextBuffer

# Fragments that are special cases for the pre-tokenizer regex.
EDGE_CASE_FRAGMENTS = [
    *" \n\t\r 　\x1c.,'!7éü’東😀",
    "  ",
    "'s",
    "'ll",
    "the",
    "ing",
    "2024",
    "<|endoftext|>",
    "<|",
    "|>",
]
EDGE_CASE_TEXT = st.lists(
    st.sampled_from(EDGE_CASE_FRAGMENTS) | st.characters(codec="utf-8"), max_size=40
).map("".join)


def packed(library, text):
    return np.array(
        library.encode(text or "", add_special_tokens=False).ids, TOKEN_ID_DTYPE
    ).tobytes()


@given(st.lists(EDGE_CASE_TEXT, max_size=4))
@settings(deadline=None, database=None, max_examples=300)
def test_piecewise_encoding_matches_full_text_encoding(tokenizer, library, texts):
    encoded = tokenizer.encode(TextBuffer(pa.array(texts, pa.string())))
    assert encoded.to_pylist() == [packed(library, text) for text in texts]
    assert tokenizer.spell(encoded).to_pylist() == [text.encode() for text in texts]


@given(st.lists(st.tuples(EDGE_CASE_TEXT, st.sets(st.integers(1, 60))), max_size=3))
@settings(deadline=None, database=None, max_examples=300)
def test_repairs_arbitrary_chunk_boundaries_exactly(
    tokenizer, library, texts_with_splits
):
    chunks = []
    for doc_text, split_points in texts_with_splits:
        offsets = [0, *sorted(split_points), None]
        chunks += [doc_text[start:end] for start, end in zip(offsets, offsets[1:])]
    texts = TextBuffer(
        pa.array([doc_text for doc_text, _ in texts_with_splits], pa.string())
    )
    boundaries = np.setdiff1d(
        sizes_to_offsets([len(chunk.encode()) for chunk in chunks]), texts.offsets
    )
    chunk_token_ids = np.frombuffer(
        b"".join(packed(library, chunk) for chunk in chunks), TOKEN_ID_DTYPE
    )
    repaired = repair_chunk_boundaries(tokenizer, texts, chunk_token_ids, boundaries)
    assert repaired.tobytes() == b"".join(
        packed(library, doc_text) for doc_text, _ in texts_with_splits
    )


def test_cache_collisions_do_not_affect_encoding(spark, library, monkeypatch):
    monkeypatch.setattr(bpe, "_CACHE_ENTRIES", 8)
    small_cache_bpe = ByteLevelBpe(spark)
    texts = [
        f"{text(seed, 50)} a a\x00 {'a' * 23} {'a' * 24}b {'a' * 24}c"
        for seed in range(20)
    ]
    for _ in range(2):
        assert small_cache_bpe.encode(TextBuffer(pa.array(texts))).to_pylist() == [
            packed(library, doc_text) for doc_text in texts
        ]


def test_chunk_boundaries_are_shift_invariant():
    passage, prefix = text(1, 2000), text(2, 33) + " "
    baseline = find_chunk_boundaries(TextBuffer(pa.array([passage])), 256)
    shifted = find_chunk_boundaries(
        TextBuffer(pa.array([prefix + passage])), 256
    ) - len(prefix.encode())
    assert (
        30 < len(baseline) < 100
        and baseline[baseline > 32].tolist() == shifted[shifted > 32].tolist()
    )


def test_chunks_are_shared_across_shards(spark, tokenizer, library):
    rows = [
        (doc_id, f"{text(doc_id, 20)} {text(0, 400)}") for doc_id in range(1, 40)
    ] + [(40, text(40, 400))]
    encoded = encode_documents(
        create_df(spark, rows), tokenizer, chunk_bytes=64, shard_bytes=5000
    ).collect()
    assert {row.doc_id: row.ids for row in encoded} == {
        doc_id: packed(library, doc_text) for doc_id, doc_text in rows
    }
    assert all(
        (row.n_shared_chunks > 0.8 * row.n_chunks) == (row.doc_id < 40)
        for row in encoded
    )


def test_query_matches_reference_tokenizer(spark, small_dir, library):
    expected = []
    for doc in read_corpus_table(spark, small_dir, "documents").collect():
        ids = library.encode(doc.text, add_special_tokens=False).ids
        hash_inputs = (
            packed(library, doc.text),
            library.decode(ids, skip_special_tokens=False).encode(),
        )
        expected.append(
            (
                doc.doc_id,
                len(ids),
                *(hashlib.sha256(data).hexdigest() for data in hash_inputs),
            )
        )
    assert_same_rows(
        queries.bpe_round_trip(spark, small_dir)
        .drop("n_chunks", "n_shared_chunks")
        .collect(),
        expected,
    )


def test_edge_case_rows_round_trip(spark, tokenizer, library):
    encoded = encode_documents(
        with_conflicting_columns(create_df(spark, edge_case_rows())), tokenizer
    )
    expected = [
        (doc_id, packed(library, doc_text), doc_text or "")
        for doc_id, doc_text in edge_case_rows()
    ]
    assert_same_rows(
        encoded.select("doc_id", "ids", tokenizer.decode("ids")).collect(), expected
    )
    assert encode_documents(create_df(spark, [(1, None)]), tokenizer).collect() == [
        (1, 0, b"", 0, 0)
    ]
    assert encode_documents(create_df(spark, []), tokenizer).collect() == []


def test_decoding_partial_utf8_matches_reference_tokenizer(spark, tokenizer, library):
    ids = unpack_binary(pa.array([packed(library, "a😀東")]), TOKEN_ID_DTYPE)[0]
    id_slices = [
        ids[start:end]
        for start in range(len(ids))
        for end in range(start, len(ids) + 1)
    ]
    df = create_df(
        spark, [(id_slice.tobytes(),) for id_slice in id_slices], "ids binary"
    )
    expected = [
        (
            id_slice.tolist(),
            library.decode(id_slice.tolist(), skip_special_tokens=False),
        )
        for id_slice in id_slices
    ]
    assert_same_rows(
        df.select(unpack_token_ids("ids"), tokenizer.decode("ids")).collect(), expected
    )


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        ByteLevelBpe(
            spark, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        )
