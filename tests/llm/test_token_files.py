import zlib

import numpy as np
import pytest
from pyspark.errors import PythonException

from tests.compare import assert_same_rows
from tests.llm.made_up import create_df, edge_case_rows, text, with_conflicting_columns
from tidemark.llm import queries
from tidemark.llm.corpus import read_corpus_table
from tidemark.llm.token_files import read_token_files, write_token_files


def reference_token_ids(reference_tokenizer, doc_text, end_id=0):
    return [
        *reference_tokenizer.encode(doc_text or "", add_special_tokens=False).ids,
        end_id,
    ]


def test_query_matches_reference_tokenizer(spark, small_dir, library):
    expected, start = [], 0
    for doc in (
        read_corpus_table(spark, small_dir, "documents").orderBy("doc_id").collect()
    ):
        ids = reference_token_ids(library, doc.text)
        expected.append((doc.doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4"))))
        start += len(ids)
    assert_same_rows(queries.token_file_index(spark, small_dir).collect(), expected)


@pytest.mark.parametrize(("end_id", "dtype"), [(50_256, "<u2"), (70_000, "<u4")])
def test_files_can_be_memory_mapped_without_spark(
    spark, tmp_path, tokenizer, library, end_id, dtype
):
    rows = [(doc_id * 37 % 101, text(doc_id, doc_id)) for doc_id in range(100)]
    parts = write_token_files(
        create_df(spark, rows), str(tmp_path), tokenizer, end_id, part_bytes=8000
    ).collect()
    assert len(parts) > 3

    documents = []
    for part in sorted(parts):
        assert (part.first_doc, part.first_token) == (
            len(documents),
            sum(len(ids) for _, ids in documents),
        )
        tokens, offsets, doc_ids = (
            np.memmap(tmp_path / f"{part.name}.{extension}", file_dtype, "r")
            for extension, file_dtype in (
                ("tokens", dtype),
                ("offsets", "<u8"),
                ("doc_ids", "<i8"),
            )
        )
        documents += [
            (doc_id, tokens[start:end].tolist())
            for doc_id, start, end in zip(doc_ids, offsets, offsets[1:])
        ]
    assert documents == [
        (doc_id, reference_token_ids(library, doc_text, end_id))
        for doc_id, doc_text in sorted(rows)
    ]


def test_writes_all_edge_case_rows_in_order(spark, tmp_path, tokenizer, library):
    write_token_files(
        with_conflicting_columns(create_df(spark, edge_case_rows())),
        str(tmp_path),
        tokenizer,
        0,
    )
    rows = read_token_files(spark, str(tmp_path)).orderBy("start").collect()
    expected = [
        (doc_id, np.array(reference_token_ids(library, doc_text), "<u4").tobytes())
        for doc_id, doc_text in edge_case_rows()
    ]
    assert_same_rows([(row.doc_id, row.ids) for row in rows], expected)
    assert [row.doc_id for row in rows] == [doc_id for doc_id, _ in edge_case_rows()]
    assert [row.start for row in rows] == np.cumsum(
        [0, *(row.n_tokens for row in rows[:-1])]
    ).tolist()


def test_empty_input_writes_empty_manifest(spark, tmp_path, tokenizer):
    assert write_token_files(
        create_df(spark, []), str(tmp_path), tokenizer, 0
    ).isEmpty()
    assert read_token_files(spark, str(tmp_path)).collect() == []


def test_read_ignores_orphan_files_and_rejects_truncated_files(
    spark, tmp_path, tokenizer
):
    docs = create_df(spark, [(1, "Tea prices rose.")])
    (part,) = write_token_files(docs, str(tmp_path), tokenizer, 0).collect()
    with pytest.raises(FileExistsError):
        write_token_files(docs, str(tmp_path), tokenizer, 0)

    # Simulate an orphan file left by a failed task, then a truncated file.
    (tmp_path / "part-000000-lost.tokens").write_bytes(b"\1\0")
    assert read_token_files(spark, str(tmp_path)).count() == 1
    (tmp_path / f"{part.name}.tokens").write_bytes(b"\1\0")
    with pytest.raises(PythonException, match="manifest"):
        read_token_files(spark, str(tmp_path)).count()
