"""Store a tokenized corpus as flat binary files that a training job can memory-map.

A folder holds one *part* per range of document ids. Each part consists of three headerless little-endian files:

    NAME.tokens   concatenated token ids: uint16 if the vocabulary fits, otherwise uint32
    NAME.offsets  uint64: each document's start offset in the tokens, followed by the last document's end offset
    NAME.doc_ids  int64: the document ids. Documents with a null id come last and have no entry

The Parquet table `manifest` lists the parts with their `first_token` and `first_doc`, which are prefix sums over
the preceding parts. Each task attempt writes under a unique name and only the attempt that Spark accepts is recorded
in the manifest, so a lost executor leaves only unreferenced files behind.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import ExitStack
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, xxhash64

from tidemark.functions.sql import PRECEDING_ROWS_FRAME
from tidemark.llm.arrays import changes, pack_binary, unpack_binary
from tidemark.llm.bpe import TOKEN_ID_DTYPE, ByteLevelBpe
from tidemark.llm.corpus import (
    estimate_corpus_bytes,
    select_id_and_text,
    choose_partition_count,
)
from tidemark.llm.texts import (
    TextBuffer,
    limit_arrow_batch_size,
    iter_slices,
    make_table_builder,
)
from tidemark.sources.filesystem import StoragePath
from tidemark.sources.folders import resolve_filesystem

PART_BYTES = 256 << 20

_PART_SCHEMA = "part int, name string, dtype string, n_docs bigint, n_tokens bigint"
_DOCUMENT_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, ids binary"
_ENCODE_SLICE_BYTES = 4 << 20
_TOKENS_PER_BATCH = 1 << 20


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer: ByteLevelBpe,
    end_id: int,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Tokenize documents in id order, append `end_id` to each, write them to a new folder and return the manifest.

    Each part covers at most about `part_bytes` of text. A null or empty text is encoded as just `end_id`. Every row
    is written: null ids sort last, and rows with duplicate ids are ordered by a hash of their text.
    """
    spark = docs.sparkSession
    if StoragePath(spark, f"{folder}/manifest").exists():
        raise FileExistsError(f"{folder} already holds token files.")
    StoragePath(spark, folder).make_folder()
    folder_uri = StoragePath(spark, folder).qualified()
    build_table = make_table_builder(_PART_SCHEMA)
    dtype = "<u2" if max(tokenizer.vocabulary_size - 1, end_id) < 1 << 16 else "<u4"

    def write_part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        fs, root = resolve_filesystem(folder_uri)
        partition_id = TaskContext.get().partitionId()
        name = f"part-{partition_id:06d}-{uuid.uuid4().hex}"
        n_docs = 0
        n_tokens = 0
        with ExitStack() as stack:
            tokens_file, offsets_file, doc_ids_file = (
                stack.enter_context(
                    fs.open_output_stream(
                        f"{root}/{name}.{extension}", compression=None
                    )
                )
                for extension in ("tokens", "offsets", "doc_ids")
            )
            offsets_file.write(np.zeros(1, "<u8"))
            for batch in chain([first_batch], batches):
                for row_slice in iter_slices(batch["text"], _ENCODE_SLICE_BYTES):
                    token_ids, starts = unpack_binary(
                        tokenizer.encode(TextBuffer(batch["text"][row_slice])),
                        TOKEN_ID_DTYPE,
                    )
                    ends = n_tokens + starts[1:] + np.arange(1, len(starts))
                    tokens_file.write(
                        np.insert(token_ids.astype(dtype), starts[1:], end_id)
                    )
                    offsets_file.write(ends.astype("<u8"))
                    n_tokens = int(ends[-1])
                doc_ids_file.write(batch["doc_id"].drop_null().to_numpy().astype("<i8"))
                n_docs += len(batch)
        manifest_entry = {
            "part": [partition_id],
            "name": [name],
            "dtype": [dtype],
            "n_docs": [n_docs],
            "n_tokens": [n_tokens],
        }
        yield from build_table(manifest_entry).to_batches()

    limit_arrow_batch_size(spark)
    sort_keys = col("doc_id").asc_nulls_last(), xxhash64("text")
    parts = (
        select_id_and_text(docs)
        .repartitionByRange(
            choose_partition_count(spark, estimate_corpus_bytes(docs), part_bytes),
            *sort_keys,
        )
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(write_part, _PART_SCHEMA)
    )
    # This unpartitioned window runs in a single task, but its input is only one row per part.
    window_sql = f"OVER (ORDER BY part {PRECEDING_ROWS_FRAME})"
    parts.selectExpr(
        "*",
        f"coalesce(sum(n_docs) {window_sql}, 0) AS first_doc",
        f"coalesce(sum(n_tokens) {window_sql}, 0) AS first_token",
    ).write.parquet(f"{folder}/manifest")
    return spark.read.parquet(f"{folder}/manifest")


def _load_array(fs: FileSystem, path: str, dtype: str) -> np.ndarray:
    """Load a file as an array, memory-mapping it on a local filesystem and reading it in full otherwise."""
    with (
        pa.memory_map(path)
        if isinstance(fs, LocalFileSystem)
        else fs.open_input_file(path)
    ) as file:
        return np.frombuffer(file.read_buffer(), dtype)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per document, with its `doc_id`, corpus-wide `start` token offset, `n_tokens` and packed `ids`.

    Reading fails if a part's file sizes don't match the manifest.
    """
    folder_uri = StoragePath(spark, folder).qualified()
    build_table = make_table_builder(_DOCUMENT_SCHEMA)

    def read_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = resolve_filesystem(folder_uri)
        for part in (part for batch in batches for part in batch.to_pylist()):
            stem = f"{root}/{part['name']}"
            tokens = _load_array(fs, f"{stem}.tokens", part["dtype"])
            offsets = _load_array(fs, f"{stem}.offsets", "<i8")
            if (len(tokens), len(offsets) - 1) != (part["n_tokens"], part["n_docs"]):
                raise ValueError(f"The files of {stem} don't match the manifest.")
            non_null_ids = pa.array(_load_array(fs, f"{stem}.doc_ids", "<i8"))
            doc_ids = pa.concat_arrays(
                [
                    non_null_ids,
                    pa.nulls(part["n_docs"] - len(non_null_ids), non_null_ids.type),
                ]
            )
            batch_starts = np.flatnonzero(
                changes(offsets[:-1] // _TOKENS_PER_BATCH)
            ).tolist()
            for start, end in zip(batch_starts, [*batch_starts[1:], part["n_docs"]]):
                doc_offsets = offsets[start : end + 1]
                columns = {
                    "doc_id": doc_ids[start:end],
                    "start": part["first_token"] + doc_offsets[:-1],
                    "n_tokens": np.diff(doc_offsets),
                    "ids": pack_binary(
                        tokens[doc_offsets[0] : doc_offsets[-1]].astype(TOKEN_ID_DTYPE),
                        doc_offsets - doc_offsets[0],
                    ),
                }
                yield from build_table(columns).to_batches()

    manifest = spark.read.parquet(f"{folder}/manifest")
    return manifest.repartition(max(manifest.count(), 1)).mapInArrow(
        read_parts, _DOCUMENT_SCHEMA
    )
