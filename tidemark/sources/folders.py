"""Read and write whole files in a directory tree as rows of `file_path` and `content`.

Paths come from manually edited catalogs. Each path component is percent-encoded on disk, which prevents path
traversal, names that Spark treats as hidden, and names that the file system rejects. Paths are decoded on read.
A name that exceeds the file system's length limit is split across nested directories. If the full path is too
long, the file is named by a hash and its path is stored in a header line.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import arrow_udf, expr
from pyspark.sql.streaming import DataStreamReader

from tidemark.functions.sql import matches
from tidemark.session import new_scratch_dir
from tidemark.sources.filesystem import NO_FILE_AGE_LIMIT_OPTIONS, StoragePath

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_LISTING_PARALLELISM_CONF = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_EMPTY_NAME = "%00"
_MAX_NAME_LENGTH = 255
_MAX_PATH_LENGTH = 3500
_NAME_CHUNK_LENGTH = 240

# Escaped names never contain an @, so these markers can't collide with them.
_CONTINUATION_MARKER = "@/@"
_HEADER_PREFIX = "@@"

_BYTES_PER_BATCH = 16 << 20
_FILE_ARROW_SCHEMA = pa.schema({"file_path": pa.string(), "content": pa.binary()})


def _escape(name: str) -> str:
    escaped = quote(name, safe="") or _EMPTY_NAME
    return f"%{ord(escaped[0]):02X}{escaped[1:]}" if escaped[0] in "._" else escaped


def resolve_filesystem(folder: str) -> tuple[FileSystem, str]:
    """Resolve a fully qualified folder URI to a PyArrow file system and path. For use on executors."""
    if folder.startswith("file:"):
        return LocalFileSystem(), folder.removeprefix("file:")
    return FileSystem.from_uri(folder.replace("s3a://", "s3://", 1))


def _encode_path(file_path: str) -> tuple[str, bytes]:
    """Return the encoded on-disk path of a file and the header to write before its content."""
    names = [_escape(name) for name in file_path.split("/")]
    # Chunk long names from the end to keep the file extension intact.
    encoded_path = "/".join(
        (
            _CONTINUATION_MARKER.join(
                name[max(end - _NAME_CHUNK_LENGTH, 0) : end]
                for end in reversed(range(len(name), 0, -_NAME_CHUNK_LENGTH))
            )
            if len(name) > _MAX_NAME_LENGTH
            else name
        )
        for name in names
    )
    if len(encoded_path) <= _MAX_PATH_LENGTH:
        return encoded_path, b""
    return (
        _HEADER_PREFIX
        + hashlib.sha256(encoded_path.encode()).hexdigest()
        + names[-1][-32:],
        f"{encoded_path}\n".encode(),
    )


def _read_bytes(fs: FileSystem, path: str, offset: int) -> bytes:
    with fs.open_input_file(path) as file:
        file.seek(offset)
        return file.read()


def _write_atomically(
    fs: FileSystem, root: str, file_path: str, content: pa.Buffer
) -> int:
    encoded_path, header = _encode_path(file_path)
    parent = f"{root}/{encoded_path}".rpartition("/")[0]
    temp_path = f"{parent}/.{uuid.uuid4().hex}.part"
    fs.create_dir(parent)
    try:
        with fs.open_output_stream(temp_path, compression=None) as output:
            output.write(header)
            output.write(content)
        fs.move(temp_path, f"{root}/{encoded_path}")
    except BaseException:
        if fs.get_file_info(temp_path).is_file:
            fs.delete_file(temp_path)
        raise
    return len(content)


def write_file(
    spark: SparkSession, folder: str, path_expr: str, content_expr: str
) -> Column:
    """Return a column that writes each row's content to a file on the executor and evaluates to its size in bytes.

    Null content writes nothing and evaluates to null. Writes are atomic and idempotent: a file is renamed into place
    only once complete, and a retried task writes the same bytes to the same path.
    """
    folder_uri = StoragePath(spark, folder).qualified()

    @arrow_udf("bigint")
    def write(paths: pa.Array, contents: pa.Array) -> pa.Array:
        fs, root = resolve_filesystem(folder_uri)
        sizes = [
            (
                _write_atomically(fs, root, path.as_py(), data.as_buffer())
                if data.is_valid
                else None
            )
            for path, data in zip(paths, contents)
        ]
        return pa.array(sizes, pa.int64())

    return write.asNondeterministic()(expr(path_expr), expr(content_expr))


def _locate_content(
    fs: FileSystem, root: str, file_path: str
) -> tuple[str, int] | None:
    """Return a file's path and content offset, or None. Falls back to the unescaped path for manually added files."""
    encoded_path, header = _encode_path(file_path)
    candidates = {encoded_path: len(header)}
    names = file_path.encode().split(b"/")
    within_limits = (
        max(map(len, names)) <= _MAX_NAME_LENGTH
        and len(file_path.encode()) <= _MAX_PATH_LENGTH
    )
    if within_limits and not {b"", b".", b".."} & set(names) and "\0" not in file_path:
        candidates[file_path] = 0
    for candidate, offset in candidates.items():
        if fs.get_file_info(f"{root}/{candidate}").is_file:
            return f"{root}/{candidate}", offset
    return None


def read_files_by_path(
    paths_df: DataFrame, folder: str, with_content: bool = True
) -> DataFrame:
    """Return the `file_path`s that exist under the folder, with their `content` if `with_content` is set.

    Executors open files directly by path, which avoids listing large directories. Empty files are included.
    """
    folder_uri = StoragePath(paths_df.sparkSession, folder).qualified()

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = resolve_filesystem(folder_uri)
        records, buffered_bytes = [], 0
        for path in (
            path for batch in batches for path in batch["file_path"].to_pylist()
        ):
            if location := _locate_content(fs, root, path):
                records.append(
                    {
                        "file_path": path,
                        "content": _read_bytes(fs, *location) if with_content else None,
                    }
                )
                buffered_bytes += len(path) + len(records[-1]["content"] or b"")
            if buffered_bytes > _BYTES_PER_BATCH:
                yield pa.RecordBatch.from_pylist(records, _FILE_ARROW_SCHEMA)
                records, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(records, _FILE_ARROW_SCHEMA)

    # Set the partition count explicitly: each short path expands to a whole file, so input size understates the work.
    num_partitions = paths_df.sparkSession.sparkContext.defaultParallelism
    return (
        paths_df.select("file_path")
        .repartition(num_partitions)
        .mapInArrow(read_partition, "file_path string, content binary")
    )


def limit_listing_tasks(spark: SparkSession) -> None:
    """Limit file listing to one task per core, unless already configured. Spark defaults to one task per path."""
    if spark.conf.get(_LISTING_PARALLELISM_CONF, None) is None:
        spark.conf.set(_LISTING_PARALLELISM_CONF, spark.sparkContext.defaultParallelism)


def _load_binary_files(
    reader: DataFrameReader | DataStreamReader,
    spark: SparkSession,
    folder: str,
    pattern: str,
) -> DataFrame:
    limit_listing_tasks(spark)
    root = StoragePath(spark, folder).qualified()
    files_df = (
        reader.format("binaryFile")
        .schema(_BINARY_FILE_SCHEMA)
        .load(root, recursiveFileLookup=True, pathGlobFilter=pattern)
    )
    relative_path = f"substr(path, {len(root) + 2})"
    header = "substring_index(CAST(content AS string), '\\n', 1)"
    encoded_path = f"coalesce(header, {relative_path})"
    decoded_path = f"try_url_decode(replace(replace(replace({encoded_path}, '{_CONTINUATION_MARKER}'), '+', '%2B'), '{_EMPTY_NAME}'))"
    return files_df.selectExpr(
        "*",
        f"IF(startswith({relative_path}, '{_HEADER_PREFIX}'), {header}, NULL) AS header",
    ).selectExpr(
        f"coalesce({decoded_path}, {relative_path}) AS file_path",
        "modificationTime AS modified_at",
        "IF(header IS NULL, content, substr(content, length(header) + 2)) AS content",
    )


def read_folder(spark: SparkSession, folder: str, pattern: str = "*") -> DataFrame:
    """Recursively read the non-empty files whose names match the glob pattern, with paths relative to the folder."""
    return _load_binary_files(spark.read, spark, folder, pattern)


def stream_folder(
    spark: SparkSession,
    folder: str,
    pattern: str = "*",
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream files as they arrive in the folder. This is the streaming equivalent of `read_folder`."""
    reader = spark.readStream.options(**NO_FILE_AGE_LIMIT_OPTIONS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return _load_binary_files(reader, spark, folder, pattern)


def extract_archive(archive_df: DataFrame, folder: str | None = None) -> str:
    """Write `file_path` and `content` rows as files and return the folder, by default a new shared scratch directory."""
    spark = archive_df.sparkSession
    folder = folder or new_scratch_dir(spark, "files")
    StoragePath(spark, folder).make_folder()
    bytes_written = write_file(spark, folder, "file_path", "CAST(content AS binary)")
    archive_df.select(bytes_written).write.format("noop").mode("append").save()
    return folder


def to_safe_folder_name(text_expr: str) -> str:
    """Return SQL for a short, unique folder name that needs no escaping. Unsafe or long values get a hash suffix."""
    slug = f"left(regexp_replace({text_expr}, '[^A-Za-z0-9]+', '_'), 32)"
    hashed_name = f"concat_ws('-', {slug}, sha2(to_json(array({text_expr})), 256))"
    return f"IF({matches(text_expr, '[a-z0-9][a-z0-9_]{0,40}')}, {text_expr}, {hashed_name})"
