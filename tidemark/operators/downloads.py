"""Plan file downloads, validate the responses, and register the stored files."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from tidemark.functions.sql import case_when, is_in, quoted
from tidemark.joins import skew_join
from tidemark.operators.catalog import filter_valid_entries
from tidemark.operators.ordering import first_per_key, with_global_row_number
from tidemark.schemas import FILE_SOURCE, REGISTRY_KEY
from tidemark.session import materialize_as_table
from tidemark.sources.folders import write_file
from tidemark.sources.publishers import FileTransport
from tidemark.sources.warehouse import DOWNLOADS_DIR

DOWNLOAD_KEY = ("source", "code_name", "indicator")
SHOULD_STORE_CONTENT = is_in("action", ["downloaded", "refetched"])

# Maps a substring of the lower-cased URL to a file extension; the first match wins.
EXTENSION_BY_URL_MARKER = {"format=csv": ".csv", ".xlsx": ".xlsx", ".xls": ".xls"}

# The reason a response isn't a usable file, or null if it is valid.
RESPONSE_FAILURE_REASON = case_when(
    [
        ("http_status IS NULL OR http_status >= 400", "'http'"),
        ("contains(content_type, 'text/html')", "'html'"),
        ("coalesce(length(content), 0) = 0", "'empty'"),
    ]
)


def with_previous_downloads(
    entries: DataFrame, registry: DataFrame, newest: bool = False
) -> DataFrame:
    """Add the path of a previous download as `known_path`, and its ETag as `if_none_match`.

    If there are several, use the first in path order, or the most recently loaded one when `newest` is set.
    """
    deduplicated = first_per_key(
        registry, DOWNLOAD_KEY, "load_at DESC, id DESC" if newest else "file_path, id"
    )
    previous = deduplicated.selectExpr(
        *DOWNLOAD_KEY, "file_path AS known_path", "nullif(etag, '') AS if_none_match"
    )
    return skew_join(entries, previous, list(DOWNLOAD_KEY), "left")


def filter_file_entries(catalog: DataFrame) -> DataFrame:
    """Return the valid catalog entries for the file publisher."""
    return filter_valid_entries(catalog.filter(f"source = '{FILE_SOURCE}'"))


def plan_downloads(
    catalog: DataFrame,
    registry: DataFrame,
    today: date,
    run_token: str,
    newest: bool = False,
) -> DataFrame:
    """Return each valid file entry with its `file_ext`, `target_path` and previous download.

    The file name ends with `run_token` and the entry id, so retries reuse the path and different runs never collide.
    """
    extension = case_when(
        (f"contains(lower(url), '{marker}')", quoted(ext))
        for marker, ext in EXTENSION_BY_URL_MARKER.items()
    )
    name_prefix = f"concat_ws('_', code_name, left(md5(url), 8), '{today:%Y%m%d}', '')"
    path_prefix = f"IF({extension} IS NULL, NULL, concat_ws('/', '{DOWNLOADS_DIR}', source, country, category, {name_prefix}))"
    planned = filter_file_entries(catalog).selectExpr(
        "*",
        f"{extension} AS file_ext",
        f"{path_prefix} AS path_prefix",
        f"concat({path_prefix}, {quoted(run_token)}, '-', entry_id, {extension}) AS target_path",
    )
    return with_previous_downloads(planned, registry, newest)


def request_downloads(
    plan: DataFrame,
    files: DataFrame,
    transport: FileTransport,
    journal_dir: str | None = None,
) -> DataFrame:
    """Fetch the planned downloads and return each with its response, `action` and, if `failed`, the `reason`.

    Entries with the same URL share one request. The request is conditional only if the previous download still exists,
    so a missing file is refetched without a wasted 304. The transport may checkpoint its progress in `journal_dir`.
    """
    existing_files = files.selectExpr("file_path AS known_path", "true AS has_copy")
    requests = skew_join(plan, existing_files, "known_path", "left").selectExpr(
        "*", "coalesce(IF(has_copy, if_none_match, NULL), '') AS validator"
    )
    responses = transport.download(
        requests.filter("file_ext IS NOT NULL").select("url", "validator").distinct(),
        journal_dir,
    )
    action = case_when(
        [
            ("file_ext IS NULL", "'skipped'"),
            ("fault = 'http'", "'failed'"),
            ("if_none_match = etag AND has_copy", "'not_modified'"),
            ("fault IS NOT NULL", "'failed'"),
            ("if_none_match = etag", "'refetched'"),
        ],
        "'downloaded'",
    )
    return (
        skew_join(requests, responses, ["url", "validator"], "left")
        .selectExpr("*", f"{RESPONSE_FAILURE_REASON} AS fault")
        .selectExpr("*", f"{action} AS action")
        .selectExpr(
            "entry_id",
            "action",
            "IF(action = 'failed', fault, NULL) AS reason",
            "IF(action IN ('skipped', 'failed'), NULL, etag) AS etag",
            f"IF({SHOULD_STORE_CONTENT}, content, NULL) AS content",
            "response_id",
            "fetched_at",
            "target_path",
            "file_ext",
        )
    )


def store_downloads(downloads: DataFrame, base_dir: str) -> DataFrame:
    """Write accepted content to its target path under `base_dir`, and replace `content` with its size and digest.

    The files are written as a side effect of evaluating `action`, so evaluate it only once.
    """
    bytes_written = write_file(
        downloads.sparkSession, base_dir, "target_path", "content"
    )
    return downloads.withColumn("size_bytes", bytes_written).selectExpr(
        "* EXCEPT (action, content)",
        "IF(size_bytes <=> length(content), action, raise_error('not stored: ' || target_path)) AS action",
        "sha2(content, 256) AS content_sha256",
    )


def build_new_registrations(
    registry: DataFrame, stored_downloads: DataFrame, catalog: DataFrame, id_offset: int
) -> DataFrame:
    """Build registry rows for stored downloads that aren't registered yet, with ids greater than `id_offset`."""
    entry_metadata = catalog.select(
        "entry_id",
        "country",
        "category",
        "indicator",
        "source",
        "code_name",
        "calc",
        "freq",
        "unit",
        "sheet_name",
        "description",
    )
    candidates = stored_downloads.selectExpr(
        "entry_id",
        "response_id",
        "file_path",
        "file_ext",
        "etag",
        "fetched_at AS load_at",
    ).join(entry_metadata.withColumnRenamed("freq", "frequency"), "entry_id")
    # An anti join can only broadcast the registry side, so filter the registry to the candidate paths first.
    existing = registry.join(
        stored_downloads.select("file_path"), "file_path", "left_semi"
    )
    new_rows = first_per_key(
        candidates.join(existing, list(REGISTRY_KEY), "left_anti"),
        REGISTRY_KEY,
        "response_id, entry_id",
    )
    return with_global_row_number(
        new_rows, ["response_id", "entry_id"], "id", id_offset
    ).drop("response_id", "entry_id")


def find_superseded_registrations(
    registry: DataFrame, registrations: DataFrame
) -> DataFrame:
    """Return the registry rows with the same source, code and indicator as a new registration."""
    return skew_join(
        registry,
        materialize_as_table(registrations.select(*DOWNLOAD_KEY).distinct()),
        DOWNLOAD_KEY,
        "left_semi",
    )
