"""Allowed values, keys and table schemas. All reads use an explicit schema rather than schema inference."""

# Allowed values for a catalog entry's source, calculation method and frequency.
API_SOURCES = ("bls", "fred", "bea")
FILE_SOURCE = "ons"
SOURCES = (*API_SOURCES, FILE_SOURCE)
METHODS = ("net", "raw", "wow", "mom", "3m_avg", "yoy", "qoq")
FREQUENCIES = ("weekly", "monthly", "M", "QSA", "quarterly", "annual")
MONTHLY_FREQUENCIES = ("monthly", "M")
QUARTERLY_FREQUENCIES = ("quarterly", "QSA")

SERIES_KEY = ("source", "code", "country", "frequency")
OBSERVATION_KEY = (*SERIES_KEY, "date")
INDICATOR_KEY = ("code_name", "indicator", "country", "source")
FILE_INDICATOR_KEY = ("indicator", "code_name")
REGISTRY_KEY = ("file_path", "country", "category", "indicator")

# When several series of an indicator have a row in the same period, the last row in this sort order is used.
TIEBREAK_COLUMNS = ("date", "source", "code", "frequency", "id")

# Indicators that share a series code overwrite each other under STAGING_KEY, but not under PER_INDICATOR_KEY.
STAGING_KEY = ("date", *SERIES_KEY)
PER_INDICATOR_KEY = (*STAGING_KEY, "indicator")

INDICATOR_CATALOG_SCHEMA = """
    entry_id bigint, country string, category string, indicator string, source string, code_name string,
    calc string, freq string, start_year int, start_month int, unit string, sheet_name string,
    description string, dataset string, table_name string, line_number string, url string"""

CATALOG_FILES_SCHEMA = "file_path string, content string"

RUN_SELECTIONS_SCHEMA = "selection_id bigint, country string, category string, indicator string, sources array<string>"

API_RESPONSES_SCHEMA = """
    response_id bigint, entry_id bigint, run_date date, attempt int, fetched_at timestamp, http_status int,
    content_type string, body string"""

FILE_RESPONSES_SCHEMA = """
    response_id bigint, url string, attempt int, fetched_at timestamp, http_status int, content_type string,
    etag string, content binary"""

RAW_API_SCHEMA = "id bigint, payload string, load_at timestamp"

_ENVELOPE_SCHEMA = """
    country string, category string, indicator string, source string, code_name string, calc string,
    freq string, unit string, sheet_name string, description string, checksum string,
    response_id bigint, entry_id bigint, run_id string"""

# The raw store denormalizes envelope metadata into columns. Its index replaces the payload with the file holding it.
RAW_STORE_SCHEMA = f"{RAW_API_SCHEMA}, {_ENVELOPE_SCHEMA}"
RAW_METADATA_SCHEMA = f"id bigint, file string, load_at timestamp, {_ENVELOPE_SCHEMA}"

FILE_REGISTRY_SCHEMA = """
    id bigint, file_path string, file_ext string, country string, category string, indicator string,
    frequency string, source string, code_name string, calc string, unit string, sheet_name string,
    description string, etag string, load_at timestamp"""

STORED_FILES_SCHEMA = "file_path string, modified_at timestamp, content binary"

SHEET_CELLS_SCHEMA = "file_path string, sheet string, sheet_idx int, row_idx int, col_idx int, text string"

STAGED_ROW_SCHEMA = """
    date date, year int, source string, code string, indicator string, value decimal(20,4), country string,
    category string, frequency string, method string, sheet_name string, unit string,
    footnotes_note array<struct<ref string, text string>>, description string, processed timestamp"""

STAGING_INDICATORS_SCHEMA = f"id bigint, {STAGED_ROW_SCHEMA}"

# Stored rows also track the `seq` of the first and last streamed load for their key, so replays cannot revert them.
LOAD_SEQ_COLUMNS = ("first_seq", "last_seq")
STORED_STAGING_SCHEMA = (
    f"{STAGING_INDICATORS_SCHEMA}, first_seq bigint, last_seq bigint"
)

STAGING_LOADS_SCHEMA = f"seq bigint, load_id bigint, {STAGED_ROW_SCHEMA}"

STAGING_REQUIRED_COLUMNS = (
    "date",
    "source",
    "code",
    "indicator",
    "country",
    "category",
    "frequency",
    "method",
    "description",
)

REGISTRY_REQUIRED_COLUMNS = (
    "id",
    "file_path",
    "file_ext",
    "country",
    "category",
    "indicator",
    "frequency",
    "source",
    "code_name",
    "calc",
    "description",
)

BACKTEST_REQUESTS_SCHEMA = "request_id bigint, country string, indicator string, as_of timestamp, obs_date date"

MART_SCHEMA = """
    id bigint, date date, year int, source string, code string, indicator string, country string,
    category string, value decimal(20,4), prev_value decimal(20,4), final_metric double, frequency string,
    method string, unit string, description string, processed timestamp"""

# `three_month_total` is the exact sum used for the average; floating-point rounding can hide a small revision.
EXTENDED_MART_SCHEMA = """
    id bigint, date date, source string, code string, country string, frequency string, indicator string,
    method string, value decimal(20,4), prev_value decimal(20,4), final_metric double,
    three_month_total decimal(22,4)"""

MART_TESTS_SCHEMA = """
    test_name string, rows_checked bigint, failing_rows bigint, failing_ids bigint, offenders string,
    passed boolean"""

VALUE_HISTORY_SCHEMA = """
    source string, code string, country string, frequency string, date date, version int,
    value decimal(20,4), valid_from timestamp, valid_to timestamp, sightings bigint"""

MART_HISTORY_SCHEMA = """
    date date, source string, code string, country string, frequency string, indicator string, version int,
    valid_from timestamp, valid_to timestamp, method string, value decimal(20,4), prev_value decimal(20,4),
    final_metric double"""

CHANGE_FEED_SCHEMA = """
    run_id string, run_date date, date date, source string, code string, country string, frequency string,
    indicator string, change string, old_value decimal(20,4), value decimal(20,4), old_footnotes string,
    footnotes string, processed timestamp"""

PARSER_COMPARISON_SCHEMA = """
    raw_id bigint, date date, verdict string, old_value decimal(20,4), new_value decimal(20,4), old_footnotes string,
    new_footnotes string"""

QUARANTINE_SCHEMA = "stage string, reason string, record string, run_id string"

FETCH_LOG_SCHEMA = """
    run_id string, entry_id bigint, run_date date, source string, outcome string, reason string,
    response_id bigint, fetched_at timestamp, file_path string, file_ext string, etag string"""

RUN_SUMMARY_SCHEMA = "run_id string, run_date date, source string, total bigint, succeeded bigint, skipped bigint, failed bigint"

PARSE_LOG_SCHEMA = """
    raw_id bigint, status string, received bigint, filtered bigint, missing bigint, parsed bigint,
    rejected bigint, markers array<string>"""

# Input tables, each stored as NAME.parquet in the data directory.
INPUT_TABLES = {
    "indicator_catalog": INDICATOR_CATALOG_SCHEMA,
    "catalog_files": CATALOG_FILES_SCHEMA,
    "run_selections": RUN_SELECTIONS_SCHEMA,
    "api_responses": API_RESPONSES_SCHEMA,
    "file_responses": FILE_RESPONSES_SCHEMA,
    "raw_api": RAW_API_SCHEMA,
    "file_registry": FILE_REGISTRY_SCHEMA,
    "stored_files": STORED_FILES_SCHEMA,
    "sheet_cells": SHEET_CELLS_SCHEMA,
    "staging_indicators": STAGING_INDICATORS_SCHEMA,
    "staging_loads": STAGING_LOADS_SCHEMA,
    "backtest_requests": BACKTEST_REQUESTS_SCHEMA,
}

# Tables that the jobs maintain in a warehouse.
WAREHOUSE_TABLES = {
    "raw_api": RAW_STORE_SCHEMA,
    "file_registry": f"{FILE_REGISTRY_SCHEMA}, run_id string",
    "stored_files": STORED_FILES_SCHEMA,
    "sheet_cells": SHEET_CELLS_SCHEMA,
    "staging_indicators": STORED_STAGING_SCHEMA,
    "mart": MART_SCHEMA,
    "extended_mart": EXTENDED_MART_SCHEMA,
    "mart_tests": MART_TESTS_SCHEMA,
    "value_history": VALUE_HISTORY_SCHEMA,
    "quarantine": QUARANTINE_SCHEMA,
    "fetch_log": FETCH_LOG_SCHEMA,
    "parse_log": PARSE_LOG_SCHEMA,
    "run_summary": RUN_SUMMARY_SCHEMA,
    "mart_history": MART_HISTORY_SCHEMA,
    "change_feed": CHANGE_FEED_SCHEMA,
    "parser_trial": PARSER_COMPARISON_SCHEMA,
    "archived_payloads": RAW_STORE_SCHEMA,
    "archived_registry": f"{FILE_REGISTRY_SCHEMA}, run_id string",
    "archived_files": STORED_FILES_SCHEMA,
}

# Sort observations by country first so that single-country runs can skip data using Parquet statistics.
STORAGE_SORT_COLUMNS = ("country", "code", "source", "frequency", "date")

# Audit fields recorded with each staging change: the previous values, the source vintage and the changed metadata.
STAGING_AUDIT_FIELDS = (
    "old_value decimal(20,4)",
    "old_footnotes_note array<struct<ref string, text string>>",
    "store string",
    "vintage_id bigint",
    "changed string",
)

# Tables that support updates and deletes, mapped to their bucketing key and audit fields.
KEYED_TABLES = {
    "staging_indicators": (STORAGE_SORT_COLUMNS, STAGING_AUDIT_FIELDS),
    "extended_mart": (STORAGE_SORT_COLUMNS, ("old_metric double",)),
    "file_registry": (("id",), ()),
}
