"""DuckDB reference SQL for the jobs. Some statements require the `xlsx_cells` table described in `files_sql`."""

from tidemark.queries.catalog_sql import VALID_ENTRIES
from tidemark.queries.marts_sql import timestamped_mart_sql, extended_mart
from tidemark.queries.payloads_sql import (
    API_PARSE_DISPATCH,
    LENIENT_OBSERVATIONS,
    OBSERVATIONS_WITH_CUSTOM_ROUTES,
)
from tidemark.queries.raw_store_sql import ENVELOPES
from tidemark.queries.staging_sql import FOOTNOTE_TEXT, upsert_sql
from tidemark.queries.vintages_sql import (
    BACKFILL_CANDIDATES_FROM_CELLS,
    CONFORMED_ROWS_FROM_CELLS,
)

DATABASE_PUBLISH_JOB = f"""
SELECT id, date, year, source, code, indicator, value, country, category, frequency, method, sheet_name, unit,
    {FOOTNOTE_TEXT} AS footnotes, description, processed
FROM staging_indicators
"""

NORMALIZED_STAGING_FROM_CELLS = upsert_sql(
    CONFORMED_ROWS_FROM_CELLS, "store DESC, indicator, pos"
)

NIGHTLY_REPORT_FROM_CELLS = f"""
SELECT country, indicator, method, count(*) OVER peers AS row_count, count(final_metric) OVER peers AS metric_count,
    count(*) FILTER (processed = TIMESTAMPTZ '2026-01-15 12:00:00+00') OVER peers AS refreshed_count,
    date, value, prev_value, final_metric
FROM ({extended_mart(NORMALIZED_STAGING_FROM_CELLS)})
WINDOW peers AS (PARTITION BY country, indicator, method)
QUALIFY row_number() OVER (
    PARTITION BY country, indicator, method ORDER BY date DESC, source DESC, code DESC, frequency DESC) = 1
"""

MART_WITH_CUSTOM_ROUTES_FROM_CELLS = timestamped_mart_sql(
    NORMALIZED_STAGING_FROM_CELLS.replace(
        API_PARSE_DISPATCH, OBSERVATIONS_WITH_CUSTOM_ROUTES
    )
)

PARSER_TRIAL_JOB = f"""
WITH mixed AS (
    SELECT id AS raw_id FROM ({ENVELOPES}) WHERE source = 'bls' AND json_array_length(body, '$.Results.series') > 1
), built_in AS (
    FROM ({API_PARSE_DISPATCH}) WHERE frequency = 'monthly'
    QUALIFY row_number() OVER (PARTITION BY raw_id, date ORDER BY pos DESC) = 1
), candidate AS (
    FROM ({LENIENT_OBSERVATIONS}) ANTI JOIN mixed USING (raw_id) WHERE frequency = 'monthly'
    QUALIFY row_number() OVER (PARTITION BY raw_id, date ORDER BY pos DESC) = 1
)
SELECT raw_id, date,
    CASE WHEN raw_id IN (FROM mixed) THEN 'failed' WHEN b.pos IS NULL THEN 'added' WHEN c.pos IS NULL THEN 'dropped'
        WHEN b.value != c.value OR b.footnotes IS DISTINCT FROM c.footnotes THEN 'changed' ELSE 'same' END AS verdict,
    b.value AS old_value, c.value AS new_value, b.footnotes AS old_footnotes, c.footnotes AS new_footnotes
FROM built_in b FULL JOIN candidate c USING (raw_id, date)
"""


def _prefer_stored_columns_sql(*columns: str) -> str:
    return ", ".join(
        f"if(s.id IS NULL, c.{column}, s.{column}) AS {column}" for column in columns
    )


_SHOULD_WRITE = """(c.value IS NOT NULL
    AND (s.value IS NULL OR s.value != c.value AND coalesce(s.processed < c.load_at, true)))"""

BACKFILLED_STAGING_FROM_CELLS = f"""
SELECT date, {_prefer_stored_columns_sql("year")}, source, code, {_prefer_stored_columns_sql("indicator")},
    if({_SHOULD_WRITE}, c.value, s.value) AS value, country, {_prefer_stored_columns_sql("category")}, frequency,
    {_prefer_stored_columns_sql("method", "sheet_name", "unit")}, if({_SHOULD_WRITE}, c.footnotes, {FOOTNOTE_TEXT}) AS footnotes,
    {_prefer_stored_columns_sql("description")}, if({_SHOULD_WRITE}, TIMESTAMPTZ '2026-01-15 12:00:00+00', s.processed) AS processed,
    CASE WHEN s.id IS NULL THEN 'inserted' WHEN {_SHOULD_WRITE} THEN 'repaired' ELSE 'kept' END AS action,
    if({_SHOULD_WRITE}, store, NULL) AS store, if({_SHOULD_WRITE}, vintage_id, NULL) AS vintage_id
FROM staging_indicators s FULL JOIN ({BACKFILL_CANDIDATES_FROM_CELLS}) c USING (date, source, code, country, frequency)
"""

RAW_RETENTION_JOB = f"""
WITH vintages AS (
    SELECT 'api' AS store, id, source, code_name, country, indicator, raw_api.load_at, payload
    FROM ({ENVELOPES}) JOIN raw_api USING (id)
    UNION ALL BY NAME
    SELECT 'file' AS store, id, source, code_name, country, indicator, load_at, file_path FROM file_registry
), tiered AS (
    SELECT *, CASE WHEN is_recent THEN 'recent' WHEN row_number() OVER newest = 1 THEN 'anchor' ELSE 'archived' END
        AS tier
    FROM (SELECT *, load_at > TIMESTAMPTZ '2025-06-30 00:00:00+00' AS is_recent FROM vintages)
    WINDOW newest AS (PARTITION BY store, source, code_name, country, indicator, is_recent ORDER BY (load_at, id) DESC)
)
SELECT store, id AS vintage_id, source, code_name, country, indicator, load_at, tier,
    CASE WHEN store = 'api' THEN if(tier = 'archived', 'archive', 'live') WHEN content IS NULL THEN 'missing'
        WHEN bool_and(tier = 'archived') OVER (PARTITION BY file_path) THEN 'archive' ELSE 'live' END AS content_at,
    coalesce(sha256(payload), sha256(content)) AS content_sha256
FROM tiered LEFT JOIN stored_files USING (file_path)
"""

_EDITABLE_COLUMNS = ("category", "method", "sheet_name", "unit", "description")
_CHANGED_COLUMN_EXPRS = ", ".join(
    f"if(entry_id IS NULL OR s.{column} IS NOT DISTINCT FROM e.{column}, NULL, '{column}')"
    for column in _EDITABLE_COLUMNS
)
_RELABELLED_STAGING = f"""
SELECT id, date, source, code, country, frequency, indicator, value,
    {", ".join(f"if(entry_id IS NULL, s.{column}, e.{column}) AS {column}" for column in _EDITABLE_COLUMNS)},
    entry_id, concat_ws(',', {_CHANGED_COLUMN_EXPRS}) AS changed
FROM staging_indicators s
LEFT JOIN (SELECT * RENAME (code_name AS code, freq AS frequency, calc AS method) FROM ({VALID_ENTRIES})) e
    USING (source, code, country, frequency, indicator)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY entry_id DESC) = 1
"""

CATALOG_RELABEL_JOB = f"SELECT * EXCLUDE (prev_value, three_month_total) FROM ({extended_mart(_RELABELLED_STAGING)})"
