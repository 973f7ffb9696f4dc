"""DuckDB reference SQL for the vintage queries. All statements require `xlsx_cells`, as in `files_sql`."""

from tidemark.queries.files_sql import (
    FILE_OBSERVATIONS_FROM_CELLS,
    FILE_PERIOD,
    FILE_POINTS_FROM_CELLS,
)
from tidemark.queries.payloads_sql import API_PARSE_DISPATCH, ROUTED_POINTS
from tidemark.queries.raw_store_sql import (
    ENVELOPES,
    LATEST_API_VINTAGE,
    LATEST_FILE_VINTAGE,
)

_WITH_VINTAGES = f"""
WITH vintages AS MATERIALIZED (
    SELECT 'api' AS store, id AS vintage_id, load_at, source, code_name, country, indicator, freq AS frequency,
        category, calc, sheet_name, unit, description
    FROM ({ENVELOPES})
    UNION ALL
    SELECT 'file', id, load_at, source, code_name, country, indicator, frequency, category, calc, sheet_name, unit,
        description
    FROM file_registry
), parsed AS MATERIALIZED (
    SELECT 'api' AS store, raw_id AS vintage_id, pos, date, value, footnotes FROM ({API_PARSE_DISPATCH})
    UNION ALL
    SELECT 'file', registry_id, pos, date, value, NULL FROM ({FILE_OBSERVATIONS_FROM_CELLS})
), observed AS MATERIALIZED (
    SELECT * FROM parsed JOIN vintages USING (store, vintage_id)
    QUALIFY row_number() OVER (PARTITION BY store, vintage_id, date ORDER BY pos DESC) = 1
)"""

CONFORMED_ROWS_FROM_CELLS = f"""
{_WITH_VINTAGES}
SELECT store, vintage_id, pos, date, year(date)::INTEGER AS year, source, code_name AS code, indicator, value, country,
    category, frequency, calc AS method, sheet_name, unit, description,
    TIMESTAMPTZ '2026-01-15 12:00:00+00' AS processed, footnotes
FROM parsed JOIN vintages USING (store, vintage_id)
WHERE if(store = 'api', vintage_id IN (SELECT raw_id FROM ({LATEST_API_VINTAGE})),
        vintage_id IN (SELECT registry_id FROM ({LATEST_FILE_VINTAGE})))
    AND source || code_name || indicator || country || category || frequency || calc || description IS NOT NULL
"""

BACKFILL_CANDIDATES_FROM_CELLS = f"""
{_WITH_VINTAGES}
SELECT * RENAME (code_name AS code, calc AS method), year(date)::INTEGER AS year
FROM observed
WHERE source || code_name || indicator || country || category || frequency || calc || description IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY date, source, code_name, country, frequency ORDER BY (load_at, store, vintage_id) DESC) = 1
"""

_WITH_POINTS = f"""
{_WITH_VINTAGES}, points AS (
    SELECT 'api' AS store, raw_id AS vintage_id, pos, period, text, date, value, class FROM ({ROUTED_POINTS})
    UNION ALL
    SELECT 'file', * FROM ({FILE_POINTS_FROM_CELLS})
)"""

INDICATOR_SUMMARY_FROM_CELLS = f"""
{_WITH_POINTS}
SELECT store, code_name, indicator, country, source, count(*) AS vintages,
    count(*) FILTER (found = 0) AS failed_vintages,
    sum(found)::BIGINT AS parsed_rows, last(found ORDER BY load_at, vintage_id) AS latest_rows,
    sum(listed)::BIGINT AS received, len(flatten(list(gaps))) AS missing,
    to_json(list_sort(list_distinct(flatten(list(gaps)))))::VARCHAR AS markers
FROM (
    SELECT vintages.*, count(*) FILTER (class = 'parsed') AS found, count(period) AS listed,
        coalesce(list(coalesce(text, '')) FILTER (class = 'missing'), []) AS gaps
    FROM vintages LEFT JOIN points USING (store, vintage_id)
    GROUP BY ALL)
GROUP BY ALL
"""

PERIOD_LABELS_FROM_CELLS = f"""
{_WITH_POINTS}
SELECT store, source, frequency, period AS raw_period, coalesce(date, if(store = 'file', {FILE_PERIOD}, NULL)) AS date,
    count(*) AS points
FROM points JOIN vintages USING (store, vintage_id)
WHERE period IS NOT NULL
GROUP BY ALL
"""

MISSING_MARKERS_FROM_CELLS = f"""
{_WITH_POINTS}
SELECT store, source, frequency, coalesce(text, '') AS marker, count(*) AS points,
    count(DISTINCT vintage_id) AS vintages
FROM points JOIN vintages USING (store, vintage_id)
WHERE class = 'missing'
GROUP BY ALL
"""

PUBLISHED_VALUES_FROM_CELLS = f"""
{_WITH_POINTS}
SELECT store, vintage_id, pos, text AS raw_value, value FROM points WHERE class IN ('parsed', 'rejected')
"""

VINTAGE_AS_OF_FROM_CELLS = f"""
{_WITH_VINTAGES}
SELECT store, vintage_id, date, source, code_name, country, indicator, value
FROM observed
SEMI JOIN (
    SELECT * FROM vintages
    WHERE load_at <= TIMESTAMPTZ '2025-06-30 00:00:00+00'
    QUALIFY row_number() OVER (
        PARTITION BY store, source, code_name, country, indicator ORDER BY load_at DESC, vintage_id DESC) = 1
) USING (store, vintage_id)
"""

REVISION_HISTORY_FROM_CELLS = f"""
{_WITH_VINTAGES}
SELECT store, vintage_id, date, source, code_name, country, indicator, load_at,
    lag(vintage_id) OVER earlier AS prev_vintage_id, lag(value) OVER earlier AS old_value, value AS new_value,
    new_value - old_value AS revision
FROM observed
WINDOW earlier AS (PARTITION BY store, source, code_name, country, indicator, date ORDER BY load_at, vintage_id)
QUALIFY new_value != old_value
"""

VINTAGE_DIFF_FROM_CELLS = f"""
{_WITH_VINTAGES}, chain AS (
    SELECT store, vintage_id, lag(vintage_id) OVER (
        PARTITION BY store, source, code_name, country, indicator ORDER BY load_at, vintage_id) AS prev_vintage_id
    FROM vintages SEMI JOIN observed USING (store, vintage_id)
), later AS (
    SELECT store, vintage_id, date, value AS new_value FROM observed
), earlier AS (
    SELECT c.store, c.vintage_id, date, value AS old_value
    FROM chain c JOIN observed o ON o.store = c.store AND o.vintage_id = c.prev_vintage_id
)
SELECT store, vintage_id, prev_vintage_id,
    count(*) FILTER (old_value IS NULL) AS added, count(*) FILTER (new_value IS NULL) AS dropped,
    count(*) FILTER (new_value != old_value) AS revised, count(*) FILTER (new_value = old_value) AS unchanged,
    min(date) FILTER (new_value != old_value) AS earliest_revised
FROM (SELECT * FROM later FULL JOIN earlier USING (store, vintage_id, date)) JOIN chain USING (store, vintage_id)
GROUP BY ALL
"""

STAGING_LINEAGE_FROM_CELLS = f"""
{_WITH_VINTAGES}, traced AS (
    SELECT s.id, s.value, count(o.value) AS witnesses,
        last(o.value ORDER BY load_at, store, vintage_id) AS newest_value,
        first(store ORDER BY load_at, store, vintage_id) FILTER (o.value = s.value) AS store,
        first(vintage_id ORDER BY load_at, store, vintage_id) FILTER (o.value = s.value) AS vintage_id
    FROM staging_indicators s
    LEFT JOIN observed o ON o.source = s.source AND o.code_name = s.code AND o.country = s.country
        AND o.frequency = s.frequency AND o.date = s.date
    GROUP BY s.id, s.value
)
SELECT id, CASE WHEN witnesses = 0 THEN 'untraced' WHEN newest_value = value THEN 'confirmed'
    WHEN store IS NOT NULL THEN 'outdated' ELSE 'contradicted' END AS status, witnesses, newest_value, store, vintage_id
FROM traced
"""
