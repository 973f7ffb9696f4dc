"""DuckDB reference SQL for the raw store queries."""

ENVELOPES = """
SELECT id, load_at, payload -> '$.source_data' AS body, unnest(from_json(payload -> '$.meta', '{
    "country": "VARCHAR", "category": "VARCHAR", "indicator": "VARCHAR", "source": "VARCHAR", "code_name": "VARCHAR",
    "calc": "VARCHAR", "freq": "VARCHAR", "unit": "VARCHAR", "sheet_name": "VARCHAR", "description": "VARCHAR",
    "checksum": "VARCHAR"}'))
FROM raw_api
"""

ENVELOPE_META_EXTRACT = f"SELECT id AS raw_id, * EXCLUDE (id, body) FROM ({ENVELOPES})"

LATEST_API_VINTAGE = f"""
SELECT code_name, indicator, country, source, id AS raw_id, load_at, category, calc, freq, unit, checksum,
    count(*) OVER (PARTITION BY code_name, indicator, country, source) AS vintage_count
FROM ({ENVELOPES})
QUALIFY row_number() OVER (PARTITION BY code_name, indicator, country, source ORDER BY load_at DESC, id DESC) = 1
"""

LATEST_FILE_VINTAGE = """
SELECT indicator, code_name, id AS registry_id, country, source, file_path, file_ext, etag, load_at,
    count(*) OVER (PARTITION BY indicator, code_name) AS vintage_count
FROM file_registry
QUALIFY row_number() OVER (PARTITION BY indicator, code_name ORDER BY load_at DESC, id DESC) = 1
"""

RAW_STORE_SCAN = f"""
WITH vintages AS (
    SELECT 'api' AS store, country, indicator, source, load_at FROM ({ENVELOPES})
    UNION ALL
    SELECT 'file', country, indicator, source, load_at FROM file_registry
)
SELECT selection_id, count(*) FILTER (store = 'api') AS api_vintages, count(*) FILTER (store = 'file') AS file_vintages,
    max(load_at) AS newest_load_at
FROM run_selections s
LEFT JOIN vintages v
    ON (coalesce(s.country, '') = '' OR v.country = s.country)
    AND (coalesce(s.indicator, '') = '' OR v.indicator = s.indicator)
    AND (coalesce(len(s.sources), 0) = 0 OR list_contains(s.sources, v.source))
GROUP BY selection_id
"""

PAYLOAD_FIELD_PROFILE = f"""
WITH RECURSIVE nodes AS (
    SELECT id, source, load_at, '' AS path, body AS node FROM ({ENVELOPES})
    UNION ALL
    SELECT id, source, load_at, path || coalesce('.' || unnest(json_keys(node)), '[]'),
        unnest(json_extract(node, '$.*') || json_extract(node, '$[*]'))
    FROM nodes
    WHERE json_type(node) IN ('OBJECT', 'ARRAY')
)
SELECT source, path[2:] AS path,
    CASE WHEN json_type(node) = 'VARCHAR' THEN 'string'
        WHEN json_type(node) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(json_type(node)) END AS json_type,
    count(*) AS occurrences, count(DISTINCT id) AS vintages, min(load_at) AS first_load_at, max(load_at) AS last_load_at
FROM nodes
WHERE path != ''
GROUP BY 1, 2, 3
"""

FILE_STORE_RECONCILE = f"""
WITH stored AS (
    SELECT file_path, octet_length(content) AS size_bytes, min(file_path) OVER (PARTITION BY content) AS original
    FROM stored_files
), registered AS (
    SELECT file_path, count(*) AS entries FROM file_registry GROUP BY file_path
)
SELECT file_path, coalesce(entries, 0) AS registry_rows, size_bytes,
    CASE WHEN size_bytes IS NULL THEN 'missing' WHEN entries IS NULL THEN 'unregistered' WHEN size_bytes = 0
        THEN 'empty'
        WHEN file_path IN (SELECT file_path FROM ({LATEST_FILE_VINTAGE})) THEN 'current' ELSE 'superseded' END
            AS status,
    CASE WHEN size_bytes > 0 AND original != file_path THEN original END AS duplicate_of
FROM stored FULL JOIN registered USING (file_path)
"""
