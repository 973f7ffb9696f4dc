"""DuckDB reference SQL for the fetching queries."""

from tidemark.queries.catalog_sql import VALID_ENTRIES

API_REQUEST_PLAN = f"""
SELECT entry_id, pair[1] AS param, CASE WHEN source = 'bls' THEN 'POST' ELSE 'GET' END AS http_method,
    pair[2] AS param_value
FROM (
    SELECT entry_id, source, unnest(CASE source
        WHEN 'bls' THEN [['seriesid', code_name], ['startyear', start_year::VARCHAR], ['endyear', '2026']]
        WHEN 'fred' THEN [
            ['series_id', code_name], ['observation_start', printf('%d-%02d-01', start_year, start_month)],
            ['observation_end', '2026-01-15'], ['sort_order', 'desc'], ['file_type', 'json']]
        WHEN 'bea' THEN [
            ['method', 'GetData'], ['Frequency', freq], ['ResultFormat', 'JSON'],
            ['Year', coalesce(array_to_string(range(start_year, 2027), ','), '')]
        ] || CASE dataset
            WHEN 'ITA' THEN [['DataSetName', dataset], ['AreaOrCountry', 'AllCountries'], ['Indicator', code_name]]
            WHEN 'NIPA' THEN [['DataSetName', dataset], ['TableName', table_name], ['LineNumber', line_number]]
            ELSE [] END
        END) AS pair
    FROM ({VALID_ENTRIES}))
WHERE pair[2] IS NOT NULL
"""

REQUEST_PLAN_BLS = f"""
SELECT entry_id, 'POST' AS http_method, 'https://api.bls.gov/publicAPI/v2/timeseries/data/' AS url,
    json_object('seriesid', [code_name], 'startyear', start_year, 'endyear', 2026)::VARCHAR AS body
FROM ({VALID_ENTRIES})
WHERE source = 'bls'
"""

RESPONSE_CLASSIFY = """
SELECT DISTINCT response_id, entry_id, CASE
    WHEN coalesce(source, '') NOT IN ('bls', 'fred', 'bea') THEN 'unknown_entry'
    WHEN http_status IS NULL THEN 'connection_error'
    WHEN http_status = 429 THEN 'rate_limited'
    WHEN http_status = 401 THEN 'auth_failed'
    WHEN http_status != 200 THEN 'http_error'
    WHEN coalesce(content_type, '') NOT ILIKE 'application/json%' OR json_type(doc) IS DISTINCT FROM 'OBJECT'
        THEN 'not_json'
    WHEN source = 'bls' AND (doc ->> '$.status') IS DISTINCT FROM 'REQUEST_SUCCEEDED'
        THEN CASE WHEN contains(doc ->> '$.message[0]', 'daily threshold') THEN 'quota_skip' ELSE 'api_error' END
    WHEN source = 'fred' AND json_exists(doc, '$.error_code') THEN 'api_error'
    WHEN source = 'bea' AND (doc ->> '$.BEAAPI.Results.Error') NOT IN ('', '{}', '[]') THEN 'api_error'
    WHEN json_type(doc, CASE source
        WHEN 'bls' THEN '$.Results.series' WHEN 'fred' THEN '$.observations' ELSE '$.BEAAPI.Results.Data' END
    ) IS DISTINCT FROM 'ARRAY' THEN 'api_error'
    ELSE 'ok' END AS outcome
FROM (SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS doc FROM api_responses)
LEFT JOIN indicator_catalog USING (entry_id)
"""

API_FETCH = f"""
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY entry_id, run_date ORDER BY attempt, response_id) AS attempts,
        count(*) OVER (PARTITION BY entry_id, run_date) AS recorded
    FROM (SELECT DISTINCT response_id, entry_id, run_date, attempt, http_status FROM api_responses)
)
SELECT entry_id, run_date, source, attempts::INTEGER AS attempts, response_id, outcome
FROM numbered
JOIN ({VALID_ENTRIES}) USING (entry_id)
JOIN ({RESPONSE_CLASSIFY}) USING (response_id, entry_id)
WHERE source != 'ons' AND ((http_status != 429 AND http_status < 500) OR attempts IN (5, recorded))
QUALIFY row_number() OVER (PARTITION BY entry_id, run_date ORDER BY attempts) = 1
"""

FETCH_RESUME_PLAN = f"""
WITH fetches AS MATERIALIZED ({API_FETCH}), entries AS (
    SELECT entry_id, source,
        (SELECT arg_max(outcome, run_date) FROM fetches f WHERE f.entry_id = e.entry_id) AS last_outcome,
        (SELECT max(run_date) FROM fetches f WHERE f.entry_id = e.entry_id AND outcome = 'ok') AS last_success
    FROM ({VALID_ENTRIES}) e
    WHERE source != 'ons'
), packed AS (
    SELECT *, (row_number() OVER (PARTITION BY source ORDER BY entry_id) - 1) // if(source = 'bls', 30, 1) + 1
        AS request_no
    FROM entries
    WHERE last_outcome IS DISTINCT FROM 'ok'
)
SELECT entry_id, source, last_outcome, last_success,
    (SELECT count(*) FROM fetches f
        WHERE f.entry_id = p.entry_id AND (p.last_success IS NULL OR f.run_date > p.last_success)) AS failed_runs,
    request_no, if(source = 'bls', ceil(request_no / 500), 1)::INTEGER AS fetch_day
FROM packed p
"""

# target_path is omitted because it ends in a run-specific token. The rest of the download plan is covered.
PLANNED_DOWNLOADS = f"""
SELECT entry_id,
    CASE WHEN url ILIKE '%format=csv%' THEN '.csv' WHEN url ILIKE '%.xlsx%' THEN '.xlsx' WHEN url ILIKE '%.xls%'
        THEN '.xls'
    END AS file_ext,
    CASE WHEN url ILIKE '%format=csv%' OR url ILIKE '%.xls%' THEN
        printf('downloads/ons/%s/%s/%s_%s_20260115_', e.country, e.category, code_name, left(md5(url), 8))
    END AS path_prefix,
    file_path AS known_path, nullif(etag, '') AS if_none_match
FROM ({VALID_ENTRIES}) e
LEFT JOIN file_registry USING (source, code_name, indicator)
WHERE source = 'ons'
QUALIFY row_number() OVER (PARTITION BY entry_id ORDER BY file_path, id) = 1
"""

ETAG_LOOKUP = f"""
SELECT entry_id, file_path AS known_path, nullif(etag, '') AS if_none_match
FROM ({VALID_ENTRIES})
LEFT JOIN file_registry USING (source, code_name, indicator)
WHERE source = 'ons'
QUALIFY row_number() OVER (PARTITION BY entry_id ORDER BY load_at DESC, id DESC) = 1
"""

DOWNLOAD_VALIDATE = """
SELECT DISTINCT response_id, url, reason IS NULL AS accepted, reason
FROM (
    SELECT *, CASE
        WHEN coalesce(http_status, 500) >= 400 THEN 'http'
        WHEN content_type LIKE '%text/html%' THEN 'html'
        WHEN content IS NULL OR octet_length(content) = 0 THEN 'empty' END AS reason
    FROM file_responses)
"""

LAST_FILE_RESPONSES = """
SELECT * FROM file_responses QUALIFY row_number() OVER (PARTITION BY url ORDER BY attempt DESC, response_id DESC) = 1
"""


def _file_fetch_sql(plan_sql: str) -> str:
    return f"""
    SELECT entry_id, split_part(verdict, ':', 1) AS action, nullif(split_part(verdict, ':', 2), '') AS reason,
        CASE WHEN action NOT IN ('skipped', 'failed') THEN etag END AS etag,
        CASE WHEN action IN ('downloaded', 'refetched') THEN octet_length(content) END AS size_bytes,
        CASE WHEN action IN ('downloaded', 'refetched') THEN sha256(content) END AS content_sha256
    FROM (
        SELECT entry_id, etag, content, CASE
            WHEN file_ext IS NULL THEN 'skipped'
            WHEN coalesce(http_status, 500) >= 400 THEN 'failed:http'
            WHEN if_none_match = etag AND known_path IN (SELECT file_path FROM stored_files) THEN 'not_modified'
            WHEN content_type LIKE '%text/html%' THEN 'failed:html'
            WHEN content IS NULL OR octet_length(content) = 0 THEN 'failed:empty'
            WHEN if_none_match = etag THEN 'refetched'
            ELSE 'downloaded' END AS verdict
        FROM ({plan_sql})
        JOIN indicator_catalog USING (entry_id)
        LEFT JOIN ({LAST_FILE_RESPONSES}) USING (url))
    """


FILE_FETCH = _file_fetch_sql(PLANNED_DOWNLOADS)

FILE_FETCH_BY_NEWEST_ETAG = _file_fetch_sql(
    f"SELECT known.*, file_ext FROM ({ETAG_LOOKUP}) known JOIN ({PLANNED_DOWNLOADS}) USING (entry_id)"
)

FETCH_SUMMARY = f"""
WITH fetches AS (
    SELECT run_date, source, outcome FROM ({API_FETCH})
    UNION ALL
    SELECT DATE '2026-01-15', 'ons', action FROM ({FILE_FETCH})
)
SELECT run_date, source, count(*) AS total,
    count(*) FILTER (outcome IN ('ok', 'downloaded', 'refetched', 'not_modified')) AS succeeded,
    count(*) FILTER (outcome IN ('quota_skip', 'skipped')) AS skipped,
    total - succeeded - skipped AS failed
FROM (SELECT run_date, unnest([source, 'all']) AS source, outcome FROM fetches)
GROUP BY run_date, source
"""
