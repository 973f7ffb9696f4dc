"""DuckDB reference SQL for the final results of the streaming queries."""

from tidemark.queries.fetching_sql import RESPONSE_CLASSIFY
from tidemark.queries.files_sql import PARSE_CSV_SERIES
from tidemark.queries.marts_sql import timestamped_mart_sql
from tidemark.queries.payloads_sql import API_PARSE_DISPATCH
from tidemark.queries.raw_store_sql import ENVELOPES
from tidemark.queries.realtime_sql import FIRST_AND_LAST_VALUES
from tidemark.queries.staging_sql import UPSERTED_STAGING

STREAM_PAYLOAD_NORMALIZE = f"""
SELECT p.source, code_name AS code, country, frequency, date, value, raw_id
FROM ({API_PARSE_DISPATCH}) p JOIN ({ENVELOPES}) ON id = raw_id
WHERE code_name IS NOT NULL AND country IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY p.source, code_name, country, frequency, date ORDER BY load_at DESC, raw_id DESC, pos DESC) = 1
"""

STREAM_CSV_LANDING = f"""
SELECT source, code_name AS code, country, frequency, date, value, registry_id
FROM ({PARSE_CSV_SERIES}) JOIN file_registry ON id = registry_id
QUALIFY row_number() OVER (
    PARTITION BY source, code_name, country, frequency, date ORDER BY load_at DESC, id DESC, line_no DESC) = 1
"""

STREAM_STAGING_UPSERT = UPSERTED_STAGING

# Ids are excluded because new rows may be assigned any unused id.
STREAMED_MART = timestamped_mart_sql(UPSERTED_STAGING)

STREAM_REVISION_ALERTS = (
    f"SELECT * EXCLUDE (category) FROM ({FIRST_AND_LAST_VALUES}) WHERE low != high"
)

STREAM_LIVE_HEADLINES = """
SELECT country, indicator, date, value, lag(date) OVER series AS prev_date, lag(value) OVER series AS prev_value,
    (value - prev_value) * 100 / nullif(prev_value, 0)::DOUBLE AS pct_change
FROM (SELECT country, indicator, date, last(value ORDER BY processed, seq) AS value FROM staging_loads GROUP BY ALL)
WINDOW series AS (PARTITION BY country, indicator ORDER BY date)
QUALIFY lead(date) OVER series IS NULL
"""

STREAM_FETCH_HEALTH = f"""
SELECT source, to_timestamp(floor(epoch(fetched_at) / 3600) * 3600) AS hour_start, count(*) AS replies,
    count(*) FILTER (attempt > 1) AS retries, count(*) FILTER (outcome = 'ok') AS succeeded,
    count(*) FILTER (outcome IN ('rate_limited', 'quota_skip')) AS throttled, replies - succeeded - throttled AS failed
FROM (SELECT DISTINCT response_id, fetched_at, attempt FROM api_responses)
JOIN ({RESPONSE_CLASSIFY}) USING (response_id)
JOIN indicator_catalog USING (entry_id)
WHERE outcome != 'unknown_entry'
GROUP BY 1, 2
"""
