"""DuckDB reference SQL for the staging queries."""

FOOTNOTE_TEXT = "nullif(array_to_string([note.ref || ':' || note.text FOR note IN footnotes_note], '|'), '')"


def upsert_sql(
    incoming_query: str,
    order_by: str,
    merge_key: str = "date, source, code, country, frequency",
) -> str:
    """Build SQL for the staging rows, without ids, after upserting `incoming_query` in `order_by` order.

    Incoming rows must provide `footnotes` as text.
    """
    return f"""
    SELECT date, year, source, code, indicator, last_value(value) OVER writes AS value, country, category, frequency,
        method, sheet_name, unit, last_value(footnotes) OVER writes AS footnotes, description,
        last_value(processed) OVER writes AS processed
    FROM (
        SELECT 0 AS phase, *, {FOOTNOTE_TEXT} AS footnotes FROM staging_indicators
        UNION ALL BY NAME
        SELECT 1 AS phase, * FROM ({incoming_query})) w
    WINDOW writes AS (
        PARTITION BY {merge_key} ORDER BY phase, id, {order_by} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
    QUALIFY row_number() OVER writes = 1
    """


_LOADS_WITH_CODE = (
    f"SELECT *, {FOOTNOTE_TEXT} AS footnotes FROM staging_loads WHERE code IS NOT NULL"
)

# Ids are omitted because inserted rows can be assigned any unused id.
UPSERTED_STAGING = upsert_sql(_LOADS_WITH_CODE, "seq")

STAGING_UPSERT_PER_INDICATOR = upsert_sql(
    _LOADS_WITH_CODE,
    "w.processed, seq",
    "date, source, code, country, frequency, indicator",
)

STAGING_CHANGE_LOG = """
WITH writes AS (
    SELECT *, row_number() OVER turns AS turn, lag(value) OVER turns AS old_value, lag(processed) OVER turns AS old_time
    FROM (FROM staging_indicators UNION ALL BY NAME SELECT DISTINCT * FROM staging_loads)
    WINDOW turns AS (PARTITION BY date, source, code, country, frequency ORDER BY seq NULLS FIRST, id)
)
SELECT load_id, count(*) AS received, count(*) FILTER (code IS NULL) AS rejected,
    count(code) FILTER (turn = 1) AS inserted, count(code) FILTER (value = old_value) AS unchanged,
    count(code) FILTER (turn > 1 AND value IS DISTINCT FROM old_value) AS revised,
    count(code) FILTER (processed < old_time) AS stale_writes
FROM writes
WHERE load_id IS NOT NULL
GROUP BY load_id
"""


def _null_counts_sql(table: str, is_required_expr: str) -> str:
    return f"""
    SELECT '{table}' AS table_name, column_name, (SELECT count(*) FROM {table}) AS row_count, null_count,
        {is_required_expr} AS required, NOT required OR null_count = 0 AS passed
    FROM (
        UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM {table}) ON COLUMNS(*) INTO NAME column_name VALUE null_count)
    """


_STAGING_REQUIRED = (
    "column_name IN ('id', 'date', 'source', 'code', 'indicator', 'country', 'category', 'frequency', 'method',"
    " 'description')"
)

CHECK_NOT_NULL = " UNION ALL ".join(
    [
        _null_counts_sql("staging_indicators", _STAGING_REQUIRED),
        _null_counts_sql("staging_loads", _STAGING_REQUIRED),
        _null_counts_sql(
            "file_registry",
            "column_name NOT IN ('unit', 'sheet_name', 'etag', 'load_at')",
        ),
    ]
)


def _keys(table: str, *key_columns: str) -> str:
    not_null_condition = " AND ".join(f"{column} IS NOT NULL" for column in key_columns)
    return f"""
    SELECT '{table}' AS table_name, coalesce(sum(copies), 0)::BIGINT AS row_count, count(*) AS key_count,
        count(*) FILTER (copies > 1) AS duplicate_keys, coalesce(max(copies), 0) AS max_copies,
        duplicate_keys = 0 AS passed
    FROM (SELECT count(*) AS copies FROM {table} WHERE {not_null_condition} GROUP BY {", ".join(key_columns)})
    """


CHECK_UNIQUE_KEY = " UNION ALL ".join(
    [
        _keys("staging_indicators", "date", "source", "code", "country", "frequency"),
        _keys(
            "staging_loads", "date", "source", "code", "country", "frequency", "load_id"
        ),
        _keys("raw_api", "(payload ->> '$.meta.checksum')"),
        _keys("file_registry", "file_path", "country", "category", "indicator"),
    ]
)

SERIES_GAPS = """
SELECT source, code, country, frequency, lag(date) OVER series AS last_date, date AS next_date, (CASE
        WHEN frequency = 'weekly' THEN date_diff('day', date_trunc('week', last_date), date_trunc('week', date)) // 7
        WHEN frequency IN ('monthly', 'M') THEN date_diff('month', last_date, date)
        WHEN frequency IN ('quarterly', 'QSA') THEN date_diff('quarter', last_date, date)
        WHEN frequency = 'annual' THEN date_diff('year', last_date, date)
    END - 1)::INTEGER AS missing_periods
FROM staging_indicators
WHERE value IS NOT NULL
WINDOW series AS (PARTITION BY source, code, country, frequency ORDER BY date)
QUALIFY missing_periods > 0
"""

CATALOG_COVERAGE = """
SELECT source, code, country, frequency,
    CASE WHEN count(date) = 0 THEN 'never_loaded' WHEN count(entry_id) = 0 THEN 'uncatalogued' ELSE 'loaded' END
        AS status,
    count(entry_id) AS entry_count, count(date) AS row_count, min(date) AS first_date, max(date) AS last_date,
    (max(max(date)) OVER (PARTITION BY source, frequency) - max(date))::INTEGER AS days_behind
FROM (
    SELECT source, code_name AS code, country, freq AS frequency, entry_id FROM indicator_catalog
    UNION ALL BY NAME
    SELECT source, code, country, frequency, date FROM staging_indicators WHERE value IS NOT NULL)
WHERE source || code || country || frequency IS NOT NULL
GROUP BY source, code, country, frequency
"""

STAGING_KEY_COLLISIONS = """
WITH colliding AS (
    SELECT *, min(entry_id) OVER shared AS first_entry_id, count(*) OVER shared AS group_size
    FROM indicator_catalog
    WHERE source || code_name || country || freq IS NOT NULL
    WINDOW shared AS (PARTITION BY source, code_name, country, freq)
    QUALIFY group_size > 1
)
SELECT entry_id, first_entry_id, group_size, count(id) AS series_rows,
    count(*) FILTER (s.indicator = c.indicator) AS owned_rows,
    max(date) FILTER (s.indicator = c.indicator) AS last_owned_date
FROM colliding c
LEFT JOIN staging_indicators s
    ON s.source = c.source AND s.code = c.code_name AND s.country = c.country AND s.frequency = c.freq
GROUP BY ALL
"""
