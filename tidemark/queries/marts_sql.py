"""DuckDB reference SQL for the mart queries."""

from tidemark.queries.analytics_sql import MONTHLY_VALUES
from tidemark.queries.staging_sql import UPSERTED_STAGING

_PCT_CHANGE_EXPR = (
    "((value - prev_value) * 100)::DOUBLE / nullif(prev_value, 0)::DOUBLE"
)

INDICATOR_MART = f"""
SELECT id, date, year, source, code, indicator, country, category, value, prev_value,
    CASE WHEN method = 'raw' THEN value::DOUBLE WHEN method = 'net' THEN (value - prev_value)::DOUBLE
        WHEN method IN ('mom', 'yoy') THEN {_PCT_CHANGE_EXPR} END AS final_metric,
    frequency, method, unit, description, processed
FROM (
    SELECT s.*, CASE WHEN s.method IN ('net', 'mom') THEN m.value WHEN s.method = 'yoy' THEN y.value END AS prev_value
    FROM staging_indicators s
    LEFT JOIN staging_indicators m ON (m.country, m.indicator, m.method) = (s.country, s.indicator, s.method)
        AND last_day(m.date + INTERVAL 1 MONTH) = last_day(s.date)
    LEFT JOIN staging_indicators y ON (y.country, y.indicator, y.method) = (s.country, s.indicator, s.method)
        AND last_day(y.date + INTERVAL 12 MONTH) = last_day(s.date))
"""


def extended_mart(staging_query: str) -> str:
    """Build SQL that adds `prev_value`, `three_month_total` and `final_metric` to the rows of `staging_query`."""

    def lookup_value_sql(condition: str) -> str:
        return f"""(
            SELECT last(p.value ORDER BY p.date, p.source, p.code, p.frequency) FROM staged p
            WHERE p.country = s.country AND p.indicator = s.indicator AND p.method = s.method AND {condition})"""

    def month_lag_sql(months: int) -> str:
        return lookup_value_sql(
            f"last_day(p.date) = last_day(s.date - INTERVAL {months} MONTH)"
        )

    return f"""
    WITH staged AS MATERIALIZED ({staging_query})
    SELECT *, CASE method WHEN 'raw' THEN value::DOUBLE WHEN 'net' THEN (value - prev_value)::DOUBLE
        WHEN '3m_avg' THEN three_month_total::DOUBLE / 3 ELSE {_PCT_CHANGE_EXPR} END AS final_metric
    FROM (
        SELECT *, CASE WHEN method IN ('net', 'mom') THEN {month_lag_sql(1)} WHEN method = 'qoq' THEN {month_lag_sql(3)}
                WHEN method = 'yoy' THEN {month_lag_sql(12)} WHEN method = 'wow' THEN {lookup_value_sql("p.date = s.date - 7")}
            END AS prev_value,
            CASE WHEN method = '3m_avg' THEN value + {month_lag_sql(1)} + {month_lag_sql(2)} END AS three_month_total
        FROM staged s)
    """


def timestamped_mart_sql(staging_query: str) -> str:
    """Build SQL for the extended mart without ids, including each staging row's `processed` timestamp."""
    return f"""
    SELECT date, source, code, country, frequency, indicator, method, value, prev_value, final_metric, processed
    FROM ({extended_mart(staging_query)})
    """


_STORED_MART = extended_mart("FROM staging_indicators")

INDICATOR_MART_EXTENDED = f"""
SELECT id, date, source, code, country, frequency, indicator, method, value, prev_value, final_metric
FROM ({_STORED_MART})
"""

MART_TEST_JOB = f"""
SELECT test_name, count(*) AS rows_checked, count(*) FILTER (fails) AS failing_rows,
    count(DISTINCT id) FILTER (fails) AS failing_ids,
    string_agg(DISTINCT method, ',' ORDER BY method) FILTER (fails AND test_name = 'accepted_values_method')
        AS offenders,
    failing_rows = 0 AS passed
FROM (
    SELECT id, method,
        unnest(['not_null_id', 'not_null_value', 'not_null_final_metric', 'accepted_values_method']) AS test_name,
        unnest([id IS NULL, value IS NULL, final_metric IS NULL, method NOT IN ('raw', 'mom', 'yoy', 'net')]) AS fails
    FROM ({INDICATOR_MART}))
GROUP BY test_name
"""

CHECK_ACCEPTED_VALUES = f"""
SELECT method, count(*) AS row_count FROM ({INDICATOR_MART}) WHERE method NOT IN ('raw', 'mom', 'yoy', 'net') GROUP BY 1
"""

MART_NEWEST_FIRST = f"""
SELECT id, row_number() OVER (ORDER BY date DESC, id) AS position, rank() OVER (ORDER BY date DESC) AS date_rank,
    date, country, indicator, final_metric
FROM ({_STORED_MART})
"""

MART_INCREMENTAL_REFRESH = f"""
SELECT date, source, code, country, frequency, if(o.id IS NULL, 'insert', 'update') AS change,
    n.value, n.prev_value, n.final_metric, o.final_metric AS old_metric
FROM ({extended_mart(UPSERTED_STAGING)}) n
LEFT JOIN ({_STORED_MART}) o USING (date, source, code, country, frequency)
WHERE o.id IS NULL OR n.value IS DISTINCT FROM o.value OR n.prev_value IS DISTINCT FROM o.prev_value
    OR n.three_month_total IS DISTINCT FROM o.three_month_total
"""

# Recompute each observation at every timestamp where its own value, or a lagged value it depends on, changed.
MART_HISTORY_JOB = f"""
WITH writes AS (
    SELECT dense_rank() OVER (ORDER BY date, source, code, frequency, country, indicator) AS observation, *
    FROM (
        SELECT * REPLACE (TIMESTAMPTZ '-infinity' AS processed) FROM staging_indicators
        QUALIFY row_number() OVER (PARTITION BY date, source, code, country, frequency, indicator ORDER BY id DESC) = 1
        UNION ALL BY NAME
        FROM staging_loads WHERE code IS NOT NULL)
), born AS MATERIALIZED (
    SELECT observation, date, source, code, country, frequency, indicator, method, processed AS birth,
        if(method = 'wow', date - DATE '1970-01-01', year(date) * 12 + month(date)) AS period
    FROM writes QUALIFY row_number() OVER (PARTITION BY observation ORDER BY processed, seq) = 1
), figures AS MATERIALIZED (
    FROM (SELECT observation, processed, last(value ORDER BY seq) AS value FROM writes GROUP BY ALL)
    QUALIFY [value] IS DISTINCT FROM lag([value]) OVER (PARTITION BY observation ORDER BY processed)
), sources AS MATERIALIZED (
    SELECT observation, observation AS peer, 0 AS distance, birth FROM born
    UNION ALL
    SELECT o.observation, p.observation, distance, o.birth
    FROM born o
    JOIN (VALUES ('net', 1), ('mom', 1), ('qoq', 3), ('yoy', 12), ('wow', 7), ('3m_avg', 1), ('3m_avg', 2))
        AS reach(method, distance) USING (method)
    JOIN born p ON p.country = o.country AND p.indicator = o.indicator AND p.method = o.method
        AND p.period = o.period - distance
), instants AS (
    SELECT DISTINCT s.observation, processed AS instant
    FROM sources s JOIN figures f ON f.observation = s.peer WHERE processed >= birth
), supplied AS (
    SELECT i.observation, instant, distance, last(value ORDER BY peer, processed) AS value
    FROM instants i JOIN sources s USING (observation) JOIN figures f ON f.observation = s.peer AND processed <= instant
    GROUP BY ALL
), states AS (
    SELECT observation, instant, max(value) FILTER (distance = 0) AS value,
        max(value) FILTER (distance > 0 AND method != '3m_avg') AS prev_value,
        if(count(value) = 3, sum(value), NULL) AS total
    FROM supplied JOIN born USING (observation)
    GROUP BY ALL
), changes AS (
    FROM states
    QUALIFY [value, prev_value, total]
        IS DISTINCT FROM lag([value, prev_value, total]) OVER (PARTITION BY observation ORDER BY instant)
)
SELECT date, source, code, country, frequency, indicator, (row_number() OVER timeline)::INTEGER AS version,
    nullif(instant, TIMESTAMPTZ '-infinity') AS valid_from, lead(instant) OVER timeline AS valid_to, method, value,
    prev_value,
    CASE method WHEN 'raw' THEN value::DOUBLE WHEN 'net' THEN (value - prev_value)::DOUBLE
        WHEN '3m_avg' THEN total::DOUBLE / 3 ELSE {_PCT_CHANGE_EXPR} END AS final_metric
FROM changes JOIN born USING (observation)
WINDOW timeline AS (PARTITION BY observation ORDER BY instant)
"""

SERIES_SPLICE = """
WITH figures AS (
    SELECT *, [source, country, indicator, frequency] AS chain FROM staging_indicators WHERE value IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY source, country, indicator, frequency, code, date ORDER BY id DESC) = 1
), codes AS (
    SELECT chain, code, row_number() OVER newest AS place, lag(code) OVER newest AS newer
    FROM figures GROUP BY chain, code
    WINDOW newest AS (PARTITION BY chain ORDER BY max(date) DESC, min(date) DESC, code DESC)
), ratios AS (
    SELECT c.chain, c.code, sum(b.value)::DOUBLE / sum(a.value)::DOUBLE AS ratio
    FROM codes c JOIN figures a USING (chain, code)
    JOIN figures b ON b.chain = c.chain AND b.code = c.newer AND b.date = a.date
    GROUP BY ALL HAVING sign(sum(a.value)) * sign(sum(b.value)) = 1
), factors AS (
    SELECT chain, code, place, product(coalesce(ratio, 1)) OVER (PARTITION BY chain ORDER BY place) AS factor,
        CASE WHEN place = 1 THEN 'current' WHEN ratio IS NULL THEN 'unscaled' ELSE 'scaled' END AS link
    FROM codes LEFT JOIN ratios USING (chain, code)
)
SELECT source, country, indicator, frequency, date, code, value, factor, link, value::DOUBLE * factor AS spliced
FROM figures JOIN factors USING (chain, code)
QUALIFY row_number() OVER (PARTITION BY chain, date ORDER BY place) = 1
"""


def _prior_period_sql(months: int, select_expr: str) -> str:
    return f"""
    SELECT id, date, value, prev_value, {select_expr}
    FROM (
        SELECT s.id, s.date, s.value, p.value AS prev_value, p.date AS prev_date
        FROM staging_indicators s
        LEFT JOIN staging_indicators p ON (p.country, p.indicator, p.method) = (s.country, s.indicator, s.method)
            AND last_day(p.date + INTERVAL {months} MONTH) = last_day(s.date)
        QUALIFY row_number() OVER (PARTITION BY s.id ORDER BY (p.date, p.source, p.code, p.frequency, p.id) DESC) = 1)
    """


PRIOR_MONTH_LOOKUP = _prior_period_sql(1, "prev_date")

PRIOR_YEAR_LOOKUP = _prior_period_sql(12, "prev_date")

NET_CHANGE = _prior_period_sql(1, "value - prev_value AS net_change")

PCT_CHANGE_MOM = _prior_period_sql(1, f"{_PCT_CHANGE_EXPR} AS pct_change")

PCT_CHANGE_YOY = _prior_period_sql(12, f"{_PCT_CHANGE_EXPR} AS pct_change")


def _series_pct_change_sql(frequencies: str, join_condition: str) -> str:
    return f"""
    SELECT *, {_PCT_CHANGE_EXPR} AS pct_change
    FROM (
        SELECT s.id, s.date, s.value, p.value AS prev_value
        FROM staging_indicators s
        LEFT JOIN staging_indicators p
            ON (p.source, p.code, p.country, p.frequency) = (s.source, s.code, s.country, s.frequency) AND {join_condition}
        WHERE s.frequency IN ({frequencies})
        QUALIFY row_number() OVER (PARTITION BY s.id ORDER BY p.date DESC, p.id DESC) = 1)
    """


PCT_CHANGE_QOQ = _series_pct_change_sql(
    "'quarterly', 'QSA'", "date_diff('month', p.date, s.date) = 3"
)

PCT_CHANGE_WOW = _series_pct_change_sql("'weekly'", "p.date = s.date - 7")

THREE_MONTH_AVERAGE = f"""
WITH months AS ({MONTHLY_VALUES})
SELECT a.source, a.code, a.country, a.frequency, a.month, a.value, (a.value + b.value + c.value)::DOUBLE / 3 AS average
FROM months a
LEFT JOIN months b ON b.series = a.series AND b.month = a.month - INTERVAL 1 MONTH
LEFT JOIN months c ON c.series = a.series AND c.month = a.month - INTERVAL 2 MONTH
"""
