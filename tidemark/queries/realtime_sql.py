"""DuckDB reference SQL for the real-time queries."""

_SERIES_KEY = "source, code, country, frequency"
_LOADS = f"SELECT DISTINCT {_SERIES_KEY}, date, category, value, processed, seq FROM staging_loads WHERE code IS NOT NULL"

FIRST_AND_LAST_VALUES = f"""
SELECT {_SERIES_KEY}, date, first(value ORDER BY processed, seq) AS first_value, min(processed) AS first_seen,
    last(value ORDER BY processed, seq) AS last_value, max(processed) AS last_seen, min(value) AS low,
    max(value) AS high, first(category ORDER BY processed, seq) AS category
FROM ({_LOADS})
GROUP BY ALL
"""

OBSERVATION_VALIDITY = f"""
WITH sightings AS (
    SELECT {_SERIES_KEY}, date, processed, arg_max(value, seq) AS value FROM ({_LOADS}) GROUP BY ALL
), marked AS (
    SELECT *, value IS DISTINCT FROM lag(value) OVER (PARTITION BY {_SERIES_KEY}, date ORDER BY processed) AS opens
    FROM sightings
), numbered AS (
    SELECT *, (count_if(opens) OVER (PARTITION BY {_SERIES_KEY}, date ORDER BY processed))::INTEGER AS version FROM marked
)
SELECT {_SERIES_KEY}, date, version, value, min(processed) AS valid_from,
    lead(min(processed)) OVER (PARTITION BY {_SERIES_KEY}, date ORDER BY version) AS valid_to, count(*) AS sightings
FROM numbered
GROUP BY {_SERIES_KEY}, date, version, value
"""

POINT_IN_TIME_LOOKUP = """
WITH answers AS (
    SELECT request_id, r.country, r.indicator,
        max({'date': date, 'processed': processed, 'seq': seq, 'value': value}) FILTER (seq IS NOT NULL) AS known
    FROM backtest_requests r
    LEFT JOIN staging_loads l ON l.country = r.country AND l.indicator = r.indicator AND processed <= as_of
        AND date = coalesce(obs_date, date)
    GROUP BY ALL
), finals AS (
    SELECT country, indicator, date, last(value ORDER BY processed, seq) AS final_value FROM staging_loads GROUP BY ALL
)
SELECT request_id, known.date AS date, known.value AS value, known.processed AS known_since, final_value
FROM answers a LEFT JOIN finals f ON f.country = a.country AND f.indicator = a.indicator AND f.date = known.date
"""

MONTH_END_SNAPSHOTS = f"""
SELECT {_SERIES_KEY}, cutoff, date, value, (cutoff - date)::INTEGER AS age_days
FROM ({_LOADS})
JOIN (SELECT unnest(generate_series(DATE '2024-02-01', DATE '2026-01-01', INTERVAL 1 MONTH))::DATE AS cutoff)
    ON epoch_us(processed) < epoch_us(cutoff)
QUALIFY row_number() OVER (PARTITION BY {_SERIES_KEY}, cutoff ORDER BY date DESC, processed DESC, seq DESC) = 1
"""

REALTIME_GROWTH = f"""
WITH loads AS (SELECT * FROM ({_LOADS}) WHERE frequency IN ('monthly', 'M')), own AS (
    SELECT {_SERIES_KEY}, date, min(processed) AS first_seen, first(value ORDER BY processed, seq DESC) AS early,
        last(value ORDER BY processed, seq) AS late
    FROM loads
    GROUP BY ALL
), based AS (
    SELECT o.*, last(value ORDER BY processed, seq) FILTER (processed <= first_seen) AS early_base,
        last(value ORDER BY processed, seq) AS late_base
    FROM own o
    LEFT JOIN loads b ON (b.source, b.code, b.country, b.frequency) = (o.source, o.code, o.country, o.frequency)
        AND b.date = o.date - INTERVAL 1 MONTH
    GROUP BY ALL
)
SELECT {_SERIES_KEY}, date, first_seen, (early - early_base) * 100 / nullif(early_base, 0)::DOUBLE AS first_pct,
    (late - late_base) * 100 / nullif(late_base, 0)::DOUBLE AS final_pct, first_pct * final_pct < 0 AS sign_flipped
FROM based
"""

REVISION_STATS = f"""
SELECT {_SERIES_KEY}, count(*) AS observations, count(*) FILTER (revision > 0) AS revised_up,
    count(*) FILTER (revision < 0) AS revised_down, avg(revision) AS mean_revision,
    avg(abs(revision)) AS mean_abs_revision, max(abs(revision)) AS max_abs_revision,
    first(date ORDER BY abs(revision) DESC, date) AS max_revision_date
FROM (SELECT *, last_value - first_value AS revision FROM ({FIRST_AND_LAST_VALUES}))
GROUP BY ALL
"""

RELEASE_CALENDAR = f"""
WITH polls AS (
    SELECT {_SERIES_KEY}, processed, make_timestamp(epoch_us(processed))::DATE AS day, max(date) AS newest
    FROM ({_LOADS})
    GROUP BY ALL
), releases AS (
    SELECT * FROM polls
    QUALIFY newest > max(newest) OVER (
        PARTITION BY {_SERIES_KEY} ORDER BY processed ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT {_SERIES_KEY}, count(*) AS releases, max(day) AS last_release,
    list_sort(list(day - newest))[(count(*) + 1) // 2]::INTEGER AS median_lag_days,
    list_sort(list(gap) FILTER (gap IS NOT NULL))[(count(gap) + 1) // 2]::INTEGER AS median_gap_days,
    last_release + median_gap_days AS next_due
FROM (SELECT *, day - lag(day) OVER (PARTITION BY {_SERIES_KEY} ORDER BY processed) AS gap FROM releases)
GROUP BY {_SERIES_KEY}
"""

# Exact baselines for the two approximate queries.
SORTED_REVISION_SIZES = f"""
SELECT source, category, list_sort(list(abs((last_value - first_value) * 100 / first_value::DOUBLE))) AS sizes
FROM ({FIRST_AND_LAST_VALUES})
WHERE first_value != 0 AND first_value != last_value
GROUP BY ALL
"""

EXACT_LOAD_REDUNDANCY = f"""
SELECT source, period, count(*) AS row_count, count(DISTINCT ({_SERIES_KEY})) AS series,
    count(DISTINCT ({_SERIES_KEY}, date)) AS observations
FROM (SELECT *, unnest([strftime(make_timestamp(epoch_us(processed)), '%Y-%m'), 'all']) AS period FROM staging_loads)
WHERE code IS NOT NULL
GROUP BY source, period
"""
