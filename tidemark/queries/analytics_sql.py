"""DuckDB SQL reference implementations of the analytics queries."""

_SERIES_KEY = "source, code, country, frequency"

_ALL_MONTHLY_VALUES = f"""
SELECT {_SERIES_KEY}, [{_SERIES_KEY}] AS series, date_trunc('month', date)::DATE AS month, value, category
FROM staging_indicators
WHERE value IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY series, month ORDER BY date DESC, id DESC) = 1
"""

MONTHLY_VALUES = (
    f"SELECT * FROM ({_ALL_MONTHLY_VALUES}) WHERE frequency IN ('monthly', 'M')"
)

MONTHLY_CHANGES = f"""
WITH months AS ({MONTHLY_VALUES})
SELECT a.*, a.value - b.value AS change
FROM months a JOIN months b ON b.series = a.series AND b.month = a.month - INTERVAL 1 MONTH
"""

LATEST_READINGS = f"""
SELECT {_SERIES_KEY}, indicator, unit, date, value,
    coalesce(len([note FOR note IN footnotes_note IF note.ref = 'P']) > 0, false) AS preliminary,
    lag(date) OVER series AS prev_date, value - lag(value) OVER series AS change,
    min(value) OVER last_year AS low_12m, max(value) OVER last_year AS high_12m
FROM staging_indicators
WHERE value IS NOT NULL
WINDOW series AS (PARTITION BY {_SERIES_KEY} ORDER BY date),
    last_year AS (
        PARTITION BY {_SERIES_KEY} ORDER BY date_trunc('month', date)
        RANGE BETWEEN INTERVAL 11 MONTH PRECEDING AND CURRENT ROW)
QUALIFY lead(date) OVER series IS NULL
"""

QUARTERLY_RESAMPLE = f"""
SELECT {_SERIES_KEY}, date_trunc('quarter', date)::DATE AS quarter, count(*) AS value_count,
    sum(value)::DECIMAL(30, 4) AS total, avg(value) AS mean, last(value ORDER BY date, id) AS last_value,
    CASE WHEN frequency = 'weekly' THEN count(DISTINCT date) >= 13
        WHEN frequency IN ('monthly', 'M') THEN count(DISTINCT month(date)) = 3 ELSE true END AS complete
FROM staging_indicators
WHERE value IS NOT NULL AND frequency IN ('weekly', 'monthly', 'M', 'quarterly', 'QSA')
GROUP BY 1, 2, 3, 4, 5
"""

MONTHLY_PANEL = f"""
WITH months AS ({_ALL_MONTHLY_VALUES}), calendar AS (
    SELECT {_SERIES_KEY}, unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE AS month
    FROM months
    GROUP BY {_SERIES_KEY}
)
SELECT {_SERIES_KEY}, month, value, carried, stale::INTEGER AS months_stale,
    coalesce(value::DOUBLE, carried::DOUBLE + (coming - carried)::DOUBLE * stale / (stale + ahead)) AS interpolated
FROM (
    SELECT *, last_value(value IGNORE NULLS) OVER rising AS carried,
        last_value(value IGNORE NULLS) OVER falling AS coming,
        date_diff('month', max(month) FILTER (value IS NOT NULL) OVER rising, month) AS stale,
        date_diff('month', month, min(month) FILTER (value IS NOT NULL) OVER falling) AS ahead
    FROM calendar LEFT JOIN months USING ({_SERIES_KEY}, month)
    WINDOW rising AS (PARTITION BY {_SERIES_KEY} ORDER BY month), falling AS (PARTITION BY {_SERIES_KEY} ORDER BY month DESC))
"""

INDEX_REBASE = f"""
SELECT id, date, value, base_count, CASE WHEN base > 0 THEN value::DOUBLE * 100 / base END AS rebased
FROM (
    SELECT *, count(value) FILTER (year(date) = 2022) OVER series AS base_count,
        avg(value) FILTER (year(date) = 2022) OVER series AS base
    FROM staging_indicators
    WINDOW series AS (PARTITION BY {_SERIES_KEY}))
"""


def _country_values_sql(condition: str) -> str:
    return f"""
    SELECT indicator, country, date_trunc('month', date)::DATE AS month, last(value ORDER BY date, id) AS value
    FROM staging_indicators
    WHERE value IS NOT NULL AND {condition}
    GROUP BY ALL
    """


CROSS_COUNTRY_RANK = f"""
WITH months AS ({_country_values_sql("true")}), growth AS (
    SELECT a.*, ((a.value - b.value) * 10000)::HUGEINT AS rise, (b.value * 10000)::HUGEINT AS base
    FROM months a JOIN months b ON (b.indicator, b.country) = (a.indicator, a.country)
        AND b.month = a.month - INTERVAL 1 YEAR
    WHERE b.value > 0
)
SELECT indicator, month, country, rise * 100 / base AS yoy_pct,
    (rank() OVER (
        PARTITION BY indicator, month ORDER BY sign(rise) * ((abs(rise) * 1000000000 // base + 5) // 10) DESC
    ))::INTEGER AS growth_rank,
    (count(*) OVER (PARTITION BY indicator, month))::INTEGER AS country_count
FROM growth
"""

CROSS_COUNTRY_LEAD_LAG = f"""
WITH months AS ({_country_values_sql("frequency IN ('monthly', 'M')")}), changes AS (
    SELECT a.indicator, a.country, a.month, a.value - b.value AS change
    FROM months a JOIN months b ON (b.indicator, b.country) = (a.indicator, a.country)
        AND b.month = a.month - INTERVAL 1 MONTH
)
SELECT a.indicator, a.country AS country_a, b.country AS country_b, lead_months, count(*) AS pair_count,
    CASE WHEN min(a.change) < max(a.change) AND min(b.change) < max(b.change) THEN corr(a.change, b.change) END
        AS correlation
FROM (SELECT *, unnest(range(-3, 4))::INTEGER AS lead_months FROM changes) a
JOIN changes b ON b.indicator = a.indicator AND b.country > a.country AND b.month = a.month + to_months(lead_months)
GROUP BY ALL
HAVING count(*) >= 24
"""

CATEGORY_DIFFUSION = f"""
SELECT country, month, count(*) AS series_count, avg(score) AS overall,
    avg(score) FILTER (category = 'price') AS price, avg(score) FILTER (category = 'labour') AS labour,
    avg(score) FILTER (category = 'trade') AS trade, avg(score) FILTER (category = 'money') AS money,
    avg(score) FILTER (category = 'consumer') AS consumer, avg(score) FILTER (category = 'business') AS business
FROM (SELECT *, CASE WHEN change > 0 THEN 100 WHEN change = 0 THEN 50 ELSE 0 END AS score FROM ({MONTHLY_CHANGES}))
GROUP BY country, month
"""

COVERAGE_ROLLUP = f"""
SELECT depth, if(depth >= 1, country, 'all') AS country, if(depth >= 2, category, 'all') AS category,
    if(depth >= 3, source, 'all') AS source, count(*) AS row_count, count(value) AS value_count,
    count(DISTINCT series) AS series_count, count(DISTINCT indicator) AS indicator_count,
    min(date) AS first_date, max(date) AS last_date
FROM (SELECT *, [{_SERIES_KEY}] AS series, unnest([0, 1, 2, 3]) AS depth FROM staging_indicators)
GROUP BY 1, 2, 3, 4
"""

SERIES_OUTLIERS = f"""
WITH changes AS ({MONTHLY_CHANGES}), histories AS (
    SELECT a.*, list(h.change::DECIMAL(30, 8)) AS history
    FROM changes a JOIN changes h ON h.series = a.series AND date_diff('month', h.month, a.month) BETWEEN 1 AND 24
    GROUP BY ALL
    HAVING count(*) >= 12
), centred AS (
    SELECT *, list_median(history) AS middle FROM histories
), spreads AS (
    SELECT *, list_median([abs(earlier - middle) FOR earlier IN history]) AS usual FROM centred
)
SELECT {_SERIES_KEY}, month, value, change, middle::DOUBLE AS median_change, usual::DOUBLE AS spread
FROM spreads
WHERE usual > 0 AND abs(change - middle) > 10 * usual
"""

SEASONAL_ADJUSTMENT = f"""
WITH months AS ({MONTHLY_VALUES}), trends AS (
    SELECT a.*, CASE WHEN count(*) = 13 THEN
        sum(b.value * if(abs(date_diff('month', a.month, b.month)) = 6, 1, 2)) END AS trend_x24
    FROM months a JOIN months b ON b.series = a.series AND abs(date_diff('month', a.month, b.month)) <= 6
    GROUP BY ALL
), effects AS (
    SELECT series, month(month) AS season, avg(24 * value - trend_x24) / 24 AS effect FROM trends GROUP BY ALL
), pattern AS (
    SELECT series, season, CASE WHEN count(effect) OVER whole = 12 THEN effect - avg(effect) OVER whole END AS seasonal
    FROM effects
    WINDOW whole AS (PARTITION BY series)
)
SELECT {_SERIES_KEY}, month, value, trend_x24::DOUBLE / 24 AS trend, seasonal, value::DOUBLE - seasonal AS adjusted
FROM trends t JOIN pattern p ON p.series = t.series AND season = month(month)
"""

SERIES_AR_FORECAST = f"""
WITH changes AS ({MONTHLY_CHANGES}), lines AS (
    SELECT a.series, count(*) AS pair_count,
        avg(a.change) - regr_slope(a.change, b.change) * avg(b.change) AS intercept,
        regr_slope(a.change, b.change) AS slope
    FROM changes a JOIN changes b ON b.series = a.series AND b.month = a.month - INTERVAL 1 MONTH
    GROUP BY a.series
    HAVING count(*) >= 24 AND count(DISTINCT b.change) > 1
), ends AS (
    SELECT * FROM ({MONTHLY_VALUES}) QUALIFY month = max(month) OVER (PARTITION BY series)
)
SELECT e.source, e.code, e.country, e.frequency, pair_count, intercept, slope,
    (month + INTERVAL 1 MONTH)::DATE AS forecast_month, e.value::DOUBLE + intercept + slope * change AS forecast
FROM ends e JOIN lines USING (series) LEFT JOIN changes USING (series, month)
"""
