"""DuckDB reference SQL for the payload queries."""

from tidemark.queries.raw_store_sql import ENVELOPES

# Parse the `text` column as a decimal, or NULL if it is not numeric.
DECIMAL_OF_TEXT = r"""
CASE WHEN regexp_full_match(text, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
    THEN try_cast(trim(text) AS DECIMAL(20, 4)) END
"""


def _has_json_type_sql(kind: str, node: str, *paths: str) -> str:
    return " AND ".join(
        f"json_type({node}, '$.{path}') IS NOT DISTINCT FROM '{kind}'" for path in paths
    )


def _is_optional_string_sql(node: str, *paths: str) -> str:
    return " AND ".join(
        f"coalesce(json_type({node}, '$.{path}'), 'NULL') IN ('NULL', 'VARCHAR')"
        for path in paths
    )


def _all_items_match_sql(
    node: str, path: str, item_alias: str, *conditions: str, kind: str = "OBJECT"
) -> str:
    is_valid = " AND ".join(
        [f"json_type({item_alias}) IS NOT DISTINCT FROM '{kind}'", *conditions]
    )
    invalid_items = f"list_filter(json_extract({node}, '$.{path}[*]'), lambda {item_alias}: NOT ({is_valid}))"
    return f"{_has_json_type_sql('ARRAY', node, path)} AND len({invalid_items}) = 0"


_BLS_DATA_CHECK = _all_items_match_sql(
    "s",
    "data",
    "d",
    _has_json_type_sql("VARCHAR", "d", "year", "period", "periodName", "value"),
    _is_optional_string_sql("d", "latest"),
    _all_items_match_sql(
        "d", "footnotes", "f", _is_optional_string_sql("f", "code", "text")
    ),
)
_BEA_DATA_CHECK = (
    _has_json_type_sql("VARCHAR", "d", "TimePeriod", "DataValue")
    + " AND "
    + _is_optional_string_sql("d", "SeriesCode", "NoteRef")
)

PAYLOAD_VALIDATE = f"""
SELECT id AS raw_id, source, CASE source
    WHEN 'bls' THEN {_has_json_type_sql("VARCHAR", "body", "status")}
        AND coalesce(json_type(body, '$.responseTime'), '') IN ('BIGINT', 'UBIGINT')
        AND {_all_items_match_sql("body", "message", "m", kind="VARCHAR")}
        AND {_all_items_match_sql("body", "Results.series", "s", _has_json_type_sql("VARCHAR", "s", "seriesID"), _BLS_DATA_CHECK)}
    WHEN 'fred' THEN {_all_items_match_sql("body", "observations", "o", _has_json_type_sql("VARCHAR", "o", "date", "value"))}
    WHEN 'bea' THEN {_all_items_match_sql("body", "BEAAPI.Results.Data", "d", _BEA_DATA_CHECK)}
        AND {_all_items_match_sql("body", "BEAAPI.Results.Notes", "n", _is_optional_string_sql("n", "NoteRef", "NoteText"))}
    ELSE false END AS valid
FROM ({ENVELOPES})
"""

# All data points from valid payloads, parsed according to their route (source/frequency pair).
_VALUE_TEXT = "item ->> if(source = 'bea', 'DataValue', 'value')"
_POINTS = rf"""
WITH bodies AS (
    SELECT id AS raw_id, source, freq, code_name, source || '/' || freq AS route, CASE source
        WHEN 'bls' THEN json_extract(body, '$.Results.series[*].data[*]')
        WHEN 'fred' THEN json_extract(body, '$.observations[*]')
        ELSE json_extract(body, '$.BEAAPI.Results.Data[*]') END AS items
    FROM ({ENVELOPES})
    WHERE id IN (SELECT raw_id FROM ({PAYLOAD_VALIDATE}) WHERE valid) AND (route != 'bea/M' OR code_name IS NOT NULL)
), texts AS (
    SELECT *, {_VALUE_TEXT} AS text, CASE source
        WHEN 'bls' THEN (item ->> 'year') || '/' || (item ->> 'period')
        WHEN 'fred' THEN item ->> 'date'
        ELSE item ->> 'TimePeriod' END AS period
    FROM (SELECT * EXCLUDE (items), unnest(items) AS item, generate_subscripts(items, 1)::INTEGER - 1 AS pos
        FROM bodies)
)
SELECT raw_id, pos, source, freq, route, period, text, {DECIMAL_OF_TEXT} AS value,
    CASE
        WHEN route = 'bls/monthly' AND period ~ '^\d{{4}}/M\d\d?$' THEN try_strptime(period, '%Y/M%m')
        WHEN route = 'bls/annual' AND period ~ '^\d{{4}}/M13$' THEN try_strptime(period, '%Y/M13')
        WHEN source = 'fred' AND period ~ '^\d{{4}}-\d\d?-\d\d?$' THEN try_strptime(period, '%Y-%m-%d')
        WHEN route = 'bea/M' AND period ~ '^\d{{4}}M\d\d?$' THEN try_strptime(period, '%YM%m')
        WHEN route = 'bea/QSA' AND period ~ '^\d{{4}}Q[1-4]$'
            THEN try(make_date(period[:4]::INT, period[6]::INT * 3, 1))
    END::DATE AS date,
    [note FOR note IN from_json(item -> 'footnotes', '[{{"code": "VARCHAR", "text": "VARCHAR"}}]')
        IF source = 'bls' AND note.code != '' AND note.text != ''] AS notes,
    CASE
        WHEN source = 'bls' AND (item ->> 'period') NOT LIKE 'M%' THEN 'filtered'
        WHEN route = 'bea/M' AND ((item ->> 'SeriesCode') IS DISTINCT FROM code_name OR len(split(period, 'M')) != 2)
            THEN 'filtered'
        WHEN text IN ('-', 'N/A') OR (text = 'NA' AND route != 'bea/M') OR (text = '' AND source != 'fred')
            OR (text = ' ' AND source != 'bls') OR (text = '.' AND source = 'fred') THEN 'missing'
        WHEN date IS NOT NULL AND value IS NOT NULL THEN 'parsed'
        ELSE 'rejected' END AS class
FROM texts
"""

_BUILT_IN_ROUTES = "('bls/monthly', 'fred/monthly', 'fred/weekly', 'bea/M', 'bea/QSA')"
ROUTED_POINTS = f"SELECT * FROM ({_POINTS}) WHERE route IN {_BUILT_IN_ROUTES}"


def _observations_sql(points_query: str) -> str:
    return f"""
    SELECT raw_id, pos, source, freq AS frequency, date, value,
        nullif(array_to_string([note.code || ':' || note.text FOR note IN notes], '|'), '') AS footnotes
    FROM ({points_query})
    WHERE class = 'parsed'
    """


API_PARSE_DISPATCH = _observations_sql(ROUTED_POINTS)

# Variants of API_PARSE_DISPATCH: one adds two custom routes, the other accepts thousands separators and Unicode minus.
OBSERVATIONS_WITH_CUSTOM_ROUTES = _observations_sql(
    f"FROM ({_POINTS}) WHERE route IN {_BUILT_IN_ROUTES} OR route IN ('fred/quarterly', 'bls/annual')"
)
LENIENT_OBSERVATIONS = _observations_sql(
    ROUTED_POINTS.replace(_VALUE_TEXT, f"translate({_VALUE_TEXT}, '−,', '-')")
)

PARSE_BLS_MONTHLY = f"SELECT raw_id, pos, date, value, footnotes FROM ({API_PARSE_DISPATCH}) WHERE source = 'bls'"

PARSE_FRED_SERIES = f"SELECT raw_id, pos, frequency, date, value FROM ({API_PARSE_DISPATCH}) WHERE source = 'fred'"

PARSE_BEA_MONTHLY = (
    f"SELECT raw_id, pos, date, value FROM ({API_PARSE_DISPATCH}) WHERE frequency = 'M'"
)

PARSE_BEA_QUARTERLY = f"SELECT raw_id, pos, date, value FROM ({API_PARSE_DISPATCH}) WHERE frequency = 'QSA'"

CUSTOM_SOURCE_TRANSFORM = f"""
SELECT raw_id, pos, source, freq AS frequency, date, value
FROM ({_POINTS})
WHERE route IN ('fred/quarterly', 'bls/annual') AND class = 'parsed'
"""

API_PARSE_SUMMARY = f"""
SELECT v.raw_id,
    CASE WHEN coalesce(e.source || '/' || e.freq, '') NOT IN {_BUILT_IN_ROUTES} THEN 'unrouted'
        WHEN NOT valid OR (e.freq = 'M' AND code_name IS NULL) THEN 'invalid' ELSE 'ok' END AS status,
    count(class) AS received, count(*) FILTER (class = 'filtered') AS filtered,
    count(*) FILTER (class = 'missing') AS missing, count(*) FILTER (class = 'parsed') AS parsed,
    count(*) FILTER (class = 'rejected') AS rejected
FROM ({ENVELOPES}) e
JOIN ({PAYLOAD_VALIDATE}) v ON v.raw_id = e.id
LEFT JOIN ({ROUTED_POINTS}) p ON p.raw_id = e.id
GROUP BY 1, 2
"""

FOOTNOTE_NORMALIZE = f"""
SELECT raw_id, pos, note_no, note.code AS ref, note.text AS text
FROM (
    SELECT raw_id, pos, generate_subscripts(notes, 1)::INTEGER AS note_no, unnest(notes) AS note
    FROM ({ROUTED_POINTS})
    WHERE class = 'parsed')
"""
