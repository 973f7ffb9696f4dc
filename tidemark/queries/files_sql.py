"""DuckDB reference SQL for the file queries.

SQL cannot unzip a workbook, so statements whose names end in FROM_CELLS require an additional table,
`xlsx_cells`, containing the decoded cells of the .xlsx files.
"""

from tidemark.queries.payloads_sql import DECIMAL_OF_TEXT


def _trim_lower_sql(column: str) -> str:
    return rf"lower(regexp_replace({column}, '^[\s\v]+|[\s\v]+$', '', 'g'))"


_EXTENSION = _trim_lower_sql("file_ext")

FILE_PERIOD = r"""CASE WHEN period ~ '^\d{4}\s+[A-Za-z]{3}$' THEN try_strptime(period, '%Y %b')
    WHEN period ~ '^\d{4}\s+Q[1-4]$' THEN try(make_date(period[:4]::INT, period[-1]::INT * 3 - 2, 1))
    WHEN period ~ '^\d{4}$' THEN try_strptime(period, '%Y') END::DATE"""

_CSV_FIELDS = r"""
SELECT file_path, line_no,
    if(pair.period LIKE '"%', replace(pair.period[2:-2], '""', '"'), pair.period) AS period,
    if(pair.text LIKE '"%', replace(pair.text[2:-2], '""', '"'), pair.text) AS text
FROM (
    SELECT *, regexp_extract(line, '^("(?:[^"]|"")*"|[^",]*)(,)("(?:[^"]|"")*"|[^",]*)$', ['period', 'comma', 'text'])
        AS pair
    FROM (
        SELECT file_path, unnest(lines) AS line, generate_subscripts(lines, 1)::INTEGER AS line_no
        FROM (SELECT file_path, regexp_split_to_array(try(decode(content)), '\r?\n') AS lines FROM stored_files)))
WHERE line_no > 8 AND pair.comma = ','
"""

CSV_SERIES_SCAN = f"SELECT * FROM ({_CSV_FIELDS}) WHERE file_path ILIKE '%.csv'"

_CSV_POINTS = rf"""
SELECT id, line_no AS pos, period, text, if(wanted, {FILE_PERIOD}, NULL) AS date, {DECIMAL_OF_TEXT} AS value, wanted
FROM (
    SELECT *, CASE {_trim_lower_sql("frequency")} WHEN 'monthly' THEN period ~ '^\d{{4}}\s+[A-Z]{{3}}$'
        WHEN 'quarterly' THEN period ~ '^\d{{4}}\s+Q[1-4]$' WHEN 'annual' THEN period ~ '^\d{{4}}$' END AS wanted
    FROM file_registry JOIN ({_CSV_FIELDS}) USING (file_path)
    WHERE {_EXTENSION} = '.csv')
"""

PARSE_CSV_SERIES = f"""
SELECT id AS registry_id, pos AS line_no, date, value FROM ({_CSV_POINTS}) WHERE date IS NOT NULL AND value IS NOT NULL
"""

_XLS_CELLS = "SELECT '.xls' AS format, * FROM sheet_cells"
_ALL_CELLS = (
    f"{_XLS_CELLS} UNION ALL BY NAME SELECT '.xlsx' AS format, * FROM xlsx_cells"
)


def _sheet_ctes_sql(cells_sql: str) -> str:
    """Build the CTEs for each registered workbook's cells, code cell, period labels and first section bounds."""
    return rf"""
    WITH grid AS MATERIALIZED (
        SELECT id, frequency, code_name, row_idx, col_idx, text
        FROM file_registry r JOIN ({cells_sql}) c ON c.file_path = r.file_path AND format = {_EXTENSION}
        WHERE if(sheet_name IS NULL, sheet_idx = 0, sheet = sheet_name)
    ), codes AS (
        SELECT id, row_idx AS code_row, col_idx AS code_col
        FROM grid
        WHERE row_idx < 50 AND text = code_name
        QUALIFY row_number() OVER (PARTITION BY id ORDER BY row_idx, col_idx) = 1
    ), labels AS (
        SELECT id, frequency, row_idx, code_col, text AS label,
            text ~ '^\d{{4}}-\d\d-\d\d\s+\d\d:\d\d:\d\d$' AS timed,
            bool_or(timed) OVER (PARTITION BY id) AS any_timed,
            CASE WHEN any_timed THEN timed
                WHEN frequency = 'monthly' THEN text ~ '^\d{{4}}\s+[a-zA-Z]{{3}}$'
                WHEN frequency = 'quarterly' THEN text ~ '^\d{{4}}\s+Q\d$'
                ELSE frequency = 'annual' AND text ~ '^\d{{4}}$' END AS date_like
        FROM grid JOIN codes USING (id)
        WHERE col_idx = 0 AND row_idx > code_row
    ), sections AS (
        SELECT id, first_row, min(row_idx) FILTER (NOT date_like AND row_idx > first_row) AS cut_row
        FROM labels JOIN (SELECT id, min(row_idx) FILTER (date_like) AS first_row FROM labels GROUP BY id) USING (id)
        GROUP BY id, first_row
    )"""


WORKBOOK_CODE_LOCATE = f"""
{_sheet_ctes_sql(_XLS_CELLS)}
SELECT id AS registry_id,
    CASE WHEN code_row IS NOT NULL THEN 'found' WHEN id IN (SELECT id FROM grid) THEN 'no_code' ELSE 'no_sheet' END
        AS status,
    code_row, code_col
FROM file_registry LEFT JOIN codes USING (id)
WHERE {_EXTENSION} = '.xls'
"""

FIRST_SECTION_CUT = f"""
{_sheet_ctes_sql(_XLS_CELLS)}
SELECT id AS registry_id, if(bool_or(timed), 'datetime', 'native') AS storage, first_row, cut_row,
    count(*) FILTER (date_like AND (cut_row IS NULL OR row_idx < cut_row)) AS period_rows
FROM codes LEFT JOIN sections USING (id) LEFT JOIN labels USING (id)
GROUP BY id, first_row, cut_row
"""

_WORKBOOK_POINTS = f"""
{_sheet_ctes_sql(_ALL_CELLS)}
SELECT id, pos, period, text,
    CASE WHEN timed THEN try_strptime(period, '%Y-%m-%d %H:%M:%S')::DATE WHEN date_like THEN {FILE_PERIOD} END AS date,
    {DECIMAL_OF_TEXT} AS value, date_like AND (cut_row IS NULL OR pos < cut_row) AS wanted
FROM (SELECT *, row_idx AS pos, label AS period, code_col AS col_idx FROM labels)
JOIN sections USING (id)
LEFT JOIN grid USING (id, row_idx, col_idx)
"""

WORKBOOK_SERIES_FROM_CELLS = f"""
SELECT id AS registry_id, pos AS row_idx, date, value
FROM ({_WORKBOOK_POINTS})
WHERE wanted AND date IS NOT NULL AND value IS NOT NULL
"""

FILE_POINTS_FROM_CELLS = f"""
SELECT * EXCLUDE (wanted), CASE WHEN wanted IS NOT TRUE THEN 'filtered' WHEN coalesce(text, '') = '' THEN 'missing'
    WHEN date IS NOT NULL AND value IS NOT NULL THEN 'parsed' ELSE 'rejected' END AS class
FROM (FROM ({_CSV_POINTS}) UNION ALL FROM ({_WORKBOOK_POINTS}))
"""

FILE_OBSERVATIONS_FROM_CELLS = f"""
SELECT registry_id, line_no AS pos, date, value FROM ({PARSE_CSV_SERIES})
UNION ALL
SELECT * FROM ({WORKBOOK_SERIES_FROM_CELLS})
"""

FILE_SUMMARY_FROM_CELLS = f"""
{_sheet_ctes_sql(_ALL_CELLS)}
SELECT id AS registry_id, CASE
        WHEN found > 0 THEN 'parsed'
        WHEN {_EXTENSION} NOT IN ('.csv', '.xls', '.xlsx') THEN 'unknown_format'
        WHEN file_path NOT IN (SELECT file_path FROM stored_files) THEN 'missing_file'
        WHEN {_EXTENSION} = '.csv' OR id IN (SELECT id FROM codes) THEN 'no_rows'
        WHEN id IN (SELECT id FROM grid) THEN 'no_code'
        WHEN EXISTS (FROM ({_ALL_CELLS}) c WHERE c.file_path = r.file_path AND format = {_EXTENSION})
            THEN 'no_sheet'
        ELSE 'unreadable' END AS status,
    coalesce(found, 0) AS row_count, first_date, last_date
FROM file_registry r
LEFT JOIN (
    SELECT registry_id AS id, count(*) AS found, min(date) AS first_date, max(date) AS last_date
    FROM ({FILE_OBSERVATIONS_FROM_CELLS})
    GROUP BY 1) USING (id)
"""
