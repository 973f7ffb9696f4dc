"""DuckDB reference SQL for the catalog queries."""

CATALOG_VALIDATE = """
SELECT entry_id, violations = '' AS valid, violations
FROM (
    SELECT entry_id, concat_ws(',',
        CASE WHEN coalesce(source, '') NOT IN ('bls', 'fred', 'bea', 'ons') THEN 'source' END,
        CASE WHEN coalesce(calc, '') NOT IN ('net', 'raw', 'wow', 'mom', '3m_avg', 'yoy', 'qoq') THEN 'calc' END,
        CASE WHEN coalesce(freq, '') NOT IN ('weekly', 'monthly', 'M', 'QSA', 'quarterly', 'annual') THEN 'freq' END,
        CASE WHEN description IS NULL THEN 'description' END,
        CASE WHEN source IN ('bls', 'ons') AND (code_name IS NULL OR code_name = '') THEN 'code_name' END,
        CASE WHEN source IN ('bls', 'fred', 'bea') AND (start_year IS NULL OR start_year = 0) THEN 'start_year' END,
        CASE WHEN source = 'fred' AND start_month IS NULL THEN 'start_month' END,
        CASE WHEN source = 'bea' AND dataset IS NULL THEN 'dataset' END,
        CASE WHEN source = 'ons' AND url IS NULL THEN 'url' END) AS violations
    FROM indicator_catalog)
"""

VALID_ENTRIES = f"SELECT c.* FROM indicator_catalog c JOIN ({CATALOG_VALIDATE}) v USING (entry_id) WHERE v.valid"

CATALOG_LISTING = """
SELECT row_number() OVER (ORDER BY country_start, category_start, entry_id) AS position,
    country, category, indicator, entry_id
FROM (
    SELECT *,
        min(entry_id) OVER (PARTITION BY country) AS country_start,
        min(entry_id) OVER (PARTITION BY country, category) AS category_start
    FROM indicator_catalog)
"""

CATALOG_SELECT = """
SELECT selection_id, count(entry_id) AS entry_count, min(entry_id) AS first_entry_id, max(entry_id) AS last_entry_id
FROM run_selections s
LEFT JOIN indicator_catalog c
    ON (coalesce(s.country, '') = '' OR lower(c.country) = s.country)
    AND (coalesce(s.indicator, '') = '' OR lower(c.indicator) = lower(s.indicator))
    AND (coalesce(len(s.sources), 0) = 0 OR list_contains(s.sources, lower(c.source)))
GROUP BY selection_id
"""

SELECTION_CHECK = """
SELECT selection_id, CASE
    WHEN len(sources) > 0 AND (country != '' OR indicator != '') THEN 'conflicting_filters'
    WHEN coalesce(country, '') = '' AND (indicator != '' OR category != '') THEN 'country_required'
    WHEN country != '' AND NOT EXISTS (FROM indicator_catalog c WHERE c.country = s.country) THEN 'unknown_country'
    WHEN category != ''
        AND NOT EXISTS (FROM indicator_catalog c WHERE c.country = s.country AND c.category = s.category)
        THEN 'unknown_category'
    WHEN indicator != ''
        AND NOT EXISTS (FROM indicator_catalog c WHERE c.country = s.country AND c.indicator = s.indicator)
        THEN 'unknown_indicator'
    ELSE 'ok' END AS verdict
FROM run_selections s
"""

SHARED_INPUT_GROUPS = """
WITH RECURSIVE links AS (
    SELECT a.entry_id AS here, b.entry_id AS there
    FROM indicator_catalog a
    JOIN indicator_catalog b
        ON (a.url = b.url AND a.url != '')
        OR (a.source = b.source AND a.source != '' AND a.code_name = b.code_name AND a.code_name != '')
        OR (a.source = b.source AND a.source != '' AND a.dataset = b.dataset AND a.dataset != ''
            AND a.table_name = b.table_name AND a.table_name != '')
), reach AS (
    SELECT entry_id, entry_id AS reached FROM indicator_catalog
    UNION
    SELECT entry_id, there FROM reach JOIN links ON reached = here
), members AS (
    SELECT entry_id, url, min(reached) AS group_id FROM reach JOIN indicator_catalog USING (entry_id) GROUP BY ALL
)
SELECT entry_id, group_id, count(*) OVER whole AS group_size, count(DISTINCT nullif(url, '')) OVER whole AS url_count
FROM members
WINDOW whole AS (PARTITION BY group_id)
"""
