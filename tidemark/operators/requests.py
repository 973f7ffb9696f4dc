"""Build requests to the JSON publishers from catalog entries. Request plans never include API keys."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from tidemark.functions.sql import case_when, is_in, quoted
from tidemark.operators.catalog import filter_valid_entries
from tidemark.schemas import API_SOURCES

# The publishers' public endpoints.
ENDPOINTS = {
    "bls": "https://api.bls.gov/publicAPI/v2/timeseries/data/",
    "fred": "https://api.stlouisfed.org/fred/series/observations",
    "bea": "https://apps.bea.gov/api/data",
}


def _build_request_params(today: date) -> dict[str, dict[str, str]]:
    """Return request parameter names and SQL values, keyed by the condition under which they apply to an entry."""
    years_sql = f"IF(start_year <= {today.year}, array_join(sequence(start_year, {today.year}), ','), '')"
    return {
        "source = 'bls'": {
            "seriesid": "code_name",
            "startyear": "start_year",
            "endyear": str(today.year),
        },
        "source = 'fred'": {
            "series_id": "code_name",
            "observation_start": "format_string('%d-%02d-01', start_year, start_month)",
            "observation_end": quoted(today.isoformat()),
            "sort_order": "'desc'",
            "file_type": "'json'",
        },
        "source = 'bea'": {
            "method": "'GetData'",
            "Frequency": "freq",
            "ResultFormat": "'JSON'",
            "Year": years_sql,
        },
        "source = 'bea' AND dataset = 'ITA'": {
            "DataSetName": "dataset",
            "AreaOrCountry": "'AllCountries'",
            "Indicator": "code_name",
        },
        "source = 'bea' AND dataset = 'NIPA'": {
            "DataSetName": "dataset",
            "TableName": "table_name",
            "LineNumber": "line_number",
        },
    }


def filter_api_entries(catalog: DataFrame) -> DataFrame:
    """Return the valid catalog entries of the JSON publishers."""
    return filter_valid_entries(catalog.filter(is_in("source", API_SOURCES)))


def plan_requests(catalog: DataFrame, today: date) -> DataFrame:
    """Build one request per valid API entry, from its start date to `today`. Null parameters are omitted."""
    param_entries_sql = ", ".join(
        f"named_struct('name', '{name}', 'value', IF({condition}, CAST({value} AS string), NULL))"
        for condition, parameters in _build_request_params(today).items()
        for name, value in parameters.items()
    )
    return filter_api_entries(catalog).selectExpr(
        "entry_id",
        "source",
        f"DATE'{today.isoformat()}' AS run_date",
        "IF(source = 'bls', 'POST', 'GET') AS http_method",
        case_when(
            (f"source = '{source}'", quoted(url)) for source, url in ENDPOINTS.items()
        )
        + " AS endpoint",
        f"map_from_entries(filter(array({param_entries_sql}), pair -> pair.value IS NOT NULL)) AS params",
    )


def render_requests(requests: DataFrame) -> DataFrame:
    """Add the request `url`, with a query string for GET, and the JSON `body` for POST."""
    query_string_sql = "array_join(transform(map_entries(params), pair -> pair.key || '=' || url_encode(pair.value)), '&')"
    body_sql = """to_json(named_struct(
        'seriesid', array(params['seriesid']),
        'startyear', CAST(params['startyear'] AS int),
        'endyear', CAST(params['endyear'] AS int)))"""
    return requests.selectExpr(
        "*",
        f"IF(http_method = 'GET', endpoint || '?' || {query_string_sql}, endpoint) AS url",
        f"IF(http_method = 'POST', {body_sql}, NULL) AS body",
    )
