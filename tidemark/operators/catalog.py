"""Validate and list the indicator catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tidemark.functions.sql import exprs, is_null_or_not_in
from tidemark.joins import skew_join
from tidemark.operators.components import connected_components
from tidemark.operators.ordering import with_global_row_number
from tidemark.operators.rejects import to_quarantine_records
from tidemark.schemas import FREQUENCIES, METHODS, SOURCES
from tidemark.session import materialize

# Maps each setting to a SQL predicate that is true when the setting is invalid.
VALIDATION_RULES = {
    "source": is_null_or_not_in("source", SOURCES),
    "calc": is_null_or_not_in("calc", METHODS),
    "freq": is_null_or_not_in("freq", FREQUENCIES),
    "description": "description IS NULL",
    "code_name": "source IN ('bls', 'ons') AND coalesce(code_name, '') = ''",
    "start_year": "source IN ('bls', 'fred', 'bea') AND coalesce(start_year, 0) = 0",
    "start_month": "source = 'fred' AND start_month IS NULL",
    "dataset": "source = 'bea' AND dataset IS NULL",
    "url": "source = 'ons' AND url IS NULL",
}

VIOLATIONS_SQL = (
    "concat_ws(',', "
    + ", ".join(
        f"IF({rule}, '{name}', NULL)" for name, rule in VALIDATION_RULES.items()
    )
    + ")"
)


def validate_catalog(catalog: DataFrame) -> DataFrame:
    """Add a `valid` flag and a `violations` column with a comma-separated list of invalid settings."""
    return catalog.selectExpr(
        "*", f"{VIOLATIONS_SQL} = '' AS valid", f"{VIOLATIONS_SQL} AS violations"
    )


def filter_valid_entries(catalog: DataFrame) -> DataFrame:
    """Return the entries that pass all validation rules."""
    return catalog.filter(f"{VIOLATIONS_SQL} = ''")


def quarantine_invalid_entries(catalog: DataFrame) -> DataFrame:
    """Return quarantine records for entries that fail validation and so can't be fetched."""
    return to_quarantine_records(
        catalog.filter(f"{VIOLATIONS_SQL} != ''"), "catalog", VIOLATIONS_SQL, ["*"]
    )


def list_indicators(catalog: DataFrame) -> DataFrame:
    """Assign each entry a `position`, sorting by country, category and entry, each in order of first declaration."""
    categories = catalog.groupBy("country", "category").agg(
        *exprs("min(entry_id) AS category_start")
    )
    countries = categories.groupBy("country").agg(
        *exprs("min(category_start) AS country_start")
    )
    entries = catalog.select("entry_id", "country", "category", "indicator")
    with_sort_keys = skew_join(
        entries, categories.join(countries, "country"), ["country", "category"]
    )
    numbered = with_global_row_number(
        with_sort_keys, ["country_start", "category_start", "entry_id"], "position"
    )
    return numbered.select("position", "country", "category", "indicator", "entry_id")


def group_by_shared_inputs(catalog: DataFrame) -> DataFrame:
    """Group entries that are linked, directly or transitively, by a shared URL, series code or source table."""
    inputs = catalog.selectExpr(
        "entry_id",
        """explode(filter(
            array(array(url), array(source, code_name), array(source, dataset, table_name)),
            parts -> forall(parts, part -> part != ''))) AS input""",
    )
    # Link each entry to the first entry with the same input, which connects them all with one edge per entry.
    first_entries = inputs.groupBy("input").agg(*exprs("min(entry_id) AS first_user"))
    edges = skew_join(inputs, first_entries, "input").selectExpr(
        "entry_id AS a", "first_user AS b"
    )
    components = connected_components(edges).withColumnRenamed("node", "entry_id")
    members = materialize(
        catalog.join(components, "entry_id", "left").selectExpr(
            "entry_id",
            "coalesce(component, entry_id) AS group_id",
            "nullif(url, '') AS url",
        )
    )
    group_stats = members.groupBy("group_id").agg(
        *exprs("count(*) AS group_size", "count(DISTINCT url) AS url_count")
    )
    return skew_join(members, group_stats, "group_id").select(
        "entry_id", "group_id", "group_size", "url_count"
    )
