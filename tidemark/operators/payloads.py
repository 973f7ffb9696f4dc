"""Validate stored JSON payloads and flatten them into points, handling all publishers in one pass on the JVM."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import DataFrame

from tidemark.functions import periods
from tidemark.functions.documents import (
    INTEGER_CHECK,
    OPTIONAL_STRING_CHECK,
    STRING_CHECK,
    Shape,
    find_invalid_field,
    shape_to_spark_type,
)
from tidemark.functions.footnotes import (
    NULL_FOOTNOTES,
    format_footnotes,
    normalize_footnotes,
)
from tidemark.functions.sql import case_when, exprs, is_in, quoted
from tidemark.joins import skew_join
from tidemark.operators.points import IS_PARSED, IS_REJECTED, parse_points
from tidemark.session import configure_session


def point(
    period: str, value: str, series_code: str = "NULL", notes: str | None = None
) -> str:
    """Build the SQL struct for one element of `Publisher.points`. `notes` is an array of (code, text) footnotes."""
    return f"""named_struct(
        'raw_period', {period}, 'raw_value', {value}, 'series_code', CAST({series_code} AS string),
        'notes', {normalize_footnotes(notes) if notes else NULL_FOOTNOTES})"""


@dataclass(frozen=True)
class Publisher:
    """A publisher's response schema (`shape`) and the SQL expression that extracts `points` from a response `body`."""

    shape: Shape
    points: str


@dataclass(frozen=True)
class Parser:
    """Declarative parsing rules for one publisher at one frequency.

    `date` and `keep` are SQL expressions over the fields of `point` and the vintage's metadata columns. `markers`
    are the placeholders for a missing value. `requires` names a metadata column that must be non-null for the
    vintage to be valid.
    """

    date: str
    markers: tuple[str, ...] = ()
    keep: str = "true"
    requires: str | None = None


# A parser may also be a function. It receives the valid vintages of its route, each with its `id`, metadata columns and
# JSON `body`, and returns `id` plus the columns in `TRANSFORM_OUTPUT_TYPES`, of which the last two are optional. A null
# value is treated as missing. A `failure` rejects the whole vintage; an exception raised by Spark aborts the run.
Transform = Callable[[DataFrame], DataFrame]
TRANSFORM_OUTPUT_TYPES = {
    "pos": "int",
    "date": "string",
    "value": "string",
    "footnotes": "array<struct<code: string, text: string>>",
    "failure": "string",
}


@dataclass(frozen=True)
class ParserRegistry:
    """The supported publishers, and the parser for each (source, freq) route."""

    publishers: Mapping[str, Publisher]
    routes: Mapping[tuple[str, str], Parser | Transform]

    def register(
        self,
        source: str,
        freq: str,
        parser: Parser | Transform,
        publisher: Publisher | None = None,
    ) -> ParserRegistry:
        """Return a copy with `parser` registered for (source, freq), replacing any existing parser.

        A `Parser` requires a known `publisher`. For a function it is optional: without one there is no schema to
        validate against, so the function receives every body on its route.
        """
        publishers = (
            {**self.publishers, source: publisher} if publisher else self.publishers
        )
        if isinstance(parser, Parser) and source not in publishers:
            raise ValueError(f"Describe the bodies of {source!r} with a Publisher")
        return ParserRegistry(publishers, {**self.routes, (source, freq): parser})

    def only(self, *route_keys: tuple[str, str]) -> ParserRegistry:
        """Return a copy restricted to the given (source, freq) routes."""
        publishers = {
            source: self.publishers[source]
            for source, _ in route_keys
            if source in self.publishers
        }
        return replace(
            self,
            publishers=publishers,
            routes={key: self.routes[key] for key in route_keys},
        )


_BLS_POINT_SCHEMA = {
    "year": STRING_CHECK,
    "period": STRING_CHECK,
    "periodName": STRING_CHECK,
    "latest": OPTIONAL_STRING_CHECK,
    "value": STRING_CHECK,
    "footnotes": [{"code": OPTIONAL_STRING_CHECK, "text": OPTIONAL_STRING_CHECK}],
}
_BEA_POINT_SCHEMA = {
    "SeriesCode": OPTIONAL_STRING_CHECK,
    "TimePeriod": STRING_CHECK,
    "DataValue": STRING_CHECK,
    "NoteRef": OPTIONAL_STRING_CHECK,
}
_BEA_NOTE_SCHEMA = {"NoteRef": OPTIONAL_STRING_CHECK, "NoteText": OPTIONAL_STRING_CHECK}

# BLS periods are formatted as `2024/M02`. A valid year has no slash, so the first slash is always the delimiter.
_BLS_PERIOD_SQL = "replace(item.year, '/', '?') || '/' || item.period"
_BLS_POINT_SQL = point(
    _BLS_PERIOD_SQL, "item.value", "series.seriesID", "item.footnotes"
)

BLS = Publisher(
    shape={
        "status": STRING_CHECK,
        "responseTime": INTEGER_CHECK,
        "message": [STRING_CHECK],
        "Results": {
            "series": [{"seriesID": STRING_CHECK, "data": [_BLS_POINT_SCHEMA]}]
        },
    },
    points=f"flatten(transform(body.Results.series, series -> transform(series.data, item -> {_BLS_POINT_SQL})))",
)
FRED = Publisher(
    shape={"observations": [{"date": STRING_CHECK, "value": STRING_CHECK}]},
    points=f"transform(body.observations, item -> {point('item.date', 'item.value')})",
)
BEA = Publisher(
    shape={
        "BEAAPI": {
            "Results": {"Data": [_BEA_POINT_SCHEMA], "Notes": [_BEA_NOTE_SCHEMA]}
        }
    },
    points="transform(body.BEAAPI.Results.Data, item -> "
    + point("item.TimePeriod", "item.DataValue", "item.SeriesCode")
    + ")",
)

# Each publisher uses its own missing-value markers.
BLS_MONTHLY = Parser(
    date=periods.parse_numeric_month("regexp_replace(raw_period, '^(.{4})/', '$1')"),
    markers=("-", "N/A", "NA", ""),
    keep="raw_period RLIKE '^[^/]*/M'",
)
FRED_SERIES = Parser(
    date=periods.parse_iso_date("raw_period"), markers=("-", "N/A", "NA", ".", " ")
)
BEA_MONTHLY = Parser(
    date=periods.parse_numeric_month("raw_period"),
    markers=("-", "N/A", "", " "),
    keep="series_code = code_name AND length(raw_period) = length(replace(raw_period, 'M')) + 1",
    requires="code_name",
)
BEA_QUARTERLY = Parser(
    date=periods.parse_quarter_last_month("raw_period"),
    markers=("-", "N/A", "NA", "", " "),
)

DEFAULT_PARSERS = ParserRegistry(
    publishers={"bls": BLS, "fred": FRED, "bea": BEA},
    routes={
        ("bls", "monthly"): BLS_MONTHLY,
        ("fred", "monthly"): FRED_SERIES,
        ("fred", "weekly"): FRED_SERIES,
        ("bea", "M"): BEA_MONTHLY,
        ("bea", "QSA"): BEA_QUARTERLY,
    },
)


def _matches_route(source: str, freq: str) -> str:
    return f"(source = {quoted(source)} AND freq = {quoted(freq)})"


def has_parser(parsers: ParserRegistry) -> str:
    """Build a SQL predicate that is true when a vintage's source and frequency have a registered parser."""
    return (
        "("
        + " OR ".join(["false", *(_matches_route(*key) for key in parsers.routes)])
        + ") IS TRUE"
    )


def decode_payloads(
    vintages_df: DataFrame,
    parsers: ParserRegistry = DEFAULT_PARSERS,
    with_points: bool = True,
) -> DataFrame:
    """Replace `payload` with `fault` (a field that violates the publisher's schema) and a valid body's `points`."""
    configure_session(vintages_df.sparkSession)
    decode_cases = []
    for source, publisher in parsers.publishers.items():
        variant_schema = quoted(shape_to_spark_type(publisher.shape, "variant"))
        typed_body = f"try_variant_get(try_parse_json(payload), '$.source_data', {variant_schema})"
        string_body = f"CAST(typed AS {shape_to_spark_type(publisher.shape, 'string')})"
        points_expr = (
            f"transform(array({string_body}), body -> {publisher.points})[0]"
            if with_points
            else "NULL"
        )
        invalid_field = find_invalid_field("typed", publisher.shape, "source_data")
        # Mapping over a one-element array binds the parsed body to a name, so that it is parsed only once.
        decode_expr = f"transform(array({typed_body}), typed -> named_struct('fault', {invalid_field}, 'points', {points_expr}))"
        decode_cases.append((f"source = {quoted(source)}", decode_expr))
    null_points = (
        f"IF(false, array({point('string(NULL)', 'string(NULL)')}), NULL)"
        if with_points
        else "NULL"
    )
    unknown_source_expr = (
        f"array(named_struct('fault', 'meta.source', 'points', {null_points}))"
    )
    return vintages_df.selectExpr(
        "* EXCEPT (payload)", f"inline({case_when(decode_cases, unknown_source_expr)})"
    )


def parse_payloads(
    vintages_df: DataFrame, parsers: ParserRegistry = DEFAULT_PARSERS
) -> DataFrame:
    """Parse API vintages into points. A failed vintage's `failure` is `unrouted` or `invalid: <field>`."""
    declarative_parsers = parsers.only(
        *(key for key, parser in parsers.routes.items() if isinstance(parser, Parser))
    )
    transform_parsers = parsers.only(
        *(key for key in parsers.routes if key not in declarative_parsers.routes)
    )
    transformed_dfs = (
        _parse_with_transform(
            vintages_df.filter(_matches_route(*key)), transform_parsers.only(key)
        )
        for key in transform_parsers.routes
    )
    return reduce(
        DataFrame.union,
        transformed_dfs,
        _parse_declarative(
            vintages_df.filter(f"NOT {has_parser(transform_parsers)}"),
            declarative_parsers,
        ),
    )


def _parse_with_transform(vintages_df: DataFrame, parsers: ParserRegistry) -> DataFrame:
    """Parse one route with its transform function. Bodies that violate the publisher's schema are not passed to it."""
    (transform_fn,), metadata_cols = parsers.routes.values(), [
        name for name in vintages_df.columns if name != "payload"
    ]
    validated_df = vintages_df.selectExpr(
        "*", "get_json_object(payload, '$.source_data') AS body"
    )
    validated_df = (
        decode_payloads(validated_df, parsers, False)
        if parsers.publishers
        else validated_df.selectExpr("*", "NULL AS fault")
    )
    transformed_df = (
        validated_df.filter("fault IS NULL")
        .select(*metadata_cols, "body")
        .transform(transform_fn)
    )
    missing_cols = {"footnotes", "failure"} - set(transformed_df.columns)
    cast_exprs = (
        f"CAST({'NULL' if name in missing_cols else name} AS {dtype}) AS {name}"
        for name, dtype in TRANSFORM_OUTPUT_TYPES.items()
    )
    point_expr = point("date", "value", notes="footnotes")
    by_vintage_df = (
        transformed_df.selectExpr("id", *cast_exprs)
        .groupBy("id")
        .agg(
            *exprs(
                "min(failure) AS failure",
                f"collect_list(struct(pos, {point_expr} AS point)) AS points",
            )
        )
    )
    raw_points_df = (
        validated_df.select(*metadata_cols, "fault")
        .join(by_vintage_df, "id", "left")
        .selectExpr(
            *metadata_cols,
            "coalesce('invalid: ' || fault, failure) AS failure",
            "inline_outer(IF(failure IS NULL, points, NULL))",
        )
        .selectExpr("* EXCEPT (point)", "point.*")
    )
    return parse_points(
        raw_points_df,
        metadata_cols,
        periods.parse_iso_date("raw_period"),
        [("raw_value IS NULL", "missing")],
        "notes",
    )


def _parse_declarative(vintages_df: DataFrame, parsers: ParserRegistry) -> DataFrame:
    routes = [(_matches_route(*key), parser) for key, parser in parsers.routes.items()]
    failure_expr = case_when(
        [
            (f"NOT {has_parser(parsers)}", "'unrouted'"),
            ("fault IS NOT NULL", "'invalid: ' || fault"),
            *(
                (
                    f"{condition} AND {parser.requires} IS NULL",
                    f"'invalid: meta.{parser.requires}'",
                )
                for condition, parser in routes
                if parser.requires
            ),
        ]
    )
    status_rules = [
        (
            f"({case_when((condition, parser.keep) for condition, parser in routes)}) IS NOT TRUE",
            "filtered",
        ),
        (
            case_when(
                [
                    (condition, is_in("raw_value", parser.markers))
                    for condition, parser in routes
                ],
                "false",
            ),
            "missing",
        ),
    ]
    raw_points_df = (
        decode_payloads(vintages_df, parsers)
        .selectExpr("*", f"{failure_expr} AS failure")
        .selectExpr(
            "* EXCEPT (points)",
            "posexplode_outer(IF(failure IS NULL, points, NULL)) AS (pos, point)",
        )
        .selectExpr("* EXCEPT (point)", "point.*")
    )
    metadata_cols = [name for name in vintages_df.columns if name != "payload"]
    return parse_points(
        raw_points_df,
        metadata_cols,
        case_when((condition, parser.date) for condition, parser in routes),
        status_rules,
        "notes",
    )


def summarize_payloads(points_df: DataFrame) -> DataFrame:
    """Count each vintage's points by status, and list the missing-value `markers` that it used."""
    return (
        points_df.groupBy("id", "failure")
        .agg(
            *exprs(
                "count(status) AS received",
                "count_if(status = 'filtered') AS filtered",
                "count_if(status = 'missing') AS missing",
                f"count_if({IS_PARSED}) AS parsed",
                f"count_if({IS_REJECTED}) AS rejected",
                "sort_array(collect_set(IF(status = 'missing', raw_value, NULL))) AS markers",
            )
        )
        .selectExpr(
            "id AS raw_id",
            "coalesce(substring_index(failure, ':', 1), 'ok') AS status",
            "* EXCEPT (id, failure)",
        )
    )


def compare_points(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Diff two parses of the same vintages by `raw_id` and date, using the last point when a date is duplicated.

    The `verdict` is `failed` if the new parse failed for the whole vintage. Otherwise it is `added`, `dropped`,
    `changed` or `same`, based on value and footnotes.
    """

    def select_observations(points_df: DataFrame, is_new: bool) -> DataFrame:
        observation_expr = f"struct(pos, value, {format_footnotes('footnotes')} AS footnotes) AS figure"
        return points_df.filter(IS_PARSED).selectExpr(
            "id", "date", observation_expr, f"{is_new} AS is_new"
        )

    verdict_expr = case_when(
        [
            ("failed", "'failed'"),
            ("old IS NULL", "'added'"),
            ("new IS NULL", "'dropped'"),
            ("old.value = new.value AND old.footnotes <=> new.footnotes", "'same'"),
        ],
        "'changed'",
    )
    return (
        select_observations(old_df, False)
        .union(select_observations(new_df, True))
        .groupBy("id", "date")
        .agg(
            *exprs(
                "max(figure) FILTER (WHERE NOT is_new) AS old",
                "max(figure) FILTER (WHERE is_new) AS new",
            )
        )
        .transform(
            skew_join,
            new_df.filter("failure IS NOT NULL").selectExpr("id", "true AS failed"),
            "id",
            "left",
        )
        .selectExpr(
            "id AS raw_id",
            "date",
            f"{verdict_expr} AS verdict",
            "old.value AS old_value",
            "new.value AS new_value",
            "old.footnotes AS old_footnotes",
            "new.footnotes AS new_footnotes",
        )
    )
