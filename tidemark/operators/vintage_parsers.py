"""Build parsers from plain Python functions that read a single vintage, plus a few ready-to-register parsers."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, udtf

from tidemark.functions.sql import struct
from tidemark.operators.payloads import (
    BLS_MONTHLY,
    FRED_SERIES,
    TRANSFORM_OUTPUT_TYPES,
    Transform,
)
from tidemark.sources.envelopes import METADATA_COLUMNS

_BLS_MARKERS = BLS_MONTHLY.markers
_FRED_MARKERS = FRED_SERIES.markers


class Observation(NamedTuple):
    """A date or ISO date string, a number or numeric string (None if missing), and (code, text) footnote pairs."""

    date: object
    value: object
    footnotes: Sequence[tuple[str | None, str | None]] = ()


PayloadReader = Callable[[dict, Mapping[str, str | None]], Iterable[tuple]]


def _text(value: object) -> str | None:
    return None if value is None else str(value).encode(errors="replace").decode()


def make_vintage_parser(read: PayloadReader) -> Transform:
    """Build a parser from a function that maps one decoded body and its labels to `Observation`s or plain tuples.

    The function runs as a UDTF in a lateral join. If it raises, even after yielding some observations, that vintage
    produces none and records the error as its `failure`. Other vintages are unaffected.
    """

    class ObservationsUDTF:
        def eval(self, body: str, labels: str) -> Iterator[tuple]:
            try:
                observations = read(
                    json.loads(body, parse_float=Decimal),
                    dict.fromkeys(METADATA_COLUMNS) | json.loads(labels),
                )
                rows = [
                    (
                        pos,
                        _text(date),
                        _text(value),
                        [(_text(code), _text(text)) for code, text in footnotes or ()],
                        None,
                    )
                    for pos, (date, value, footnotes) in enumerate(
                        Observation(*observation) for observation in observations
                    )
                ]
            except Exception as error:
                rows = [
                    (
                        None,
                        None,
                        None,
                        None,
                        _text(f"raised: {type(error).__name__}: {error}"),
                    )
                ]
            yield from rows

    def transform(vintages: DataFrame) -> DataFrame:
        parse_udtf = udtf(
            ObservationsUDTF,
            returnType=", ".join(
                f"{name} {dtype}" for name, dtype in TRANSFORM_OUTPUT_TYPES.items()
            ),
        )
        labels = struct(name for name in METADATA_COLUMNS if name in vintages.columns)
        payloads = vintages.selectExpr("id", "body", f"to_json({labels}) AS labels")
        return payloads.lateralJoin(
            parse_udtf(col("body").outer(), col("labels").outer())
        ).select("id", *TRANSFORM_OUTPUT_TYPES)

    return transform


def _normalize_number_text(text: str) -> str:
    return text.replace(",", "").replace("\N{MINUS SIGN}", "-")


def _extract_fred_observations(
    body: dict, normalize_value: Callable[[str], str] = str
) -> Iterator[Observation]:
    for point in body["observations"]:
        value = normalize_value(point["value"])
        yield Observation(point["date"], None if value in _FRED_MARKERS else value)


def _extract_bls_observations(
    body: dict,
    parse_month: Callable[[str], str | None],
    normalize_value: Callable[[str], str] = str,
) -> Iterator[Observation]:
    for point in (
        point for series in body["Results"]["series"] for point in series["data"]
    ):
        if (month := parse_month(point["period"])) is not None:
            value = normalize_value(point["value"])
            footnotes = [
                (note.get("code"), note.get("text")) for note in point["footnotes"]
            ]
            yield Observation(
                f"{point['year']}-{month}-01",
                None if value in _BLS_MARKERS else value,
                footnotes,
            )


def _parse_month_number(period: str) -> str | None:
    return period[1:] if period.startswith("M") else None


@make_vintage_parser
def read_fred_series(body: dict, labels: Mapping) -> Iterator[Observation]:
    """Parse a FRED series of any frequency, keeping the dates as published."""
    return _extract_fred_observations(body)


@make_vintage_parser
def read_bls_monthly(body: dict, labels: Mapping) -> Iterator[Observation]:
    """Parse the monthly observations of every series in a BLS response body."""
    return _extract_bls_observations(body, _parse_month_number)


@make_vintage_parser
def read_bls_annual_averages(body: dict, labels: Mapping) -> Iterator[Observation]:
    """Parse the annual averages that BLS publishes as period M13, dating them 1 January."""
    return _extract_bls_observations(
        body, lambda period: "01" if period == "M13" else None
    )


@make_vintage_parser
def read_fred_series_lenient(body: dict, labels: Mapping) -> Iterator[Observation]:
    """Like `read_fred_series`, but also accept thousands separators and the Unicode minus sign."""
    return _extract_fred_observations(body, _normalize_number_text)


@make_vintage_parser
def read_bls_monthly_lenient(body: dict, labels: Mapping) -> Iterator[Observation]:
    """Like `read_bls_monthly`, but parse numbers as `read_fred_series_lenient` does and reject multi-series bodies."""
    if len(body["Results"]["series"]) > 1:
        raise ValueError("several series in one body")
    return _extract_bls_observations(body, _parse_month_number, _normalize_number_text)
