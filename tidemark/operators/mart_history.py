"""Point-in-time history of the extended mart, as validity intervals.

The mart isn't rebuilt for each timestamp. A row can change only when its own value or one of its lagged values does,
so those changes are propagated to the affected rows and each row's timeline is processed in a single pass.

All dependencies stay within a country and indicator, so a non-skewed group is shuffled once and processed within its
partition. Skewed groups go through the same steps using joins and per-day processing.
"""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from tidemark.functions.calendar import timestamp_literal
from tidemark.functions.sql import CUMULATIVE_FRAME, all_not_null, exprs, over, struct
from tidemark.joins import skew_join
from tidemark.operators.grouping import SERIES_PARTITION_KEY, by_group
from tidemark.operators.mart import (
    EXTENDED_METRIC_SQL,
    OPERAND_EXPRS,
    PERIOD_SQL,
    SLOT_KEY,
    explode_dependent_slots,
    explode_own_and_dependent_slots,
)
from tidemark.operators.ordering import (
    SKEW_THRESHOLD_ROWS,
    first_per_key,
    compute_running_max,
)
from tidemark.operators.realtime import (
    filter_series_rows,
    build_validity_intervals,
    build_intervals_in_partition,
)
from tidemark.schemas import PER_INDICATOR_KEY
from tidemark.session import materialize_as_table

_KEY = list(PER_INDICATOR_KEY)
_MIN_TIMESTAMP = timestamp_literal(datetime.min)
_SORT_KEY = [*SERIES_PARTITION_KEY, "indicator", "date"]
_OPERAND_SOURCE_STRUCT = struct(
    ["date", "source", "code", "frequency", "processed", "value"]
)
_FACT_COLUMNS = ["own", "first_operand", "second_operand"]


def _build_value_versions(sightings: DataFrame, crowded_rows: int) -> DataFrame:
    """Return each `version` of each observation's value, with its `processed` time and first-written method."""
    initial_rows = first_per_key(sightings.filter("is_given"), _KEY, "seq DESC")
    writes = sightings.filter("NOT is_given").union(initial_rows)
    writes = writes.selectExpr(
        *_KEY, "processed", "seq", "method", "struct(value) AS value"
    )
    first_methods = writes.groupBy(_KEY).agg(
        *exprs("min_by(method, struct(processed, seq)) AS method")
    )
    return skew_join(
        build_validity_intervals(writes.drop("method"), _KEY, crowded_rows),
        first_methods,
        _KEY,
    ).selectExpr(*_KEY, "method", "version", "valid_from AS processed", "value.value")


def _compute_operand_changes(versions: DataFrame) -> DataFrame:
    """Return the time and new value of every change to each period's operands.

    Observations are never deleted, so at any time an operand is the latest value of the highest-sorting peer so far.
    """
    candidates = explode_dependent_slots(versions).selectExpr(
        "*", f"{_OPERAND_SOURCE_STRUCT} AS supplier"
    )
    return (
        compute_running_max(
            candidates, [*SLOT_KEY, "operand"], "processed", ["supplier"]
        )
        .filter("supplier.processed = processed")
        .selectExpr(
            *SLOT_KEY, "operand", "struct(processed, supplier.value) AS supplied"
        )
    )


def _states(timeline: DataFrame) -> DataFrame:
    """Pack each row's state at each timestamp into a `value` struct, using its latest `_FACT_COLUMNS`."""
    operands = timeline.selectExpr(
        "*",
        "own.value",
        "first_operand.value AS nearer",
        "second_operand.value AS further",
    )
    return operands.selectExpr(
        *_KEY,
        "processed",
        "0 AS seq",
        f"{struct(['method', 'value', *OPERAND_EXPRS])} AS value",
    )


def _build_history_skewed(sightings: DataFrame, crowded_rows: int) -> DataFrame:
    versions = materialize_as_table(_build_value_versions(sightings, crowded_rows))
    first_versions = versions.filter("version = 1").selectExpr(
        *_KEY, "method", "processed", f"{PERIOD_SQL} AS period"
    )
    operand_events = skew_join(
        first_versions, _compute_operand_changes(versions), SLOT_KEY
    ).selectExpr(
        *_KEY,
        "method",
        "greatest(processed, supplied.processed) AS processed",
        "IF(operand = 0, supplied, NULL) AS first_operand",
        "IF(operand = 1, supplied, NULL) AS second_operand",
    )
    value_events = versions.selectExpr(
        *_KEY, "method", "processed", "struct(processed, value) AS own"
    )
    timeline = compute_running_max(
        value_events.unionByName(materialize_as_table(operand_events), True),
        [*_KEY, "method"],
        "processed",
        _FACT_COLUMNS,
    )
    return build_validity_intervals(
        materialize_as_table(_states(timeline)), _KEY, crowded_rows
    )


def _build_value_versions_in_partition(partitioned: DataFrame) -> DataFrame:
    """Compute the same result as `_build_value_versions` with a single sort."""
    window_spec = (_SORT_KEY, "processed, seq")
    writes = (
        partitioned.selectExpr(
            "*",
            f"is_given AND lead(is_given, 1, false) {over(*window_spec)} AS is_superseded",
        )
        .filter("NOT is_superseded")
        .selectExpr(
            "* EXCEPT (method)",
            f"first(method) {over(*window_spec, CUMULATIVE_FRAME)} AS method",
        )
        .selectExpr(*_KEY, "processed", "seq", "struct(method, value) AS value")
    )
    return build_intervals_in_partition(writes, _SORT_KEY).selectExpr(
        *_KEY, "version", "valid_from AS processed", "value.*"
    )


def _build_history_in_partition(partitioned: DataFrame) -> DataFrame:
    is_operand_source = f"max({_OPERAND_SOURCE_STRUCT}) {over([*SLOT_KEY, 'operand'], 'processed')} <=> {_OPERAND_SOURCE_STRUCT}"
    change_event = "struct(processed, value, operand)"
    cumulative_window = over(_SORT_KEY, "processed", CUMULATIVE_FRAME)
    latest_facts = (
        f"max(IF(event.operand = {operand}, event, NULL)) {cumulative_window} AS {fact}"
        for operand, fact in enumerate(_FACT_COLUMNS, -1)
    )
    timeline = (
        explode_own_and_dependent_slots(_build_value_versions_in_partition(partitioned))
        .selectExpr("*", f"{is_operand_source} AS leads")
        .filter("operand < 0 OR leads")
        .selectExpr(
            "*",
            f"collect_list(IF(operand < 0, NULL, {change_event})) {over(SLOT_KEY)} AS supplied",
        )
        .filter("operand < 0")
        .selectExpr(
            "*",
            f"explode(array({change_event}) || IF(version = 1, supplied, array())) AS event",
        )
        .selectExpr(
            *_KEY,
            "method",
            "greatest(processed, event.processed) AS processed",
            "event",
        )
        .selectExpr(
            *_KEY,
            "method",
            "processed",
            *latest_facts,
            f"lead(processed) {over(_SORT_KEY, 'processed')} AS next",
        )
        .filter("NOT processed <=> next")
    )
    return build_intervals_in_partition(_states(timeline), _SORT_KEY)


def mart_history(
    staging: DataFrame, loads: DataFrame, crowded_rows: int = SKEW_THRESHOLD_ROWS
) -> DataFrame:
    """Return one row per observation, indicator and maximal interval with an unchanged value and metric operands.

    Staging rows form the initial state. Load rows take effect at their `processed` time, regardless of arrival time.
    `valid_from` is inclusive and null for the initial state; `valid_to` is exclusive and null for the last `version`.
    """
    records = (
        filter_series_rows(loads)
        .selectExpr(*_KEY, "method", "processed", "seq", "value", "false AS is_given")
        .union(
            staging.selectExpr(*_KEY, "method", _MIN_TIMESTAMP, "id", "value", "true")
        )
        .filter(all_not_null(_KEY))
    )
    skewed_transform = partial(_build_history_skewed, crowded_rows=crowded_rows)
    return (
        by_group(
            records,
            ["country", "indicator"],
            _build_history_in_partition,
            skewed_transform,
            crowded_rows,
        )
        .selectExpr(
            *_KEY,
            "version",
            f"nullif(valid_from, {_MIN_TIMESTAMP}) AS valid_from",
            "valid_to",
            "value.*",
        )
        .selectExpr(
            "* EXCEPT (three_month_total)", f"{EXTENDED_METRIC_SQL} AS final_metric"
        )
    )


def filter_valid_at(history: DataFrame, as_of: datetime) -> DataFrame:
    """Return a point-in-time snapshot of the mart: the rows whose validity interval contains `as_of`."""
    as_of_sql = timestamp_literal(as_of)
    return history.filter(
        f"(valid_from IS NULL OR valid_from <= {as_of_sql}) AND (valid_to IS NULL OR valid_to > {as_of_sql})"
    )
