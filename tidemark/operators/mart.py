"""Build the mart: each observation with the metric configured in its catalog entry.

Lags are based on the calendar rather than row position, so a gap yields a null instead of a wrong comparison. Lagged
values come from a row's *peers*, the rows with the same country, indicator and method, so that history carries over
when a publisher changes a series' code. A *slot* is one period of a peer group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tidemark.functions.calendar import month_number
from tidemark.functions.numbers import pct_change
from tidemark.functions.sql import all_not_null, case_when, exprs, is_in, over, struct
from tidemark.joins import repartition_for_fanout, skew_join
from tidemark.operators.grouping import (
    SERIES_PARTITION_KEY,
    by_group,
    gather,
    join_within_series,
)
from tidemark.operators.ordering import (
    SKEW_THRESHOLD_ROWS,
    find_hot_keys,
    with_global_row_number,
)
from tidemark.schemas import TIEBREAK_COLUMNS, SERIES_KEY, STAGING_KEY
from tidemark.session import materialize_as_table

PEER_KEY = ("country", "indicator", "method")
BASIC_METHODS = ("raw", "mom", "yoy", "net")

# The lags each method uses: in days for wow, in months for the others.
LAGS_BY_METHOD = {
    "net": [1],
    "mom": [1],
    "qoq": [3],
    "yoy": [12],
    "wow": [7],
    "3m_avg": [1, 2],
}

# In the basic mart, a month with more peers than this fans out to tens of thousands of rows.
PEER_SKEW_THRESHOLD = 32
LISTED_PEERS = 1024

PERIOD_SQL = f"IF(method = 'wow', unix_date(date), {month_number('date')})"
_LAGS_SQL = case_when(
    (f"method = '{method}'", f"array({', '.join(map(str, lags))})")
    for method, lags in LAGS_BY_METHOD.items()
)
SLOT_KEY = [*PEER_KEY, "period"]
_STAGING_COLUMNS = ("id", *STAGING_KEY, "indicator", "method", "value")
_OUTPUT_COLUMNS = (
    *_STAGING_COLUMNS,
    "year",
    "category",
    "unit",
    "description",
    "processed",
)

# The slot key columns, ordered for the fastest sort.
_SLOT_SORT_KEY = ("indicator", "country", "method", "period")


def _metric_sql(pct_change_methods: list[str], *extra_cases: tuple[str, str]) -> str:
    return case_when(
        [
            ("method = 'raw'", "CAST(value AS double)"),
            ("method = 'net'", "CAST(value - prev_value AS double)"),
            (is_in("method", pct_change_methods), pct_change("value", "prev_value")),
            *extra_cases,
        ]
    )


# Operands of the extended metric, derived from a row's first (`nearer`) and second (`further`) lagged values.
OPERAND_EXPRS = (
    "IF(method = '3m_avg', NULL, nearer) AS prev_value",
    "value + nearer + further AS three_month_total",
)
EXTENDED_METRIC_SQL = _metric_sql(
    ["mom", "qoq", "yoy", "wow"],
    ("method = '3m_avg'", "CAST(three_month_total AS double) / 3"),
)


def _aggregate_prior_months(staging: DataFrame, agg_expr: str) -> DataFrame:
    """For each slot, aggregate the peer rows from 1 month (`last_month`) and 12 months (`last_year`) earlier."""
    return (
        staging.selectExpr("*", "explode(array(1, 12)) AS distance")
        .groupBy(*PEER_KEY, *exprs(f"{month_number('date')} + distance AS period"))
        .agg(
            *exprs(
                f"{agg_expr} FILTER (WHERE distance = 1) AS last_month",
                f"{agg_expr} FILTER (WHERE distance = 12) AS last_year",
            )
        )
    )


def count_mart_rows(staging: DataFrame) -> DataFrame:
    """Compute each method's `row_count` in `build_mart` from monthly counts, without building the rows."""
    monthly_counts = staging.groupBy(
        *PEER_KEY, *exprs(f"{month_number('date')} AS period")
    ).agg(*exprs("count(*) AS size"))
    return (
        monthly_counts.join(
            _aggregate_prior_months(staging, "count(*)"), SLOT_KEY, "left"
        )
        .groupBy("method")
        .agg(
            *exprs(
                "sum(size * greatest(last_month, 1) * greatest(last_year, 1)) AS row_count"
            )
        )
    )


def split_by_fan_out(df: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """Split into non-skewed and skewed rows, the latter with an estimated peer count in `peers`.

    A row is skewed if its own month or one of its lagged months has many peers.
    """
    slot_hash = f"shiftright(xxhash64({', '.join(PEER_KEY)}), 1) + period"
    hot_keys = find_hot_keys(df, slot_hash, PEER_SKEW_THRESHOLD)
    if hot_keys.isEmpty():
        return df, None
    affected_keys = hot_keys.selectExpr(
        "explode(array(key, key + 1, key + 12)) AS key", "size"
    )
    peer_counts = materialize_as_table(
        affected_keys.groupBy("key").agg(*exprs("max(size) AS peers"))
    )
    keyed = df.selectExpr("*", f"{slot_hash} AS key")
    return keyed.join(peer_counts, "key", "left_anti").drop("key"), keyed.join(
        peer_counts, "key"
    ).drop("key")


def _join_lags_skewed(
    skewed: DataFrame, month_lag: DataFrame, year_lag: DataFrame
) -> DataFrame:
    """Join lagged values as arrays of about `LISTED_PEERS` elements, and repartition before exploding them."""
    slots = materialize_as_table(skewed.select(*SLOT_KEY, "peers").distinct())

    def collect_chunks(lagged: DataFrame, prefix: str) -> DataFrame:
        return (
            skew_join(lagged, slots, SLOT_KEY)
            .groupBy(
                *SLOT_KEY,
                *exprs(
                    f"pmod(hash(peer), peers DIV {LISTED_PEERS} + 1) AS {prefix}_piece"
                ),
            )
            .agg(*exprs(f"collect_list(struct({prefix}_before)) AS {prefix}_list"))
        )

    with_month_lag = skew_join(
        skewed.drop("peers"), collect_chunks(month_lag, "month"), SLOT_KEY, "left"
    )
    return (
        skew_join(
            repartition_for_fanout(with_month_lag, "id", "month_piece"),
            collect_chunks(year_lag, "year"),
            SLOT_KEY,
            "left",
        )
        .transform(repartition_for_fanout, "id", "month_piece", "year_piece")
        .selectExpr("* EXCEPT (month_piece, month_list)", "inline_outer(month_list)")
        .selectExpr("* EXCEPT (year_piece, year_list)", "inline_outer(year_list)")
    )


def _join_lags_in_partition(df: DataFrame) -> DataFrame:
    """Match rows to their lagged values within each partition, using a single shuffle.

    This suits peer groups with no skewed month, whose size is bounded by their date range.
    """
    offsets = f"IF({all_not_null(SLOT_KEY)}, array(0, 1, 12), array(0))"
    return (
        gather(df, PEER_KEY)
        .selectExpr("*", f"explode({offsets}) AS distance")
        .selectExpr("* EXCEPT (period)", "period + distance AS period")
        .groupBy(*_SLOT_SORT_KEY)
        .agg(
            *exprs(
                f"collect_list({struct(name for name in _OUTPUT_COLUMNS if name not in PEER_KEY)}) FILTER (WHERE distance = 0) own",
                "collect_list(struct(value AS month_before)) FILTER (WHERE distance = 1) AS month_list",
                "collect_list(struct(value AS year_before)) FILTER (WHERE distance = 12) AS year_list",
            )
        )
        .selectExpr("* EXCEPT (own)", "inline(own)")
        .selectExpr("* EXCEPT (month_list)", "inline_outer(month_list)")
        .selectExpr("* EXCEPT (year_list)", "inline_outer(year_list)")
    )


def _join_lags_skew_aware(
    df: DataFrame, non_skewed: DataFrame, skewed: DataFrame
) -> DataFrame:
    """Match rows to their lagged values, using joins only for peer groups that have a skewed month."""
    peer_key = f"xxhash64({', '.join(PEER_KEY)}) AS peer_key"
    skewed_groups = materialize_as_table(skewed.selectExpr(peer_key).distinct())

    def filter_by_skewed_groups(rows: DataFrame, how: str = "left_semi") -> DataFrame:
        return (
            rows.selectExpr("*", peer_key)
            .join(skewed_groups, "peer_key", how)
            .drop("peer_key")
        )

    def build_lag(months: int, alias: str) -> DataFrame:
        return filter_by_skewed_groups(df).selectExpr(
            *PEER_KEY, f"period + {months} AS period", f"value AS {alias}", "id AS peer"
        )

    month_lag = build_lag(1, "month_before")
    year_lag = build_lag(12, "year_before")
    # Both joins use the same key, so the wide rows are shuffled only once.
    return (
        filter_by_skewed_groups(non_skewed)
        .join(month_lag.drop("peer"), SLOT_KEY, "left")
        .join(year_lag.drop("peer"), SLOT_KEY, "left")
        .unionByName(_join_lags_skewed(skewed, month_lag, year_lag))
        .unionByName(_join_lags_in_partition(filter_by_skewed_groups(df, "left_anti")))
    )


def build_mart(staging: DataFrame) -> DataFrame:
    """Build the basic mart with level, net, month-on-month and year-on-year metrics.

    A row appears once per combination of its prior-month and prior-year matches, so weekly rows are duplicated.
    Existing dashboards rely on this; `build_extended_mart` has exactly one row per observation.
    """
    prev_value_expr = "CASE WHEN method IN ('net', 'mom') THEN month_before WHEN method = 'yoy' THEN year_before END"
    df = staging.selectExpr(*_OUTPUT_COLUMNS, f"{month_number('date')} AS period")
    non_skewed, skewed = split_by_fan_out(df)
    with_lags = (
        _join_lags_in_partition(df)
        if skewed is None
        else _join_lags_skew_aware(df, non_skewed, skewed)
    )
    return with_lags.selectExpr("*", f"{prev_value_expr} AS prev_value").selectExpr(
        "id",
        "date",
        "year",
        "source",
        "code",
        "indicator",
        "country",
        "category",
        "value",
        "prev_value",
        f"{_metric_sql(['mom', 'yoy'])} AS final_metric",
        "frequency",
        "method",
        "unit",
        "description",
        "processed",
    )


def explode_dependent_slots(df: DataFrame) -> DataFrame:
    """Emit each row once per later `period` that uses it as a lagged value, as that period's `operand` 0 or 1."""
    return df.selectExpr(
        "*", f"posexplode({_LAGS_SQL}) AS (operand, distance)"
    ).selectExpr("*", f"{PERIOD_SQL} + distance AS period")


def explode_own_and_dependent_slots(df: DataFrame) -> DataFrame:
    """Like `explode_dependent_slots`, but also emit each row in its own period as `operand` -1."""
    offsets = f"array(0) || coalesce(IF({all_not_null([*PEER_KEY, 'date'])}, {_LAGS_SQL}, NULL), array())"
    return df.selectExpr("*", f"posexplode({offsets}) AS (place, distance)").selectExpr(
        *df.columns, "place - 1 AS operand", f"{PERIOD_SQL} + distance AS period"
    )


_LAST_PEER_AGGS = [
    f"(max({struct([*TIEBREAK_COLUMNS, 'value'])}) FILTER (WHERE operand = {operand})).value AS {name}"
    for operand, name in enumerate(["nearer", "further"])
]


def _with_operands_in_partition(partitioned: DataFrame) -> DataFrame:
    """Add the `nearer` and `further` lagged values, without a shuffle if the input is partitioned by peer group."""
    return (
        explode_own_and_dependent_slots(partitioned)
        .groupBy(*_SLOT_SORT_KEY)
        .agg(
            *exprs(
                f"collect_list({struct(_STAGING_COLUMNS)}) FILTER (WHERE operand < 0) AS own",
                *_LAST_PEER_AGGS,
            )
        )
        .selectExpr("inline(own)", "nearer", "further")
    )


def _with_operands_by_join(
    staging: DataFrame, slots: DataFrame | None = None
) -> DataFrame:
    """Add the `nearer` and `further` lagged values for peer groups of any size, optionally limited to `slots`."""
    df = staging.selectExpr(*_STAGING_COLUMNS, f"{PERIOD_SQL} AS period")
    lagged = explode_dependent_slots(staging.filter(is_in("method", LAGS_BY_METHOD)))
    if slots is not None:
        df = skew_join(df, slots, SLOT_KEY, "left_semi")
        lagged = skew_join(lagged, slots, SLOT_KEY, "left_semi")
    operands = lagged.groupBy(*SLOT_KEY).agg(*exprs(*_LAST_PEER_AGGS))
    return skew_join(df, operands, SLOT_KEY, "left").drop("period")


def build_extended_mart(
    staging: DataFrame,
    slots: DataFrame | None = None,
    crowded_rows: int = SKEW_THRESHOLD_ROWS,
) -> DataFrame:
    """Build the extended mart: one row per staging row, covering all seven methods, optionally limited to `slots`.

    If a lagged period has several peers, the value comes from the one with the latest date.
    """
    if slots is None:
        df = by_group(
            staging.select(*_STAGING_COLUMNS),
            PEER_KEY,
            _with_operands_in_partition,
            _with_operands_by_join,
            crowded_rows,
        )
    else:
        df = _with_operands_by_join(staging, slots)
    return df.selectExpr("*", *OPERAND_EXPRS).selectExpr(
        *_STAGING_COLUMNS,
        "prev_value",
        f"{EXTENDED_METRIC_SQL} AS final_metric",
        "three_month_total",
    )


def find_peer_series(mart: DataFrame, written_rows: DataFrame) -> DataFrame:
    """Return the `country` and `code` of the series `compute_mart_changes` needs: the written ones and their peers.

    These are the series that share an indicator with a written series, under either its old or its new labels. Only
    three mart columns are scanned, and they compress very well in sorted files.
    """
    label_cols = ["country", "code", "indicator"]
    series_labels = materialize_as_table(
        mart.select(label_cols).union(written_rows.select(label_cols)).distinct()
    )
    affected_indicators = series_labels.join(
        written_rows.select("country", "code").distinct(),
        ["country", "code"],
        "left_semi",
    )
    return series_labels.join(
        affected_indicators, ["country", "indicator"], "left_semi"
    ).select("country", "code")


def _compare_affected_rows(
    mart: DataFrame, staging: DataFrame, written_rows: DataFrame
) -> DataFrame:
    """Return the `old` and `new` version of each row in the periods of `written_rows` and their dependent periods."""
    affected_periods = f"transform(array(0) || coalesce({_LAGS_SQL}, array()), distance -> {PERIOD_SQL} + distance)"
    previous_versions = mart.join(
        written_rows.select(*STAGING_KEY), list(STAGING_KEY), "left_semi"
    )
    changed_keys = previous_versions.select(*PEER_KEY, "date").union(
        written_rows.select(*PEER_KEY, "date")
    )
    slots = materialize_as_table(
        changed_keys.selectExpr(
            *PEER_KEY, f"explode({affected_periods}) AS period"
        ).distinct()
    )

    def as_struct(df: DataFrame, alias: str) -> DataFrame:
        return df.selectExpr("id", f"{struct(mart.columns)} AS {alias}")

    old_rows = skew_join(
        mart.selectExpr("*", f"{PERIOD_SQL} AS period"), slots, SLOT_KEY, "left_semi"
    )
    return as_struct(build_extended_mart(staging, slots), "new").join(
        as_struct(old_rows, "old"), "id", "full"
    )


def _compare_all_rows(mart: DataFrame, staging: DataFrame) -> DataFrame:
    """Return the `old` and `new` version of every row. A row's series never changes, so match within series."""
    combined = mart.selectExpr("*", "false AS is_new").unionByName(
        build_extended_mart(staging).selectExpr(*mart.columns, "true AS is_new")
    )
    version_window = over([*SERIES_PARTITION_KEY, "id"], "is_new")
    return (
        gather(combined, SERIES_PARTITION_KEY)
        .selectExpr(
            "*",
            f"lag({struct(mart.columns)}) {version_window} AS before",
            f"lead(true) {version_window} IS NULL AS is_last",
        )
        .filter("is_last")
        .selectExpr("is_new", "before", f"{struct(mart.columns)} AS own")
        .selectExpr("IF(is_new, own, NULL) AS new", "IF(is_new, before, own) AS old")
    )


def compute_mart_changes(
    mart: DataFrame, staging: DataFrame, written_rows: DataFrame, is_bulk: bool = False
) -> DataFrame:
    """Return the extended mart rows to `insert`, `update` or `delete` after a staging write, with their `old_metric`.

    Only the periods of `written_rows` and their dependent periods are recomputed and compared. A row whose labels
    changed also affects its old peer group, which is looked up in the mart. For bulk writes, selecting those periods
    costs more than a full comparison, so `is_bulk` compares all rows instead and produces the same changes.
    """
    change_type = "CASE WHEN old IS NULL THEN 'insert' WHEN new IS NULL THEN 'delete' ELSE 'update' END AS change"
    # The metric is derived from exact operands stored in the same row, so the comparison needs no tolerance.
    return (
        (
            _compare_all_rows(mart, staging)
            if is_bulk
            else _compare_affected_rows(mart, staging, written_rows)
        )
        .filter("NOT new <=> old")
        .selectExpr(
            "coalesce(new, old) AS written",
            change_type,
            "old.final_metric AS old_metric",
        )
        .select("written.*", "change", "old_metric")
    )


def with_processed_time(mart: DataFrame, staging: DataFrame) -> DataFrame:
    """Return the read view of the extended mart, with the time each row was last written to staging."""
    processed_times = staging.select(*SERIES_KEY, "id", "processed")
    return join_within_series(
        mart.drop("three_month_total"), processed_times, ["id"], keep_unmatched=False
    )


def rank_by_recency(mart: DataFrame) -> DataFrame:
    """Add `position`, the row number by descending date, and `date_rank`, the lowest position with the same date."""
    ordered = with_global_row_number(mart, exprs("-unix_date(date)", "id"), "position")
    ranks = ordered.groupBy("date").agg(*exprs("min(position) AS date_rank"))
    return skew_join(ordered, ranks, "date")
