"""Tests for estimators and models, checked against brute-force NumPy references or held-out accuracy."""

import math
from collections import defaultdict
from datetime import timedelta

import numpy as np
import pytest

from tests.compare import to_tuples, assert_same_rows, assert_same_table, open_duckdb
from tests.made_up import (
    create_df,
    month,
    make_monthly_series,
    make_staging_row,
    utc,
    write_tables,
)
from tests.plain import compute_monthly_changes, query_records
from tidemark.operators.forecasting import predict_upward_revisions
from tidemark.operators.nowcast import nowcast_quarters
from tidemark.operators.patterns import (
    cluster_profiles,
    extract_common_factors,
    compute_seasonal_profiles,
)
from tidemark.operators.similarity import find_nearest_series
from tidemark.queries import analytics, realtime, realtime_sql
from tidemark.schemas import OBSERVATION_KEY, SERIES_KEY
from tidemark.sources.tables import read_table


def key(row):
    return tuple(row[name] for name in SERIES_KEY)


def get_eligible_changes(folder):
    changes = compute_monthly_changes(open_duckdb(folder))
    return {
        series_key: series
        for series_key, series in changes.items()
        if len(series) >= 24 and len(set(series.values())) > 1
    }


def build_centred_matrix(series_list):
    months = sorted({day for series in series_list for day in series})
    means = [np.mean(list(series.values())) for series in series_list]
    return months, np.array(
        [
            [series.get(day, mean) - mean for day in months]
            for series, mean in zip(series_list, means)
        ]
    )


def test_trend_matches_penalised_least_squares_solution(spark, folder):
    rows_by_id = {
        row.id: row for row in analytics.trend_cycle_filter(spark, folder).collect()
    }
    series_sql = """SELECT frequency, list(id ORDER BY date) AS ids, list(value::DOUBLE ORDER BY date) AS levels
        FROM staging_indicators WHERE value IS NOT NULL AND frequency IN ('monthly', 'M', 'quarterly', 'QSA')
        GROUP BY source, code, country, frequency HAVING count(*) >= 12"""
    for row in query_records(open_duckdb(folder), series_sql):
        levels = np.array(row["levels"])
        penalty = 129600 if row["frequency"] in ("monthly", "M") else 1600
        second_diff = np.diff(np.eye(len(levels)), 2, axis=0)
        trend = np.linalg.solve(
            np.eye(len(levels)) + penalty * second_diff.T @ second_diff, levels
        )
        actual = np.array([rows_by_id.pop(row_id)[-2:] for row_id in row["ids"]])
        np.testing.assert_allclose(
            actual,
            np.c_[trend, levels - trend],
            rtol=0,
            atol=1e-8 * np.abs(levels).max(),
        )
    assert not rows_by_id


@pytest.mark.parametrize("series_per_shard", [8192, 1])
def test_common_factor_is_the_first_principal_component(
    spark, folder, series_per_shard
):
    actual = extract_common_factors(
        read_table(spark, folder, "staging_indicators"),
        series_per_shard=series_per_shard,
    ).collect()
    by_country, expected = defaultdict(list), []
    for series_key, series in get_eligible_changes(folder).items():
        by_country[series_key[2]].append(series)
    for country, series_list in by_country.items():
        if len(series_list) >= 3:
            months, matrix = build_centred_matrix(series_list)
            matrix /= np.array(
                [np.std(list(series.values())) for series in series_list]
            )[:, None]
            eigenvalues, eigenvectors = np.linalg.eigh(matrix.T @ matrix)
            # When the loadings sum to zero, either sign satisfies the sign convention.
            actual_factor = np.array(
                [row.factor for row in sorted(actual) if row.country == country]
            )
            assert (matrix @ actual_factor).sum() > -1e-9
            factor = eigenvectors[:, -1] * np.sign(eigenvectors[:, -1] @ actual_factor)
            variance_share = eigenvalues[-1] / sum(map(len, series_list))
            expected += [
                (country, day, value, len(series_list), variance_share)
                for day, value in zip(months, factor)
            ]
    assert expected
    assert_same_rows(actual, expected, tolerance=1e-7)


def assert_neighbour_accuracy(matches, folder):
    changes = get_eligible_changes(folder)
    _, matrix = build_centred_matrix(list(changes.values()))
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    cosines = matrix @ matrix.T - 9 * np.eye(len(matrix))
    index_by_key = {series_key: n for n, series_key in enumerate(changes)}
    assert sorted(row[:4] for row in matches) == sorted(changes)
    assert all(
        row.similarity
        == pytest.approx(
            cosines[index_by_key[row[:4]], index_by_key[row[4:8]]], abs=1e-9
        )
        for row in matches
    )
    assert (
        np.mean(
            [
                row.similarity >= cosines[index_by_key[row[:4]]].max() - 0.05
                for row in matches
            ]
        )
        >= 0.9
    )


def test_approximate_neighbours_are_near_optimal(spark, folder):
    assert_neighbour_accuracy(
        analytics.similar_series_search(spark, folder).collect(), folder
    )


def test_neighbour_accuracy_on_random_walks_with_duplicates(spark, tmp_path):
    walks = np.random.default_rng(2).normal(size=(1200, 30)).cumsum(axis=1)
    walks[800:] = walks[0]
    rows = [
        row
        for n, walk in enumerate(walks)
        for row in make_monthly_series(walk, code=f"S{n}")
    ]
    folder = write_tables(
        tmp_path,
        staging_indicators=rows
        + make_monthly_series(walks[1], start=-200, code="ALONE"),
    )
    assert_neighbour_accuracy(
        find_nearest_series(
            read_table(spark, folder, "staging_indicators"), tile_size=200
        ).collect(),
        folder,
    )


def test_compared_fraction_decreases_as_series_count_grows(spark):
    def compared_fraction(n_series):
        noise_df = spark.range(n_series * 26).selectExpr(
            "id",
            "'fred' AS source",
            "string(id DIV 26) AS code",
            "'xa' AS country",
            "'M' AS frequency",
            "add_months(DATE'2020-01-01', int(id % 26)) AS date",
            "CAST(pmod(hash(id), 1000) AS decimal(20,4)) AS value",
        )
        return (
            find_nearest_series(noise_df).selectExpr("avg(compared)").first()[0]
            / n_series
        )

    assert (
        compared_fraction(400)
        > 1.3 * compared_fraction(2500)
        > 1.3**2 * compared_fraction(15_000)
    )


def test_anticorrelated_pair_matches_and_single_series_has_no_match(spark):
    rising = [n * n for n in range(26)]
    base_rows = make_monthly_series(rising) + make_monthly_series(
        range(40), code="STRAIGHT"
    )
    assert find_nearest_series(
        create_df(spark, "staging_indicators", base_rows)
    ).isEmpty()
    matches_df = find_nearest_series(
        create_df(
            spark,
            "staging_indicators",
            base_rows + make_monthly_series([-n for n in rising], code="DOWN"),
        )
    )
    assert_same_rows(
        matches_df.select("code", "match_code", "similarity").collect(),
        [("TEA", "DOWN", -1), ("DOWN", "TEA", -1)],
    )


def test_seasonal_clusters_are_a_good_local_optimum(spark, data_dir, duck):
    profiles = {}
    for series_key, series in compute_monthly_changes(duck).items():
        changes_by_month = [
            [change for day, change in series.items() if day.month == month_number]
            for month_number in range(1, 13)
        ]
        if (
            min(map(len, changes_by_month)) >= 2
            and np.ptp(
                means := np.array([np.mean(changes) for changes in changes_by_month])
            )
            > 1e-12
        ):
            profiles[series_key] = (means - means.mean()) / np.linalg.norm(
                means - means.mean()
            )
    actual = analytics.seasonal_shape_clusters(spark, data_dir).collect()
    assert sorted(map(key, actual)) == sorted(profiles)
    points = np.array([profiles[key(row)] for row in actual])
    labels = np.array([row.cluster for row in actual])
    assert set(labels) == set(range(6))
    distances = np.stack(
        [
            np.linalg.norm(points - points[labels == n].mean(axis=0), axis=1)
            for n in range(6)
        ],
        axis=1,
    )
    assigned_distances = distances[np.arange(len(points)), labels]
    np.testing.assert_allclose(
        [row.distance for row in actual], assigned_distances, atol=1e-9
    )
    assert np.mean(assigned_distances <= distances.min(axis=1) + 1e-6) >= 0.99
    assert (assigned_distances**2).sum() <= 0.7 * (
        (points - points.mean(axis=0)) ** 2
    ).sum()


def test_clustering_handles_fewer_distinct_profiles_than_clusters(spark):
    rows = [
        row
        for n in range(4)
        for row in make_monthly_series(
            [(m % 12 == n % 2) * (n + 1) for m in range(40)], code=f"S{n}"
        )
    ]
    rows += make_monthly_series([m / 10 for m in range(41)], code="STRAIGHT")
    actual = sorted(
        cluster_profiles(
            compute_seasonal_profiles(create_df(spark, "staging_indicators", rows)),
            restarts=1,
        ).collect()
    )
    assert [row.code for row in actual] == ["S0", "S1", "S2", "S3"]
    assert (
        actual[0].cluster != actual[1].cluster
        and max(row.distance for row in actual) < 1e-9
    )


def assert_backtest_matches_reference(spark, folder):
    def compute_forecast_errors(values, alpha):
        level, errors = values[0], []
        for value in values[1:]:
            errors.append(value - level)
            level += alpha * errors[-1]
        return np.array(errors)

    series_sql = f"""SELECT source, code, country, frequency, list(first_value::DOUBLE ORDER BY date) AS published
        FROM ({realtime_sql.FIRST_AND_LAST_VALUES}) GROUP BY ALL HAVING count(*) >= 18"""
    expected = []
    for row in query_records(open_duckdb(folder), series_sql):
        losses = {
            tenths
            / 10: (
                compute_forecast_errors(row["published"], tenths / 10)[:-6] ** 2
            ).sum()
            for tenths in range(1, 11)
        }
        alpha = min(
            a
            for a, loss in losses.items()
            if math.isclose(loss, min(losses.values()), rel_tol=1e-9, abs_tol=1e-9)
        )
        errors_by_model = compute_forecast_errors(row["published"], alpha), np.diff(
            row["published"]
        )
        expected.append(
            (
                *key(row),
                alpha,
                *(np.abs(errors[-6:]).mean() for errors in errors_by_model),
            )
        )
    assert_same_rows(
        realtime.realtime_forecast_backtest(spark, folder).collect(), expected
    )
    return {row[1]: row[4] for row in expected}


def test_smoothing_backtest_matches_recursive_reference(spark, data_dir):
    assert assert_backtest_matches_reference(spark, data_dir)


def test_smoothing_backtest_picks_lowest_alpha_on_ties_and_ignores_revisions(
    spark, tmp_path
):
    published = make_monthly_series([5] * 18, code="FLAT") + make_monthly_series(
        range(20), code="RISING"
    )
    revised = make_monthly_series(
        [0, 99] * 10, code="RISING", processed=utc(2025, 1, 1)
    )
    ineligible = make_monthly_series(range(17), code="SHORT") + make_monthly_series(
        range(30), code=None
    )
    folder = write_tables(tmp_path, staging_loads=revised + published + ineligible)
    assert assert_backtest_matches_reference(spark, folder) == {
        "FLAT": 0.1,
        "RISING": 1.0,
    }


def test_revision_quantiles_are_within_one_percent_rank_error(spark, folder):
    exact = {
        (row["source"], row["category"]): row["sizes"]
        for row in query_records(
            open_duckdb(folder), realtime_sql.SORTED_REVISION_SIZES
        )
    }
    for row in realtime.approx_revision_quantiles(spark, folder).collect():
        sizes = exact.pop((row.source, row.category))
        assert row.revised == len(sizes)
        for quantile, estimate in zip((0.5, 0.9, 0.99), row[-3:]):
            low = max(math.floor((quantile - 0.01) * len(sizes)), 1)
            high = min(math.ceil((quantile + 0.01) * len(sizes)), len(sizes))
            assert (
                sizes[low - 1] * (1 - 1e-12)
                <= estimate
                <= sizes[high - 1] * (1 + 1e-12)
            )
    assert not exact


def test_redundancy_estimates_are_within_five_percent(spark, folder):
    exact = {
        row[:2]: row[2:]
        for row in open_duckdb(folder)
        .sql(realtime_sql.EXACT_LOAD_REDUNDANCY)
        .fetchall()
    }
    for row in realtime.approx_load_redundancy(spark, folder).collect():
        row_count, *distinct_counts = exact.pop(row[:2])
        assert row.row_count == row_count and list(row[3:]) == pytest.approx(
            distinct_counts, rel=0.05, abs=2
        )
    assert not exact


def test_revision_model_beats_constant_baseline_without_leakage(spark, data_dir, duck):
    predictions = realtime.revision_direction_model(spark, data_dir).toArrow()
    outcomes_sql = f"""SELECT {", ".join(OBSERVATION_KEY)}, last_value > first_value FROM ({realtime_sql.FIRST_AND_LAST_VALUES})
        WHERE first_seen >= TIMESTAMPTZ '2025-01-01 00:00:00+00'"""
    assert_same_rows(
        to_tuples(predictions.drop_columns("probability")),
        duck.sql(outcomes_sql).fetchall(),
    )
    raised = predictions["raised"].to_numpy().astype(float)
    probability = predictions["probability"].to_numpy()
    assert ((probability >= 0) & (probability <= 1)).all()
    assert np.mean((probability - raised) ** 2) <= 0.8 * raised.var()

    after_cutoff = "processed >= TIMESTAMP'2025-01-01 00:00:00Z'"
    perturbed_df = read_table(spark, data_dir, "staging_loads").selectExpr(
        "* EXCEPT (value)", f"IF({after_cutoff}, -value, value) AS value"
    )
    perturbed_predictions = predict_upward_revisions(
        perturbed_df.repartition(5), realtime.TRAINING_CUTOFF
    ).toArrow()
    assert_same_table(
        perturbed_predictions.drop_columns("raised"),
        predictions.drop_columns("raised"),
        tolerance=0,
    )


def test_revision_model_distinguishes_series_and_handles_unseen_series(spark):
    rows = []
    for code, revision, start in [
        ("UP", 1, 48),
        ("DOWN", -1, 48),
        ("NEW", 0, 62),
        (None, 1, 48),
    ]:
        for month_index in range(start, 64):
            first_seen = utc(*month(month_index + 1).timetuple()[:3])
            rows += [
                make_staging_row(month(month_index), 7, code=code, processed=first_seen)
            ] * 2
            rows += [
                make_staging_row(
                    month(month_index),
                    7 + revision,
                    code=code,
                    processed=first_seen + timedelta(days=20),
                )
            ]
    predictions = predict_upward_revisions(
        create_df(spark, "staging_loads", rows), realtime.TRAINING_CUTOFF
    ).collect()
    probabilities = {row.code: row.probability for row in predictions}
    assert (
        set(probabilities) == {"UP", "DOWN", "NEW"}
        and probabilities["DOWN"]
        < 0.2
        < probabilities["NEW"]
        < 0.8
        < probabilities["UP"]
    )


def assert_valid_paths(rows):
    """Assert that each nowcast path starts at step 0, is chronological and changes by each release's impact; return the paths."""
    paths = defaultdict(list)
    for row in sorted(rows, key=lambda row: row.step):
        paths[key(row), row.base_date].append(row)
    for path in paths.values():
        assert [row.step for row in path] == list(range(len(path))) and math.isfinite(
            path[0].nowcast
        )
        for previous, current in zip(path, path[1:]):
            assert current.figures > 0 and (
                previous.as_of is None or previous.as_of <= current.as_of
            )
            assert current.nowcast == pytest.approx(previous.nowcast + current.impact)
    return list(paths.values())


def test_nowcast_updates_are_additive_and_ignore_later_loads(spark, folder):
    full_df = realtime.mixed_frequency_nowcast(spark, folder)
    assert assert_valid_paths(full_df.collect())
    cutoff = "TIMESTAMP'2025-02-10 00:00:00Z'"
    early_loads_df = read_table(spark, folder, "staging_loads").filter(
        f"processed < {cutoff}"
    )
    early_df = nowcast_quarters(
        read_table(spark, folder, "staging_indicators"), early_loads_df
    )
    assert_same_table(
        early_df.drop("actual").toArrow(),
        full_df.filter(f"(as_of >= {cutoff}) IS NOT TRUE").drop("actual").toArrow(),
    )


@pytest.mark.parametrize(
    "first_loaded", [2023, 2014], ids=["with history", "from loads alone"]
)
def test_nowcast_converges_on_target_driven_by_monthly_indicators(spark, first_loaded):
    rng = np.random.default_rng(8)
    activity = rng.normal(size=144)
    rows = []
    for series_index in range(4):
        levels = (activity + 0.3 * rng.normal(size=144)).cumsum()
        rows += [
            (
                n + 1,
                5 + series_index,
                make_staging_row(month(n - 72), level, code=f"M{series_index}"),
            )
            for n, level in enumerate(levels)
        ]
    gdp = (
        1 + 2 * activity.reshape(-1, 3).sum(axis=1) + 0.3 * rng.normal(size=48)
    ).cumsum()
    rows += [
        (
            3 * n + 4,
            20,
            make_staging_row(
                month(3 * n - 72), level, code="GDP", frequency="quarterly"
            ),
        )
        for n, level in enumerate(gdp)
    ]
    published = [
        {**row, "processed": utc(*month(n - 72).timetuple()[:3]) + timedelta(days=day)}
        for n, day, row in rows
    ]
    history_df = create_df(
        spark,
        "staging_indicators",
        [row for row in published if row["date"].year < first_loaded],
    )
    loads_df = create_df(
        spark,
        "staging_loads",
        [row for row in published if row["date"].year >= first_loaded],
    )
    paths = [
        path
        for path in assert_valid_paths(nowcast_quarters(history_df, loads_df).collect())
        if path[0].actual is not None
    ]
    paths = [path for path in paths if path[0].quarter.year >= 2023]
    drift_mae = np.mean(
        [abs(gdp[n] - gdp[n - 1] - np.diff(gdp[:n]).mean()) for n in range(36, 48)]
    )
    initial_mae, final_mae = (
        np.mean([abs(path[step].nowcast - float(path[step].actual)) for path in paths])
        for step in (0, -1)
    )
    assert (
        len(paths) == 12
        and final_mae < 0.5 * initial_mae
        and final_mae < 0.5 * drift_mae
    )
