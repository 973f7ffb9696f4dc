"""Tests for peak NumPy memory usage within a single task."""

import tracemalloc

import numpy as np
import pyarrow as pa

from tidemark.functions.vectors import distinct_months, to_matrix, normalize_rows
from tidemark.operators.patterns import _compute_first_component
from tidemark.operators.similarity import _search_tile


def make_skewed_series(count, value_column, **constants):
    rng = np.random.default_rng(5)
    months = [
        np.arange(0 if i % 100 == 0 else 570, 600, dtype=np.int32) for i in range(count)
    ]
    columns = {"name": [f"{i:05d}" for i in range(count)], "months": months}
    columns[value_column] = [
        rng.normal(size=len(series_months)) + np.sin(series_months)
        for series_months in months
    ]
    series = pa.table(
        columns | {name: [value] * count for name, value in constants.items()}
    )
    return series, to_matrix(series, value_column, distinct_months(series))


def measure_peak_memory(func, series):
    tracemalloc.start()
    try:
        return func(series), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_tile_search_is_exact_and_uses_less_memory_than_dense_matrix():
    tile, dense = make_skewed_series(
        4000, "deviations", is_member=True, asks=True, hashing=1
    )
    actual, peak_bytes = measure_peak_memory(_search_tile, tile)
    cosines = normalize_rows(dense) @ normalize_rows(dense).T
    np.fill_diagonal(cosines, -1)
    assert peak_bytes < dense.nbytes
    assert list(map(int, actual["match"].to_pylist())) == list(cosines.argmax(axis=1))
    assert np.allclose(actual["similarity"].to_numpy(), cosines.max(axis=1))


def test_first_principal_component_is_exact_and_uses_less_memory_than_dense_matrix():
    country_series, dense = make_skewed_series(8000, "scores", country="xa", weight=1.0)
    actual, peak_bytes = measure_peak_memory(_compute_first_component, country_series)
    expected = np.linalg.eigh(dense.T @ dense)[1][:, -1]
    assert peak_bytes < dense.nbytes
    assert np.allclose(
        actual["factor"].to_numpy(), expected * np.sign((dense @ expected).sum())
    )
