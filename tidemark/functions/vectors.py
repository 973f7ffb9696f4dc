"""Helpers that represent series as rows of a NumPy matrix, for linear algebra on executors."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def to_matrix(
    series: pa.Table | pa.RecordBatch,
    value_col: str,
    months: np.ndarray,
    absent: float = 0.0,
) -> np.ndarray:
    """Pivot `value_col` into a series-by-month matrix, filling gaps with `absent`. `months` must be sorted."""
    row_idx = np.repeat(
        np.arange(len(series)), pc.list_value_length(series["months"]).to_numpy()
    )
    col_idx = np.searchsorted(months, pc.list_flatten(series["months"]).to_numpy())
    matrix = np.full((len(series), len(months)), absent)
    matrix[row_idx, col_idx] = pc.list_flatten(series[value_col]).to_numpy()
    return matrix


def distinct_months(series: pa.Table | pa.RecordBatch) -> np.ndarray:
    """Return the sorted distinct month numbers across all series."""
    return np.unique(pc.list_flatten(series["months"]).to_numpy())


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """Scale each row to unit L2 norm, leaving all-zero rows unchanged."""
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix / np.where(norms > 0, norms, 1.0)
