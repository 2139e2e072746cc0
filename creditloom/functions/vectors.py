"""Helpers for feature vectors in Arrow batches."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from creditloom.runtime import register_pickle_by_value

register_pickle_by_value(__name__)


def as_matrix(vectors: pa.ListArray, width: int) -> np.ndarray:
    """Convert equal-length arrays to a matrix with one row per array; nulls become NaN."""
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), width)
