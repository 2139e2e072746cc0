"""Downsample each feature to a few weighted values that approximately preserve its ranks.

The exact ranking operators can then run on a fraction of the data. This is about three times
faster than ``approx_percentile``, which sorts all exploded rows once there are over 128 groups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from creditloom.functions.vectors import as_matrix
from creditloom.operators.feature_table import VECTOR_COL, FeatureTable
from creditloom.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

# Downsampling changes the empirical CDF by at most 1 / MAX_BINS_PER_BATCH at any threshold.
MAX_BINS_PER_BATCH = 256


def downsample_feature_values(
    table: FeatureTable, label: str, finite_only: bool = False
) -> DataFrame:
    """Return weighted samples with ``position``, integer ``label``, ``value`` and weight ``n``.

    Within each batch, the sorted values of each feature and label are split into equal-frequency
    bins, each represented by its middle value. The minimum and maximum get their own bins, so
    the extremes and counts stay exact. The error bound is on rank, so it is unaffected by ties
    and outliers.
    """
    n_features = len(table.names)

    def downsample_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = as_matrix(batch[VECTOR_COL], n_features)
            labels = batch["label"].to_numpy()
            if finite_only:
                values = np.where(np.isinf(values), np.nan, values)
            for label_value in np.unique(labels):
                bins = _compute_bin_midpoints(values[labels == label_value])
                yield pa.record_batch(
                    {"label": np.full(len(bins["n"]), label_value), **bins}
                )

    labelled_df = table.frame.selectExpr(f"int({label}) AS label", VECTOR_COL)
    return labelled_df.mapInArrow(
        downsample_batches, "label int, position int, value double, n bigint"
    )


def _compute_bin_midpoints(values: np.ndarray) -> dict[str, np.ndarray]:
    sorted_values = np.sort(np.ascontiguousarray(values.T))
    n_valid = (~np.isnan(sorted_values)).sum(axis=1, keepdims=True)
    uniform_edges = n_valid * np.arange(MAX_BINS_PER_BATCH + 1) // MAX_BINS_PER_BATCH
    bin_edges = np.sort(
        np.hstack([uniform_edges, np.minimum(n_valid, 1), np.maximum(n_valid - 1, 0)])
    )
    bin_sizes = np.diff(bin_edges)
    nonempty_bins = feature_indices, _ = np.nonzero(bin_sizes)
    return {
        "position": (feature_indices + 1).astype(np.int32),
        "value": sorted_values[
            feature_indices, bin_edges[nonempty_bins] + bin_sizes[nonempty_bins] // 2
        ],
        "n": bin_sizes[nonempty_bins],
    }
