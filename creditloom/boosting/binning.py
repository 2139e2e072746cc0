"""Quantile binning of features, so that each row takes one byte per feature.

Bin 0 is reserved for missing values. Edges are chosen by rank at full double precision, so bin
assignments are invariant to shifting or scaling a feature. Infinities rank as the extreme values.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa

from creditloom.functions.vectors import as_matrix
from creditloom.operators.feature_table import VECTOR_COL, FeatureTable
from creditloom.runtime import register_pickle_by_value, short_arrow_batches

register_pickle_by_value(__name__)

MISSING_BIN = 0

# Distinct values per feature that are sampled from all rows and kept even if absent from the row
# sample. This preserves the bins of rare flags and mostly null features at any table size.
_NUM_SAMPLED_VALUES = 64

_FLOAT_MAX = np.finfo(float).max

# Tasks process wide rows in chunks of this many values, so memory is reused between chunks.
_CELLS_PER_CHUNK = 2**21

_FEATURES_PER_BATCH = 64

# Number of adjacent features to transpose at a time, sized to fit in the CPU cache.
_FEATURES_PER_STRIPE = 16

# A feature's distinct values and their counts in the row sample.
_ValueCounts = tuple[np.ndarray, np.ndarray]


def get_rows_per_chunk(width: int) -> int:
    """Return the number of rows a task should process at a time, given ``width`` features."""
    return max(1, _CELLS_PER_CHUNK // max(1, width))


def compute_bin_edges(
    table: FeatureTable, n_bins: int, sample_fraction: float = 1.0
) -> list[np.ndarray]:
    """Compute the edges of up to ``n_bins - 1`` equal-frequency bins for each feature.

    Quantiles are computed on ``sample_fraction`` of the rows. Rows and values are sampled by
    hash, so the edges do not depend on the partitioning.
    """
    width = len(table.names)
    sample_expr = f"pmod(xxhash64({VECTOR_COL}), {2**40}) < {round(sample_fraction * 2**40)} AS ranked"
    counts_df = table.frame.selectExpr(VECTOR_COL, sample_expr).mapInArrow(
        partial(_count_values, width), "feature int, values binary, counts binary"
    )
    edges_df = counts_df.groupBy("feature").applyInArrow(
        lambda group: _choose_edges(group, n_bins - 1),
        "feature int, edges array<double>",
    )
    with short_arrow_batches(edges_df.sparkSession, get_rows_per_chunk(width)):
        edges = dict(edges_df.collect())
    return [np.array(edges.get(feature, [])) for feature in range(width)]


def to_bins(values: np.ndarray, edges: Sequence[np.ndarray]) -> np.ndarray:
    """Convert a (rows, features) value matrix to a (features, rows) matrix of bin indices."""
    bins = np.empty(values.shape[::-1], dtype=np.uint8)
    for start in range(0, len(bins), _FEATURES_PER_STRIPE):
        stripe = values[:, start : start + _FEATURES_PER_STRIPE].copy(order="K")
        for feature, column in enumerate(np.ascontiguousarray(stripe.T), start):
            bins[feature] = column_bins(column, edges[feature])
    return bins


def column_bins(column: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Bin one feature by counting the edges below each value; with few edges this beats a search."""
    n_edges_below = (column > edges[:, None]).view(np.uint8).sum(axis=0, dtype=np.uint8)
    return n_edges_below + (column == column)


def _hash_values(values: np.ndarray) -> np.ndarray:
    bits = values.view(np.uint64)
    return (bits ^ bits >> 32) * np.uint64(0x9E3779B97F4A7C15)


def _get_sample_hash_threshold(values: np.ndarray) -> np.uint64:
    """Beside these distinct values, none with a larger hash can be drawn."""
    if len(values) < _NUM_SAMPLED_VALUES:
        return ~np.uint64(0)
    return np.partition(_hash_values(values), _NUM_SAMPLED_VALUES - 1)[
        _NUM_SAMPLED_VALUES - 1
    ]


def _merge_counts(partial_counts: Iterable[_ValueCounts]) -> _ValueCounts:
    """Sum counts by value, keeping values with a nonzero count or one of the smallest hashes."""
    values, counts = map(np.concatenate, zip(*partial_counts))
    distinct, inverse = np.unique(values, return_inverse=True)
    totals = np.bincount(inverse, weights=counts).astype(float)
    keep_mask = (totals > 0) | (
        _hash_values(distinct) <= _get_sample_hash_threshold(distinct)
    )
    return distinct[keep_mask], totals[keep_mask]


def _get_distinct_values(
    rows: np.ndarray, hash_thresholds: np.ndarray | None = None
) -> list[_ValueCounts]:
    """Return each feature's distinct non-missing values and their counts.

    With ``hash_thresholds``, return only values whose hash is within the feature's threshold,
    each with a count of zero.
    """
    sorted_values = np.add(rows.T, 0.0, order="C")
    sorted_values.sort()
    not_nan = sorted_values == sorted_values
    is_first = np.ones(sorted_values.shape, dtype=bool)
    is_first[:, 1:] = (sorted_values[:, 1:] != sorted_values[:, :-1]) & not_nan[:, :-1]
    starts = np.flatnonzero(is_first)
    values, keep_mask = sorted_values.take(starts), not_nan.take(starts)
    if hash_thresholds is None:
        counts = np.diff(starts, append=sorted_values.size)[keep_mask]
    else:
        keep_mask &= _hash_values(values) <= hash_thresholds.take(starts // len(rows))
        counts = np.zeros(np.count_nonzero(keep_mask))
    values, bounds = values[keep_mask], starts[keep_mask].searchsorted(
        np.arange(len(sorted_values) + 1) * len(rows)
    )
    return [
        (values[start:end], counts[start:end])
        for start, end in pairwise(bounds.tolist())
    ]


def _count_values(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Count the distinct values of each feature in a partition.

    New values are buffered until they outnumber the merged ones, which limits re-sorting.
    """
    buffers = [[(np.empty(0), np.empty(0))] for _ in range(width)]
    hash_thresholds = np.full(width, _get_sample_hash_threshold(np.empty(0)))
    remaining_capacity = 0
    for batch in batches:
        rows = as_matrix(batch[VECTOR_COL], width)
        is_sampled = batch["ranked"].to_numpy(zero_copy_only=False)
        for row_mask, thresholds in (is_sampled, None), (~is_sampled, hash_thresholds):
            if row_mask.any():
                for buffer, value_counts in zip(
                    buffers, _get_distinct_values(rows[row_mask], thresholds)
                ):
                    buffer.append(value_counts)
                    remaining_capacity -= 1 + len(value_counts[0])
        if remaining_capacity < 0:
            buffers = [[_merge_counts(buffer)] for buffer in buffers]
            hash_thresholds = np.array(
                [_get_sample_hash_threshold(values) for [(values, _)] in buffers]
            )
            remaining_capacity = 3 * sum(len(values) for [(values, _)] in buffers)
    for features in batched(range(width), _FEATURES_PER_BATCH):
        merged = [_merge_counts(buffers[feature]) for feature in features]
        yield pa.record_batch(
            {
                "feature": np.array(features, dtype=np.int32),
                "values": [values.tobytes() for values, _ in merged],
                "counts": [counts.tobytes() for _, counts in merged],
            }
        )


def _choose_edges(group: pa.Table, n_value_bins: int) -> pa.Table:
    columns = (
        map(np.frombuffer, group[name].to_pylist()) for name in ("values", "counts")
    )
    values, counts = _merge_counts(zip(*columns))
    values = values.clip(-_FLOAT_MAX, _FLOAT_MAX)
    counts = np.maximum(counts, 1)
    midpoints = values[:-1] / 2 + values[1:] / 2
    edges = np.where(midpoints < values[1:], midpoints, values[:-1])
    if len(values) > n_value_bins:
        # Cap counts so a frequent value takes at most one bin, leaving the rest for rare values.
        top_counts = np.sort(counts)[::-1][:n_value_bins]
        tail_counts = counts.sum() - top_counts.cumsum() + top_counts
        cum_counts = np.cumsum(
            np.minimum(counts, (tail_counts / np.arange(n_value_bins, 0, -1)).min())
        )
        targets = cum_counts[-1] * np.arange(1, n_value_bins) / n_value_bins
        edges = edges[
            np.unique(np.minimum(np.searchsorted(cum_counts, targets), len(edges) - 1))
        ]
    return pa.table(
        {
            "feature": group["feature"][:1],
            "edges": pa.array([edges], pa.list_(pa.float64())),
        }
    )
