"""Distributed training data and the Spark jobs that gradient boosting runs on it.

As in MLlib, rows are cached as an RDD of NumPy blocks: training makes hundreds of passes, and
an RDD pass needs no query planning and supports tree aggregation. Transferring data between
the JVM and Python costs more per pass than the computation does, so blocks are cached as small
records and partial sums are sent as downcast integers.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import partial
from itertools import groupby, islice

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame

from creditloom.boosting.binning import get_rows_per_chunk, to_bins
from creditloom.boosting.blocks import (
    GRADIENT_STEP,
    TrainingBlock,
    HistogramRequest,
    compute_auc,
    histograms,
    in_bundled_blocks,
    compute_margin_counts,
    compute_rank_stats,
    sum_by_margin,
    with_trees,
)
from creditloom.boosting.bundles import FeatureBundles
from creditloom.boosting.rounds import AucScores
from creditloom.boosting.trees import Tree
from creditloom.functions.vectors import as_matrix
from creditloom.functions.workers import freeze_gc_objects
from creditloom.operators.feature_table import VECTOR_COL
from creditloom.runtime import register_pickle_by_value, short_arrow_batches

register_pickle_by_value(__name__)

# Each task returns fixed-size histograms, so it must scan this many rows to justify the overhead.
MIN_ROWS_PER_TASK = 2500
MAX_PARTITION_BYTES = 256 * 2**20

# Each pass applies pending trees on the fly. Cached margins are rewritten after this many trees.
TREES_PER_UPDATE = 8

# Checkpointing truncates the lineage, which limits recomputation after an executor is lost.
UPDATES_PER_CHECKPOINT = 16

# Number of task results merged at each node of the tree reduction.
REDUCE_FAN_IN = 32

# Target number of rows per range when margins are range-partitioned for ranking.
ROWS_PER_RANGE = 2_000_000

# Downcast integers, plus the indices and exact values of those that overflow the smaller dtype.
_CompressedArray = tuple[np.ndarray, np.ndarray, np.ndarray]


def estimate_binned_bytes(n_rows: int, n_features: int, n_fits: int) -> int:
    """Estimate total block size: per row, a byte per feature and a margin and split flag per fit."""
    return n_rows * (n_features + 9 * n_fits)


def build_binned_blocks(
    frame: DataFrame, n_rows: int, edges: Sequence[np.ndarray], priors: Sequence[float]
) -> RDD:
    """Convert a materialized DataFrame into an RDD of binned training blocks.

    Each row must have a feature vector, a ``label`` and one ``held_out`` flag per fit. The
    partition count is kept low, since each partition returns its own histograms, but high
    enough to use the available cores.
    """
    n_cores = frame.sparkSession.sparkContext.defaultParallelism
    parallelism = min(n_cores, math.ceil(n_rows / MIN_ROWS_PER_TASK))
    n_bytes = estimate_binned_bytes(n_rows, len(edges), len(priors))
    n_partitions = max(1, parallelism, math.ceil(n_bytes / MAX_PARTITION_BYTES))
    can_coalesce = frame.rdd.getNumPartitions() >= n_partitions
    partitioned_df = (
        frame.coalesce(n_partitions)
        if can_coalesce
        else frame.repartition(n_partitions)
    )
    packed_df = partitioned_df.mapInArrow(
        partial(_pack_blocks, edges, priors), "block binary"
    )
    with short_arrow_batches(frame.sparkSession, get_rows_per_chunk(len(edges))):
        return packed_df.rdd.map(lambda row: TrainingBlock(*pickle.loads(row.block)))


class DistributedTrainingData:
    """``TrainingData`` cached on the executors. Only fixed-size aggregates reach the driver."""

    is_remote = True

    def __init__(self, blocks: RDD, n_rows: int) -> None:
        self._n_ranges = math.ceil(n_rows / ROWS_PER_RANGE)
        self._cached: dict[RDD, RDD] = {}
        self._current = self._evaluated = self._cache(
            blocks.mapPartitions(in_bundled_blocks)
        )
        self._pending: dict[int, list[Tree]] = {}
        self._n_updates = 0

    def histograms(self, requests: Mapping[int, HistogramRequest]) -> list[np.ndarray]:
        depth = max(
            1, math.ceil(math.log(self._current.getNumPartitions(), REDUCE_FAN_IN))
        )
        partial_sums = self._current.mapPartitions(
            partial(_compute_partition_histograms, self._pending, requests)
        )
        sums = (
            _decompress_array(partial_sums.treeReduce(_add_compressed, depth))
            * GRADIENT_STEP
        ).view(complex)
        self._release(keep=(self._current, self._evaluated))
        shapes = [
            (len(request.leaves), len(request.features), request.n_bins)
            for request in requests.values()
        ]
        sums_by_fit = np.split(sums, np.cumsum([math.prod(shape) for shape in shapes]))
        return [fit_sums.reshape(shape) for fit_sums, shape in zip(sums_by_fit, shapes)]

    def add_trees(self, trees: Mapping[int, Tree]) -> None:
        for fit_id, tree in trees.items():
            self._pending.setdefault(fit_id, []).append(tree)
        if max(map(len, self._pending.values())) >= TREES_PER_UPDATE:
            self._update_margins()

    def new_aucs(
        self, trees: Mapping[int, Sequence[Tree]], sides: Sequence[bool]
    ) -> AucScores:
        """Compute AUCs by pre-aggregating margins per partition and shuffling them as arrays by range."""
        boundaries = {}
        if self._n_ranges > 1:
            compute_boundaries = partial(
                _compute_range_boundaries, trees, sides, self._n_ranges
            )
            boundaries = self._evaluated.mapPartitions(compute_boundaries).first()
        range_counts = self._evaluated.mapPartitions(
            partial(_split_counts_by_range, trees, sides, boundaries)
        )
        range_stats = sorted(
            range_counts.groupByKey().mapValues(_compute_range_rank_stats).collect()
        )
        self._update_margins()
        self._evaluated = self._current
        return {
            key: compute_auc(
                *compute_rank_stats(*map(np.array, zip(*(stats for _, stats in group))))
            )
            for key, group in groupby(range_stats, key=lambda entry: entry[0][0])
        }

    def close(self) -> None:
        """Unpersist all cached blocks."""
        self._release(keep=())

    def _update_margins(self) -> None:
        """Apply the pending trees to the margins. The next pass materializes the new cache."""
        if self._pending:
            self._current = self._cache(
                self._current.map(partial(with_trees, trees=self._pending))
            )
            self._pending, self._n_updates = {}, self._n_updates + 1
            if self._n_updates % UPDATES_PER_CHECKPOINT == 0:
                self._cached[self._current].checkpoint()

    def _cache(self, blocks: RDD) -> RDD:
        """Persist blocks as records the JVM can pass on without copying; return an RDD that reads them."""
        records = blocks.flatMap(_serialize_block).persist(
            StorageLevel.MEMORY_AND_DISK_DESER
        )
        cached_blocks = records.mapPartitions(_deserialize_blocks)
        self._cached[cached_blocks] = records
        return cached_blocks

    def _release(self, keep: Sequence[RDD]) -> None:
        for stale_rdd in [rdd for rdd in self._cached if rdd not in keep]:
            self._cached.pop(stale_rdd).unpersist()


def _pack_blocks(
    edges: Sequence[np.ndarray],
    priors: Sequence[float],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        block = TrainingBlock(
            bins=to_bins(as_matrix(batch[VECTOR_COL], len(edges)), edges),
            labels=batch["label"].to_numpy().astype(np.int8),
            held_out=as_matrix(batch["held_out"], len(priors)).T.copy(),
            margins=np.repeat(np.array(priors)[:, None], batch.num_rows, axis=1),
        )
        yield pa.record_batch(
            {"block": pa.array([pickle.dumps(tuple(block))], pa.binary())}
        )


def _serialize_block(block: TrainingBlock) -> Iterator[tuple | np.ndarray]:
    """Yield a header record for the block, then one record per row set and per part."""
    bins, *other_fields = block
    yield (bins.places, bins.commonest, bins.shape), len(bins.row_sets), len(
        bins.parts
    ), other_fields
    yield from bins.row_sets
    yield from bins.parts


def _deserialize_blocks(
    records: Iterable[tuple | np.ndarray],
) -> Iterator[TrainingBlock]:
    records = iter(records)
    for layout, n_row_sets, n_parts, other_fields in records:
        row_sets = list(islice(records, n_row_sets))
        parts = list(islice(records, n_parts))
        yield TrainingBlock(FeatureBundles(*layout, row_sets, parts), *other_fields)


def _compute_partition_histograms(
    pending: Mapping[int, Sequence[Tree]],
    requests: Mapping[int, HistogramRequest],
    blocks: Iterable[TrainingBlock],
) -> Iterator[_CompressedArray]:
    """Yield a partition's requested histograms, concatenated and in units of ``GRADIENT_STEP``."""
    freeze_gc_objects()
    total = None
    for block in blocks:
        block = with_trees(block, pending)
        sums = np.concatenate(
            [histograms(block, *entry).ravel() for entry in requests.items()]
        )
        total = sums if total is None else total + sums
    if total is not None:
        yield _compress_array((total.view(float) / GRADIENT_STEP).astype(np.int64))


def _compress_array(values: np.ndarray) -> _CompressedArray:
    downcast = values.astype(np.int32)
    overflow_indices = np.flatnonzero(downcast != values)
    return downcast, overflow_indices, values[overflow_indices]


def _decompress_array(compressed: _CompressedArray) -> np.ndarray:
    downcast, overflow_indices, overflow_values = compressed
    values = downcast.astype(np.int64)
    values[overflow_indices] = overflow_values
    return values


def _add_compressed(
    left: _CompressedArray, right: _CompressedArray
) -> _CompressedArray:
    """Add two compressed arrays. The sum stays int64, as most are merged again before transfer."""
    total = _decompress_array(right)
    empty = np.empty(0, dtype=np.intp)
    downcast, overflow_indices, overflow_values = left
    total += downcast
    total[overflow_indices] += overflow_values - downcast[overflow_indices]
    return total, empty, empty


def _compute_range_boundaries(
    trees: Mapping[int, Sequence[Tree]],
    sides: Sequence[bool],
    n: int,
    blocks: Iterable[TrainingBlock],
) -> Iterator[dict]:
    """Yield quantiles of one partition's margins to use as range boundaries.

    Any boundaries give the same AUC; quantiles keep the ranges balanced.
    """
    if blocks := list(blocks):
        yield {
            key: margins[np.arange(1, n) * len(margins) // n]
            for key, margins, _ in compute_margin_counts(blocks, trees, sides)
            if len(margins)
        }


def _split_counts_by_range(
    trees: Mapping[int, Sequence[Tree]],
    sides: Sequence[bool],
    borders: dict,
    blocks: Iterable,
) -> Iterator[tuple]:
    if blocks := list(blocks):
        for key, margins, counts in compute_margin_counts(blocks, trees, sides):
            split_indices = margins.searchsorted(borders.get(key, []))
            counts = counts.view(float).reshape(-1, 2)
            counts = counts.astype(np.min_scalar_type(int(counts.max(initial=0))))
            for range_id, part in enumerate(
                zip(np.split(margins, split_indices), np.split(counts, split_indices))
            ):
                yield (key, range_id), part


def _compute_range_rank_stats(
    parts: Iterable[tuple[np.ndarray, np.ndarray]],
) -> tuple[complex, float]:
    margins, counts = map(np.concatenate, zip(*parts))
    _, counts = sum_by_margin(margins, counts.astype(float).view(complex).ravel())
    return compute_rank_stats(counts)
