"""Per-task computations on blocks of binned training rows.

Each gradient and its Hessian are packed into the real and imaginary parts of a complex number,
so a single scan sums both. Positive and negative class counts are packed the same way.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np

from creditloom.boosting.bundles import FeatureBundles
from creditloom.boosting.trees import Tree
from creditloom.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

# Gradients are quantized to multiples of this step. Their sums over up to 2^33 rows are then
# exact, so the model is independent of both partitioning and task completion order.
GRADIENT_STEP = 2.0**-20

# Larger blocks allow more features per bundle. This limits a block's size before bundling.
_CELLS_PER_BLOCK = 64 * 2**20


class TrainingBlock(NamedTuple):
    """A block of training rows.

    The last axis of every array indexes rows; ``held_out`` and ``margins`` are (fits, rows).
    """

    bins: np.ndarray | FeatureBundles
    labels: np.ndarray
    held_out: np.ndarray
    margins: np.ndarray


class HistogramRequest(NamedTuple):
    """The leaves and features for which a partially built tree needs histograms."""

    tree: Tree
    leaves: np.ndarray
    features: np.ndarray
    n_bins: int


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return 1 / (1 + np.exp(-np.maximum(margins, -700)))


def bundle_blocks(blocks: Sequence[TrainingBlock]) -> TrainingBlock:
    """Concatenate unbundled blocks into one block and bundle its features."""
    bins, *other_fields = (np.concatenate(arrays, axis=-1) for arrays in zip(*blocks))
    return TrainingBlock(FeatureBundles.of(bins), *other_fields)


def in_bundled_blocks(blocks: Iterable[TrainingBlock]) -> Iterator[TrainingBlock]:
    """Coalesce a stream of unbundled blocks into bundled blocks of bounded size."""
    buffer = []
    for block in blocks:
        buffer.append(block)
        if sum(buffered.bins.size for buffered in buffer) >= _CELLS_PER_BLOCK:
            yield bundle_blocks(buffer)
            buffer = []
    if buffer:
        yield bundle_blocks(buffer)


def with_trees(
    block: TrainingBlock, trees: Mapping[int, Sequence[Tree]]
) -> TrainingBlock:
    """Return a copy of the block with the outputs of each fit's new trees added to its margins."""
    margins = block.margins.copy()
    for fit, new_trees in trees.items():
        for tree in new_trees:
            margins[fit] += tree.margin(block.bins)
    return block._replace(margins=margins)


def histograms(block: TrainingBlock, fit: int, request: HistogramRequest) -> np.ndarray:
    """Sum log-loss gradients and Hessians over the training rows by leaf, feature and bin."""
    tree, leaves, features, n_bins = request
    bins = (
        FeatureBundles.of(block.bins)
        if isinstance(block.bins, np.ndarray)
        else block.bins
    )
    leaf_masks = (
        tree.leaf_of(bins) == leaves.astype(np.uint8)[:, None]
    ) & ~block.held_out[fit]

    rows = np.flatnonzero(leaf_masks.any(axis=0))
    probability = sigmoid(block.margins[fit].take(rows))
    grad_hess = np.column_stack(
        [probability - block.labels[rows], probability * (1 - probability)]
    )
    gradients = np.zeros(len(block.labels), dtype=complex)
    gradients[rows] = (
        (np.rint(grad_hess / GRADIENT_STEP) * GRADIENT_STEP).view(complex).ravel()
    )
    return bins.sums(gradients, leaf_masks, features, n_bins)


def compute_margin_counts(
    blocks: Sequence[TrainingBlock],
    trees: Mapping[int, Sequence[Tree]],
    eval_sets: Sequence[bool],
) -> Iterator[tuple[tuple[int, int, bool], np.ndarray, np.ndarray]]:
    """Yield the distinct margins and their class counts per (fit, new tree, held-out flag)."""
    is_positive = np.concatenate([block.labels for block in blocks]) == 1
    for fit, new_trees in trees.items():
        held_out = np.concatenate([block.held_out[fit] for block in blocks])
        margins = np.concatenate([block.margins[fit] for block in blocks])
        rows_by_eval_set = {
            eval_set: np.flatnonzero(held_out == eval_set) for eval_set in eval_sets
        }
        for tree_idx, tree in enumerate(new_trees):
            margins += np.concatenate([tree.margin(block.bins) for block in blocks])
            for eval_set, rows in rows_by_eval_set.items():
                yield (fit, tree_idx, eval_set), *_count_by_margin(
                    margins[rows], is_positive[rows]
                )


def _count_by_margin(
    margins: np.ndarray, is_positive: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Count classes per distinct margin. Sorting values is several times faster than argsort."""
    distinct, totals = np.unique(margins, return_counts=True)
    indices = distinct.searchsorted(np.sort(margins[is_positive]))
    positives = np.bincount(indices, minlength=len(distinct))
    return distinct, positives + 1j * (totals - positives)


def sum_by_margin(
    margins: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sum counts by margin, in ascending order. Presorted runs are not sorted again."""
    order = margins.argsort(kind="stable")
    sorted_margins = margins.take(order)
    starts = np.flatnonzero(np.diff(sorted_margins, prepend=-np.inf))
    return sorted_margins.take(starts), np.add.reduceat(counts.take(order), starts)


def compute_rank_stats(
    counts: np.ndarray, u_stats: np.ndarray | None = None
) -> tuple[complex, float]:
    """Return the total class counts and Mann-Whitney U statistic over ascending margin ranges.

    ``u_stats`` holds the U statistic within each range. By default, each range is a single
    margin and its tied pairs count as one half.
    """
    within_range_u = counts.real * counts.imag / 2 if u_stats is None else u_stats
    return (
        counts.sum(),
        (within_range_u + counts.real * (counts.imag.cumsum() - counts.imag)).sum(),
    )


def compute_auc(counts: complex, u_stat: float) -> float | None:
    """Compute the AUC from class counts and the U statistic, or None if a class is absent."""
    n_pairs = counts.real * counts.imag
    return float(u_stat / n_pairs) if n_pairs else None
