"""Level-wise tree growth from gradient histograms over all training rows.

Each node evaluates every threshold of every feature, using gradients that reflect all previous
trees. Split gains and leaf values follow Chen and Guestrin (2016).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from creditloom.boosting.binning import MISSING_BIN
from creditloom.boosting.blocks import HistogramRequest
from creditloom.boosting.trees import NO_SPLIT, Tree
from creditloom.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

# Number of features whose splits are evaluated at a time, sized to fit in the CPU cache.
_FEATURES_PER_STEP = 192


@dataclass(frozen=True)
class Settings:
    """Hyperparameters for tree growth and early stopping.

    Boosting stops after ``max_rounds``, or ``patience`` rounds after the best validation AUC.
    A tree has at most ``max_leaves`` leaves and is limited to the smallest depth that fits them.
    ``min_leaf_weight`` is the minimum Hessian sum per leaf, and ``l2`` regularizes leaf values.
    Edges for the ``n_bins`` bins are computed from a sample of at most about ``max_edge_rows``
    rows; trees are trained on all rows.

    ``max_task_bytes`` affects only the execution plan, never the model: if the binned labelled
    rows are within this size, each fit runs in a single task, avoiding a Spark job per level.
    """

    max_rounds: int = 10_000
    patience: int = 100
    learning_rate: float = 0.1
    max_leaves: int = 8
    min_leaf_weight: float = 2.0
    l2: float = 20.0
    n_bins: int = 32
    max_edge_rows: int = 100_000
    max_task_bytes: int = 16 * 2**20

    def __post_init__(self) -> None:
        if min(self.max_rounds, self.patience, self.max_edge_rows) < 1:
            raise ValueError("max_rounds, patience and max_edge_rows start at 1")
        if not (2 <= self.max_leaves <= 256 and 3 <= self.n_bins <= 256):
            raise ValueError(
                "max_leaves must be from 2 to 256 and n_bins from 3 to 256"
            )
        if not 0 < self.learning_rate <= 1:
            raise ValueError("learning_rate must be above 0 and at most 1")
        if min(self.l2, self.min_leaf_weight) <= 0:
            raise ValueError("l2 and min_leaf_weight must be positive")


class TreeBuilder:
    """Builds a tree level by level. ``request`` is the next histogram request, or None when done.

    Uses histogram subtraction: only the child with the smaller Hessian sum is scanned, and its
    sibling's histogram is derived from the parent's.

    Given a ``speculative_split`` for the root, the first request covers both children of that
    split. Their sum is the root histogram, from which the root split is chosen as usual.
    Speculation therefore never changes the tree, and saves the second request when correct.
    """

    def __init__(
        self,
        features: np.ndarray,
        settings: Settings,
        speculative_split: tuple | None = None,
    ) -> None:
        self._features = features
        self._settings = settings
        self._tree = Tree.of()
        self._totals = np.zeros(1, dtype=complex)
        self._parents: np.ndarray | None = None
        self._n_leaves = 1
        self._guess = speculative_split
        self._next_root: np.ndarray | None = None
        self.request: HistogramRequest | None = self._ask_for(np.array([0]))
        if speculative_split:
            speculative_tree = self._tree.with_level(*zip(speculative_split))
            self.request = HistogramRequest(
                speculative_tree, np.arange(2), features, settings.n_bins
            )

    def deepen(self, hists: np.ndarray) -> None:
        """Use the requested histograms to apply the highest-gain split to each open leaf."""
        if self._parents is None:
            root_hist = hists.sum(axis=0)
            self._totals[0] = root_hist[:1].sum()
            self._next_root = root_hist + self._values(self._totals[0]) * root_hist.imag
            self._weigh([0], [root_hist])
            if not self.request or [self._guess] != list(zip(*self._tree[:3])):
                return
            hists = hists[self.request.leaves]
        leaves = np.concatenate([self.request.leaves, self.request.leaves ^ 1])
        hists = np.concatenate([hists, self._parents - hists])
        leaf_totals = self._totals[leaves]
        sibling_totals = self._totals[leaves ^ 1]
        for delta, leaf_hist in zip(
            self._values(leaf_totals) - self._values(leaf_totals + sibling_totals),
            hists,
        ):
            self._next_root.real += delta * leaf_hist.imag
        self._weigh(leaves, hists)

    def finish(self) -> Tree:
        """Return the tree with each leaf set to its Newton step, scaled by the learning rate."""
        return self._tree._replace(leaves=self._values(self._totals))

    def successor(self) -> TreeBuilder:
        """Return a builder for the next tree, with a speculative root split.

        The split is chosen from estimated gradients, each updated by Hessian times leaf value.
        """
        best = self._best_split(self._next_root)
        return TreeBuilder(self._features, self._settings, best[1] if best else None)

    def _values(self, totals: np.ndarray) -> np.ndarray:
        return self._settings.learning_rate * (
            -totals.real / (totals.imag + self._settings.l2)
        )

    def _weigh(self, leaves: Sequence[int], hists: Sequence[np.ndarray]) -> None:
        candidates = [
            (self._best_split(leaf_hist), leaf, leaf_hist)
            for leaf, leaf_hist in zip(leaves, hists)
        ]
        ranked_splits = sorted(
            (entry for entry in candidates if entry[0]), key=lambda entry: -entry[0][0]
        )
        self.request = None
        if splits := ranked_splits[: self._settings.max_leaves - self._n_leaves]:
            self._split(splits)

    def _ask_for(self, leaves: np.ndarray) -> HistogramRequest:
        return HistogramRequest(
            self._tree, leaves, self._features, self._settings.n_bins
        )

    def _split(self, splits: list[tuple]) -> None:
        level = [(NO_SPLIT, 0, False)] * len(self._totals)
        totals = np.column_stack([self._totals, np.zeros_like(self._totals)])
        for (_, rule, left_sum), leaf, _ in splits:
            level[leaf] = rule
            totals[leaf] = left_sum, self._totals[leaf] - left_sum
        self._tree, self._totals = self._tree.with_level(*zip(*level)), totals.ravel()
        self._n_leaves += len(splits)
        if len(self._totals) < self._settings.max_leaves:
            _, leaves, parent_hists = zip(*splits)
            self._parents, leaves = np.stack(parent_hists), np.array(leaves)
            self.request = self._ask_for(
                2 * leaves + totals[leaves].imag.argmin(axis=1)
            )
        else:
            for (_, rule, _), leaf, hist in splits:
                self._move_next_root(rule, totals[leaf], hist)

    def _move_next_root(
        self, rule: tuple, child_totals: np.ndarray, hist: np.ndarray
    ) -> None:
        """Update the next tree's estimated root histogram for a split on the last level.

        The final leaves are not scanned, so only their histograms for the split feature are known.
        """
        feature_idx = np.flatnonzero(self._features == rule[0])[0]
        stump = Tree.of(
            [0],
            *zip(rule[1:]),
            self._values(child_totals) - self._values(child_totals.sum()),
        )
        self._next_root[feature_idx] += (
            stump.margin(np.arange(hist.shape[1])[None]) * hist[feature_idx].imag
        )

    def _best_split(self, hist: np.ndarray) -> tuple[float, tuple, complex] | None:
        """Return the gain, rule and left-child sums of a leaf's best split, or None if no gain.

        Each threshold is evaluated twice: with missing values sent left, then right.
        """
        l2 = self._settings.l2
        min_weight = self._settings.min_leaf_weight
        total = hist[:1].sum()
        if total.imag < 2 * min_weight:
            return None
        chunk_starts = range(0, len(hist), _FEATURES_PER_STEP)
        candidates = [
            self._best_cut(hist[start : start + _FEATURES_PER_STEP], total)
            for start in chunk_starts
        ]
        best_chunk = np.argmax([score for score, *_ in candidates])
        score, (feature_idx, split_idx), left_sum = candidates[best_chunk]
        feature_idx += chunk_starts[best_chunk]
        gain = score - total.real**2 / (total.imag + l2)
        missing_right, threshold = divmod(split_idx, hist.shape[1])
        if hist[feature_idx, MISSING_BIN] == 0:
            # With no missing values in training, send them to the heavier child at inference.
            missing_right = 2 * left_sum.imag < total.imag
        rule = self._features[feature_idx], threshold, missing_right
        return (gain, rule, left_sum) if gain > 0 else None

    def _best_cut(
        self, hist: np.ndarray, total: complex
    ) -> tuple[float, tuple, complex]:
        """Return the score, index and left-child sums of the first best split in a feature chunk."""
        l2 = self._settings.l2
        min_weight = self._settings.min_leaf_weight
        prefix_sums = hist.cumsum(axis=1)
        missing_sums = hist[:, [MISSING_BIN]]
        left_sums = np.concatenate([prefix_sums, prefix_sums - missing_sums], axis=1)
        gradient = left_sums.real.copy()
        hessian = left_sums.imag.copy()
        scores = gradient**2 / (hessian + l2)
        scores += (total.real - gradient) ** 2 / (total.imag + l2 - hessian)
        scores *= (hessian >= min_weight) & (hessian <= total.imag - min_weight)
        best_idx = np.unravel_index(scores.argmax(), scores.shape)
        return scores[best_idx], best_idx, left_sums[best_idx]
