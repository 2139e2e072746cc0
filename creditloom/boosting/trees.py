"""Decision trees over binned features."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from creditloom.boosting.binning import MISSING_BIN
from creditloom.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

NO_SPLIT = -1


class Tree(NamedTuple):
    """A complete binary tree with its splits stored in level order.

    A row goes right if its bin for ``feature`` is above the ``cut`` threshold, or if the value
    is missing and ``missing_right`` is set. At a ``NO_SPLIT`` node all rows go left.
    """

    feature: np.ndarray
    cut: np.ndarray
    missing_right: np.ndarray
    leaves: np.ndarray

    @classmethod
    def of(cls, feature=(), cut=(), missing_right=(), leaves=(0.0,)) -> Tree:
        """Build a tree from sequences. The defaults give a single-leaf tree."""
        return cls(
            np.array(feature, dtype=np.int32),
            np.array(cut, dtype=np.uint8),
            np.array(missing_right, dtype=bool),
            np.array(leaves, dtype=float),
        )

    @property
    def depth(self) -> int:
        """The number of split levels."""
        return len(self.feature).bit_length()

    def with_level(
        self, feature: Sequence[int], cut: Sequence[int], missing_right: Sequence[bool]
    ) -> Tree:
        """Return a new tree with every leaf split as given and the new leaf values set to zero."""
        return Tree.of(
            [*self.feature, *feature],
            [*self.cut, *cut],
            [*self.missing_right, *missing_right],
            np.zeros(2 * len(self.leaves)),
        )

    def leaf_of(self, bins: np.ndarray) -> np.ndarray:
        """Return the leaf index of each row; ``bins`` has shape ``(n_features, n_rows)``."""
        leaf_indices = np.zeros(bins.shape[1], dtype=np.uint8)
        for level in range(self.depth):
            goes_right = np.zeros(len(leaf_indices), dtype=bool)
            for offset, node in enumerate(range(2**level - 1, 2 ** (level + 1) - 1)):
                if self.feature[node] != NO_SPLIT:
                    goes_right |= (leaf_indices == offset) & self._goes_right(
                        node, bins[self.feature[node]]
                    )
            leaf_indices = leaf_indices + leaf_indices + goes_right
        return leaf_indices

    def _goes_right(self, node: int, feature_bins: np.ndarray) -> np.ndarray:
        above_threshold = feature_bins > self.cut[node]
        return (
            above_threshold | (feature_bins == MISSING_BIN)
            if self.missing_right[node]
            else above_threshold
        )

    def margin(self, bins: np.ndarray) -> np.ndarray:
        """Return the tree's contribution to each row's log-odds."""
        return self.leaves.take(self.leaf_of(bins))
