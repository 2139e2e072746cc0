"""The boosting loop, which trains multiple fits on the same data at once."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from typing import NamedTuple, Protocol

import numpy as np

from creditloom.boosting.blocks import (
    TrainingBlock,
    HistogramRequest,
    compute_auc,
    bundle_blocks,
    histograms,
    compute_margin_counts,
    compute_rank_stats,
    with_trees,
)
from creditloom.boosting.growing import TreeBuilder, Settings
from creditloom.boosting.trees import Tree
from creditloom.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

AucScores = dict[tuple[int, int, bool], float | None]


class LearningCurvePoint(NamedTuple):
    """Training and validation AUC after ``n_rounds`` trees."""

    n_rounds: int
    train_auc: float | None
    valid_auc: float | None


class TrainingData(Protocol):
    """Interface between the boosting loop and local or distributed training data."""

    # Whether each pass is a Spark job. Only then is saving a pass worth a speculative histogram.
    is_remote: bool

    def histograms(self, requests: Mapping[int, HistogramRequest]) -> list[np.ndarray]:
        """Compute each fit's requested histograms, aggregated over all rows."""

    def add_trees(self, trees: Mapping[int, Tree]) -> None:
        """Update each fit's margins with its finished tree."""

    def new_aucs(
        self, trees: Mapping[int, Sequence[Tree]], eval_sets: Sequence[bool]
    ) -> AucScores:
        """Compute the exact AUC after each tree added since the last call.

        Results are keyed by (fit, tree index, held-out flag).
        """


class LocalTrainingData:
    """In-memory ``TrainingData`` for datasets small enough to train on in a single task."""

    is_remote = False

    def __init__(self, blocks: Sequence[TrainingBlock]) -> None:
        self._current = self._evaluated = bundle_blocks(blocks)

    def histograms(self, requests: Mapping[int, HistogramRequest]) -> list[np.ndarray]:
        return [
            histograms(self._current, fit, request) for fit, request in requests.items()
        ]

    def add_trees(self, trees: Mapping[int, Tree]) -> None:
        self._current = with_trees(
            self._current, {fit: [tree] for fit, tree in trees.items()}
        )

    def new_aucs(
        self, trees: Mapping[int, Sequence[Tree]], eval_sets: Sequence[bool]
    ) -> AucScores:
        margin_counts, self._evaluated = (
            compute_margin_counts([self._evaluated], trees, eval_sets),
            self._current,
        )
        return {
            key: compute_auc(*compute_rank_stats(counts))
            for key, _, counts in margin_counts
        }


class Run:
    """Training state of one fit. ``class_counts`` holds row counts by held-out flag and label."""

    def __init__(
        self, features: np.ndarray, class_counts: np.ndarray, settings: Settings
    ) -> None:
        self._features = features
        self._settings = settings
        self._limit = settings.max_rounds if class_counts.all() else 1
        negatives, positives = class_counts[0]
        self.prior = math.log((positives + 0.5) / (negatives + 0.5))
        self.trees: list[Tree] = []
        self.curve: list[LearningCurvePoint] = []
        self.best: LearningCurvePoint | None = None

    def _deadline(self) -> int:
        """Return the round at which training stops unless the validation AUC improves first."""
        return min(
            (self.best.n_rounds if self.best else 1) + self._settings.patience,
            self._limit,
        )

    def needs_trees(self) -> bool:
        """Return whether the fit has yet to reach its stopping round."""
        return len(self.trees) < self._deadline()

    def new_sapling(self) -> TreeBuilder:
        """Create a builder for the next tree."""
        return TreeBuilder(self._features, self._settings)

    def record(self, train_auc: float | None, valid_auc: float | None) -> None:
        """Append the next round's AUCs to the learning curve and update the best round."""
        self.curve.append(LearningCurvePoint(len(self.curve) + 1, train_auc, valid_auc))
        if self.best is None or valid_auc > self.best.valid_auc:
            self.best = self.curve[-1]


def boost(
    data: TrainingData, runs: Mapping[int, Run], eval_sets: Sequence[bool]
) -> Mapping[int, Run]:
    """Train the runs, keyed by fit index, until all have stopped, and return them."""
    while any(run.needs_trees() for run in runs.values()):
        # Early stopping cannot trigger before a fit's stopping round, so defer evaluation until then.
        _grow_to_target_rounds(data, runs)
        unevaluated = {fit: run.trees[len(run.curve) :] for fit, run in runs.items()}
        aucs = data.new_aucs(unevaluated, eval_sets)
        for fit, trees in unevaluated.items():
            for tree_idx in range(len(trees)):
                runs[fit].record(
                    aucs.get((fit, tree_idx, False)), aucs.get((fit, tree_idx, True))
                )
    return runs


def _grow_to_target_rounds(data: TrainingData, runs: Mapping[int, Run]) -> None:
    """Grow trees until every fit reaches its current stopping round.

    All fits share each pass, and a fit that finishes a tree starts the next without waiting.
    """
    builders = {
        fit: run.new_sapling() for fit, run in runs.items() if run.needs_trees()
    }
    while requests := {fit: builder.request for fit, builder in builders.items()}:
        trees = {}
        for fit, hists in zip(requests, data.histograms(requests)):
            builders[fit].deepen(hists)
            if not builders[fit].request:
                finished_builder = builders.pop(fit)
                trees[fit] = finished_builder.finish()
                runs[fit].trees.append(trees[fit])
                if runs[fit].needs_trees():
                    builders[fit] = (
                        finished_builder.successor()
                        if data.is_remote
                        else runs[fit].new_sapling()
                    )
        if trees:
            data.add_trees(trees)
