"""Train multiple models on the same feature table."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from contextlib import closing
from dataclasses import dataclass, field, replace

import numpy as np
from pyspark import RDD
from pyspark.sql import DataFrame

from creditloom.boosting.binning import compute_bin_edges
from creditloom.boosting.blocks import TrainingBlock
from creditloom.boosting.growing import Settings
from creditloom.boosting.model import Model
from creditloom.boosting.rounds import LearningCurvePoint, LocalTrainingData, Run, boost
from creditloom.boosting.rows import (
    DistributedTrainingData,
    build_binned_blocks,
    estimate_binned_bytes,
)
from creditloom.operators.feature_table import VECTOR_COL, FeatureTable

# All fits in one call share the same binned data, so these settings cannot be overridden per fit.
_SHARED_SETTINGS = {"n_bins", "max_edge_rows", "max_task_bytes"}


@dataclass(frozen=True)
class Fit:
    """A model spec: a SQL predicate for validation rows, plus optional features and overrides."""

    held_out: str
    features: Sequence[str] | None = None
    changes: Mapping[str, float] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if invalid_overrides := _SHARED_SETTINGS.intersection(self.changes):
            raise ValueError(
                f"{sorted(invalid_overrides)} cannot differ between the fits of one table"
            )


@dataclass(frozen=True)
class Fitted:
    """A model truncated to its ``best`` round, with its learning curve and split sizes."""

    model: Model
    curve: Sequence[LearningCurvePoint]
    best: LearningCurvePoint
    n_train: int
    n_valid: int


def train(
    table: FeatureTable,
    label: str,
    fits: Sequence[Fit],
    settings: Settings = Settings(),
    with_train_auc: bool = False,
) -> list[Fitted]:
    """Train one binary classifier per entry of ``fits``; the label must be 0 or 1.

    Training is deterministic: the same rows and settings give the same models. A fit whose
    training or validation split has only one class has no AUC to improve and stops after one tree.
    """
    held_out_expr = (
        f"array({', '.join(f'({fit.held_out}) IS TRUE' for fit in fits)}) AS held_out"
    )
    labeled_df = table.materialize().frame.selectExpr(
        f"{label} AS label", held_out_expr, VECTOR_COL
    )
    class_counts = _count_classes(labeled_df, len(fits))
    n_rows = int(class_counts[0].sum())
    if n_rows == 0:
        raise ValueError("there are no labelled rows to train on")
    sample_fraction = min(1.0, settings.max_edge_rows / n_rows)
    edges = compute_bin_edges(
        table.with_frame(labeled_df), settings.n_bins, sample_fraction
    )

    runs = {
        fit_id: Run(
            _get_candidate_feature_indices(fit, table.names),
            counts,
            replace(settings, **fit.changes),
        )
        for fit_id, (fit, counts) in enumerate(zip(fits, class_counts))
    }
    blocks = build_binned_blocks(
        labeled_df, n_rows, edges, [run.prior for run in runs.values()]
    )
    eval_splits = (True, False) if with_train_auc else (True,)
    if estimate_binned_bytes(n_rows, len(edges), len(fits)) <= settings.max_task_bytes:
        runs = _boost_in_tasks(blocks, runs, eval_splits)
    else:
        with closing(DistributedTrainingData(blocks, n_rows)) as training_data:
            boost(training_data, runs, eval_splits)

    def build_result(run: Run, counts: np.ndarray) -> Fitted:
        best_trees = run.trees[: run.best.n_rounds]
        model = Model.of_used_features(table.names, edges, run.prior, best_trees)
        return Fitted(model, run.curve, run.best, *counts.sum(axis=1).tolist())

    return [
        build_result(runs[fit_id], counts) for fit_id, counts in enumerate(class_counts)
    ]


def _get_candidate_feature_indices(
    fit: Fit, feature_names: Sequence[str]
) -> np.ndarray:
    index_by_name = {name: index for index, name in enumerate(feature_names)}
    candidates = feature_names if fit.features is None else fit.features
    return np.array(
        sorted({index_by_name[name] for name in candidates}), dtype=np.int32
    )


def _boost_in_tasks(
    blocks: RDD, runs: Mapping[int, Run], eval_splits: Sequence[bool]
) -> dict[int, Run]:
    """Train each fit in its own task on a full copy of the blocks, whose total size is bounded."""

    def train_fit(
        fit_id: int, fit_blocks: Iterable[TrainingBlock]
    ) -> Iterable[tuple[int, Run]]:
        return boost(
            LocalTrainingData(list(fit_blocks)), {fit_id: runs[fit_id]}, eval_splits
        ).items()

    replicated_blocks = blocks.flatMap(
        lambda block: ((fit_id, block) for fit_id in runs)
    )
    blocks_by_fit = replicated_blocks.groupByKey(
        len(runs), partitionFunc=lambda fit_id: fit_id
    )
    return blocks_by_fit.flatMap(lambda entry: train_fit(*entry)).collectAsMap()


def _count_classes(labeled_df: DataFrame, n_fits: int) -> np.ndarray:
    """Return row counts indexed by fit, split (training, then validation) and label."""
    exploded_df = labeled_df.selectExpr(
        "posexplode(held_out) AS (fit, held_out)", "label"
    )
    counts = np.zeros((n_fits, 2, 2), dtype=np.int64)
    for fit_id, held_out, label, n_rows in (
        exploded_df.groupBy("fit", "held_out", "label").count().collect()
    ):
        if label not in (0, 1):
            raise ValueError(f"labels must be 0 or 1, not {label}")
        counts[fit_id, int(held_out), int(label)] = n_rows
    return counts
