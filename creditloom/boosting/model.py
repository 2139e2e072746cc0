"""The fitted model, its JSON serialization, and batch scoring."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, StructField, StructType

from creditloom.boosting.binning import column_bins, to_bins
from creditloom.boosting.blocks import sigmoid
from creditloom.boosting.trees import NO_SPLIT, Tree
from creditloom.functions.vectors import as_matrix
from creditloom.operators.feature_table import VECTOR_COL, FeatureTable
from creditloom.runtime import register_pickle_by_value

register_pickle_by_value(__name__)


class Model(NamedTuple):
    """A tree ensemble with its prior log-odds, split ``features`` and their bin edges."""

    features: tuple[str, ...]
    edges: tuple[np.ndarray, ...]
    prior: float
    trees: tuple[Tree, ...]

    @classmethod
    def of_used_features(
        cls,
        names: Sequence[str],
        edges: Sequence[np.ndarray],
        prior: float,
        trees: Sequence[Tree],
    ) -> Model:
        """Build a model with only the features used in splits, so scoring skips the rest."""
        used_indices = sorted(
            {index for tree in trees for index in tree.feature} - {NO_SPLIT}
        )
        index_map = {NO_SPLIT: NO_SPLIT} | {
            old: new for new, old in enumerate(used_indices)
        }
        return cls(
            tuple(names[index] for index in used_indices),
            tuple(edges[index] for index in used_indices),
            prior,
            tuple(
                Tree.of([index_map[old] for old in tree.feature], *tree[1:])
                for tree in trees
            ),
        )

    @classmethod
    def from_json(cls, data: Mapping[str, Any]) -> Model:
        """Deserialize a model from the output of ``to_json``."""
        return cls(
            tuple(data["features"]),
            tuple(np.array(edges, dtype=float) for edges in data["edges"]),
            data["prior"],
            tuple(Tree.of(**tree) for tree in data["trees"]),
        )

    def to_json(self) -> dict[str, Any]:
        """Return the model as a dict that round-trips through JSON without precision loss."""
        return {
            "features": list(self.features),
            "edges": [edges.tolist() for edges in self.edges],
            "prior": self.prior,
            "trees": [
                {name: array.tolist() for name, array in tree._asdict().items()}
                for tree in self.trees
            ],
        }

    def split_counts(self) -> Counter[str]:
        """Count the splits on each feature across all trees."""
        splits = (
            index for tree in self.trees for index in tree.feature if index != NO_SPLIT
        )
        return Counter(self.features[index] for index in splits)

    def probability(self, values: np.ndarray) -> np.ndarray:
        """Predict the positive-class probability for a (rows, ``features``) value matrix."""
        return self.probability_of_bins(to_bins(values, self.edges))

    def probability_of_bins(self, bins: np.ndarray) -> np.ndarray:
        """Predict the positive-class probability for a (``features``, rows) bin matrix."""
        base_margins = np.full(bins.shape[1], self.prior)
        return sigmoid(sum((tree.margin(bins) for tree in self.trees), base_margins))


def with_scores(table: FeatureTable, models: Mapping[str, Model]) -> DataFrame:
    """Return the table's id columns plus one positive-class probability column per named model.

    Features are matched by name, so their order and any extra features are irrelevant. Models
    with identical edges, such as cross-validation folds of one table, share binned columns.
    """
    projected = table.select(
        dict.fromkeys(name for model in models.values() for name in model.features)
    )
    column_indices = {
        name: list(map(projected.names.index, model.features))
        for name, model in models.items()
    }
    width = len(projected.names)

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = as_matrix(batch[VECTOR_COL], width)
            scored = batch.drop_columns(VECTOR_COL)
            bin_cache = {}
            for name, model in models.items():
                bins = _get_cached_bins(
                    values, column_indices[name], model.edges, bin_cache
                )
                scored = scored.append_column(name, model.probability_of_bins(bins))
            yield scored

    score_fields = [StructField(name, DoubleType()) for name in models]
    return projected.frame.mapInArrow(
        score_batches,
        StructType([*projected.frame.drop(VECTOR_COL).schema, *score_fields]),
    )


def _get_cached_bins(
    values: np.ndarray,
    column_indices: Sequence[int],
    edges: Sequence[np.ndarray],
    bin_cache: dict,
) -> np.ndarray:
    """Bin the given columns, caching results by (column, edges) for reuse across models."""
    bins = np.empty((len(column_indices), len(values)), dtype=np.uint8)
    for feature_bins, column_idx, column_edges in zip(bins, column_indices, edges):
        if (key := (column_idx, column_edges.tobytes())) not in bin_cache:
            bin_cache[key] = column_bins(values[:, column_idx].copy(), column_edges)
        feature_bins[:] = bin_cache[key]
    return bins
