"""Sparse matrices of hashed features and linear hinge-loss classifiers."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from creditloom.llm.arrays import as_binary, find_run_offsets, sum_segments

SPARSE_ROW_SCHEMA = "columns binary, values binary"

# The column indices and values of one training example.
Example = tuple[np.ndarray, np.ndarray]

# Value of the constant bias feature used to learn the intercept.
_BIAS_FEATURE_VALUE = 0.5


@dataclass(frozen=True)
class SparseRows:
    """A CSR matrix. Row ``i`` spans ``offsets[i]:offsets[i + 1]`` of ``columns`` and ``values``."""

    offsets: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @classmethod
    def count(
        cls, packed_indices: np.ndarray, n_rows: int, column_bits: int
    ) -> SparseRows:
        """Build a count matrix from 32-bit indices packed as ``row << column_bits | column``."""
        packed_indices = np.sort(packed_indices)
        run_offsets = find_run_offsets(packed_indices)
        unique_indices = packed_indices[run_offsets[:-1]]
        offsets = np.searchsorted(
            unique_indices, np.arange(n_rows + 1, dtype=np.uint32) << column_bits
        )
        columns = (unique_indices & (1 << column_bits) - 1).view(np.int32)
        return cls(offsets, columns, np.diff(run_offsets).astype(np.float32))

    def to_arrow(self) -> list[pa.Array]:
        """Serialise the rows to Arrow arrays matching ``SPARSE_ROW_SCHEMA``."""
        return [as_binary(array, self.offsets) for array in (self.columns, self.values)]

    def scaled_to_unit_length(self, values: np.ndarray) -> SparseRows:
        """Return a matrix with the same sparsity pattern and ``values`` L2-normalised per row."""
        norms = np.maximum(np.sqrt(sum_segments(values * values, self.offsets)), 1e-12)
        return replace(self, values=values / np.repeat(norms, np.diff(self.offsets)))


@dataclass(frozen=True)
class LinearModels:
    """Linear classifiers that share a feature space, one per row of ``weights``."""

    weights: np.ndarray
    intercepts: np.ndarray

    def margins(self, rows: SparseRows) -> np.ndarray:
        """Compute each classifier's margin for each row."""
        columns = rows.columns.astype(np.intp)
        margins = np.empty((len(rows.offsets) - 1, len(self.weights)))
        for model_index, weights in enumerate(self.weights):
            margins[:, model_index] = sum_segments(
                weights.take(columns) * rows.values, rows.offsets
            )
        return margins + self.intercepts

    def margins_of_examples(self, examples: Sequence[Example]) -> np.ndarray:
        """Compute each classifier's margin for each training example."""
        margins = [
            self.weights.take(columns, axis=1) @ values for columns, values in examples
        ]
        return np.reshape(margins, (len(examples), len(self.weights))) + self.intercepts


def unpack_examples(
    table: pa.Table, sort_cols: Sequence[str]
) -> tuple[list[Example], np.ndarray]:
    """Return a collected sample's ``SPARSE_ROW_SCHEMA`` rows as zero-copy views, with their labels."""
    row_indices = pc.sort_indices(
        table, [(name, "ascending") for name in sort_cols]
    ).to_pylist()
    columns, values = (
        [np.frombuffer(table[name][row].as_buffer(), dtype) for row in row_indices]
        for name, dtype in (("columns", np.int32), ("values", np.float32))
    )
    return list(zip(columns, values)), table["label"].to_numpy()[row_indices]


def fit_hinge(
    examples: Sequence[Example],
    targets: np.ndarray,
    costs: np.ndarray,
    n_features: int,
    max_epochs: int = 10,
    tolerance: float = 0.05,
) -> LinearModels:
    """Fit L2-regularised hinge-loss models by dual coordinate descent (Hsieh et al., 2008).

    ``targets`` (+1/-1) and ``costs`` have one column per model, and a cost of 0 excludes a row
    from that model. Each step solves for one row's dual variables exactly, for all models at once.
    """
    targets = targets.astype(np.float32)
    costs = costs.astype(np.float32)
    weights = np.zeros((n_features, targets.shape[1]), np.float32)
    intercepts = np.zeros(targets.shape[1], np.float32)
    duals = np.zeros_like(targets)
    squared_norms = [values @ values + _BIAS_FEATURE_VALUE**2 for _, values in examples]
    rng = np.random.default_rng(0)
    for _ in range(max_epochs):
        prev_duals = duals.copy()
        for row in rng.permutation(len(targets)):
            columns, values = examples[row]
            active_weights = weights.take(columns, axis=0)
            gradient = targets[row] * (values @ active_weights + intercepts) - 1
            dual = np.minimum(
                np.maximum(duals[row] - gradient / squared_norms[row], 0), costs[row]
            )
            step = (dual - duals[row]) * targets[row]
            if step.any():
                duals[row] = dual
                weights[columns] = active_weights + values[:, None] * step
                intercepts += _BIAS_FEATURE_VALUE**2 * step
        if np.abs(duals - prev_duals).max(initial=0) < tolerance:
            break
    return LinearModels(np.ascontiguousarray(weights.T), intercepts)
