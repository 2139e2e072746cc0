"""A hashed maximum-entropy next-token model with a class-factored (hierarchical) softmax.

A token is predicted by a series of 16-way choices: its class, successive subclasses, and finally
its slot, or token ID (Goodman, "Classes for Fast Maximum Entropy Training", 2001). Classes are
alphabetical ranges, with enough levels to give every training token its own slot. One extra slot
is reserved for unknown tokens.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, reduce
from itertools import count
from operator import iadd

import numpy as np

from creditloom.llm.arrays import GOLDEN_RATIO_64, mix
from creditloom.llm.texts import Spans, TextBatch

BRANCHING_FACTOR = 16
UNKNOWN_SLOT = 0

# Feature templates per token: bigram, trigram, skip-gram and range context.
N_TEMPLATES = 4

# The range feature bins the previous token by alphabetical rank, which helps after a rare token.
N_CONTEXT_RANGES = 256
_RANGE_HASHES = mix(
    np.arange(1, N_CONTEXT_RANGES + 1, dtype=np.uint64) * GOLDEN_RATIO_64
)

_BATCH_TOKENS = 1 << 12
_CACHE_LINE_BYTES = 64

# Rows of an accumulator cell (hash bucket). A token needs all three, so they are contiguous.
WEIGHTS, EXPECTED, OBSERVED = range(3)


def tokens_of(texts: TextBatch) -> Spans:
    """Split each text into ASCII-lowercased words, and append an empty span as its end token."""
    words = texts.lower_ascii().words()
    starts = np.insert(words.starts, words.offsets[1:], 0)
    lengths = np.insert(words.lengths, words.offsets[1:], 0)
    return Spans(
        words.data, starts, lengths, words.offsets + np.arange(len(words.offsets))
    )


def count_levels(n_slots: int) -> int:
    """Return the tree depth needed to distinguish ``n_slots`` slots."""
    return next(depth for depth in count(1) if BRANCHING_FACTOR**depth >= n_slots)


def get_level_spans(n_slots: int) -> list[int]:
    """Return the number of slots per class at each level, starting from the root."""
    return [
        BRANCHING_FACTOR**height for height in reversed(range(count_levels(n_slots)))
    ]


def get_level_shape(hash_bits: int) -> tuple[int, int, int]:
    """Return the shape of a level's weights: (template, hashed context, class)."""
    return N_TEMPLATES, 1 << hash_bits, BRANCHING_FACTOR


def group_masses_by_node(masses: np.ndarray) -> np.ndarray:
    """Zero-pad a level's class masses and reshape them to one row per parent node."""
    padded = np.pad(
        masses.astype(np.float32, copy=False), (0, -len(masses) % BRANCHING_FACTOR)
    )
    return padded.reshape(-1, BRANCHING_FACTOR)


@dataclass(frozen=True)
class SoftmaxLevel:
    """A softmax over classes of ``span`` slots, with per-node priors and feature weights."""

    n_slots: int
    span: int
    priors: np.ndarray
    weights: np.ndarray

    def log10(self, slots: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the log10 probability of each token's class at this level."""
        log_probs = np.empty(len(slots))
        for batch_slice, _, targets, scores, totals in self._choices(
            self._aligned_weights, slots, offsets
        ):
            target_scores = scores.take(
                np.arange(0, scores.size, self._width) + targets, mode="wrap"
            )
            log_probs[batch_slice] = np.log10(target_scores / totals)
        return log_probs

    def new_tally(self) -> np.ndarray:
        """Create an accumulator of weights and zeroed counts: (template, cell, row, class)."""
        return self._tables(n_lines=3)

    def add_counts(
        self, accumulator: np.ndarray, slots: np.ndarray, offsets: np.ndarray
    ) -> None:
        """Accumulate each weight's observed and expected count; the difference is its gradient."""
        _, n_cells, n_lines, width = accumulator.shape
        for _, cells, targets, scores, totals in self._choices(
            accumulator, slots, offsets
        ):
            scores /= totals[:, None]
            for table, cell_ids in zip(
                accumulator.reshape(len(accumulator), -1, width), cells
            ):
                start_rows = cell_ids * n_lines
                np.add.at(
                    table[OBSERVED:].ravel(),
                    start_rows * width + targets,
                    np.float32(1),
                )
                _scatter_add_rows(
                    table[EXPECTED:],
                    start_rows,
                    scores,
                    _find_non_last_duplicates(cell_ids, n_cells),
                )

    @cached_property
    def _aligned_weights(self) -> np.ndarray:
        return self._tables(n_lines=1)

    @cached_property
    def _is_trained(self) -> bool:
        return self.weights.any()

    @cached_property
    def _width(self) -> int:
        """The row width. At the root, this is 2 or the class count padded to a multiple of 4."""
        n_classes = math.ceil(self.n_slots / self.span)
        return (
            2 if n_classes <= 2 else min(BRANCHING_FACTOR, 4 * math.ceil(n_classes / 4))
        )

    def _tables(self, n_lines: int) -> np.ndarray:
        """Allocate ``n_lines`` rows per template and cell: the weights, followed by zeros."""
        tables = _aligned_zeros((*self.weights.shape[:2], n_lines, self._width))
        tables[:, :, WEIGHTS] = self.weights[..., : self._width]
        return tables

    def _choices(
        self, tables: np.ndarray, slots: np.ndarray, offsets: np.ndarray
    ) -> Iterator:
        """Yield each batch's slice, active cells, targets, unnormalized scores and their totals."""
        _, n_cells, n_lines, width = tables.shape
        priors = np.ascontiguousarray(self.priors[:, :width])
        class_ids = slots >> (self.span.bit_length() - 1)
        nodes = class_ids >> (BRANCHING_FACTOR.bit_length() - 1)
        targets = class_ids & (BRANCHING_FACTOR - 1)
        node_hashes = (
            mix(nodes.view(np.uint64)).view(np.int64) if len(priors) > 1 else 0
        )
        contexts = [
            hashes.view(np.int64)
            for hashes in _hash_contexts(slots, offsets, self.n_slots)
        ]
        for hashes in contexts:
            hashes ^= node_hashes
            hashes &= n_cells - 1
        for start in range(0, len(slots), _BATCH_TOKENS):
            batch_slice = slice(start, start + _BATCH_TOKENS)
            cells = [hashes[batch_slice] for hashes in contexts]
            if self._is_trained:
                scores = reduce(
                    iadd,
                    map(
                        _gather_weights,
                        tables,
                        (cell_ids * n_lines for cell_ids in cells),
                    ),
                )
                np.exp(scores, out=scores)
                scores *= priors.take(nodes[batch_slice], axis=0, mode="wrap")
            else:
                scores = priors.take(nodes[batch_slice], axis=0, mode="wrap")
            yield batch_slice, cells, targets[batch_slice], scores, np.einsum(
                "ij->i", scores
            )


@dataclass(frozen=True)
class MaxEnt:
    """Prior slot masses, and weights indexed by level, template, hashed context and class.

    When all weights are zero, a slot's probability is its share of the total mass.
    """

    masses: np.ndarray
    weights: np.ndarray

    @classmethod
    def untrained(cls, masses: np.ndarray, hash_bits: int) -> MaxEnt:
        """Create a model with zero weights, which ignores the context."""
        return cls(
            masses,
            np.zeros(
                (count_levels(len(masses)), *get_level_shape(hash_bits)), np.float32
            ),
        )

    @cached_property
    def _levels(self) -> list[SoftmaxLevel]:
        n_slots, levels = len(self.masses), []
        for span, weights in zip(get_level_spans(n_slots), self.weights):
            masses = np.add.reduceat(self.masses, np.arange(0, n_slots, span))
            levels.append(
                SoftmaxLevel(n_slots, span, group_masses_by_node(masses), weights)
            )
        return levels

    def log10_per_mass(self, slots: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return log10(slot probability / slot mass) for each token."""
        log_probs = (level.log10(slots, offsets) for level in self._levels)
        return sum(log_probs, -np.log10(self.masses[slots]))

    def add_counts(
        self, counts: np.ndarray, slots: np.ndarray, offsets: np.ndarray
    ) -> None:
        """Add the observed and expected counts of all levels to ``counts`` in place."""
        for level_idx, level in enumerate(self._levels):
            accumulator = level.new_tally()
            level.add_counts(accumulator, slots, offsets)
            for total, row in zip(counts[:, level_idx], (OBSERVED, EXPECTED)):
                total[..., : accumulator.shape[-1]] += accumulator[:, :, row]


def _aligned_zeros(shape: tuple[int, ...]) -> np.ndarray:
    """Allocate float32 zeros, aligned so that each group of 16 fills one CPU cache line."""
    n_bytes = 4 * math.prod(shape)
    buffer = np.zeros(n_bytes + _CACHE_LINE_BYTES, np.uint8)
    start = -buffer.ctypes.data % _CACHE_LINE_BYTES
    return buffer[start : start + n_bytes].view(np.float32).reshape(shape)


def _gather_weights(table: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """Gather the weights of the cells that start at the row indices ``firsts``."""
    width = table.shape[-1]
    # Prefetch: scalar reads overlap their memory latency and pull the rows into the cache.
    table.take(firsts * width, mode="wrap")
    return table.reshape(-1, width)[WEIGHTS:].take(firsts, axis=0, mode="wrap")


def _find_non_last_duplicates(cells: np.ndarray, n_cells: int) -> np.ndarray:
    """Return the indices of the tokens whose cell occurs again later in the batch."""
    indices = np.arange(len(cells), dtype=np.int16)
    last_idx = np.empty(n_cells, np.int16)
    last_idx.put(cells, indices, mode="wrap")
    return np.flatnonzero(last_idx.take(cells, mode="wrap") != indices)


def _scatter_add_rows(
    sums: np.ndarray,
    target_idx: np.ndarray,
    rows: np.ndarray,
    duplicate_idx: np.ndarray,
) -> None:
    """Add ``rows`` to ``sums`` at ``target_idx``, in place.

    The last row for each target is added whole. Earlier rows for the same target, listed in
    ``duplicate_idx``, are added two columns at a time.
    """
    updated = sums.take(target_idx, axis=0, mode="wrap")
    row_dtype = f"V{sums.strides[0]}"
    updated += rows
    sums.view(row_dtype).put(target_idx, updated.view(row_dtype), mode="wrap")
    # View each pair of floats as one complex number to halve the number of scatter-adds.
    pairs = (
        rows.take(duplicate_idx, axis=0, mode="wrap", out=updated[: len(duplicate_idx)])
        .view(np.complex64)
        .T
    )
    flat_sums = sums.view(np.complex64).ravel()
    starts = target_idx.take(duplicate_idx) * len(pairs)
    for offset, pair in enumerate(pairs):
        np.add.at(flat_sums[offset:], starts, pair)


def _hash_contexts(
    slots: np.ndarray, offsets: np.ndarray, n_slots: int
) -> list[np.ndarray]:
    """Hash each token's context (preceding tokens in its text, or their range) per template.

    Each token is hashed once, and the hashes are then shifted. An empty context hashes to 0.
    """
    starts = offsets[offsets < len(slots)]

    def lag(values: np.ndarray) -> np.ndarray:
        shifted = np.empty_like(values)
        shifted[1:], shifted[starts] = values[:-1], 0
        return shifted

    token_hashes = (slots + 1).view(np.uint64)
    token_hashes *= GOLDEN_RATIO_64
    pair_hashes = token_hashes * GOLDEN_RATIO_64
    pair_hashes += lag(token_hashes)
    bigram = lag(mix(token_hashes))
    trigram = lag(mix(pair_hashes))
    range_hashes = _RANGE_HASHES.take(slots * N_CONTEXT_RANGES // n_slots, mode="wrap")
    return [bigram, trigram, lag(bigram), lag(range_hashes)]
