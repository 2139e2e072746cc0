"""Word shingle sets, and signatures for candidate pair generation with no false negatives."""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa

from creditloom.llm.arrays import (
    GOLDEN_RATIO_64,
    HashTable,
    as_binary,
    mix,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    sum_segments,
)
from creditloom.llm.texts import TextBatch

# Maximum fraction of a set's parts used as signatures, which leaves room to skip common ones.
_SELECTED_PART_FRACTION = Fraction(4, 5)


@dataclass(frozen=True)
class ShingleSets:
    """Sets of 64-bit hashes: set ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_shingles(cls, texts: TextBatch, width: int) -> ShingleSets:
        """Build each text's sorted, distinct ``width``-word shingle hashes, with A-Z lowercased.

        A text with fewer words yields a single shingle. A text with no words yields an empty set.
        """
        words = texts.lower_ascii().words()
        n_words = np.diff(words.offsets)
        starts = lengths_to_offsets(n_words + width - 1)
        padded = np.zeros(starts[-1] + width, np.uint64)
        padded[concat_ranges(starts[:-1], n_words)] = words.hashes()
        window_hashes = np.zeros(starts[-1], np.uint64)
        for shift in range(width):
            window_hashes *= GOLDEN_RATIO_64
            window_hashes += padded[shift : shift + len(window_hashes)]

        counts = np.maximum(n_words - width + 1, n_words > 0)
        values = mix(window_hashes[concat_ranges(starts[:-1], counts)])
        offsets = lengths_to_offsets(counts)
        for start, end in pairwise(offsets.tolist()):
            values[start:end].sort()
        is_first = values != np.roll(values, 1)
        is_first[offsets[offsets < len(values)]] = True
        unique_indices = np.flatnonzero(is_first)
        return cls(values[unique_indices], np.searchsorted(unique_indices, offsets))

    @classmethod
    def from_arrow(cls, column: pa.Array) -> ShingleSets:
        """Deserialize one set from each value of a binary column."""
        packed = TextBatch.of(column)
        return cls(packed.data.view(np.uint64), packed.offsets // 8)

    def to_arrow(self) -> pa.Array:
        """Serialize each set as one binary value."""
        return as_binary(self.values, self.offsets)

    @property
    def sizes(self) -> np.ndarray:
        """The number of elements in each set."""
        return np.diff(self.offsets)

    def digests(self) -> pa.Array:
        """Return a 16-byte digest identifying each set."""
        halves = [
            sum_segments(hashes, self.offsets)
            for hashes in (self.values, mix(self.values))
        ]
        return as_binary(
            np.column_stack(halves).ravel(), 2 * np.arange(len(self.offsets))
        )


def compute_signatures(
    sets: ShingleSets, threshold: Fraction, common_shingles: HashTable
) -> ShingleSets:
    """Compute signatures such that any two sets meeting ``threshold`` share at least one.

    The hash range is split into parts, and a signature hashes a set's elements within one part.
    Sets that differ in at most ``d`` elements differ in at most ``d`` parts, so under any global
    ordering of signatures they share one of their first ``d + 1``. Parts with many shingles
    outside ``common_shingles`` rank first, so boilerplate rarely produces false candidates.

    The number of parts is a power of two determined by the smaller set of a pair. Each set
    therefore gets signatures for every part count that a smaller matching set could use.
    """
    p, q = threshold.as_integer_ratio()
    sizes = sets.sizes
    is_rare = common_shingles.get(sets.values) == 0

    def count_required_signatures(n_elements: np.ndarray) -> np.ndarray:
        return (q - p) * n_elements // p + 1

    def compute_part_bits(n_elements: np.ndarray) -> np.ndarray:
        n_parts = -(
            -count_required_signatures(n_elements)
            * _SELECTED_PART_FRACTION.denominator
            // _SELECTED_PART_FRACTION.numerator
        )
        return np.frexp(n_parts - 1)[1].astype(np.int64)

    min_bits = compute_part_bits(-(-sizes * p // q))
    n_replicas = (compute_part_bits(sizes) - min_bits + 1) * (sizes > 0)
    set_ids = offsets_to_segment_ids(lengths_to_offsets(n_replicas))
    bits = concat_ranges(min_bits, n_replicas)
    max_signatures = (
        _SELECTED_PART_FRACTION.numerator << bits
    ) // _SELECTED_PART_FRACTION.denominator
    n_signatures = np.minimum(count_required_signatures(sizes[set_ids]), max_signatures)

    element_indices = concat_ranges(sets.offsets[set_ids], sizes[set_ids])
    replicas = ShingleSets(
        sets.values[element_indices], lengths_to_offsets(sizes[set_ids])
    )
    signatures = _hash_selective_parts(
        replicas, is_rare[element_indices], bits, n_signatures
    )
    return ShingleSets(
        signatures, lengths_to_offsets(n_signatures)[lengths_to_offsets(n_replicas)]
    )


def _hash_selective_parts(
    sets: ShingleSets, is_rare: np.ndarray, bits: np.ndarray, n_signatures: np.ndarray
) -> np.ndarray:
    """Split each set into ``2 ** bits`` parts and hash the ``n_signatures`` most selective."""
    part_offsets = lengths_to_offsets(1 << bits)
    top_bits = sets.values >> np.repeat(64 - bits, sets.sizes).view(np.uint64)
    part_ids = np.repeat(part_offsets[:-1], sets.sizes) + top_bits.view(np.int64)
    n_total, n_rare = (
        np.bincount(ids, minlength=part_offsets[-1])
        for ids in (part_ids, part_ids[is_rare])
    )
    penalty = 255 - (np.minimum(n_rare, 15) << 4 | np.minimum(n_total, 15))
    ranked_parts = np.sort(
        (offsets_to_segment_ids(part_offsets) << 8 | penalty) << 32
        | np.arange(part_offsets[-1])
    )
    selected_parts = (
        ranked_parts[concat_ranges(part_offsets[:-1], n_signatures)] & 0xFFFFFFFF
    )

    bounds = lengths_to_offsets(n_total)
    prefix_sums = np.cumulative_sum(sets.values, include_initial=True)
    part_labels = selected_parts + np.repeat(
        (1 << bits) - part_offsets[:-1], n_signatures
    )
    part_sums = (
        prefix_sums[bounds[selected_parts + 1]] - prefix_sums[bounds[selected_parts]]
    )
    return mix(part_sums + part_labels.view(np.uint64) * GOLDEN_RATIO_64)
