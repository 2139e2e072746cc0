"""Exact Jaccard self-join over one tile of sets, using set relations to skip redundant work.

Based on Wang, Qin, Lin, Zhang and Chang, "Leveraging Set Relations in Exact Set Similarity Join"
(2017). Posting lists are split into blocks by set size and sorted by token position, so a probe
skips the rest of a block at the first entry that fails the positional filter. A set known to be
highly similar to an already processed set skips probing and derives its matches incrementally.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np

from creditloom.llm.arrays import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    find_run_offsets,
    sum_segments,
)
from creditloom.llm.shingles import ShingleSets


class InvertedIndex:
    """Sets stored as sorted token IDs, rarest first, with a posting list for each token."""

    def __init__(self, sets: ShingleSets) -> None:
        self.offsets = sets.offsets
        self.sizes = sets.sizes
        self.owner = offsets_to_segment_ids(sets.offsets)
        order = sets.values.argsort()
        run_offsets = find_run_offsets(sets.values[order])
        frequency_order = np.diff(run_offsets).argsort(kind="stable")
        self._holders = self.owner[order]
        self._list_starts = run_offsets[frequency_order]
        self.list_lengths = np.diff(run_offsets)[frequency_order]
        token_ids = np.repeat(frequency_order.argsort(), np.diff(run_offsets))
        self.tokens = np.sort(self._holders << 32 | token_ids) & 0xFFFFFFFF
        self._marks = np.zeros(len(frequency_order), bool)

    def __getitem__(self, set_id: int) -> np.ndarray:
        return self.tokens[self.offsets[set_id] : self.offsets[set_id + 1]]

    def holds(self, set_id: int, tokens: np.ndarray) -> np.ndarray:
        """Return a boolean mask of which tokens the set contains."""
        self._marks[self[set_id]] = True
        is_present = self._marks[tokens]
        self._marks[self[set_id]] = False
        return is_present

    def overlaps(self, tokens: np.ndarray) -> np.ndarray:
        """Count how many of the given tokens each set contains."""
        entries = concat_ranges(self._list_starts[tokens], self.list_lengths[tokens])
        return np.bincount(self._holders[entries], minlength=len(self.sizes))


class SkipJoin:
    """Self-join that finds all pairs of sets whose Jaccard similarity meets the threshold."""

    def __init__(self, sets: ShingleSets, threshold: Fraction) -> None:
        self._p, self._q = threshold.as_integer_ratio()
        self._sets = index = InvertedIndex(sets)
        self._stride = index.sizes.max() + 1

        prefix_lengths = index.sizes - self._smallest_partner(index.sizes) + 1
        entries = concat_ranges(index.offsets[:-1], prefix_lengths)
        positions = concat_ranges(0, prefix_lengths)
        set_ids = index.owner[entries]
        block_keys = index.tokens[entries] * self._stride + index.sizes[set_ids]
        order = np.lexsort((positions, block_keys))
        self._block_offsets = find_run_offsets(block_keys[order])
        self._block_keys = block_keys[order[self._block_offsets[:-1]]]
        self._entry_keys = (
            offsets_to_segment_ids(self._block_offsets) * self._stride
            + positions[order]
        )
        self._entry_members = set_ids[order]

    def answers(self) -> Iterator[tuple[int, int, np.ndarray]]:
        """Yield (lowest ID in the connected component, set ID, matches) for each matched set."""
        index = self._sets
        visited = np.zeros(len(index.sizes), bool)
        for root_id in range(len(visited)):
            if (
                visited[root_id]
                or len(matches := self._verified(root_id, self.candidates(root_id)))
                == 0
            ):
                continue
            yield root_id, root_id, matches
            visited[root_id] = visited[matches] = True
            stack = [(root_id, index.overlaps(index[root_id]), matches)]
            while stack:
                base_id, base_overlaps, neighbors = stack.pop()
                for set_id in neighbors.tolist():
                    overlaps, matches = self._derive(set_id, base_id, base_overlaps)
                    yield root_id, set_id, matches
                    if len(unvisited := matches[~visited[matches]]):
                        visited[unvisited] = True
                        stack.append((set_id, overlaps, unvisited))

    def candidates(self, set_id: int) -> np.ndarray:
        """Return the other sets that pass the prefix, length and positional filters."""
        size = self._sets.sizes[set_id]
        min_size = self._smallest_partner(size)
        prefix_keys = self._sets[set_id][: size - min_size + 1] * self._stride
        remaining = size - np.arange(len(prefix_keys))
        max_sizes = np.minimum(
            remaining * (self._p + self._q) // self._p - size, self._stride - 1
        )
        block_starts = self._block_keys.searchsorted(prefix_keys + min_size)
        block_ends = self._block_keys.searchsorted(prefix_keys + max_sizes, "right")
        blocks = concat_ranges(block_starts, block_ends - block_starts)

        sizes = self._block_keys[blocks] % self._stride
        max_entry_keys = (
            blocks * self._stride + sizes - self._required_overlap(size, sizes)
        )
        starts = self._block_offsets[blocks]
        ends = self._entry_keys.searchsorted(max_entry_keys, "right")
        candidate_ids = self._entry_members[concat_ranges(starts, ends - starts)]
        return np.flatnonzero(np.bincount(candidate_ids[candidate_ids != set_id]))

    def _verified(self, set_id: int, candidates: np.ndarray) -> np.ndarray:
        index = self._sets
        sizes = self._sets.sizes[candidates]
        is_shared = index.holds(
            set_id, index.tokens[concat_ranges(index.offsets[candidates], sizes)]
        )
        overlaps = sum_segments(is_shared.astype(np.int32), lengths_to_offsets(sizes))
        return candidates[
            overlaps >= self._required_overlap(index.sizes[set_id], sizes)
        ]

    def _derive(
        self, set_id: int, base_id: int, base_overlaps: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute a set's overlaps and matches incrementally from a similar set's overlaps."""
        index = self._sets
        added_tokens = index[set_id][~index.holds(base_id, index[set_id])]
        removed_tokens = index[base_id][~index.holds(set_id, index[base_id])]
        overlaps = (
            base_overlaps
            + index.overlaps(added_tokens)
            - index.overlaps(removed_tokens)
        )
        is_match = overlaps >= self._required_overlap(index.sizes[set_id], index.sizes)
        is_match[set_id] = False
        return overlaps, np.flatnonzero(is_match)

    def _smallest_partner(self, sizes: np.ndarray) -> np.ndarray:
        return -(-sizes * self._p // self._q)

    def _required_overlap(self, size: int, sizes: np.ndarray) -> np.ndarray:
        return -((-size - sizes) * self._p // (self._p + self._q))
