"""NumPy building blocks for tasks: ragged ranges, hash mixing and a lookup table."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit values, one to one."""
    mixed = values ^ (values >> 30)
    mixed *= _MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where consecutive runs of these lengths start, followed by their total."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """For each element of consecutive runs, the number of its run."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """The ranges from each start over each length, one after another."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def sum_segments(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of each run along the first axis; zero for an empty run."""
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), values.dtype)
    filled = np.flatnonzero(np.diff(offsets))
    sums[filled] = np.add.reduceat(values, offsets[filled])
    return sums


def find_run_offsets(ordered: np.ndarray) -> np.ndarray:
    """The offsets of the runs of equal neighbours."""
    changes = np.ones(len(ordered) + 1, bool)
    changes[1:-1] = ordered[1:] != ordered[:-1]
    return np.flatnonzero(changes)


def as_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """One binary value per run, holding the bytes of its elements."""
    buffers = [None, pa.py_buffer(offsets * values.itemsize), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


class HashTable:
    """A read-only map from distinct, well-mixed 64-bit keys to non-zero values.

    It is two flat arrays with linear probing, at most half full, and is probed for a whole
    batch of keys at a time.
    """

    def __init__(self, keys: np.ndarray, values: np.ndarray) -> None:
        self._mask = (1 << (2 * len(keys)).bit_length()) - 1
        self._keys = np.zeros(self._mask + 1, np.int64)
        self._values = np.zeros(self._mask + 1, values.dtype)
        keys = keys.view(np.int64)
        slots = keys & self._mask
        while len(keys):
            free = self._values[slots] == 0
            self._keys[slots[free]] = keys[free]
            placed = self._keys[slots] == keys
            self._values[slots[placed]] = values[placed]
            keys = keys[~placed]
            values = values[~placed]
            slots = (slots[~placed] + 1) & self._mask

    def get(self, keys: np.ndarray) -> np.ndarray:
        """The value of each key, or zero where it is absent."""
        keys = keys.view(np.int64)
        slots = keys & self._mask
        found = self._values[slots]
        pending = np.flatnonzero((self._keys[slots] != keys) & (found != 0))
        slots = slots[pending]
        while len(pending):
            slots = (slots + 1) & self._mask
            found[pending] = values = self._values[slots]
            occupied_by_other = (self._keys[slots] != keys[pending]) & (values != 0)
            pending = pending[occupied_by_other]
            slots = slots[occupied_by_other]
        return found
