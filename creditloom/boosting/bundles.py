"""Lossless feature bundling, which dictionary-encodes adjacent binned features as one code.

One-hot indicators of a category, or aggregates of one column, have few distinct combinations. Each
row is added once to the sum for its combination, and only those sums are expanded into per-feature
histograms. This extends the exclusive feature bundling of Ke et al. (2017) to features that are
not mutually exclusive.

Storage is sparse: when many rows share one combination, such as the card features of customers
without a credit card, only the remaining rows are stored and scanned.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import batched, groupby
from operator import itemgetter

import numpy as np

from creditloom.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

# Expanding a code's sum costs as much as adding an unbundled row, so a code should cover many rows.
_ROWS_PER_CODE = 32
_FEWEST_CODES, _MOST_CODES = 256, 2048

# Above this fraction of rows, a zero-masked full scan is cheaper than gathering a group's codes.
_DENSE_ROW_FRACTION = 0.6

# A bundle reuses an existing row set if its nonzero rows make up at least this much of the union.
_MIN_ROW_OVERLAP = 0.9

# Bundles are gathered and expanded in batches small enough to fit in the CPU cache.
_BUNDLES_PER_PART = 8


@dataclass(frozen=True)
class FeatureBundles:
    """Runs of adjacent features encoded as one code per row and stored sparsely in ``parts``.

    Each part stores the rows of one of the ``row_sets``; all other rows have code 0. A part is a
    tuple of:

    - the index of its row set
    - the codes, indexed by bundle and stored row
    - each bundle's offset into the part's code range
    - a lookup table of bins by feature and code
    - the codes sorted by feature and bin
    - the feature, bin and start offset of each run in that sort order

    The sort order omits each feature's most common bin (``commonest``), whose sum is derived by
    subtracting the other bins from the total. ``places`` maps each feature to its part, its bundle
    within that part, and its offset in the lookup table.

    Row sets are stored as bitmaps because they are transferred on every pass.

    Indexing by feature behaves like the original (features, rows) bin array. Many trees split on
    the same features, so decoded columns and unpacked row sets are cached, but never pickled.
    """

    places: np.ndarray
    commonest: np.ndarray
    shape: tuple[int, int]
    row_sets: Sequence[np.ndarray]
    parts: Sequence[tuple]

    @classmethod
    def of(cls, bins: np.ndarray) -> FeatureBundles:
        """Build bundles from a (features, rows) bin array."""
        bundles = list(_build_bundles(np.ascontiguousarray(bins)))
        row_sets = []
        parts = []
        bin_lookups = (bin_lookup for *_, table in bundles for bin_lookup in table)
        default_bins = np.array(
            [np.bincount(bin_lookup).argmax() for bin_lookup in bin_lookups],
            dtype=bins.dtype,
        )
        locations = np.empty((len(bins), 3), dtype=np.int32)
        for bitmap, bundle_group in _group_by_row_set(bundles):
            row_indices = _bitmap_to_indices(bitmap)
            for part_bundles in _split_into_parts(bundle_group):
                offset = 0
                for bundle_idx, (first_feature, _, table) in enumerate(part_bundles):
                    for feature, bin_lookup in enumerate(table, first_feature):
                        locations[feature] = len(parts), bundle_idx, offset
                        offset += len(bin_lookup)
                parts.append(
                    (
                        len(row_sets),
                        *_build_part_arrays(part_bundles, row_indices, default_bins),
                    )
                )
            row_sets.append(bitmap)
        return cls(locations, default_bins, bins.shape, row_sets, parts)

    @cached_property
    def _unpacked(self) -> dict[int, np.ndarray]:
        return {}

    @cached_property
    def _columns(self) -> dict[int, np.ndarray]:
        return {}

    def __reduce__(self) -> tuple:
        return FeatureBundles, (
            self.places,
            self.commonest,
            self.shape,
            self.row_sets,
            self.parts,
        )

    def _listed(self, row_set_idx: int) -> np.ndarray:
        if row_set_idx not in self._unpacked:
            self._unpacked[row_set_idx] = _bitmap_to_indices(self.row_sets[row_set_idx])
        return self._unpacked[row_set_idx]

    def __getitem__(self, feature: int) -> np.ndarray:
        if feature not in self._columns:
            self._columns[feature] = self._decoded(feature)
        return self._columns[feature]

    def _decoded(self, feature: int) -> np.ndarray:
        part_idx, bundle_idx, offset = self.places[feature].tolist()
        row_set_idx, codes, _, table, *_ = self.parts[part_idx]
        stored_bins = table[offset:].take(codes[bundle_idx], mode="wrap")
        if len(stored_bins) == self.shape[1]:
            return stored_bins
        column = np.full(self.shape[1], table[offset])
        column[self._listed(row_set_idx)] = stored_bins
        return column

    def sums(
        self,
        values: np.ndarray,
        group_masks: Sequence[np.ndarray],
        features: np.ndarray,
        n_bins: int,
    ) -> np.ndarray:
        """Sum per-row complex values by group, feature and bin. Each group is a boolean row mask."""
        hists = np.zeros((len(group_masks), self.shape[0], n_bins), dtype=complex)
        parts = [
            self.parts[part_idx] for part_idx in np.unique(self.places[features, 0])
        ]
        for group_hist, group_mask in zip(hists, group_masks):
            masked_values = values * group_mask
            total = masked_values.sum()
            for row_set_idx, row_set_parts in groupby(parts, key=itemgetter(0)):
                positions, selected_values = _select_group_rows(
                    self._listed(row_set_idx), group_mask, masked_values
                )
                implicit_sum = total - selected_values.sum()
                for (
                    _,
                    codes,
                    offsets,
                    _,
                    order,
                    (run_features, run_bins, run_starts),
                ) in row_set_parts:
                    codes = (
                        codes
                        if positions is None
                        else codes.take(positions, axis=1, mode="wrap")
                    )
                    code_sums = _sum_by_code(
                        codes, offsets, selected_values, implicit_sum
                    ).take(order, mode="wrap")
                    group_hist[run_features, run_bins] = np.add.reduceat(
                        code_sums, run_starts
                    )
            group_hist[np.arange(len(group_hist)), self.commonest] = (
                total - group_hist.sum(axis=1)
            )
        return hists.take(features, axis=1)


def _build_bundles(bins: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each bundle's first feature, row codes (0 is the most frequent) and lookup table."""
    first_feature = 0
    for end, codes, n_codes in _encode_feature_combinations(bins):
        codes = np.roll(np.arange(n_codes), np.bincount(codes).argmax()).take(codes)
        representative_rows = np.empty(n_codes, dtype=np.intp)
        representative_rows[codes] = np.arange(len(codes))
        table = bins[first_feature:end].take(representative_rows, axis=1)
        yield first_feature, codes.astype(np.min_scalar_type(n_codes - 1)), table
        first_feature = end


def _group_by_row_set(bundles: Sequence[tuple]) -> list[tuple[np.ndarray, list[tuple]]]:
    """Group bundles under shared row bitmaps that cover all of their nonzero codes."""
    groups = []
    for bundle in sorted(bundles, key=lambda bundle: -np.count_nonzero(bundle[1])):
        n_nonzero = np.count_nonzero(bundle[1])
        nonzero_bitmap = np.packbits(bundle[1] > 0)
        for group_bitmap, bundle_group in reversed(groups):
            if (
                n_nonzero
                >= _MIN_ROW_OVERLAP
                * np.bitwise_count(group_bitmap | nonzero_bitmap).sum()
            ):
                group_bitmap |= nonzero_bitmap
                bundle_group.append(bundle)
                break
        else:
            groups.append((nonzero_bitmap, [bundle]))
    return groups


def _bitmap_to_indices(bitmap: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.unpackbits(bitmap).view(bool))


def _split_into_parts(bundles: Sequence[tuple]) -> Iterator[Sequence[tuple]]:
    """Batch bundles by code dtype size, so that stacking their codes does not upcast them."""
    for itemsize in sorted({codes.itemsize for _, codes, _ in bundles}):
        yield from batched(
            (bundle for bundle in bundles if bundle[1].itemsize == itemsize),
            _BUNDLES_PER_PART,
        )


def _build_part_arrays(
    bundles: Sequence[tuple], row_indices: np.ndarray, default_bins: np.ndarray
) -> tuple:
    """Build the codes, offsets, lookup table, sort order and runs for one part."""
    offsets = np.cumsum([0, *(table.shape[1] for *_, table in bundles)])
    orders, all_runs = [], []
    for offset, (first_feature, _, table) in zip(offsets, bundles):
        order, runs = _index_codes_by_bin(
            table,
            default_bins[first_feature : first_feature + len(table)],
            first_feature,
        )
        runs[2] += sum(map(len, orders))
        orders.append((offset + order).astype(np.min_scalar_type(offsets[-1])))
        all_runs.append(runs)
    codes = np.stack([codes.take(row_indices) for _, codes, _ in bundles])
    tables = np.concatenate([table.ravel() for *_, table in bundles])
    runs = np.hstack(all_runs)
    runs = runs.astype(np.min_scalar_type(runs.max(initial=0)))
    return codes, offsets.tolist(), tables, np.concatenate(orders), runs


def _index_codes_by_bin(
    table: np.ndarray, excluded_bins: np.ndarray, first_feature: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the codes sorted by feature and bin, and each run's feature, bin and start offset."""
    codes = table.argsort(axis=1, kind="stable")
    bins = np.take_along_axis(table, codes, axis=1)
    keep_mask = bins != excluded_bins[:, None]
    features = keep_mask.nonzero()[0]
    bins = bins[keep_mask].astype(np.intp)
    starts = np.flatnonzero(np.diff(features, prepend=-1) | np.diff(bins, prepend=-1))
    return codes[keep_mask], np.array(
        [first_feature + features[starts], bins[starts], starts], dtype=np.int32
    )


def _select_group_rows(
    row_indices: np.ndarray, group_mask: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray | None, np.ndarray]:
    """Return the positions in ``row_indices`` to scan (None for a full scan) and their values."""
    positions = np.flatnonzero(group_mask.take(row_indices, mode="wrap"))
    if len(positions) > _DENSE_ROW_FRACTION * len(row_indices):
        return None, values.take(row_indices, mode="wrap")
    return positions, values.take(row_indices.take(positions), mode="wrap")


def _sum_by_code(
    codes: np.ndarray, offsets: Sequence[int], values: np.ndarray, implicit_sum: complex
) -> np.ndarray:
    """Sum values by code for each bundle in a part.

    ``implicit_sum`` is the total of the rows outside the part's row set, which have code 0.
    """
    sums = np.zeros(offsets[-1], dtype=complex)
    for offset, bundle_codes in zip(offsets, codes):
        sums[offset] = implicit_sum
        np.add.at(sums[offset:], bundle_codes.astype(np.intp), values)
    return sums


def _encode_feature_combinations(
    bins: np.ndarray,
) -> Iterator[tuple[int, np.ndarray, int]]:
    """Yield (end index, row codes, code count) for each feature run with low joint cardinality."""
    max_codes = min(max(bins.shape[1] // _ROWS_PER_CODE, _FEWEST_CODES), _MOST_CODES)
    codes = np.zeros(bins.shape[1], dtype=np.intp)
    n_codes = 1
    for feature, column in enumerate(bins):
        keys = codes * (int(column.max()) + 1) + column
        is_present = np.bincount(keys) > 0
        if np.count_nonzero(is_present) > max_codes:
            yield feature, codes, n_codes
            keys, is_present = column, np.bincount(column) > 0
        codes = (is_present.cumsum() - 1).take(keys)
        n_codes = np.count_nonzero(is_present)
    if len(bins):
        yield len(bins), codes, n_codes
