"""Text batches stored as flat byte arrays, and helpers for processing them in Spark tasks."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from creditloom.llm.arrays import (
    GOLDEN_RATIO_64,
    mix,
    lengths_to_offsets,
    concat_ranges,
    sum_segments,
)

# Tasks process slices of this size to keep arrays small regardless of the Arrow batch size.
SLICE_BYTES = 1 << 19
SLICE_ROWS = 1 << 11

_PREFIX_BYTE_MASKS = np.array(
    [(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64
)


@dataclass(frozen=True)
class TextBatch:
    """Concatenated UTF-8 texts: text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> TextBatch:
        """Create a view of a string or binary column, treating nulls as empty strings."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        data = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
        return cls(data, offsets - offsets[0])

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def lower_ascii(self) -> TextBatch:
        """Return the texts with A-Z lowercased."""
        is_upper = self.data - ord("A") < 26
        return TextBatch(
            self.data + is_upper.view(np.uint8) * np.uint8(32), self.offsets
        )

    def words(self) -> Spans:
        """Split the texts on ASCII whitespace and return the word spans."""
        is_word_byte = (self.data != ord(" ")) & (self.data - ord("\t") > 4)
        padded = np.concatenate([[False], is_word_byte, [False]])
        prev_in_word = padded[:-1]
        next_in_word = padded[1:]
        is_boundary = prev_in_word != next_in_word
        is_boundary[self.offsets] = True
        starts = np.flatnonzero(is_boundary & next_in_word)
        ends = np.flatnonzero(is_boundary & prev_in_word)
        return Spans(
            self.data, starts, ends - starts, np.searchsorted(starts, self.offsets)
        )


@dataclass(frozen=True)
class Spans:
    """Byte ranges within a batch: text ``i`` has spans ``offsets[i]:offsets[i + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    @cached_property
    def _eight_bytes_from(self) -> np.ndarray:
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        return np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,)).copy()

    def _blocks(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        return (
            self._eight_bytes_from[starts] & _PREFIX_BYTE_MASKS[np.minimum(lengths, 8)]
        )

    def sort_keys(self) -> np.ndarray:
        """Return integer keys that sort the spans by their first seven bytes."""
        return (self._blocks(self.starts, self.lengths).byteswap() >> 8).view(np.int64)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each span's full contents."""
        sums = (
            mix(self._blocks(self.starts, self.lengths))
            + self.lengths.view(np.uint64) * GOLDEN_RATIO_64
        )
        long_spans = np.flatnonzero(self.lengths > 8)
        n_extra_blocks = (self.lengths[long_spans] - 1) // 8
        span_ids = np.repeat(long_spans, n_extra_blocks)
        byte_offsets = 8 * concat_ranges(1, n_extra_blocks)
        block_hashes = mix(
            self._blocks(
                self.starts[span_ids] + byte_offsets,
                self.lengths[span_ids] - byte_offsets,
            )
        )
        sums[long_spans] += sum_segments(
            mix(block_hashes + byte_offsets.view(np.uint64) * GOLDEN_RATIO_64),
            lengths_to_offsets(n_extra_blocks),
        )
        return mix(sums)


def iter_slices(column: pa.Array, target_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Split a text column into row slices of about ``target_bytes`` with a bounded row count."""
    sizes = np.maximum(
        pc.binary_length(column).fill_null(0).to_numpy(), target_bytes // SLICE_ROWS
    )
    slice_starts = np.flatnonzero(
        np.diff(lengths_to_offsets(sizes)[:-1] // target_bytes, prepend=-1)
    )
    return (
        slice(*bounds) for bounds in pairwise([*slice_starts.tolist(), len(column)])
    )


def iter_text_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[TextBatch]:
    """Yield the ``text`` column of a task's input, one slice at a time."""
    for batch in batches:
        for row_slice in iter_slices(batch["text"]):
            yield TextBatch.of(batch["text"][row_slice])


def map_texts(
    df: DataFrame, func: Callable[[TextBatch], Sequence], schema: str
) -> DataFrame:
    """Replace the ``text`` column with the columns ``func`` returns, each with a value per text."""
    result_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(result_schema)

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_slices(batch["text"]):
                columns = {name: batch[name][row_slice] for name in batch.schema.names}
                results = func(TextBatch.of(columns.pop("text")))
                for field, values in zip(arrow_schema, results, strict=True):
                    columns[field.name] = pa.array(values).cast(field.type)
                yield pa.record_batch(columns)

    return df.mapInArrow(
        process_batches,
        StructType(df.drop("text").schema.fields + result_schema.fields),
    )


class CachedBroadcast:
    """A broadcast variable that each Python worker deserializes once and caches across tasks.

    Unlike a plain broadcast, it ships the value's class definition, so the package does not need
    to be installed on executors.
    """

    def __init__(self, spark: SparkSession, value: object) -> None:
        self._broadcast = spark.sparkContext.broadcast(
            {"packed": cloudpickle.dumps(value)}
        )

    @property
    def value(self) -> Any:
        """This worker's cached copy, deserialized on first access."""
        cache = self._broadcast.value
        if "packed" in cache:
            cache["value"] = pickle.loads(cache.pop("packed"))
        return cache["value"]

    def release(self) -> None:
        """Destroy the broadcast. Call only once no query plan depends on it."""
        self._broadcast.destroy()
