"""Size-bounded summaries of distributed data: vector sums, frequent keys and training samples."""

from __future__ import annotations

import sys
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    least,
    lit,
    octet_length,
    shiftrightunsigned,
    xxhash64,
)

from creditloom.llm.arrays import as_binary
from creditloom.operators.keys import LookupTable
from creditloom.operators.ordering import get_top_n
from creditloom.runtime import materialize, create_metadata_df

SHARD_CELLS = 1 << 14
_BATCH_CELLS = 16 * SHARD_CELLS
_SHARD_SCHEMA = "start long, cells binary"


def sum_over_tasks(
    frame: DataFrame,
    accumulate: Callable[[np.ndarray, Iterable[pa.RecordBatch]], None],
    shape: tuple[int, ...],
    dtype: type = np.float64,
    max_tasks: int = sys.maxsize,
) -> np.ndarray:
    """Accumulate each task's rows into a zero-initialised array and return the sum of the arrays.

    The partial sums are merged per shard on the executors, so the driver collects only one array.
    The task count is capped by both ``max_tasks`` and the number of shuffle partitions.
    """

    def sum_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(shape, dtype)
        accumulate(sums, batches)
        if sums.any():
            yield from to_shards(sums)

    def merge_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: defaultdict[int, np.ndarray] = defaultdict(np.float64)
        for batch in batches:
            for start, cells in zip(batch["start"].to_pylist(), batch["cells"]):
                sums[start] += np.frombuffer(cells.as_buffer(), dtype)
        for start, cells in sums.items():
            yield _build_shard_batch(
                np.array([start]), pa.array([cells.astype(dtype).tobytes()])
            )

    n_tasks = min(
        max_tasks, int(frame.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    shards_df = (
        frame.coalesce(n_tasks)
        .mapInArrow(sum_partition, _SHARD_SCHEMA)
        .repartition("start")
    )
    return from_shards(shards_df.mapInArrow(merge_shards, _SHARD_SCHEMA), shape, dtype)


def to_shards(array: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Split an array into shards of contiguous ``cells`` at offset ``start``, in small batches."""
    for batch_start in range(0, array.size, _BATCH_CELLS):
        cells = array.ravel()[batch_start : batch_start + _BATCH_CELLS]
        starts = np.arange(0, len(cells), SHARD_CELLS)
        yield _build_shard_batch(
            batch_start + starts, as_binary(cells, np.append(starts, len(cells)))
        )


def from_shards(
    shards_df: DataFrame, shape: tuple[int, ...], dtype: type = np.float32
) -> np.ndarray:
    """Reassemble an array split by ``to_shards``, filling missing shards with zeros."""
    array = np.zeros(shape, dtype)
    table = shards_df.select("start", "cells").toArrow()
    for start, cells in zip(table["start"].to_pylist(), table["cells"]):
        array.ravel()[start : start + SHARD_CELLS] = np.frombuffer(
            cells.as_buffer(), dtype
        )
    return array


def _build_shard_batch(starts: np.ndarray, cells: pa.Array) -> pa.RecordBatch:
    return pa.record_batch({"start": starts, "cells": cells.cast(pa.binary())})


class FrequencyTable:
    """A materialized, distributed table of keys and their ``count``.

    Only a histogram of the counts is collected. Its size is at most about the square root of the
    total count.
    """

    def __init__(self, frame: DataFrame, is_stored: bool = False) -> None:
        self.frame = frame if is_stored else materialize(frame)
        histogram = self.frame.groupBy("count").agg(F.count("*")).collect()
        self._keys_per_count = sorted(map(tuple, histogram), reverse=True)
        self.n_keys = sum(n_keys for _, n_keys in self._keys_per_count)
        self.total = sum(count * n_keys for count, n_keys in self._keys_per_count)

    def most_frequent(self, limit: int) -> pa.Table:
        """Return up to ``limit`` of the most frequent keys, excluding ties that span the cutoff."""
        for count, n_keys in self._keys_per_count:
            limit -= n_keys
            if limit < 0:
                return self.frame.where(col("count") > count).toArrow()
        return self.frame.toArrow()


def sample_training_data(
    labelled_df: DataFrame, max_rows: int, max_bytes: int, balanced: bool = False
) -> DataFrame:
    """Sample distinct ``text`` and ``label`` rows within both limits, adding a ``draw`` hash.

    Sampling is deterministic and depends only on row contents. Texts are never truncated, but each
    counts for at most 1% of ``max_bytes``, since the size of its hashed features is also bounded.
    A balanced sample has about the same number of rows per label, or all rows of a rare label.
    """
    labelled_df = labelled_df.select(
        "text", "label", xxhash64("text", "label").alias("draw")
    )
    size = least(coalesce(octet_length("text"), lit(0)), lit(max_bytes // 100))
    keys_df = labelled_df.select("label", "draw", size.alias("size")).distinct()
    priority = shiftrightunsigned("draw", 1).cast("double")
    if balanced:
        keys_df = materialize(keys_df)
        keys_df = LookupTable(keys_df.groupBy("label").count(), ["label"]).attach(
            keys_df
        )
        priority *= col("count")
    priority_df = keys_df.select(priority.alias("priority"), "draw", "size")
    candidates = get_top_n(priority_df, [asc("priority")], max_rows).collect()
    sampled_keys = []
    for _, row_hash, n_bytes in sorted(candidates):
        max_bytes -= n_bytes
        if max_bytes >= 0:
            sampled_keys.append((row_hash,))
    sampled_keys_df = broadcast(
        create_metadata_df(labelled_df.sparkSession, sampled_keys, "draw long")
    )
    return labelled_df.join(sampled_keys_df, "draw", "left_semi").distinct()
