"""Pack documents into training sequences using best-fit decreasing bin packing.

Follows Ding et al., "Fewer Truncations Improve Language Modeling" (2024).
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    col,
    collect_list,
    concat,
    desc,
    inline,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from creditloom.llm.arrays import (
    as_binary,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
)
from creditloom.llm.texts import CachedBroadcast, TextBatch, map_texts
from creditloom.llm.tokenizing import pre_tokens_to_arrow, load_encoder
from creditloom.runtime import materialize, union_all

SEQUENCE_TOKENS = 2048

_PIECES_SCHEMA = (
    "pieces array<struct<piece: int, start: long, length: long, ids: binary>>"
)

# Each pool has its own range of sequence IDs. IDs for full-length pieces start after all pools.
_SEQUENCES_PER_POOL = 1 << 30
_FIRST_FULL_SEQUENCE = 1 << 52


def chunk_documents(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    capacity: int = SEQUENCE_TOKENS,
    end_id: int = 0,
) -> DataFrame:
    """Tokenize documents, append ``end_id``, and split only those longer than ``capacity``.

    Returns ``doc_id``, a zero-based ``piece`` index, ``start`` within the document, ``length`` and
    ``ids`` as little-endian uint32. Only a document's first piece can be shorter than ``capacity``.
    A null or empty text yields just the end token. Every row is treated as a document, even if
    its ID is null or duplicated.
    """
    encoder_bc = CachedBroadcast(docs.sparkSession, load_encoder(tokenizer_path))

    def chunk_batch(texts: TextBatch) -> list[pa.Array]:
        pre_tokens = encoder_bc.value.pre_tokens(texts)
        ids, offsets = encoder_bc.value.encode(pre_tokens_to_arrow(pre_tokens))
        offsets = offsets[pre_tokens.offsets]
        ids = np.insert(ids, offsets[1:], end_id)
        doc_lengths = np.diff(offsets) + 1
        piece_counts = -(-doc_lengths // capacity)
        piece_offsets = lengths_to_offsets(piece_counts)
        piece_idx = concat_ranges(0, piece_counts)
        end = ((doc_lengths - 1) % capacity + 1)[
            offsets_to_segment_ids(piece_offsets)
        ] + piece_idx * capacity
        length = np.minimum(end, capacity)
        fields = [
            piece_idx,
            end - length,
            length,
            as_binary(ids, lengths_to_offsets(length)),
        ]
        pieces = pa.StructArray.from_arrays(fields, ["piece", "start", "length", "ids"])
        return [pa.ListArray.from_arrays(piece_offsets, pieces)]

    nested_df = map_texts(docs.select("doc_id", "text"), chunk_batch, _PIECES_SCHEMA)
    return nested_df.select("doc_id", inline("pieces"))


def pack(
    pieces_df: DataFrame, capacity: int = SEQUENCE_TOKENS, pool_pieces: int = 100_000
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` in that sequence, leaving no gaps.

    A full-length piece forms its own sequence and skips the shuffle. The rest are hash-partitioned
    into pools of about ``pool_pieces``. Each pool has the length distribution of the corpus and is
    packed independently: Spark sorts it by descending length and the rows are streamed, so a task
    only keeps the IDs of its open bins in memory.

    Ties are broken by ``doc_id`` and ``piece``, regardless of partitioning. Other columns are
    preserved, but existing ``sequence_id`` and ``offset`` columns are replaced. Empty input gives
    empty output. A length outside 1 to ``capacity`` raises an error.
    """
    pieces_df = materialize(pieces_df.drop("sequence_id", "offset"))
    is_full = col("length").eqNullSafe(capacity)
    full_sequence_id = _FIRST_FULL_SEQUENCE + monotonically_increasing_id()
    full_df = pieces_df.where(is_full).withColumns(
        {"sequence_id": full_sequence_id, "offset": lit(0)}
    )
    short_df = pieces_df.where(~is_full)
    n_pools = max(1, math.ceil(short_df.count() / pool_pieces))
    pool_id = pmod(xxhash64("doc_id", "piece", "length"), lit(n_pools))
    sorted_df = (
        short_df.withColumn("sequence_id", pool_id * _SEQUENCES_PER_POOL)
        .repartition(n_pools, "sequence_id")
        .sortWithinPartitions("sequence_id", desc("length"), "doc_id", "piece")
    )

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bins = OpenBins(capacity, first_id=0)
        for batch in batches:
            assignments = np.empty((2, batch.num_rows), np.int64)
            rows = zip(batch["sequence_id"].to_pylist(), batch["length"].to_pylist())
            for row_idx, (first_id, length) in enumerate(rows):
                if first_id != bins.first_id:
                    bins = OpenBins(capacity, first_id)
                assignments[:, row_idx] = bins.place(length)
            packed_batch = batch.drop_columns("sequence_id").append_column(
                "sequence_id", assignments[0]
            )
            yield packed_batch.append_column("offset", assignments[1])

    packed_df = sorted_df.mapInArrow(
        pack_partition, StructType(list(sorted_df.schema)).add("offset", "long")
    )
    return union_all(packed_df, full_df)


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids`` and its pieces' ``doc_ids`` and ``offsets``."""
    sorted_pieces = array_sort(collect_list(struct("offset", "doc_id", "ids")))
    return (
        packed_df.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x)).alias(
                "ids"
            ),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )


class OpenBins:
    """Open bins indexed by remaining capacity, with a segment tree for best-fit lookup.

    Leaf ``r`` holds ``r`` if some bin has exactly that much capacity left, and 0 otherwise. Each
    internal node holds the maximum of its subtree. Lookups and updates are O(log capacity).
    """

    def __init__(self, capacity: int, first_id: int) -> None:
        self.first_id = self._next_id = first_id
        self._capacity = capacity
        self._leaves = 1 << capacity.bit_length()
        self._tree = [0] * (2 * self._leaves)
        self._with_room: list[list[int]] = [[] for _ in range(capacity)]

    def place(self, length: int) -> tuple[int, int]:
        """Add a piece to the fullest bin it fits in, or a new one; return the bin ID and offset."""
        if not 0 < length <= self._capacity:
            raise ValueError(
                f"a piece must have 1 to {self._capacity} tokens, not {length}"
            )
        if self._tree[1] < length:
            free_space, bin_id = self._capacity, self._next_id
            self._next_id += 1
        else:
            free_space = self._tightest(length)
            bin_id = self._with_room[free_space].pop()
            self._update(free_space)
        if remaining := free_space - length:
            self._with_room[remaining].append(bin_id)
            self._update(remaining)
        return bin_id, self._capacity - free_space

    def _tightest(self, length: int) -> int:
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._tree[2 * node] < length)
        return node - self._leaves

    def _update(self, free_space: int) -> None:
        node = self._leaves + free_space
        max_free = free_space if self._with_room[free_space] else 0
        while node and self._tree[node] != max_free:
            self._tree[node] = max_free
            node, max_free = node // 2, max(max_free, self._tree[node ^ 1])
