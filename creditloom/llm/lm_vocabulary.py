"""Build the language model's distributed vocabulary, and encode texts as slots (token IDs)."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate, batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr, monotonically_increasing_id, size

from creditloom.functions.workers import freeze_gc_objects
from creditloom.llm.arrays import HashTable, as_binary, sum_segments
from creditloom.llm.gathering import FrequencyTable, sum_over_tasks
from creditloom.llm.maxent import UNKNOWN_SLOT, get_level_spans, tokens_of
from creditloom.llm.texts import (
    CachedBroadcast,
    TextBatch,
    map_texts,
    iter_slices,
    iter_text_batches,
)
from creditloom.runtime import create_metadata_df
from creditloom.sources.scratch import ScratchSpace

BROADCAST_TOKENS = 500_000

_SLICES_PER_COUNT = 32


@dataclass(frozen=True)
class Vocabulary:
    """Each training ``token`` with its ``count`` and ``slot``, numbered alphabetically from 1."""

    counts: FrequencyTable

    @classmethod
    def learn(cls, docs: DataFrame, scratch: ScratchSpace) -> Vocabulary:
        """Count the tokens of all texts, save them to ``scratch``, and assign each a slot."""
        sort_cols = ("sort_key", "token")
        sorted_df = (
            _count_tokens(docs)
            .repartitionByRange(*sort_cols)
            .sortWithinPartitions(*sort_cols)
        )
        partition_expr = "spark_partition_id() AS part"
        index_expr = f"monotonically_increasing_id() % {2**33}"
        saved_df = scratch.save(
            sorted_df.selectExpr(
                "token", "count", partition_expr, f"{index_expr} AS place"
            )
        )
        partition_sizes = dict(sorted(saved_df.groupBy("part").count().collect()))
        partition_offsets = zip(
            partition_sizes, accumulate(partition_sizes.values(), initial=1)
        )
        offsets_df = broadcast(
            create_metadata_df(
                docs.sparkSession, partition_offsets, "part int, first long"
            )
        )
        indexed_df = saved_df.join(offsets_df, "part").selectExpr(
            "token", "count", "first + place AS slot"
        )
        return cls(FrequencyTable(indexed_df, is_stored=True))

    @property
    def n_slots(self) -> int:
        """The number of slots: one per token, plus one shared by all unknown tokens."""
        return self.counts.n_keys + 1

    def masses(self, span: int = 1, dtype: type = np.float64) -> np.ndarray:
        """Sum the add-one smoothed counts per ``span`` slots. The unknown slot has mass 1."""
        coarse_span, coarse_masses = self._coarse_masses
        if span >= coarse_span:
            starts = np.arange(0, len(coarse_masses), span // coarse_span)
            return np.add.reduceat(coarse_masses, starts).astype(dtype)

        def fill_masses(masses: np.ndarray, batches: Iterable[pa.RecordBatch]) -> None:
            for batch in batches:
                masses[batch["choice"].to_numpy()] = batch["mass"].to_numpy()

        n_cores = self.counts.frame.sparkSession.sparkContext.defaultParallelism
        shape = (math.ceil(self.n_slots / span),)
        return sum_over_tasks(
            self._masses_by_choice(span), fill_masses, shape, dtype, n_cores
        )

    @cached_property
    def _coarse_masses(self) -> tuple[int, np.ndarray]:
        """The span and masses of the finest level that is small enough to collect.

        All coarser levels are rolled up from this one.
        """
        span = min(
            s
            for s in get_level_spans(self.n_slots)
            if self.n_slots <= s * BROADCAST_TOKENS
        )
        return (
            span,
            self._masses_by_choice(span).toArrow().sort_by("choice")["mass"].to_numpy(),
        )

    def _masses_by_choice(self, span: int) -> DataFrame:
        known_df = self.counts.frame.select("slot", "count")
        unknown_df = create_metadata_df(
            known_df.sparkSession, [(UNKNOWN_SLOT, 0)], "slot long, count long"
        )
        masses_df = known_df.union(unknown_df).selectExpr(
            f"slot DIV {span} AS choice", "count + 1 AS mass"
        )
        return (
            masses_df
            if span == 1
            else masses_df.groupBy("choice").agg(expr("sum(mass) AS mass"))
        )

    def encode(
        self, docs: DataFrame, scratch: ScratchSpace, broadcast_tokens: int
    ) -> DataFrame:
        """Return each text's ``doc_id``, unique ``row`` ID, packed ``slots`` and unigram stats.

        Up to ``broadcast_tokens`` most frequent tokens are resolved by a broadcast lookup, and the
        rest are joined to the vocabulary. The result reads from ``scratch``, which must stay open.
        """
        top_tokens = self.counts.most_frequent(broadcast_tokens)
        dtype = get_slot_dtype(self.n_slots)
        token_index = HashTable(
            top_tokens["token"].to_numpy(), np.arange(1, len(top_tokens) + 1)
        )
        slots = np.append(UNKNOWN_SLOT, top_tokens["slot"].to_numpy()).astype(dtype)
        log_counts = np.log10(np.append(0, top_tokens["count"].to_numpy()) + 1)
        lookup_bc = CachedBroadcast(docs.sparkSession, (token_index, slots, log_counts))
        partial_df = map_texts(
            docs.select("doc_id", "text"),
            lambda texts: _look_up_tokens(texts, *lookup_bc.value),
            "n_tokens long, log_counts double, slots binary, rare array<long>",
        )
        partial_df = scratch.save(
            partial_df.withColumn("row", monotonically_increasing_id())
        )
        lookup_bc.release()
        rare_df = (
            partial_df.selectExpr("row", "posexplode(rare) AS (at, token)")
            .join(self.counts.frame.hint("merge"), "token")
            .repartition("row")
            .groupBy("row")
            .agg(
                expr("collect_list(struct(at, slot)) AS found"),
                expr("count(1) AS rare_known"),
                expr("sum(log10(count + 1)) AS rare_logs"),
            )
        )
        counted_df = partial_df.withColumn("n_rare", size("rare")).drop("rare")
        joined_df = counted_df.join(rare_df.hint("merge"), "row", "left").selectExpr(
            "row",
            "doc_id",
            "n_tokens",
            "n_tokens - n_rare + zeroifnull(rare_known) AS n_known",
            "log_counts + zeroifnull(rare_logs) AS log_counts",
            "slots",
            "found",
        )
        schema = joined_df.drop("found").schema
        return joined_df.mapInArrow(lambda batches: _fill_slots(batches, dtype), schema)


def get_slot_dtype(n_slots: int) -> np.dtype:
    """Return the integer dtype used to pack slots."""
    return np.min_scalar_type(n_slots)


def unpack_slots(column: pa.Array, dtype: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    """Decode a binary column into a flat array of slots and the offset of each text."""
    packed = TextBatch.of(column)
    return packed.data.view(dtype).astype(np.int64), packed.offsets // dtype.itemsize


def _count_tokens(docs: DataFrame) -> DataFrame:
    """Count tokens, pre-aggregating map-side so that frequent tokens do not skew the shuffle."""

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        freeze_gc_objects()
        spans = map(tokens_of, iter_text_batches(batches))
        columns = (
            (tokens.hashes().view(np.int64), tokens.sort_keys()) for tokens in spans
        )
        for group in batched(columns, _SLICES_PER_COUNT):
            yield _count_hashes(*map(np.concatenate, zip(*group)))

    partial_counts_df = docs.select("text").mapInArrow(
        count_partition, "token long, sort_key long, count long"
    )
    agg_exprs = (F.min("sort_key").alias("sort_key"), F.sum("count").alias("count"))
    return partial_counts_df.groupBy("token").agg(*agg_exprs)


def _count_hashes(hashes: np.ndarray, sort_keys: np.ndarray) -> pa.RecordBatch:
    """Return each distinct ``token`` with its ``sort_key`` and ``count``, without sorting."""
    encoded = pa.array(hashes).dictionary_encode()
    indices = encoded.indices.to_numpy()
    keys = np.empty(len(encoded.dictionary), np.int64)
    keys[indices] = sort_keys
    return pa.record_batch(
        {"token": encoded.dictionary, "sort_key": keys, "count": np.bincount(indices)}
    )


def _look_up_tokens(
    texts: TextBatch, token_index: HashTable, slots: np.ndarray, log_counts: np.ndarray
) -> list:
    tokens = tokens_of(texts)
    hashes = tokens.hashes().view(np.int64)
    offsets = tokens.offsets
    indices = token_index.get(hashes)
    rare_idx = np.flatnonzero(indices == 0)
    return [
        np.diff(offsets),
        sum_segments(log_counts[indices], offsets),
        as_binary(slots[indices], offsets),
        pa.ListArray.from_arrays(np.searchsorted(rare_idx, offsets), hashes[rare_idx]),
    ]


def _fill_slots(
    batches: Iterable[pa.RecordBatch], dtype: np.dtype
) -> Iterator[pa.RecordBatch]:
    """Fill in the rare tokens' slots from ``found``; ``at`` indexes a text's unresolved slots."""
    for batch in batches:
        for row_slice in iter_slices(batch["slots"]):
            chunk = batch[row_slice]
            slots, offsets = unpack_slots(chunk["slots"], dtype)
            rare_idx = np.flatnonzero(slots == UNKNOWN_SLOT)
            n_found = chunk["found"].value_lengths().fill_null(0).to_numpy()
            positions, found_slots = (
                field.to_numpy() for field in chunk["found"].flatten().flatten()
            )
            slots[
                rare_idx[
                    rare_idx.searchsorted(offsets[:-1]).repeat(n_found) + positions
                ]
            ] = found_slots
            packed = as_binary(slots.astype(dtype), offsets).cast(chunk["slots"].type)
            yield chunk.drop_columns(["slots", "found"]).append_column("slots", packed)
