"""Train the maximum-entropy language model on a corpus, and score documents with it.

The softmax levels share no weights, so they are trained, stored and applied one at a time.
Texts are first encoded as slots (token IDs) by joining them to the distributed vocabulary.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from contextlib import ExitStack, closing, contextmanager
from dataclasses import dataclass, replace
from functools import cached_property, partial
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from creditloom.functions.workers import freeze_gc_objects
from creditloom.llm.arrays import sum_segments
from creditloom.llm.gathering import SHARD_CELLS, from_shards
from creditloom.llm.lm_vocabulary import (
    BROADCAST_TOKENS,
    Vocabulary,
    get_slot_dtype,
    unpack_slots,
)
from creditloom.llm.maxent import (
    BRANCHING_FACTOR,
    EXPECTED,
    OBSERVED,
    SoftmaxLevel,
    MaxEnt,
    group_masses_by_node,
    get_level_shape,
    get_level_spans,
)
from creditloom.llm.texts import CachedBroadcast, iter_slices
from creditloom.runtime import materialize, union_all
from creditloom.sources.scratch import ScratchSpace, short_lived_shuffles

STEP_SIZE = 0.6

# Added to each weight's curvature to damp the updates of rare features.
PRIOR_COUNT = 3.0

# Each task emits a gradient the size of a whole level, so it should cover at least this many tokens.
TOKENS_PER_GRADIENT = 2_500_000

# Scoring tasks are launched once per level, so balance startup overhead against task duration.
TOKENS_PER_SCORING_TASK = 12_000_000

# Small enough for a slice's context hashes to fit in the CPU cache.
_SLICE_BYTES = 1 << 16

_SHARDS_PER_BATCH = 8

_COUNTS_SCHEMA = "start long, counts binary"
_STATE_SCHEMA = "start long, cells binary, curvature binary"


@dataclass(frozen=True)
class Corpus:
    """Persisted ``texts`` encoded as vocabulary slots, and their training ``batches``."""

    vocabulary: Vocabulary
    texts: DataFrame
    batches: Sequence[DataFrame]


@contextmanager
def encoded_corpus(
    docs: DataFrame, is_training: Column, n_steps: int = 4
) -> Iterator[Corpus]:
    """Encode all texts once for both training and scoring, and clean up on exit.

    Only training rows contribute to the vocabulary and are hashed into ``n_steps`` batches.
    Held-out rows are encoded separately, so they cannot reorder the floating-point gradient sums.
    """
    spark = docs.sparkSession
    train_df = docs.where(is_training)
    with closing(ScratchSpace(spark)) as scratch:
        with short_lived_shuffles(spark):
            vocabulary = Vocabulary.learn(train_df, ScratchSpace(spark))
            with closing(ScratchSpace(spark)) as lookup_scratch:
                encoded_df = vocabulary.encode(
                    train_df, lookup_scratch, BROADCAST_TOKENS
                )
                batched_df = encoded_df.selectExpr(
                    "*", f"pmod(xxhash64(doc_id), {n_steps}) AS step"
                )
                texts = batched_df = scratch.save(batched_df, partition_by=["step"])
            if not (holdout_df := docs.where(~is_training.eqNullSafe(True))).isEmpty():
                with closing(ScratchSpace(spark)) as lookup_scratch:
                    encoded_df = scratch.save(
                        vocabulary.encode(holdout_df, lookup_scratch, BROADCAST_TOKENS)
                    )
                texts = union_all(
                    batched_df, encoded_df.withColumn("row", -1 - col("row"))
                )
        batches = [
            batched_df.where(f"step = {step}").select("slots")
            for step in range(n_steps)
        ]
        yield Corpus(vocabulary, texts, batches)


@dataclass(frozen=True)
class LanguageModel:
    """Exact counts of all training tokens, and one persisted ``weights`` table per level."""

    vocabulary: Vocabulary
    hash_bits: int
    weights: Sequence[DataFrame]

    @classmethod
    def fit(
        cls, docs: DataFrame | Corpus, n_steps: int = 4, hash_bits: int | None = None
    ) -> LanguageModel:
        """Train on every token of every row; a null or empty text counts as one end token.

        Rows are hashed into ``n_steps`` batches. For each batch, the executors sum the gradient of
        the log-likelihood, and each weight's update is scaled by its own curvature. Each feature
        template has ``2 ** hash_bits`` hash buckets per level; the default grows with the corpus.
        A process holds one level at a time, and the last level needs 4 bytes per distinct token.
        With empty input, every token maps to a single unknown token with probability 1.

        If ``docs`` is a ``Corpus``, its existing batches are used, which hold only training rows.
        """
        if not isinstance(docs, Corpus):
            with encoded_corpus(docs, lit(True), n_steps) as corpus:
                return cls.fit(corpus, hash_bits=hash_bits)
        spark = docs.texts.sparkSession
        vocabulary = docs.vocabulary
        model_scratch = ScratchSpace(spark)
        weights = []
        n_tokens = vocabulary.counts.total
        if hash_bits is None:
            hash_bits = choose_hash_bits(n_tokens)
        n_tasks = max(1, math.ceil(n_tokens / len(docs.batches) / TOKENS_PER_GRADIENT))
        n_tasks = min(n_tasks, spark.sparkContext.defaultParallelism)
        with short_lived_shuffles(spark):
            for span in get_level_spans(vocabulary.n_slots):
                level = _build_level(
                    vocabulary, span, np.zeros(get_level_shape(hash_bits), np.float32)
                )
                weights.append(
                    _train_level(level, docs.batches, n_tasks, model_scratch)
                )
        return cls(vocabulary, hash_bits, weights)

    @cached_property
    def maxent(self) -> MaxEnt:
        """All levels and masses collected to the driver, for inspecting a small model."""
        levels = [
            from_shards(weights_df, get_level_shape(self.hash_bits))
            for weights_df in self.weights
        ]
        return MaxEnt(self.vocabulary.masses(), np.stack(levels))

    def score(
        self, docs: DataFrame | Corpus, broadcast_tokens: int = BROADCAST_TOKENS
    ) -> DataFrame:
        """Score the full text of every row, including rows with null or duplicate IDs.

        Returns ``doc_id``, ``n_tokens``, ``n_known`` (seen in training), ``train_tokens``, and
        two log10 probabilities: ``base_score`` from the add-one unigram model and ``score``.

        The counts of up to ``broadcast_tokens`` most frequent tokens are broadcast. All other
        tokens are joined to their counts, so this limit does not affect the result.
        """
        if isinstance(docs, Corpus):
            if docs.vocabulary is not self.vocabulary:
                raise ValueError(
                    "the corpus is encoded with another vocabulary than the model's"
                )
            return self._score_encoded(docs.texts)
        spark = docs.sparkSession
        with closing(ScratchSpace(spark)) as scratch:
            with short_lived_shuffles(spark), closing(
                ScratchSpace(spark)
            ) as lookup_scratch:
                encoded_df = scratch.save(
                    self.vocabulary.encode(docs, lookup_scratch, broadcast_tokens)
                )
            return self._score_encoded(encoded_df)

    def _score_encoded(self, encoded_df: DataFrame) -> DataFrame:
        spark = encoded_df.sparkSession
        counts = self.vocabulary.counts
        log_total = math.log10(counts.total + counts.n_keys + 1)
        texts = encoded_df.select("row", "slots").coalesce(
            _choose_scoring_task_count(encoded_df)
        )
        with closing(ScratchSpace(spark)) as scratch:
            with short_lived_shuffles(spark):
                level_dfs = [
                    _save_log_probs(texts, level, scratch) for level in self._levels()
                ]
            score_expr = "aggregate(array_sort(collect_list(log)), 0D, (sum, log) -> sum + log) AS score"
            scores_df = union_all(*level_dfs).groupBy("row").agg(expr(score_expr))
            result_df = encoded_df.join(scores_df, "row").select(
                "doc_id",
                "n_tokens",
                "n_known",
                lit(counts.total).cast("long").alias("train_tokens"),
                (col("log_counts") - col("n_tokens") * log_total).alias("base_score"),
                "score",
            )
            return materialize(result_df)

    def _levels(self) -> Iterator[SoftmaxLevel]:
        for span, weights_df in zip(
            get_level_spans(self.vocabulary.n_slots), self.weights
        ):
            yield _build_level(
                self.vocabulary,
                span,
                from_shards(weights_df, get_level_shape(self.hash_bits)),
            )


def choose_hash_bits(train_tokens: int) -> int:
    """Return the hash table size in bits; the bucket count doubles as the tokens quadruple."""
    return max(14, train_tokens.bit_length() // 2 + 4)


def _build_level(
    vocabulary: Vocabulary, span: int, weights: np.ndarray
) -> SoftmaxLevel:
    return SoftmaxLevel(
        vocabulary.n_slots,
        span,
        group_masses_by_node(vocabulary.masses(span, np.float32)),
        weights,
    )


def _train_level(
    level: SoftmaxLevel,
    batches: Sequence[DataFrame],
    n_tasks: int,
    model_scratch: ScratchSpace,
) -> DataFrame:
    """Take one step per batch and save the weights. Gradients and curvature stay distributed."""
    spark, state_dfs = batches[0].sparkSession, []
    with ExitStack() as cleanup_stack:
        for batch in batches:
            level_bc = CachedBroadcast(spark, level)
            counts_df = batch.coalesce(n_tasks).mapInArrow(
                partial(_compute_feature_counts, level_bc), _COUNTS_SCHEMA
            )
            # Use as many reducers as mappers, so each reads about one gradient's worth of data.
            shards_df = union_all(counts_df, *state_dfs).repartition(n_tasks, "start")
            updated_df = shards_df.groupBy("start").applyInArrow(
                _apply_gradient_step, _STATE_SCHEMA
            )
            is_last = batch is batches[-1]
            scratch = model_scratch if is_last else ScratchSpace(spark)
            # Floats compress poorly, so compress only the final, long-lived state.
            output_df = updated_df.drop("curvature") if is_last else updated_df
            state_dfs = [
                scratch.save(output_df, compression="zstd" if is_last else "none")
            ]
            level_bc.release()
            cleanup_stack.close()
            if not is_last:
                cleanup_stack.callback(scratch.close)
                level = replace(
                    level, weights=from_shards(state_dfs[0], level.weights.shape)
                )
    return state_dfs[0]


def _iter_slot_slices(
    column: pa.Array, dtype: np.dtype
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    return (
        unpack_slots(column[row_slice], dtype)
        for row_slice in iter_slices(column, _SLICE_BYTES)
    )


def _compute_feature_counts(
    level: CachedBroadcast, texts: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    freeze_gc_objects()
    accumulator = level.value.new_tally()
    dtype = get_slot_dtype(level.value.n_slots)
    for batch in texts:
        for slots, offsets in _iter_slot_slices(batch["slots"], dtype):
            level.value.add_counts(accumulator, slots, offsets)
    cells = accumulator.reshape(-1, *accumulator.shape[2:])
    shard_size = SHARD_CELLS // BRANCHING_FACTOR
    for starts in batched(range(0, len(cells), shard_size), _SHARDS_PER_BATCH):
        packed = [_pack_counts(cells[start : start + shard_size]) for start in starts]
        yield pa.record_batch(
            {"start": np.array(starts) * BRANCHING_FACTOR, "counts": packed}
        )


def _pack_counts(cells: np.ndarray) -> bytes:
    """Serialize the counts in a slice of the accumulator to a compact, lossless format.

    Each observed count takes one byte. The few that overflow are also stored with their indices.
    """
    observed = cells[:, OBSERVED].astype(np.int32).ravel()
    expected = cells[:, EXPECTED].copy()
    overflow_idx = np.flatnonzero(observed > 255).astype(np.int32)
    header = np.array([*expected.shape, len(overflow_idx)], np.int32)
    parts = (
        header,
        overflow_idx,
        observed[overflow_idx],
        expected,
        observed.astype(np.uint8),
    )
    return b"".join(part.tobytes() for part in parts)


def _sum_counts(column: pa.Array) -> np.ndarray:
    """Deserialize and sum the partial observed and expected counts of one shard."""
    observed = expected = None
    for payload in column.drop_null():
        packed = np.frombuffer(payload.as_buffer(), np.uint8)
        n_rows, width, n_overflow = packed[:12].view(np.int32).tolist()
        size = n_rows * width
        overflow_idx, overflow_counts = (
            packed[12 : 12 + 8 * n_overflow].view(np.int32).reshape(2, n_overflow)
        )
        partial_expected = packed[-5 * size : -size].view(np.float32)
        low_bytes = packed[-size:]
        if observed is None:
            observed = np.zeros(size, np.int64)
            expected = np.zeros(size)
        observed += low_bytes
        observed[overflow_idx] += overflow_counts - low_bytes[overflow_idx]
        expected += partial_expected
    sums = np.zeros((2, n_rows, BRANCHING_FACTOR), np.float32)
    sums[0, :, :width] = observed.reshape(-1, width)
    sums[1, :, :width] = expected.reshape(-1, width)
    return sums.reshape(2, -1)


def _apply_gradient_step(shard: pa.Table) -> pa.Table:
    """Compute a shard's next state from the per-task counts and its previous state, if any."""

    def get_previous(name: str, default: float = 0.0) -> np.ndarray | float:
        if name not in shard.column_names or shard[name].null_count == len(shard):
            return default
        return np.frombuffer(shard[name].drop_null()[0].as_buffer(), np.float32)

    has_counts = shard["counts"].null_count < len(shard)
    observed, expected = _sum_counts(shard["counts"]) if has_counts else (0.0, 0.0)
    curvature = get_previous("curvature", PRIOR_COUNT) + (observed + expected) / 2
    weights = get_previous("cells") + STEP_SIZE * (observed - expected) / curvature
    state = {"cells": [weights.tobytes()], "curvature": [curvature.tobytes()]}
    return pa.table({"start": shard["start"][:1]} | state)


def _choose_scoring_task_count(encoded_df: DataFrame) -> int:
    """Return a multiple of the core count, so that no cores sit idle in the last wave of tasks."""
    n_cores = encoded_df.sparkSession.sparkContext.defaultParallelism
    n_tokens = encoded_df.agg(F.sum("n_tokens")).first()[0] or 1
    return n_cores * math.ceil(n_tokens / n_cores / TOKENS_PER_SCORING_TASK)


def _save_log_probs(
    texts: DataFrame, level: SoftmaxLevel, scratch: ScratchSpace
) -> DataFrame:
    """Compute and save each ``row``'s log10 probability at one level, in the ``log`` column."""
    level_bc = CachedBroadcast(texts.sparkSession, level)
    log_probs_df = scratch.save(
        texts.mapInArrow(partial(_compute_log_probs, level_bc), "row long, log double")
    )
    level_bc.release()
    return log_probs_df


def _compute_log_probs(
    level: CachedBroadcast, texts: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield one batch of log probabilities per input batch, as transfer cost is fixed per batch."""
    freeze_gc_objects()
    for batch in texts:
        slices = _iter_slot_slices(batch["slots"], get_slot_dtype(level.value.n_slots))
        log_probs = [
            sum_segments(level.value.log10(slots, offsets), offsets)
            for slots, offsets in slices
        ]
        yield pa.record_batch(
            {"row": batch["row"], "log": np.concatenate([[], *log_probs])}
        )
