"""Exact map-side token counting using a two-tier lookup of pre-token lengths.

The first tier is a broadcast hash table mapping frequent pre-tokens to their token counts. Misses
fall back to each worker's cache and then to the tokenizer. Pre-tokens are never shuffled.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from creditloom.llm.arrays import HashTable, sum_segments
from creditloom.llm.texts import (
    CachedBroadcast,
    Spans,
    TextBatch,
    map_texts,
    iter_text_batches,
)
from creditloom.llm.tokenizing import pre_tokens_to_arrow, load_encoder

_SAMPLING_TASKS = 4
_MAX_CACHED_TOKEN_COUNT = np.iinfo(np.uint8).max


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    table_entries: int = 120_000,
    sample_size: int = 5_000,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` for each input row.

    Counts match the tokenizer library's, without added special tokens, truncation or padding.
    A null or empty text has 0 bytes and 0 tokens. Null and duplicate IDs pass through, and
    empty input produces empty output.

    The lookup table holds the ``table_entries`` most frequent pre-tokens in a sample of about
    ``sample_size`` documents. Both parameters affect only performance, never the counts.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text")
    encoder = CachedBroadcast(spark, load_encoder(tokenizer_path))
    sample_df = docs.select("text").sample(
        min(1.0, sample_size / max(docs.count(), 1)), seed=0
    )
    count_cache = CachedBroadcast(
        spark, _build_token_count_cache(sample_df, encoder, table_entries)
    )

    def count_batch(texts: TextBatch) -> list[np.ndarray]:
        pre_tokens = encoder.value.pre_tokens(texts)
        token_counts = count_cache.value.get(pre_tokens.hashes()).astype(np.int64)
        cache_misses = np.flatnonzero(token_counts == 0)
        _, offsets = encoder.value.encode(
            pre_tokens_to_arrow(pre_tokens).take(cache_misses)
        )
        token_counts[cache_misses] = np.diff(offsets)
        return [np.diff(texts.offsets), sum_segments(token_counts, pre_tokens.offsets)]

    return map_texts(docs, count_batch, "n_bytes long, n_tokens long")


def _build_token_count_cache(
    sample_df: DataFrame, encoder: CachedBroadcast, max_entries: int
) -> HashTable:
    """Cache token counts of the ``max_entries`` most frequent pre-tokens from per-task top lists."""

    def find_frequent_pre_tokens(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        frequencies: Counter[bytes] = Counter()
        for texts in iter_text_batches(batches):
            values, counts = (
                pre_tokens_to_arrow(encoder.value.pre_tokens(texts))
                .value_counts()
                .flatten()
            )
            frequencies.update(
                dict(zip(values.to_numpy(zero_copy_only=False), counts.to_numpy()))
            )
            if len(frequencies) > 4 * max_entries:
                frequencies = Counter(dict(frequencies.most_common(2 * max_entries)))
        frequent = {
            pre_token: count
            for pre_token, count in frequencies.most_common(max_entries)
            if count > 1
        }
        column = pa.array(frequent, pa.large_binary())
        pre_tokens = TextBatch.of(column)
        spans = Spans(
            pre_tokens.data,
            pre_tokens.offsets[:-1],
            np.diff(pre_tokens.offsets),
            pre_tokens.offsets[:1],
        )
        yield pa.record_batch(
            {
                "key": spans.hashes().view(np.int64),
                "length": np.diff(encoder.value.encode(column)[1]),
                "seen": np.fromiter(frequent.values(), np.int64),
            }
        )

    repartitioned_df = sample_df.repartition(_SAMPLING_TASKS)
    candidates_df = repartitioned_df.mapInArrow(
        find_frequent_pre_tokens, "key long, length long, seen long"
    )
    cacheable = candidates_df.where(
        f"length BETWEEN 1 AND {_MAX_CACHED_TOKEN_COUNT}"
    ).toArrow()
    totals = cacheable.group_by(["key", "length"]).aggregate([("seen", "sum")])
    top_entries = totals.sort_by([("seen_sum", "descending")])[:max_entries]
    return HashTable(
        top_entries["key"].to_numpy(), top_entries["length"].to_numpy().astype(np.uint8)
    )
