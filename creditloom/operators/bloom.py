"""A Bloom filter built and probed with Spark built-in functions.

This is a blocked Bloom filter (Putze, Sanders and Singler, 2007): each key sets one bit in every
word of one block. It is stored as a small table with one row per block, so probing it takes a
single broadcast join.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, expr

from creditloom.functions.quoting import quote
from creditloom.runtime import materialize

# The false positive rate is about 0.1% until the filter reaches its maximum size of 64 MB.
KEYS_PER_BLOCK, MAX_BLOCKS = 32, 1_000_000

# At this many keys, the false positive rate of a maximum-size filter is about one third.
MAX_BLOOM_KEYS = 128 * MAX_BLOCKS

_WORD_COLUMNS = [f"bloom_word_{index}" for index in range(8)]

# Types whose values are equal if and only if their bytes are equal.
_HASHABLE_TYPES = {"tinyint", "smallint", "int", "bigint", "date", "string", "binary"}


def are_keys_hash_compatible(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> bool:
    """Return whether matching join keys are guaranteed to have the same hash on both sides.

    For example, an int and a bigint can compare equal but hash differently.
    """
    left_types, right_types = (
        [dtype for _, dtype in df.select(*keys).dtypes] for df in (left, right)
    )
    return left_types == right_types and set(left_types) <= _HASHABLE_TYPES


class BloomFilter:
    """Size-bounded Bloom filter over the keys of a DataFrame.

    Only probe it with DataFrames that satisfy ``are_keys_hash_compatible``.
    """

    def __init__(self, frame: DataFrame, keys: Sequence[str], n_keys: int) -> None:
        n_blocks = min(max(math.ceil(n_keys / KEYS_PER_BLOCK), 1), MAX_BLOCKS)
        key_hash = f"xxhash64({', '.join(map(quote, keys))})"
        block_id = expr(f"pmod({key_hash}, {n_blocks})")
        bit_masks = {
            word: f"shiftleft(1L, int(shiftright(xxhash64({key_hash}), {6 * index}) & 63))"
            for index, word in enumerate(_WORD_COLUMNS)
        }
        word_aggs = (
            expr(f"bit_or({mask}) AS {word}") for word, mask in bit_masks.items()
        )
        blocks_df = materialize(
            frame.groupBy(block_id.alias("bloom_block")).agg(*word_aggs)
        )
        self._blocks = broadcast(blocks_df.alias("bloom"))
        self._passes: list[Column] = [
            block_id == col("bloom.bloom_block"),
            *(
                expr(f"(bloom.{word} & {mask}) != 0")
                for word, mask in bit_masks.items()
            ),
        ]

    def possible(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key may be in the filter, including false positives."""
        return df.join(self._blocks, self._passes, "left_semi")

    def impossible(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is definitely not in the filter."""
        return df.join(self._blocks, self._passes, "left_anti")
