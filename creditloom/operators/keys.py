"""Skew-tolerant joins against lookup tables with unique keys, and hot key isolation."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc, expr

from creditloom.functions.quoting import quote
from creditloom.operators.bloom import (
    MAX_BLOOM_KEYS,
    BloomFilter,
    are_keys_hash_compatible,
)
from creditloom.operators.ordering import get_top_n
from creditloom.runtime import materialize, union_all

MAX_BROADCAST_KEYS = 1_000_000

# Any key outside the 10,000 most frequent accounts for at most 0.01% of a table's rows.
HOTTEST_KEYS = 10_000


class LookupTable:
    """A DataFrame with one row per key, materialized and counted to choose a join strategy."""

    def __init__(self, frame: DataFrame, keys: Sequence[str]) -> None:
        self.frame = materialize(frame)
        self.keys = list(keys)
        self.size = self.frame.count()

    @classmethod
    def of_keys(cls, df: DataFrame, keys: Sequence[str]) -> LookupTable:
        """Build a lookup table from the distinct keys of a DataFrame."""
        return cls(df.select(*keys).distinct(), keys)

    def keep(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is in the lookup table (left semi join)."""
        return self._join(df, "left_semi")

    def remove(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is not in the lookup table (left anti join)."""
        return self._join(df, "left_anti")

    def attach(self, df: DataFrame) -> DataFrame:
        """Return the matching rows with the lookup table's other columns added (inner join)."""
        return self._join(df, "inner")

    def _join(self, df: DataFrame, how: str) -> DataFrame:
        """Join while preserving column order instead of moving the join keys to the front."""
        joined_df = self._join_by_size(df, how)
        return joined_df.selectExpr(
            *map(quote, dict.fromkeys(df.columns + joined_df.columns))
        )

    def _join_by_size(self, df: DataFrame, how: str) -> DataFrame:
        """Broadcast a small lookup; otherwise shuffle, applying a Bloom filter first if possible."""
        if self.size <= MAX_BROADCAST_KEYS:
            return df.join(broadcast(self.frame), self.keys, how)
        if self.size > MAX_BLOOM_KEYS or not are_keys_hash_compatible(
            df, self.frame, self.keys
        ):
            return self._join_shuffled(df, how)
        joined_df = self._join_shuffled(self._filter.possible(df), how)
        return (
            union_all(joined_df, self._filter.impossible(df))
            if how == "left_anti"
            else joined_df
        )

    @cached_property
    def _filter(self) -> BloomFilter:
        return BloomFilter(self.frame, self.keys, self.size)

    def _join_shuffled(self, df: DataFrame, how: str) -> DataFrame:
        """Use a broadcast join for the most frequent keys and a sort-merge join for the rest."""
        keys = self.keys
        top_groups_df = get_top_n(
            _count_rows_per_group(df, keys), [desc("group_size")], HOTTEST_KEYS
        )
        hot_keys_df = broadcast(top_groups_df.select(*keys))
        hot_lookup_df = broadcast(self.frame.join(hot_keys_df, keys, "left_semi"))
        hot_df = df.join(hot_keys_df, keys, "left_semi").join(hot_lookup_df, keys, how)
        cold_df = df.join(hot_keys_df, keys, "left_anti").join(
            self.frame.hint("merge"), keys, how
        )
        return union_all(hot_df, cold_df)


def split_skewed_groups(
    df: DataFrame, keys: Sequence[str], max_rows: int
) -> tuple[DataFrame, DataFrame | None]:
    """Split rows into groups of at most ``max_rows`` and skewed groups (None if there are none).

    The count reads only the key columns and is partially aggregated before the shuffle. The
    skewed rows are materialized because ranking reads them several times.
    """
    hot_keys = LookupTable(
        _count_rows_per_group(df, keys).where(f"group_size > {max_rows}"), keys
    )
    if hot_keys.size == 0:
        return df, None
    return hot_keys.remove(df), materialize(hot_keys.keep(df))


def _count_rows_per_group(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.groupBy(*keys).agg(expr("count(1) AS group_size"))
