"""Two-level rollups whose partial aggregates update incrementally without rereading old rows."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr


class PartialAggregate(NamedTuple):
    """An aggregate expression over raw rows and the aggregate function that merges its results."""

    aggregate: str
    merge: str


@dataclass(frozen=True)
class MergeableRollup:
    """Partial aggregates per child key, with a ``finish`` step that rolls them up per parent key.

    ``by`` lists additional first-level grouping columns, which may contain nulls. The same
    definition supports full builds, monthly refreshes and streaming.
    """

    parent: str
    child: str
    partials: Mapping[str, PartialAggregate]
    finish: Callable[[DataFrame], DataFrame]
    by: tuple[str, ...] = ()

    def reduce(self, df: DataFrame) -> DataFrame:
        """Compute partial aggregates from raw rows."""
        return self._aggregate(
            df, {name: partial.aggregate for name, partial in self.partials.items()}
        )

    def merge(self, partials_df: DataFrame) -> DataFrame:
        """Merge a union of ``reduce`` outputs into one row per group."""
        merge_exprs = {
            name: f"{partial.merge}({name})" for name, partial in self.partials.items()
        }
        return self._aggregate(partials_df, merge_exprs)

    def over(self, df: DataFrame) -> DataFrame:
        """Compute the final rollup over a full table."""
        return self.finish(self.reduce(df))

    def _aggregate(self, df: DataFrame, agg_exprs: Mapping[str, str]) -> DataFrame:
        agg_cols = [expr(f"{sql} AS {name}") for name, sql in agg_exprs.items()]
        return df.groupBy(self.parent, self.child, *self.by).agg(*agg_cols)
