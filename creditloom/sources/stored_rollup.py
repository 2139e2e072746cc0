"""A persisted two-level rollup, updated incrementally from batches of new rows."""

from __future__ import annotations

from pyspark.sql import DataFrame

from creditloom.operators.keys import LookupTable
from creditloom.operators.partials import MergeableRollup
from creditloom.sources.keyed_table import Delivery, KeyedTable
from creditloom.sources.output import JobOutput


class IncrementalRollup:
    """Partial aggregates per child key and final aggregates per parent key, as two keyed tables.

    A batch reads only the buckets of its parent keys and rewrites only the affected rows. Earlier
    raw rows are never reread. Late data is always accepted, because state is never evicted.
    """

    def __init__(self, output: JobOutput, name: str, rollup: MergeableRollup) -> None:
        self._rollup = rollup
        partials_path = output.path(f"{name}_partials")
        self._children = KeyedTable(
            output.spark, partials_path, [rollup.parent, rollup.child]
        )
        self._parents = KeyedTable(output.spark, output.path(name), [rollup.parent])

    def read(self) -> DataFrame:
        """Return the final aggregates as of the latest batch."""
        return self._parents.read()

    def add(self, df: DataFrame, batch: Delivery) -> None:
        """Merge a batch idempotently. A replay only completes what an interrupted attempt left."""
        if self._parents.has_applied(batch):
            return
        self._children.merge(self._rollup.reduce(df), self._rollup.merge, batch)
        if self._parents.exists:
            affected_df = self._children.rows_of(
                LookupTable.of_keys(df, [self._rollup.parent])
            )
        else:
            affected_df = self._children.read()
        self._parents.upsert(self._rollup.finish(affected_df), batch)
