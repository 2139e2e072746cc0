"""Running totals, ranks and exact quantiles for groups of any size.

A window partitioned by group sends each group to a single task. These operators instead range
partition by the group and sort columns, so a large group spans many ordered partitions. Each
partition computes its own running sum and adds the totals of the preceding partitions.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    expr,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from creditloom.functions.arithmetic import defined, is_finite
from creditloom.runtime import materialize

RANGE_PARTITION_COL = "order_slice"

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}

# Every partition sends its local top N rows to one final task, so cap the partition count.
_MAX_TOP_N_PARTITIONS = 1024

MAX_CANDIDATES_PER_TASK = 500_000


def get_top_n(frame: DataFrame, order: Sequence[Column], n_rows: int) -> DataFrame:
    """Return the first ``n_rows`` rows by ``order``, materialized, without a global sort."""
    return materialize(
        frame.coalesce(_MAX_TOP_N_PARTITIONS).orderBy(*order).limit(n_rows)
    )


def get_top_n_multilevel(
    frame: DataFrame, order: Sequence[Column], n_rows: int
) -> DataFrame:
    """Like ``get_top_n``, but merge per-partition candidates in levels for a large ``n_rows``."""
    n_partitions = frame.rdd.getNumPartitions()
    fan_in = max(2, MAX_CANDIDATES_PER_TASK // n_rows)
    index_in_partition = monotonically_increasing_id() % 2**33
    while n_partitions > fan_in:
        n_partitions = math.ceil(n_partitions / fan_in)
        candidates_df = frame.sortWithinPartitions(*order).where(
            index_in_partition < n_rows
        )
        frame = materialize(candidates_df).repartition(n_partitions)
    return get_top_n(frame, order, n_rows)


def with_range_partition_id(
    frame: DataFrame, group_cols: Sequence[str], order: Sequence[Column]
) -> DataFrame:
    """Range partition the rows and add a partition id, non-decreasing by ``order`` in each group.

    Partition boundaries are sampled at execution time. Materialize the result before reading
    it twice, or the two reads may see different partitions.
    """
    return frame.repartitionByRange(*group_cols, *order).withColumn(
        RANGE_PARTITION_COL, spark_partition_id()
    )


def with_running_totals(
    frame: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column],
    sum_cols: Sequence[str],
) -> DataFrame:
    """Add each group's inclusive running total ``<col>_so_far`` and overall ``<col>_total``.

    Group columns must not be null, and ``order`` must not have ties within a group.
    """
    partitioned_df = materialize(with_range_partition_id(frame, group_cols, order))
    partition_keys = [*group_cols, RANGE_PARTITION_COL]
    subtotals_df = partitioned_df.groupBy(*partition_keys).agg(
        *(F.sum(name).alias(name) for name in sum_cols)
    )
    group_window = Window.partitionBy(*group_cols)
    offsets_df = subtotals_df.select(
        *partition_keys,
        *(F.sum(name).over(group_window).alias(f"{name}_total") for name in sum_cols),
        *(
            (
                F.sum(name).over(group_window.orderBy(RANGE_PARTITION_COL)) - col(name)
            ).alias(f"{name}_so_far")
            for name in sum_cols
        ),
    )
    partition_window = Window.partitionBy(*partition_keys).orderBy(*order)
    partition_window = partition_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    running_totals = {
        f"{name}_so_far": col(f"{name}_so_far") + F.sum(name).over(partition_window)
        for name in sum_cols
    }
    # The window already needs a shuffle on these keys, so a sort-merge join adds no extra cost.
    return (
        partitioned_df.join(offsets_df.hint("merge"), partition_keys)
        .withColumns(running_totals)
        .drop(RANGE_PARTITION_COL)
    )


def with_row_numbers(
    frame: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column],
    output_col: str,
) -> DataFrame:
    """Add a 1-based row number within each group."""
    numbered_df = with_running_totals(
        frame.withColumn(output_col, lit(1)), group_cols, order, [output_col]
    )
    return numbered_df.select(
        *frame.columns, col(f"{output_col}_so_far").alias(output_col)
    )


def compute_cumulative_counts(
    cells: DataFrame, group_cols: Sequence[str], weight_expr: str = "1"
) -> DataFrame:
    """Return the count ``n`` and its running totals for each distinct non-null ``value`` per group.

    Each row is weighted by the SQL expression ``weight_expr``.
    """
    non_null_df = cells.where("value IS NOT NULL")
    counts_df = non_null_df.groupBy(*group_cols, "value").agg(
        expr(f"sum({weight_expr}) AS n")
    )
    return with_running_totals(counts_df, group_cols, [asc("value")], ["n"])


def compute_exact_quantiles(
    cells: DataFrame, group_cols: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    """Compute exact quantiles of ``value`` per group, one column per entry of ``probabilities``.

    Quantile p is the sorted value at position p(n-1), with linear interpolation. Nulls are
    ignored, and groups with no non-null values are omitted.
    """
    quantiles = [
        expr(_build_quantile_expr(p)).alias(name) for name, p in probabilities.items()
    ]
    return (
        compute_cumulative_counts(cells, group_cols)
        .groupBy(*group_cols)
        .agg(*quantiles)
    )


def _build_quantile_expr(probability: float) -> str:
    rank = f"double({probability}) * (n_total - 1)"
    lower = f"max(IF(n_so_far - n <= floor({rank}), value, NULL))"
    upper = f"max(IF(n_so_far - n <= ceil({rank}), value, NULL))"
    delta = f"({upper} - {lower})"
    weight = f"max({rank} - floor({rank}))"
    # If one bound is infinite, return that infinity. Between -inf and +inf, return null.
    return f"IF({is_finite(delta)}, {lower} + {delta} * {weight}, {defined(f'{lower} + {upper}')})"
