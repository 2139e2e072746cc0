"""Split sorted rows into contiguous, size-balanced shards using only Spark built-in functions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    greatest,
    lit,
    octet_length,
    row_number,
    spark_partition_id,
    struct,
)

from creditloom.functions.quoting import quote
from creditloom.runtime import materialize, create_metadata_df

RECORD_OVERHEAD_BYTES = 16


def record_size(text_column: str = "text") -> Column:
    """Return the UTF-8 byte length of a text column (0 for null) plus per-record overhead."""
    return (
        coalesce(octet_length(text_column), lit(0)).cast("long") + RECORD_OVERHEAD_BYTES
    )


def assign_shards(
    df: DataFrame,
    n_shards: int,
    size: Column,
    sort_columns: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Add a zero-based ``shard`` and ``slot``, the row's consecutive index within its shard.

    Rows are range partitioned by ``sort_columns``. Partition offsets turn each partition's
    running sum into a global prefix sum, and each row is assigned to the shard containing its
    middle byte. Shards therefore preserve the sort order and deviate from the common target
    size by at most the size of the largest row.

    Nulls sort first, ties are broken by size, and duplicate rows each get a slot. A null or
    negative size counts as 0. Shards may be empty if a row exceeds the target size or there are
    too few rows. Existing ``shard`` and ``slot`` columns are replaced; others are preserved.
    """
    if n_shards < 1:
        raise ValueError("n_shards must be at least 1")
    sort_keys = [f"key_{i}" for i in range(len(sort_columns))]
    keyed_df = df.select(
        *(col(quote(name)).alias(key) for name, key in zip(sort_columns, sort_keys)),
        greatest(size.cast("long"), lit(0)).alias("size"),
        struct(*map(quote, df.drop("shard", "slot").columns)).alias("row"),
    )
    partitioned_df = keyed_df.repartitionByRange(*sort_keys, "size").withColumn(
        "part", spark_partition_id()
    )
    partitioned_df = materialize(partitioned_df)
    offsets_df, total_bytes = _compute_partition_offsets(partitioned_df)

    partition_window = Window.partitionBy("part").orderBy(*sort_keys, "size")
    running_window = partition_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    doubled_midpoint_expr = (
        "CAST(2 * (bytes_before + bytes_so_far) - size AS DECIMAL(20))"
    )
    shard_expr = f"{doubled_midpoint_expr} * {n_shards} DIV {2 * max(total_bytes, 1)}"
    sharded_df = (
        partitioned_df.withColumns(
            {
                "bytes_so_far": F.sum("size").over(running_window),
                "rank": row_number().over(partition_window),
            }
        )
        .join(broadcast(offsets_df), "part")
        .selectExpr(
            "row",
            f"CAST(least({shard_expr}, {n_shards - 1}) AS INT) AS shard",
            "rows_before + rank AS rank",
        )
    )
    first_ranks_df = sharded_df.groupBy("shard").agg(F.min("rank").alias("first_rank"))
    slot = col("rank") - col("first_rank")
    return sharded_df.join(broadcast(first_ranks_df), "shard").select(
        "row.*", "shard", slot.alias("slot")
    )


def write_shards(sharded_df: DataFrame, output_dir: str) -> None:
    """Write Parquet to a new directory, partitioned by shard with each file sorted by slot."""
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        output_dir
    )


def _compute_partition_offsets(partitioned_df: DataFrame) -> tuple[DataFrame, int]:
    """Return per-partition row and byte offsets and total bytes; collects one row per partition."""
    totals = partitioned_df.groupBy("part").agg(count("*"), F.sum("size")).collect()
    offsets, rows_before, bytes_before = [], 0, 0
    for partition_id, n_rows, n_bytes in sorted(totals):
        offsets.append((partition_id, rows_before, bytes_before))
        rows_before = rows_before + n_rows
        bytes_before = bytes_before + n_bytes
    schema = "part int, rows_before long, bytes_before long"
    return (
        create_metadata_df(partitioned_df.sparkSession, offsets, schema),
        bytes_before,
    )
