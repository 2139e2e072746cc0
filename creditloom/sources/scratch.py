"""Temporary tables and shuffle file cleanup that limit the disk usage of multi-pass jobs."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from creditloom.runtime import new_scratch_path
from creditloom.sources.storage import HadoopStorage

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Small row groups keep write buffers small and let many tasks read one file in parallel.
# The tables are short-lived, so dictionary encoding and higher compression levels do not pay off.
_PARQUET_OPTIONS = {
    "parquet.block.size": 16 * 2**20,
    "parquet.enable.dictionary": False,
    "parquet.compression.codec.zstd.level": 1,
}


class ScratchSpace:
    """Temporary tables in a new subdirectory of the shared directory, deleted by ``close``."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._folder = new_scratch_path(spark)

    def save(
        self, df: DataFrame, partition_by: Sequence[str] = (), compression: str = "zstd"
    ) -> DataFrame:
        """Materialize a DataFrame as Parquet and return a DataFrame that reads it back."""
        path = f"{self._folder}/{uuid.uuid4().hex}"
        writer = df.write.options(**_PARQUET_OPTIONS, compression=compression)
        writer.partitionBy(*partition_by).parquet(path)
        return self._spark.read.schema(df.schema).parquet(path)

    def close(self) -> None:
        """Delete the temporary tables."""
        HadoopStorage(self._spark).remove(self._folder)


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete each query's shuffle files when it ends, rather than on a later GC."""
    previous = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous)
