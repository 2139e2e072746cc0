"""Spark session utilities: the shared scratch directory, checkpointing and concurrent jobs."""

from __future__ import annotations

import atexit
import shutil
import sys
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import partial, reduce
from typing import TypeVar
from urllib.parse import urlparse

import pyarrow as pa
from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Item = TypeVar("Item")
Result = TypeVar("Result")

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"

_ARROW_BATCH_SIZE_CONF = "spark.sql.execution.arrow.maxRecordsPerBatch"
_PARTITION_COUNT_UPPER_BOUND = 100_000_000

_shared_dir_lock = threading.Lock()


def start_session(app_name: str) -> SparkSession:
    """Get or create a batch session. ``spark-submit`` sets master, memory and checkpoint dir."""
    return (
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config("spark.sql.codegen.cache.maxEntries", "1000")
        .getOrCreate()
    )


def get_shared_dir(spark: SparkSession) -> str:
    """Return a scratch directory that all executors can access and that survives executor loss.

    On a cluster, ``spark.checkpoint.dir`` must be set. Only local mode falls back to a
    temporary directory, which is deleted when the process exits.
    """
    sc = spark.sparkContext
    with _shared_dir_lock:
        configured_dir = spark.conf.get(CHECKPOINT_DIR_CONF, "")
        current_dir = sc.getCheckpointDir()
        if current_dir is None or urlparse(configured_dir).path not in current_dir:
            sc.setCheckpointDir(configured_dir or _create_local_shared_dir(sc.master))
        return sc.getCheckpointDir()


def _create_local_shared_dir(master: str) -> str:
    if master.partition("[")[0] != "local":
        raise ValueError(
            f"set {CHECKPOINT_DIR_CONF} to a folder that all executors can reach"
        )
    temp_dir = tempfile.mkdtemp(prefix="creditloom-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/run-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared directory so that it survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


@contextmanager
def short_arrow_batches(spark: SparkSession, max_rows: int) -> Iterator[None]:
    """Temporarily cap the Arrow batches sent to Python workers at ``max_rows`` rows."""
    previous = int(spark.conf.get(_ARROW_BATCH_SIZE_CONF))
    spark.conf.set(
        _ARROW_BATCH_SIZE_CONF, previous if 0 < previous < max_rows else max_rows
    )
    try:
        yield
    finally:
        spark.conf.set(_ARROW_BATCH_SIZE_CONF, previous)


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null.

    Spark 4.1 lets a union inherit the common partitioning of its inputs, and then skips the
    shuffle of a downstream join or aggregation. In nested plans, adaptive query execution can
    still change that partitioning, and the join fails. The coalesce hides the partitioning from
    the planner without a shuffle.
    """
    union_df = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)
    return union_df.coalesce(_PARTITION_COUNT_UPPER_BOUND)


def run_in_parallel(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> dict[Item, Result]:
    """Run one Spark action per item concurrently and return the results keyed by item.

    This lets independent jobs use otherwise idle cores and overlaps their query planning.
    """
    items = list(items)
    with ThreadPoolExecutor(max_workers=max(len(items), 1)) as pool:
        futures = {
            item: pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        }
    return {item: future.result() for item, future in futures.items()}


def create_metadata_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame of known size from metadata, such as one row per column or rule."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def register_pickle_by_value(module_name: str) -> None:
    """Serialize a module's code with the tasks that use it, so executors need not install it."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
