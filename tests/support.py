"""Shared test helpers for data directories, DuckDB queries and table comparison."""

from __future__ import annotations

import os
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from creditloom.operators.feature_table import VECTOR_COL, FeatureTable
from creditloom.sources.storage import HadoopStorage

INF = float("inf")
NAN = float("nan")


def data_dir(scale: str) -> str:
    """One of the folders sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        message = "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        pytest.fail(message, pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def run_sql(sql: str, input_dir: str) -> pa.Table:
    """Run DuckDB SQL against the Parquet tables in a directory."""
    with duckdb.connect() as connection:
        for table_path in Path(input_dir).glob("*.parquet"):
            file_pattern = (
                table_path / "*.parquet" if table_path.is_dir() else table_path
            )
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS FROM read_parquet('{file_pattern}')"
            )
        return pa.table(connection.sql(sql))


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame's rows as sorted tuples, nulls first."""
    rows = [tuple(row) for row in df.collect()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def collect_features_by_key(table: FeatureTable) -> dict:
    """Collect a feature table with a single id column as {id: {feature: value}}."""
    (key,) = table.ids
    return {
        row[key]: dict(zip(table.names, row[VECTOR_COL]))
        for row in table.frame.collect()
    }


def make_feature_table(
    spark: SparkSession, features: dict, partitions: int = 3, **ids
) -> FeatureTable:
    """Build a feature table from numeric columns (NaN for missing), with ``id`` and any extra ids."""
    columns = {
        name: pa.array(np.asarray(values, dtype=float), from_pandas=True)
        for name, values in features.items()
    }
    ids = {"id": np.arange(len(next(iter(columns.values())))), **ids}
    df = spark.createDataFrame(pa.table(ids | columns)).repartition(partitions)
    return FeatureTable.from_wide(df, {name: name for name in features})


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def executed_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Yield a list filled on exit with every executed query plan, including checkpoints and writes."""
    status_store = spark._jsparkSession.sharedState().statusStore()

    def get_latest_execution_id() -> int:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        executions = status_store.executionsList()
        return -1 if executions.isEmpty() else executions.last().executionId()

    plans, previous_id = [], get_latest_execution_id()
    yield plans
    new_executions = (
        status_store.execution(i)
        for i in range(previous_id + 1, get_latest_execution_id() + 1)
    )
    plans += [
        execution.get().physicalPlanDescription()
        for execution in new_executions
        if execution.isDefined()
    ]
    assert plans


def assert_tables_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal columns, types and rows, ignoring row order and floating-point rounding."""
    actual = _canonicalize_table(actual)
    expected = _canonicalize_table(expected)
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    for name in actual.column_names:
        if pa.types.is_floating(actual[name].type):
            assert (
                actual[name].is_null().equals(expected[name].is_null())
            ), f"nulls of {name}"
            np.testing.assert_allclose(
                actual[name], expected[name], 1e-9, 1e-6, err_msg=name
            )
        else:
            assert actual[name].equals(expected[name]), name


def _canonicalize_table(table: DataFrame | pa.Table) -> pa.Table:
    table = table.toArrow() if isinstance(table, DataFrame) else table
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])


def brute_force_auc(scores: np.ndarray, labels: np.ndarray) -> float:
    """Compute AUC as the fraction of correctly ranked positive-negative pairs; ties count half."""
    scores, labels = np.asarray(scores, dtype=float), np.asarray(labels)
    positives, negatives = (
        scores[~np.isnan(scores) & (labels == label)] for label in (1, 0)
    )
    return (
        (positives[:, None] > negatives) + 0.5 * (positives[:, None] == negatives)
    ).mean()


@contextmanager
def stop_before_commit(path_part: str) -> Iterator[None]:
    """Inject and expect a failure just before a commit or marker is published to a matching path."""
    original_publish = HadoopStorage.publish_json

    def publish_or_fail(storage: HadoopStorage, path: str, content: object) -> None:
        if path_part in path:
            raise InterruptedError("stopped for the test")
        original_publish(storage, path, content)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped for the"
    ):
        patch.setattr(HadoopStorage, "publish_json", publish_or_fail)
        yield


def simulate_file_arrivals(
    source_dir: str, table_name: str, landing_dir: Path, n_files: int
) -> Iterator[None]:
    """Write one more file of a table's shuffled rows to the landing directory per iteration."""
    source_table = pq.read_table(f"{source_dir}/{table_name}.parquet")
    (landing_dir / f"{table_name}.parquet").mkdir()
    shuffled_indices = np.random.default_rng(0).permutation(source_table.num_rows)
    for file_index, row_indices in enumerate(np.array_split(shuffled_indices, n_files)):
        pq.write_table(source_table.take(row_indices), landing_dir / "upload")
        (landing_dir / "upload").rename(
            landing_dir / f"{table_name}.parquet" / f"{file_index}.parquet"
        )
        yield
