"""Shared fixtures for the Spark session and test data directories."""

from __future__ import annotations

import pytest
from pyspark.sql import SparkSession

from creditloom.sources.csv_files import write_csv
from creditloom.sources.output import JobOutput
from creditloom.sources.schemas import SOURCE_TABLES
from creditloom.sources.tables import SourceTables
from tests.odd_data import write_edge_case_tables
from tests.support import data_dir


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.driver.memory", "6g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.codegen.cache.maxEntries", "1000")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_dir():
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    return data_dir("sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory, small_dir):
    edge_case_dir = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(small_dir, edge_case_dir)
    return str(edge_case_dir)


@pytest.fixture(scope="session")
def odd_csv_dir(spark, tmp_path_factory, odd_dir):
    csv_dir = tmp_path_factory.mktemp("csv")
    sources = SourceTables.in_folder(spark, odd_dir)
    for table in SOURCE_TABLES:
        write_csv(
            sources[table],
            str(csv_dir / f"{table.replace('pos_cash', 'POS_CASH')}.csv"),
        )
    return str(csv_dir)


@pytest.fixture
def output(spark, tmp_path):
    return JobOutput(spark, str(tmp_path / "output"))


@pytest.fixture
def many_tasks(spark):
    """Keep small inputs split across multiple partitions and Arrow batches, like large inputs."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "70",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)
