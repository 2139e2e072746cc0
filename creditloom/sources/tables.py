"""Access to the source tables of one run."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last

from creditloom.functions.quoting import quote
from creditloom.operators.cleaning import nan_to_null
from creditloom.operators.ordering import get_top_n_multilevel
from creditloom.runtime import create_metadata_df
from creditloom.sources.schemas import (
    OUTLIERS_TABLE,
    OUTLIERS_SCHEMA,
    SOURCE_TABLES,
    validate_required_columns,
)
from creditloom.sources.storage import HadoopStorage


def get_table_path(data_dir: str, table: str) -> str:
    """Return the path of a table's Parquet file or directory under ``data_dir``."""
    return f"{data_dir}/{table}.parquet"


def get_input_fingerprints(spark: SparkSession, data_dir: str) -> list[str]:
    """Return fingerprints that change whenever an input of the feature matrix changes."""
    storage = HadoopStorage(spark)
    paths = [
        get_table_path(data_dir, table) for table in (*SOURCE_TABLES, OUTLIERS_TABLE)
    ]
    return [storage.stamp(path) for path in paths if storage.exists(path)]


class SourceTables:
    """Source tables by name, lazily loaded and validated, with NaN replaced by null."""

    def __init__(
        self, spark: SparkSession, load_table: Callable[[str], DataFrame]
    ) -> None:
        self.spark = spark
        self._open_table = load_table
        self._opened: dict[str, DataFrame] = {}

    @classmethod
    def in_folder(cls, spark: SparkSession, data_dir: str) -> SourceTables:
        """Return the Parquet tables under ``data_dir``. Only the outliers table is optional."""

        def read_table(table: str) -> DataFrame:
            path = get_table_path(data_dir, table)
            if table == OUTLIERS_TABLE and not HadoopStorage(spark).exists(path):
                return create_metadata_df(spark, [], OUTLIERS_SCHEMA)
            return spark.read.parquet(path)

        return cls(spark, read_table)

    def __getitem__(self, table: str) -> DataFrame:
        if table not in self._opened:
            df = self._open_table(table)
            validate_required_columns(table, df.columns)
            self._opened[table] = nan_to_null(df)
        return self._opened[table]

    def replacing(self, overrides: Mapping[str, DataFrame]) -> SourceTables:
        """Return a copy of these sources with some tables overridden by the given DataFrames."""
        return SourceTables(
            self.spark,
            lambda table: overrides[table] if table in overrides else self[table],
        )

    def first_rows(self, n_rows: int) -> SourceTables:
        """Limit each of the eight source tables to its first ``n_rows`` rows, for a smoke test.

        DataFrames have no inherent row order, so rows are sorted by all columns, left to right.
        """

        def limit_table(table: str) -> DataFrame:
            df = self[table]
            if table not in SOURCE_TABLES:
                return df
            sort_cols = [asc_nulls_last(quote(name)) for name in df.columns]
            return get_top_n_multilevel(df, sort_cols, n_rows)

        return SourceTables(self.spark, limit_table)
