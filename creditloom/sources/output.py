"""The output directory for a job's tables, files and reports."""

from __future__ import annotations

import json
import logging
from collections.abc import Collection, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from creditloom import __version__
from creditloom.functions.names import build_safe_name_map
from creditloom.functions.quoting import quote
from creditloom.operators.feature_table import FeatureTable
from creditloom.runtime import new_scratch_path, union_all
from creditloom.sources.csv_files import write_csv
from creditloom.sources.storage import HadoopStorage

log = logging.getLogger("creditloom")

# Marks a directory as job output, whose contents jobs may overwrite.
MARKER_FILE = "_creditloom.json"

# Sidecar to a wide table's Parquet files that maps feature names to column names.
FEATURES_FILE = "_features.json"

# Spark uses vectorized reads and codegen at this width, but reads a thousand columns row by row.
COLUMNS_PER_SCAN = 48


def get_wide_parquet_options(id_cols: Sequence[str]) -> dict[str, bool]:
    """Return Parquet write options for a wide feature table that is only filtered by ID columns.

    Dictionary encoding and statistics are costly for a thousand double columns and rarely help.
    """
    disabled_options = (
        "enable.dictionary",
        "size.statistics.enabled",
        "column.statistics.enabled",
    )
    options = {f"parquet.{name}": False for name in disabled_options}
    return options | {
        f"parquet.column.statistics.enabled#{name}": True for name in id_cols
    }


class JobOutput:
    """A job's output directory, defaulting to a new one in the session's shared scratch space.

    Jobs write named outputs under the directory, and a rerun overwrites them. To protect
    unrelated data, the directory must be new, empty, or the output of an earlier job.
    """

    def __init__(self, spark: SparkSession, output_dir: str | None = None) -> None:
        self.spark = spark
        self.folder = output_dir or new_scratch_path(spark)
        self.storage = HadoopStorage(spark)
        if not self.storage.exists(self.path(MARKER_FILE)):
            if self.storage.children(self.folder):
                raise FileExistsError(
                    f"{self.folder} holds files that no job has written"
                )
            self.storage.write_json(self.path(MARKER_FILE), {"version": __version__})

    def path(self, name: str) -> str:
        """Return the path of a named output."""
        return f"{self.folder}/{name}"

    def save_table(self, name: str, df: DataFrame) -> DataFrame:
        """Write a Parquet table and return a DataFrame that reads it back."""
        df.write.mode("overwrite").parquet(self.path(name))
        return self.spark.read.schema(df.schema).parquet(self.path(name))

    def load_table(self, name: str) -> DataFrame:
        """Read a table written by ``save_table``."""
        return self.spark.read.parquet(self.path(name))

    def save_csv(self, name: str, df: DataFrame, single_file: bool = False) -> None:
        """Write a directory of CSV files, optionally with a single part file."""
        write_csv(df, self.path(name), single_file, mode="overwrite")

    def save_features(
        self, name: str, table: FeatureTable, trailing_cols: Sequence[str] = ()
    ) -> None:
        """Write one Parquet column per feature under a sanitized name, plus the name mapping."""
        columns = build_safe_name_map(table.names)
        wide_df = table.wide(columns, trailing_cols)
        wide_df.write.options(**get_wide_parquet_options(table.ids)).mode(
            "overwrite"
        ).parquet(self.path(name))
        metadata = {"columns": columns, "schema": wide_df.schema.jsonValue()}
        self.storage.write_json(self.path(f"{name}/{FEATURES_FILE}"), metadata)

    def load_features(
        self, name: str, only: Collection[str] | None = None
    ) -> FeatureTable:
        """Read all saved features, or just those in ``only``, under their original names."""
        metadata = self.storage.read_json(self.path(f"{name}/{FEATURES_FILE}"))
        saved_cols = metadata["columns"]
        columns = {
            feature: saved_cols[feature]
            for feature in saved_cols
            if only is None or feature in only
        }
        cols_to_drop = [
            column for feature, column in saved_cols.items() if feature not in columns
        ]
        reader = self.spark.read.schema(StructType.fromJson(metadata["schema"]))
        return FeatureTable.from_wide(
            reader.parquet(self.path(name)).drop(*cols_to_drop), columns
        )

    def count_features(self, name: str) -> DataFrame:
        """Return ``n_rows``, ``n_features`` and non-null ``n_values`` for a saved feature table."""
        metadata = self.storage.read_json(self.path(f"{name}/{FEATURES_FILE}"))
        schema = StructType.fromJson(metadata["schema"])
        count_dfs = []
        columns = list(metadata["columns"].values())
        for start in range(0, max(len(columns), 1), COLUMNS_PER_SCAN):
            scan_cols = columns[start : start + COLUMNS_PER_SCAN]
            reader = self.spark.read.schema(
                StructType([schema[column] for column in scan_cols])
            )
            non_null_count = " + ".join(
                ["0", *(f"int({quote(column)} IS NOT NULL)" for column in scan_cols)]
            )
            scan_df = reader.parquet(self.path(name))
            count_dfs.append(
                scan_df.selectExpr(
                    f"{start == 0} AS is_first", f"{non_null_count} AS n_known"
                )
            )
        return union_all(*count_dfs).selectExpr(
            "count_if(is_first) AS n_rows",
            f"{len(columns)} AS n_features",
            "coalesce(sum(n_known), 0) AS n_values",
        )

    def report(self, name: str, metrics: Any) -> None:
        """Log run metrics and write them as JSON under ``reports``."""
        log.info("%s: %s", name, json.dumps(metrics))
        self.storage.write_json(self.path(f"reports/{name}.json"), metrics)
