"""Read a wide feature matrix written by a job or an external program."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.types import BooleanType, NumericType

from creditloom.functions.arithmetic import defined
from creditloom.operators.feature_table import VECTOR_COL, FeatureTable
from creditloom.sources.output import FEATURES_FILE
from creditloom.sources.schemas import APPLICANT_KEY, DATASET_COL, TARGET_COL
from creditloom.sources.storage import HadoopStorage


def read_feature_matrix(spark: SparkSession, path: str) -> FeatureTable:
    """Read a Parquet table with one row per applicant. Unlabeled rows form the test set.

    Every column except the applicant key, the label and ``dataset`` is a feature. Original feature
    names are restored if a job wrote the table; otherwise the column names are used. NaN is
    treated as null.
    """
    wide_df = spark.read.parquet(path).drop(DATASET_COL)
    storage = HadoopStorage(spark)
    if missing := [
        name for name in (APPLICANT_KEY, TARGET_COL) if name not in wide_df.columns
    ]:
        raise ValueError(f"the matrix in {path} lacks the columns {missing}")
    fields = [
        field
        for field in wide_df.schema
        if field.name not in (APPLICANT_KEY, TARGET_COL)
    ]
    if non_numeric := [
        f.name for f in fields if not isinstance(f.dataType, NumericType | BooleanType)
    ]:
        raise ValueError(
            f"the features {non_numeric} of the matrix in {path} are not numbers"
        )

    original_names = {}
    if storage.exists(metadata_path := f"{path}/{FEATURES_FILE}"):
        saved_cols = storage.read_json(metadata_path)["columns"]
        original_names = {column: feature for feature, column in saved_cols.items()}
    table = FeatureTable.from_wide(
        wide_df, {original_names.get(f.name, f.name): f.name for f in fields}
    )
    label_expr = f"int({defined(f'double({TARGET_COL})')})"
    return table.with_frame(
        table.frame.selectExpr(
            f"IF({label_expr} IS NULL, 'test', 'train') AS {DATASET_COL}",
            APPLICANT_KEY,
            f"{label_expr} AS {TARGET_COL}",
            f"transform({VECTOR_COL}, value -> {defined('value')}) AS {VECTOR_COL}",
        )
    )
