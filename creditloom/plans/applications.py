"""Cleaning and encoding of current loan applications, which form the feature matrix rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from creditloom.operators.cleaning import (
    sentinel_to_null,
    drop_rows,
    union_with_source_label,
)
from creditloom.operators.encoding import Vocabulary
from creditloom.operators.feature_table import FeatureTable
from creditloom.sources.schemas import (
    APPLICANT_KEY,
    DATASET_COL,
    MISSING_DATE_SENTINEL,
    TARGET_COL,
)
from creditloom.sources.tables import SourceTables

ID_COLUMNS = (DATASET_COL, APPLICANT_KEY, TARGET_COL)
IS_TRAIN = f"{DATASET_COL} = 'train'"
IS_TEST = f"{DATASET_COL} = 'test'"

EXTERNAL_SCORE_COLUMNS = ("ext_score_1", "ext_score_2", "ext_score_3")

# Rules for dropping incomplete or implausible training applications, in evaluation order.
UNKNOWN_DEMOGRAPHICS_RULES = ("code_gender = 'XNA'", "name_family_status = 'UNKNOWN'")
INCOME_OUTLIER_RULE = "amt_income_total = 117000000"
DROP_RULES = (
    *UNKNOWN_DEMOGRAPHICS_RULES,
    INCOME_OUTLIER_RULE,
    "cnt_children = 19",
    "flag_own_car = 'Y' AND own_car_age IS NULL",
)

# Every test application must be scored, so this outlier is set to null instead of dropping the row.
CHILD_COUNT_OUTLIER = 20


def clean_train_applications(train_df: DataFrame) -> DataFrame:
    """Drop implausible training applications and replace the "unemployed" sentinel with null."""
    return sentinel_to_null(
        drop_rows(train_df, DROP_RULES), ["days_employed"], MISSING_DATE_SENTINEL
    )


def clean_test_applications(test_df: DataFrame) -> DataFrame:
    """Replace sentinel and outlier values in test applications with null, keeping all rows."""
    cleaned_df = sentinel_to_null(test_df, ["days_employed"], MISSING_DATE_SENTINEL)
    return sentinel_to_null(cleaned_df, ["cnt_children"], CHILD_COUNT_OUTLIER)


def clean(sources: SourceTables) -> DataFrame:
    """Clean and union the train and test applications. ``target`` is null for test rows."""
    datasets = {
        "train": clean_train_applications(sources["application_train"]),
        "test": clean_test_applications(sources["application_test"]),
    }
    return union_with_source_label(datasets, DATASET_COL)


def features(
    cleaned_df: DataFrame, vocabulary: Vocabulary, id_cols: Sequence[str] = ID_COLUMNS
) -> FeatureTable:
    """Encode cleaned applications: numeric and label-encoded columns, then one-hot indicators."""
    encoding = vocabulary.encode(cleaned_df, exclude=id_cols)
    duplicate_names = sorted(encoding.columns.keys() & encoding.indicators.keys())
    if duplicate_names:
        raise ValueError(f"indicators have the names of columns: {duplicate_names}")
    return FeatureTable.pack(
        cleaned_df, id_cols, encoding.columns | encoding.indicators
    )
