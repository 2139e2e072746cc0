"""Jobs that evaluate how well external credit scores rank the raw training applications."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from creditloom.operators import roc
from creditloom.operators.profiling import completeness, unpivot_numeric_columns
from creditloom.plans.applications import EXTERNAL_SCORE_COLUMNS
from creditloom.sources.schemas import TARGET_COL
from creditloom.sources.tables import SourceTables

_AUC_METRICS = ("n_positive AS n_default", "n_negative AS n_repaid", "auc")


def _unpivot_external_scores(train_df: DataFrame, segment: str = "NULL") -> DataFrame:
    labeled_df = train_df.selectExpr(
        f"{segment} AS segment", f"{TARGET_COL} AS label", *EXTERNAL_SCORE_COLUMNS
    )
    unpivoted_df = unpivot_numeric_columns(
        labeled_df, EXTERNAL_SCORE_COLUMNS, keep=["segment", "label"]
    )
    return unpivoted_df.withColumnsRenamed(
        {"column_name": "score_name", "value": "score"}
    )


def score_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC of each external score against the label."""
    train_df = SourceTables.in_folder(spark, data_dir)["application_train"]
    profile_df = completeness(train_df.select(*EXTERNAL_SCORE_COLUMNS))
    missing_counts_df = profile_df.selectExpr("column_name AS score_name", "n_missing")
    auc_df = missing_counts_df.join(
        roc.auc(_unpivot_external_scores(train_df), ["score_name"]),
        "score_name",
        "left",
    )
    return auc_df.fillna(0, roc.CLASS_COUNTS).selectExpr(
        "score_name", "n_missing", *_AUC_METRICS
    )


def score_auc_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each external score's exact AUC by organization type to find weak segments."""
    train_df = SourceTables.in_folder(spark, data_dir)["application_train"]
    scores_df = _unpivot_external_scores(
        train_df, segment="coalesce(organization_type, 'XNA')"
    )
    group_columns = ["segment", "score_name"]
    return roc.auc(scores_df, group_columns).selectExpr(*group_columns, *_AUC_METRICS)


def score_roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each external score's full ROC curve, with refusal counts at every threshold."""
    train_df = SourceTables.in_folder(spark, data_dir)["application_train"]
    column_renames = {
        "true_positives": "n_default_refused",
        "false_positives": "n_repaid_refused",
    }
    return roc.roc_curve(
        _unpivot_external_scores(train_df), ["score_name"]
    ).withColumnsRenamed(column_renames)
