"""Jobs for univariate and pairwise feature screening before training.

The jobs accept either a directory of source tables or a saved matrix. The exception is the health
profile, which needs source tables to report each feature's group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from creditloom.jobs.matrix import load_or_build_matrix
from creditloom.operators import correlation, screening
from creditloom.plans.applications import IS_TRAIN
from creditloom.plans.matrix import FeatureMatrix, build_feature_catalog
from creditloom.runtime import materialize
from creditloom.sources.schemas import APPLICANT_KEY, TARGET_COL
from creditloom.sources.tables import SourceTables

_CLASS_COUNTS = ("n_positive AS n_default", "n_negative AS n_repaid")


def feature_health_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each feature: missing and infinite counts, range, mean and standard deviation."""
    matrix = FeatureMatrix.build(SourceTables.in_folder(spark, data_dir))
    profile_df = build_feature_catalog(matrix.blocks).join(
        screening.health(matrix.table), "feature"
    )
    count_cols = ["n_missing", "n_pos_inf", "n_neg_inf", "n_finite"]
    stat_cols = ["min_value", "max_value", "mean_value", "std_dev"]
    return profile_df.select("feature", "block", *count_cols, *stat_cols)


def feature_target_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's Pearson correlation with the loan default label."""
    correlations_df = screening.label_correlation(
        load_or_build_matrix(spark, data_dir).where(IS_TRAIN), TARGET_COL
    )
    mean_exprs = ["mean_positive AS mean_default", "mean_negative AS mean_repaid"]
    return correlations_df.selectExpr("feature", "n", "correlation", *mean_exprs)


def train_test_feature_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each feature between train and test applicants to detect drift before scoring."""
    return screening.shift(
        load_or_build_matrix(spark, data_dir), in_baseline=IS_TRAIN
    ).selectExpr(
        "feature",
        "baseline_missing_share AS train_missing_share",
        "other_missing_share AS test_missing_share",
        "baseline_mean AS train_mean",
        "other_mean AS test_mean",
        "mean_shift",
    )


def single_feature_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact univariate AUC of each feature."""
    auc_df = screening.exact_auc(
        load_or_build_matrix(spark, data_dir).where(IS_TRAIN), TARGET_COL
    )
    return auc_df.selectExpr("feature", *_CLASS_COUNTS, "auc")


def approx_feature_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each feature's AUC to within 0.01, without ranking all of its values."""
    auc_df = screening.approx_auc(
        load_or_build_matrix(spark, data_dir).where(IS_TRAIN), TARGET_COL
    )
    return auc_df.selectExpr("feature", *_CLASS_COUNTS, "auc AS approx_auc")


def approx_feature_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the box-plot quartiles of every feature for each label."""
    quartiles_df = screening.approx_quartiles(
        load_or_build_matrix(spark, data_dir).where(IS_TRAIN), by=TARGET_COL
    )
    return quartiles_df.select(
        "feature", TARGET_COL, "n", "min_value", "q1", "median", "q3", "max_value"
    )


def feature_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the absolute correlation of every feature pair over pairwise-complete rows."""
    pairs_df = correlation.correlation_matrix(load_or_build_matrix(spark, data_dir))
    return pairs_df.select("feature_a", "feature_b", "n", "abs_corr")


def correlated_feature_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the feature pairs whose absolute correlation is above 0.9."""
    return correlation.correlated_pairs(load_or_build_matrix(spark, data_dir))


def approx_correlated_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find candidate pairs likely to correlate above 0.9, using a weighted sample of applicants."""
    candidates_df = correlation.likely_correlated_pairs(
        load_or_build_matrix(spark, data_dir), APPLICANT_KEY
    )
    return candidates_df.withColumnsRenamed(
        {"n": "approx_n", "abs_corr": "approx_abs_corr"}
    )


def correlated_feature_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of highly correlated features and count those kept by pruning."""
    matrix = load_or_build_matrix(spark, data_dir)
    pairs_df = materialize(correlation.correlated_pairs(matrix))
    components_df = correlation.group_leaders(matrix, pairs_df)
    return components_df.join(
        correlation.redundancy(matrix, pairs_df), "feature"
    ).selectExpr(
        "feature",
        "leader",
        "count(1) OVER (PARTITION BY leader) AS group_size",
        "count_if(NOT dropped) OVER (PARTITION BY leader) AS n_kept",
    )
