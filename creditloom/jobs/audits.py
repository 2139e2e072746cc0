"""Data quality checks on source tables and their aggregates: keys, nulls, outliers, categories."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from creditloom.operators import profiling, screening
from creditloom.operators.boxplot import compute_boxplot_stats, find_boxplot_outliers
from creditloom.operators.cleaning import drop_rows, union_with_source_label
from creditloom.operators.encoding import (
    Vocabulary,
    unpivot_string_columns,
    get_string_columns,
)
from creditloom.plans import applications, bureau, credit_card, pos_cash, previous
from creditloom.plans.matrix import HISTORY_FEATURE_GROUPS, build_feature_group
from creditloom.runtime import run_in_parallel, union_all
from creditloom.sources.schemas import (
    APPLICANT_KEY,
    CREDIT_KEY,
    DATASET_COL,
    LOAN_KEY,
    SOURCE_TABLES,
    TARGET_COL,
)
from creditloom.sources.tables import SourceTables

_LOAN_HISTORY_TABLES = (
    "pos_cash_balance",
    "installments_payments",
    "credit_card_balance",
)

# Maps each join key to its (child tables, parent tables).
KEY_RELATIONSHIPS = {
    APPLICANT_KEY: (
        ("bureau", "previous_application", *_LOAN_HISTORY_TABLES),
        ("application_train", "application_test"),
    ),
    CREDIT_KEY: (("bureau_balance",), ("bureau",)),
    LOAN_KEY: (_LOAN_HISTORY_TABLES, ("previous_application",)),
}

# The quantile sketch's relative rank error is at most 1 / accuracy.
_SKETCH_ACCURACY = 1000

# The input has one row per column, so the unpartitioned window does not grow with the data.
_MISSING_RANK = "row_number() OVER (ORDER BY n_missing DESC, feature) AS missing_rank"


def source_table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the source tables: shape, column types, and missing values ranked per table."""
    rank_expr = (
        "row_number() OVER (PARTITION BY table_name ORDER BY n_missing DESC, position)"
    )
    profiles_df = _profile_sources(spark, data_dir, profiling.completeness)
    return profiles_df.selectExpr("*", f"{rank_expr} AS missing_rank")


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each source column's distinct values, to spot constant and key-like columns."""
    return _profile_sources(spark, data_dir, profiling.approx_distinct_counts)


def _profile_sources(
    spark: SparkSession, data_dir: str, profile_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    sources = SourceTables.in_folder(spark, data_dir)
    profiles = run_in_parallel(
        spark, lambda table: profile_fn(sources[table]), SOURCE_TABLES
    )
    return union_with_source_label(profiles, "table_name")


def source_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every foreign key for orphan rows, parents without children and hot keys."""
    tables = run_in_parallel(
        spark, SourceTables.in_folder(spark, data_dir).__getitem__, SOURCE_TABLES
    )

    def audit_child_tables(key: str) -> DataFrame:
        child_tables, parent_tables = KEY_RELATIONSHIPS[key]
        parent_dfs = [tables[parent] for parent in parent_tables]
        audits = {
            child: profiling.check_referential_integrity(tables[child], parent_dfs, key)
            for child in child_tables
        }
        return union_with_source_label(audits, "child_table")

    audit_df = union_with_source_label(
        {key: audit_child_tables(key) for key in KEY_RELATIONSHIPS}, "key_column"
    )
    return audit_df.select("child_table", *audit_df.drop("child_table").columns)


def bureau_missing_ranked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the columns of bureau credits and their balance aggregates by missing value count."""
    sources = SourceTables.in_folder(spark, data_dir)
    credits_df = sources["bureau"]
    balances_df = sources["bureau_balance"]
    balance_aggs = bureau.aggregate_balances_by_credit(
        balances_df, Vocabulary.learn(balances_df)
    )
    joined = profiling.to_numeric_features(credits_df, ids=[CREDIT_KEY]).attach(
        [balance_aggs], [CREDIT_KEY]
    )
    return screening.missing_counts(joined).selectExpr(
        "feature AS column_name",
        "n_missing",
        "try_divide(n_missing, n_rows) AS missing_share",
        "2 * n_missing > n_rows AS over_half",
        _MISSING_RANK,
    )


def bureau_features_most_missing(
    spark: SparkSession, data_dir: str, top: int = 50
) -> DataFrame:
    """List the unsegmented bureau features that are missing for the most applicants."""
    sources = SourceTables.in_folder(spark, data_dir)
    credits_df = sources["bureau"]
    balances_df = sources["bureau_balance"]
    balance_aggs = bureau.aggregate_balances_by_credit(
        balances_df, Vocabulary.learn(balances_df)
    )
    overall_features = bureau.features(
        credits_df, Vocabulary.learn(credits_df), balance_aggs, segments={}
    )
    ranked_df = screening.missing_counts(overall_features).selectExpr(
        "feature", "n_missing", _MISSING_RANK
    )
    return ranked_df.where(f"missing_rank <= {top}")


def loan_features_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls in each POS/cash and installment feature before any applicants are dropped.

    A single null drops an applicant from the whole POS/cash feature group, so this shows which
    features cause those drops.
    """
    sources = SourceTables.in_folder(spark, data_dir)
    balances_df = sources["pos_cash_balance"]
    feature_groups = {
        "pos_cash": pos_cash.build_loan_mean_features(
            balances_df, Vocabulary.learn(balances_df)
        ),
        "installment": build_feature_group("installment", sources),
    }
    null_counts = {
        group: screening.missing_counts(table)
        for group, table in feature_groups.items()
    }
    return union_with_source_label(null_counts, "block").select(
        "block", "feature", "n_rows", "n_missing"
    )


def infinite_row_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which derived ratios are infinite and how much data the affected rows contain."""
    sources = SourceTables.in_folder(spark, data_dir)
    derived_dfs = {
        "bureau": bureau.with_derived_columns(sources["bureau"]),
        "previous_application": previous.clean(sources),
        "credit_card_balance": credit_card.with_ratios(sources["credit_card_balance"]),
    }
    audits = {
        table: profiling.profile_infinite_values(df)
        for table, df in derived_dfs.items()
    }
    return union_with_source_label(audits, "table_name")


def boxplot_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact box plot statistics for income, days employed and child count by label."""
    return compute_boxplot_stats(
        _get_boxplot_values(spark, data_dir), ["column_name", TARGET_COL]
    )


def boxplot_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the applicants that are box plot outliers, ranked from the most extreme."""
    outliers_df = find_boxplot_outliers(
        _get_boxplot_values(spark, data_dir), ["column_name", TARGET_COL], APPLICANT_KEY
    )
    return outliers_df.select(
        "column_name",
        APPLICANT_KEY,
        TARGET_COL,
        "value",
        "side",
        "distance",
        "outlier_rank",
    )


def _get_boxplot_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot each column as of just before the cleaning rule that its box plot justifies."""
    train_df = SourceTables.in_folder(spark, data_dir)["application_train"]
    known_demographics_df = drop_rows(train_df, applications.UNKNOWN_DEMOGRAPHICS_RULES)
    valid_income_df = drop_rows(
        known_demographics_df, [applications.INCOME_OUTLIER_RULE]
    )
    id_columns = [APPLICANT_KEY, TARGET_COL]
    income_values_df = profiling.unpivot_numeric_columns(
        known_demographics_df, ["amt_income_total"], id_columns
    )
    other_values_df = profiling.unpivot_numeric_columns(
        valid_income_df, ["days_employed", "cnt_children"], id_columns
    )
    return union_all(income_values_df, other_values_df)


def category_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each application category's frequency, default rate and presence in train and test."""
    cleaned_df = applications.clean(SourceTables.in_folder(spark, data_dir))
    unpivoted_df = unpivot_string_columns(
        cleaned_df,
        get_string_columns(cleaned_df, exclude=[DATASET_COL]),
        keep=[DATASET_COL, TARGET_COL],
    )
    count_exprs = [
        f"count_if({applications.IS_TRAIN}) AS n_train",
        f"count_if({applications.IS_TEST}) AS n_test",
        f"count_if({TARGET_COL} = 1) AS n_default",
    ]
    grouped = unpivoted_df.where("value IS NOT NULL").groupBy("column_name", "value")
    return grouped.agg(*map(expr, count_exprs)).selectExpr(
        "column_name",
        "value",
        "n_train",
        "n_test",
        "CASE WHEN n_test = 0 THEN 'train' WHEN n_train = 0 THEN 'test' ELSE 'both' END AS seen_in",
        "n_default",
        "try_divide(n_default, n_train) AS default_rate",
    )


def history_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute applicant counts and default rates by combination of history feature groups.

    Only the POS/cash group has to be built to determine its coverage. For the others it is
    enough to check which applicants have a row left after cleaning.
    """
    sources = SourceTables.in_folder(spark, data_dir)
    history_dfs = {
        "bureau": bureau.clean_credits(sources["bureau"]),
        "previous": previous.clean(sources),
        "pos_cash": build_feature_group("pos_cash", sources).frame,
        "installment": sources["installments_payments"],
        "credit_card": sources["credit_card_balance"],
    }
    flags = {
        f"has_{group}": F.max(col("block") == group) for group in HISTORY_FEATURE_GROUPS
    }
    keys_df = union_with_source_label(
        {group: df.select(APPLICANT_KEY) for group, df in history_dfs.items()}, "block"
    )
    flags_df = keys_df.groupBy(APPLICANT_KEY).agg(
        *(flag.alias(name) for name, flag in flags.items())
    )
    coverage_df = (
        applications.clean(sources)
        .join(flags_df, APPLICANT_KEY, "left")
        .fillna(False, list(flags))
    )
    agg_exprs = [
        "count(1) AS n_applicants",
        f"sum({TARGET_COL}) AS n_default",
        f"avg({TARGET_COL}) AS default_rate",
    ]
    return coverage_df.groupBy(DATASET_COL, *flags).agg(*map(expr, agg_exprs))


def approx_applicant_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each applicant's medians, separately for approved and refused applications.

    Each group uses a bounded-size quantile sketch, so an applicant with millions of rows needs
    no more memory than any other. The rank error is at most 0.1%.
    """
    cleaned_df = previous.clean(SourceTables.in_folder(spark, data_dir))
    decided_df = previous.filter_approved_or_refused(cleaned_df)
    numeric_columns = profiling.get_numeric_columns(
        cleaned_df, exclude=[LOAN_KEY, APPLICANT_KEY]
    )
    unpivoted_df = profiling.unpivot_numeric_columns(
        decided_df, numeric_columns, keep=[APPLICANT_KEY, previous.STATUS_COL]
    )
    median_expr = f"approx_percentile(value, 0.5D, {_SKETCH_ACCURACY}) AS approx_median"
    grouped = unpivoted_df.where("value IS NOT NULL").groupBy(
        APPLICANT_KEY, previous.STATUS_COL, "column_name"
    )
    return grouped.agg(expr("count(1) AS n"), expr(median_expr))
