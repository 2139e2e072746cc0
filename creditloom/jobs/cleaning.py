"""Jobs that clean the source tables and add derived columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from creditloom.operators.cleaning import count_dropped_by_rule, union_with_source_label
from creditloom.plans import applications, bureau, credit_card, previous
from creditloom.sources.schemas import APPLICANT_KEY, LOAN_KEY
from creditloom.sources.tables import SourceTables


def application_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop implausible training applications, null out sentinel values and union train and test."""
    return applications.clean(SourceTables.in_folder(spark, data_dir))


def bureau_credit_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive durations and debt ratios for bureau credits, and drop rows with infinite ratios."""
    return bureau.clean_credits(SourceTables.in_folder(spark, data_dir)["bureau"])


def previous_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean previous applications, drop listed outliers, and derive day differences and ratios."""
    return previous.clean(SourceTables.in_folder(spark, data_dir))


def card_month_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive credit utilization, amount per drawing and channel shares for each card statement."""
    statements_df = SourceTables.in_folder(spark, data_dir)["credit_card_balance"]
    ratios_df = credit_card.with_ratios(statements_df)
    return ratios_df.select(
        LOAN_KEY, APPLICANT_KEY, "months_balance", *credit_card.DERIVED_COLUMNS
    )


def cleaning_rule_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows dropped by each cleaning rule, in the order the rules are applied."""
    sources = SourceTables.in_folder(spark, data_dir)
    inputs_by_table = {
        "application_train": (sources["application_train"], applications.DROP_RULES),
        "previous_application": (
            previous.with_outlier_flag(sources),
            previous.DROP_RULES,
        ),
        "bureau": (bureau.with_derived_columns(sources["bureau"]), bureau.DROP_RULES),
    }
    return union_with_source_label(
        {
            table: count_dropped_by_rule(*inputs)
            for table, inputs in inputs_by_table.items()
        },
        "table_name",
    )
