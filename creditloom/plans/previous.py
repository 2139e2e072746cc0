"""Features from previous loan applications with this lender."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from creditloom.functions.arithmetic import safe_divide, replace_infinite
from creditloom.operators.cleaning import (
    sentinel_to_null,
    add_derived_columns,
    drop_rows,
)
from creditloom.operators.encoding import Vocabulary
from creditloom.operators.feature_table import FeatureTable
from creditloom.operators.rollup import Aggregates, SummaryStats, aggregate_two_level
from creditloom.sources.schemas import (
    APPLICANT_KEY,
    LOAN_KEY,
    MISSING_DATE_SENTINEL,
    OUTLIERS_TABLE,
)
from creditloom.sources.tables import SourceTables

PREFIX = "prev_"
STATUS_COL = "name_contract_status"

# Rules for dropping invalid applications, in evaluation order.
# ``with_outlier_flag`` adds the ``is_outlier`` column.
DROP_RULES = ("product_combination IS NULL", "amt_credit IS NULL", "is_outlier")

# Defaults for columns where a null has a known meaning.
FILL_VALUES = {
    "name_type_suite": "XNA",
    "nflag_insured_on_approval": 0,
    "amt_down_payment": 0,
    "amt_annuity": 0,
    "amt_goods_price": 0,
}

# Date columns of an approved loan, which hold a sentinel value until the date is known.
LOAN_DATE_COLUMNS = (
    "days_first_drawing",
    "days_first_due",
    "days_last_due_1st_version",
    "days_last_due",
    "days_termination",
)

# Date differences, amount differences and amount ratios per application.
DERIVED_COLUMNS = {
    "days_first_overdue": "days_first_due - days_first_drawing",
    "days_payment_period": "days_last_due - days_first_due",
    "days_expect_last_due_gap": "days_termination - days_last_due",
    "amt_credit_diff": "amt_application - amt_credit",
    "amt_credit_ratio": replace_infinite(
        safe_divide("amt_credit", "amt_application"), 0
    ),
    "amt_down_payment_diff": "amt_application - amt_down_payment",
    "amt_down_payment_ratio": safe_divide("amt_down_payment", "amt_application"),
}

# Contract statuses that are aggregated separately, mapped to their feature prefixes.
SEGMENTS = {"Approved": "approved_", "Refused": "refused_"}


def with_outlier_flag(sources: SourceTables) -> DataFrame:
    """Return the raw applications with ``is_outlier`` set for those an analyst has flagged."""
    is_outlier = col(LOAN_KEY).isin(sources[OUTLIERS_TABLE].select(LOAN_KEY))
    return sources["previous_application"].withColumn("is_outlier", is_outlier)


def clean(sources: SourceTables) -> DataFrame:
    """Drop invalid applications, fill defaults, null out date sentinels and add derived columns.

    Repeated applications are not deduplicated.
    """
    valid_df = drop_rows(with_outlier_flag(sources), DROP_RULES).drop("is_outlier")
    return add_derived_columns(
        sentinel_to_null(
            valid_df.fillna(FILL_VALUES), LOAN_DATE_COLUMNS, MISSING_DATE_SENTINEL
        ),
        DERIVED_COLUMNS,
    )


def filter_approved_or_refused(cleaned_df: DataFrame) -> DataFrame:
    """Return the applications that were approved or refused."""
    return cleaned_df.where(cleaned_df[STATUS_COL].isin(list(SEGMENTS)))


def features(cleaned_df: DataFrame, vocabulary: Vocabulary) -> FeatureTable:
    """Build per-applicant means over all applications, then approved and refused statistics."""
    encoding = vocabulary.encode(cleaned_df, exclude=[LOAN_KEY, APPLICANT_KEY])
    summary_stats = SummaryStats(encoding.columns, PREFIX)
    overall_spec = [
        Aggregates.of(encoding.indicators, ["mean", "sum"], PREFIX),
        summary_stats,
    ]
    segment_stats = summary_stats.by_segment(STATUS_COL, SEGMENTS)
    return aggregate_two_level(
        cleaned_df, LOAN_KEY, APPLICANT_KEY, overall_spec, direct=segment_stats
    )
