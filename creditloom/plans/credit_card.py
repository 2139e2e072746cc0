"""Features from monthly credit card statements."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from creditloom.functions.arithmetic import safe_divide
from creditloom.operators.cleaning import add_derived_columns
from creditloom.operators.encoding import Vocabulary
from creditloom.operators.feature_table import FeatureTable
from creditloom.operators.profiling import VALUE_QUALITY_AGGS, unpivot_numeric_columns
from creditloom.operators.rollup import Aggregates, SummaryStats, aggregate_two_level
from creditloom.sources.schemas import APPLICANT_KEY, LOAN_KEY

_CHANNELS = ("atm", "other", "pos")

# Credit utilization, average amount per drawing, each channel's share of amounts and counts,
# and the differences in receivables and days past due.
DERIVED_COLUMNS = {
    "amt_balance_ratio": safe_divide("amt_balance", "amt_credit_limit_actual"),
    **{
        f"once_drawings_{suffix}": safe_divide(
            f"amt_drawings_{suffix}", f"cnt_drawings_{suffix}"
        )
        for suffix in ("atm_current", "current", "other_current", "pos_current")
    },
    **{
        f"{measure}_drawings_{channel}_current_ratio": safe_divide(
            f"{measure}_drawings_{channel}_current", f"{measure}_drawings_current"
        )
        for measure in ("amt", "cnt")
        for channel in _CHANNELS
    },
    "amt_recivable_diff": "amt_recivable - amt_total_receivable",
    "sk_dpd_low_loan": "sk_dpd - sk_dpd_def",
}


def with_ratios(statements_df: DataFrame) -> DataFrame:
    """Add the derived columns to the statements. Infinite ratios are preserved."""
    return add_derived_columns(statements_df, DERIVED_COLUMNS)


def features(statements_df: DataFrame, vocabulary: Vocabulary) -> FeatureTable:
    """Compute status shares and summary statistics per card, then average them per applicant."""
    derived_df = with_ratios(statements_df)
    encoding = vocabulary.encode(derived_df, exclude=[LOAN_KEY, APPLICANT_KEY])
    spec = [
        Aggregates.of(encoding.indicators, ["mean"]),
        SummaryStats(encoding.columns),
    ]
    return aggregate_two_level(derived_df, LOAN_KEY, APPLICANT_KEY, spec).prefixed(
        "ccb_"
    )


def profile_monthly_ratios(statements_df: DataFrame) -> DataFrame:
    """Profile nulls, infinities and min/max of the derived columns by month, batch or streaming."""
    derived_df = with_ratios(statements_df.where("months_balance IS NOT NULL"))
    unpivoted_df = unpivot_numeric_columns(
        derived_df, list(DERIVED_COLUMNS), keep=["months_balance"]
    )
    agg_exprs = ["count(1) AS n_rows", *VALUE_QUALITY_AGGS]
    return unpivoted_df.groupBy("months_balance", "column_name").agg(
        *map(expr, agg_exprs)
    )
