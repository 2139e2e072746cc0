"""Features from the monthly balances of point-of-sale (POS) and cash loans."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from creditloom.functions.arithmetic import defined
from creditloom.operators.cleaning import add_derived_columns
from creditloom.operators.encoding import Vocabulary
from creditloom.operators.feature_table import FeatureTable
from creditloom.operators.partials import MergeableRollup, PartialAggregate
from creditloom.operators.rollup import (
    Aggregates,
    SummaryStats,
    build_last_non_null_expr,
    aggregate_two_level,
)
from creditloom.sources.schemas import APPLICANT_KEY, LOAN_KEY

# Days past due within the tolerance, and the projected end months of the full and remaining terms.
DERIVED_COLUMNS = {
    "dpd_min_dpddef": "sk_dpd - sk_dpd_def",
    "months_plus_cnt": "months_balance + cnt_instalment",
    "months_plus_cntfut": "months_balance + cnt_instalment_future",
}

_LATEST_TERM = build_last_non_null_expr("cnt_instalment", order="months_balance")


def get_latest_terms(balances_df: DataFrame) -> DataFrame:
    """Return each loan's latest non-null term, the month it was reported, and its last month."""
    agg_exprs = [
        f"{_LATEST_TERM}.value AS cnt_instalment_last",
        f"{_LATEST_TERM}.at AS term_month",
        "max(months_balance) AS last_month",
    ]
    return balances_df.groupBy(LOAN_KEY, APPLICANT_KEY).agg(*map(expr, agg_exprs))


def features(balances_df: DataFrame, vocabulary: Vocabulary) -> FeatureTable:
    """Return ``build_loan_mean_features``, dropping applicants with any null feature."""
    return build_loan_mean_features(balances_df, vocabulary).complete_rows()


def build_loan_mean_features(
    balances_df: DataFrame, vocabulary: Vocabulary
) -> FeatureTable:
    """Average each loan's status shares, summary statistics and latest term per applicant."""
    derived_df = add_derived_columns(balances_df, DERIVED_COLUMNS)
    encoding = vocabulary.encode(derived_df, exclude=[LOAN_KEY, APPLICANT_KEY])
    spec = [
        Aggregates.of(encoding.indicators, ["mean"]),
        SummaryStats(encoding.columns),
        Aggregates({"cnt_instalment_last": f"{_LATEST_TERM}.value"}),
    ]
    return aggregate_two_level(derived_df, LOAN_KEY, APPLICANT_KEY, spec).prefixed(
        "pos_"
    )


def _compute_mean_term(loans: DataFrame) -> DataFrame:
    agg_exprs = [
        "count(1) AS n_loans",
        "count(term) AS n_loans_with_term",
        f"{defined('avg(term.value)')} AS pos_cnt_instalment_last",
    ]
    return loans.groupBy(APPLICANT_KEY).agg(*map(expr, agg_exprs))


MEAN_LATEST_TERM_ROLLUP = MergeableRollup(
    parent=APPLICANT_KEY,
    child=LOAN_KEY,
    partials={"term": PartialAggregate(_LATEST_TERM, merge="max")},
    finish=_compute_mean_term,
)
