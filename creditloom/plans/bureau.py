"""Features from credit bureau records of other lenders' credits and their monthly balances."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from creditloom.functions.arithmetic import POS_INF, is_infinite, safe_divide
from creditloom.operators.cleaning import add_derived_columns, drop_rows
from creditloom.operators.encoding import Vocabulary
from creditloom.operators.feature_table import FeatureTable, hint_sort_merge_join
from creditloom.operators.keys import LookupTable
from creditloom.operators.partials import MergeableRollup, PartialAggregate
from creditloom.operators.rollup import Aggregates, SummaryStats, aggregate_features
from creditloom.runtime import materialize
from creditloom.sources.keyed_table import KeyedTable
from creditloom.sources.schemas import APPLICANT_KEY, CREDIT_KEY

PREFIX = "bur_"

# Durations and debt ratios per credit. Saved models depend on the misspelled "debt_precentage".
DERIVED_COLUMNS = {
    "days_inadvance": "days_enddate_fact - days_credit_enddate",
    "credit_duration": "days_credit_enddate - days_credit",
    "debt_precentage": safe_divide("amt_credit_sum_debt", "amt_credit_sum"),
    "amt_credit_diff": "amt_credit_sum - amt_credit_sum_debt",
    "month_credit_repay_ratio": safe_divide("amt_annuity", "amt_credit_sum"),
    "days_credit_new": "days_credit_update - days_credit",
    "amt_credit_overdue_ratio": safe_divide("amt_credit_max_overdue", "amt_credit_sum"),
}

# Rules for dropping zero-amount credits that have arrears, debt or an annuity, in evaluation order.
DROP_RULES = (
    f"amt_credit_overdue_ratio = {POS_INF}",
    is_infinite("debt_precentage"),
    f"month_credit_repay_ratio = {POS_INF}",
)

# Values of credit_active that are aggregated separately, mapped to their feature prefixes.
SEGMENTS = {"Active": "active_", "Closed": "closed_"}

_MONTHS_BALANCE_STATS = SummaryStats({"months_balance": "double(months_balance)"})


def with_derived_columns(credits_df: DataFrame) -> DataFrame:
    """Add the derived columns to the credits, keeping all rows."""
    return add_derived_columns(credits_df, DERIVED_COLUMNS)


def clean_credits(credits_df: DataFrame) -> DataFrame:
    """Add the derived columns and drop credits with invalid ratios."""
    return drop_rows(with_derived_columns(credits_df), DROP_RULES)


def aggregate_balances_by_credit(
    balances_df: DataFrame, vocabulary: Vocabulary
) -> FeatureTable:
    """Compute ``months_balance`` statistics and each status's share and count per credit."""
    status_indicators = vocabulary.encode(balances_df).indicators
    return aggregate_features(
        balances_df,
        [CREDIT_KEY],
        [_MONTHS_BALANCE_STATS, Aggregates.of(status_indicators, ["mean", "sum"])],
    )


def build_balance_features(
    credits_df: DataFrame, balance_summaries: FeatureTable
) -> FeatureTable:
    """Aggregate the balance summaries per applicant, weighting each credit equally."""
    joined_df = _join_balance_summaries(clean_credits(credits_df), balance_summaries)
    return aggregate_features(
        joined_df, [APPLICANT_KEY], _build_balance_aggregates(balance_summaries)
    )


def features(
    credits_df: DataFrame,
    vocabulary: Vocabulary,
    balance_summaries: FeatureTable,
    segments: Mapping[str, str] = SEGMENTS,
) -> FeatureTable:
    """Build per-applicant features over all credits, followed by those for each segment."""
    cleaned_df = clean_credits(credits_df)
    encoding = vocabulary.encode(cleaned_df, exclude=[CREDIT_KEY, APPLICANT_KEY])
    summary_stats = SummaryStats(encoding.columns, PREFIX)
    spec = [
        summary_stats,
        *_build_balance_aggregates(balance_summaries),
        Aggregates.of(encoding.indicators, ["mean", "sum"], PREFIX),
        *summary_stats.by_segment("credit_active", segments),
    ]
    return aggregate_features(
        _join_balance_summaries(cleaned_df, balance_summaries), [APPLICANT_KEY], spec
    )


def count_statuses_with_applicant(
    balances_df: DataFrame, applicant_lookup: KeyedTable
) -> DataFrame:
    """Count balance records per credit and status as ``n_reports``, then join the applicant key.

    Aggregating first limits the join to a few rows per credit regardless of its record count.
    Only credits with balance records are looked up. Unmatched credits get a null applicant.
    """
    counts_df = materialize(
        balances_df.groupBy(CREDIT_KEY, "status").agg(expr("count(1) AS n_reports"))
    )
    return counts_df.join(
        applicant_lookup.rows_of(LookupTable.of_keys(counts_df, [CREDIT_KEY])),
        CREDIT_KEY,
        "left",
    )


def _compute_status_shares(counts: DataFrame) -> DataFrame:
    totals_df = counts.groupBy(APPLICANT_KEY, CREDIT_KEY).agg(
        expr("sum(n_reports) AS n_of_credit")
    )
    credit_counts_df = totals_df.groupBy(APPLICANT_KEY).agg(
        expr("count(1) AS n_reported_credits")
    )
    agg_exprs = [
        "sum(n_reports) AS n_reports",
        "count(1) AS n_credits",
        "sum(n_reports / n_of_credit) AS share_sum",
    ]
    non_null_status_df = counts.where("status IS NOT NULL").join(
        totals_df, [APPLICANT_KEY, CREDIT_KEY]
    )
    by_status_df = non_null_status_df.groupBy(APPLICANT_KEY, "status").agg(
        *map(expr, agg_exprs)
    )
    return by_status_df.join(credit_counts_df, APPLICANT_KEY).selectExpr(
        APPLICANT_KEY,
        "status",
        "n_reports",
        "n_credits",
        "share_sum / n_reported_credits AS mean_share",
    )


# Aggregates the output of ``count_statuses_with_applicant`` by applicant and status.
STATUS_SHARES_ROLLUP = MergeableRollup(
    parent=APPLICANT_KEY,
    child=CREDIT_KEY,
    by=("status",),
    partials={"n_reports": PartialAggregate("sum(n_reports)", merge="sum")},
    finish=_compute_status_shares,
)


def _join_balance_summaries(
    credits_df: DataFrame, balance_summaries: FeatureTable
) -> DataFrame:
    return credits_df.join(
        hint_sort_merge_join(balance_summaries.frame), CREDIT_KEY, "left"
    )


def _build_balance_aggregates(balance_summaries: FeatureTable) -> list[Aggregates]:
    month_features = _MONTHS_BALANCE_STATS.names
    status_features = [
        name for name in balance_summaries.names if name not in month_features
    ]
    share_exprs = balance_summaries.expressions(
        name for name in status_features if name.endswith("_mean")
    )
    count_exprs = balance_summaries.expressions(
        name for name in status_features if name.endswith("_sum")
    )
    return [
        Aggregates.of(share_exprs, ["mean"], PREFIX),
        Aggregates.of(count_exprs, ["mean", "sum", "max", "min"], PREFIX),
        Aggregates.of(balance_summaries.expressions(month_features), ["mean"], PREFIX),
    ]
