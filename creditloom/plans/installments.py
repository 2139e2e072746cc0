"""Installment payment features that measure each applicant's timeliness and underpayment."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from creditloom.functions.arithmetic import defined
from creditloom.operators.feature_table import FeatureTable
from creditloom.operators.partials import MergeableRollup, PartialAggregate
from creditloom.sources.schemas import APPLICANT_KEY, LOAN_KEY

# Days paid before the due date, and the amount left unpaid.
DERIVED_COLUMNS = {
    "days_inadvance": "days_instalment - days_entry_payment",
    "amt_gap": "amt_instalment - amt_payment",
}

# Statistics computed per loan, in feature order.
LOAN_STATISTICS = {
    "num_instalment_number": ("max", "mean"),
    "days_inadvance": ("mean",),
    "num_instalment_version": ("max", "min"),
    "amt_instalment": ("mean",),
    "amt_payment": ("mean",),
    "amt_gap": ("max", "min", "mean"),
}

_FEATURES = {
    f"ins_{column}_{stat}_mean": (column, stat)
    for column, stats in LOAN_STATISTICS.items()
    for stat in stats
}
FEATURE_NAMES = tuple(_FEATURES)


def _build_loan_partials() -> dict[str, PartialAggregate]:
    partials = {"n_payments": PartialAggregate("count(1)", merge="sum")}
    for column, stat in _FEATURES.values():
        value_expr = defined(f"double({DERIVED_COLUMNS.get(column, column)})")
        if stat == "mean":
            partials[f"{column}_sum"] = PartialAggregate(
                f"sum({value_expr})", merge="sum"
            )
            partials[f"{column}_count"] = PartialAggregate(
                f"count({value_expr})", merge="sum"
            )
        else:
            partials[f"{column}_{stat}"] = PartialAggregate(
                f"{stat}({value_expr})", merge=stat
            )
    return partials


def _build_loan_stat_expr(column: str, stat: str) -> str:
    if stat == "mean":
        return defined(f"try_divide({column}_sum, {column}_count)")
    return f"{column}_{stat}"


def _average_over_loans(loans: DataFrame) -> DataFrame:
    agg_exprs = [
        *(
            f"{defined(f'avg({_build_loan_stat_expr(*column_stat)})')} AS {name}"
            for name, column_stat in _FEATURES.items()
        ),
        "count(1) AS n_loans",
        "sum(n_payments) AS n_payments",
    ]
    return loans.groupBy(APPLICANT_KEY).agg(*map(expr, agg_exprs))


PAYMENT_BEHAVIOUR_ROLLUP = MergeableRollup(
    parent=APPLICANT_KEY,
    child=LOAN_KEY,
    partials=_build_loan_partials(),
    finish=_average_over_loans,
)


def features(payments_df: DataFrame) -> FeatureTable:
    """Compute the ten ``LOAN_STATISTICS`` per loan, then average them per applicant."""
    feature_exprs = {name: name for name in FEATURE_NAMES}
    return FeatureTable.pack(
        PAYMENT_BEHAVIOUR_ROLLUP.over(payments_df), [APPLICANT_KEY], feature_exprs
    )
