"""Exact per-group box plot statistics for the finite values of the double column ``value``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc, desc, expr

from creditloom.functions.arithmetic import is_finite
from creditloom.operators.keys import LookupTable
from creditloom.operators.ordering import (
    QUARTILES,
    compute_exact_quantiles,
    with_row_numbers,
)

_LOWER_FENCE = "(q1 - 1.5D * (q3 - q1))"
_UPPER_FENCE = "(q3 + 1.5D * (q3 - q1))"
_WITHIN_FENCES = f"(value BETWEEN {_LOWER_FENCE} AND {_UPPER_FENCE})"


def compute_boxplot_stats(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute the count, quartiles, whiskers and number of outliers for each group."""
    agg_exprs = [
        "count(1) AS n",
        *(f"max({name}) AS {name}" for name in QUARTILES),
        f"min(IF({_WITHIN_FENCES}, value, NULL)) AS whisker_low",
        f"max(IF({_WITHIN_FENCES}, value, NULL)) AS whisker_high",
        f"count_if(NOT {_WITHIN_FENCES}) AS n_outliers",
    ]
    return (
        _with_quartiles(df, group_cols).groupBy(*group_cols).agg(*map(expr, agg_exprs))
    )


def find_boxplot_outliers(
    df: DataFrame, group_cols: Sequence[str], key: str
) -> DataFrame:
    """Return rows outside their group's fences, ranked by descending distance, then by ``key``."""
    outliers_df = _with_quartiles(df, group_cols).where(f"NOT {_WITHIN_FENCES}")
    distances_df = outliers_df.selectExpr(
        *df.columns,
        f"IF(value < {_LOWER_FENCE}, 'low', 'high') AS side",
        f"greatest({_LOWER_FENCE} - value, value - {_UPPER_FENCE}) AS distance",
    )
    return with_row_numbers(
        distances_df, group_cols, [desc("distance"), asc(key)], "outlier_rank"
    )


def _with_quartiles(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    finite_df = df.where(is_finite("value"))
    return LookupTable(
        compute_exact_quantiles(finite_df, group_cols, QUARTILES), group_cols
    ).attach(finite_df)
