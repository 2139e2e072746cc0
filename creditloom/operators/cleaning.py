"""Row-level cleaning and derived columns."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame

from creditloom.functions.arithmetic import defined
from creditloom.functions.quoting import quote, text_literal
from creditloom.runtime import union_all


def with_columns(df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Replace existing columns in place and append new ones in a single projection."""
    existing_exprs = {name: quote(name) for name in df.columns}
    new_exprs = {name: f"{sql} AS {quote(name)}" for name, sql in expressions.items()}
    return df.selectExpr(*(existing_exprs | new_exprs).values())


def nan_to_null(df: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Replace NaN with null. Spark does not skip NaN, so it propagates to ``max`` and ``avg``."""
    target_cols = set(df.columns if columns is None else columns)
    float_cols = [name for name, dtype in df.dtypes if dtype in ("float", "double")]
    return with_columns(
        df, {name: defined(quote(name)) for name in float_cols if name in target_cols}
    )


def add_derived_columns(df: DataFrame, formulas: Mapping[str, str]) -> DataFrame:
    """Add one column per formula. NaN results, such as infinity minus infinity, become null."""
    return nan_to_null(with_columns(df, formulas), formulas)


def sentinel_to_null(df: DataFrame, columns: Iterable[str], sentinel: int) -> DataFrame:
    """Replace a numeric missing-value sentinel with null."""
    return with_columns(
        df, {name: f"nullif({quote(name)}, {sentinel})" for name in columns}
    )


def drop_rows(df: DataFrame, rules: Sequence[str]) -> DataFrame:
    """Drop rows that match any rule. A rule that evaluates to null does not match."""
    return df.where(" AND ".join(f"({rule}) IS NOT TRUE" for rule in rules) or "true")


def count_dropped_by_rule(df: DataFrame, rules: Sequence[str]) -> DataFrame:
    """Count the rows ``drop_rows`` would remove, using a single scan.

    Returns one row per rule, numbered by ``step``. Each dropped row is attributed to the first
    rule it matches; ``n_matching`` counts all matches regardless of rule order.
    """
    cases = " ".join(f"WHEN {rule} THEN {step}" for step, rule in enumerate(rules, 1))
    tagged_df = df.selectExpr(
        "*", f"CASE {cases} ELSE {len(rules) + 1} END AS last_step"
    )
    step_structs = [
        f"""struct({step} AS step,
                   count_if(last_step >= {step}) AS n_in,
                   count_if(last_step = {step}) AS n_dropped,
                   count_if(last_step > {step}) AS n_out,
                   count_if({rule}) AS n_matching)"""
        for step, rule in enumerate(rules, 1)
    ]
    return tagged_df.selectExpr(
        f"array({', '.join(step_structs)}) AS steps"
    ).selectExpr("inline(steps)")


def union_with_source_label(dfs: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union DataFrames by column name, prepending a column that identifies each row's source.

    Duplicate rows are kept, and missing columns are filled with null.
    """
    labelled_dfs = [
        df.selectExpr(f"{text_literal(name)} AS {quote(label_col)}", "*")
        for name, df in dfs.items()
    ]
    return union_all(*labelled_dfs)
