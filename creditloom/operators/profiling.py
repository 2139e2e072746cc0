"""Column profiles of ordinary tables. Each reads its table once and gives a row per column."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import (
    FractionalType,
    IntegralType,
    NumericType,
    StringType,
    StructField,
)

from creditloom.functions.arithmetic import NEG_INF, POS_INF, finite_or_null
from creditloom.functions.quoting import quote, text_literal
from creditloom.operators.feature_table import VECTOR_COL, FeatureTable
from creditloom.runtime import create_metadata_df, union_all

# Aggregates that describe a column of doubles named ``value``.
VALUE_QUALITY_AGGS = (
    "count_if(value IS NULL) AS n_missing",
    f"count_if(value = {POS_INF}) AS n_pos_inf",
    f"count_if(value = {NEG_INF}) AS n_neg_inf",
    f"min({finite_or_null('value')}) AS min_value",
    f"max({finite_or_null('value')}) AS max_value",
)

# 2^14 registers give a standard error of 0.8%, so a miss of 5% is six standard errors away.
_SKETCH_BITS = 14


def get_numeric_columns(frame: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    """The names of a frame's numeric columns."""
    numeric = [
        field.name for field in frame.schema if isinstance(field.dataType, NumericType)
    ]
    return [name for name in numeric if name not in exclude]


def unpivot_numeric_columns(
    frame: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot numeric columns into ``column_name`` and a double ``value``, nulls included."""
    pairs = ", ".join(
        f"{text_literal(name)}, double({quote(name)})" for name in columns
    )
    cells = f"stack({len(columns)}, {pairs}) AS (column_name, value)"
    return frame.selectExpr(*map(quote, keep), cells)


def aggregate_per_column(
    frame: DataFrame, figures: Callable[[StructField], Mapping[str, str]]
) -> DataFrame:
    """One row per column with its ``column_name``, ``position`` and the given aggregates."""
    rows = []
    for position, field in enumerate(frame.schema, 1):
        named = {
            "column_name": text_literal(field.name),
            "position": position,
            **figures(field),
        }
        rows.append(
            f"struct({', '.join(f'{sql} AS {name}' for name, sql in named.items())})"
        )
    return frame.selectExpr(f"array({', '.join(rows)}) AS figures").selectExpr(
        "inline(figures)"
    )


def completeness(frame: DataFrame) -> DataFrame:
    """Each column's type, the table's shape, and the present and missing values."""
    return aggregate_per_column(
        frame,
        lambda field: {
            "data_type": text_literal(field.dataType.simpleString()),
            "n_rows": "count(1)",
            "n_columns": str(len(frame.columns)),
            "n_present": f"count({quote(field.name)})",
            "n_missing": f"count(1) - count({quote(field.name)})",
        },
    )


def approx_distinct_counts(frame: DataFrame) -> DataFrame:
    """Each column's exact ``n_present`` and its ``approx_distinct`` from a HyperLogLog sketch."""

    def figures(field: StructField) -> dict[str, str]:
        column = quote(field.name)
        sketch = f"hll_sketch_agg(IF({column} IS NULL, NULL, xxhash64({column})), {_SKETCH_BITS})"
        return {
            "n_present": f"count({column})",
            "approx_distinct": f"least(hll_sketch_estimate({sketch}), count({column}))",
        }

    return aggregate_per_column(frame, figures).drop("position")


def to_numeric_features(frame: DataFrame, ids: Sequence[str] = ()) -> FeatureTable:
    """All columns but the ids as features. A column that is not numeric is 0 where present."""
    numeric = get_numeric_columns(frame)
    features = {
        name: quote(name) if name in numeric else f"nvl2({quote(name)}, 0, NULL)"
        for name in frame.columns
        if name not in ids
    }
    return FeatureTable.pack(frame, ids, features)


def profile_infinite_values(frame: DataFrame) -> DataFrame:
    """Each column's infinities, and how full it is in the rows that hold +Infinity anywhere."""
    table = to_numeric_features(frame)
    flagged = table.frame.selectExpr(
        f"array_contains({VECTOR_COL}, {POS_INF}) AS affected", VECTOR_COL
    )
    figures = {
        "n_affected_rows": "count_if(affected)",
        "n_present": "count_if(affected AND value IS NOT NULL)",
        "n_pos_inf": f"count_if(value = {POS_INF})",
        "n_neg_inf": f"count_if(value = {NEG_INF})",
    }
    cells = table.with_frame(flagged).cells().groupBy("position")
    counted = cells.agg(*(expr(f"{sql} AS {name}") for name, sql in figures.items()))
    return table.per_feature(counted, list(figures)).selectExpr(
        "feature AS column_name", *figures
    )


def compute_reconciliation_stats(frame: DataFrame) -> DataFrame:
    """Exact counts, text lengths and extremes, to check that a load lost and changed nothing.

    Values are counted per (column, value) first, which spreads a column over all tasks and
    needs one shuffle for all distinct counts. Integers stay integers, so no two ids merge.
    """
    slots = {"string": StringType, "bigint": IntegralType, "double": FractionalType}

    def cell(field: StructField) -> str:
        values = [
            f"{kind}({quote(field.name) if isinstance(field.dataType, held) else 'NULL'}) AS {kind}"
            for kind, held in slots.items()
        ]
        return f"struct({', '.join(values)})"

    cells = frame.selectExpr(
        f"posexplode(array({', '.join(map(cell, frame.schema))})) AS (at, c)"
    )
    counted = cells.select("at", "c.*").groupBy("at", *slots).agg(expr("count(1) AS n"))
    number = "coalesce(`double`, `bigint`)"
    present = f"`string` IS NOT NULL OR {number} IS NOT NULL"
    figures = [
        "sum(n) AS n_rows",
        f"sum(IF({present}, n, 0)) AS n_present",
        f"count_if({present}) AS n_distinct",
        "sum(n * length(`string`)) AS n_chars",
        f"min({number}) AS min_value",
        f"max({number}) AS max_value",
    ]
    columns = create_metadata_df(
        frame.sparkSession,
        [(at, name, kind == "string") for at, (name, kind) in enumerate(frame.dtypes)],
        "at int, column_name string, is_text boolean",
    )
    return (
        columns.join(counted.groupBy("at").agg(*map(expr, figures)), "at", "left")
        .fillna(0, ["n_rows", "n_present", "n_distinct"])
        .withColumn("n_chars", expr("IF(is_text, coalesce(n_chars, 0), NULL)"))
        .drop("at", "is_text")
    )


def check_referential_integrity(
    child: DataFrame, parents: Sequence[DataFrame], key: str
) -> DataFrame:
    """One row that says how well a child table's key matches the keys of its parent tables.

    Both sides are counted per key in one aggregation, so a hot key costs nothing extra.
    """
    keys = union_all(
        child.selectExpr(key, "1L AS n", "false AS in_parent"),
        *(parent.selectExpr(key, "0L AS n", "true AS in_parent") for parent in parents),
    )
    per_key = keys.groupBy(key).agg(
        expr("sum(n) AS n"), expr("max(in_parent) AS in_parent")
    )
    return per_key.selectExpr(
        "coalesce(sum(n), 0) AS n_rows",
        "count_if(n > 0) AS n_keys",
        "coalesce(sum(IF(in_parent, 0, n)), 0) AS n_orphan_rows",
        "count_if(NOT in_parent) AS n_orphan_keys",
        "count_if(n = 0) AS n_childless_keys",
        "coalesce(max(n), 0) AS max_rows_per_key",
    )
