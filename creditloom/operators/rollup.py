"""One- and two-level grouped aggregations that stay exact under heavy key skew.

Statistics ignore nulls, except that ``size`` counts every row and an all-null sum is 0.
Infinities are valid values, and undefined results are null. Rows with a null key are dropped.

An exact median needs every value in its group, so there are two strategies. Groups of at most
``MAX_GROUP_ROWS`` rows are collected and sorted within a task. Larger groups are never collected
into one task: their other statistics use partial aggregation before the shuffle, and their
medians are computed by distributed ranking.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from creditloom.functions.arithmetic import defined
from creditloom.functions.quoting import double_array, quote, text_literal
from creditloom.operators.feature_table import (
    VECTOR_COL,
    FeatureTable,
    hint_sort_merge_join,
    coalesce_vector,
)
from creditloom.operators.keys import split_skewed_groups
from creditloom.operators.ordering import compute_exact_quantiles
from creditloom.runtime import union_all

MAX_GROUP_ROWS = 100_000

SUMMARY_STATS = ("min", "max", "mean", "median", "sum", "size")

# The mean is written as sum / count so that it shares an aggregation buffer with the sum.
_MERGEABLE_STATS = {
    "min": "min({0})",
    "max": "max({0})",
    "mean": defined("try_divide(sum({0}), count({0}))"),
    "sum": defined("coalesce(sum({0}), 0D)"),
    "size": "count(1)",
}


@dataclass(frozen=True)
class Aggregates:
    """Named SQL aggregate expressions that support partial aggregation."""

    expressions: Mapping[str, str]

    @classmethod
    def of(
        cls, columns: Mapping[str, str], stats: Sequence[str], prefix: str = ""
    ) -> Aggregates:
        """Build ``<prefix><column>_<stat>`` aggregates for any ``SUMMARY_STATS`` except median."""
        return cls(
            {
                f"{prefix}{name}_{stat}": _MERGEABLE_STATS[stat].format(sql)
                for name, sql in columns.items()
                for stat in stats
            }
        )

    @property
    def names(self) -> list[str]:
        """The output feature names, in order."""
        return list(self.expressions)


@dataclass(frozen=True)
class SummaryStats:
    """All ``SUMMARY_STATS`` for each double column, named ``<prefix><column>_<stat>``.

    ``where`` filters the input to a segment. If a group has no rows in the segment, all of its
    statistics are null, including sum and size.
    """

    columns: Mapping[str, str]
    prefix: str = ""
    where: str = "true"

    @property
    def names(self) -> list[str]:
        """The output feature names, in order."""
        return [
            f"{self.prefix}{name}_{stat}"
            for name in self.columns
            for stat in SUMMARY_STATS
        ]

    def by_segment(
        self, column: str, prefixes: Mapping[str, str]
    ) -> list[SummaryStats]:
        """Return one ``SummaryStats`` per given value of a string column, with its prefix."""
        return [
            SummaryStats(
                self.columns, prefix, f"{quote(column)} = {text_literal(value)}"
            )
            for value, prefix in prefixes.items()
        ]


AggregationSpec = Sequence[Aggregates | SummaryStats]


def aggregate_features(
    df: DataFrame, keys: Sequence[str], spec: AggregationSpec
) -> FeatureTable:
    """Aggregate to one row per key, with features in the order given by ``spec``."""
    df, spec = _drop_null_keys(df, keys), [agg for agg in spec if agg.names]
    if not _has_medians(spec):
        return _aggregate_bounded_groups(df, keys, spec)
    bounded_df, skewed_df = split_skewed_groups(df, keys, MAX_GROUP_ROWS)
    result = _aggregate_bounded_groups(bounded_df.repartition(*keys), keys, spec)
    return (
        result
        if skewed_df is None
        else _union_feature_tables(
            result, _aggregate_skewed_groups(skewed_df, keys, spec)
        )
    )


def aggregate_two_level(
    df: DataFrame,
    child: str,
    parent: str,
    spec: AggregationSpec,
    direct: Sequence[SummaryStats] = (),
) -> FeatureTable:
    """Aggregate by (child, parent), then take the unweighted mean per parent.

    The ``direct`` features, which aggregate the input rows directly by parent, are appended.
    Skewed parent keys are detected once, and their rows are distributed by child key. For all
    other parents, both levels and ``direct`` share a single shuffle of the input rows.
    """
    keys = [child, parent]
    df = _drop_null_keys(df, keys)
    spec, direct = ([agg for agg in aggs if agg.names] for aggs in (spec, direct))
    if not _has_medians([*spec, *direct]):
        return average_features_by_key(aggregate_features(df, keys, spec), parent)
    bounded_df, skewed_df = split_skewed_groups(df, [parent], MAX_GROUP_ROWS)
    child_features = _aggregate_bounded_groups(
        bounded_df.repartition(parent), keys, spec, gathered=direct
    )
    result = average_features_by_key(child_features, parent, gathered=direct)
    if skewed_df is None:
        return result
    skewed_result = average_features_by_key(
        aggregate_features(skewed_df, keys, spec), parent
    )
    if direct:
        skewed_result = skewed_result.attach(
            [_aggregate_skewed_groups(skewed_df, [parent], direct)], [parent]
        )
    return _union_feature_tables(result, skewed_result)


def average_features_by_key(
    table: FeatureTable, key: str, gathered: Sequence[SummaryStats] = ()
) -> FeatureTable:
    """Average each feature's non-null values per key, preserving the feature names.

    The ``gathered`` statistics are appended. They are computed from the raw rows collected in
    the table's ``members_<index>`` columns.
    """
    feature_exprs = table.expressions().values()
    agg_exprs = [
        f"{double_array(f'{agg_func}({sql})' for sql in feature_exprs)} AS {agg_func}s"
        for agg_func in ("sum", "count")
    ]
    array_exprs = [f"zip_with(sums, counts, (s, n) -> {defined('try_divide(s, n)')})"]
    for index, agg in enumerate(gathered):
        agg_exprs.append(f"flatten(collect_list(members_{index})) AS members_{index}")
        array_exprs.append(_build_summary_stats_expr(f"members_{index}", agg))
    aggregated_df = (
        _drop_null_keys(table.frame, [key]).groupBy(key).agg(*map(expr, agg_exprs))
    )
    return _assemble_feature_table(
        aggregated_df, [key], array_exprs, [table, *gathered]
    )


def build_last_non_null_expr(value: str, order: str) -> str:
    """Build a SQL aggregate returning struct(undated, at, value) for the last non-null value.

    A null ``order`` sorts last and ties go to the larger value, so the result is independent
    of row order and partial results can be merged with ``max``.
    """
    struct_expr = f"struct({order} IS NULL AS undated, {order} AS at, {value} AS value)"
    return f"max(IF({value} IS NOT NULL, {struct_expr}, NULL))"


def _drop_null_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.where(" AND ".join(f"{quote(key)} IS NOT NULL" for key in keys))


def _has_medians(spec: AggregationSpec) -> bool:
    return any(isinstance(agg, SummaryStats) for agg in spec)


def _union_feature_tables(first: FeatureTable, second: FeatureTable) -> FeatureTable:
    return first.with_frame(union_all(first.frame, second.frame))


def _assemble_feature_table(
    frame: DataFrame,
    keys: Sequence[str],
    array_exprs: list[str],
    name_sources: Sequence,
) -> FeatureTable:
    """Concatenate ``array_exprs`` into a vector, named by the matching ``name_sources`` items."""
    vector_expr = f"concat({', '.join(array_exprs)}) AS {VECTOR_COL}"
    names = tuple(name for source in name_sources for name in source.names)
    return FeatureTable(frame.selectExpr(*map(quote, keys), vector_expr), names)


def _aggregate_bounded_groups(
    df: DataFrame,
    keys: Sequence[str],
    spec: AggregationSpec,
    gathered: Sequence[SummaryStats] = (),
) -> FeatureTable:
    """Aggregate in one pass. ``SummaryStats`` collects rows, so its groups must be bounded in size.

    Rows for ``gathered`` are only collected, as ``members_<index>``, for second-level aggregation.
    """
    collect_exprs = {
        f"members_{index}": _build_collect_list_expr(agg)
        for index, agg in enumerate(gathered)
    }
    agg_exprs = [f"{sql} AS {alias}" for alias, sql in collect_exprs.items()]
    array_exprs = []
    for index, agg in enumerate(spec):
        alias = f"part_{index}"
        if isinstance(agg, Aggregates):
            agg_exprs.append(f"{double_array(agg.expressions.values())} AS {alias}")
            array_exprs.append(alias)
        else:
            agg_exprs.append(f"{_build_collect_list_expr(agg)} AS {alias}")
            array_exprs.append(_build_summary_stats_expr(alias, agg))
    aggregated_df = df.groupBy(*keys).agg(*map(expr, agg_exprs))
    return _assemble_feature_table(
        aggregated_df, [*keys, *collect_exprs], array_exprs, spec
    )


def _build_collect_list_expr(agg: SummaryStats) -> str:
    struct_fields = ", ".join(
        f"{sql} AS c{index}" for index, sql in enumerate(agg.columns.values())
    )
    return f"collect_list(IF({agg.where}, struct({struct_fields}), NULL))"


def _build_summary_stats_expr(collected_col: str, agg: SummaryStats) -> str:
    """Build SQL that computes the statistics of all columns from one collected list of rows.

    This is several times faster than a separate median aggregate per column.
    """
    fields = [f"{collected_col}.c{index}" for index in range(len(agg.columns))]
    columns_expr = f"array({', '.join(fields)})"
    middle_sum_expr = "get(known, shiftright(size(known) - 1, 1)) + get(known, shiftright(size(known), 1))"
    stats_expr = f"""array(get(known, 0),
                      get(known, size(known) - 1),
                      {defined("try_divide(total, size(known))")},
                      {defined(f"({middle_sum_expr}) / 2")},
                      {defined("total")},
                      size({collected_col}))"""
    per_column_expr = f"""transform(
        transform({columns_expr}, cells -> sort_array(array_compact(cells))),
        known -> aggregate(known, 0D, (so_far, cell) -> so_far + cell, total -> {stats_expr}))"""
    n_features = len(fields) * len(SUMMARY_STATS)
    return coalesce_vector(
        f"IF(size({collected_col}) > 0, flatten({per_column_expr}), NULL)", n_features
    )


def _aggregate_skewed_groups(
    df: DataFrame, keys: Sequence[str], spec: AggregationSpec
) -> FeatureTable:
    """Merge partial aggregates, then join the medians computed by distributed ranking."""
    agg_exprs, array_exprs, median_cols = [], [], []
    for index, agg in enumerate(spec):
        alias = f"part_{index}"
        if isinstance(agg, Aggregates):
            agg_exprs.append(f"{double_array(agg.expressions.values())} AS {alias}")
            array_exprs.append(alias)
        else:
            columns = [f"IF({agg.where}, {sql}, NULL)" for sql in agg.columns.values()]
            agg_exprs.append(
                f"{_build_mergeable_stats_expr(columns, agg.where)} AS {alias}"
            )
            median_expr = f"try_element_at(medians, {len(median_cols)} + i)"
            stats_expr = f"transform({alias}, (s, i) -> array(s[0], s[1], s[2], {median_expr}, s[3], s[4]))"
            array_exprs.append(
                coalesce_vector(f"flatten({stats_expr})", len(agg.names))
            )
            median_cols += columns
    aggregated_df = df.groupBy(*keys).agg(*map(expr, agg_exprs))
    joined_df = aggregated_df.join(
        hint_sort_merge_join(_compute_distributed_medians(df, keys, median_cols)),
        list(keys),
        "left",
    )
    return _assemble_feature_table(joined_df, keys, array_exprs, spec)


def _build_mergeable_stats_expr(columns: Sequence[str], predicate: str) -> str:
    """Build SQL for [min, max, mean, sum, size] per column; null if no row meets ``predicate``."""
    size_expr = f"count_if({predicate})"
    templates = [_MERGEABLE_STATS[stat] for stat in ("min", "max", "mean", "sum")]
    array_exprs = (
        double_array([*(template.format(sql) for template in templates), size_expr])
        for sql in columns
    )
    return f"IF({size_expr} > 0, array({', '.join(array_exprs)}), NULL)"


def _compute_distributed_medians(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return a ``medians`` map per key, from column index to median, omitting all-null columns."""
    explode_expr = f"posexplode({double_array(columns)}) AS (at, value)"
    exploded_df = df.selectExpr(*map(quote, keys), explode_expr)
    medians_df = compute_exact_quantiles(exploded_df, [*keys, "at"], {"median": 0.5})
    medians_by_index = expr(
        "map_from_entries(collect_list(struct(at, median))) AS medians"
    )
    return medians_df.groupBy(*keys).agg(medians_by_index)
