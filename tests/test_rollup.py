"""Tests for grouped aggregations, which must give the same results with and without skew handling."""

import numpy as np
import pandas as pd
import pytest

from creditloom.operators import keys, rollup
from creditloom.operators.cleaning import nan_to_null
from creditloom.operators.keys import LookupTable, split_skewed_groups
from creditloom.operators.rollup import SUMMARY_STATS, Aggregates, SummaryStats
from tests.support import (
    INF,
    collect_features_by_key,
    get_physical_plan,
    collect_sorted_rows,
)

SCHEMA = "person long, loan long, x double"
SPEC = [SummaryStats({"x": "x"})]


@pytest.fixture(
    params=[100, 2, 0], ids=["no hot group", "some hot groups", "only hot groups"]
)
def any_route(request, monkeypatch):
    monkeypatch.setattr(rollup, "MAX_GROUP_ROWS", request.param)


def collect_stats(table):
    return {
        key: list(features.values())
        for key, features in collect_features_by_key(table).items()
    }


def test_summary_stats_handle_nulls_infinities_and_null_keys(spark, any_route):
    groups = {
        1: [1.0, 2.0, 3.0, 10.0, None],
        2: [None, None, None],
        3: [INF, -INF],
        4: [INF, 1.0],
        5: [INF, INF, INF, 0.0],
        None: [5.0],
    }
    df = spark.createDataFrame(
        [(key, 0, x) for key, xs in groups.items() for x in xs], SCHEMA
    )
    assert collect_stats(rollup.aggregate_features(df, ["person"], SPEC)) == {
        1: [1, 10, 4, 2.5, 16, 5],
        2: [None, None, None, None, 0, 3],
        3: [-INF, INF, None, None, None, 2],
        4: [1, INF, INF, INF, INF, 2],
        5: [0, INF, INF, INF, INF, 4],
    }


def test_two_level_aggregation_weights_loans_equally_and_skips_undefined_results(
    spark, any_route
):
    rows = [(1, 1, 10.0), (1, 1, 20.0), (1, 1, 30.0), (1, 2, 100.0)]
    rows += [(2, 1, INF), (2, 1, -INF), (2, 3, 4.0)]
    table = rollup.aggregate_two_level(
        spark.createDataFrame(rows, SCHEMA), "loan", "person", SPEC
    )
    assert collect_stats(table) == {
        1: [55, 65, 60, 60, 80, 2],
        2: [-INF, INF, 4, 4, 4, 1.5],
    }


def test_empty_segment_has_null_stats_including_sum_and_size(spark, any_route):
    rows = [(1, "Closed", None), (1, "closed", 9.0), (1, None, 9.0), (2, "Open", 1.0)]
    df = spark.createDataFrame(rows, "person long, state string, x double")
    spec = SPEC[0].by_segment("state", {"Open": "o_", "Closed": "c_"})
    table = rollup.aggregate_features(df, ["person"], spec)
    assert table.names[::6] == ("o_x_min", "c_x_min")
    assert collect_stats(table) == {1: [None] * 10 + [0, 1], 2: [1] * 6 + [None] * 6}


def test_two_level_aggregation_matches_pandas_on_skewed_data(spark, monkeypatch):
    monkeypatch.setattr(rollup, "MAX_GROUP_ROWS", 200)
    rng, n = np.random.default_rng(0), 3000
    pdf = pd.DataFrame(
        {
            "person": np.where(rng.random(n) < 0.5, 0, rng.integers(1, 40, n)),
            "loan": np.where(rng.random(n) < 0.7, 0, rng.integers(1, 9, n)),
            "x": np.where(rng.random(n) < 0.3, np.nan, rng.normal(size=n)),
            "y": rng.integers(0, 4, n).astype(float),
        }
    )
    spec = [
        SummaryStats({"x": "x"}),
        Aggregates.of({"z": "y"}, ["sum"]),
        SummaryStats({"y": "y"}),
    ]
    df = nan_to_null(spark.createDataFrame(pdf))
    actual = collect_stats(rollup.aggregate_two_level(df, "loan", "person", spec))
    pandas_aggs = {"x": list(SUMMARY_STATS), "z": ["sum"], "y": list(SUMMARY_STATS)}
    loan_stats = pdf.assign(z=pdf.y).groupby(["person", "loan"]).agg(pandas_aggs)
    expected = loan_stats.groupby("person").mean()
    np.testing.assert_allclose(
        [actual[person] for person in expected.index], expected, atol=1e-12
    )


def test_two_level_aggregation_shuffles_once_without_skew(spark):
    df = spark.createDataFrame([(1, 1, 1.0)], SCHEMA)
    plan = get_physical_plan(
        rollup.aggregate_two_level(df, "loan", "person", SPEC).frame
    )
    assert plan.count("Exchange") == 1


def test_last_non_null_skips_nulls_and_breaks_ties_by_largest_value(spark):
    history_by_loan = {
        1: [(-1, None), (-3, 24.0), (-2, 12.0)],
        2: [(-1, 6.0), (-1, 9.0)],
        3: [(None, 3.0), (-1, 6.0)],
        4: [(-1, None)],
    }
    rows = [
        (loan, *record)
        for loan, history in history_by_loan.items()
        for record in history
    ]
    spark.createDataFrame(
        rows, "loan int, month int, x double"
    ).createOrReplaceTempView("months")
    query = f"SELECT loan, {rollup.build_last_non_null_expr('x', 'month')}.value FROM months GROUP BY loan"
    assert collect_sorted_rows(spark.sql(query)) == [(1, 12), (2, 9), (3, 3), (4, None)]


def test_split_skewed_groups_keeps_groups_intact(spark):
    df = spark.range(9).selectExpr("least(id, 3) AS key")
    non_skewed_df, skewed_df = split_skewed_groups(df, ["key"], max_rows=5)
    assert (collect_sorted_rows(non_skewed_df), collect_sorted_rows(skewed_df)) == (
        [(0,), (1,), (2,)],
        [(3,)] * 6,
    )
    assert split_skewed_groups(df, ["key"], max_rows=6)[1] is None


@pytest.mark.parametrize("limit", [100, 1], ids=["broadcast", "too large to broadcast"])
def test_lookup_results_are_same_for_broadcast_and_sort_merge_joins(
    spark, monkeypatch, limit
):
    monkeypatch.setattr(keys, "MAX_BROADCAST_KEYS", limit)
    monkeypatch.setattr(keys, "HOTTEST_KEYS", 2)
    df = spark.createDataFrame(
        [(key,) for key in [1, 1, 1, 2, 2, 3, 4, None]], "key int"
    )
    lookup_df = spark.createDataFrame(
        [(1, "a"), (3, "b"), (9, "c")], "key int, v string"
    )
    lookup = LookupTable(lookup_df, ["key"])
    assert collect_sorted_rows(lookup.keep(df)) == [(1,)] * 3 + [(3,)]
    assert collect_sorted_rows(lookup.remove(df)) == [(None,), (2,), (2,), (4,)]
    assert collect_sorted_rows(lookup.attach(df)) == [(1, "a")] * 3 + [(3, "b")]
    assert ("SortMergeJoin" in get_physical_plan(lookup.keep(df))) == (limit == 1)
