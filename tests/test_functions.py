"""Tests for SQL expression builders and column name sanitization."""

import gc

import pytest
from hypothesis import given
from hypothesis import strategies as st

from creditloom.functions import arithmetic, splits
from creditloom.functions.names import (
    find_name_collisions,
    sanitize_name,
    build_safe_name_map,
)
from creditloom.functions.quoting import quote, text_literal
from creditloom.functions.workers import freeze_gc_objects
from tests.support import INF, collect_sorted_rows


def evaluate_expr(spark, sql, inputs, schema="a double, b double"):
    return [
        value
        for (value,) in spark.createDataFrame(inputs, schema).selectExpr(sql).collect()
    ]


def test_safe_divide_returns_signed_infinity_for_zero_divisor_and_null_if_undefined(
    spark,
):
    cases = {
        (6.0, 3.0): 2.0,
        (1.0, 0.0): INF,
        (-1.0, 0.0): -INF,
        (2.0, -0.0): INF,
        (0.0, 0.0): None,
        (INF, INF): None,
        (None, 0.0): None,
        (1.0, None): None,
    }
    assert evaluate_expr(spark, arithmetic.safe_divide("a", "b"), list(cases)) == list(
        cases.values()
    )


def test_replace_infinite_preserves_nulls(spark):
    inputs = [(INF,), (-INF,), (None,), (2.0,)]
    actual = evaluate_expr(
        spark, arithmetic.replace_infinite("a", 0), inputs, "a double"
    )
    assert actual == [0, 0, None, 2]


def test_round_half_up_rounds_ties_away_from_zero_and_preserves_large_values(spark):
    cases = {
        0.0078125: 0.007813,
        -0.0078125: -0.007813,
        0.1 + 0.2: 0.3,
        1e300: 1e300,
        -INF: -INF,
    }
    actual = evaluate_expr(
        spark, arithmetic.round_half_up("a", 6), [(a,) for a in cases], "a double"
    )
    assert actual == list(cases.values())


@pytest.mark.parametrize(
    "text", ["", "it's", "back\\slash", "${spark.master}", "창고\n"]
)
def test_text_literal_round_trips_special_characters(spark, text):
    assert spark.range(1).selectExpr(text_literal(text)).first()[0] == text


def test_quote_handles_dots_and_backticks(spark):
    assert collect_sorted_rows(
        spark.range(1).toDF("a.`b`").selectExpr(quote("a.`b`"))
    ) == [(0,)]


def test_sanitize_name_preserves_unicode_letters_and_numbers():
    assert sanitize_name("a_Café, etc.") == "a_Café__etc_"
    assert sanitize_name("Café 창고 ½") == "Cafe__창고_½"


def test_suffixed_name_does_not_collide_with_another_feature():
    names = ["a b", "A/b", "a_b_2"]
    assert find_name_collisions(names) == {"a b", "A/b"}
    assert build_safe_name_map(names) == {
        "a b": "a_b",
        "A/b": "A_b_3",
        "a_b_2": "a_b_2",
    }


def test_assigned_names_are_stable_when_colliding_name_is_prepended():
    assert build_safe_name_map(["x_OK", "x_ok"], {"x_ok": "x_ok"}) == {
        "x_OK": "x_OK_2",
        "x_ok": "x_ok",
    }


@given(st.lists(st.text("aA_ .2é", min_size=1, max_size=4), unique=True))
def test_safe_names_are_sanitized_and_case_insensitively_unique(names):
    name_map = build_safe_name_map(names)
    assert len({name.lower() for name in name_map.values()}) == len(names)
    assert all(sanitize_name(name) == name for name in name_map.values())
    assert all(
        name_map[name] == sanitize_name(name)
        for name in set(names) - find_name_collisions(names)
    )


def test_holdouts_sample_a_quarter_of_rows_and_are_independent(spark):
    n = 40_000
    holdout_a, holdout_b = (splits.in_holdout("id", seed) for seed in (0, 1))
    expected = {
        holdout_a: n / 4,
        f"{holdout_a} AND {holdout_b}": n / 16,
        f"{holdout_b} AND id < {n / 2}": n / 8,
    }
    counts = (
        spark.range(n)
        .selectExpr(*(f"count_if({condition})" for condition in expected))
        .first()
    )
    assert list(counts) == pytest.approx(list(expected.values()), abs=2 * n**0.5)


def test_folds_are_balanced_and_independent_of_partitioning(spark):
    n = 10_000
    fold_expr = f"{splits.assign_fold('id', 5, seed=55)} AS fold"
    folds_df = spark.range(n).selectExpr("id", fold_expr)
    fold_sizes = dict(collect_sorted_rows(folds_df.groupBy("fold").count()))
    assert fold_sizes == pytest.approx(
        dict.fromkeys(range(1, 6), n / 5), abs=2 * n**0.5
    )
    assert collect_sorted_rows(
        spark.range(n).repartition(7).selectExpr("id", fold_expr)
    ) == collect_sorted_rows(folds_df)


def test_gc_freeze_covers_late_imports_without_traversing_frozen_objects(
    monkeypatch, request
):
    request.addfinalizer(gc.unfreeze)
    monkeypatch.delattr(gc, "get_freeze_count")
    freeze_gc_objects()
    library_objects = [[] for _ in range(50_000)]
    freeze_gc_objects()
    task_objects = [[]]
    freeze_gc_objects()
    tracked_ids = set(map(id, gc.get_objects()))
    assert id(task_objects) in tracked_ids and id(library_objects) not in tracked_ids
