"""Test cleaning rules, vocabularies and feature tables."""

import pytest

from creditloom.operators import cleaning, encoding
from creditloom.operators.encoding import Vocabulary, vocabularies_to_df
from creditloom.operators.feature_table import FeatureTable
from creditloom.plans import applications
from tests.support import (
    INF,
    NAN,
    make_feature_table,
    collect_features_by_key,
    get_physical_plan,
    collect_sorted_rows,
)


def texts(spark, *values):
    return spark.createDataFrame(list(enumerate(values)), "id int, c string")


def collect_encoded_features(df, vocabulary=None):
    table = applications.features(df, vocabulary or Vocabulary.learn(df), ["id"])
    return collect_features_by_key(table)


def test_drop_rows_keeps_rows_where_rule_is_null(spark):
    cleaned_df = cleaning.drop_rows(
        texts(spark, "XNA", "F", None, "xna"), ["c = 'XNA'"]
    )
    assert collect_sorted_rows(cleaned_df) == [(1, "F"), (2, None), (3, "xna")]


def test_dropped_rows_are_attributed_to_first_matching_rule(spark):
    counts_df = cleaning.count_dropped_by_rule(
        spark.range(10), ["id < 4", "id < 6", "id > 99"]
    )
    assert collect_sorted_rows(counts_df) == [
        (1, 10, 4, 6, 4),
        (2, 6, 2, 4, 6),
        (3, 4, 0, 4, 0),
    ]


def test_derived_columns_preserve_type_and_convert_nan_to_null(spark):
    df = spark.createDataFrame([(INF, NAN, 5)], "x double, y double, n bigint")
    derived_df = cleaning.add_derived_columns(
        cleaning.nan_to_null(df), {"gap": "x - x", "less": "n - 1"}
    )
    assert collect_sorted_rows(derived_df) == [(INF, None, 5, None, 4)]
    assert dict(derived_df.dtypes)["less"] == "bigint"


def test_child_count_outliers_are_dropped_for_training_but_nulled_for_scoring(spark):
    schema = """cnt_children long, days_employed long, code_gender string, flag_own_car string,
                name_family_status string, amt_income_total double, own_car_age double"""
    applicants = [(n, 365243, "F", "N", "Unknown", None, None) for n in (19, 20)]
    df = spark.createDataFrame(applicants, schema)
    columns = ["cnt_children", "days_employed"]
    assert collect_sorted_rows(
        applications.clean_train_applications(df).select(columns)
    ) == [(20, None)]
    assert collect_sorted_rows(
        applications.clean_test_applications(df).select(columns)
    ) == [(None, None), (19, None)]


def test_binary_column_is_label_encoded_in_code_point_order(spark):
    assert collect_encoded_features(texts(spark, "a", "Z", "a")) == {
        0: {"c": 1},
        1: {"c": 0},
        2: {"c": 1},
    }


def test_null_counts_toward_cardinality_when_choosing_encoding(spark):
    assert collect_encoded_features(texts(spark, "Y", None)) == {
        0: {"c": 0},
        1: {"c": None},
    }
    assert collect_encoded_features(texts(spark, "Y", "N", None)) == {
        0: {"c_N": 0, "c_Y": 1},
        1: {"c_N": 1, "c_Y": 0},
        2: {"c_N": 0, "c_Y": 0},
    }


@pytest.mark.parametrize(
    ("known", "expected"),
    [
        (["a", "b"], {"c": None}),
        (["a", "A", "a "], {"c_A": 0, "c_a": 0, "c_a ": 0}),
        ([None], {"c": None}),
    ],
)
def test_saved_vocabulary_adds_no_features_for_unseen_values(
    spark, output, known, expected
):
    vocabularies = {"t": Vocabulary.learn(texts(spark, *known))}
    saved_df = output.save_table("vocabulary", vocabularies_to_df(spark, vocabularies))
    assert collect_encoded_features(
        texts(spark, "new"), Vocabulary.from_table(saved_df, "t")
    ) == {0: expected}


def test_high_cardinality_column_is_rejected_instead_of_truncated(spark):
    with pytest.raises(ValueError, match="distinct values"):
        Vocabulary.learn(texts(spark, *"abcdef"), max_size=5)


def test_vocabulary_df_has_no_size_limit(spark, many_tasks):
    df = spark.range(25_000).selectExpr("lpad(id, 5, '0') AS branch")
    vocabulary_pdf = encoding.compute_vocabulary_df({"t": df}).toPandas()
    assert sorted(zip(vocabulary_pdf.value, vocabulary_pdf.code)) == [
        (f"{n:05}", n) for n in range(25_000)
    ]


def test_merged_vocabulary_matches_vocabulary_learned_from_all_rows(spark):
    old, new = (
        Vocabulary.learn(texts(spark, *values)) for values in (["a", None], ["b", "a"])
    )
    merged = Vocabulary.from_json(old.to_json()).merged(new)
    assert merged == Vocabulary.learn(texts(spark, "a", None, "b")) != new


def test_attach_fills_unmatched_rows_with_nulls_and_never_broadcasts_vectors(spark):
    right_table = make_feature_table(spark, {"b": [7], "c": [NAN]})
    joined = make_feature_table(spark, {"a": [1, 2]}).attach(
        [right_table], ["id"], count_as="n"
    )
    assert collect_sorted_rows(joined.wide()) == [
        (0, 1, 1.0, 7.0, None),
        (1, 0, 2.0, None, None),
    ]
    assert "Broadcast" not in get_physical_plan(joined.frame)


def test_chained_selects_compute_each_vector_once(spark):
    """If vectors were recomputed per element, these five selects would take 10^14 operations."""
    names = tuple(f"f{index}" for index in range(1000))
    df = spark.range(1).selectExpr(
        "id", "CAST(sequence(id, 999) AS ARRAY<DOUBLE>) AS vector"
    )
    table = FeatureTable(df, names)
    for _ in range(5):
        table = table.select(table.names[100:])
    assert list(collect_features_by_key(table)[0].values()) == list(range(500, 1000))


def test_attach_rejects_duplicate_feature_names(spark):
    table = make_feature_table(spark, {"a": [1]})
    with pytest.raises(ValueError, match="more than once"):
        table.attach([table], ["id"])


def test_feature_names_differing_only_in_case_round_trip(spark, output):
    table = FeatureTable.pack(
        spark.range(2), ["id"], {"c_a b": "id", "c_A.b": "NULL", "x": "2"}
    )
    output.save_features("table", table.select(["x", "c_A.b", "c_a b"]))
    assert output.load_table("table").columns == ["id", "x", "c_A_b", "c_a_b_2"]
    assert collect_features_by_key(
        output.load_features("table")
    ) == collect_features_by_key(table)
