"""Tests that reports match hand-calculated values for a small set of applicants."""

import math

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from creditloom.jobs import audits, screening
from creditloom.sources.schemas import SOURCE_TABLES
from tests.support import collect_sorted_rows

MONTHLY_ROW_DEFAULTS = {
    "months_balance": -1,
    "cnt_instalment_future": 2,
    "sk_dpd": 0,
    "sk_dpd_def": 0,
}
TABLES = {
    "application_train": [
        {"sk_id_curr": 1, "target": 0, "occupation_type": "cook", "amt_credit": 1},
        {"sk_id_curr": 2, "target": 0, "occupation_type": "cook", "amt_credit": 2},
        {"sk_id_curr": 3, "target": 1, "occupation_type": "cook", "amt_credit": 6},
        {"sk_id_curr": 4, "target": 1, "occupation_type": "nurse"},
        {"sk_id_curr": 5, "target": 1, "occupation_type": "cook", "code_gender": "XNA"},
    ],
    "application_test": [
        {"sk_id_curr": 6, "occupation_type": "cook", "amt_credit": 10},
        {"sk_id_curr": 7, "occupation_type": "pilot"},
    ],
    "bureau": [
        {"sk_id_bureau": 1, "sk_id_curr": 1},
        {"sk_id_bureau": 2, "sk_id_curr": 3},
        {
            "sk_id_bureau": 3,
            "sk_id_curr": 4,
            "amt_credit_sum": 0,
            "amt_credit_sum_debt": 5,
        },
    ],
    "pos_cash_balance": [
        {
            "sk_id_prev": 1,
            "sk_id_curr": 2,
            "cnt_instalment": 6,
            "status": "Running",
            **MONTHLY_ROW_DEFAULTS,
        },
        {
            "sk_id_prev": 2,
            "sk_id_curr": 4,
            "cnt_instalment": None,
            "status": "Running",
            **MONTHLY_ROW_DEFAULTS,
        },
    ],
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory, small_dir):
    data_dir = tmp_path_factory.mktemp("examples")
    for table in SOURCE_TABLES:
        filename = f"{table}.parquet"
        schema = pq.read_schema(f"{small_dir}/{filename}")
        pq.write_table(
            pa.Table.from_pylist(TABLES.get(table, []), schema), data_dir / filename
        )
    return str(data_dir)


def test_history_coverage_excludes_dropped_credits_and_incomplete_loans(spark, folder):
    columns = ["dataset", "has_bureau", "has_pos_cash", "n_applicants", "default_rate"]
    assert collect_sorted_rows(
        audits.history_coverage(spark, folder).select(columns)
    ) == [
        ("test", False, False, 2, None),
        ("train", False, False, 1, 1),
        ("train", False, True, 1, 0),
        ("train", True, False, 2, 0.5),
    ]


def test_categories_are_counted_after_cleaning(spark, folder):
    assert collect_sorted_rows(
        audits.category_profile(spark, folder).drop("column_name")
    ) == [
        ("cook", 3, 1, "both", 1, 1 / 3),
        ("nurse", 1, 0, "train", 1, 1),
        ("pilot", 0, 1, "test", 0, None),
    ]


def test_null_loan_term_makes_derived_stats_missing_except_sum_and_size(spark, folder):
    missing_df = audits.loan_features_missing(spark, folder).where("n_missing > 0")
    feature_names = [
        f"pos_{column}_{stat}"
        for column in ("cnt_instalment", "months_plus_cnt")
        for stat in ("min", "max", "mean", "median")
    ]
    expected = sorted([*feature_names, "pos_cnt_instalment_last"])
    assert collect_sorted_rows(missing_df) == [
        ("pos_cash", name, 2, 1) for name in expected
    ]


def test_feature_shift_is_scaled_by_train_stddev(spark, folder):
    shift_df = screening.train_test_feature_shift(spark, folder)
    (row,) = collect_sorted_rows(shift_df.where("feature = 'amt_credit'"))
    assert row[1:] == pytest.approx((0.25, 0.5, 3, 10, 7 / math.sqrt(14 / 3)))


def test_target_correlation_skips_missing_values(spark, folder):
    correlation_df = screening.feature_target_correlation(spark, folder)
    (row,) = collect_sorted_rows(correlation_df.where("feature = 'amt_credit'"))
    assert row[1:] == pytest.approx((3, 3 / math.sqrt(14 * 2 / 3), 6, 1.5))
