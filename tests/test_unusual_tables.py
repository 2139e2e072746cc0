"""Tests for source tables that are empty or have extra columns."""

import pyarrow.parquet as pq
import pytest

from creditloom.jobs import audits, cleaning, evaluation, features, screening
from creditloom.plans.matrix import build_feature_group
from creditloom.sources.schemas import SOURCE_TABLES
from creditloom.sources.tables import SourceTables
from tests.support import collect_features_by_key


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory, small_dir):
    data_dir = tmp_path_factory.mktemp("empty")
    for table in SOURCE_TABLES:
        schema = pq.read_schema(f"{small_dir}/{table}.parquet")
        pq.write_table(schema.empty_table(), data_dir / f"{table}.parquet")
    return str(data_dir)


@pytest.mark.parametrize(
    ("job", "n_rows", "count"),
    [
        (cleaning.cleaning_rule_counts, 11, "n_in"),
        (audits.source_key_audit, 9, "max_rows_per_key"),
        (audits.infinite_row_audit, 77, "n_affected_rows"),
        (evaluation.score_auc, 3, "n_default"),
        (features.bureau_features, 0, "value"),
    ],
)
def test_reports_on_empty_tables_return_all_rows_with_zero_counts(
    spark, empty_dir, job, n_rows, count
):
    assert [row[count] for row in job(spark, empty_dir).collect()] == [0] * n_rows


def test_health_profile_includes_features_of_empty_matrix(spark, empty_dir):
    profile_rows = screening.feature_health_profile(spark, empty_dir).collect()
    assert {(row.n_finite, row.mean_value) for row in profile_rows} == {(0, None)}


def test_extra_columns_become_features_based_on_data_type(spark, small_dir):
    sources = SourceTables.in_folder(spark, small_dir)
    extra_cols = [
        "2.5BD AS fee",
        "string(months_balance % 3) AS desk",
        "current_date() AS loaded",
    ]
    balance_df = sources["credit_card_balance"].selectExpr("*", *extra_cols)
    feature_group = build_feature_group(
        "credit_card", sources.replacing({"credit_card_balance": balance_df})
    )
    assert not any("loaded" in name for name in feature_group.names)
    for applicant_features in collect_features_by_key(feature_group).values():
        assert applicant_features["ccb_fee_median"] == 2.5
        assert sum(
            applicant_features[f"ccb_desk_{desk}_mean"] for desk in (0, -1, -2)
        ) == pytest.approx(1)
