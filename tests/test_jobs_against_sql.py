"""Tests that deterministic jobs match their reference SQL on edge-case tables."""

import pytest

from creditloom.cli import JOBS
from creditloom.jobs import features, sql
from creditloom.operators import rollup
from tests.support import assert_tables_equal, run_sql

JOBS_WITH_REFERENCE_SQL = [job for job in JOBS if job.__name__ in sql.names()]


@pytest.mark.parametrize(
    "job",
    [
        features.bureau_features,
        features.previous_features,
        features.pos_cash_features,
        features.credit_card_features,
    ],
    ids=lambda job: job.__name__,
)
def test_feature_groups_match_reference_sql_with_skewed_keys(
    spark, odd_dir, monkeypatch, job
):
    monkeypatch.setattr(rollup, "MAX_GROUP_ROWS", 5)
    assert_tables_equal(
        job(spark, odd_dir), run_sql(sql.load_job_sql(job.__name__), odd_dir)
    )
