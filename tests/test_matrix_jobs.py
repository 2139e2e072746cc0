"""Tests for feature matrix jobs: resumed builds, incremental refresh, debug subsets and naming."""

import shutil

import pyarrow.parquet as pq
import pytest

from creditloom.jobs import features, matrix, refresh, screening, sql
from creditloom.operators import ordering, rollup
from creditloom.operators.encoding import Vocabulary
from creditloom.plans import installments, previous
from creditloom.plans.matrix import FEATURE_GROUPS, FeatureMatrix
from creditloom.plans.stored_matrix import IncrementalFeatureMatrix
from creditloom.sources.schemas import SOURCE_TABLES
from creditloom.sources.tables import SourceTables
from tests.support import (
    INF,
    NAN,
    assert_tables_equal,
    simulate_file_arrivals,
    executed_plans,
    make_feature_table,
    get_physical_plan,
    collect_sorted_rows,
    run_sql,
    stop_before_commit,
)


def test_resumed_build_reruns_only_incomplete_stages(spark, odd_dir, output):
    with stop_before_commit("/pos_cash/"):
        matrix.build_in_stages(spark, odd_dir, output.folder)
    summary_df = matrix.build_in_stages(spark, odd_dir, output.folder)
    assert collect_sorted_rows(summary_df.where("NOT reused").select("stage")) == [
        ("matrix",),
        ("pos_cash",),
    ]
    assert_tables_equal(
        summary_df.drop("reused"), run_sql(sql.load_job_sql("stage_contents"), odd_dir)
    )


def test_count_features_uses_vectorized_scans_on_wide_tables(spark, output):
    feature_values = {f"f{n}": [n, NAN, NAN if n % 2 else INF] for n in range(130)}
    output.save_features("wide", make_feature_table(spark, feature_values))
    counts_df = output.count_features("wide")
    assert collect_sorted_rows(counts_df) == [(3, 130, 195)]
    assert "Batched: false" not in get_physical_plan(counts_df)


def test_saved_matrix_matches_returned_values_and_catalog_order(spark, odd_dir, output):
    matrix_df = matrix.feature_matrix(spark, odd_dir, output.folder)
    saved_table = output.load_features(matrix.MATRIX_TABLE)
    assert_tables_equal(saved_table.long(), matrix_df)
    assert_tables_equal(
        saved_table.catalog(), matrix.feature_catalog(spark, odd_dir).drop("block")
    )


def test_debug_subset_takes_first_rows_ordered_by_all_columns(spark, odd_dir):
    subset_df = SourceTables.in_folder(spark, odd_dir).first_rows(40)[
        "pos_cash_balance"
    ]
    expected_sql = sql.inline_dependencies(
        "SELECT * FROM ${pos_cash_balance} ORDER BY ALL NULLS LAST LIMIT 40"
    )
    assert_tables_equal(subset_df, run_sql(expected_sql, odd_dir))


def test_top_n_merges_candidates_across_multiple_levels(spark, monkeypatch):
    monkeypatch.setattr(ordering, "MAX_CANDIDATES_PER_TASK", 90)
    df = spark.range(2000, numPartitions=20).selectExpr("id * 37 % 1000 AS n")
    top_n_df = ordering.get_top_n_multilevel(df, [df.n], 30)
    assert collect_sorted_rows(top_n_df) == [(n // 2,) for n in range(30)]


def test_debug_matrix_has_all_application_rows_and_feature_groups(
    spark, small_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(matrix, "DEBUG_ROWS", 10)
    shapes = {
        row.stage: row for row in matrix.debug_build_shapes(spark, small_dir).collect()
    }
    assert 10 < shapes["matrix"].n_rows == shapes["application"].n_rows <= 20
    assert shapes["matrix"].n_features == sum(
        shapes[group].n_features for group in FEATURE_GROUPS
    )

    for table in SOURCE_TABLES:
        subset_sql = sql.inline_dependencies(
            f"SELECT * FROM ${{{table}}} ORDER BY ALL NULLS LAST LIMIT 10"
        )
        pq.write_table(run_sql(subset_sql, small_dir), tmp_path / f"{table}.parquet")
    shutil.copy(f"{small_dir}/previous_outliers.parquet", tmp_path)
    for stage in run_sql(sql.load_job_sql("stage_contents"), str(tmp_path)).to_pylist():
        assert shapes.pop(stage["stage"])[1:] == (stage["n_rows"], stage["n_features"])
    assert not shapes


def test_feature_groups_are_joined_once_without_coalesce(spark, small_dir, monkeypatch):
    prebuilt_matrix = FeatureMatrix.build(SourceTables.in_folder(spark, small_dir))
    monkeypatch.setattr(FeatureMatrix, "build", lambda sources: prebuilt_matrix)
    for job in (matrix.feature_matrix, screening.correlated_feature_pairs):
        with executed_plans(spark) as plans:
            job(spark, small_dir).count()
        (join_plan,) = (plan for plan in plans if "SortMergeJoin" in plan)
        assert "Coalesce" not in join_plan


@pytest.mark.parametrize(
    ("max_rows", "n_scans"), [(10**5, 2), (5, 3)], ids=["even", "hot"]
)
def test_previous_applications_are_scanned_once_per_aggregation_path_and_once_to_count(
    spark, small_dir, monkeypatch, max_rows, n_scans
):
    monkeypatch.setattr(rollup, "MAX_GROUP_ROWS", max_rows)
    cleaned = previous.clean(SourceTables.in_folder(spark, small_dir))
    with executed_plans(spark) as plans:
        previous.features(cleaned, Vocabulary({})).materialize()
    assert (
        "".join(plans).count("ReadSchema: struct<sk_id_prev:bigint,sk_id_curr")
        == n_scans
    )


def test_saved_train_and_test_sets_have_same_features(spark, odd_dir, output):
    features.application_features(spark, odd_dir, output.folder)
    train_df = output.load_table("train")
    test_df = output.load_table("test")
    assert train_df.drop("target").columns == test_df.columns != train_df.columns


def test_safe_names_match_catalog_and_are_unique(spark, odd_dir):
    names_df = matrix.feature_safe_names(spark, odd_dir)
    expected_sql = r"""
        SELECT feature, position, regexp_replace(feature, '[^\pL\pN]', '_', 'g') AS plain_name,
               count(*) OVER (PARTITION BY lower(plain_name)) > 1 AS clashes
        FROM ${feature_catalog}"""
    assert_tables_equal(
        names_df.drop("safe_name"),
        run_sql(sql.inline_dependencies(expected_sql), odd_dir),
    )
    assert (
        names_df.selectExpr("lower(safe_name)").distinct().count() == names_df.count()
    )


def test_incremental_refresh_matches_full_rebuild(spark, odd_dir, output):
    """The first batch changes vocabularies; the second updates different applicants per feature group."""
    sources = SourceTables.in_folder(spark, odd_dir)
    batch_filters = {
        "new statuses": {
            "bureau_balance": "status = 'L1'",
            "credit_card_balance": "status <> ''",
        },
        "a few people": {
            "bureau_balance": "status = 'OK' AND sk_id_bureau % 9 = 0 AND months_balance > -9",
            "pos_cash_balance": "status = 'Running' AND sk_id_curr % 9 = 1 AND months_balance > -9",
            "installments_payments": "sk_id_curr % 9 = 2",
        },
    }

    def exclude_batches(*batch_ids):
        snapshot = sources
        for table, condition in (
            entry for batch_id in batch_ids for entry in batch_filters[batch_id].items()
        ):
            snapshot = snapshot.replacing(
                {table: snapshot[table].where(f"({condition}) IS NOT TRUE")}
            )
        return snapshot

    def apply_batch(batch_id, snapshot):
        new_rows = {
            table: sources[table].where(condition)
            for table, condition in batch_filters[batch_id].items()
        }
        return refresh.refresh_matrix(output, snapshot, new_rows, batch_id)

    def list_segments():
        return set(output.storage.children(output.path("stored_matrix/segments")))

    IncrementalFeatureMatrix(output).create(exclude_batches(*batch_filters))
    apply_batch("new statuses", exclude_batches("a few people"))
    existing_segments = list_segments()
    apply_batch("a few people", sources)
    result_df = apply_batch("a few people", sources)

    assert_tables_equal(result_df, run_sql(sql.load_job_sql("feature_matrix"), odd_dir))
    (new_segment,) = list_segments() - existing_segments
    n_written = output.load_table(f"stored_matrix/segments/{new_segment}").count()
    assert 0 < n_written < IncrementalFeatureMatrix(output).read().frame.count() / 2


def test_refresh_jobs_update_stored_tables_from_batch_directory(
    spark, small_dir, tmp_path
):
    data_dir = tmp_path / "data"
    batch_dir = tmp_path / "delivery"
    matrix_dir = str(tmp_path / "matrix")
    features_dir = str(tmp_path / "features")
    shutil.copytree(
        small_dir, data_dir, ignore=shutil.ignore_patterns("installments_payments.*")
    )
    data_dir.chmod(0o755)
    arrivals = simulate_file_arrivals(
        small_dir, "installments_payments", data_dir, n_files=2
    )
    next(arrivals)
    refresh.refresh_feature_matrix(spark, str(data_dir), matrix_dir)
    refresh.refresh_installment_features(spark, str(data_dir), features_dir, "april")

    next(arrivals)
    batch_dir.mkdir()
    filename = "installments_payments.parquet"
    shutil.copy(data_dir / filename / "1.parquet", batch_dir / filename)
    matrix_df = refresh.refresh_feature_matrix(
        spark, str(data_dir), matrix_dir, str(batch_dir), "may"
    )
    installments_df = refresh.refresh_installment_features(
        spark, str(batch_dir), features_dir, "may"
    )
    assert_tables_equal(
        matrix_df, run_sql(sql.load_job_sql("feature_matrix"), small_dir)
    )
    expected = run_sql(sql.load_job_sql("installment_features"), small_dir)
    assert_tables_equal(installments_df.drop("change_kind"), expected)


def test_batch_is_identified_by_id_and_content_not_path(
    spark, small_dir, tmp_path, output
):
    def apply_batch(batch_dir, batch_id):
        return collect_sorted_rows(
            refresh.refresh_installment_features(
                spark, batch_dir, output.folder, batch_id
            )
        )

    arrivals = simulate_file_arrivals(
        small_dir, "installments_payments", tmp_path, n_files=2
    )
    next(arrivals)
    assert apply_batch(str(tmp_path), "may") == apply_batch(
        f"file://{tmp_path}/", "may"
    )
    assert (
        len(output.storage.children(output.path("installment_features/segments"))) == 1
    )
    next(arrivals)
    with pytest.raises(ValueError, match="other content"):
        apply_batch(str(tmp_path), "may")
    with pytest.raises(ValueError, match="needs an id"):
        apply_batch(str(tmp_path), "")


def test_installment_upsert_is_idempotent_and_reports_change_kind(spark, output):
    def make_payments(*rows):
        schema = "sk_id_curr long, sk_id_prev long, amt_payment double"
        installment_cols = (
            "num_instalment_version",
            "num_instalment_number",
            "amt_instalment",
        )
        day_cols = ("days_instalment", "days_entry_payment")
        default_exprs = [f"1 AS {name}" for name in installment_cols + day_cols]
        return spark.createDataFrame(rows, schema).selectExpr("*", *default_exprs)

    refresh.upsert_installment_features(
        output, make_payments((1, 1, 10.0), (2, 2, 10.0), (2, 3, 40.0)), "old"
    )
    for _ in range(2):
        result_df = refresh.upsert_installment_features(
            output, make_payments((2, 2, 30.0), (3, 4, None)), "new"
        )
    assert result_df.columns[1:-1] == list(installments.FEATURE_NAMES)
    assert collect_sorted_rows(
        result_df.select("sk_id_curr", "ins_amt_payment_mean_mean", "change_kind")
    ) == [
        (1, 10, "untouched"),
        (2, 30, "updated"),
        (3, None, "inserted"),
    ]
