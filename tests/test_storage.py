"""Tests for keyed tables, persisted rollups, stages and the shared checkpoint directory."""

from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from creditloom import runtime
from creditloom.plans.installments import PAYMENT_BEHAVIOUR_ROLLUP
from creditloom.sources.output import JobOutput
from creditloom.sources.tables import SourceTables
from tests.support import make_feature_table, get_physical_plan, collect_sorted_rows


def values(spark, start, end, value):
    return spark.range(start, end, numPartitions=1).selectExpr("id", f"{value} AS v")


def test_job_output_rejects_directory_with_unrelated_files(spark, tmp_path, output):
    (tmp_path / "notes.txt").write_text("kept")
    with pytest.raises(FileExistsError):
        JobOutput(spark, str(tmp_path))
    assert JobOutput(spark, output.folder).folder == output.folder


def test_load_features_prunes_unselected_columns(spark, output):
    output.save_features("table", make_feature_table(spark, {"a": [1], "b": [2]}))
    loaded_table = output.load_features("table", only=["b", "absent"])
    assert collect_sorted_rows(loaded_table.wide()) == [(0, 2)]
    assert "ReadSchema: struct<id:bigint,b:double>" in get_physical_plan(
        loaded_table.frame
    )


def test_source_missing_required_column_is_rejected(spark, small_dir):
    sources = SourceTables.in_folder(spark, small_dir)
    with pytest.raises(ValueError, match="amt_annuity"):
        sources.replacing({"bureau": sources["bureau"].drop("amt_annuity")})["bureau"]


def test_previous_outliers_table_is_optional(spark, tmp_path):
    assert (
        SourceTables.in_folder(spark, str(tmp_path))["previous_outliers"].count() == 0
    )


def test_union_is_reshuffled_even_if_inputs_are_co_partitioned(spark):
    dfs = [spark.range(n).repartition("id") for n in (5, 7)]
    counts_df = runtime.union_all(*dfs).groupBy("id").count()
    assert get_physical_plan(counts_df).count("Exchange") == len(dfs) + 1


def test_scratch_path_is_under_configured_checkpoint_dir(spark):
    assert spark.conf.get(runtime.CHECKPOINT_DIR_CONF) in runtime.new_scratch_path(
        spark
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_shared_checkpoint_dir(master):
    spark_context = SimpleNamespace(
        master=master, getCheckpointDir=lambda: None, setCheckpointDir=None
    )
    with pytest.raises(ValueError, match=runtime.CHECKPOINT_DIR_CONF):
        runtime.get_shared_dir(SimpleNamespace(sparkContext=spark_context, conf={}))
