"""Test shard assignment against a reference prefix-sum implementation."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from creditloom.llm.sharding import assign_shards, record_size, write_shards
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df
from tests.support import executed_plans, collect_sorted_rows


def reference_shards(input_rows, n_shards):
    doc_sizes = [
        (doc_id, len((text or "").encode()) + 16) for doc_id, text in input_rows
    ]
    total_size = sum(size for _, size in doc_sizes)
    prefix_sum = 0
    rows_per_shard = Counter()
    assignments = []
    for doc_id, size in sorted(doc_sizes, key=lambda row: (row[0] is not None, row)):
        shard = (2 * prefix_sum + size) * n_shards // (2 * total_size)
        assignments.append((doc_id, shard, rows_per_shard[shard]))
        rows_per_shard[shard] += 1
        prefix_sum += size
    return assignments


@pytest.mark.parametrize("odd", [[], EDGE_CASE_ROWS], ids=["even rows", "odd rows"])
def test_assign_shards_matches_prefix_sum_without_python_udfs(spark, many_tasks, odd):
    sizes = random.Random(1).choices(range(300), k=900)
    input_rows = [(min(n, 600), "é" * size) for n, size in enumerate(sizes)] + odd
    docs_df = make_documents_df(spark, input_rows)
    with executed_plans(spark) as plans:
        sharded_df = assign_shards(
            docs_df.withColumn("shard", lit("old")), 7, record_size()
        )
        assert collect_sorted_rows(
            sharded_df.select("doc_id", "shard", "slot")
        ) == reference_shards(input_rows, 7)
    assert sharded_df.columns == [*docs_df.columns, "shard", "slot"]
    assert not any(
        operator in plan
        for plan in plans
        for operator in ("Python", "InArrow", "SinglePart")
    )


def test_written_shards_preserve_rows_and_are_balanced_by_size(spark, tmp_path):
    docs_df = make_documents_df(
        spark, [(n, "x" * (n % 50)) for n in range(1000)]
    ).select("doc_id", "text")
    write_shards(assign_shards(docs_df, 4, record_size()), str(tmp_path / "shards"))
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    shard_sizes = [
        size
        for _, size in collect_sorted_rows(
            written_df.groupBy("shard").agg(F.sum(record_size()))
        )
    ]
    assert collect_sorted_rows(
        written_df.select(docs_df.columns)
    ) == collect_sorted_rows(docs_df)
    assert shard_sizes == pytest.approx([sum(shard_sizes) / 4] * 4, abs=65)


def test_assign_shards_handles_empty_input_and_null_sizes(spark):
    assert (
        collect_sorted_rows(
            assign_shards(make_documents_df(spark, []), 3, record_size())
        )
        == []
    )
    null_size_df = assign_shards(spark.range(2).toDF("doc_id"), 3, lit(None))
    assert collect_sorted_rows(null_size_df) == [(0, 0, 0), (1, 0, 1)]
