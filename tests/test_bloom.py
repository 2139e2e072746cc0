"""Test the Bloom filter and the large lookup joins that use it to reduce shuffling."""

import pytest

from creditloom.operators import bloom, keys
from creditloom.operators.bloom import BloomFilter
from creditloom.operators.keys import LookupTable
from tests.support import collect_sorted_rows


def test_filter_has_no_false_negatives_and_few_false_positives(spark):
    probe_df = spark.range(200_000)
    bloom_filter = BloomFilter(probe_df.where("id % 10 = 0"), ["id"], 20_000)
    n_candidates = bloom_filter.possible(probe_df).count()
    assert 20_000 <= n_candidates < 20_500
    assert bloom_filter.impossible(probe_df).count() == 200_000 - n_candidates
    assert bloom_filter.impossible(probe_df).where("id % 10 = 0").count() == 0


@pytest.mark.parametrize("key_type", ["bigint", "int"])
def test_joins_are_exact_with_saturated_filter_or_mismatched_key_type(
    spark, monkeypatch, key_type
):
    monkeypatch.setattr(keys, "MAX_BROADCAST_KEYS", 0)
    monkeypatch.setattr(keys, "HOTTEST_KEYS", 2)
    monkeypatch.setattr(bloom, "MAX_BLOCKS", 1)
    lookup_df = spark.range(0, 600, 4).selectExpr(
        "id AS a", "string(id % 3) AS b", "-id AS extra"
    )
    probe_df = spark.range(900).selectExpr(
        f"{key_type}(nullif(if(id < 300, 0, id % 700), 5)) AS a",
        "string(id % 3) AS b",
        "id AS bloom_block",
        "id AS bloom",
    )
    lookup = LookupTable(lookup_df, ["a", "b"])
    joins = {
        "left_semi": lookup.keep,
        "left_anti": lookup.remove,
        "inner": lookup.attach,
    }
    for how, join in joins.items():
        assert collect_sorted_rows(join(probe_df)) == collect_sorted_rows(
            probe_df.join(lookup_df, ["a", "b"], how)
        )
