"""Tests for ranks, quantiles, box plots and ROC metrics on groups that span multiple partitions."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import asc, desc

from creditloom.operators import ordering
from creditloom.operators.boxplot import compute_boxplot_stats, find_boxplot_outliers
from tests.support import INF, collect_sorted_rows

pytestmark = pytest.mark.usefixtures("many_tasks")


@pytest.fixture(scope="module")
def scored():
    """Return labeled scores for one large and two small groups, with many ties."""
    rng, n = np.random.default_rng(1), 1500
    labels = rng.integers(0, 2, n)
    return pd.DataFrame(
        {
            "id": np.arange(n),
            "g": rng.choice(3, n, p=[0.9, 0.07, 0.03]),
            "label": labels,
            "score": np.round(rng.normal(labels, 1.5), 1),
        }
    )


def test_large_group_is_split_across_range_partitions(spark, scored):
    partitioned_df = ordering.with_range_partition_id(
        spark.createDataFrame(scored), ["g"], [asc("id")]
    )
    assert (
        max(
            size
            for _, size in collect_sorted_rows(
                partitioned_df.groupBy(ordering.RANGE_PARTITION_COL).count()
            )
        )
        < len(scored) / 4
    )


def test_row_numbers_are_consecutive_across_partitions(spark, scored):
    order_by = [desc("score"), asc("id")]
    ranked_df = ordering.with_row_numbers(
        spark.createDataFrame(scored), ["g"], order_by, "rank"
    )
    expected = scored.groupby("g").score.rank(method="first", ascending=False)
    assert collect_sorted_rows(ranked_df.select("id", "rank")) == list(
        enumerate(expected)
    )


def test_exact_quantiles_match_numpy_interpolation(spark, scored):
    df = spark.createDataFrame(scored.assign(value=scored.score * scored.id))
    probabilities = {"low": 0.0, "q": 0.25, "odd": 0.613, "high": 1.0}
    for group, *actual in collect_sorted_rows(
        ordering.compute_exact_quantiles(df, ["g"], probabilities)
    ):
        values = (scored.score * scored.id)[scored.g == group]
        assert actual == pytest.approx(
            np.quantile(values, list(probabilities.values()))
        )


def test_value_on_iqr_fence_is_whisker_not_outlier(spark):
    values = [-9.0, -9.0, 2.0, 3.0, 4.0, 5.0, 6.0, 12.0, 30.0, INF, None]
    rows = [(0, *row) for row in enumerate(values)]
    df = spark.createDataFrame(rows, "g int, id int, value double")
    assert collect_sorted_rows(compute_boxplot_stats(df, ["g"])) == [
        (0, 9, 2, 4, 6, 2, 12, 3)
    ]
    assert collect_sorted_rows(
        find_boxplot_outliers(df, ["g"], "id").drop("g", "value")
    ) == [
        (0, "low", 5, 2),
        (1, "low", 5, 3),
        (8, "high", 18, 1),
    ]
