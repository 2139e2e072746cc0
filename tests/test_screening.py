"""Tests for per-feature AUC and quartiles on batches large enough to be downsampled."""

import numpy as np
import pytest
from creditloom.operators.condensing import (
    MAX_BINS_PER_BATCH,
    downsample_feature_values,
)
from tests.support import INF, NAN, make_feature_table


@pytest.fixture(scope="module")
def awkward_features():
    rng, n = np.random.default_rng(2), 9000
    labels = (rng.random(n) < 0.1).astype(int)
    signal = rng.normal(labels)
    return labels, {
        "smooth": signal,
        "tied": signal > 1,
        "narrow": 1e6 + signal / 1000,
        "outliers": np.where(signal > 2, INF, np.where(signal < -2, -1e300, signal)),
        "sparse": np.where(rng.random(n) < 0.01, signal, NAN),
        "constant": np.ones(n),
    }


def test_downsampling_reduces_row_count_with_bounded_rank_error(
    spark, awkward_features
):
    labels, features = awkward_features
    table = make_feature_table(spark, {"smooth": features["smooth"]}, y=labels)
    points = downsample_feature_values(table, "y").where("label = 0").toPandas()
    values = np.sort(features["smooth"][labels == 0])
    assert len(points) < len(values) / 10 and points.n.sum() == len(values)
    approx_ranks = (points.value.to_numpy() <= values[:, None]) @ points.n.to_numpy()
    assert (
        np.abs(approx_ranks - np.arange(1, len(values) + 1)).max()
        <= len(values) / MAX_BINS_PER_BATCH
    )
