"""Test gradient boosting: holdout accuracy, early stopping and reproducibility."""

import json
import tracemalloc
from contextlib import closing
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark import RDD, cloudpickle

from creditloom.boosting import Fit, Model, Settings, binning, rows, train, with_scores
from creditloom.boosting.blocks import (
    TrainingBlock,
    HistogramRequest,
    histograms,
    compute_margin_counts,
    sigmoid,
)
from creditloom.boosting.bundles import FeatureBundles
from creditloom.boosting.growing import TreeBuilder
from creditloom.boosting.rounds import LocalTrainingData, Run, boost
from creditloom.boosting.trees import NO_SPLIT, Tree
from tests.support import INF, NAN, brute_force_auc, make_feature_table

N = 4000
HOLDOUT_FIT = Fit("id >= 3000")
FAST_SETTINGS = Settings(max_rounds=45, patience=10)


@pytest.fixture(scope="module")
def planted():
    """Generate data whose labels depend on a linear term, a missing value and an infinite value."""
    rng = np.random.default_rng(5)
    slope, noise, extra_noise = rng.normal(size=(3, N))
    is_missing, is_infinite = rng.random((2, N)) < 0.3
    log_odds = 1.2 * slope + 1.5 * is_missing + 1.5 * is_infinite - 2.5
    features = {
        "slope": slope,
        "missing": np.where(is_missing, NAN, noise),
        "infinite": np.where(is_infinite, INF, extra_noise),
        "constant": np.ones(N),
        "empty": np.full(N, NAN),
        **{f"noise_{index}": rng.normal(size=N) for index in range(10)},
    }
    return features, (rng.random(N) < sigmoid(log_odds)).astype(int), log_odds


@pytest.fixture(scope="module")
def table(spark, planted):
    return make_feature_table(spark, planted[0], y=planted[1]).materialize()


@pytest.fixture(scope="module")
def fitted(table):
    return train(table, "y", [HOLDOUT_FIT], Settings(patience=30), with_train_auc=True)[
        0
    ]


def collect_scores(table, model):
    return np.array(
        [row.s for row in with_scores(table, {"s": model}).orderBy("id").collect()]
    )


def test_validation_auc_is_close_to_oracle_auc(table, planted, fitted):
    _, labels, log_odds = planted
    assert (
        fitted.best.valid_auc > brute_force_auc(log_odds[3000:], labels[3000:]) - 0.015
    )
    assert collect_scores(table, fitted.model).mean() == pytest.approx(
        labels.mean(), abs=0.02
    )


def test_splits_favor_informative_features(fitted):
    counts = fitted.model.split_counts()
    assert {name for name, _ in counts.most_common(3)} == {
        "slope",
        "missing",
        "infinite",
    }
    assert counts["constant"] == counts["empty"] == 0


def test_early_stopping_respects_patience_and_keeps_best_round(fitted):
    aucs = [point.valid_auc for point in fitted.curve]
    assert [point.n_rounds for point in fitted.curve] == list(range(1, len(aucs) + 1))
    assert (
        len(fitted.model.trees)
        == fitted.best.n_rounds
        == np.argmax(aucs) + 1
        == len(aucs) - 30
    )
    assert all(n - 1 - np.argmax(aucs[:n]) < 30 for n in range(1, len(aucs)))


def test_learning_curve_matches_exact_auc_of_truncated_model(table, planted, fitted):
    labels = planted[1]
    for point in (fitted.curve[0], fitted.curve[21], fitted.best):
        scores = collect_scores(
            table, fitted.model._replace(trees=fitted.model.trees[: point.n_rounds])
        )
        assert point.train_auc == pytest.approx(
            brute_force_auc(scores[:3000], labels[:3000])
        )
        assert point.valid_auc == pytest.approx(
            brute_force_auc(scores[3000:], labels[3000:])
        )


def test_reloaded_model_scores_match_regardless_of_column_order(table, fitted):
    reloaded = Model.from_json(json.loads(json.dumps(fitted.model.to_json())))
    reordered = table.select(reversed(table.names))
    assert list(collect_scores(reordered, reloaded)) == list(
        collect_scores(table, fitted.model)
    )


def test_model_is_independent_of_execution_plan_caching_and_other_fits(
    table, monkeypatch, request
):
    settings = Settings(max_rounds=7, patience=3)
    (baseline,) = train(table, "y", [HOLDOUT_FIT], settings, with_train_auc=True)
    request.getfixturevalue("many_tasks")
    monkeypatch.setattr(rows, "MAX_PARTITION_BYTES", 20_000)
    monkeypatch.setattr(rows, "TREES_PER_UPDATE", 2)
    monkeypatch.setattr(rows, "UPDATES_PER_CHECKPOINT", 2)
    monkeypatch.setattr(rows, "REDUCE_FAN_IN", 3)
    monkeypatch.setattr(rows, "ROWS_PER_RANGE", 900)
    original_add_trees = rows.DistributedTrainingData.add_trees

    def evict_caches_and_add_trees(self, trees):
        self.close()
        original_add_trees(self, trees)

    monkeypatch.setattr(
        rows.DistributedTrainingData, "add_trees", evict_caches_and_add_trees
    )
    fits = [Fit("id < 500", ["slope", "noise_0"]), HOLDOUT_FIT]
    distributed_settings = replace(settings, max_task_bytes=0)
    subset_result, full_result = train(
        table, "y", fits, distributed_settings, with_train_auc=True
    )
    assert (full_result.model.to_json(), full_result.curve) == (
        baseline.model.to_json(),
        baseline.curve,
    )
    assert set(subset_result.model.features) <= {"slope", "noise_0"}


def test_large_feature_offset_does_not_change_splits_or_auc(spark, planted, fitted):
    shifted_features = planted[0] | {"slope": planted[0]["slope"] + 1e6}
    table = make_feature_table(spark, shifted_features, y=planted[1])
    (refitted,) = train(
        table, "y", [HOLDOUT_FIT], Settings(patience=30), with_train_auc=True
    )
    assert (refitted.model.split_counts(), refitted.curve) == (
        fitted.model.split_counts(),
        fitted.curve,
    )


def test_learns_interaction_among_hundreds_of_features(spark):
    rng = np.random.default_rng(7)
    values = rng.normal(size=(400, 8000))
    probabilities = np.array([[0.62, 0.02], [0.3, 0.9]])[
        1 * (values[0] > 0), 1 * (values[1] > 0)
    ]
    features = {f"f{index}": column for index, column in enumerate(values)}
    table = make_feature_table(
        spark, features, y=1 * (rng.random(8000) < probabilities)
    )
    assert train(table, "y", [Fit("id >= 6000")])[0].best.valid_auc >= 0.85


def test_fit_can_override_max_leaves_but_not_n_bins(table):
    fits = [Fit(HOLDOUT_FIT.held_out, changes={"max_leaves": n}) for n in (2, 7, 11)]
    results = train(table, "y", fits, Settings(max_rounds=1, l2=1))
    assert [1 + result.model.split_counts().total() for result in results] == [2, 7, 11]
    with pytest.raises(ValueError, match="n_bins"):
        Fit("true", changes={"n_bins": 9})


def test_holdout_labels_do_not_leak_into_trees(table):
    flipped = table.with_frame(
        table.frame.selectExpr("*", "IF(id >= 3000, 1 - y, y) AS z")
    )
    single_round_settings = Settings(max_rounds=1)
    first, second = (
        train(flipped, label, [HOLDOUT_FIT], single_round_settings)[0] for label in "yz"
    )
    assert first.model.to_json() == second.model.to_json()


def test_shuffled_labels_give_chance_level_auc(spark, planted):
    shuffled_labels = np.random.default_rng(0).permutation(planted[1])
    (fitted,) = train(
        make_feature_table(spark, planted[0], y=shuffled_labels),
        "y",
        [HOLDOUT_FIT],
        FAST_SETTINGS,
    )
    assert fitted.best.valid_auc < 0.57


def test_single_class_or_empty_holdout_stops_after_one_tree(table):
    no_negatives, no_rows = train(
        table, "y", [Fit("y = 1 AND id < 99"), Fit("false")], FAST_SETTINGS
    )
    assert no_negatives.curve == no_rows.curve == [(1, None, None)]


def test_model_without_features_predicts_base_rate(table, planted):
    (fitted,) = train(table.select([]), "y", [HOLDOUT_FIT], FAST_SETTINGS)
    assert fitted.best == (1, None, 0.5)
    assert collect_scores(table, fitted.model) == pytest.approx(
        planted[1][:3000].mean(), abs=1e-3
    )


def test_rejects_invalid_labels_and_settings(table):
    with pytest.raises(ValueError, match="0 or 1"):
        train(table, "y + 1", [HOLDOUT_FIT])
    with pytest.raises(ValueError, match="no labelled rows"):
        train(table.where("id < 0"), "y", [HOLDOUT_FIT])
    with pytest.raises(ValueError, match="patience"):
        Settings(patience=0)


def test_bins_separate_rare_values_and_have_equal_frequency(spark):
    features = {
        "flag": np.arange(N) == 7,
        "even": np.arange(N),
        "sparse": np.arange(N).clip(3800),
    }
    edges = binning.compute_bin_edges(make_feature_table(spark, features), n_bins=11)
    flag, even, sparse = binning.to_bins(
        np.column_stack(list(features.values())) * 1.0, edges
    )
    assert list(np.bincount(flag)) == [0, N - 1, 1]
    assert np.bincount(even)[1:] == pytest.approx([N / 10] * 10, abs=5)
    assert len(set(sparse)) >= 4


def test_sampled_bin_edges_keep_rare_values_and_ignore_partitioning(spark):
    row_ids = np.arange(N)
    features = {
        "flag": row_ids == 7,
        "rare": np.where(row_ids < 9, row_ids, NAN),
        "even": row_ids,
    }
    baseline, repartitioned = (
        binning.compute_bin_edges(make_feature_table(spark, features, n), 11, 0.05)
        for n in (1, 5)
    )
    assert [len(edges) for edges in baseline] == [1, 8, 9]
    assert all(map(np.array_equal, baseline, repartitioned))


def test_histograms_match_naive_loop():
    rng, n = np.random.default_rng(6), 5000
    block = TrainingBlock(
        bins=rng.integers(0, 4, (9, n)).astype(np.uint8),
        labels=rng.integers(0, 2, n),
        held_out=rng.random((1, n)) < 0.25,
        margins=rng.normal(size=(1, n)),
    )
    tree = (
        Tree.of()
        .with_level([2], [2], [True])
        .with_level([NO_SPLIT, 0], [0, 1], [False, False])
    )
    features = np.arange(1, 9)
    expected = np.zeros((4, len(features), 4), dtype=complex)
    for row in np.flatnonzero(~block.held_out[0]):
        bins = block.bins[:, row]
        p = sigmoid(block.margins[0, row])
        leaf = 2 + (bins[0] > 1) if bins[2] in (0, 3) else 0
        grad_hess = complex(p - block.labels[row], p * (1 - p))
        expected[leaf, range(len(features)), bins[features]] += grad_hess
    actual = histograms(
        block, 0, HistogramRequest(tree, np.arange(4), features, n_bins=4)
    )
    np.testing.assert_allclose(actual, expected, atol=1e-3)


def test_related_features_are_cached_in_lossless_bundles(spark):
    rng, n = np.random.default_rng(8), 12_000
    indicators = 1 + (rng.integers(0, 60, n) == np.arange(60)[:, None])
    bins = np.vstack(
        [rng.integers(0, 256, (2, n)), indicators, rng.integers(0, 6, (3, n))]
    )
    block = TrainingBlock(
        bins.astype(np.uint8), np.zeros(n, np.int8), bins[:1] < 64, np.zeros((1, n))
    )
    features = np.array([1, 2, 30, 64])
    with closing(
        rows.DistributedTrainingData(spark.sparkContext.parallelize([block], 2), n)
    ) as data:
        (actual,) = data.histograms(
            {0: HistogramRequest(Tree.of(), np.arange(1), features, n_bins=256)}
        )
        cached_bins = data._current.first().bins
    counts = [
        np.bincount(column[bins[0] >= 64], minlength=256) for column in bins[features]
    ]
    np.testing.assert_array_equal(actual[0], np.array(counts) * (0.5 + 0.25j))
    np.testing.assert_array_equal(
        [cached_bins[feature] for feature in range(len(bins))], bins
    )
    assert len(cloudpickle.dumps(cached_bins)) < bins.size / 4


def test_histogram_pass_reads_small_records_and_returns_compact_exact_sums(
    spark, monkeypatch
):
    rng, n = np.random.default_rng(9), 20_000
    bins = rng.integers(0, 256, (100, n)).astype(np.uint8)
    # The bin sums of these two features overflow 32 bits in both the positive and negative direction.
    bins[0], bins[1] = 7, np.arange(n) % 2
    block = TrainingBlock(
        bins, bins[1].astype(np.int8), np.zeros((1, n), bool), np.zeros((1, n))
    )
    persisted = []
    collected = []
    original_persist = RDD.persist
    original_collect = RDD.collect

    def record_persist(rdd, level):
        persisted.append(rdd)
        return original_persist(rdd, level)

    def record_collect(rdd):
        collected.append(original_collect(rdd))
        return collected[-1]

    monkeypatch.setattr(RDD, "persist", record_persist)
    monkeypatch.setattr(RDD, "collect", record_collect)
    with closing(
        rows.DistributedTrainingData(
            spark.sparkContext.parallelize([block] * 3, 3), 3 * n
        )
    ) as data:
        (actual,) = data.histograms(
            {0: HistogramRequest(Tree.of(), np.arange(1), np.arange(100), 256)}
        )
        assert len(cloudpickle.dumps(collected[0][0])) < 0.6 * actual.nbytes
        assert (
            persisted[0].map(lambda record: len(cloudpickle.dumps(record))).max()
            < bins.size / 8
        )
    for sums, column in zip(actual[0], bins):
        np.testing.assert_array_equal(
            sums.real, 3 * np.bincount(column, 0.5 - bins[1], 256)
        )
        np.testing.assert_array_equal(
            sums.imag, 3 * np.bincount(column, minlength=256) / 4
        )


@pytest.mark.parametrize("n_ties", [0, 255, 256, 40_000])
def test_shuffled_margin_counts_are_compact_and_preserve_ties(n_ties):
    margins = np.concatenate([np.arange(1.0, 1001), np.full(n_ties, 500.0)])
    labels = np.concatenate([np.arange(1, 1001) % 2, np.ones(n_ties, int)])
    held_out = np.ones((1, len(labels)), bool)
    block = TrainingBlock(
        np.zeros(held_out.shape, np.uint8), labels, held_out, margins[None]
    )
    ((_, partial_counts),) = rows._split_counts_by_range(
        {0: [Tree.of()]}, [True], {}, [block]
    )
    assert sum(array.nbytes for array in partial_counts) <= 12 * 1000
    counts, concordant_pairs = rows._compute_range_rank_stats(
        [partial_counts, partial_counts]
    )
    assert (counts, concordant_pairs) == (
        2 * (500 + n_ties + 500j),
        4 * (sum(range(500)) + 249.5 * n_ties),
    )


def test_sparse_bundles_omit_rows_without_history_but_include_them_in_sums():
    rng, n = np.random.default_rng(10), 20_000
    history_bins = [
        rng.integers(0, 32, (30, n)) * (rng.random(n) < density)
        for density in (0.05, 0.15)
    ]
    bins = np.vstack(
        [rng.integers(0, 32, (2, n)), *history_bins, np.full(n, 3)]
    ).astype(np.uint8)
    bundles = FeatureBundles.of(bins)
    assert len(cloudpickle.dumps(bundles)) < bins.size / 4
    np.testing.assert_array_equal(
        [bundles[feature] for feature in range(len(bins))], bins
    )
    values = rng.integers(-99, 99, n)
    group_masks = rng.random((3, n)) < [[0.9], [0.1], [0]]
    actual = bundles.sums(values + 1j, group_masks, np.arange(len(bins)), n_bins=32)
    for sums, mask in zip(actual, group_masks):
        for component, weights in (sums.real, values * mask), (sums.imag, mask):
            np.testing.assert_array_equal(
                component, [np.bincount(column, weights, 32) for column in bins]
            )


def test_speculative_root_splits_reduce_passes_without_changing_trees():
    class PassCountingData(LocalTrainingData):
        is_remote, n_passes = True, 0

        def histograms(self, requests):
            self.n_passes += 1
            return super().histograms(requests)

    def run_boosting(data):
        settings = [
            Settings(max_rounds=40, max_leaves=n_leaves) for n_leaves in (8, 7, 2)
        ]
        runs = {
            fit: Run(np.arange(1, 12), np.ones((2, 2)), s)
            for fit, s in enumerate(settings)
        }
        return [
            (run.trees, run.curve) for run in boost(data, runs, [True, False]).values()
        ]

    rng = np.random.default_rng(11)
    bins = rng.integers(0, 5, (12, N)).astype(np.uint8)
    labels = 1 * (rng.random(N) < sigmoid(rng.normal(size=12) @ (bins - 2.0) / 3))
    block = TrainingBlock(bins, labels, rng.random((3, N)) < 0.25, np.zeros((3, N)))
    counting_data = PassCountingData([block])
    np.testing.assert_equal(
        run_boosting(counting_data), run_boosting(LocalTrainingData([block]))
    )
    assert 2 * 40 < counting_data.n_passes < 2.6 * 40


def test_margins_are_counted_by_class_without_argsort(monkeypatch):
    rng = np.random.default_rng(12)
    original_unique = np.unique
    margins = rng.integers(-20, 20, (1, N)) / 8
    labels = rng.integers(0, 2, N)
    block = TrainingBlock(
        np.zeros((1, N), np.uint8), labels, np.ones((1, N), bool), margins
    )

    def unique_without_indices(values, **kwargs):
        assert not {"return_index", "return_inverse"}.intersection(kwargs)
        return original_unique(values, **kwargs)

    monkeypatch.setattr(np, "unique", unique_without_indices)
    holdout_counts, train_counts = compute_margin_counts(
        [block], {0: [Tree.of()]}, [True, False]
    )
    _, distinct_margins, counts = holdout_counts
    encoded_labels = np.where(labels, 1, 1j)
    assert list(distinct_margins) == sorted(set(margins[0]))
    assert list(counts) == [
        encoded_labels[margins[0] == margin].sum() for margin in distinct_margins
    ]
    assert len(train_counts[1]) == len(train_counts[2]) == 0


def test_unranked_values_outside_hash_sample_are_pruned_before_merge(monkeypatch):
    rng = np.random.default_rng(13)
    merged_values = []
    original_unique = np.unique
    special_values = rng.choice([NAN, INF, -INF, 0.0, -0.0], 40_000)
    values = np.column_stack(
        [
            rng.normal(size=len(special_values)),
            special_values,
            np.full(len(special_values), NAN),
        ]
    )
    is_ranked = rng.random(len(values)) < 0.02
    batches = pa.table({"vector": values.tolist(), "ranked": is_ranked}).to_batches(
        1000
    )
    monkeypatch.setattr(
        np,
        "unique",
        lambda array, **kwargs: merged_values.extend(array)
        or original_unique(array, **kwargs),
    )
    actual = pa.Table.from_batches(binning._count_values(3, batches)).to_pylist()
    assert len(merged_values) < len(values) / 5
    for column, value_counts in zip(values.T + 0.0, actual, strict=True):
        distinct = original_unique(column[~np.isnan(column)])
        totals = (column[is_ranked] == distinct[:, None]).sum(axis=1)
        keep_mask = (totals > 0) | (
            binning._hash_values(distinct).argsort().argsort() < 64
        )
        assert value_counts["values"] == distinct[keep_mask].tobytes()
        assert list(np.frombuffer(value_counts["counts"])) == list(totals[keep_mask])


def measure_peak_memory(func):
    tracemalloc.start()
    try:
        func()
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_binning_matches_binary_search_without_copying_matrix():
    values = np.random.default_rng(14).choice(
        [NAN, INF, -INF, *range(-2, 300)], (2000, 300)
    )
    edges = [np.arange(float(feature % 255)) for feature in range(300)]
    assert (
        measure_peak_memory(lambda: binning.to_bins(values, edges)) < values.nbytes / 2
    )
    bin_indices = [
        1 + feature_edges.searchsorted(column)
        for feature_edges, column in zip(edges, values.T)
    ]
    expected = np.where(np.isnan(values.T), binning.MISSING_BIN, bin_indices)
    np.testing.assert_array_equal(binning.to_bins(values, edges), expected)


def test_wide_rows_are_binned_in_size_limited_blocks(spark):
    df = spark.range(0, 1200, numPartitions=1).selectExpr(
        "int(id % 2) AS label",
        "array(false) AS held_out",
        "array_repeat(id * 1D, 4096) AS vector",
    )
    blocks = rows.build_binned_blocks(
        df, 1200, [np.array([599.5])] * 4096, [0.0]
    ).collect()
    assert all(
        block.bins.size <= 2**21 and block.bins.flags.c_contiguous for block in blocks
    )
    assert (np.hstack([block.bins for block in blocks]) == np.repeat([1, 2], 600)).all()


def test_row_sets_are_stored_as_bitmaps():
    rng, n = np.random.default_rng(15), 16_000
    bins = (rng.integers(1, 200, (6, n)) * (rng.random((6, n)) < 0.5)).astype(np.uint8)
    bundles = FeatureBundles.of(bins)
    np.testing.assert_array_equal(
        [bundles[feature] for feature in range(len(bins))], bins
    )
    assert [row_set.nbytes for row_set in bundles.row_sets] == [n / 8] * 6
    assert len(cloudpickle.dumps(bundles)) < bins.size


def test_decoded_features_are_cached_but_not_serialized():
    bins = np.random.default_rng(16).integers(0, 32, (5, N)).astype(np.uint8)
    bundles = FeatureBundles.of(bins)
    serialized_size = len(cloudpickle.dumps(bundles))
    assert bundles[3] is bundles[np.int32(3)]
    assert len(cloudpickle.dumps(bundles)) == serialized_size
    np.testing.assert_array_equal(
        cloudpickle.loads(cloudpickle.dumps(bundles))[3], bins[3]
    )


def test_split_search_batches_features_and_breaks_ties_by_first_index():
    sums = np.zeros((2000, 32), dtype=complex)
    sums[:, [3, 9]] = 30j
    sums[[700, 900], 0], sums[[700, 900], 3], sums[[700, 900], 9] = (
        5 + 20j,
        -9 + 20j,
        4 + 20j,
    )
    builder = TreeBuilder(np.arange(2000), Settings())
    assert measure_peak_memory(lambda: builder._best_split(sums)) < 2 * sums.nbytes
    assert builder._best_split(sums) == (81 / 40 + 81 / 60, (700, 3, 1), -9 + 20j)


def test_models_share_binned_features_only_when_edges_match(table, monkeypatch):
    stump = (Tree.of([0], [1], [False], [-1.0, 1.0]),)
    edge_by_model = {"a": 0.0, "b": 0.0, "c": 2.0}
    models = {
        name: Model(("slope",), (np.array([edge]),), 0, stump)
        for name, edge in edge_by_model.items()
    }
    recorded_edges = []
    monkeypatch.setattr(type(table.frame), "mapInArrow", lambda df, func, schema: func)
    monkeypatch.setattr(
        "creditloom.boosting.model.column_bins",
        lambda column, edges: recorded_edges.extend(edges)
        or binning.column_bins(column, edges),
    )
    (scored_batch,) = with_scores(table, models)(
        [pa.record_batch({"id": [0], "vector": [[1.0]]})]
    )
    assert scored_batch.to_pylist() == [
        {"id": 0, "a": sigmoid(1), "b": sigmoid(1), "c": sigmoid(-1)}
    ]
    assert recorded_edges == [0, 2]
