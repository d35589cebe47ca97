"""Tests for task memory usage and data transfer in the tree-training passes."""

import pickle
import tracemalloc
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import Row

from tests import plain_models
from tests.test_boosting import (
    FEATURES,
    LABELS,
    make_training_df,
    make_training_sets,
    assert_same_trees,
    make_synthetic_data,
)
from worthline.ml import histograms
from worthline.ml.binning import fit_bins
from worthline.ml.boosting import BoostedTrees, FitSpec, boost
from worthline.ml.bundles import Bundles


@pytest.fixture(scope="module")
def sets(spark):
    other_df = make_training_df(spark, *make_synthetic_data(300, seed=5), "other")
    return make_training_sets(make_training_df(spark, FEATURES, LABELS).union(other_df))


def test_functionally_dependent_columns_are_aggregated_as_one_bundle():
    rng = np.random.default_rng(0)
    day = rng.integers(0, 28, 5000)
    amount = rng.integers(0, 200, 5000)
    bin_ids = np.array([1 + day, 29 + amount, 229 + day % 7, 236 + day // 7], np.uint8)
    bundles = Bundles.of(bin_ids)
    assert len(bundles.codes) == 2
    assert np.array_equal([bundles.column(index) for index in range(4)], bin_ids)

    row_ids = np.arange(0, 5000, 3)
    histogram_ids = row_ids // 2000
    weights = 1 + 1j * rng.integers(-9, 9, len(row_ids))
    actual, expected = np.zeros((2, 3, 240), complex)
    bundles.add_to(actual, histogram_ids, row_ids, weights)
    for column in bin_ids:
        np.add.at(expected, (histogram_ids, column[row_ids]), weights)
    assert np.array_equal(actual, expected)


def test_trees_trained_on_bundled_columns_match_greedy_reference(spark):
    features, labels = make_synthetic_data(8000, seed=6)
    trees = (
        BoostedTrees(2, 4, 1)
        .fit(make_training_sets(make_training_df(spark, features, labels)))["set"]
        .trees()
    )
    expected = np.zeros(len(labels))
    for actual in plain_models.staged_predictions(trees, features):
        expected += plain_models.greedy_tree_predictions(
            features, labels - expected, depth=4
        )
        np.testing.assert_allclose(actual, expected, atol=1e-9)


def test_executor_splits_match_driver_splits_across_hyperparameters(sets, monkeypatch):
    learners = BoostedTrees(3, 4, 0.3), BoostedTrees(1, 2, 0.1)
    specs = [FitSpec(name, learner) for name in sets.summaries for learner in learners]
    expected = boost(sets, specs)
    monkeypatch.setattr(histograms, "MIN_RESIDUALS_PER_TASK", 100)
    monkeypatch.delattr(histograms.BinnedRows, "_split_here")
    for spec, actual in boost(sets, specs).items():
        assert_same_trees(actual.model(), expected[spec].model())
        assert actual.stages[-1].train_rmse == pytest.approx(
            expected[spec].stages[-1].train_rmse
        )


def test_multi_task_pass_sends_less_than_one_histogram_to_driver(spark, monkeypatch):
    payload_sizes = []
    collect = histograms.collect_promptly

    def spy_collect(results):
        collected = collect(results)
        payload_sizes.append(len(pickle.dumps(collected)))
        return collected

    monkeypatch.setattr(histograms, "collect_promptly", spy_collect)
    monkeypatch.setattr(histograms, "MIN_RESIDUALS_PER_TASK", 100)
    features = np.random.default_rng(0).normal(size=(600, 5))
    BoostedTrees(2, 3, 0.1).fit(
        make_training_sets(make_training_df(spark, features, LABELS))
    )
    assert 0 < max(payload_sizes) < 5 * 128 * 8


def test_binning_peak_memory_is_bounded_by_block_size(sets, monkeypatch):
    monkeypatch.setattr(histograms, "ROWS_PER_BLOCK", 5000)
    bins = fit_bins(sets.rows, ["set"], 128)["set"]
    initial_states = {
        "set": (bins, [histograms.Start.at_mean(["set"], sets.summaries["set"], bins)])
    }
    arrow_table = (
        sets.rows.filter("part = 'set'").withColumnRenamed("uid", "key").toArrow()
    )
    batch = pa.concat_batches(arrow_table.to_batches())

    def measure_peak_bytes(n_batches):
        tracemalloc.start()
        try:
            binned_batches = histograms.binned_pieces(
                {"set": bins}, [batch] * n_batches
            )
            chunks = (
                Row(**chunk)
                for binned_batch in binned_batches
                for chunk in binned_batch.to_pylist()
            )
            blocks = histograms.first_blocks(
                SimpleNamespace(value=initial_states), False, chunks
            )
            assert sum(block.residuals.size for block in blocks) == n_batches * len(
                LABELS
            )
            return tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()

    small_input_peak = measure_peak_bytes(30)
    large_input_peak = measure_peak_bytes(300)
    assert large_input_peak < min(1.5 * small_input_peak, 300 * 5000)
