"""Test which boosting passes merge histograms on the driver and which shuffle them."""

import pytest

from tests.test_boosting import (
    FEATURES,
    LABELS,
    make_training_df,
    make_training_sets,
    assert_same_trees,
)
from worthline.ml import histograms
from worthline.ml.boosting import BoostedTrees, FitSpec, boost


@pytest.fixture(scope="module")
def sets(spark):
    return make_training_sets(make_training_df(spark, FEATURES, LABELS))


def assert_same_fits_without(
    method_name, sets, configs, residuals_per_task, monkeypatch
):
    fits = [FitSpec("set", settings) for settings in configs]
    expected = boost(sets, fits)
    monkeypatch.setattr(histograms, "MIN_RESIDUALS_PER_TASK", residuals_per_task)
    monkeypatch.delattr(histograms.BinnedRows, method_name)
    for fit, state in boost(sets, fits).items():
        assert_same_trees(state.model(), expected[fit].model())
        expected_curve = [stage.train_rmse for stage in expected[fit].stages]
        assert [stage.train_rmse for stage in state.stages] == pytest.approx(
            expected_curve
        )


def test_many_small_fits_avoid_shuffle(sets, monkeypatch):
    configs = [BoostedTrees(2, 2, tenths / 10) for tenths in range(1, 8)]
    assert_same_fits_without("_split_in_tasks", sets, configs, len(LABELS), monkeypatch)


def test_multi_task_fits_do_not_collect_histograms_to_driver(sets, monkeypatch):
    configs = [
        BoostedTrees(1, 3, 0.3),
        BoostedTrees(1, 2, 0.1),
        BoostedTrees(4, 3, 0.05),
    ]
    assert_same_fits_without(
        "_split_here", sets, configs, len(LABELS) // 2, monkeypatch
    )


def test_multi_task_training_curve_is_computed_on_executors(sets, monkeypatch):
    configs = [BoostedTrees(3, 2, 0.05)]
    assert_same_fits_without(
        "_split_here", sets, configs, len(LABELS) // 2, monkeypatch
    )
