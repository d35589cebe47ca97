import tracemalloc

import numpy as np

from tests.plain_models import staged_predictions
from tests.test_boosting import IDENTITY_ENCODING, FEATURES, LABELS, make_training_df
from worthline.ml import trees
from worthline.ml.binning import NO_SPLIT
from worthline.ml.trees import TreeEnsemble, Trees


def make_random_trees(n_trees, depth, n_features, thresholds):
    """Build trees with splits sampled from ``thresholds``, leaving each last node unsplit."""
    rng = np.random.default_rng(0)
    shape = (n_trees, 2**depth - 1)
    split_features = rng.integers(0, n_features, shape)
    split_thresholds = rng.choice(thresholds, shape)
    split_features[:, -1], split_thresholds[:, -1] = NO_SPLIT, np.inf
    leaf_values = rng.normal(size=(n_trees, 2**depth))
    leaf_counts = np.ones_like(leaf_values)
    leaf_counts[:, -1] = 0
    return Trees(
        np.ones(n_trees), split_features, split_thresholds, leaf_values, leaf_counts
    )


def test_large_ensemble_is_scored_without_loading_nodes_into_jvm(spark, monkeypatch):
    monkeypatch.delattr(trees, "_export")
    encoded_df = IDENTITY_ENCODING.transform(make_training_df(spark, FEATURES, LABELS))
    for n_trees, depth in ((100, 6), (5, 9)):
        random_trees = make_random_trees(
            n_trees, depth, 5, [-np.inf, 0.0, 0.5, 2.0, 3.5]
        )
        scored_df = (
            TreeEnsemble(random_trees).transform(encoded_df).select("uid", "prediction")
        )
        actual = [prediction for _, prediction in sorted(scored_df.collect())]
        np.testing.assert_allclose(
            actual, staged_predictions(random_trees, FEATURES)[-1], atol=1e-12
        )
