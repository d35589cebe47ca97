"""Tests for the model jobs, using a small learner of each type."""

import numpy as np
import pytest
from pyspark.ml.regression import RandomForestRegressor

from tests.helpers import assert_same_rows, collect_by_key, connect
from tests.plain_models import linear_predictions
from worthline.ml.boosting import BoostedTrees
from worthline.ml.evaluation import evaluate_models
from worthline.ml.learners import RIDGE, IterativeLinear, MLlibLearner
from worthline.ml.splits import Periods
from worthline.operators.targets import CAC, LTV, TARGETS
from worthline.plans import scoring
from worthline.sources.tables import write_table

BOOSTED = BoostedTrees(n_trees=10, max_depth=2, learning_rate=0.3)
LEARNERS = {
    "ridge": RIDGE,
    "sgd": IterativeLinear(max_iterations=3),
    "rf": MLlibLearner(
        RandomForestRegressor, {"numTrees": 3, "maxDepth": 3, "seed": 1}
    ),
    "boost": BOOSTED,
}
NO_TRAIN_ROWS = Periods(validation_from="2000-01-01")


def test_scores_every_visitor_with_both_saved_models(
    spark, features, features_path, design, labelled, tmp_path
):
    models_path = str(tmp_path / "models")
    scores = collect_by_key(
        scoring.score_visitors(spark, features_path, models_path, f"{tmp_path}/out"),
        "uid",
    )
    visitors = features.toPandas()
    for target, column in scoring.PREDICTION_COLUMN_BY_TARGET.items():
        train = labelled[target].query("split == 'train'")
        visitors[column] = linear_predictions(train, visitors, design.inputs)
        actual = [scores[uid][column] for uid in visitors.uid]
        np.testing.assert_allclose(actual, visitors[column], rtol=1e-7)

    holdout = visitors.dropna(subset=list(TARGETS)).query(
        "'2018-01' <= first_session < '2018-07'"
    )
    months = holdout.first_session.dt.to_period("M").dt.start_time.dt.date
    expected = [
        (*key, len(group), *group[[LTV, "predicted_ltv", CAC, "predicted_cac"]].mean())
        for key, group in holdout.groupby(["source_id", months])
    ]
    # These periods leave the train split empty, so the predictions must come from the saved models.
    predictions = scoring.with_predictions(features, models_path, periods=NO_TRAIN_ROWS)
    assert_same_rows(
        scoring.compare_predicted_to_actual(predictions).collect(), expected
    )
