"""The regressors trained for each target, and helpers to fit them concurrently."""

import hashlib
import math
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial
from typing import Protocol

from pyspark.ml import PipelineModel, Predictor, Transformer
from pyspark.ml.regression import LinearRegression, RandomForestRegressor
from pyspark.sql import DataFrame

from worthline.concurrency import run_all, run_together
from worthline.ml.boosting import BoostedTrees, FitSpec, boost
from worthline.ml.forest import MAX_DEPTH, RandomForest
from worthline.ml.linear import LeastSquares, LinearModel
from worthline.ml.splits import SEED
from worthline.ml.store import ModelStore
from worthline.ml.training_sets import TrainingSetSummary, TrainingSets
from worthline.operators.targets import CAC, LTV

# MLlib keeps each model in memory during training, and its long tasks delay the boosting passes.
MAX_CONCURRENT_MLLIB_FITS = 2
FOREST_DEPTH = RandomForest.max_depth


class Learner(Protocol):
    """An estimator with fixed hyperparameters, uniquely identified by its ``repr``."""

    def fit(self, sets: TrainingSets) -> Mapping[str, Transformer]:
        """Fit one model per training set. Each adds a ``prediction`` column to encoded rows."""


class PerSetLearner:
    """Base class for learners that fit each training set separately."""

    def fit(self, sets: TrainingSets) -> dict[str, Transformer]:
        """Fit one model per training set."""

        def fit_set(name: str) -> Transformer:
            return self.fit_rows(sets.vectors(name), sets.summaries[name])

        fit_tasks = {name: partial(fit_set, name) for name in sets.summaries}
        return run_together(sets.spark, fit_tasks, at_once=MAX_CONCURRENT_MLLIB_FITS)

    def fit_rows(self, train_df: DataFrame, summary: TrainingSetSummary) -> Transformer:
        """Fit a model on one training set's ``feature_vector`` and ``label`` columns."""
        raise NotImplementedError


@dataclass(frozen=True)
class IterativeLinear(PerSetLearner):
    """Minimises the mean squared error plus ``penalty`` times the squared weights, using L-BFGS."""

    penalty: float = 1e-4
    max_iterations: int = 1000
    tolerance: float = 1e-3

    def fit_rows(self, train_df: DataFrame, summary: TrainingSetSummary) -> LinearModel:
        if summary.label_deviation == 0:
            return LinearModel(intercept=summary.label_mean, weights=[], iterations=0)
        # MLlib divides its penalty by the sample standard deviation of the labels.
        sample_stddev = summary.label_deviation * math.sqrt(
            summary.n_rows / (summary.n_rows - 1)
        )
        model = LinearRegression(
            featuresCol="feature_vector",
            solver="l-bfgs",
            standardization=False,
            regParam=self.penalty * sample_stddev,
            maxIter=self.max_iterations,
            tol=self.tolerance,
        ).fit(train_df)
        return LinearModel(
            intercept=model.intercept,
            weights=model.coefficients.toArray().tolist(),
            iterations=model.summary.totalIterations,
        )


@dataclass(frozen=True)
class MLlibLearner(PerSetLearner):
    """Wraps any ``pyspark.ml`` regressor, given its class and constructor parameters."""

    regressor: type[Predictor]
    params: Mapping[str, object]

    def fit_rows(self, train_df: DataFrame, summary: TrainingSetSummary) -> Transformer:
        return self.regressor(featuresCol="feature_vector", **self.params).fit(train_df)


def random_forest(max_depth: int = FOREST_DEPTH) -> Learner:
    """Create a 100-tree random forest learner that considers every feature at every split.

    Forests too deep to train in shared passes fall back to MLlib, whose maximum depth is 30.
    """
    if max_depth <= MAX_DEPTH:
        return RandomForest(max_depth=max_depth)
    params = {
        "numTrees": 100,
        "maxBins": 64,
        "featureSubsetStrategy": "all",
        "seed": SEED,
    }
    return MLlibLearner(RandomForestRegressor, {**params, "maxDepth": max_depth})


RIDGE = LeastSquares(penalty=1.0)
RANDOM_FOREST = random_forest()

BOOSTING_PRESETS = {
    "boost_fast": BoostedTrees(n_trees=100, max_depth=6, learning_rate=0.3),
    "boost_medium": BoostedTrees(n_trees=100, max_depth=5, learning_rate=0.1),
    "boost_long": BoostedTrees(n_trees=1000, max_depth=6, learning_rate=0.05),
}

BASE_LEARNERS: Mapping[str, Learner] = {
    "linear": LeastSquares(),
    "ridge": RIDGE,
    "sgd": IterativeLinear(),
    "rf": RANDOM_FOREST,
    **BOOSTING_PRESETS,
}

# Default boosting hyperparameters per target, until a search on your own data finds better ones.
TUNED_BOOSTING = {
    LTV: BoostedTrees(n_trees=400, max_depth=3, learning_rate=0.05),
    CAC: BoostedTrees(n_trees=200, max_depth=4, learning_rate=0.05),
}


def fit_learners(
    sets: TrainingSets, learners: Mapping[str, Learner], folder: str | None = None
) -> dict[str, Mapping[str, Transformer]]:
    """Fit every learner on every training set concurrently. All boosted fits share their passes.

    If ``folder`` is given, each model is saved there on completion, and boosted models are also
    checkpointed during training. A later call on the same data then fits only what is missing.
    """
    boosted = [
        learner for learner in learners.values() if isinstance(learner, BoostedTrees)
    ]
    fit_specs = [FitSpec(name, params) for params in boosted for name in sets.summaries]
    other_tasks = {
        name: (
            partial(_load_or_fit, learner, sets, folder)
            if folder
            else partial(learner.fit, sets)
        )
        for name, learner in learners.items()
        if learner not in boosted
    }
    boosted_fits, models = run_all(
        sets.spark,
        partial(boost, sets, fit_specs, folder and f"{folder}/trees"),
        partial(run_together, sets.spark, other_tasks),
    )
    for name in learners.keys() - other_tasks:
        models[name] = {
            part: boosted_fits[part, learners[name]].model() for part in sets.summaries
        }
    return {name: models[name] for name in learners}


def _load_or_fit(
    learner: Learner, sets: TrainingSets, folder: str
) -> dict[str, Transformer]:
    store = ModelStore(sets.spark, f"{folder}/fits")
    params_hash = hashlib.sha256(repr(learner).encode()).hexdigest()[:16]

    def load(name: str) -> Mapping[str, Transformer]:
        return {name: store.load(name, params_hash).stages[0]}

    def fit_and_save(*names: str) -> Mapping[str, Transformer]:
        models = learner.fit(sets.only(names))
        for name, model in models.items():
            store.save(name, params_hash, PipelineModel([model]))
        return models

    missing = [name for name in sets.summaries if not store.has(name, params_hash)]
    tasks = [partial(load, name) for name in sets.summaries if name not in missing]
    if isinstance(learner, PerSetLearner):
        tasks += [partial(fit_and_save, name) for name in missing]
    elif missing:
        tasks.append(partial(fit_and_save, *missing))
    results = run_together(
        sets.spark, dict(enumerate(tasks)), at_once=MAX_CONCURRENT_MLLIB_FITS
    )
    return {
        name: model for models in results.values() for name, model in models.items()
    }
