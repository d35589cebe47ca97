"""Fit, compare and tune the lifetime value (LTV) and customer acquisition cost (CAC) models."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, raise_error

from worthline.concurrency import run_all
from worthline.ml import baselines, stacking, tuning
from worthline.ml.ablation import ORDER_FEATURES, compare_feature_sets
from worthline.ml.comparison import compare_predictors
from worthline.ml.design import Design
from worthline.ml.evaluation import error_metrics
from worthline.ml.forecasting import forecast_by_cohort
from worthline.ml.learners import BASE_LEARNERS, BOOSTING_PRESETS, RIDGE, fit_learners
from worthline.ml.training_sets import predict_by_group
from worthline.operators.targets import CAC, LTV, TARGETS
from worthline.plans import scoring, training
from worthline.plans.diagnosis import boosted_models
from worthline.queries.features import early_ltv_features
from worthline.queries.inputs import build_and_load_features, materialize_features
from worthline.sources.storage import new_scratch_folder
from worthline.sources.tables import create_small_dataframe, write_table

PREDICTION_COLUMNS = ("uid", "split", "label", "prediction")


def fit_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit ordinary least squares for each target and return its training set predictions."""
    design = Design(build_and_load_features(spark, data_dir))
    predictions = predict_by_group(
        design.train, "target", design.fit(BASE_LEARNERS["linear"])
    )
    return predictions.select("target", "uid", "label", "prediction")


def fit_ridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a ridge regression for each target and return its named coefficients."""
    design = Design(build_and_load_features(spark, data_dir))
    coefficient_rows = [
        (target, term, value, design.training_sets.summaries[target].n_rows)
        for target, model in RIDGE.fit(design.training_sets).items()
        for term, value in model.coefficients(
            design.encodings[target].slot_names()
        ).items()
    ]
    schema = "target string, term string, coefficient double, n_train bigint"
    return create_small_dataframe(spark, coefficient_rows, schema)


def fit_iterative_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict CAC with a weakly regularised linear model fitted by an iterative solver."""
    design = Design(build_and_load_features(spark, data_dir), [CAC])
    models = design.fit(BASE_LEARNERS["sgd"])
    n_iterations = models[CAC].stages[-1].getOrDefault("iterations") if models else 0
    predictions = design.predict(models).select(*PREDICTION_COLUMNS)
    return predictions.withColumn("n_iterations", lit(n_iterations))


def fit_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict CAC with a 100-tree random forest."""
    design = Design(build_and_load_features(spark, data_dir), [CAC])
    return design.predict(design.fit(BASE_LEARNERS["rf"])).select(*PREDICTION_COLUMNS)


def fit_boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, save and reload each target's tuned boosted-tree model, and return its predictions."""
    features = build_and_load_features(spark, data_dir)
    models = boosted_models(features, TARGETS, new_scratch_folder(spark, "models"))
    return Design(features).predict(models).select("target", *PREDICTION_COLUMNS)


def fit_boosted_presets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict CAC with each of the three boosting presets."""
    design = Design(build_and_load_features(spark, data_dir), [CAC])
    prediction_dfs = [
        predict_by_group(design.encoded, "target", models).withColumn(
            "model", lit(name)
        )
        for name, models in fit_learners(design.training_sets, BOOSTING_PRESETS).items()
    ]
    return reduce(DataFrame.unionByName, prediction_dfs).select(
        "model", *PREDICTION_COLUMNS
    )


def out_of_fold_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the out-of-fold ridge prediction for each training row."""
    return stacking.out_of_fold_predictions(
        Design(build_and_load_features(spark, data_dir))
    )


def fit_stacking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict CAC with seven base models and their stacked ensemble."""
    design = Design(build_and_load_features(spark, data_dir), [CAC])
    return stacking.stacked_predictions(design, stacking.fit_stacks(design)).drop(
        "target"
    )


def training_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the LTV training error after each of 1,000 boosting rounds."""
    features_path = materialize_features(spark, data_dir)
    return training.write_training_curve(
        spark, features_path, LTV, new_scratch_folder(spark, "curve")
    )


def ridge_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate ridge on five time-ordered folds, refitting the encoding for each fold."""
    return tuning.cross_validate(
        Design(build_and_load_features(spark, data_dir)), RIDGE
    )


def split_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return training, validation and test error metrics for each target's ridge model."""
    design = Design(build_and_load_features(spark, data_dir))
    return error_metrics(design.predict(design.fit(RIDGE)), "target", "split")


def fit_ltv_without_order_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare LTV error metrics with and without features derived from a customer's own orders."""
    design = Design(build_and_load_features(spark, data_dir), [LTV])
    metrics = compare_feature_sets(design, {"all": (), "no_orders": ORDER_FEATURES})
    return metrics.drop("n_nonzero", "mape")


def forecast_ltv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each visitor's LTV from first-week features, retraining monthly."""
    early_features = write_table(
        early_ltv_features(spark, data_dir), new_scratch_folder(spark, "early")
    )
    return forecast_by_cohort(early_features)


def score_all_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict LTV and CAC for all visitors with the saved ridge models."""
    features_path = materialize_features(spark, data_dir)
    folder = new_scratch_folder(spark, "scoring")
    return scoring.score_visitors(
        spark, features_path, f"{folder}/models", f"{folder}/scores"
    )


def predicted_value_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted and actual LTV and CAC by source and holdout cohort."""
    features = build_and_load_features(spark, data_dir)
    predictions = scoring.with_predictions(
        features, new_scratch_folder(spark, "models")
    )
    return scoring.compare_predicted_to_actual(predictions)


def train_ltv_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save seven LTV models and their stacked ensemble; return one row per model."""
    return _train(spark, data_dir, LTV)


def train_cac_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save seven CAC models and their stacked ensemble; return one row per model."""
    return _train(spark, data_dir, CAC)


def _train(spark: SparkSession, data_dir: str, target: str) -> DataFrame:
    features_path = materialize_features(spark, data_dir)
    return training.train_models(
        spark, features_path, target, new_scratch_folder(spark, "models")
    )


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each target's eight models by percentage error on the validation set."""
    features_path = materialize_features(spark, data_dir)
    return training.model_leaderboard(
        spark, features_path, new_scratch_folder(spark, "models")
    )


def compare_supplied_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each target's ridge model with three baselines on the validation and test sets.

    A fifth predictor always raises, to show that failures are reported without affecting the rest.
    """
    design = Design(build_and_load_features(spark, data_dir))
    ridge_models = design.fit(RIDGE)

    def evaluate_target(target: str) -> DataFrame:
        df = design.rows.filter(col("target") == target)
        is_train = design.periods.is_train()
        predictors = {}
        if target in ridge_models:
            predictors = {
                "ridge": ridge_models[target],
                "train_mean": baselines.global_mean_baseline(df.filter(is_train)),
                "source_mean": baselines.group_mean_baseline(
                    df.filter(is_train), "source_id"
                ),
                "one_order": col("avg_order_value"),
                "faulty": raise_error("This predictor cannot score a row."),
            }
        return compare_predictors(
            df.filter(~is_train), predictors, ["target", "split"]
        ).scores

    score_dfs = run_all(
        spark, *(partial(evaluate_target, target) for target in TARGETS)
    )
    return reduce(DataFrame.unionByName, score_dfs)


def tune_ltv_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fold scores for 27 boosted-tree configurations for LTV and save the best model."""
    return _tune(spark, data_dir, LTV)


def tune_cac_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fold scores for 27 boosted-tree configurations for CAC and save the best model."""
    return _tune(spark, data_dir, CAC)


def _tune(spark: SparkSession, data_dir: str, target: str) -> DataFrame:
    features_path = materialize_features(spark, data_dir)
    folder = new_scratch_folder(spark, "tuning")
    results = training.tune_model(
        spark, features_path, target, f"{folder}/models", f"{folder}/results"
    )
    return results.drop("params", *tuning.TIMINGS)
