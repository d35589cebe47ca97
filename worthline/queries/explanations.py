"""Model explainability and error analysis on the holdout period."""

from functools import partial, reduce

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from worthline.concurrency import run_all
from worthline.ml import importance, shapley, slices
from worthline.ml.design import Design
from worthline.ml.evaluation import worst_segments
from worthline.ml.learners import RIDGE, TUNED_BOOSTING, Learner
from worthline.ml.splits import get_feature_columns
from worthline.ml.training_sets import predict_by_group
from worthline.ml.trees import TreeEnsemble
from worthline.operators.targets import CAC, LTV
from worthline.plans.diagnosis import N_LEADING, SEGMENTS, diagnose_model
from worthline.queries.inputs import build_and_load_features, materialize_features
from worthline.sources.storage import pin, new_scratch_folder


def _prepare_cac_model(
    spark: SparkSession, data_dir: str, learner: Learner = TUNED_BOOSTING[CAC]
) -> tuple[PipelineModel, DataFrame]:
    """Return a CAC model and its holdout set, which is empty if there are no training rows."""
    design = Design(build_and_load_features(spark, data_dir), [CAC])
    if models := design.fit(learner):
        return models[CAC], design.holdout
    return design.with_encoding(CAC, TreeEnsemble.constant(0.0)), design.holdout.limit(
        0
    )


def segment_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten devices and top ten sources by error for each target's ridge model."""
    design = Design(build_and_load_features(spark, data_dir))
    return worst_segments(
        predict_by_group(design.holdout, "target", design.fit(RIDGE)), SEGMENTS
    )


def error_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the highest-error slices of up to three feature values for each target's ridge model."""
    design = Design(build_and_load_features(spark, data_dir))
    predictions = predict_by_group(design.holdout, "target", design.fit(RIDGE))

    def find_target_slices(target: str) -> DataFrame:
        is_target = col("target") == target
        slices_df = slices.error_slices(
            design.train.filter(is_target), predictions.filter(is_target), design.inputs
        )
        return slices_df.select(lit(target).alias("target"), "*")

    jobs = (partial(find_target_slices, target) for target in design.targets)
    return reduce(DataFrame.union, run_all(spark, *jobs))


def gain_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each encoded feature's share of the total gain in the boosted CAC model."""
    model, _ = _prepare_cac_model(spark, data_dir)
    return importance.gain_importance(spark, model)


def permutation_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the increase in the ridge CAC model's error when each feature is permuted."""
    model, holdout = _prepare_cac_model(spark, data_dir, RIDGE)
    return importance.permutation_importance(
        model, holdout, get_feature_columns(holdout)
    )


def shap_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the boosted CAC model's SHAP values per prediction and encoded feature."""
    model, holdout = _prepare_cac_model(spark, data_dir)
    return shapley.per_slot(shapley.with_contributions(model, holdout))


def shap_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise SHAP value magnitude, spread and direction for the top 20 encoded features."""
    model, holdout = _prepare_cac_model(spark, data_dir)
    shap_df = shapley.with_contributions(model, holdout)
    summary = shapley.summarise_contributions(model, shap_df)
    return summary.filter(col("position") <= N_LEADING).drop("slot_index")


def shap_dependence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return SHAP dependence data and strongest interactions for the top five encoded features."""
    model, holdout = _prepare_cac_model(spark, data_dir)
    shap_df = pin(shapley.with_contributions(model, holdout))
    return shapley.dependence(shap_df, shapley.summarise_contributions(model, shap_df))


def diagnose_ltv_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the LTV model's top features by three importance metrics, and its worst segments."""
    return _diagnose(spark, data_dir, LTV)


def diagnose_cac_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the CAC model's top features by three importance metrics, and its worst segments."""
    return _diagnose(spark, data_dir, CAC)


def _diagnose(spark: SparkSession, data_dir: str, target: str) -> DataFrame:
    features_path = materialize_features(spark, data_dir)
    folder = new_scratch_folder(spark, "diagnosis")
    return diagnose_model(
        spark, features_path, target, f"{folder}/models", f"{folder}/reports"
    )
