"""Score all visitors with saved models and compare predictions with actuals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, isnotnull, lit

from worthline.functions.times import month_of
from worthline.ml.design import Design
from worthline.ml.learners import BASE_LEARNERS
from worthline.ml.splits import Periods
from worthline.ml.store import ModelStore
from worthline.operators.targets import CAC, LTV, TARGETS
from worthline.sources.tables import read_features, write_table

PREDICTION_COLUMN_BY_TARGET = {LTV: "predicted_ltv", CAC: "predicted_cac"}


def with_predictions(
    features: DataFrame,
    model_folder: str,
    model_name: str = "ridge",
    periods: Periods = Periods(),
) -> DataFrame:
    """Add a prediction column for each target, using its saved model ``model_name``.

    A missing base model is fitted and saved first. A target with no training rows gets nulls.
    """

    def fit_missing(missing_targets):
        if model_name not in BASE_LEARNERS:
            raise LookupError(
                f"{model_folder} has no model {model_name} for {', '.join(missing_targets)}."
            )
        return Design(features, missing_targets, periods).fit(BASE_LEARNERS[model_name])

    models = ModelStore(features.sparkSession, model_folder).load_or_fit(
        TARGETS, model_name, fit_missing
    )
    df = features
    for target, column in PREDICTION_COLUMN_BY_TARGET.items():
        if target in models:
            predictions = models[target].transform(df)
            df = predictions.select(*df.columns, col("prediction").alias(column))
        else:
            df = df.withColumn(column, lit(None).cast("double"))
    return df


def score_visitors(
    spark: SparkSession,
    features_path: str,
    model_folder: str,
    output_path: str,
    model_name: str = "ridge",
    periods: Periods = Periods(),
) -> DataFrame:
    """Write predicted LTV and CAC for all visitors, including non-buyers."""
    predictions = with_predictions(
        read_features(spark, features_path), model_folder, model_name, periods
    )
    return write_table(
        predictions.select("uid", *PREDICTION_COLUMN_BY_TARGET.values()), output_path
    )


def compare_predicted_to_actual(
    predictions: DataFrame, periods: Periods = Periods()
) -> DataFrame:
    """Average labels and predictions by source and holdout cohort, where both labels exist."""
    return (
        predictions.filter(periods.is_holdout() & isnotnull(LTV) & isnotnull(CAC))
        .groupBy("source_id", month_of("first_session").alias("cohort_month"))
        .agg(
            count("*").alias("n_users"),
            avg(LTV).alias("actual_ltv"),
            avg("predicted_ltv").alias("predicted_ltv"),
            avg(CAC).alias("actual_cac"),
            avg("predicted_cac").alias("predicted_cac"),
        )
    )
