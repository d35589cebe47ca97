"""Naive baseline predictors that any useful model should outperform."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, coalesce, lit

from worthline.operators.joins import LookupTable


def global_mean_baseline(train_df: DataFrame) -> Column:
    """Return the mean training label as a literal column."""
    return lit(train_df.agg(avg("label")).first()[0]).cast("double")


def group_mean_baseline(
    train_df: DataFrame, column: str
) -> Callable[[DataFrame], DataFrame]:
    """Build a predictor of the mean training label per value of ``column``.

    Unseen values fall back to the global mean.
    """
    means = LookupTable(
        train_df.groupBy(column).agg(avg("label").alias("prediction")), [column]
    )
    prediction = coalesce("prediction", global_mean_baseline(train_df))
    return lambda df: means.attach(df).withColumn("prediction", prediction)
