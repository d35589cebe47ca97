"""Prediction error metrics: overall, per model and per segment."""

import logging
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from functools import partial, reduce
from typing import TypeVar

from pyspark.ml import PipelineModel, Transformer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    avg,
    bround,
    coalesce,
    col,
    count,
    count_if,
    desc,
    inline,
    inline_outer,
    isnotnull,
    lit,
    nanvl,
    raise_error,
    row_number,
    sqrt,
    struct,
    try_divide,
)

from worthline.concurrency import run_together
from worthline.ml.encoding import Encoding
from worthline.sources.storage import pin
from worthline.sources.tables import create_small_dataframe

log = logging.getLogger(__name__)

SCORE_SCHEMA = "model string, n_rows bigint, n_nonzero bigint, mae double, rmse double, mape double"

V = TypeVar("V")


def absolute_error() -> Column:
    """Return the absolute difference between ``label`` and ``prediction``."""
    return F.abs(col("label") - col("prediction"))


def error_metrics(predictions_df: DataFrame, *group_cols: str) -> DataFrame:
    """Compute MAE, RMSE and MAPE per group.

    MAPE covers only the ``n_nonzero`` rows with a non-zero label, and is null if there are none.
    """
    error = absolute_error()
    return predictions_df.groupBy(*group_cols).agg(
        count("*").alias("n_rows"),
        count_if(col("label") != 0).alias("n_nonzero"),
        avg(error).alias("mae"),
        sqrt(avg(error * error)).alias("rmse"),
        (100 * avg(try_divide(error, F.abs("label")))).alias("mape"),
    )


def predict_with_all(df: DataFrame, models: Mapping[str, Transformer]) -> DataFrame:
    """Return each row once per ``model`` with its ``prediction``. Requires at least one model.

    A model is any transformer that adds ``prediction``. Pipelines that start with equal encodings,
    such as those trained together, share one scan in which the rows are encoded once.
    """
    pipelines_by_encoding = defaultdict(dict)
    prediction_dfs = []
    for name, model in models.items():
        first_stage = (
            model.stages[0]
            if isinstance(model, PipelineModel) and model.stages
            else None
        )
        if isinstance(first_stage, Encoding):
            pipelines_by_encoding[first_stage.signature()][name] = model
        else:
            prediction = col("prediction").cast("double")
            output_cols = lit(name).alias("model"), prediction.alias("prediction")
            prediction_dfs.append(model.transform(df).select(*df.columns, *output_cols))
    prediction_dfs += [
        _predict_in_one_scan(df, pipelines)
        for pipelines in pipelines_by_encoding.values()
    ]
    return reduce(DataFrame.unionByName, prediction_dfs)


def _predict_in_one_scan(
    df: DataFrame, pipelines: Mapping[str, PipelineModel]
) -> DataFrame:
    scored_df = next(iter(pipelines.values())).stages[0].transform(df)
    prediction_structs = []
    for index, (name, pipeline) in enumerate(pipelines.items()):
        prediction_col = f"_prediction_{index}"
        predictions_df = PipelineModel(pipeline.stages[1:]).transform(scored_df)
        scored_df = predictions_df.select(
            *scored_df.columns, col("prediction").alias(prediction_col)
        )
        prediction_structs.append(
            struct(lit(name).alias("model"), col(prediction_col).alias("prediction"))
        )
    return scored_df.select(*df.columns, inline_outer(array(*prediction_structs)))


def evaluate_models(
    df: DataFrame,
    loaders: Mapping[str, Callable[[], Transformer]],
    group_cols: Sequence[str] = (),
    on_failure: Callable[[str, Exception], None] = lambda name, error: None,
) -> DataFrame:
    """Compute ``error_metrics`` for each model, grouped by ``group_cols``.

    A model that fails to load, raises during scoring, or predicts null or NaN for any row is
    logged, passed to ``on_failure`` and skipped.
    """

    def try_run(name: str, action: Callable[[], V]) -> V | None:
        try:
            return action()
        except Exception as error:
            log.exception(
                "Skipping model %s, which could not be loaded or scored", name
            )
            on_failure(name, error)
            return None

    def run_skipping_failures(actions: Mapping[str, Callable[[], V]]) -> dict[str, V]:
        guarded_actions = {
            name: partial(try_run, name, action) for name, action in actions.items()
        }
        results = run_together(df.sparkSession, guarded_actions)
        return {name: result for name, result in results.items() if result is not None}

    def score_models(*names: str) -> DataFrame:
        predictions_df = predict_with_all(df, {name: models[name] for name in names})
        missing_error = raise_error("A prediction is null or NaN.")
        validated_prediction = coalesce(nanvl("prediction", lit(None)), missing_error)
        return pin(
            error_metrics(
                predictions_df.withColumn("prediction", validated_prediction),
                *group_cols,
                "model",
            )
        )

    models = run_skipping_failures(loaders)
    try:
        score_dfs = [score_models(*models)] if models else []
    except Exception:
        log.warning("Scoring the models one by one, to find the one that fails")
        score_dfs = run_skipping_failures(
            {name: partial(score_models, name) for name in models}
        ).values()
    group_schema = "".join(f"`{name}` {dict(df.dtypes)[name]}, " for name in group_cols)
    empty_df = create_small_dataframe(df.sparkSession, [], group_schema + SCORE_SCHEMA)
    return reduce(DataFrame.unionByName, score_dfs, empty_df)


def with_rank(scores_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Add ``position``, each model's rank within its group by ascending MAPE and then name."""
    rank_window = Window.partitionBy(*group_cols).orderBy(
        asc_nulls_last("mape"), "model"
    )
    return scores_df.withColumn("position", row_number().over(rank_window))


def rank_models(scores_df: DataFrame) -> DataFrame:
    """Rank each target's models by ascending MAPE and round the metrics to four decimal places."""
    return with_rank(scores_df, ["target"]).select(
        "target",
        "model",
        "n_rows",
        *(bround(name, 4).alias(name) for name in ("mae", "rmse", "mape")),
        "position",
    )


def worst_segments(
    predictions_df: DataFrame, dimensions: Sequence[str], n_worst: int = 10
) -> DataFrame:
    """Return the segments with the highest MAE per target and dimension, cast to strings.

    Dimensions missing from the DataFrame and null segment values are skipped.
    """
    segment_structs = [
        struct(lit(name), col(name).cast("string"))
        for name in dimensions
        if name in predictions_df.columns
    ]
    segments = array(*segment_structs).cast(
        "array<struct<dimension: string, segment: string>>"
    )
    rank_window = Window.partitionBy("target", "dimension").orderBy(
        desc("mae"), "segment"
    )
    return (
        predictions_df.select(
            "target", absolute_error().alias("error"), inline(segments)
        )
        .filter(isnotnull("segment"))
        .groupBy("target", "dimension", "segment")
        .agg(count("*").alias("n_rows"), avg("error").alias("mae"))
        .withColumn("position", row_number().over(rank_window))
        .filter(col("position") <= n_worst)
    )
