"""Compare predictors of any type or framework on the same labelled data."""

from collections.abc import Mapping, Sequence
from functools import partial
from typing import Any, NamedTuple

import numpy as np
import pandas as pd
from pyspark.ml import Transformer
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, pandas_udf, struct

from worthline.ml.evaluation import evaluate_models, with_rank
from worthline.ml.splits import get_feature_columns


class ComparisonResult(NamedTuple):
    """Ranked error metrics for successful predictors, and the exception for each failed one."""

    scores: DataFrame
    failures: dict[str, Exception]


def compare_predictors(
    df: DataFrame, predictors: Mapping[str, Any], by: Sequence[str] = ()
) -> ComparisonResult:
    """Evaluate every predictor on ``df``, which must have the feature columns and a ``label``.

    A predictor can be:

    - a Spark ML transformer, or a function of a DataFrame, that adds ``prediction``;
    - a ``Column`` or a SQL expression string;
    - an object whose ``predict`` takes a pandas DataFrame of features, as in scikit-learn.

    The scores have one row per ``model`` and ``by`` group, ranked by percentage error in
    ``position``. A predictor that raises, or fails to return a numeric prediction for every row,
    is logged and omitted from the scores.
    """
    failures = {}
    loaders = {
        name: partial(as_transformer, predictor)
        for name, predictor in predictors.items()
    }
    scores = evaluate_models(df, loaders, by, on_failure=failures.__setitem__)
    return ComparisonResult(with_rank(scores, by).drop("n_nonzero"), failures)


def as_transformer(predictor: Any) -> Transformer:
    """Adapt any predictor supported by ``compare_predictors`` to a Spark ML transformer."""
    return (
        predictor
        if isinstance(predictor, Transformer)
        else _PredictorAdapter(predictor)
    )


class _PredictorAdapter(Transformer):
    def __init__(self, predictor: Any):
        super().__init__()
        self._predictor = expr(predictor) if isinstance(predictor, str) else predictor

    def _transform(self, df: DataFrame) -> DataFrame:
        predictor = self._predictor
        if isinstance(predictor, Column):
            return df.withColumn("prediction", predictor)
        if not hasattr(predictor, "predict"):
            return predictor(df)

        @pandas_udf("double")
        def predict(features: pd.DataFrame) -> pd.Series:
            return pd.Series(np.ravel(predictor.predict(features)), dtype=float)

        return df.withColumn("prediction", predict(struct(*get_feature_columns(df))))
