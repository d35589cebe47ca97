import numpy as np
import pytest
from pyspark.ml.feature import SQLTransformer
from pyspark.sql.functions import col, lit

from tests.helpers import assert_same_rows
from worthline.ml import evaluation
from worthline.ml.comparison import compare_predictors
from worthline.ml.encoding import Encoding
from worthline.sources.tables import create_small_dataframe


def make_stub_model(expression):
    return SQLTransformer(
        statement=f"SELECT *, double({expression}) AS prediction FROM __THIS__"
    )


def test_mape_skips_zero_labels(spark):
    rows = [("a", 0, 1), ("a", 2, 1), ("a", -4, -6), ("zeros", 0, 3)]
    predictions_df = create_small_dataframe(
        spark, rows, "g string, label double, prediction double"
    )
    assert_same_rows(
        evaluation.error_metrics(predictions_df, "g").collect(),
        [("a", 3, 2, 4 / 3, 2**0.5, 50.0), ("zeros", 1, 0, 3.0, 3.0, None)],
    )


def test_models_are_ranked_and_failures_are_logged_and_skipped(spark, caplog):
    expressions = {
        "far": "4",
        "near_b": "3.00001",
        "near_a": "3.00001",
        "broken": "raise_error('x')",
    }
    loaders = {
        name: lambda expression=expr: make_stub_model(expression)
        for name, expr in expressions.items()
    }
    scores_df = evaluation.evaluate_models(
        create_small_dataframe(spark, [(3,)], "label double"), loaders
    )
    ranking_df = evaluation.rank_models(scores_df.withColumn("target", lit("t")))
    assert ranking_df.orderBy("position").select("model", "mape").collect() == [
        ("near_a", 0.0003),
        ("near_b", 0.0003),
        ("far", 33.3333),
    ]
    assert "Skipping model broken" in caplog.text


def test_compares_all_predictor_types_and_reports_failures(spark):
    class InMemoryModel:
        def __init__(self, column):
            self.column = column

        def predict(self, inputs):
            return inputs[[self.column]].to_numpy() + 4

    rows = [(1, "a", 2, 2), (2, "a", 4, 4), (3, "b", 10, 10)]
    input_df = create_small_dataframe(
        spark, rows, "uid bigint, split string, x double, label double"
    )
    predictors = {
        "transformer": make_stub_model("x"),
        "column": col("x") + 1,
        "sql": "int(x + 2)",
        "function": lambda df: df.withColumn("prediction", df.x + 3),
        "in_memory": InMemoryModel("x"),
        "peeks_at_the_label": InMemoryModel("label"),
        "leaves_a_gap": "nullif(x, 4)",
        "no_predictor": 7,
    }
    scores_df, failures = compare_predictors(input_df, predictors, by=["split"])
    assert failures.keys() == set(list(predictors)[5:])
    assert "null or NaN" in str(failures["leaves_a_gap"])
    expected = [
        (
            split,
            name,
            n_rows,
            float(offset),
            float(offset),
            offset * mape_per_unit,
            offset + 1,
        )
        for split, n_rows, mape_per_unit in (("a", 2, 37.5), ("b", 1, 10.0))
        for offset, name in enumerate(list(predictors)[:5])
    ]
    assert_same_rows(scores_df.collect(), expected)


def test_worst_segments_skips_nulls_and_missing_columns(spark):
    rows = [
        ("t", "b", 1, 0, 2),
        ("t", "a", 1, 0, 2),
        ("t", "c", 2, 0, 1),
        ("t", None, 2, 0, 9),
    ]
    schema = "target string, device string, source_id bigint, label double, prediction double"
    predictions_df = create_small_dataframe(spark, rows, schema)
    assert_same_rows(
        evaluation.worst_segments(
            predictions_df, ["device", "country", "source_id"], 2
        ).collect(),
        [
            ("t", "device", "a", 1, 2.0, 1),
            ("t", "device", "b", 1, 2.0, 2),
            ("t", "source_id", "2", 2, 5.0, 1),
            ("t", "source_id", "1", 2, 2.0, 2),
        ],
    )
    assert evaluation.worst_segments(predictions_df, ["country"]).count() == 0
