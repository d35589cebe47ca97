"""Test monthly forecasts and collinearity against NumPy reference implementations."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, lit

from tests.helpers import collect_by_key, connect
from worthline.ml import screening
from worthline.ml.design import Design
from worthline.ml.forecasting import forecast_by_cohort
from worthline.operators.early_features import (
    EARLY_FEATURE_COLUMNS,
    build_early_features,
)
from worthline.queries import model_inputs, models
from worthline.queries.inputs import load_typed_logs
from worthline.queries.sql import build_statement
from worthline.sources.storage import pin
from worthline.sources.tables import LOG_TABLES

CATEGORICAL = ("is_churned", "is_weekend_session", "device")


def encoded(train_pdf, pdf):
    encoded_columns = []
    for name in EARLY_FEATURE_COLUMNS:
        non_null = train_pdf[name].dropna()
        if non_null.empty:
            continue
        if name in CATEGORICAL:
            encoded_columns += [
                pdf[name].fillna(min(non_null.mode())) == category
                for category in non_null.unique()
            ]
        else:
            median = non_null.astype(float).median()
            imputed = train_pdf[name].astype(float).fillna(median)
            scale = imputed.std(ddof=0) if non_null.nunique() > 1 else 1
            encoded_columns.append(
                (pdf[name].astype(float).fillna(median) - imputed.mean()) / scale
            )
    return np.array(encoded_columns, dtype=float).T


def ridge_forecast(train_pdf, pdf):
    features = encoded(train_pdf, train_pdf)
    labels = train_pdf.ltv_180.to_numpy()
    centred = features - features.mean(axis=0)
    weights = np.linalg.solve(
        centred.T @ centred + np.eye(features.shape[1]), centred.T @ labels
    )
    return labels.mean() + (encoded(train_pdf, pdf) - features.mean(axis=0)) @ weights


@pytest.mark.parametrize("data", ["small_data", "odd_data"])
def test_forecast_uses_only_labels_available_at_cohort_start(spark, request, data):
    data_dir = request.getfixturevalue(data)
    features_pdf = (
        connect(data_dir, LOG_TABLES).sql(build_statement("early_ltv_features")).df()
    )
    features_pdf = features_pdf.fillna(
        {"n_orders": 0, "revenue_total": 0, "orders_per_session": 0, "ltv_180": 0}
    )
    forecasts_by_uid = collect_by_key(models.forecast_ltv(spark, data_dir), "uid")
    assert forecasts_by_uid.keys() == set(features_pdf.uid)
    for month, cohort_pdf in features_pdf.groupby(
        features_pdf.first_session.dt.to_period("M").dt.start_time
    ):
        train_pdf = features_pdf[
            features_pdf.first_session + pd.Timedelta(days=181) <= month
        ]
        forecasts = [forecasts_by_uid[uid] for uid in cohort_pdf.uid]
        assert {(row.cohort_month, row.n_train) for row in forecasts} == {
            (month.date(), len(train_pdf))
        }
        observed_ltv = [
            ltv if is_mature else None
            for ltv, is_mature in zip(cohort_pdf.ltv_180, cohort_pdf.is_mature)
        ]
        assert [row.actual for row in forecasts] == pytest.approx(observed_ltv)
        if train_pdf.empty:
            assert {(row.forecast, row.baseline) for row in forecasts} == {(None, None)}
        else:
            expected = ridge_forecast(train_pdf, cohort_pdf)
            assert [row.forecast for row in forecasts] == pytest.approx(
                expected, rel=1e-6, abs=1e-6
            )
            assert forecasts[0].baseline == pytest.approx(train_pdf.ltv_180.mean())


def test_empty_logs_produce_no_forecasts(spark, small_data):
    early_features_df = build_early_features(
        *(df.limit(0) for df in load_typed_logs(spark, small_data))
    )
    forecasts_df = forecast_by_cohort(pin(early_features_df))
    assert [dtype for _, dtype in forecasts_df.dtypes] == [
        "bigint",
        "date",
        "bigint",
        *["double"] * 3,
    ]
    assert forecasts_df.isEmpty()


def test_collinearity_matches_least_squares_reference(
    spark, small_data, design, labelled
):
    actual = collect_by_key(
        model_inputs.input_collinearity(spark, small_data), "target", "input_name"
    )
    numeric_columns = [name for name in design.inputs if name not in CATEGORICAL]
    assert len(actual) == len(labelled) * len(numeric_columns)
    for target, pdf in labelled.items():
        train_pdf = pdf[pdf.split == "train"]
        features = (
            train_pdf[numeric_columns]
            .astype(float)
            .fillna(train_pdf[numeric_columns].astype(float).median())
        )
        features = (features - features.mean()) / features.std(ddof=0)
        for name in numeric_columns:
            other_features = features.drop(columns=name)
            residuals = (
                features[name]
                - other_features @ np.linalg.lstsq(other_features, features[name])[0]
            )
            max_abs_corr = other_features.corrwith(features[name]).abs().max()
            expected = (
                len(train_pdf),
                features[name].corr(train_pdf.label),
                max_abs_corr,
                1 - residuals.var(ddof=0),
            )
            assert actual[target, name][2:] == pytest.approx(expected, abs=1e-8)


def test_collinearity_handles_linearly_dependent_and_constant_columns(features):
    hour = col("session_hour")
    day = col("session_day")
    df = features.select("uid", "first_session", hour, day).withColumns(
        {"mixed": 1e6 * hour - 3e6 * day, "fixed": lit(0.1), "ltv_180": lit(0.3)}
    )
    actual = collect_by_key(
        screening.compute_feature_collinearity(Design(df, ["ltv_180"])), "input_name"
    )
    assert actual.pop("fixed")[3:] == (None, None, None)
    assert [row.r_squared for row in actual.values()] == pytest.approx([1, 1, 1])
    assert {row.label_correlation for row in actual.values()} == {None}


def test_screening_skips_targets_without_training_rows(features):
    design = Design(features.where("first_session >= '2018-01-01'"))
    assert screening.compute_feature_drift(design).isEmpty()
    assert screening.compute_feature_collinearity(design).isEmpty()
