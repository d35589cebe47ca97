import numpy as np
import pytest

from tests.helpers import collect_by_key
from tests.plain_models import fit_least_squares, linear_predictions
from worthline.ml.ablation import ORDER_FEATURES, compare_feature_sets
from worthline.ml.design import Design
from worthline.ml.encoding import fit_encodings
from worthline.ml.learners import RIDGE, IterativeLinear
from worthline.ml.linear import LeastSquares, cross_products
from worthline.ml.training_sets import TrainingSets
from worthline.operators.targets import CAC, LTV
from worthline.sources.tables import create_small_dataframe

SET_SCHEMA = "name string, uid bigint, features array<double>, label double"


@pytest.mark.parametrize("penalty", [0.0, 1.0])
def test_predictions_match_closed_form_on_every_split(design, labelled, penalty):
    scored = collect_by_key(
        design.predict(design.fit(LeastSquares(penalty))), "target", "uid"
    )
    for target, rows in labelled.items():
        expected = linear_predictions(
            rows[rows.split == "train"], rows, design.inputs, penalty
        )
        actual = [scored[target, uid].prediction for uid in rows.uid]
        np.testing.assert_allclose(actual, expected, rtol=1e-7, atol=1e-7)


@pytest.mark.parametrize("learner", [LeastSquares(), RIDGE, IterativeLinear()])
def test_fit_handles_constant_features_constant_labels_and_single_row(spark, learner):
    rows = [("line", x, [1.0, float(x)], 3.0 * x) for x in range(-20, 21)]
    rows += [("flat", x, [1.0, float(x)], 0.0) for x in range(5)] + [
        ("one", 0, [1.0, 2.0], 7.0)
    ]
    df = create_small_dataframe(spark, rows, SET_SCHEMA)
    models = learner.fit(TrainingSets(df, "name"))
    assert models["line"].getOrDefault("weights") == [0, pytest.approx(3, rel=1e-3)]
    assert models["flat"].transform(df).first().prediction == 0
    assert models["one"].transform(df).first().prediction == 7


def test_iterative_fit_rmse_is_within_two_percent_of_least_squares(design, labelled):
    train = labelled[CAC].query("split == 'train'")
    ols_rmse = np.std(
        train.label - linear_predictions(train, train, design.inputs, penalty=0)
    )
    scored = design.predict(design.fit(IterativeLinear()))
    residuals = scored.where(f"target = '{CAC}' AND split = 'train'").selectExpr(
        "label - prediction"
    )
    assert (
        ols_rmse <= np.sqrt(np.mean(np.square(residuals.collect()))) <= 1.02 * ols_rmse
    )


def test_iterative_penalty_is_relative_to_mean_squared_error(spark):
    features = np.random.default_rng(0).normal(size=(50, 3))
    labels = features @ [30, -20, 5] + 100
    rows = [
        ("set", uid, x, y)
        for uid, (x, y) in enumerate(zip(features.tolist(), labels.tolist()))
    ]
    df = create_small_dataframe(spark, rows, SET_SCHEMA)
    model = IterativeLinear(penalty=0.5, tolerance=1e-12).fit(TrainingSets(df, "name"))[
        "set"
    ]
    actual = [row.prediction for row in model.transform(df).collect()]
    np.testing.assert_allclose(
        actual, fit_least_squares(features, labels, 0.5 * 50)(features), 1e-6
    )


def test_ablation_matches_fit_without_excluded_features(features, labelled):
    design = Design(features, [LTV])
    rows = labelled[LTV]
    excluded = {"all": (), "no_orders": ORDER_FEATURES}
    metrics = collect_by_key(
        compare_feature_sets(design, excluded), "input_set", "split"
    )
    assert metrics["all", "test"].n_slots - metrics["no_orders", "test"].n_slots == 8
    for (name, split), actual in metrics.items():
        split_rows = rows[rows.split == split]
        feature_cols = [
            column for column in design.inputs if column not in excluded[name]
        ]
        expected = linear_predictions(
            rows[rows.split == "train"], split_rows, feature_cols
        )
        assert actual.mae == pytest.approx(np.abs(split_rows.label - expected).mean())


def test_overlapping_sets_are_summarised_without_duplicating_rows(spark):
    rows = [(group, n, [0.0], float(n * n)) for n, group in enumerate("aabbbc")]
    unions = {"ab": ["a", "b"], "bc": ["b", "c", "absent"], "none": ["absent"]}
    sets = TrainingSets(create_small_dataframe(spark, rows, SET_SCHEMA), "name", unions)
    labels = {"ab": np.arange(5) ** 2, "bc": np.arange(2, 6) ** 2}
    assert sets.rows.count() == 6
    assert sets.summaries == {
        name: pytest.approx((len(y), y.mean(), y.std())) for name, y in labels.items()
    }


def test_ridge_is_exact_with_high_cardinality_feature(spark):
    df = spark.range(150_000).selectExpr(
        "'set' AS name",
        "id AS uid",
        "sin(id) AS x",
        "string(id % 50000) AS device",
        "id % 7 = 0 AS flag",
        "3 * x + id % 50000 % 11 + int(flag) + cos(id) AS label",
    )
    encoding = fit_encodings(df, "name", ["x", "device", "flag"])["set"]
    model = RIDGE.fit(TrainingSets(encoding.transform(df), "name"))["set"]
    weights = model.coefficients(encoding.slot_names())
    scored = model.transform(encoding.transform(df))
    residuals = (
        scored.selectExpr("x", "device", "label - prediction AS error")
        .toArrow()
        .to_pandas()
    )
    # At the optimum, residuals sum to zero and their dot product with a feature equals its weight.
    by_device = residuals.groupby("device").error.sum()
    assert len(weights) == 50_004 and residuals.error.sum() == pytest.approx(
        0, abs=1e-6
    )
    device_weights = [weights[f"cat__device_{device}"] for device in by_device.index]
    np.testing.assert_allclose(device_weights, by_device, atol=1e-8)
    assert residuals.error @ residuals.x / residuals.x.std(ddof=0) == pytest.approx(
        weights["num__x"]
    )


def test_cross_products_are_aggregated_without_explode(spark):
    sparse_rows = [
        ([0, 1, 3], [2.0, 1.0, 1.0]),
        ([0, 2, 4], [-1.0, 1.0, 1.0]),
        ([0, 4], [5.0, 1.0]),
    ]
    schema = (
        "part string, features struct<size:int,indices:array<int>,values:array<double>>"
    )
    df = spark.createDataFrame(
        [("a", (5, *row)) for row in sparse_rows], schema
    ).coalesce(1)
    products = cross_products(df.selectExpr("*", "3d AS label"))
    dense, actual = np.zeros((3, 7)), np.zeros((7, 7))
    for dense_row, (indices, values) in zip(dense, sparse_rows):
        dense_row[[0, 1, *np.add(indices, 2)]] = [1, 3, *values]
    for entry in products.collect():
        actual[entry.row, entry.column] += entry.total
    assert np.array_equal(actual, np.triu(dense.T @ dense))
    assert "Generate" not in products._jdf.queryExecution().optimizedPlan().toString()
