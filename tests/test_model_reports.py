"""Test the settings, schemas and mutual consistency of all model and explanation reports.

Reports in ``FULL_SIZE_REPORTS`` train all their trees. The others train smaller ensembles, and
their requested settings are checked instead. Set FULL_SIZE_MODELS=1 to run every report at full
size on the larger dataset, which takes about 25 minutes.
"""

import functools
import os
from collections import Counter, defaultdict
from dataclasses import astuple, replace
from itertools import product

import numpy as np
import pytest
from pyspark.sql.types import StructType

from tests.plain_models import fit_least_squares
from worthline.cli import REPORTS
from worthline.ml.boosting import Growth
from worthline.queries import explanations, inputs, models
from worthline.sources.tables import write_table

LTV, CAC = "ltv_180", "cac_source_30"

# (n_trees, max_depth, learning_rate)
TUNED_LTV = (400, 3, 0.05)
TUNED_CAC = (200, 4, 0.05)
PRESETS = [(100, 6, 0.3), (100, 5, 0.1), (1000, 6, 0.05)]
GRID = list(product((200, 300, 400), (2, 3, 4), (0.03, 0.05, 0.1)))

SCORED_SCHEMA = "split string, label double, prediction double"
TRAINING_SCHEMA = (
    "model string",
    "stored_as string, n_train bigint, n_validation bigint, n_slots int, baseline_rmse double,"
    " train_rmse double, validation_mae double",
)
TUNING_SCHEMA = (
    "learning_rate double, max_depth int, n_estimators int",
    "".join(f"split{fold}_test_score double, " for fold in range(5))
    + "mean_test_score double, std_test_score double, rank_test_score int, is_best boolean,"
    " n_train bigint, baseline_score double",
)
DIAGNOSTICS_SCHEMA = (
    "measure string, position int",
    "item string, score double, n_holdout bigint",
)
# Report name -> (key columns, remaining columns).
REPORT_SCHEMAS = {
    "fit_linear": ("target string, uid bigint", "label double, prediction double"),
    "fit_ridge": ("target string, term string", "coefficient double, n_train bigint"),
    "fit_iterative_linear": ("uid bigint", f"{SCORED_SCHEMA}, n_iterations int"),
    "fit_random_forest": ("uid bigint", SCORED_SCHEMA),
    "fit_boosted_trees": ("target string, uid bigint", SCORED_SCHEMA),
    "fit_boosted_presets": ("model string, uid bigint", SCORED_SCHEMA),
    "forecast_ltv": (
        "uid bigint",
        "cohort_month date, n_train bigint, forecast double, baseline double, actual double",
    ),
    "out_of_fold_predictions": (
        "target string, uid bigint",
        "fold int, label double, prediction double",
    ),
    "fit_stacking": (
        "uid bigint",
        "split string, label double, base_predictions array<double>, prediction double",
    ),
    "training_curve": (
        "iteration int",
        "train_rmse double, n_train bigint, baseline_rmse double",
    ),
    "ridge_cross_validation": (
        "target string, fold int",
        "n_fit bigint, n_scored bigint, n_slots int, score double, mean_score double,"
        " std_score double",
    ),
    "split_metrics": (
        "target string, split string",
        "n_rows bigint, n_nonzero bigint, mae double, rmse double, mape double",
    ),
    "fit_ltv_without_order_inputs": (
        "input_set string, split string",
        "n_slots int, n_rows bigint, mae double, rmse double",
    ),
    "score_all_visitors": ("uid bigint", "predicted_ltv double, predicted_cac double"),
    "predicted_value_by_source": (
        "source_id bigint, cohort_month date",
        "n_users bigint, actual_ltv double, predicted_ltv double, actual_cac double,"
        " predicted_cac double",
    ),
    "train_ltv_models": TRAINING_SCHEMA,
    "train_cac_models": TRAINING_SCHEMA,
    "model_leaderboard": (
        "target string, model string",
        "n_rows bigint, mae double, rmse double, mape double, position int",
    ),
    "compare_supplied_models": (
        "target string, split string, model string",
        "n_rows bigint, mae double, rmse double, mape double, position int",
    ),
    "tune_ltv_model": TUNING_SCHEMA,
    "tune_cac_model": TUNING_SCHEMA,
    "segment_error": (
        "target string, dimension string, segment string",
        "n_rows bigint, mae double, position int",
    ),
    "error_slices": (
        "target string, slice string",
        "n_conditions int, n_rows bigint, mae double, parent_mae double, error_share double",
    ),
    "gain_importance": (
        "slot string",
        "slot_index int, n_splits bigint, importance double, position int",
    ),
    "permutation_importance": (
        "input_name string",
        "n_rows bigint, baseline_mae double, rises array<double>, importance double, position int",
    ),
    "shap_values": (
        "uid bigint, slot_index int",
        "slot_value double, contribution double, base_value double, prediction double",
    ),
    "shap_summary": (
        "position int",
        "slot string, n_rows bigint, mean_abs double, lowest double, q25 double, median double,"
        " q75 double, highest double, correlation double",
    ),
    "shap_dependence": (
        "position int, uid bigint",
        "slot_index int, slot_value double, contribution double, partner_index int,"
        " partner_value double",
    ),
    "diagnose_ltv_model": DIAGNOSTICS_SCHEMA,
    "diagnose_cac_model": DIAGNOSTICS_SCHEMA,
}
BOOSTED_FITS = {
    "fit_boosted_trees": [TUNED_LTV, TUNED_CAC],
    "fit_boosted_presets": PRESETS,
    "training_curve": PRESETS[2:],
    "diagnose_ltv_model": [TUNED_LTV],
    "model_leaderboard": PRESETS * 12,
    **dict.fromkeys(
        ["fit_stacking", "train_ltv_models", "train_cac_models"], PRESETS * 6
    ),
    **dict.fromkeys(
        [
            "gain_importance",
            "shap_values",
            "shap_summary",
            "shap_dependence",
            "diagnose_cac_model",
        ],
        [TUNED_CAC],
    ),
}
FULL_SIZE_REPORTS = {"training_curve", "tune_ltv_model", "tune_cac_model"}
REDUCED_N_TREES = 8


@pytest.fixture(scope="module")
def requested():
    """Map each report name to the boosting settings requested for its fits."""
    return defaultdict(list)


@pytest.fixture(scope="module")
def result(spark, small_data, medium_data, features, requested):
    is_full_size = os.environ.get("FULL_SIZE_MODELS")
    original_init = Growth.__init__

    @functools.cache
    def run_report(name):
        def patched_init(state, fit, *args):
            requested[name].append(fit.settings)
            if not is_full_size and name not in FULL_SIZE_REPORTS:
                fit = fit._replace(
                    settings=replace(fit.settings, n_trees=REDUCED_N_TREES)
                )
            original_init(state, fit, *args)

        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(Growth, "__init__", patched_init)
            if not is_full_size:
                patch.setattr(
                    inputs,
                    "build_features",
                    lambda *args: write_table(features, args[-1]),
                )
            report = REPORTS[name](spark, medium_data if is_full_size else small_data)
        rows = report.toArrow().to_pandas()
        keys = [key for key in ("uid", "slot_index", "iteration") if key in rows]
        rows = rows.sort_values(keys, kind="stable").reset_index(drop=True)
        rows.attrs["schema"] = report.schema.simpleString()
        return rows

    return run_report


def test_report_schemas_cover_every_model_report():
    modules = models.__name__, explanations.__name__
    assert {
        name for name, report in REPORTS.items() if report.__module__ in modules
    } == {*REPORT_SCHEMAS}


@pytest.mark.parametrize("name", REPORT_SCHEMAS)
def test_report_has_expected_schema_unique_key_and_boosting_settings(
    result, requested, name
):
    rows, (key_ddl, value_ddl) = result(name), REPORT_SCHEMAS[name]
    assert (
        rows.attrs["schema"]
        == StructType.fromDDL(f"{key_ddl}, {value_ddl}").simpleString()
    )
    assert len(rows) and not rows.duplicated(StructType.fromDDL(key_ddl).names).any()
    expected = BOOSTED_FITS.get(name, [])
    if "is_best" in rows:
        candidates = list(zip(rows.n_estimators, rows.max_depth, rows.learning_rate))
        assert sorted(candidates) == GRID
        expected = GRID[-9:] * 5 + [candidates[rows.is_best.argmax()]]
    assert Counter(astuple(settings)[:3] for settings in requested[name]) == Counter(
        expected
    )


def ridge_metric(result, target, split, metric):
    return (
        result("split_metrics")
        .set_index(["target", "split"])
        .loc[(target, split), metric]
    )


def assert_beats_mean_baseline(rows):
    train, validation = (rows[rows.split == split] for split in ("train", "validation"))
    assert np.isfinite(rows.prediction).all() and rows.uid.is_unique
    assert np.mean((train.label - train.prediction) ** 2) < train.label.var(ddof=0)
    validation_mae = (validation.label - validation.prediction).abs().mean()
    # A model trained on a small set is not required to beat the mean baseline on unseen data.
    assert (
        len(train) < 1000
        or validation_mae < (validation.label - train.label.mean()).abs().mean()
    )


@pytest.mark.parametrize("target", [LTV, CAC])
def test_linear_reports_are_consistent_with_design_matrix(result, target):
    def get_target_rows(name):
        return result(name)[result(name).target == target]

    train = get_target_rows("design_matrix").query("split == 'train'")
    x_train = np.stack(train.features)
    fitted = fit_least_squares(x_train, train.label, 0.0)(x_train)
    np.testing.assert_allclose(
        get_target_rows("fit_linear").prediction, fitted, rtol=1e-7
    )

    coefficients = get_target_rows("fit_ridge").set_index("term").coefficient
    fitted = (
        coefficients["intercept"]
        + x_train @ coefficients[get_target_rows("slot_names").slot]
    )
    np.testing.assert_allclose(
        fitted, fit_least_squares(x_train, train.label, 1.0)(x_train), rtol=1e-7
    )
    mae = np.abs(train.label - fitted).mean()
    assert ridge_metric(result, target, "train", "mae") == pytest.approx(mae)


@pytest.mark.parametrize("name", ["fit_iterative_linear", "fit_random_forest"])
def test_single_models_beat_mean_baseline(result, name):
    assert_beats_mean_baseline(result(name))


@pytest.mark.parametrize(
    ("name", "by", "n_models"),
    [("fit_boosted_trees", "target", 2), ("fit_boosted_presets", "model", 3)],
)
def test_boosted_models_beat_mean_baseline(result, name, by, n_models):
    assert result(name)[by].nunique() == n_models
    for _, rows in result(name).groupby(by):
        assert_beats_mean_baseline(rows)


def test_stacking_blends_out_of_fold_predictions(result):
    rows = result("fit_stacking")
    assert_beats_mean_baseline(rows)
    base_predictions = np.stack(rows.base_predictions)
    is_train = rows.split == "train"
    oof_predictions = (
        result("out_of_fold_predictions").query("target == @CAC").prediction
    )
    assert base_predictions.shape[1] == 7
    np.testing.assert_allclose(
        base_predictions[is_train, 1], oof_predictions, rtol=1e-8
    )
    meta_model = fit_least_squares(
        base_predictions[is_train], rows.label[is_train], 1.0
    )
    np.testing.assert_allclose(
        rows.prediction, meta_model(base_predictions), rtol=1e-7, atol=1e-6
    )


def test_train_rmse_decreases_with_each_of_1000_trees(result):
    curve = result("training_curve")
    assert curve.iteration.tolist() == list(range(1000))
    assert (np.diff([curve.baseline_rmse[0], *curve.train_rmse]) < 0).all()


def test_explanations_are_consistent_across_separate_fits(result):
    shap = result("shap_values")
    gains = result("gain_importance")
    totals = (
        shap.groupby("uid")
        .agg({"contribution": "sum", "base_value": "max"})
        .sum(axis=1)
    )
    predictions = result("fit_boosted_trees").query("target == @CAC").set_index("uid")
    np.testing.assert_allclose(
        totals, predictions.prediction[totals.index], rtol=1e-9, atol=1e-7
    )
    train_mean = predictions.query("split == 'train'").prediction.mean()
    assert shap.base_value[0] == pytest.approx(train_mean)
    assert gains.importance.sum() == pytest.approx(1) and gains.n_splits.sum() <= 3000

    mean_abs_shap = shap.contribution.abs().groupby(shap.slot_index).mean()
    assert ((mean_abs_shap == 0) == (gains.n_splits == 0)).all()
    summary = result("shap_summary").sort_values("position")
    np.testing.assert_allclose(summary.mean_abs, mean_abs_shap.nlargest(20))
    top_features = result("shap_dependence").groupby("position").slot_index.max()
    assert top_features.tolist() == mean_abs_shap.nlargest(5).index.tolist()


@pytest.mark.parametrize("name", ["diagnose_ltv_model", "diagnose_cac_model"])
def test_diagnostics_rank_items_within_five_measures(result, name):
    measures = dict(list(result(name).sort_values("position").groupby("measure")))
    assert measures.keys() == {"gain", "permutation", "shapley", "device", "source_id"}
    for rows in measures.values():
        assert rows.position.tolist() == list(range(1, len(rows) + 1))
        assert rows.score.is_monotonic_decreasing


@pytest.mark.parametrize("name", ["tune_ltv_model", "tune_cac_model"])
def test_best_grid_search_candidate_beats_mean_baseline(result, name):
    candidates = result(name)
    (best,) = candidates[candidates.is_best].itertuples()
    assert len(candidates) == 27
    assert (
        best.mean_test_score == candidates.mean_test_score.max() > best.baseline_score
    )


@pytest.mark.parametrize(
    ("name", "target"), [("train_ltv_models", LTV), ("train_cac_models", CAC)]
)
def test_eight_models_are_trained(result, name, target):
    trained = result(name).set_index("model")
    assert len(trained) == 8
    assert (trained.train_rmse <= trained.baseline_rmse).drop("stacking").all()
    assert trained.train_rmse["linear"] <= trained.train_rmse[["ridge", "sgd"]].min()
    expected = ridge_metric(result, target, "train", "rmse")
    assert trained.train_rmse["ridge"] == pytest.approx(expected)


def test_leaderboard_mae_matches_training_reports(result):
    scores = result("model_leaderboard").set_index(["target", "model"]).mae
    assert len(scores) == 16
    for name, target in (("train_ltv_models", LTV), ("train_cac_models", CAC)):
        expected = result(name).set_index("model").validation_mae
        np.testing.assert_allclose(
            scores[target][expected.index], expected, atol=1e-4, rtol=0
        )


@pytest.mark.parametrize("target", [LTV, CAC])
@pytest.mark.parametrize("split", ["validation", "test"])
def test_ridge_is_compared_with_three_baselines(result, labelled, target, split):
    actual = result("compare_supplied_models").query(
        "target == @target and split == @split"
    )
    train, rows = (
        labelled[target].query(f"split == '{name}'") for name in ("train", split)
    )
    source_means = rows.source_id.map(train.groupby("source_id").label.mean())
    expected = {
        "ridge": ridge_metric(result, target, split, "mae"),
        "train_mean": (rows.label - train.label.mean()).abs().mean(),
        "source_mean": (rows.label - source_means.fillna(train.label.mean()))
        .abs()
        .mean(),
        "one_order": (rows.label - rows.avg_order_value).abs().mean(),
    }
    assert dict(zip(actual.model, actual.mae)) == pytest.approx(expected)
    assert actual.sort_values("mape").position.tolist() == [1, 2, 3, 4]
