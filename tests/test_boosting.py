import socket
from pathlib import Path

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor

from tests import plain_models
from tests.plain_models import staged_predictions
from worthline import short_tasks
from worthline.ml import boosting, histograms
from worthline.ml.binning import fit_bins
from worthline.ml.boosting import BoostedTrees, FitSpec, boost
from worthline.ml.encoding import Encoding, fit_encodings
from worthline.ml.learners import RANDOM_FOREST, MLlibLearner, fit_learners
from worthline.ml.training_sets import TrainingSets
from worthline.ml.trees import TreeEnsemble
from worthline.sources.storage import get_shared_folder
from worthline.sources.tables import create_small_dataframe

INPUTS = ["a", "b", "c", "d", "unused"]
IDENTITY_ENCODING = Encoding(numeric=[[name, 0.0, 0.0, 1.0] for name in INPUTS])
LARGE_ENSEMBLE = BoostedTrees(n_trees=30, max_depth=3, learning_rate=0.1)
SMALL_ENSEMBLE = BoostedTrees(n_trees=11, max_depth=3, learning_rate=0.1)


def make_synthetic_data(n_rows, seed):
    """Generate low-cardinality features and labels with an interaction between ``a`` and ``c``."""
    rng = np.random.default_rng(seed)
    features = rng.integers(0, [8, 6, 2, 5, 1], size=(n_rows, 5)).astype(float)
    a, b, c, *_ = features.T
    return features, 3 * a * c + a + (b - 2) ** 2 + rng.normal(size=n_rows)


FEATURES, LABELS = make_synthetic_data(600, seed=1)


def make_training_df(spark, features, labels, name="set"):
    rows = [
        (name, uid, *row)
        for uid, row in enumerate(np.column_stack([features, labels]).tolist())
    ]
    columns = ", ".join(f"{column} double" for column in [*INPUTS, "label"])
    return create_small_dataframe(spark, rows, f"name string, uid bigint, {columns}")


def make_training_sets(rows):
    return TrainingSets(IDENTITY_ENCODING.transform(rows), "name")


@pytest.fixture(scope="module")
def rows(spark):
    return make_training_df(spark, FEATURES, LABELS)


@pytest.fixture(scope="module")
def fitted(spark, rows):
    """Fit both ensembles on the synthetic, constant-label and single-row sets, using multiple tasks."""
    constant_label_df = make_training_df(spark, FEATURES[:20], np.full(20, 0.1), "flat")
    single_row_df = make_training_df(spark, FEATURES[:1], [7.0], "single")
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(histograms, "MAX_RESIDUALS_PER_TASK", 300)
        patch.setattr(histograms, "MIN_RESIDUALS_PER_TASK", 300)
        training_sets = make_training_sets(
            rows.union(constant_label_df).union(single_row_df)
        )
        return fit_learners(
            training_sets, {"longer": LARGE_ENSEMBLE, "shorter": SMALL_ENSEMBLE}
        )


@pytest.fixture(scope="module")
def trees(fitted):
    return fitted["longer"]["set"].trees()


@pytest.fixture(scope="module")
def model(fitted):
    return PipelineModel([IDENTITY_ENCODING, fitted["longer"]["set"]])


def residuals_before_each_tree(trees):
    return [
        LABELS - predictions
        for predictions in [0, *staged_predictions(trees, FEATURES)]
    ][:-1]


def test_each_tree_matches_greedy_fit_on_residuals(trees):
    expected = np.zeros(len(LABELS))
    for rate, actual in zip(
        [1] + [0.1] * 29, staged_predictions(trees, FEATURES), strict=True
    ):
        expected += rate * plain_models.greedy_tree_predictions(
            FEATURES, LABELS - expected, depth=3
        )
        np.testing.assert_allclose(actual, expected, atol=1e-9)


def test_leaves_store_row_count_and_scaled_mean_residual(trees):
    for tree_index, residuals in enumerate(residuals_before_each_tree(trees)):
        leaf_masks, rate = plain_models.rows_by_node(trees, tree_index, FEATURES)[7:], (
            0.1 if tree_index else 1
        )
        expected = [
            rate * residuals[mask].mean() if mask.any() else 0 for mask in leaf_masks
        ]
        np.testing.assert_allclose(trees.leaf_values[tree_index], expected, atol=1e-9)
        assert trees.leaf_counts[tree_index].tolist() == [
            mask.sum() for mask in leaf_masks
        ]


def test_small_ensemble_is_prefix_of_large_ensemble(fitted, trees):
    small_ensemble = fitted["shorter"]["set"].trees()
    assert np.array_equal(small_ensemble.thresholds, trees.thresholds[:11])
    assert np.array_equal(small_ensemble.leaf_values, trees.leaf_values[:11])


def assert_same_trees(actual, expected):
    assert all(map(np.array_equal, actual.trees(), expected.trees()))


def test_model_is_independent_of_partitioning(rows, fitted, monkeypatch):
    assert_same_trees(
        SMALL_ENSEMBLE.fit(make_training_sets(rows.repartition(3)))["set"],
        fitted["shorter"]["set"],
    )
    # Use enough tasks that histograms are merged on the executors first.
    monkeypatch.setattr(histograms, "MAX_RESIDUALS_PER_TASK", 75)
    monkeypatch.setattr(histograms, "MERGED_AT_ONCE", 3)
    actual = BoostedTrees(2, 3, 0.1).fit(make_training_sets(rows))["set"].trees()
    assert np.array_equal(
        actual.leaf_values, fitted["shorter"]["set"].trees().leaf_values[:2]
    )


def test_predicts_mean_for_constant_labels_or_single_row(fitted):
    constant_label_trees, single_row_trees = (
        fitted["shorter"][name].trees() for name in ("flat", "single")
    )
    assert staged_predictions(constant_label_trees, FEATURES) == pytest.approx(0.1)
    assert staged_predictions(single_row_trees, FEATURES) == pytest.approx(7)
    assert not constant_label_trees.split_gains().any()


def test_joint_fit_needs_only_as_many_passes_as_largest_model(rows, fitted, passes):
    other_learners = BoostedTrees(4, 1, 0.5), BoostedTrees(7, 2, 0.3)
    training_sets = make_training_sets(rows)
    results = boost(
        training_sets,
        [FitSpec("set", learner) for learner in (*other_learners, SMALL_ENSEMBLE)],
    )
    assert len(passes) == 11 * 3 + 1
    assert_same_trees(results["set", SMALL_ENSEMBLE].model(), fitted["shorter"]["set"])
    for learner in other_learners:
        assert_same_trees(
            results["set", learner].model(), learner.fit(training_sets)["set"]
        )


def test_fits_exceeding_memory_limit_run_in_separate_batches(
    rows, fitted, passes, monkeypatch
):
    monkeypatch.setattr(boosting, "MAX_HISTOGRAM_BYTES", 1)
    results = boost(
        make_training_sets(rows),
        [FitSpec("set", BoostedTrees(4, 1, 0.5)), FitSpec("set", SMALL_ENSEMBLE)],
    )
    assert len(passes) == (4 + 1) + (11 * 3 + 1)
    assert_same_trees(results["set", SMALL_ENSEMBLE].model(), fitted["shorter"]["set"])


def test_holdout_fold_is_excluded_from_training_but_scored(spark, rows, fitted):
    features, labels = make_synthetic_data(200, seed=3)
    encoded_df = IDENTITY_ENCODING.transform(
        rows.union(make_training_df(spark, features, labels + 50, "fold"))
    )
    training_sets = TrainingSets(
        encoded_df, "name", {"without": ["set"], "all": ["set", "fold"]}
    )
    results = boost(
        training_sets,
        [FitSpec(name, SMALL_ENSEMBLE) for name in training_sets.summaries],
    )
    assert len(training_sets.group_sizes) == 1
    assert_same_trees(
        results["without", SMALL_ENSEMBLE].model(), fitted["shorter"]["set"]
    )
    errors = (
        labels + 50 - staged_predictions(fitted["shorter"]["set"].trees(), features)
    )
    actual = [stage[2:4] for stage in results["without", SMALL_ENSEMBLE].stages]
    expected = np.abs(errors).mean(1), np.sqrt((errors**2).mean(1))
    np.testing.assert_allclose(np.transpose(actual), expected)


def test_interrupted_fit_resumes_from_saved_trees(
    rows, fitted, passes, tmp_path, monkeypatch
):
    monkeypatch.setattr(boosting, "ROUNDS_PER_SAVE", 10)
    training_sets = make_training_sets(rows)
    spec = FitSpec("set", LARGE_ENSEMBLE)
    with pytest.raises(InterruptedError), passes.stopping_after(25 * 3):
        boost(training_sets, [spec], str(tmp_path))
    # Simulate a partially written entry.
    (tmp_path / "torn").mkdir()
    (tmp_path / "torn" / "part-00000.parquet").write_bytes(b"PAR1")

    resumed = boost(training_sets, [spec], str(tmp_path))[spec]
    assert len(passes) == 10 * 3 + 1 and len(resumed.stages) == 30
    assert_same_trees(resumed.model(), fitted["longer"]["set"])
    small_result = boost(
        training_sets, [FitSpec("set", SMALL_ENSEMBLE)], str(tmp_path)
    )["set", SMALL_ENSEMBLE]
    assert len(passes) == 10 * 3 + 1
    assert_same_trees(small_result.model(), fitted["shorter"]["set"])


def test_fit_recovers_from_loss_of_all_cached_blocks(spark, rows, fitted, monkeypatch):
    def evict_cached_blocks(_):
        for rdd_id in spark.sparkContext._jsc.getPersistentRDDs():
            spark.sparkContext._jsc.sc().env().blockManager().master().removeRdd(
                rdd_id, True
            )

    monkeypatch.setattr(boosting, "ROUNDS_PER_SAVE", 7)
    results = boost(
        make_training_sets(rows),
        [FitSpec("set", LARGE_ENSEMBLE)],
        report=evict_cached_blocks,
    )
    assert_same_trees(results["set", LARGE_ENSEMBLE].model(), fitted["longer"]["set"])


def test_fit_keeps_one_checkpoint_at_a_time_and_cleans_up(spark, rows, monkeypatch):
    def list_checkpoints():
        return set(Path(get_shared_folder(spark)).glob("*/rdd-*"))

    monkeypatch.setattr(boosting, "ROUNDS_PER_SAVE", 10)
    snapshots = []
    boost(
        make_training_sets(rows),
        [FitSpec("set", LARGE_ENSEMBLE)],
        report=lambda _: snapshots.append(list_checkpoints()),
    )
    assert [
        len(snapshot - snapshots[0])
        for snapshot in [*snapshots[1:], list_checkpoints()]
    ] == [1, 1, 1, 0]


def test_shorten_delays_does_not_close_file_descriptors(tmp_path, monkeypatch):
    monkeypatch.setattr(short_tasks, "_spare_loaded_modules", lambda: None)
    with socket.socket() as sock, open(tmp_path / "log", "w") as file:
        monkeypatch.setattr(
            short_tasks, "FIRST_DESCRIPTORS", [file.fileno(), sock.fileno()]
        )
        short_tasks.shorten_delays()
        assert sock.getsockopt(socket.IPPROTO_TCP, socket.TCP_NODELAY)
        print("still open", file=file, flush=True)


def test_collect_promptly_matches_collect_and_propagates_task_errors(spark):
    short_tasks.cache_jvm_classes(spark.sparkContext)
    numbers_rdd = spark.sparkContext.parallelize(range(3), 5)
    for rdd in (
        numbers_rdd,
        numbers_rdd.map(lambda n: bytes(n << 20)),
        numbers_rdd.filter(lambda n: n < 0),
    ):
        assert short_tasks.collect_promptly(rdd) == rdd.collect()
    with pytest.raises(Exception, match="ZeroDivisionError"):
        short_tasks.collect_promptly(numbers_rdd.map(lambda n: 1 / n))


def test_bins_use_exact_quantiles_and_isolate_frequent_values(spark):
    features = np.zeros((1000, 5))
    features[:, 0], features[:400, 1] = np.arange(1000) ** 2, np.arange(-200, 200)
    training_sets = make_training_sets(
        make_training_df(spark, features, np.zeros(1000))
    )
    bins = fit_bins(training_sets.rows, ["set"], max_bins=10)["set"]
    edges = np.arange(100, 1000, 100)
    assert bins.thresholds[bins.slots == 0][1:].tolist() == list(
        ((edges - 1) ** 2 + edges**2) / 2
    )
    assert {-0.5, 0.5} < set(bins.thresholds[bins.slots == 1])
    assert bins.n_columns == 5


def test_high_cardinality_feature_uses_one_column_and_matches_one_hot_splits(spark):
    rng = np.random.default_rng(4)
    categories = rng.integers(0, 300, 900)
    x = rng.integers(0, 9, 900)
    labels = x + 30 * (categories % 100 == 7) + rng.normal(size=900)
    rows = zip(
        range(900),
        x.tolist(),
        (f"k{category:03}" for category in categories),
        labels.tolist(),
    )
    df = create_small_dataframe(
        spark, rows, "uid bigint, x int, kind string, label double"
    )
    df = df.selectExpr("'set' AS name", "*")
    encoded_df = fit_encodings(df, "name", ["x", "kind"])["set"].transform(df)
    (result,) = boost(
        TrainingSets(encoded_df, "name"), [FitSpec("set", BoostedTrees(2, 3, 1))]
    ).values()
    assert result.bins.n_columns == 2

    feature_matrix = np.column_stack([x, categories[:, None] == np.unique(categories)])
    expected = np.zeros(900)
    for _ in range(2):
        expected += plain_models.greedy_tree_predictions(
            feature_matrix, labels - expected, depth=3
        )
    predictions_df = (
        result.model().transform(encoded_df).orderBy("uid").select("prediction")
    )
    np.testing.assert_allclose(np.ravel(predictions_df.collect()), expected, atol=1e-9)


def test_trees_score_in_jvm_and_export_to_mllib(spark, rows, model, tmp_path):
    predictions_df = model.transform(rows).orderBy("uid").select("prediction")
    assert (
        "Python" not in predictions_df._jdf.queryExecution().executedPlan().toString()
    )
    expected = staged_predictions(model.stages[-1].trees(), FEATURES)[-1]
    np.testing.assert_allclose(np.ravel(predictions_df.collect()), expected)

    model.stages[-1].export(spark, str(tmp_path))
    exported_model = PipelineModel(
        [IDENTITY_ENCODING, GBTRegressionModel.load(str(tmp_path))]
    )
    exported_predictions_df = (
        exported_model.transform(rows).orderBy("uid").select("prediction")
    )
    assert exported_predictions_df.collect() == predictions_df.collect()
    constant_model = PipelineModel([Encoding(), TreeEnsemble.constant(2.5)])
    assert constant_model.transform(rows).first().prediction == 2.5


def test_holdout_mae_matches_mllib_gbt(spark, rows, model):
    holdout_df = IDENTITY_ENCODING.transform(
        make_training_df(spark, *make_synthetic_data(600, seed=2))
    )
    # MLlib fits twice the residual, so stepSize=0.05 is equivalent to a learning rate of 0.1.
    mllib_learner = MLlibLearner(
        GBTRegressor, {"maxIter": 30, "maxDepth": 3, "stepSize": 0.05}
    )

    def compute_mae(regressor):
        return (
            regressor.transform(holdout_df)
            .selectExpr("avg(abs(label - prediction))")
            .first()[0]
        )

    assert compute_mae(model.stages[-1]) == pytest.approx(
        compute_mae(mllib_learner.fit(make_training_sets(rows))["set"])
    )
    assert (
        compute_mae(RANDOM_FOREST.fit(make_training_sets(rows))["set"])
        < 0.2 * LABELS.std()
    )


def test_staged_errors_match_predictions_and_rmse_never_increases(rows, trees):
    stages = boost(make_training_sets(rows), [FitSpec("set", LARGE_ENSEMBLE)])[
        "set", LARGE_ENSEMBLE
    ].stages
    actual = np.array([(stage.train_mae, stage.train_rmse) for stage in stages])
    errors = LABELS - staged_predictions(trees, FEATURES)
    np.testing.assert_allclose(
        actual.T, [np.abs(errors).mean(1), np.sqrt((errors**2).mean(1))]
    )
    assert (np.diff([LABELS.std(), *actual[:, 1]]) <= 0).all()
