import numpy as np
import pytest
from pyspark.ml.linalg import SparseVector

from tests import plain_models
from tests.helpers import collect_by_key
from worthline.ml import encoding
from worthline.ml.encoding import fit_encodings
from worthline.ml.linear import LinearModel
from worthline.ml.sparse import as_dense
from worthline.operators import joins
from worthline.sources.tables import create_small_dataframe

SCHEMA = (
    "g string, x double, same double, empty bigint, flag boolean, kind string, day date"
)
INPUTS = ["kind", "x", "same", "empty", "flag", "day"]
QUOTED = "it's \\ `a`"


@pytest.fixture(scope="module")
def train(spark):
    rows = [
        ("a", 1.0, 0.1, None, True, "z"),
        ("a", 2.0, 0.1, None, True, "z"),
        ("a", 10.0, None, None, False, QUOTED),
        ("a", 20.0, 0.1, None, None, QUOTED),
        ("a", float("nan"), 0.1, None, True, None),
        ("b", 7.0, 0.1, 3, None, None),
    ]
    return create_small_dataframe(spark, rows, SCHEMA)


@pytest.fixture(scope="module")
def encodings(train):
    return fit_encodings(train, "g", INPUTS)


def test_each_group_encodes_only_observed_columns_and_categories(encodings):
    assert encodings["a"].slot_names() == [
        "num__x",
        "num__same",
        f"cat__kind_{QUOTED}",
        "cat__kind_z",
        "cat__flag_False",
        "cat__flag_True",
    ]
    assert encodings["b"].slot_names() == ["num__x", "num__same", "num__empty"]


def test_imputes_nulls_and_encodes_unseen_categories_as_zeros(spark, encodings):
    df = create_small_dataframe(
        spark, [("n", None, None), ("u", 20.0, 2.1, 5, False, "Z")], SCHEMA
    )
    reordered_df = df.select(df.columns[::-1])
    encoded = dict(
        encodings["a"].transform(reordered_df).select("g", as_dense()).collect()
    )
    imputed = np.array([1, 2, 10, 20, 6])
    assert encoded["n"] == pytest.approx(
        [(6 - imputed.mean()) / imputed.std(), 0, 1, 0, 0, 1]
    )
    assert encoded["u"] == pytest.approx(
        [(20 - imputed.mean()) / imputed.std(), 2, 0, 0, 1, 0]
    )


def test_numeric_stats_supports_approximate_medians(train):
    stats = collect_by_key(
        encoding.numeric_stats(train, "g", INPUTS, exact=False), "g", "input_name"
    )
    assert stats["a", "x"].median in (2, 10)


def test_encodes_and_scores_high_cardinality_feature(spark):
    categories = [f"{i:04}" for i in range(1000)]
    df = spark.range(1001).selectExpr("id", "lpad(id, 4, '0') AS kind")
    encoded_df = encoding.Encoding(
        categorical=[["kind", "0000", categories]]
    ).transform(df)
    model = LinearModel(intercept=0.0, weights=[i + 1.0 for i in range(1000)])
    predictions = dict(model.transform(encoded_df).select("id", "prediction").collect())
    assert predictions == {i: (i + 1) % 1001 for i in range(1001)}
    assert encoded_df.filter("id = 7").first().feature_vector == SparseVector(
        1000, {7: 1.0}
    )


@pytest.mark.parametrize("max_bytes", [0, joins.MAX_BROADCAST_BYTES])
def test_high_cardinality_lookup_table_is_joined_and_broadcast_only_if_small(
    spark, monkeypatch, max_bytes
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", max_bytes)
    all_categories = [f"{i:06}" for i in range(30_000)]
    encodings = {
        group: encoding.Encoding(
            categorical=[
                ["kind", all_categories[4], categories],
                ["flag", "x", ["w", "x"]],
            ]
        )
        for group, categories in (
            ("all", all_categories),
            ("even", all_categories[::2]),
        )
    }
    kinds = "000000", "000007", "029998", "unseen", None
    rows = [(group, kind, "x") for group in encodings for kind in kinds]
    df = create_small_dataframe(spark, rows, "part string, kind string, flag string")
    encoded_df = encoding.encode_by_group(df, "part", encodings)
    assert encoded_df.columns == [*df.columns, "features", "feature_vector"]
    actual = collect_by_key(encoded_df, "part", "kind")
    indices_by_group = {
        group: [actual[group, kind].features.indices for kind in kinds]
        for group in encodings
    }
    assert indices_by_group == {
        "all": [[0, 30_001], [7, 30_001], [29_998, 30_001], [30_001], [4, 30_001]],
        "even": [[0, 15_001], [15_001], [14_999, 15_001], [15_001], [2, 15_001]],
    }
    plan = encoded_df._jdf.queryExecution().analyzed().toString()
    assert "012345" not in plan and ("strategy=broadcast" in plan) == (max_bytes > 0)


def test_design_matrix_matches_reference_encoding(design, labelled):
    encoded = collect_by_key(
        design.encoded.withColumn("features", as_dense()), "target", "uid"
    )
    for target, pdf in labelled.items():
        expected = plain_models.encode(pdf[pdf.split == "train"], pdf, design.inputs)
        actual = [encoded[target, uid].features for uid in pdf.uid]
        np.testing.assert_allclose(actual, expected, rtol=1e-9, atol=1e-9)
        assert (
            design.slot_names().filter(f"target = '{target}'").count()
            == expected.shape[1]
        )


def test_approximate_medians_are_within_rank_tolerance(design, labelled):
    estimates = encoding.approx_medians(design.train, "target", design.inputs).collect()
    assert len(estimates) == 40
    for target, name, n_values, estimate in estimates:
        values = labelled[target].query("split == 'train'")[name].dropna()
        assert n_values == len(values)
        assert (
            max((values < estimate).sum(), (values > estimate).sum())
            <= 0.501 * n_values + 1
        )


def test_low_dimensional_rows_are_vectorized_without_string_conversion(spark):
    small_encoding = encoding.Encoding(
        numeric=[["x", 0.0, 0.0, 2.0]], categorical=[["k", "a", ["a", "b"]]]
    )
    df = create_small_dataframe(
        spark, [(1.0, "b"), (4.0, "unseen")], "x double, k string"
    )
    vectors = [row.feature_vector for row in small_encoding.transform(df).collect()]
    assert [vector.values.tolist() for vector in vectors] == [[0.5, 0, 1], [2, 0, 0]]
