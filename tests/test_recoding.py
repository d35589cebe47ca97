import numpy as np
import pytest
from pyspark.sql.functions import explode, expr

from worthline.ml.encoding import encode_by_group, fit_encodings
from worthline.ml.learners import RIDGE
from worthline.ml.recoding import count_and_mean, cross_products_per_set
from worthline.ml.training_sets import TrainingSets


def test_single_pass_fit_matches_fit_on_rows_exploded_per_set(spark):
    df = spark.range(150).selectExpr(
        "id AS uid",
        "string(id div 50) AS name",
        "if(id % 7 = 0, double('NaN'), 1000 + id * sin(id)) AS x",
        "if(id < 60, null, id % 4) AS late",
        "if(id < 100, 5, id % 3) AS level",
        "if(id % 5 = 0, null, string(id % (2 + id div 40))) AS kind",
        "if(id < 50, null, id % 3 = 0) AS flag",
        "id + 9 * cos(id) AS label",
    )
    feature_cols = df.columns[2:-1]
    sets_by_group = {"0": ["0", "1", "2"], "1": ["1", "2"], "2": ["2"]}
    set_names = expr("sequence(int(name), 2)").cast("array<string>")
    exploded_df = df.withColumn("name", explode(set_names))
    expected_encodings = fit_encodings(exploded_df, "name", feature_cols)
    sets = TrainingSets(
        encode_by_group(exploded_df, "name", expected_encodings), "name"
    )

    encodings = fit_encodings(df, "name", feature_cols, teaches=sets_by_group)
    products = cross_products_per_set(df, "name", sets_by_group, encodings)
    for name, model in RIDGE.fit(sets).items():
        assert count_and_mean(products[name]) == pytest.approx(sets.summaries[name][:2])
        actual = RIDGE.solve(products[name]).coefficients(encodings[name].slot_names())
        expected = model.coefficients(expected_encodings[name].slot_names())
        assert list(actual) == list(expected)
        np.testing.assert_allclose(
            list(actual.values()), list(expected.values()), atol=1e-9
        )
