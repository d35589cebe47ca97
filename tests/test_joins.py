import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from tests.helpers import assert_same_rows
from worthline.operators import joins
from worthline.operators.cleaning import deduplicate_rows
from worthline.sources.tables import create_small_dataframe


@pytest.fixture(scope="module")
def log(spark):
    keys = [1] * 60 + [None] * 30 + [2, 2, 3, 4]
    rows = [(line_no, key, line_no // 2) for line_no, key in enumerate(keys)]
    return create_small_dataframe(spark, rows, "line_no bigint, uid bigint, x int")


@pytest.fixture(scope="module")
def limits(spark):
    return create_small_dataframe(
        spark, [(1, 10), (2, 99), (5, 0), (None, 99)], "uid bigint, highest int"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(as_if_huge, log, limits, how):
    condition = col("x") <= col("highest")

    def join_without_salting(df):
        lookup_df = limits.withColumnRenamed("uid", "other")
        return df.join(lookup_df, (col("uid") == col("other")) & condition, how).drop(
            "other"
        )

    expected = join_without_salting(log).collect()
    assert_same_rows(
        joins.salted_join(log, limits, how=how, where=condition).collect(), expected
    )
    assert_same_rows(
        joins.LookupTable(limits, ["uid"], condition).attach(log, how).collect(),
        expected,
    )
    deduplicated_df = joins.deduplicate_and_join(log, limits, how, condition)
    assert_same_rows(
        deduplicated_df.collect(), join_without_salting(deduplicate_rows(log)).collect()
    )


def test_salts_only_skewed_keys(spark):
    uid = when(col("id") < 500_000, -1).otherwise(col("id"))
    df = spark.range(1_500_000).withColumn("uid", uid)
    skewed_keys = joins.SkewedKeys(df)
    bucket_sizes_df = (
        skewed_keys.deal(df, ["id"]).groupBy(skewed_keys.salted_keys).count()
    )
    assert bucket_sizes_df.agg(F.max("count")).first()[0] < 1.5 * joins.ROWS_PER_SLICE
    assert (
        skewed_keys.copy(
            create_small_dataframe(spark, [(700_000,)], "uid bigint")
        ).count()
        == 1
    )


def test_deduplication_and_grouping_share_one_shuffle_without_skew(log, capsys):
    assert not joins.SkewedKeys(log)
    joins.deduplicate_log(log).groupBy("uid").count().explain()
    assert capsys.readouterr().out.count("Exchange") == 1
