from collections import Counter

from tests.helpers import parse_ts
from worthline.ml import splits
from worthline.sources.tables import create_small_dataframe


def make_numbered_rows(spark, **sizes):
    rows = [
        (target, uid, parse_ts("2017-01-01"))
        for target, n in sizes.items()
        for uid in range(n)
    ]
    return create_small_dataframe(
        spark, rows, "target string, uid bigint, first_session timestamp_ntz"
    )


def test_cutoff_date_belongs_to_later_split_and_unlabelled_rows_are_dropped(spark):
    rows = [
        (1, parse_ts("2017-12-31 23:59:59.999999"), 0.0),
        (2, parse_ts("2018-01-01"), -1.0),
        (3, parse_ts("2018-04-01"), 1.0),
        (4, parse_ts("2018-07-01"), 1.0),
        (5, parse_ts("2017-01-01"), None),
        (6, None, 1.0),
    ]
    features = create_small_dataframe(
        spark, rows, "uid bigint, first_session timestamp_ntz, ltv_180 double"
    )
    labelled = splits.build_labelled_rows(features, ["ltv_180"])
    assert labelled.select("uid", "split", splits.Periods().is_holdout()).collect() == [
        (1, "train", False),
        (2, "validation", True),
        (3, "test", True),
        (4, "test", False),
    ]


def test_expanding_folds_grow_and_require_six_rows(spark):
    folds = splits.expanding_folds(
        make_numbered_rows(spark, enough=14, too_few=5)
    ).collect()
    sizes = Counter((row.target, row.role, row.fold) for row in folds)
    assert [sizes["enough", "fit", fold] for fold in range(5)] == [4, 6, 8, 10, 12]
    assert [sizes["enough", "score", fold] for fold in range(5)] == [2] * 5
    assert len(sizes) == 10


def test_contiguous_folds_assign_remainder_to_first_folds(spark):
    folds = (
        splits.contiguous_folds(make_numbered_rows(spark, only=14))
        .orderBy("uid")
        .collect()
    )
    assert [row.fold for row in folds] == [0, 0, 0, 1, 1, 1, 2, 2, 2, 3, 3, 3, 4, 4]


def test_sample_has_exact_size_and_is_uniform_and_partition_independent(spark):
    df = spark.range(10_000).toDF("uid")
    sample = splits.draw_sample(df).collect()
    assert len(set(sample)) == 500 and {row.n_population for row in sample} == {10_000}
    assert all(
        70 < count < 130
        for count in Counter(row.uid // 2000 for row in sample).values()
    )
    assert splits.draw_sample(df.repartition(3)).collect() == sample
    assert splits.draw_sample(df, seed=1).collect() != sample
    assert splits.draw_sample(df.limit(7)).count() == 7
