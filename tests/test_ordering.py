from statistics import median

from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, ntile, row_number

from worthline.operators import ordering
from worthline.sources.tables import create_small_dataframe


def in_many_ranges(spark):
    """Return a session with AQE coalescing disabled so small range partitions stay separate."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


def test_positions_are_contiguous_across_range_partitions(spark):
    df = (
        in_many_ranges(spark)
        .range(5000)
        .selectExpr("id", "id < 100 AS g", "hash(id) % 7 AS v")
    )
    window = Window.partitionBy("g")
    numbered_df = ordering.with_position(df, [desc("v"), "id"], by=["g"])
    is_correct = (
        col("position") == row_number().over(window.orderBy(desc("v"), "id")) - 1
    ) & (col("n_total") == count("*").over(window))
    assert (
        numbered_df.withColumn("is_right", is_correct).filter("is_right").count()
        == 5000
    )


def test_tiles_match_ntile(spark):
    rows = [(n, position) for n in range(1, 24) for position in range(n)]
    position, n = col("position"), col("n")
    df = create_small_dataframe(spark, rows, "n bigint, position bigint").withColumn(
        "tile", ntile(5).over(Window.partitionBy("n").orderBy("position")) - 1
    )
    assert df.filter(ordering.tile_of(position, n, 5) != col("tile")).count() == 0
    tile_starts = df.groupBy("n", "tile").agg(F.min("position").alias("position"))
    assert (
        tile_starts.filter(ordering.tile_start(col("tile"), n, 5) != position).count()
        == 0
    )


VALUES = st.none() | st.sampled_from([0.0, -0.0, 1.0]) | st.floats(-1e9, 1e9)


@settings(max_examples=6, deadline=None, database=None, derandomize=True)
@given(st.lists(st.lists(VALUES, max_size=40), min_size=4, max_size=4))
@example([[1.0, 2.0, 10.0, 20.0], [5.0], [None], [3.0] * 30 + [4.0] * 30])
def test_medians_are_exact(spark, groups):
    rows = [(index, value) for index, values in enumerate(groups) for value in values]
    df = create_small_dataframe(in_many_ranges(spark), rows, "g int, v double")
    non_null_groups = (
        [value for value in values if value is not None] for values in groups
    )
    expected = {
        index: median(values) for index, values in enumerate(non_null_groups) if values
    }
    assert dict(ordering.exact_medians(df, ["g"], "v").collect()) == expected
