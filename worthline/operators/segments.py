"""Conversion and lifetime value by customer segment."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    desc,
    explode,
    greatest,
    least,
    sequence,
    try_divide,
)

from worthline.operators.ordering import tile_of, tile_start, with_position
from worthline.operators.targets import LTV, compute_buyer_values
from worthline.operators.visitors import get_first_sessions, with_calendar_features

N_DECILES = 10


def conversion_by_weekday_hour(visits: DataFrame, orders: DataFrame) -> DataFrame:
    """Compute conversion rate and mean lifetime value by weekday and hour of the first visit."""
    visitors = get_first_sessions(visits)
    visitors = visitors.join(compute_buyer_values(visitors, orders), "uid", "left")
    return (
        with_calendar_features(visitors)
        .groupBy("session_weekday", "session_hour")
        .agg(
            count("*").alias("n_users"),
            count("n_orders").alias("n_buyers"),
            (count("n_orders") / count("*")).alias("conversion_rate"),
            avg(LTV).alias("mean_ltv"),
        )
    )


def value_deciles(lifetime_values: DataFrame) -> DataFrame:
    """Summarize customers by decile of descending lifetime value, rounded to the cent.

    Only distinct values are ranked. Customers tied across a decile boundary are split between
    the deciles in a way that preserves the decile sizes.
    """
    value_counts = lifetime_values.groupBy(F.round(LTV, 2).alias("value")).count()
    start = col("position")
    n_total = col("n_total")
    tile = col("tile")
    end = start + col("count")
    tiles = sequence(
        tile_of(start, n_total, N_DECILES), tile_of(end - 1, n_total, N_DECILES)
    )
    n_in_tile = least(end, tile_start(tile + 1, n_total, N_DECILES)) - greatest(
        start, tile_start(tile, n_total, N_DECILES)
    )
    deciles = (
        with_position(value_counts, [desc("value")], weight="count")
        .withColumn("tile", explode(tiles))
        .groupBy((tile + 1).alias("decile"))
        .agg(
            F.sum(n_in_tile).alias("n_users"),
            F.min("value").alias("min_ltv"),
            F.max("value").alias("max_ltv"),
            F.round(F.sum(n_in_tile * col("value")), 2).alias("total_ltv"),
        )
    )
    # Unpartitioned windows are safe here: both run over only the ten result rows.
    cumulative_ltv = F.sum("total_ltv").over(Window.orderBy("decile"))
    overall_ltv = F.sum("total_ltv").over(Window.partitionBy())
    return deciles.withColumn(
        "cumulative_share",
        try_divide(F.round(cumulative_ltv, 2), F.round(overall_ltv, 2)),
    )
