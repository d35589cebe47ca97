"""Traffic metrics estimated from small mergeable sketches instead of exact distinct counts."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_format,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    unix_date,
    when,
    xxhash64,
)

from worthline.functions.times import day_of, minutes_between, month_of
from worthline.operators.cleaning import deduplicate_rows
from worthline.operators.visitors import get_buyers

# 2**14 registers: at most 16 KB per sketch and a standard error of 0.8%.
HLL_LG_CONFIG_K = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def _visitor_sketch(condition: Column | None = None) -> Column:
    # Hash first so that the sketch accepts IDs of any type.
    uid_hash = xxhash64("uid")
    return hll_sketch_agg(
        uid_hash if condition is None else when(condition, uid_hash), HLL_LG_CONFIG_K
    )


def active_visitors(visits: DataFrame) -> DataFrame:
    """Estimate daily, rolling 30-day and cumulative distinct visitors for each day."""
    daily_sketches = visits.groupBy(day_of("start_ts").alias("visit_day")).agg(
        _visitor_sketch().alias("sketch")
    )
    # Unpartitioned windows are safe here: there is only one row per calendar day.
    day_window = Window.orderBy(unix_date("visit_day"))
    merged = hll_union_agg("sketch")
    return daily_sketches.select(
        "visit_day",
        hll_sketch_estimate("sketch").alias("active_day"),
        hll_sketch_estimate(merged.over(day_window.rangeBetween(-29, 0))).alias(
            "active_30_days"
        ),
        hll_sketch_estimate(merged.over(day_window)).alias("seen_so_far"),
    )


def source_reach(visits: DataFrame, orders: DataFrame) -> DataFrame:
    """Estimate distinct visitors and buyers per source and month, with totals labeled ``all``."""
    # Deduplicate by visitor, source and month so that high-volume visitors cannot skew the join.
    monthly_visitors = visits.select(
        "uid", "source_id", month_of("start_ts").alias("month")
    ).distinct()
    sketches = (
        monthly_visitors.join(get_buyers(orders), "uid", "left")
        .groupBy("source_id", "month")
        .agg(
            _visitor_sketch().alias("visitors"),
            _visitor_sketch(col("is_buyer")).alias("buyers"),
        )
    )
    totals = sketches.cube("source_id", "month").agg(
        hll_sketch_estimate(hll_union_agg("visitors")).alias("approx_visitors"),
        hll_sketch_estimate(hll_union_agg("buyers")).alias("approx_buyers"),
    )
    return totals.select(
        coalesce(col("source_id").cast("string"), lit("all")).alias("source"),
        coalesce(date_format("month", "yyyy-MM"), lit("all")).alias("period"),
        "approx_visitors",
        "approx_buyers",
    )


def session_length_quantiles(visits: DataFrame) -> DataFrame:
    """Compute session count and approximate p50/p90/p99 length in minutes per source and month."""
    minutes = minutes_between("start_ts", "end_ts")
    quantiles = percentile_approx(minutes, [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    sessions = deduplicate_rows(visits)
    return sessions.groupBy("source_id", month_of("start_ts").alias("visit_month")).agg(
        count("*").alias("n_sessions"),
        *(
            quantiles[index].alias(name)
            for index, name in enumerate(("p50", "p90", "p99"))
        ),
    )
