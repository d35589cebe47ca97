"""Attribute purchases to visits and their marketing sources."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    avg,
    col,
    count,
    count_if,
    isnotnull,
    lit,
    percentile,
    struct,
)

from worthline.functions.times import whole_days_between
from worthline.operators.joins import SkewedKeys, deduplicate_and_join, salted_join
from worthline.operators.ordering import range_partition
from worthline.operators.visitors import (
    get_conversions,
    first_logged_source_aggregate,
    latest_visit_aggregate,
    compute_order_totals,
    aggregate_visits,
)


def is_at_or_before_conversion() -> Column:
    """Return whether a visit starts at or before the visitor's first purchase."""
    return col("start_ts") <= col("conversion_ts")


def last_touches(visits: DataFrame, orders: DataFrame) -> DataFrame:
    """Return each buyer's conversion time and the last visit that started at or before it.

    Buyers without such a visit are excluded.
    """
    return (
        salted_join(
            visits.drop("end_ts"),
            get_conversions(orders),
            where=is_at_or_before_conversion(),
        )
        .groupBy("uid")
        .agg(
            F.min("conversion_ts").alias("conversion_ts"),
            latest_visit_aggregate().alias("touch"),
        )
        .select("uid", "conversion_ts", "touch.*")
        .withColumnRenamed("start_ts", "touch_ts")
    )


def attribute_orders(visits: DataFrame, orders: DataFrame) -> DataFrame:
    """Attribute each order to the last visit at or before it, and flag first purchases.

    Visits and orders are unioned into one timeline per visitor. A window forward-fills the latest
    visit and the earliest purchase, which avoids a many-to-many join of orders to visits.
    """
    touch = struct(col("start_ts").alias("touch_ts"), "source_id").alias("touch")
    touches = visits.select("uid", col("start_ts").alias("at"), touch)
    purchases = orders.select("uid", col("buy_ts").alias("at"), "buy_ts", "revenue")
    skewed_keys = SkewedKeys(visits.select("uid").union(orders.select("uid")))
    timelines, _ = skewed_keys.split(
        touches.unionByName(purchases.distinct(), allowMissingColumns=True)
    )
    timelines = timelines.withColumn("_block", lit(0))
    if skewed_keys:
        _, skewed_events = skewed_keys.split(
            touches.unionByName(purchases, allowMissingColumns=True)
        )
        timelines = timelines.unionByName(
            _split_skewed_timelines(skewed_events.distinct())
        )
    running_window = Window.partitionBy("uid", "_block").orderBy(asc_nulls_first("at"))
    return (
        timelines.withColumns(
            {
                "touch": F.max("touch").over(running_window),
                "is_first": col("buy_ts") == F.min("buy_ts").over(running_window),
            }
        )
        .filter(isnotnull("revenue"))
        .select("uid", "buy_ts", "revenue", "touch.*", "is_first")
    )


def _split_skewed_timelines(timelines: DataFrame) -> DataFrame:
    """Range-partition skewed timelines into equal-sized blocks to spread them across tasks.

    Each block starts with a seed row that has a null ``at`` and aggregates all preceding blocks.
    """
    events = range_partition(timelines, ["uid", "at", asc_nulls_first("revenue")])
    preceding_window = (
        Window.partitionBy("uid")
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    aggregates = {"touch": F.max("touch"), "buy_ts": F.min("buy_ts")}
    seed_rows = (
        events.groupBy("uid", "_block")
        .agg(*(expr.alias(name) for name, expr in aggregates.items()))
        .withColumns(
            {name: expr.over(preceding_window) for name, expr in aggregates.items()}
        )
    )
    return events.unionByName(seed_rows, allowMissingColumns=True)


def visitor_sources(visits: DataFrame, orders: DataFrame) -> DataFrame:
    """Return each visitor's source under three attribution rules.

    ``first_logged`` is used for source rates, ``last_touch`` for acquisition cost, and
    ``latest`` for the feature table's ``source_id``.
    """
    return _aggregate_sources(
        salted_join(visits.drop("end_ts"), get_conversions(orders), how="left")
    )


def _aggregate_sources(visits: DataFrame) -> DataFrame:
    return visits.groupBy("uid").agg(
        first_logged_source_aggregate().alias("first_logged"),
        latest_visit_aggregate(is_at_or_before_conversion())["source_id"].alias(
            "last_touch"
        ),
        latest_visit_aggregate()["source_id"].alias("latest"),
    )


def compare_attribution_rules(visits: DataFrame, orders: DataFrame) -> DataFrame:
    """Compute buyer counts and revenue per source under each rule of ``visitor_sources``."""
    revenues = compute_order_totals(orders).select("uid", "revenue_total")
    source_totals = (
        _aggregate_sources(salted_join(visits.drop("end_ts"), get_conversions(orders)))
        .join(revenues, "uid")
        .unpivot(revenues.columns, None, "rule", "source_id")
        .filter(isnotnull("source_id"))
        .groupBy("rule", "source_id")
        .agg(count("*").alias("n_buyers"), F.sum("revenue_total").alias("revenue"))
    )
    buyers_per_rule = F.sum("n_buyers").over(Window.partitionBy("rule"))
    return source_totals.withColumn("buyer_share", col("n_buyers") / buyers_per_rule)


def conversion_delays(visits: DataFrame, orders: DataFrame) -> DataFrame:
    """Summarise the days and visits to conversion for each last-touch source."""
    journeys = aggregate_visits(
        deduplicate_and_join(
            visits, get_conversions(orders), where=is_at_or_before_conversion()
        ),
        whole_days_between(F.min("start_ts"), F.min("conversion_ts")).alias("delay"),
        count("*").alias("n_visits"),
    )
    # An exact percentile keeps one counter per distinct value, here one per whole day of delay.
    quantiles = percentile("delay", [0.5, 0.9])
    return journeys.groupBy("source_id").agg(
        count("*").alias("n_buyers"),
        count_if(col("delay") == 0).alias("n_first_day"),
        avg("delay").alias("mean_days"),
        quantiles[0].alias("median_days"),
        quantiles[1].alias("p90_days"),
        avg("n_visits").alias("mean_visits"),
    )
