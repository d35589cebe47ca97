"""Model targets: lifetime value (LTV) and customer acquisition cost (CAC)."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_sub,
    desc,
    explode,
    isnotnull,
    lag,
    lit,
    sequence,
    when,
)

from worthline.functions.aggregates import total
from worthline.functions.times import day_of, days, end_of_day
from worthline.operators.attribution import last_touches
from worthline.operators.joins import LookupTable, deduplicate_and_join
from worthline.operators.visitors import get_first_sessions, order_aggregates

LTV = "ltv_180"
CAC = "cac_source_30"
TARGETS = (LTV, CAC)
HORIZON_DAYS = 180
SPEND_DAYS = 30


def get_horizon_end(first_session: Column, horizon_days: int = HORIZON_DAYS) -> Column:
    """Return the exclusive end of the horizon, ``horizon_days + 1`` days after the first visit."""
    return first_session + days(horizon_days + 1)


def is_within_horizon(horizon_days: int = HORIZON_DAYS) -> Column:
    """Check whether an order was placed at most ``horizon_days`` whole days after the first visit.

    There is no lower bound: orders placed before the first logged visit are included.
    """
    return col("buy_ts") < get_horizon_end(col("first_session"), horizon_days)


def filter_orders_in_horizon(
    visits: DataFrame, orders: DataFrame, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Return the orders that count towards LTV, each with its buyer's ``first_session``."""
    return deduplicate_and_join(
        orders, get_first_sessions(visits), where=is_within_horizon(horizon_days)
    )


def compute_lifetime_values(
    visits: DataFrame, orders: DataFrame, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Compute the count and revenue of orders in the horizon for each visitor who has any."""
    return (
        filter_orders_in_horizon(visits, orders, horizon_days)
        .groupBy("uid")
        .agg(
            F.min("first_session").alias("first_session"),
            count("*").alias("n_orders"),
            F.sum("revenue").alias(LTV),
        )
    )


def compute_buyer_values(
    visitors: DataFrame, orders: DataFrame, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Compute all-time order totals and LTV for each visitor with an order.

    LTV is null if no order falls within the horizon. ``visitors`` must have one row per ``uid``,
    with its ``first_session``.
    """
    ltv = F.sum(when(is_within_horizon(horizon_days), col("revenue"))).alias(LTV)
    visitor_orders = deduplicate_and_join(
        orders, visitors.select("uid", "first_session")
    )
    return visitor_orders.groupBy("uid").agg(*order_aggregates(), ltv)


def compute_acquisition_costs(
    visits: DataFrame, orders: DataFrame, costs: DataFrame, spend_days: int = SPEND_DAYS
) -> DataFrame:
    """Compute each attributed buyer's last-touch source spend over ``spend_days`` from conversion.

    The spend is not divided among the source's buyers.
    """
    attributions = last_touches(visits, orders).select(
        "uid", "conversion_ts", "source_id"
    )
    return SpendWindows(costs, spend_days).price(
        attributions, "source_id", "conversion_ts"
    )


class SpendWindows:
    """Lookup of each source's spend over ``[start, start + spend_days)`` for any start time."""

    def __init__(self, costs: DataFrame, spend_days: int = SPEND_DAYS):
        intervals = compute_spend_intervals(costs, spend_days).toDF(
            "_source", "_day", "_after", "_until", "_spend"
        )
        in_interval = (col("_start") > col("_after")) & (col("_start") <= col("_until"))
        self._steps = LookupTable(intervals, ["_source", "_day"], in_interval)

    def price(self, df: DataFrame, source_col: str, start_col: str) -> DataFrame:
        """Add the acquisition cost, looked up by ``source_col`` and ``start_col``.

        The cost is 0 if the source has no spend in the window, and null if the source is null.
        """
        join_keys = {
            "_source": col(source_col),
            "_day": day_of(start_col),
            "_start": col(start_col),
        }
        spend = when(isnotnull(source_col), coalesce("_spend", lit(0.0)))
        return self._steps.attach(df.withColumns(join_keys)).select(
            *df.columns, spend.alias(CAC)
        )


def _explode_daily_spend(costs: DataFrame, max_days_ahead: int) -> DataFrame:
    """Explode each source's daily totals to one row per ``day``, 0 to ``max_days_ahead`` earlier."""
    return (
        costs.groupBy("source_id", day_of("dt").alias("cost_day"))
        .agg(count("*").alias("n_cost_rows"), F.sum("costs").alias("spend"))
        .withColumn("days_ahead", explode(sequence(lit(0), lit(max_days_ahead))))
        .withColumn("day", date_sub("cost_day", "days_ahead"))
    )


def compute_forward_spend(costs: DataFrame, spend_days: int = SPEND_DAYS) -> DataFrame:
    """Sum each source's costs over the ``spend_days`` window starting at midnight of each day."""
    return (
        _explode_daily_spend(costs, spend_days - 1)
        .groupBy("source_id", col("day").alias("window_start"))
        .agg(F.sum("n_cost_rows").alias("n_cost_rows"), F.sum("spend").alias("spend"))
    )


def compute_spend_intervals(
    costs: DataFrame, spend_days: int = SPEND_DAYS
) -> DataFrame:
    """Compute each source's ``spend`` for windows that start on ``day`` within ``(after, until]``.

    As the start time slides through a day, the sum changes only when a cost from that day leaves
    the window or a cost from the end day enters it; the days between stay included until midnight.
    Precomputing these intervals lets a buyer join to one row instead of a month of costs.
    """
    is_interior_day = col("days_ahead").between(1, spend_days - 1)
    interior_costs = _explode_daily_spend(costs, spend_days).select(
        "source_id",
        end_of_day("day").alias("until"),
        when(is_interior_day, col("spend")).alias("out"),
    )
    outgoing_costs = costs.select(
        "source_id", col("dt").alias("until"), col("costs").alias("out")
    )
    incoming_costs = costs.select(
        "source_id",
        (col("dt") - days(spend_days)).alias("until"),
        col("costs").alias("in"),
    )
    spend_deltas = (
        interior_costs.unionByName(outgoing_costs)
        .unionByName(incoming_costs, allowMissingColumns=True)
        .groupBy("source_id", day_of("until").alias("day"), "until")
        .agg(total("out").alias("out"), total("in").alias("in"))
    )
    window = Window.partitionBy("source_id", "day").orderBy("until")
    remaining_spend = F.sum("out").over(window.orderBy(desc("until")))
    added_spend = F.sum("in").over(window.rowsBetween(Window.unboundedPreceding, -1))
    return spend_deltas.select(
        "source_id",
        "day",
        coalesce(lag("until").over(window), end_of_day(date_sub("day", 1))).alias(
            "after"
        ),
        "until",
        (remaining_spend + coalesce(added_spend, lit(0.0))).alias("spend"),
    )
