"""Spend, conversion and return metrics for each marketing source."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    try_divide,
    when,
)

from worthline.functions.aggregates import total
from worthline.functions.times import month_of, whole_days_between
from worthline.operators.attribution import last_touches
from worthline.operators.joins import LookupTable, deduplicate_and_join
from worthline.operators.targets import HORIZON_DAYS, LTV, compute_lifetime_values
from worthline.operators.visitors import (
    get_buyers,
    first_logged_source_aggregate,
    aggregate_visits,
)
from worthline.sources.schemas import CHANNEL_COLUMNS
from worthline.sources.storage import pin


def spend_by_source(costs: DataFrame) -> DataFrame:
    """Return the all-time ``spend`` for each ``source_id``."""
    return costs.groupBy("source_id").agg(F.sum("costs").alias("spend"))


def source_rates(visitors: DataFrame, costs: DataFrame) -> DataFrame:
    """Compute users, buyers, conversion rate and spend per user for sources with users or costs.

    ``visitors`` has one row per visitor, with ``first_logged_source`` and ``is_buyer``.
    """
    user_counts = visitors.groupBy(col("first_logged_source").alias("source_id")).agg(
        count("*").alias("n_users"), count_if("is_buyer").alias("n_buyers")
    )
    return user_counts.join(spend_by_source(costs), "source_id", "full").select(
        "source_id",
        "n_users",
        "n_buyers",
        (col("n_buyers") / col("n_users")).alias("source_conversion_rate"),
        "spend",
        (col("spend") / col("n_users")).alias("avg_cost_per_user"),
    )


def source_rate_lookup(visitors: DataFrame, costs: DataFrame) -> LookupTable:
    """Build a lookup table of conversion rate and spend per user, keyed by ``source_id``."""
    return LookupTable(
        source_rates(visitors, costs).drop("n_users", "n_buyers", "spend"),
        ["source_id"],
    )


def build_marketing_features(
    visits: DataFrame, orders: DataFrame, costs: DataFrame
) -> DataFrame:
    """Return each visitor's latest device and source, with that source's rates.

    The rates are null if the source is not the first logged source of any visitor.
    """
    channels = aggregate_visits(visits, first_logged_source_aggregate())
    visitors = pin(channels.join(get_buyers(orders), "uid", "left"))
    return (
        source_rate_lookup(visitors, costs)
        .attach(visitors)
        .select("uid", *CHANNEL_COLUMNS)
    )


def source_summary(visits: DataFrame, orders: DataFrame, costs: DataFrame) -> DataFrame:
    """Return ``source_rates`` for every source with a visit or a cost, even if it has no users."""
    visitors = (
        visits.groupBy("uid")
        .agg(first_logged_source_aggregate())
        .join(get_buyers(orders), "uid", "left")
    )
    return (
        source_rates(visitors, costs)
        .join(visits.select("source_id").distinct(), "source_id", "full")
        .fillna(0, ["n_users", "n_buyers"])
    )


def return_on_spend(
    visits: DataFrame,
    orders: DataFrame,
    costs: DataFrame,
    horizon_days: int = HORIZON_DAYS,
) -> DataFrame:
    """Compute each source's ROMI from its last-touch buyers' lifetime value and its total spend."""
    lifetime_values = compute_lifetime_values(visits, orders, horizon_days).select(
        "uid", LTV
    )
    attributed_totals = (
        last_touches(visits, orders)
        .join(lifetime_values, "uid", "left")
        .groupBy("source_id")
        .agg(count("*").alias("n_buyers"), total(LTV).alias("ltv_total"))
    )
    sources = attributed_totals.join(
        spend_by_source(costs), "source_id", "full"
    ).withColumns({name: coalesce(name, lit(0)) for name in ("n_buyers", "ltv_total")})
    return sources.withColumns(
        {
            "cost_per_buyer": try_divide("spend", "n_buyers"),
            "romi": try_divide(col("ltv_total") - col("spend"), "spend"),
        }
    )


def payback_periods(
    visits: DataFrame, orders: DataFrame, costs: DataFrame
) -> DataFrame:
    """Compute the days until cumulative revenue covers spend, per source and conversion month.

    Days are counted from each buyer's conversion. ``payback_days`` is null if revenue never
    covers that month's spend.
    """
    group_keys = ["source_id", "conversion_month"]
    touches = last_touches(visits, orders).select("uid", "conversion_ts", "source_id")
    revenue_by_age = (
        deduplicate_and_join(orders, touches)
        .groupBy(
            "source_id",
            month_of("conversion_ts").alias("conversion_month"),
            whole_days_between("conversion_ts", "buy_ts").alias("age"),
        )
        .agg(count_distinct("uid").alias("n_buyers"), F.sum("revenue").alias("revenue"))
    )
    monthly_spend = costs.groupBy(
        "source_id", month_of("dt").alias("conversion_month")
    ).agg(F.sum("costs").alias("spend"))
    is_paid_back = F.round("earned", 2) >= F.round("spend", 2)
    return (
        revenue_by_age.withColumn(
            "earned",
            F.sum("revenue").over(Window.partitionBy(group_keys).orderBy("age")),
        )
        .join(monthly_spend, group_keys, "left")
        .withColumn("spend", coalesce("spend", lit(0.0)))
        .groupBy(group_keys)
        .agg(
            total("n_buyers", col("age") == 0).alias("n_buyers"),
            F.sum("revenue").alias("revenue"),
            F.max("spend").alias("spend"),
            F.min(when(is_paid_back, col("age"))).alias("payback_days"),
        )
    )
