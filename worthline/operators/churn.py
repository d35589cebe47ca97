"""Churn metrics. A visitor churns after more than ``churn_days`` whole days of inactivity."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    count_if,
    explode,
    isnull,
    lag,
    lead,
    lit,
    sequence,
)

from worthline.functions.aggregates import total
from worthline.functions.times import month_of, whole_days_between
from worthline.operators.joins import LookupTable
from worthline.operators.visitors import (
    CHURN_DAYS,
    get_latest_visit_ts,
    compute_order_totals,
    aggregate_visits,
    with_churn,
)

SHORTEST_MONTH_DAYS = 28


def churn_by_segment(
    visits: DataFrame, orders: DataFrame, churn_days: int = CHURN_DAYS
) -> DataFrame:
    """Compute churn rate and churned visitors' historical revenue by latest source and device."""
    latest_visits = aggregate_visits(visits, F.max("start_ts").alias("last_session"))
    return (
        with_churn(latest_visits, get_latest_visit_ts(visits), churn_days)
        .join(compute_order_totals(orders), "uid", "left")
        .groupBy("source_id", "device")
        .agg(
            count("*").alias("n_users"),
            count_if("is_churned").alias("n_churned"),
            (count_if("is_churned") / count("*")).alias("churn_rate"),
            total("revenue_total", col("is_churned")).alias("churned_revenue"),
        )
    )


def monthly_snapshots(visits: DataFrame, churn_days: int = CHURN_DAYS) -> DataFrame:
    """Compute churn as of the last visit of each month. Duplicate visits do not affect the result.

    The churned count is cumulative visitors minus active visitors. A visit keeps its visitor active
    for a few snapshots at most, which avoids a cross join of visitors and months.
    """
    lookahead_months = math.ceil((churn_days + 1) / SHORTEST_MONTH_DAYS)
    visitor_window = Window.partitionBy("uid").orderBy("month")
    visitor_snapshots = (
        visits.groupBy("uid", month_of("start_ts").alias("month"))
        .agg(F.max("start_ts").alias("last_visit"))
        .withColumn("is_first", lag("month").over(visitor_window).isNull())
        .withColumn("next_month", lead("month").over(visitor_window))
        .withColumn("months_on", explode(sequence(lit(0), lit(lookahead_months))))
        .withColumn("snapshot_month", add_months("month", "months_on"))
        .filter(isnull("next_month") | (col("snapshot_month") < col("next_month")))
    )
    month_ends = visits.groupBy(month_of("start_ts").alias("snapshot_month")).agg(
        F.max("start_ts").alias("as_of")
    )
    monthly_counts = (
        LookupTable(month_ends, ["snapshot_month"])
        .attach(visitor_snapshots, "inner")
        .groupBy("snapshot_month", "as_of")
        .agg(
            count_if(col("is_first") & (col("months_on") == 0)).alias("n_new"),
            count_if(whole_days_between("last_visit", "as_of") <= churn_days).alias(
                "n_active"
            ),
        )
    )
    # An unpartitioned window is safe here because there is only one row per month.
    n_users = F.sum("n_new").over(Window.orderBy("snapshot_month"))
    n_churned = n_users - col("n_active")
    return monthly_counts.select(
        "snapshot_month",
        "as_of",
        n_users.alias("n_users"),
        "n_new",
        n_churned.alias("n_churned"),
        (n_churned / n_users).alias("churn_rate"),
    )
