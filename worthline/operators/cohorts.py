"""Monthly cohorts: visitors grouped by the month of their first visit."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    count_if,
    explode,
    greatest,
    lit,
    months_between,
    sequence,
    try_divide,
    when,
)

from worthline.functions.aggregates import total
from worthline.functions.times import month_of, whole_days_between
from worthline.operators.targets import CAC, HORIZON_DAYS, LTV, filter_orders_in_horizon
from worthline.operators.visitors import get_first_sessions


def cohort_summary(visitors: DataFrame) -> DataFrame:
    """Compute the size, conversion rate and mean LTV and CAC of each cohort.

    ``visitors`` has one row per visitor, with ``first_session``, ``n_orders`` and both targets.
    The means ignore nulls, and the conversion rate is null for a cohort without buyers.
    """
    n_buyers = count("n_orders")
    return visitors.groupBy(month_of("first_session").alias("cohort_month")).agg(
        count("*").alias("n_users"),
        n_buyers.alias("n_buyers"),
        when(n_buyers > 0, n_buyers / count("*")).alias("conversion_rate_cohort"),
        count(LTV).alias("n_ltv"),
        avg(LTV).alias("ltv_cohort_avg"),
        count(CAC).alias("n_cac"),
        avg(CAC).alias("cac_cohort_avg"),
    )


def cohort_value_curves(
    visits: DataFrame, orders: DataFrame, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Compute each cohort's cumulative buyers and revenue by age in days, up to the horizon."""
    cohort_month = month_of("first_session").alias("cohort_month")
    age_days = greatest(whole_days_between("first_session", "buy_ts"), lit(0)).cast(
        "int"
    )
    # Aggregating by day first limits each buyer's window partition to one row per horizon day.
    first_purchase_age = F.min("age_days").over(Window.partitionBy("uid"))
    daily_purchases = (
        filter_orders_in_horizon(visits, orders, horizon_days)
        .groupBy("uid", cohort_month, age_days.alias("age_days"))
        .agg(F.sum("revenue").alias("revenue"))
        .withColumn("n_buyers", (col("age_days") == first_purchase_age).cast("int"))
    )
    cohort_age_spine = (
        get_first_sessions(visits)
        .groupBy(cohort_month)
        .agg(count("*").alias("n_users"))
        .withColumn("age_days", explode(sequence(lit(0), lit(horizon_days))))
    )
    running_window = Window.partitionBy("cohort_month").orderBy("age_days")
    return (
        cohort_age_spine.unionByName(daily_purchases, allowMissingColumns=True)
        .groupBy("cohort_month", "age_days")
        .agg(*(total(name).alias(name) for name in ("n_users", "n_buyers", "revenue")))
        .withColumns(
            {name: F.sum(name).over(running_window) for name in ("n_buyers", "revenue")}
        )
        .withColumn("revenue_per_user", col("revenue") / col("n_users"))
        .withColumn("revenue_per_buyer", try_divide("revenue", "n_buyers"))
    )


def retention(visits: DataFrame, orders: DataFrame) -> DataFrame:
    """Compute monthly retention per cohort, counting active visitors and those who also buy."""
    visit_months = visits.select(
        "uid", month_of("start_ts").alias("month"), lit(True).alias("visit")
    )
    order_months = orders.select(
        "uid", month_of("buy_ts").alias("month"), lit(False).alias("visit")
    )
    active_visitors = (
        visit_months.unionByName(order_months)
        .groupBy("uid", "month")
        .agg(bool_or("visit").alias("visited"), bool_or(~col("visit")).alias("bought"))
        .filter("visited")
        .withColumn("cohort_month", F.min("month").over(Window.partitionBy("uid")))
    )
    month_offset = (
        months_between("month", "cohort_month").cast("int").alias("month_offset")
    )
    monthly_counts = active_visitors.groupBy("cohort_month", month_offset).agg(
        count("*").alias("n_active"), count_if("bought").alias("n_active_buyers")
    )
    # Every member is active in the cohort's first month, so the maximum count is the cohort size.
    n_users = F.max("n_active").over(Window.partitionBy("cohort_month"))
    return monthly_counts.select(
        "cohort_month",
        "month_offset",
        n_users.alias("n_users"),
        "n_active",
        "n_active_buyers",
        (col("n_active") / n_users).alias("retention"),
    )
