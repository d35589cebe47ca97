"""Per-visitor aggregates of the visit and order logs, and the features derived from them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    dayofmonth,
    hour,
    isnotnull,
    lit,
    min_by,
    month,
    quarter,
    stddev_samp,
    struct,
    try_divide,
    weekday,
    when,
)

from worthline.functions.times import is_weekend, minutes_between, whole_days_between
from worthline.operators.joins import deduplicate_log, deduplicate_and_join
from worthline.sources.schemas import BEHAVIOR_COLUMNS, CALENDAR_COLUMNS, LINE_NO

CHURN_DAYS = 30


def with_session_minutes(visits: DataFrame) -> DataFrame:
    """Add each visit's duration in ``minutes``, which is negative if it ends before it starts."""
    return visits.withColumn("minutes", minutes_between("start_ts", "end_ts"))


def session_aggregates() -> list[Column]:
    """Return aggregates for session count, first and last start, and duration statistics.

    The mean and sample standard deviation need ``minutes`` from ``with_session_minutes``.
    """
    return [
        count("*").alias("n_sessions"),
        F.min("start_ts").alias("first_session"),
        F.max("start_ts").alias("last_session"),
        avg("minutes").alias("avg_session_duration"),
        stddev_samp("minutes").alias("session_duration_std"),
    ]


def order_aggregates() -> list[Column]:
    """Return aggregates for order count, total and mean revenue, and first and last purchase."""
    return [
        count("*").alias("n_orders"),
        F.sum("revenue").alias("revenue_total"),
        avg("revenue").alias("avg_order_value"),
        F.min("buy_ts").alias("first_order"),
        F.max("buy_ts").alias("last_order"),
    ]


def latest_visit_aggregate(condition: Column | None = None) -> Column:
    """Aggregate to the start time, source and device of the latest visit matching ``condition``.

    Ties on start time are broken by highest source, then highest device.
    """
    visit = struct("start_ts", "source_id", "device")
    return F.max(visit if condition is None else when(condition, visit))


def first_logged_source_aggregate() -> Column:
    """Aggregate to the source of the first visit in file order, regardless of timestamp."""
    return min_by("source_id", LINE_NO).alias("first_logged_source")


def get_first_sessions(visits: DataFrame) -> DataFrame:
    """Return the earliest visit start per ``uid`` as ``first_session``."""
    return visits.groupBy("uid").agg(F.min("start_ts").alias("first_session"))


def get_conversions(orders: DataFrame) -> DataFrame:
    """Return the earliest purchase time per ``uid`` as ``conversion_ts``."""
    return orders.groupBy("uid").agg(F.min("buy_ts").alias("conversion_ts"))


def get_buyers(orders: DataFrame) -> DataFrame:
    """Return each buyer's ``uid`` and an ``is_buyer`` flag, null for non-buyers in a left join."""
    return orders.select("uid").distinct().withColumn("is_buyer", lit(True))


def aggregate_visits(visits: DataFrame, *aggregates: Column) -> DataFrame:
    """Compute ``aggregates`` per visitor, plus the latest visit's ``device`` and ``source_id``."""
    summary = visits.groupBy("uid").agg(
        *aggregates, latest_visit_aggregate().alias("latest")
    )
    return summary.select("*", "latest.device", "latest.source_id").drop("latest")


def compute_session_stats(visits: DataFrame) -> DataFrame:
    """Compute session statistics and the latest device and source for each visitor."""
    return aggregate_visits(
        with_session_minutes(deduplicate_log(visits)), *session_aggregates()
    )


def compute_order_totals(orders: DataFrame) -> DataFrame:
    """Compute order count, revenue, and first and last purchase for each buyer."""
    return deduplicate_log(orders).groupBy("uid").agg(*order_aggregates())


def compute_order_stats(visits: DataFrame, orders: DataFrame) -> DataFrame:
    """Return the result of ``compute_order_totals`` with a ``has_visit`` flag.

    Buyers without a visit do not appear in the feature table.
    """
    return (
        compute_order_totals(orders)
        .join(get_first_sessions(visits), "uid", "left")
        .withColumn("has_visit", isnotnull("first_session"))
        .drop("first_session")
    )


def filter_buyer_visits(visits: DataFrame, orders: DataFrame) -> DataFrame:
    """Return all visits by buyers, both before and after their orders."""
    return deduplicate_and_join(visits, get_buyers(orders), "left_semi")


def with_purchase_timing(visitors: DataFrame) -> DataFrame:
    """Add conversion delay and order frequency to session statistics joined with order totals."""
    order_span = whole_days_between("first_order", "last_order")
    return visitors.withColumns(
        {
            "conversion_delay_days": whole_days_between("first_session", "first_order"),
            "order_span_days": order_span,
            "orders_per_session": col("n_orders") / col("n_sessions"),
            "avg_days_between_orders": try_divide(order_span, col("n_orders") - 1),
        }
    )


def with_churn(
    visitors: DataFrame, as_of: Column, churn_days: int = CHURN_DAYS
) -> DataFrame:
    """Add whole days from ``last_session`` to ``as_of``, and flag churn beyond ``churn_days``."""
    inactive_days = whole_days_between("last_session", as_of)
    return visitors.withColumn("days_since_last_session", inactive_days).withColumn(
        "is_churned", col("days_since_last_session") > churn_days
    )


def get_latest_visit_ts(visits: DataFrame) -> Column:
    """Return the latest visit start as a scalar subquery.

    Recency is measured against this rather than the current date to keep reruns reproducible.
    """
    return visits.agg(F.max("start_ts")).scalar()


def with_calendar_features(visitors: DataFrame) -> DataFrame:
    """Add calendar features from ``first_session`` and ``first_order``; Monday is weekday 0."""
    return visitors.withColumns(
        {
            "session_month": month("first_session"),
            "session_day": dayofmonth("first_session"),
            "session_quarter": quarter("first_session"),
            "session_weekday": weekday("first_session"),
            "session_hour": hour("first_session"),
            "is_weekend_session": is_weekend("first_session"),
            "conversion_weekday": weekday("first_order"),
        }
    )


def build_behavioral_features(
    visits: DataFrame, orders: DataFrame, churn_days: int = CHURN_DAYS
) -> DataFrame:
    """Build session, order, recency and churn features for each visitor.

    Order features are null, not 0, for visitors without orders.
    """
    visitors = with_purchase_timing(
        compute_session_stats(visits).join(compute_order_totals(orders), "uid", "left")
    )
    return with_churn(visitors, get_latest_visit_ts(visits), churn_days).select(
        "uid", *BEHAVIOR_COLUMNS
    )


def build_temporal_features(visits: DataFrame, orders: DataFrame) -> DataFrame:
    """Build each visitor's first-visit calendar features and first-purchase weekday."""
    first_orders = get_conversions(orders).withColumnRenamed(
        "conversion_ts", "first_order"
    )
    visitors = get_first_sessions(visits).join(first_orders, "uid", "left")
    return with_calendar_features(visitors).select("uid", *CALENDAR_COLUMNS)
