"""Customer reports: buyers, cohorts, lifetime value (LTV) and churn."""

from pyspark.sql import DataFrame, SparkSession

from worthline.operators import churn, cohorts, segments, sketches, targets, visitors
from worthline.operators.features import build_visitor_targets
from worthline.queries.inputs import load_typed_logs


def session_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each visitor's session statistics and latest channel, using only the visit log."""
    return visitors.compute_session_stats(load_typed_logs(spark, data_dir).visits)


def order_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return purchase totals per buyer, including buyers with no visits."""
    logs = load_typed_logs(spark, data_dir)
    return visitors.compute_order_stats(logs.visits, logs.orders)


def visits_of_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full visit history of visitors with at least one order."""
    logs = load_typed_logs(spark, data_dir)
    return visitors.filter_buyer_visits(logs.visits, logs.orders)


def cohort_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return size, conversion rate, mean 180-day LTV and mean CAC per monthly cohort."""
    return cohorts.cohort_summary(
        build_visitor_targets(*load_typed_logs(spark, data_dir))
    )


def cohort_ltv_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each monthly cohort's cumulative LTV by day over the 180-day horizon."""
    logs = load_typed_logs(spark, data_dir)
    return cohorts.cohort_value_curves(logs.visits, logs.orders)


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly cohort retention: the share that visits and the share that also buys."""
    logs = load_typed_logs(spark, data_dir)
    return cohorts.retention(logs.visits, logs.orders)


def churn_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return churn rate and churned visitors' historical revenue by latest source and device."""
    logs = load_typed_logs(spark, data_dir)
    return churn.churn_by_segment(logs.visits, logs.orders)


def monthly_churn_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a churn snapshot as of each month end."""
    return churn.monthly_snapshots(load_typed_logs(spark, data_dir).visits)


def conversion_by_weekday_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return conversion rate and mean 180-day LTV by weekday and hour of the first visit."""
    logs = load_typed_logs(spark, data_dir)
    return segments.conversion_by_weekday_hour(logs.visits, logs.orders)


def ltv_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer decile's share of total 180-day LTV."""
    logs = load_typed_logs(spark, data_dir)
    return segments.value_deciles(
        targets.compute_lifetime_values(logs.visits, logs.orders)
    )


def approx_active_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, trailing 30-day and cumulative active visitor counts."""
    return sketches.active_visitors(load_typed_logs(spark, data_dir).visits)
