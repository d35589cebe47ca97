"""Per-visitor features and targets, by feature group and as a single table."""

from pyspark.sql import DataFrame, SparkSession

from worthline.operators import channels, features, targets, visitors
from worthline.operators.early_features import build_early_features
from worthline.queries.inputs import build_and_load_features, load_typed_logs


def feature_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the 33-column feature table and read it back."""
    return build_and_load_features(spark, data_dir)


def behavioral_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return session and order stats, conversion delay, purchase frequency, recency and churn."""
    logs = load_typed_logs(spark, data_dir)
    return visitors.build_behavioral_features(logs.visits, logs.orders)


def temporal_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return calendar features of the first visit and the weekday of the first purchase."""
    logs = load_typed_logs(spark, data_dir)
    return visitors.build_temporal_features(logs.visits, logs.orders)


def marketing_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return latest device and source, with that source's conversion rate and spend per user."""
    return channels.build_marketing_features(*load_typed_logs(spark, data_dir))


def ltv_180(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each visitor's revenue up to 180 whole days after the first visit."""
    logs = load_typed_logs(spark, data_dir)
    return targets.compute_lifetime_values(logs.visits, logs.orders).select(
        "uid", targets.LTV
    )


def cac_source_30(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the spend of each buyer's last-touch source in the 30 days from the first purchase."""
    logs = load_typed_logs(spark, data_dir)
    return targets.compute_acquisition_costs(*logs).select("uid", targets.CAC)


def cohort_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly cohort target means and conversion rate for each customer with an LTV."""
    return features.build_cohort_features(*load_typed_logs(spark, data_dir))


def early_ltv_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each visitor's features as of one week after the first visit, with the LTV label."""
    return build_early_features(*load_typed_logs(spark, data_dir))
