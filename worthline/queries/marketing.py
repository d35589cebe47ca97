"""Attribution, spend and return on investment per marketing source."""

from pyspark.sql import DataFrame, SparkSession

from worthline.operators import attribution, channels, journeys, sketches, targets
from worthline.queries.inputs import load_typed_logs


def last_touch_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each buyer's first purchase to the last visit that started at or before it."""
    logs = load_typed_logs(spark, data_dir)
    return attribution.last_touches(logs.visits, logs.orders)


def order_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each purchase to the preceding visit."""
    logs = load_typed_logs(spark, data_dir)
    return attribution.attribute_orders(logs.visits, logs.orders)


def visitor_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each visitor's source under the three attribution rules, for reconciling reports."""
    logs = load_typed_logs(spark, data_dir)
    return attribution.visitor_sources(logs.visits, logs.orders)


def attribution_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare buyers and revenue per source under the three attribution rules."""
    logs = load_typed_logs(spark, data_dir)
    return attribution.compare_attribution_rules(logs.visits, logs.orders)


def journey_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return first purchases and their cost per source, using Markov attribution on visit paths."""
    return journeys.markov_attribution(*load_typed_logs(spark, data_dir))


def conversion_delay_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of days and visits to conversion per last-touch source."""
    logs = load_typed_logs(spark, data_dir)
    return attribution.conversion_delays(logs.visits, logs.orders)


def source_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return users, buyers, conversion rate, spend and spend per user for each source."""
    return channels.source_summary(*load_typed_logs(spark, data_dir))


def source_spend_next_30_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 30-day forward spend per source and day: the CAC of a conversion at 00:00 that day."""
    return targets.compute_forward_spend(load_typed_logs(spark, data_dir).costs)


def source_romi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute return on marketing investment per source: buyers' 180-day LTV versus total spend."""
    return channels.return_on_spend(*load_typed_logs(spark, data_dir))


def source_cohort_payback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the marketing spend payback period in days, per source and acquisition month."""
    return channels.payback_periods(*load_typed_logs(spark, data_dir))


def approx_source_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct visitors and buyers per source and month, with totals over both."""
    logs = load_typed_logs(spark, data_dir)
    return sketches.source_reach(logs.visits, logs.orders)


def approx_session_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate session length quantiles per source and month."""
    return sketches.session_length_quantiles(load_typed_logs(spark, data_dir).visits)
