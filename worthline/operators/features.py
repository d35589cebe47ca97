"""Build the feature table: behaviour, calendar, channel and cohort columns, plus LTV and CAC.

There are two steps. ``build_visitor_profiles``, the expensive one, computes what depends only on a
visitor's own rows. ``features_from_profiles`` adds the features that depend on other visitors and
on costs. An incremental refresh gets its profiles from ``running_profiles`` instead.
"""

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import isnotnull

from worthline.concurrency import run_all
from worthline.functions.times import month_of
from worthline.operators.attribution import is_at_or_before_conversion
from worthline.operators.channels import source_rate_lookup
from worthline.operators.cohorts import cohort_summary
from worthline.operators.joins import LookupTable, deduplicate_and_join
from worthline.operators.targets import (
    CAC,
    HORIZON_DAYS,
    LTV,
    SPEND_DAYS,
    SpendWindows,
    compute_acquisition_costs,
    compute_buyer_values,
)
from worthline.operators.visitors import (
    CHURN_DAYS,
    get_conversions,
    first_logged_source_aggregate,
    get_first_sessions,
    latest_visit_aggregate,
    session_aggregates,
    aggregate_visits,
    with_calendar_features,
    with_churn,
    with_session_minutes,
    with_purchase_timing,
)
from worthline.sources.schemas import COHORT_COLUMNS, FEATURE_COLUMNS
from worthline.sources.storage import pin


class Spans(NamedTuple):
    """Window lengths, in days, for lifetime value, acquisition cost and churn."""

    horizon_days: int = HORIZON_DAYS
    spend_days: int = SPEND_DAYS
    churn_days: int = CHURN_DAYS


def build_visitor_profiles(
    visits: DataFrame, orders: DataFrame, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Compute each visitor's session statistics, order totals, lifetime value and sources.

    ``first_logged_source`` comes from the first visit in the file, ``touch_source`` from the
    last visit at or before the first purchase, and ``source_id`` from the latest visit.
    """
    session_stats = aggregate_visits(
        with_session_minutes(
            deduplicate_and_join(visits, get_conversions(orders), "left")
        ),
        *session_aggregates(),
        first_logged_source_aggregate(),
        latest_visit_aggregate(is_at_or_before_conversion())["source_id"].alias(
            "touch_source"
        ),
    )
    materialized_stats = pin(session_stats)
    return materialized_stats.join(
        compute_buyer_values(materialized_stats, orders, horizon_days), "uid", "left"
    )


def build_visitor_targets(
    visits: DataFrame, orders: DataFrame, costs: DataFrame, windows: Spans = Spans()
) -> DataFrame:
    """Compute each visitor's ``first_session``, ``n_orders``, LTV and CAC, but no other features."""
    visitors = get_first_sessions(visits)
    buyer_values = compute_buyer_values(visitors, orders, windows.horizon_days).select(
        "uid", "n_orders", LTV
    )
    acquisition_costs = compute_acquisition_costs(
        visits, orders, costs, windows.spend_days
    ).select("uid", CAC)
    return visitors.join(buyer_values, "uid", "left").join(
        acquisition_costs, "uid", "left"
    )


def _build_cohort_lookup(visitors: DataFrame) -> LookupTable:
    """Build a lookup of metrics by ``cohort_month`` that only matches visitors with an LTV."""
    cohorts = cohort_summary(visitors).select("cohort_month", *COHORT_COLUMNS)
    return LookupTable(cohorts, ["cohort_month"], isnotnull(LTV))


def build_cohort_features(
    visits: DataFrame, orders: DataFrame, costs: DataFrame, windows: Spans = Spans()
) -> DataFrame:
    """Return the cohort's mean targets and conversion rate for each visitor with an LTV."""
    visitors = pin(build_visitor_targets(visits, orders, costs, windows))
    visitors_with_ltv = visitors.filter(isnotnull(LTV)).withColumn(
        "cohort_month", month_of("first_session")
    )
    return (
        _build_cohort_lookup(visitors)
        .attach(visitors_with_ltv)
        .select("uid", *COHORT_COLUMNS)
    )


def features_from_profiles(
    profiles: DataFrame,
    costs: DataFrame,
    spend: SpendWindows,
    churn_days: int = CHURN_DAYS,
) -> DataFrame:
    """Add the remaining feature columns to the output of ``build_visitor_profiles``.

    ``profiles`` is read four times, so it should already be materialized.
    """
    visitors = spend.price(profiles, "touch_source", "first_order").withColumns(
        {"is_buyer": isnotnull("n_orders"), "cohort_month": month_of("first_session")}
    )
    rate_lookup, cohort_lookup = run_all(
        profiles.sparkSession,
        partial(source_rate_lookup, visitors, costs),
        partial(_build_cohort_lookup, visitors),
    )
    features = with_calendar_features(
        with_purchase_timing(cohort_lookup.attach(rate_lookup.attach(visitors)))
    )
    return with_churn(
        features, profiles.agg(F.max("last_session")).scalar(), churn_days
    )


def build_feature_table(
    visits: DataFrame, orders: DataFrame, costs: DataFrame, windows: Spans = Spans()
) -> DataFrame:
    """Build the 33-column feature table, one row per visitor. Missing values are null, never 0."""
    profiles, spend = run_all(
        visits.sparkSession,
        lambda: pin(build_visitor_profiles(visits, orders, windows.horizon_days)),
        lambda: SpendWindows(costs, windows.spend_days),
    )
    features = features_from_profiles(profiles, costs, spend, windows.churn_days)
    return features.select("uid", *FEATURE_COLUMNS)
