"""Point-in-time model features, as of a cutoff a few days after each visitor's first visit.

The feature table covers a visitor's full history, so its revenue leaks the lifetime value target.
Here every feature, including source conversion rate, uses only rows dated before the cutoff.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    greatest,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from worthline.functions.times import days
from worthline.operators.joins import deduplicate_and_join, salted_join
from worthline.operators.ordering import with_preceding_aggregate
from worthline.operators.targets import HORIZON_DAYS, LTV, compute_buyer_values
from worthline.operators.visitors import (
    get_conversions,
    get_latest_visit_ts,
    get_first_sessions,
    order_aggregates,
    session_aggregates,
    aggregate_visits,
    with_calendar_features,
    with_churn,
    with_session_minutes,
    with_purchase_timing,
)
from worthline.sources.schemas import (
    BEHAVIOR_COLUMNS,
    CALENDAR_COLUMNS,
    CHANNEL_COLUMNS,
    LINE_NO,
)
from worthline.sources.storage import pin

EARLY_DAYS = 7
EARLY_FEATURE_COLUMNS = [
    name
    for name in (*BEHAVIOR_COLUMNS, *CALENDAR_COLUMNS, *CHANNEL_COLUMNS)
    if name
    not in ("first_session", "last_session", "first_order", "last_order", "is_churned")
]


def build_early_features(
    visits: DataFrame,
    orders: DataFrame,
    costs: DataFrame,
    early_days: int = EARLY_DAYS,
    horizon_days: int = HORIZON_DAYS,
) -> DataFrame:
    """Build each visitor's features as of ``cutoff_ts``, with lifetime value from the full logs.

    Recency is measured at the cutoff. Order statistics are null if no order precedes it.
    ``is_mature`` indicates that the visit log extends to the end of the visitor's horizon.
    """
    if early_days < 1:
        raise ValueError("early_days must be at least 1.")
    cutoff = col("first_session") + days(early_days)
    first_sessions = pin(get_first_sessions(visits))
    early_visits = deduplicate_and_join(
        visits, first_sessions, where=col("start_ts") < cutoff
    )
    early_orders = deduplicate_and_join(
        orders, first_sessions, where=col("buy_ts") < cutoff
    )
    visitors = pin(
        aggregate_visits(with_session_minutes(early_visits), *session_aggregates())
        .join(early_orders.groupBy("uid").agg(*order_aggregates()), "uid", "left")
        .join(
            compute_buyer_values(first_sessions, orders, horizon_days).select(
                "uid", LTV
            ),
            "uid",
            "left",
        )
        .withColumn("cutoff_ts", cutoff)
    )
    visitors_with_rates = _with_rates_at_cutoff(
        visitors, pin(source_deltas(visits, orders, costs))
    )
    is_mature = get_latest_visit_ts(visits) >= col("first_session") + days(
        horizon_days + 1
    )
    return with_churn(
        with_calendar_features(with_purchase_timing(visitors_with_rates)),
        col("cutoff_ts"),
    ).select(
        "uid",
        "first_session",
        "cutoff_ts",
        *EARLY_FEATURE_COLUMNS,
        LTV,
        is_mature.alias("is_mature")
    )


def source_deltas(visits: DataFrame, orders: DataFrame, costs: DataFrame) -> DataFrame:
    """Compute the change in ``users``, ``buyers`` and ``spend`` per source and timestamp."""
    membership_deltas = salted_join(
        _membership_deltas(visits), get_conversions(orders), how="left"
    )
    user_event = struct(col("start_ts").alias("moment"), lit(False).alias("as_buyer"))
    buyer_event = struct(
        greatest("start_ts", "conversion_ts").alias("moment"),
        lit(True).alias("as_buyer"),
    )
    events = array_compact(
        array(user_event, when(isnotnull("conversion_ts"), buyer_event))
    )
    spend_events = costs.select("source_id", col("dt").alias("moment"), "costs")
    return (
        membership_deltas.select("source_id", "step", inline(events))
        .unionByName(spend_events, allowMissingColumns=True)
        .groupBy("source_id", "moment")
        .agg(
            F.sum(when(~col("as_buyer"), col("step"))).alias("users"),
            F.sum(when(col("as_buyer"), col("step"))).alias("buyers"),
            F.sum("costs").alias("spend"),
        )
    )


def _membership_deltas(visits: DataFrame) -> DataFrame:
    """Emit a ``step`` of 1 when a visitor is assigned to a source, and -1 when they leave it.

    A visitor is assigned to the source of their first visit in the file. The file is not sorted by
    time, so a later visit reassigns them if its line number is lower than all their earlier ones.
    """
    first_logged = F.min(struct(LINE_NO, "source_id")).alias("logged")
    visit_starts = visits.groupBy("uid", "start_ts").agg(first_logged)
    return (
        with_preceding_aggregate(visit_starts, ["uid"], ["start_ts"], F.min, ["logged"])
        .filter(isnull("earlier_logged") | (col("logged") < col("earlier_logged")))
        .selectExpr(
            "uid",
            "start_ts",
            "stack(2, logged.source_id, 1, earlier_logged.source_id, -1) AS (source_id, step)",
        )
        .filter(isnotnull("source_id"))
    )


def _with_rates_at_cutoff(visitors: DataFrame, deltas: DataFrame) -> DataFrame:
    """Add each visitor's source rates, computed from the deltas strictly before their cutoff."""
    timeline = (
        visitors.withColumn("moment", col("cutoff_ts"))
        .unionByName(deltas, allowMissingColumns=True)
        .withColumn("is_change", isnull("uid"))
    )
    running_totals = with_preceding_aggregate(
        timeline,
        ["source_id"],
        ["moment", "is_change", "uid"],
        F.sum,
        ["users", "buyers", "spend"],
    )
    return running_totals.filter(~col("is_change")).withColumns(
        {
            "source_conversion_rate": try_divide(
                zeroifnull("earlier_buyers"), "earlier_users"
            ),
            "avg_cost_per_user": try_divide("earlier_spend", "earlier_users"),
        }
    )
