"""Incremental visitor profiles that are updated without rereading historical rows.

A running profile has the columns of ``build_visitor_profiles`` plus ``first_line``, the line
number of the first logged visit. Buyers with no visits yet also get a profile, with null session
statistics. All their orders count towards lifetime value, as they will once a later visit arrives.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    sqrt,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from worthline.concurrency import run_all
from worthline.operators.attribution import is_at_or_before_conversion
from worthline.operators.cleaning import deduplicate_rows
from worthline.operators.joins import SkewedKeys, deduplicate_and_join
from worthline.operators.targets import (
    HORIZON_DAYS,
    LTV,
    get_horizon_end,
    is_within_horizon,
)
from worthline.operators.visitors import (
    get_conversions,
    first_logged_source_aggregate,
    latest_visit_aggregate,
    order_aggregates,
    session_aggregates,
    aggregate_visits,
    with_session_minutes,
)
from worthline.sources.schemas import LINE_NO
from worthline.sources.storage import pin


def find_customers_with_late_data(
    profiles: DataFrame, visits: DataFrame, orders: DataFrame
) -> DataFrame:
    """Return the ``uid`` of each profile with a new row at or before its latest event time.

    Late-arriving rows cannot be merged incrementally: they may duplicate a row that is already
    counted, or change the first visit or purchase.
    """
    event_times = visits.select("uid", "start_ts").union(orders.select("uid", "buy_ts"))
    earliest_new_events = event_times.groupBy("uid").agg(
        F.min("start_ts").alias("since")
    )
    is_late = col("since") <= greatest("last_session", "last_order")
    return profiles.join(earliest_new_events, "uid").filter(is_late).select("uid")


def reset_profiles(
    profiles: DataFrame, customers: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Set all columns except ``uid`` and ``keep`` to null in the given customers' profiles.

    ``customers`` must have one row per ``uid``.
    """
    reset_cols = profiles.drop("uid", *keep).columns
    flagged = profiles.join(
        customers.select("uid", lit(True).alias("_restarts")), "uid", "left"
    )
    is_unchanged = isnull("_restarts")
    return flagged.withColumns(
        {name: when(is_unchanged, col(name)) for name in reset_cols}
    ).drop("_restarts")


def update_profiles(
    profiles: DataFrame | None,
    visits: DataFrame,
    orders: DataFrame,
    horizon_days: int = HORIZON_DAYS,
) -> DataFrame:
    """Merge new complete rows into ``profiles``, or build profiles from scratch if it is None.

    Customers returned by ``find_customers_with_late_data`` must be reset with ``reset_profiles``
    and have their full history passed in. Extra columns in ``profiles`` are preserved, and are
    null for new customers.
    """
    skewed_keys = SkewedKeys(visits.select("uid").union(orders.select("uid")))
    profile_splits = (None, None) if profiles is None else skewed_keys.split(profiles)
    unskewed, skewed = zip(
        profile_splits, skewed_keys.split(visits), skewed_keys.split(orders)
    )
    updated = _update_unskewed_profiles(*unskewed, horizon_days)
    return (
        updated.unionByName(_update_skewed_profiles(*skewed, horizon_days))
        if skewed_keys
        else updated
    )


def _update_unskewed_profiles(
    profiles: DataFrame | None, visits: DataFrame, orders: DataFrame, horizon_days: int
) -> DataFrame:
    """Update customers whose rows fit in one task, reusing a single partitioning by ``uid``."""
    visits, orders = (
        deduplicate_rows(df.repartition("uid")) for df in (visits, orders)
    )
    order_list = collect_list(struct("buy_ts", "revenue")).alias("_orders")
    order_stats = orders.groupBy("uid").agg(*order_aggregates(), order_list)
    session_stats = _aggregate_sessions(
        visits.join(get_conversions(orders), "uid", "left")
    )
    updates = session_stats.join(order_stats, "uid", "full")

    def compute_ltv(first_session: Column) -> Column:
        horizon_end = get_horizon_end(first_session, horizon_days)

        def add_revenue(acc: Column, order: Column) -> Column:
            in_horizon = first_session.isNull() | (order.buy_ts < horizon_end)
            return when(in_horizon, coalesce(acc, lit(0.0)) + order.revenue).otherwise(
                acc
            )

        return aggregate("_orders", lit(None).cast("double"), add_revenue)

    if profiles is None:
        return updates.withColumn(LTV, compute_ltv(col("first_session"))).drop(
            "_orders"
        )
    return _merge_profiles(
        profiles,
        updates,
        compute_ltv(least(_old_col("first_session"), _new_col("first_session"))),
    )


def _update_skewed_profiles(
    profiles: DataFrame | None, visits: DataFrame, orders: DataFrame, horizon_days: int
) -> DataFrame:
    """Update skewed customers, spreading their rows across tasks at the cost of extra shuffles."""
    # Checkpoint both inputs: they are read several times, and filtering them takes a full scan.
    visits, orders = run_all(
        visits.sparkSession, partial(pin, visits), partial(pin, orders)
    )
    session_stats = pin(
        _aggregate_sessions(
            deduplicate_and_join(visits, get_conversions(orders), "left")
        )
    )
    first_sessions = session_stats.select("uid", "first_session")
    if profiles is not None:
        earliest = F.min("first_session").alias("first_session")
        first_sessions = (
            first_sessions.union(profiles.select(first_sessions.columns))
            .groupBy("uid")
            .agg(earliest)
        )
    in_horizon = isnull("first_session") | is_within_horizon(horizon_days)
    ltv = F.sum(when(in_horizon, col("revenue"))).alias(LTV)
    order_stats = (
        deduplicate_and_join(orders, first_sessions, "left")
        .groupBy("uid")
        .agg(*order_aggregates(), ltv)
    )
    updates = session_stats.join(order_stats, "uid", "full")
    return (
        updates
        if profiles is None
        else _merge_profiles(profiles, updates, _new_col(LTV))
    )


def _aggregate_sessions(visits: DataFrame) -> DataFrame:
    """Compute session statistics from deduplicated visits joined with ``conversion_ts``."""
    return aggregate_visits(
        with_session_minutes(visits),
        *session_aggregates(),
        first_logged_source_aggregate(),
        F.min(LINE_NO).alias("first_line"),
        latest_visit_aggregate(is_at_or_before_conversion())["source_id"].alias(
            "touch_source"
        ),
    )


def _merge_profiles(
    profiles: DataFrame, updates: DataFrame, ltv_delta: Column
) -> DataFrame:
    """Merge each existing profile with the aggregates of the customer's new rows."""
    ltv = coalesce(_old_col(LTV) + ltv_delta, _old_col(LTV), ltv_delta)
    merge_exprs = _merge_session_stats() | _merge_purchase_stats() | {LTV: ltv}
    joined = profiles.alias("old").join(updates.alias("new"), "uid", "full")
    return joined.select(
        [merge_exprs.get(name, col(name)).alias(name) for name in profiles.columns]
    )


def _old_col(name: str) -> Column:
    return col(f"old.{name}")


def _new_col(name: str) -> Column:
    return col(f"new.{name}")


def _null_safe_sum(name: str) -> Column:
    """Add the old and new values; the result is null only if both are null."""
    return coalesce(_old_col(name) + _new_col(name), _old_col(name), _new_col(name))


def _new_col_if(condition: Column, name: str) -> Column:
    return when(condition, _new_col(name)).otherwise(_old_col(name))


def _merge_session_stats() -> dict[str, Column]:
    """Return expressions that merge the old and new session statistics.

    Means and standard deviations use the pairwise formula of Chan, Golub and LeVeque.
    """
    n_sessions = _null_safe_sum("n_sessions")
    mean_col = "avg_session_duration"
    std_col = "session_duration_std"
    delta = _new_col(mean_col) - _old_col(mean_col)
    new_weight = _new_col("n_sessions") / n_sessions
    partial_m2 = [
        (get_col("n_sessions") - 1) * zeroifnull(get_col(std_col)) ** 2
        for get_col in (_old_col, _new_col)
    ]
    m2 = sum(partial_m2, delta * delta * new_weight * _old_col("n_sessions"))
    merged_std = sqrt(try_divide(m2, n_sessions - 1))
    first_line = least(_old_col("first_line"), _new_col("first_line"))
    has_new_visits = isnotnull(_new_col("n_sessions"))
    return {
        "n_sessions": n_sessions,
        "first_session": least(_old_col("first_session"), _new_col("first_session")),
        mean_col: coalesce(
            _old_col(mean_col) + delta * new_weight,
            _old_col(mean_col),
            _new_col(mean_col),
        ),
        std_col: coalesce(merged_std, _old_col(std_col), _new_col(std_col)),
        "first_line": first_line,
        "first_logged_source": _new_col_if(
            _new_col("first_line") == first_line, "first_logged_source"
        ),
        **{
            name: _new_col_if(has_new_visits, name)
            for name in ("last_session", "device", "source_id")
        },
    }


def _merge_purchase_stats() -> dict[str, Column]:
    is_new_buyer = isnull(_old_col("first_order")) & isnotnull(_new_col("first_order"))
    touch_source = coalesce(_new_col("touch_source"), _old_col("source_id"))
    return {
        **{name: _null_safe_sum(name) for name in ("n_orders", "revenue_total")},
        "avg_order_value": _null_safe_sum("revenue_total") / _null_safe_sum("n_orders"),
        "first_order": least(_old_col("first_order"), _new_col("first_order")),
        "last_order": greatest(_old_col("last_order"), _new_col("last_order")),
        "touch_source": when(is_new_buyer, touch_source).otherwise(
            _old_col("touch_source")
        ),
    }
