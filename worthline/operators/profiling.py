"""Data profiling for raw logs and consistency checks for cleaned logs."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    isnotnull,
    isnull,
    lit,
    nullif,
    struct,
    when,
)

from worthline.functions.aggregates import total
from worthline.functions.parsing import INTEGER, NUMBER, is_spelled
from worthline.functions.times import day_of
from worthline.operators.joins import deduplicate_and_join
from worthline.operators.visitors import get_first_sessions
from worthline.sources.schemas import LINE_NO, Logs


def preview(raw_log: DataFrame, n_records: int = 5) -> DataFrame:
    """Return the first ``n_records`` of a log in file order."""
    return raw_log.orderBy(LINE_NO).limit(n_records)


def profile_logs(raw_logs: Logs[DataFrame]) -> DataFrame:
    """Run ``profile_log`` on the three raw logs and union the results, labeled by ``log_name``."""
    profiles = [
        profile_log(raw_log).select(lit(name).alias("log_name"), "*")
        for name, raw_log in raw_logs.named().items()
    ]
    return reduce(DataFrame.unionByName, profiles)


def profile_log(raw_log: DataFrame) -> DataFrame:
    """Count the missing and numeric values in each string column and infer its type.

    Nulls and empty strings count as missing. ``n_rows`` and ``n_duplicates`` (exact duplicates of
    an earlier record) describe the whole log and are the same on every row.
    """
    columns = [name for name in raw_log.columns if name != LINE_NO]
    row_counts = raw_log.groupBy(
        *(nullif(name, lit("")).alias(name) for name in columns)
    ).count()
    column_stats = [
        struct(
            lit(name).alias("column_name"),
            total("count", isnotnull(name)).alias("n_present"),
            total("count", is_spelled(col(name), NUMBER)).alias("n_numeric"),
            total("count", is_spelled(col(name), INTEGER)).alias("n_integer"),
        )
        for name in columns
    ]
    stats = row_counts.agg(
        total("count").alias("n_rows"),
        count("*").alias("n_distinct"),
        array(*column_stats).alias("fields"),
    ).select("n_rows", "n_distinct", inline("fields"))
    inferred_type = (
        when(col("n_numeric") < col("n_present"), "text")
        .when(col("n_integer") < col("n_present"), "float")
        .when(col("n_present") > 0, "integer")
    )
    return stats.select(
        "column_name",
        "n_rows",
        (col("n_rows") - col("n_present")).alias("n_missing"),
        "n_present",
        "n_numeric",
        inferred_type.alias("value_type"),
        (col("n_rows") - col("n_distinct")).alias("n_duplicates"),
    )


def audit_consistency(
    visits: DataFrame, orders: DataFrame, costs: DataFrame
) -> DataFrame:
    """Count rows that pass row-level validation but distort the features and targets."""
    sessions = visits.drop(LINE_NO).distinct()
    checks = [
        _check_visits(sessions),
        _check_orders(visits, orders),
        _check_sources(sessions, costs),
    ]
    return reduce(DataFrame.unionByName, checks)


def _aggregate_checks(
    df: DataFrame, checks: Mapping[str, tuple[Column, Column]]
) -> DataFrame:
    """Evaluate each check's ``(n_checked, n_found)`` aggregates and return one row per check."""
    results = [
        struct(
            lit(name).alias("check_name"),
            n_checked.alias("n_checked"),
            n_found.alias("n_found"),
        )
        for name, (n_checked, n_found) in checks.items()
    ]
    return df.agg(array(*results).alias("results")).select(inline("results"))


def _check_visits(visits: DataFrame) -> DataFrame:
    counts_by_start = visits.groupBy("uid", "start_ts").agg(
        count("*").alias("n_visits"),
        count_if(col("end_ts") < col("start_ts")).alias("n_negative"),
    )
    return _aggregate_checks(
        counts_by_start,
        {
            "negative_duration": (total("n_visits"), total("n_negative")),
            "tied_start": (total("n_visits"), total("n_visits", col("n_visits") > 1)),
        },
    )


def _check_orders(visits: DataFrame, orders: DataFrame) -> DataFrame:
    conditions = {
        "buyer_without_visit": isnull("first_session"),
        "order_before_first_visit": col("buy_ts") < col("first_session"),
        "non_positive_revenue": col("revenue") <= 0,
    }
    return _aggregate_checks(
        deduplicate_and_join(orders, get_first_sessions(visits), "left"),
        {
            name: (count("*"), count_if(condition))
            for name, condition in conditions.items()
        },
    )


def _check_sources(visits: DataFrame, costs: DataFrame) -> DataFrame:
    visit_counts = visits.groupBy("source_id").agg(count("*").alias("n_visits"))
    cost_counts = (
        costs.groupBy("source_id", day_of("dt"))
        .count()
        .groupBy("source_id")
        .agg(
            total("count").alias("n_costs"),
            total("count", col("count") > 1).alias("n_shared"),
        )
    )
    return _aggregate_checks(
        visit_counts.join(cost_counts, "source_id", "full"),
        {
            "source_without_spend": (
                total("n_visits"),
                total("n_visits", isnull("n_costs")),
            ),
            "spend_without_visits": (
                total("n_costs"),
                total("n_costs", isnull("n_visits")),
            ),
            "repeated_cost_day": (total("n_costs"), total("n_shared")),
        },
    )
