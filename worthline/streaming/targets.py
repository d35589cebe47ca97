"""Incrementally update lifetime value and acquisition cost from the visit and order streams.

A streaming aggregation maintains a fixed-size summary per customer in Spark's state store. Each
micro-batch looks up its customers by key, and partial aggregation combines the rows of hot keys
before they reach the store. The summary is almost always enough to compute a customer's value, so
the cost of a batch is proportional to its size.

The exception is when new events precede a customer's horizon end or first purchase, and the
customer has events on both sides of that cutoff. Only those customers are recomputed from the
stored history, using the same operators as the batch jobs.
"""

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull
from pyspark.sql.types import StructType

from worthline.concurrency import run_all
from worthline.functions.times import days
from worthline.operators.attribution import last_touches
from worthline.operators.cleaning import complete_rows, deduplicate_rows
from worthline.operators.targets import (
    CAC,
    HORIZON_DAYS,
    LTV,
    SPEND_DAYS,
    SpendWindows,
    compute_lifetime_values,
)
from worthline.operators.visitors import latest_visit_aggregate
from worthline.plans.history import (
    CustomerHistory,
    union_as_events,
    extract_log_from_events,
)
from worthline.sources.batch_tables import FAST_PARQUET_OPTIONS, UpsertTable
from worthline.sources.storage import pin, temporary_folder
from worthline.streaming.runner import LiveTable, deduplicate_stream, start

HistoryLookup = Callable[[DataFrame], DataFrame]


class LiveTableSpec(NamedTuple):
    """Specification of a per-customer table that is updated from the streams.

    ``columns`` is the DDL of the columns after ``uid``. ``summaries`` is the streaming aggregation,
    and ``details`` is the stream persisted as history. ``may_change`` filters the summaries to
    process. It can reference ``new_visit`` and ``new_order`` (the customer's earliest timestamps in
    the batch) and ``n_new_visits``. ``compute`` takes the filtered summaries, the batch's detail
    rows, and a function that looks up earlier detail rows for given customers.
    """

    columns: str
    summaries: DataFrame
    details: DataFrame
    may_change: Column
    compute: Callable[[DataFrame, DataFrame, HistoryLookup], DataFrame]


def start_lifetime_values_stream(
    visits: DataFrame,
    orders: DataFrame,
    folder: str,
    trigger_interval: str | None = None,
    horizon_days: int = HORIZON_DAYS,
) -> LiveTable:
    """Maintain each customer's first visit, and their order count and revenue in the horizon."""
    visits = complete_rows(visits).select("uid", "start_ts")
    orders = complete_rows(orders).select("uid", "buy_ts", "revenue")
    summaries = (
        union_as_events(visits, deduplicate_stream(orders))
        .groupBy("uid")
        .agg(
            F.min("start_ts").alias("first_session"),
            count("buy_ts").alias("n_orders"),
            F.sum("revenue").alias("revenue_total"),
            F.min("buy_ts").alias("first_order"),
            F.max("buy_ts").alias("last_order"),
        )
    )
    horizon_end = col("first_session") + days(horizon_days + 1)
    may_change = (col("new_visit") == col("first_session")) | (
        col("new_order") < horizon_end
    )
    all_in_horizon = col("last_order") < horizon_end

    def compute_updates(
        changed_df: DataFrame, new_orders: DataFrame, lookup_history: HistoryLookup
    ) -> DataFrame:
        resolved_df = changed_df.filter(all_in_horizon).withColumnRenamed(
            "revenue_total", LTV
        )
        recompute_df = changed_df.filter(
            ~all_in_horizon & (col("first_order") < horizon_end)
        )
        first_visits = recompute_df.select(
            "uid", col("first_session").alias("start_ts")
        )
        ltv_df = compute_lifetime_values(
            first_visits, new_orders.union(lookup_history(recompute_df)), horizon_days
        )
        return ltv_df.union(resolved_df.select(ltv_df.columns))

    columns = f"first_session timestamp_ntz, n_orders bigint, {LTV} double"
    spec = LiveTableSpec(
        columns, summaries, orders, may_change & (col("n_orders") > 0), compute_updates
    )
    return _start_customer_stream(
        union_as_events(visits, orders), spec, folder, trigger_interval
    )


def start_acquisition_costs_stream(
    visits: DataFrame,
    orders: DataFrame,
    costs: DataFrame,
    folder: str,
    trigger_interval: str | None = None,
    spend_days: int = SPEND_DAYS,
) -> LiveTable:
    """Maintain each buyer's first purchase, its last-touch source and that source's later spend.

    ``costs`` is a static table, read when the job starts. A buyer's acquisition cost is recomputed
    whenever their first purchase, or a visit at or before it, arrives.
    """
    spend_windows = SpendWindows(deduplicate_rows(complete_rows(costs)), spend_days)
    visits = complete_rows(visits).select("uid", "start_ts", "source_id", "device")
    events = union_as_events(visits, complete_rows(orders).select("uid", "buy_ts"))
    summaries = events.groupBy("uid").agg(
        F.min("buy_ts").alias("first_order"),
        F.min("start_ts").alias("first_session"),
        count("start_ts").alias("n_visits"),
        latest_visit_aggregate().alias("latest"),
    )
    conversion_ts = col("first_order")
    may_change = (col("new_order") == conversion_ts) | (
        col("new_visit") <= conversion_ts
    )
    spans_conversion = (col("first_session") <= conversion_ts) & (
        col("latest.start_ts") > conversion_ts
    )

    def compute_updates(
        changed_df: DataFrame, new_visits: DataFrame, lookup_history: HistoryLookup
    ) -> DataFrame:
        resolved_df = changed_df.filter(col("latest.start_ts") <= conversion_ts).select(
            "uid", conversion_ts.alias("conversion_ts"), "latest.source_id"
        )
        recompute_df = changed_df.filter(spans_conversion)
        prior_visits = lookup_history(
            recompute_df.filter(col("n_visits") > col("n_new_visits"))
        )
        purchases = recompute_df.select("uid", conversion_ts.alias("buy_ts"))
        attributed_df = last_touches(new_visits.union(prior_visits), purchases).select(
            resolved_df.columns
        )
        return spend_windows.price(
            attributed_df.union(resolved_df), "source_id", "conversion_ts"
        )

    columns = f"conversion_ts timestamp_ntz, source_id bigint, {CAC} double"
    spec = LiveTableSpec(
        columns,
        summaries.filter(conversion_ts.isNotNull()),
        visits,
        may_change,
        compute_updates,
    )
    return _start_customer_stream(events, spec, folder, trigger_interval)


def _start_customer_stream(
    events: DataFrame, spec: LiveTableSpec, folder: str, trigger_interval: str | None
) -> LiveTable:
    """Start one query that upserts customer rows from each batch's events and updated summaries."""
    spark = events.sparkSession
    history = CustomerHistory(spark, f"{folder}/history", spec.details.schema)
    schema = StructType([events.schema["uid"], *StructType.fromDDL(spec.columns)])
    table = UpsertTable(spark, f"{folder}/table", schema, ["uid"])
    is_summary = isnull("start_ts") & isnull("buy_ts")

    def get_changed_summaries(df: DataFrame) -> DataFrame:
        new_events = df.filter(~is_summary)
        batch_stats = new_events.groupBy("uid").agg(
            F.min("start_ts").alias("new_visit"),
            F.min("buy_ts").alias("new_order"),
            count("start_ts").alias("n_new_visits"),
        )
        return pin(
            df.filter(is_summary).join(batch_stats, "uid").filter(spec.may_change)
        )

    def process_batch(batch_df: DataFrame, batch: int) -> None:
        # Read back in the caller's session, since a stateful query's session has AQE disabled.
        with temporary_folder(spark, "batch") as staging_folder:
            batch_df.write.options(**FAST_PARQUET_OPTIONS).parquet(
                f"{staging_folder}/rows"
            )
            staged_df = spark.read.schema(batch_df.schema).parquet(
                f"{staging_folder}/rows"
            )
            new_details = extract_log_from_events(
                staged_df.filter(~is_summary), spec.details
            )
            changed_df, details = run_all(
                spark,
                partial(get_changed_summaries, staged_df),
                partial(history.record, batch, new_details),
            )
            updates = spec.compute(
                changed_df, details, partial(history.recall, before=batch)
            )
            table.upsert(batch, updates, changed_df.select("uid"))

    combined_df = spec.summaries.unionByName(events, allowMissingColumns=True)
    writer = combined_df.writeStream.outputMode("update").foreachBatch(process_batch)
    return LiveTable(start(spark, writer, folder, trigger_interval), table.read)
