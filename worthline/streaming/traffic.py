"""Tables built from the visit stream with Spark's built-in stateful deduplication and aggregation.

Each job takes a streaming DataFrame and a folder for its table and checkpoint. No watermark is
set, so each visit is counted exactly once, even if it arrives late or is duplicated.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, isnull, lit

from worthline.functions.times import day_of
from worthline.operators.cleaning import (
    complete_rows,
    deduplicate_rows,
    get_valid_visits,
)
from worthline.operators.visitors import (
    session_aggregates,
    aggregate_visits,
    with_session_minutes,
)
from worthline.sources.batch_tables import UpsertTable
from worthline.sources.schemas import LINE_NO
from worthline.streaming.runner import LiveTable, deduplicate_stream, start


def start_clean_visits_stream(
    raw_visits: DataFrame, folder: str, trigger_interval: str | None = None
) -> LiveTable:
    """Parse and deduplicate incoming raw visits, and append the new sessions to the table."""
    spark = raw_visits.sparkSession
    path = f"{folder}/table"
    sessions = deduplicate_stream(get_valid_visits(raw_visits).drop(LINE_NO))
    writer = sessions.writeStream.format("parquet").option("path", path)
    query = start(spark, writer, folder, trigger_interval)
    return LiveTable(query, lambda: spark.read.schema(sessions.schema).parquet(path))


def _clean_and_deduplicate_visits(visits: DataFrame) -> DataFrame:
    return deduplicate_stream(complete_rows(visits).drop(LINE_NO))


def start_session_stats_stream(
    visits: DataFrame, folder: str, trigger_interval: str | None = None
) -> LiveTable:
    """Maintain each visitor's session statistics and latest device and source."""
    spark = visits.sparkSession
    stats = aggregate_visits(
        with_session_minutes(_clean_and_deduplicate_visits(visits)),
        *session_aggregates(),
    )
    table = UpsertTable(spark, f"{folder}/table", stats.schema, ["uid"])
    writer = stats.writeStream.outputMode("update").foreachBatch(
        lambda batch_df, batch: table.upsert(batch, batch_df)
    )
    return LiveTable(start(spark, writer, folder, trigger_interval), table.read)


def start_daily_traffic_stream(
    visits: DataFrame,
    costs: DataFrame,
    folder: str,
    trigger_interval: str | None = None,
) -> LiveTable:
    """Maintain each source's daily sessions, visitors, spend and cost per session.

    ``costs`` is a static table. A day's cost metrics are recomputed whenever it gets a new visit.
    """
    spark = visits.sparkSession
    key_cols = ["source_id", "visit_day"]
    visit_day = day_of("start_ts").alias("visit_day")
    sessions = _clean_and_deduplicate_visits(visits).select("source_id", visit_day)
    # Streaming aggregations do not support distinct counts, so deduplicate first and then count.
    visitors = complete_rows(visits).select("source_id", visit_day, "uid")
    traffic = (
        sessions.unionByName(deduplicate_stream(visitors), allowMissingColumns=True)
        .groupBy(key_cols)
        .agg(
            count_if(isnull("uid")).alias("n_sessions"),
            count("uid").alias("n_visitors"),
        )
    )
    daily_spend = (
        deduplicate_rows(complete_rows(costs))
        .groupBy("source_id", day_of("dt").alias("visit_day"))
        .agg(F.sum("costs").alias("spend"))
    )

    def add_cost_metrics(df: DataFrame) -> DataFrame:
        spend = coalesce("spend", lit(0.0))
        return df.join(daily_spend, key_cols, "left").withColumns(
            {"spend": spend, "cost_per_session": spend / col("n_sessions")}
        )

    table = UpsertTable(
        spark, f"{folder}/table", add_cost_metrics(traffic).schema, key_cols
    )
    writer = traffic.writeStream.outputMode("update").foreachBatch(
        lambda batch_df, batch: table.upsert(batch, add_cost_metrics(batch_df))
    )
    return LiveTable(start(spark, writer, folder, trigger_interval), table.read)
