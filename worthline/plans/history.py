"""Full event history, used to rebuild the profiles of the few customers with late-arriving data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull
from pyspark.sql.types import StructType

from worthline.operators.cleaning import deduplicate_rows
from worthline.operators.joins import SkewedKeys, LookupTable
from worthline.sources.batch_tables import BucketedTable
from worthline.sources.schemas import LINE_NO
from worthline.sources.storage import pin


def union_as_events(visits: DataFrame, orders: DataFrame) -> DataFrame:
    """Union complete visits and orders into one event table; orders have a non-null ``buy_ts``."""
    return visits.unionByName(orders.drop(LINE_NO), allowMissingColumns=True)


def extract_log_from_events(events: DataFrame, template: DataFrame) -> DataFrame:
    """Extract visits or orders from ``union_as_events`` output to match ``template``'s schema."""
    is_order = isnotnull("buy_ts")
    return events.filter(
        is_order if "buy_ts" in template.columns else ~is_order
    ).select(template.columns)


class CustomerHistory:
    """A persisted event table, bucketed by ``uid``, appended to every batch and rarely read."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self._events = BucketedTable(
            spark, path, schema, ["uid"], lambda df: deduplicate_rows(df.drop("batch"))
        )

    def record(self, batch_id: int, events: DataFrame) -> DataFrame:
        """Write a batch's events and return them. ``events`` should be cheap to reread.

        Only skewed keys are deduplicated on write. The rest are deduplicated during compaction.
        """
        return self._events.write(
            batch_id, SkewedKeys(events).thinned(events), is_stored=True
        )

    def recall(self, customers: DataFrame, before: int) -> DataFrame:
        """Read the given customers' events from earlier batches, possibly with duplicates.

        ``customers`` must have one row per ``uid``. Only their buckets are read, and if there are
        few customers, only their rows are shuffled.
        """
        customer_ids = customers.select("uid")
        if before == 0 or customer_ids.isEmpty():
            return self._events.read(before=0).drop("batch")
        bucket_events = self._events.read(before, near=customer_ids).drop("batch")
        return pin(
            LookupTable(customer_ids, ["uid"]).attach(bucket_events, "left_semi")
        )
