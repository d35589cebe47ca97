"""Persisted clean orders and buyer totals, updated incrementally from batches of raw orders."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from worthline.functions.times import day_of
from worthline.operators.cleaning import clean_orders
from worthline.operators.visitors import compute_order_totals
from worthline.sources.batch_tables import BucketedTable, UpsertTable
from worthline.sources.schemas import UNSIGNED_UID
from worthline.sources.storage import pin

ORDER_SCHEMA = f"uid {UNSIGNED_UID}, buy_ts timestamp_ntz, revenue double"
TOTALS_SCHEMA = (
    f"uid {UNSIGNED_UID}, n_orders bigint, revenue_total double,"
    " first_order timestamp_ntz, last_order timestamp_ntz"
)


class IncrementalOrderTotals:
    """Maintains buyer totals, deduplicating orders across batches and raw formatting differences.

    A batch is committed when its totals are written, which is the last step. If it fails before
    then, its orders still count as new, and retrying is idempotent either way. Orders are bucketed
    by day and totals by buyer, so a batch is compared only against its own days and buyers.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._orders = BucketedTable(
            spark,
            f"{folder}/orders",
            StructType.fromDDL(ORDER_SCHEMA),
            [day_of("buy_ts")],
        )
        self._totals = UpsertTable(
            spark, f"{folder}/totals", StructType.fromDDL(TOTALS_SCHEMA), ["uid"]
        )

    def orders(self) -> DataFrame:
        """Return the distinct clean orders from all committed batches."""
        return self._orders.read(before=self._totals.changes.next_batch()).drop("batch")

    def totals(self) -> DataFrame:
        """Return each buyer's order count, revenue, and first and last purchase."""
        return self._totals.read()

    def merge(self, raw_orders: DataFrame) -> None:
        """Clean a batch of raw orders, append the new ones and upsert their buyers' totals."""
        batch_id = self._totals.changes.next_batch()
        orders = pin(clean_orders(raw_orders))
        existing = self._orders.read(before=batch_id, near=orders).drop("batch")
        new_orders = self._orders.write(
            batch_id, orders.join(existing, existing.columns, "left_anti")
        )
        batch_totals = compute_order_totals(new_orders).drop("avg_order_value")
        updated_totals = (
            self._totals.read(before=batch_id, near=new_orders)
            .join(batch_totals, "uid", "left_semi")
            .unionByName(batch_totals)
            .groupBy("uid")
            .agg(
                F.sum("n_orders").alias("n_orders"),
                F.sum("revenue_total").alias("revenue_total"),
                F.min("first_order").alias("first_order"),
                F.max("last_order").alias("last_order"),
            )
        )
        self._totals.upsert(batch_id, updated_totals)
