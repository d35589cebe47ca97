"""A persisted feature table that is refreshed incrementally from new log rows."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, isnotnull

from worthline.concurrency import run_all
from worthline.operators.cleaning import complete_rows, deduplicate_rows
from worthline.operators.features import Spans, features_from_profiles
from worthline.operators.running_profiles import (
    update_profiles,
    find_customers_with_late_data,
    reset_profiles,
)
from worthline.operators.targets import SpendWindows
from worthline.plans.history import (
    CustomerHistory,
    union_as_events,
    extract_log_from_events,
)
from worthline.sources.batch_tables import (
    BucketedTable,
    get_batch_folder,
    list_committed_batches,
)
from worthline.sources.schemas import FEATURE_COLUMNS, LINE_NO, Logs
from worthline.sources.storage import pin
from worthline.sources.tables import write_table

log = logging.getLogger(__name__)


class VersionedFeatureTable:
    """A versioned feature table, stored in a folder together with its event history.

    Each refresh creates a new version and writes the feature table last, which commits it. Until
    then, readers see the previous version, and a retry rebuilds the uncommitted version.
    """

    def __init__(self, spark: SparkSession, folder: str, spans: Spans = Spans()):
        self.spark = spark
        self.folder = folder
        self.spans = spans

    def _versions(self) -> list[int]:
        return list_committed_batches(self.spark, f"{self.folder}/features")

    def current_path(self) -> str:
        """Return the path of the latest committed feature table, for downstream jobs."""
        if not (versions := self._versions()):
            raise FileNotFoundError(
                f"{self.folder} holds no complete feature table yet."
            )
        return get_batch_folder(f"{self.folder}/features", versions[-1])

    def read(self) -> DataFrame:
        """Read the latest committed version. ``is_new`` flags visitors absent from version 0."""
        return self.spark.read.parquet(self.current_path())

    def merge(self, new_logs: Logs[DataFrame]) -> DataFrame:
        """Merge new rows from the three typed logs; the first call creates the table.

        Merging is idempotent. New rows update the stored profiles incrementally, and a customer's
        history is reread only for late-arriving data (at or before their latest stored event).
        Recency, rates, acquisition cost and cohort values are recomputed for all visitors.
        """
        version = max(self._versions(), default=-1) + 1
        visits, orders, new_costs = map(complete_rows, new_logs)
        cost_history = BucketedTable(
            self.spark, f"{self.folder}/costs", new_costs.schema, ["dt"]
        )
        cost_history.write(version, new_costs)
        costs = deduplicate_rows(cost_history.read().drop("batch"))
        profiles, spend_windows = run_all(
            self.spark,
            lambda: self._update_profiles(version, visits, orders),
            lambda: SpendWindows(costs, self.spans.spend_days),
        )
        features = features_from_profiles(
            profiles, costs, spend_windows, self.spans.churn_days
        )
        written_df = write_table(
            features.select("uid", *FEATURE_COLUMNS, "is_new"),
            get_batch_folder(f"{self.folder}/features", version),
        )
        log.info("Wrote version %d of the feature table in %s", version, self.folder)
        return written_df

    def _update_profiles(
        self, version: int, visits: DataFrame, orders: DataFrame
    ) -> DataFrame:
        """Write the next version of the running profiles and return those that have visits."""
        events = union_as_events(visits, orders)
        path = f"{self.folder}/profiles"
        history = CustomerHistory(self.spark, f"{self.folder}/history", events.schema)
        events = history.record(version, events)
        base_profiles = None

        def split_events(df: DataFrame) -> tuple[DataFrame, DataFrame]:
            return extract_log_from_events(df, visits), extract_log_from_events(
                df, orders.drop(LINE_NO)
            )

        if version:
            prev_profiles = self.spark.read.parquet(get_batch_folder(path, version - 1))
            late_customers = pin(
                find_customers_with_late_data(prev_profiles, *split_events(events))
            )
            events = events.union(history.recall(late_customers, before=version))
            base_profiles = reset_profiles(
                prev_profiles, late_customers, keep=["was_in_first"]
            )
        profiles = update_profiles(
            base_profiles, *split_events(events), self.spans.horizon_days
        )
        is_visitor = isnotnull("n_sessions")
        if version == 0:
            profiles = profiles.withColumn("was_in_first", is_visitor)
        written_df = write_table(profiles, get_batch_folder(path, version))
        return written_df.filter(is_visitor).withColumn(
            "is_new", expr("was_in_first IS NOT TRUE")
        )
