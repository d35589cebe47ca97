"""Fault-tolerant Parquet tables written incrementally in numbered batches.

Each batch is written to its own folder and becomes visible only once it is committed. Writes are
idempotent, so a job that replays its last batch after a failure neither loses nor duplicates rows.
Concurrent writers are not supported.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, desc, explode, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from worthline.sources.storage import is_write_complete, pin, list_subfolders

COMPACTION_INTERVAL = 4
ROWS_PER_BUCKET = 1_000_000
# IDs and timestamps have high cardinality, so dictionary encoding only slows writes and reads.
FAST_PARQUET_OPTIONS = {
    "parquet.enable.dictionary": "false",
    "parquet.enable.dictionary#device": "true",
}


def get_batch_folder(path: str, batch: int) -> str:
    """Return the partition folder for a batch of the table at ``path``."""
    return f"{path}/batch={batch}"


def list_committed_batches(spark: SparkSession, path: str) -> list[int]:
    """Return the committed batch IDs of the table at ``path`` in ascending order."""
    names = [name for name in list_subfolders(spark, path) if name.startswith("batch=")]
    batch_ids = sorted(int(name.removeprefix("batch=")) for name in names)
    # Batches are written in order, so only the last one can be incomplete.
    if batch_ids and not is_write_complete(
        spark, get_batch_folder(path, batch_ids[-1])
    ):
        batch_ids.pop()
    return batch_ids


class BucketedTable:
    """An incrementally written table, bucketed so that key lookups read only a few files.

    Rows are hash-partitioned on ``keys`` into buckets of roughly equal size. Compaction is tiered:
    every fourth batch is merged with the previous three, every sixteenth with the previous fifteen,
    and so on, with ``condense`` applied to the merged rows. Both the number of folders per read and
    the number of rewrites per row therefore grow logarithmically with the number of batches.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[Column | str],
        condense: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.keys = list(keys)
        self.condense = condense

    def next_batch(self) -> int:
        """Return the ID that follows the last committed batch, or 0 if there is none."""
        return max(list_committed_batches(self.spark, self.path), default=-1) + 1

    def write(self, batch: int, rows: DataFrame, is_stored: bool = False) -> DataFrame:
        """Write the next batch, or overwrite the last one, and return its materialized rows.

        ``rows`` is evaluated twice, for a count and for the write, so it is checkpointed first.
        Set ``is_stored`` if it is already materialized to skip that, except during compaction.
        """
        batches_to_compact = _get_covering_batches(
            batch, since=batch + 1 - _count_batches_in_folder(batch)
        )
        needs_checkpoint = bool(batches_to_compact) or not is_stored
        batch_df = rows.select(self.schema.names)
        batch_df = pin(batch_df) if needs_checkpoint else batch_df
        merged_df = batch_df.withColumn("batch", lit(batch))
        if batches_to_compact:
            merged_df = merged_df.unionByName(
                self._scan([get_batch_folder(self.path, n) for n in batches_to_compact])
            )
        n_buckets = 1 << (merged_df.count() // ROWS_PER_BUCKET).bit_length()
        (
            (self.condense(merged_df) if batches_to_compact else merged_df)
            .select(*self.schema.names, self._bucket(n_buckets).alias("bucket"))
            # Unlike a plain repartition, rebalancing splits a skewed bucket across tasks.
            .hint("rebalance", col("bucket"))
            .write.options(**FAST_PARQUET_OPTIONS)
            .parquet(
                get_batch_folder(self.path, batch),
                mode="overwrite",
                partitionBy="bucket",
            )
        )
        return (
            batch_df
            if needs_checkpoint
            else self._scan([get_batch_folder(self.path, batch)]).drop("batch")
        )

    def read(
        self, before: int | None = None, near: DataFrame | None = None
    ) -> DataFrame:
        """Read all committed batches, or only those with an ID less than ``before``.

        The ``batch`` column identifies the partition that holds each row after compaction.
        If ``near`` is given, the scan is pruned to the buckets that can contain its keys.
        """
        batches = _get_covering_batches(self.next_batch() if before is None else before)
        folders = [get_batch_folder(self.path, batch) for batch in batches]
        return self._scan(folders if near is None else self._buckets_of(near, folders))

    def _bucket(self, n_buckets: int) -> Column:
        """Return the bucket ID, offset by ``n_buckets`` (a power of two) to encode the count."""
        return n_buckets + pmod(xxhash64(*self.keys), lit(n_buckets))

    def _buckets_of(self, rows: DataFrame, folders: Sequence[str]) -> list[str]:
        bucket_by_path = {
            f"{folder}/{name}": int(name.removeprefix("bucket="))
            for folder in folders
            for name in list_subfolders(self.spark, folder)
            if name.startswith("bucket=")
        }
        bucket_counts = {
            1 << (bucket.bit_length() - 1) for bucket in bucket_by_path.values()
        }
        if bucket_counts <= {1}:
            return list(bucket_by_path)
        buckets_df = rows.select(
            explode(array(*map(self._bucket, bucket_counts)))
        ).distinct()
        matching_buckets = {bucket for (bucket,) in buckets_df.collect()}
        return [
            path
            for path, bucket in bucket_by_path.items()
            if bucket in matching_buckets
        ]

    def _scan(self, paths: Sequence[str]) -> DataFrame:
        schema = StructType(
            [*self.schema, *StructType.fromDDL("batch bigint, bucket bigint")]
        )
        reader = self.spark.read.schema(schema)
        if paths:
            reader = reader.option("basePath", self.path)
        return reader.parquet(*paths).drop("bucket")


def _count_batches_in_folder(batch: int) -> int:
    """Return the number of batches compacted into this batch's folder, including itself."""
    span = 1
    while (batch + 1) % (span * COMPACTION_INTERVAL) == 0:
        span *= COMPACTION_INTERVAL
    return span


def _get_covering_batches(before: int, since: int = 0) -> list[int]:
    """Return the batch IDs whose folders cover the range ``[since, before)`` without overlap."""
    batches = []
    while before > since:
        batches.append(before - 1)
        before -= _count_batches_in_folder(before - 1)
    return batches


class UpsertTable:
    """A merge-on-read table with one row per key that supports upserts and deletes.

    Each batch writes only its changes, so its cost does not grow with the table size.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, keys: Sequence[str]
    ):
        changelog_schema = StructType(
            [*schema, *StructType.fromDDL("is_removed boolean")]
        )
        self.keys = list(keys)
        self.changes = BucketedTable(spark, path, changelog_schema, keys, self._latest)

    def upsert(
        self, batch: int, rows: DataFrame, affected_keys: DataFrame | None = None
    ) -> None:
        """Upsert ``rows`` and delete any ``affected_keys`` that are missing from ``rows``."""
        changes = rows.withColumn("is_removed", lit(False))
        if affected_keys is not None:
            changes = affected_keys.join(changes, self.keys, "left").fillna(
                True, ["is_removed"]
            )
        self.changes.write(batch, changes)

    def read(
        self, before: int | None = None, near: DataFrame | None = None
    ) -> DataFrame:
        """Read the current rows. See ``BucketedTable.read`` for ``before`` and ``near``."""
        latest_df = self._latest(self.changes.read(before, near))
        return latest_df.filter(~col("is_removed")).drop("is_removed")

    def _latest(self, changes: DataFrame) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(self.keys).orderBy(desc("batch"))
        )
        return (
            changes.withColumn("age", row_number)
            .filter(col("age") == 1)
            .drop("age", "batch")
        )
