"""Helpers for materializing intermediate tables in shared storage and joining to them.

A materialized table survives executor loss and also enables skew join optimization. Adaptive query
execution splits a skewed join partition only if both sides come directly from a shuffle, which is
not the case after an aggregation on the join key. Operators therefore aggregate, materialize and
then join. Joins that execute later, under the caller's own settings, are salted instead.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    octet_length,
    pmod,
    shiftright,
    struct,
    to_json,
    xxhash64,
)

from worthline.llm.columns import document_key, unique_column_name
from worthline.operators.joins import salted_join
from worthline.sources.storage import pin, temporary_folder

MAX_BROADCAST_BYTES = 16 << 20
# Number of 64-bit buckets. Together with their indices, they take at most 16 MB.
BLOOM_FILTER_SIZE = 1 << 20

STEP_SETTINGS = {
    # A step's shuffle files are no longer needed once it is materialized.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Optimize skewed joins in every session, even at the cost of an extra shuffle.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}

Store = Callable[[DataFrame], DataFrame]


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Store]:
    """Yield a function that writes an intermediate DataFrame to Parquet and reads it back.

    The tables are deleted when the context exits, so ``pin`` any result needed afterwards.
    """
    step_ids = count()
    original_conf = {name: spark.conf.get(name) for name in STEP_SETTINGS}
    with temporary_folder(spark, "steps") as folder:

        def store(rows: DataFrame) -> DataFrame:
            path = f"{folder}/{next(step_ids)}"
            rows.write.parquet(path)
            return spark.read.schema(rows.schema).parquet(path)

        try:
            for name, value in STEP_SETTINGS.items():
                spark.conf.set(name, value)
            yield store
        finally:
            for name, value in original_conf.items():
                spark.conf.set(name, value)


def is_broadcastable(table: DataFrame) -> bool:
    """Return whether a materialized table is small enough to broadcast. Triggers a Spark job."""
    size_bytes = table.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0]
    return (size_bytes or 0) <= MAX_BROADCAST_BYTES


def join_lookup(rows: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """Join a materialized ``table``, broadcasting or salting to handle key skew in ``rows``."""
    if is_broadcastable(table):
        return rows.join(broadcast(table), key)
    return salted_join(rows, table.hint("merge"), [key])


def bloom_filter_rows(rows: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """Keep the rows whose ``key`` may be in ``table``, without shuffling ``rows``.

    The keys are broadcast as a fixed-size Bloom filter, so more keys mean more false positives.
    """
    key_hash = xxhash64(key)
    bucket = pmod(shiftright(key_hash, 6), lit(BLOOM_FILTER_SIZE))
    mask = call_function(
        "shiftleft", lit(1).cast("long"), key_hash.bitwiseAND(63).cast("int")
    )
    bloom_filter = table.groupBy(bucket.alias("_cell")).agg(bit_or(mask).alias("_bits"))
    is_bit_set = (bucket == col("_cell")) & (col("_bits").bitwiseAND(mask) != 0)
    return rows.join(broadcast(bloom_filter), is_bit_set, "left_semi")


def prepare_lookup_table(table: DataFrame) -> DataFrame:
    """Materialize ``table`` for a join on a per-row key: broadcast if small, else sort-merge."""
    stored = pin(table)
    return broadcast(stored) if is_broadcastable(stored) else stored.hint("merge")


def join_to_documents(docs: DataFrame, results: DataFrame, how: str) -> DataFrame:
    """Join ``results``, whose column ``key`` is a ``document_key``, to their documents."""
    key = unique_column_name(docs, "key")
    lookup = prepare_lookup_table(
        results.dropDuplicates(["key"]).withColumnRenamed("key", key)
    )
    return docs.join(lookup, document_key() == col(key), how).drop(key)
