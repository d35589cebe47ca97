"""Compute digests of sorted id lists of arbitrary length."""

import hashlib
from collections.abc import Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_join, col, collect_list, shiftright, sort_array

from worthline.shipping import ship_package

# Ids that differ only in this many low bits are sorted and serialized as one chunk.
BUCKET_BITS = 8
DIGESTS_PER_BATCH = 10_000


def digest_id_lists(df: DataFrame, key_col: str, id_col: str) -> DataFrame:
    """Return the ``sha256`` of the ascending, comma-separated integer ids for each binary key.

    Hashing is sequential, so it cannot be parallelized within a key. The chunks are built in
    parallel and then streamed through the hash, so no full list is ever held in memory.
    """
    ship_package(df.sparkSession)
    serialized_ids = array_join(
        sort_array(collect_list(id_col)).cast("array<string>"), ","
    )
    return (
        df.groupBy(key_col, shiftright(id_col, BUCKET_BITS).alias("place"))
        .agg(serialized_ids.cast("binary").alias("piece"))
        .repartition(key_col)
        .sortWithinPartitions(key_col, "place")
        .select(col(key_col).alias("key"), "piece")
        .mapInArrow(_digest_batches, "key binary, sha256 string")
        .withColumnRenamed("key", key_col)
    )


def _digest_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    keyed_chunks = (
        row for batch in batches for row in zip(*batch.to_pydict().values())
    )
    digests = (
        {"key": key, "sha256": _digest(map(itemgetter(1), rows))}
        for key, rows in groupby(keyed_chunks, itemgetter(0))
    )
    while output_rows := list(islice(digests, DIGESTS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(output_rows)


def _digest(chunks: Iterator[bytes]) -> str:
    hasher = hashlib.sha256(next(chunks))
    for chunk in chunks:
        hasher.update(b"," + chunk)
    return hasher.hexdigest()
