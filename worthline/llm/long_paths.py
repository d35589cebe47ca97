"""Split conversations too long for one row into segments that can be processed in parallel.

A segment has a ``conv_id``, the ``start`` offset of its first turn, and its ``path``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    array_size,
    bit_xor,
    col,
    collect_list,
    concat,
    explode,
    flatten,
    greatest,
    least,
    lit,
    lpad,
    sequence,
    sort_array,
    struct,
    transform,
    unhex,
    xxhash64,
)

from worthline.operators.joins import LookupTable
from worthline.operators.ordering import with_preceding_aggregate, with_position

PREFIX_HASH_HALVES = ("high", "low")


def sort_into_segments(turns: DataFrame, size: int) -> DataFrame:
    """Sort each conversation's turns and group them into segments of ``size``.

    ``turns`` has ``conv_id`` and ``turn``, a sort key struct whose last field is ``step``.
    Identical turns are run-length encoded first, so even a heavily duplicated row is split
    across tasks.
    """
    runs = turns.groupBy("conv_id", "turn").count()
    positioned = with_position(runs, ["conv_id", "turn"], weight="count")
    offsets = LookupTable(
        positioned.groupBy("conv_id").agg(F.min("position").alias("first")), ["conv_id"]
    )
    parts = _explode_segments(
        offsets.attach(positioned), col("position") - col("first"), col("count"), size
    )
    sorted_runs = sort_array(collect_list(struct("begin", "n_turns", "turn.step")))
    path = flatten(
        transform(sorted_runs, lambda run: array_repeat(run.step, run.n_turns))
    )
    return parts.groupBy("conv_id", "start").agg(path.alias("path"))


def align_segments(segments: DataFrame, size: int) -> DataFrame:
    """Re-split segments so that each starts at a multiple of ``size``.

    Every full segment is followed by another, which may be empty. Extra columns are preserved and
    must be constant within a conversation.
    """
    parts = _explode_segments(segments, col("start"), array_size("path"), size)
    slice_offset = greatest(col("start") - col("begin"), lit(0)).cast("int")
    part = struct(
        "begin", F.slice("path", slice_offset + 1, col("n_turns")).alias("steps")
    )
    path = flatten(sort_array(collect_list(part))["steps"])
    return parts.groupBy(segments.drop("path").columns).agg(path.alias("path"))


def with_prefix_hashes(segments: DataFrame) -> DataFrame:
    """Add ``stem`` to aligned segments: a 16-byte hash of every preceding segment's ``key``.

    Each key is hashed with its start offset, so the hashes can be combined in any order. The first
    segment of a conversation has no prefix hash.
    """
    hash_halves = {
        half: xxhash64(lit(half), "start", "key") for half in PREFIX_HASH_HALVES
    }
    preceding_cols = [f"earlier_{half}" for half in PREFIX_HASH_HALVES]
    prefix_hash = unhex(
        concat(*(lpad(F.hex(half), 16, "0") for half in preceding_cols))
    )
    return (
        with_preceding_aggregate(
            segments.withColumns(hash_halves),
            ["conv_id"],
            ["start"],
            bit_xor,
            PREFIX_HASH_HALVES,
        )
        .withColumn("stem", prefix_hash)
        .drop(*PREFIX_HASH_HALVES, *preceding_cols)
    )


def _explode_segments(
    df: DataFrame, begin: Column, length: Column, size: int
) -> DataFrame:
    """Explode each row per segment it reaches, adding its ``start`` and overlapping ``n_turns``."""
    spans = df.withColumns({"begin": begin, "end": begin + length})
    begin = col("begin")
    end = col("end")
    start = col("start")
    segment_starts = explode(
        sequence(begin - begin % size, end, lit(size).cast("long"))
    )
    n_turns = least(end, start + size) - greatest(begin, start)
    return spans.withColumn("start", segment_starts).withColumn(
        "n_turns", n_turns.cast("int")
    )
