"""Ranking and cumulative aggregation over large groups without a single-task sort."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    broadcast,
    call_function,
    col,
    collect_list,
    count,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    monotonically_increasing_id,
    sort_array,
    spark_partition_id,
    when,
)

from worthline.sources.storage import pin


def range_partition(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Range-partition by ``order_by`` and add the partition ID as ``_block``.

    Partitions are roughly equal in size. Their boundaries are sampled and vary between runs, so
    the result is checkpointed.
    """
    return pin(
        df.repartitionByRange(*order_by).withColumn("_block", spark_partition_id())
    )


def with_position(
    df: DataFrame,
    order_by: Sequence[Column | str],
    by: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Add each row's zero-based ``position`` in its ``by`` group, and the group size ``n_total``.

    Rows are range-partitioned, numbered within each partition, and offset by the sizes of the
    preceding partitions. ``order_by`` must not produce ties. With ``weight``, each row represents
    that many identical rows and ``position`` refers to the first. The ``by`` columns should be
    non-null, low-cardinality labels such as target or fold.
    """
    if weight is None:
        sorted_df = df.repartitionByRange(*by, *order_by).sortWithinPartitions(
            *by, *order_by
        )
        return number_within_blocks(sorted_df, spark_partition_id(), by)
    blocks = range_partition(df, [*by, *order_by])
    block_sizes = blocks.groupBy(*by, "_block").agg(F.sum(weight).alias("_size"))
    block_window = Window.partitionBy(*by, "_block").orderBy(*order_by)
    numbered = blocks.withColumn("_row", F.sum(weight).over(block_window) - col(weight))
    return _add_offsets(numbered, block_sizes.withColumn("_first_row", lit(0)), by)


def number_within_blocks(
    df: DataFrame, block_id: Column, by: Sequence[str] = ()
) -> DataFrame:
    """Add ``position`` and ``n_total`` to rows that are already sorted within each block.

    A block is a contiguous range of rows in one partition, such as a file split. Blocks are
    ordered by ``block_id``.
    """
    blocks = pin(
        df.withColumns({"_block": block_id, "_row": monotonically_increasing_id()})
    )
    block_sizes = blocks.groupBy(*by, "_block").agg(
        count("*").alias("_size"), F.min("_row").alias("_first_row")
    )
    return _add_offsets(blocks, block_sizes, by)


def _add_offsets(
    blocks: DataFrame, block_sizes: DataFrame, by: Sequence[str]
) -> DataFrame:
    # ``block_sizes`` has one row per task and group, which keeps the window and broadcast small.
    group_window = Window.partitionBy(*by)
    preceding_count = F.sum("_size").over(group_window.orderBy("_block")) - col("_size")
    offsets = block_sizes.select(
        *by,
        "_block",
        (preceding_count - col("_first_row")).alias("_offset"),
        F.sum("_size").over(group_window).alias("n_total"),
    )
    return (
        blocks.join(broadcast(offsets), [*by, "_block"])
        .withColumn("position", col("_row") + col("_offset"))
        .drop("_block", "_row", "_offset")
    )


def with_preceding_aggregate(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[str],
    agg_func: Callable[[str], Column],
    columns: Sequence[str],
) -> DataFrame:
    """Add ``earlier_NAME`` for each of ``columns``: ``agg_func`` over the group's preceding rows.

    ``agg_func`` must be able to merge its own partial results, as ``F.sum`` and ``F.min`` can.
    Each group is range-partitioned, and each partition is seeded with one row that aggregates all
    preceding partitions. ``order_by`` must not produce ties.
    """
    frame = Window.rowsBetween(Window.unboundedPreceding, -1)
    block_window = frame.partitionBy(*by).orderBy("_block")
    row_window = frame.partitionBy(*by, "_block").orderBy(
        asc_nulls_first("_is_own"), *order_by
    )
    blocks = range_partition(df, [*by, *order_by])
    seed_rows = (
        blocks.groupBy(*by, "_block")
        .agg(*(agg_func(name).alias(name) for name in columns))
        .withColumns({name: agg_func(name).over(block_window) for name in columns})
        .dropna("all", subset=list(columns))
    )
    return (
        blocks.withColumn("_is_own", lit(True))
        .unionByName(seed_rows, allowMissingColumns=True)
        .withColumns(
            {f"earlier_{name}": agg_func(name).over(row_window) for name in columns}
        )
        .filter("_is_own")
        .drop("_block", "_is_own")
    )


def _integer_divide(dividend: Column, divisor: Column | int) -> Column:
    return call_function("div", dividend, lit(divisor))


def tile_start(tile: Column, n_total: Column, n_tiles: int) -> Column:
    """Return the first position of a zero-based tile; leading tiles each get one remainder row."""
    return tile * _integer_divide(n_total, n_tiles) + least(tile, n_total % n_tiles)


def tile_of(position: Column, n_total: Column, n_tiles: int) -> Column:
    """Return the zero-based tile of a position, like ``ntile`` without a single-task window."""
    tile_size = _integer_divide(n_total, n_tiles)
    remainder = n_total % n_tiles
    in_larger_tile = position < remainder * (tile_size + 1)
    return (
        when(in_larger_tile, _integer_divide(position, tile_size + 1))
        .otherwise(_integer_divide(position - remainder, greatest(tile_size, lit(1))))
        .cast("int")
    )


def rank_distinct_values(
    df: DataFrame, by: Sequence[str], value_col: str, weight: str | None = None
) -> DataFrame:
    """Return each group's distinct non-null values with ``count``, ``position`` and ``n_total``.

    With ``weight``, each row represents that many identical rows.
    """
    count_expr = (F.sum(weight) if weight else count("*")).alias("count")
    value_counts = (
        df.filter(isnotnull(value_col)).groupBy(*by, value_col).agg(count_expr)
    )
    return with_position(value_counts, [value_col], by, weight="count")


def exact_medians(
    df: DataFrame, by: Sequence[str], value_col: str, weight: str | None = None
) -> DataFrame:
    """Compute each group's exact ``median``, averaging the middle two values for even counts.

    Avoids Spark's built-in ``median``, which collects a group's distinct values in one task.
    """
    start = col("position")
    end = col("position") + col("count")
    lower, upper = (
        F.max(when((start <= middle) & (middle < end), col(value_col)))
        for middle in (
            _integer_divide(col("n_total") - 1, 2),
            _integer_divide(col("n_total"), 2),
        )
    )
    ranked_values = rank_distinct_values(df, by, value_col, weight)
    return ranked_values.groupBy(*by).agg(((lower + upper) / 2).alias("median"))


def exact_quantiles(
    df: DataFrame, by: Sequence[str], value_col: str, n_bins: int
) -> DataFrame:
    """Compute each group's exact ``quantiles`` in ascending order.

    These are the inclusive upper bounds of all but the last of ``n_bins`` equal-frequency bins.
    """
    quantile_position = _integer_divide(col("_part") * col("n_total") - 1, n_bins)
    return (
        rank_distinct_values(df, by, value_col)
        .withColumn("_part", explode(lit(list(range(1, n_bins)))))
        .filter(
            quantile_position.between(
                col("position"), col("position") + col("count") - 1
            )
        )
        .groupBy(*by)
        .agg(sort_array(collect_list(value_col)).alias("quantiles"))
    )
