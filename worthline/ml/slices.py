"""Error slice analysis: find the feature value combinations with the highest model error.

A slice is the set of rows matching a few conditions, each selecting one bin of a different feature.
The search adds one condition per level and prunes slices that are too small to report. It makes one
pass per level and shuffles only the per-slice aggregates.
"""

from collections.abc import Iterator, Sequence
from functools import cache, partial, reduce
from itertools import combinations, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    concat,
    concat_ws,
    count,
    greatest,
    lit,
    posexplode,
    try_divide,
    zeroifnull,
)

from worthline.ml.encoding import category_as_string, split_columns_by_type
from worthline.ml.evaluation import absolute_error
from worthline.ml.screening import N_BINS, decile_bin
from worthline.ml.stored_params import literal
from worthline.operators.ordering import exact_quantiles
from worthline.shipping import ship_package
from worthline.sources.storage import pin

# Aggregate several batches at once to amortize the per-slice overhead, even for small slices.
BATCHES_PER_CHUNK = 8
TOTALS_SCHEMA = (
    "parent bigint, condition bigint, n_rows bigint, n_errors bigint, error double"
)


class SliceLimits(NamedTuple):
    """Thresholds on a slice's number of conditions, size and error relative to its parents."""

    max_conditions: int = 3
    min_rows: int = 20
    min_percent: int = 1
    min_ratio: float = 1.1


def error_slices(
    train_df: DataFrame,
    scored_df: DataFrame,
    features: Sequence[str],
    id_columns: Sequence[str] = ("source_id",),
    limits: SliceLimits = SliceLimits(),
) -> DataFrame:
    """Find slices of ``scored_df`` whose mean absolute error exceeds that of all their ancestors.

    Features are binned as in ``compute_feature_drift``. ``parent_mae`` is the highest MAE obtained
    by dropping some or all conditions, and ``mae`` must exceed ``min_ratio`` times that value.
    ``error_share`` is the slice's fraction of the total absolute error.
    """
    if limits.min_percent <= 0:
        raise ValueError(
            "min_percent must be positive; it is what bounds the number of slices."
        )
    features = sorted(features)
    row_conditions = array(*_condition_labels(train_df, features, id_columns))
    errors_df = pin(
        scored_df.select(absolute_error().alias("error"), row_conditions.alias("met"))
    )
    n_rows, total_error = errors_df.agg(count("*"), zeroifnull(F.sum("error"))).first()
    support = F.col("n_rows")
    is_frequent = (support >= limits.min_rows) & (
        100 * support >= limits.min_percent * n_rows
    )

    # Each feature combination has at most 100 / min_percent slices with minimum support. That
    # bounds the size of this collected list and of the tables broadcast below.
    by_condition = errors_df.select(posexplode("met")).groupBy("pos", "col")
    frequent = sorted(
        by_condition.agg(count("*").alias("n_rows")).filter(is_frequent).collect()
    )
    indexed_df = errors_df.select(
        "error", *_condition_indices([row[:2] for row in frequent])
    )
    _, columns = np.unique([row.pos for row in frequent], return_inverse=True)
    labels, results, parents = (
        literal([row.col for row in frequent], "array<string>"),
        [],
        None,
    )
    for level in range(1, limits.max_conditions + 1):
        keys = [f"condition_{i}" for i in range(level)]
        prefixes = [()] if parents is None else [row[:-1] for row in parents.collect()]
        totals = _aggregate_child_slices(indexed_df, columns, prefixes, keys).filter(
            is_frequent
        )
        slices = pin(
            _with_parent_mae(
                totals, keys, parents, total_error / max(n_rows, 1)
            ).select(
                *keys,
                "n_rows",
                try_divide("error", "n_errors").alias("mae"),
                "parent_mae",
                try_divide("error", lit(total_error)).alias("error_share"),
            )
        )
        parents = slices.select(*keys, greatest("mae", "parent_mae"))
        high_error = slices.filter(
            F.col("mae") > limits.min_ratio * F.col("parent_mae")
        )
        name = concat_ws(" & ", *(labels[F.col(key)] for key in keys)).alias("slice")
        results.append(
            high_error.select(name, lit(level).alias("n_conditions"), "*").drop(*keys)
        )
    return reduce(DataFrame.union, results)


def _condition_labels(
    train_df: DataFrame, features: list[str], id_columns: Sequence[str]
) -> list[Column]:
    """Build one string column per feature, describing the condition that each row matches."""
    numeric = [
        name
        for name in split_columns_by_type(train_df, features)[0]
        if name not in id_columns
    ]
    values = array(*(F.col(name).cast("double") for name in numeric)).cast(
        "array<double>"
    )
    exploded_df = train_df.select(posexplode(values).alias("place", "value"))
    edges = dict(exact_quantiles(exploded_df, ["place"], "value", N_BINS).collect())

    def build_label(name: str) -> Column:
        bin_value = category_as_string(train_df, name)
        if name in numeric:
            feature_edges = literal(edges.get(numeric.index(name), []), "array<double>")
            bin_value = decile_bin(F.col(name), feature_edges)
        label = concat(lit(f"{name}="), bin_value.cast("string"))
        return coalesce(label, lit(f"{name} is null"))

    return list(map(build_label, features))


def _condition_indices(conditions: Sequence[tuple[int, str]]) -> list[Column]:
    """Build one column per feature in ``conditions``, holding the matching condition's index.

    Rows that match no condition get the sentinel ``len(conditions)``.
    """
    by_feature = {}
    for index, (position, label) in enumerate(conditions):
        by_feature.setdefault(position, {})[label] = index
    exprs = {
        i: literal(ids, "map<string, int>")[F.col("met")[i]]
        for i, ids in by_feature.items()
    }
    return [
        coalesce(col, lit(len(conditions))).alias(f"input_{i}")
        for i, col in exprs.items()
    ]


def _aggregate_child_slices(
    indexed_df: DataFrame,
    columns: np.ndarray,
    parents: Sequence[tuple],
    keys: Sequence[str],
) -> DataFrame:
    """Aggregate every slice that extends one of ``parents`` with a condition on a later feature."""
    ship_package(indexed_df.sparkSession)
    parent_conditions = literal(parents, "array<array<bigint>>")[F.col("parent")]
    return (
        indexed_df.mapInArrow(partial(_batch_totals, columns, parents), TOTALS_SCHEMA)
        .groupBy("parent", F.col("condition").alias(keys[-1]))
        .agg(*(F.sum(name).alias(name) for name in ("n_rows", "n_errors", "error")))
        .withColumns({key: parent_conditions[i] for i, key in enumerate(keys[:-1])})
    )


def _batch_totals(
    columns: np.ndarray, parents: Sequence[tuple], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield partial slice aggregates for each chunk of Arrow batches.

    ``columns`` maps each condition to its column in the output of ``_condition_indices``.
    """
    while chunk := list(islice(batches, BATCHES_PER_CHUNK)):
        errors, *indices = (
            column.to_numpy() for column in pa.Table.from_batches(chunk).columns
        )
        is_null = pa.chunked_array(
            batch["error"].is_null() for batch in chunk
        ).to_numpy()
        if indices and (
            totals := list(_totals(columns, parents, indices, errors, is_null))
        ):
            field_names = [field.split()[0] for field in TOTALS_SCHEMA.split(",")]
            yield pa.record_batch(list(map(np.concatenate, zip(*totals))), field_names)


def _totals(
    columns: np.ndarray,
    parents: Sequence[tuple],
    condition_indices: Sequence[np.ndarray],
    errors: np.ndarray,
    is_null: np.ndarray,
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the ``TOTALS_SCHEMA`` fields for each parent's non-empty child slices."""
    index_matrix = np.column_stack(condition_indices).astype(
        np.min_scalar_type(len(columns))
    )
    errors = np.where(is_null, 0.0, errors)
    has_nulls = is_null.any()
    get_mask = cache(
        lambda condition: condition_indices[columns[condition]] == condition
    )
    bincount = partial(np.bincount, minlength=len(columns))
    for parent_id, parent in enumerate(parents):
        later_features = (
            index_matrix[:, columns[parent[-1]] + 1 :] if parent else index_matrix
        )
        if not (width := later_features.shape[1]):
            continue
        rows = np.flatnonzero(
            reduce(np.logical_and, map(get_mask, parent), np.ones_like(is_null))
        )
        ids = index_matrix.take(rows, axis=0)[:, -width:].astype(np.intp).ravel()
        counts = bincount(ids)
        sums = bincount(ids, errors.take(rows).repeat(width)).astype(float)
        n_valid = (
            counts - bincount(ids[is_null.take(rows).repeat(width)])
            if has_nulls
            else counts
        )
        seen = np.flatnonzero(counts[: len(columns)])
        yield np.full(len(seen), parent_id), seen, counts[seen], n_valid[seen], sums[
            seen
        ]


def _with_parent_mae(
    slices: DataFrame,
    keys: Sequence[str],
    parents: DataFrame | None,
    overall_mae: float,
) -> DataFrame:
    """Add ``parent_mae``, the highest MAE among each slice's ancestors.

    The inner joins drop no rows: if a slice has minimum support, so do all its parents.
    """
    slices = slices.withColumn("parent_mae", lit(overall_mae))
    for join_keys in filter(None, combinations(keys, len(keys) - 1)):
        slices = slices.join(
            broadcast(parents.toDF(*join_keys, "mae")), list(join_keys)
        )
        slices = slices.withColumn("parent_mae", greatest("parent_mae", "mae")).drop(
            "mae"
        )
    return slices
