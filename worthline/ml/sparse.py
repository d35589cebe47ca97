"""Sparse representation of encoded rows, whose size is independent of category cardinality.

A sparse row is a struct of the number of slots (``size``), ascending slot ``indices`` and their
``values``, with at most one entry per input feature.
"""

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_repeat,
    coalesce,
    col,
    from_json,
    get,
    lit,
    struct,
    to_json,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, StructType

SPARSE_ROW_SCHEMA = "struct<size:int,indices:array<int>,values:array<double>>"
# Up to this size, densifying a row is much cheaper than a JSON round trip.
MAX_DENSE_SLOTS = 64


def sparse_row(size: Column, indices: Column, values: Column) -> Column:
    """Build a sparse row struct from its fields."""
    return struct(size.alias("size"), indices.alias("indices"), values.alias("values"))


def as_sparse(df: DataFrame, column: str = "features") -> Column:
    """Convert an array column to sparse rows; return an already sparse column unchanged."""
    if not isinstance(df.schema[column].dataType, ArrayType):
        return col(column)
    return sparse_row(
        F.size(column), transform(column, lambda _, index: index), col(column)
    )


def as_vector(column: str = "features") -> Column:
    """Convert sparse rows to MLlib vectors, using dense vectors up to ``MAX_DENSE_SLOTS``."""
    is_narrow = col(column)["size"] <= MAX_DENSE_SLOTS
    return when(is_narrow, array_to_vector(_densify(column))).otherwise(
        _sparse_vector(column)
    )


def as_dense(column: str = "features") -> Column:
    """Convert sparse rows to dense arrays for output."""
    is_narrow = col(column)["size"] <= MAX_DENSE_SLOTS
    return when(is_narrow, _densify(column)).otherwise(
        vector_to_array(_sparse_vector(column))
    )


def _densify(column: str) -> Column:
    size, indices, values = (
        col(column)[field] for field in ("size", "indices", "values")
    )

    def get_slot_value(default: Column, slot: Column) -> Column:
        # Numeric slots come first and are in every row, so they need no search.
        searched_position = array_position(indices, slot).cast("int") - 1
        position = when(get(indices, slot) == slot, slot).otherwise(searched_position)
        return coalesce(get(values, position), default)

    return transform(array_repeat(lit(0.0), size), get_slot_value)


def _sparse_vector(column: str) -> Column:
    """Build a sparse vector in the JVM with a JSON round trip, since no cast produces one."""
    fields = struct(col(column).withField("type", lit(0)).alias("vector"))
    return from_json(to_json(fields), StructType().add("vector", VectorUDT()))["vector"]
