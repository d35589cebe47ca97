"""Column expressions shared by the corpus operators."""

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    lit,
    regexp_count,
    sha2,
    struct,
    transform,
    unhex,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from worthline.shipping import ship_package

# Approximate bytes of text processed in Python at a time. A longer text is never split.
SLICE_BYTES = 1 << 20


def text_or_empty(column: str = "text") -> Column:
    """Return a text column with nulls replaced by empty strings."""
    return coalesce(col(column), lit(""))


def count_words(text: Column) -> Column:
    """Count words separated by ASCII whitespace."""
    return regexp_count(text, lit(r"[^\x20\x09-\x0D]+")).cast("long")


def sha256_digest(text: Column) -> Column:
    """Return the 32-byte SHA-256 digest of a text."""
    return unhex(sha2(text, 256))


def document_key() -> Column:
    """Return the key for joining results back to documents. Supports null and duplicate ids."""
    return struct("doc_id", xxhash64(text_or_empty()).alias("text_hash"))


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often lambdas reference it."""
    return transform(array(value), lambda bound: func(bound))[0]


def unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix ``name`` with underscores until it does not collide with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add a struct's fields as top-level columns, replacing columns of the same name."""
    temp_name = unique_column_name(df, "record")
    with_struct = df.withColumn(temp_name, struct_col)
    fields = with_struct.schema[temp_name].dataType.names
    return with_struct.withColumns(
        {field: col(temp_name)[field] for field in fields}
    ).drop(temp_name)


def map_slices(
    text: Column, func: Callable[[list[bytes]], Any], result_ddl: str
) -> Column:
    """Apply ``func`` to small batches of UTF-8 texts in an Arrow UDF.

    ``func`` must return one value per text. Only the text column leaves the JVM. The UDF is marked
    nondeterministic solely to stop Catalyst from re-evaluating it for every filter on its result.
    """
    ship_package(SparkSession.active())
    result_type = DataType.fromDDL(result_ddl)
    arrow_type = to_arrow_type(result_type)

    def map_text(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for texts in _iter_slices(batch):
                yield pa.array(func(texts.to_pylist()), arrow_type)

    content = coalesce(text.cast("binary"), lit(b""))
    return arrow_udf(map_text, result_type).asNondeterministic()(content)


def map_texts(text: Column, func: Callable[[bytes], Any], result_ddl: str) -> Column:
    """Apply ``func`` to each text individually, using ``map_slices``."""
    return map_slices(text, lambda texts: list(map(func, texts)), result_ddl)


def as_string(content: bytes) -> str:
    """Decode UTF-8, replacing invalid bytes with U+FFFD."""
    return content.decode(errors="replace")


def _iter_slices(texts: pa.Array) -> Iterator[pa.Array]:
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    split_indices = np.flatnonzero(np.diff(end_offsets // SLICE_BYTES)) + 1
    for start, end in pairwise([0, *split_indices, len(texts)]):
        yield texts[start:end]
