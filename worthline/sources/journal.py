"""Persist the progress of a long-running job so that it can resume after an interruption."""

import uuid
from collections.abc import Iterator, Sequence

from pyspark.sql import SparkSession

from worthline.sources.storage import is_write_complete, list_subfolders
from worthline.sources.tables import (
    create_arrow_table,
    read_small_table,
    write_small_table,
)


class AppendOnlyTable:
    """A small append-only table with one Parquet folder per entry. Spark reads it as ``folder/*``.

    Partially written entries are ignored. If ``folder`` is None, nothing is persisted.
    """

    def __init__(self, spark: SparkSession, folder: str | None, schema: str):
        self._spark = spark
        self._folder = folder
        self._schema = schema

    def append(self, rows: Sequence[Sequence]) -> None:
        """Append ``rows`` atomically."""
        if rows and self._folder:
            entry_path = f"{self._folder}/{uuid.uuid4().hex}"
            write_small_table(
                self._spark, create_arrow_table(rows, self._schema), entry_path
            )

    def read(self) -> Iterator[tuple]:
        """Yield all committed rows in no particular order."""
        for name in list_subfolders(self._spark, self._folder) if self._folder else ():
            if is_write_complete(self._spark, entry_path := f"{self._folder}/{name}"):
                yield from zip(
                    *read_small_table(self._spark, entry_path).to_pydict().values()
                )
