"""Skew-aware joins and deduplication.

Spark's adaptive skew join optimisation does not apply here, because it skips joins where one side
is an aggregate on the join key. Instead, skewed keys are detected up front and only they are salted.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    to_json,
    zeroifnull,
)
from pyspark.sql.types import BooleanType, DatetimeType, NumericType

from worthline.operators.cleaning import deduplicate_rows
from worthline.sources.schemas import LINE_NO
from worthline.sources.storage import pin

MAX_BROADCAST_ROWS = 1_000_000
# Applies to string and nested columns, whose size is not bounded by the row count.
MAX_BROADCAST_BYTES = 64 << 20
ROWS_PER_SLICE = 100_000
PROBES_PER_SLICE = 100
MAX_SALT_BUCKETS = 65_536
MAX_SKEWED_KEYS = 10_000


class SkewedKeys:
    """The keys of ``rows`` that are too frequent for one task, with a salt bucket count for each.

    Frequencies are estimated once, on construction, from a small sample of the key columns. They
    affect only partitioning, never results. The key list is small enough to broadcast, and a key
    cut off by its size limit holds at most about 0.01% of the rows. An empty instance is falsy.
    """

    def __init__(self, rows: DataFrame, keys: Sequence[str] = ("uid",)):
        self.keys = list(keys)
        n_buckets = least(ceil(count("*") / PROBES_PER_SLICE), lit(MAX_SALT_BUCKETS))
        top_keys = (
            rows.select(self.keys)
            .sample(min(1.0, PROBES_PER_SLICE / ROWS_PER_SLICE), seed=0)
            .groupBy(self.keys)
            .agg(n_buckets.cast("int").alias("_slices"))
            .filter(col("_slices") > 1)
            .orderBy(desc("_slices"))
            .limit(MAX_SKEWED_KEYS)
        )
        arrow_table = top_keys.toArrow()
        self._table = (
            rows.sparkSession.createDataFrame(arrow_table, top_keys.schema)
            if arrow_table
            else None
        )

    def __bool__(self) -> bool:
        return self._table is not None

    def _match(self, rows: DataFrame, how: str) -> DataFrame:
        """Join to the broadcast key list. The join is null-safe, as null can be a skewed key."""
        key_aliases = {key: f"_busy_{key}" for key in self.keys}
        conditions = [
            col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()
        ]
        broadcast_keys = broadcast(self._table.withColumnsRenamed(key_aliases))
        return rows.join(broadcast_keys, conditions, how).drop(*key_aliases.values())

    def split(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``rows`` by key into a ``(non_skewed, skewed)`` pair."""
        if not self:
            return rows, rows.limit(0)
        return self._match(rows, "left_anti"), self._match(rows, "left_semi")

    @property
    def salted_keys(self) -> list[str]:
        """The join keys, including the salt column if any key is skewed."""
        return [*self.keys, "_slice"] if self else self.keys

    def deal(self, rows: DataFrame, by: Sequence[str]) -> DataFrame:
        """Assign each row of a skewed key to a salt bucket by hashing the ``by`` columns."""
        return self._with_slice(rows, lambda n_buckets: pmod(F.hash(*by), n_buckets))

    def copy(self, table: DataFrame) -> DataFrame:
        """Replicate each row of a skewed key across all of its salt buckets."""
        return self._with_slice(
            table, lambda n_buckets: explode(sequence(lit(0), n_buckets - 1))
        )

    def _with_slice(self, rows: DataFrame, salt_fn) -> DataFrame:
        if not self:
            return rows
        salt = salt_fn(coalesce("_slices", lit(1))).alias("_slice")
        return self._match(rows, "left").select(*rows.columns, salt)

    def thinned(self, log: DataFrame) -> DataFrame:
        """Deduplicate the rows of skewed keys, passing other rows through without a shuffle."""
        non_skewed_rows, skewed_rows = self.split(log)
        return non_skewed_rows.unionByName(deduplicate_rows(skewed_rows))

    def deal_distinct(self, log: DataFrame) -> DataFrame:
        """Deduplicate a log, partitioning by ``salted_keys`` so that a join can reuse the shuffle.

        Duplicates of a row must land in the same task, so skewed keys are deduplicated first.
        """
        salted_log = self.deal(self.thinned(log), log.drop(LINE_NO).columns)
        return deduplicate_rows(salted_log.repartition(*self.salted_keys))


def deduplicate_log(log: DataFrame) -> DataFrame:
    """Deduplicate a log, partitioned so that grouping by ``uid`` needs little or no shuffling."""
    return SkewedKeys(log).deal_distinct(log).drop("_slice")


def deduplicate_and_join(
    log: DataFrame, visitors: DataFrame, how: str = "inner", where: Column | None = None
) -> DataFrame:
    """Deduplicate a log and apply a salted join to a table keyed by ``uid``, in one shuffle."""
    skewed_keys = SkewedKeys(log)
    joined = _join(
        skewed_keys.deal_distinct(log),
        skewed_keys.copy(visitors),
        skewed_keys.salted_keys,
        how,
        where,
    )
    return joined.drop("_slice")


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str] = ("uid",),
    how: str = "inner",
    where: Column | None = None,
) -> DataFrame:
    """Join ``rows`` to a ``table`` with few rows per key, salting the skewed keys of ``rows``.

    The salt is a hash of the whole row, so duplicates should at least differ in ``line_no``.
    ``how`` is inner, left, left_semi or left_anti, and ``where`` is an extra join condition.
    """
    skewed_keys = SkewedKeys(rows, keys)
    joined = _join(
        skewed_keys.deal(rows, rows.columns),
        skewed_keys.copy(table),
        skewed_keys.salted_keys,
        how,
        where,
    )
    return joined.drop("_slice")


class LookupTable:
    """A table that is expected to be small, such as one with a row per source or month.

    It is materialized and measured on construction. If it fits the broadcast limits, it is
    broadcast to avoid shuffling the other side; otherwise a salted join is used.
    """

    def __init__(
        self, table: DataFrame, keys: Sequence[str], where: Column | None = None
    ):
        self._table = pin(table)
        self._is_small = _is_broadcastable(self._table)
        self._keys = keys
        self._where = where

    def attach(self, rows: DataFrame, how: str = "left") -> DataFrame:
        """Join the table to ``rows`` on its keys and its extra condition."""
        if self._is_small:
            return _join(rows, broadcast(self._table), self._keys, how, self._where)
        return salted_join(rows, self._table, self._keys, how, self._where)


def _is_broadcastable(table: DataFrame) -> bool:
    fixed_width_types = BooleanType, DatetimeType, NumericType
    variable_width_columns = [
        field.name
        for field in table.schema
        if not isinstance(field.dataType, fixed_width_types)
    ]
    row_bytes = (
        octet_length(to_json(struct(variable_width_columns)))
        if variable_width_columns
        else lit(0)
    )
    n_rows, n_bytes = table.agg(count("*"), zeroifnull(F.sum(row_bytes))).first()
    return n_rows <= MAX_BROADCAST_ROWS and n_bytes <= MAX_BROADCAST_BYTES


def _join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str,
    where: Column | None,
) -> DataFrame:
    """Equi-join with an optional extra condition, keeping the columns of ``rows`` first."""
    key_aliases = {key: f"_table_{key}" for key in keys}
    conditions = [col(key) == col(alias) for key, alias in key_aliases.items()]
    if where is not None:
        conditions.append(where)
    return rows.join(table.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )
