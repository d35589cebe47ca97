"""Aggregate expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    covar_pop,
    lit,
    stddev_pop,
    try_divide,
    when,
)


def total(column: str, where: Column | None = None) -> Column:
    """Sum a column, optionally filtered by ``where``, returning 0 instead of null."""
    values = col(column) if where is None else when(where, col(column))
    return coalesce(F.sum(values), lit(0))


def correlation(left: str, right: str) -> Column:
    """Return the Pearson correlation, or null if either column is constant (``corr`` raises)."""
    both_vary = (F.min(left) < F.max(left)) & (F.min(right) < F.max(right))
    stddev_product = stddev_pop(left) * stddev_pop(right)
    return when(both_vary, try_divide(covar_pop(left, right), stddev_product))
