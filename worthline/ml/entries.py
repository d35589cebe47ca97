"""Sparse rows as a task sees them.

Every worker that grows trees loads this module, so it must not import MLlib, which brings pandas.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import TYPE_CHECKING, NamedTuple

import numpy as np

from worthline.ml.arrow_arrays import as_numpy

if TYPE_CHECKING:
    import pyarrow as pa


class SparseBatch(NamedTuple):
    """A batch of sparse rows within a task: the rows' numbers of entries, and all those in turn."""

    lengths: np.ndarray
    slots: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, rows: pa.StructArray) -> SparseBatch:
        """The entries of an Arrow column of sparse rows."""
        indices = rows.field("indices")
        values = rows.field("values")
        fields = indices.value_lengths(), indices.flatten(), values.flatten()
        return cls(*map(as_numpy, fields))

    @property
    def n_rows(self) -> int:
        return len(self.lengths)

    def rows(self) -> np.ndarray:
        """The row of each entry."""
        return np.repeat(np.arange(self.n_rows), self.lengths)

    def columns(self, slots: Sequence[int]) -> Iterator[np.ndarray]:
        """For some slots in turn, every row's value; 0 where it has no entry."""
        narrow = self.slots.astype(np.min_scalar_type(self.slots.max(initial=0)))
        order = narrow.argsort(kind="stable")
        rows = self.rows()
        ordered = self.slots.take(order)
        for first, end in zip(
            ordered.searchsorted(slots), ordered.searchsorted(slots, "right")
        ):
            column = np.zeros(self.n_rows)
            column[rows.take(order[first:end])] = self.values.take(order[first:end])
            yield column
