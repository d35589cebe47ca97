"""Feature bundling: pack several binned columns into one code to cut transfer and aggregation cost.

Low-cardinality or correlated columns have few distinct combinations. Rows are aggregated once per
*bundle* of such columns, and each combination's total is then added to its cells (histogram bins).
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np

# Below this many rows per code, mapping totals back to cells costs more than bundling saves.
MIN_ROWS_PER_CODE = 128


class Bundles(NamedTuple):
    """One array of globally numbered ``codes`` per bundle, with lookup tables to decode them.

    ``lines`` maps each column to its bundle, and ``cells`` maps each column and code to a cell.
    ``members`` concatenates the codes of each ``filled`` cell, with their offsets in ``starts``.
    """

    codes: np.ndarray
    lines: np.ndarray
    cells: np.ndarray
    members: np.ndarray
    filled: np.ndarray
    starts: np.ndarray

    @classmethod
    def of(cls, cells: np.ndarray) -> "Bundles":
        """Build bundles from a matrix of cell indices with shape ``(n_columns, n_rows)``."""
        bundle_ids, codes = _bundle_columns(cells)
        offsets = np.cumsum([0, *(bundle.max() + 1 for bundle in codes)])
        code_type = np.min_scalar_type(offsets[-1])
        codes = np.array(
            [
                (bundle + offset).astype(code_type)
                for bundle, offset in zip(codes, offsets)
            ]
        )
        cell_lookup = np.zeros((len(cells), offsets[-1]), cells.dtype)
        for column, bundle_id in enumerate(bundle_ids):
            cell_lookup[column, codes[bundle_id]] = cells[column]
        code_to_bundle = np.repeat(np.arange(len(codes)), np.diff(offsets))
        columns, members = np.nonzero(bundle_ids[:, None] == code_to_bundle)
        order = cell_lookup[columns, members].argsort(kind="stable")
        filled, starts = np.unique(
            cell_lookup[columns, members][order], return_index=True
        )
        return cls(
            codes,
            bundle_ids,
            cell_lookup,
            members[order].astype(code_type),
            filled,
            starts,
        )

    @property
    def n_codes(self) -> int:
        return self.cells.shape[1]

    def column(self, index: int) -> np.ndarray:
        """Decode one column into a cell index per row."""
        return self.cells[index].take(self.codes[self.lines[index]], mode="wrap")

    def add_to(
        self,
        histograms: np.ndarray,
        histogram_ids: np.ndarray,
        rows: np.ndarray,
        weights: np.ndarray,
    ) -> None:
        """Add each row's weight to its cells in the histogram given by ``histogram_ids``.

        ``rows`` holds row indices, in ascending order within each histogram.
        """
        totals = np.zeros((len(histograms), self.n_codes), complex)
        offsets = histogram_ids * self.n_codes
        for bundle in self.codes:
            np.add.at(totals.ravel(), bundle.take(rows, mode="wrap") + offsets, weights)
        histograms[:, self.filled] += self._by_cell(totals)

    def totals(
        self, rows: slice, weights: Iterable[np.ndarray]
    ) -> Iterator[np.ndarray]:
        """Yield the totals per ``filled`` cell for each array of ``weights`` over a row slice.

        Arrays are summed two at a time as complex numbers, which is nearly as fast as summing one.
        """
        weights = iter(weights)
        pairs = np.zeros(rows.stop - rows.start, complex)
        for first in weights:
            second = next(weights, None)
            pairs.real, pairs.imag = first, 0 if second is None else second
            totals = np.zeros(self.n_codes, complex)
            for bundle in self.codes:
                np.add.at(totals, bundle[rows].astype(np.intp), pairs)
            by_cell = self._by_cell(totals)
            yield from (
                [by_cell.real] if second is None else [by_cell.real, by_cell.imag]
            )

    def _by_cell(self, totals: np.ndarray) -> np.ndarray:
        member_totals = totals.take(self.members, axis=-1, mode="wrap")
        return np.add.reduceat(member_totals, self.starts, axis=-1)


def _bundle_columns(cells: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Greedily assign each column to the bundle whose cardinality grows by the smallest factor.

    A column starts a new bundle if every existing one would exceed the cardinality limit.
    """
    max_codes = cells.shape[1] // MIN_ROWS_PER_CODE
    bundle_ids, bundles = [], []
    for column in cells:
        ranks, n_distinct = _dense_rank(column)
        candidates = [
            (n_joint / n_codes, bundle_id)
            for bundle_id, (codes, n_codes) in enumerate(bundles)
            if max(n_codes, n_distinct) <= max_codes
            and (
                n_joint := np.count_nonzero(_presence_mask(codes * n_distinct + ranks))
            )
            <= max_codes
        ]
        if candidates:
            _, bundle_id = min(candidates)
            bundles[bundle_id] = _dense_rank(bundles[bundle_id][0] * n_distinct + ranks)
        else:
            bundle_id = len(bundles)
            bundles.append((ranks, n_distinct))
        bundle_ids.append(bundle_id)
    return np.array(bundle_ids), [codes for codes, _ in bundles]


def _presence_mask(values: np.ndarray) -> np.ndarray:
    mask = np.zeros(int(values.max()) + 1, bool)
    mask[values] = True
    return mask


def _dense_rank(values: np.ndarray) -> tuple[np.ndarray, int]:
    """Return the zero-based dense rank of each value and the number of distinct values."""
    ranks = _presence_mask(values).cumsum(dtype=np.int32)
    return ranks.take(values) - 1, int(ranks[-1])
