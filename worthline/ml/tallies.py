"""Tree node histograms and histogram-based split finding.

Row counts and residual sums are packed into one complex number, ``count + 1j * sum``, so that each
operation aggregates both. Nodes on a level are numbered consecutively across all trees, so the
children of node ``i`` are ``2i`` and ``2i + 1`` on the next level.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from worthline.ml.binning import NO_SPLIT, Bins

# Histogram cells per batch, small enough for the working set to fit in the CPU cache.
SPLIT_BATCH_SIZE = 1 << 14


class Splits(NamedTuple):
    """Each node's best cut point, with totals for the ``whole`` node and its ``right`` child.

    The cut is ``NO_SPLIT`` if none reduces the error. ``figures`` holds the ``Tally``'s metrics.
    """

    nodes: np.ndarray
    cuts: np.ndarray
    whole: np.ndarray
    right: np.ndarray
    figures: np.ndarray

    @classmethod
    def joined(cls, partial_splits: Sequence["Splits"]) -> "Splits":
        """Concatenate the splits of different trees in one group and sum their metrics."""
        *fields, metrics = zip(*partial_splits)
        return cls(*map(np.concatenate, fields), sum(metrics))


class Tally(NamedTuple):
    """One group's aggregates from a pass: histograms in ascending node order and per-fit metrics.

    ``figures`` has two rows of metrics per fit, for its training and held-out rows. Each holds the
    sums of the absolute and squared residuals, and the task seconds spent since the last pass.
    """

    nodes: np.ndarray
    histograms: np.ndarray
    figures: np.ndarray

    def __reduce__(self):
        """Serialize only non-empty histogram cells, since most cells of a deep node are empty."""
        is_nonempty = self.histograms.real > 0
        cells = self.histograms[is_nonempty]
        counts = cells.real.astype(np.min_scalar_type(int(cells.real.max(initial=0))))
        packed = (
            is_nonempty.shape[1],
            np.packbits(is_nonempty, axis=1),
            counts,
            cells.imag.copy(),
        )
        return _unpack_histograms, (self.nodes, packed, self.figures)

    def plus(self, other: "Tally") -> "Tally":
        """Merge two tallies of the same nodes by summing their histograms and metrics."""
        return Tally(
            self.nodes, self.histograms + other.histograms, self.figures + other.figures
        )

    def divided(self, children: "Tally") -> "Tally":
        """Build the next level by histogram subtraction, given one child of each split node."""
        parents, sides = np.divmod(children.nodes, 2)
        siblings = (
            self.histograms[self.nodes.searchsorted(parents)] - children.histograms
        )
        positions = 2 * np.arange(len(parents)) + sides
        histograms = np.empty((2 * len(parents), siblings.shape[1]), complex)
        histograms[positions], histograms[positions ^ 1] = children.histograms, siblings
        return Tally(
            (2 * parents[:, None] + [0, 1]).ravel(), histograms, children.figures
        )

    def best_splits(self, bins: Bins) -> Splits:
        """Find the cut that most reduces each node's squared error, choosing the first on ties."""
        # Each row is counted once per column. Divide the real and imaginary parts separately to
        # keep the result exact.
        totals = (self.histograms.sum(axis=1).view(float) / bins.n_columns).view(
            complex
        )
        cuts = np.empty(len(totals), int)
        right_totals = np.empty_like(totals)
        nodes_per_batch = max(SPLIT_BATCH_SIZE // bins.n_cells, 1)
        for start in range(0, len(totals), nodes_per_batch):
            batch = slice(start, start + nodes_per_batch)
            right_by_cut = bins.right_of_cuts(self.histograms[batch])
            cuts[batch] = _split_gains(right_by_cut, totals[batch, None]).argmax(axis=1)
            right_totals[batch] = right_by_cut[
                np.arange(len(right_by_cut)), cuts[batch]
            ]
        cuts = np.where(_split_gains(right_totals, totals) > 0, cuts, NO_SPLIT)
        return Splits(self.nodes, cuts, totals, right_totals, self.figures)


def _unpack_histograms(nodes: np.ndarray, packed: tuple, figures: np.ndarray) -> Tally:
    n_cells, bitmask, counts, sums = packed
    histograms = np.zeros((len(bitmask), n_cells), complex)
    cells = np.empty(len(sums), complex)
    cells.real, cells.imag = counts, sums
    histograms[np.unpackbits(bitmask, axis=1, count=n_cells).view(bool)] = cells
    return Tally(nodes, histograms, figures)


def _split_gains(right_totals: np.ndarray, node_totals: np.ndarray) -> np.ndarray:
    """Return the squared error reduction times the node's size; exactly 0 if a child is empty."""
    gains = right_totals.imag * node_totals.real
    gains -= right_totals.real * node_totals.imag
    gains *= gains
    count_products = node_totals.real - right_totals.real
    count_products *= right_totals.real
    gains /= np.maximum(count_products, 1, out=count_products)
    return gains
