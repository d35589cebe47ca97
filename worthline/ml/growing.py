"""Level-wise tree growth for several model fits at once, one tree per fit."""

import numpy as np

from worthline.ml.binning import NO_SPLIT, Bins
from worthline.ml.histograms import NO_HISTOGRAM, HistogramRequest, Routes
from worthline.ml.tallies import Splits

# Memory limit for the histograms of one pass. Trees that do not fit are deferred to a later batch.
MAX_HISTOGRAM_BYTES = 48 << 20


def histogram_bytes(bins: Bins, max_depth: int) -> int:
    """Return the maximum histogram size, in bytes, that one tree needs in a single pass."""
    return 2 ** max(max_depth - 2, 0) * bins.n_cells * np.dtype(complex).itemsize


class TreeGrower:
    """Grows one round of trees for the fits that share ``bins``; a fit of depth 0 gets no tree.

    Call ``request``, pass the resulting splits to ``split``, and repeat while ``is_open``. Only
    the smaller child of a split is aggregated; its sibling is derived by histogram subtraction.
    """

    def __init__(self, bins: Bins, depths: np.ndarray):
        self._bins, self._depths = bins, depths
        self.cuts = np.empty((len(depths), 0), int)
        # ``count + 1j * residual sum`` for each node of the deepest level, indexed across all trees.
        self._totals: np.ndarray | None = None
        self._asked = np.arange(len(depths))

    @property
    def is_open(self) -> bool:
        return len(self._asked) > 0

    def request(self) -> HistogramRequest:
        """Build the histogram request for the next pass."""
        histogram_indices = np.full(
            (len(self.cuts), self.cuts.shape[1] + 1), NO_HISTOGRAM
        )
        histogram_indices.flat[self._asked] = np.arange(len(self._asked))
        tree_indices = np.unique(self._asked // histogram_indices.shape[1])
        routes = Routes.of(self._bins, self.cuts[tree_indices])
        return HistogramRequest(
            tree_indices,
            routes,
            histogram_indices[tree_indices],
            self._asked,
            self._bins.n_cells,
        )

    def split(self, best_splits: Splits) -> None:
        """Add a level, applying each node's best split in trees still below their maximum depth."""
        if self._totals is None:
            self._totals = best_splits.whole[best_splits.nodes.argsort()]
        level_width = self.cuts.shape[1] + 1
        remaining_depth = self._depths[best_splits.nodes // level_width] - (
            level_width.bit_length() - 1
        )
        split_mask = (best_splits.cuts != NO_SPLIT) & (remaining_depth > 0)
        nodes = best_splits.nodes[split_mask]

        cuts = np.full(len(self._totals), NO_SPLIT)
        right_totals = np.zeros_like(self._totals)
        cuts[nodes], right_totals[nodes] = (
            best_splits.cuts[split_mask],
            best_splits.right[split_mask],
        )
        self._add_level(cuts, right_totals)

        child_counts = self._totals.real.reshape(-1, 2)[nodes]
        can_split_further = (remaining_depth[split_mask] > 1) & (
            child_counts.max(axis=1) > 1
        )
        self._asked = np.sort(
            (2 * nodes + child_counts.argmin(axis=1))[can_split_further]
        )

    def leaves(self) -> tuple[np.ndarray, np.ndarray]:
        """Pad all trees to the greatest depth and return each leaf's row count and mean residual."""
        while self.cuts.shape[1].bit_length() < self._depths.max():
            self._add_level(
                np.full(len(self._totals), NO_SPLIT), np.zeros_like(self._totals)
            )
        totals = self._totals.reshape(len(self.cuts), -1)
        return totals.real, totals.imag / np.maximum(totals.real, 1)

    def _add_level(self, cuts: np.ndarray, right_totals: np.ndarray) -> None:
        self.cuts = np.hstack([self.cuts, cuts.reshape(len(self.cuts), -1)])
        self._totals = np.column_stack(
            [self._totals - right_totals, right_totals]
        ).ravel()
