"""Vectorized tree traversal for batches of rows, using one small-integer comparison per split."""

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

import numpy as np

from worthline.ml.binning import NO_SPLIT
from worthline.ml.entries import SparseBatch


def find_leaf_indices(
    n_nodes: int, get_right_mask: Callable[[int], np.ndarray | None], node: int = 0
) -> np.ndarray:
    """Return each row's leaf index.

    ``get_right_mask`` returns a mask of the rows a node sends right, or ``None`` for no split.
    """
    if node >= n_nodes:
        return np.min_scalar_type(n_nodes).type(node - n_nodes)
    left = find_leaf_indices(n_nodes, get_right_mask, 2 * node + 1)
    if (mask := get_right_mask(node)) is None:
        return left
    leaves = (
        find_leaf_indices(n_nodes, get_right_mask, 2 * node + 2) - left
    ) * mask.view(np.uint8)
    leaves += left
    return leaves


class TreeScorer(NamedTuple):
    """A batch scorer that stores each split threshold as its rank in the slot's ``thresholds``."""

    thresholds: dict[int, np.ndarray]
    slots: np.ndarray
    ranks: np.ndarray
    leaf_values: np.ndarray

    @classmethod
    def of(
        cls, slots: np.ndarray, thresholds: np.ndarray, leaf_values: np.ndarray
    ) -> "TreeScorer":
        """Build a scorer from the ``Trees`` fields of the same names."""
        distinct = {}
        ranks = np.zeros(slots.shape, np.int32)
        for slot in np.unique(slots[slots != NO_SPLIT]).tolist():
            slot_mask = slots == slot
            distinct[slot], ranks[slot_mask] = np.unique(
                thresholds[slot_mask], return_inverse=True
            )
        return cls(distinct, slots.astype(np.int32), ranks, leaf_values)

    def predict(self, batch: SparseBatch) -> np.ndarray:
        """Return the sum of all tree predictions for each row."""
        binned = self._passed(batch)
        predictions = np.zeros(batch.n_rows)
        for tree, values in enumerate(self.leaf_values):
            get_right_mask = partial(self._goes_right, binned, tree)
            predictions += values.take(
                find_leaf_indices(len(values) - 1, get_right_mask)
            )
        return predictions

    def changes(
        self,
        batch: SparseBatch,
        donors: SparseBatch,
        slot_to_feature: np.ndarray,
        n_features: int,
    ) -> np.ndarray:
        """Return the prediction change per feature and row when the donor's value is substituted.

        Only trees that split on the feature are traversed again, and only those splits recomputed.
        """
        binned = self._passed(batch)
        donor_bins = self._passed(donors)
        deltas = np.zeros((n_features, batch.n_rows))
        for tree, (slots, values) in enumerate(zip(self.slots, self.leaf_values)):
            nodes = np.flatnonzero(slots != NO_SPLIT)
            masks = {
                node: self._goes_right(binned, tree, node) for node in nodes.tolist()
            }
            base = values.take(find_leaf_indices(len(slots), masks.get))
            split_features = slot_to_feature[slots[nodes]]
            for feature in set(split_features.tolist()):
                affected = nodes[split_features == feature].tolist()
                new_masks = masks | {
                    node: self._goes_right(donor_bins, tree, node) for node in affected
                }
                deltas[feature] += (
                    values.take(find_leaf_indices(len(slots), new_masks.get)) - base
                )
        return deltas

    def _passed(self, batch: SparseBatch) -> dict[int, np.ndarray]:
        """Bin each slot used in a split by counting the thresholds each row's value exceeds."""
        columns = zip(self.thresholds.items(), batch.columns(list(self.thresholds)))
        return {
            slot: thresholds.searchsorted(values).astype(
                np.min_scalar_type(len(thresholds))
            )
            for (slot, thresholds), values in columns
        }

    def _goes_right(
        self, binned: dict[int, np.ndarray], tree: int, node: int
    ) -> np.ndarray | None:
        slot = self.slots.item(tree, node)
        return None if slot == NO_SPLIT else binned[slot] > self.ranks.item(tree, node)
