"""Candidate split thresholds for trees, from quantile bins of each feature slot over all rows.

A *cell* is a global bin index across all slots; cell 0 is reserved for missing entries. A *cut* is
a candidate split: cut ``c`` lies just before cell ``c + 1`` and routes a row right if it falls in
that cell or a later one of the same slot. Rows without an entry for the slot go left, which is
correct for the implicit 0 of a one-hot indicator. The final cut, index -1, routes every row left.
"""

from collections import defaultdict
from collections.abc import Collection
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, expr, get, posexplode, when

from worthline.concurrency import run_all
from worthline.ml.entries import SparseBatch
from worthline.operators.ordering import rank_distinct_values

NO_SPLIT = -1


class Bins(NamedTuple):
    """Per-cut metadata: the slot, the threshold, the slot's last cell and the slot's column.

    Mutually exclusive slots, such as the one-hot indicators of one feature, share a column. A
    binned row therefore stores one small integer per feature, regardless of cardinality.
    """

    slots: np.ndarray
    thresholds: np.ndarray
    last_cells: np.ndarray
    columns: np.ndarray

    @property
    def n_cells(self) -> int:
        return len(self.slots)

    @property
    def n_columns(self) -> int:
        return int(self.columns.max()) + 1

    def cells_of(self, features: SparseBatch) -> np.ndarray:
        """Bin sparse rows into a matrix of cell indices with shape ``(n_columns, n_rows)``."""
        rows = features.rows()
        slots = features.slots
        values = features.values
        cell_ids = np.searchsorted(
            _pack_pairs(self.slots, self.thresholds)[:-1], _pack_pairs(slots, values)
        )
        is_known = self.slots[cell_ids - 1] == slots
        cells = np.zeros((self.n_columns, features.n_rows), self.last_cells.dtype)
        cells[self.columns[cell_ids[is_known] - 1], rows[is_known]] = cell_ids[is_known]
        return cells

    def right_of_cuts(self, histograms: np.ndarray) -> np.ndarray:
        """Compute each cut's right-child total from histograms of per-cell totals."""
        cumulative = histograms.cumsum(axis=1)
        right_totals = cumulative.take(self.last_cells, axis=1)
        right_totals -= cumulative
        return right_totals


def _pack_pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Pack pairs into complex numbers, which NumPy sorts lexicographically."""
    return np.column_stack([first, second]).astype(float).view(complex).ravel()


def fit_bins(df: DataFrame, parts: Collection[str], max_bins: int) -> dict[str, Bins]:
    """Fit bins for each ``group`` of encoded rows, using the values in the given ``parts``.

    A slot with at most ``max_bins`` distinct values gets one bin per value. Other slots are split
    at exact quantiles, so the result is independent of partitioning and row order.
    """
    entries = df.select(
        "*", posexplode("features.indices").alias("place", "slot")
    ).select(
        "group",
        "part",
        "slot",
        col("features.values")[col("place")].alias("value"),
        get("features.indices", col("place") - 1).alias("previous"),
    )
    ranges, predecessors = run_all(
        df.sparkSession,
        partial(
            _compute_bin_ranges, entries.filter(col("part").isin(*parts)), max_bins
        ),
        entries.groupBy("group", "slot").agg(F.max("previous")).dropna().collect,
    )
    previous_slots = defaultdict(dict)
    for group, slot, previous_slot in predecessors:
        previous_slots[group][slot] = previous_slot
    bins = {
        group: _build_bins(slots, previous_slots[group])
        for group, slots in ranges.items()
    }
    return defaultdict(lambda: _build_bins({}, {}), bins)


def _compute_bin_ranges(
    entries: DataFrame, max_bins: int
) -> dict[str, dict[int, list]]:
    """Return the min and max value of up to ``max_bins`` bins per group and slot."""
    keys = ["group", "slot"]
    values = rank_distinct_values(entries, keys, "value")
    distinct_counts = values.groupBy(*keys).agg(count("*").alias("n_distinct"))
    # Using the midpoint of a value's rank range gives a very frequent value its own bin.
    quantile = expr(f"(2 * position + count) * {max_bins} div (2 * n_total)")
    bin_id = when(col("n_distinct") > max_bins, quantile).otherwise(col("position"))
    # The counts have only one row per model slot, so they are safe to broadcast.
    bins = values.join(broadcast(distinct_counts), keys).groupBy(*keys, bin_id)
    ranges = defaultdict(lambda: defaultdict(list))
    for group, slot, _, *bounds in sorted(
        bins.agg(F.min("value"), F.max("value")).collect()
    ):
        ranges[group][slot].append(bounds)
    return ranges


def _build_bins(ranges: dict[int, list], previous_slots: dict[int, int]) -> Bins:
    """Build ``Bins`` from each slot's bin ranges.

    ``previous_slots`` maps a slot to the highest earlier slot that co-occurs with it in any row.
    """
    cuts, column, column_start = [], 0, 0
    for slot, bins in ranges.items():
        if previous_slots.get(slot, -1) >= column_start:
            column, column_start = column + 1, slot
        lows, highs = np.array(bins).T
        thresholds = [
            lows[0] / 2 if lows[0] > 0 else -np.inf,
            *_midpoints(highs[:-1], lows[1:]),
        ]
        last_cell = len(cuts) + len(bins)
        cuts += [(slot, threshold, last_cell, column) for threshold in thresholds]
    cuts.append((NO_SPLIT, np.inf, len(cuts), 0))
    bins = Bins(*map(np.array, zip(*cuts)))
    return bins._replace(
        last_cells=bins.last_cells.astype(np.min_scalar_type(len(cuts)))
    )


def _midpoints(lower: np.ndarray, upper: np.ndarray) -> np.ndarray:
    """Return the midpoints, falling back to ``lower`` where a midpoint rounds up to ``upper``."""
    midpoints = (lower + upper) / 2
    return np.where(midpoints < upper, midpoints, lower)
