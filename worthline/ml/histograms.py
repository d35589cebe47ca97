"""Distributed histogram aggregation for tree training, over binned rows and their residuals.

Each group's rows are stored once, in cached blocks, with a residual vector and a training mask for
each of its fits. A pass is one Spark aggregation of row counts and residual sums by fit, node and
histogram cell. The histograms are shuffled by tree, and the driver collects only each node's best
split. A pass with very few tasks skips the shuffle, which would take longer than the pass itself.

A job makes thousands of passes over the same blocks. They run on an RDD, as MLlib's own trees do,
because planning a query for each would take longer than the pass itself.
"""

import math
import pickle
import time
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import cache, partial, reduce
from itertools import chain, groupby
from typing import TYPE_CHECKING, NamedTuple

import numpy as np
from pyspark import RDD, Broadcast, StorageLevel
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, xxhash64

from worthline.ml.arrow_arrays import (
    to_arrow_array,
    as_numpy,
    to_singleton_binary_array,
)
from worthline.ml.binning import Bins
from worthline.ml.bundles import Bundles
from worthline.ml.entries import SparseBatch
from worthline.ml.resampling import bootstrap_counts
from worthline.ml.tallies import Splits, Tally
from worthline.ml.tree_scores import find_leaf_indices
from worthline.shipping import ship_package
from worthline.short_tasks import collect_promptly, shorten_delays, cache_jvm_classes
from worthline.sources.storage import pin, remove_checkpoint, configure_checkpoint_dir

if TYPE_CHECKING:
    import pyarrow as pa

# Binned rows are shuffled in chunks small enough to avoid skew, then concatenated into blocks.
ROWS_PER_CHUNK = 1 << 11
ROWS_PER_BLOCK = 1 << 17
# Workload is measured in residuals: rows times fits.
RESIDUALS_PER_BLOCK = 1 << 21
MIN_RESIDUALS_PER_TASK = 400_000
MAX_RESIDUALS_PER_TASK = 1 << 23
# The driver merges histograms from at most this many small tasks per group.
MERGED_AT_ONCE = 5
# A shuffle slows a short pass by about this factor, which a few extra tasks do not offset.
SHUFFLE_COST_FACTOR = 2
# After an executor is lost, at most this many rounds of block updates are recomputed.
ROUNDS_PER_CHECKPOINT = 10

NO_HISTOGRAM = -1

# Maps a column index to every row's histogram cell in that column.
ColumnGetter = Callable[[int], np.ndarray]


class Routes(NamedTuple):
    """Split rules with one array row per tree. Node ``i`` has children ``2i + 1`` and ``2i + 2``.

    A row goes right if its cell in the node's column is in ``(last_cells - widths, last_cells]``.
    """

    columns: np.ndarray
    last_cells: np.ndarray
    widths: np.ndarray

    @classmethod
    def of(cls, bins: Bins, cuts: np.ndarray) -> "Routes":
        """Build the split rules for trees given as one cut per node."""
        last_cells = bins.last_cells[cuts]
        widths = (last_cells - cuts % bins.n_cells).astype(last_cells.dtype)
        return cls(bins.columns[cuts], last_cells, widths)

    def goes_right(
        self, get_column: ColumnGetter, tree: int, node: int
    ) -> np.ndarray | None:
        """Return a mask of the rows a node would send right, or ``None`` if it has no split."""
        if width := self.widths.item(tree, node):
            # Cells are unsigned, so the difference wraps to a large value past the last cell.
            return (
                self.last_cells.item(tree, node)
                - get_column(self.columns.item(tree, node))
                < width
            )
        return None

    def leaves(self, get_column: ColumnGetter, tree: int) -> np.ndarray:
        """Return each row's leaf index in a tree."""
        return find_leaf_indices(
            self.columns.shape[1], partial(self.goes_right, get_column, tree)
        )

    def rows_at(
        self,
        get_column: ColumnGetter,
        tree: int,
        leaves: Iterable[int],
        row_mask: np.ndarray,
    ) -> Iterator[np.ndarray]:
        """Yield, for each given leaf, the indices of the rows in ``row_mask`` that reach it."""
        n_nodes = self.columns.shape[1]
        node_masks = {0: row_mask}
        for leaf in leaves:
            for height in range(n_nodes.bit_length(), 0, -1):
                node = ((n_nodes + leaf + 1) >> height) - 1
                if (mask := node_masks.pop(node, None)) is not None:
                    right = mask & self.goes_right(get_column, tree, node)
                    node_masks[2 * node + 1], node_masks[2 * node + 2] = (
                        mask ^ right,
                        right,
                    )
            yield node_masks.pop(n_nodes + leaf).nonzero()[0]


class Start(NamedTuple):
    """The initial state of a fit: its training parts, base prediction and any existing trees."""

    parts: Sequence[str]
    constant: float
    unit: float
    cuts: np.ndarray = np.empty(0, int)
    leaf_values: np.ndarray = np.empty(0)

    @classmethod
    def at_mean(
        cls,
        parts: Sequence[str],
        labels: Sequence[float],
        bins: Bins,
        max_copies: int = 1,
    ) -> "Start":
        """Create a state with no trees from the count, mean and standard deviation in ``labels``.

        Uses the smallest quantization unit that keeps all sums exact, provided that no row is
        sampled more than ``max_copies`` times.
        """
        n_rows, mean, stddev = labels
        # The squared error never increases, which bounds every residual sum that a split needs.
        max_sum = n_rows * (stddev + 1e-9 * abs(mean)) * bins.n_columns * max_copies
        unit = math.ulp(2 * max_sum or 1.0)
        return cls(parts, float(quantize(mean, unit)), unit)


class BoostingRound(NamedTuple):
    """One new tree for each fit indexed by ``lines``. Other fits have finished and are dropped."""

    lines: np.ndarray
    routes: Routes
    leaf_values: np.ndarray


class HistogramRequest(NamedTuple):
    """The node histograms to compute in one pass.

    ``wanted`` holds a histogram index for each fit in ``lines`` and each leaf of ``routes``.
    ``nodes`` identifies the node of each histogram, as in ``Tally``.
    With ``resamples``, a fit may be listed several times, each with its own bootstrap sample.
    """

    lines: np.ndarray
    routes: Routes
    wanted: np.ndarray
    nodes: np.ndarray
    n_cells: int
    resamples: np.ndarray | None = None

    @property
    def level(self) -> int:
        return self.routes.columns.shape[1].bit_length()


ABSOLUTE, SQUARED, SECONDS = range(3)
OWN, HELD_OUT = range(2)


class Block(NamedTuple):
    """Binned rows from one group, with a training mask (``is_own``) and ``residuals`` per fit."""

    group: str
    keys: np.ndarray | None
    bundles: Bundles
    is_own: np.ndarray
    residuals: np.ndarray
    seconds: float

    def after(self, boosting_round: BoostingRound) -> "Block":
        """Return a new block with the round's tree predictions subtracted from the residuals."""
        start_time = time.perf_counter()
        get_column = cache(self.bundles.column)
        train_masks = self.is_own[boosting_round.lines]
        residuals = self.residuals[boosting_round.lines]
        for tree, leaf_values in enumerate(boosting_round.leaf_values):
            residuals[tree] -= leaf_values.take(
                boosting_round.routes.leaves(get_column, tree)
            )
        seconds = time.perf_counter() - start_time
        return self._replace(is_own=train_masks, residuals=residuals, seconds=seconds)

    def add_to(self, tally: Tally, request: HistogramRequest) -> None:
        """Add rows to the requested histograms, and accumulate error metrics at the root level."""
        start_time = time.perf_counter()
        get_column = cache(self.bundles.column)
        n_added = np.zeros(len(self.residuals))
        trees = [
            tree
            for tree, fit_idx in enumerate(request.lines)
            if self.is_own[fit_idx].any()
        ]
        if request.level == 0 and request.resamples is None:
            trees_by_mask = defaultdict(list)
            for tree in trees:
                trees_by_mask[
                    np.packbits(self.is_own[request.lines[tree]]).tobytes()
                ].append(tree)
            for tree_ids in trees_by_mask.values():
                n_added[request.lines[tree_ids]] = self._add_roots(
                    tally.histograms, request, tree_ids
                )
        else:
            for tree, fit_idx in zip(trees, request.lines[trees]):
                n_added[fit_idx] += self._add_tree(
                    tally.histograms, request, tree, get_column
                )
        row_fractions = n_added / max(n_added.sum(), 1)
        tally.figures[:, OWN, SECONDS] += row_fractions * (
            time.perf_counter() - start_time
        )
        if request.level == 0:
            self._add_errors(tally.figures)

    def _add_roots(
        self, histograms: np.ndarray, request: HistogramRequest, trees: Sequence[int]
    ) -> int:
        """Update the root histograms of trees that share a training mask; return the row count."""
        train_mask = self.is_own[request.lines[trees[0]]]
        span = slice(train_mask.argmax(), len(train_mask) - train_mask[::-1].argmax())
        weights = train_mask[span].astype(float)
        residuals = (
            self.residuals[fit_idx, span] * weights for fit_idx in request.lines[trees]
        )
        counts, *sums = self.bundles.totals(span, chain([weights], residuals))
        histograms[
            request.wanted[trees], self.bundles.filled
        ] += counts + 1j * np.array(sums)
        return np.count_nonzero(train_mask)

    def _add_tree(
        self,
        histograms: np.ndarray,
        request: HistogramRequest,
        tree: int,
        get_column: ColumnGetter,
    ) -> int:
        """Update the histograms of one tree's requested nodes; return the number of rows added."""
        fit_idx = request.lines[tree]
        leaves = np.flatnonzero(request.wanted[tree] != NO_HISTOGRAM)
        leaf_rows = list(
            request.routes.rows_at(
                get_column, tree, leaves.tolist(), self.is_own[fit_idx]
            )
        )
        rows, weights = np.concatenate(leaf_rows), 1
        hist_indices = np.repeat(
            np.arange(len(leaf_rows)), [len(indices) for indices in leaf_rows]
        )
        if request.resamples is not None:
            weights = bootstrap_counts(request.resamples[tree], self.keys.take(rows))
            sampled = np.flatnonzero(weights > 0)
            rows, hist_indices, weights = (
                x.take(sampled) for x in (rows, hist_indices, weights)
            )
        increments = np.empty(len(rows), complex)
        increments.real = weights
        np.multiply(self.residuals[fit_idx].take(rows), weights, out=increments.imag)
        start = request.wanted[tree, leaves[0]]
        self.bundles.add_to(
            histograms[start : start + len(leaves)], hist_indices, rows, increments
        )
        return len(rows)

    def _add_errors(self, metrics: np.ndarray) -> None:
        for fit_idx, (residuals, train_mask) in enumerate(
            zip(self.residuals, self.is_own)
        ):
            for subset, mask in ((OWN, train_mask), (HELD_OUT, ~train_mask)):
                errors = np.abs(residuals if mask.all() else residuals[mask])
                seconds = self.seconds * len(errors) / self.is_own.size
                metrics[fit_idx, subset] += (
                    errors.sum(),
                    np.square(errors).sum(),
                    seconds,
                )


class BinnedRows:
    """Cached blocks of binned rows for several groups. Use as a context manager to release them.

    ``n_rows`` and ``n_residuals`` are the initial totals across all blocks. ``residuals_per_pass``
    is the workload of a typical pass.
    """

    def __init__(
        self,
        rows: DataFrame,
        starts: Mapping[str, tuple[Bins, Sequence[Start]]],
        n_rows: int,
        n_residuals: int,
        residuals_per_pass: float,
        is_resampled: bool = False,
    ):
        self._spark = spark = rows.sparkSession
        ship_package(spark)
        configure_checkpoint_dir(spark)
        cache_jvm_classes(spark.sparkContext)
        n_small_tasks = math.ceil(residuals_per_pass / MIN_RESIDUALS_PER_TASK)
        merge_limit = MERGED_AT_ONCE * len(starts)
        # Every task returns full histograms, so driver-side merging must not grow with row count.
        has_few_rows = n_rows <= MIN_RESIDUALS_PER_TASK * len(starts)
        if (
            has_few_rows
            and not is_resampled
            and n_small_tasks <= SHUFFLE_COST_FACTOR * merge_limit
        ):
            n_small_tasks = min(n_small_tasks, merge_limit)
        parallelism = min(n_small_tasks, spark.sparkContext.defaultParallelism)
        self._n_tasks = max(
            math.ceil(n_residuals / MAX_RESIDUALS_PER_TASK), parallelism
        )
        # Round up to full waves of tasks so that no pass waits on a partial last wave.
        self._n_tasks += -self._n_tasks % parallelism
        self._is_small = (
            has_few_rows and max(n_small_tasks, self._n_tasks) <= merge_limit
        )
        self._bins = {group: bins for group, (bins, _) in starts.items()}
        keyed_df = rows.filter(col("group").isin(*starts)).withColumn(
            "key", xxhash64("uid")
        )
        chunks_df = keyed_df.select(
            "group", "part", "key", "features", "label"
        ).mapInArrow(
            partial(binned_pieces, self._bins),
            "group string, part string, key long, rows binary",
        )
        # Range partitioning gives each task few groups, so it returns histograms for only those.
        partitioned_df = pin(chunks_df).repartitionByRange(
            self._n_tasks, "group", "key"
        )
        make_blocks = partial(
            first_blocks, spark.sparkContext.broadcast(starts), is_resampled
        )
        self._n_rounds = 0
        self._cached = []
        self._checkpointed = []
        self._parents = {}
        self._levels = None
        self._n_shards = 1
        self._keep(
            partitioned_df.sortWithinPartitions("group", "part").rdd.mapPartitions(
                make_blocks
            )
        )

    def __enter__(self) -> "BinnedRows":
        return self

    def __exit__(self, *_) -> None:
        self._forget_levels()
        self._free(n_kept=0)

    def advance(self, rounds: Mapping[str, BoostingRound]) -> None:
        """Apply each group's new trees lazily, in the next pass. Other groups are dropped."""
        self._keep(self._cached[-1].mapPartitions(partial(_update_blocks, rounds)))

    def tally(self, requests: Mapping[str, HistogramRequest]) -> dict[str, Splits]:
        """Find the best splits for each group's requested nodes and their siblings in one pass.

        Requests must be for either the root level or the level below that of the previous call.
        """
        level = next(iter(requests.values())).level
        if level == 0:
            self._forget_levels()
            self._n_shards = min(
                sum(len(req.lines) for req in requests.values()), self._n_tasks
            )
        splits = (
            self._split_here(requests)
            if self._is_small
            else self._split_in_tasks(requests)
        )
        self._is_checkpoint_due = False
        self._free(n_kept=1)
        return splits

    def _split_here(
        self, requests: Mapping[str, HistogramRequest]
    ) -> dict[str, Splits]:
        histograms_rdd = self._cached[-1].mapPartitions(
            partial(_compute_block_histograms, requests)
        )
        self._parents = {
            group: self._parents[group].divided(tally) if self._parents else tally
            for group, tally in _merge_histograms(self._collect(histograms_rdd)).items()
        }
        return {
            group: tally.best_splits(self._bins[group])
            for group, tally in self._parents.items()
        }

    def _split_in_tasks(
        self, requests: Mapping[str, HistogramRequest]
    ) -> dict[str, Splits]:
        """Find the best splits on the executors.

        All levels of a tree go to one partition, which rereads the upper levels to get the parents.
        """
        histograms_rdd = self._cached[-1].mapPartitions(
            partial(_emit_tree_histograms, requests, list(self._bins))
        )
        shuffled_rdd = histograms_rdd.partitionBy(self._n_shards, _get_partition_id)
        self._levels = levels_rdd = (
            self._levels.union(shuffled_rdd) if self._levels else shuffled_rdd
        )
        bins = {group: self._bins[group] for group in requests}
        splits_by_group = defaultdict(list)
        level = next(iter(requests.values())).level
        for group, splits in self._collect(
            levels_rdd.mapPartitions(partial(_find_splits, bins, level))
        ):
            splits_by_group[group].append(splits)
        return {
            group: Splits.joined(partials)
            for group, partials in splits_by_group.items()
        }

    def _collect(self, rdd: RDD) -> list:
        return rdd.collect() if self._is_checkpoint_due else collect_promptly(rdd)

    def _forget_levels(self) -> None:
        if self._levels:
            self._levels.cleanShuffleDependencies()
        self._parents, self._levels = {}, None

    def _keep(self, blocks: RDD) -> None:
        self._cached.append(blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER))
        self._is_checkpoint_due = self._n_rounds % ROUNDS_PER_CHECKPOINT == 0
        if self._is_checkpoint_due:
            blocks.checkpoint()
            self._checkpointed.append(blocks)
        self._n_rounds += 1

    def _free(self, n_kept: int) -> None:
        while len(self._cached) > n_kept:
            self._cached.pop(0).unpersist()
        while len(self._checkpointed) > n_kept:
            remove_checkpoint(self._spark, self._checkpointed.pop(0))


def binned_pieces(
    bins: Mapping[str, Bins], batches: Iterable["pa.RecordBatch"]
) -> Iterator["pa.RecordBatch"]:
    """Bin each batch and yield chunks of pickled keys, cells and labels, each from one part."""
    for batch in batches:
        parts = batch["part"].dictionary_encode()
        for part_idx in range(len(parts.dictionary)):
            part_rows = np.flatnonzero(as_numpy(parts.indices) == part_idx)
            for start in range(0, len(part_rows), ROWS_PER_CHUNK):
                chunk = batch.take(
                    to_arrow_array(part_rows[start : start + ROWS_PER_CHUNK])
                )
                cells = bins[chunk["group"][0].as_py()].cells_of(
                    SparseBatch.of(chunk["features"])
                )
                keys = as_numpy(chunk["key"])
                labels = as_numpy(chunk["label"])
                payload = to_singleton_binary_array(pickle.dumps((keys, cells, labels)))
                yield chunk.select(["group", "part", "key"])[:1].append_column(
                    "rows", payload
                )


def first_blocks(
    starts: Broadcast, is_resampled: bool, pieces: Iterable[Row]
) -> Iterator[Block]:
    """Build the initial blocks from ``binned_pieces`` chunks, which must be ordered by group."""
    for group, group_chunks in groupby(pieces, lambda chunk: chunk.group):
        bins, fits = starts.value[group]
        n_rows = min(math.ceil(RESIDUALS_PER_BLOCK / len(fits)), ROWS_PER_BLOCK)
        while unpacked := list(_unpack_chunks(group_chunks, fits, n_rows)):
            start_time = time.perf_counter()
            keys, cells, labels, train_masks = map(np.hstack, zip(*unpacked))
            residuals = np.array(
                [_initial_residuals(fit, bins, cells, labels) for fit in fits]
            )
            row_data = keys if is_resampled else None, Bundles.of(cells)
            yield Block(
                group,
                *row_data,
                train_masks,
                residuals,
                time.perf_counter() - start_time,
            )


def _unpack_chunks(
    pieces: Iterator[Row], fits: Sequence[Start], n_rows: int
) -> Iterator[tuple]:
    """Deserialize chunks until ``n_rows`` is reached, yielding each with per-fit training masks."""
    while n_rows > 0 and (chunk := next(pieces, None)):
        keys, cells, labels = pickle.loads(chunk.rows)
        train_masks = np.repeat(
            [[chunk.part in fit.parts] for fit in fits], len(keys), axis=1
        )
        yield keys, cells, labels, train_masks
        n_rows -= len(keys)


def _initial_residuals(
    fit: Start, bins: Bins, cells: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    residuals = quantize(labels - fit.constant, fit.unit)
    for cuts, leaf_values in zip(fit.cuts, fit.leaf_values):
        residuals -= leaf_values.take(
            Routes.of(bins, cuts[None]).leaves(cells.__getitem__, 0)
        )
    return residuals


def quantize(values: np.ndarray | float, unit: np.ndarray | float) -> np.ndarray:
    """Round ``values`` to the nearest multiple of ``unit``."""
    return np.round(values / unit) * unit


def _update_blocks(
    rounds: Mapping[str, BoostingRound], blocks: Iterable[Block]
) -> Iterator[Block]:
    shorten_delays()
    return (
        block.after(rounds[block.group]) for block in blocks if block.group in rounds
    )


def _compute_block_histograms(
    requests: Mapping[str, HistogramRequest], blocks: Iterable[Block]
) -> Iterable[tuple[str, Tally]]:
    shorten_delays()
    tallies = {}
    for block in blocks:
        if request := requests.get(block.group):
            if block.group not in tallies:
                histograms = np.zeros((len(request.nodes), request.n_cells), complex)
                metrics = np.zeros((len(block.residuals), 2, 3))
                tallies[block.group] = Tally(request.nodes, histograms, metrics)
            block.add_to(tallies[block.group], request)
    return tallies.items()


class _TreeShuffleKey(NamedTuple):
    """Histogram shuffle key. ``turn`` identifies a tree in its group and selects its partition."""

    group: str
    turn: int
    level: int


def _get_partition_id(key: _TreeShuffleKey) -> int:
    return key.turn


def _emit_tree_histograms(
    requests: Mapping[str, HistogramRequest],
    groups: Sequence[str],
    blocks: Iterable[Block],
) -> Iterator[tuple[_TreeShuffleKey, Tally]]:
    """Yield a task's histograms keyed by tree. A group's first tree carries all its metrics."""
    for group, (nodes, histograms, metrics) in _compute_block_histograms(
        requests, blocks
    ):
        level = requests[group].level
        trees, offsets = np.unique(nodes >> level, return_index=True)
        for tree, start, end in zip(
            trees.tolist(), offsets, [*offsets[1:], len(nodes)]
        ):
            tally = Tally(
                nodes[start:end], histograms[start:end], 0 if start else metrics
            )
            yield _TreeShuffleKey(group, groups.index(group) + tree, level), tally


def _find_splits(
    bins: Mapping[str, Bins],
    level: int,
    tallies: Iterable[tuple[_TreeShuffleKey, Tally]],
) -> Iterator[tuple[str, Splits]]:
    shorten_delays()
    merged = _merge_histograms(tallies)
    splits = defaultdict(list)
    for key in merged:
        if key.level == level:
            levels = (merged[key._replace(level=depth)] for depth in range(level + 1))
            splits[key.group].append(
                reduce(Tally.divided, levels).best_splits(bins[key.group])
            )
    return ((group, Splits.joined(partials)) for group, partials in splits.items())


def _merge_histograms(tallies: Iterable[tuple]) -> dict:
    merged = {}
    for key, tally in tallies:
        merged[key] = merged[key].plus(tally) if key in merged else tally
    return merged
