"""Squared-error gradient boosting of many models at once, in one distributed pass per tree level.

As in MLlib, each tree is fitted greedily to the residuals of all earlier trees, using the full
training set. MLlib scans the data separately for each model, whereas here all targets, folds and
hyperparameter settings share passes. A job needs only as many as its longest, deepest fit.

Residuals are quantized to integer multiples of a small unit, so their sums are exact. A model is
therefore independent of partitioning, of the other fits in the job, and of where it was resumed.
"""

import time
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import count
from typing import NamedTuple

import numpy as np

from worthline.ml.binning import Bins, fit_bins
from worthline.ml.growing import MAX_HISTOGRAM_BYTES, TreeGrower, histogram_bytes
from worthline.ml.histograms import (
    ABSOLUTE,
    HELD_OUT,
    OWN,
    SECONDS,
    SQUARED,
    BinnedRows,
    BoostingRound,
    Routes,
    Start,
    quantize,
)
from worthline.ml.training_sets import TrainingSets
from worthline.ml.trees import TreeEnsemble, Trees
from worthline.sources.journal import AppendOnlyTable

# Checkpoint when a fit finishes, and after this many rounds or seconds.
ROUNDS_PER_SAVE = 50
CHECKPOINT_INTERVAL_SECONDS = 300

TREE_SCHEMA = (
    "fit string, number int, cuts array<int>, leaf_values array<double>,"
    " leaf_counts array<double>, stage array<double>"
)


@dataclass(frozen=True)
class BoostedTrees:
    """Hyperparameters of a gradient-boosted tree model.

    The first tree is the initial prediction and has weight 1; later trees are shrunk by
    ``learning_rate``. Thresholds are chosen from ``max_bins`` exact quantiles of each slot.
    Training is deterministic, so there is no seed.
    """

    n_trees: int
    max_depth: int
    learning_rate: float
    max_bins: int = 128

    def __post_init__(self):
        if min(self.n_trees, self.max_depth) < 1:
            raise ValueError("n_trees and max_depth must be at least 1.")
        if not 0 < self.learning_rate <= 1:
            raise ValueError("learning_rate must be above 0 and at most 1.")

    def fit(self, sets: TrainingSets) -> dict[str, TreeEnsemble]:
        """Fit one model per training set."""
        return fit_boosted(sets, dict.fromkeys(sets.summaries, self))


class FitSpec(NamedTuple):
    """The name of a training set and the hyperparameters to fit it with."""

    name: str
    settings: BoostedTrees


class StageMetrics(NamedTuple):
    """Error metrics and cumulative task seconds after one boosting stage.

    Held-out rows are those in the training set's group but not in the set itself; if there are
    none, their errors are 0. ``score_seconds`` is the time spent scoring them.
    """

    train_mae: float
    train_rmse: float
    held_out_mae: float
    held_out_rmse: float
    fit_seconds: float
    score_seconds: float


class Growth:
    """Training state of one fit: its trees so far and, in ``stages``, the metrics after each."""

    def __init__(self, fit: FitSpec, sets: TrainingSets, bins: Bins):
        self.fit, self.bins, self.stages = fit, bins, []
        name, settings = fit
        # The key excludes n_trees, so a longer fit can resume from a shorter one's checkpoint.
        self.key = (
            f"{name} {settings.max_depth} {settings.learning_rate} {settings.max_bins}"
        )
        self._trees = []
        self._n_saved = 0
        self._seconds = np.zeros(2)
        n_rows = sets.summaries[name].n_rows
        self._sizes = np.maximum(
            [n_rows, sets.group_sizes[sets.groups[name]] - n_rows], 1
        )
        self._start = Start.at_mean(sets.parts[name], sets.summaries[name], bins)

    @property
    def is_done(self) -> bool:
        return len(self._trees) >= self.fit.settings.n_trees

    def model(self) -> TreeEnsemble:
        """Build an ensemble from the trees fitted so far."""
        cuts, values, counts = map(np.array, zip(*self._trees))
        values[0] += self._start.constant * (counts[0] > 0)
        rates = np.append(1.0, np.full(len(cuts) - 1, self.fit.settings.learning_rate))
        splits = self.bins.slots[cuts], self.bins.thresholds[cuts]
        return TreeEnsemble(Trees(rates, *splits, values, counts))

    def start(self) -> Start:
        """Return the state a task needs to compute the current residuals."""
        cuts, values = (
            np.array([tree[field] for tree in self._trees]) for field in (0, 1)
        )
        return self._start._replace(cuts=cuts, leaf_values=values)

    def add_tree(
        self, cuts: np.ndarray, counts: np.ndarray, means: np.ndarray
    ) -> np.ndarray:
        """Append a tree, which may be padded to a greater depth, and return its leaf values."""
        settings = self.fit.settings
        values = quantize(
            means * (settings.learning_rate if self._trees else 1), self._start.unit
        )
        n_leaves = 2**settings.max_depth
        stride = len(values) // n_leaves
        self._trees.append((cuts[: n_leaves - 1], values[::stride], counts[::stride]))
        return values

    def note(self, metrics: np.ndarray) -> None:
        """Record the metrics of a pass. A tree's errors come from the first pass after it."""
        self._seconds += metrics[:, SECONDS]
        if len(self.stages) < len(self._trees):
            mae = metrics[:, ABSOLUTE] / self._sizes
            rmse = np.sqrt(metrics[:, SQUARED] / self._sizes)
            errors = mae[OWN], rmse[OWN], mae[HELD_OUT], rmse[HELD_OUT]
            self.stages.append(StageMetrics(*map(float, (*errors, *self._seconds))))

    def take_unsaved(self) -> list[tuple]:
        """Return evaluated but unsaved trees as ``TREE_SCHEMA`` rows and mark them as saved."""
        indices, self._n_saved = range(self._n_saved, len(self.stages)), len(
            self.stages
        )
        return [(self.key, i, *self._trees[i], list(self.stages[i])) for i in indices]

    def restore(self, saved_trees: Mapping[int, Sequence]) -> None:
        """Resume from checkpointed trees, keyed by tree index."""
        while not self.is_done and self._n_saved in saved_trees:
            *tree, stage = saved_trees[self._n_saved]
            self._trees.append(tree)
            self.stages.append(StageMetrics(*stage))
            self._n_saved, self._seconds = self._n_saved + 1, np.array(stage[-2:])


def boost(
    sets: TrainingSets,
    fits: Iterable[FitSpec],
    folder: str | None = None,
    report: Callable[[Sequence[Growth]], None] = lambda states: None,
) -> dict[FitSpec, Growth]:
    """Train all fits together.

    If ``folder`` is set, new trees are checkpointed there periodically, and a later call on the
    same data resumes from them. ``report`` is called at the same intervals with the active fits.
    """
    fits = list(dict.fromkeys(fits))
    bin_counts = {fit.settings.max_bins for fit in fits}
    bins = {n: fit_bins(sets.rows, sets.taught_parts, n) for n in bin_counts}
    states = [
        Growth(fit, sets, bins[fit.settings.max_bins][sets.groups[fit.name]])
        for fit in fits
    ]
    checkpoint_table = AppendOnlyTable(sets.spark, folder, TREE_SCHEMA)
    saved_trees = defaultdict(dict)
    for key, tree_index, *tree in checkpoint_table.read():
        saved_trees[key][tree_index] = tree
    for state in states:
        state.restore(saved_trees[state.key])

    def save_checkpoint(active_states: Sequence[Growth]) -> None:
        checkpoint_table.append(
            [tree for state in active_states for tree in state.take_unsaved()]
        )
        report(active_states)

    for batch in _batch_fits([state for state in states if not state.is_done], sets):
        _run_boosting_rounds(batch, sets, save_checkpoint)
    return dict(zip(fits, states))


def fit_boosted(
    sets: TrainingSets, settings: Mapping[str, BoostedTrees], folder: str | None = None
) -> dict[str, TreeEnsemble]:
    """Fit one model per training set, looking up its ``settings`` by name; see ``boost``."""
    states = boost(
        sets, (FitSpec(name, settings[name]) for name in sets.summaries), folder
    )
    return {fit.name: state.model() for fit, state in states.items()}


def _batch_fits(
    states: Sequence[Growth], sets: TrainingSets
) -> Iterator[dict[str, list[Growth]]]:
    """Yield batches of fits that can share passes, each keyed by group.

    A new batch starts when ``max_bins`` changes or the histogram memory limit would be exceeded.
    """
    batch = defaultdict(list)
    batch_bytes = 0
    max_bins = None
    for state in sorted(states, key=lambda s: s.fit.settings.max_bins):
        settings = state.fit.settings
        fit_bytes = histogram_bytes(state.bins, settings.max_depth)
        if batch and (
            batch_bytes + fit_bytes > MAX_HISTOGRAM_BYTES
            or settings.max_bins != max_bins
        ):
            yield batch
            batch, batch_bytes = defaultdict(list), 0
        batch[sets.groups[state.fit.name]].append(state)
        batch_bytes = batch_bytes + fit_bytes
        max_bins = settings.max_bins
    if batch:
        yield batch


def _run_boosting_rounds(
    batch: Mapping[str, list[Growth]],
    sets: TrainingSets,
    save: Callable[[list[Growth]], None],
) -> None:
    """Add one tree per round to each unfinished fit. ``batch`` maps each group to its fits."""
    starts = {
        group: (states[0].bins, [s.start() for s in states])
        for group, states in batch.items()
    }
    n_residuals = sum(
        sets.group_sizes[group] * len(states) for group, states in batch.items()
    )
    n_rows = sum(sets.group_sizes[group] for group in batch)
    with BinnedRows(
        sets.rows, starts, n_rows, n_residuals, _estimate_pass_cost(batch, sets)
    ) as rows:
        deadline = time.monotonic() + CHECKPOINT_INTERVAL_SECONDS
        for n_rounds in count():
            growers = _grow_round(rows, batch)
            active_states = [state for states in batch.values() for state in states]
            is_checkpoint_due = (
                n_rounds % ROUNDS_PER_SAVE == 0 or time.monotonic() > deadline
            )
            if is_checkpoint_due or any(state.is_done for state in active_states):
                save(active_states)
                deadline = time.monotonic() + CHECKPOINT_INTERVAL_SECONDS
            results = {
                group: _finalize_round(states, growers[group])
                for group, states in batch.items()
            }
            rounds = {
                group: result for group, result in results.items() if len(result.lines)
            }
            if not rounds:
                return
            batch = {
                group: [batch[group][i] for i in rounds[group].lines]
                for group in rounds
            }
            rows.advance(rounds)


def _estimate_pass_cost(batch: Mapping[str, list[Growth]], sets: TrainingSets) -> float:
    """Estimate the mean number of residuals per round, allowing for fits that finish earlier.

    Reading a row counts as one residual.
    """
    n_trees = {
        group: [s.fit.settings.n_trees for s in states]
        for group, states in batch.items()
    }
    n_rounds = max(map(max, n_trees.values()))
    return sum(
        sets.group_sizes[group] * (1 + sum(n_trees[group]) / n_rounds)
        for group in batch
    )


def _grow_round(
    rows: BinnedRows, batch: Mapping[str, list[Growth]]
) -> dict[str, TreeGrower]:
    """Grow one tree per unfinished fit, using one pass per level.

    Finished fits are included in the first pass, which evaluates their last tree.
    """
    growers = {}
    for group, states in batch.items():
        depths = [
            0 if state.is_done else state.fit.settings.max_depth for state in states
        ]
        growers[group] = TreeGrower(states[0].bins, np.array(depths))
    while requests := {
        group: grower.request() for group, grower in growers.items() if grower.is_open
    }:
        for group, splits in rows.tally(requests).items():
            growers[group].split(splits)
            for state, metrics in zip(batch[group], splits.figures):
                state.note(metrics)
    return growers


def _finalize_round(states: Sequence[Growth], grower: TreeGrower) -> BoostingRound:
    counts, means = grower.leaves()
    indices = np.flatnonzero([not state.is_done for state in states])
    values = [states[i].add_tree(grower.cuts[i], counts[i], means[i]) for i in indices]
    return BoostingRound(
        indices, Routes.of(states[0].bins, grower.cuts[indices]), np.array(values)
    )
