"""Balanced sampling by the cube method (Deville and Tille, 2004, Biometrika 91(4)).

The inclusion probabilities form a point in a hypercube whose vertices are the possible samples. The
*flight phase* is a random walk along directions that preserve both the expected unit count and the
expected total size. Each step ends on a face of the cube, which selects or rejects a unit. Every
step has mean zero, so inclusion probabilities are preserved. The *landing phase* then rounds the
few remaining small units to best match the totals, rather than sampling them by probability.
"""

import numpy as np

# Size of the flight phase's groups of similarly sized units. Undecided units are then regrouped.
UNITS_PER_GROUP = 64
LANDING_UNITS = 10
# Approximate fraction by which units can change their total size while preserving their count.
MAX_STEP_FRACTION = 0.5
ROUNDING_TOLERANCE = 1e-9
# Each step targets the largest undecided unit, decaying by this factor for each subsequent unit.
DIRECTION_DECAY = 0.01
# In the landing phase, an error of one in the unit count costs as much as this many tokens.
TOKENS_PER_UNIT = 20.0


def is_open(probs: np.ndarray) -> np.ndarray:
    """Return a mask of undecided units, those not yet selected or rejected."""
    return (probs > 0) & (probs < 1)


def _snap_probabilities(probs: np.ndarray) -> np.ndarray:
    return np.where(
        np.abs(probs - probs.round()) < ROUNDING_TOLERANCE, probs.round(), probs
    )


def draw_balanced_sample(
    probs: np.ndarray, sizes: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Run the flight and landing phases, returning 1 for selected units and 0 for the others.

    A unit too large for the others to offset is rounded first, and their probabilities are adjusted
    to preserve the expected total size. This takes priority over the expected unit count.
    """
    probs = probs.astype(float)
    while len(units := np.flatnonzero(is_open(probs))) > LANDING_UNITS:
        largest = units[np.argmax(sizes[units])]
        others = units[units != largest]
        prob = probs[largest]
        slack = np.array([1 - probs[others], probs[others]])
        # Fractions of the other units' slack needed to reject or to select the largest unit.
        required_slack = np.array([prob, 1 - prob]) * sizes[largest]
        fractions = required_slack / np.maximum(slack @ sizes[others], 1)
        if fractions.max() <= MAX_STEP_FRACTION:
            break
        probs[largest] = selected = np.argmin(fractions)
        probs[others] += (
            (-1) ** selected * min(fractions[selected], 1) * slack[selected]
        )
    return run_landing_phase(run_flight_phase(probs, sizes, rng), sizes, rng)


def run_flight_phase(
    probs: np.ndarray,
    sizes: np.ndarray,
    rng: np.random.Generator,
    max_undecided: int = LANDING_UNITS,
) -> np.ndarray:
    """Select or reject units until at most ``max_undecided`` remain.

    Preserves the sums of ``probs`` and ``probs * sizes``. Large units are decided first, so that
    only small ones remain for the landing phase.
    """
    probs = _snap_probabilities(probs)

    def get_undecided_units() -> np.ndarray:
        units = np.flatnonzero(is_open(probs))
        return units[np.argsort(-sizes[units], kind="stable")]

    def run_grouped_flight(
        units: np.ndarray, n_groups: int, max_undecided_per_group: int
    ) -> None:
        padded = (
            np.pad(values[units], (0, -len(units) % n_groups))
            for values in (probs, sizes)
        )
        groups = (values.reshape(n_groups, -1).T for values in padded)
        probs[units] = _run_flight_by_column(
            *groups, max_undecided_per_group, rng
        ).T.ravel()[: len(units)]

    while len(units := get_undecided_units()) > max_undecided:
        # Use a single group first, since offsetting the largest units takes all the others.
        run_grouped_flight(units, 1, max(len(units) - UNITS_PER_GROUP, max_undecided))
        if len(units := get_undecided_units()) > 2 * max(
            max_undecided, UNITS_PER_GROUP
        ):
            run_grouped_flight(
                units, -(-len(units) // UNITS_PER_GROUP), UNITS_PER_GROUP // 2
            )
    return probs


def _run_flight_by_column(
    probs: np.ndarray, sizes: np.ndarray, max_undecided: int, rng: np.random.Generator
) -> np.ndarray:
    """Run one flight phase per column, largest unit first, vectorizing each step across columns."""
    while len(
        active_groups := np.flatnonzero(is_open(probs).sum(axis=0) > max_undecided)
    ):
        active_probs = probs[:, active_groups]
        direction = _balanced_direction(active_probs, sizes[:, active_groups])
        forward = _max_step_size(active_probs, direction)
        backward = _max_step_size(active_probs, -direction)
        is_forward = rng.random(len(active_groups)) * (forward + backward) < backward
        active_probs += np.where(is_forward, forward, -backward) * direction
        probs[:, active_groups] = _snap_probabilities(active_probs)
    return probs


def _balanced_direction(probs: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Project the target direction into the null space of both constraints by regressing out size.

    The weights spread the adjustment about evenly over the other units, relative to their slack.
    Without them, the second-largest unit would reach its bound first, leaving the largest
    undecided until the landing phase.
    """
    undecided = is_open(probs)
    weights = probs * (1 - probs) / (1 + sizes + np.average(sizes, 0, undecided))

    def subtract_mean(values: np.ndarray) -> np.ndarray:
        return values - np.average(values, 0, weights)

    # Subtract the largest size first so that equal sizes become exactly 0.
    sizes = subtract_mean(sizes - np.max(sizes * undecided, axis=0))
    target = subtract_mean(undecided * DIRECTION_DECAY ** np.cumsum(undecided, axis=0))
    sum_squares = (weights * sizes**2).sum(axis=0)
    slope = (weights * target * sizes).sum(axis=0) / np.where(
        sum_squares > 0, sum_squares, 1
    )
    return weights * (target - slope * sizes)


def _max_step_size(probs: np.ndarray, direction: np.ndarray) -> np.ndarray:
    """Return the step size per column at which the first probability reaches 0 or 1."""
    slack = np.where(direction > 0, 1 - probs, probs)
    limits = np.full(probs.shape, np.inf)
    return np.divide(slack, np.abs(direction), out=limits, where=direction != 0).min(
        axis=0
    )


def run_landing_phase(
    probs: np.ndarray, sizes: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Round undecided units to minimize the combined size and count error, breaking ties randomly."""
    probs, units = probs.copy(), np.flatnonzero(is_open(probs))
    samples = rng.permutation(2 ** len(units))[:, None] >> np.arange(len(units)) & 1
    token_errors = samples @ sizes[units] - probs[units] @ sizes[units]
    count_errors = samples.sum(axis=1) - probs[units].sum()
    probs[units] = samples[
        np.argmin(np.hypot(token_errors, TOKENS_PER_UNIT * count_errors))
    ]
    return probs
