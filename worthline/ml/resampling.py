"""Poisson bootstrap: sampling with replacement that each task can compute independently.

A row's count in a resample depends only on the row key and the resample's seed. Resamples are never
materialized, and are reproducible across clusters and task retries.
"""

import math

import numpy as np

# The probability of a higher count is below 1e-14.
MAX_BOOTSTRAP_COUNT = 16
_POISSON_CDF = np.cumsum(
    [math.exp(-1) / math.factorial(n) for n in range(MAX_BOOTSTRAP_COUNT)]
)
_LIMITS = (_POISSON_CDF * 2.0**64).astype(np.uint64)
# For nearly all draws, a lookup on the leading bits gives the count without a binary search.
_TRAILING_BITS = np.uint64(52)
_BUCKET_LOWER_BOUNDS = np.arange(1 << 12, dtype=np.uint64) << _TRAILING_BITS
_FEWEST, _MOST = _LIMITS.searchsorted(
    [_BUCKET_LOWER_BOUNDS, _BUCKET_LOWER_BOUNDS + ((1 << _TRAILING_BITS) - 1)]
)
_SETTLED = np.where(_FEWEST == _MOST, _FEWEST, -1)
# The shifts and multipliers of the SplitMix64 hash.
_SPLITMIX64_STEPS = ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB), (31, 1))


def generate_resample_seeds(seed: int, n_resamples: int) -> np.ndarray:
    """Derive the seeds of the first ``n_resamples`` resamples from ``seed``."""
    return np.random.SeedSequence(seed).generate_state(n_resamples, np.uint64)


def bootstrap_counts(resample_seeds: np.ndarray, row_keys: np.ndarray) -> np.ndarray:
    """Return element-wise Poisson(1) sample counts for resample seeds and 64-bit row keys."""
    hashes = resample_seeds + row_keys.view(np.uint64)
    for shift, multiplier in _SPLITMIX64_STEPS:
        hashes ^= hashes >> np.uint64(shift)
        hashes *= np.uint64(multiplier)
    counts = _SETTLED.take((hashes >> _TRAILING_BITS).view(np.int64))
    needs_search = counts < 0
    counts[needs_search] = _LIMITS.searchsorted(hashes[needs_search])
    return counts
