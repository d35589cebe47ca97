from types import SimpleNamespace

import numpy as np

from worthline.ml import resampling


def test_bootstrap_lookup_covers_most_draws_and_matches_binary_search(monkeypatch):
    keys, (seed,) = np.arange(-100_000, 100_000), resampling.generate_resample_seeds(
        42, 1
    )
    search_sizes, thresholds = [], resampling._LIMITS

    def spy_searchsorted(draws):
        search_sizes.append(draws.size)
        return thresholds.searchsorted(draws)

    monkeypatch.setattr(
        resampling, "_LIMITS", SimpleNamespace(searchsorted=spy_searchsorted)
    )
    actual = resampling.bootstrap_counts(seed, keys)
    assert sum(search_sizes) < len(keys) / 100
    monkeypatch.setattr(resampling, "_SETTLED", np.full_like(resampling._SETTLED, -1))
    assert np.array_equal(actual, resampling.bootstrap_counts(seed, keys))
