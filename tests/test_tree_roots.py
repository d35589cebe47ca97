import numpy as np
import pytest

from worthline.ml.bundles import Bundles
from worthline.ml.histograms import Block, HistogramRequest, Routes
from worthline.ml.tallies import Tally


@pytest.mark.parametrize("n_alike", [1, 2, 3])
def test_root_histograms_are_built_without_filtering_rows_per_fit(n_alike, monkeypatch):
    rng = np.random.default_rng(0)
    row_ids = np.arange(3000)
    bin_ids = np.array(
        [1 + row_ids % 4, 5 + row_ids % 2, 7 + rng.integers(0, 50, len(row_ids))],
        np.uint8,
    )
    train_masks = np.array(
        [*[row_ids < 2000] * n_alike, row_ids < 0, row_ids % 3 == 1, row_ids >= 0]
    )
    residuals = rng.integers(-9, 9, train_masks.shape).astype(float)
    fit_ids = np.arange(len(train_masks))
    request = HistogramRequest(
        fit_ids,
        Routes(*np.empty((3, len(fit_ids), 0), int)),
        fit_ids[:, None],
        fit_ids,
        57,
    )
    actual, expected = np.zeros((2, len(fit_ids), 57), complex)

    monkeypatch.delattr(Bundles, "add_to")
    block = Block("set", None, Bundles.of(bin_ids), train_masks, residuals, 0.0)
    block.add_to(Tally(fit_ids, actual, np.zeros((len(fit_ids), 2, 3))), request)
    for histogram, mask, weights in zip(expected, train_masks, 1 + 1j * residuals):
        for column in bin_ids:
            np.add.at(histogram, column[mask], weights[mask])
    assert np.array_equal(actual, expected)
