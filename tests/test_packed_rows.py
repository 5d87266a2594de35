"""Tests for histograms and splits on bit-packed rows, checked against the unpacked bins."""

import numpy as np
import pytest

from creditloom.models import packed_rows
from creditloom.models.packed_rows import NodeRows, BitPackingLayout

LOAN_BINS = [2] * 12 + [10] + [256] * 6


@pytest.mark.parametrize("rows_worth_a_call", [1, 10_000])
@pytest.mark.parametrize(
    "n_bins, n_words", [(LOAN_BINS, 1), ([1], 1), ([200] * 17 + [1, 3, 2], 3)]
)
def test_packed_histograms_and_splits_match_unpacked_bins(
    monkeypatch, n_bins, n_words, rows_worth_a_call
):
    monkeypatch.setattr(packed_rows, "ROWS_AT_ONCE", 100)
    monkeypatch.setattr(packed_rows, "ROWS_WORTH_A_CALL", rows_worth_a_call)
    rng = np.random.default_rng(0)
    layout = BitPackingLayout(np.array(n_bins))
    node_sizes = np.array([0, 100, 1, 0, 349, 50, 0])
    bins = rng.integers(0, layout.n_bins[:, None], (len(n_bins), 500))
    node_ids = np.arange(7).repeat(node_sizes)
    rows = NodeRows(
        node_sizes, layout.pack(bins.astype(np.uint8)), rng.integers(1, 2**40, 500)
    )
    assert rows.words.shape == (500, n_words)

    candidate_features = rng.integers(0, len(n_bins), (4, 7))
    histogram_offsets = 256 * np.arange(28).reshape(4, 7)
    (histogram, expected), unpacked_bins = (
        np.zeros((2, 28 * 256), np.int64),
        bins[candidate_features[:, node_ids], np.arange(500)],
    )
    layout.add_up(histogram, histogram_offsets, candidate_features, rows)
    np.add.at(
        expected,
        (histogram_offsets[:, node_ids] + unpacked_bins).ravel(),
        np.tile(rows.amounts, 4),
    )
    np.testing.assert_array_equal(histogram, expected)

    thresholds = (layout.n_bins[candidate_features[0]] - 1) // 2
    np.testing.assert_array_equal(
        layout.exceeds(candidate_features[0], thresholds, rows),
        unpacked_bins[0] > thresholds[node_ids],
    )
