"""A task's rows stored contiguously by tree node, with each row's bins bit-packed into as few words as possible.

Per-node values can then be repeated across the node's rows instead of looked up per row, and a row is copied as a unit.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from creditloom.models.binning import MAX_BINS
from creditloom.models.cuts import take_unchecked

ROWS_AT_ONCE = 32_000
# Minimum rows per node at which building each node's histogram separately outweighs the extra call overhead.
ROWS_WORTH_A_CALL = 1_000


class NodeRows(NamedTuple):
    """The row count of each node, plus each row's packed bins and its contribution to the histograms."""

    sizes: np.ndarray
    words: np.ndarray
    amounts: np.ndarray

    def in_slices(self) -> Iterator[tuple[slice, "NodeRows"]]:
        """Yield chunks of rows that fit in the CPU cache, each with the slice of nodes that it spans."""
        bounds = np.append(0, self.sizes.cumsum())
        for start in range(0, len(self.words), ROWS_AT_ONCE):
            end = min(start + ROWS_AT_ONCE, len(self.words))
            low, high = bounds.searchsorted([start + 1, end]).tolist()
            chunk_bounds = bounds[low - 1 : high + 1].copy()
            chunk_bounds[0], chunk_bounds[-1] = start, end
            chunk = NodeRows(
                chunk_bounds[1:] - chunk_bounds[:-1],
                self.words[start:end],
                self.amounts[start:end],
            )
            yield slice(low - 1, high), chunk


class BitPackingLayout:
    """The position of each feature's bin in a packed row. Features with few bins, such as flags, share a byte."""

    def __init__(self, n_bins: np.ndarray):
        widths = np.array([(n - 1).bit_length() for n in n_bins.tolist()])
        used_bits = []
        self.n_bins, self.mask = n_bins, 2**widths - 1
        self.byte, self.shift = np.zeros((2, len(n_bins)), np.int64)
        for feature_idx in np.argsort(-widths, kind="stable")[
            : np.count_nonzero(widths)
        ]:
            byte = next(
                (
                    i
                    for i, bits in enumerate(used_bits)
                    if bits + widths[feature_idx] <= 8
                ),
                len(used_bits),
            )
            if byte == len(used_bits):
                used_bits.append(0)
            self.byte[feature_idx], self.shift[feature_idx] = byte, used_bits[byte]
            used_bits[byte] += widths[feature_idx]
        self.word, self.bit = self.byte // 8, self.byte % 8 * 8 + self.shift
        self.n_words = int(self.word.max()) + 1
        feature_bits = np.arange(MAX_BINS) >> self.shift[:, None] & self.mask[:, None]
        self.bin_of_byte = np.minimum(feature_bits, n_bins[:, None] - 1)

    def pack(self, bins_by_feature: np.ndarray) -> np.ndarray:
        """Pack each row's bins into 64-bit words."""
        byte_planes = np.zeros((8 * self.n_words, bins_by_feature.shape[1]), np.uint8)
        for bins, byte, shift in zip(bins_by_feature, self.byte, self.shift.tolist()):
            byte_planes[byte] |= bins << shift
        return np.ascontiguousarray(byte_planes.T).view("<i8")

    def bins_of(self, features: np.ndarray, rows: NodeRows) -> np.ndarray:
        """Unpack each row's bin for its node's feature, given one feature per node."""
        bins = self.bit.take(features).repeat(rows.sizes)
        np.right_shift(self._words_with(features, rows), bins, out=bins)
        bins &= self.mask.take(features).repeat(rows.sizes)
        return bins

    def exceeds(
        self, features: np.ndarray, limits: np.ndarray, rows: NodeRows
    ) -> np.ndarray:
        """Return whether each row's bin for its node's feature exceeds that node's threshold in ``limits``."""
        slices = rows.in_slices()
        return np.concatenate(
            [
                self.bins_of(features[nodes], chunk) > limits[nodes].repeat(chunk.sizes)
                for nodes, chunk in slices
            ]
        )

    def add_up(
        self,
        histogram: np.ndarray,
        bin_offsets: np.ndarray,
        candidate_features: np.ndarray,
        rows: NodeRows,
    ) -> None:
        """Accumulate rows into ``histogram`` in place. The offsets and features are indexed by (slot, node)."""
        for nodes, chunk in rows.in_slices():
            if len(chunk.words) >= ROWS_WORTH_A_CALL * len(chunk.sizes):
                self._add_up_by_byte(
                    histogram,
                    bin_offsets[:, nodes],
                    candidate_features[:, nodes],
                    chunk,
                )
                continue
            for features, offsets in zip(
                candidate_features[:, nodes], bin_offsets[:, nodes]
            ):
                bin_idx = self.bins_of(features, chunk)
                bin_idx += offsets.repeat(chunk.sizes)
                np.add.at(histogram, bin_idx, chunk.amounts)

    def _add_up_by_byte(
        self,
        histogram: np.ndarray,
        bin_offsets: np.ndarray,
        candidate_features: np.ndarray,
        rows: NodeRows,
    ) -> None:
        """Accumulate histograms node by node, scanning the rows once for all features that share a byte."""
        byte_histograms = np.zeros((*candidate_features.T.shape, MAX_BINS), np.int64)
        byte_planes = rows.words.view(np.uint8).T
        end = 0
        for node_histograms, slot_bytes, size in zip(
            byte_histograms,
            self.byte.take(candidate_features.T).tolist(),
            rows.sizes.tolist(),
        ):
            row_slice = slice(end, end + size)
            end = end + size
            for slot, byte in enumerate(slot_bytes):
                if (first_slot := slot_bytes.index(byte)) < slot:
                    node_histograms[slot] = node_histograms[first_slot]
                else:
                    np.add.at(
                        node_histograms[slot],
                        byte_planes[byte, row_slice].astype(np.intp),
                        rows.amounts[row_slice],
                    )
        bin_idx = self.bin_of_byte.take(candidate_features.T, axis=0)
        bin_idx += bin_offsets.T[:, :, None]
        np.add.at(histogram, bin_idx.ravel(), byte_histograms.ravel())

    def _words_with(self, features: np.ndarray, rows: NodeRows) -> np.ndarray:
        if self.n_words == 1:
            return rows.words[:, 0]
        row_offsets = np.arange(0, rows.words.size, self.n_words)
        return take_unchecked(
            rows.words, row_offsets + self.word.take(features).repeat(rows.sizes)
        )
