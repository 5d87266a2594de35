"""Feature binning for tree models, with bin edges computed from all rows of each training set.

Each feature is summarised as a histogram whose cells store a count, a minimum and a maximum. A cell with more than
one distinct value is subdivided in another pass if it holds many rows or if the feature has few cells. Three or
four passes give the exact values of a low-cardinality feature, including rare ones, and approximate quantiles of
any other feature. Unlike a quantile sketch, the result does not depend on row order.
"""

from collections.abc import Iterator, Mapping, Sequence
from functools import partial
from itertools import groupby, product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from creditloom.functions.sql import named_columns
from creditloom.operators.arrow_tasks import (
    ROWS_PER_BLOCK,
    columns_to_matrix,
    from_blocks,
    list_column_to_matrix,
)

# A bin index must fit in one byte.
MAX_BINS = 256
CELLS_PER_BIN = 2
MIN_PARTITIONS = 8

# Schema of a serialised BinnedBlock.
BINNED_BLOCK_SCHEMA = "set_no long, labels binary, draws binary, bins binary"

# One ascending array of bin edges per feature.
BinEdges = list[np.ndarray]


class BinnedBlock(NamedTuple):
    """A block of rows from one training set, with bin indices stored as a (feature, row) matrix."""

    set_no: int
    labels: np.ndarray
    draws: np.ndarray
    bins: np.ndarray

    @classmethod
    def read(cls, batch: pa.RecordBatch, row_idx: int) -> "BinnedBlock":
        """Deserialise one row of a BINNED_BLOCK_SCHEMA batch."""
        labels, draws, bins = (
            np.frombuffer(batch[name][row_idx].as_py(), np.uint8)
            for name in cls._fields[1:]
        )
        return cls(
            batch["set_no"][row_idx].as_py(),
            labels,
            draws.view(np.uint64),
            bins.reshape(-1, len(labels)),
        )

    @classmethod
    def joined(
        cls, batches: Iterator[pa.RecordBatch], min_rows: int
    ) -> Iterator["BinnedBlock"]:
        """Deserialise all blocks, concatenating consecutive blocks of the same set until they reach ``min_rows``."""
        blocks = (
            cls.read(batch, row_idx)
            for batch in batches
            for row_idx in range(len(batch))
        )
        for set_no, set_blocks in groupby(blocks, lambda block: block.set_no):
            for first_block in set_blocks:
                parts = [first_block]
                while sum(len(part.labels) for part in parts) < min_rows and (
                    next_block := next(set_blocks, None)
                ):
                    parts.append(next_block)
                yield cls(
                    set_no,
                    *(
                        np.concatenate(column, axis=-1)
                        for column in list(zip(*parts))[1:]
                    ),
                )


class FeatureHistogram(NamedTuple):
    """The non-empty histogram cells of one feature in one training set, in ascending order."""

    n: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def finer_cuts(self) -> np.ndarray | None:
        """Return the cell upper bounds for the next pass, or None if no cell needs subdividing."""
        target_cells = self.n * (MAX_BINS * CELLS_PER_BIN / self.n.sum())
        coarse_cells = np.flatnonzero(
            (self.low < self.high) & ((target_cells > 1) | (len(self.n) <= MAX_BINS))
        )
        new_cuts = [
            np.linspace(
                self.low[i],
                self.high[i],
                MIN_PARTITIONS + 2 * int(target_cells[i]),
                False,
            )
            for i in coarse_cells
        ]
        return np.unique(np.concatenate([self.high, *new_cuts])) if new_cuts else None

    def edges(self, max_bins: int) -> np.ndarray:
        """Return bin edges: the midpoints between adjacent cells that are closest to evenly spaced quantiles."""
        midpoints = self.high[:-1] / 2 + self.low[1:] / 2
        if len(self.n) > MAX_BINS:
            midpoints = midpoints[
                np.diff((np.cumsum(self.n) - self.n / 2) * MAX_BINS // self.n.sum()) > 0
            ]
        return (
            midpoints
            if len(midpoints) < max_bins
            else midpoints[
                np.arange(1, max_bins) * (len(midpoints) + 1) // max_bins - 1
            ]
        )


def compute_feature_histograms(
    blocks: DataFrame, features: Sequence[str], n_sets: int
) -> dict[tuple[int, int], FeatureHistogram]:
    """Compute histograms of finite values, keyed by (set, feature) index, from row blocks with ``member_of`` flags."""
    histograms = {}
    cuts = dict.fromkeys(product(range(n_sets), range(len(features))), np.zeros(0))
    while cuts:
        schema = "set_no long, feature long, cell long, n long, low double, high double"
        by_cell = blocks.mapInArrow(
            partial(_build_partial_histograms, features, cuts), schema
        ).groupBy("set_no", "feature", "cell")
        totals = (
            by_cell.agg(*named_columns(n="sum(n)", low="min(low)", high="max(high)"))
            .toArrow()
            .sort_by("cell")
            .to_pandas()
        )
        new_histograms = {
            key: FeatureHistogram(
                *(rows[name].to_numpy() for name in FeatureHistogram._fields)
            )
            for key, rows in totals.groupby(["set_no", "feature"])
        }
        histograms |= new_histograms
        cuts = {
            key: next_cuts
            for key, histogram in new_histograms.items()
            if (next_cuts := histogram.finer_cuts()) is not None
        }
    return histograms


def bin_counts(edges: Sequence[BinEdges]) -> np.ndarray:
    """Return the maximum number of bins for each feature across all training sets."""
    return np.max(
        [
            [len(feature_edges) + 1 for feature_edges in set_edges]
            for set_edges in edges
        ],
        axis=0,
    )


def to_bins(values: np.ndarray, edges: BinEdges) -> np.ndarray:
    """Map each value to its bin index, given a matrix with one row per feature."""
    return np.array(
        [
            _search_sorted(feature_edges, row)
            for feature_edges, row in zip(edges, values)
        ],
        dtype=np.uint8,
    )


def to_binned_blocks(
    features: Sequence[str],
    edges: Sequence[BinEdges],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Convert blocks of training rows to BINNED_BLOCK_SCHEMA batches, binning each set's rows with its own edges."""
    buffers = {}

    def flush(set_no: int) -> pa.RecordBatch:
        columns = (
            [np.concatenate(parts, axis=-1).tobytes()]
            for parts in zip(*buffers.pop(set_no))
        )
        return pa.record_batch([[set_no], *columns], list(BinnedBlock._fields))

    for batch in from_blocks(batches):
        columns = (
            batch["label"].to_numpy().astype(np.uint8),
            batch["draw"].to_numpy(),
            columns_to_matrix(batch, features),
        )
        for set_no, is_member in enumerate(list_column_to_matrix(batch, "member_of").T):
            if is_member.any():
                labels, draws, values = (
                    column.compress(is_member, axis=-1) for column in columns
                )
                buffers.setdefault(set_no, []).append(
                    (labels, draws, to_bins(values, edges[set_no]))
                )
                if sum(len(part[0]) for part in buffers[set_no]) >= ROWS_PER_BLOCK:
                    yield flush(set_no)
    yield from map(flush, sorted(buffers))


def _search_sorted(edges: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Vectorised binary search, equivalent to ``np.searchsorted`` but faster on unsorted values."""
    n_steps = len(edges).bit_length()
    padded = np.append(edges, np.full(2**n_steps - len(edges), np.inf))
    indices = np.zeros(len(values), np.intp)
    for step in reversed(range(n_steps)):
        is_above = ~(values <= padded[2**step - 1 :: 2 ** (step + 1)].take(indices))
        indices += indices
        indices += is_above
    return np.minimum(indices, len(edges))


def _build_partial_histograms(
    features: Sequence[str],
    cuts: Mapping[tuple[int, int], np.ndarray],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    histograms = {
        key: FeatureHistogram(
            *(np.full(len(bounds) + 1, initial) for initial in (0, np.inf, -np.inf))
        )
        for key, bounds in cuts.items()
    }
    for batch in from_blocks(batches):
        values = columns_to_matrix(batch, features)
        row_indices = list(
            map(np.flatnonzero, list_column_to_matrix(batch, "member_of").T)
        )
        for (set_no, feature), (n, low, high) in histograms.items():
            set_values = values[feature].take(row_indices[set_no])
            set_values = set_values[np.isfinite(set_values)]
            cell_idx = _search_sorted(cuts[set_no, feature], set_values)
            n += np.bincount(cell_idx, minlength=len(n))
            np.minimum.at(low, cell_idx, set_values)
            np.maximum.at(high, cell_idx, set_values)
    chunks = []
    for key, histogram in histograms.items():
        nonempty = np.flatnonzero(histogram.n)
        chunks.append(
            [
                *(np.full(len(nonempty), key_part) for key_part in key),
                nonempty,
                *(stat[nonempty] for stat in histogram),
            ]
        )
    yield pa.record_batch(
        list(map(np.concatenate, zip(*chunks))),
        ["set_no", "feature", "cell", *FeatureHistogram._fields],
    )
