"""Executor-side gradient boosting tasks: binning, margin updates, gradient aggregation and scoring.

A tree is an array of split IDs in level order and an array of leaf values. Split IDs are assigned
feature by feature, starting at 1. Split 0 sends every row left and represents an unsplit node.
"""

from collections.abc import Iterator, Sequence
from functools import cached_property
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from creditloom.models.binning import BinEdges, BinnedBlock, bin_counts, to_bins
from creditloom.models.cuts import (
    SplitMasks,
    to_flat_indices,
    take_unchecked,
    take_by_tree,
)
from creditloom.models.training_sets import (
    derive_random_ints,
    replace_features_with_scores,
)
from creditloom.operators.arrow_tasks import columns_to_matrix, binary_column_to_numpy

# Schema of a serialised _Block. Every pass reads the whole state, so it stores only what the passes need.
STATE_SCHEMA = "set_no long, labels binary, draws binary, cells binary, margins binary"
PAIRS_AT_ONCE = 50_000
JOINT_CELL_BITS = 6
# Feature groups are cross-tabulated in pairs only if a model has few joint cells and the task has enough rows per cell.
ROWS_PER_PAIRED_CELL = 2
MAX_PAIRED_CELLS = 1 << 15

# Row subsampling mask for a tree, indexed by (model, row); None if all rows are used.
_Sample = np.ndarray | None


class TreeSequence(NamedTuple):
    """The boosted trees for one training set and one hyperparameter combination."""

    set_no: int
    cuts: np.ndarray
    leaves: np.ndarray


class PassSpec(NamedTuple):
    """Task inputs for one pass over a group of models with the same depth.

    The recent trees, completed since the margins were last stored, are indexed by (tree, model). ``growing`` maps
    each tree index to the splits chosen so far and a mask of the nodes below them that need a histogram.
    """

    columns: slice
    class_weights: np.ndarray
    row_shares: np.ndarray
    recent_cuts: np.ndarray
    recent_leaves: np.ndarray
    growing: dict[int, tuple[np.ndarray, np.ndarray]]


class SplitTable:
    """Maps split IDs to features and bin thresholds, and defines the histogram cells used to evaluate splits.

    Features with few bins, such as flags, are bit-packed into groups, so each row needs one histogram update per group.
    """

    def __init__(self, n_bins: np.ndarray):
        feature, last_left_bin = np.nonzero(
            np.arange(n_bins.max()) < n_bins[:, None] - 1
        )
        self.feature = np.append(0, feature)
        self.last_left_bin = np.append(255, last_left_bin).astype(np.uint8)
        self.n_bins = n_bins
        self.widths = np.array([(n - 1).bit_length() for n in n_bins.tolist()])
        used_bits = []
        self.group = np.zeros(len(n_bins), np.intp)
        self.shift = np.zeros(len(n_bins), np.uint8)
        for idx in np.argsort(-self.widths, kind="stable"):
            group = next(
                (
                    i
                    for i, bits in enumerate(used_bits)
                    if bits + self.widths[idx] <= JOINT_CELL_BITS
                ),
                len(used_bits),
            )
            if group == len(used_bits):
                used_bits.append(0)
            self.group[idx], self.shift[idx] = group, used_bits[group]
            used_bits[group] += self.widths[idx]
        *self.first_cells, self.n_cells = np.cumsum(
            [0, *(2**bits for bits in used_bits)]
        ).tolist()
        self.group_bits = list(map(int, used_bits))
        self.pairs = list(batched(range(len(used_bits)), 2))
        sizes = [2 ** sum(used_bits[group] for group in pair) for pair in self.pairs]
        *self.first_paired_cells, self.n_paired_cells = np.cumsum([0, *sizes]).tolist()
        bitmask = 2 ** self.widths[self.feature] - 1
        shift = self.shift[self.feature]
        self.bits, self.limits = (
            np.array([bitmask, bitmask & self.last_left_bin]) << shift
        ).astype(np.uint8)

    def cells_of(self, bins: np.ndarray) -> np.ndarray:
        """Bit-pack each row's bin indices into one cell index per feature group."""
        cells = np.zeros((len(self.first_cells), bins.shape[1]), np.uint8)
        for feature_bins, group, shift in zip(bins, self.group, self.shift):
            cells[group] |= feature_bins << shift
        return cells

    def paired(self, cells: np.ndarray) -> np.ndarray:
        """Return each row's joint cell index for every pair of feature groups."""
        joint_cells = cells[::2].astype(np.uint16)
        for pair_cells, second_cells, bits in zip(
            joint_cells, cells[1::2], self.group_bits[1::2]
        ):
            pair_cells <<= bits
            pair_cells |= second_cells
        return joint_cells

    def unpaired(self, sums: np.ndarray) -> np.ndarray:
        """Marginalise sums indexed by (node, joint cell) into sums indexed by (node, cell)."""
        marginals = []
        for pair, joint_sums in zip(
            self.pairs, np.split(sums, self.first_paired_cells[1:], axis=1)
        ):
            crosstab = joint_sums.reshape(len(sums), 2 ** self.group_bits[pair[0]], -1)
            marginals += [crosstab.sum(axis=axis) for axis in (2, 1)[: len(pair)]]
        return np.hstack(marginals)

    def masks_of(self, cells: np.ndarray) -> SplitMasks:
        """Return the split masks for the rows with the given cells."""
        return SplitMasks(cells, self.group[self.feature], self.bits, self.limits)

    def descend(self, splits: np.ndarray, bins: np.ndarray) -> np.ndarray:
        """Return the node each row reaches below the given splits in each tree, as a flat index across trees."""
        return to_flat_indices(
            self.masks_of(self.cells_of(bins)).walk(splits), splits.shape[1] + 1
        )

    def left_sums(self, sums: np.ndarray) -> np.ndarray:
        """Convert sums indexed by (node, cell) into left-child sums indexed by (split, node)."""
        left = np.empty((len(self.feature), len(sums)), sums.dtype)
        offset = 1
        group_sums = np.split(sums.T.copy(), self.first_cells[1:])
        for n_bins, width, group, shift in zip(
            self.n_bins, self.widths, self.group, self.shift.tolist()
        ):
            cumulative = (
                group_sums[group]
                .reshape(-1, 2**width, 2**shift, len(sums))
                .sum(axis=(0, 2))
                .cumsum(axis=0)
            )
            left[0], left[offset : offset + n_bins - 1] = (
                cumulative[-1],
                cumulative[: n_bins - 1],
            )
            offset += n_bins - 1
        return left


class _Block(NamedTuple):
    """A block of rows from one training set, with cells indexed by (group, row) and margins by (model, row)."""

    set_no: int
    labels: np.ndarray
    draws: np.ndarray
    cells: np.ndarray
    margins: np.ndarray

    @classmethod
    def all_in(cls, batches: Iterator[pa.RecordBatch]) -> Iterator["_Block"]:
        for row in (batch.slice(i, 1) for batch in batches for i in range(len(batch))):
            dtypes = zip(cls._fields[1:], (np.uint8, np.uint64, np.uint8, np.float64))
            labels, draws, *matrices = (
                binary_column_to_numpy(row, name, dtype) for name, dtype in dtypes
            )
            yield cls(
                row["set_no"][0].as_py(),
                labels,
                draws,
                *(values.reshape(-1, len(labels)) for values in matrices),
            )

    def as_row(self) -> pa.RecordBatch:
        return pa.record_batch(
            [[self.set_no], *([values.tobytes()] for values in self[1:])],
            list(self._fields),
        )


def start_state(
    table: SplitTable,
    n_models: int,
    with_draws: bool,
    batches: Iterator[pa.RecordBatch],
) -> Iterator:
    """Convert binned blocks to the initial ``STATE_SCHEMA`` rows. Random draws are only needed for row subsampling."""
    for set_no, labels, draws, bins in (
        BinnedBlock.read(batch, i) for batch in batches for i in range(len(batch))
    ):
        margins = np.zeros((n_models, len(labels)))
        yield _Block(
            set_no,
            labels,
            draws if with_draws else draws[:0],
            table.cells_of(bins),
            margins,
        ).as_row()


def advance_state(
    table: SplitTable, work: Sequence[PassSpec], batches: Iterator[pa.RecordBatch]
) -> Iterator:
    """Add the recent trees to the stored margins, keeping only the margins of the models in ``work``."""
    for block in _Block.all_in(batches):
        masks = table.masks_of(block.cells)
        updated_margins = [
            chunk
            for spec in work
            for _, chunk in _iter_current_margins(block, masks, spec)
        ]
        yield block._replace(margins=np.concatenate(updated_margins)).as_row()


def sum_gradients(
    table: SplitTable,
    work: dict[int, PassSpec],
    rows_per_task: np.ndarray,
    batches: Iterator[pa.RecordBatch],
) -> dict:
    """Sum the gradients and Hessians to the left of each split for every requested node.

    Returns one array per pass spec and training set present in the partition, keyed by ``histogram_key``.
    ``rows_per_task`` is an estimate per training set and only affects the intermediate histogram layout.
    """
    histograms = {}
    for block in _Block.all_in(batches):
        views = _BlockViews(table, block.cells)
        for spec_no, spec in work.items():
            if (key := histogram_key(spec_no, block.set_no)) not in histograms:
                histograms[key] = _GradientHistogram(
                    table, spec, block.set_no, rows_per_task[block.set_no]
                )
            histograms[key].add(block, views)
    return {
        key: histogram.left_sums()
        for key, histogram in histograms.items()
        if len(histogram.sums)
    }


def histogram_key(spec_no: int, set_no: int) -> int:
    """Return the aggregation key for the histogram of one pass spec and training set."""
    return (spec_no << 32) + set_no


class _BlockViews:
    """Split masks and paired cells of one block, shared by all histograms in a pass."""

    def __init__(self, table: SplitTable, cells: np.ndarray):
        self.table = table
        self.cells = cells
        self.masks = table.masks_of(cells)

    @cached_property
    def paired(self) -> np.ndarray:
        return self.table.paired(self.cells)


class _GradientHistogram:
    """A task's sums for one training set by requested node and cell. Gradient and Hessian share one complex number."""

    def __init__(self, table: SplitTable, work: PassSpec, set_no: int, n_rows: int):
        self.table = table
        self.work = work
        node_ids = {}
        n_nodes = 0
        for tree, (known_splits, is_requested) in work.growing.items():
            node_mask = is_requested.reshape(len(work.class_weights), -1)[set_no]
            node_ids[tree] = np.where(
                node_mask, n_nodes + np.cumsum(node_mask) - 1, -1
            ).reshape(-1, known_splits.shape[1] + 1)
            n_nodes += node_mask.sum()
        paired_cells_per_model = (
            n_nodes * table.n_paired_cells / (work.columns.stop - work.columns.start)
        )
        self.is_paired = (
            0
            < paired_cells_per_model
            <= min(MAX_PAIRED_CELLS, n_rows / ROWS_PER_PAIRED_CELL)
        )
        self.starts = table.first_paired_cells if self.is_paired else table.first_cells
        self.n_cells = table.n_paired_cells if self.is_paired else table.n_cells
        self.first_cells = {tree: ids * self.n_cells for tree, ids in node_ids.items()}
        self.sums = np.zeros(n_nodes * self.n_cells, np.complex128)

    def add(self, block: _Block, views: _BlockViews) -> None:
        block, masks = (
            block._replace(cells=views.paired) if self.is_paired else block
        ), views.masks
        work = self.work
        first_model = _first_model_index(self.work, block.set_no)
        random_values = {
            tree: derive_random_ints(block.draws, tree, 32).astype(np.float64)
            for tree in work.growing
        }
        for models, margins in _iter_current_margins(block, masks, work):
            sample_rates = work.row_shares[models, None]
            for tree, (known_splits, _) in work.growing.items():
                node_offsets = self.first_cells[tree][
                    models.start - first_model : models.stop - first_model
                ]
                is_sampled = (
                    random_values[tree] < sample_rates * 2**32
                    if sample_rates.min() < 1
                    else None
                )
                if known_splits.shape[1]:
                    self._add_below(
                        block,
                        margins,
                        is_sampled,
                        node_offsets,
                        masks.walk(known_splits[models]),
                    )
                else:
                    self._add_to_roots(block, margins, is_sampled, node_offsets[:, 0])

    def _add_to_roots(
        self,
        block: _Block,
        margins: np.ndarray,
        is_sampled: _Sample,
        root_offsets: np.ndarray,
    ) -> None:
        derivatives = _compute_gradients_and_hessians(
            margins, block.labels, self.work.class_weights[block.set_no], is_sampled
        )
        for root_offset, model_derivatives in zip(root_offsets.tolist(), derivatives):
            for group_offset, group_cells in zip(self.starts, block.cells):
                np.add.at(
                    self.sums[root_offset + group_offset :],
                    group_cells.astype(np.intp),
                    model_derivatives,
                )

    def _add_below(
        self,
        block: _Block,
        margins: np.ndarray,
        is_sampled: _Sample,
        node_offsets: np.ndarray,
        positions: np.ndarray,
    ) -> None:
        nodes = to_flat_indices(positions, node_offsets.shape[1])
        is_requested = take_unchecked(node_offsets >= 0, nodes)
        row_idx = flat_idx = np.flatnonzero(
            is_requested if is_sampled is None else is_requested & is_sampled
        )
        if len(positions) > 1:
            row_idx = flat_idx - flat_idx // positions.shape[1] * positions.shape[1]
        labels = take_unchecked(block.labels, row_idx)
        offsets = take_unchecked(node_offsets, take_unchecked(nodes, flat_idx))
        derivatives = _compute_gradients_and_hessians(
            take_unchecked(margins, flat_idx),
            labels,
            self.work.class_weights[block.set_no],
        )
        for group_offset, group_cells in zip(self.starts, block.cells):
            np.add.at(
                self.sums[group_offset:],
                offsets + take_unchecked(group_cells, row_idx),
                derivatives,
            )

    def left_sums(self) -> np.ndarray:
        sums = self.sums.reshape(-1, self.n_cells)
        left = self.table.left_sums(
            self.table.unpaired(sums) if self.is_paired else sums
        )
        return np.array([left.real, left.imag])


def _compute_gradients_and_hessians(
    margins: np.ndarray,
    labels: np.ndarray,
    class_weights: np.ndarray,
    is_sampled: _Sample = None,
) -> np.ndarray:
    """Return the weighted log loss gradient (real part) and Hessian (imaginary part); 0 for unsampled rows."""
    probability = _sigmoid(margins)
    weight = take_unchecked(class_weights, labels)
    weight = weight if is_sampled is None else weight * is_sampled
    derivatives = np.empty(margins.shape, np.complex128)
    np.multiply(weight, probability - labels, out=derivatives.real)
    np.multiply(weight * probability, 1 - probability, out=derivatives.imag)
    return derivatives


def score_rows(
    features: Sequence[str],
    edges: Sequence[BinEdges],
    sequences: Sequence[TreeSequence],
    models: Sequence[tuple[int, int]],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Replace the features with each model's probability. Models that share a tree sequence reuse its traversal."""
    table = SplitTable(bin_counts(edges))
    for batch in batches:
        values = columns_to_matrix(batch, features)
        masks = [
            table.masks_of(table.cells_of(to_bins(values, set_edges)))
            for set_edges in edges
        ]
        margins = np.empty((len(models), len(batch)))
        margin_cache = {}
        chunk_size = 1 + PAIRS_AT_ONCE // len(batch)
        for (sequence_no, n_trees), model_no in sorted(zip(models, range(len(models)))):
            set_no, splits, leaves = sequences[sequence_no]
            n_applied, margin = margin_cache.get(sequence_no, (0, 0.0))
            for start in range(n_applied, n_trees, chunk_size):
                chunk = slice(start, min(start + chunk_size, n_trees))
                margin = sum(
                    take_by_tree(leaves[chunk], masks[set_no].walk(splits[chunk])),
                    margin,
                )
            margins[model_no] = margin
            margin_cache[sequence_no] = n_trees, margins[model_no]
        yield replace_features_with_scores(batch, features, _sigmoid(margins).T)


def _first_model_index(work: PassSpec, set_no: int) -> int:
    return set_no * (work.columns.stop - work.columns.start)


def _iter_current_margins(
    block: _Block, masks: SplitMasks, work: PassSpec
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield the block's models in chunks, as their slice of ``work`` and their margins including the recent trees."""
    stored_margins = block.margins[work.columns]
    chunk_size = max(1, PAIRS_AT_ONCE // len(block.labels))
    for start in range(0, len(stored_margins), chunk_size):
        margins = stored_margins[start : start + chunk_size].copy()
        first_model = _first_model_index(work, block.set_no) + start
        models = slice(first_model, first_model + len(margins))
        if len(work.recent_cuts):
            positions = masks.walk(
                work.recent_cuts[:, models].reshape(-1, work.recent_cuts.shape[2])
            )
            for leaves, leaf_indices in zip(
                work.recent_leaves, positions.reshape(-1, *margins.shape)
            ):
                margins += take_by_tree(leaves[models], leaf_indices)
        yield models, margins


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    values = np.clip(margins, -30, 30)
    np.exp(np.negative(values, out=values), out=values)
    values += 1
    return np.divide(1, values, out=values)
