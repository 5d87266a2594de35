"""A forest's node table, and vectorised operations to grow and traverse it.

The steps are the same whether a node's rows are distributed across the cluster or local to one task: count
the rows in histogram cells, then choose each node's best split from its histogram.
"""

import math
from collections.abc import Iterator
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from creditloom.models.binning import MAX_BINS
from creditloom.models.cuts import (
    TOP_LEVELS,
    SplitMasks,
    to_flat_indices,
    take_unchecked,
    take_by_tree,
)
from creditloom.models.packed_rows import NodeRows, BitPackingLayout
from creditloom.models.training_sets import derive_random_ints
from creditloom.operators.arrow_tasks import (
    flatten_list_column,
    binary_column_to_numpy,
    group_bytes_by_address,
)

MAX_DEPTH = 30
FEATURE_SUBSET_BITS = 14
PAIRS_AT_ONCE = 25_000
# With at least this many rows per node, a dense histogram is faster than sorting the rows by cell.
LARGE_NODE_ROWS = 16
# Nodes with fewer rows than this are grown in batches, each holding a few slices of PAIRS_AT_ONCE rows.
BATCHED_NODE_ROWS = 512
SLICES_PER_BATCH = 4
# A dense histogram pads each candidate feature's bins to a multiple of this many cells.
CELLS_PER_LINE = 8
# Filtering out rows that have reached a leaf costs more than a few redundant traversal steps.
STEPS_AT_ONCE = 5

# ``path`` encodes the branches taken from the root, and ``rows`` counts distinct in-bag rows. ``left`` is 0 for
# a leaf; otherwise rows whose bin of ``feature`` exceeds ``bin`` go to node ``left + 1``. ``gain`` is
# the split's decrease in impurity, where a negative row has weight 1.
NODE_DTYPE = np.dtype(
    [
        ("tree", "<i4"),
        ("path", "<i4"),
        ("rows", "<i4"),
        ("left", "<i4"),
        ("probability", "<f4"),
        ("gain", "<f4"),
        ("feature", "<i2"),
        ("bin", "<i2"),
        ("depth", "<i4"),
    ]
)

# Storage format: one row per group of nodes, with a binary column per field. Older saved models use array columns.
NODE_ARRAY_SCHEMA = """address long, tree array<int>, path array<int>, rows array<int>, left array<int>,
    probability array<float>, gain array<float>, feature array<short>, bin array<short>, depth array<int>"""
NODE_BINARY_SCHEMA = "address long, " + ", ".join(
    f"{name} binary" for name in NODE_DTYPE.names
)

# A node's best split. ``slot`` is -1 if all candidate features are constant. ``total`` and ``left`` count the
# negatives, positives and distinct rows in the whole node and in its left child.
SPLIT_DTYPE = np.dtype(
    [
        ("node", "i8"),
        ("slot", "i8"),
        ("bin", "i8"),
        ("total", "i8", (3,)),
        ("left", "i8", (3,)),
    ]
)

# Probabilities are quantised to multiples of this step, so their sums are exact regardless of summation order.
PROBABILITY_STEP = 2.0**-24

_BIN_BITS = (MAX_BINS - 1).bit_length()

# A row's tag is twice its bootstrap count plus its label. It occupies the low bits of a sort key, below the cell index.
_N_TAGS = 32

# Lookup table from a 16-bit random value to a bootstrap count.
_POISSON_CDF = np.rint(
    np.cumsum([math.exp(-1) / math.factorial(count) for count in range(9)]) * 2**16
)
_POISSON_LOOKUP = np.repeat(
    np.arange(9, dtype=np.uint8), np.diff(_POISSON_CDF, prepend=0).astype(int)
)


class SplitLimits(NamedTuple):
    """Limits on which nodes may split."""

    max_depth: int
    min_split_rows: int

    def allows(self, nodes: np.ndarray) -> np.ndarray:
        """Return a mask of the nodes that are within the limits and contain both classes."""
        is_impure = (nodes["probability"] > 0) & (nodes["probability"] < 1)
        return (
            is_impure
            & (nodes["depth"] < self.max_depth)
            & (nodes["rows"] >= self.min_split_rows)
        )


class TopTrees(NamedTuple):
    """The top nodes of a consecutive range of trees, roots first.

    ``leaves[bounds[p]:bounds[p + 1]]`` are, in order, the roots of subtree group (``plot``) p.
    """

    nodes: np.ndarray
    leaves: np.ndarray = np.zeros(0, np.int64)
    bounds: np.ndarray = np.zeros(1, np.int64)

    def leaves_of(self, plot: int) -> np.ndarray:
        """Return the indices of the leaves that are a subtree group's roots, in root order."""
        return self.leaves[self.bounds[plot] : self.bounds[plot + 1]]

    def continuations(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each node's subtree group (-1 if it has none) and its index among that group's roots."""
        groups = np.full(len(self.nodes), -1, np.int32)
        root_indices = np.zeros(len(self.nodes), np.int32)
        groups[self.leaves] = np.repeat(
            np.arange(len(self.bounds) - 1), np.diff(self.bounds)
        )
        root_indices[self.leaves] = (
            np.arange(len(self.leaves)) - self.bounds[groups[self.leaves]]
        )
        return groups, root_indices


def serialise_nodes(addresses: np.ndarray, nodes: np.ndarray) -> pa.Table:
    """Serialise nodes to NODE_BINARY_SCHEMA, grouped by address."""
    return pa.Table.from_batches(
        [
            group_bytes_by_address(
                addresses, {name: nodes[name] for name in NODE_DTYPE.names}
            )
        ]
    )


def deserialise_nodes(table: pa.Table) -> np.ndarray:
    """Deserialise NODE_BINARY_SCHEMA rows into a single node array, preserving row order."""
    return np.rec.fromarrays(
        [
            binary_column_to_numpy(table, name, NODE_DTYPE[name])
            for name in NODE_DTYPE.names
        ],
        NODE_DTYPE,
    ).view(NODE_DTYPE, np.ndarray)


def as_loaded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Convert NODE_ARRAY_SCHEMA rows to NODE_BINARY_SCHEMA, keeping ``wave`` as the last column."""
    for row in (batch.slice(i, 1) for batch in batches for i in range(len(batch))):
        fields = {name: flatten_list_column(row, name) for name in NODE_DTYPE.names}
        nodes = group_bytes_by_address(
            row["address"].to_numpy().repeat(len(fields["tree"])), fields
        )
        yield nodes.append_column("wave", row["wave"])


class GrowthConfig(NamedTuple):
    """Tree training settings.

    Trees are numbered by training set, then by entry of ``offers`` (the feature subsets), then within a forest.
    """

    trees_per_forest: int
    offers: np.ndarray
    positive_weights: np.ndarray
    limits: SplitLimits

    @property
    def trees_per_set(self) -> int:
        """The number of trees trained on each training set."""
        return len(self.offers) * self.trees_per_forest

    @property
    def width(self) -> int:
        """The number of candidate feature slots per node."""
        return self.offers.shape[2]

    def offered_features(self, nodes: np.ndarray) -> np.ndarray:
        """Return the candidate features by slot and node. They depend only on the node's position in its forest."""
        forest, tree = np.divmod(nodes["tree"], self.trees_per_forest)
        subset_indices = (
            forest % len(self.offers) << FEATURE_SUBSET_BITS
        ) + derive_random_ints(
            nodes["path"].astype(np.uint64), tree, FEATURE_SUBSET_BITS
        )
        return np.ascontiguousarray(
            self.offers.reshape(-1, self.width).take(subset_indices, axis=0).T
        )


def sample_feature_subsets(
    n_features: int, subset_sizes: list[int], seed: int
) -> np.ndarray:
    """Sample a pool of random feature subsets for each size, padding smaller ones to a common width by repetition."""
    permutations = (
        np.random.default_rng(seed)
        .random((1 << FEATURE_SUBSET_BITS, n_features))
        .argsort(axis=1)
    )
    return np.array(
        [permutations[:, np.arange(max(subset_sizes)) % size] for size in subset_sizes],
        np.int16,
    )


def bootstrap_counts(row_seeds: np.ndarray, trees: np.ndarray) -> np.ndarray:
    """Return each row's count in each tree's bootstrap sample: Poisson with mean 1, derived from the row's seed."""
    return _POISSON_LOOKUP.take(derive_random_ints(row_seeds, trees[:, None], 16))


def group_trees_by_set(
    trees: np.ndarray, trees_per_set: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Group trees by training set, yielding ``(set_no, trees)`` pairs."""
    set_nos = trees // trees_per_set
    return ((set_no, trees[set_nos == set_no]) for set_no in np.unique(set_nos))


def chunk_trees(trees: np.ndarray, n_rows: int) -> list[np.ndarray]:
    """Split trees into chunks small enough to process against ``n_rows`` rows at once."""
    return np.array_split(
        trees, min(len(trees), len(trees) * n_rows // PAIRS_AT_ONCE + 1)
    )


def create_root_nodes(trees: np.ndarray) -> np.ndarray:
    """Create a root node for each tree, with no row counts yet."""
    roots = np.zeros(len(trees), NODE_DTYPE)
    roots["tree"], roots["path"], roots["probability"] = trees, 1, 0.5
    return roots


def count_cells(
    candidate_features: np.ndarray, rows: NodeRows, layout: BitPackingLayout
) -> tuple:
    """Count rows per histogram cell, where a cell is a (node, candidate feature, bin) combination.

    Returns the non-empty cells in order, and their negative and positive counts.
    """
    if len(rows.words) >= LARGE_NODE_ROWS * candidate_features.shape[1]:
        cells, sums = _count_in_table(candidate_features, rows, layout)
    else:
        cells, sums = _count_by_sorting(candidate_features, rows, layout)
    return cells, np.array([sums & 0xFFFFFFFF, sums >> 32])


def _packed_class_counts(tags: np.ndarray) -> np.ndarray:
    """Return each row's increment to an int64 with a task's negatives in the low 32 bits and positives in the high 32.

    The lookup table is built here because ``np.add.at`` is many times slower on values from an array that was
    serialised to the worker.
    """
    all_tags = np.arange(_N_TAGS, dtype=np.int64)
    return take_unchecked((all_tags >> 1) << 32 * (all_tags & 1), tags)


def _count_in_table(
    candidate_features: np.ndarray, rows: NodeRows, layout: BitPackingLayout
) -> tuple:
    n_lines = take_unchecked(
        -(-layout.n_bins // CELLS_PER_LINE), candidate_features.T.ravel()
    )
    starts = (np.cumsum(n_lines) - n_lines) * CELLS_PER_LINE
    sums = np.zeros(n_lines.sum() * CELLS_PER_LINE, np.int64)
    layout.add_up(
        sums,
        starts.reshape(-1, len(candidate_features)).T.copy(),
        candidate_features,
        rows,
    )
    occupied = np.flatnonzero(sums != 0)
    offsets = np.repeat(np.arange(len(starts)) * MAX_BINS - starts, n_lines)
    return occupied + take_unchecked(
        offsets, occupied // CELLS_PER_LINE
    ), take_unchecked(sums, occupied)


def _count_by_sorting(
    candidate_features: np.ndarray, rows: NodeRows, layout: BitPackingLayout
) -> tuple:
    width = len(candidate_features)
    positives = rows.amounts >> 32
    key_type = (
        np.uint32 if candidate_features.size * MAX_BINS * _N_TAGS < 2**32 else np.uint64
    )
    tags = (2 * (rows.amounts + positives) + (positives > 0)) & (_N_TAGS - 1)
    base_keys = (
        (np.arange(len(rows.sizes)) * (width * MAX_BINS * _N_TAGS)).repeat(rows.sizes)
        + tags
    ).astype(key_type)
    keys = np.array(
        [layout.bins_of(features, rows) for features in candidate_features], key_type
    )
    keys += np.arange(width, dtype=key_type)[:, None] * MAX_BINS
    keys = (keys * _N_TAGS + base_keys).ravel()
    keys.sort()

    cells = keys // _N_TAGS
    ends = np.flatnonzero(np.append(cells[1:] != cells[:-1], len(cells) > 0))
    cumulative_counts = _packed_class_counts(keys & (_N_TAGS - 1)).cumsum()
    return cells.take(ends).astype(np.int64), np.diff(
        cumulative_counts.take(ends), prepend=0
    )


def _run_starts_and_lengths(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    is_boundary = np.ones(len(values) + 1, bool)
    np.not_equal(values[1:], values[:-1], out=is_boundary[1:-1])
    (bounds,) = is_boundary.nonzero()
    return bounds[:-1], bounds[1:] - bounds[:-1]


def choose_splits(
    cells: np.ndarray, counts: np.ndarray, width: int, positive_weights: np.ndarray
) -> np.ndarray:
    """Return the split with the lowest weighted Gini impurity for each node in ``cells``, as SPLIT_DTYPE.

    ``positive_weights`` holds each node's positive class weight.
    """
    # A run holds the cells of one node and slot. Every cell except a run's last is a candidate split point.
    starts, lengths = _run_starts_and_lengths(cells >> _BIN_BITS)
    node_starts = starts[::width]
    ends = starts + lengths - 1
    node_ids = cells.take(node_starts) // (width * MAX_BINS)
    cell_to_node = np.repeat(
        np.arange(len(node_ids)), ends[width - 1 :: width] + 1 - node_starts
    )

    # Subtracting each run's total from the next run's first cell resets the cumulative sum at run boundaries.
    left, totals = counts.copy(), np.add.reduceat(counts, starts, axis=1)
    for left_counts, total in zip(left, totals):
        left_counts[starts[1:]] -= total[:-1]
        left_counts.cumsum(out=left_counts)
    totals, weight = totals[:, ::width], take_unchecked(
        positive_weights.take(node_ids), cell_to_node
    )
    left_by_class = left[:2].astype(np.float64)
    right_by_class = [
        take_unchecked(total, cell_to_node) - left_counts
        for total, left_counts in zip(totals.astype(np.float64), left_by_class)
    ]
    impurity = _weighted_gini(*left_by_class, weight)
    impurity += _weighted_gini(*right_by_class, weight)
    impurity[ends] = np.inf

    (minima,) = (
        impurity
        == take_unchecked(np.minimum.reduceat(impurity, node_starts), cell_to_node)
    ).nonzero()
    best = minima.take(_run_starts_and_lengths(cell_to_node.take(minima))[0])
    best_cells = cells.take(best)
    splits = np.zeros(len(best), SPLIT_DTYPE)
    splits["node"] = node_ids
    splits["slot"] = np.where(
        np.isfinite(impurity.take(best)),
        (best_cells >> _BIN_BITS) - node_ids * width,
        -1,
    )
    splits["bin"] = (best_cells + cells.take(best + 1, mode="clip") - 1) >> 1 & (
        MAX_BINS - 1
    )
    splits["total"][:, : len(counts)] = totals.T
    splits["left"][:, : len(counts)] = left.take(best, axis=1).T
    return splits


def _weighted_gini(
    negatives: np.ndarray, positives: np.ndarray, positive_weight: np.ndarray
) -> np.ndarray:
    weighted = positives * positive_weight
    total = weighted + negatives
    # Avoid division by zero for an empty side. The epsilon is too small to change any other total.
    total += 1e-300
    weighted *= negatives
    weighted /= total
    return weighted


def _record_counts(
    nodes: np.ndarray, indices, counts: np.ndarray, positive_weight: np.ndarray
) -> None:
    negatives, positives, rows = counts
    quantised = np.rint(
        positives
        * positive_weight
        / (negatives + positives * positive_weight)
        / PROBABILITY_STEP
    )
    nodes["probability"][indices] = (
        np.clip(quantised, positives > 0, 1 / PROBABILITY_STEP - (negatives > 0))
        * PROBABILITY_STEP
    )
    nodes["rows"][indices] = np.minimum(rows, np.iinfo(np.int32).max)


def apply_splits(
    nodes: np.ndarray, splits: np.ndarray, config: GrowthConfig, first_child: int
) -> np.ndarray:
    """Apply the splits to ``nodes`` in place and return the children, which are numbered from ``first_child``."""
    weights = config.positive_weights[nodes["tree"][splits["node"]]]
    _record_counts(nodes, splits["node"], splits["total"].T, weights)
    valid_indices = np.flatnonzero(
        (splits["slot"] >= 0) & config.limits.allows(nodes.take(splits["node"]))
    )
    splits = splits.take(valid_indices)
    weights = weights.take(valid_indices)
    parent_ids = splits["node"]
    total = splits["total"].T
    left = splits["left"].T

    parents = nodes.take(parent_ids)
    nodes["feature"][parent_ids] = config.offered_features(parents)[
        splits["slot"], np.arange(len(parent_ids))
    ]
    nodes["bin"][parent_ids] = splits["bin"]
    nodes["left"][parent_ids] = first_child + 2 * np.arange(len(parent_ids))
    child_impurity = _weighted_gini(*left[:2], weights) + _weighted_gini(
        *(total - left)[:2], weights
    )
    nodes["gain"][parent_ids] = np.maximum(
        _weighted_gini(*total[:2], weights) - child_impurity, 0
    )

    children = np.repeat(parents, 2)
    children["depth"] += 1
    for side, counts in enumerate((left, total - left)):
        children["path"][side::2] = 2 * parents["path"] + side
        _record_counts(children, slice(side, None, 2), counts, weights)
    return children


def build_subtrees(
    roots: np.ndarray,
    root: np.ndarray,
    bins: np.ndarray,
    tags: np.ndarray,
    config: GrowthConfig,
    layout: BitPackingLayout | None = None,
) -> np.ndarray:
    """Build subtrees from in-memory rows and return their nodes, roots first. Row i belongs to ``roots[root[i]]``.

    If ``layout`` is given, ``bins`` must already be bit-packed with it. Large nodes are split first. Small nodes
    are then processed in batches that fit the CPU cache.
    """
    if layout is None:
        layout = BitPackingLayout(bins.max(axis=0, initial=0).astype(np.intp) + 1)
        bins = layout.pack(bins.T)
    order = np.argsort(root.astype(np.min_scalar_type(len(roots))), kind="stable")
    rows = NodeRows(
        np.bincount(root),
        bins.take(order, axis=0),
        _packed_class_counts(tags.take(order)),
    )
    upper_nodes, deferred_ids, deferred_rows = _build_levels(
        roots, rows, layout, config, len(roots), BATCHED_NODE_ROWS
    )
    parts = [upper_nodes]
    bounds = np.append(0, deferred_rows.sizes.cumsum())
    for first, n_nodes in zip(
        *_run_starts_and_lengths(bounds[:-1] // (SLICES_PER_BATCH * PAIRS_AT_ONCE))
    ):
        node_slice = slice(first, first + n_nodes)
        row_slice = slice(bounds[first], bounds[first + n_nodes])
        batch = NodeRows(
            deferred_rows.sizes[node_slice],
            deferred_rows.words[row_slice],
            deferred_rows.amounts[row_slice],
        )
        lower_nodes, *_ = _build_levels(
            upper_nodes.take(deferred_ids[node_slice]),
            batch,
            layout,
            config,
            sum(map(len, parts)),
        )
        upper_nodes[deferred_ids[node_slice]] = lower_nodes[:n_nodes]
        parts.append(lower_nodes[n_nodes:])
    return _concat_node_tables(parts)


def _build_levels(
    roots: np.ndarray,
    rows: NodeRows,
    layout: BitPackingLayout,
    config: GrowthConfig,
    first_child: int,
    min_rows: int = 0,
) -> tuple[np.ndarray, np.ndarray, NodeRows]:
    """Grow the roots level by level, deferring descendants with fewer than ``min_rows`` rows.

    Returns all nodes, the indices of the deferred nodes, and the deferred nodes' rows.
    """
    levels, frontier = [roots.copy()], np.flatnonzero(rows.sizes)
    rows, deferred = rows._replace(sizes=rows.sizes[frontier]), [
        [column[:0] for column in (frontier, *rows)]
    ]
    while len(frontier):
        level = levels[-1].take(frontier)
        splits, goes_right = _find_best_splits(level, rows, layout, config)
        children = apply_splits(level, splits, config, first_child)
        levels[-1].put(frontier, level)
        levels.append(children)

        can_split = config.limits.allows(children)
        is_large = children["rows"] >= min_rows
        if (is_deferred := can_split & ~is_large).any():
            deferred_ids, deferred_rows = _select_child_rows(
                children, is_deferred, level, rows, goes_right
            )
            deferred.append([first_child + deferred_ids, *deferred_rows])
        frontier, rows = _select_child_rows(
            children, can_split & is_large, level, rows, goes_right
        )
        first_child += len(children)
    deferred_ids, *columns = map(np.concatenate, zip(*deferred))
    return _concat_node_tables(levels), deferred_ids, NodeRows(*columns)


def _select_child_rows(
    children: np.ndarray,
    is_selected: np.ndarray,
    level: np.ndarray,
    rows: NodeRows,
    goes_right: np.ndarray,
) -> tuple[np.ndarray, NodeRows]:
    """Return the selected children's indices and rows. Left children come first, so each one's rows stay contiguous."""
    parent_masks = np.zeros((2, len(level)), bool)
    side_masks = is_selected.reshape(-1, 2).T
    parent_masks[:, level["left"] > 0] = side_masks
    left_selected, right_selected = parent_masks.repeat(rows.sizes, axis=1)
    order = np.concatenate(
        [
            np.flatnonzero(left_selected & ~goes_right),
            np.flatnonzero(right_selected & goes_right),
        ]
    )
    child_ids = np.concatenate(
        [
            2 * np.flatnonzero(side_mask) + side
            for side, side_mask in enumerate(side_masks)
        ]
    )
    sizes = children["rows"][child_ids].astype(np.intp)
    return child_ids, NodeRows(
        sizes,
        rows.words.take(order, axis=0, mode="wrap"),
        take_unchecked(rows.amounts, order),
    )


def _find_best_splits(
    level: np.ndarray, rows: NodeRows, layout: BitPackingLayout, config: GrowthConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's best split and a mask of the rows that go to the right child."""
    candidate_features = config.offered_features(level).astype(np.intp)
    weights = config.positive_weights.take(level["tree"])
    splits = choose_splits(
        *count_cells(candidate_features, rows, layout), config.width, weights
    )
    goes_right = layout.exceeds(
        candidate_features[splits["slot"], splits["node"]], splits["bin"], rows
    )
    n_right = np.add.reduceat(
        goes_right, rows.sizes.cumsum() - rows.sizes, dtype=np.uint32
    )
    splits["left"][:, 2], splits["total"][:, 2] = rows.sizes - n_right, rows.sizes
    return splits, goes_right


def _concat_node_tables(parts: list[np.ndarray]) -> np.ndarray:
    """Concatenate node tables as raw bytes to avoid copying field by field."""
    return np.concatenate([part.view(np.uint8) for part in parts]).view(NODE_DTYPE)


class TreeTraverser:
    """Routes rows through a node table and finds the leaf they reach under each of several pruning limits."""

    def __init__(self, nodes: np.ndarray, prunings: list[SplitLimits]):
        self.nodes = nodes
        self.passes_on = [
            (nodes["left"] > 0) & pruning.allows(nodes) for pruning in prunings
        ]
        self.moves = np.logical_or.reduce(self.passes_on)
        # Each entry of ``turns`` packs the left child, a threshold byte and the feature. Adding a row's bin to the byte
        # carries into the child index if the row goes right. A node that is a leaf under all prunings points to itself.
        transitions = (nodes["left"].astype(np.int64) << _BIN_BITS) + (
            MAX_BINS - 1 - nodes["bin"]
        )
        self.turns = (
            np.where(self.moves, transitions, np.arange(len(nodes)) << _BIN_BITS) << 16
            | nodes["feature"]
        )

    def masks_of(self, bins_by_feature: np.ndarray) -> SplitMasks:
        """Evaluate every split condition in the trees' top levels for the given rows."""
        features, thresholds = np.divmod(self._top_levels[0], MAX_BINS)
        all_bits = np.full(len(features), MAX_BINS - 1, np.uint8)
        return SplitMasks(
            bins_by_feature, features, all_bits, thresholds.astype(np.uint8)
        )

    def head_starts(self, roots: np.ndarray, masks: SplitMasks) -> np.ndarray:
        """Return the node reached after traversing the top levels, by tree and row."""
        _, split_ids, exit_nodes = self._top_levels
        return take_by_tree(exit_nodes[roots], masks.walk(split_ids[roots]))

    def at_leaves(
        self, values: np.ndarray, roots: np.ndarray, masks: SplitMasks, bins: np.ndarray
    ) -> np.ndarray:
        """Return the value of the leaf reached from each root, by tree and row."""
        _, split_ids, exit_nodes = self._top_levels
        tree_exits = exit_nodes[roots]
        flat_indices = to_flat_indices(
            masks.walk(split_ids[roots]), exit_nodes.shape[1]
        ).astype(np.intp)
        leaf_values = take_unchecked(values[tree_exits], flat_indices)
        if (is_internal := self.moves[tree_exits]).any():
            pairs = np.flatnonzero(take_unchecked(is_internal, flat_indices))
            row_indices = pairs if len(roots) == 1 else pairs % len(bins)
            leaf_values.ravel()[pairs] = take_unchecked(
                values,
                self.leaves(
                    take_unchecked(tree_exits, take_unchecked(flat_indices, pairs)),
                    bins,
                    row_indices,
                ),
            )
        return leaf_values

    @cached_property
    def is_shallow(self) -> bool:
        """Whether every traversal ends within the top levels."""
        return not self.moves[self._top_levels[2]].any()

    @cached_property
    def _top_levels(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The distinct split conditions in the top levels, each tree's indices into them, and the nodes just below.

        The levels are padded to a perfect binary tree by treating a leaf as both of its own children.
        """
        levels = [np.flatnonzero(self.nodes["depth"] == 0)[:, None]]
        while (
            len(levels) <= TOP_LEVELS and (is_internal := self.moves[levels[-1]]).any()
        ):
            children = [
                np.where(is_internal, self.nodes["left"][levels[-1]] + side, levels[-1])
                for side in (0, 1)
            ]
            levels.append(np.stack(children, axis=2).reshape(len(is_internal), -1))
        upper_nodes = np.hstack(levels)[:, : levels[-1].shape[1] - 1]
        split_keys = (
            self.nodes["feature"][upper_nodes] * np.intp(MAX_BINS)
            + self.nodes["bin"][upper_nodes]
        )
        distinct_keys, split_ids = np.unique(split_keys, return_inverse=True)
        return distinct_keys, split_ids.reshape(upper_nodes.shape), levels[-1]

    def leaves(
        self, start: np.ndarray, bins: np.ndarray, row_indices: np.ndarray
    ) -> np.ndarray:
        """Return the deepest node that row ``bins[row_indices[i]]`` reaches from ``start[i]`` under any pruning."""
        node = start.astype(np.intp)
        for offset in range(0, len(node), PAIRS_AT_ONCE):
            chunk = slice(offset, offset + PAIRS_AT_ONCE)
            self._advance(node[chunk], bins, row_indices[chunk] * bins.shape[1])
        return node

    def stops(
        self, start: np.ndarray, bins: np.ndarray, row_indices: np.ndarray
    ) -> list[np.ndarray]:
        """Return, for each pruning, the leaf that row ``bins[row_indices[i]]`` reaches from the root ``start[i]``."""
        return list(
            self.at_stops(np.arange(len(self.nodes)))
            .take(self.leaves(start, bins, row_indices), axis=0)
            .T
        )

    def at_stops(self, values: np.ndarray) -> np.ndarray:
        """Return, by node and pruning, the node's value, or that of the ancestor at which it is pruned."""
        pruned_values = np.repeat(values[:, None], len(self.passes_on), axis=1)
        if len(self.passes_on) > 1:
            is_pruned = ~np.stack(self.passes_on, axis=1)
            left = self.nodes["left"]
            depth = self.nodes["depth"]
            (parents,) = self.moves.nonzero()
            parents = parents.take(
                np.argsort(depth[parents].astype(np.uint8), kind="stable")
            )
            for level in np.split(
                parents, _run_starts_and_lengths(depth[parents])[0][1:]
            ):
                is_parent_pruned = is_pruned.take(level, axis=0)
                parent_values = pruned_values.take(level, axis=0)
                for child in (left[level], left[level] + 1):
                    pruned_values[child] = np.where(
                        is_parent_pruned, parent_values, values[child, None]
                    )
        return pruned_values

    def _advance(
        self, node: np.ndarray, bins: np.ndarray, row_offsets: np.ndarray
    ) -> None:
        active, current = np.arange(len(node)), node
        while len(active):
            for _ in range(STEPS_AT_ONCE):
                current = take_unchecked(self.turns, current)
                flat_indices = current & 0xFFFF
                flat_indices += row_offsets
                current >>= 16
                current += take_unchecked(bins, flat_indices)
                current >>= _BIN_BITS
            node[active] = current
            (still_active,) = take_unchecked(self.moves, current).nonzero()
            if len(still_active) < len(active):
                active, current, row_offsets = (
                    take_unchecked(column, still_active)
                    for column in (active, current, row_offsets)
                )
