"""Spark jobs that train a forest in waves (batches of trees).

The top levels of each tree are built with distributed aggregations. A single shuffle then sends the rows to the
subtree groups, whose subtrees are built locally.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from creditloom.functions.sql import with_sql_columns
from creditloom.models.binning import MAX_BINS, BinEdges, BinnedBlock, bin_counts
from creditloom.models.cuts import take_unchecked
from creditloom.models.forest_nodes import (
    NODE_DTYPE,
    NODE_BINARY_SCHEMA,
    SPLIT_DTYPE,
    TopTrees,
    GrowthConfig,
    TreeTraverser,
    bootstrap_counts,
    apply_splits,
    choose_splits,
    build_subtrees,
    create_root_nodes,
    serialise_nodes,
    chunk_trees,
)
from creditloom.models.packed_rows import NodeRows, BitPackingLayout
from creditloom.models.training_sets import TrainingSets
from creditloom.operators.arrow_tasks import (
    to_binary_array,
    flatten_list_column,
    binary_column_to_numpy,
    group_by_address,
    group_bytes_by_address,
)
from creditloom.session import get_task_slots, round_up_to_task_slots
from creditloom.sources.storage import checkpoint, materialise

MIN_TOP_TREE_DEPTH = 2
SUBTREE_GROUPS_PER_TASK = 16
NODES_PER_GROUP = 256
# A task holds four 32-bit counters per histogram cell of the nodes split in a pass, for a few training sets at a time.
CELLS_PER_PASS = 1 << 24
MAX_CONCURRENT_SETS = 2
# Stored blocks are concatenated up to this many rows, so that each node gets many rows per batch.
ROWS_PER_SAMPLE_BATCH = 90_000

_COUNT_COLUMNS = ("negatives", "positives", "n_rows")
_CELL_COUNT_SCHEMA = (
    "address long, cell binary, negatives binary, positives binary, n_rows binary"
)
_SPLIT_SCHEMA = "address long, " + ", ".join(
    f"{name} array<long>" for name in SPLIT_DTYPE.names
)
_SUBTREE_ROW_SCHEMA = (
    "address long, runs binary, sizes binary, counts binary, words binary"
)


class GrowthLimits(NamedTuple):
    """Limits on how the training work is partitioned. They do not affect the resulting trees.

    Trees no deeper than ``max_aggregated_depth`` are built entirely by aggregation, so their rows are never shuffled.
    A wave of deeper trees shuffles about ``rows_per_slot`` rows per task slot, but at least one tree's rows. If a
    single top tree would exceed ``max_crown_bytes``, which takes trillions of rows, it stops growing and its subtree
    groups exceed the ``rows_per_plot`` target.
    """

    rows_per_plot: int = 400_000
    max_aggregated_depth: int = 8
    max_crown_bytes: int = 256 << 20
    rows_per_slot: int = 4_000_000


class _BootstrapSampler(NamedTuple):
    """Selects each tree's bootstrap sample from the binned training rows."""

    growth: GrowthConfig
    n_bins: np.ndarray

    def rows_in(
        self,
        nodes: np.ndarray,
        target_nodes: np.ndarray,
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple]:
        """Yield the in-bag rows that reach the target nodes, grouped into runs by node and label.

        Each item is ``(run_ids, rows)``, with the bootstrap counts in ``rows.amounts``. Run IDs are ascending and
        equal twice the node's position in ``target_nodes``, plus the label.
        """
        traverser = TreeTraverser(nodes, [self.growth.limits])
        target_trees = np.unique(nodes["tree"][target_nodes])
        layout = BitPackingLayout(self.n_bins)
        key_by_node = np.zeros(len(nodes), np.uint32)
        tree_order = np.argsort(nodes["tree"][target_nodes], kind="stable")
        sorted_trees = nodes["tree"][target_nodes[tree_order]]
        for block in BinnedBlock.joined(batches, ROWS_PER_SAMPLE_BATCH):
            set_trees = target_trees[
                target_trees // self.growth.trees_per_set == block.set_no
            ]
            if not len(set_trees):
                continue
            bins = np.ascontiguousarray(block.bins.T)
            masks = traverser.masks_of(block.bins)
            words = layout.pack(block.bins)
            for trees in chunk_trees(set_trees, len(bins)):
                # Narrow keys sort fastest. Keys below 2 mark excluded rows.
                positions = np.sort(
                    tree_order[
                        slice(*sorted_trees.searchsorted([trees[0], trees[-1] + 1]))
                    ]
                )
                key_by_node[target_nodes[positions]] = 2 + 2 * np.arange(len(positions))
                boundary_keys = np.arange(
                    1,
                    2 * len(positions) + 2,
                    dtype=np.min_scalar_type(2 * len(positions) + 1),
                )
                counts = bootstrap_counts(
                    block.draws, trees % self.growth.trees_per_forest
                )
                keys = traverser.at_leaves(
                    key_by_node, trees - nodes["tree"][0], masks, bins
                ).astype(boundary_keys.dtype)
                keys = ((keys | block.labels) * (counts > 0).view(np.uint8)).ravel()
                order = np.argsort(keys, kind="stable")
                bounds = keys.searchsorted(boundary_keys, "right", order)
                sizes, pairs = np.diff(bounds), order[bounds[0] :]
                if len(runs := np.flatnonzero(sizes)):
                    sampled_words = words.take(
                        pairs if len(trees) == 1 else pairs % len(bins),
                        axis=0,
                        mode="wrap",
                    )
                    yield 2 * positions[runs >> 1] + (runs & 1), NodeRows(
                        sizes[runs], sampled_words, take_unchecked(counts, pairs)
                    )

    def blocks_for(self, blocks: DataFrame, trees: np.ndarray) -> DataFrame:
        """Filter the blocks to the range of training sets used by the given trees."""
        set_nos = trees // self.growth.trees_per_set
        return blocks.filter(f"set_no BETWEEN {set_nos.min()} AND {set_nos.max()}")


def grow_trees_in_waves(
    training_sets: TrainingSets,
    edges: list[BinEdges],
    config: GrowthConfig,
    budget: GrowthLimits,
) -> Iterator[tuple[TopTrees, DataFrame | None]]:
    """Yield each wave's top trees and its materialised subtrees, or None if it has no subtrees.

    The rows are binned once, and as many waves as fit the top-tree memory budget share the same aggregation passes.
    Each wave's shuffle is released before the next wave starts.
    """
    sampler = _BootstrapSampler(config, bin_counts(edges))
    slots = get_task_slots(training_sets.blocks.sparkSession)
    is_shallow = config.limits.max_depth <= budget.max_aggregated_depth
    # A wave of deep trees reads only a few training sets, so each set's rows must be spread across all tasks.
    rows = checkpoint(
        training_sets.binned_by_set(edges, training_sets.partitions)
        if is_shallow
        else training_sets.binned(edges)
    )
    n_rows = np.repeat(np.sum(training_sets.class_sizes, axis=1), config.trees_per_set)
    top_depth = config.limits.max_depth if is_shallow else MIN_TOP_TREE_DEPTH
    # Splits are unbalanced, so a top tree has several times as many nodes as a balanced one would need.
    n_top_nodes = 2 ** (top_depth + 1) + 8 * n_rows / budget.rows_per_plot
    n_top_nodes = np.minimum(n_top_nodes, 2 ** (config.limits.max_depth + 1))
    for trees in _split_into_chunks(
        np.arange(len(n_rows)),
        n_top_nodes.sum() * NODE_DTYPE.itemsize / budget.max_crown_bytes,
    ):
        nodes, is_open = _grow_top_trees(rows, sampler, trees, top_depth, budget)
        for wave in _split_into_chunks(
            trees,
            1 if is_shallow else n_rows[trees].sum() / (budget.rows_per_slot * slots),
        ):
            in_wave = np.isin(nodes["tree"], wave)
            wave_nodes = nodes[in_wave]
            leaves = np.flatnonzero(is_open[in_wave])
            wave_nodes["left"] = np.where(
                wave_nodes["left"] > 0, np.cumsum(in_wave)[wave_nodes["left"]] - 1, 0
            )
            top_trees = _assign_subtree_groups(
                wave_nodes, leaves, budget.rows_per_plot, slots
            )
            yield top_trees, (
                _grow_plots(sampler.blocks_for(rows, wave), sampler, top_trees)
                if len(leaves)
                else None
            )


def _split_into_chunks(trees: np.ndarray, n_chunks: float) -> list[np.ndarray]:
    return np.array_split(trees, min(max(1, math.ceil(n_chunks)), len(trees)))


def _grow_top_trees(
    rows: DataFrame,
    sampler: _BootstrapSampler,
    trees: np.ndarray,
    min_depth: int,
    budget: GrowthLimits,
) -> tuple[np.ndarray, np.ndarray]:
    """Split nodes until each fits in a subtree group, and return them with a mask of the still splittable leaves.

    Splitting continues to at least ``min_depth``, so that no tree is built by a single task.
    """
    nodes, config = create_root_nodes(trees), sampler.growth
    frontier, is_open = np.arange(len(nodes)), np.zeros(len(nodes), bool)
    while len(frontier):
        nodes_per_set = np.sort(
            np.bincount(nodes["tree"][frontier] // config.trees_per_set)
        )
        n_passes = math.ceil(
            nodes_per_set[-MAX_CONCURRENT_SETS:].sum()
            * config.width
            * MAX_BINS
            / CELLS_PER_PASS
        )
        chunks = [frontier[offset::n_passes] for offset in range(n_passes)]
        splits = np.concatenate(
            [_split_frontier(rows, sampler, nodes, chunk) for chunk in chunks]
        )
        children = apply_splits(
            nodes, splits.take(np.argsort(splits["node"])), config, len(nodes)
        )
        can_split = config.limits.allows(children)
        in_frontier = can_split & (
            (children["rows"] > budget.rows_per_plot) | (children["depth"] < min_depth)
        )
        in_frontier &= (
            len(nodes) + len(children) + 2 * in_frontier.sum()
        ) * NODE_DTYPE.itemsize <= budget.max_crown_bytes
        frontier = len(nodes) + np.flatnonzero(in_frontier)
        nodes, is_open = np.concatenate([nodes, children]), np.append(
            is_open, can_split & ~in_frontier
        )
    return nodes, is_open


def _split_frontier(
    rows: DataFrame, sampler: _BootstrapSampler, nodes: np.ndarray, frontier: np.ndarray
) -> np.ndarray:
    """Find the best split of each frontier node in one pass, merging per-task histograms by node group."""
    width = sampler.growth.width
    positive_weights = sampler.growth.positive_weights[nodes["tree"][frontier]]
    cells_per_node = width * MAX_BINS
    cells_per_group = NODES_PER_GROUP * cells_per_node

    def build_histograms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The frontier is ordered by training set. Each set's histogram is indexed relative to the set's first node.
        set_nos = nodes["tree"][frontier] // sampler.growth.trees_per_set
        candidate_features = sampler.growth.offered_features(nodes[frontier]).astype(
            np.intp
        )
        layout = BitPackingLayout(sampler.n_bins)
        slot_offsets = np.arange(width)[:, None] * MAX_BINS
        histograms = {}
        for runs, node_rows in sampler.rows_in(nodes, frontier, batches):
            if (
                first_node := np.searchsorted(set_nos, set_nos[runs[0] >> 1])
            ) not in histograms:
                if len(histograms) == MAX_CONCURRENT_SETS:
                    yield from emit_histogram(
                        oldest := next(iter(histograms)), histograms.pop(oldest)
                    )
                # One int64 per node, label and cell: distinct rows in the high 32 bits, bootstrap counts in the low 32.
                histograms[first_node] = np.zeros(
                    (set_nos == set_nos[first_node]).sum() * 2 * cells_per_node,
                    np.int64,
                )
            weighted_rows = node_rows._replace(
                amounts=node_rows.amounts + np.int64(1 << 32)
            )
            layout.add_up(
                histograms[first_node],
                (runs - 2 * first_node) * cells_per_node + slot_offsets,
                candidate_features[:, runs >> 1],
                weighted_rows,
            )
        for first_node, histogram in histograms.items():
            yield from emit_histogram(first_node, histogram)

    def emit_histogram(
        first_node: int, histogram: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        for start in range(0, len(histogram) // 2, cells_per_group):
            chunk = histogram[2 * start : 2 * (start + cells_per_group)]
            occupied = np.flatnonzero(
                (chunk != 0).reshape(-1, 2, cells_per_node).any(axis=1)
            )
            negative_indices = occupied + occupied // cells_per_node * cells_per_node
            cell = first_node * cells_per_node + start + occupied
            group = cell // cells_per_group
            packed_counts = chunk.take(
                [negative_indices, negative_indices + cells_per_node]
            )
            columns = [
                cell - group * cells_per_group,
                *(packed_counts & 0xFFFFFFFF),
                (packed_counts >> 32).sum(axis=0),
            ]
            if len(occupied):
                yield group_bytes_by_address(
                    group,
                    dict(zip(("cell", *_COUNT_COLUMNS), np.array(columns, np.int32))),
                )

    def choose_group_splits(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((len(_COUNT_COLUMNS), cells_per_group), np.int64)
        for batch in batches:
            first_cell = batch["address"][0].as_py() * cells_per_group
            cell = binary_column_to_numpy(batch, "cell", np.int32)
            for total, name in zip(totals, _COUNT_COLUMNS):
                np.add.at(
                    total,
                    cell,
                    binary_column_to_numpy(batch, name, np.int32).astype(np.int64),
                )
        occupied = np.flatnonzero(totals[2])
        splits = choose_splits(
            first_cell + occupied, totals[:, occupied], width, positive_weights
        )
        yield group_by_address(
            np.zeros(len(splits), np.int64),
            {name: splits[name] for name in SPLIT_DTYPE.names},
        )

    n_tasks = min(
        get_task_slots(rows.sparkSession), math.ceil(len(frontier) / NODES_PER_GROUP)
    )
    blocks = sampler.blocks_for(rows, nodes["tree"][frontier])
    counts_df = with_sql_columns(
        blocks.mapInArrow(build_histograms, _CELL_COUNT_SCHEMA),
        {"group_no": "int(address)"},
    )
    splits_table = (
        counts_df.repartitionById(n_tasks, "group_no")
        .groupBy("group_no")
        .applyInArrow(choose_group_splits, _SPLIT_SCHEMA)
        .toArrow()
    )
    best_splits = np.empty(len(flatten_list_column(splits_table, "node")), SPLIT_DTYPE)
    for name in SPLIT_DTYPE.names:
        best_splits[name] = flatten_list_column(splits_table, name).reshape(
            best_splits[name].shape
        )
    best_splits["node"] = frontier[best_splits["node"]]
    return best_splits


def _assign_subtree_groups(
    nodes: np.ndarray, leaves: np.ndarray, rows_per_plot: int, slots: int
) -> TopTrees:
    """Pack splittable leaves into similarly sized subtree groups, co-locating leaves with the same path across trees."""
    leaves = leaves[np.argsort(nodes["path"][leaves], kind="stable")]
    sizes = nodes["rows"][leaves].astype(np.int64)
    group_size = min(rows_per_plot, sizes.sum() // (2 * slots) + 1)
    _, group_starts = np.unique(
        (np.cumsum(sizes) - sizes) // group_size, return_index=True
    )
    return TopTrees(nodes, leaves, np.append(group_starts, len(leaves)))


def _grow_plots(
    rows: DataFrame, sampler: _BootstrapSampler, crown: TopTrees
) -> DataFrame:
    """Shuffle each tree's rows to their subtree groups and build each group's subtrees locally."""

    def route_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for runs, (sizes, words, counts) in sampler.rows_in(
            crown.nodes, crown.leaves, batches
        ):
            groups, group_starts = np.unique(
                np.searchsorted(crown.bounds, runs >> 1, side="right") - 1,
                return_index=True,
            )
            run_offsets = np.append(group_starts, len(runs))
            row_offsets = np.append(0, sizes.cumsum())[run_offsets]
            run_columns = [
                to_binary_array(run_offsets, column.astype(np.int32))
                for column in (runs, sizes)
            ]
            row_columns = [
                to_binary_array(row_offsets, column) for column in (counts, words)
            ]
            yield pa.record_batch(
                [pa.array(groups), *run_columns, *row_columns],
                ["address", "runs", "sizes", "counts", "words"],
            )

    def build_group_subtrees(table: pa.Table) -> pa.Table:
        group = table["address"][0].as_py()
        layout = BitPackingLayout(sampler.n_bins)
        runs, sizes = (
            binary_column_to_numpy(table, name, np.int32) for name in ("runs", "sizes")
        )
        root_indices = ((runs >> 1) - crown.bounds[group]).repeat(sizes)
        tags = 2 * binary_column_to_numpy(table, "counts", np.uint8) + (
            runs & 1
        ).astype(np.uint8).repeat(sizes)
        words = binary_column_to_numpy(table, "words", np.dtype("<i8")).reshape(
            len(root_indices), -1
        )
        subtree_nodes = build_subtrees(
            crown.nodes[crown.leaves_of(group)],
            root_indices,
            words,
            tags,
            sampler.growth,
            layout,
        )
        return serialise_nodes(np.full(len(subtree_nodes), group), subtree_nodes)

    n_tasks = round_up_to_task_slots(
        rows.sparkSession, len(crown.bounds) / SUBTREE_GROUPS_PER_TASK
    )
    partitioned_df = with_sql_columns(
        rows.mapInArrow(route_rows, _SUBTREE_ROW_SCHEMA), {"plot": "int(address)"}
    ).repartitionById(n_tasks, "plot")
    return materialise(
        partitioned_df.groupBy("plot").applyInArrow(
            build_group_subtrees, NODE_BINARY_SCHEMA
        )
    )
