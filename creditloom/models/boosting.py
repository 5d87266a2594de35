"""Gradient-boosted trees for log loss, with second-order splits and leaf values.

Each pass grows a tree by one level: tasks build gradient histograms per node and bin, Spark sums them, and each
node's best split is chosen from the totals. Only the sibling with the smaller hessian sum is aggregated; the other
is derived from the parent by histogram subtraction. All candidates and training sets share each pass, and
candidates that differ only in their number of trees share the same trees.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import batched, product
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from creditloom.models.binning import BinEdges, bin_counts
from creditloom.models.boosting_tasks import (
    STATE_SCHEMA,
    SplitTable,
    TreeSequence,
    PassSpec,
    advance_state,
    score_rows,
    start_state,
    sum_gradients,
    histogram_key,
)
from creditloom.models.training_sets import TrainingSets, scored_schema
from creditloom.operators.arrow_tasks import sum_over_partitions
from creditloom.operators.sampling import boosting_weights
from creditloom.sources.storage import checkpoint

L2_PENALTY = 1.0
MIN_CHILD_HESSIAN = 1.0
# Sums within this tolerance count as equal, so that floating-point summation order does not affect split selection.
SUMMATION_TOLERANCE = 1e-9
PASSES_PER_CHECKPOINT = 21
# Below this many (row, model) pairs, task startup takes longer than the aggregation itself.
MIN_PAIRS_PER_TASK = 25_000


class BoostingSettings(NamedTuple):
    """Boosting hyperparameters. ``feature_share`` and ``row_share`` are per-tree subsampling fractions."""

    feature_share: float = 1.0
    learning_rate: float = 0.3
    max_depth: int = 6
    n_trees: int = 100
    row_share: float = 1.0


@dataclass(frozen=True)
class BoostedModels:
    """Fitted models, each stored as a (tree sequence index, number of trees used) pair."""

    features: tuple[str, ...]
    edges: list[BinEdges]
    sequences: list[TreeSequence]
    models: list[tuple[int, int]]

    @classmethod
    def fit(
        cls,
        sets: TrainingSets,
        candidates: Sequence[BoostingSettings],
        overlap: bool = False,
        max_bins: int = 32,
    ) -> "BoostedModels":
        """Fit every candidate on every training set, using ``max_depth`` passes per tree.

        ``overlap`` enables a pipelined approximation that completes one tree per pass. A tree's upper splits use
        gradients up to ``max_depth - 1`` trees stale; its final splits and leaf values still reflect all prior trees.
        """
        depths = sorted({settings.max_depth for settings in candidates})
        if depths[0] < 1:
            raise ValueError("Boosted trees need a depth of at least 1")
        edges, groups = sets.bin_edges(max_bins), []
        by_depth = [
            [settings for settings in candidates if settings.max_depth == depth]
            for depth in depths
        ]
        for group_candidates in sorted(
            by_depth, key=lambda same_depth: -_count_passes(same_depth, overlap)
        ):
            first_column = groups[-1].columns.stop if groups else 0
            groups.append(
                _ModelGroup(
                    sets, bin_counts(edges), group_candidates, overlap, first_column
                )
            )
        _run_passes(sets, edges, groups)

        sequences = {
            (set_no, settings): TreeSequence(
                set_no, group.cuts[:, member_idx], group.leaves[:, member_idx]
            )
            for group in sorted(groups, key=lambda group: group.depth)
            for member_idx, (set_no, settings) in enumerate(group.members)
        }
        index_by_key = {key: idx for idx, key in enumerate(sequences)}
        models = [
            (index_by_key[set_no, _without_tree_count(settings)], settings.n_trees)
            for set_no, settings in product(range(len(sets)), candidates)
        ]
        return cls(sets.features, edges, list(sequences.values()), models)

    def after_each_tree(self) -> "BoostedModels":
        """Return staged versions of the first model, one per boosting iteration."""
        sequence_idx, n_trees = self.models[0]
        return replace(
            self, models=[(sequence_idx, n_used) for n_used in range(1, n_trees + 1)]
        )

    def score(self, df: DataFrame) -> DataFrame:
        """Replace the features with ``scores``. Models ship with the tasks; their size depends only on the settings."""
        score_partition = partial(
            score_rows, self.features, self.edges, self.sequences, self.models
        )
        return df.mapInArrow(score_partition, scored_schema(df, self.features))

    def export(self, spark: SparkSession, folder: str) -> dict:
        """Return the model state as a JSON-serialisable dict for ``restore``."""
        return {
            "edges": [
                [feature_edges.tolist() for feature_edges in set_edges]
                for set_edges in self.edges
            ],
            "sequences": [
                (set_no, cuts.tolist(), leaves.tolist())
                for set_no, cuts, leaves in self.sequences
            ],
            "models": self.models,
        }

    @classmethod
    def restore(
        cls, spark: SparkSession, folder: str, features: tuple[str, ...], state: dict
    ) -> "BoostedModels":
        """Rebuild the models from the state returned by ``export``."""
        return cls(
            features,
            [
                [np.array(feature_edges) for feature_edges in set_edges]
                for set_edges in state["edges"]
            ],
            [
                TreeSequence(set_no, np.array(cuts), np.array(leaves))
                for set_no, cuts, leaves in state["sequences"]
            ],
            [tuple(model) for model in state["models"]],
        )


class _Frontier(NamedTuple):
    """The nodes to aggregate at a tree's next level, indexed across all models, and their parents' sums."""

    nodes: np.ndarray
    parent_sums: np.ndarray | None = None


class _ModelGroup:
    """Same-depth models for all training sets, grown as one array. Each set's margins start at ``first_column``."""

    def __init__(
        self,
        sets: TrainingSets,
        n_bins: np.ndarray,
        candidates: list[BoostingSettings],
        overlap: bool,
        first_column: int,
    ):
        self.members = list(
            product(
                range(len(sets)),
                sorted({_without_tree_count(settings) for settings in candidates}),
            )
        )
        self.columns = slice(
            first_column, first_column + len(self.members) // len(sets)
        )
        self.by_member = BoostingSettings(
            *map(np.array, zip(*(settings for _, settings in self.members)))
        )
        self.class_weights = sets.class_weights(boosting_weights)
        self.n_bins = n_bins
        self.depth = candidates[0].max_depth
        n_trees = max(settings.n_trees for settings in candidates)

        self.overlap, self.first_passes = overlap, np.arange(n_trees) * (
            1 if overlap else self.depth
        )
        self.n_passes = _count_passes(candidates, overlap)
        self.feature_ranks = (
            np.random.default_rng(sets.seed)
            .random((n_trees, len(n_bins)))
            .argsort(axis=1)
        )
        self.cuts = np.zeros(
            (n_trees, len(self.members), 2**self.depth - 1),
            np.min_scalar_type(n_bins.sum()),
        )
        self.leaves = np.zeros((n_trees, len(self.members), 2**self.depth))
        self.frontiers = dict.fromkeys(
            range(n_trees), _Frontier(np.arange(len(self.members)))
        )

    def work(self, pass_no: int, last_checkpoint: int) -> PassSpec:
        """Build the pass spec: trees completed since the last checkpoint, and nodes to aggregate in growing trees."""
        n_checkpointed, n_finished = np.searchsorted(
            self.first_passes + self.depth, [last_checkpoint, pass_no], side="right"
        )
        growing = {}
        for tree in range(
            n_finished, np.searchsorted(self.first_passes, pass_no, side="right")
        ):
            if tree in self.frontiers:
                width = 2 ** (pass_no - self.first_passes[tree])
                node_mask = np.zeros(len(self.members) * width, bool)
                node_mask[self.frontiers[tree].nodes] = True
                growing[tree] = self.cuts[tree, :, : width - 1], node_mask
        new_trees = (
            self.cuts[n_checkpointed:n_finished],
            self.leaves[n_checkpointed:n_finished],
        )
        return PassSpec(
            self.columns,
            self.class_weights,
            self.by_member.row_share,
            *new_trees,
            growing,
        )

    def extend(self, spec: PassSpec, sums: list[np.ndarray | None]) -> None:
        """Add a level to each growing tree, using each set's gradient and hessian sums left of each candidate split.

        An empty training set has None in ``sums``, because no task reports on it.
        """
        node_counts = np.array(
            [
                node_mask.reshape(len(sums), -1).sum(axis=1)
                for _, node_mask in spec.growing.values()
            ]
        )
        shapes = [
            (2, 1 + (self.n_bins - 1).sum(), n_nodes)
            for n_nodes in node_counts.sum(axis=0)
        ]
        sums = [
            np.zeros(shape) if set_sums is None else set_sums.reshape(shape)
            for set_sums, shape in zip(sums, shapes)
        ]
        for (tree, (upper_splits, _)), sizes, ends in zip(
            spec.growing.items(), node_counts, node_counts.cumsum(axis=0)
        ):
            nodes, parent_sums = self.frontiers.pop(tree)
            left_sums = np.concatenate(
                [
                    set_sums[:, :, end - size : end]
                    for set_sums, size, end in zip(sums, sizes, ends)
                ],
                axis=2,
            )
            if parent_sums is not None:
                nodes = np.append(nodes, nodes ^ 1)
                left_sums = np.concatenate([left_sums, parent_sums - left_sums], axis=2)
            self._split(tree, upper_splits.shape[1] + 1, nodes, left_sums)

    def _split(
        self, tree: int, width: int, nodes: np.ndarray, left_sums: np.ndarray
    ) -> None:
        member_idx, node_idx = np.divmod(nodes, width)
        best_splits = _find_best_splits(
            left_sums, self._offered_cuts(tree).take(member_idx, axis=1)
        )
        self.cuts[tree, member_idx, width - 1 + node_idx] = best_splits

        # Until a child is split, its rows are routed to the leftmost leaf of its subtree.
        best_left_sums = left_sums[:, best_splits, np.arange(len(nodes))]
        leaves_per_child = 2**self.depth // (2 * width)
        gradients, hessians = np.stack(
            [best_left_sums, left_sums[:, 0] - best_left_sums], axis=1
        )
        leaf_values = (
            -self.by_member.learning_rate[member_idx]
            * gradients
            / (hessians + L2_PENALTY)
        )
        for side in (0, 1):
            self.leaves[tree, member_idx, (2 * node_idx + side) * leaves_per_child] = (
                leaf_values[side]
            )

        is_expandable = (best_splits > 0) & (
            hessians.max(axis=0) >= 2 * (MIN_CHILD_HESSIAN - SUMMATION_TOLERANCE)
        )
        if leaves_per_child > 1 and self.overlap:
            # Gradients change before the next level, so recompute the histogram of every non-empty node.
            self.frontiers[tree] = _Frontier(
                np.sort(np.append(2 * nodes, 2 * nodes[best_splits > 0] + 1))
            )
        elif leaves_per_child > 1 and is_expandable.any():
            expand_idx = np.flatnonzero(is_expandable)[np.argsort(nodes[is_expandable])]
            smaller_children = 2 * nodes + hessians.argmin(axis=0)
            self.frontiers[tree] = _Frontier(
                smaller_children[expand_idx], left_sums.take(expand_idx, axis=2)
            )

    def _offered_cuts(self, tree: int) -> np.ndarray:
        n_sampled_features = np.maximum(
            1, (self.by_member.feature_share * len(self.n_bins)).astype(int)
        )
        return (
            np.append(0, np.repeat(self.feature_ranks[tree], self.n_bins - 1))[:, None]
            < n_sampled_features
        )


def _without_tree_count(settings: BoostingSettings) -> BoostingSettings:
    return settings._replace(n_trees=0)


def _count_passes(group_candidates: list[BoostingSettings], overlap: bool) -> int:
    depth = group_candidates[0].max_depth
    n_trees = max(settings.n_trees for settings in group_candidates)
    return (n_trees - 1) * (1 if overlap else depth) + depth


def _run_passes(
    sets: TrainingSets, edges: list[BinEdges], groups: list[_ModelGroup]
) -> None:
    """Train all model groups, one Spark job per pass. Margins are checkpointed periodically; tasks apply newer trees.

    Groups are ordered by descending pass count, so the margins of finished groups can be dropped from the end.
    """
    split_table = SplitTable(bin_counts(edges))
    n_pairs = sum(map(sum, sets.class_sizes)) * groups[-1].columns.stop
    n_partitions = min(sets.binned_partitions, max(2, n_pairs // MIN_PAIRS_PER_TASK))
    set_sizes = np.sum(sets.class_sizes, axis=1)
    rows_per_task = np.minimum(
        set_sizes // 2, set_sizes.sum() // (n_partitions * min(2, len(sets)))
    )
    subsample_rows = any(group.by_member.row_share.min() < 1 for group in groups)
    state = sets.binned_by_set(edges, n_partitions)
    update_state = partial(
        start_state, split_table, groups[-1].columns.stop, subsample_rows
    )
    for passes in batched(
        range(max(group.n_passes for group in groups)), PASSES_PER_CHECKPOINT
    ):
        state = checkpoint(state.mapInArrow(update_state, STATE_SCHEMA))
        for pass_no in passes:
            specs = {
                group_idx: spec
                for group_idx, group in enumerate(groups)
                if (spec := group.work(pass_no, passes[0])).growing
            }
            sum_partition = partial(sum_gradients, split_table, specs, rows_per_task)
            sums = (
                sum_over_partitions(state, n_partitions, sum_partition) if specs else {}
            )
            for group_idx, spec in specs.items():
                groups[group_idx].extend(
                    spec,
                    [
                        sums.get(histogram_key(group_idx, set_no))
                        for set_no in range(len(sets))
                    ],
                )
        active_groups = [group for group in groups if group.n_passes > passes[-1] + 1]
        update_state = partial(
            advance_state,
            split_table,
            [group.work(passes[-1] + 1, passes[0]) for group in active_groups],
        )


def _find_best_splits(left_sums: np.ndarray, is_candidate: np.ndarray) -> np.ndarray:
    """Return each node's highest-gain split (the first on ties), or 0 if no split reduces the regularised loss."""
    right_sums = left_sums[:, :1] - left_sums
    gain = left_sums[0] ** 2 / (left_sums[1] + L2_PENALTY) + right_sums[0] ** 2 / (
        right_sums[1] + L2_PENALTY
    )
    gain[1:] *= (
        is_candidate
        & (
            np.minimum(left_sums[1], right_sums[1])
            >= MIN_CHILD_HESSIAN - SUMMATION_TOLERANCE
        )
    )[1:]
    max_gain = gain.max(axis=0)
    return (gain >= max_gain - SUMMATION_TOLERANCE * (1 + max_gain)).argmax(axis=0)
