"""Aggregate the votes of a wave of trees. Broadcasting the trees and shuffling the rows give the same result.

The top trees (``crown``) are broadcast, and the subtrees below them are stored in subtree groups (``plots``).
A visit is a (row, tree) pair whose traversal continues in a subtree group.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import cached_property, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from creditloom.functions.sql import with_sql_columns
from creditloom.models.binning import BinEdges, to_bins
from creditloom.models.forest_nodes import (
    TopTrees,
    SplitLimits,
    TreeTraverser,
    deserialise_nodes,
    chunk_trees,
    group_trees_by_set,
)
from creditloom.operators.arrow_tasks import (
    BLOCK_SCHEMA,
    ROWS_PER_BLOCK,
    ArrowBatch,
    salted_cogroup,
    columns_to_matrix,
    from_blocks,
    binary_column_to_numpy,
    group_bytes_by_address,
    matrix_to_list_array,
    list_column_to_matrix,
    to_blocks,
)
from creditloom.session import round_up_to_task_slots
from creditloom.sources.storage import checkpoint, materialise

VISITS_PER_GROUP = 1_500_000
VISITS_PER_TASK = 6_000_000

# ``tally`` encodes a tree segment and a row's offset in its block. Votes are sent to that block, by tally and pruning.
_VISIT_SCHEMA = "address long, tally binary, root binary, bins binary, block_no long"
VOTE_SCHEMA = "address long, tally binary, votes binary"
_VOTE_AND_LOAD_SCHEMA = f"{VOTE_SCHEMA}, plots array<long>, loads array<long>"


class VotingPlan:
    """Map trees to the models they vote in, given each candidate's feature subset size, tree count and pruning.

    Votes are summed per pruning and *segment* (``stretch``): the trees of one forest between two candidate sizes.
    """

    def __init__(
        self,
        subset_sizes: Sequence[int],
        sizes: Sequence[int],
        prunings: Sequence[SplitLimits],
    ):
        self.offer_sizes = sorted(set(subset_sizes))
        self.sizes = sorted(set(sizes))
        self.prunings = sorted(
            set(prunings),
            key=lambda pruning: (pruning.max_depth, -pruning.min_split_rows),
        )
        self.trees_per_set = len(self.offer_sizes) * self.sizes[-1]
        self.stretches_per_set = len(self.offer_sizes) * len(self.sizes)
        self.readings = [
            (
                self.offer_sizes.index(subset_size),
                self.sizes.index(size),
                self.prunings.index(pruning),
            )
            for subset_size, size, pruning in zip(subset_sizes, sizes, prunings)
        ]

    def stretch_of(self, tree_ids: np.ndarray) -> np.ndarray:
        """Return the segment index of each tree, numbered across all training sets."""
        forest_idx, tree_idx = np.divmod(tree_ids, self.sizes[-1])
        return forest_idx * len(self.sizes) + np.searchsorted(
            self.sizes, tree_idx, side="right"
        )

    def totals(self, votes: np.ndarray) -> np.ndarray:
        """Reduce votes indexed by (segment, pruning, row) to totals indexed by (row, model)."""
        cumulative = votes.reshape(
            -1, len(self.offer_sizes), len(self.sizes), *votes.shape[1:]
        ).cumsum(axis=2)
        return np.array(
            [set_votes[idx] for set_votes in cumulative for idx in self.readings]
        ).T


def vote_by_shuffle(
    df: DataFrame, waves: Sequence[tuple["Voting", DataFrame, int]]
) -> DataFrame:
    """Shuffle each row to the subtree groups it reaches from the top trees, and add their votes to its ``scores``.

    Each wave is a (voting, subtrees, tree count) tuple. The rows are checkpointed once for all waves, because
    block IDs must stay stable until the votes are merged back. Each wave materialises only its summed votes.
    """
    blocks = checkpoint(
        with_sql_columns(
            df.mapInArrow(to_blocks, BLOCK_SCHEMA),
            {"address": "monotonically_increasing_id()"},
        )
    )
    (n_rows,) = blocks.selectExpr("coalesce(sum(n_rows), 0)").first()
    votes = [
        _compute_wave_votes(blocks, voting, subtrees, n_rows * n_trees)
        for voting, subtrees, n_trees in waves
    ]
    return with_summed_votes(blocks, votes, waves[0][0], df.schema)


def with_summed_votes(
    blocks: DataFrame, votes: Sequence[DataFrame], voting: "Voting", schema: StructType
) -> DataFrame:
    """Unpack blocks keyed by ``address`` into rows, adding all their VOTE_SCHEMA votes to ``scores``."""
    combined_df = blocks.unionByName(
        reduce(DataFrame.unionByName, votes), allowMissingColumns=True
    )
    return combined_df.groupBy("address").applyInArrow(
        _as_streaming_udf(voting.add_votes), schema
    )


def _compute_wave_votes(
    blocks: DataFrame, voting: "Voting", subtrees: DataFrame, n_visits: int
) -> DataFrame:
    n_tasks = round_up_to_task_slots(blocks.sparkSession, n_visits / VISITS_PER_TASK)
    top_votes = checkpoint(blocks.mapInArrow(voting.survey, _VOTE_AND_LOAD_SCHEMA))
    loads = top_votes.selectExpr("inline(arrays_zip(plots, loads)) AS (address, load)")
    visits = blocks.mapInArrow(voting.send_to_plots, _VISIT_SCHEMA)
    cogrouped = salted_cogroup(
        visits, subtrees, loads, "block_no", VISITS_PER_GROUP, n_tasks
    )
    subtree_votes = cogrouped.applyInArrow(
        lambda left, right: voting.vote_in_plot(left, right), VOTE_SCHEMA
    )
    votes = subtree_votes.unionByName(
        top_votes.select(subtree_votes.columns)
    ).repartition(n_tasks, "address")
    return materialise(
        votes.groupBy("address").applyInArrow(
            _as_streaming_udf(voting.sum_votes), VOTE_SCHEMA
        )
    )


def _as_streaming_udf(method: Callable) -> Callable:
    """Wrap a method in a plain function whose type hints make ``applyInArrow`` stream each group in batches."""

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return method(batches)

    return apply


def merge_subtrees(crown: TopTrees, subtrees: pa.Table) -> TopTrees:
    """Merge a wave's subtrees into its top trees, returning complete trees."""
    parts = [crown.nodes.copy()]
    n_nodes = len(crown.nodes)
    for i, group_id in enumerate(subtrees["address"].to_pylist()):
        subtree_nodes = deserialise_nodes(subtrees.slice(i, 1))
        leaves = crown.leaves_of(group_id)
        subtree_nodes["left"] += (subtree_nodes["left"] > 0) * np.int32(
            n_nodes - len(leaves)
        )
        parts[0][leaves] = subtree_nodes[: len(leaves)]
        parts.append(subtree_nodes[len(leaves) :])
        n_nodes += len(parts[-1])
    return TopTrees(np.concatenate(parts))


class Voting:
    """Executor-side scoring with one broadcast of top trees. ``crown`` is not needed just to sum votes."""

    def __init__(
        self,
        features: Sequence[str],
        edges: list[BinEdges],
        plan: VotingPlan,
        crown: Broadcast | None = None,
    ):
        self.features = features
        self.edges = edges
        self.ballot = plan
        self.shared_crown = crown

    @cached_property
    def crown(self) -> TopTrees:
        return TopTrees(*self.shared_crown.value)

    @cached_property
    def continuations(self) -> tuple[np.ndarray, np.ndarray]:
        return self.crown.continuations()

    @cached_property
    def trees(self) -> np.ndarray:
        return self.crown.nodes["tree"][self.crown.nodes["depth"] == 0]

    @cached_property
    def walker(self) -> TreeTraverser:
        return TreeTraverser(self.crown.nodes, self.ballot.prunings)

    @cached_property
    def crown_votes(self) -> np.ndarray:
        """The vote of a traversal ending at each node, by (node, pruning); 0 where a subtree votes instead."""
        votes = self.walker.at_stops(self.crown.nodes["probability"])
        leaves = self.crown.leaves
        for pruning_votes, pruning in zip(votes.T, self.ballot.prunings):
            pruning_votes[leaves[pruning.allows(self.crown.nodes[leaves])]] = 0
        return votes

    def vote_in_crown(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Add the top trees' votes to each row's ``scores``. The trees must be complete, with no separate subtrees."""
        for batch in batches:
            yield self._with_votes(batch, self._votes_in_crown(batch))

    def survey(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """For each block, yield the top trees' own votes and the visit count of each subtree group."""
        for block_id, rows in _iter_numbered_blocks(batches):
            loads = np.zeros(len(self.crown.bounds), np.int64)
            votes = _encode_votes(block_id, self._votes_in_crown(rows, loads))
            group_ids = np.flatnonzero(loads)
            yield pa.record_batch(
                votes
                | {
                    "plots": matrix_to_list_array(group_ids[None]),
                    "loads": matrix_to_list_array(loads[None, group_ids]),
                }
            )

    def send_to_plots(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield visits keyed by their subtree group."""
        group_ids, roots = self.continuations
        for block_id, rows in _iter_numbered_blocks(batches):
            for trees, bins, row_idx, leaves in self._walks(rows):
                vote_keys = (
                    np.repeat(self.ballot.stretch_of(trees) * ROWS_PER_BLOCK, len(bins))
                    + row_idx
                )
                visit_idx, exit_nodes = self._visits(leaves)
                payload = {
                    "tally": vote_keys.take(visit_idx).astype(np.int32),
                    "root": roots.take(exit_nodes),
                }
                payload["bins"] = bins.take(row_idx.take(visit_idx), axis=0)
                visits = group_bytes_by_address(group_ids.take(exit_nodes), payload)
                yield visits.append_column(
                    "block_no", pa.array(np.full(len(visits), block_id))
                )

    def vote_in_plot(self, visits: pa.Table, plot: pa.Table) -> pa.Table:
        """Return one subtree group's votes, keyed by the rows' source blocks."""
        nodes = deserialise_nodes(plot)
        roots = binary_column_to_numpy(visits, "root", np.int32).astype(np.intp)
        bins = binary_column_to_numpy(visits, "bins", np.uint8).reshape(
            -1, len(self.features)
        )
        stops_by_pruning = TreeTraverser(nodes, self.ballot.prunings).stops(
            roots, bins, np.arange(len(roots))
        )
        votes = [
            nodes["probability"].take(stop_nodes) * pruning.allows(nodes).take(roots)
            for pruning, stop_nodes in zip(self.ballot.prunings, stops_by_pruning)
        ]
        n_visits = pc.binary_length(visits["bins"]).to_numpy() // len(self.features)
        payload = {
            "tally": binary_column_to_numpy(visits, "tally", np.int32),
            "votes": np.stack(votes, 1, dtype=np.float64),
        }
        addresses = visits["block_no"].to_numpy().repeat(n_visits)
        return pa.Table.from_batches([group_bytes_by_address(addresses, payload)])

    def sum_votes(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Sum one block's votes by ``tally``."""
        votes = self._no_votes(ROWS_PER_BLOCK)
        for batch in batches:
            block_id = batch["address"][0].as_py()
            _accumulate_votes(votes, batch)
        yield pa.record_batch(_encode_votes(block_id, votes))

    def add_votes(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield one block's rows with its votes added to ``scores``. The block and votes may arrive in any order."""
        votes = self._no_votes(ROWS_PER_BLOCK)
        row_batches = []
        for batch in batches:
            row_batches.extend(from_blocks([batch]))
            _accumulate_votes(votes, batch)
        (rows,) = row_batches
        yield self._with_votes(rows, votes[:, :, : len(rows)])

    def _no_votes(self, n_rows: int) -> np.ndarray:
        return np.zeros(
            (
                len(self.edges) * self.ballot.stretches_per_set,
                len(self.ballot.prunings),
                n_rows,
            )
        )

    def _with_votes(self, batch: ArrowBatch, votes: np.ndarray) -> ArrowBatch:
        totals = list_column_to_matrix(batch, "scores") + self.ballot.totals(votes)
        return batch.drop_columns("scores").append_column(
            "scores", matrix_to_list_array(totals)
        )

    def _walks(self, batch: ArrowBatch) -> Iterator[tuple]:
        values = columns_to_matrix(batch, self.features)
        for set_idx, set_trees in group_trees_by_set(
            self.trees, self.ballot.trees_per_set
        ):
            bins_by_feature = to_bins(values, self.edges[set_idx])
            bins = np.ascontiguousarray(bins_by_feature.T)
            masks = self.walker.masks_of(bins_by_feature)
            chunks = chunk_trees(set_trees, len(bins))
            tiled_row_idx = np.tile(np.arange(len(bins)), len(chunks[0]))
            for trees in chunks:
                node_idx = self.walker.head_starts(trees - self.trees[0], masks).ravel()
                row_idx = tiled_row_idx[: len(node_idx)]
                yield trees, bins, row_idx, (
                    node_idx
                    if self.walker.is_shallow
                    else self.walker.leaves(node_idx, bins, row_idx)
                )

    def _votes_in_crown(
        self, batch: ArrowBatch, loads: np.ndarray | None = None
    ) -> np.ndarray:
        """Return votes by (segment, pruning, row). If given, ``loads`` is incremented by each group's visit count."""
        votes = self._no_votes(batch.num_rows).transpose(0, 2, 1).copy()
        for trees, _, _, leaves in self._walks(batch):
            if loads is not None:
                loads += np.bincount(
                    self.continuations[0].take(self._visits(leaves)[1]),
                    minlength=len(loads),
                )
            votes_by_tree = self.crown_votes.take(
                leaves.reshape(len(trees), -1), axis=0
            )
            for segment, tree_votes in zip(
                self.ballot.stretch_of(trees).tolist(), votes_by_tree
            ):
                votes[segment] += tree_votes
        return votes.transpose(0, 2, 1)

    def _visits(self, leaves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of traversals that continue in a subtree under some pruning, and their exit nodes."""
        visit_idx = np.flatnonzero(self.continuations[0].take(leaves) >= 0)
        return visit_idx, leaves.take(visit_idx)


def _iter_numbered_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    for batch in batches:
        yield from zip(batch["address"].to_pylist(), from_blocks([batch]))


def _encode_votes(block_id: int, votes: np.ndarray) -> dict[str, list]:
    """Encode a block's (segment, pruning, row) votes as one VOTE_SCHEMA row, omitting all-zero entries."""
    segments, row_idx = np.nonzero(votes.any(axis=1))
    vote_keys = (segments * ROWS_PER_BLOCK + row_idx).astype(np.int32)
    return {
        "address": [block_id],
        "tally": [vote_keys.tobytes()],
        "votes": [votes[segments, :, row_idx].tobytes()],
    }


def _accumulate_votes(votes: np.ndarray, batch: pa.RecordBatch) -> None:
    """Add VOTE_SCHEMA rows in place to a full-size block's (segment, pruning, row) vote array."""
    vote_keys = binary_column_to_numpy(batch, "tally", np.int32).astype(np.intp)
    n_prunings = votes.shape[1]
    base_offsets = vote_keys + vote_keys // ROWS_PER_BLOCK * (
        ROWS_PER_BLOCK * (n_prunings - 1)
    )
    for pruning_idx, pruning_votes in enumerate(
        binary_column_to_numpy(batch, "votes", np.float64).reshape(-1, n_prunings).T
    ):
        np.add.at(
            votes.ravel()[pruning_idx * ROWS_PER_BLOCK :], base_offsets, pruning_votes
        )
