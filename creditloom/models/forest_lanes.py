"""Scoring with a forest that is too large to broadcast, but whose individual trees fit in a task.

The binned rows are partitioned into size-bounded buckets (*lanes*), and the trees into groups. Each task holds one
lane in memory and streams one group's trees over it, one at a time. A row is therefore shuffled once per tree group
rather than once per tree, and its votes are returned pre-aggregated.
"""

import math
from collections.abc import Iterator, Sequence
from functools import partial, reduce
from itertools import batched, groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from creditloom.functions.sql import with_sql_columns
from creditloom.models.binning import to_bins
from creditloom.models.forest_nodes import NODE_DTYPE, TreeTraverser
from creditloom.models.forest_voting import VOTE_SCHEMA, Voting, with_summed_votes
from creditloom.operators.arrow_tasks import (
    BLOCK_SCHEMA,
    ROWS_PER_BLOCK,
    columns_to_matrix,
    from_blocks,
    binary_column_to_numpy,
    group_bytes_by_address,
    to_blocks,
)
from creditloom.session import get_task_slots, round_up_to_task_slots
from creditloom.sources.storage import checkpoint, materialise
from creditloom.sources.tables import create_local_table

# Memory budget for one lane's bins and summed votes.
LANE_BYTES = 128 << 20
VISITS_PER_TASK = 60_000_000
NODES_PER_TASK = 16_000_000

# Depth and children can be derived from a node's path, so they are not shuffled. Leaves have ``bin`` set to -1.
_TREE_FIELDS = ("path", "rows", "probability", "feature", "bin")
_TREE_PART_SCHEMA = "address long, " + ", ".join(
    f"{name} binary" for name in _TREE_FIELDS
)


class NodeTable(NamedTuple):
    """All nodes of a consecutive range of trees, in NODE_BINARY_SCHEMA and in any order."""

    nodes: DataFrame
    n_trees: int
    n_nodes: int


def score_partitioned(
    df: DataFrame, voting: Voting, tables: Sequence[NodeTable]
) -> DataFrame:
    """Return the rows with the feature columns dropped and the votes of all trees added to ``scores``.

    Tasks run in batches, one task per slot. Each batch shares a shuffle, which is released before the next batch.
    """
    spark = df.sparkSession
    last_trees = np.cumsum([table.n_trees for table in tables]) - 1
    binned_df = df.mapInArrow(
        partial(_to_binned_blocks, voting), f"{BLOCK_SCHEMA}, bins array<binary>"
    )
    blocks = checkpoint(
        with_sql_columns(binned_df, {"address": "monotonically_increasing_id()"})
    )
    (n_rows,) = blocks.selectExpr("coalesce(sum(n_rows), 0)").first()

    n_lanes = max(
        2,
        math.ceil(
            n_rows
            * (len(voting.features) + 8 * len(voting.ballot.prunings))
            / LANE_BYTES
        ),
    )
    trees = np.arange(last_trees[-1] + 1)
    n_nodes = sum(table.n_nodes for table in tables)
    n_tasks = round_up_to_task_slots(
        spark,
        max(n_rows * len(trees) / VISITS_PER_TASK, n_nodes * n_lanes / NODES_PER_TASK),
    )
    tasks = [
        (
            lane,
            int(tree_group[0]) // voting.ballot.trees_per_set,
            int(tree_group[0]),
            int(tree_group[-1]),
        )
        for tree_range in np.split(
            trees, np.flatnonzero(np.diff(voting.ballot.stretch_of(trees))) + 1
        )
        for tree_group in np.array_split(
            tree_range,
            np.clip(
                n_tasks * len(tree_range) // (n_lanes * len(trees)), 1, len(tree_range)
            ),
        )
        for lane in range(n_lanes)
    ]

    # A block's address encodes its partition ID and its index in that partition. Their sum spreads blocks evenly.
    lanes = with_sql_columns(
        blocks,
        {"lane": f"int((address DIV {1 << 33} + address % {1 << 33}) % {n_lanes})"},
    )
    votes = []
    for task_batch in batched(tasks, get_task_slots(spark)):
        first_table, last_table = np.searchsorted(
            last_trees, [task_batch[0][2], task_batch[-1][3]]
        )
        nodes = reduce(
            DataFrame.unionByName,
            (table.nodes for table in tables[first_table : last_table + 1]),
        )
        votes.append(_compute_task_votes(task_batch, lanes, nodes, voting))
    return with_summed_votes(
        blocks.drop("bins"), votes, voting, df.drop(*voting.features).schema
    )


def _compute_task_votes(
    tasks: Sequence[tuple], lanes: DataFrame, nodes: DataFrame, voting: Voting
) -> DataFrame:
    numbered_tasks = [(task_no, *task) for task_no, task in enumerate(tasks)]
    tasks_df = create_local_table(
        lanes.sparkSession,
        numbered_tasks,
        "task int, lane int, set_no int, first_tree int, last_tree int",
    )
    rows_df = lanes.join(broadcast(tasks_df), "lane").selectExpr(
        "task", "address", "bins[set_no] AS bins"
    )
    task_trees_df = broadcast(
        tasks_df.selectExpr("task", "explode(sequence(first_tree, last_tree)) AS tree")
    )
    tree_parts_df = nodes.select("tree", "left", *_TREE_FIELDS).mapInArrow(
        _split_by_tree, _TREE_PART_SCHEMA
    )
    trees_df = tree_parts_df.withColumnRenamed("address", "tree").join(
        task_trees_df, "tree"
    )
    partitioned_df = rows_df.unionByName(
        trees_df, allowMissingColumns=True
    ).repartitionById(len(tasks), "task")
    return materialise(
        partitioned_df.sortWithinPartitions("task", "tree").mapInArrow(
            partial(_compute_partition_votes, voting), VOTE_SCHEMA
        )
    )


def _to_binned_blocks(
    voting: Voting, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield blocks of the non-feature columns, with one row-major matrix of feature bins per training set."""
    for rows in from_blocks(to_blocks(batches)):
        values, (block,) = columns_to_matrix(rows, voting.features), to_blocks(
            [rows.drop_columns(voting.features)]
        )
        yield block.append_column(
            "bins",
            pa.array([[to_bins(values, edges).T.tobytes() for edges in voting.edges]]),
        )


def _split_by_tree(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for row in _iter_single_rows(batches):
        fields = {
            name: binary_column_to_numpy(row, name, NODE_DTYPE[name])
            for name in row.column_names
        }
        fields["bin"] = np.where(fields.pop("left") > 0, fields["bin"], -1)
        yield group_bytes_by_address(fields.pop("tree"), fields)


def _assemble_tree(parts: pa.Table) -> np.ndarray:
    """Return one tree's nodes in level order, deduplicated by path in favour of subtree roots over top-tree leaves."""
    fields = {
        name: binary_column_to_numpy(parts, name, NODE_DTYPE[name])
        for name in _TREE_FIELDS
    }
    keys = (
        2 * fields["path"].astype(np.int64) + (fields["bin"] < 0)
    ) << 31 | np.arange(len(fields["path"]))
    keys.sort()
    unique_indices = keys[np.diff(keys >> 32, prepend=0) > 0] & (1 << 31) - 1
    nodes = np.zeros(
        len(unique_indices),
        [(name, NODE_DTYPE[name]) for name in (*_TREE_FIELDS, "left", "depth")],
    )
    for name, values in fields.items():
        nodes[name] = values.take(unique_indices)
    is_split = nodes["bin"] >= 0
    nodes["left"], nodes["depth"] = (
        is_split * (2 * np.cumsum(is_split) - 1),
        np.frexp(nodes["path"])[1] - 1,
    )
    return nodes


def _compute_partition_votes(
    voting: Voting, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Sum one tree group's votes for one lane. The lane's blocks must precede the trees in the input."""
    prunings, blocks = voting.ballot.prunings, {}
    for tree, records in groupby(
        _iter_single_rows(batches), lambda row: row["tree"][0].as_py()
    ):
        if tree is None:
            for row in records:
                bins = binary_column_to_numpy(row, "bins", np.uint8).reshape(
                    -1, len(voting.features)
                )
                blocks[row["address"][0].as_py()] = bins, np.zeros(
                    (len(bins), len(prunings))
                )
        elif blocks:
            traverser = TreeTraverser(
                _assemble_tree(pa.Table.from_batches(records)), prunings
            )
            node_probabilities = traverser.at_stops(traverser.nodes["probability"])
            for bins, votes in blocks.values():
                votes += node_probabilities.take(
                    traverser.leaves(
                        np.zeros(len(bins), np.intp), bins, np.arange(len(bins))
                    ),
                    axis=0,
                )
    for block_no, (_, votes) in blocks.items():
        vote_indices = (
            voting.ballot.stretch_of(tree) * ROWS_PER_BLOCK + np.arange(len(votes))
        ).astype(np.int32)
        yield pa.record_batch(
            {
                "address": [block_no],
                "tally": [vote_indices.tobytes()],
                "votes": [votes.tobytes()],
            }
        )


def _iter_single_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (batch.slice(i, 1) for batch in batches for i in range(len(batch)))
