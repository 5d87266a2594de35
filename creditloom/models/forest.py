"""Class-balanced random forests of any depth, trained in two stages (following Panda et al., 2009).

The top trees (``crown``) hold the nodes that are too large for one task, and all nodes of shallow trees. They are
built level by level from a Spark aggregation of histogram counts. The rows at their leaves are then shuffled into
leaf groups with a bounded row count (``plots``), where the subtrees are built. Unlimited-depth trees grow with the
data, so they are trained and scored in batches that fit a budget (``waves``), and all nodes are stored in tables.

A node's random draws depend only on its position in its tree. A candidate with a lower depth, a higher
minimum split size or fewer trees is therefore an exact subset of the largest one, so all candidates share one fit.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from creditloom.functions.sql import named_columns, string_array, with_sql_columns
from creditloom.models.binning import MAX_BINS, BinEdges
from creditloom.models.forest_growth import GrowthLimits, grow_trees_in_waves
from creditloom.models.forest_lanes import NodeTable, score_partitioned
from creditloom.models.forest_nodes import (
    MAX_DEPTH,
    NODE_DTYPE,
    NODE_ARRAY_SCHEMA,
    NODE_BINARY_SCHEMA,
    TopTrees,
    GrowthConfig,
    SplitLimits,
    as_loaded,
    sample_feature_subsets,
    deserialise_nodes,
    serialise_nodes,
)
from creditloom.models.forest_voting import (
    VotingPlan,
    Voting,
    merge_subtrees,
    vote_by_shuffle,
)
from creditloom.models.training_sets import TrainingSets
from creditloom.operators.arrow_tasks import (
    flatten_list_column,
    binary_column_to_numpy,
    matrix_to_list_array,
)
from creditloom.operators.sampling import balanced_weights
from creditloom.sources.storage import (
    PARQUET_WRITE_OPTIONS,
    checkpoint,
    materialise,
    write_table,
)
from creditloom.sources.tables import create_local_table

MAX_BROADCAST_BYTES = 128 << 20
NODES_PER_RECORD = 100_000

# Number of features considered at each node, as a function of the total feature count.
MAX_FEATURES_FUNCTIONS = {"sqrt": math.sqrt, "log2": math.log2}

_WAVE_TABLE_SCHEMAS = {
    "crown": NODE_BINARY_SCHEMA,
    "plots": "leaves array<long>, bounds array<long>",
    "subtrees": NODE_BINARY_SCHEMA,
}


class ForestSettings(NamedTuple):
    """Forest hyperparameters. ``max_depth=None`` is unlimited; a node needs at least ``min_split_rows`` rows to split."""

    max_depth: int | None = None
    max_features: str = "sqrt"
    min_split_rows: int = 2
    n_trees: int = 100


def _build_voting_spec(
    candidates: Sequence[ForestSettings], n_features: int
) -> VotingPlan:
    return VotingPlan(
        [
            max(1, int(MAX_FEATURES_FUNCTIONS[settings.max_features](n_features)))
            for settings in candidates
        ],
        [settings.n_trees for settings in candidates],
        [
            SplitLimits(
                min(settings.max_depth or MAX_DEPTH, MAX_DEPTH), settings.min_split_rows
            )
            for settings in candidates
        ],
    )


class Wave(NamedTuple):
    """A batch of consecutive trees stored as tables: top-tree nodes, leaf group assignments and subtree nodes."""

    n_trees: int
    n_subtree_nodes: int
    crown: DataFrame
    plots: DataFrame
    subtrees: DataFrame

    @classmethod
    def of(
        cls, spark: SparkSession, crown: TopTrees, subtrees: DataFrame | None
    ) -> "Wave":
        """Create a wave by checkpointing the fitted top trees to shared storage."""
        subtrees = (
            create_local_table(spark, [], NODE_BINARY_SCHEMA)
            if subtrees is None
            else subtrees
        )
        nodes = serialise_nodes(
            np.arange(len(crown.nodes)) // NODES_PER_RECORD, crown.nodes
        )
        leaf_groups = pa.table(
            {
                "leaves": matrix_to_list_array(crown.leaves[None]),
                "bounds": matrix_to_list_array(crown.bounds[None]),
            }
        )
        n_subtree_nodes = (
            subtrees.selectExpr("coalesce(sum(length(depth)), 0)").first()[0]
            // NODE_DTYPE["depth"].itemsize
        )
        tables = (
            checkpoint(spark.createDataFrame(table)) for table in (nodes, leaf_groups)
        )
        return cls(
            int((crown.nodes["depth"] == 0).sum()), n_subtree_nodes, *tables, subtrees
        )

    def all_nodes(self) -> NodeTable:
        """Return the union of the top-tree and subtree nodes."""
        return NodeTable(
            self.crown.unionByName(self.subtrees), self.n_trees, self.n_subtree_nodes
        )

    def load(self, with_subtrees: bool) -> TopTrees:
        """Collect the top trees to the driver, optionally with subtrees. The training budget bounds only the top trees."""
        nodes = deserialise_nodes(self.crown.toArrow().sort_by("address"))
        leaf_groups = self.plots.toArrow()
        top_trees = TopTrees(
            nodes,
            flatten_list_column(leaf_groups, "leaves"),
            flatten_list_column(leaf_groups, "bounds"),
        )
        return (
            merge_subtrees(top_trees, self.subtrees.toArrow())
            if with_subtrees
            else top_trees
        )


@dataclass(frozen=True)
class ForestModels:
    """Fitted random forests, with their trees stored in one or more waves."""

    features: tuple[str, ...]
    edges: list[BinEdges]
    candidates: list[ForestSettings]
    waves: list[Wave]
    _votings: dict[tuple[int, bool], Voting] = field(
        default_factory=dict, init=False, repr=False
    )

    @classmethod
    def fit(
        cls,
        training_sets: TrainingSets,
        candidates: Sequence[ForestSettings],
        max_bins: int = MAX_BINS,
        budget: GrowthLimits = GrowthLimits(),
    ) -> "ForestModels":
        """Fit every candidate on every training set."""
        voting_plan = _build_voting_spec(candidates, len(training_sets.features))
        weights = training_sets.class_weights(balanced_weights)
        max_depths, min_split_rows = zip(*voting_plan.prunings)
        config = GrowthConfig(
            trees_per_forest=voting_plan.sizes[-1],
            offers=sample_feature_subsets(
                len(training_sets.features), voting_plan.offer_sizes, training_sets.seed
            ),
            positive_weights=np.repeat(
                weights[:, 1] / weights[:, 0], voting_plan.trees_per_set
            ),
            limits=SplitLimits(max(max_depths), min(min_split_rows)),
        )
        edges = training_sets.bin_edges(max_bins)
        waves = [
            Wave.of(training_sets.blocks.sparkSession, *trees)
            for trees in grow_trees_in_waves(training_sets, edges, config, budget)
        ]
        return cls(training_sets.features, edges, list(candidates), waves)

    def score(
        self, df: DataFrame, max_broadcast_bytes: int = MAX_BROADCAST_BYTES
    ) -> DataFrame:
        """Replace the feature columns with ``scores``, each model's probability averaged over its trees.

        If all subtrees together fit in ``max_broadcast_bytes``, they are broadcast once and reused across calls.
        Otherwise, small trees are sent to the row partitions; if the trees are large, rows are shuffled to the subtrees.
        """
        votes_df = with_sql_columns(df, {"scores": "cast(array(0D) AS array<double>)"})
        wave_bytes = np.array(
            [wave.n_subtree_nodes * NODE_DTYPE.itemsize for wave in self.waves]
        )
        if wave_bytes.sum() <= max_broadcast_bytes:
            for wave_no in range(len(self.waves)):
                voting = self._voting(wave_no, with_subtrees=True)
                votes_df = (checkpoint(votes_df) if wave_no else votes_df).mapInArrow(
                    voting.vote_in_crown, votes_df.schema
                )
        elif (
            max(wave_bytes / [wave.n_trees for wave in self.waves])
            <= max_broadcast_bytes
        ):
            voting = Voting(
                self.features,
                self.edges,
                _build_voting_spec(self.candidates, len(self.features)),
            )
            votes_df = score_partitioned(
                votes_df, voting, [wave.all_nodes() for wave in self.waves]
            )
        else:
            waves = [
                (self._voting(wave_no, False), wave.subtrees, wave.n_trees)
                for wave_no, wave in enumerate(self.waves)
            ]
            votes_df = vote_by_shuffle(votes_df, waves)
        n_trees_expr = (
            f"array({', '.join(str(settings.n_trees) for settings in self.candidates)})"
        )
        mean_expr = f"transform(scores, (total, model_no) -> total / {n_trees_expr}[model_no % {len(self.candidates)}])"
        return with_sql_columns(votes_df, {"scores": mean_expr}).drop(*self.features)

    def _voting(self, wave_no: int, with_subtrees: bool) -> Voting:
        if (wave_no, with_subtrees) not in self._votings:
            wave = self.waves[wave_no]
            voting_plan = _build_voting_spec(self.candidates, len(self.features))
            broadcast_trees = wave.crown.sparkSession.sparkContext.broadcast(
                tuple(wave.load(with_subtrees))
            )
            self._votings[wave_no, with_subtrees] = Voting(
                self.features, self.edges, voting_plan, broadcast_trees
            )
        return self._votings[wave_no, with_subtrees]

    def importances(self) -> DataFrame:
        """Return the ``importance`` of each ``feature``: its share of a tree's Gini impurity decrease, averaged over trees."""
        n_features = len(self.features)

        def sum_gains(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                tree, feature, gain = (
                    binary_column_to_numpy(batch, name, NODE_DTYPE[name])
                    for name in batch.column_names
                )
                trees, tree_idx = np.unique(tree, return_inverse=True)
                sums = np.bincount(
                    tree_idx * n_features + feature, gain, len(trees) * n_features
                )
                yield pa.record_batch(
                    [
                        pa.array(trees),
                        matrix_to_list_array(sums.reshape(-1, n_features)),
                    ],
                    ["tree", "gains"],
                )

        nodes_df = reduce(
            DataFrame.unionByName, (wave.all_nodes().nodes for wave in self.waves)
        )
        gains_df = nodes_df.select("tree", "feature", "gain").mapInArrow(
            sum_gains, "tree int, gains array<double>"
        )
        feature = named_columns(feature=f"{string_array(self.features)}[pos]")
        per_tree_df = (
            gains_df.selectExpr("tree", "posexplode(gains)")
            .groupBy("tree", *feature)
            .agg(*named_columns(gain="sum(col)"))
        )
        shares_df = with_sql_columns(
            per_tree_df,
            {"share": "try_divide(gain, sum(gain) OVER (PARTITION BY tree))"},
        )
        return shares_df.groupBy("feature").agg(
            *named_columns(importance="coalesce(avg(share), 0D)")
        )

    def export(self, spark: SparkSession, folder: str) -> dict:
        """Write the node tables to ``folder`` and return the remaining state needed by ``restore``."""
        for name in _WAVE_TABLE_SCHEMAS:
            wave_dfs = (
                getattr(wave, name).selectExpr(f"{wave_no} AS wave", "*")
                for wave_no, wave in enumerate(self.waves)
            )
            write_table(
                reduce(DataFrame.unionByName, wave_dfs),
                f"{folder}/{name}",
                **PARQUET_WRITE_OPTIONS,
            )
        return {
            "edges": [
                [feature_edges.tolist() for feature_edges in set_edges]
                for set_edges in self.edges
            ],
            "candidates": self.candidates,
            "waves": [(wave.n_trees, wave.n_subtree_nodes) for wave in self.waves],
            "nodes_as_bytes": True,
        }

    @classmethod
    def restore(
        cls, spark: SparkSession, folder: str, features: tuple[str, ...], state: dict
    ) -> "ForestModels":
        """Load the models saved by ``export``."""

        def load_table(name: str) -> DataFrame:
            """Materialise a copy of a saved table, so a running job keeps its trees if a newer model overwrites them."""
            if name == "plots" or state.get("nodes_as_bytes"):
                return materialise(
                    spark.read.schema(f"wave int, {_WAVE_TABLE_SCHEMAS[name]}").parquet(
                        f"{folder}/{name}"
                    )
                )
            saved_df = spark.read.schema(f"wave int, {NODE_ARRAY_SCHEMA}").parquet(
                f"{folder}/{name}"
            )
            return materialise(
                saved_df.mapInArrow(as_loaded, f"{NODE_BINARY_SCHEMA}, wave int")
            )

        tables = [load_table(name) for name in _WAVE_TABLE_SCHEMAS]
        return cls(
            features,
            [
                [np.array(feature_edges) for feature_edges in set_edges]
                for set_edges in state["edges"]
            ],
            [ForestSettings(*settings) for settings in state["candidates"]],
            [
                Wave(
                    *sizes,
                    *(
                        table.filter(f"wave = {wave_no}").drop("wave")
                        for table in tables
                    ),
                )
                for wave_no, sizes in enumerate(state["waves"])
            ],
        )
