"""Training rows checkpointed for repeated passes, each stored once however many training sets it belongs to."""

import re
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass, field
from functools import cached_property, partial
from threading import Lock

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from creditloom.functions.draws import SEED, random_int64
from creditloom.functions.sql import (
    double_literal,
    named_columns,
    quote,
    with_sql_columns,
)
from creditloom.models.binning import (
    BINNED_BLOCK_SCHEMA,
    MAX_BINS,
    BinEdges,
    FeatureHistogram,
    compute_feature_histograms,
    to_binned_blocks,
)
from creditloom.operators.arrow_tasks import (
    BLOCK_SCHEMA,
    ArrowBatch,
    from_blocks,
    matrix_to_list_array,
    to_blocks,
)
from creditloom.session import (
    get_partition_count,
    get_task_slots,
    round_up_to_task_slots,
)
from creditloom.sources.storage import checkpoint

# These thresholds count a row once for each training set that it belongs to.
MIN_ROWS_PER_PARTITION = 6_000
ROWS_PER_FULL_PARTITION = 100_000
MAX_ROWS_PER_PARTITION = 4_000_000


@dataclass(frozen=True)
class TrainingSets:
    """Sets of labelled rows that are fitted together, such as the training splits of five-fold cross-validation.

    Rows in the checkpointed ``blocks`` have ``member_of`` (one flag per set), ``label``, ``draw`` and the features.
    ``draw`` holds random bits derived from the row's key, which seed bootstrap counts and row sampling.
    """

    blocks: DataFrame
    schema: StructType
    partitions: int
    features: tuple[str, ...]
    class_sizes: tuple[tuple[int, int], ...]
    unweighted: Collection[int]
    seed: int
    _finding_edges: Lock = field(default_factory=Lock, repr=False)

    @classmethod
    def of(
        cls,
        df: DataFrame,
        key: str,
        features: Sequence[str],
        membership_condition: str = "true",
        n_sets: int = 1,
        unweighted: Collection[int] = (),
        seed: int = SEED,
    ) -> "TrainingSets":
        """Build training sets. ``membership_condition`` is a SQL predicate that selects the rows of set ``set_no``.

        The sets listed in ``unweighted`` are fitted without class weights.
        """
        flag_exprs = [
            re.sub(r"\bset_no\b", str(set_idx), membership_condition)
            for set_idx in range(n_sets)
        ]
        flagged_df = df.selectExpr(
            f"array({', '.join(flag_exprs)}) AS member_of",
            "label",
            f"{random_int64(quote(key), 'fitting', seed)} AS draw",
            *map(quote, features),
        )
        count_columns = named_columns(
            **{
                f"n_{set_idx}": f"count_if(member_of[{set_idx}])"
                for set_idx in range(n_sets)
            }
        )
        counts = {
            row.label: row[1:]
            for row in flagged_df.groupBy("label").agg(*count_columns).collect()
        }
        class_sizes = tuple(zip(*(counts.get(label, [0] * n_sets) for label in (0, 1))))
        partitioned_df, n_partitions = _repartition_for_training(
            flagged_df, sum(map(sum, counts.values()))
        )
        blocks = checkpoint(partitioned_df.mapInArrow(to_blocks, BLOCK_SCHEMA))
        return cls(
            blocks,
            partitioned_df.schema,
            n_partitions,
            tuple(features),
            class_sizes,
            unweighted,
            seed,
        )

    def __len__(self) -> int:
        return len(self.class_sizes)

    @property
    def table(self) -> DataFrame:
        """A view containing each stored row once."""
        return self.blocks.mapInArrow(from_blocks, self.schema)

    @property
    def rows(self) -> DataFrame:
        """A view exploded to one row per set membership, for aggregating by ``set_no``."""
        return _explode_by_set(self.table)

    @property
    def binned_partitions(self) -> int:
        """The number of partitions the binned sets need, however finely the input was partitioned."""
        n_memberships = sum(map(sum, self.class_sizes))
        return min(
            self.partitions,
            round_up_to_task_slots(
                self.blocks.sparkSession, n_memberships / MAX_ROWS_PER_PARTITION
            ),
        )

    def require_both_classes(self) -> None:
        """Raise ValueError unless every set has rows of both labels."""
        for n_negative, n_positive in self.class_sizes:
            if not (n_negative and n_positive):
                raise ValueError(
                    f"Fitting needs both classes, but got {n_negative} of label 0 and {n_positive} of 1"
                )

    def class_weights(
        self, weight_fn: Callable[[int, int], tuple[float, float]]
    ) -> np.ndarray:
        """Return each set's weights for labels 0 and 1, computed by ``weight_fn`` from its class sizes."""
        return np.array(
            [
                (1, 1) if i in self.unweighted else weight_fn(*self.class_sizes[i])
                for i in range(len(self))
            ]
        )

    def bin_edges(self, max_bins: int) -> list[BinEdges]:
        """Return each set's edges for at most ``max_bins`` quantile bins per feature, computed from all its rows."""
        if not 2 <= max_bins <= MAX_BINS:
            raise ValueError(f"A feature needs from 2 to {MAX_BINS} bins")
        with self._finding_edges:
            edges = {
                key: histogram.edges(max_bins)
                for key, histogram in self._summaries.items()
            }
        return [
            [
                edges.get((set_idx, feature_idx), np.zeros(0))
                for feature_idx in range(len(self.features))
            ]
            for set_idx in range(len(self))
        ]

    def binned(self, edges: Sequence[BinEdges]) -> DataFrame:
        """Return each set's rows as binned blocks with BINNED_BLOCK_SCHEMA."""
        return self.blocks.mapInArrow(
            partial(to_binned_blocks, self.features, edges), BINNED_BLOCK_SCHEMA
        )

    def binned_by_set(self, edges: Sequence[BinEdges], n_partitions: int) -> DataFrame:
        """Like ``binned``, but with few sets per partition, since a task emits sums for every set it holds.

        With more than two sets, each half of the rows is ordered by set and range-partitioned into equal shares.
        With one or two sets, blocks are distributed round-robin if the input is large, and coalesced otherwise.
        """
        binned_df = self.binned(edges)
        set_sizes = np.sum(self.class_sizes, axis=1)
        if (
            len(self) <= 2
            and n_partitions
            < self.partitions
            <= set_sizes.sum() // ROWS_PER_FULL_PARTITION
        ):
            round_robin_expr = f"int((spark_partition_id() + monotonically_increasing_id() % {1 << 33}) % {n_partitions})"
            return (
                with_sql_columns(binned_df, {"part": round_robin_expr})
                .repartitionById(n_partitions, "part")
                .drop("part")
            )
        if len(self) <= 2 or not set_sizes.any():
            return binned_df.coalesce(n_partitions)
        start_expr, share_expr = (
            f"array({', '.join(map(double_literal, counts / set_sizes.sum()))})[int(set_no)]"
            for counts in (np.cumsum(set_sizes) - set_sizes, set_sizes)
        )
        halves_df = with_sql_columns(
            binned_df, {"half": f"(2 * spark_partition_id() + 1) / {self.partitions}"}
        )
        assigned_df = with_sql_columns(
            halves_df,
            {
                "part": f"int((floor(half) + {start_expr} + half % 1 * {share_expr}) * {n_partitions} / 2)"
            },
        )
        return (
            assigned_df.repartitionById(n_partitions, "part")
            .sortWithinPartitions("set_no")
            .drop("half", "part")
        )

    @cached_property
    def _summaries(self) -> dict[tuple[int, int], FeatureHistogram]:
        return compute_feature_histograms(self.blocks, self.features, len(self))


def _explode_by_set(flagged_df: DataFrame) -> DataFrame:
    exploded_df = flagged_df.selectExpr(
        "posexplode(member_of) AS (set_no, is_member)", "*"
    )
    return exploded_df.filter("is_member").drop("is_member", "member_of")


def _repartition_for_training(
    df: DataFrame, n_memberships: int
) -> tuple[DataFrame, int]:
    """Repartition into at least two partitions, sized to justify the task overhead of every pass.

    Returns the DataFrame and its partition count. Large inputs that already have such partitions are not shuffled.
    """
    task_slots = get_task_slots(df.sparkSession)
    current_partitions = get_partition_count(df)
    if task_slots <= current_partitions <= n_memberships // ROWS_PER_FULL_PARTITION:
        return df, current_partitions
    n_partitions = max(
        2,
        min(task_slots, n_memberships // MIN_ROWS_PER_PARTITION),
        n_memberships // MAX_ROWS_PER_PARTITION,
    )
    return df.repartition(n_partitions, "draw"), n_partitions


def scored_schema(df: DataFrame, features: Sequence[str]) -> StructType:
    """Return the schema of ``df`` with the feature columns replaced by ``scores``."""
    return df.selectExpr("*", "array(double(null)) AS scores").drop(*features).schema


def replace_features_with_scores(
    batch: ArrowBatch, features: Sequence[str], scores: np.ndarray
) -> ArrowBatch:
    """Replace a batch's feature columns with ``scores``, indexed by (row, model)."""
    return batch.append_column("scores", matrix_to_list_array(scores)).drop_columns(
        features
    )


def derive_random_ints(
    seeds: np.ndarray, stream_ids: np.ndarray | int, bits: int
) -> np.ndarray:
    """Derive a ``bits``-bit pseudorandom integer for each pair of seed and stream ID, such as a tree index."""
    # The increment and the two multipliers of the SplitMix64 generator.
    increment, multiplier_1, multiplier_2 = np.array(
        [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
    )
    mixed = seeds + (np.atleast_1d(stream_ids).astype(np.uint64) + 1) * increment
    for shift, multiplier in ((30, multiplier_1), (27, multiplier_2)):
        mixed ^= mixed >> shift
        mixed *= multiplier
    mixed >>= 64 - bits
    return mixed.view(np.int64)
