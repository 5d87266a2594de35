"""Mix sources to target weights using pivotal dependent rounding (Deville and Tillé, 1998).

A source's target gives each of its documents the same fractional copy count. Rounding the counts independently
would give an error on the order of the square root of the number of documents. Instead, mass is randomly
transferred between pairs of fractions until one is 0 or 1. Each step preserves both documents' expected copy
counts and the pair's total size, so each source ends up within one document of its target.
"""

from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import accumulate, groupby
from typing import NamedTuple

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    broadcast,
    col,
    count_if,
    get,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
    struct,
    to_json,
    when,
    xxhash64,
)

from creditloom.functions.draws import SEED
from creditloom.functions.sql import named_columns, with_sql_columns
from creditloom.llm.batches import rebatch_by_key
from creditloom.llm.frames import (
    select_with_passthrough,
    column,
    content_digest,
    salted_group_join,
    restore,
)
from creditloom.sources.storage import Materialiser, scratch_tables, materialise
from creditloom.sources.tables import create_local_table

# monotonically_increasing_id() stores the row offset in this many low bits and the partition id in the high bits.
ROW_ID_BITS = 33
UNIT_SCHEMA = "unit binary, source_no long, node long, mass long, n_rows long, whole long, fraction double"


class RoundingUnit(NamedTuple):
    """Rows rounded together at tree node ``node``, with total size ``mass`` and ``whole + fraction`` copies."""

    unit: bytes
    source_no: int
    node: int
    mass: int
    n_rows: int
    whole: int
    fraction: float


def round_robin_weights(weights: Sequence[float]) -> Column:
    """Return a ``weight`` expression for ``mix_sources`` that assigns ``weights`` to sources round-robin."""
    return get(array(*map(lit, weights)), (col("source_no") % len(weights)).cast("int"))


def mix_sources(
    documents: DataFrame,
    size: Column,
    weight: Column,
    total_share: float = 1.0,
    max_epochs: int = 2,
    id_column: str = "doc_id",
    source_column: str = "source",
    seed: int = SEED,
    fan_in: int = 256,
) -> DataFrame:
    """Add ``copies``, the row's copy count in the mix, and its source's ``source_size`` and ``target`` size.

    A budget of ``total_share`` times the total size is split across sources by ``weight``, an expression over
    ``source`` and ``source_no``, the source's zero-based index in code point order. Targets are capped at
    ``max_epochs`` times the source's size, and the excess is redistributed by weight. Null is treated as a
    separate source and sorts last. A null or negative size or weight counts as 0, and rows of size 0 get their
    source's rounded sampling rate. Rows with the same id (including null), source and size are rounded together
    and get the same copy count. The result is deterministic for given rows and ``seed``, regardless of row order
    or partitioning.
    """
    source_col = column(source_column).cast("string")
    keyed_df = select_with_passthrough(
        documents,
        id=column(id_column),
        source=source_col,
        size=greatest(size.cast("long"), lit(0)),
    )
    keyed_df = keyed_df.withColumns(
        {
            "unit": _digest_key("id", "source", "size"),
            "source_key": _digest_key("source"),
        }
    )

    with scratch_tables(documents.sparkSession) as materialiser:
        units_df = materialiser(
            keyed_df.groupBy("unit", "source_key", "source").agg(
                *named_columns(mass="sum(size)", n_copies="count(*)")
            )
        )
        totals_df = units_df.groupBy("source_key", "source").agg(
            *named_columns(source_size="sum(mass)", n_rows="count(*)")
        )
        weighted_df = _number_sources(totals_df, materialiser).withColumn(
            "weight", greatest(weight.cast("double"), lit(0.0))
        )
        sources_df = materialiser(_with_targets(weighted_df, total_share, max_epochs))

        leaves_df = salted_group_join(
            units_df.drop("source"), sources_df, "source_key", xxhash64("unit")
        ).selectExpr(
            "unit",
            "source_no",
            f"pmod(xxhash64({int(seed)}L, unit), ceil(n_rows / {fan_in})) AS node",
            "mass",
            "n_copies AS n_rows",
            "floor(if(mass > 0, rate, rate + 0.5)) AS whole",
            "if(mass > 0, rate - floor(rate), 0D) AS fraction",
        )
        max_units = sources_df.agg(F.max("n_rows")).first()[0] or 1
        rounded_df = _round_hierarchically(
            leaves_df, -(-max_units // fan_in), fan_in, seed, materialiser
        )
        copies_df = rounded_df.selectExpr(
            "unit", "source_no", "n_rows AS n_copies", "int(whole + fraction) AS copies"
        )
        enriched_df = salted_group_join(
            copies_df, sources_df, "source_no", xxhash64("unit")
        )
        allocations_df = materialise(
            enriched_df.selectExpr(
                "unit", "n_copies AS n_rows", "source_size", "target", "copies"
            )
        )
    mixed_df = salted_group_join(keyed_df, allocations_df, "unit", spark_partition_id())
    return restore(mixed_df, documents, "source_size", "target", "copies")


def repeat_rows(mixed_df: DataFrame) -> DataFrame:
    """Repeat each row ``copies`` times and add a zero-based ``copy_no``."""
    exploded_df = select_with_passthrough(mixed_df, times=col("copies")).selectExpr(
        "*", "posexplode(array_repeat(0, times)) AS (copy_no, _)"
    )
    return restore(exploded_df, mixed_df, "copy_no")


def pivotal_step(
    first: RoundingUnit, second: RoundingUnit, draw: float
) -> tuple[RoundingUnit, RoundingUnit]:
    """Transfer mass between two fractional units until one is integral. ``draw`` is a uniform sample from 0 to 1."""
    gain = min((1 - first.fraction) * first.mass, second.fraction * second.mass)
    loss = min(first.fraction * first.mass, (1 - second.fraction) * second.mass)
    receiver, donor = (
        (first, second) if draw * (gain + loss) < loss else (second, first)
    )
    total_mass = first.fraction * first.mass + second.fraction * second.mass
    allocated_mass = min(total_mass, receiver.mass)
    return receiver._replace(fraction=allocated_mass / receiver.mass), donor._replace(
        fraction=min((total_mass - allocated_mass) / donor.mass, 1.0)
    )


def _digest_key(*columns: str) -> Column:
    return content_digest(to_json(struct(*columns)))


def _number_sources(sources_df: DataFrame, materialiser: Materialiser) -> DataFrame:
    """Add ``source_no`` with a range sort, as there may be millions of sources. Collects one count per partition."""
    sorted_df = sources_df.orderBy(asc_nulls_last("source")).withColumn(
        "row_id", monotonically_increasing_id()
    )
    indexed_df = materialiser(sorted_df).withColumn(
        "part", shiftright("row_id", ROW_ID_BITS)
    )
    partition_counts = sorted(indexed_df.groupBy("part").count().collect())
    start_offsets = accumulate((count for _, count in partition_counts), initial=0)
    id_shifts = [
        (partition_id, offset - (partition_id << ROW_ID_BITS))
        for (partition_id, _), offset in zip(partition_counts, start_offsets)
    ]
    joined_df = indexed_df.join(
        broadcast(
            create_local_table(
                sources_df.sparkSession, id_shifts, "part long, shift long"
            )
        ),
        "part",
    )
    return joined_df.select(
        *sources_df.columns, *named_columns(source_no="row_id + shift")
    )


def _with_targets(
    sources_df: DataFrame, total_share: float, max_epochs: int
) -> DataFrame:
    """Add ``target`` and ``rate`` by water-filling: raise the size per unit weight until no more sources are capped."""
    cap = col("source_size") * float(max_epochs)
    weight = col("weight")
    size_per_weight, prev_n_capped = 0.0, -1
    while True:
        is_capped = (weight > 0) & (cap <= weight * size_per_weight)
        n_capped, total_size, capped_size, uncapped_weight = sources_df.agg(
            count_if(is_capped),
            F.sum("source_size"),
            F.sum(when(is_capped, cap)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if n_capped <= prev_n_capped or not uncapped_weight:
            break
        size_per_weight = (
            total_share * total_size - (capped_size or 0)
        ) / uncapped_weight
        prev_n_capped = n_capped
    targets_df = sources_df.withColumn("target", least(cap, weight * size_per_weight))
    return with_sql_columns(
        targets_df, {"rate": "coalesce(try_divide(target, source_size), 0D)"}
    )


def _round_hierarchically(
    units_df: DataFrame,
    n_nodes: int,
    fan_in: int,
    seed: int,
    materialiser: Materialiser,
) -> DataFrame:
    """Round the units within each tree node and pass any remaining fractional unit up to the parent node."""
    rounded_dfs = []
    while n_nodes > 1:
        level_df = materialiser(_round_per_node(units_df, seed, is_root=False))
        rounded_dfs.append(level_df.filter("fraction IN (0, 1)"))
        units_df = with_sql_columns(
            level_df.filter("fraction NOT IN (0, 1)"), {"node": f"node DIV {fan_in}"}
        )
        n_nodes = -(-n_nodes // fan_in)
    return reduce(
        DataFrame.unionByName,
        rounded_dfs,
        _round_per_node(units_df, seed, is_root=True),
    )


def _round_per_node(units_df: DataFrame, seed: int, is_root: bool) -> DataFrame:
    def round_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "address", 8192):
            unit_batch = batch.select(RoundingUnit._fields)
            units = map(RoundingUnit, *unit_batch.to_pydict().values())
            units_by_node = groupby(units, lambda unit: (unit.source_no, unit.node))
            rounded_units = [
                unit
                for _, node_units in units_by_node
                for unit in _round_node(node_units, seed, is_root)
            ]
            yield pa.record_batch(
                list(map(list, zip(*rounded_units))), unit_batch.schema
            )

    partitioned_df = units_df.withColumn(
        "address", xxhash64("source_no", "node")
    ).repartition("address")
    sorted_df = partitioned_df.sortWithinPartitions(
        "address", "source_no", "node", xxhash64("unit", lit(seed))
    )
    return sorted_df.mapInArrow(round_batches, UNIT_SCHEMA)


def _round_node(
    units: Iterator[RoundingUnit], seed: int, is_root: bool
) -> Iterator[RoundingUnit]:
    """Yield all units of a node, leaving at most one fractional. At the root, a final draw rounds that one too."""
    pending = []
    for current in units:
        pending.append(current)
        if len(pending) == 2 and 0 < current.fraction < 1:
            pending = pivotal_step(
                *pending, _uniform_draw(pending[0].unit + current.unit, seed)
            )
        yield from (unit for unit in pending if not 0 < unit.fraction < 1)
        pending = [unit for unit in pending if 0 < unit.fraction < 1]
    for unit in pending:
        yield (
            unit._replace(
                fraction=float(_uniform_draw(unit.unit, seed) < unit.fraction)
            )
            if is_root
            else unit
        )


def _uniform_draw(key: bytes, seed: int) -> float:
    return xxhash.xxh64_intdigest(key, seed) / 2**64
