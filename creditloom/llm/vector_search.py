"""Exact top-k search by integer inner product, with vector-approximation files (Weber et al., 1998).

The distance between a vector and a query is their negated inner product. Each file stores a bounded block of
vectors and, for each vector, one byte per dimension identifying its quantisation cell. Scanning the cells gives
lower and upper bounds on every distance. Exact vectors are then read in order of lower bound, until the next bound
exceeds the kth best distance so far. Spark pairs every file with every query block and merges the results per query.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StructType

from creditloom.llm.frames import column
from creditloom.session import get_task_slots
from creditloom.sources.storage import materialise

APPROXIMATION_FILE_SCHEMA = """file int, width int, cells binary, lowest array<long>, highest array<long>,
    vectors array<long>, copies array<long>"""
INT64_INFO = np.iinfo(np.int64)
# Limits the matrix for a file or query block to about 32 MB, regardless of vector dimension.
COMPONENTS_PER_BLOCK = 1 << 22
QUERIES_PER_SCAN = 128
TILES_PER_TASK = 64
MAX_TASKS = 1 << 20


def to_integer_vector(vector: Column, scale: float) -> Column:
    """Return floor(scale * x) for each component, or null if the vector or any component is null or not finite."""
    is_finite = forall(
        vector, lambda x: coalesce(F.abs(x.cast("double")) < math.inf, lit(False))
    )
    return when(is_finite, transform(vector, lambda x: floor(x.cast("double") * scale)))


def build_approximation_files(
    df: DataFrame,
    id_column: str = "vec_id",
    vector_column: str = "vector",
    cell_bits: int = 6,
    rows_per_file: int = 16_384,
) -> DataFrame:
    """Build and materialise an index of the integer vectors in ``df``, with one row per approximation file.

    Rows with a null ID, vector or component are dropped. Duplicate rows are stored once with their count, and
    vectors that share an ID are distributed across files like any others. Each file has its own equal-frequency
    cells. Files of high-dimensional vectors hold fewer than ``rows_per_file`` rows.
    """
    if not 1 <= cell_bits <= 8:
        raise ValueError("cell_bits must be from 1 to 8")
    valid_df = _filter_valid_vectors(df, id_column, vector_column)
    n_files = _count_blocks(valid_df, rows_per_file)
    distinct_df = valid_df.groupBy("id", "vector").agg(count("*").alias("copies"))

    def build_file(block: pa.Table) -> pa.Table:
        block = block.sort_by("id")
        vectors = _to_matrix(block["vector"])
        cells, cell_min, cell_max = quantise(vectors, cell_bits)
        array_columns = {
            "lowest": cell_min.ravel(),
            "highest": cell_max.ravel(),
            "vectors": vectors.ravel(),
        }
        array_columns |= {
            "copies": block["copies"].combine_chunks(),
            "ids": block["id"].combine_chunks(),
        }
        return pa.table(
            {
                "file": block["file"][:1],
                "width": pa.array([vectors.shape[1]], pa.int32()),
                "cells": [cells.tobytes()],
            }
            | {
                name: pa.ListArray.from_arrays([0, len(values)], values)
                for name, values in array_columns.items()
            }
        )

    schema = StructType.fromDDL(APPROXIMATION_FILE_SCHEMA).add(
        "ids", ArrayType(valid_df.schema["id"].dataType)
    )
    return materialise(
        distinct_df.withColumn("file", _block_id(n_files))
        .groupBy("file")
        .applyInArrow(build_file, schema)
    )


def search(
    files: DataFrame,
    queries: DataFrame,
    k: int,
    id_column: str = "vec_id",
    vector_column: str = "vector",
    skip_own_id: bool = True,
    queries_per_block: int = 8192,
) -> DataFrame:
    """Return up to ``k`` results per query by highest inner product: query_id, rank (1-based), id, score.

    Ties are broken by the smaller ID. With ``skip_own_id``, rows with the query's ID are excluded from its results.
    Shorter vectors are zero-padded, and scores are clamped to the int64 range. Queries with a null ID, vector or
    component return no rows. Queries are deduplicated by ID, keeping the lexicographically smallest vector.
    Duplicate rows in the index appear in the results once per copy.
    """
    if k < 1:
        raise ValueError("k must be positive")
    max_file_id, width = (
        value or 0 for value in files.agg(F.max("file"), F.max("width")).first()
    )
    valid_queries = _filter_valid_vectors(queries, id_column, vector_column)
    n_files = max_file_id + 1
    n_blocks = _count_blocks(valid_queries, queries_per_block, width)
    distinct_queries = valid_queries.groupBy("id").agg(F.min("vector").alias("vector"))

    def search_tile(file: pa.Table, query_block: pa.Table) -> pa.Table:
        ids, copies = (
            file[name].combine_chunks().flatten() for name in ("ids", "copies")
        )
        results = [np.zeros((3, 0), np.int64)]
        if file.num_rows and query_block.num_rows:
            sorted_ids = ids.to_numpy(zero_copy_only=False)
            query_ids = query_block["id"].to_numpy()
            excluded_ranges = (
                [
                    np.searchsorted(sorted_ids, query_ids, side)
                    for side in ("left", "right")
                ]
                if skip_own_id
                else None
            )
            results += ApproximationFile(file).nearest(
                query_block["vector"], k, excluded_ranges
            )
        query_idx, row_idx, scores = np.concatenate(results, axis=1)
        return pa.table(
            {
                "query_id": query_block["id"].take(query_idx),
                "id": ids.take(row_idx),
                "score": scores,
                "copies": copies.take(row_idx),
            }
        )

    n_tiles = n_files * n_blocks
    n_tasks = min(
        n_tiles,
        max(get_task_slots(files.sparkSession), n_tiles // TILES_PER_TASK),
        MAX_TASKS,
    )
    file_tiles = files.withColumn("block", explode(sequence(lit(0), lit(n_blocks - 1))))
    query_tiles = distinct_queries.withColumn("block", _block_id(n_blocks))
    query_tiles = query_tiles.withColumn(
        "file", explode(sequence(lit(0), lit(n_files - 1)))
    )
    tile_keys = ["file", "block"]
    left, right = (
        side.repartition(n_tasks, *tile_keys).groupBy(*tile_keys)
        for side in (file_tiles, query_tiles)
    )
    id_type = files.schema["ids"].dataType.elementType
    schema = (
        StructType()
        .add("query_id", distinct_queries.schema["id"].dataType)
        .add("id", id_type)
    )
    top_k_per_file = left.cogroup(right).applyInArrow(
        search_tile, schema.add("score", "long").add("copies", "long")
    )
    return _merge_top_k(top_k_per_file, k)


def quantise(
    vectors: np.ndarray, cell_bits: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each component's cell index, and the minimum and maximum value of each cell in each dimension."""
    sorted_values = np.sort(vectors, axis=0)
    n_cells = 1 << cell_bits
    cell_min = sorted_values[np.arange(n_cells) * len(vectors) // n_cells]
    cell_max = cell_min.copy()
    cells = np.empty(vectors.shape, np.uint8)
    for dimension, components in enumerate(vectors.T):
        cells[:, dimension] = (
            np.searchsorted(cell_min[:, dimension], components, "right") - 1
        )
        np.maximum.at(cell_max[:, dimension], cells[:, dimension], components)
    return cells, cell_min, cell_max


class ApproximationFile:
    """A searchable view of one row of ``build_approximation_files``. Its vectors are sorted by ID."""

    def __init__(self, row: pa.Table):
        self.width = row["width"][0].as_py()
        cell_min, cell_max, self.vectors = (
            row[name][0].values.to_numpy().reshape(-1, self.width)
            for name in ("lowest", "highest", "vectors")
        )
        cells = np.frombuffer(row["cells"][0].as_buffer(), np.uint8).reshape(
            -1, self.width
        )
        low, high = (
            np.take_along_axis(bounds.astype(np.float64), cells, axis=0)
            for bounds in (cell_min, cell_max)
        )
        self.magnitudes = np.maximum(-low, high).max(axis=0)
        self.centres = (low + high) / 2
        # Widen the cells by the worst-case rounding error of a float64 sum, so the bounds always hold.
        self.radii = (high - low) / 2 + self.magnitudes * (self.width + 4) * 2.0**-51
        self.n_read = 0

    def nearest(
        self, queries: pa.ChunkedArray, k: int, excluded_ranges: list[np.ndarray] | None
    ) -> list[np.ndarray]:
        """Return one matrix per query, whose three rows hold the query index, the top-k row indices and their scores.

        ``excluded_ranges`` holds the start and end indices of a range of rows to exclude for each query.
        """
        matrix = _to_matrix(queries, self.width)
        results = []
        for start in range(0, len(matrix), QUERIES_PER_SCAN):
            query_batch = matrix[start : start + QUERIES_PER_SCAN].astype(np.float64)
            estimates = query_batch @ self.centres.T
            margins = np.abs(query_batch) @ self.radii.T
            for query_idx, (estimate, margin) in enumerate(
                zip(estimates, margins), start
            ):
                # Clamp the bounds like the scores, so that two scores saturating at the same int64 limit still tie.
                upper_bounds = np.maximum(estimate + margin, INT64_INFO.min)
                lower_bounds = np.minimum(estimate - margin, INT64_INFO.max)
                if excluded_ranges:
                    excluded = slice(
                        excluded_ranges[0][query_idx], excluded_ranges[1][query_idx]
                    )
                    upper_bounds[excluded] = lower_bounds[excluded] = -np.inf
                rows, scores = self._refine(
                    matrix[query_idx], lower_bounds, upper_bounds, k
                )
                results.append(np.stack([np.full(len(rows), query_idx), rows, scores]))
        return results

    def _refine(
        self,
        query: np.ndarray,
        lower_bounds: np.ndarray,
        upper_bounds: np.ndarray,
        k: int,
    ) -> tuple[np.ndarray, ...]:
        """Score candidates exactly by descending upper bound, in growing batches, until none can reach the kth score."""
        threshold = (
            np.partition(lower_bounds, -k)[-k] if len(lower_bounds) > k else -np.inf
        )
        candidates = np.flatnonzero(upper_bounds >= max(threshold, INT64_INFO.min))
        candidates = candidates[np.argsort(-upper_bounds[candidates])]
        rows = np.zeros(0, np.int64)
        scores = np.zeros(0, np.int64)
        batch_size = k
        while len(candidates) and (
            len(rows) < k or upper_bounds[candidates[0]] >= scores[-1]
        ):
            batch = candidates[:batch_size]
            candidates = candidates[batch_size:]
            rows = np.append(rows, batch)
            scores = np.append(scores, self._exact_scores(query, batch))
            top_k = np.lexsort((rows, ~scores))[:k]
            rows = rows[top_k]
            scores = scores[top_k]
            batch_size = batch_size + batch_size // 2 + 1
        return rows, scores

    def _exact_scores(self, query: np.ndarray, rows: np.ndarray) -> np.ndarray:
        self.n_read += len(rows)
        if np.abs(query.astype(np.float64)) @ self.magnitudes < 2.0**62:
            return self.vectors[rows] @ query
        return np.clip(
            self.vectors[rows].astype(object) @ query.astype(object),
            INT64_INFO.min,
            INT64_INFO.max,
        ).astype(np.int64)


def _filter_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    vectors_df = df.select(
        column(id_column).alias("id"),
        column(vector_column).cast("array<long>").alias("vector"),
    )
    return vectors_df.filter("id IS NOT NULL AND forall(vector, x -> x IS NOT NULL)")


def _count_blocks(df: DataFrame, max_rows: int, padded_width: int = 0) -> int:
    """Return the number of blocks needed to stay within both ``max_rows`` and COMPONENTS_PER_BLOCK."""
    n_rows, max_width = df.agg(count("*"), F.max(size("vector"))).first()
    row_capacity = COMPONENTS_PER_BLOCK // max(max_width or 1, padded_width)
    return max(1, math.ceil(n_rows / max(1, min(max_rows, row_capacity))))


def _block_id(n_blocks: int) -> Column:
    return pmod(xxhash64("id", "vector"), lit(n_blocks)).cast("int")


def _merge_top_k(candidates: DataFrame, k: int) -> DataFrame:
    """Merge per-file results into each query's global top ``k``. A duplicate row takes one rank per copy."""
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "id")
    top_k_df = candidates.withColumn("place", row_number().over(rank_window)).filter(
        col("place") <= k
    )
    last_rank = F.sum("copies").over(
        rank_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    ranked_df = top_k_df.withColumn("last_rank", last_rank).filter(
        f"last_rank - copies < {k}"
    )
    ranks_sql = f"sequence(int(last_rank - copies + 1), int(least(last_rank, {k})))"
    return ranked_df.selectExpr(
        "query_id", f"explode({ranks_sql}) AS rank", "id", "score"
    )


def _to_matrix(vectors: pa.ChunkedArray, width: int | None = None) -> np.ndarray:
    """Stack vectors as matrix rows, zero-padded or truncated to ``width`` (default: the longest vector's length)."""
    vectors = vectors.combine_chunks()
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), max(lengths.max(), width or 1)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix[:, :width]
