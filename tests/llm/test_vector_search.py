"""Tests for exact top-k vector search, checked against a brute-force reference."""

import math

import numpy as np
import pyarrow as pa
import pytest

from creditloom.llm import queries, queries_sql, vector_search
from creditloom.llm.vector_search import (
    ApproximationFile,
    build_approximation_files,
    search,
)
from tests.llm import corpus
from tests.support import assert_same_rows, run_sql

VECTOR_SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(
    rows: list[tuple], query_rows: list[tuple], k: int, skip_own_id: bool = True
) -> list[tuple]:
    def drop_nulls(candidates):
        return [
            (key, vector)
            for key, vector in candidates
            if None not in (key, vector, *(vector or []))
        ]

    results = []
    for query_id, query in dict(sorted(drop_nulls(query_rows), reverse=True)).items():
        scored = [
            (
                -min(
                    max(sum(a * b for a, b in zip(query, vector)), -(2**63)), 2**63 - 1
                ),
                key,
            )
            for key, vector in drop_nulls(rows)
            if key != query_id or not skip_own_id
        ]
        results += [
            (query_id, rank, key, -score)
            for rank, (score, key) in enumerate(sorted(scored)[:k], 1)
        ]
    return sorted(results)


@pytest.mark.parametrize(("cell_bits", "skip_own_id"), [(1, True), (6, False)])
def test_search_across_files_handles_ties_and_duplicate_vectors(
    spark, cell_bits, skip_own_id
):
    vectors = np.random.default_rng(0).integers(-6, 7, (600, 5))
    vectors[::3] = vectors[0]
    rows = list(enumerate(vectors.tolist(), -300))
    files_df = build_approximation_files(
        corpus.create_documents_df(spark, rows, VECTOR_SCHEMA),
        cell_bits=cell_bits,
        rows_per_file=100,
    )
    result_df = search(
        files_df,
        corpus.create_documents_df(spark, rows[::7], VECTOR_SCHEMA),
        9,
        skip_own_id=skip_own_id,
        queries_per_block=20,
    )
    assert sorted(map(tuple, result_df.collect())) == brute_force_top_k(
        rows, rows[::7], 9, skip_own_id
    )


@pytest.mark.parametrize(("k", "rows_per_file"), [(2, 100), (30, 1)])
def test_search_handles_edge_case_vectors_and_conflicting_columns(
    spark, k, rows_per_file
):
    rows = [
        (1, [1, 2]),
        (1, [1, 2]),
        (1, [5, 0]),
        (2, None),
        (3, [1, None]),
        (None, [9, 9]),
        (4, []),
        (5, [0, 0, 7]),
    ]
    rows += [
        (6, [2**63 - 1] * 2),
        (7, [-(2**63)] * 2),
        (8, [2**60 + 1, -(2**60)]),
        (9, [1, 1]),
        (10, [1] * 3000),
    ]
    vectors_df = corpus.add_conflicting_columns(
        corpus.create_documents_df(spark, rows, VECTOR_SCHEMA)
    )
    result_df = search(
        build_approximation_files(vectors_df, rows_per_file=rows_per_file),
        vectors_df,
        k,
        queries_per_block=2,
    )
    assert sorted(map(tuple, result_df.collect())) == brute_force_top_k(rows, rows, k)


def test_skewed_ids_and_duplicate_rows_respect_file_row_limit(spark):
    vectors = np.random.default_rng(1).integers(-50, 50, (600, 4)).tolist()
    rows = [
        *enumerate(vectors[:300]),
        *((7, vector) for vector in vectors[300:]),
        *[(8, [40, 40, 0, 0])] * 300,
    ]
    files_df = build_approximation_files(
        corpus.create_documents_df(spark, rows, VECTOR_SCHEMA), rows_per_file=100
    )
    assert max(len(file.ids) for file in files_df.collect()) <= 100
    result_df = search(
        files_df, corpus.create_documents_df(spark, rows[:40], VECTOR_SCHEMA), 25
    )
    assert sorted(map(tuple, result_df.collect())) == brute_force_top_k(
        rows, rows[:40], 25
    )


def test_high_dimensional_vectors_reduce_rows_per_file(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "COMPONENTS_PER_BLOCK", 2000)
    rows = list(enumerate(np.random.default_rng(2).integers(-9, 9, (200, 50)).tolist()))
    vectors_df = corpus.create_documents_df(spark, rows, VECTOR_SCHEMA)
    files_df = build_approximation_files(vectors_df)
    assert files_df.count() == 5
    assert sorted(
        map(tuple, search(files_df, vectors_df, 3).collect())
    ) == brute_force_top_k(rows, rows, 3)


def test_empty_inputs_return_no_rows(spark):
    vectors_df = corpus.create_documents_df(spark, [(1, [1]), (2, [2])], VECTOR_SCHEMA)
    assert (
        search(build_approximation_files(vectors_df.limit(0)), vectors_df, 3).collect()
        == []
    )
    assert (
        search(build_approximation_files(vectors_df), vectors_df.limit(0), 3).collect()
        == []
    )


def test_score_bounds_prune_most_exact_vector_reads(spark):
    vectors = np.random.default_rng(0).normal(0, 300, (3000, 32)).astype(int).tolist()
    vectors_df = corpus.create_documents_df(
        spark, list(enumerate(vectors)), VECTOR_SCHEMA
    )
    file = ApproximationFile(build_approximation_files(vectors_df).toArrow())
    file.nearest(pa.chunked_array([vectors[:20]]), 10, None)
    assert file.n_read < 0.03 * 20 * len(vectors)


def test_non_finite_embeddings_are_excluded(spark, tmp_path):
    embeddings = [
        [0.5, -0.01],
        [math.nan, 1],
        [math.inf, 1],
        [None, 1],
        None,
        [0.25, 0.5],
        [-0.3, 0.1],
    ]
    columns = {
        "vec_id": [0, 20, 1, 2, 40, 3, -20],
        "embedding": pa.array(embeddings, pa.list_(pa.float32())),
    }
    actual = queries.nearest_embeddings(
        spark, corpus.write_data_dir(tmp_path, embeddings=columns)
    ).collect()
    assert sorted(map(tuple, actual)) == [
        (-20, 1, 3, -128),
        (-20, 2, 0, -646),
        (0, 1, 3, 480),
        (0, 2, -20, -646),
    ]


def test_nearest_embeddings_matches_sql_reference(spark, medium_dir):
    assert_same_rows(
        queries.nearest_embeddings(spark, medium_dir),
        run_sql(queries_sql.NEAREST_EMBEDDINGS, medium_dir),
    )
