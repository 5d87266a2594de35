"""Test the quality classifier's components against reference implementations, and its held-out accuracy end to end."""

import zlib

import numpy as np
import pyarrow as pa
import pytest

from creditloom.llm import queries, word_vectors
from creditloom.llm.network import find_best_temperature, fit_calibrated_network
from creditloom.llm.quality import fit_quality_model
from creditloom.llm.word_vectors import (
    RandomIndexingConfig,
    pool_documents,
    sum_context_vectors,
)
from tests.llm import corpus

LABEL_SCHEMA = "doc_id long, quality int"
SMALL_INDEXING = RandomIndexingConfig(slots=2048, dimensions=16)


def generate_junk_text(seed: int) -> str:
    """Generate synthetic low-quality text."""
    return "!! ".join(corpus.generate_text(seed, 60).upper().split())


def test_context_vectors_sum_all_neighbours_within_each_document(spark):
    docs_df = corpus.create_documents_df(
        spark, [(1, "a b, c"), (2, "a"), *corpus.make_edge_case_rows()]
    )
    expected = np.zeros((SMALL_INDEXING.slots, SMALL_INDEXING.dimensions), np.int64)
    for (words,) in docs_df.select(SMALL_INDEXING.words("text")).collect():
        pairs = [
            (i, j)
            for i in range(len(words))
            for j in (i - 2, i - 1, i + 1, i + 2)
            if 0 <= j < len(words)
        ]
        centres, neighbours = np.array(words, int)[
            np.array(pairs, int).reshape(-1, 2)
        ].T
        for dimensions, sign in SMALL_INDEXING.index_vectors():
            np.add.at(expected, (centres, dimensions[neighbours]), sign)
    assert np.array_equal(
        sum_context_vectors(docs_df, "text", SMALL_INDEXING), expected
    )


def test_chunked_pooling_includes_all_words(monkeypatch):
    vectors = np.eye(3, dtype=np.float32)
    word_ids = pa.array([[], [2], [0, 0, 1, 0, 1, 1, 1, 2]], pa.list_(pa.int32()))
    monkeypatch.setattr(word_vectors, "WORDS_PER_STEP", 3)
    expected = [
        [0] * 8,
        [0, 0, 1, 1, 0, 0, 0, 0],
        np.array([3, 4, 1, 26**0.5, 3, 3, 3, 3]) / 8,
    ]
    assert pool_documents(word_ids, vectors) == pytest.approx(np.array(expected))


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 2, 20_000)
    labels = (rng.random(len(logits)) < 1 / (1 + np.exp(-logits))).astype(float)
    assert find_best_temperature(3 * logits, labels) == pytest.approx(3, rel=0.06)


def test_network_learns_calibrated_probabilities_on_nonlinear_data():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(6000, 2))
    true_probs = 1 / (1 + np.exp(-3 * features.prod(axis=1)))
    labels = (rng.random(len(true_probs)) < true_probs).astype(float)
    network = fit_calibrated_network(features[:4000], labels[:4000], np.ones(2), seed=1)
    assert (
        np.abs(network.probabilities(features[4000:]) - true_probs[4000:]).mean() < 0.05
    )


def test_handles_edge_case_rows_and_labels_with_capped_training_set(spark):
    rows = [
        (i, corpus.generate_text(i, 60) if i % 3 else generate_junk_text(i))
        for i in range(150)
    ] + corpus.make_edge_case_rows()
    labels = [(i, int(i % 3 > 0)) for i in range(120)] + [
        (1, 1),
        (2, 0),
        (None, 0),
        (121, None),
        (122, 7),
        (9100, 1),
    ]
    docs_df = corpus.add_conflicting_columns(corpus.create_documents_df(spark, rows))
    model = fit_quality_model(
        docs_df,
        corpus.create_documents_df(spark, labels, LABEL_SCHEMA),
        max_training_rows=90,
        indexing=SMALL_INDEXING,
    )
    corpus.assert_conflicting_columns_preserved(model.score(docs_df), "score")

    scored_rows = model.score(docs_df).collect()
    assert len(scored_rows) == len(rows) and all(
        0 <= row.score <= 1 for row in scored_rows
    )
    assert all(row.score == 0 for row in scored_rows if not (row.text or "").strip())
    assert all(
        (row.score >= 0.7) == (row.doc_id % 3 > 0)
        for row in scored_rows
        if row.doc_id in range(120, 150)
    )
    single_partition_rows = model.score(docs_df.coalesce(1)).collect()
    assert {row.text: row.score for row in single_partition_rows} == {
        row.text: row.score for row in scored_rows
    }


@pytest.mark.parametrize(("labels", "expected"), [([], 0.5), ([(1, 1), (2, 1)], 0.75)])
def test_falls_back_to_smoothed_prior_when_a_class_is_missing(spark, labels, expected):
    docs_df = corpus.create_documents_df(spark, [(1, "some words"), (2, "more words")])
    train_df = docs_df if labels else docs_df.limit(0)
    model = fit_quality_model(
        train_df,
        corpus.create_documents_df(spark, labels, LABEL_SCHEMA),
        indexing=SMALL_INDEXING,
    )
    assert [row.score for row in model.score(docs_df).collect()] == pytest.approx(
        [expected] * 2
    )
    assert model.score(docs_df.limit(0)).collect() == []


def test_held_out_accuracy_and_no_label_leakage_on_sample_data(spark, medium_dir):
    scores = {
        row.doc_id: row for row in queries.quality_scores(spark, medium_dir).collect()
    }
    assert len(scores) == len(corpus.read_rows(medium_dir, "documents", "doc_id"))
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        for row in scores.values()
    )
    assert all(row.predicted == (row.score >= 0.7) for row in scores.values())
    labels = corpus.read_rows(medium_dir, "labels", "doc_id", "quality")
    for true_label in (0, 1):
        predictions = [
            scores[doc_id].predicted
            for doc_id, label in labels
            if label == true_label and scores[doc_id].held_out
        ]
        assert predictions.count(true_label) >= 0.9 * len(predictions)

    flipped_labels_df = corpus.create_documents_df(
        spark,
        [(doc_id, label ^ scores[doc_id].held_out) for doc_id, label in labels],
        LABEL_SCHEMA,
    )
    rescored_df = queries.with_quality_score(
        queries.read_corpus_table(spark, medium_dir, "documents").repartition(3),
        flipped_labels_df,
    )
    assert dict(rescored_df.select("doc_id", "score").collect()) == {
        doc_id: row.score for doc_id, row in scores.items()
    }
