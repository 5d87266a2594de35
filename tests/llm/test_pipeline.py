"""Test each corpus pipeline stage on sample data with injected test documents and edge-case rows."""

from collections import Counter

import pytest

import corpus_pipeline
from creditloom.sources.storage import materialise
from tests.llm import corpus

DOCUMENT_SCHEMA = "doc_id long, text string, source string"


def test_filter_stages_remove_injected_bad_documents_and_keep_clean_ones(
    spark, small_dir
):
    rows = corpus.read_rows(small_dir, "documents", "doc_id", "text", "source")
    labels = dict(corpus.read_rows(small_dir, "labels", "doc_id", "quality"))
    good_texts = sorted(
        (text for doc_id, text, _ in rows if labels.get(doc_id)), key=len
    )
    passage = corpus.read_rows(small_dir, "benchmark", "text")[0][0]
    unique_texts = [" ".join(reversed(text.split())) for text in good_texts[40:42]]
    # Synthetic cases, in order: low quality, exact duplicate, near duplicate, benchmark-contaminated, clean.
    injected_texts = [
        "!! ".join(good_texts[50].upper().split()),
        good_texts[-1],
        good_texts[-1] + " end",
        f"{unique_texts[0]} {passage}",
        unique_texts[1],
    ]
    rows += [(doc_id, text, "src1") for doc_id, text in enumerate(injected_texts, 5000)]
    docs_df = corpus.create_documents_df(spark, rows, DOCUMENT_SCHEMA)

    ids_by_stage = []
    for _, stage in corpus_pipeline.STAGES[:3]:
        docs_df = materialise(stage(spark, docs_df, small_dir))
        ids_by_stage.append({row.doc_id for row in docs_df.collect()})
    assert [
        sorted(doc_id - 5000 for doc_id in ids if doc_id >= 5000)
        for ids in ids_by_stage
    ] == [[1, 2, 3, 4], [3, 4], [4]]
    assert sum(
        doc_id in ids_by_stage[0] for doc_id, label in labels.items() if label
    ) >= 0.97 * len(good_texts)


@pytest.mark.parametrize(
    ("name", "stage"),
    corpus_pipeline.STAGES,
    ids=[name for name, _ in corpus_pipeline.STAGES],
)
def test_stages_handle_edge_cases_conflicting_columns_and_empty_input(
    spark, small_dir, name, stage
):
    rows = corpus.read_rows(small_dir, "documents", "doc_id", "text", "source")[:80]
    docs_df = corpus.create_documents_df(
        spark,
        rows + [(*row, None) for row in corpus.make_edge_case_rows()],
        DOCUMENT_SCHEMA,
    )
    assert stage(spark, materialise(docs_df.limit(0)), small_dir).collect() == []

    docs_df = corpus.add_conflicting_columns(docs_df)
    result_df = materialise(stage(spark, docs_df, small_dir))
    if name == "sharding":
        corpus.assert_conflicting_columns_preserved(result_df, "shard", "slot")
        assert result_df.count() == docs_df.count()
    else:
        assert result_df.columns == docs_df.columns
        assert set() < set(result_df.collect()) <= set(docs_df.collect())


def test_end_to_end_run_shards_mixed_corpus_with_contiguous_slots(spark, small_dir):
    actual = corpus_pipeline.run(spark, small_dir).collect()
    texts = dict(corpus.read_rows(small_dir, "documents", "doc_id", "text"))
    assert all(texts[row.doc_id] == row.text for row in actual)
    assert set(Counter(row.text for row in actual).values()) == {1, 2}
    assert len({(row.text, row.shard) for row in actual}) == len(
        {row.doc_id for row in actual}
    )
    row_counts = Counter(row.shard for row in actual)
    assert sorted((row.shard, row.slot) for row in actual) == [
        (shard, slot) for shard in range(8) for slot in range(row_counts[shard])
    ]
