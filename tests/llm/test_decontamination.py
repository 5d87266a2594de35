"""Test benchmark contamination detection against a brute-force comparison of all document and item n-grams."""

import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from numpy.lib.stride_tricks import sliding_window_view

from creditloom.llm import queries
from creditloom.llm.decontamination import SeedFamily, find_contamination
from tests.llm import corpus

ITEM_SCHEMA = "item_id long, text string"


def hash_words(text: str | None) -> np.ndarray:
    return np.array(
        [hash(word) for word in re.findall(r"[^\W_]+", (text or "").lower())], np.int64
    )


def brute_force_contamination(
    text: str | None, items: list[tuple]
) -> tuple[bool, list, list]:
    words, matched_ids = hash_words(text), set()
    covered = np.zeros(len(words), bool)
    for item_id, item in ((item_id, hash_words(item)) for item_id, item in items):
        length = min(13, len(item))
        if 7 <= length <= len(words):
            for window in sliding_window_view(item, length):
                mismatches = (sliding_window_view(words, length) != window).sum(axis=1)
                for start in np.flatnonzero(mismatches <= (2 if length == 13 else 0)):
                    covered[start : start + length] = True
                    matched_ids.add(item_id)
    boundaries = np.flatnonzero(np.diff(covered, prepend=False, append=False)).tolist()
    return (
        bool(matched_ids),
        sorted(matched_ids - {None}),
        list(zip(boundaries[::2], boundaries[1::2])),
    )


def replace_words(text: str, positions) -> str:
    return " ".join(
        "changed" if position in positions else word
        for position, word in enumerate(text.split())
    )


def test_rejects_seed_masks_that_could_miss_a_match():
    with pytest.raises(ValueError, match="substituted"):
        SeedFamily(masks=("1111111",))


@pytest.mark.parametrize("max_broadcast_words", [500_000, 0])
def test_matches_brute_force_for_all_substitution_positions_and_edge_cases(
    spark, max_broadcast_words
):
    ngram = corpus.generate_text(11, 13)
    long_item = corpus.generate_text(12, 40)
    short_item = corpus.generate_text(13, 8)
    items = [
        (1, ngram),
        (2, long_item),
        (2, long_item),
        (3, long_item),
        (4, short_item),
        (5, "too short"),
        (6, None),
        (7, "la " * 20),
    ]
    items.append((None, corpus.generate_text(14, 15)))
    texts = [
        f"before {replace_words(ngram, positions)} after"
        for positions in combinations(range(13), 2)
    ]
    texts += [
        replace_words(ngram, (0, 1, 12)),
        replace_words(ngram, (3, 6, 9)),
        ngram.split(" ", 1)[1],
        "la " * 30,
    ]
    texts += [
        long_item.upper().replace(" ", " -\n"),
        replace_words(long_item, range(18, 26)),
    ]
    texts += [f"{ngram} {corpus.generate_text(15, 30)} {long_item}"]
    texts += [
        f"a {short_item}",
        replace_words(short_item, [7]),
        "too short",
        corpus.generate_text(14, 15),
    ]
    rows = [
        *enumerate(texts),
        *corpus.make_edge_case_rows(),
        (None, long_item),
        (None, long_item),
    ]

    docs_df = corpus.create_documents_df(spark, rows)
    benchmark_df = corpus.create_documents_df(spark, items, ITEM_SCHEMA)
    actual = find_contamination(
        docs_df, benchmark_df, max_broadcast_words=max_broadcast_words
    ).collect()
    assert Counter((row.doc_id, row.text) for row in actual) == Counter(rows)
    assert all(row.contaminated for row in actual if row.doc_id in range(78))
    for row in actual:
        assert (
            row.contaminated,
            row["items"],
            list(map(tuple, row.spans)),
        ) == brute_force_contamination(row.text, items)


def test_handles_empty_inputs_and_conflicting_columns(spark):
    docs_df = corpus.create_documents_df(spark, [(1, corpus.generate_text(1, 20))])
    benchmark_df = docs_df.toDF("item_id", "text")
    assert find_contamination(docs_df.limit(0), benchmark_df).collect() == []
    assert not find_contamination(docs_df, benchmark_df.limit(0)).first().contaminated
    result_df = find_contamination(
        corpus.add_conflicting_columns(docs_df),
        corpus.add_conflicting_columns(benchmark_df),
    )
    corpus.assert_conflicting_columns_preserved(
        result_df, "contaminated", "items", "spans"
    )


def test_report_matches_brute_force_on_sample_data(spark, small_dir):
    items = corpus.read_rows(small_dir, "benchmark", "item_id", "text")
    expected = []
    for doc_id, text in corpus.read_rows(small_dir, "documents", "doc_id", "text"):
        contaminated, item_ids, spans = brute_force_contamination(text, items)
        expected.append(
            (
                doc_id,
                contaminated,
                len(item_ids),
                sum(end - start for start, end in spans),
            )
        )
    assert any(row[1] for row in expected)
    assert sorted(
        map(tuple, queries.contamination_report(spark, small_dir).collect())
    ) == sorted(expected)


def test_finds_all_matches_on_skewed_data_without_broadcast(spark):
    passage = corpus.generate_text(-1, 15)
    rows = [
        (i, f"{corpus.generate_text(i, i % 7)} {passage if i % 3 == 0 else ''}")
        for i in range(300)
    ]
    benchmark_df = corpus.create_documents_df(spark, [(1, passage)], ITEM_SCHEMA)
    actual = find_contamination(
        corpus.create_documents_df(spark, rows), benchmark_df, max_broadcast_words=0
    ).collect()
    expected = [(i, [(i % 7, i % 7 + 15)] if i % 3 == 0 else []) for i in range(300)]
    assert (
        sorted((row.doc_id, list(map(tuple, row.spans))) for row in actual) == expected
    )
