"""Test substring deduplication against a brute-force count of all sliding windows."""

import hashlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from creditloom.llm import queries
from creditloom.llm.anchors import split_into_segments
from creditloom.llm.burrows_wheeler import (
    refine_interleave,
    find_repeated_windows,
    build_sharded_bwt,
)
from creditloom.llm.repeats import remove_duplicate_substrings
from tests.llm import corpus

BYTE_STRINGS_STRATEGY = st.lists(
    st.lists(st.sampled_from(b"\x00ab\xff"), max_size=30).map(bytes),
    min_size=1,
    max_size=8,
)


def sliding_windows(text: bytes, length: int) -> list[bytes]:
    return [text[start : start + length] for start in range(len(text) - length + 1)]


def brute_force_repeats(texts: list[bytes], length: int) -> list[tuple[list, bytes]]:
    counts = Counter(
        window for text in texts for window in sliding_windows(text, length)
    )
    results = []
    for text in texts:
        removed = np.zeros(len(text), bool)
        for start, window in enumerate(sliding_windows(text, length)):
            if counts[window] > 1:
                removed[start : start + length] = True
        boundaries = np.flatnonzero(
            np.diff(removed, prepend=False, append=False)
        ).tolist()
        results.append(
            (
                list(zip(boundaries[::2], boundaries[1::2])),
                np.frombuffer(text, np.uint8)[~removed].tobytes(),
            )
        )
    return results


def assert_matches_brute_force(spark, rows, length, **options):
    actual = remove_duplicate_substrings(
        corpus.create_documents_df(spark, rows), length, **options
    ).collect()
    assert Counter((row.doc_id, row.text) for row in actual) == Counter(rows)
    expected = brute_force_repeats(
        [(row.text or "").encode() for row in actual], length
    )
    assert [
        (list(map(tuple, row.spans)), bytes(row.kept)) for row in actual
    ] == expected


@settings(deadline=None)
@given(BYTE_STRINGS_STRATEGY, st.integers(1, 4))
def test_refine_interleave_sorts_rows_and_marks_common_prefix_blocks(strings, n_shards):
    shards = build_sharded_bwt(strings, n_shards)
    interleave = np.flatnonzero(shards.offset >= 5)
    is_block_start = np.arange(len(interleave)) == 0
    for depth in range(1, 6):
        interleave, is_block_start = refine_interleave(
            shards, interleave, is_block_start
        )
        prefixes = [
            strings[shards.string[row]][shards.offset[row] :][:depth]
            for row in interleave
        ]
        assert prefixes == sorted(
            window[-depth:]
            for string in strings
            for window in sliding_windows(string, 5)
        )
        assert is_block_start.tolist() == [
            prefix != previous for prefix, previous in zip(prefixes, [None, *prefixes])
        ]


@settings(deadline=None)
@given(BYTE_STRINGS_STRATEGY, st.integers(1, 7), st.randoms())
def test_find_repeated_windows_matches_brute_force(strings, length, rng):
    copies = [rng.choice([1, 1, 1, 2]) for _ in strings]
    counts = Counter(
        window
        for string, n in zip(strings, copies)
        for window in sliding_windows(string, length) * n
    )
    expected = [
        (string_index, start)
        for string_index, string in enumerate(strings)
        for start, window in enumerate(sliding_windows(string, length))
        if counts[window] > 1
    ]
    assert (
        list(zip(*find_repeated_windows(strings, np.array(copies), length))) == expected
    )


@pytest.mark.parametrize("anchor_length", [1, 7, 20])
def test_segments_cover_each_window_once_and_equal_windows_share_an_anchor(
    anchor_length,
):
    long_text = corpus.generate_text(1, 9000).encode()
    texts = [b"a" * 3000, long_text, b"ab" * 10, long_text[31_000:35_000], b"a" * 21]
    offsets = np.cumsum([0, *map(len, texts)])
    segments = split_into_segments(
        np.frombuffer(b"".join(texts), np.uint8), offsets, 20, anchor_length
    )
    anchor_by_window, covered_windows = {}, []
    for text_index, start, length, anchor, may_have_repeats in zip(*segments):
        segment_windows = sliding_windows(texts[text_index][start : start + length], 20)
        assert all(
            anchor_by_window.setdefault(window, anchor) == anchor
            for window in segment_windows
        )
        assert may_have_repeats or len(set(segment_windows)) == len(segment_windows)
        covered_windows += segment_windows
    assert covered_windows == [
        window for text in texts for window in sliding_windows(text, 20)
    ]


def test_handles_length_threshold_overlapping_repeats_and_edge_cases(spark):
    shared_text = corpus.generate_text(2, 100).encode("ascii", "ignore").decode()
    texts = [
        f"<{shared_text[:200]}>",
        f"[{shared_text[:200]}]",
        f"<{shared_text[250:449]}>",
        f"[{shared_text[250:449]}]",
        "x" * 201,
        "y" * 200,
        "ü" * 99 + "é",
        "é" + "ö" * 150 + "é",
        shared_text[460:520] * 2,
        shared_text[460:520] * 2,
    ]
    assert_matches_brute_force(
        spark, [*enumerate(texts), *corpus.make_edge_case_rows()], 200
    )


def test_matches_brute_force_with_skewed_anchors_and_many_duplicates(spark):
    line = corpus.generate_text(3, 5)
    passage = corpus.generate_text(4, 12)
    texts = [
        f"{corpus.generate_text(100 + i, 6)} {passage if i % 3 else line} {corpus.generate_text(1000 + i, 6)}"
        for i in range(300)
    ]
    assert_matches_brute_force(
        spark,
        list(enumerate(texts + [corpus.generate_text(5, 30)] * 150)),
        40,
        max_pieces_per_anchor=3,
    )


def test_handles_empty_input_and_conflicting_columns(spark):
    assert (
        remove_duplicate_substrings(corpus.create_documents_df(spark, [])).collect()
        == []
    )
    docs_df = corpus.add_conflicting_columns(
        corpus.create_documents_df(spark, [(1, "z" * 300)])
    )
    corpus.assert_conflicting_columns_preserved(
        remove_duplicate_substrings(docs_df), "spans", "kept"
    )


def test_report_matches_brute_force_on_sample_data(spark, small_dir):
    doc_ids, texts = zip(*corpus.read_rows(small_dir, "documents", "doc_id", "text"))
    contents = [text.encode() for text in texts]
    expected = [
        (
            doc_id,
            len(content),
            len(content) - len(deduplicated),
            len(spans),
            hashlib.sha256(deduplicated).hexdigest(),
        )
        for doc_id, content, (spans, deduplicated) in zip(
            doc_ids, contents, brute_force_repeats(contents, 200)
        )
    ]
    assert sorted(
        map(tuple, queries.repeat_removal_report(spark, small_dir).collect())
    ) == sorted(expected)
