"""Exact substring deduplication using the repeated intervals of merged Burrows-Wheeler transforms (BWT).

A single BWT over the whole corpus would shuffle every byte on every merge pass. Instead, suffixes are
first partitioned by content, so that no repeated interval spans two tasks:

1. Split texts into segments by anchor. A segment with a unique anchor cannot contain a duplicate.
2. Deduplicate identical segments, keeping their counts, and repartition by anchor.
3. In each task, build the BWT of the segments in shards and merge them to find the repeated intervals.
4. Re-split the segments of skewed anchors with a longer anchor, and finally into single windows.

Hashes are only used for partitioning; windows are compared byte for byte.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, length, xxhash64

from creditloom.functions.sql import named_columns, with_sql_columns
from creditloom.llm.anchors import split_into_segments
from creditloom.llm.batches import changes, get_data_and_offsets, rebatch_by_key
from creditloom.llm.burrows_wheeler import find_repeated_windows
from creditloom.llm.frames import (
    utf8_bytes,
    select_with_passthrough,
    column,
    content_digest,
    salted_group_join,
    restore,
)
from creditloom.llm.spans import SPAN_STRUCTS_SQL, merge_spans
from creditloom.sources.storage import Materialiser, scratch_tables, materialise

SEGMENTS_PER_MERGE = 1024

# Bind the content to a lambda variable so Spark does not copy all of its bytes for every substring.
EXTRACT_SEGMENTS_SQL = """inline(transform(array(content), whole -> transform(cuts, cut ->
    struct(cut.start AS start, cut.anchor AS anchor, substring(whole, cut.start + 1, cut.length) AS content)))[0])"""
REMAINING_BYTES_SQL = """binary(transform(array(content), whole -> array_join(zip_with(
    array_prepend(spans.end, 0L), array_append(spans.start, bigint(length(whole))),
    (first, last) -> string(substring(whole, int(first + 1), int(last - first)))), ''))[0])"""


def remove_duplicate_substrings(
    documents: DataFrame,
    min_bytes: int = 200,
    id_column: str = "doc_id",
    text_column: str = "text",
    max_pieces_per_anchor: int = 512,
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_bytes`` bytes that occurs more than once in the corpus.

    Adds ``spans``, the maximal removed ranges as UTF-8 byte offsets (start, end), and ``kept``, the remaining
    bytes. ``kept`` is binary because a span may end inside a multi-byte character. All occurrences are removed,
    including overlapping ones within a text; matches never cross text boundaries. Null text is treated as empty,
    texts shorter than ``min_bytes`` are unchanged, and duplicate rows count as separate occurrences. IDs are only
    used for salting and may be null or non-unique. ``max_pieces_per_anchor`` limits per-task memory and does not
    affect the result.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive")
    anchor_lengths = sorted(
        {max(1, min_bytes // 3), max(1, min_bytes * 7 // 8), min_bytes}
    )
    df = select_with_passthrough(
        documents, salt=xxhash64(column(id_column)), content=utf8_bytes(text_column)
    )
    df = df.withColumn("digest", content_digest(col("content")))
    with scratch_tables(documents.sparkSession) as checkpoint:
        eligible_df = df.filter(length("content") >= min_bytes)
        texts = checkpoint(
            eligible_df.groupBy("digest", "content").agg(
                *named_columns(copies="count(*)", n_rows="count(*)")
            )
        )
        duplicate_spans = materialise(
            _find_duplicate_spans(
                texts, min_bytes, anchor_lengths, max_pieces_per_anchor, checkpoint
            )
        )
    spans_df = with_sql_columns(
        salted_group_join(df, duplicate_spans, "digest", col("salt"), "left"),
        {"spans": SPAN_STRUCTS_SQL},
    )
    return restore(
        with_sql_columns(spans_df, {"kept": REMAINING_BYTES_SQL}),
        documents,
        "spans",
        "kept",
    )


def _find_duplicate_spans(
    texts: DataFrame,
    window_size: int,
    anchor_lengths: Sequence[int],
    max_segments: int,
    checkpoint: Materialiser,
) -> DataFrame:
    """Return the duplicate spans (digest, n_rows, starts, ends) of distinct texts (digest, content, copies, n_rows).

    ``copies`` is a text's occurrence count in the corpus; ``n_rows`` is the number of rows that will join to its spans.
    """
    anchor_length, *remaining_lengths = anchor_lengths
    occurrences = checkpoint(
        _find_candidate_segments(texts, window_size, anchor_length, checkpoint)
    )
    segments = occurrences.groupBy("digest", "anchor", "content").agg(
        *named_columns(copies="sum(copies)", n_rows="count(*)")
    )
    anchor_counts = occurrences.groupBy("anchor").agg(
        *named_columns(n_rows="count(DISTINCT digest)")
    )

    if (
        remaining_lengths
        and not (
            skewed_anchors := checkpoint(
                anchor_counts.filter(col("n_rows") > max_segments)
            )
        ).isEmpty()
    ):
        segments = segments.withColumnRenamed("n_rows", "n_places")
        flagged_df = salted_group_join(
            segments, skewed_anchors, "anchor", xxhash64("digest"), "left"
        )
        flagged_df = checkpoint(
            with_sql_columns(
                flagged_df, {"is_crowded": "n_rows IS NOT NULL", "n_rows": "n_places"}
            )
        )
        skewed_spans = _find_duplicate_spans(
            flagged_df.filter("is_crowded"),
            window_size,
            remaining_lengths,
            max_segments,
            checkpoint,
        )
        segment_spans = _find_segment_duplicates(
            flagged_df.filter("NOT is_crowded"), window_size
        ).unionByName(skewed_spans)
    else:
        segment_spans = _find_segment_duplicates(segments, window_size)

    joined_df = salted_group_join(
        occurrences, checkpoint(segment_spans), "digest", xxhash64("owner", "start")
    )
    spans = joined_df.selectExpr(
        "owner AS digest",
        "owner_rows AS n_rows",
        "start",
        "inline(arrays_zip(starts, ends))",
    )
    spans_by_text = spans.groupBy("digest", "n_rows").agg(
        *named_columns(
            starts="sort_array(collect_list(start + starts))",
            ends="sort_array(collect_list(start + ends))",
        )
    )
    return merge_spans(spans_by_text)


def _find_candidate_segments(
    texts: DataFrame, window_size: int, anchor_length: int, checkpoint: Materialiser
) -> DataFrame:
    """Return every segment that may contain a duplicate, with its bytes, source text digest and start offset."""

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            segments = split_into_segments(
                *get_data_and_offsets(batch["content"]), window_size, anchor_length
            )
            yield pa.record_batch(
                {
                    "digest": batch["digest"].take(segments.text),
                    "start": segments.start.astype(np.int32),
                    "length": segments.length.astype(np.int32),
                    "anchor": segments.anchor,
                    "recurs": segments.recurs
                    | (batch["copies"].to_numpy()[segments.text] > 1),
                }
            )

    segment_schema = "digest binary, start int, length int, anchor long, recurs boolean"
    segments_df = checkpoint(
        texts.select("digest", "content", "copies").mapInArrow(
            split_batches, segment_schema
        )
    )
    anchor_stats = segments_df.groupBy("anchor").agg(
        *named_columns(n_rows="count(*)", recurs="bool_or(recurs)")
    )
    repeated_anchors = checkpoint(
        anchor_stats.filter("n_rows > 1 OR recurs").drop("recurs")
    )
    candidates = salted_group_join(
        segments_df, repeated_anchors, "anchor", xxhash64("digest", "start")
    )
    candidates_by_text = candidates.groupBy("digest").agg(
        *named_columns(cuts="collect_list(struct(start, length, anchor))")
    )
    source_texts = texts.join(candidates_by_text, "digest")
    occurrences = source_texts.selectExpr(
        "digest AS owner", "n_rows AS owner_rows", "copies", EXTRACT_SEGMENTS_SQL
    )
    return occurrences.withColumn("digest", content_digest(col("content")))


def _find_segment_duplicates(segments: DataFrame, window_size: int) -> DataFrame:
    """Return the duplicate spans of distinct segments by comparing segments that share an anchor."""

    def find_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "anchor", SEGMENTS_PER_MERGE):
            segment_idx, offsets = find_repeated_windows(
                batch["content"].to_pylist(), batch["copies"].to_numpy(), window_size
            )
            is_run_start = changes(segment_idx) | changes(
                offsets - np.arange(len(offsets))
            )
            segment_idx = segment_idx[is_run_start]
            starts = offsets[is_run_start]
            ends = offsets[np.roll(is_run_start, -1)] + window_size
            first_run_idx = np.flatnonzero(changes(segment_idx))
            list_offsets = np.append(first_run_idx, len(segment_idx)).astype(np.int32)
            result = batch.select(["digest", "n_rows"]).take(segment_idx[first_run_idx])
            for name, values in (("starts", starts), ("ends", ends)):
                result = result.append_column(
                    name,
                    pa.ListArray.from_arrays(list_offsets, values.astype(np.int32)),
                )
            yield result

    partitioned_df = segments.select(
        "anchor", "digest", "n_rows", "copies", "content"
    ).repartition("anchor")
    schema = "digest binary, n_rows long, starts array<int>, ends array<int>"
    return partitioned_df.sortWithinPartitions("anchor").mapInArrow(find_spans, schema)
