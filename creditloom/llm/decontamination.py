"""Detect benchmark passages in training texts with spaced-seed hashing (Ma et al., 2002; Kucherov et al., 2005).

A seed is a hash of the words at the 1 positions of a fixed mask, so substituting a word at a 0 position does
not change it. Corpus seeds are joined to benchmark seeds, and the windows around each hit are
verified word by word. The implementation uses only Spark SQL.
"""

from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    lower,
    pmod,
    regexp_extract_all,
    size,
    transform,
    xxhash64,
)

from creditloom.functions.sql import named_columns, with_sql_columns
from creditloom.llm.frames import (
    utf8_bytes,
    select_with_passthrough,
    column,
    content_digest,
    salted_group_join,
    restore,
    text_or_empty,
)
from creditloom.llm.spans import SPAN_STRUCTS_SQL, merge_spans
from creditloom.sources.storage import scratch_tables, materialise

WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"
SALT_BUCKETS_PER_SEED = 64


@dataclass(frozen=True)
class SeedFamily:
    """Seed masks guaranteed to hit any alignment of ``window`` words with at most ``substitutions`` mismatches."""

    masks: tuple[str, ...] = ("1111111", "1110100111", "11001110011")
    window: int = 13
    substitutions: int = 2

    def __post_init__(self):
        placements = [
            {shift + offset for offset in offsets}
            for offsets in self.kept_places
            for shift in range(self.window - offsets[-1])
        ]
        for mismatches in combinations(range(self.window), self.substitutions):
            if not any(placement.isdisjoint(mismatches) for placement in placements):
                raise ValueError(
                    f"No mask would hit a window whose words {mismatches} are substituted"
                )

    @property
    def kept_places(self) -> list[list[int]]:
        """The offsets of the words hashed by each mask."""
        return [
            [offset for offset, bit in enumerate(mask.strip("0")) if bit == "1"]
            for mask in self.masks
        ]

    @property
    def shortest(self) -> int:
        """The span of the shortest mask, in words."""
        return min(offsets[-1] for offsets in self.kept_places) + 1


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    family: SeedFamily = SeedFamily(),
    id_column: str = "doc_id",
    text_column: str = "text",
    item_column: str = "item_id",
    item_text_column: str = "text",
    max_broadcast_words: int = 500_000,
) -> DataFrame:
    """Add a ``contaminated`` flag, the sorted ``items`` that each document overlaps, and the overlapping word ``spans``.

    A document overlaps an item if they share a run of ``family.window`` consecutive words with at most
    ``family.substitutions`` mismatches. Case, punctuation and spacing are ignored, and words are compared by 64-bit
    hash. Items shorter than the window must match exactly and in full, and items shorter than every mask are
    ignored as insufficient evidence. Null and empty texts never match. Duplicate rows get identical results. An
    item with a null ID still flags the document but is not listed in ``items``.

    A benchmark of up to ``max_broadcast_words`` words is broadcast, and only verified overlaps are shuffled.
    A larger one gives the same result with a shuffle join on the seeds, salted to avoid skew from common passages.
    """
    keyed_df = select_with_passthrough(
        documents,
        salt=xxhash64(column(id_column)),
        digest=content_digest(utf8_bytes(text_column)),
    )
    texts_df = documents.select(
        xxhash64(column(id_column)).alias("salt"),
        content_digest(utf8_bytes(text_column)).alias("digest"),
        _hash_words(text_column).alias("words"),
    )
    with scratch_tables(documents.sparkSession) as store:
        hashed_items_df = benchmark.select(
            column(item_column).alias("id"),
            _hash_words(item_text_column).alias("words"),
        )
        distinct_items_df = hashed_items_df.groupBy("words").agg(
            *named_columns(ids="collect_set(id)")
        )
        items_df = store(
            distinct_items_df.withColumn(
                "item", content_digest(col("words").cast("string"))
            )
        )
        can_broadcast = (
            items_df.agg(F.sum(size("words") + size("ids"))).first()[0] or 0
        ) <= max_broadcast_words

        item_seeds_df = _with_seeds(items_df, family).filter(
            "position + reach < size(words)"
        )
        item_seeds_df = item_seeds_df.selectExpr(
            "seed", "item", "position AS item_position"
        )
        item_words_df = items_df.withColumnRenamed("words", "item_words")
        if can_broadcast:
            hits_df = _with_seeds(texts_df, family).join(
                broadcast(item_seeds_df), "seed"
            )
            hits_df = hits_df.join(broadcast(item_words_df), "item")
        else:
            hits_df = store(
                _salted_seed_join(
                    _with_seeds(texts_df, family).drop("words"), item_seeds_df
                )
            )
            hit_items_df = store(
                hits_df.groupBy("item")
                .agg(*named_columns(n_rows="count(*)"))
                .join(item_words_df, "item")
            )
            grouped_hits = store(
                salted_group_join(hits_df, hit_items_df, "item", _position_hash())
            ).groupBy("salt", "digest")
            text_hits_df = grouped_hits.agg(
                *named_columns(
                    hits="collect_list(struct(position, item_position, item_words, ids))"
                )
            )
            hits_df = texts_df.join(text_hits_df, ["salt", "digest"]).selectExpr(
                "salt", "digest", "words", "inline(hits)"
            )
        overlaps_df = materialise(_aggregate_overlaps(_verify_windows(hits_df, family)))

    result_exprs = {
        "contaminated": "starts IS NOT NULL",
        "items": "coalesce(items, array())",
        "spans": SPAN_STRUCTS_SQL,
    }
    return restore(
        with_sql_columns(
            keyed_df.join(overlaps_df, ["salt", "digest"], "left"), result_exprs
        ),
        documents,
        *result_exprs,
    )


def _hash_words(text_column: str) -> Column:
    words = regexp_extract_all(lower(text_or_empty(text_column)), lit(WORD_PATTERN), 0)
    return transform(words, lambda word: xxhash64(word))


def _with_seeds(texts_df: DataFrame, family: SeedFamily) -> DataFrame:
    """Explode to one row per word position and mask, adding the ``seed`` and the mask's last offset, ``reach``."""
    seed_exprs = [
        f"struct(xxhash64({mask_id}, {', '.join(f'get(words, position + {offset})' for offset in offsets)}) AS seed,"
        f" {offsets[-1]} AS reach)"
        for mask_id, offsets in enumerate(family.kept_places)
    ]
    # A non-outer explode would add a filter on the word count, making Spark tokenise every text twice.
    positions_df = texts_df.selectExpr(
        "*", "posexplode_outer(words) AS (position, word)"
    ).drop("word")
    return positions_df.selectExpr("*", f"inline(array({', '.join(seed_exprs)}))")


def _position_hash() -> Column:
    return xxhash64("salt", "digest", "position")


def _salted_seed_join(
    corpus_seeds_df: DataFrame, item_seeds_df: DataFrame
) -> DataFrame:
    """Join on ``seed``, salting the corpus side and replicating the benchmark side across all salt buckets."""
    salted_df = corpus_seeds_df.withColumn(
        "lane", pmod(_position_hash(), lit(SALT_BUCKETS_PER_SEED))
    )
    replicated_df = with_sql_columns(
        item_seeds_df, {"lane": f"explode(sequence(0L, {SALT_BUCKETS_PER_SEED - 1}))"}
    )
    return salted_df.join(replicated_df.hint("merge"), ["seed", "lane"]).drop("lane")


def _verify_windows(hits_df: DataFrame, family: SeedFamily) -> DataFrame:
    """Return the aligned windows around each hit that are within the substitution limit, as ``start`` and ``length``."""
    candidates_df = hits_df.selectExpr(
        "*", f"explode(sequence(0, {family.window - family.shortest})) AS lead"
    )
    windows_df = with_sql_columns(
        candidates_df,
        {
            "start": "position - lead",
            "item_start": "item_position - lead",
            "length": f"least({family.window}, size(item_words))",
        },
    )
    mismatch_count = " + ".join(
        f"int({offset} < length AND get(words, start + {offset}) != get(item_words, item_start + {offset}))"
        for offset in range(family.window)
    )
    # A window that is out of bounds in either text has a null mismatch count, so the filter drops it.
    return windows_df.filter(
        f"{mismatch_count} <= if(length = {family.window}, {family.substitutions}, 0)"
    )


def _aggregate_overlaps(windows_df: DataFrame) -> DataFrame:
    aggregated_df = windows_df.groupBy("salt", "digest").agg(
        *named_columns(
            ids="collect_set(ids)",
            windows="collect_set(struct(start, start + length AS stop))",
        )
    )
    return merge_spans(
        aggregated_df.selectExpr(
            "salt",
            "digest",
            "sort_array(array_distinct(flatten(ids))) AS items",
            "sort_array(windows.start) AS starts",
            "sort_array(windows.stop) AS ends",
        )
    )
