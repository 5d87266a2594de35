"""Near-duplicate detection by SimHash (Charikar, 2002), with deletion-variant signatures as join keys.

If two fingerprints within Hamming distance d are split into d // 2 + 1 segments, some segment differs by at
most one bit. Masking that bit makes the two segments equal, so it is enough to join fingerprints on their
64 single-wildcard segment variants and verify the distance of each candidate pair.
"""

from collections.abc import Iterator
from functools import partial
from itertools import islice, pairwise, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, expr, struct, to_json, xxhash64

from creditloom.functions.sql import named_columns, with_sql_columns
from creditloom.llm.batches import map_text_bytes, rebatch_by_key
from creditloom.llm.components import EDGE_SCHEMA, UnionFind, connected_components
from creditloom.llm.frames import (
    utf8_bytes,
    select_with_passthrough,
    column,
    content_digest,
    salted_group_join,
    restore,
    with_group_minimum,
)
from creditloom.session import ensure_parallelism
from creditloom.sources.storage import Materialiser, scratch_tables, materialise

FINGERPRINT_BITS = 64
HASH_SEED = 42
SHINGLES_PER_BATCH = 1 << 15
ROWS_PER_BATCH = 1 << 14
BLOCK_SIZE = 2048

_BLOCK_PAIRS_SQL = """transform(array_remove(sequence(0L, n_blocks - 1), block),
    other -> xxhash64(signature, least(block, other), greatest(block, other)))"""


def fingerprint(content: bytes, shingle_words: int) -> int:
    """Return the signed 64-bit SimHash of a text: a bit is set if it is set in over half of the shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and only A-Z are lowercased. A text with fewer than ``shingle_words``
    words forms a single shingle.
    """
    words = content.lower().split()
    shingle_size = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(shingle_size)))
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8"
    )
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    for start in range(0, len(hashes), SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, FINGERPRINT_BITS).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view("<i8")[0])


def group_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    id_column: str = "doc_id",
    text_column: str = "text",
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Add ``fingerprint`` (a long) and ``component_id``, the minimum ID in the row's connected component.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``. Null and blank texts have
    fingerprint zero and are matched like any other. Duplicate rows share a component. ``component_id`` is null
    only if every ID in the component is null. ``block_size`` limits per-task work and does not affect the result.
    """
    with scratch_tables(documents.sparkSession) as checkpoint:
        texts = _assign_components(
            documents,
            shingle_words,
            max_distance,
            id_column,
            text_column,
            block_size,
            checkpoint,
        )
        components = materialise(
            texts.selectExpr(
                "digest", "fingerprint", "component_id", "n_copies AS n_rows"
            )
        )
    df = select_with_passthrough(
        documents, id=column(id_column), digest=content_digest(utf8_bytes(text_column))
    )
    return restore(
        salted_group_join(df, components, "digest", xxhash64("id")),
        documents,
        "fingerprint",
        "component_id",
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep the row with the minimum ID, unchanged, from each component of ``group_near_duplicates``.

    Ties between equal or all-null IDs are broken by the text digest and then by a hash of the other columns,
    so the result never depends on row order. The keys to keep are selected using only IDs and digests; the
    texts themselves are shuffled once.
    """
    with scratch_tables(documents.sparkSession) as checkpoint:
        texts = _assign_components(
            documents,
            shingle_words,
            max_distance,
            id_column,
            text_column,
            BLOCK_SIZE,
            checkpoint,
        )
        min_id_texts = checkpoint(
            texts.filter("first_id <=> component_id").selectExpr(
                "root", "first_id AS id", "digest"
            )
        )
        representatives = with_group_minimum(
            min_id_texts, "root", "digest", "first_digest"
        ).filter("digest = first_digest")
        keys_to_keep = materialise(
            representatives.select(struct("id", "digest").alias("identity"))
        )

    # Use a struct as the join key: unlike plain columns, structs match even when their fields are null.
    join_key = struct(
        column(id_column).alias("id"),
        content_digest(utf8_bytes(text_column)).alias("digest"),
    )
    other_columns = struct(
        *(column(name) for name in documents.columns if name != text_column)
    )
    df = select_with_passthrough(
        documents, identity=join_key, others=xxhash64(to_json(other_columns))
    )
    row_number = F.row_number().over(Window.partitionBy("identity").orderBy("others"))
    deduplicated_df = df.withColumn("place", row_number).filter("place = 1")
    return restore(
        deduplicated_df.join(keys_to_keep.hint("merge"), "identity"), documents
    )


def _assign_components(
    documents: DataFrame,
    shingle_words: int,
    max_distance: int,
    id_column: str,
    text_column: str,
    block_size: int,
    checkpoint: Materialiser,
) -> DataFrame:
    """Return one row per distinct text: digest, fingerprint, first_id, n_copies, root and component_id."""
    if shingle_words < 1 or not 0 <= max_distance <= FINGERPRINT_BITS:
        raise ValueError(
            f"shingle_words must be positive and max_distance from 0 to {FINGERPRINT_BITS}"
        )
    content = utf8_bytes(text_column)
    hashed_df = documents.select(
        column(id_column).alias("id"),
        content_digest(content).alias("digest"),
        map_text_bytes(
            partial(fingerprint, shingle_words=shingle_words), "long", content
        ).alias("fingerprint"),
    )
    texts = checkpoint(
        hashed_df.groupBy("digest", "fingerprint").agg(
            *named_columns(first_id="min(id)", n_copies="count(*)")
        )
    )
    fingerprints = checkpoint(
        texts.groupBy("fingerprint").agg(
            *named_columns(first_id="min(first_id)", n_rows="count(*)")
        )
    )
    edges = build_similarity_edges(
        fingerprints.select("fingerprint"), max_distance, block_size, checkpoint
    )
    roots = connected_components(edges, checkpoint).withColumnRenamed(
        "node", "fingerprint"
    )
    with_roots_df = with_sql_columns(
        fingerprints.join(roots, "fingerprint", "left"),
        {"root": "coalesce(parent, fingerprint)"},
    )
    components = checkpoint(
        with_group_minimum(with_roots_df, "root", "first_id", "component_id").drop(
            "first_id"
        )
    )
    return salted_group_join(texts, components, "fingerprint", xxhash64("digest"))


def build_similarity_edges(
    fingerprints: DataFrame,
    max_distance: int,
    block_size: int,
    checkpoint: Materialiser,
) -> DataFrame:
    """Return edges (node, parent) between distinct fingerprints, with the same connectivity as all pairs within ``max_distance``.

    This is a sort-merge self-join on signatures. Verified matches are added directly to a spanning forest, so
    a large cluster of near-duplicates yields about one edge per member.

    A signature is skewed if more than two blocks of fingerprints share it. It is first extended with each of
    ``max_distance + 1`` disjoint bit sets; matching fingerprints must agree on at least one of them. Signatures that
    are still skewed are then salted, with one bucket per pair of blocks. Neither step loses a match.
    """
    variants = ensure_parallelism(fingerprints, "fingerprint").withColumn(
        "signature", explode(signatures(max_distance))
    )
    for refinement_sql in (_extended_signatures_sql(max_distance), _BLOCK_PAIRS_SQL):
        bucket_sizes = variants.groupBy("signature").agg(
            *named_columns(n_rows="count(*)", n_blocks=f"ceil(count(*) / {block_size})")
        )
        skewed_signatures = checkpoint(bucket_sizes.filter("n_blocks > 2"))
        if skewed_signatures.isEmpty():
            break
        flagged_df = salted_group_join(
            variants, skewed_signatures, "signature", xxhash64("fingerprint"), "left"
        )
        variants = with_sql_columns(
            flagged_df, {"block": "pmod(xxhash64(fingerprint), n_blocks)"}
        ).selectExpr(
            "fingerprint",
            f"explode(if(n_blocks IS NULL, array(signature), {refinement_sql})) AS signature",
        )

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "signature", ROWS_PER_BATCH):
            yield _verify_matches(
                batch["signature"].to_numpy(),
                batch["fingerprint"].to_numpy(),
                max_distance,
            )

    return (
        variants.repartition("signature")
        .sortWithinPartitions("signature")
        .mapInArrow(find_edges, EDGE_SCHEMA)
    )


def signatures(max_distance: int) -> Column:
    """Return one signature per bit of ``fingerprint``: a hash of the bit's index and the other bits in its segment."""
    n_segments = max_distance // 2 + 1
    variants = []
    for low, high in pairwise(
        FINGERPRINT_BITS * segment // n_segments for segment in range(n_segments + 1)
    ):
        for wildcard in range(low, high):
            variants.append(
                f"xxhash64({wildcard}, {_masked_fingerprint_sql((1 << high) - (1 << low) - (1 << wildcard))})"
            )
    return expr(f"array({', '.join(variants)})")


def _extended_signatures_sql(max_distance: int) -> str:
    masks = [
        sum(1 << bit for bit in range(offset, FINGERPRINT_BITS, max_distance + 1))
        for offset in range(max_distance + 1)
    ]
    return f"array({', '.join(f'xxhash64(signature, {i}, {_masked_fingerprint_sql(mask)})' for i, mask in enumerate(masks))})"


def _masked_fingerprint_sql(mask: int) -> str:
    return f"fingerprint & {np.uint64(mask).astype(np.int64)}L"


def _verify_matches(
    buckets: np.ndarray, fingerprints: np.ndarray, max_distance: int
) -> pa.RecordBatch:
    """Compare all pairs in each bucket, vectorised across buckets, and connect those within ``max_distance``."""
    union_find = UnionFind(fingerprints)
    bits = fingerprints.view(np.uint64)
    left = np.arange(len(buckets))
    for offset in range(1, len(buckets)):
        left = left[: np.searchsorted(left, len(buckets) - offset)]
        left = left[buckets[left] == buckets[left + offset]]
        if not len(left):
            break
        matches = left[
            np.bitwise_count(bits[left] ^ bits[left + offset]) <= max_distance
        ]
        union_find.link(matches, matches + offset)
    return union_find.links()
