"""Corpus jobs that run on a data directory with production settings.

The directory contains the Parquet tables ``documents`` (doc_id, text, source), ``labels`` (doc_id, quality),
``benchmark`` (item_id, text), ``embeddings`` (vec_id, embedding) and ``pages`` (page_id, url, html).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, lit, regexp_count

from creditloom.functions.sql import string_array, with_sql_columns
from creditloom.llm import vector_search, warc
from creditloom.llm.decontamination import find_contamination
from creditloom.llm.frames import utf8_bytes, content_digest, text_or_empty
from creditloom.llm.licences import scan_licences
from creditloom.llm.mixing import mix_sources, round_robin_weights
from creditloom.llm.quality import fit_quality_model
from creditloom.llm.repeats import remove_duplicate_substrings
from creditloom.llm.sharding import assign_shards
from creditloom.llm.simhash import group_near_duplicates
from creditloom.llm.spans import COVERED_LENGTH_SQL
from creditloom.sources.storage import new_temp_path
from creditloom.sources.tables import table_path

IS_HELD_OUT = "crc32(binary(string(doc_id))) % 4 = 2"
MIN_QUALITY = 0.7
# The licence report gives counts and word offsets for these notices; all others are only labelled.
BASE_NOTICES = ("cc by", "general public license", "all rights reserved")
EMBEDDING_SCALE = 64
QUERY_SPACING = 20
N_NEIGHBOURS = 20
MIN_REPEAT_BYTES = 200
SHINGLE_WORDS = 4
MAX_BIT_DISTANCE = 4
N_SHARDS = 8
SOURCE_WEIGHTS = (3, 1, 2)
MIX_SHARE = 1.5
MAX_EPOCHS = 2


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table from the data directory without enforcing a schema."""
    return spark.read.parquet(table_path(data_dir, table_name))


def with_quality_score(documents: DataFrame, labels_df: DataFrame) -> DataFrame:
    """Add a quality ``score`` from a model trained without the labels of the held-out 25% of ids."""
    return fit_quality_model(documents, labels_df.filter(f"NOT {IS_HELD_OUT}")).score(
        documents
    )


def word_count() -> Column:
    """Return the number of words in ``text``, split on ASCII whitespace."""
    return regexp_count(text_or_empty("text"), lit(r"[^\x20\x09-\x0D]+")).cast("long")


def with_mix_copies(documents: DataFrame, size: Column) -> DataFrame:
    """Add ``copies``, the number of times each row appears in the training mix."""
    return mix_sources(
        documents, size, round_robin_weights(SOURCE_WEIGHTS), MIX_SHARE, MAX_EPOCHS
    )


def stored_size_bytes() -> Column:
    """Return the size of ``text`` in a shard, in bytes, including one separator."""
    return length(utf8_bytes("text")).cast("long") + 1


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label at the MIN_QUALITY threshold, and held-out flag."""
    documents = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    scored_df = with_quality_score(
        documents, read_corpus_table(spark, data_dir, "labels")
    )
    return scored_df.selectExpr(
        "doc_id",
        f"{IS_HELD_OUT} AS held_out",
        "score",
        f"int(score >= {MIN_QUALITY}D) AS predicted",
    )


def licence_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licence labels, restriction score, and the count and offsets of BASE_NOTICES matches."""
    scanned_df = scan_licences(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    base_notices_sql = f"filter(notices, notice -> array_contains({string_array(BASE_NOTICES)}, notice.phrase))"
    return with_sql_columns(scanned_df, {"base": base_notices_sql}).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(base)) AS n_base",
        "array_min(base.word) AS first_word",
        "array_max(base.word) AS last_word",
        "array_join(sort_array(array_distinct(base.label)), ',') AS base_labels",
        "array_join(labels, ',') AS labels",
        "score",
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nearest neighbours by inner product of each embedding whose id is divisible by QUERY_SPACING."""
    quantised_col = vector_search.to_integer_vector(col("embedding"), EMBEDDING_SCALE)
    vectors_df = read_corpus_table(spark, data_dir, "embeddings").select(
        "vec_id", quantised_col.alias("vector")
    )
    approximation_files = vector_search.build_approximation_files(vectors_df)
    neighbours_df = vector_search.search(
        approximation_files,
        vectors_df.filter(col("vec_id") % QUERY_SPACING == 0),
        N_NEIGHBOURS,
    )
    return neighbours_df.selectExpr(
        "bigint(query_id) AS query_id", "rank", "bigint(id) AS vec_id", "score"
    )


def repeat_removal_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bytes removed from each document by substring deduplication, and a digest of the remaining text."""
    documents = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return with_sql_columns(
        remove_duplicate_substrings(documents, MIN_REPEAT_BYTES),
        {"n_removed": COVERED_LENGTH_SQL},
    ).selectExpr(
        "doc_id",
        "length(kept) + n_removed AS n_bytes",
        "n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag and its counts of matched benchmark items and overlapping words."""
    documents = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    flagged_df = find_contamination(
        documents, read_corpus_table(spark, data_dir, "benchmark")
    )
    return flagged_df.selectExpr(
        "doc_id",
        "contaminated",
        "size(items) AS n_items",
        f"{COVERED_LENGTH_SQL} AS n_overlap_words",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id in its connected component of near duplicates."""
    documents = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    grouped_df = group_near_duplicates(documents, SHINGLE_WORDS, MAX_BIT_DISTANCE)
    return grouped_df.selectExpr(
        "doc_id",
        "lpad(lower(hex(fingerprint)), 16, '0') AS fingerprint",
        "component_id",
    )


def shard_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot, balancing shards by bytes and co-locating identical texts."""
    sizes_df = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id",
        stored_size_bytes().alias("size"),
        crc32(utf8_bytes("text")).alias("text_crc32"),
        content_digest(col("text")).alias("text_digest"),
    )
    return assign_shards(
        sizes_df, N_SHARDS, col("size"), col("text_digest")
    ).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(null) AS grown_shard",
    )


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives, then read them back and return the record metadata."""
    archive_dir = output_dir or new_temp_path(spark, "warc")
    warc.write_archive(read_corpus_table(spark, data_dir, "pages"), archive_dir)
    return warc.read_archive(spark, archive_dir, with_payloads=False).selectExpr(
        "bigint(page_id) AS page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "bigint(refers_to) AS refers_to",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix, with its source's size and target."""
    sizes_df = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", "source", word_count().alias("size")
    )
    return with_mix_copies(sizes_df, col("size")).selectExpr(
        "doc_id", "size", "source_size", "target", "size * copies AS taken", "copies"
    )
