"""Pipeline from raw documents to training shards: filter by quality, deduplicate, decontaminate, mix and shard.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. All stages but the last
preserve the input columns, whatever their names, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from creditloom.llm import queries
from creditloom.llm.decontamination import find_contamination
from creditloom.llm.frames import select_with_passthrough, restore
from creditloom.llm.mixing import repeat_rows
from creditloom.llm.sharding import assign_shards
from creditloom.llm.simhash import drop_near_duplicates
from creditloom.sources.storage import scratch_tables, materialise


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier, including those with null or blank text."""
    scored_df = queries.with_quality_score(
        _select_input_columns(docs), queries.read_corpus_table(spark, sf_dir, "labels")
    )
    return restore(scored_df.filter(col("score") >= queries.MIN_QUALITY), docs)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest ID in each near-duplicate group. Identical rows are also deduplicated."""
    return drop_near_duplicates(docs, queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage. Documents with null or empty text are kept."""
    flagged_df = find_contamination(
        _select_input_columns(docs),
        queries.read_corpus_table(spark, sf_dir, "benchmark"),
    )
    return restore(flagged_df.filter("NOT contaminated"), docs)


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Resample to the target source weights, returning each row 0, 1 or 2 times. Null counts as a separate source."""
    return restore(
        repeat_rows(
            queries.with_mix_copies(_select_input_columns(docs), queries.word_count())
        ),
        docs,
    )


def deal_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add or replace the ``shard`` and ``slot`` columns. Identical texts, including nulls, go to the same shard."""
    return assign_shards(
        docs, queries.N_SHARDS, queries.stored_size_bytes(), col("text")
    )


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("benchmark_decontamination", drop_contaminated),
    ("source_mixing", mix_to_target_weights),
    ("sharding", deal_into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materialising intermediate results as Parquet."""
    docs = queries.read_corpus_table(spark, sf_dir, "documents")
    *upstream_stages, (_, final_stage) = STAGES
    with scratch_tables(spark) as store:
        for _, stage in upstream_stages:
            docs = store(stage(spark, docs, sf_dir))
        return materialise(final_stage(spark, docs, sf_dir))


def _select_input_columns(docs: DataFrame) -> DataFrame:
    """Select the operator input columns, aliasing the originals so that added columns cannot overwrite them."""
    return select_with_passthrough(
        docs,
        **{
            name: col(name)
            for name in ("doc_id", "text", "source")
            if name in docs.columns
        }
    )
