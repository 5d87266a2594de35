"""Readers for the lender's Parquet tables, each stored as ``<data_dir>/<name>.parquet`` (a file or a directory).

The ingestion job instead outputs its tables in a single write, as the partitions ``<data_dir>/ingested/table=<name>``.
"""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StringType, StructField, StructType

from creditloom.loans import (
    APPLICATION_SCHEMA,
    EVENT_SCHEMA,
    SCORE_LOG_SCHEMA,
    STATUS,
    TEST,
    TRAIN,
)
from creditloom.sources.storage import exists

DATASET_TABLES = {TRAIN: "loan_train", TEST: "loan_test"}
TABLE_SCHEMAS = {
    "loan_train": APPLICATION_SCHEMA,
    "loan_test": APPLICATION_SCHEMA[:-1],
    "loan_feed": EVENT_SCHEMA,
    "loan_csv_lines": "file_name string, line_no long, dataset string, line_text string",
    "broker_csv_lines": "file_id long, line_no long, dataset string, line_text string",
    "model_scores": SCORE_LOG_SCHEMA,
    "model_runs": "run_id long, study_id long, model_name string, run_kind string, strategy string, candidate int",
}
INGESTED_TABLE = "ingested"
REJECTED_LINES_TABLE = "rejected_lines"
INGESTED_SCHEMA = StructType(
    [
        *(
            StructField(name, StringType())
            for name in ("file_name", "dataset", "position", "line_text", "reason")
        ),
        *APPLICATION_SCHEMA.fields,
        StructField("table", StringType()),
    ]
)
FILES_PER_BATCH = 1_000


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in the data directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from the data directory with its declared schema."""
    if name in DATASET_TABLES.values() and exists(
        spark, f"{data_dir}/{INGESTED_TABLE}"
    ):
        return (
            read_ingested(spark, data_dir)
            .where(f"table = '{name}'")
            .select(TABLE_SCHEMAS[name].names)
        )
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_ingested(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all lines the ingestion job accepted or rejected, with their destination in the ``table`` column."""
    return spark.read.schema(INGESTED_SCHEMA).parquet(f"{data_dir}/{INGESTED_TABLE}")


def read_decided_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw labelled applications (the training set)."""
    return read_table(spark, data_dir, DATASET_TABLES[TRAIN])


def read_applications(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read the raw train and test applications, keyed by dataset."""
    return {
        dataset: read_table(spark, data_dir, name)
        for dataset, name in DATASET_TABLES.items()
    }


def read_typed_applications(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Like ``read_applications``, but keep the files' data types and the identifier columns added by ingestion."""
    if not exists(spark, f"{data_dir}/{INGESTED_TABLE}"):
        return {
            dataset: spark.read.parquet(table_path(data_dir, name))
            for dataset, name in DATASET_TABLES.items()
        }
    train_df, test_df = (
        read_ingested(spark, data_dir)
        .where(f"table = '{name}'")
        .drop("dataset", "line_text", "reason", "table")
        for name in DATASET_TABLES.values()
    )
    return {TRAIN: train_df, TEST: test_df.drop(STATUS)}


def stream_parquet(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Read the Parquet files under ``path`` as a stream with an explicit schema."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(path)
    )


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from the data directory as a stream. The glob allows the table to be a single file."""
    return stream_parquet(
        spark, table_path(data_dir, f"{{{name}}}"), TABLE_SCHEMAS[name]
    )


def create_local_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a local relation of known size from a small number of rows, such as fitted parameters."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
