"""Helpers for the intermediate CSV tables passed between pipeline stages."""

from pyspark.sql import DataFrame, SparkSession

from creditloom.functions.sql import quote
from creditloom.loans import BINARY_CODES, FEATURES, INDICATORS, KEY
from creditloom.sources.csv_tables import read_csv_header, read_csv
from creditloom.sources.storage import MissingInputError, exists

# Ingested applications may have duplicate ids, so they also carry their source file and position within it.
ID_COLUMNS = ("file_name", "position", KEY)

_COLUMN_TYPES = dict.fromkeys(FEATURES, "double") | dict.fromkeys(
    ["label", *BINARY_CODES, *INDICATORS], "int"
)


def get_id_columns(df: DataFrame) -> list[str]:
    """Return the identifier columns in ``df``. They are passed through every stage and never used as features."""
    return [name for name in ID_COLUMNS if name in df.columns]


def get_row_key(df: DataFrame) -> str:
    """Return the name of the column that uniquely identifies each row."""
    return "position" if "position" in df.columns else KEY


def require_completed_table(
    spark: SparkSession, stage_dir: str, table_name: str, stage: str
) -> str:
    """Return the table's path, or raise an error naming the upstream stage if its ``_SUCCESS`` marker is missing."""
    if not exists(spark, f"{stage_dir}/{table_name}/_SUCCESS"):
        raise MissingInputError(f"The table '{table_name}'", stage_dir, stage)
    return f"{stage_dir}/{table_name}"


def read_stage_table(
    spark: SparkSession, stage_dir: str, dataset: str, stage: str
) -> DataFrame:
    """Read a dataset's clean or feature table, with an explicit schema for the columns in its CSV header."""
    path = require_completed_table(spark, stage_dir, dataset, stage)
    schema = ", ".join(
        f"{quote(name)} {_COLUMN_TYPES.get(name, 'string')}"
        for name in read_csv_header(spark, path)
    )
    df = read_csv(spark, path, schema)
    return df.fillna("", get_id_columns(df))
