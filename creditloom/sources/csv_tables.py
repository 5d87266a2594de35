"""Read and write tables and reports as directories of UTF-8 CSV files with a header."""

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from creditloom.functions.sql import quote, with_sql_columns
from creditloom.session import run_concurrently, switched_on
from creditloom.sources.storage import write_table

# Escape quotes by doubling them, treat backslashes as literals and preserve whitespace. With the default
# options, the parser would normalise line breaks inside a field and drop NUL characters next to quotes.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Multiline CSV files are not splittable (one task reads each file), so cap their size.
ROWS_PER_FILE = 1_000_000


def write_csv(df: DataFrame, path: str) -> None:
    """Write CSV files in parallel, replacing existing output. Nulls, NaNs and empty strings become empty fields."""
    float_columns = [
        name for name, data_type in df.dtypes if data_type in ("double", "float")
    ]
    cleaned_df = with_sql_columns(
        df, {name: f"nanvl({quote(name)}, null)" for name in float_columns}
    )
    write_table(
        cleaned_df,
        path,
        "csv",
        **CSV_OPTIONS,
        emptyValue="",
        maxRecordsPerFile=ROWS_PER_FILE,
    )


def write_csv_tables(
    spark: SparkSession,
    output_dir: str,
    tables: Mapping[str, DataFrame | Callable[[], DataFrame]],
) -> None:
    """Write tables concurrently to ``<output_dir>/<name>``. Each is a DataFrame or a callable that returns one."""

    def write(name: str) -> None:
        table = tables[name]
        write_csv(
            table if isinstance(table, DataFrame) else table(), f"{output_dir}/{name}"
        )

    run_concurrently(spark, *(partial(write, name) for name in tables))


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read the output of ``write_csv``, failing if a header does not match the schema."""
    reader = spark.read.schema(schema).options(**CSV_OPTIONS)
    return reader.csv(path, multiLine=True, enforceSchema=False, mode="FAILFAST")


def write_csv_with_header(df: DataFrame, path: str, header: Sequence[str]) -> None:
    """Write a DataFrame as CSV with a custom header. Names that differ only in case are allowed."""
    with switched_on(df.sparkSession, "spark.sql.caseSensitive"):
        write_csv(df.toDF(*header), path)


def read_csv_by_position(
    spark: SparkSession, path: str, column_defs: Sequence[str]
) -> DataFrame:
    """Read ``write_csv_with_header`` output by position into the given DDL columns, ignoring the header."""
    reader = spark.read.schema(", ".join(column_defs)).options(**CSV_OPTIONS)
    return reader.csv(
        path, multiLine=True, mode="FAILFAST", maxColumns=len(column_defs) + 1
    )


def read_csv_header(spark: SparkSession, path: str) -> list[str]:
    """Return the column names from the header of a CSV directory."""
    return spark.read.options(**CSV_OPTIONS).csv(path).columns
