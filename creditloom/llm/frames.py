"""DataFrame helpers shared by the corpus operators: column passthrough and salted joins on skewed keys."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    sha2,
    substring,
    unhex,
    xxhash64,
)

from creditloom.functions.sql import quote

DIGEST_BYTES = 16
ROWS_PER_SALT_BUCKET = 64
MAX_SALT_BUCKETS = 4096
MAX_SALTED_KEYS = 10_000
GROUP_MIN_SALT_BUCKETS = 512


def column(name: str) -> Column:
    """Return the column with exactly this name, even if the name contains dots."""
    return col(quote(name))


def text_or_empty(name: str) -> Column:
    """Cast a column to string, replacing null with the empty string."""
    return coalesce(column(name).cast("string"), lit(""))


def utf8_bytes(name: str) -> Column:
    """Return the UTF-8 bytes of a text column, treating null as empty."""
    return text_or_empty(name).cast("binary")


def content_digest(content: Column) -> Column:
    """Return the content's SHA-256 digest truncated to 128 bits, for use as a join or grouping key."""
    return unhex(substring(sha2(content, 256), 1, 2 * DIGEST_BYTES))


def select_with_passthrough(df: DataFrame, **working_columns: Column) -> DataFrame:
    """Select the working columns along with the original columns, which get positional aliases to avoid collisions."""
    passthrough_columns = [
        column(name).alias(f"carried_{index}") for index, name in enumerate(df.columns)
    ]
    return df.select(
        *passthrough_columns,
        *(expr.alias(name) for name, expr in working_columns.items()),
    )


def restore(df: DataFrame, original_df: DataFrame, *result_columns: str) -> DataFrame:
    """Undo ``select_with_passthrough`` and append the result columns, replacing original columns of the same name."""
    original_columns = [
        col(f"carried_{index}").alias(name)
        for index, name in enumerate(original_df.columns)
        if name.lower() not in result_columns
    ]
    return df.select(*original_columns, *result_columns)


def salted_group_join(
    df: DataFrame, groups_df: DataFrame, key: str, salt: Column, how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a materialised table with one row per key, whose ``n_rows`` is that key's row count in ``df``.

    Up to MAX_SALTED_KEYS of the hottest keys are broadcast and salted using the integer column ``salt``. Any
    key beyond that limit accounts for less than 1 / MAX_SALTED_KEYS of the rows and is joined without salting.
    """
    hot_key_buckets = least(
        ceil(col("n_rows") / ROWS_PER_SALT_BUCKET), lit(MAX_SALT_BUCKETS)
    )
    hot_keys_df = (
        groups_df.filter(col("n_rows") > ROWS_PER_SALT_BUCKET)
        .orderBy(desc("n_rows"), key)
        .limit(MAX_SALTED_KEYS)
    )
    hot_keys_df = broadcast(hot_keys_df.select(key, hot_key_buckets.alias("lanes")))
    n_buckets = coalesce("lanes", lit(1))
    salted_df = df.join(hot_keys_df, key, "left").withColumn(
        "lane", pmod(salt, n_buckets)
    )
    replicated_df = groups_df.join(hot_keys_df, key, "left").withColumn(
        "lane", explode(sequence(lit(0), n_buckets - 1))
    )
    return (
        salted_df.drop("lanes")
        .join(replicated_df.drop("lanes"), [key, "lane"], how)
        .drop("lane")
    )


def with_group_minimum(
    df: DataFrame, key: str, value_column: str, output_column: str
) -> DataFrame:
    """Add the minimum of ``value_column`` per non-null key, salting to avoid sending a whole group to one task."""
    salted_df = df.withColumn(
        "lane", pmod(xxhash64(value_column), lit(GROUP_MIN_SALT_BUCKETS))
    )
    bucket_min_df = salted_df.groupBy(key, "lane").agg(
        F.min(value_column).alias(output_column)
    )
    group_min_df = bucket_min_df.withColumn(
        output_column, F.min(output_column).over(Window.partitionBy(key))
    )
    return salted_df.join(group_min_df, [key, "lane"]).drop("lane")
