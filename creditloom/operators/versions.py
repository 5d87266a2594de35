"""Deduplication of versioned records, keeping the latest version per key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from creditloom.functions.sql import named_columns, quote


def get_latest_records(
    df: DataFrame, key: str, order_cols: Sequence[str], **agg_exprs: str
) -> DataFrame:
    """Return the latest record for each key by ``order_cols``, treating nulls as oldest.

    Keyword arguments define columns to aggregate over all of a key's versions instead. Unlike a
    window, the aggregation combines the versions of a frequently updated key on the map side.
    """
    value_cols = [
        quote(name) for name in df.columns if name != key and name not in agg_exprs
    ]
    latest_expr = (
        f"max_by(struct({', '.join(value_cols)}), struct({', '.join(order_cols)}))"
    )
    latest_df = df.groupBy(key).agg(*named_columns(latest=latest_expr, **agg_exprs))
    return latest_df.select(key, "latest.*", *agg_exprs)
