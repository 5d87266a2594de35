"""Sets of half-open spans, stored as two sorted arrays ``starts`` and ``ends``."""

from pyspark.sql import DataFrame

from creditloom.functions.sql import with_sql_columns

COVERED_LENGTH_SQL = (
    "aggregate(spans, 0L, (total, span) -> total + span.end - span.start)"
)
SPAN_STRUCTS_SQL = "coalesce(zip_with(starts, ends, (a, b) -> named_struct('start', bigint(a), 'end', bigint(b))), array())"


def merge_spans(df: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans. Each array must be sorted independently and have one entry per span.

    With both arrays sorted, there is a gap between spans exactly where ``starts[i] > ends[i - 1]``.
    """
    return with_sql_columns(
        df,
        {
            "starts": "filter(starts, (start, i) -> i = 0 OR start > ends[i - 1])",
            "ends": "filter(ends, (stop, i) -> i = size(ends) - 1 OR starts[i + 1] > stop)",
        },
    )
