"""Reference DuckDB SQL for CSV ingestion, written for clarity. Tests compare the Spark jobs against it."""

from creditloom.functions.csv_text import MISSING_TOKENS
from creditloom.plans.exploration_sql import (
    NUMERIC_COLUMNS,
    TEXT_COLUMNS,
    expand_template,
)

DECIMAL_PATTERN = r"'-?[0-9]{1,18}(\.[0-9]+)?'"

# The ``split`` CTE parses each line into ``fields``, which is null if the line's quoting is malformed.
SPLIT_LINES_CTE = """
WITH split AS (
    SELECT *, CASE WHEN regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),)+') THEN [
        if(field[1] = '"', replace(field[2:-2], '""', '"'), field)
        FOR field IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
    ] END AS fields
    FROM loan_csv_lines
)"""

INFERRED_COLUMN_TYPES = f"""{SPLIT_LINES_CTE}, cells AS (
    SELECT file_name, line_no, len(fields) AS width, generate_subscripts(fields, 1)::INT AS column_no,
        unnest(fields) AS field
    FROM split WHERE line_text != ''
)
SELECT file_name, column_no, header.field AS column_name,
    CASE WHEN count(body.field) = 0 THEN 'string'
        WHEN bool_or(body.field NOT IN {MISSING_TOKENS} AND NOT regexp_full_match(body.field, {DECIMAL_PATTERN}))
        THEN 'string'
        WHEN bool_or(body.field IN {MISSING_TOKENS} OR contains(body.field, '.')) THEN 'double'
        ELSE 'bigint' END AS inferred_type,
    count(body.field) AS n_records, count(*) FILTER (body.field IN {MISSING_TOKENS}) AS n_missing
FROM (FROM cells WHERE line_no = 1) header
LEFT JOIN (FROM cells WHERE line_no != 1) body USING (file_name, width, column_no)
GROUP BY file_name, column_no, header.field
"""

CSV_ROUND_TRIP = f"""
SELECT * REPLACE (
    {expand_template("nullif(@, '') AS @", ("loan_id", *TEXT_COLUMNS, "loan_status"))}, {expand_template("if(isnan(@), NULL, @) AS @", NUMERIC_COLUMNS[1:])}
) FROM loan_train
"""
