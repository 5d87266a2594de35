"""DuckDB reference queries for the cleaning steps, written for clarity. Tests compare the Spark jobs against them."""

from creditloom.plans.exploration_sql import (
    CELLS_CTE,
    NUMERIC_COLUMNS,
    TEXT_COLUMNS,
    expand_template,
    union,
)

BINARY_COLUMNS = ("gender", "married", "education", "self_employed")

# REPLACE clause expressions that encode the binary predictors as 0/1, or null for unrecognised values.
BINARY_CODE_EXPRS = """
    CASE gender WHEN 'Male' THEN 1 WHEN 'Female' THEN 0 END AS gender,
    CASE married WHEN 'Yes' THEN 1 WHEN 'No' THEN 0 END AS married,
    CASE education WHEN 'Graduate' THEN 1 WHEN 'Not Graduate' THEN 0 END AS education,
    CASE self_employed WHEN 'Yes' THEN 1 WHEN 'No' THEN 0 END AS self_employed
"""

# SELECT list for the clean features. Expects imputed, encoded rows joined to ``fallbacks``.
CLEAN_COLUMN_EXPRS = f"""
    {expand_template("coalesce(@, fallback_@) AS @", BINARY_COLUMNS)}, {expand_template("@", NUMERIC_COLUMNS)},
    (property_area = 'Rural')::INT AS property_area_rural,
    (property_area = 'Semiurban')::INT AS property_area_semiurban,
    (property_area = 'Urban')::INT AS property_area_urban,
    {expand_template("(dependents = '@')::INT AS dependents_@", ("0", "1", "2"))}, (dependents = '3+')::INT AS dependents_3plus
"""

_FILLS_CTE = f"""{CELLS_CTE}, modes AS (
    SELECT dataset, column_name, first(v ORDER BY n DESC, v) FILTER (v IS NOT NULL) AS fill_text,
        coalesce(sum(n) FILTER (v IS NULL), 0)::BIGINT AS n_gaps
    FROM (SELECT dataset, column_name, v, count(*) AS n FROM texts WHERE column_name != 'loan_status' GROUP BY ALL)
    GROUP BY dataset, column_name
), fills AS (
    FROM modes UNION ALL BY NAME
    SELECT dataset, column_name, median(v) AS fill_number, count(*) - count(v) AS n_gaps
    FROM numbers WHERE column_name IN {NUMERIC_COLUMNS} GROUP BY ALL
), constants AS (
    SELECT dataset, {expand_template("max(fill_text) FILTER (column_name = '@') AS fill_@", TEXT_COLUMNS)},
        {expand_template("max(fill_number) FILTER (column_name = '@') AS fill_@", NUMERIC_COLUMNS)}
    FROM fills GROUP BY dataset
)"""

# CTE chain ending in ``clean``, the union of the clean train and test tables.
CLEANING_CTE = f"""{_FILLS_CTE}, filled AS (
    SELECT dataset, loan_id, label, {expand_template("coalesce(@, fill_@) AS @", TEXT_COLUMNS + NUMERIC_COLUMNS)}
    FROM inputs JOIN constants USING (dataset)
), coded AS (
    SELECT * REPLACE ({BINARY_CODE_EXPRS}) FROM filled
), fallbacks AS (
    SELECT dataset, {expand_template("(avg(@) > 0.5)::INT AS fallback_@", BINARY_COLUMNS)} FROM coded GROUP BY dataset
), clean AS (
    SELECT dataset, loan_id, label, {CLEAN_COLUMN_EXPRS}
    FROM coded JOIN fallbacks USING (dataset) WHERE dataset = 'test' OR label IS NOT NULL
)"""

_LEVELS_CTE = f"""{CELLS_CTE}, levels AS (
    SELECT column_name, v AS level, column_name || '_' || v AS indicator,
        count(*) FILTER (dataset = 'train') AS n_train, count(*) FILTER (dataset = 'test') AS n_test
    FROM texts WHERE column_name IN ('property_area', 'dependents') AND v IS NOT NULL GROUP BY ALL
), numbered AS (
    SELECT *, if(n_train > 0, row_number() OVER (ORDER BY n_train = 0, column_name DESC, level), NULL)::INT
        AS indicator_no
    FROM levels
)"""


def _build_imputation_query(columns: tuple[str, ...]) -> str:
    return f"""{_FILLS_CTE}
    SELECT dataset, loan_id, {expand_template("coalesce(inputs.@, fill_@) AS @", columns)},
        {expand_template("(inputs.@ IS NULL AND fill_@ IS NOT NULL)::INT", columns, " + ")} AS n_filled
    FROM inputs JOIN constants USING (dataset)
    """


FILL_VALUES = f"{_FILLS_CTE} SELECT dataset, column_name, fill_text, fill_number, n_gaps FROM fills"
IMPUTED_TEXTS = _build_imputation_query(TEXT_COLUMNS)
IMPUTED_NUMBERS = _build_imputation_query(NUMERIC_COLUMNS)
CLEAN_APPLICATIONS = f"{CLEANING_CTE} SELECT * FROM clean"

BINARY_CODES = f"""
WITH coded AS (SELECT * REPLACE ({BINARY_CODE_EXPRS}) FROM loan_train)
SELECT loan_id, {expand_template("coalesce(coded.@, (avg(coded.@) OVER () > 0.5)::INT) AS @", BINARY_COLUMNS)},
    CASE loan_status WHEN 'Y' THEN 1 WHEN 'N' THEN 0 END AS label,
    {expand_template("(coded.@ IS NULL)::INT", BINARY_COLUMNS, " + ")} AS n_unmatched
FROM coded
"""

ONE_HOT_FLAGS = f"""{_LEVELS_CTE}
SELECT dataset, loan_id, indicator_no, indicator, (v IS NOT DISTINCT FROM level)::INT AS flag
FROM texts JOIN numbered USING (column_name) WHERE n_train > 0
"""

COLUMN_ALIGNMENT = f"""{_LEVELS_CTE}
SELECT indicator, CASE WHEN n_train = 0 THEN 'dropped' WHEN n_test = 0 THEN 'added' ELSE 'kept' END AS outcome,
    indicator_no, n_train, n_test
FROM numbered
"""

MISSING_CELL_CHECK = f"""{CELLS_CTE}, gaps AS (
    SELECT dataset, loan_id, column_name, v IS NULL AS is_gap FROM texts WHERE column_name != 'loan_status'
    UNION ALL {union("SELECT dataset, loan_id, '@', @ IS NULL OR isnan(@::DOUBLE) FROM raw", NUMERIC_COLUMNS)}
    UNION ALL SELECT dataset, loan_id, 'loan_status', label IS NULL FROM inputs WHERE dataset = 'train'
), offending AS (
    SELECT dataset, string_agg(column_name || '=' || n, ',' ORDER BY place) AS offenders
    FROM (SELECT dataset, column_name, count(*) AS n FROM gaps WHERE is_gap GROUP BY ALL)
    JOIN (SELECT column_name, row_number() OVER () AS place FROM (DESCRIBE loan_train)) USING (column_name)
    GROUP BY dataset
)
SELECT dataset, count(DISTINCT loan_id) AS n_rows, count(*) FILTER (is_gap) AS n_missing,
    count(DISTINCT loan_id) FILTER (is_gap) AS n_incomplete_rows, coalesce(max(offenders), '') AS offenders,
    n_missing = 0 AS passed
FROM gaps LEFT JOIN offending USING (dataset) GROUP BY dataset
"""
