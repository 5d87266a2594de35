"""Reference DuckDB SQL for feature engineering, written for clarity. Tests compare the Spark jobs against it."""

from creditloom.loans import FEATURES
from creditloom.plans.cleaning_sql import (
    CLEAN_COLUMN_EXPRS,
    CLEANING_CTE,
    BINARY_CODE_EXPRS,
)
from creditloom.plans.exploration_sql import (
    CELLS_CTE,
    DERIVED_COLUMNS,
    NUMERIC_COLUMNS,
    TEXT_COLUMNS,
    expand_template,
    finite_or_null,
    union,
)

_LOG_COLUMNS = NUMERIC_COLUMNS[:3] + DERIVED_COLUMNS
_AFFORDABILITY_EXPRS = """
    applicant_income + coapplicant_income AS total_income, loan_amount / nullif(loan_amount_term, 0) AS emi,
    total_income - emi * 1000 AS balance_income
"""
_IS_DERIVABLE = expand_template("isfinite(@)", DERIVED_COLUMNS, " AND ")
_LOG_TRANSFORM_EXPRS = expand_template(
    "ln(1 + @ + (SELECT shift FROM shifts WHERE column_name = '@')) AS @", _LOG_COLUMNS
)

# CTEs ending in ``features``, the union of the train and test feature tables.
FEATURES_CTE = f"""{CLEANING_CTE}, derived AS (
    FROM (SELECT *, {_AFFORDABILITY_EXPRS} FROM clean) WHERE {_IS_DERIVABLE}
), shifts AS (
    SELECT column_name, min(v) FILTER (dataset = 'train') AS train_min, min(v) FILTER (dataset = 'test') AS test_min,
        greatest(0, 1 - min(v)) AS shift
    FROM ({union("SELECT dataset, '@' AS column_name, @ AS v FROM derived", _LOG_COLUMNS)}) GROUP BY column_name
), features AS (
    SELECT * REPLACE ({_LOG_TRANSFORM_EXPRS}) FROM derived
)"""

# CTEs ending in ``folded``, which assigns each row of ``labelled`` to an unshuffled stratified fold.
ORDERED_FOLDS_CTE = """
, dealt AS (
    SELECT label, (row_number() OVER (ORDER BY label) - 1) % 5 AS fold FROM labelled
), folded AS (
    SELECT * EXCLUDE (place, fold), fold::INT AS fold
    FROM (SELECT *, row_number() OVER (PARTITION BY label ORDER BY loan_id) AS place FROM labelled)
    JOIN (SELECT *, row_number() OVER (PARTITION BY label ORDER BY fold) AS place FROM dealt) USING (label, place)
)"""

DERIVED_FEATURES = f"{CELLS_CTE} SELECT loan_id, loan_status, {expand_template('@', DERIVED_COLUMNS)} FROM measured WHERE dataset = 'train'"
LOG_SHIFTS = f"{FEATURES_CTE} SELECT * FROM shifts"
FEATURE_TABLES = f"{FEATURES_CTE} SELECT * FROM features"

FEATURE_ARRAYS = f"""{FEATURES_CTE}
SELECT label, [{expand_template("@::DOUBLE", FEATURES)}] AS features FROM features WHERE dataset = 'train'
"""

FINITE_CELL_CHECK = f"""{CELLS_CTE}, ieee AS (
    SELECT *, applicant_income + coapplicant_income AS total_income, loan_amount / loan_amount_term AS emi,
        total_income - emi * 1000 AS balance_income
    FROM (SELECT dataset, {expand_template("coalesce(@::DOUBLE, 'NaN') AS @", NUMERIC_COLUMNS)} FROM raw)
), counted AS (
    SELECT dataset, {expand_template("isnan(@)::INT", NUMERIC_COLUMNS + DERIVED_COLUMNS, " + ")} AS missing,
        {expand_template("isinf(@)::INT", NUMERIC_COLUMNS + DERIVED_COLUMNS, " + ")} AS infinite
    FROM ieee
)
SELECT dataset, count(*) AS n_rows, sum(missing)::BIGINT AS n_missing, sum(infinite)::BIGINT AS n_infinite,
    count(*) FILTER (missing + infinite > 0) AS n_bad_rows, n_missing + n_infinite = 0 AS passed
FROM counted GROUP BY dataset
"""

SCALED_FEATURES = f"""{FEATURES_CTE}, learned AS (
    SELECT {expand_template("avg(@) AS mean_@, if(min(@) = max(@), 1, stddev_pop(@)) AS deviation_@", FEATURES)}
    FROM features WHERE dataset = 'train'
)
SELECT dataset, loan_id, label,
    {expand_template("(@ - (SELECT mean_@ FROM learned)) / (SELECT deviation_@ FROM learned) AS @", FEATURES)}
FROM features
"""

FOLD_SCALING_CONSTANTS = f"""{FEATURES_CTE}, labelled AS (FROM features WHERE dataset = 'train') {ORDERED_FOLDS_CTE}
SELECT held_out::INT AS fold, feature, count(*) AS n_rows, avg(v) AS center,
    if(min(v) = max(v), 1, stddev_pop(v)) AS scale
FROM ({union("SELECT fold, '@' AS feature, @::DOUBLE AS v, unnest(range(5)) AS held_out FROM folded", FEATURES)}) cells
WHERE cells.fold != held_out GROUP BY held_out, feature
"""

NEW_APPLICATION_FEATURES = f"""{FEATURES_CTE}, filled_events AS (
    SELECT dataset, event_id, loan_id, {expand_template("coalesce(@, fill_@) AS @", TEXT_COLUMNS)},
        {expand_template(f"coalesce({finite_or_null('@')}, fill_@) AS @", NUMERIC_COLUMNS)}
    FROM (SELECT DISTINCT ON (event_id) *, 'train' AS dataset FROM loan_feed) JOIN constants USING (dataset)
), clean_events AS (
    SELECT event_id, loan_id, {CLEAN_COLUMN_EXPRS}, {_AFFORDABILITY_EXPRS}
    FROM (SELECT * REPLACE ({BINARY_CODE_EXPRS}) FROM filled_events) JOIN fallbacks USING (dataset)
)
SELECT * REPLACE ({_LOG_TRANSFORM_EXPRS}) FROM clean_events
WHERE loan_id IS NOT NULL AND {_IS_DERIVABLE}
    AND {expand_template("1 + @ + (SELECT shift FROM shifts WHERE column_name = '@') > 0", _LOG_COLUMNS, " AND ")}
"""
