"""DuckDB reference query for validating the full feed. Tests compare the streaming output against it."""

from creditloom.plans.exploration_sql import (
    NUMERIC_COLUMNS,
    TEXT_COLUMNS,
    expand_template,
)

EVENT_VALIDATION_RESULTS = f"""
SELECT DISTINCT event_id, loan_id,
    CASE WHEN loan_id IS NULL THEN 'missing_id' WHEN loan_status NOT IN ('Y', 'N') THEN 'bad_label'
        WHEN {expand_template("isinf(@::DOUBLE)", NUMERIC_COLUMNS, " OR ")} THEN 'infinite_value'
        WHEN loan_amount_term = 0 THEN 'zero_term' ELSE 'ok' END AS verdict,
    {expand_template("(@ IS NULL)::INT", TEXT_COLUMNS, " + ")} + {expand_template("(@ IS NULL OR isnan(@::DOUBLE))::INT", NUMERIC_COLUMNS, " + ")}
        AS n_missing
FROM loan_feed
"""
