"""DuckDB reference queries for the monitoring reports. Tests compare the streaming output against them."""

from creditloom.plans.exploration_sql import NUMERIC_COLUMNS, TEXT_COLUMNS, union

DAILY_MISSING_PROFILE = f"""
WITH events AS (SELECT DISTINCT ON (event_id) *, make_timestamp(epoch_us(received_at))::DATE AS day FROM loan_feed)
SELECT day AS arrival_day, column_name, count(*) AS n_events, count(*) FILTER (is_gap) AS n_missing,
    100 * n_missing / n_events AS missing_pct
FROM (
    {union("SELECT day, '@' AS column_name, @ IS NULL AS is_gap FROM events", TEXT_COLUMNS)}
    UNION ALL {union("SELECT day, '@', @ IS NULL OR isnan(@::DOUBLE) FROM events", NUMERIC_COLUMNS)}
) GROUP BY day, column_name
"""

DAILY_APPROVAL_RATES = """
SELECT make_timestamp(epoch_us(event_time))::DATE AS event_day, credit_history,
    count(DISTINCT event_id) AS n_decisions, count(DISTINCT event_id) FILTER (loan_status = 'Y') AS n_approved,
    100 * n_approved / n_decisions AS approval_pct
FROM loan_feed WHERE loan_status IS NOT NULL AND event_time IS NOT NULL AND isfinite(credit_history)
GROUP BY event_day, credit_history
"""
