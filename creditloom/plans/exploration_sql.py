"""DuckDB reference queries for the profiling reports, written for clarity. Tests compare the Spark jobs against them."""

TEXT_COLUMNS = (
    "gender",
    "married",
    "dependents",
    "education",
    "self_employed",
    "property_area",
)
NUMERIC_COLUMNS = (
    "applicant_income",
    "coapplicant_income",
    "loan_amount",
    "loan_amount_term",
    "credit_history",
)
DERIVED_COLUMNS = ("total_income", "emi", "balance_income")


def expand_template(
    template: str, names: tuple[str, ...], separator: str = ", "
) -> str:
    """Render the template once per name, substituting the name for every ``@``, and join the results."""
    return separator.join(template.replace("@", name) for name in names)


def union(template: str, names: tuple[str, ...]) -> str:
    """Render a SELECT template once per name and combine the queries with UNION ALL."""
    return expand_template(template, names, " UNION ALL ")


def finite_or_null(expr: str) -> str:
    """Return SQL that casts the expression to DOUBLE and replaces non-finite values with null."""
    return f"CASE WHEN isfinite(({expr})::DOUBLE) THEN ({expr})::DOUBLE END"


# Shared CTEs: ``raw`` unions the train and test tables; ``numbers`` and ``texts`` unpivot them to long format.
CELLS_CTE = f"""
WITH raw AS (
    SELECT 'train' AS dataset, * FROM loan_train UNION ALL BY NAME SELECT 'test' AS dataset, * FROM loan_test
), inputs AS (
    SELECT * REPLACE ({expand_template(finite_or_null("@") + " AS @", NUMERIC_COLUMNS)}),
        CASE loan_status WHEN 'Y' THEN 1 WHEN 'N' THEN 0 END AS label
    FROM raw
), measured AS (
    SELECT *, {finite_or_null("applicant_income + coapplicant_income")} AS total_income,
        {finite_or_null("loan_amount / nullif(loan_amount_term, 0)")} AS emi,
        {finite_or_null("total_income - emi * 1000")} AS balance_income
    FROM inputs
), numbers AS (
    {union("SELECT dataset, loan_id, loan_status, label, '@' AS column_name, @ AS v FROM measured", NUMERIC_COLUMNS + DERIVED_COLUMNS)}
), texts AS (
    {union("SELECT dataset, loan_id, loan_status, '@' AS column_name, @ AS v FROM raw", (*TEXT_COLUMNS, "loan_status"))}
)"""

_SKEWNESS_CTE = """
, deviations AS (
    SELECT column_name, v, v - avg(v) OVER (PARTITION BY column_name) AS d FROM chosen
), shapes AS (
    SELECT column_name, count(v) AS n,
        CASE WHEN n < 3 THEN NULL WHEN min(v) = max(v) THEN 0
            ELSE sqrt(n * (n - 1)) / (n - 2) * avg(d ** 3) / avg(d ** 2) ** 1.5 END AS skewness
    FROM deviations GROUP BY column_name
)"""

_BINS_CTE = """
, extents AS (
    SELECT column_name, min(v) - if(min(v) = max(v), 0.5, 0) AS lo, max(v) + if(min(v) = max(v), 0.5, 0) AS hi
    FROM chosen WHERE v IS NOT NULL GROUP BY column_name
), placed AS (
    SELECT column_name, least(39, floor(40 * (v - lo) / (hi - lo)))::INT AS bin_no, v
    FROM chosen JOIN extents USING (column_name) WHERE v IS NOT NULL
), bins AS (
    SELECT column_name, bin_no, lo + bin_no * (hi - lo) / 40 AS bin_low,
        lo + (bin_no + 1) * (hi - lo) / 40 AS bin_high, count(v) AS n_values
    FROM (SELECT *, unnest(range(40))::INT AS bin_no FROM extents) LEFT JOIN placed USING (column_name, bin_no)
    GROUP BY ALL
)"""

_BOX_PLOT_CTE = f"""
, classed AS (
    SELECT * FROM numbers WHERE column_name IN {DERIVED_COLUMNS} AND label IS NOT NULL AND v IS NOT NULL
), boxes AS (
    SELECT column_name, loan_status, quantile_cont(v, 0.25) AS q1, median(v) AS median, quantile_cont(v, 0.75) AS q3,
        q1 - 1.5 * (q3 - q1) AS low, q3 + 1.5 * (q3 - q1) AS high
    FROM classed GROUP BY column_name, loan_status
), fenced AS (
    SELECT *, v BETWEEN low - 1e-9 AND high + 1e-9 AS inside FROM classed JOIN boxes USING (column_name, loan_status)
)"""

_AMOUNTS_CTE = f", chosen AS (SELECT * FROM numbers WHERE dataset = 'train' AND column_name IN {NUMERIC_COLUMNS[:4]})"
_APPROVAL_COUNT_EXPR = "count(*) FILTER (loan_status = 'Y')"
_APPROVAL_PCT_EXPR = "100 * avg((loan_status IS NOT DISTINCT FROM 'Y')::INT)"

TABLE_OVERVIEW = union(
    """
    SELECT '@' AS dataset, (row_number() OVER ())::INT AS column_no, column_name,
        replace(lower(column_type), 'varchar', 'string') AS data_type,
        CASE WHEN column_name = 'loan_id' THEN 'id' WHEN column_name = 'loan_status' THEN 'label'
            WHEN column_type = 'VARCHAR' THEN 'text' ELSE 'numeric' END AS kind,
        (SELECT count(*) FROM loan_@) AS n_rows, (count(*) OVER ())::INT AS n_columns
    FROM (DESCRIBE loan_@)
    """,
    ("train", "test"),
)

DESCRIBE_NUMERIC = f"""{CELLS_CTE}
SELECT column_name, count(v) AS n_values, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min_value,
    quantile_cont(v, 0.25) AS q1, median(v) AS median, quantile_cont(v, 0.75) AS q3, max(v) AS max_value
FROM numbers WHERE dataset = 'train' GROUP BY column_name
"""

_MISSING_FLAGS_SQL = f"""
    {union("SELECT '@' AS column_name, @ IS NULL AS is_gap FROM loan_train", (*TEXT_COLUMNS, "loan_status"))}
    UNION ALL {union("SELECT '@', @ IS NULL OR isnan(@::DOUBLE) FROM loan_train", NUMERIC_COLUMNS)}
"""

MISSING_PROFILE = f"""
SELECT *, (row_number() OVER (ORDER BY n_missing DESC, column_name))::INT AS gap_rank
FROM (
    SELECT column_name, count(*) FILTER (is_gap) AS n_missing, 100 * n_missing / count(*) AS missing_pct
    FROM ({_MISSING_FLAGS_SQL}) GROUP BY column_name
) WHERE n_missing > 0
"""

LABEL_DISTRIBUTION = """
SELECT loan_status, count(*) AS n_rows, 100 * count(*) / (SELECT count(loan_status) FROM loan_train) AS share_pct
FROM loan_train WHERE loan_status IS NOT NULL GROUP BY loan_status
"""

SKEWNESS_PROFILE = f"""{CELLS_CTE} {_AMOUNTS_CTE} {_SKEWNESS_CTE}
SELECT column_name, n AS n_values, skewness, coalesce(round(abs(skewness), 2) > 1, false) AS needs_transform FROM shapes
"""

NUMERIC_HISTOGRAMS = f"{CELLS_CTE} {_AMOUNTS_CTE} {_BINS_CTE} SELECT * FROM bins"

LOG_EFFECT = f"""
WITH chosen AS (
    SELECT 'raw' AS column_name, applicant_income::DOUBLE AS v FROM loan_train
    UNION ALL SELECT 'log', ln(1 + applicant_income::DOUBLE) FROM loan_train WHERE applicant_income >= 0
) {_SKEWNESS_CTE} {_BINS_CTE}
SELECT column_name AS variant, bin_no, bin_low, bin_high, n_values, skewness FROM bins JOIN shapes USING (column_name)
"""

DERIVED_SUMMARY = f"""{CELLS_CTE}
SELECT dataset, column_name, count(v) AS n_values, avg(v) AS mean, median(v) AS median,
    count(*) FILTER (v < 0) AS n_negative, 100 * n_negative / count(*) AS negative_pct
FROM numbers WHERE column_name IN {DERIVED_COLUMNS} GROUP BY dataset, column_name
"""

TRAIN_AND_TEST_COMPARISON = f"""{CELLS_CTE}, sides AS (
    SELECT dataset, column_name, 100 * avg((v IS NULL)::INT) AS gap_pct, min(v) AS lo, median(v) AS mid, max(v) AS hi,
        list(v) AS all_values
    FROM numbers GROUP BY dataset, column_name
)
SELECT column_name, a.gap_pct AS train_gap_pct, b.gap_pct AS test_gap_pct, a.lo AS train_min, b.lo AS test_min,
    a.mid AS train_median, b.mid AS test_median, a.hi AS train_max, b.hi AS test_max,
    len([v FOR v IN b.all_values IF v < a.lo]) AS n_test_below,
    len([v FOR v IN b.all_values IF v > a.hi]) AS n_test_above
FROM sides a JOIN sides b USING (column_name) WHERE a.dataset = 'train' AND b.dataset = 'test'
"""

CORRELATION_MATRIX = f"""{CELLS_CTE}, chosen AS (
    SELECT loan_id, column_name, v FROM numbers WHERE dataset = 'train'
    UNION ALL SELECT loan_id, 'loan_status', label FROM measured WHERE dataset = 'train'
)
SELECT a.column_name AS column_a, b.column_name AS column_b, count(a.v + b.v) AS n_pairs,
    {finite_or_null("corr(a.v, b.v)")} AS correlation
FROM chosen a JOIN chosen b USING (loan_id) GROUP BY ALL
"""

CROSSTAB_RATES = f"""{CELLS_CTE}, levels AS (
    SELECT column_name, v, loan_status FROM texts WHERE column_name != 'loan_status'
    UNION ALL SELECT 'credit_history', CASE credit_history WHEN 0 THEN '0' WHEN 1 THEN '1' END, loan_status FROM raw
)
SELECT column_name, v AS level_value, count(*) AS n_rows, {_APPROVAL_COUNT_EXPR} AS n_approved,
    count(*) FILTER (loan_status = 'N') AS n_rejected,
    100 * n_approved / n_rows AS approved_pct, 100 * n_rejected / n_rows AS rejected_pct
FROM levels WHERE v IS NOT NULL AND loan_status IS NOT NULL GROUP BY column_name, v
"""

APPROVAL_RATE_BY_CREDIT_HISTORY = f"""
SELECT credit_history, count(*) AS n_rows, {_APPROVAL_COUNT_EXPR} AS n_approved, {_APPROVAL_PCT_EXPR} AS approval_pct
FROM loan_train WHERE isfinite(credit_history) GROUP BY credit_history
"""

APPROVAL_RATE_PIVOT = f"""
SELECT credit_history,
    {_APPROVAL_PCT_EXPR} FILTER (education = 'Graduate') AS graduate_pct,
    {_APPROVAL_PCT_EXPR} FILTER (education = 'Not Graduate') AS not_graduate_pct,
    {_APPROVAL_PCT_EXPR} FILTER (property_area = 'Rural') AS rural_pct,
    {_APPROVAL_PCT_EXPR} FILTER (property_area = 'Semiurban') AS semiurban_pct,
    {_APPROVAL_PCT_EXPR} FILTER (property_area = 'Urban') AS urban_pct
FROM loan_train WHERE isfinite(credit_history) GROUP BY credit_history
"""

APPROVAL_RATE_BY_BRANCH = f"""
SELECT branch_id, count(*) AS n_applications, count(loan_status) AS n_decided, {_APPROVAL_COUNT_EXPR} AS n_approved,
    100 * n_approved / nullif(n_decided, 0) AS approval_pct
FROM (
    SELECT * FROM loan_feed WHERE loan_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY loan_id ORDER BY event_time DESC NULLS LAST, event_id DESC) = 1
) WHERE branch_id IS NOT NULL GROUP BY branch_id
"""

CREDIT_HISTORY_COVERAGE = """
SELECT count(*) AS n_rows, count(*) FILTER (credit_history = 1) AS n_good,
    count(*) FILTER (credit_history = 0) AS n_bad,
    count(*) FILTER (credit_history IS NULL OR isnan(credit_history)) AS n_missing,
    count(*) FILTER (credit_history NOT IN (0, 1) AND NOT isnan(credit_history)) AS n_other
FROM loan_train
"""

BOX_STATS = f"""{CELLS_CTE} {_BOX_PLOT_CTE}
SELECT column_name, loan_status, count(*) AS n_values, q1, median, q3,
    least(q1, min(v) FILTER (inside)) AS whisker_low, greatest(q3, max(v) FILTER (inside)) AS whisker_high,
    count(*) FILTER (NOT inside) AS n_outliers
FROM fenced GROUP BY column_name, loan_status, q1, median, q3
"""

BOX_OUTLIERS = f"""{CELLS_CTE} {_BOX_PLOT_CTE}
SELECT loan_id, column_name, loan_status, v AS outlier_value, if(v < low, 'low', 'high') AS side,
    if(v < low, low, high) AS fence
FROM fenced WHERE NOT inside
"""

IMBALANCE_PLAN = f"""
SELECT loan_status, n_rows, total / nullif(2 * n_rows, 0) AS class_weight, n_rows * class_weight AS weighted_rows,
    round(0.8 * n_rows)::BIGINT AS n_train_estimate, max(n_train_estimate) OVER () AS n_after_smote,
    n_after_smote - n_train_estimate AS n_synthetic
FROM ({union("SELECT '@', count(*) FILTER (loan_status = '@'), count(*) FROM loan_train", ("Y", "N"))})
    AS classes (loan_status, n_rows, total)
"""

COLUMN_FINDINGS = f"""{CELLS_CTE}, chosen AS (SELECT * FROM numbers WHERE dataset = 'train') {_SKEWNESS_CTE}, gaps AS (
    SELECT column_name, count(*) FILTER (is_gap) AS n_missing, 100 * n_missing / count(*) AS missing_pct
    FROM ({_MISSING_FLAGS_SQL} UNION ALL SELECT column_name, v IS NULL FROM chosen WHERE column_name IN {DERIVED_COLUMNS})
    GROUP BY column_name
), tops AS (
    SELECT column_name, v AS top_value FROM texts WHERE dataset = 'train' AND v IS NOT NULL GROUP BY column_name, v
    QUALIFY row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, v) = 1
), figures AS (
    SELECT column_name, median(v) AS median, {finite_or_null("corr(v, label)")} AS label_corr FROM chosen GROUP BY ALL
)
SELECT gaps.*, top_value, median, skewness, label_corr
FROM gaps LEFT JOIN tops USING (column_name) LEFT JOIN figures USING (column_name) LEFT JOIN shapes USING (column_name)
"""
