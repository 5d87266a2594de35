"""Reference DuckDB SQL for split sizes, folds and class weights, written for clarity. Tests compare the Spark jobs against it."""

from creditloom.plans.features_sql import ORDERED_FOLDS_CTE

_LABELLED_CTE = """
WITH labelled AS (SELECT loan_id, (loan_status = 'Y')::INT AS label FROM loan_train WHERE loan_status IN ('Y', 'N'))
"""

ORDERED_FOLDS = (
    f"{_LABELLED_CTE} {ORDERED_FOLDS_CTE} SELECT loan_id, label, fold FROM folded"
)

SPLIT_CLASS_COUNTS = f"""{_LABELLED_CTE}, sizes AS (
    SELECT count(*) AS n, count(*) FILTER (label = 1) AS yes, n - yes AS no, n - (n + 4) // 5 AS t,
        t * yes // n + (t * yes % n > t * no % n)::INT AS train_yes, t - train_yes AS train_no,
        greatest(train_yes, train_no) AS larger
    FROM labelled
)
SELECT *, 100 * n_positive / nullif(n_positive + n_negative, 0) AS positive_pct,
    n_positive / nullif(n_negative, 0) AS class_ratio
FROM (
    SELECT 'all' AS stage, yes AS n_positive, no AS n_negative FROM sizes
    UNION ALL SELECT 'train', train_yes, train_no FROM sizes
    UNION ALL SELECT 'validation', yes - train_yes, no - train_no FROM sizes
    UNION ALL SELECT 'oversampled', sign(train_yes) * larger, sign(train_no) * larger FROM sizes
)
"""

CLASS_WEIGHTS = f"""{_LABELLED_CTE}
SELECT loan_id, label,
    count(*) OVER () / (count(DISTINCT label) OVER () * count(*) OVER (PARTITION BY label)) AS balanced_weight,
    if(label = 0, 1, (20000 * sum(1 - label) OVER () // sum(label) OVER () + 1) // 2 / 10000) AS boosting_weight
FROM labelled
"""
