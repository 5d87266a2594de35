"""Reference DuckDB SQL for the model run reports, written for clarity. Tests compare the Spark jobs against it."""

from creditloom.plans.exploration_sql import expand_template, union

_DECISION_METRICS = ("accuracy", "precision", "recall", "f1")


def _round_expr(expr: str) -> str:
    return f"round(({expr})::DECIMAL(18, 13), 4)::DOUBLE"


def _build_rank_auc_query(table: str, group_by: str) -> str:
    """Build a query that computes ROC-AUC from the positives' ranks (Mann-Whitney U), independently of the ROC curve."""
    return f"""
    SELECT {group_by}, count(*) FILTER (y = 1) AS n_positive, count(*) FILTER (y = 0) AS n_negative,
        (sum(y * place) - n_positive * (n_positive + 1) / 2) / nullif(n_positive * n_negative, 0) AS roc_auc
    FROM (
        SELECT *, rank() OVER (PARTITION BY {group_by} ORDER BY score) + (count(*) OVER (PARTITION BY {group_by}, score) - 1) / 2
            AS place
        FROM {table}
    ) GROUP BY {group_by}"""


_RUNS_CTE = f"""
WITH usable AS (
    SELECT run_id, loan_id, true_label AS y, score, (score > 0.5)::INT AS predicted
    FROM model_scores WHERE true_label IN (0, 1) AND NOT isnan(score) AND score BETWEEN 0 AND 1
), decisions AS (
    SELECT run_id, count(*) FILTER (y = 1 AND predicted = 1) AS tp, count(*) FILTER (y = 0 AND predicted = 1) AS fp,
        count(*) FILTER (y = 1 AND predicted = 0) AS fn, count(*) FILTER (y = 0 AND predicted = 0) AS tn,
        (tp + tn) / count(*) AS accuracy, tp / greatest(tp + fp, 1) AS precision, tp / greatest(tp + fn, 1) AS recall,
        2 * tp / greatest(2 * tp + fp + fn, 1) AS f1
    FROM usable GROUP BY run_id
), points AS (
    SELECT DISTINCT run_id, score AS threshold, (sum(y) OVER down)::BIGINT AS tp, (sum(1 - y) OVER down)::BIGINT AS fp
    FROM usable WINDOW down AS (PARTITION BY run_id ORDER BY score DESC)
    UNION ALL SELECT run_id, NULL, 0, 0 FROM decisions
), roc AS ({_build_rank_auc_query("usable", "run_id")}
), pr_curve AS (
    SELECT run_id, tp + fp AS n_predicted, threshold, if(tp + fp = 0, 1, tp / (tp + fp)) AS precision,
        tp / nullif(n_positive, 0) AS recall, n_positive / (n_positive + n_negative) AS baseline
    FROM points JOIN roc USING (run_id)
), pr AS (
    SELECT run_id, sum(trapezoid) AS pr_auc, baseline FROM (
        SELECT *, (recall - lag(recall) OVER along) * (precision + lag(precision) OVER along) / 2 AS trapezoid
        FROM pr_curve WINDOW along AS (PARTITION BY run_id ORDER BY n_predicted)
    ) GROUP BY run_id, baseline
), report AS (
    SELECT run_id, study_id, model_name, run_kind,
        {expand_template(_round_expr("@") + " AS @", (*_DECISION_METRICS, "roc_auc", "pr_auc"))}
    FROM decisions JOIN roc USING (run_id) JOIN pr USING (run_id) LEFT JOIN model_runs USING (run_id)
), candidates AS (
    SELECT study_id, model_name, candidate, count(roc_auc) AS n_folds, if(n_folds < 5, NULL, avg(roc_auc)) AS mean_auc,
        if(n_folds < 5, NULL, stddev_pop(roc_auc)) AS std_auc
    FROM model_runs LEFT JOIN roc USING (run_id) WHERE run_kind = 'tuning' AND candidate IS NOT NULL
    GROUP BY study_id, model_name, candidate
)"""

THRESHOLD_METRICS = f"{_RUNS_CTE} SELECT * FROM decisions"
ROC_AREAS = f"{_RUNS_CTE} SELECT * FROM roc"
PR_POINTS = f"{_RUNS_CTE} SELECT * FROM pr_curve"
PR_AREAS = f"{_RUNS_CTE} SELECT * FROM pr"
METRICS_TABLE = f"{_RUNS_CTE} SELECT * FROM report"

ROC_POINTS = f"""{_RUNS_CTE}
SELECT run_id, tp, fp, threshold, tp / nullif(n_positive, 0) AS tpr, fp / nullif(n_negative, 0) AS fpr
FROM points JOIN roc USING (run_id) WINDOW along AS (PARTITION BY run_id ORDER BY tp + fp)
QUALIFY row_number() OVER along <= 2 OR (
    {expand_template("lag(@) OVER along + lead(@) OVER along = 2 * @", ("tp", "fp"), " AND ")}
) IS NOT TRUE
"""

CONFUSION_CELLS = f"""{_RUNS_CTE}
SELECT *, 100 * n_rows / sum(n_rows) OVER (PARTITION BY run_id) AS share_pct FROM (
    SELECT run_id, unnest([0, 0, 1, 1]) AS true_label, unnest([0, 1, 0, 1]) AS predicted_label,
        unnest([tn, fp, fn, tp]) AS n_rows
    FROM decisions
)
"""

PER_CLASS_REPORT = f"""{_RUNS_CTE}, classes AS (
    SELECT run_id, entry, hits / greatest(called, 1) AS precision, hits / greatest(support, 1) AS recall,
        if(hits = 0, 0, 2 * precision * recall / (precision + recall)) AS f1, support, accuracy
    FROM (
        SELECT run_id, accuracy, unnest(['rejected', 'approved']) AS entry, unnest([tn, tp]) AS hits,
            unnest([tn + fn, tp + fp]) AS called, unnest([tn + fp, tp + fn]) AS support
        FROM decisions
    )
)
FROM classes
UNION ALL SELECT run_id, 'macro_avg', {expand_template("avg(@)", _DECISION_METRICS[1:])}, sum(support)::BIGINT, accuracy
FROM classes GROUP BY run_id, accuracy
UNION ALL SELECT run_id, 'weighted_avg', {expand_template("sum(@ * support) / sum(support)", _DECISION_METRICS[1:])},
    sum(support)::BIGINT, accuracy
FROM classes GROUP BY run_id, accuracy
"""

PREDICTION_SUMMARY = """
SELECT run_id, count(*) FILTER (score > 0.5 AND score <= 1) AS n_approved,
    count(*) FILTER (score BETWEEN 0 AND 0.5) AS n_rejected, count(*) - n_approved - n_rejected AS n_unscored,
    100 * n_approved / nullif(n_approved + n_rejected, 0) AS approval_pct
FROM (SELECT run_id, if(isnan(score), NULL, score) AS score FROM model_scores) GROUP BY run_id
"""

METRICS_LONG = f"""{_RUNS_CTE}, held_out AS (FROM report WHERE run_kind = 'holdout')
{union("SELECT run_id, '@' AS metric, study_id, model_name, @ AS metric_value FROM held_out",
       (*_DECISION_METRICS, "roc_auc"))}
"""

BEST_MODELS = f"""{_RUNS_CTE}
SELECT study_id, run_id, model_name, roc_auc, f1 FROM report WHERE run_kind = 'holdout' AND roc_auc IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY study_id ORDER BY roc_auc DESC,
        list_position(['logistic_regression', 'random_forest', 'boosted_trees'], model_name) NULLS LAST, run_id
)
"""

TUNING_CANDIDATE_RANKING = f"""{_RUNS_CTE}
SELECT *, mean_auc IS NOT NULL AND 1 = row_number() OVER (
    PARTITION BY study_id, model_name ORDER BY round(mean_auc, 9) DESC NULLS LAST, candidate
) AS is_best FROM candidates
"""

CROSS_VALIDATION_SUMMARY = f"""{_RUNS_CTE}, baselines AS (
    SELECT study_id, model_name, {_round_expr("avg(roc_auc)")} AS baseline_auc,
        {_round_expr("stddev_pop(roc_auc)")} AS baseline_std
    FROM model_runs JOIN roc USING (run_id) WHERE run_kind = 'baseline' GROUP BY ALL HAVING count(roc_auc) >= 5
), tuned AS (
    SELECT study_id, model_name, {_round_expr("max(mean_auc)")} AS tuned_auc
    FROM candidates WHERE mean_auc IS NOT NULL GROUP BY ALL
)
SELECT *, {_round_expr("tuned_auc - baseline_auc")} AS auc_lift FROM baselines JOIN tuned USING (study_id, model_name)
"""

BEST_STRATEGIES = f"""{_RUNS_CTE}, latest AS (
    FROM model_runs JOIN roc USING (run_id) WHERE run_kind = 'imbalance' AND roc_auc IS NOT NULL
    QUALIFY run_id = max(run_id) OVER (PARTITION BY study_id, model_name, strategy)
), pairs AS (
    SELECT study_id, model_name, {_round_expr("a.roc_auc")} AS class_weight_auc, {_round_expr("b.roc_auc")} AS smote_auc,
        {_round_expr("b.roc_auc - a.roc_auc")} AS auc_diff
    FROM latest a JOIN latest b USING (study_id, model_name) WHERE a.strategy = 'class_weight' AND b.strategy = 'smote'
)
SELECT *, if(sum(smote_auc - class_weight_auc) OVER (PARTITION BY study_id) > 1e-9, 'smote', 'class_weight')
    AS best_strategy
FROM pairs
"""

METRICS_BY_SEGMENT = f"""{_RUNS_CTE}, segmented AS (
    FROM usable JOIN loan_train USING (loan_id) WHERE isfinite(credit_history) AND property_area IS NOT NULL
), rates AS (
    SELECT run_id, credit_history, property_area, count(*) AS n_rows, avg(y) AS actual_rate,
        avg(predicted) AS predicted_rate, avg((y = predicted)::INT) AS accuracy
    FROM segmented GROUP BY ALL
)
SELECT rates.*, roc_auc FROM rates NATURAL JOIN ({_build_rank_auc_query("segmented", "run_id, credit_history, property_area")})
"""
