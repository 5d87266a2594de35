"""Evaluation reports for external model runs, built from their score log and the run registry.

Metrics use only rows with a known label and a valid probability. Duplicate rows are included.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from creditloom.functions.numbers import is_finite
from creditloom.functions.sql import named_columns, with_sql_columns
from creditloom.loans import KEY
from creditloom.models import selection
from creditloom.operators import curves, metrics
from creditloom.operators.lookup import join_spreading_hot_keys, narrowed_to
from creditloom.operators.ranking import estimate_range_boundaries
from creditloom.operators.sampling import N_FOLDS
from creditloom.sources.csv_tables import write_csv, write_csv_tables
from creditloom.sources.storage import checkpoint, new_temp_path
from creditloom.sources.tables import read_decided_applications, read_table

COMPARED_METRICS = (*metrics.DECISION_METRICS, "roc_auc")
SEGMENT_COLUMNS = ("credit_history", "property_area")

_BY_RUN = ["run_id"]
_BY_MODEL = ["study_id", "model_name"]


def _read_valid_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.filter_valid_scores(read_table(spark, data_dir, "model_scores"))


def _compute_score_boundaries(scores: DataFrame, data_dir: str) -> list[float]:
    """Estimate score range boundaries in a single scan; counting the unfiltered log reads no columns."""
    return estimate_range_boundaries(
        scores,
        "score",
        read_table(scores.sparkSession, data_dir, "model_scores").count(),
    )


def _load_threshold_counts(
    spark: SparkSession, data_dir: str, look_ahead: bool = False
) -> DataFrame:
    scores = _read_valid_scores(spark, data_dir)
    return curves.compute_threshold_counts(
        scores, _BY_RUN, look_ahead, _compute_score_boundaries(scores, data_dir)
    )


def _load_confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.confusion_counts(_read_valid_scores(spark, data_dir), _BY_RUN)


def _compute_run_metrics(
    spark: SparkSession, data_dir: str, condition: str
) -> DataFrame:
    """Return the registered runs matching ``condition`` with their metrics, null for runs with no valid scores.

    Scores from other runs are filtered out at scan time.
    """
    runs = read_table(spark, data_dir, "model_runs").filter(condition)
    run_scores = narrowed_to(_read_valid_scores(spark, data_dir), runs.select("run_id"))
    return runs.join(
        curves.compute_metrics_without_pr_auc(
            run_scores, _BY_RUN, _compute_score_boundaries(run_scores, data_dir)
        ),
        "run_id",
        "left",
    )


def _write_and_read_back(
    report: DataFrame, name: str, output_dir: str | None
) -> DataFrame:
    checkpointed = checkpoint(report)
    write_csv(
        checkpointed,
        f"{output_dir or new_temp_path(report.sparkSession, 'report')}/{name}",
    )
    return checkpointed


def threshold_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return confusion counts, accuracy, precision, recall and F1 for each run at a threshold of 0.5."""
    return metrics.with_decision_metrics(_load_confusion_counts(spark, data_dir))


def confusion_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the confusion matrix for each run, including zero-count cells."""
    return metrics.confusion_matrix(_load_confusion_counts(spark, data_dir), _BY_RUN)


def per_class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-class precision, recall, F1 and support for each run, with macro and weighted averages."""
    return metrics.classification_report(
        _load_confusion_counts(spark, data_dir), _BY_RUN
    )


def prediction_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the applications each run approved, rejected or failed to score, regardless of their true label."""
    return metrics.decision_counts(read_table(spark, data_dir, "model_scores"), _BY_RUN)


def roc_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact ROC curve for each run, without redundant points."""
    return curves.roc_curve(
        _load_threshold_counts(spark, data_dir, look_ahead=True), _BY_RUN
    )


def pr_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact precision-recall curve for each run, with its random-classifier baseline."""
    return curves.precision_recall_curve(
        _load_threshold_counts(spark, data_dir), _BY_RUN
    )


def roc_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact ROC-AUC for each run, counting tied pairs as 0.5."""
    scores = _read_valid_scores(spark, data_dir)
    run_metrics = curves.compute_metrics_without_pr_auc(
        scores, _BY_RUN, _compute_score_boundaries(scores, data_dir)
    )
    return run_metrics.select("run_id", "n_positive", "n_negative", "roc_auc")


def pr_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trapezoidal PR-AUC for each run, with its random-classifier baseline."""
    run_metrics = curves.compute_metrics(
        _load_threshold_counts(spark, data_dir), _BY_RUN
    )
    return run_metrics.selectExpr(
        "run_id", "pr_auc", "n_positive / (n_positive + n_negative) AS baseline"
    )


def approx_curve_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each run's ROC-AUC to within 0.005 and PR-AUC to within 0.01, without sorting the score log."""
    return curves.estimate_aucs(_read_valid_scores(spark, data_dir), _BY_RUN)


def metrics_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return the evaluation report: six rounded metrics per run, with its study and model."""
    run_metrics = curves.round_metrics(
        curves.compute_metrics(_load_threshold_counts(spark, data_dir), _BY_RUN)
    )
    enriched = run_metrics.join(
        read_table(spark, data_dir, "model_runs"), "run_id", "left"
    )
    report = enriched.select("run_id", *_BY_MODEL, "run_kind", *curves.REPORTED_METRICS)
    return _write_and_read_back(report, "metrics_table", output_dir)


def unpivot_metrics(metrics_df: DataFrame, id_columns: Sequence[str]) -> DataFrame:
    """Unpivot the five comparison metrics into ``metric`` and ``metric_value`` columns."""
    return metrics_df.unpivot(
        list(id_columns), list(COMPARED_METRICS), "metric", "metric_value"
    )


def metrics_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return five rounded metrics for each holdout run in long format, for side-by-side comparison."""
    holdout_runs = _compute_run_metrics(spark, data_dir, "run_kind = 'holdout'").filter(
        "tp IS NOT NULL"
    )
    unpivoted = unpivot_metrics(
        curves.round_metrics(holdout_runs), ["run_id", *_BY_MODEL]
    )
    return unpivoted.select("run_id", "metric", *_BY_MODEL, "metric_value")


def best_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each study's holdout run with the highest rounded ROC-AUC, preferring the simpler model family on ties."""
    holdout_runs = _compute_run_metrics(spark, data_dir, "run_kind = 'holdout'").filter(
        "roc_auc IS NOT NULL"
    )
    rank_expr = f"row_number() OVER (PARTITION BY study_id ORDER BY roc_auc DESC, {selection.family_order()}, run_id)"
    ranked = with_sql_columns(curves.round_metrics(holdout_runs), {"place": rank_expr})
    return ranked.filter("place = 1").select(
        "study_id", "run_id", "model_name", "roc_auc", "f1"
    )


def _aggregate_fold_aucs(runs: DataFrame) -> DataFrame:
    """Return each candidate's AUC mean and standard deviation (one run per fold), null if any fold has no AUC."""
    stat_exprs = {
        "mean_auc": selection.mean_auc("roc_auc"),
        "std_auc": "stddev_pop(roc_auc)",
    }
    guarded_exprs = {
        name: f"if(count(roc_auc) >= {N_FOLDS}, {expr}, null)"
        for name, expr in stat_exprs.items()
    }
    return runs.groupBy(*_BY_MODEL, "candidate").agg(
        *named_columns(n_folds="count(roc_auc)", **guarded_exprs)
    )


def rank_tuning_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each grid search candidate's mean fold ROC-AUC, flagging the best per study and model family."""
    runs = _compute_run_metrics(
        spark, data_dir, "run_kind = 'tuning' AND candidate IS NOT NULL"
    )
    rank_expr = "row_number() OVER (PARTITION BY study_id, model_name ORDER BY round(mean_auc, 9) DESC, candidate)"
    return _aggregate_fold_aucs(runs).selectExpr(
        "*", f"mean_auc IS NOT NULL AND {rank_expr} = 1 AS is_best"
    )


def cv_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return baseline versus tuned cross-validation ROC-AUC, for the models that have both."""
    runs = _compute_run_metrics(
        spark,
        data_dir,
        "run_kind = 'baseline' OR (run_kind = 'tuning' AND candidate IS NOT NULL)",
    )
    candidates = _aggregate_fold_aucs(
        with_sql_columns(
            runs, {"candidate": "if(run_kind = 'tuning', candidate, null)"}
        )
    )
    per_model = candidates.groupBy(*_BY_MODEL).agg(
        *named_columns(
            baseline_auc="max(mean_auc) FILTER (WHERE candidate IS NULL)",
            baseline_std="max(std_auc) FILTER (WHERE candidate IS NULL)",
            tuned_auc="max(mean_auc) FILTER (WHERE candidate IS NOT NULL)",
        )
    )
    summary = selection.with_lift(
        per_model.dropna(subset=["baseline_auc", "tuned_auc"])
    )
    return _write_and_read_back(summary, "cv_summary", output_dir)


def best_strategy(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return each study's better imbalance strategy (class weights or SMOTE), based on its latest runs."""
    runs = _compute_run_metrics(spark, data_dir, "run_kind = 'imbalance'").filter(
        "roc_auc IS NOT NULL"
    )
    latest_auc_exprs = {
        f"{strategy}_auc": f"max_by(roc_auc, run_id) FILTER (WHERE strategy = '{strategy}')"
        for strategy in selection.STRATEGIES
    }
    strategy_aucs = (
        runs.groupBy(*_BY_MODEL)
        .agg(*named_columns(**latest_auc_exprs))
        .dropna(subset=list(latest_auc_exprs))
    )
    return _write_and_read_back(
        selection.with_best_strategy(strategy_aucs, "study_id"),
        "best_strategy",
        output_dir,
    )


def metrics_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actual and predicted approval rates, accuracy and ROC-AUC by run, credit history and property area."""
    scores = _read_valid_scores(spark, data_dir)
    applications = read_decided_applications(spark, data_dir).filter(
        f"{is_finite('credit_history')} AND property_area IS NOT NULL"
    )
    segmented = join_spreading_hot_keys(
        scores, applications.select(KEY, *SEGMENT_COLUMNS), KEY
    )
    segment_metrics = curves.compute_metrics_without_pr_auc(
        segmented,
        [*_BY_RUN, *SEGMENT_COLUMNS],
        _compute_score_boundaries(scores, data_dir),
    )
    n_rows = "(n_positive + n_negative)"
    rates = named_columns(
        n_rows=n_rows,
        actual_rate=f"n_positive / {n_rows}",
        predicted_rate=f"(tp + fp) / {n_rows}",
    )
    return segment_metrics.select(
        *_BY_RUN, *SEGMENT_COLUMNS, *rates, "accuracy", "roc_auc"
    )


def write_run_reports(spark: SparkSession, data_dir: str, output_dir: str) -> None:
    """Write each exact report on the logged runs as a CSV table named after its function."""
    for write_report in (metrics_table, cv_summary, best_strategy):
        write_report(spark, data_dir, output_dir)
    reports = (
        confusion_cells,
        per_class_report,
        prediction_summary,
        roc_points,
        pr_points,
        metrics_long,
        best_model,
        rank_tuning_candidates,
        metrics_by_segment,
    )
    write_csv_tables(
        spark,
        output_dir,
        {report.__name__: partial(report, spark, data_dir) for report in reports},
    )
