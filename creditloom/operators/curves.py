"""ROC and precision-recall curves and their AUCs, for any DataFrame with ``label`` and ``score``.

Rows are pre-aggregated by distinct score, which collapses heavy ties before the shuffle. Running
totals are then computed in score buckets, so a group of any size is distributed across the cluster.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from creditloom.functions.numbers import round_for_report
from creditloom.functions.sql import named_columns, with_sql_columns
from creditloom.operators.lookup import narrowed_to
from creditloom.operators.metrics import (
    DECISION_METRICS,
    PREDICTS_APPROVAL,
    with_decision_metrics,
)
from creditloom.operators.ranking import (
    estimate_range_boundaries,
    with_running_totals,
    with_range_bucket,
)
from creditloom.sources.storage import checkpoint

REPORTED_METRICS = (*DECISION_METRICS, "roc_auc", "pr_auc")
GRID_CELLS = 2_048

_CLASS_COUNT_EXPRS = {
    "positives": "count_if(label = 1)",
    "negatives": "count_if(label = 0)",
}
_CONFUSION_EXPRS = {
    "tp": f"sum(if({PREDICTS_APPROVAL}, positives, 0))",
    "fp": f"sum(if({PREDICTS_APPROVAL}, negatives, 0))",
    "fn": f"sum(if({PREDICTS_APPROVAL}, 0, positives))",
    "tn": f"sum(if({PREDICTS_APPROVAL}, 0, negatives))",
}

# The previous curve point can be derived from a row's own counts, so the trapezoidal rule needs no lag().
_PRECISION_EXPR = "tp / (tp + fp)"
_PREVIOUS_PRECISION_EXPR = (
    "coalesce(try_divide(tp - positives, tp + fp - positives - negatives), 1D)"
)
_PAIR_COUNT_EXPR = "double(sum(positives)) * sum(negatives)"
_AUC_EXPRS = {
    "n_positive": "sum(positives)",
    "n_negative": "sum(negatives)",
    "roc_auc": f"try_divide(sum(negatives * (tp - positives / 2)), {_PAIR_COUNT_EXPR})",
    "pr_auc": f"try_divide(sum(positives * ({_PRECISION_EXPR} + {_PREVIOUS_PRECISION_EXPR}) / 2), sum(positives))",
}


def _count_by_score(
    scores_df: DataFrame, group_cols: Sequence[str], edges: list[float] | None
) -> DataFrame:
    """Count each class per group and distinct score; ``bucket`` and ``descent`` sort by descending score."""
    edges = estimate_range_boundaries(scores_df, "score") if edges is None else edges
    counts_df = scores_df.groupBy(*group_cols, "score").agg(
        *named_columns(**_CLASS_COUNT_EXPRS)
    )
    return with_sql_columns(
        with_range_bucket(counts_df, "score", edges),
        {"bucket": "-bucket", "descent": "-score"},
    )


def compute_threshold_counts(
    scores_df: DataFrame,
    group_cols: Sequence[str],
    look_ahead: bool = False,
    edges: list[float] | None = None,
) -> DataFrame:
    """Return one row per group and distinct score, as input for the ROC and precision-recall curves.

    ``positives`` and ``negatives`` count the rows at that score, ``tp`` and ``fp`` those at or above it.
    """
    cumulative_df = with_running_totals(
        _count_by_score(scores_df, group_cols, edges),
        group_cols,
        ["descent"],
        list(_CLASS_COUNT_EXPRS),
        look_ahead,
    )
    return cumulative_df.withColumnsRenamed(
        {"running_positives": "tp", "running_negatives": "fp"}
    ).drop("bucket", "descent")


def roc_curve(thresholds_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return ROC points from the origin, dropping those between two equal steps; needs counts built with ``look_ahead``."""
    is_first = "tp + fp = positives + negatives"
    is_corner = "NOT (positives <=> next_positives AND negatives <=> next_negatives)"
    point_expr = "struct(tp, fp, score AS threshold)"
    origin_expr = "struct(0L AS tp, 0L AS fp, double(null) AS threshold)"
    points_df = thresholds_df.filter(f"{is_first} OR {is_corner}").selectExpr(
        *group_cols,
        "total_positives",
        "total_negatives",
        f"inline(if({is_first}, array({origin_expr}, {point_expr}), array({point_expr})))",
    )
    rate_cols = named_columns(
        tpr="try_divide(tp, total_positives)", fpr="try_divide(fp, total_negatives)"
    )
    return points_df.select(*group_cols, "tp", "fp", "threshold", *rate_cols)


def precision_recall_curve(
    thresholds_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Return precision and recall at every threshold, plus an anchor point at recall 0 and precision 1."""
    point_expr = "struct(tp, tp + fp AS n_predicted, score AS threshold)"
    anchor_expr = "struct(0L AS tp, 0L AS n_predicted, double(null) AS threshold)"
    points_expr = f"inline(if(tp + fp = positives + negatives, array({anchor_expr}, {point_expr}), array({point_expr})))"
    return thresholds_df.selectExpr(
        *group_cols, "total_positives", "total_negatives", points_expr
    ).selectExpr(
        *group_cols,
        "n_predicted",
        "threshold",
        "coalesce(try_divide(tp, n_predicted), 1D) AS precision",
        "try_divide(tp, total_positives) AS recall",
        "total_positives / (total_positives + total_negatives) AS baseline",
    )


def compute_metrics(thresholds_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute class counts, exact ROC and PR AUC, confusion counts and decision metrics per group, unrounded.

    ``roc_auc`` is null for a group that lacks a class, and ``pr_auc`` for one without label 1.
    """
    return with_decision_metrics(
        thresholds_df.groupBy(*group_cols).agg(
            *named_columns(**_AUC_EXPRS, **_CONFUSION_EXPRS)
        )
    )


def compute_metrics_without_pr_auc(
    scores_df: DataFrame, group_cols: Sequence[str], edges: list[float] | None = None
) -> DataFrame:
    """Compute everything in ``compute_metrics`` except ``pr_auc``, directly from scored rows and without a join.

    Concordant pairs are counted within each score bucket, and then across buckets. If ``scores_df`` is expensive
    to compute, pass ``edges`` from ``estimate_range_boundaries`` on a cheaper DataFrame with the same scores.
    """
    partition_keys = ", ".join(group_cols)
    running_positives_expr = f"sum(positives) OVER (PARTITION BY {partition_keys}, bucket ORDER BY descent ROWS UNBOUNDED PRECEDING)"
    cumulative_df = with_sql_columns(
        _count_by_score(scores_df, group_cols, edges), {"above": running_positives_expr}
    )
    count_exprs = {
        "n_positive": "sum(positives)",
        "n_negative": "sum(negatives)",
        **_CONFUSION_EXPRS,
    }
    buckets_df = cumulative_df.groupBy(*group_cols, "bucket").agg(
        *named_columns(
            **count_exprs, ordered="sum(negatives * (above - positives / 2))"
        )
    )

    higher_positives_expr = f"double(sum(n_positive) OVER (PARTITION BY {partition_keys} ORDER BY bucket) - n_positive)"
    total_exprs = {name: f"sum({name})" for name in count_exprs}
    roc_auc_expr = "try_divide(sum(ordered + n_negative * higher), double(sum(n_positive)) * sum(n_negative))"
    metrics_df = (
        with_sql_columns(buckets_df, {"higher": higher_positives_expr})
        .groupBy(*group_cols)
        .agg(*named_columns(**total_exprs, roc_auc=roc_auc_expr))
    )
    return with_decision_metrics(metrics_df)


def round_metrics(metrics_df: DataFrame) -> DataFrame:
    """Round the ``REPORTED_METRICS`` columns that are present."""
    return with_sql_columns(
        metrics_df,
        {
            name: round_for_report(name)
            for name in REPORTED_METRICS
            if name in metrics_df.columns
        },
    )


def estimate_aucs(
    scores_df: DataFrame,
    group_cols: Sequence[str],
    roc_tolerance: float = 0.005,
    pr_tolerance: float = 0.01,
) -> DataFrame:
    """Estimate ROC and PR AUC within guaranteed absolute tolerances, normally with one scan and a small shuffle.

    Scores are counted in fixed-width bins. Only the order within a bin is then unknown, and the
    worst-case order bounds the error. A group whose bound exceeds the tolerance, because its scores
    are concentrated in a few bins, falls back to the exact computation.
    """
    histogram_df = scores_df.groupBy(
        *group_cols, *named_columns(cell=f"floor(score * {GRID_CELLS})")
    ).agg(*named_columns(**_CLASS_COUNT_EXPRS, is_blurred="min(score) < max(score)"))
    cumulative_window = f"OVER (PARTITION BY {', '.join(group_cols)} ORDER BY cell DESC ROWS UNBOUNDED PRECEDING)"
    cumulative_df = with_sql_columns(
        histogram_df,
        {
            "tp": f"sum(positives) {cumulative_window}",
            "fp": f"sum(negatives) {cumulative_window}",
        },
    )

    best_precision = "coalesce(try_divide(tp, tp + fp - negatives), 1D)"
    worst_precision = "coalesce(try_divide(tp - positives, tp + fp - positives), 1D)"
    roc_error_bound = "sum(if(is_blurred, positives / 2 * negatives, 0))"
    pr_error_bound = (
        f"sum(if(is_blurred, positives * ({best_precision} - {worst_precision}), 0))"
    )
    is_within_tolerance = f"{roc_error_bound} <= {roc_tolerance}D * {_PAIR_COUNT_EXPR} AND {pr_error_bound} <= {pr_tolerance}D * sum(positives)"
    estimates_df = checkpoint(
        cumulative_df.groupBy(*group_cols).agg(
            *named_columns(**_AUC_EXPRS, is_close=is_within_tolerance)
        )
    )

    approx_df = estimates_df.filter("is_close").drop("is_close")
    fallback_groups_df = estimates_df.filter("NOT is_close").select(*group_cols)
    if fallback_groups_df.isEmpty():
        return approx_df
    exact_df = compute_metrics(
        compute_threshold_counts(
            narrowed_to(scores_df, fallback_groups_df), group_cols
        ),
        group_cols,
    ).select(approx_df.columns)
    return approx_df.unionByName(
        exact_df.join(fallback_groups_df, list(group_cols), "left_semi")
    )
