"""Binary classification metrics for any DataFrame with ``label`` (0 or 1) and ``score``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from creditloom.functions.numbers import percent, ratio_or_zero
from creditloom.functions.sql import named_columns, with_sql_columns

# A score of exactly 0.5 is a rejection.
PREDICTS_APPROVAL = "(score > 0.5D)"
IS_PROBABILITY = "(score >= 0 AND score <= 1)"

CONFUSION_COUNTS = ("tp", "fp", "fn", "tn")
DECISION_METRICS = ("accuracy", "precision", "recall", "f1")

_ROW_COUNT_EXPR = "(tp + fp + fn + tn)"
_ACCURACY_EXPR = ratio_or_zero("tp + tn", _ROW_COUNT_EXPR)


def filter_valid_scores(
    score_log_df: DataFrame, label_col: str = "true_label"
) -> DataFrame:
    """Keep rows with a 0/1 label and a score in [0, 1], renaming ``label_col`` to ``label``."""
    return score_log_df.withColumnRenamed(label_col, "label").filter(
        f"label IN (0, 1) AND {IS_PROBABILITY}"
    )


def confusion_counts(scores_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Count true and false positives and negatives per group; also supports streaming DataFrames."""
    return scores_df.groupBy(*group_cols).agg(
        *named_columns(
            tp=f"count_if(label = 1 AND {PREDICTS_APPROVAL})",
            fp=f"count_if(label = 0 AND {PREDICTS_APPROVAL})",
            fn=f"count_if(label = 1 AND NOT {PREDICTS_APPROVAL})",
            tn=f"count_if(label = 0 AND NOT {PREDICTS_APPROVAL})",
        )
    )


def _class_metric_exprs(tp_col: str, fp_col: str, fn_col: str) -> dict[str, str]:
    return {
        "precision": ratio_or_zero(tp_col, f"{tp_col} + {fp_col}"),
        "recall": ratio_or_zero(tp_col, f"{tp_col} + {fn_col}"),
        "f1": ratio_or_zero(f"2 * {tp_col}", f"2 * {tp_col} + {fp_col} + {fn_col}"),
    }


def with_decision_metrics(counts_df: DataFrame) -> DataFrame:
    """Add accuracy and the positive class's precision, recall and F1 to confusion counts."""
    return with_sql_columns(
        counts_df, {"accuracy": _ACCURACY_EXPR, **_class_metric_exprs("tp", "fp", "fn")}
    )


def confusion_matrix(counts_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Unpivot confusion counts into four rows per group, each with its percentage of the group total."""
    stack_expr = "stack(4, 0, 0, tn, 0, 1, fp, 1, 0, fn, 1, 1, tp) AS (true_label, predicted_label, n_rows)"
    share_expr = f"{percent('n_rows', _ROW_COUNT_EXPR)} AS share_pct"
    return counts_df.selectExpr("*", stack_expr).selectExpr(
        *group_cols, "true_label", "predicted_label", "n_rows", share_expr
    )


def classification_report(counts_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return precision, recall, F1 and support for both classes, with macro and weighted averages."""
    rejected_exprs = _class_metric_exprs("tn", "fn", "fp").values()
    approved_exprs = _class_metric_exprs("tp", "fp", "fn").values()
    metric_pairs = list(zip(rejected_exprs, approved_exprs))
    entries = {
        "rejected": [*rejected_exprs, "tn + fp"],
        "approved": [*approved_exprs, "tp + fn"],
        "macro_avg": [
            *(f"({rejected} + {approved}) / 2" for rejected, approved in metric_pairs),
            _ROW_COUNT_EXPR,
        ],
        "weighted_avg": [
            *(
                f"({rejected} * (tn + fp) + {approved} * (tp + fn)) / {_ROW_COUNT_EXPR}"
                for rejected, approved in metric_pairs
            ),
            _ROW_COUNT_EXPR,
        ],
    }
    stack_args = ", ".join(
        f"'{entry}', {', '.join(metric_exprs)}"
        for entry, metric_exprs in entries.items()
    )
    return counts_df.selectExpr(
        *group_cols,
        f"stack(4, {stack_args}) AS (entry, precision, recall, f1, support)",
        f"{_ACCURACY_EXPR} AS accuracy",
    )


def decision_counts(scores_df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Count rows that are approved, rejected or lack a valid score; does not require a label."""
    counts_df = scores_df.groupBy(*group_cols).agg(
        *named_columns(
            n_approved=f"count_if({IS_PROBABILITY} AND {PREDICTS_APPROVAL})",
            n_rejected=f"count_if({IS_PROBABILITY} AND NOT {PREDICTS_APPROVAL})",
            n_unscored=f"count_if({IS_PROBABILITY} IS NOT TRUE)",
        )
    )
    return with_sql_columns(
        counts_df, {"approval_pct": percent("n_approved", "n_approved + n_rejected")}
    )
