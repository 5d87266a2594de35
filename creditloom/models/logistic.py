"""Scaled, class-balanced, L2-penalised logistic regression.

The fit minimises ``C * (weighted sum of log losses) + (sum of squared coefficients) / 2`` with an
unpenalised intercept. With few features a Newton step is cheap, so about seven passes over the rows fit
every penalty on every training set.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from creditloom.functions.sql import double_literal, quote, with_sql_columns
from creditloom.models.training_sets import (
    TrainingSets,
    scored_schema,
    replace_features_with_scores,
)
from creditloom.operators.arrow_tasks import (
    columns_to_matrix,
    from_blocks,
    list_column_to_matrix,
    sum_over_partitions,
)
from creditloom.operators.sampling import balanced_weights
from creditloom.operators.scaling import fit_scaling_params

MAX_ITERATIONS = 1_000
TOLERANCE = 1e-9
# Small enough for a slice's design matrix to fit in the CPU cache.
ROWS_AT_ONCE = 2_500


class LogisticSettings(NamedTuple):
    """Logistic regression hyperparameters. ``c`` is the inverse regularisation strength."""

    c: float = 1.0


@dataclass(frozen=True)
class LogisticModels:
    """Fitted models, one per row of each array. The last coefficient is the intercept."""

    features: tuple[str, ...]
    centers: np.ndarray
    scales: np.ndarray
    coefficients: np.ndarray

    @classmethod
    def fit(
        cls, sets: TrainingSets, candidates: Sequence[LogisticSettings]
    ) -> "LogisticModels":
        """Fit every candidate on every training set, with scaling and class weights from that set alone."""
        centers = np.zeros((len(sets), len(sets.features)))
        scales = np.ones((len(sets), len(sets.features)))
        for row in fit_scaling_params(sets.rows, sets.features, ["set_no"]).collect():
            idx = row.set_no, sets.features.index(row.feature)
            centers[idx], scales[idx] = row.center, row.scale
        coefficients = _minimise_loss(
            sets, centers, scales, np.array([settings.c for settings in candidates])
        )
        model_scaling = (
            np.repeat(params, len(candidates), axis=0) for params in (centers, scales)
        )
        return cls(sets.features, *model_scaling, np.concatenate(coefficients))

    def score(self, df: DataFrame) -> DataFrame:
        """Replace the feature columns with ``scores``.

        A single model is scored with a SQL expression. The dozens of models in a hyperparameter search would exceed
        Spark's codegen limits, so multiple models are scored through Arrow.
        """
        slopes = self.coefficients[:, :-1] / self.scales
        intercepts = self.coefficients[:, -1]
        if len(intercepts) > 1:
            score_batches = partial(
                _score_rows, self.features, self.centers, slopes, intercepts
            )
            return df.mapInArrow(score_batches, scored_schema(df, self.features))

        terms = [
            f"({quote(name)} - {double_literal(center)}) * {double_literal(slope)}"
            for name, center, slope in zip(self.features, self.centers[0], slopes[0])
        ]
        log_odds = " + ".join([double_literal(intercepts[0]), *terms])
        return with_sql_columns(
            df, {"scores": f"array(1 / (1 + exp(-({log_odds}))))"}
        ).drop(*self.features)

    def terms(self) -> list[tuple[str, float, float, float]]:
        """Return the first model as (term, center, scale, coefficient) rows."""
        columns = [*self.centers[0], 0.0], [*self.scales[0], 1.0], self.coefficients[0]
        return list(zip([*self.features, "intercept"], *columns))

    def export(self, spark: SparkSession, folder: str) -> dict:
        """Return the JSON-serialisable state that ``restore`` needs."""
        return {
            name: getattr(self, name).tolist()
            for name in ("centers", "scales", "coefficients")
        }

    @classmethod
    def restore(
        cls, spark: SparkSession, folder: str, features: tuple[str, ...], state: dict
    ) -> "LogisticModels":
        """Rebuild the models from the state returned by ``export``."""
        return cls(
            features, **{name: np.array(values) for name, values in state.items()}
        )


def _score_rows(
    features: Sequence[str],
    centers: np.ndarray,
    slopes: np.ndarray,
    intercepts: np.ndarray,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Score each batch term by term, as a matrix product may round identical rows differently and break ties."""
    for batch in batches:
        values, scores = columns_to_matrix(batch, features), np.empty(
            (len(intercepts), len(batch))
        )
        for i, intercept in enumerate(intercepts):
            terms = (
                (column - center) * slope
                for column, center, slope in zip(values, centers[i], slopes[i])
            )
            scores[i] = np.exp(-np.logaddexp(0, -sum(terms, intercept)))
        yield replace_features_with_scores(batch, features, scores.T)


def _minimise_loss(
    sets: TrainingSets, centers: np.ndarray, scales: np.ndarray, c: np.ndarray
) -> np.ndarray:
    """Fit coefficients by (set, candidate) with Newton's method, halving any step that increases the objective."""
    is_penalised = np.append(np.ones(len(sets.features)), 0.0)
    penalty = is_penalised / c[:, None]
    accepted = np.zeros((len(sets), len(c), len(is_penalised)))
    trial = accepted.copy()
    best_objective = np.full((len(sets), len(c)), np.inf)
    active_sets = {
        set_idx for set_idx, sizes in enumerate(sets.class_sizes) if all(sizes)
    }
    compute_derivatives = partial(
        _compute_loss_derivatives,
        sets.features,
        centers,
        scales,
        sets.class_weights(balanced_weights),
    )

    for _ in range(MAX_ITERATIONS):
        if not active_sets:
            break
        evaluate_trial = partial(
            compute_derivatives, {set_idx: trial[set_idx] for set_idx in active_sets}
        )
        for set_idx, sums in sum_over_partitions(
            sets.blocks, sets.partitions, evaluate_trial
        ).items():
            derivatives = sums.reshape(len(c), -1, len(is_penalised))
            objective = (
                derivatives[:, 0, 0] + (penalty * trial[set_idx] ** 2).sum(axis=1) / 2
            )
            gradient = derivatives[:, 1] + penalty * trial[set_idx]
            hessian = derivatives[:, 2:] + penalty[:, :, None] * np.eye(
                len(is_penalised)
            )
            step = np.einsum(
                "cij,cj->ci", np.linalg.pinv(hessian, hermitian=True), gradient
            )

            improved = objective <= best_objective[set_idx] * (1 + TOLERANCE)
            accepted[set_idx, improved], best_objective[set_idx, improved] = (
                trial[set_idx, improved],
                objective[improved],
            )
            trial[set_idx] = np.where(
                improved[:, None],
                trial[set_idx] - step,
                (accepted[set_idx] + trial[set_idx]) / 2,
            )
            if np.all(
                improved & ((gradient * step).sum(axis=1) <= TOLERANCE * objective)
            ):
                active_sets.remove(set_idx)
    return trial


def _compute_loss_derivatives(
    features: Sequence[str],
    centers: np.ndarray,
    scales: np.ndarray,
    class_weights: np.ndarray,
    coefficients: dict[int, np.ndarray],
    batches: Iterator[pa.RecordBatch],
) -> dict[int, np.ndarray]:
    """Return a matrix per set and candidate with the loss at [0, 0], the gradient in row 1 and the Hessian below."""
    sums = {}
    for values, labels, membership in _iter_slices(features, batches):
        for set_idx, set_coefficients in coefficients.items():
            row_idx = np.flatnonzero(membership[:, set_idx])
            scaled = (values.take(row_idx, axis=1).T - centers[set_idx]) / scales[
                set_idx
            ]
            label = labels.take(row_idx)
            design = np.vstack([scaled.T, np.ones(len(label))])
            weight = class_weights[set_idx][label]
            totals = sums.setdefault(
                set_idx, np.zeros((len(set_coefficients), len(design) + 2, len(design)))
            )
            for total, log_odds in zip(totals, set_coefficients @ design):
                log_normaliser = np.logaddexp(0, log_odds)
                probability = np.exp(log_odds - log_normaliser)
                total[0, 0] += weight @ (log_normaliser - label * log_odds)
                total[1] += design @ (weight * (probability - label))
                total[2:] += (
                    design * (weight * probability * (1 - probability))
                ) @ design.T
    return sums


def _iter_slices(
    features: Sequence[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple]:
    for rows in from_blocks(batches):
        values = columns_to_matrix(rows, features)
        labels = rows["label"].to_numpy()
        membership = list_column_to_matrix(rows, "member_of")
        for start in range(0, len(rows), ROWS_AT_ONCE):
            row_slice = slice(start, start + ROWS_AT_ONCE)
            yield values[:, row_slice], labels[row_slice], membership[row_slice]
