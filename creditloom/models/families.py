"""Model families with their default hyperparameters and search grids."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from itertools import product
from typing import Any

from pyspark.sql import DataFrame

from creditloom.functions.sql import with_sql_columns
from creditloom.models.boosting import BoostedModels, BoostingSettings
from creditloom.models.forest import ForestModels, ForestSettings
from creditloom.models.logistic import LogisticModels, LogisticSettings
from creditloom.models.training_sets import TrainingSets
from creditloom.operators.metrics import PREDICTS_APPROVAL

Settings = LogisticSettings | ForestSettings | BoostingSettings

# Every ``fit`` orders its models by training set and then by candidate; ``scores`` uses the same order.
Models = LogisticModels | ForestModels | BoostedModels


@dataclass(frozen=True)
class Model:
    """A single fitted model."""

    name: str
    settings: Settings
    fitted: Models

    def predict(self, df: DataFrame) -> DataFrame:
        """Replace the feature columns with ``score`` (the approval probability) and a 0/1 ``prediction``."""
        scored_df = with_sql_columns(
            self.fitted.score(df), {"score": "scores[0]"}
        ).drop("scores")
        return with_sql_columns(scored_df, {"prediction": f"int({PREDICTS_APPROVAL})"})


@dataclass(frozen=True)
class Family:
    """A model type with its baseline settings, settings for comparing class imbalance strategies, and search grid.

    ``options`` are passed to every fit, such as ``max_bins`` for trees or ``overlap`` for boosting.
    """

    name: str
    models: type[Models]
    baseline: Settings
    for_comparison: Settings
    grid: tuple[Settings, ...]
    options: Mapping[str, Any] = field(default_factory=dict)

    def fit_all(
        self, training_sets: TrainingSets, candidates: Sequence[Settings]
    ) -> Models:
        """Fit every candidate on every training set."""
        return self.models.fit(training_sets, candidates, **self.options)

    def fit(
        self, training_set: TrainingSets, settings: Settings | None = None
    ) -> Model:
        """Fit one model on one training set. Raises unless both classes are present."""
        training_set.require_both_classes()
        settings = settings or self.baseline
        return Model(self.name, settings, self.fit_all(training_set, [settings]))

    def using(self, **options: Any) -> "Family":
        """Return a copy of the family with the given fit options merged in."""
        return replace(self, options={**self.options, **options})

    def narrowed(self, **allowed: Sequence) -> "Family":
        """Return a copy of the family with its grid filtered to the allowed values of each named setting."""
        candidates = [
            c
            for c in self.grid
            if all(getattr(c, name) in values for name, values in allowed.items())
        ]
        if not candidates:
            raise ValueError(f"No candidate of {self.name} has the settings {allowed}")
        return replace(self, grid=tuple(candidates))


def build_param_grid(
    settings_cls: type[Settings], **options: Sequence
) -> tuple[Settings, ...]:
    """Return settings for the Cartesian product of the options, with the last option varying fastest."""
    return tuple(
        settings_cls(**dict(zip(options, values)))
        for values in product(*options.values())
    )


LOGISTIC = Family(
    "logistic_regression",
    LogisticModels,
    baseline=LogisticSettings(),
    for_comparison=LogisticSettings(),
    grid=build_param_grid(LogisticSettings, c=[0.01, 0.1, 1.0, 10.0]),
)
FOREST = Family(
    "random_forest",
    ForestModels,
    baseline=ForestSettings(),
    for_comparison=ForestSettings(n_trees=200),
    grid=build_param_grid(
        ForestSettings,
        max_depth=[4, 6, 8, None],
        max_features=["sqrt", "log2"],
        min_split_rows=[2, 5, 10],
        n_trees=[100, 200, 300],
    ),
)
BOOSTING = Family(
    "boosted_trees",
    BoostedModels,
    baseline=BoostingSettings(),
    for_comparison=BoostingSettings(n_trees=200),
    grid=build_param_grid(
        BoostingSettings,
        feature_share=[0.8, 1.0],
        learning_rate=[0.01, 0.05, 0.1],
        max_depth=[3, 5, 7],
        n_trees=[100, 200, 300],
        row_share=[0.8, 1.0],
    ),
)

# Ordered from simplest to most complex, which is also the tie-breaking order between families.
FAMILIES = (LOGISTIC, FOREST, BOOSTING)
FAMILY_NAMES = tuple(family.name for family in FAMILIES)

# A low-cost subset of each grid, for routine retraining between full searches.
QUICK_FAMILIES = (
    LOGISTIC,
    FOREST.narrowed(
        max_depth=[4, 6], max_features=["sqrt"], min_split_rows=[10], n_trees=[100]
    ),
    BOOSTING.narrowed(
        feature_share=[1.0],
        learning_rate=[0.05, 0.1],
        max_depth=[3],
        n_trees=[100],
        row_share=[1.0],
    ),
)
