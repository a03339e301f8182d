"""Linear models trained with MLlib and scored with native column expressions."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shutterhouse.workspace import materialize

# Round weights to this precision so they do not depend on the summation order across tasks.
_DECIMALS = 5

# Single-class training data yields an infinite intercept, so clip it to this magnitude.
_MAX_INTERCEPT = 30.0


@dataclass(frozen=True)
class LinearModel:
    """An intercept and per-feature weights. Features are SQL expressions."""

    intercept: float
    weights: dict[str, float]

    def value(self) -> Column:
        """Return the linear predictor: the intercept plus the weighted sum of the features."""
        terms = (
            f"{weight}D * CAST({feature} AS double)"
            for feature, weight in self.weights.items()
        )
        return F.expr(" + ".join([f"{self.intercept}D", *terms]))

    def probability(self) -> Column:
        """Convert the linear predictor from log odds to a probability."""
        return 1 / (1 + F.exp(-self.value()))


def fit(
    estimator: LinearRegression | LogisticRegression,
    training_df: DataFrame,
    features: Sequence[str],
    label: str,
) -> LinearModel:
    """Fit a model that predicts `label` from `features`. Empty input yields an all-zero model.

    Duplicate examples are aggregated into one row weighted by their count, so each solver
    iteration scans only the distinct rows.
    """
    feature_array = F.array(
        *(F.expr(f"CAST({feature} AS double)") for feature in features)
    )
    weighted_df = training_df.groupBy(*training_df.columns).count()
    numeric_df = weighted_df.select(
        feature_array.alias("features"), F.expr(f"double({label}) AS label"), "count"
    )
    numeric_df = materialize(numeric_df, "examples")
    if numeric_df.isEmpty():
        return LinearModel(0.0, {})
    vectors_df = numeric_df.withColumn("features", array_to_vector("features"))
    model = estimator.fit(vectors_df, {estimator.weightCol: "count"})
    intercept = np.clip(model.intercept, -_MAX_INTERCEPT, _MAX_INTERCEPT)
    weights = np.around([intercept, *model.coefficients.toArray()], _DECIMALS).tolist()
    return LinearModel(weights[0], dict(zip(features, weights[1:])))
