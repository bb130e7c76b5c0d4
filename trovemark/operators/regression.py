"""Least absolute deviations linear regression, which is robust to price outliers."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Lower bound on residuals, so that rows which already fit do not dominate the weights.
_MIN_RESIDUAL = 0.01


def predict(coefficients: Mapping[str, float]) -> Column:
    """Return the sum of the feature columns weighted by their coefficients."""
    return sum(
        (F.col(name) * weight for name, weight in coefficients.items()), F.lit(0.0)
    )


def fit_least_absolute(
    df: DataFrame, features: Sequence[str], label: str, num_iterations: int = 3
) -> dict[str, float]:
    """Fit coefficients by iteratively reweighted least squares; all are 0 for empty input.

    Each iteration builds the normal equations in one aggregation, whose size depends only on the
    number of features. Collinear and all-zero features are tolerated.
    """
    sums = [
        F.expr(f"coalesce(sum(_weight * `{left}` * `{right}`), 0)")
        for left in features
        for right in (*features, label)
    ]
    weight, coefficients = F.lit(1.0), {}
    for _ in range(num_iterations):
        totals = df.withColumn("_weight", weight).agg(*sums).first()
        system = np.reshape(totals, (len(features), -1))
        solution = np.linalg.lstsq(system[:, :-1], system[:, -1], rcond=1e-10)[0]
        coefficients = dict(zip(features, solution.tolist()))
        residual = F.abs(F.col(label) - predict(coefficients))
        weight = 1 / F.greatest(residual, F.lit(_MIN_RESIDUAL))
    return coefficients
