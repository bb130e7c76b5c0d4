"""Approximate quantiles."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The relative rank error is at most 1 / _ACCURACY.
_ACCURACY = 2000


def approx_quantiles(value: Column, **probabilities: float) -> list[Column]:
    """Return a quantile aggregate aliased to each keyword. All share one mergeable sketch per group."""
    estimates = F.percentile_approx(value, list(probabilities.values()), _ACCURACY)
    return [estimates[index].alias(name) for index, name in enumerate(probabilities)]
