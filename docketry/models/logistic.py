"""Logistic regression that scores rows with a column expression."""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docketry.sources.scratch import materialize

# Round the weights so that scores do not depend on the order in which partitions were summed.
_DECIMALS = 5


class LogisticModel(NamedTuple):
    """Scores batch or streaming rows in the JVM. A model with no weights returns a constant score."""

    weights: list[float]
    intercept: float

    def probability(self, features: Column | str = "features") -> Column:
        """Return the probability of label 1 for a feature array."""
        margin = F.lit(self.intercept)
        if self.weights:
            terms = F.zip_with(
                features, F.lit(self.weights), lambda value, weight: value * weight
            )
            margin = F.aggregate(terms, margin, lambda acc, term: acc + term)
        return 1 / (1 + F.exp(-margin))


def fit_logistic(examples: DataFrame, regularization: float = 0.01) -> LogisticModel:
    """Fit on `features` (array of doubles) and `label` (0 or 1). Return a constant model if either class is missing."""
    examples = materialize(examples.select("features", F.col("label").cast("double")))
    n_positive, n_negative = examples.agg(
        *(F.count_if(F.col("label") == label) for label in (1, 0))
    ).first()
    if not n_positive or not n_negative:
        return LogisticModel([], math.log((n_positive + 1) / (n_negative + 1)))
    vectors = examples.withColumn("features", array_to_vector(F.col("features")))
    model = LogisticRegression(regParam=regularization, tol=1e-4).fit(vectors)
    return LogisticModel(
        [round(float(w), _DECIMALS) for w in model.coefficients],
        round(model.intercept, _DECIMALS),
    )
