"""Logistic regression shared by the scoring jobs."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import Matrices
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkloom.plans.lineage import checkpoint_with_metrics

# Floating-point sums across partitions vary slightly between runs, so round weights for reproducibility.
_WEIGHT_DIGITS = 5


def fit_logistic_regression(
    examples: DataFrame,
    features: Sequence[str],
    label_col: str,
    shrinkage: float,
    rising: Sequence[str] = (),
) -> Column:
    """Fit a logistic regression on the SQL expressions `features` and return a predicted probability column.

    `shrinkage` is the L2 regularisation strength. Features in `rising` are constrained to non-negative weights.
    If the boolean `label_col` is constant, skip training and return the smoothed base rate.
    """
    feature_vector = array_to_vector(
        F.expr(f"CAST(array({', '.join(features)}) AS array<double>)")
    )
    train_df, metrics = checkpoint_with_metrics(
        examples.select(
            feature_vector.alias("features"),
            F.col(label_col).cast("double").alias("label"),
        ),
        F.expr("count(*) AS examples"),
        F.expr("count_if(label = 1) AS positives"),
    )
    if metrics["positives"] in (0, metrics["examples"]):
        return F.lit((metrics["positives"] + 1) / (metrics["examples"] + 2))
    estimator = LogisticRegression(regParam=shrinkage, maxIter=30, tol=1e-5)
    if rising:
        lower_bounds = [0.0 if feature in rising else -math.inf for feature in features]
        estimator.setLowerBoundsOnCoefficients(
            Matrices.dense(1, len(features), lower_bounds)
        )
    model = estimator.fit(train_df)
    terms = zip([model.intercept, *model.coefficients], ["1", *features], strict=True)
    margin = " + ".join(
        f"{weight:.{_WEIGHT_DIGITS}f}D * ({feature})" for weight, feature in terms
    )
    return F.expr(f"1 / (1 + exp(-({margin})))")
