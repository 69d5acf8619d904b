"""Linear models fitted with MLlib and returned as plain column expressions."""

from bisect import bisect_left
from collections.abc import Sequence
from itertools import accumulate

from pyspark.ml import Estimator
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake.functions.numeric import clamp

# Minimal L2 regularization, so constant or duplicate features don't make the fit singular.
_MIN_REGULARIZATION = 1e-8
# Round coefficients so that they don't depend on task completion order.
_COEFFICIENT_FORMAT = ".6e"

_IRLS_ITERATIONS = 2
# A residual of this many times the estimated scale halves a row's weight.
_OUTLIER_SCALE_FACTOR = 2
_MAX_EXPONENT = 1000


def _fit_linear_predictor(
    estimator: Estimator, df: DataFrame, label: Column, features: Sequence[Column]
) -> Column:
    """Return the fitted linear predictor, treating null features as 0, or 0 if ``df`` is empty."""
    if df.isEmpty():
        return F.lit(0.0)
    inputs = {
        f"term_{i}": F.coalesce(feature, F.lit(0.0))
        for i, feature in enumerate(features)
    }
    training_df = df.withColumns(inputs | {"label": label.cast("double")})
    assembler = VectorAssembler(inputCols=list(inputs), outputCol="features")
    model = estimator.fit(assembler.transform(training_df))
    coefficients = (model.intercept, *model.coefficients)
    intercept, *weights = (
        float(format(value, _COEFFICIENT_FORMAT)) for value in coefficients
    )
    return sum(
        (weight * feature for weight, feature in zip(weights, inputs.values())),
        F.lit(intercept),
    )


def fit_least_squares(
    df: DataFrame, label: Column, features: Sequence[Column]
) -> Column:
    """Return the least-squares prediction of ``label``, fitted in one pass over ``df``."""
    return _fit_linear_predictor(
        GeneralizedLinearRegression(regParam=_MIN_REGULARIZATION), df, label, features
    )


def _estimate_scale(df: DataFrame, value: Column) -> float:
    """Return the smallest power of two above 90% of non-zero magnitudes, regardless of row order."""
    exponent = F.least(F.floor(F.log2(F.abs(value))), F.lit(_MAX_EXPONENT)).alias(
        "exponent"
    )
    histogram = sorted(df.where(value != 0).groupBy(exponent).count().collect())
    cumulative_counts = list(accumulate(count for _, count in histogram))
    return (
        2.0
        ** (
            histogram[
                bisect_left(cumulative_counts, 0.9 * cumulative_counts[-1])
            ].exponent
            + 1
        )
        if histogram
        else 1.0
    )


def fit_robust_regression(
    df: DataFrame, label: Column, features: Sequence[Column]
) -> Column:
    """Like ``fit_least_squares``, but robust to a few outliers in the label.

    Uses iteratively reweighted least squares (IRLS), starting from a prediction of 0. The weights
    come from the Cauchy loss, under which a row's influence decreases as its residual grows.
    """
    estimator = GeneralizedLinearRegression(
        regParam=_MIN_REGULARIZATION, weightCol="weight"
    )
    prediction = F.lit(0.0)
    for _ in range(_IRLS_ITERATIONS):
        scaled_residual = (label - prediction) / (
            _OUTLIER_SCALE_FACTOR * _estimate_scale(df, label - prediction)
        )
        weighted_df = df.withColumn(
            "weight", 1 / (1 + scaled_residual * scaled_residual)
        )
        prediction = _fit_linear_predictor(estimator, weighted_df, label, features)
    return prediction


def fit_logistic_regression(
    df: DataFrame, label: Column, features: Sequence[Column]
) -> Column:
    """Fit a logistic regression on ``df`` and return the probability that ``label`` is true."""
    estimator = LogisticRegression(regParam=0.01, maxIter=25, tol=1e-4)
    log_odds = clamp(_fit_linear_predictor(estimator, df, label, features), -30.0, 30.0)
    return 1 / (1 + F.exp(-log_odds))
