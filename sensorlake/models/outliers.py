"""Detect multivariate outliers in speed, rpm and air flow relative to the history."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.functions.readings import is_above, is_at_least

_FEATURE_COLUMNS = ("speed_kmh", "engine_rpm", "maf_g_sec")

# The 99.9th percentile of the chi-squared distribution with three degrees of freedom.
OUTLIER_SCORE_THRESHOLD = 16.27
# A correlation matrix with a smaller eigenvalue is singular up to rounding error.
_SINGULARITY_TOLERANCE = 1e-12


def _filter_engine_running(samples: DataFrame) -> DataFrame:
    has_valid_readings = is_at_least("speed_kmh", 0) & is_at_least("maf_g_sec", 0)
    return samples.where(is_above("engine_rpm", 0) & has_valid_readings)


def _fit_whitening(history: DataFrame) -> tuple[list[float], np.ndarray] | None:
    """Return the mean and whitening matrix, or None if the covariance is singular or non-finite."""
    covariance_exprs = [
        F.covar_pop(first, second)
        for first in _FEATURE_COLUMNS
        for second in _FEATURE_COLUMNS
    ]
    moments = history.agg(
        F.array(*map(F.avg, _FEATURE_COLUMNS)).alias("mean"),
        F.array(*covariance_exprs).alias("covariance"),
        F.array(*(F.min(name) < F.max(name) for name in _FEATURE_COLUMNS)).alias(
            "varies"
        ),
    ).first()
    if not all(moments.varies) or not np.isfinite(moments.covariance).all():
        return None
    covariance = np.reshape(moments.covariance, (len(_FEATURE_COLUMNS), -1))
    stddev = np.sqrt(np.diag(covariance))
    eigenvalues, eigenvectors = np.linalg.eigh(covariance / np.outer(stddev, stddev))
    if not eigenvalues.min() > _SINGULARITY_TOLERANCE:
        return None
    return moments.mean, (eigenvectors / np.sqrt(eigenvalues)).T / stddev


def engine_outliers(
    history: DataFrame, uploads: DataFrame, min_score: float = OUTLIER_SCORE_THRESHOLD
) -> DataFrame:
    """Return uploads whose squared Mahalanobis distance from the history exceeds ``min_score``.

    The result is empty if the history's covariance matrix is not invertible.
    """
    score = F.lit(None).cast("double")
    if model := _fit_whitening(_filter_engine_running(history)):
        mean, whitening_matrix = model
        deviations = [
            F.col(name) - feature_mean
            for name, feature_mean in zip(_FEATURE_COLUMNS, mean)
        ]
        score = sum(
            sum(w * d for w, d in zip(row, deviations)) ** 2
            for row in whitening_matrix.tolist()
        )
    scored = _filter_engine_running(uploads).select(
        "file_name", "line_no", "veh_id", score.alias("score")
    )
    return scored.where(F.col("score") > min_score)
