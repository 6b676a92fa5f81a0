"""Linear models, represented as one weight per feature column plus an ``intercept``."""

import math
from collections.abc import Sequence
from itertools import combinations_with_replacement

import numpy as np
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, count, count_if, covar_pop, lit

from fleetlake.models.registry import Parameters

INTERCEPT = "intercept"

# A relative standard deviation this small is rounding noise, so the column is treated as constant.
_NOISE_TOLERANCE = 1e-12
# Minimal L2 regularization to keep weights finite when the classes are linearly separable.
_RIDGE_PENALTY = 1e-4


def compute_moments(
    df: DataFrame, columns: Sequence[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the means and population covariance matrix of non-null columns in a single pass.

    Both are zero if the DataFrame is empty.
    """
    pairs = list(combinations_with_replacement(range(len(columns)), 2))
    covar_exprs = [covar_pop(columns[i], columns[j]) for i, j in pairs]
    stats = [value or 0.0 for value in df.agg(*map(avg, columns), *covar_exprs).first()]
    means = np.array(stats[: len(columns)])
    covariance = np.zeros((len(columns), len(columns)))
    for (i, j), value in zip(pairs, stats[len(columns) :], strict=True):
        covariance[i, j] = covariance[j, i] = value
    has_variance = np.diag(covariance) > (_NOISE_TOLERANCE * means) ** 2
    return means, covariance * np.outer(has_variance, has_variance)


def fit_least_squares(
    examples: DataFrame, features: Sequence[str], label: str
) -> Parameters:
    """Fit ordinary least squares from the moments. Handles constant and collinear features."""
    means, covariance = compute_moments(examples, [*features, label])
    stddev = np.sqrt(np.diag(covariance))[:-1]
    stddev[stddev == 0] = 1.0
    correlation = covariance[:-1, :-1] / np.outer(stddev, stddev)
    weights = (
        np.linalg.lstsq(
            correlation, covariance[:-1, -1] / stddev, rcond=_NOISE_TOLERANCE
        )[0]
        / stddev
    )
    intercept = float(means[-1] - weights @ means[:-1])
    return {INTERCEPT: intercept, **dict(zip(features, weights.tolist(), strict=True))}


def fit_logistic(
    examples: DataFrame, features: Sequence[str], label: str
) -> Parameters:
    """Fit logistic regression on a boolean ``label``, using the base rate for single-class data."""
    total, positives = examples.agg(count("*"), count_if(label)).first()
    if positives in (0, total):
        return {INTERCEPT: math.log((positives + 1) / (total - positives + 1))}
    assembled = VectorAssembler(
        inputCols=list(features), outputCol="features"
    ).transform(examples)
    training = assembled.select("features", col(label).cast("double").alias("label"))
    model = GeneralizedLinearRegression(
        family="binomial", regParam=_RIDGE_PENALTY, tol=1e-4
    ).fit(training)
    weights = dict(zip(features, model.coefficients.toArray().tolist(), strict=True))
    return {INTERCEPT: model.intercept, **weights}


def linear_score(model: Parameters) -> Column:
    """Return the model's intercept plus the weighted sum of its features."""
    terms = (
        col(name) * weight
        for name, weight in sorted(model.items())
        if name != INTERCEPT
    )
    return sum(terms, lit(model[INTERCEPT]))
