"""Maximum-likelihood regression with checks for collinearity and non-convergence."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cnvlake.functions.sql import exprs

# SQL expressions for each family's inverse link function and variance function.
_FAMILIES = {
    "binomial": ("1 / (1 + exp(-predictor))", "mean * (1 - mean)"),
    "poisson": ("exp(predictor)", "mean"),
}
_MAX_ITERATIONS = 50
_MAX_CONDITION = 1e11
_MAX_REMAINING_STEP = 1e-4


class Estimate(NamedTuple):
    """One term of a fitted model. Both numbers are None if no unique finite estimate exists."""

    term: str
    coefficient: float | None = None
    std_error: float | None = None


def fit_glm(
    df: DataFrame, label_col: str, feature_cols: Sequence[str], family: str
) -> list[Estimate]:
    """Fit an unpenalized `binomial` or `poisson` GLM on `feature_cols`, with an intercept.

    MLlib returns coefficients even for collinear features or separated outcomes, so the fit is
    accepted only if the information matrix is nonsingular and a further Newton step is within
    tolerance. `df` is read once per iteration and should be checkpointed.
    """
    terms = ["intercept", *feature_cols]
    null_estimates = [Estimate(term) for term in terms]
    if _newton_step(df, label_col, feature_cols, family, np.zeros(len(terms))) is None:
        return null_estimates

    training_df = df.select(
        F.expr(f"double({label_col}) AS label"),
        array_to_vector(F.array(*feature_cols)).alias("features"),
    )
    model = GeneralizedLinearRegression(family=family, maxIter=_MAX_ITERATIONS).fit(
        training_df
    )
    coefficients = np.array([model.intercept, *model.coefficients])
    update = _newton_step(df, label_col, feature_cols, family, coefficients)
    if update is None or np.abs(update.step).max() > _MAX_REMAINING_STEP:
        return null_estimates
    std_errors = np.sqrt(np.diag(update.covariance))
    return list(
        map(Estimate, terms, (coefficients + update.step).tolist(), std_errors.tolist())
    )


class _Step(NamedTuple):
    step: np.ndarray
    covariance: np.ndarray


def _newton_step(
    df: DataFrame,
    label_col: str,
    feature_cols: Sequence[str],
    family: str,
    coefficients: np.ndarray,
) -> _Step | None:
    """Return the Newton step from `coefficients`, or None if the information matrix there is singular."""
    design = ["1D", *feature_cols]
    mean, variance = _FAMILIES[family]
    predictor = " + ".join(
        f"double('{value}') * {x}" for value, x in zip(coefficients.tolist(), design)
    )
    sums = (
        df.selectExpr("*", f"{predictor} AS predictor")
        .selectExpr("*", f"{mean} AS mean")
        .agg(
            *exprs(*(f"sum((double({label_col}) - mean) * {x})" for x in design)),
            *exprs(*(f"sum({variance} * {x} * {y})" for x in design for y in design)),
        )
    )
    sums = np.array(sums.first(), dtype=float).reshape(-1, len(design))
    score, information = sums[0], sums[1:]
    if not np.isfinite(sums).all() or np.diag(information).min() <= 0:
        return None
    scale = np.sqrt(np.diag(information))
    if np.linalg.cond(information / np.outer(scale, scale)) > _MAX_CONDITION:
        return None
    covariance = np.linalg.inv(information)
    return _Step(covariance @ score, covariance)
