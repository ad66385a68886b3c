"""Least squares regression for many groups at once.

Spark reduces each group to the scatter matrix of its variables using map-side aggregation, so
groups can be any size. Only that small matrix is passed to numpy to solve.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

_FIT_SCHEMA = "coefficients array<double>, variance_factors array<double>, residual_squares double, rank int"

# Predictors are treated as collinear when their correlation matrix is singular within this tolerance.
_SINGULARITY_TOLERANCE = 1e-12


def scatter(left: str, right: str) -> Column:
    """Return the aggregate sum of products of deviations from the mean, or exactly 0 if either column is constant."""
    left, right = sorted([left, right])
    both_vary = f"min({left}) < max({left}) AND min({right}) < max({right})"
    return F.expr(f"IF({both_vary}, covar_pop({left}, {right}) * count(*), 0D)")


def scatter_matrix(variables: Sequence[str]) -> Column:
    """Aggregate ``variables`` into their scatter matrix, flattened to a row-major array."""
    return F.array(*(scatter(left, right) for left in variables for right in variables))


def least_squares(matrix: Column | str) -> Column:
    """Regress the last variable of a scatter matrix on the others and an intercept.

    Returns a struct of the predictors' ``coefficients``, the ``variance_factors`` that convert residual
    variance to coefficient variances, the residual sum of squares ``residual_squares`` and the
    predictors' ``rank``. Collinear predictors get the minimum-norm solution.
    """
    return F.pandas_udf(_solve_least_squares, _FIT_SCHEMA)(matrix)


def _solve_least_squares(matrices: pd.Series) -> pd.DataFrame:
    n_variables = math.isqrt(len(matrices.iloc[0]))
    stacked = np.stack(matrices.to_numpy()).reshape(-1, n_variables, n_variables)
    xx = stacked[:, :-1, :-1]
    xy = stacked[:, :-1, -1]
    yy = stacked[:, -1, -1]
    norms = np.sqrt(np.diagonal(xx, axis1=1, axis2=2))
    norms = np.where(norms > 0, norms, 1.0)
    scale = norms[:, :, None] * norms[:, None, :]
    correlations = np.nan_to_num(xx / scale)
    inverse = (
        np.linalg.pinv(correlations, rtol=_SINGULARITY_TOLERANCE, hermitian=True)
        / scale
    )
    coefficients = np.einsum("nab,nb->na", inverse, xy)
    return pd.DataFrame(
        {
            "coefficients": list(coefficients),
            "variance_factors": list(np.diagonal(inverse, axis1=1, axis2=2).copy()),
            "residual_squares": np.maximum(yy - (coefficients * xy).sum(axis=1), 0),
            "rank": np.linalg.matrix_rank(
                correlations, rtol=_SINGULARITY_TOLERANCE, hermitian=True
            ),
        }
    )
