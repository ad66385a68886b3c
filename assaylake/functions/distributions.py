"""Pandas UDFs for tail probabilities that Spark lacks. Evaluated once per statistical test, never per measurement."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

_MAX_TERMS = 10_000

_log_gamma = np.vectorize(math.lgamma, otypes=[float])


def t_two_sided_p(t_value: Column, degrees: Column) -> Column:
    """Return the two-sided p-value of Student's t. The degrees of freedom may be fractional."""
    return F.pandas_udf(_t_two_sided_p, "double")(t_value, degrees.cast("double"))


def hypergeometric_sf(
    hits: Column, drawn: Column, marked: Column, total: Column
) -> Column:
    """Return ``P(X >= hits)`` for ``drawn`` draws without replacement from ``total`` items with ``marked`` successes."""
    return F.pandas_udf(_hypergeometric_sf_batch, "double")(hits, drawn, marked, total)


def _t_two_sided_p(t_value: pd.Series, degrees: pd.Series) -> pd.Series:
    """Evaluate the regularized incomplete beta function ``I_x(df / 2, 1 / 2)`` at ``x = df / (df + t^2)``."""
    is_valid = t_value.notna() & (degrees > 0)
    a = degrees[is_valid].to_numpy() / 2
    odds = np.clip(t_value[is_valid].to_numpy() ** 2 / (2 * a), 1e-300, 1e300)
    x, y = 1 / (1 + odds), odds / (1 + odds)
    prefactor = np.exp(_log_gamma_half_step(a) - a * np.log1p(odds)) * np.sqrt(
        y / math.pi
    )
    in_tail = x < (a + 1) / (a + 2.5)
    alpha = np.where(in_tail, a, 0.5)
    beta = np.where(in_tail, 0.5, a)
    area = (
        prefactor
        / alpha
        * _beta_continued_fraction(alpha, beta, np.where(in_tail, x, y))
    )
    p_value = pd.Series(np.nan, index=t_value.index)
    p_value[is_valid] = np.where(in_tail, area, 1 - area)
    return p_value


def _log_gamma_half_step(a: np.ndarray) -> np.ndarray:
    """Compute ``log(gamma(a + 1/2) / gamma(a))``, using an asymptotic series for large ``a`` to avoid cancellation."""
    series = np.log(a) / 2 - 1 / (8 * a) + 1 / (192 * a**3) - 1 / (640 * a**5)
    return np.where(a > 60, series, _log_gamma(a + 0.5) - _log_gamma(a))


def _beta_continued_fraction(a: np.ndarray, b: np.ndarray, x: np.ndarray) -> np.ndarray:
    """Evaluate the continued fraction of the incomplete beta function (DLMF 8.17.22)."""
    value = np.ones_like(x)
    numerator = np.zeros_like(x)
    denominator = np.ones_like(x)
    for m in range(_MAX_TERMS):
        previous = value
        odd = -(a + m) * (a + b + m) * x / ((a + 2 * m) * (a + 2 * m + 1))
        even = (m + 1) * (b - m - 1) * x / ((a + 2 * m + 1) * (a + 2 * m + 2))
        for term in (odd, even):
            denominator = 1 / (1 + term * denominator)
            value, numerator = (
                value + term * numerator
            ) * denominator, value * denominator
        if np.all(np.abs(value - previous) <= 1e-14 * np.abs(value)):
            break
    return value


def _hypergeometric_sf_batch(
    hits: pd.Series, drawn: pd.Series, marked: pd.Series, total: pd.Series
) -> pd.Series:
    return pd.Series(
        map(_hypergeometric_sf_scalar, hits, drawn, marked, total), dtype=float
    )


def _hypergeometric_sf_scalar(hits: int, drawn: int, marked: int, total: int) -> float:
    """Compute the upper tail probability from ratios of consecutive PMF terms, avoiding factorials."""
    min_hits = max(0, drawn + marked - total)
    k = np.arange(min_hits, min(drawn, marked), dtype=float)
    log_ratios = np.log(
        (marked - k) * (drawn - k) / ((k + 1) * (total - marked - drawn + k + 1))
    )
    log_weights = np.concatenate([[0.0], np.cumsum(log_ratios)])
    weights = np.exp(log_weights - log_weights.max())
    return float(weights[max(hits - min_hits, 0) :].sum() / weights.sum())
