"""Numeric parsing and arithmetic expressions that are safe with or without ANSI mode."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# A dispersion or norm below this tolerance is rounding error and is treated as zero.
EPSILON = 1e-9

# Levels with a smaller standard deviation are treated as constant in linear regression.
MIN_SD = 1e-6

# Scale factor from median absolute deviation to standard deviation for normally distributed data.
MAD_TO_SD = 1.4826

# Possessive quantifiers prevent backtracking, so matching is linear in the input length.
_DIGITS = r"[0-9]++(?:_[0-9]++)*+"
_DECIMAL = rf"(?:{_DIGITS}(?:\.(?:{_DIGITS})?+)?+|\.{_DIGITS})(?:[eE][+-]?+{_DIGITS})?+"
_NUMBER = rf"\A\s*+[+-]?+(?:{_DECIMAL}|(?i:infinity|inf|nan))\s*+\z"

# Fast path for the plain decimal format used by nearly all cells.
_PLAIN_NUMBER = r"\A[0-9]++\.?+[0-9]*+\z"


def is_number(text: Column | str) -> Column:
    """Check whether ``text`` matches the grammar of Python's ``float``, limited to ASCII.

    A Spark cast is not equivalent: it accepts ``1d`` and ``0x1p3`` and rejects ``1_000``.
    """
    return F.rlike(text, F.lit(_PLAIN_NUMBER)) | F.rlike(text, F.lit(_NUMBER))


def cast_number(text: Column | str) -> Column:
    """Cast a validated numeric string to double, converting ``nan`` to null."""
    value = F.replace(text, F.lit("_")).try_cast("double")
    return F.nanvl(value, F.lit(None).cast("double"))


def parse_number(text: Column | str) -> Column:
    """Parse ``text`` as a double, returning null for ``nan`` or non-numeric input."""
    return F.when(is_number(text), cast_number(text))


def is_not_null_or_nan(value: Column | str) -> Column:
    """Check whether a double is neither null nor NaN. Spark orders NaN above every number."""
    return F.isnotnull(value) & ~F.isnan(value)


def is_finite(col_name: str) -> Column:
    """Check whether a column is finite, in a form that allows Parquet predicate pushdown. Nulls propagate."""
    return (F.col(col_name) > -math.inf) & (F.col(col_name) < math.inf)


def finite(col_name: str) -> Column:
    """Return the column's value if it is finite, otherwise null."""
    return F.when(is_finite(col_name), F.col(col_name))


def indicator(col_name: str, positive_label: str, negative_label: str) -> Column:
    """Encode exact matches of ``positive_label`` as 1.0, ``negative_label`` as 0.0 and anything else as null."""
    return F.when(F.col(col_name) == positive_label, 1.0).when(
        F.col(col_name) == negative_label, 0.0
    )


def log_level(amount: Column) -> Column:
    """Return ``log2(1 + amount)``, the scale on which abundances are compared."""
    return F.log2(amount + 1)


def safe_divide(
    numerator: Column, denominator: Column, min_denominator: float = EPSILON
) -> Column:
    """Divide two columns, returning null if the denominator is null or below ``min_denominator``."""
    return numerator / F.when(denominator >= min_denominator, denominator)


def robust_z(deviation: Column, mad: Column) -> Column:
    """Compute a robust z-score from a deviation from the median and the median absolute deviation."""
    return safe_divide(deviation, mad) / MAD_TO_SD


def floor_to_multiple(value: Column, width: float) -> Column:
    """Round ``value`` down to a multiple of ``width``, even outside the range of a long."""
    remainder = value % width
    return value - remainder - F.when(remainder < 0, float(width)).otherwise(0.0)


def hash_bucket(n_buckets: Column | int, *columns: Column | str) -> Column:
    """Hash the columns to a bucket from 0 to ``n_buckets - 1``. The result is deterministic across retries."""
    return F.pmod(F.xxhash64(*columns), n_buckets).cast("int")
