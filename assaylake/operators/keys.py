"""Operators for primary and foreign key constraints, which file-based tables do not enforce.

Deduplication uses an aggregation rather than a window, so the rows of a hot key are reduced on the
map side instead of all being shuffled to one task.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assaylake.operators.skew import lookup

_MAX_LISTED_KEYS = 1000


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row for each key, ordered by ``order_by`` with nulls first."""
    return _deduplicate_by_key(df, keys, order_by, F.min_by)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row for each key, ordered by ``order_by`` with nulls first."""
    return _deduplicate_by_key(df, keys, order_by, F.max_by)


def exclude_existing_keys(
    df: DataFrame, existing_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose key is not in ``existing_df``. Assumes keys are unique on both sides."""
    return df.join(existing_df.select(*keys), list(keys), "left_anti")


def filter_by_keys(existing_df: DataFrame, key: str, keys_df: DataFrame) -> DataFrame:
    """Return the rows of ``existing_df`` whose ``key`` occurs in ``keys_df``.

    A small key set is pushed down as a scan filter, which skips pages in files sorted by the key, so the
    cost scales with the number of keys rather than the table size. A large key set is semi-joined after
    filtering the table to its min/max range, which is narrow for keys that increase over time, such as file ids.
    """
    distinct_keys_df = keys_df.select(key).distinct()
    key_rows = distinct_keys_df.limit(_MAX_LISTED_KEYS + 1).collect()
    if len(key_rows) > _MAX_LISTED_KEYS:
        min_key, max_key = distinct_keys_df.agg(F.min(key), F.max(key)).first()
        return lookup(
            existing_df.where(F.col(key).between(min_key, max_key)),
            distinct_keys_df,
            [key],
            "left_semi",
        )
    return existing_df.where(F.col(key).isin([value for (value,) in key_rows]))


def enforce_primary_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    existing_df: DataFrame | None = None,
) -> DataFrame:
    """Keep the first row for each key, excluding keys already in ``existing_df``.

    To get the dropped rows, call ``exclude_existing_keys`` on the input and this result, joining on
    the ``order_by`` columns, which have no hot keys.
    """
    deduplicated_df = first_per_key(df, keys, order_by)
    return (
        deduplicated_df
        if existing_df is None
        else exclude_existing_keys(deduplicated_df, existing_df, keys)
    )


def find_orphan_keys(
    child_df: DataFrame, foreign_key: str, parent_df: DataFrame, parent_key: str
) -> DataFrame:
    """Return foreign key values missing from ``parent_df`` as ``orphan_key``, with their counts in ``n_rows``."""
    counts_df = child_df.groupBy(F.col(foreign_key).alias("orphan_key")).agg(
        F.count("*").alias("n_rows")
    )
    parent_keys_df = parent_df.select(F.col(parent_key).alias("orphan_key")).distinct()
    return exclude_existing_keys(counts_df, parent_keys_df, ["orphan_key"])


def _deduplicate_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    agg_func: Callable[[Column, Column], Column],
) -> DataFrame:
    value_columns = [column for column in df.columns if column not in keys]
    deduplicated_df = df.groupBy(*keys).agg(
        agg_func(F.struct(*value_columns), F.struct(*order_by)).alias("_winner")
    )
    return deduplicated_df.select(*keys, "_winner.*")
