"""Explode array columns into rows. Query plan size is independent of array length."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assaylake.functions.text import item_or_empty


def melt(df: DataFrame, id_columns: Sequence[str]) -> DataFrame:
    """Unpivot ``cells`` into one row per element, with a 1-based ``position``, ``entity_id`` and ``cell``.

    ``entity_id`` is the element of ``labels`` at the same position. The arrays are zipped before
    exploding to avoid copying a wide header to every output row.
    """
    labels = F.slice("labels", 1, F.size("cells")).alias("labels")
    exploded_df = df.select(
        *id_columns,
        F.posexplode(F.arrays_zip(labels, "cells")).alias("_index", "_pair"),
    )
    return exploded_df.select(
        *id_columns,
        (F.col("_index") + 1).alias("position"),
        F.col("_pair.labels").alias("entity_id"),
        F.col("_pair.cells").alias("cell"),
    )


def explode_aligned(
    df: DataFrame, primary_column: str, aligned_columns: Sequence[str]
) -> DataFrame:
    """Explode parallel arrays by position, producing one row per element of ``primary_column``.

    Arrays in ``aligned_columns`` are padded with empty strings or truncated to match its length.
    """
    other_columns = [column for column in df.columns if column != primary_column]
    exploded_df = df.select(
        *other_columns, F.posexplode(primary_column).alias("_index", primary_column)
    )
    aligned_df = exploded_df.withColumns(
        {name: item_or_empty(name, "_index") for name in aligned_columns}
    )
    return aligned_df.select(*df.columns)


def optimization_barrier(value: Column) -> Column:
    """Wrap ``value`` in a single-row generator to block predicate pushdown.

    The optimizer inlines a projected expression into every filter that depends on it, which would
    split the same line many times. It does not push those filters past a generator.
    """
    return F.explode(F.array(value))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union all DataFrames, matching columns by name."""
    return reduce(DataFrame.unionByName, dfs)
