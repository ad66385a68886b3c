"""Exact medians and other order statistics of finite values, for groups of any size.

Spark's built-in ``median`` and ``percentile`` hold all values of a group in one task. This module
does so only for light groups. For a heavy group, a quantile sketch brackets each requested rank,
and values outside the brackets are clamped to a bracket edge. This preserves the values at those
ranks while map-side aggregation reduces the group to a few counts. A running sum of the counts
then locates the ranks.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from assaylake.operators.ordered import (
    group_size,
    group_sum,
    row_number,
    running_sum,
    with_window_columns,
)
from assaylake.operators.skew import Grouping, colocate, order_keys_for_sort, lookup
from assaylake.workspace import materialize

_SKETCH_ACCURACY = 2000

# Several times the sketch's rank error bound. If a rank still falls outside its bracket, the job fails.
_BRACKET_MARGIN = 4 / _SKETCH_ACCURACY


@dataclass(frozen=True)
class Rank:
    """A 1-based rank, adjacent to ``quantile * n``, expressed as a function of the group size ``n``."""

    quantile: float
    of_size: Callable[[Column], Column]


LOWER_MIDDLE = Rank(0.5, lambda n: F.ceil(n / 2))
UPPER_MIDDLE = Rank(0.5, lambda n: F.floor(n / 2) + 1)

_MIDDLE_RANKS = {"_lower": LOWER_MIDDLE, "_upper": UPPER_MIDDLE}


def tail_ranks(percent: int) -> tuple[Rank, Rank]:
    """Return the ranks of the k-th smallest and largest values, where k is ``percent`` of the group size, rounded up."""
    return (
        Rank(percent / 100, lambda n: F.ceil(n * percent / 100)),
        Rank(1 - percent / 100, lambda n: n + 1 - F.ceil(n * percent / 100)),
    )


def order_statistics(
    df: DataFrame, grouping: Grouping, value: Column, /, **ranks: Rank
) -> DataFrame:
    """Return each group's keys, ``n_values`` and value at each rank. Groups with only nulls are omitted."""
    values_df = _select_non_null_values(df, grouping.keys, value)
    if grouping.heavy is None:
        return _select_ranks_by_sorting(values_df, grouping.keys, ranks)
    light_df, heavy_df = grouping.split(values_df)
    return _select_ranks_by_sorting(light_df, grouping.keys, ranks).unionByName(
        _select_ranks_by_bracketing(heavy_df, grouping.keys, ranks)
    )


def medians(
    df: DataFrame, grouping: Grouping, value: Column, output_column: str
) -> DataFrame:
    """Return each group's ``n_values`` and median, averaging the two middle values for an even count."""
    middle_df = order_statistics(df, grouping, value, **_MIDDLE_RANKS)
    return middle_df.select(
        *grouping.keys, "n_values", _mean_of_middle().alias(output_column)
    )


def medians_by_counting(
    df: DataFrame, keys: Sequence[str], value: Column, output_column: str
) -> DataFrame:
    """Compute each group's median in a single scan. Prefer this when most values are duplicates."""
    values_df = _select_non_null_values(df, keys, value).withColumn("_side", F.lit(0))
    return _select_ranks_by_counting(values_df, keys, _MIDDLE_RANKS).select(
        *keys, _mean_of_middle().alias(output_column)
    )


def medians_from_counts(
    counts_df: DataFrame, keys: Sequence[str], column: str, output_column: str
) -> DataFrame:
    """Return each group's ``n_values`` and median from a materialized table with value frequencies in ``count``."""
    values_df = counts_df.select(
        *keys, F.col(column).alias("_value"), F.lit(0).alias("_side"), "count"
    )
    return _select_ranks_from_counts(values_df, keys, _MIDDLE_RANKS).select(
        *keys, "n_values", _mean_of_middle().alias(output_column)
    )


def lower_medians(
    df: DataFrame,
    keys: Sequence[str],
    partition_keys: Sequence[str],
    column: str,
    grouping: Grouping | None = None,
) -> DataFrame:
    """Return the lower median of a non-null column per key, for data where most keys have few rows.

    The result is colocated by ``partition_keys``, a subset of ``keys``. See ``colocate`` for ``grouping``.
    """

    def reduce_heavy_groups(heavy_df: DataFrame) -> DataFrame:
        medians_df = order_statistics(
            heavy_df,
            Grouping.measure(heavy_df, keys),
            F.col(column),
            **{column: LOWER_MIDDLE},
        )
        return medians_df.drop("n_values")

    colocated_df = colocate(
        df.select(*keys, column), partition_keys, reduce_heavy_groups, grouping
    )
    numbered_df = with_window_columns(
        colocated_df,
        Grouping(tuple(keys)),
        [column],
        _place=row_number(),
        _size=group_size(),
    )
    return numbered_df.where(
        F.col("_place") == LOWER_MIDDLE.of_size(F.col("_size"))
    ).select(*keys, column)


def with_median_and_mad(df: DataFrame, grouping: Grouping, column: str) -> DataFrame:
    """Add the group's ``n_values``, ``median`` and median absolute deviation ``mad`` to each row."""
    keys = grouping.keys
    deviation = F.abs(F.col(column) - F.col("median"))
    window = Window.partitionBy(*order_keys_for_sort(keys))

    def add_stats_by_window(light_df: DataFrame) -> DataFrame:
        with_median_df = light_df.withColumns(
            {
                "n_values": F.count(column).over(window),
                "median": F.median(column).over(window),
            }
        )
        return with_median_df.withColumn("mad", F.median(deviation).over(window))

    def add_median_by_lookup(
        heavy_df: DataFrame, value: Column, output_column: str
    ) -> DataFrame:
        middle_df = _select_ranks_by_bracketing(
            _select_non_null_values(heavy_df, keys, value), keys, _MIDDLE_RANKS
        )
        medians_df = middle_df.select(
            *keys, "n_values", _mean_of_middle().alias(output_column)
        )
        return lookup(
            heavy_df.drop("n_values"), materialize(medians_df), keys, "left"
        ).fillna(0, "n_values")

    if grouping.heavy is None:
        return add_stats_by_window(df)
    light_df, heavy_df = grouping.split(df)
    with_median_df = add_median_by_lookup(heavy_df, F.col(column), "median")
    return add_stats_by_window(light_df).unionByName(
        add_median_by_lookup(with_median_df, deviation, "mad")
    )


def _select_non_null_values(
    df: DataFrame, keys: Sequence[str], value: Column
) -> DataFrame:
    return df.select(*keys, value.alias("_value")).where(F.col("_value").isNotNull())


def _mean_of_middle() -> Column:
    return F.col("_lower") / 2 + F.col("_upper") / 2


def _select_ranks_by_sorting(
    values_df: DataFrame, keys: Sequence[str], ranks: dict[str, Rank]
) -> DataFrame:
    sorted_df = values_df.groupBy(*order_keys_for_sort(keys)).agg(
        F.count("*").alias("n_values"),
        F.sort_array(F.collect_list("_value")).alias("_sorted"),
    )
    rank_exprs = [
        F.element_at("_sorted", rank.of_size(F.col("n_values")).cast("int")).alias(name)
        for name, rank in ranks.items()
    ]
    return sorted_df.select(*keys, "n_values", *rank_exprs)


def _select_ranks_by_bracketing(
    values_df: DataFrame, keys: Sequence[str], ranks: dict[str, Rank]
) -> DataFrame:
    quantiles = sorted({rank.quantile for rank in ranks.values()})
    edge_quantiles = [
        min(1.0, max(0.0, q + sign * _BRACKET_MARGIN))
        for q in quantiles
        for sign in (-1, 1)
    ]
    sketch = F.percentile_approx("_value", edge_quantiles, _SKETCH_ACCURACY)
    brackets_df = materialize(
        values_df.groupBy(*order_keys_for_sort(keys)).agg(sketch.alias("_edges"))
    )
    clamped_value = _clamp_to_brackets(len(quantiles))
    clamped_df = lookup(values_df, brackets_df, keys).withColumns(
        {"_value": clamped_value, "_side": F.sign(F.col("_value") - clamped_value)}
    )
    return _select_ranks_by_counting(clamped_df, keys, ranks)


def _select_ranks_by_counting(
    values_df: DataFrame, keys: Sequence[str], ranks: dict[str, Rank]
) -> DataFrame:
    """Select the value at each rank by counting occurrences.

    ``_side`` is 0 for an unclamped value, and -1 or 1 if the original was below or above ``_value``.
    """
    return _select_ranks_from_counts(
        materialize(values_df.groupBy(*keys, "_value", "_side").count()), keys, ranks
    )


def _select_ranks_from_counts(
    counts_df: DataFrame, keys: Sequence[str], ranks: dict[str, Rank]
) -> DataFrame:
    order_by = ["_value", "_side"]
    count = F.col("count")
    cumulative_df = with_window_columns(
        counts_df,
        Grouping.measure(counts_df, keys),
        order_by,
        _reached=running_sum(count),
        n_values=group_sum(count),
    )
    value = F.when(F.col("_side") == 0, F.col("_value")).otherwise(
        F.raise_error("a rank lies outside its bracket")
    )
    rank_exprs = [
        F.min(
            F.when(
                (F.col("_reached") - rank.of_size(F.col("n_values"))).between(
                    0, count - 1
                ),
                value,
            )
        ).alias(name)
        for name, rank in ranks.items()
    ]
    return cumulative_df.groupBy(*keys, "n_values").agg(*rank_exprs)


def _clamp_to_brackets(n_brackets: int) -> Column:
    """Clamp values outside the brackets to a bracket edge, preserving order. Values inside are unchanged."""
    value, edges = F.col("_value"), F.col("_edges")
    capped_values = [
        F.when(value >= edges[2 * bracket], F.least(value, edges[2 * bracket + 1]))
        for bracket in range(n_brackets)
    ]
    return F.greatest(edges[0], *capped_values)
