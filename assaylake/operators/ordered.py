"""Ordered window functions over groups of any size.

A standard window sorts an entire group in one task. Here, heavy groups are range-partitioned into
consecutive segments. Each segment is windowed independently, and one summary row per segment
supplies the carry-over from the other segments. Light groups use a standard window.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from assaylake import settings
from assaylake.operators.skew import Grouping, order_keys_for_sort, lookup
from assaylake.workspace import materialize

_SEGMENT = "_segment"

_PRECEDING_FRAME = (Window.unboundedPreceding, -1)
_CUMULATIVE_FRAME = (Window.unboundedPreceding, Window.currentRow)
_UNBOUNDED_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)


@dataclass(frozen=True)
class SegmentedWindowFunction:
    """A window function decomposed into four steps so that it can be computed per segment."""

    within: Callable[[WindowSpec], Column]
    """Compute the local value over the ordered rows of one segment."""
    summary: Callable[[Column], Column]
    """Aggregate a segment into a summary, given the sort key of its rows."""
    across: Callable[[Column, WindowSpec], Column]
    """Compute a segment's carry-over from the ordered summaries of its group."""
    combine: Callable[[Column, Column], Column]
    """Combine the local value and the carry-over into the final value."""


def running_sum(value: Column) -> SegmentedWindowFunction:
    """Return the cumulative sum of a non-null value, including the current row."""
    return SegmentedWindowFunction(
        within=lambda window: F.sum(value).over(window.rowsBetween(*_CUMULATIVE_FRAME)),
        summary=lambda _: F.sum(value),
        across=lambda summary, window: F.sum(summary).over(
            window.rowsBetween(*_PRECEDING_FRAME)
        ),
        combine=lambda local, carry: local + F.coalesce(carry, F.lit(0)),
    )


def running_min(value: Column) -> SegmentedWindowFunction:
    """Return the cumulative minimum, including the current row."""
    return SegmentedWindowFunction(
        within=lambda window: F.min(value).over(window.rowsBetween(*_CUMULATIVE_FRAME)),
        summary=lambda _: F.min(value),
        across=lambda summary, window: F.min(summary).over(
            window.rowsBetween(*_PRECEDING_FRAME)
        ),
        combine=F.least,
    )


def row_number() -> SegmentedWindowFunction:
    """Return the 1-based row number within the group, as a long."""
    return running_sum(F.lit(1))


def group_sum(value: Column) -> SegmentedWindowFunction:
    """Return the sum over the entire group."""
    return SegmentedWindowFunction(
        within=lambda window: F.sum(value).over(window.rowsBetween(*_UNBOUNDED_FRAME)),
        summary=lambda _: F.sum(value),
        across=lambda summary, window: F.sum(summary).over(
            window.rowsBetween(*_UNBOUNDED_FRAME)
        ),
        combine=lambda _, carry: carry,
    )


def group_size() -> SegmentedWindowFunction:
    """Return the number of rows in the group."""
    return group_sum(F.lit(1))


def first_value(value: Column) -> SegmentedWindowFunction:
    """Return the value from the group's first row."""
    return SegmentedWindowFunction(
        within=lambda window: F.first(value).over(
            window.rowsBetween(*_CUMULATIVE_FRAME)
        ),
        summary=lambda sort_key: F.min_by(value, sort_key),
        across=lambda summary, window: F.first(summary).over(
            window.rowsBetween(*_CUMULATIVE_FRAME)
        ),
        combine=lambda _, carry: carry,
    )


def previous_value(value: Column) -> SegmentedWindowFunction:
    """Return the previous row's value, or null for the first row. ``value`` must be non-null (a struct works)."""
    return SegmentedWindowFunction(
        within=lambda window: F.lag(value).over(window),
        summary=lambda sort_key: F.max_by(value, sort_key),
        across=lambda summary, window: F.lag(summary).over(window),
        combine=F.coalesce,
    )


def next_value(value: Column) -> SegmentedWindowFunction:
    """Return the next row's value, or null for the last row. ``value`` must be non-null (a struct works)."""
    return SegmentedWindowFunction(
        within=lambda window: F.lead(value).over(window),
        summary=lambda sort_key: F.min_by(value, sort_key),
        across=lambda summary, window: F.lead(summary).over(window),
        combine=F.coalesce,
    )


def with_window_columns(
    df: DataFrame,
    grouping: Grouping,
    order_by: Sequence[str],
    **columns: SegmentedWindowFunction,
) -> DataFrame:
    """Add window columns. ``order_by`` sorts ascending with nulls first and must be unique within a group."""
    window = Window.partitionBy(*order_keys_for_sort(grouping.keys)).orderBy(*order_by)
    window_exprs = {
        name: window_func.within(window) for name, window_func in columns.items()
    }
    if grouping.heavy is None:
        return df.withColumns(window_exprs)
    light_df, heavy_df = grouping.split(df)
    return light_df.withColumns(window_exprs).unionByName(
        _apply_segmented_windows(heavy_df, grouping.keys, order_by, columns)
    )


def with_row_numbers(
    df: DataFrame, order_by: Sequence[str], output_column: str
) -> DataFrame:
    """Add consecutive 1-based row numbers without shuffling the table into a single partition."""
    single_group_df = df.withColumn("_table", F.lit(0))
    return _apply_segmented_windows(
        single_group_df, ["_table"], order_by, {output_column: row_number()}
    ).select(*df.columns, output_column)


def with_mean_ranks(
    df: DataFrame, grouping: Grouping, **rank_columns: str
) -> DataFrame:
    """Add the 1-based rank of each given non-null column. Tied values get their mean rank."""
    window_exprs = {
        name: mean_rank(grouping.keys, column) for name, column in rank_columns.items()
    }
    if grouping.heavy is None:
        return df.withColumns(window_exprs)
    light_df, heavy_df = grouping.split(df)
    ranked_df = heavy_df
    for name, column in rank_columns.items():
        keys = [*grouping.keys, column]
        tie_counts_df = materialize(
            heavy_df.groupBy(*keys).agg(F.count("*").alias("_ties"))
        )
        cumulative_df = _apply_segmented_windows(
            tie_counts_df,
            grouping.keys,
            [column],
            {"_last": running_sum(F.col("_ties"))},
        )
        rank = F.col("_last") - (F.col("_ties") - 1) / 2
        ranked_df = lookup(
            ranked_df, materialize(cumulative_df.select(*keys, rank.alias(name))), keys
        )
    return light_df.withColumns(window_exprs).unionByName(ranked_df)


def mean_rank(keys: Sequence[str], column: str) -> Column:
    """Return the mean rank using a standard window, for groups that are known to be small."""
    window = Window.partitionBy(*order_keys_for_sort(keys)).orderBy(column)
    return (F.rank().over(window) + F.count("*").over(window)) / 2


def top_k_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    rank_column: str,
) -> DataFrame:
    """Return the first ``k`` rows of each group, with their 1-based row number in ``rank_column``.

    Spark also applies the limit within each map task, so a hot group shuffles only ``k`` rows
    per task.
    """
    window = Window.partitionBy(*order_keys_for_sort(keys)).orderBy(*order_by)
    return df.withColumn(rank_column, F.row_number().over(window)).where(
        F.col(rank_column) <= k
    )


def _apply_segmented_windows(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    columns: dict[str, SegmentedWindowFunction],
) -> DataFrame:
    n_segments = settings.get_shuffle_partitions(df.sparkSession)
    # Range boundaries come from a random sample, so materialize to give both reads below the same segments.
    segmented_df = materialize(
        df.repartitionByRange(n_segments, *keys, *order_by).withColumn(
            _SEGMENT, F.spark_partition_id()
        )
    )
    segment_keys = [*keys, _SEGMENT]
    carry_columns = {name: f"_received_{name}" for name in columns}
    summaries_df = segmented_df.groupBy(*segment_keys).agg(
        *(
            window_func.summary(F.struct(*order_by)).alias(carry_columns[name])
            for name, window_func in columns.items()
        )
    )
    summary_window = Window.partitionBy(*keys).orderBy(_SEGMENT)
    carry_df = summaries_df.withColumns(
        {
            column: columns[name].across(F.col(column), summary_window)
            for name, column in carry_columns.items()
        }
    )
    segment_window = Window.partitionBy(*segment_keys).orderBy(*order_by)
    combined_exprs = {
        name: window_func.combine(
            window_func.within(segment_window), F.col(carry_columns[name])
        )
        for name, window_func in columns.items()
    }
    return (
        segmented_df.join(carry_df, segment_keys)
        .withColumns(combined_exprs)
        .drop(_SEGMENT, *carry_columns.values())
    )
