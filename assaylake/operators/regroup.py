"""Shuffle long-format tables as lists, into partitions that fit in task memory.

A row of two ids and a number takes a few bytes in Parquet but about a hundred in memory. Tasks that
Spark sizes by bytes therefore spill when they sort or aggregate such rows, and a shuffle repeats
the ids for every number. These operators pack rows into lists and size partitions by row count.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField, StructType

from assaylake import settings
from assaylake.operators.skew import Grouping, order_keys_for_sort
from assaylake.workspace import materialize, release

# Minimum number of rows that justifies the overhead of a separate task.
_MIN_ROWS = 10_000


def collect_lists_per_batch(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Group each Arrow batch by ``keys``, collecting every other column into a list.

    There is no shuffle or sort, so a key may appear in multiple output rows.
    """
    value_fields = [field for field in df.schema if field.name not in keys]

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            group_keys, row_indices = group_batch_rows(batch, keys)
            grouped_values = batch.drop_columns(list(keys)).take(row_indices.flatten())
            list_arrays = [
                pa.ListArray.from_arrays(row_indices.offsets, column)
                for column in grouped_values.columns
            ]
            yield pa.record_batch(
                [*group_keys.columns, *list_arrays],
                [*keys, *grouped_values.column_names],
            )

    list_fields = [
        StructField(field.name, ArrayType(field.dataType)) for field in value_fields
    ]
    return df.mapInArrow(
        aggregate_batches, StructType([*(df.schema[key] for key in keys), *list_fields])
    )


def explode_lists(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Explode the parallel lists in ``columns`` into one row per element, preserving partitioning."""
    return df.select(
        *(name for name in df.columns if name not in columns),
        F.inline(F.arrays_zip(*columns)),
    )


def collect_lists(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Collect non-key columns into parallel lists, one row per key. Each key's data must fit in a single row."""
    return concat_lists_by_key(
        collect_lists_per_batch(df, keys),
        keys,
        [name for name in df.columns if name not in keys],
    )


def concat_lists_by_key(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Concatenate the parallel lists in ``columns`` across rows, returning one row per key."""
    chunks_df = df.groupBy(*order_keys_for_sort(keys)).agg(
        F.collect_list(F.struct(*columns)).alias("_pieces")
    )
    return chunks_df.select(
        *keys, *(F.flatten(F.col("_pieces")[name]).alias(name) for name in columns)
    )


def repartition_by_size(df: DataFrame, keys: Sequence[str], n_rows: int) -> DataFrame:
    """Repartition by ``keys`` so partitions fit in task memory. ``n_rows`` is the count before packing into lists."""
    spark = df.sparkSession
    if n_rows <= settings.get_max_task_rows(spark):
        return df.repartition(*keys)
    n_cores = spark.sparkContext.defaultParallelism
    return df.repartition(
        n_cores
        * math.ceil(
            n_rows / max(settings.get_rows_per_partition(spark), _MIN_ROWS) / n_cores
        ),
        *keys,
    )


def repartition_unskewed(
    df: DataFrame, keys: Sequence[str], n_copies: int
) -> tuple[DataFrame, DataFrame]:
    """Return the light groups repartitioned by ``keys``, and the heavy groups without repartitioning.

    Partitions are sized so that a task can hold ``n_copies`` of its rows in memory.
    """
    counts_df = materialize(df.groupBy(*keys).count())
    grouping = Grouping.weigh(
        counts_df, keys, F.col("count"), settings.get_max_task_rows(df.sparkSession)
    )
    n_rows = counts_df.agg(F.sum("count")).first()[0] or 0
    release(counts_df)
    light_df, heavy_df = grouping.split(df)
    return repartition_by_size(light_df, keys, n_copies * n_rows), heavy_df


def regroup(
    df: DataFrame, partition_keys: Sequence[str], list_columns: Sequence[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Return the light groups repartitioned by ``partition_keys``, and any heavy groups without repartitioning.

    ``list_columns`` are the columns that vary from row to row. They are packed into lists for the shuffle.
    """
    counts_df = materialize(df.groupBy(*partition_keys).count())
    grouping = Grouping.weigh(
        counts_df,
        partition_keys,
        F.col("count"),
        settings.get_rows_per_partition(df.sparkSession),
    )
    n_rows = counts_df.agg(F.sum("count")).first()[0] or 0
    release(counts_df)
    light_df, heavy_df = (df, None) if grouping.heavy is None else grouping.split(df)
    keys = [
        *partition_keys,
        *(name for name in df.columns if name not in (*partition_keys, *list_columns)),
    ]
    repartitioned_df = repartition_by_size(
        collect_lists_per_batch(light_df, keys), partition_keys, n_rows
    )
    return (
        explode_lists(repartitioned_df.sortWithinPartitions(*keys), list_columns),
        heavy_df,
    )


def group_batch_rows(
    batch: pa.RecordBatch, keys: Sequence[str]
) -> tuple[pa.RecordBatch, pa.ListArray]:
    """Return the distinct keys of a non-empty batch in order of first appearance, and each key's row indices."""
    indexed_table = pa.table(batch.select(list(keys))).append_column(
        "_row", pa.array(np.arange(len(batch)))
    )
    groups = indexed_table.group_by(list(keys), use_threads=False).aggregate(
        [("_row", "min"), ("_row", "list")]
    )
    groups = groups.sort_by("_row_min")
    return (
        batch.select(list(keys)).take(groups["_row_min"].combine_chunks()),
        groups["_row_list"].combine_chunks(),
    )
