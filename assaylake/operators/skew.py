"""Skewed key detection and skew-aware joins and aggregations."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    NumericType,
    StringType,
    StructType,
)

from assaylake import settings
from assaylake.functions.numbers import hash_bucket
from assaylake.workspace import materialize

PARTS = "_parts"

_GROUP_HASH = "_group_hash"
_SALT = "_salt"
_WORD_BYTES = 8
_ROW_OVERHEAD_BYTES = 32

# Expected number of sampled rows for a group exactly at the row limit. This is large enough that
# skew detection is very unlikely to miss a group twice that size.
_SAMPLES_AT_THRESHOLD = 200

# Cap the skewed group table (two numbers per group) so it can always be broadcast. Any group beyond
# the cap has under two millionths of the rows and uses the regular path, which is still exact.
_MAX_SKEWED_GROUPS = 500_000
_MAX_BROADCAST_NUMBERS = 8_000_000


@dataclass(frozen=True)
class Grouping:
    """Grouping keys and their skewed groups, meaning those too large for a single task.

    Use ``Grouping.measure`` to detect skew from the data, or ``Grouping(keys)`` to assume no skew
    when group sizes are bounded by construction. The choice affects only load balancing, not
    results. Keys must not be null.
    """

    keys: tuple[str, ...]
    heavy: DataFrame | None = None
    """The key hash and ``PARTS`` count of each skewed group, or None if there is no skew."""

    @classmethod
    def measure(
        cls, rows: DataFrame, keys: Sequence[str], distinct: Sequence[str] = ()
    ) -> Grouping:
        """Detect skewed groups by sampling the key columns in a single scan with minimal shuffle.

        If ``distinct`` is given, group size is the distinct count of those columns.
        """
        max_task_rows = settings.get_max_task_rows(rows.sparkSession)
        sample_threshold = min(max_task_rows, _SAMPLES_AT_THRESHOLD)
        sample_df = rows.select(*keys, *distinct)
        if distinct:
            # Sample by hash so that duplicates do not increase a value's probability of being selected.
            sample_df = sample_df.where(
                hash_bucket(max_task_rows, *keys, *distinct) < sample_threshold
            ).distinct()
        else:
            sample_df = sample_df.sample(sample_threshold / max_task_rows, seed=0)
        return cls.weigh(sample_df, keys, F.lit(1), sample_threshold)

    @classmethod
    def measure_together(
        cls, rows: DataFrame, *key_lists: Sequence[str]
    ) -> list[Grouping]:
        """Detect skew like ``measure``, for several sets of grouping keys in a single scan."""
        spark = rows.sparkSession
        max_task_rows = settings.get_max_task_rows(spark)
        sample_threshold = min(max_task_rows, _SAMPLES_AT_THRESHOLD)
        all_skewed_groups = (
            rows.sample(sample_threshold / max_task_rows, seed=0)
            .select(
                F.posexplode(F.array(*map(_hash_keys, key_lists))).alias(
                    "index", _GROUP_HASH
                )
            )
            .groupBy("index", _GROUP_HASH)
            .agg(F.ceil(F.count("*") / sample_threshold).cast("int").alias(PARTS))
            .where(F.col(PARTS) > 1)
            .orderBy(F.desc(PARTS))
            .limit(_MAX_SKEWED_GROUPS)
            .toArrow()
        )
        groupings = []
        for index, keys in enumerate(key_lists):
            skewed_groups = all_skewed_groups.filter(
                pc.field("index") == index
            ).drop_columns("index")
            groupings.append(
                cls(
                    tuple(keys),
                    (
                        spark.createDataFrame(skewed_groups)
                        if skewed_groups.num_rows
                        else None
                    ),
                )
            )
        return groupings

    @classmethod
    def weigh(
        cls, rows: DataFrame, keys: Sequence[str], weight: Column, threshold: int
    ) -> Grouping:
        """Build a grouping that marks a group as skewed when its total row weight exceeds ``threshold``."""
        spark = rows.sparkSession
        skewed_groups = (
            rows.groupBy(_hash_keys(keys).alias(_GROUP_HASH))
            .agg(F.ceil(F.sum(weight) / threshold).cast("int").alias(PARTS))
            .where(F.col(PARTS) > 1)
            .orderBy(F.desc(PARTS))
            .limit(_MAX_SKEWED_GROUPS)
            .toArrow()
        )
        return cls(
            tuple(keys),
            spark.createDataFrame(skewed_groups) if skewed_groups.num_rows else None,
        )

    def with_parts(self, rows: DataFrame) -> DataFrame:
        """Add ``PARTS``, the number of tasks that each row's group needs."""
        if self.heavy is None:
            return rows.withColumn(PARTS, F.lit(1))
        return (
            rows.withColumn(_GROUP_HASH, _hash_keys(self.keys))
            .join(F.broadcast(self.heavy), _GROUP_HASH, "left")
            .select(*rows.columns, F.coalesce(PARTS, F.lit(1)).alias(PARTS))
        )

    def split(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``rows`` by group into a (non-skewed, skewed) pair of DataFrames."""
        with_parts_df = self.with_parts(rows)
        is_skewed = F.col(PARTS) > 1
        return with_parts_df.where(~is_skewed).drop(PARTS), with_parts_df.where(
            is_skewed
        ).drop(PARTS)


def size_in_bytes(table: DataFrame) -> int:
    """Compute a table's uncompressed in-memory size from its data, since the planner only estimates it."""
    column_sizes = [
        _estimate_bytes(F.col(field.name), field.dataType) for field in table.schema
    ]
    return (
        table.agg(F.sum(sum(column_sizes, F.lit(_ROW_OVERHEAD_BYTES)))).first()[0] or 0
    )


def fits_broadcast(table: DataFrame) -> bool:
    """Return whether a table's measured size is within the broadcast threshold."""
    return size_in_bytes(table) <= settings.get_broadcast_threshold(table.sparkSession)


def is_small_numeric_table(table: DataFrame) -> bool:
    """Return whether a table is all numeric and small enough to broadcast regardless of settings.

    Broadcasting it avoids shuffling very wide rows just to look up one or two numbers.
    """
    is_numeric = all(isinstance(field.dataType, NumericType) for field in table.schema)
    return is_numeric and table.count() * len(table.columns) <= _MAX_BROADCAST_NUMBERS


def lookup(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows``, which may have skewed join keys, to a lookup table with few rows per key.

    Uses a broadcast join if the table is small enough. Otherwise uses a shuffle join, salting
    each skewed key across as many tasks as it needs and replicating its lookup rows. The table
    is read more than once, so pass a stored or materialized one. ``how`` is ``inner``, ``left``,
    ``left_semi`` or ``left_anti``.
    """
    keys = list(keys)
    if fits_broadcast(table):
        return rows.join(F.broadcast(table), keys, how)
    return salted_join(rows, table, keys, how)


def lookup_with_hot_key_broadcast(
    rows: DataFrame, table: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Inner join to a stored lookup table whose ``count`` column holds each key's frequency in ``rows``.

    If the full table is too large to broadcast, hot keys are broadcast and only rare keys are shuffled.
    """
    lookup_df = table.drop("count")
    broadcast_threshold = settings.get_broadcast_threshold(table.sparkSession)
    lookup_bytes = size_in_bytes(lookup_df)
    if lookup_bytes <= broadcast_threshold:
        return rows.join(F.broadcast(lookup_df), list(keys))
    n_keys, n_rows = table.agg(F.count("*"), F.sum("count")).first()
    # Fewer than n keys can each have over 1/n of the rows. Reserve half the threshold for longer keys.
    max_broadcast_keys = n_keys * broadcast_threshold / lookup_bytes / 2
    hot_keys_df = table.where(F.col("count") * max_broadcast_keys > n_rows).drop(
        "count"
    )
    unmatched_df = lookup(rows, hot_keys_df, keys, "left_anti")
    return lookup(rows, hot_keys_df, keys).unionByName(
        salted_join(unmatched_df, lookup_df, keys)
    )


def salted_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Salt skewed keys and join, skipping ``lookup``'s broadcast check for tables that scale with ``rows``."""
    keys = list(keys)
    grouping = Grouping.measure(rows, keys)
    if grouping.heavy is None:
        return rows.join(table, keys, how)
    # Salting by input partition id spreads even identical rows and is deterministic across task retries.
    salted_df = grouping.with_parts(rows).withColumn(
        _SALT, F.spark_partition_id() % F.col(PARTS)
    )
    cast_df = table.withColumns(
        {key: F.col(key).cast(rows.schema.toNullable()[key].dataType) for key in keys}
    )
    replicated_df = grouping.with_parts(cast_df).withColumn(
        _SALT, explode_part_ids(F.col(PARTS))
    )
    return (
        salted_df.drop(PARTS)
        .join(replicated_df.drop(PARTS), [*keys, _SALT], how)
        .drop(_SALT)
    )


def with_group_aggregates(
    rows: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Add group-level aggregates to each row without shuffling an entire group to one task.

    ``rows`` is read twice, so pass a stored or materialized table.
    """
    return lookup(rows, materialize(rows.groupBy(*keys).agg(*aggregates)), keys)


def colocate(
    rows: DataFrame,
    keys: Sequence[str],
    shrink: Callable[[DataFrame], DataFrame],
    grouping: Grouping | None = None,
) -> DataFrame:
    """Repartition by ``keys`` so downstream joins, windows and aggregations on them avoid a shuffle.

    Skewed groups are first reduced with ``shrink``. If any group is still skewed, the repartition
    is skipped and downstream steps shuffle by their own finer-grained keys. Pass a precomputed
    ``grouping`` for ``keys`` to skip the initial skew detection scan.
    """
    grouping = grouping or Grouping.measure(rows, keys)
    if grouping.heavy is None:
        return rows.repartition(*keys)
    non_skewed_df, skewed_df = grouping.split(rows)
    reduced_df = materialize(shrink(skewed_df))
    rows = non_skewed_df.unionByName(reduced_df)
    return (
        rows.repartition(*keys)
        if Grouping.measure(reduced_df, keys).heavy is None
        else rows
    )


def reduce_colocated(
    rows: DataFrame,
    keys: Sequence[str],
    partition_keys: Sequence[str],
    **agg_funcs: Callable[[str], Column],
) -> DataFrame:
    """Aggregate columns by ``keys`` and ``colocate`` the result by ``partition_keys``, a subset of them.

    Skewed groups are aggregated twice, so each function must support re-aggregating its own
    output, as ``sum``, ``min`` and ``max`` do.
    """

    def aggregate(df: DataFrame) -> DataFrame:
        return df.groupBy(*keys).agg(
            *(agg_func(column).alias(column) for column, agg_func in agg_funcs.items())
        )

    return aggregate(
        colocate(rows.select(*keys, *agg_funcs), partition_keys, aggregate)
    )


def repartition_for_compute(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition small but compute-intensive data with a fixed count so Spark does not coalesce it by size."""
    return rows.repartition(settings.get_shuffle_partitions(rows.sparkSession), *keys)


def order_keys_for_sort(keys: Sequence[str]) -> list[str]:
    """Reverse a coarse-to-fine list of keys for faster sorting.

    Windows and collecting aggregates sort by their keys, and Spark compares most rows by a prefix
    of the first key alone.
    """
    return list(reversed(keys))


def explode_part_ids(n_parts: Column) -> Column:
    """Explode each row into one row per part id, from 0 to ``n_parts - 1``."""
    return F.explode(F.sequence(F.lit(0), n_parts - 1))


def _hash_keys(keys: Sequence[str]) -> Column:
    """Hash the keys to a fixed-size group id. At worst, a collision marks a non-skewed group as skewed."""
    return F.xxhash64(*keys)


def _estimate_bytes(column: Column, data_type: DataType) -> Column:
    word_bytes = F.lit(_WORD_BYTES).cast("long")
    if isinstance(data_type, (StringType, BinaryType)):
        return F.coalesce(word_bytes + F.octet_length(column), word_bytes)
    if isinstance(data_type, StructType):
        return sum(
            (
                _estimate_bytes(column[field.name], field.dataType)
                for field in data_type
            ),
            word_bytes,
        )
    if isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, NumericType
    ):
        return F.coalesce(word_bytes + word_bytes * F.array_size(column), word_bytes)
    if isinstance(data_type, ArrayType):
        array_bytes = F.aggregate(
            column,
            word_bytes,
            lambda acc, x: acc + _estimate_bytes(x, data_type.elementType),
        )
        return F.coalesce(array_bytes, word_bytes)
    return word_bytes
