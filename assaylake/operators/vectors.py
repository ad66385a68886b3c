"""Vector operations and NumPy kernels for DataFrames with a ``values`` array column.

Spark handles partitioning and aggregates the partial results; NumPy only does the arithmetic,
one batch at a time. Missing values are null in Spark and NaN in NumPy.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import count, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from assaylake.operators.regroup import collect_lists, group_batch_rows
from assaylake.operators.skew import order_keys_for_sort

# Takes a group name and a matrix with one row per vector.
Kernel = Callable[[str, np.ndarray], np.ndarray]

_Chunk = tuple[str, int, np.ndarray]
_CHUNK_SCHEMA = "name string, piece bigint, values array<double>"
_N_CHUNKS = 256


def assemble_vectors(
    df: DataFrame,
    keys: Sequence[str],
    value: Column,
    size: Column,
    colocated: bool = False,
) -> DataFrame:
    """Build one vector per key, with each row's value at its 1-based ``position`` and null elsewhere.

    A row with a null position contributes no value but still produces a vector for its key. Set
    ``colocated`` to avoid a shuffle when the input is already partitioned by a subset of the keys.
    """
    entries_df = df.select(
        *keys, "position", F.when(F.col("position").isNotNull(), value).alias("value")
    )
    if colocated:
        entry = F.struct("position", "value")
        grouped_df = entries_df.groupBy(*order_keys_for_sort(keys)).agg(
            F.collect_list(entry).alias("_entries")
        )
        lists_df = grouped_df.select(*keys, "_entries.position", "_entries.value")
    else:
        lists_df = collect_lists(entries_df, keys)
    return lists_df.select(*keys, vector_from_lists(size).alias("values"))


def vector_from_lists(size: Column) -> Column:
    """Build a dense vector from the parallel ``position`` and ``value`` arrays, as in ``assemble_vectors``."""
    positions = F.col("position")
    missing_positions = F.array_except(
        F.slice(F.sequence(F.lit(0), size), 2, size), positions
    )
    padded_entries = F.arrays_zip(
        F.concat(positions, missing_positions).alias("position"), "value"
    )
    # Entries with a null position sort first, so slice from the end.
    return F.slice(
        F.sort_array(padded_entries)["value"], -F.greatest(size, F.lit(1)), size
    )


def fill_nulls_with_zero(vector: Column | str) -> Column:
    """Replace the null elements of a vector with 0."""
    return F.transform(vector, lambda x: F.coalesce(x, F.lit(0.0)))


def dot(left: Column | str, right: Column | str) -> Column:
    """Return the dot product of two vectors, which must not contain nulls."""
    products = F.zip_with(left, right, lambda a, b: a * b)
    return F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x)


def length(vector: Column | str) -> Column:
    """Return the Euclidean (L2) norm of a vector, which must not contain nulls."""
    return F.sqrt(F.aggregate(vector, F.lit(0.0), lambda acc, x: acc + x * x))


def subtract_vectors(left: Column | str, right: Column | str) -> Column:
    """Subtract ``right`` from ``left`` element-wise."""
    return F.zip_with(left, right, lambda a, b: a - b)


def sum_vectors(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the count (``n_vectors``) and element-wise sum (``total``) per key, with map-side pre-aggregation."""

    def sum_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The last key may continue in the next batch. Carry it over so sorted input yields one row per key.
        carryover: list[pa.RecordBatch] = []
        for batch in filter(len, batches):
            columns = zip(
                *(part.cast(batch.schema).columns for part in [*carryover, batch])
            )
            sums = _sum_by_key(
                pa.record_batch(
                    list(map(pa.concat_arrays, columns)), batch.column_names
                ),
                keys,
            )
            yield sums.slice(0, len(sums) - 1)
            carryover = [sums.take([len(sums) - 1])]
        yield from carryover

    input_df = df.select(
        *keys,
        F.lit(1).cast("bigint").alias("n_vectors"),
        F.col("values").alias("total"),
    )
    schema = input_df.schema.toNullable()
    partial_sums_df = input_df.mapInArrow(sum_batches, schema).repartition(*keys)
    return partial_sums_df.sortWithinPartitions(*order_keys_for_sort(keys)).mapInArrow(
        sum_batches, schema
    )


def sum_statistic(
    df: DataFrame, group_col: str, statistic: Kernel
) -> dict[str, np.ndarray]:
    """Sum a statistic over all batches and return one flat array per group.

    The sums are collected to the driver, so the number of groups must be small and the
    statistic's size must depend on the model rather than the row count. Each task splits its
    partial sum into chunks to distribute the final aggregation across many tasks.
    """

    def compute_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[_Chunk]:
        for name, group_batch in _split_batches_by_group(batches, group_col):
            values = statistic(name, as_matrix(group_batch["values"])).ravel()
            yield from zip(repeat(name), count(), np.array_split(values, _N_CHUNKS))

    def read_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[_Chunk]:
        for batch in batches:
            yield from zip(
                *(column.to_numpy(zero_copy_only=False) for column in batch.columns)
            )

    sums = (
        df.select(group_col, "values")
        .mapInArrow(lambda batches: _sum_chunks(compute_chunks(batches)), _CHUNK_SCHEMA)
        .repartition("name", "piece")
        .mapInArrow(lambda batches: _sum_chunks(read_chunks(batches)), _CHUNK_SCHEMA)
        .toArrow()
        .sort_by("piece")
        .combine_chunks()
    )
    return {
        name: batch["values"].flatten().to_numpy()
        for name, batch in _split_batches_by_group(sums.to_batches(), "name")
    }


def with_mapped_vectors(
    df: DataFrame, group_col: str, output_col: str, kernel: Kernel
) -> DataFrame:
    """Add the array column ``output_col``, which holds the kernel's output row for each vector."""

    def apply_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group_name, group_batch in _split_batches_by_group(batches, group_col):
            yield group_batch.append_column(
                output_col,
                as_lists(kernel(group_name, as_matrix(group_batch["values"]))),
            )

    return df.mapInArrow(
        apply_kernel,
        StructType([*df.schema, StructField(output_col, ArrayType(DoubleType()))]),
    )


def as_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty Arrow column of equal-length lists to a NumPy matrix."""
    flat_values = pc.list_flatten(vectors).to_numpy(zero_copy_only=False)
    return flat_values.reshape(len(vectors), len(flat_values) // len(vectors))


def as_lists(matrix: np.ndarray) -> pa.Array:
    """Convert a NumPy matrix to an Arrow column with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def _sum_by_key(batch: pa.RecordBatch, keys: Sequence[str]) -> pa.RecordBatch:
    """Sum a batch's vectors and counts by key. Vector lengths may differ; nulls are ignored, as in SQL ``sum``."""
    groups, row_indices = group_batch_rows(batch, keys)
    sorted_batch = batch.take(row_indices.flatten())
    group_starts = row_indices.offsets.to_numpy()[:-1]
    lengths = sorted_batch["total"].value_lengths().fill_null(0).to_numpy()
    elements = sorted_batch["total"].flatten()
    offsets = np.append(0, np.cumsum(np.maximum.reduceat(lengths, group_starts)))
    index_shifts = np.repeat(offsets[:-1], row_indices.value_lengths()) - (
        np.cumsum(lengths) - lengths
    )
    output_indices = np.arange(len(elements)) + np.repeat(index_shifts, lengths)
    sums = np.bincount(output_indices, elements.fill_null(0.0).to_numpy())
    null_mask = (
        np.bincount(output_indices, elements.is_valid().to_numpy(zero_copy_only=False))
        == 0
    )
    totals = pa.ListArray.from_arrays(
        offsets.astype(np.int32), pa.array(sums, pa.float64(), mask=null_mask)
    )
    counts = np.add.reduceat(sorted_batch["n_vectors"].to_numpy(), group_starts)
    return pa.record_batch([*groups.columns, counts, totals], batch.column_names)


def _sum_chunks(chunks: Iterable[_Chunk]) -> Iterator[pa.RecordBatch]:
    totals: dict[tuple[str, int], np.ndarray] = {}
    for name, chunk_index, values in chunks:
        totals[name, chunk_index] = totals.get((name, chunk_index), 0.0) + values
    if totals:
        yield pa.record_batch(
            [*map(list, zip(*totals)), list(totals.values())],
            ["name", "piece", "values"],
        )


def _split_batches_by_group(
    batches: Iterable[pa.RecordBatch], group_col: str
) -> Iterator[tuple[str, pa.RecordBatch]]:
    for batch in batches:
        for name in pc.unique(batch[group_col]):
            yield name.as_py(), batch.filter(pc.equal(batch[group_col], name))
