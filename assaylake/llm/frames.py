"""DataFrame utilities shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from assaylake.llm.texts import BLOCK_BYTES, Texts
from assaylake.operators.skew import lookup

ROW = "row"
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 1 << 21

Columns = Sequence[np.ndarray | pa.Array | list]


def valid_text() -> Column:
    """Return ``text`` as valid UTF-8, substituting the replacement character for invalid bytes."""
    return F.make_valid_utf8(F.col("text").cast("string"))


def text_or_empty() -> Column:
    """Return ``text`` as valid UTF-8, with nulls replaced by empty strings."""
    return F.coalesce(valid_text(), F.lit(""))


def map_batches(
    rows: DataFrame,
    work: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: StructType | str,
) -> DataFrame:
    """Run ``mapInArrow`` on wide rows while limiting off-heap memory use.

    Spark's default batch of 10,000 documents takes tens of megabytes, with several copies held by the
    JVM and the Python worker. Unless the session already has a limit, this caps batches at ``BATCH_BYTES``.
    The setting is not restored because the result is evaluated lazily. Rows over the limit are not split.
    """
    conf = rows.sparkSession.conf
    if conf.get(BATCH_BYTES_SETTING, None) is None:
        conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)

    def map_and_release_memory(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from work(batches)
        # Python workers are reused across tasks and would otherwise retain their peak memory allocation.
        pa.default_memory_pool().release_unused()
        pa.system_memory_pool().release_unused()

    return rows.mapInArrow(map_and_release_memory, schema)


def iter_text_blocks(
    batches: Iterable[pa.RecordBatch], size: int = BLOCK_BYTES
) -> Iterator[tuple[pa.RecordBatch, Texts]]:
    """Split a task's batches into blocks of about ``size`` bytes of text, yielding each block with its texts."""
    for batch in batches:
        for row_slice, texts in Texts.of(batch["text"]).blocks(size):
            yield batch[row_slice], texts


def wrap(rows: DataFrame, **temp_columns: Column) -> DataFrame:
    """Nest the input columns in the ``ROW`` struct to avoid name collisions with temporary columns."""
    return rows.select(
        F.struct("*").alias(ROW),
        *(column.alias(name) for name, column in temp_columns.items()),
    )


def wrap_except_text(rows: DataFrame, **temp_columns: Column) -> DataFrame:
    """Like ``wrap``, but move ``text`` to a temporary column. Pass its name to ``unwrap`` to restore it."""
    return wrap(rows, **temp_columns, text=valid_text()).withColumn(
        ROW, F.col(ROW).withField("text", F.lit(""))
    )


def unwrap(rows: DataFrame, *result_cols: str) -> DataFrame:
    """Restore the input columns. Result columns replace those with the same name or are appended."""
    input_cols = rows.schema[ROW].dataType.names
    columns = [
        name.lower() if name.lower() in result_cols else F.col(ROW)[name].alias(name)
        for name in input_cols
    ]
    return rows.select(
        *columns,
        *(name for name in result_cols if name not in map(str.lower, input_cols)),
    )


def annotate(
    rows: DataFrame,
    columns_ddl: str,
    compute_columns: Callable[[Texts], Columns],
    size: int = BLOCK_BYTES,
) -> DataFrame:
    """Add the columns declared in ``columns_ddl`` by applying ``compute_columns`` to each block of ``text``."""
    added_schema = StructType.fromDDL(columns_ddl)
    arrow_types = [to_arrow_type(field.dataType) for field in added_schema]
    wrapped = wrap(rows.withColumn("text", valid_text()))

    def annotate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice, texts in Texts.of(batch[ROW].field("text")).blocks(size):
                arrays = [
                    pa.array(column, dtype)
                    for column, dtype in zip(
                        compute_columns(texts), arrow_types, strict=True
                    )
                ]
                yield pa.record_batch(
                    [batch[ROW][row_slice], *arrays], [ROW, *added_schema.names]
                )

    return unwrap(
        map_batches(
            wrapped, annotate_batches, StructType([*wrapped.schema, *added_schema])
        ),
        *added_schema.names,
    )


def deduplicate_by_id(
    rows: DataFrame, id_col: str = "doc_id", content_col: str = "text"
) -> DataFrame:
    """Drop rows with a null id and keep one row per id.

    The row with the greatest ``content_col`` value is kept, so non-null content is preferred. Ids are almost
    always unique, so the id column is checked first to avoid shuffling the content when there are no duplicates.
    """
    rows = rows.where(F.col(id_col).isNotNull())
    if rows.groupBy(id_col).agg(F.count("*").alias("n")).agg(F.max("n")).first()[0] in (
        None,
        1,
    ):
        return rows
    ranked = wrap(
        rows,
        id=F.col(id_col),
        rank=F.struct(content_col, F.xxhash64(F.struct("*").cast("string"))),
    )
    return unwrap(ranked.groupBy("id").agg(F.max_by(ROW, "rank").alias(ROW)))


def filter_by_ids(rows: DataFrame, ids: DataFrame, how: str = "left_semi") -> DataFrame:
    """Keep rows whose ``doc_id`` is in the materialized ``ids`` table, or exclude them with ``left_anti``."""
    return unwrap(
        lookup(
            wrap(rows, doc_id=F.col("doc_id")), ids.select("doc_id"), ["doc_id"], how
        )
    )


def bucket_counts(
    rows: DataFrame,
    group: Column,
    n_groups: int,
    n_buckets: int,
    hash_features: Callable[[Texts], np.ndarray],
) -> np.ndarray:
    """Count the hashed features of all texts into an ``n_groups`` by ``n_buckets`` matrix.

    Each task pre-aggregates its own counts, so neither the shuffle size nor the result size depends on
    feature frequency.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((n_groups, n_buckets), np.int64)
        for batch in batches:
            group_ids = batch["group"].to_numpy()
            for group_id in np.unique(group_ids):
                for _, texts in Texts.of(
                    batch["text"].filter(group_ids == group_id)
                ).blocks():
                    counts[group_id] += np.bincount(
                        hash_features(texts), minlength=n_buckets
                    )
        cells = np.flatnonzero(counts)
        yield pa.record_batch({"cell": cells, "n": counts.ravel()[cells]})

    partial_counts = map_batches(
        rows.select(group.alias("group"), text_or_empty().alias("text")),
        count_partition,
        "cell long, n long",
    )
    totals = partial_counts.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(n_groups * n_buckets, np.int64)
    counts[totals["cell"].to_numpy()] = totals["n"].to_numpy()
    return counts.reshape(n_groups, n_buckets)


def collect_training_sample(
    rows: DataFrame, max_rows: int, max_bytes: int, seed: int
) -> pa.Table:
    """Collect up to ``max_rows`` distinct, untruncated rows totalling at most ``max_bytes`` of ``text``.

    Rows are sampled by content hash, so the result is independent of row order and duplicates.
    Selection uses only hashes and sizes; a second scan fetches the selected rows.
    """
    hashed_df = wrap(
        rows,
        draw=F.xxhash64(F.lit(seed), *rows.columns),
        size=F.octet_length(text_or_empty()),
    )
    selected_hashes, remaining_bytes = [], max_bytes
    for row_hash, size in (
        hashed_df.select("draw", "size")
        .distinct()
        .orderBy("draw")
        .limit(max_rows)
        .collect()
    ):
        if size <= remaining_bytes:
            selected_hashes.append(row_hash)
            remaining_bytes -= size
    selected_df = rows.sparkSession.createDataFrame(
        pa.table({"draw": pa.array(selected_hashes, pa.int64())})
    )
    sample = (
        hashed_df.join(F.broadcast(selected_df), "draw", "left_semi")
        .dropDuplicates(["draw"])
        .toArrow()
    )
    return pa.Table.from_struct_array(sample.sort_by("draw")[ROW].combine_chunks())
