"""Pack documents into fixed-capacity training sequences, splitting only those that exceed the capacity.

Spark computes a histogram of chunk lengths, ``packing_plan`` turns it into packing patterns, and
Spark then assigns each chunk to a pattern slot of matching length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from assaylake import settings
from assaylake.llm.arrays import to_list_array, enumerate_segments
from assaylake.llm.frames import (
    map_batches,
    deduplicate_by_id,
    iter_text_blocks,
    unwrap,
    text_or_empty,
    wrap,
)
from assaylake.llm.packing_plan import PackingPlan, compute_pattern_counts
from assaylake.llm.tokenization import (
    ENCODING_BLOCK_BYTES,
    LibraryEncoder,
    compute_checksums,
)
from assaylake.workspace import materialize

_CHUNK_SCHEMA = (
    "doc_id long, piece int, start long, length long, ids_crc32 long, ids array<int>"
)


def chunk_documents(
    docs: DataFrame, tokenizer_file: str, end_id: int, capacity: int
) -> DataFrame:
    """Tokenize each ``text``, append ``end_id``, and split documents longer than ``capacity`` tokens.

    Only a document's first chunk can be partial. Each row has ``doc_id``, a zero-based ``piece`` index, its
    ``start`` in the document, ``length``, ``ids`` and their checksum ``ids_crc32``. Null or empty text
    yields only ``end_id``. Rows with a null id are dropped, and the rest are deduplicated by id.
    """
    encoder = LibraryEncoder(docs.sparkSession, tokenizer_file)

    def tokenize_and_chunk(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block, texts in iter_text_blocks(batches, size=ENCODING_BLOCK_BYTES):
            token_ids, offsets = encoder.encode(texts, end_id)
            doc_lengths = np.diff(offsets)
            doc_indices, chunk_indices = enumerate_segments(-(-doc_lengths // capacity))
            starts = np.maximum(
                chunk_indices * capacity - (-doc_lengths % capacity)[doc_indices], 0
            )
            chunk_offsets = np.append(offsets[doc_indices] + starts, len(token_ids))
            yield pa.record_batch(
                {
                    "doc_id": block["doc_id"].take(doc_indices),
                    "piece": chunk_indices.astype(np.int32),
                    "start": starts,
                    "length": np.diff(chunk_offsets),
                    "ids_crc32": compute_checksums(token_ids, chunk_offsets),
                    "ids": to_list_array(token_ids, chunk_offsets),
                }
            )

    texts = deduplicate_by_id(
        docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
    )
    return map_batches(texts, tokenize_and_chunk, _CHUNK_SCHEMA)


def pack_chunks(chunks: DataFrame, capacity: int) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and an ``offset`` in that sequence, both zero-based and without gaps.

    Chunks are keyed by ``doc_id`` and ``piece``, and must have a ``length`` from 1 to ``capacity``. The
    assignment depends only on these columns, so it is independent of row order and partitioning.
    """
    spark = chunks.sparkSession
    chunks = materialize(chunks)
    histogram = _length_histogram(chunks, capacity)
    plan = spark.sparkContext.broadcast(
        PackingPlan.of(compute_pattern_counts(histogram))
    )

    def assign_positions(lengths: pa.Array, ranks: pa.Array) -> pa.Array:
        positions = plan.value.place(lengths.to_numpy(), ranks.to_numpy())
        return pa.StructArray.from_arrays(positions, ["sequence_id", "offset"])

    # Avoid skew on common lengths (e.g. full chunks): rank within salted partitions, then add cumulative offsets.
    salt = F.pmod(
        F.xxhash64("doc_id", "piece"), F.lit(settings.get_shuffle_partitions(spark))
    )
    salted = wrap(
        chunks,
        length=F.col("length"),
        part=salt,
        doc_id=F.col("doc_id"),
        piece=F.col("piece"),
    )
    partition_sizes = chunks.groupBy("length", salt.alias("part")).agg(
        F.count("*").alias("n")
    )
    rank_offset = F.sum("n").over(Window.partitionBy("length").orderBy("part")) - F.col(
        "n"
    )
    local_rank = F.row_number().over(
        Window.partitionBy("length", "part").orderBy("doc_id", "piece")
    )
    packed_chunks = (
        salted.join(
            materialize(
                partition_sizes.select("length", "part", rank_offset.alias("before"))
            ),
            ["length", "part"],
        )
        .withColumn("rank", F.col("before") + local_rank - 1)
        .withColumn(
            "place",
            F.arrow_udf(assign_positions, "sequence_id long, offset long")(
                "length", "rank"
            ),
        )
    )
    return unwrap(packed_chunks.select("*", "place.*"), "sequence_id", "offset")


def assemble_sequences(packed_chunks: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its token ``ids`` and its chunks' ``doc_ids`` and ``offsets``."""
    sorted_chunks = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("pieces")
    return (
        packed_chunks.groupBy("sequence_id")
        .agg(sorted_chunks)
        .select(
            "sequence_id",
            F.flatten("pieces.ids").alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )


def _length_histogram(chunks: DataFrame, capacity: int) -> np.ndarray:
    length = F.when(F.col("length").between(1, capacity), F.col("length")).otherwise(0)
    histogram = np.zeros(capacity + 1, np.int64)
    for size, count in chunks.groupBy(length).count().collect():
        histogram[size] = count
    if histogram[0]:
        raise ValueError(
            f"{histogram[0]} pieces do not have a length from 1 to {capacity}"
        )
    return histogram
