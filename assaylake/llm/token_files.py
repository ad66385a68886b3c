"""Read and write a tokenized corpus as ORC files.

``documents/`` is range-partitioned and sorted by ``doc_id``, with one file per shard and one row per
document. ORC run-length encodes the token ids and stores them in stripes that tasks read independently.
Stripe and row group statistics, plus a Bloom filter on ``doc_id``, enable data skipping on lookups.
``shards/`` holds each file's offset in the global token stream. It is written last and acts as a
commit marker: a corpus without it is incomplete and cannot be read.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from assaylake import settings
from assaylake.llm.arrays import to_list_array, lengths_to_offsets
from assaylake.llm.frames import (
    map_batches,
    deduplicate_by_id,
    iter_text_blocks,
    text_or_empty,
)
from assaylake.llm.tokenization import (
    ENCODING_BLOCK_BYTES,
    LibraryEncoder,
    compute_checksums,
)

# Keeps the shard table small enough to compute its running total in one task and to broadcast.
MAX_SHARDS = 1 << 20

_DOCUMENTS_SCHEMA = (
    "doc_id long, shard int, start_in_shard long, n_tokens long, ids array<int>"
)
_SHARDS_SCHEMA = "shard int, shard_start long, shard_tokens long"


@dataclass(frozen=True)
class TokenFileLayout:
    """ORC stripe, index and compression settings for token files."""

    stripe_bytes: int = 16 << 20
    rows_per_index_entry: int = 1000
    bloom_false_positives: float = 0.01
    compression: str = "zstd"

    def options(self) -> dict[str, object]:
        return {
            "compression": self.compression,
            "orc.stripe.size": self.stripe_bytes,
            "orc.rows.between.memory.checks": self.rows_per_index_entry,
            "orc.row.index.stride": self.rows_per_index_entry,
            "orc.bloom.filter.columns": "doc_id",
            "orc.bloom.filter.fpp": self.bloom_false_positives,
        }


def write_tokens(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int,
    n_shards: int | None = None,
    layout: TokenFileLayout = TokenFileLayout(),
) -> None:
    """Tokenize each ``text``, append ``end_id``, and write the token ids to a new directory sorted by ``doc_id``.

    Writes up to ``n_shards`` files, by default one per shuffle partition. A null or empty text is stored
    as just ``end_id``. Rows with a null ``doc_id`` are dropped and the rest are deduplicated by ``doc_id``.
    """
    spark = docs.sparkSession
    encoder = LibraryEncoder(spark, tokenizer_file)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId()
        tokens_written = 0
        for rows, texts in iter_text_blocks(batches, size=ENCODING_BLOCK_BYTES):
            ids, offsets = encoder.encode(texts, end_id)
            yield pa.record_batch(
                {
                    "doc_id": rows["doc_id"],
                    "shard": np.full(len(texts), shard, np.int32),
                    "start_in_shard": tokens_written + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": to_list_array(ids, offsets),
                }
            )
            tokens_written += len(ids)

    (
        deduplicate_by_id(
            docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
        )
        .repartitionByRange(
            min(n_shards or settings.get_shuffle_partitions(spark), MAX_SHARDS),
            "doc_id",
        )
        .sortWithinPartitions("doc_id")
        .transform(map_batches, encode_batches, _DOCUMENTS_SCHEMA)
        .write.options(**layout.options())
        .orc(f"{path}/documents")
    )
    shard_sizes = (
        _read_documents(spark, path)
        .groupBy("shard")
        .agg(F.sum("n_tokens").alias("shard_tokens"))
    )
    shard_start = F.sum("shard_tokens").over(Window.orderBy("shard")) - F.col(
        "shard_tokens"
    )
    shard_sizes.select(
        "shard", shard_start.alias("shard_start"), "shard_tokens"
    ).write.orc(f"{path}/shards")


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Read each document's ``doc_id``, global token offset ``start``, ``n_tokens`` and ``ids``.

    Filters on ``doc_id`` are pushed down to the ORC indexes.
    """
    shards = spark.read.schema(_SHARDS_SCHEMA).orc(f"{path}/shards")
    start = (F.col("shard_start") + F.col("start_in_shard")).alias("start")
    return (
        _read_documents(spark, path)
        .join(F.broadcast(shards), "shard")
        .select("doc_id", start, "n_tokens", "ids")
    )


def ids_crc32(ids: Column | str) -> Column:
    """Return the CRC-32 of each token id array, serialized as little-endian unsigned 32-bit integers."""

    def checksum(id_lists: pa.Array) -> pa.Array:
        offsets = lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        return pa.array(
            compute_checksums(id_lists.flatten().to_numpy(), offsets), pa.int64()
        )

    return F.arrow_udf(checksum, "long")(ids)


def _read_documents(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_DOCUMENTS_SCHEMA).orc(f"{path}/documents")
