"""Join each matrix line to its file's header, scaling to any number and size of files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assaylake.functions.text import remaining_fields, strip_matrix_line
from assaylake.operators.records import header_lines
from assaylake.operators.skew import is_small_numeric_table, fits_broadcast
from assaylake.workspace import materialize

# Sentinel label count for a header that is not valid UTF-8.
UNDECODABLE = -1

_BLOCK_BITS = 6


def parse_matrix_headers(lines: DataFrame) -> DataFrame:
    """Return each file's ``labels``: the header fields after the first, or null if the header is not valid UTF-8."""
    labels = F.when(
        F.is_valid_utf8("line"), remaining_fields(strip_matrix_line("line"))
    )
    return header_lines(lines).select("file_id", "layer", labels.alias("labels"))


def with_label_counts(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Add ``n_labels``. A broadcast join avoids shuffling the lines for up to millions of files."""
    label_counts = _count_labels(headers).drop("labels")
    return (
        lines.join(F.broadcast(label_counts), "file_id", "left")
        if is_small_numeric_table(label_counts)
        else _salted_join(lines, label_counts)
    )


def with_labels(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Add ``labels`` and ``n_labels``. Lines are shuffled only if even the distinct headers are too large to broadcast."""
    headers = _count_labels(headers)
    if fits_broadcast(headers):
        return lines.join(F.broadcast(headers), "file_id", "left")
    header_hash = F.unhex(F.sha2(F.to_json(F.struct("labels")), 256)).alias("header")
    hashes_by_file = materialize(headers.select("file_id", header_hash))
    if fits_broadcast(hashes_by_file):
        # dropDuplicates sorts the labels, so defer it until the data is known to be small.
        first_files = hashes_by_file.groupBy("header").agg(
            F.min("file_id").alias("file_id")
        )
        first_headers = headers.join(F.broadcast(first_files), "file_id", "left_semi")
        if fits_broadcast(first_headers):
            distinct_headers = materialize(
                first_headers.select("labels", "n_labels", header_hash).dropDuplicates(
                    ["header"]
                )
            )
            lines_with_hash = lines.join(F.broadcast(hashes_by_file), "file_id", "left")
            return lines_with_hash.join(
                F.broadcast(distinct_headers), "header", "left"
            ).drop("header")
    return _salted_join(lines, headers)


def _count_labels(headers: DataFrame) -> DataFrame:
    return headers.select(
        "file_id",
        "labels",
        F.coalesce(F.array_size("labels"), F.lit(UNDECODABLE)).alias("n_labels"),
    )


def _salted_join(lines: DataFrame, file_metadata: DataFrame) -> DataFrame:
    """Salt the join by blocks of 64 lines, replicating the file's row (about one line in size) to each block.

    Rows are replicated in a tree with a fan-out of 64, so no single task creates every replica for a huge file.
    Sort-merge joins are hinted because Spark would estimate headers by their compressed size and broadcast them all.
    """
    max_line_no = lines.agg(F.max("line_no")).first()[0] or 0
    replicas = file_metadata.withColumn("block", F.lit(0))
    for bits in reversed(range(_BLOCK_BITS, max_line_no.bit_length(), _BLOCK_BITS)):
        blocks = lines.select(
            "file_id", F.shiftright("line_no", bits).alias("finer")
        ).distinct()
        blocks_with_parent = blocks.withColumn(
            "block", F.shiftright("finer", _BLOCK_BITS)
        )
        child_replicas = blocks_with_parent.join(
            replicas.hint("merge"), ["file_id", "block"]
        )
        replicas = child_replicas.drop("block").withColumnRenamed("finer", "block")
    salted_lines = lines.withColumn("block", F.shiftright("line_no", _BLOCK_BITS))
    return salted_lines.join(replicas.hint("merge"), ["file_id", "block"], "left").drop(
        "block"
    )
