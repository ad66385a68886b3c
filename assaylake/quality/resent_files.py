"""Detect files that were delivered more than once, before an append duplicates their rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assaylake.operators.reshape import union_all
from assaylake.operators.skew import lookup, with_group_aggregates
from assaylake.workspace import materialize

_FILE_KEY = ["source", "file_id"]
_FINGERPRINT_COLUMNS = ["source", "n_lines", "checksum"]


def find_duplicate_files(
    lines: DataFrame, line_hash: Column | None = None
) -> DataFrame:
    """Return the files that exactly duplicate a file from the same source with a smaller id.

    ``lines`` has columns ``source, file_id, line_no, line``. Candidates are found by checksum, which
    tasks can partially aggregate over any part of a file. Each candidate is compared line by line
    with only the first file sharing its checksum, so the number of comparisons is linear in the
    number of copies. Files that differ (checksum collisions) are compared among themselves the same way.
    """
    line_hash = F.xxhash64("line_no", "line") if line_hash is None else line_hash
    pending_df = materialize(
        lines.groupBy(*_FILE_KEY)
        .agg(
            (F.count("*") - 1).alias("n_lines"), F.bit_xor(line_hash).alias("checksum")
        )
        .where(F.col("n_lines") > 0)
    )
    duplicate_dfs = []
    while True:
        with_original_df = with_group_aggregates(
            pending_df, _FINGERPRINT_COLUMNS, F.min("file_id").alias("original_file_id")
        )
        compared_df = _flag_exact_copies(
            lines,
            materialize(
                with_original_df.where(F.col("file_id") > F.col("original_file_id"))
            ),
        )
        duplicate_dfs.append(
            compared_df.where("is_copy").select(
                *_FILE_KEY, "original_file_id", "n_lines"
            )
        )
        pending_df = compared_df.where(~F.col("is_copy")).select(
            "file_id", *_FINGERPRINT_COLUMNS
        )
        if pending_df.isEmpty():
            return union_all(duplicate_dfs)


def _flag_exact_copies(lines: DataFrame, candidates: DataFrame) -> DataFrame:
    """Add ``is_copy``: whether a candidate file matches its ``original_file_id`` on every line."""
    originals_df = candidates.select(
        "source", F.col("original_file_id").alias("file_id")
    ).distinct()
    original_lines_df = materialize(
        lookup(lines, originals_df, _FILE_KEY).withColumnsRenamed(
            {"file_id": "original_file_id", "line": "original_line"}
        )
    )
    line_pairs_df = lookup(
        lookup(lines, candidates, _FILE_KEY),
        original_lines_df,
        ["source", "original_file_id", "line_no"],
    )
    is_copy = F.every(F.col("line") == F.col("original_line")).alias("is_copy")
    return materialize(line_pairs_df.groupBy(*candidates.columns).agg(is_copy))
