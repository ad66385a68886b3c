"""Read raw text files as numbered lines. Large files are split and read in parallel."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from assaylake.model import Delivery
from assaylake.operators.ordered import with_row_numbers
from assaylake.operators.reshape import union_all
from assaylake.operators.skew import is_small_numeric_table
from assaylake.schema import (
    ANNOTATION_LINES,
    INPUT_FILES,
    LAYERS,
    MATRIX_LINES,
    SOURCES,
    SUBJECT_LINES,
    Table,
    strings,
)
from assaylake.sources.filesystem import FileSystem, escape_glob
from assaylake.sources.store import empty_table
from assaylake.workspace import materialize

# Maps each source to its files, folders or globs.
Paths = Mapping[str, str | Sequence[str]]

FILE_KEY = ["source", "file_path"]

_SPLIT_KEY = ["task", "split"]
_SCANNED_LINES = Table(
    "scanned_lines",
    {
        **strings(*FILE_KEY, "line"),
        "modified_at": "timestamp",
        **dict.fromkeys([*_SPLIT_KEY, "split_start", "serial"], "bigint"),
    },
)


def read_numbered_lines(
    spark: SparkSession, globs: Mapping[str, Sequence[str]], line_end: str | None = None
) -> DataFrame:
    """Read each source's files as rows of ``source, file_path, modified_at, line_no, line``.

    A line's number is its position in its split plus the line count of the file's earlier splits, so no
    file is sorted or moved to a single task. The text is read once and materialized byte for byte.
    If ``line_end`` is not set, the line separator is LF, CR or CRLF.
    """
    scanned_lines, offsets = _read_splits(spark, globs, line_end)
    return _add_line_numbers(scanned_lines, offsets).select(
        *FILE_KEY, "modified_at", "line_no", "line"
    )


def read_delivery(
    spark: SparkSession,
    paths: Paths,
    expected_files: DataFrame | None = None,
    first_file_id: int = 1,
) -> Delivery:
    """Read a delivery from each source's files, folders or globs.

    File ids are assigned in path order starting at ``first_file_id``, and a file's modification time
    is used as its export time. No file is silently dropped: unmatched paths, empty files, and files
    that Spark ignores because their name or folder starts with ``_`` or ``.`` are listed as files
    without lines, which a load reports as missing. The same applies to any file in ``expected_files``
    (``source`` and ``file_path``, a full URI) that is not found.
    """
    listed_files, globs = list_files(spark, paths)
    all_files = (
        listed_files
        if expected_files is None
        else listed_files.union(expected_files.select(*FILE_KEY))
    )
    return read_files(assign_file_ids(all_files, first_file_id), globs)


def list_files(
    spark: SparkSession, paths: Paths
) -> tuple[DataFrame, dict[str, list[str]]]:
    """Return the ``source`` and ``file_path`` of every matching file, and the globs for Spark to read them.

    A path with no matches is listed unchanged.
    """
    if unknown_sources := sorted(set(paths) - set(SOURCES)):
        raise ValueError(
            f"unknown sources {unknown_sources}; the sources are {list(SOURCES)}"
        )
    records: list[dict[str, str]] = []
    globs: dict[str, list[str]] = {source: [] for source in paths}
    for source, patterns in paths.items():
        for pattern in (
            [patterns] if isinstance(patterns, str) else dict.fromkeys(patterns)
        ):
            fs = FileSystem(spark, pattern)
            matched_paths = fs.leaves(pattern)
            records += (
                {"source": source, "file_path": path}
                for path in matched_paths or [pattern]
            )
            if matched_paths:
                globs[source].append(
                    escape_glob(pattern) if fs.exists(pattern) else pattern
                )
    return (
        spark.createDataFrame(
            pa.Table.from_pylist(
                records, pa.schema(dict.fromkeys(FILE_KEY, pa.string()))
            )
        ),
        globs,
    )


def assign_file_ids(files: DataFrame, first_file_id: int) -> DataFrame:
    """Assign a sequential ``file_id`` to each distinct ``source`` and ``file_path``, in path order."""
    numbered_files = with_row_numbers(
        files.distinct(), ["file_path", "source"], "place"
    )
    file_id = F.col("place") + (first_file_id - 1)
    return materialize(
        numbered_files.withColumn("file_id", file_id).select(*INPUT_FILES.columns)
    )


def read_files(files: DataFrame, globs: Mapping[str, Sequence[str]]) -> Delivery:
    """Build a delivery from ``files`` with assigned ids, reading lines from those that match the globs."""
    scanned_lines, offsets = _read_splits(files.sparkSession, globs, line_end=None)
    lines = _add_line_numbers(scanned_lines, offsets.join(files, FILE_KEY)).withColumns(
        {
            "layer": F.col("source"),
            "exported_at": F.col("modified_at"),
            "received_at": F.col("modified_at"),
        }
    )
    return Delivery(
        files,
        lines.where(F.col("source") == "subjects").select(*SUBJECT_LINES.columns),
        lines.where(F.col("source").isin(*LAYERS)).select(*MATRIX_LINES.columns),
        lines.where(F.col("source") == "annotations").select(*ANNOTATION_LINES.columns),
    )


def _read_splits(
    spark: SparkSession, globs: Mapping[str, Sequence[str]], line_end: str | None
) -> tuple[DataFrame, DataFrame]:
    """Return the scanned lines and the per-split offset (``shift``) that converts ``serial`` to a line number."""
    scans = [
        _scan(spark, source, paths, line_end)
        for source, paths in globs.items()
        if paths
    ]
    scanned_lines = materialize(union_all([empty_table(spark, _SCANNED_LINES), *scans]))
    splits = scanned_lines.groupBy(*FILE_KEY, *_SPLIT_KEY, "split_start").agg(
        F.count("*").alias("n"), F.max("serial").alias("last")
    )
    cumulative_count = F.sum("n").over(
        Window.partitionBy(*FILE_KEY).orderBy("split_start")
    )
    return scanned_lines, splits.select(
        *FILE_KEY, *_SPLIT_KEY, (cumulative_count - F.col("last")).alias("shift")
    )


def _add_line_numbers(scanned_lines: DataFrame, offsets: DataFrame) -> DataFrame:
    offsets = materialize(offsets.drop(*FILE_KEY))
    joined_df = scanned_lines.join(
        F.broadcast(offsets) if is_small_numeric_table(offsets) else offsets, _SPLIT_KEY
    )
    return joined_df.withColumn("line_no", F.col("serial") + F.col("shift"))


def _scan(
    spark: SparkSession, source: str, globs: Sequence[str], line_end: str | None
) -> DataFrame:
    text_df = spark.read.text(list(globs), lineSep=line_end, recursiveFileLookup=True)
    encoded_path = F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B"))
    return text_df.select(
        F.lit(source).alias("source"),
        F.url_decode(encoded_path).alias("file_path"),
        F.col("value").alias("line"),
        F.col("_metadata.file_modification_time").alias("modified_at"),
        F.spark_partition_id().cast("bigint").alias("task"),
        F.xxhash64(
            F.lit(source), "_metadata.file_path", "_metadata.file_block_start"
        ).alias("split"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.monotonically_increasing_id().alias("serial"),
    )
