"""TSV exports for external tools, and readers that load them back into DataFrames."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from assaylake.functions.numbers import hash_bucket
from assaylake.functions.text import (
    NULL_TEXT,
    to_unquoted_field,
    first_field,
    remaining_fields,
    to_tsv_line,
)
from assaylake.operators.records import body_lines, header_lines
from assaylake.operators.reshape import melt
from assaylake.operators.skew import explode_part_ids, lookup
from assaylake.schema import LAYERS
from assaylake.sources.filesystem import FileSystem, escape_glob
from assaylake.sources.text_files import read_numbered_lines
from assaylake.workspace import materialize

# The token for a missing value in a matrix file.
MISSING_CELL = "NA"

_CELLS_PER_FILE = 20_000_000


def write_tsv(df: DataFrame, folder: str) -> None:
    """Write one TSV line per row to a new folder, without a header or quoting.

    Sort order is preserved when the files are read in name order. Spark's CSV writer is not used
    because it drops rows that contain only empty strings. Text that cannot round-trip fails the job.
    """
    df.select(to_tsv_line(*(df[name] for name in df.columns))).write.text(folder)


def read_tsv(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read the output of ``write_tsv``.

    String fields are read verbatim, and extra tabs are treated as part of the first column.
    """
    fields = F.split("value", "\t")
    n_trailing = len(schema) - 1
    raw_values = [
        F.array_join(F.slice(fields, 1, F.size(fields) - n_trailing), "\t"),
        *(F.element_at(fields, index) for index in range(-n_trailing, 0)),
    ]
    columns = []
    for value, field in zip(raw_values, schema):
        if not isinstance(field.dataType, StringType):
            value = F.nullif(value, F.lit(NULL_TEXT)).cast(field.dataType)
        columns.append(value.alias(field.name))
    return spark.read.text(folder, lineSep="\n").select(*columns)


def write_matrices(
    df: DataFrame, headers: DataFrame, folder: str, n_cells: int
) -> None:
    """Write matrix files partitioned by layer, each starting with the layer's header.

    ``df`` has columns ``layer, sample_id, values`` and ``headers`` has ``layer, labels``.
    ``n_cells``, the estimated number of values, determines the file count. An id that contains a tab
    or line break fails the job.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    n_files = max(parallelism, math.ceil(n_cells / _CELLS_PER_FILE))
    cells = F.transform(
        "values", lambda value: F.coalesce(value.cast("string"), F.lit(MISSING_CELL))
    )
    body_lines_df = df.select(
        "layer",
        hash_bucket(n_files, "sample_id").alias("file_no"),
        "sample_id",
        F.concat_ws("\t", to_unquoted_field(F.col("sample_id")), cells).alias("line"),
    )
    header_lines_df = headers.select(
        "layer",
        explode_part_ids(F.lit(n_files)).alias("file_no"),
        F.concat_ws(
            "\t",
            F.lit("sample_id"),
            F.transform("labels", lambda label: to_unquoted_field(label)),
        ).alias("line"),
    )
    lines_df = (
        body_lines_df.unionByName(header_lines_df, allowMissingColumns=True)
        .repartitionById(n_files, "file_no")
        .sortWithinPartitions("layer", F.asc_nulls_first("sample_id"))
        .select("layer", "line")
    )
    lines_df.write.partitionBy("layer").option("maxRecordsPerFile", 0).text(folder)


def read_matrices(spark: SparkSession, folder: str) -> DataFrame:
    """Read the output of ``write_matrices`` as ``layer, sample_id, entity_id, position, value``."""
    entry_names = FileSystem(spark, folder).names_in(folder)
    paths_by_layer = {
        layer: [escape_glob(f"{folder}/layer={layer}")]
        for layer in LAYERS
        if f"layer={layer}" in entry_names
    }
    lines_df = read_numbered_lines(spark, paths_by_layer, line_end="\n")
    headers_df = materialize(
        header_lines(lines_df).select(
            "file_path", remaining_fields("line").alias("labels")
        )
    )
    matrix_df = lookup(body_lines(lines_df), headers_df, ["file_path"]).withColumns(
        {
            "layer": F.col("source"),
            "sample_id": first_field("line"),
            "cells": remaining_fields("line"),
        }
    )
    value = F.nullif(F.col("cell"), F.lit(MISSING_CELL)).cast("double").alias("value")
    return melt(matrix_df, ["layer", "sample_id"]).select(
        "layer", "sample_id", "entity_id", "position", value
    )
