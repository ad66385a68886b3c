"""Audits of the data that a load would silently skip, pad or drop without rejecting the line."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assaylake.functions.numbers import is_finite, is_number, parse_number
from assaylake.functions.text import split_multi_value
from assaylake.ingest.annotations import REGISTRIES, parse_annotation_lines
from assaylake.ingest.headers import parse_matrix_headers
from assaylake.ingest.matrices import parse_matrix_lines_without_labels
from assaylake.operators.ordered import previous_value, with_window_columns
from assaylake.operators.records import get_accepted_records
from assaylake.operators.skew import Grouping, lookup
from assaylake.schema import ENTITY_KEY, LOAD_ORDER
from assaylake.sources.exports import MISSING_CELL
from assaylake.workspace import materialize


def audit_matrix_cells(lines: DataFrame) -> DataFrame:
    """Count the finite, infinite, NaN, missing, non-numeric and absent cells in each matrix file."""
    headers_df = materialize(parse_matrix_headers(lines))
    cells_df = (
        get_accepted_records(parse_matrix_lines_without_labels(lines, headers_df))
        .select("file_id", F.posexplode_outer("cells").alias("index", "cell"))
        .withColumns({"numeric": is_number("cell"), "value": parse_number("cell")})
    )
    is_missing = F.col("cell").isin(MISSING_CELL, "")
    count_conditions = {
        "n_finite": is_finite("value"),
        "n_infinite": ~is_finite("value"),
        "n_nan": F.col("numeric") & F.isnull("value"),
        "n_missing": is_missing,
        "n_junk": ~F.col("numeric") & ~is_missing,
    }
    counts_df = cells_df.groupBy("file_id").agg(
        F.count_if(F.coalesce("index", F.lit(0)) == 0).alias("n_accepted"),
        F.count("cell").alias("n_cells"),
        *(
            F.count_if(condition).alias(name)
            for name, condition in count_conditions.items()
        ),
    )
    n_absent = F.col("n_accepted") * F.size("labels") - F.col("n_cells")
    return (
        headers_df.join(counts_df, "file_id", "left")
        .fillna(0)
        .select(
            "file_id",
            "layer",
            "n_accepted",
            *count_conditions,
            n_absent.alias("n_absent"),
        )
    )


def audit_matrix_headers(lines: DataFrame, measurements: DataFrame) -> DataFrame:
    """Count each header's labels that are new to the study, and its drift from the layer's previous header."""
    headers_df = materialize(
        parse_matrix_headers(lines).withColumns(
            {"n_labels": _array_length("labels"), "labels": F.array_distinct("labels")}
        )
    )
    labels_df = headers_df.select(
        "file_id", "layer", F.explode("labels").alias("entity_id")
    )
    known_entities_df = materialize(measurements.select(*ENTITY_KEY).distinct())
    unknown_counts_df = (
        lookup(labels_df, known_entities_df, ENTITY_KEY, "left_anti")
        .groupBy("file_id")
        .count()
    )
    files_df = headers_df.select("layer", "file_id")
    previous_ids_df = with_window_columns(
        files_df,
        Grouping.measure(files_df, ["layer"]),
        ["file_id"],
        previous_id=previous_value(F.col("file_id")),
    )
    previous_headers_df = previous_ids_df.drop("layer").join(
        headers_df.select(
            F.col("file_id").alias("previous_id"),
            F.col("labels").alias("previous_labels"),
        ),
        "previous_id",
    )
    return (
        headers_df.join(unknown_counts_df, "file_id", "left")
        .join(previous_headers_df, "file_id", "left")
        .select(
            "file_id",
            "layer",
            "n_labels",
            _array_length("labels").alias("n_distinct"),
            F.coalesce("count", F.lit(0)).alias("n_unknown"),
            _array_length(F.array_except("labels", "previous_labels")).alias(
                "n_gained"
            ),
            _array_length(F.array_except("previous_labels", "labels")).alias("n_lost"),
        )
    )


def audit_annotation_lists(lines: DataFrame) -> DataFrame:
    """Report id lists that differ in length from their line's name list, counting dropped and padded ids."""
    id_lists = [
        F.struct(F.lit(registry).alias("registry"), F.col(column).alias("ids"))
        for registry, column in REGISTRIES.items()
    ]
    lists_df = (
        get_accepted_records(parse_annotation_lines(lines))
        .withColumn("n_names", F.size(split_multi_value("metabolite_name")))
        .select(*LOAD_ORDER, "peak_id", "n_names", F.inline(F.array(*id_lists)))
        .where(F.col("ids") != "")
        .withColumn("ids", split_multi_value("ids"))
        .withColumn("n_ids", F.size("ids"))
    )
    n_names, n_ids = F.col("n_names"), F.col("n_ids")
    dropped_ids = F.filter("ids", lambda item, index: (index >= n_names) & (item != ""))
    return lists_df.where(n_ids != n_names).select(
        *LOAD_ORDER,
        "registry",
        "peak_id",
        "n_names",
        "n_ids",
        F.size(dropped_ids).alias("n_lost"),
        F.greatest(n_names - n_ids, F.lit(0)).alias("n_padded"),
    )


def _array_length(column: Column | str) -> Column:
    return F.array_size(column).cast("bigint")
