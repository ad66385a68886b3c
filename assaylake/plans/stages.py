"""Individual stages of the load pipeline, each run on the whole delivery.

Use these to debug unexpected output by finding the stage at which a value was changed or dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assaylake.analysis import levels
from assaylake.functions import numbers, text
from assaylake.ingest import annotations, matrices, subjects
from assaylake.operators import keys, records, reshape
from assaylake.schema import (
    ANNOTATIONS,
    ASSAY_KEY,
    LOAD_ORDER,
    SAMPLES,
    SUBJECTS,
    VISITS,
)
from assaylake.sources.tables import Tables


def scan_subject_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Return the subject lines that have seven fields, split into string columns."""
    fields_df = subjects.split_subject_fields(Tables(spark, folder).subject_lines)
    return records.get_accepted_records(fields_df).select(
        *LOAD_ORDER, *SUBJECTS.columns
    )


def null_sentinels(spark: SparkSession, folder: str) -> DataFrame:
    """Replace missing-value tokens in the subject fields with null."""
    return records.null_sentinels(
        scan_subject_csv(spark, folder), subjects.MISSING_VALUE_TOKENS
    )


def cast_or_drop_row(spark: SparkSession, folder: str) -> DataFrame:
    """Cast the subject fields and drop rows with an invalid number. Duplicate ids are kept."""
    parsed_df = subjects.parse_subject_lines(Tables(spark, folder).subject_lines)
    return records.get_accepted_records(parsed_df).select(
        *LOAD_ORDER, *SUBJECTS.columns
    )


def enforce_primary_key(spark: SparkSession, folder: str) -> DataFrame:
    """Flag whether each valid subject line is kept when deduplicating by primary key."""
    valid_df = cast_or_drop_row(spark, folder).select(*LOAD_ORDER, "subject_id")
    deduped_df = keys.enforce_primary_key(valid_df, SUBJECTS.key, LOAD_ORDER)
    duplicates_df = keys.exclude_existing_keys(valid_df, deduped_df, LOAD_ORDER)
    return deduped_df.withColumn("kept", F.lit(True)).unionByName(
        duplicates_df.withColumn("kept", F.lit(False))
    )


def scan_sample_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Return the unvalidated sample id (first field) of every matrix line."""
    return matrices.parse_sample_ids(Tables(spark, folder).matrix_lines).select(
        *LOAD_ORDER, *ASSAY_KEY
    )


def split_sample_id(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the subject and visit from every matrix line with a valid sample id."""
    valid_df = scan_sample_ids(spark, folder).where(text.is_sample_id("sample_id"))
    return valid_df.withColumns(text.split_sample_id("sample_id"))


def union_sample_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct unvalidated sample ids across the matrices of all three layers."""
    return scan_sample_ids(spark, folder).select("sample_id").distinct()


def derive_samples(spark: SparkSession, folder: str) -> DataFrame:
    """Return the samples that a load would register."""
    return matrices.extract_samples(Tables(spark, folder).matrix_lines).select(
        *SAMPLES.columns
    )


def derive_visits(spark: SparkSession, folder: str) -> DataFrame:
    """Return the visits that a load would register, one per sample."""
    return derive_samples(spark, folder).select(*VISITS.columns)


def scan_matrix_tsv(spark: SparkSession, folder: str) -> DataFrame:
    """Return each matrix line's cell count, header label count and rejection reason, if any."""
    parsed_df = matrices.parse_matrix_lines_without_labels(
        Tables(spark, folder).matrix_lines
    )
    return parsed_df.select(
        *LOAD_ORDER, *ASSAY_KEY, F.size("cells").alias("n_cells"), "n_labels", "reason"
    )


def melt_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Unpivot the accepted matrix lines to one row per cell, with its raw text and header label."""
    parsed_df = matrices.parse_matrix_lines(Tables(spark, folder).matrix_lines)
    return reshape.melt(
        records.get_accepted_records(parsed_df), [*LOAD_ORDER, *ASSAY_KEY]
    )


def parse_number(spark: SparkSession, folder: str) -> DataFrame:
    """Return each distinct cell string with its count, an ``is_number`` flag and its parsed value."""
    cell_counts_df = (
        melt_matrix(spark, folder).groupBy("cell").agg(F.count("*").alias("n_cells"))
    )
    return cell_counts_df.withColumns(
        {"is_number": numbers.is_number("cell"), "value": numbers.parse_number("cell")}
    )


def cast_or_drop_cell(spark: SparkSession, folder: str) -> DataFrame:
    """Return every measurement that a load would write, with its source file, line and position."""
    return records.cast_or_drop_cell(melt_matrix(spark, folder), "cell", "abundance")


def scan_annotation_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Return the annotation lines that have six fields, leaving multi-value fields unsplit."""
    parsed_df = annotations.parse_annotation_lines(
        Tables(spark, folder).annotation_lines
    )
    return records.get_accepted_records(parsed_df).select(
        *LOAD_ORDER, *ANNOTATIONS.columns
    )


def split_multi_value(spark: SparkSession, folder: str) -> DataFrame:
    """Explode the name and id lists to one row per item, before alignment drops extra ids."""
    list_columns = ["metabolite_name", *annotations.REGISTRIES.values()]
    lists_df = scan_annotation_csv(spark, folder).unpivot(
        list(LOAD_ORDER), list_columns, "field", "list"
    )
    items = F.posexplode(text.split_multi_value("list")).alias("position", "item")
    return lists_df.select(*LOAD_ORDER, "field", items).withColumn(
        "position", F.col("position") + 1
    )


def explode_aligned(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per raw metabolite name, with the registry ids at the same list position."""
    parsed_df = annotations.parse_annotation_lines(
        Tables(spark, folder).annotation_lines
    )
    return annotations.explode_metabolites(parsed_df).select(
        *LOAD_ORDER, *ANNOTATIONS.columns
    )


def strip_name_suffix(spark: SparkSession, folder: str) -> DataFrame:
    """Map each distinct raw metabolite name to its stored form, with the suffix stripped."""
    raw_names_df = (
        explode_aligned(spark, folder)
        .select(F.col("metabolite_name").alias("listed_name"))
        .distinct()
    )
    return raw_names_df.withColumn(
        "metabolite_name", text.strip_name_suffix("listed_name")
    )


def join_abundance_samples(spark: SparkSession, folder: str) -> DataFrame:
    """Join stored measurements to registered samples, adding the subject and visit."""
    tables = Tables(spark, folder)
    return levels.measurements_with_samples(tables.measurements, tables.samples)


def join_samples_subjects(spark: SparkSession, folder: str) -> DataFrame:
    """Join stored samples to known subjects, adding the clinical record."""
    tables = Tables(spark, folder)
    return levels.samples_with_subjects(tables.samples, tables.subjects)
