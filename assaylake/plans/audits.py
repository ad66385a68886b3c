"""Data quality checks for a delivery and the stored study."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from assaylake.analysis.levels import compute_levels
from assaylake.ingest import validation
from assaylake.quality import (
    assays,
    deliveries,
    foreign_keys,
    resent_files,
    stored_values,
)
from assaylake.sources.tables import Tables

# Sample id that the laboratories use for their pooled control.
POOLED_CONTROL = "QCPOOL-00"


def validate_delivery(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each expected file would pass a strict load, along with its first invalid line."""
    return validation.validate_delivery(Tables(spark, folder).delivery)


def audit_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Check the study's seven foreign keys for orphaned records."""
    return foreign_keys.audit_foreign_keys(Tables(spark, folder).study)


def audit_subject_values(spark: SparkSession, folder: str) -> DataFrame:
    """Find clinical codes and measures that are misspelled, implausible or inconsistent."""
    return stored_values.audit_subject_values(Tables(spark, folder).subjects)


def audit_repeated_measurements(spark: SparkSession, folder: str) -> DataFrame:
    """Find samples with repeated measurements, distinguishing duplicate loads from assay reruns."""
    return stored_values.audit_repeated_measurements(Tables(spark, folder).measurements)


def audit_matrix_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Report the loadable and silently skipped cells in each matrix file."""
    return deliveries.audit_matrix_cells(Tables(spark, folder).matrix_lines)


def audit_matrix_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Report schema drift across matrix files and count the columns that are new to the study."""
    tables = Tables(spark, folder)
    return deliveries.audit_matrix_headers(tables.matrix_lines, tables.measurements)


def audit_annotation_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Find annotation lines whose id lists are misaligned with their name lists."""
    return deliveries.audit_annotation_lists(Tables(spark, folder).annotation_lines)


def find_resent_files(spark: SparkSession, folder: str) -> DataFrame:
    """Find files that are exact duplicates of an earlier file."""
    return resent_files.find_duplicate_files(Tables(spark, folder).delivery.lines())


def sample_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Identify failed and degraded samples in each layer from their overall signal."""
    return assays.sample_quality(Tables(spark, folder).measurements)


def pooled_control_variation(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each entity's technical variation from replicate runs of the pooled control."""
    return assays.pooled_control_variation(
        Tables(spark, folder).measurements, POOLED_CONTROL
    )


def detect_sample_swaps(spark: SparkSession, folder: str) -> DataFrame:
    """Score each sample's similarity to other samples from the same subject to detect mislabeling."""
    tables = Tables(spark, folder)
    return assays.detect_sample_swaps(
        compute_levels(tables.measurements, stored=True), tables.samples
    )
