"""Validate a delivery without loading it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assaylake.errors import DeliveryInvalid
from assaylake.ingest.annotations import parse_annotation_lines
from assaylake.ingest.matrices import parse_matrix_lines_without_labels
from assaylake.ingest.quarantine import extract_rejects, missing_file_rejects
from assaylake.ingest.subjects import subject_rejects
from assaylake.model import Delivery
from assaylake.operators.records import BAD_NUMBER
from assaylake.operators.reshape import union_all


def find_rejected_lines(
    delivery: Delivery, stored_subjects: DataFrame | None = None
) -> DataFrame:
    """Return every line that a load would reject, with the first applicable reason."""
    return union_all(
        [
            subject_rejects(delivery.subject_lines, stored_subjects),
            extract_rejects(parse_matrix_lines_without_labels(delivery.matrix_lines)),
            extract_rejects(parse_annotation_lines(delivery.annotation_lines)),
        ]
    )


def delivery_rejects(delivery: Delivery) -> DataFrame:
    """Return the rejected lines plus one reject for each missing file."""
    return find_rejected_lines(delivery).unionByName(missing_file_rejects(delivery))


def validate_delivery(
    delivery: Delivery, stored_subjects: DataFrame | None = None
) -> DataFrame:
    """Report each listed file's status (``ok``, ``missing`` or ``failed``) and its first fatal error.

    A record with an invalid number is only skipped. Any other rejection means that the file's layout
    or keys are invalid, and is fatal to a strict load.
    """
    reject_summary = _summarize_rejects_by_file(delivery, stored_subjects)
    line_counts = (
        delivery.lines()
        .groupBy("file_id")
        .agg(F.count_if(F.col("line_no") > 1).alias("n_lines"))
    )
    status = (
        F.when(F.col("n_lines").isNull(), "missing")
        .when(F.col("n_fatal") > 0, "failed")
        .otherwise("ok")
    )
    count_columns = ["n_lines", "n_fatal", "n_skipped"]
    return (
        delivery.files.join(line_counts, "file_id", "left")
        .join(reject_summary, "file_id", "left")
        .select(
            "file_id",
            "source",
            status.alias("status"),
            *count_columns,
            "first_fatal_line",
            "first_reason",
        )
        .fillna(0, count_columns)
    )


def require_valid(delivery: Delivery, stored_subjects: DataFrame | None = None) -> None:
    """Raise ``DeliveryInvalid`` for the first line with a fatal error, if any."""
    failed_files = _summarize_rejects_by_file(delivery, stored_subjects).where(
        F.col("n_fatal") > 0
    )
    first_failure = (
        failed_files.join(delivery.files, "file_id", "left").orderBy("file_id").first()
    )
    if first_failure is not None:
        file = first_failure.file_path or f"file {first_failure.file_id}"
        raise DeliveryInvalid(
            f"{file}, line {first_failure.first_fatal_line}: {first_failure.first_reason}"
        )


def _summarize_rejects_by_file(
    delivery: Delivery, stored_subjects: DataFrame | None
) -> DataFrame:
    fatal_line = F.when(F.col("reason") != BAD_NUMBER, F.col("line_no"))
    return (
        find_rejected_lines(delivery, stored_subjects)
        .groupBy("file_id")
        .agg(
            F.count(fatal_line).alias("n_fatal"),
            F.count_if(fatal_line.isNull()).alias("n_skipped"),
            F.min(fatal_line).alias("first_fatal_line"),
            F.min_by("reason", fatal_line).alias("first_reason"),
        )
    )
