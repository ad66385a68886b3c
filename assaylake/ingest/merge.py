"""Upsert corrections into a study, keeping the most recently exported version of each key.

Lineage tables record the source line of every merged key. Lines that are not newer than the recorded
one are ignored, so merges are idempotent and independent of delivery order. Rows that were loaded
but never merged are treated as older than any correction.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assaylake.functions.numbers import is_number
from assaylake.ingest.annotations import extract_annotations, parse_annotation_lines
from assaylake.ingest.headers import parse_matrix_headers
from assaylake.ingest.matrices import (
    parse_matrix_lines,
    parse_matrix_lines_without_labels,
    extract_measurements,
    register_samples,
)
from assaylake.ingest.quarantine import extract_rejects, missing_file_rejects
from assaylake.ingest.subjects import parse_subject_lines
from assaylake.model import Delivery
from assaylake.operators.keys import exclude_existing_keys, last_per_key
from assaylake.operators.records import get_accepted_records
from assaylake.operators.skew import lookup
from assaylake.schema import (
    ANNOTATIONS,
    EXPORT_ORDER,
    INPUT_FILES,
    LOAD_ORDER,
    MEASUREMENTS,
    REJECTS,
    SUBJECTS,
    Table,
    strings,
)
from assaylake.sources.store import StudyStore, Transaction
from assaylake.workspace import materialize, run_concurrently


def _lineage_table(table: Table) -> Table:
    lineage_columns = {
        "exported_at": "timestamp",
        "file_id": "bigint",
        "line_no": "bigint",
    }
    return Table(
        f"{table.name}_origins", {**strings(*table.key), **lineage_columns}, table.key
    )


SUBJECT_LINEAGE = _lineage_table(SUBJECTS)
RUN_LINEAGE = _lineage_table(MEASUREMENTS)
ANNOTATION_LINEAGE = _lineage_table(ANNOTATIONS)


def merge_delivery(store: StudyStore, delivery: Delivery) -> None:
    """Merge subjects, measurements and annotations and register new samples in a single commit."""
    with store.transaction() as transaction:
        new_files = exclude_existing_keys(
            delivery.files, transaction.read(INPUT_FILES), ["file_id"]
        )
        run_concurrently(
            store.spark,
            lambda: merge_subjects(transaction, delivery.subject_lines),
            lambda: merge_measurements(transaction, delivery.matrix_lines),
            lambda: merge_annotations(transaction, delivery.annotation_lines),
            lambda: register_samples(transaction, delivery.matrix_lines),
            lambda: _quarantine_new_rejects(
                transaction, missing_file_rejects(delivery)
            ),
            lambda: transaction.append(INPUT_FILES, new_files),
        )


def merge_subjects(transaction: Transaction, lines: DataFrame) -> None:
    """Upsert each subject's latest valid record, overwriting every column, even with nulls."""
    parsed_lines = parse_subject_lines(lines)
    candidates = get_accepted_records(parsed_lines).select(
        *SUBJECTS.columns, *EXPORT_ORDER
    )
    updates = _upsert_latest_lineage(
        transaction, SUBJECT_LINEAGE, candidates, parsed_lines
    )
    transaction.upsert(SUBJECTS, updates)


def preview_subject_merge(subjects: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the subjects that ``merge_subjects`` would produce, without writing anything."""
    candidates = get_accepted_records(parse_subject_lines(lines)).select(
        *SUBJECTS.columns, *EXPORT_ORDER
    )
    latest_records = last_per_key(candidates, SUBJECTS.key, EXPORT_ORDER).select(
        *SUBJECTS.columns
    )
    return latest_records.unionByName(
        exclude_existing_keys(subjects, latest_records, SUBJECTS.key)
    )


def merge_measurements(transaction: Transaction, lines: DataFrame) -> None:
    """Replace all measurements for each sample and layer with those from its latest run.

    Lines with no numeric cells are ignored, so a failed rerun does not overwrite a good result.
    """
    headers = materialize(parse_matrix_headers(lines))
    parsed_lines = parse_matrix_lines_without_labels(lines, headers)
    runs = get_accepted_records(parsed_lines).where(F.exists("cells", is_number))
    updates = _upsert_latest_lineage(
        transaction, RUN_LINEAGE, runs.select(*RUN_LINEAGE.columns), parsed_lines
    )
    latest_lines = lookup(lines, updates.select(*LOAD_ORDER), LOAD_ORDER, "left_semi")
    transaction.upsert(
        MEASUREMENTS,
        extract_measurements(
            parse_matrix_lines(latest_lines, headers), keep=["file_id"]
        ),
    )


def merge_annotations(transaction: Transaction, lines: DataFrame) -> None:
    """Replace each peak's annotations with all of its rows from the latest file that contains it."""
    parsed_lines = parse_annotation_lines(lines)
    candidates = get_accepted_records(parsed_lines).select(*ANNOTATION_LINEAGE.columns)
    updates = _upsert_latest_lineage(
        transaction, ANNOTATION_LINEAGE, candidates, parsed_lines
    )
    join_keys = ["peak_id", "file_id"]
    latest_lines = lookup(
        parsed_lines, updates.select(*join_keys), join_keys, "left_semi"
    )
    transaction.upsert(ANNOTATIONS, extract_annotations(latest_lines))


def _upsert_latest_lineage(
    transaction: Transaction,
    lineage_table: Table,
    candidates: DataFrame,
    parsed_lines: DataFrame,
) -> DataFrame:
    """Upsert and return each key's latest candidate, unless the stored version is at least as recent.

    Rejects in ``parsed_lines`` are quarantined concurrently.
    """
    version = F.struct(*EXPORT_ORDER)
    stored_versions = transaction.read(lineage_table).select(
        *lineage_table.key, version.alias("held")
    )
    newer_records = (
        last_per_key(candidates, lineage_table.key, EXPORT_ORDER)
        .join(stored_versions, list(lineage_table.key), "left")
        .where(F.col("held").isNull() | (version > F.col("held")))
        .drop("held")
    )
    updates, _ = run_concurrently(
        transaction.spark,
        lambda: transaction.upsert(lineage_table, newer_records),
        lambda: _quarantine_new_rejects(transaction, extract_rejects(parsed_lines)),
    )
    return updates


def _quarantine_new_rejects(transaction: Transaction, rejects: DataFrame) -> None:
    new_rejects = exclude_existing_keys(
        rejects, transaction.read(REJECTS), list(REJECTS.columns)
    )
    transaction.append(REJECTS, new_rejects)
