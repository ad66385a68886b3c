"""Parse and load subject files, which hold one comma-separated clinical record per line."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assaylake.ingest.quarantine import DUPLICATE_KEY, IngestResult, extract_rejects
from assaylake.operators.keys import exclude_existing_keys, enforce_primary_key
from assaylake.operators.records import (
    get_accepted_records,
    parse_csv_fields,
    cast_or_reject,
    null_sentinels,
    reject_where,
)
from assaylake.schema import LOAD_ORDER, CLINICAL_MEASURES, REJECTS, SUBJECTS
from assaylake.sources.store import Transaction

# The sentinel that marks a missing value in each column of a subject file.
MISSING_VALUE_TOKENS = {
    "race": "unknown",
    "age": "NA",
    "bmi": "NA",
    "sspg_level": "NA",
    "insulin_status": "Unknown",
}


def split_subject_fields(lines: DataFrame) -> DataFrame:
    """Split each line into its seven string fields."""
    return parse_csv_fields(lines, list(SUBJECTS.columns)).withColumn(
        "source", F.lit("subjects")
    )


def parse_subject_lines(lines: DataFrame) -> DataFrame:
    """Parse each line into typed values, setting a rejection ``reason`` if it is invalid."""
    return cast_or_reject(
        null_sentinels(split_subject_fields(lines), MISSING_VALUE_TOKENS),
        CLINICAL_MEASURES,
    )


def subject_rejects(
    lines: DataFrame, stored_subjects: DataFrame | None = None
) -> DataFrame:
    """Return the lines that are invalid or duplicate the id of a stored subject or an earlier valid line."""
    parsed_lines = parse_subject_lines(lines)
    incoming_keys = get_accepted_records(parsed_lines).select(
        *SUBJECTS.key, *LOAD_ORDER
    )
    return _reject_remaining_lines(
        parsed_lines,
        enforce_primary_key(incoming_keys, SUBJECTS.key, LOAD_ORDER, stored_subjects),
    )


def load_subjects(transaction: Transaction, lines: DataFrame) -> IngestResult:
    """Insert each new subject from its first valid line and quarantine all other lines."""
    parsed_lines = parse_subject_lines(lines)
    valid_records = get_accepted_records(parsed_lines).select(
        *SUBJECTS.columns, *LOAD_ORDER
    )
    new_subjects = enforce_primary_key(
        valid_records, SUBJECTS.key, LOAD_ORDER, transaction.read(SUBJECTS)
    )
    subjects = transaction.append(SUBJECTS, new_subjects)
    return IngestResult(
        subjects,
        transaction.append(REJECTS, _reject_remaining_lines(parsed_lines, subjects)),
    )


def _reject_remaining_lines(
    parsed_lines: DataFrame, accepted_records: DataFrame
) -> DataFrame:
    return extract_rejects(
        reject_where(
            exclude_existing_keys(parsed_lines, accepted_records, LOAD_ORDER),
            F.lit(True),
            DUPLICATE_KEY,
        )
    )
