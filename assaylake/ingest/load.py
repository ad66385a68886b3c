"""Load a delivery or import an existing study in a single commit."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from assaylake.ingest.annotations import load_annotations
from assaylake.ingest.matrices import load_matrices, register_samples
from assaylake.ingest.quarantine import missing_file_rejects
from assaylake.ingest.repeats import find_loaded_files, exclude_files, deduplicate_files
from assaylake.ingest.subjects import load_subjects
from assaylake.ingest.validation import require_valid
from assaylake.model import Delivery, Study
from assaylake.operators.reshape import union_all
from assaylake.schema import (
    ANNOTATIONS,
    INPUT_FILES,
    MEASUREMENTS,
    REJECTS,
    SAMPLES,
    SUBJECTS,
    VISITS,
)
from assaylake.sources.store import StudyStore, Transaction
from assaylake.workspace import run_concurrently

LOAD_MODES = ("error", "overwrite", "append", "new")


@dataclass(frozen=True)
class LoadResult:
    """The rows written by a load, each with its source ``file_id``."""

    subjects: DataFrame
    samples: DataFrame
    measurements: DataFrame
    annotations: DataFrame
    rejects: DataFrame


def load_delivery(
    store: StudyStore,
    delivery: Delivery,
    mode: str = "error",
    strict: bool = False,
    skip_resent: bool = False,
) -> LoadResult:
    """Load a delivery atomically.

    Rejected lines and missing files go to the rejects table without blocking the rest of the load.
    If ``strict`` is set, a fatal validation error aborts the load before anything is written.

    ``mode`` sets the behaviour when the study is not empty. ``error`` raises, and ``overwrite`` replaces
    the existing data. ``append`` inserts subjects and samples only if they are absent, but always inserts
    measurements and annotations, so appending the same files twice duplicates those rows. ``new`` appends
    only files that have not been loaded yet, so it is safe to rerun on a growing folder.
    With ``skip_resent``, identical files in the delivery are loaded only once.
    """
    if mode not in LOAD_MODES:
        raise ValueError(f"mode must be one of {LOAD_MODES}, not {mode!r}")
    with store.transaction(afresh=mode == "overwrite") as transaction:
        if mode == "error":
            transaction.require_empty("load with mode overwrite, append or new")
        loaded_files = (
            find_loaded_files(delivery, transaction) if mode == "new" else None
        )
        if skip_resent:
            delivery = deduplicate_files(delivery, loaded_files)
        if loaded_files is not None:
            delivery = exclude_files(delivery, loaded_files)
        if strict:
            require_valid(delivery, transaction.read(SUBJECTS))
        return write_delivery(transaction, delivery)


def write_delivery(transaction: Transaction, delivery: Delivery) -> LoadResult:
    """Append a delivery to the tables of an open transaction."""
    subjects, measurements, annotations, samples, missing_files, _ = run_concurrently(
        transaction.spark,
        lambda: load_subjects(transaction, delivery.subject_lines),
        lambda: load_matrices(transaction, delivery.matrix_lines),
        lambda: load_annotations(transaction, delivery.annotation_lines),
        lambda: register_samples(transaction, delivery.matrix_lines),
        lambda: transaction.append(REJECTS, missing_file_rejects(delivery)),
        lambda: transaction.append(INPUT_FILES, delivery.files),
    )
    rejects = union_all(
        [subjects.rejects, measurements.rejects, annotations.rejects, missing_files]
    )
    return LoadResult(
        subjects.rows, samples, measurements.rows, annotations.rows, rejects
    )


def import_study(store: StudyStore, study: Study) -> None:
    """Import already typed tables into an empty study without modifying any values."""
    tables = [
        (SUBJECTS, study.subjects),
        (VISITS, study.visits),
        (SAMPLES, study.samples),
        (MEASUREMENTS, study.measurements),
        (ANNOTATIONS, study.annotations),
    ]
    with store.transaction() as transaction:
        transaction.require_empty("import into a new study")
        run_concurrently(
            store.spark, *(partial(transaction.append, *table) for table in tables)
        )
