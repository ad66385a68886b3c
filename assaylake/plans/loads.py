"""Load, append and merge jobs. Each writes to a new scratch study in the shared folder."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assaylake.analysis.levels import filter_layers
from assaylake.ingest import (
    annotations,
    matrices,
    merge,
    repeats,
    reports,
    subjects,
    validation,
    withdrawal,
)
from assaylake.ingest.load import import_study, load_delivery
from assaylake.ingest.quarantine import extract_rejects
from assaylake.ingest.resume import LOAD_LEDGER, load_in_steps
from assaylake.ingest.retraction import retract_files
from assaylake.schema import (
    ANNOTATIONS,
    MATRIX_LINES,
    MEASUREMENTS,
    REJECTS,
    SAMPLES,
    SUBJECT_LINES,
    SUBJECTS,
    VISITS,
)
from assaylake.sources.store import Snapshot, StudyStore, Transaction
from assaylake.sources.tables import Tables
from assaylake.workspace import materialize, new_temp_path, run_concurrently


def create_study_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Create the seven study tables, populate only the subjects table, and return row counts per table."""
    store = StudyStore.scratch(spark).append(SUBJECTS, Tables(spark, folder).subjects)
    return reports.count_rows(store.snapshot().study())


def create_study_store(spark: SparkSession, folder: str) -> DataFrame:
    """Write the whole study to seven new typed tables and profile the stored columns."""
    return reports.profile_columns(_copy_study(spark, folder).snapshot().study())


def append_study_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Write the whole study, reopen it from its location, and return row counts per table."""
    location = _copy_study(spark, folder).location
    return reports.count_rows(Tables(spark, location).study)


def load_subjects(spark: SparkSession, folder: str) -> DataFrame:
    """Load the subject files as typed, cleaned records, keeping the first valid line per id."""
    lines = Tables(spark, folder).subject_lines
    return _apply_change(StudyStore.scratch(spark), subjects.load_subjects, lines).read(
        SUBJECTS
    )


def load_samples_and_visits(spark: SparkSession, folder: str) -> DataFrame:
    """Load the distinct samples referenced in the matrices, along with their visits."""
    store = StudyStore.scratch(spark)
    lines = Tables(spark, folder).matrix_lines
    with store.transaction() as transaction:
        matrices.register_samples(transaction, lines)
        transaction.append(REJECTS, extract_rejects(matrices.parse_sample_ids(lines)))
    return store.read(SAMPLES)


def load_abundance_matrices(spark: SparkSession, folder: str) -> DataFrame:
    """Load the matrices for all layers, producing one measurement per numeric cell."""
    lines = Tables(spark, folder).matrix_lines
    return _apply_change(StudyStore.scratch(spark), matrices.load_matrices, lines).read(
        MEASUREMENTS
    )


def load_transcriptome(spark: SparkSession, folder: str) -> DataFrame:
    """Load only the transcript matrices."""
    return _load_layer(spark, folder, "transcriptome")


def load_proteome(spark: SparkSession, folder: str) -> DataFrame:
    """Load only the protein matrices."""
    return _load_layer(spark, folder, "proteome")


def load_metabolome(spark: SparkSession, folder: str) -> DataFrame:
    """Load only the peak matrices."""
    return _load_layer(spark, folder, "metabolome")


def load_annotations(spark: SparkSession, folder: str) -> DataFrame:
    """Load the annotation files, producing one row per metabolite listed for a peak."""
    lines = Tables(spark, folder).annotation_lines
    return _apply_change(
        StudyStore.scratch(spark), annotations.load_annotations, lines
    ).read(ANNOTATIONS)


def load_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine rejected lines and missing files, recording the reason for each."""
    rejects = validation.delivery_rejects(Tables(spark, folder).delivery)
    return StudyStore.scratch(spark).append(REJECTS, rejects).read(REJECTS)


def resume_study_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load half the delivery, reopen the store from its location, resume, and return the load ledger."""
    delivery = Tables(spark, folder).delivery
    location = new_temp_path(spark, "study")
    load_in_steps(StudyStore.create(spark, location), delivery, n_steps=2, stop_after=1)
    reopened_store = StudyStore(spark, location)
    load_in_steps(reopened_store, delivery, n_steps=2)
    return reopened_store.read(LOAD_LEDGER)


def load_without_resent_files(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate the delivery's files, load them, and return row counts per table."""
    store = StudyStore.scratch(spark)
    load_delivery(store, repeats.deduplicate_files(Tables(spark, folder).delivery))
    return reports.count_rows(store.snapshot().study())


def append_delivery(spark: SparkSession, folder: str) -> DataFrame:
    """Append the delivery to a copy of the study and count the rows added per table."""
    store = _copy_study(spark, folder)
    delivery = Tables(spark, folder).delivery
    snapshot_before = store.snapshot()
    load_result = load_delivery(store, delivery, mode="append")
    return reports.append_report(
        snapshot_before, delivery, load_result, store.snapshot()
    )


def retract_delivery(
    spark: SparkSession, folder: str, path_prefix: str = "inbox/goguri/"
) -> DataFrame:
    """Load the delivery, retract one site's files, and count the rows removed and added per table."""
    store = StudyStore.scratch(spark)
    delivery = Tables(spark, folder).delivery
    load_delivery(store, delivery)
    snapshot_before = store.snapshot()
    retract_files(
        store,
        delivery,
        delivery.files.where(F.col("file_path").startswith(path_prefix)).select(
            "file_id"
        ),
    )
    return reports.retraction_report(snapshot_before, store.snapshot())


def withdraw_subjects(
    spark: SparkSession, folder: str, subject_ids: Sequence[str] = ("PU7K2LD",)
) -> DataFrame:
    """Delete subjects from a copy of the study and its raw lines, and count the rows removed per table."""
    source = Tables(spark, folder)
    store = StudyStore.scratch(spark)
    tables = (SUBJECTS, VISITS, SAMPLES, MEASUREMENTS, SUBJECT_LINES, MATRIX_LINES)
    with store.transaction() as transaction:
        run_concurrently(
            spark,
            *(
                partial(transaction.append, table, getattr(source, table.name))
                for table in tables
            ),
        )
    counts_before = materialize(
        reports.row_counts(store.snapshot(), tables, "n_before")
    )
    withdrawal.withdraw_subjects(
        store, spark.createDataFrame(list(subject_ids), "string").toDF("subject_id")
    )
    counts = counts_before.join(
        reports.row_counts(store.snapshot(), tables, "n_after"), "table_name"
    )
    return counts.selectExpr(
        "table_name", "n_before", "n_before - n_after AS n_removed", "n_after"
    )


def register_new_samples(spark: SparkSession, folder: str) -> DataFrame:
    """Insert the delivery's new samples into a copy of the samples table and return the inserted rows."""
    tables = Tables(spark, folder)
    with StudyStore.scratch(spark).append(
        SAMPLES, tables.samples
    ).transaction() as transaction:
        return matrices.register_samples(transaction, tables.matrix_lines)


def upsert_subjects(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert clinical corrections into a copy of the subjects table and report the outcome per subject."""
    tables = Tables(spark, folder)
    store = StudyStore.scratch(spark).append(SUBJECTS, tables.subjects)
    snapshot_before = store.snapshot()
    return reports.subject_changes(
        snapshot_before,
        _apply_change(store, merge.merge_subjects, tables.subject_lines),
    )


def upsert_measurements(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the latest runs into a copy of the measurements table and report the outcome per sample."""
    tables = Tables(spark, folder)
    store = StudyStore.scratch(spark).append(MEASUREMENTS, tables.measurements)
    snapshot_before = store.snapshot()
    return reports.measurement_changes(
        snapshot_before,
        _apply_change(store, merge.merge_measurements, tables.matrix_lines),
    )


def replace_peak_annotations(spark: SparkSession, folder: str) -> DataFrame:
    """Merge each peak's latest annotations into a copy of the annotations table and return the result."""
    tables = Tables(spark, folder)
    store = StudyStore.scratch(spark).append(ANNOTATIONS, tables.annotations)
    return reports.annotations_with_lineage(
        _apply_change(store, merge.merge_annotations, tables.annotation_lines)
    )


def _copy_study(spark: SparkSession, folder: str) -> StudyStore:
    store = StudyStore.scratch(spark)
    import_study(store, Tables(spark, folder).study)
    return store


def _apply_change(
    store: StudyStore,
    change: Callable[[Transaction, DataFrame], object],
    lines: DataFrame,
) -> Snapshot:
    with store.transaction() as transaction:
        change(transaction, lines)
    return store.snapshot()


def _load_layer(spark: SparkSession, folder: str, layer: str) -> DataFrame:
    lines = filter_layers(Tables(spark, folder).matrix_lines, layer)
    return (
        _apply_change(StudyStore.scratch(spark), matrices.load_matrices, lines)
        .study()
        .layer(layer)
    )
