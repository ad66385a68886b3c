"""CLI action handlers. Each handler's docstring is used as its help text."""

from __future__ import annotations

import dataclasses
from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assaylake import plans
from assaylake.analysis.cohort import write_analysis_table
from assaylake.analysis.levels import compute_amounts, compute_levels
from assaylake.analysis.matrices import export_feature_matrix
from assaylake.analysis.plots import write_age_bmi_plot
from assaylake.analysis.questions import (
    QuestionParameters,
    answer_question,
    export_answers,
)
from assaylake.ingest.load import import_study, load_delivery
from assaylake.ingest.merge import merge_delivery
from assaylake.ingest.new_files import FILE_LEDGER, load_new_files
from assaylake.ingest.repeats import deduplicate_files
from assaylake.ingest.reports import load_report, profile_columns, retraction_report
from assaylake.ingest.resume import load_in_steps
from assaylake.ingest.retraction import retract_files
from assaylake.ingest.validation import validate_delivery
from assaylake.ingest.withdrawal import withdraw_subjects
from assaylake.learning import prediction
from assaylake.model import Delivery
from assaylake.schema import INPUT_FILES, SOURCES
from assaylake.sources.store import Snapshot, StudyStore
from assaylake.sources.tables import Tables
from assaylake.sources.text_files import Paths, read_delivery
from assaylake.streaming.matrices import stream_matrices, stream_range_alerts
from assaylake.streaming.monitor import stream_delivery_monitor
from assaylake.streaming.runner import Inbox
from assaylake.streaming.samples import stream_sample_completion, stream_samples
from assaylake.streaming.subjects import stream_subject_history

# Default names of a delivery's five files, used when no source path is specified.
STANDARD_FILE_NAMES = {
    "subjects": "Subject.csv",
    "transcriptome": "HMP_transcriptome_abundance.tsv",
    "proteome": "HMP_proteome_abundance.tsv",
    "metabolome": "HMP_metabolome_abundance.tsv",
    "annotations": "HMP_metabolome_annotation.csv",
}

STREAMS = {
    "matrices": stream_matrices,
    "samples": stream_samples,
    "subject_history": stream_subject_history,
    "delivery_monitor": stream_delivery_monitor,
    "sample_completion": stream_sample_completion,
    "range_alerts": stream_range_alerts,
}


def create(spark: SparkSession, args: Namespace) -> None:
    """Create an empty study."""
    StudyStore.create(spark, args.study)


def import_tables(spark: SparkSession, args: Namespace) -> DataFrame:
    """Import typed Parquet tables into an empty study."""
    store = StudyStore(spark, args.study)
    import_study(store, Tables(spark, args.tables).study)
    return profile_columns(store.snapshot().study())


def stage_raw_files(spark: SparkSession, args: Namespace) -> DataFrame:
    """Append raw files to staging tables of numbered lines for auditing, streaming or a later load."""
    tables = Tables(spark, args.tables)
    delivery = _build_delivery(
        spark, args, tables.delivery.files if tables.has_delivery() else None
    )
    tables.add_delivery(delivery)
    return delivery.files


def validate(spark: SparkSession, args: Namespace) -> DataFrame:
    """Validate raw files without loading them."""
    delivery = _build_delivery(spark, args)
    paths = delivery.files.select("file_id", "file_path")
    return (
        validate_delivery(delivery).join(paths, "file_id").orderBy("status", "file_id")
    )


def load(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load raw files."""
    store = StudyStore(spark, args.study)
    if args.steps is None:
        if args.mode == "error":
            # Fail fast, since reading the raw files can take hours.
            store.snapshot().require_empty("load with --mode overwrite, append or new")
        delivery = _build_delivery(spark, args, store.read(INPUT_FILES))
        load_delivery(store, delivery, args.mode, args.strict, args.skip_resent)
    else:
        delivery = _build_delivery(spark, args)
        if args.skip_resent:
            delivery = deduplicate_files(delivery)
        load_in_steps(store, delivery, args.steps, strict=args.strict)
    return load_report(store.snapshot())


def merge(spark: SparkSession, args: Namespace) -> DataFrame:
    """Merge corrected raw files, keeping the latest version of each record."""
    store = StudyStore(spark, args.study)
    merge_delivery(store, _build_delivery(spark, args, store.read(INPUT_FILES)))
    return load_report(store.snapshot())


def load_incremental(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load new files from the source directories without rereading files already ingested."""
    store = StudyStore(spark, args.study)
    expected_files = spark.read.parquet(args.announced) if args.announced else None
    load_new_files(store, _paths(args), expected_files)
    return store.read(FILE_LEDGER).orderBy(F.desc_nulls_first("run_no"), "file_id")


def retract(spark: SparkSession, args: Namespace) -> DataFrame:
    """Roll back loaded files as if they had never been ingested."""
    store = StudyStore(spark, args.study)
    delivery = Tables(spark, args.received).delivery
    previous_snapshot = store.snapshot()
    retract_files(
        store,
        delivery,
        delivery.files.where(F.col("file_path").startswith(args.prefix)),
    )
    return retraction_report(previous_snapshot, store.snapshot())


def withdraw(spark: SparkSession, args: Namespace) -> DataFrame:
    """Delete subjects from all tables and list the stale directories that must still be deleted."""
    stale_dirs = withdraw_subjects(
        StudyStore(spark, args.study), spark.read.text(args.ids).toDF("subject_id")
    )
    return spark.createDataFrame(
        [(path,) for path in stale_dirs], "folder_to_delete string"
    )


def watch(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming query that updates tables as lines arrive."""
    inbox = Inbox(args.inbox, args.every)
    STREAMS[args.stream](StudyStore(spark, args.study), inbox).awaitTermination()


def compact(spark: SparkSession, args: Namespace) -> DataFrame:
    """Compact tables, sort them for lookups and list the directories that are no longer used."""
    store = StudyStore(spark, args.study)
    store.compact(*map(store.snapshot().table, args.tables))
    return spark.createDataFrame(
        [(path,) for path in store.unused_folders()], "unused_folder string"
    )


def read(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show or write one of a study's tables, such as rejects."""
    snapshot = _snapshot(spark, args)
    return snapshot.read(snapshot.table(args.table))


def query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Answer one of the nine standard questions."""
    return answer_question(
        _snapshot(spark, args).study(), args.number, _build_question_parameters(args)
    )


def export(spark: SparkSession, args: Namespace) -> None:
    """Export all nine answers, the plot of age against BMI, the wide matrices or the joined analysis table."""
    study = _snapshot(spark, args).study()
    if args.content == "answers":
        export_answers(study, args.target, _build_question_parameters(args))
    elif args.content == "plot":
        write_age_bmi_plot(study.subjects, args.target)
    elif args.content == "matrices":
        export_feature_matrix(compute_amounts(study.measurements), args.target)
    else:
        write_analysis_table(
            study.measurements, study.samples, study.subjects, args.target
        )


def run(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a named job."""
    return plans.by_name()[args.job](spark, args.tables)


def train(spark: SparkSession, args: Namespace) -> DataFrame:
    """Train and save a model that predicts an outcome from molecular profiles, and show cross-validation metrics."""
    study = _snapshot(spark, args).study()
    outcome = prediction.OUTCOMES[args.outcome]
    prediction.train(
        outcome,
        compute_levels(study.measurements),
        study.samples,
        study.subjects,
        args.model,
    )
    return prediction.read_cv_metrics(spark, args.model)


def score(spark: SparkSession, args: Namespace) -> DataFrame:
    """Apply a saved model to a study's subjects."""
    study = _snapshot(spark, args).study()
    return prediction.score(
        args.model, compute_levels(study.measurements), study.samples
    )


def _snapshot(spark: SparkSession, args: Namespace) -> Snapshot:
    return StudyStore(spark, args.study).snapshot()


def _build_question_parameters(args: Namespace) -> QuestionParameters:
    return QuestionParameters(
        **{
            field.name: getattr(args, field.name)
            for field in dataclasses.fields(QuestionParameters)
        }
    )


def _paths(args: Namespace) -> Paths:
    explicit_paths = {
        source: paths for source in SOURCES if (paths := getattr(args, source))
    }
    return explicit_paths or {
        source: f"{args.folder}/{name}" for source, name in STANDARD_FILE_NAMES.items()
    }


def _build_delivery(
    spark: SparkSession, args: Namespace, existing_files: DataFrame | None = None
) -> Delivery:
    """Build a delivery from the CLI arguments. Raw file ids start after the highest id in ``existing_files``."""
    if args.received is not None:
        return Tables(spark, args.received).delivery
    expected_files = max_file_id = None
    if args.announced is not None:
        expected_files = spark.read.schema("source string, file_path string").parquet(
            args.announced
        )
    if existing_files is not None:
        max_file_id = existing_files.agg(F.max("file_id")).first()[0]
    return read_delivery(
        spark, _paths(args), expected_files, first_file_id=(max_file_id or 0) + 1
    )
