"""Audit reports for loads, appends and merges, computed from the written tables."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assaylake.functions.numbers import finite
from assaylake.ingest.load import LoadResult
from assaylake.ingest.matrices import extract_samples
from assaylake.ingest.merge import ANNOTATION_LINEAGE, RUN_LINEAGE
from assaylake.ingest.subjects import parse_subject_lines
from assaylake.model import Delivery, Study
from assaylake.operators.records import get_accepted_records
from assaylake.operators.reshape import union_all
from assaylake.operators.skew import lookup
from assaylake.schema import (
    ANNOTATIONS,
    ASSAY_KEY,
    LAYERS,
    LOAD_ORDER,
    MEASUREMENTS,
    REJECTS,
    SUBJECTS,
    Table,
)
from assaylake.sources.store import Snapshot

_DISTINCT_COUNT_KEYS = {
    **dict.fromkeys(("subjects", "visits"), "subject_id"),
    **dict.fromkeys(("samples", *LAYERS), "sample_id"),
    "annotations": "peak_id",
    "rejects": "file_id",
}


def profile_columns(study: Study) -> DataFrame:
    """Return one row per table and column, with its data type and counts of rows, nulls and empty strings."""
    return union_all(_profile_table(name, df) for name, df in study.tables().items())


def count_rows(study: Study) -> DataFrame:
    """Count the rows in each of the seven study tables."""
    return _aggregate_per_table(study.tables(), F.count("*").alias("n_rows"))


def load_report(snapshot: Snapshot) -> DataFrame:
    """Count the rows and distinct keys in the seven study tables and the rejects table."""
    tables = _loaded_tables(snapshot)
    keys = {
        name: df.select(F.col(_DISTINCT_COUNT_KEYS[name]).alias("key"))
        for name, df in tables.items()
    }
    return _aggregate_per_table(
        keys, F.count("*").alias("n_rows"), F.count_distinct("key").alias("n_keys")
    )


def append_report(
    before: Snapshot, delivery: Delivery, load_result: LoadResult, after: Snapshot
) -> DataFrame:
    """Return each table's initial, incoming, inserted and final row counts for an append."""

    def build_study(subjects: DataFrame, samples: DataFrame) -> Study:
        return Study(
            subjects,
            samples,
            samples,
            load_result.measurements,
            load_result.annotations,
        )

    delivered_subjects = (
        get_accepted_records(parse_subject_lines(delivery.subject_lines))
        .select(*SUBJECTS.key)
        .distinct()
    )
    stages = {
        "n_before": before.study(),
        "n_incoming": build_study(
            delivered_subjects, extract_samples(delivery.matrix_lines)
        ),
        "n_inserted": build_study(load_result.subjects, load_result.samples),
        "n_after": after.study(),
    }
    counts = union_all(
        count_rows(study).withColumn("stage", F.lit(name))
        for name, study in stages.items()
    )
    return counts.groupBy("table_name").pivot("stage", list(stages)).sum("n_rows")


def retraction_report(before: Snapshot, after: Snapshot) -> DataFrame:
    """Return each table's initial, removed, added and final row counts, and its final distinct key count."""
    previous_tables = _loaded_tables(before)
    n_before = F.col("n_before")
    n_after = F.col("n_after")

    def count_row_occurrences(name: str, df: DataFrame) -> DataFrame:
        combined = (
            previous_tables[name]
            .withColumn("_now", F.lit(False))
            .unionByName(df.withColumn("_now", F.lit(True)))
        )
        counts = [
            F.count_if(~F.col("_now")).alias("n_before"),
            F.count_if("_now").alias("n_after"),
        ]
        return (
            combined.groupBy(*df.columns)
            .agg(*counts)
            .withColumn("key", F.col(_DISTINCT_COUNT_KEYS[name]))
        )

    def sum_positive(count: Column, name: str) -> Column:
        return F.coalesce(F.sum(F.greatest(count, F.lit(0))), F.lit(0)).alias(name)

    return _aggregate_per_table(
        {
            name: count_row_occurrences(name, df)
            for name, df in _loaded_tables(after).items()
        },
        sum_positive(n_before, "n_before"),
        sum_positive(n_before - n_after, "n_removed"),
        sum_positive(n_after - n_before, "n_added"),
        sum_positive(n_after, "n_after"),
        F.count_distinct(F.when(n_after > 0, F.col("key"))).alias("n_keys"),
    )


def row_counts(
    snapshot: Snapshot, tables: Iterable[Table], output_col: str
) -> DataFrame:
    """Return the row count of each given table in the column ``output_col``."""
    return _aggregate_per_table(
        {table.name: snapshot.read(table) for table in tables},
        F.count("*").alias(output_col),
    )


def subject_changes(before: Snapshot, after: Snapshot) -> DataFrame:
    """Return every subject after a merge, marked ``inserted``, ``updated`` or ``unchanged``."""
    record = F.struct(*SUBJECTS.columns)
    previous_records = before.read(SUBJECTS).select(
        "subject_id", record.alias("earlier")
    )
    action = (
        F.when(F.col("earlier").isNull(), "inserted")
        .when(F.col("earlier") == record, "unchanged")
        .otherwise("updated")
    )
    merged = after.read(SUBJECTS).join(previous_records, "subject_id", "left")
    return merged.select(*SUBJECTS.columns, action.alias("action"))


def measurement_changes(before: Snapshot, after: Snapshot) -> DataFrame:
    """Return every sample and layer after a merge, marked ``inserted``, ``replaced`` or ``kept``."""
    assay_key = list(ASSAY_KEY)
    previous_counts = (
        before.read(MEASUREMENTS)
        .groupBy(*assay_key)
        .agg(F.count("*").alias("n_before"))
    )
    merged_stats = (
        after.read(MEASUREMENTS)
        .groupBy(*assay_key)
        .agg(
            F.count("*").alias("n_after"),
            F.max(finite("abundance")).alias("max_abundance"),
        )
    )
    new_runs = after.read(RUN_LINEAGE).join(
        before.read(RUN_LINEAGE), [*assay_key, *LOAD_ORDER], "left_anti"
    )
    action = (
        F.when(F.col("file_id").isNull(), "kept")
        .when(F.col("n_before").isNull(), "inserted")
        .otherwise("replaced")
    )
    return (
        merged_stats.join(previous_counts, assay_key, "left")
        .join(new_runs, assay_key, "left")
        .select(
            *assay_key,
            action.alias("action"),
            "n_before",
            "n_after",
            "max_abundance",
            *LOAD_ORDER,
        )
        .fillna(0, ["n_before"])
    )


def annotations_with_lineage(snapshot: Snapshot) -> DataFrame:
    """Return the annotations with their source ``file_id``, which is null for rows that were never merged."""
    lineage = snapshot.read(ANNOTATION_LINEAGE).select("peak_id", "file_id")
    return lookup(snapshot.read(ANNOTATIONS), lineage, ["peak_id"], "left")


def _loaded_tables(snapshot: Snapshot) -> dict[str, DataFrame]:
    return {**snapshot.study().tables(), REJECTS.name: snapshot.read(REJECTS)}


def _aggregate_per_table(
    tables: Mapping[str, DataFrame], *aggregates: Column
) -> DataFrame:
    return union_all(
        df.agg(F.lit(name).alias("table_name"), *aggregates)
        for name, df in tables.items()
    )


def _profile_table(name: str, df: DataFrame) -> DataFrame:
    column_stats = [
        F.struct(
            F.lit(name).alias("table_name"),
            F.lit(column).alias("column_name"),
            F.lit(position).alias("position"),
            F.lit(data_type).alias("data_type"),
            F.count("*").alias("n_rows"),
            F.count_if(F.isnull(column)).alias("n_null"),
            F.count_if(
                F.col(column) == "" if data_type == "string" else F.lit(False)
            ).alias("n_empty"),
        )
        for position, (column, data_type) in enumerate(df.dtypes, start=1)
    ]
    return df.agg(F.array(*column_stats).alias("columns")).select(F.inline("columns"))
