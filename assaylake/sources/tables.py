"""Access to the input tables of a named job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from assaylake import schema
from assaylake.model import Delivery, Study
from assaylake.schema import Table
from assaylake.sources.store import StudyStore


class Tables:
    """Input tables read from a study store or from a folder with one ``<table>.parquet`` per table.

    Tables are opened lazily, so only the inputs that a job uses need to exist.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._store = StudyStore(spark, folder)
        self._snapshot = self._store.snapshot() if self._store.exists() else None

    @property
    def subjects(self) -> DataFrame:
        return self._study_table(schema.SUBJECTS)

    @property
    def visits(self) -> DataFrame:
        return self._study_table(schema.VISITS)

    @property
    def samples(self) -> DataFrame:
        return self._study_table(schema.SAMPLES)

    @property
    def measurements(self) -> DataFrame:
        return self._study_table(schema.MEASUREMENTS)

    @property
    def annotations(self) -> DataFrame:
        return self._study_table(schema.ANNOTATIONS)

    @property
    def visit_dates(self) -> DataFrame:
        return self._parquet(schema.VISIT_DATES)

    @property
    def targeted_measurements(self) -> DataFrame:
        return self._parquet(schema.TARGETED_MEASUREMENTS)

    @property
    def study(self) -> Study:
        return Study(
            self.subjects,
            self.visits,
            self.samples,
            self.measurements,
            self.annotations,
        )

    @property
    def subject_lines(self) -> DataFrame:
        return self._parquet(schema.SUBJECT_LINES)

    @property
    def matrix_lines(self) -> DataFrame:
        return repartition_small_scan(self._parquet(schema.MATRIX_LINES))

    @property
    def annotation_lines(self) -> DataFrame:
        return self._parquet(schema.ANNOTATION_LINES)

    @property
    def delivery(self) -> Delivery:
        files = self._parquet(schema.INPUT_FILES)
        return Delivery(
            files, self.subject_lines, self.matrix_lines, self.annotation_lines
        )

    def has_delivery(self) -> bool:
        """Return whether the folder contains a delivery."""
        return self._store.files.exists(self._path(schema.INPUT_FILES))

    def add_delivery(self, delivery: Delivery) -> None:
        """Append a delivery. Its file ids must not already exist in the folder.

        The file list is written first, so after a crash the ids stay reserved and the files are reported as missing.
        """
        for table, df in (
            (schema.INPUT_FILES, delivery.files),
            (schema.SUBJECT_LINES, delivery.subject_lines),
            (schema.MATRIX_LINES, delivery.matrix_lines),
            (schema.ANNOTATION_LINES, delivery.annotation_lines),
        ):
            df.write.mode("append").parquet(self._path(table))

    def _study_table(self, table: Table) -> DataFrame:
        return (
            self._parquet(table)
            if self._snapshot is None
            else self._snapshot.read(table)
        )

    def _parquet(self, table: Table) -> DataFrame:
        return self._spark.read.schema(table.ddl).parquet(self._path(table))

    def _path(self, table: Table) -> str:
        return f"{self._store.location}/{table.name}.parquet"


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a scan that would leave at least half the cores idle; larger inputs are not shuffled.

    Matrix lines compress well and explode into hundreds of cells each, so a few input splits take
    far more work than their size suggests.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if 2 * df.rdd.getNumPartitions() <= parallelism
        else df
    )
