"""Data model for jobs: the tables of a stored study and of a raw data delivery."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assaylake.schema import LAYERS


@dataclass(frozen=True)
class Study:
    """A study's subjects, visits, samples, measurements and annotations."""

    subjects: DataFrame
    visits: DataFrame
    samples: DataFrame
    measurements: DataFrame
    annotations: DataFrame

    def layer(self, name: str) -> DataFrame:
        """Return the measurements for one layer."""
        return self.measurements.where(F.col("layer") == name).drop("layer")

    def tables(self) -> dict[str, DataFrame]:
        """Return the seven study tables, keyed by name."""
        return {
            "subjects": self.subjects,
            "visits": self.visits,
            "samples": self.samples,
            **{name: self.layer(name) for name in LAYERS},
            "annotations": self.annotations,
        }

    def register_views(self) -> None:
        """Register the seven study tables and ``measurements`` as temporary views for ``spark.sql``."""
        for name, df in {**self.tables(), "measurements": self.measurements}.items():
            df.createOrReplaceTempView(name)


@dataclass(frozen=True)
class Delivery:
    """A file manifest and the numbered raw lines of its files. Line 1 of every file is its header."""

    files: DataFrame
    subject_lines: DataFrame
    matrix_lines: DataFrame
    annotation_lines: DataFrame

    def lines(self) -> DataFrame:
        """Union all lines as ``source, file_id, line_no, line``. Matrix lines use their layer as the source."""
        columns = ["file_id", "line_no", "line"]
        return (
            self.matrix_lines.select(F.col("layer").alias("source"), *columns)
            .union(self.subject_lines.select(F.lit("subjects"), *columns))
            .union(self.annotation_lines.select(F.lit("annotations"), *columns))
        )

    def where(self, condition: Column) -> Delivery:
        """Filter every table in the delivery by a condition on ``file_id``."""
        return self.transform(lambda df: df.where(condition))

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> Delivery:
        """Return a new delivery with ``func`` applied to each of the four tables."""
        return Delivery(
            *map(
                func,
                (
                    self.files,
                    self.subject_lines,
                    self.matrix_lines,
                    self.annotation_lines,
                ),
            )
        )
