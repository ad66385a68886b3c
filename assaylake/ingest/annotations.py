"""Ingest annotation files, which have one line per peak with parallel lists describing its candidate metabolites."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assaylake.functions.text import split_multi_value, strip_name_suffix
from assaylake.ingest.quarantine import IngestResult, extract_rejects
from assaylake.operators.records import get_accepted_records, parse_csv_fields
from assaylake.operators.reshape import explode_aligned
from assaylake.schema import ANNOTATIONS
from assaylake.sources.store import Transaction

# Maps each compound registry to its id column.
REGISTRIES = {"kegg": "kegg_id", "hmdb": "hmdb_id"}


def parse_annotation_lines(lines: DataFrame) -> DataFrame:
    """Parse each line into six fields or set its rejection ``reason``. Multi-value fields are not split."""
    return parse_csv_fields(lines, list(ANNOTATIONS.columns)).withColumn(
        "source", F.lit("annotations")
    )


def explode_metabolites(parsed_lines: DataFrame) -> DataFrame:
    """Explode accepted lines into one row per metabolite name, matching registry ids by position."""
    id_columns = list(REGISTRIES.values())
    array_columns = {
        column: split_multi_value(column) for column in ["metabolite_name", *id_columns]
    }
    return explode_aligned(
        get_accepted_records(parsed_lines).withColumns(array_columns),
        "metabolite_name",
        id_columns,
    )


def extract_annotations(parsed_lines: DataFrame) -> DataFrame:
    """Extract annotation rows from accepted lines, keeping the source ``file_id``."""
    metabolites = explode_metabolites(parsed_lines).withColumn(
        "metabolite_name", strip_name_suffix("metabolite_name")
    )
    return metabolites.select(*ANNOTATIONS.columns, "file_id")


def load_annotations(transaction: Transaction, lines: DataFrame) -> IngestResult:
    """Append all annotations and quarantine the rejected lines."""
    parsed_lines = parse_annotation_lines(lines)
    return IngestResult(
        extract_annotations(parsed_lines), extract_rejects(parsed_lines)
    ).append_to(transaction, ANNOTATIONS)
