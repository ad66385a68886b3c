"""Parse and load abundance matrices: a header of entity ids, then one tab-separated line per sample run.

Entity ids are stored as values rather than column names, so each file can have different columns and
query planning costs no more for a matrix with tens of thousands of columns than for a narrow one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assaylake.functions.text import (
    first_field,
    is_sample_id,
    remaining_fields,
    count_occurrences,
    split_sample_id,
    strip_matrix_line,
)
from assaylake.ingest.headers import (
    UNDECODABLE,
    parse_matrix_headers,
    with_labels,
    with_label_counts,
)
from assaylake.ingest.quarantine import (
    BAD_SAMPLE_ID,
    TOO_MANY_CELLS,
    IngestResult,
    extract_rejects,
)
from assaylake.operators.keys import exclude_existing_keys, first_per_key
from assaylake.operators.records import (
    BAD_ENCODING,
    get_accepted_records,
    body_lines,
    cast_or_drop_cell,
    reject_where,
    reject_invalid_utf8,
)
from assaylake.operators.reshape import optimization_barrier, melt
from assaylake.schema import (
    ASSAY_KEY,
    LOAD_ORDER,
    MEASUREMENTS,
    REJECTS,
    SAMPLES,
    VISITS,
)
from assaylake.sources.store import Transaction
from assaylake.workspace import materialize, run_concurrently


def parse_sample_ids(lines: DataFrame) -> DataFrame:
    """Parse each body line's ``sample_id``, setting a rejection ``reason`` if it is malformed."""
    stripped = body_lines(lines).withColumn(
        "stripped", optimization_barrier(strip_matrix_line("line"))
    )
    parsed_lines = stripped.withColumns(
        {"source": F.col("layer"), "sample_id": first_field("stripped")}
    )
    return reject_where(
        reject_invalid_utf8(parsed_lines), ~is_sample_id("sample_id"), BAD_SAMPLE_ID
    )


def parse_matrix_lines(lines: DataFrame, headers: DataFrame | None = None) -> DataFrame:
    """Return each body line with its ``cells`` and its file's ``labels``, or a rejection ``reason``.

    ``headers`` defaults to the headers parsed from ``lines``.
    """
    return _parse_cells(
        with_labels(body_lines(lines), _resolve_headers(lines, headers))
    )


def parse_matrix_lines_without_labels(
    lines: DataFrame, headers: DataFrame | None = None
) -> DataFrame:
    """Parse and validate like ``parse_matrix_lines``, but omit ``labels`` to avoid shuffling the lines."""
    return _parse_cells(
        with_label_counts(body_lines(lines), _resolve_headers(lines, headers))
    )


def extract_measurements(
    parsed_lines: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot the accepted lines into one measurement per numeric cell.

    ``keep`` lists extra columns to return: any column of the lines, or the cell's ``position``.
    """
    cells = melt(
        get_accepted_records(parsed_lines),
        [*ASSAY_KEY, *(name for name in keep if name != "position")],
    )
    return cast_or_drop_cell(cells, "cell", "abundance").select(
        *MEASUREMENTS.columns, *keep
    )


def extract_samples(lines: DataFrame) -> DataFrame:
    """Return the distinct samples in the lines, each with the file and line number of its first occurrence.

    Cell contents are ignored, since a failed run still shows that a visit took place.
    """
    sample_ids = get_accepted_records(parse_sample_ids(lines)).select(
        "sample_id", *LOAD_ORDER
    )
    first_occurrences = first_per_key(sample_ids, SAMPLES.key, LOAD_ORDER)
    return first_occurrences.withColumns(split_sample_id("sample_id")).select(
        *SAMPLES.columns, *LOAD_ORDER
    )


def register_samples(
    transaction: Transaction,
    lines: DataFrame,
    existing_samples: DataFrame | None = None,
) -> DataFrame:
    """Insert new samples and their visits, and return the samples as written.

    ``existing_samples`` optionally restricts the lookup to stored samples that could appear in the lines.
    """
    new_samples = exclude_existing_keys(
        extract_samples(lines),
        transaction.read(SAMPLES) if existing_samples is None else existing_samples,
        SAMPLES.key,
    )
    samples = transaction.append(SAMPLES, new_samples)
    transaction.append(VISITS, samples.select(*VISITS.columns))
    return samples


def load_matrices(
    transaction: Transaction, lines: DataFrame, headers: DataFrame | None = None
) -> IngestResult:
    """Append all measurements to their layers' tables and quarantine the rejected lines."""
    headers = _resolve_headers(lines, headers)
    written = run_concurrently(
        transaction.spark,
        lambda: transaction.append(
            MEASUREMENTS,
            extract_measurements(parse_matrix_lines(lines, headers), keep=["file_id"]),
        ),
        lambda: transaction.append(
            REJECTS, extract_rejects(parse_matrix_lines_without_labels(lines, headers))
        ),
    )
    return IngestResult(*written)


def _resolve_headers(lines: DataFrame, headers: DataFrame | None) -> DataFrame:
    return materialize(parse_matrix_headers(lines)) if headers is None else headers


def _parse_cells(lines: DataFrame) -> DataFrame:
    parsed_lines = reject_where(
        parse_sample_ids(lines), F.col("n_labels") == UNDECODABLE, BAD_ENCODING
    )
    has_extra_cells = count_occurrences("stripped", "\t") > F.coalesce(
        "n_labels", F.lit(-1)
    )
    return reject_where(parsed_lines, has_extra_cells, TOO_MANY_CELLS).withColumn(
        "cells", remaining_fields("stripped")
    )
