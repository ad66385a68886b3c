"""Streaming jobs that parse incoming matrix lines into cells, which requires each file's header."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from assaylake.analysis.summaries import exact_ranges
from assaylake.functions.numbers import finite
from assaylake.ingest.headers import parse_matrix_headers, with_label_counts
from assaylake.ingest.matrices import (
    parse_matrix_lines,
    load_matrices,
    extract_measurements,
)
from assaylake.operators.keys import exclude_existing_keys, filter_by_keys
from assaylake.operators.skew import lookup
from assaylake.schema import (
    CELL_KEY,
    ENTITY_KEY,
    LOAD_ORDER,
    MATRIX_LINES,
    MEASUREMENTS,
    Table,
    strings,
)
from assaylake.sources.store import StudyStore, Transaction
from assaylake.sources.tables import repartition_small_scan
from assaylake.streaming.runner import Inbox, start_streaming_job
from assaylake.workspace import materialize

_RANGE_COLUMNS = dict.fromkeys(["range_low", "range_high"], "double")

ENTITY_TOTALS = Table(
    "entity_totals",
    {
        **strings(*ENTITY_KEY),
        **dict.fromkeys(["n_rows", "n_null", "n_files"], "bigint"),
        **dict.fromkeys(["min_abundance", "max_abundance"], "double"),
    },
)
ALERT_RANGES = Table("alert_ranges", {**strings(*ENTITY_KEY), **_RANGE_COLUMNS})
RANGE_ALERTS = Table(
    "range_alerts",
    {
        **dict.fromkeys(LOAD_ORDER, "bigint"),
        "position": "int",
        **strings(*CELL_KEY),
        "abundance": "double",
        **_RANGE_COLUMNS,
    },
)

_COUNTED_FILES = Table(
    "entity_files", {"file_id": "bigint", **strings(*ENTITY_KEY)}, key=("file_id",)
)


class ResolvedBatch(NamedTuple):
    """Lines with an available header, those headers, and whether any file spans multiple micro-batches."""

    lines: DataFrame
    headers: DataFrame
    continues_files: bool


def stream_matrices(store: StudyStore, inbox: Inbox) -> StreamingQuery:
    """Append incoming measurements to the layer tables and incrementally update ``ENTITY_TOTALS``."""

    def write_batch(transaction: Transaction, batch_df: DataFrame) -> None:
        resolved_batch = _resolve_headers(transaction, batch_df, "matrices")
        load_result = load_matrices(
            transaction, resolved_batch.lines, resolved_batch.headers
        )
        _update_entity_totals(
            transaction, load_result.rows, resolved_batch.continues_files
        )

    return start_streaming_job(
        "matrices", store, inbox, inbox.lines(store.spark, MATRIX_LINES), write_batch
    )


def stream_range_alerts(
    store: StudyStore, inbox: Inbox, baseline: DataFrame | None = None
) -> StreamingQuery:
    """Append a row to ``RANGE_ALERTS`` for each incoming cell outside its entity's baseline range.

    The ranges are computed from ``baseline``, which defaults to the study's measurements. They are
    saved when the job first starts and stay fixed across restarts.
    """
    if ALERT_RANGES.name not in store.snapshot().tables:
        with store.transaction() as transaction:
            measurements = (
                transaction.base.read(MEASUREMENTS) if baseline is None else baseline
            )
            transaction.replace(ALERT_RANGES, exact_ranges(measurements))

    def write_batch(transaction: Transaction, batch_df: DataFrame) -> None:
        resolved_batch = _resolve_headers(transaction, batch_df, "range_alerts")
        parsed_lines = parse_matrix_lines(resolved_batch.lines, resolved_batch.headers)
        cells = lookup(
            extract_measurements(parsed_lines, [*LOAD_ORDER, "position"]),
            transaction.read(ALERT_RANGES),
            ENTITY_KEY,
        )
        out_of_range_cells = cells.where(
            ~F.col("abundance").between(F.col("range_low"), F.col("range_high"))
        )
        transaction.append(
            RANGE_ALERTS, out_of_range_cells.select(*RANGE_ALERTS.columns)
        )

    return start_streaming_job(
        "range_alerts",
        store,
        inbox,
        inbox.lines(store.spark, MATRIX_LINES),
        write_batch,
    )


def _resolve_headers(
    transaction: Transaction, batch_df: DataFrame, job_name: str
) -> ResolvedBatch:
    """Store headers for later micro-batches, and buffer lines that arrive before their header.

    As long as each file arrives within one micro-batch, state from earlier batches is never scanned.
    """
    header_table = Table(
        f"{job_name}_headers",
        {"file_id": "bigint", "layer": "string", "labels": "array<string>"},
        ("file_id",),
    )
    pending_table = Table(f"{job_name}_waiting_lines", MATRIX_LINES.columns)
    headers = transaction.append(header_table, parse_matrix_headers(batch_df))
    lines = repartition_small_scan(batch_df).unionByName(
        transaction.read(pending_table)
    )
    transaction.clear(pending_table)
    unmatched_ids = exclude_existing_keys(
        lines.select("file_id").distinct(), headers, ["file_id"]
    )
    if unmatched_ids.isEmpty():
        return ResolvedBatch(lines, headers, continues_files=False)
    headers = materialize(
        headers.unionByName(
            filter_by_keys(transaction.read(header_table), "file_id", unmatched_ids)
        )
    )
    lines_with_counts = with_label_counts(lines, headers)
    has_header = F.col("n_labels").isNotNull()
    transaction.append(
        pending_table, lines_with_counts.where(~has_header).drop("n_labels")
    )
    return ResolvedBatch(
        lines_with_counts.where(has_header).drop("n_labels"),
        headers,
        continues_files=True,
    )


def _update_entity_totals(
    transaction: Transaction, measurements: DataFrame, has_partial_files: bool
) -> None:
    file_entity_key = list(_COUNTED_FILES.columns)
    new_pairs = measurements.select(*file_entity_key).distinct()
    if has_partial_files:
        existing_pairs = filter_by_keys(
            transaction.read(_COUNTED_FILES), "file_id", measurements
        )
        new_pairs = exclude_existing_keys(new_pairs, existing_pairs, file_entity_key)
    file_increments = transaction.append(_COUNTED_FILES, new_pairs).select(
        *ENTITY_KEY, F.lit(1).alias("n_files")
    )
    row_increments = measurements.select(
        *ENTITY_KEY,
        F.lit(1).alias("n_rows"),
        F.isnull("abundance").cast("int").alias("n_null"),
        finite("abundance").alias("min_abundance"),
        finite("abundance").alias("max_abundance"),
    )
    totals = (
        transaction.read(ENTITY_TOTALS)
        .unionByName(row_increments, allowMissingColumns=True)
        .unionByName(file_increments, allowMissingColumns=True)
        .groupBy(*ENTITY_KEY)
        .agg(*_build_totals_merge_exprs())
    )
    transaction.replace(ENTITY_TOTALS, totals)


def _build_totals_merge_exprs() -> list[Column]:
    agg_funcs = {
        "n_rows": F.sum,
        "n_null": F.sum,
        "n_files": F.sum,
        "min_abundance": F.min,
        "max_abundance": F.max,
    }
    return [agg_func(column).alias(column) for column, agg_func in agg_funcs.items()]
