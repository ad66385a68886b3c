"""Rejection reasons and helpers that quarantine rejected input for its sender to review."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assaylake.functions.text import strip_carriage_return
from assaylake.model import Delivery
from assaylake.operators.keys import exclude_existing_keys
from assaylake.operators.records import get_rejected_records
from assaylake.schema import REJECTS, Table
from assaylake.sources.store import Transaction
from assaylake.workspace import run_concurrently

DUPLICATE_KEY = "duplicate_key"
BAD_SAMPLE_ID = "bad_sample_id"
TOO_MANY_CELLS = "too_many_cells"
MISSING_FILE = "missing_file"


class IngestResult(NamedTuple):
    """Accepted rows for the target table and rejected rows for the rejects table."""

    rows: DataFrame
    rejects: DataFrame

    def append_to(self, transaction: Transaction, table: Table) -> IngestResult:
        """Append the rows and rejects to their tables, and return both as read back from storage."""
        written = run_concurrently(
            transaction.spark,
            lambda: transaction.append(table, self.rows),
            lambda: transaction.append(REJECTS, self.rejects),
        )
        return IngestResult(*written)


def extract_rejects(parsed_lines: DataFrame) -> DataFrame:
    """Return the rejected lines in the schema of the rejects table."""
    return (
        get_rejected_records(parsed_lines)
        .withColumn("raw", strip_carriage_return("line"))
        .select(*REJECTS.columns)
    )


def missing_file_rejects(delivery: Delivery) -> DataFrame:
    """Return a reject for each file that is listed in the delivery but has no lines."""
    received_files = delivery.lines().select("file_id").distinct()
    reject_columns = {
        "line_no": F.lit(0).cast("bigint"),
        "reason": F.lit(MISSING_FILE),
        "raw": F.col("file_path"),
    }
    return (
        exclude_existing_keys(delivery.files, received_files, ["file_id"])
        .withColumns(reject_columns)
        .select(*REJECTS.columns)
    )
