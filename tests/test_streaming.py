"""Test that streaming results match batch results, even with split input files and job restarts."""

from __future__ import annotations

import os
from dataclasses import replace
from pathlib import Path

import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from assaylake.plans import sql
from assaylake.schema import (
    MATRIX_LINES,
    MEASUREMENTS,
    SAMPLES,
    SUBJECT_LINES,
    VISITS,
    Table,
)
from assaylake.streaming.matrices import (
    ENTITY_TOTALS,
    RANGE_ALERTS,
    stream_matrices,
    stream_range_alerts,
)
from assaylake.streaming.runner import Inbox
from tests.comparison import collect_sorted_tuples
from tests.made_up import make_arrow_table, make_delivery_rows, make_table_df


@pytest.fixture
def inbox(tmp_path) -> Inbox:
    (tmp_path / "inbox").mkdir()
    return Inbox(str(tmp_path / "inbox"))


def write_rows_to_inbox(inbox: Inbox, table: Table, rows: list[tuple]) -> None:
    folder = Path(inbox.folder)
    pq.write_table(
        make_arrow_table(table, rows), folder / f"{len(list(folder.iterdir()))}.parquet"
    )


def write_files_to_inbox(inbox: Inbox, table: Table, *files) -> None:
    write_rows_to_inbox(inbox, table, make_delivery_rows(files)[table.name])


def drop_last_checkpoint_commit(store, job_name: str) -> None:
    """Simulate a crash after the study commit but before Spark commits the micro-batch to its checkpoint."""
    commits_dir = Path(store.location, "checkpoints", job_name, "commits")
    last_commit = max(commits_dir.glob("[0-9]*"))
    last_commit.unlink()
    (commits_dir / f".{last_commit.name}.crc").unlink(missing_ok=True)


def test_alert_ranges_stay_fixed_after_new_measurements(spark, store, inbox):
    def add_measurements(entity_id: str, values) -> None:
        rows = [("proteome", "S-1", entity_id, float(value)) for value in values]
        with store.transaction() as transaction:
            transaction.append(MEASUREMENTS, make_table_df(spark, MEASUREMENTS, rows))

    add_measurements("X", range(1, 102))
    add_measurements("FEW", range(29))
    write_files_to_inbox(
        inbox,
        MATRIX_LINES,
        (1, "proteome", ["id\tFEW\tX", "A-1\t999\t2", "A-2\t1\t1.9", "A-3\t1\tnan"], 1),
    )
    stream_range_alerts(store, inbox).awaitTermination()
    drop_last_checkpoint_commit(store, "range_alerts")
    add_measurements("X", range(500, 600))
    write_files_to_inbox(
        inbox,
        MATRIX_LINES,
        (2, "proteome", ["id\tX", "A-4\t100", "A-5\t101", "A-6\t-inf"], 2),
    )
    stream_range_alerts(store, inbox).awaitTermination()
    alerts_df = store.read(RANGE_ALERTS).where(
        (F.col("range_low") == 2) & (F.col("range_high") == 100)
    )
    assert collect_sorted_tuples(alerts_df.select("sample_id", "position")) == [
        ("A-2", 2),
        ("A-5", 1),
        ("A-6", 1),
    ]
    assert store.read(RANGE_ALERTS).count() == 3
