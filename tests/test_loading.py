"""Tests for study store contents after loads and merges, including rejected, interrupted and repeated runs."""

from __future__ import annotations

import gzip
import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from assaylake import StudyStore
from assaylake.errors import DeliveryInvalid
from assaylake.ingest.load import load_delivery
from assaylake.ingest.matrices import register_samples
from assaylake.ingest.merge import merge_delivery
from assaylake.quality.resent_files import find_duplicate_files
from assaylake.schema import (
    ANNOTATIONS,
    INPUT_FILES,
    MEASUREMENTS,
    REJECTS,
    SAMPLES,
    SUBJECTS,
    VISITS,
)
from tests.comparison import collect_sorted_tuples
from tests.made_up import EDGE_CASE_FILES, make_delivery

OLDER_FILES = [
    (11, "subjects", ["h", "A,C,F,50,20,100,IS", "B,C,F,60,20,100,IS", "broken"], 1),
    (12, "proteome", ["id\tX\tY", "A-1\t1\t1", "B-1\t1\t1"], 1),
    (13, "annotations", ["h", "p,old|older,,,,", "q,kept,,,,"], 1),
]
NEWER_FILES = [
    (1, "subjects", ["h", "A,unknown,F,51,NA,160,IR"], 2),
    (2, "proteome", ["id\tY", "A-1\t2", "B-1\tNA", "C-1\t2"], 2),
    (3, "annotations", ["h", "p,new,,,,"], 2),
    (4, "metabolome", [], 2),
]


def read_store_contents(store: StudyStore) -> dict[str, list[tuple]]:
    tables = (SUBJECTS, VISITS, SAMPLES, MEASUREMENTS, ANNOTATIONS, REJECTS)
    return {table.name: collect_sorted_tuples(store.read(table)) for table in tables}


@pytest.fixture(scope="module")
def awkward(spark):
    return make_delivery(spark, EDGE_CASE_FILES)


@pytest.fixture(scope="module")
def loaded_at_once(spark, awkward) -> dict[str, list[tuple]]:
    store = StudyStore.scratch(spark)
    load_delivery(store, awkward)
    return read_store_contents(store)


def test_incremental_load_ingests_each_file_once_including_late_arrivals(spark, store):
    late_file = (4, "metabolome", ["id\tp", "D-1\t5"], 3)
    for files in (
        NEWER_FILES,
        NEWER_FILES + OLDER_FILES,
        [*NEWER_FILES[:3], late_file],
        [*OLDER_FILES, late_file],
    ):
        load_delivery(store, make_delivery(spark, files), mode="new")
    loaded = read_store_contents(store)
    cells = [row[1:3] for row in loaded["measurements"]]
    assert cells == [
        ("D-1", "p"),
        ("A-1", "X"),
        ("A-1", "Y"),
        ("A-1", "Y"),
        ("B-1", "X"),
        ("B-1", "Y"),
        ("C-1", "Y"),
    ]
    assert [row[1] for row in loaded["annotations"]] == ["new", "old", "older", "kept"]
    assert [reject[3] for reject in loaded["rejects"]] == [
        "missing_file",
        "duplicate_key",
        "field_count",
    ]


def test_strict_load_writes_nothing_on_malformed_line(spark, store):
    with pytest.raises(DeliveryInvalid, match="inbox/subjects 11, line 4: field_count"):
        load_delivery(store, make_delivery(spark, OLDER_FILES), strict=True)
    assert store.snapshot().version == 0 and not store.unused_folders()


def test_strict_load_tolerates_bad_numbers_and_missing_files(spark, store):
    load_delivery(
        store,
        make_delivery(
            spark, [*NEWER_FILES, (5, "subjects", ["h", "B,C,F,old,1,1,IS"], 2)]
        ),
        strict=True,
    )
    assert [reject[3] for reject in read_store_contents(store)["rejects"]] == [
        "missing_file",
        "bad_number",
    ]


def test_register_samples_is_idempotent(store, awkward, loaded_at_once):
    for expected_inserts in (len(loaded_at_once["samples"]), 0):
        with store.transaction() as transaction:
            assert (
                register_samples(transaction, awkward.matrix_lines).count()
                == expected_inserts
            )
    assert read_store_contents(store)["visits"] == loaded_at_once["visits"]


def test_find_duplicate_files_handles_checksum_collisions(spark):
    contents = {1: "a", 2: "b", 3: "a", 4: "c", 5: "b", 6: "b"}
    lines_df = make_delivery(
        spark,
        [(file_id, "subjects", ["h", text], 1) for file_id, text in contents.items()],
    ).lines()
    duplicates_df = find_duplicate_files(lines_df, line_hash=F.lit(0))
    assert collect_sorted_tuples(
        duplicates_df.select("file_id", "original_file_id")
    ) == [(3, 1), (5, 2), (6, 2)]


@pytest.mark.parametrize(
    "arrivals",
    [(OLDER_FILES, NEWER_FILES), (NEWER_FILES, OLDER_FILES, OLDER_FILES + NEWER_FILES)],
    ids=["in order", "late, again"],
)
def test_merge_keeps_latest_export_regardless_of_arrival_order(spark, store, arrivals):
    for files in arrivals:
        merge_delivery(store, make_delivery(spark, files))
    merged = read_store_contents(store)
    assert merged["subjects"] == [
        ("A", None, "F", 51.0, None, 160.0, "IR"),
        ("B", "C", "F", 60.0, 20.0, 100.0, "IS"),
    ]
    cells = [row[1:] for row in merged["measurements"]]
    assert cells == [("A-1", "Y", 2), ("B-1", "X", 1), ("B-1", "Y", 1), ("C-1", "Y", 2)]
    assert [row[:2] for row in merged["annotations"]] == [("p", "new"), ("q", "kept")]
    assert merged["visits"] == [("1", "A"), ("1", "B"), ("1", "C")]
    assert [reject[3] for reject in merged["rejects"]] == [
        "missing_file",
        "field_count",
    ]
