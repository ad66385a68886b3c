"""Tests that jobs shuffle cells as arrays and produce results independent of Arrow batch boundaries."""

from __future__ import annotations

import re

import numpy as np
import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from assaylake import settings
from assaylake.learning.features import subject_profiles
from assaylake.operators.vectors import sum_vectors
from assaylake.plans import sql
from assaylake.schema import MEASUREMENTS
from tests.comparison import physical_plan
from tests.made_up import make_df, make_table_df

BATCH_ROWS_KEY = "spark.sql.execution.arrow.maxRecordsPerBatch"


def extract_shuffle_keys(plan: str) -> list[set[str]]:
    return [
        set(re.findall(r"(\w+)#", keys))
        for keys in re.findall(r"hashpartitioning\((.*)\)", plan)
    ]


def test_sum_vectors_aggregates_across_arrow_batches(spark, configure):
    configure(BATCH_ROWS_KEY, 2)
    vectors_df = make_df(
        spark,
        key=["a", "b", None, "c"] * 7,
        values=[[1.0, 2.0], [], [3.0], [None, 1.0, 0.5]] * 7,
    )
    sums = sorted(map(tuple, sum_vectors(vectors_df, ["key"]).collect()), key=str)
    assert sums == [
        ("a", 7, [7.0, 14.0]),
        ("b", 7, []),
        ("c", 7, [None, 7.0, 3.5]),
        (None, 7, [21.0]),
    ]


@pytest.fixture
def sorting_writes(monkeypatch) -> list[tuple[str, ...]]:
    """Record the columns of each partitioned write. By default, Spark sorts each task's rows by these columns."""
    partition_columns = []
    original_partition_by = DataFrameWriter.partitionBy

    def spy_partition_by(writer: DataFrameWriter, *columns: str) -> DataFrameWriter:
        partition_columns.append(columns)
        return original_partition_by(writer, *columns)

    monkeypatch.setattr(DataFrameWriter, "partitionBy", spy_partition_by)
    return partition_columns


def test_append_writes_measurements_by_layer_without_sorting(
    spark, store, sorting_writes
):
    rows = [
        ("metabolome", "S-1", "M", 1.0),
        ("proteome", "S-1", "P", 2.0),
        ("proteome", "S-2", "P", None),
    ]
    store.append(MEASUREMENTS, make_table_df(spark, MEASUREMENTS, rows))
    assert not sorting_writes
    assert sorted(map(tuple, store.read(MEASUREMENTS).collect())) == rows
    assert store.snapshot().segments["transcriptome"] == []


@pytest.fixture
def written_tables(monkeypatch) -> list[DataFrame]:
    """Record every DataFrame written to Parquet during a test."""
    written_dfs = []
    original_parquet = DataFrameWriter.parquet

    def spy_parquet(writer: DataFrameWriter, path: str) -> None:
        written_dfs.append(writer._df)
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    return written_dfs


def filter_tables_by_columns(tables: list[DataFrame], *columns: str) -> list[DataFrame]:
    return [df for df in tables if set(columns) <= set(df.columns)]


def test_subject_profiles_shuffle_once_and_exclude_entities_without_subjects(
    spark, written_tables
):
    cells = [
        ("S-1", "A", 1.0),
        ("S-2", "A", 3.0),
        ("T-1", "A", 6.0),
        ("U-1", "rare", 9.0),
        ("S-1", "C", 1.0),
    ]
    cells += [
        ("T-1", "C", 2.0),
        *((f"X-{visit}", entity, 5.0) for visit in range(4) for entity in "ABC"),
    ]
    sample_ids, entity_ids, levels = map(list, zip(*cells))
    levels_df = make_df(
        spark,
        layer=["proteome"] * len(cells),
        sample_id=sample_ids,
        entity_id=entity_ids,
        level=levels,
    )
    samples_df = make_df(
        spark, sample_id=["S-1", "S-2", "T-1", "U-1"], subject_id=list("SSTU")
    )
    profiles_df, panel = subject_profiles(
        levels_df, samples_df, make_df(spark, subject_id=list("STUV"))
    )
    assert dict(profiles_df.collect()) == {
        "S": [-2.0, -0.5],
        "T": [2.0, 0.5],
        "U": [0.0, 0.0],
    }
    entities_df = panel.entities.select("position", "entity_id", "mean_value")
    assert sorted(map(tuple, entities_df.collect())) == [(1, "A", 4.0), (2, "C", 1.5)]
    assert not filter_tables_by_columns(written_tables, "subject_id", "entity_id")
    (vectors_df,) = filter_tables_by_columns(written_tables, "subject_id", "values")
    assert extract_shuffle_keys(physical_plan(vectors_df)) == [{"subject_id"}]
