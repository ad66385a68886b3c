"""Tests that per-million normalization keeps the row count per task bounded regardless of study size."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from assaylake import settings
from assaylake.analysis.levels import compute_amounts
from assaylake.analysis.normalization import normalize_per_million
from assaylake.plans import analyses
from assaylake.sources.tables import Tables
from tests.comparison import assert_same_rows, physical_plan
from tests.made_up import write_tables
from tests.test_data_movement import extract_shuffle_keys
from tests.test_repeated_reads import (
    NARROW_ROWS,
    EDGE_CASE_ROWS,
    STUDIES,
    TASK_ROWS,
    make_replicate_rows,
)


@pytest.mark.parametrize("n_samples", [1000, 4000])
def test_partition_size_is_bounded_regardless_of_study_size(
    spark, tmp_path, configure, n_samples
):
    configure(settings.TASK_ROWS_KEY, 1000)
    rows = [row for i in range(n_samples) for row in make_replicate_rows(f"S{i}-1", 20)]
    scaled_df = analyses.normalize_per_million(
        spark, write_tables(tmp_path, measurements=rows)
    )
    partition_sizes = [
        row["count"]
        for row in scaled_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == len(rows) and 3 * max(
        partition_sizes
    ) <= settings.get_rows_per_partition(spark)


def test_non_skewed_samples_are_shuffled_by_sample_key_only(spark, tmp_path):
    scaled_df = analyses.normalize_per_million(
        spark, write_tables(tmp_path, measurements=NARROW_ROWS)
    )
    assert {
        frozenset(keys) for keys in extract_shuffle_keys(physical_plan(scaled_df))
    } == {frozenset({"layer", "sample_id"})}


@pytest.mark.parametrize(
    "rows", [*STUDIES.values(), EDGE_CASE_ROWS, []], ids=[*STUDIES, "odd", "empty"]
)
def test_skew_handling_does_not_change_results(spark, tmp_path, configure, rows):
    configure(settings.TASK_ROWS_KEY, TASK_ROWS)
    tables_dir = write_tables(tmp_path, measurements=rows)
    expected_df = normalize_per_million(
        compute_amounts(Tables(spark, tables_dir).measurements)
    )
    assert_same_rows(analyses.normalize_per_million(spark, tables_dir), expected_df)
