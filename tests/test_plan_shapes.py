"""Tests for physical plan properties that affect performance on large studies."""

from __future__ import annotations

import re
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from assaylake import plans
from assaylake.analysis.levels import compute_amounts, compute_levels, subject_values
from assaylake.operators.keys import filter_by_keys
from assaylake.plans import analyses, questions, stages
from assaylake.sources.tables import Tables
from tests.comparison import physical_plan


def count_shuffles(df) -> int:
    return len(re.findall(r"^\(\d+\) Exchange", physical_plan(df), re.MULTILINE))


def test_filters_are_pushed_down_to_parquet_scans(spark, awkward_tables):
    plan = physical_plan(questions.max_abundance(spark, awkward_tables))
    for predicate in (
        "EqualTo(layer,transcriptome)",
        "EqualTo(entity_id,TAVOX1)",
        "EqualTo(subject_id,PU7K2LD)",
    ):
        assert predicate in plan


def test_existence_query_reads_only_key_columns_and_avoids_inner_joins(
    spark, awkward_tables
):
    plan = physical_plan(questions.subjects_with_measurements(spark, awkward_tables))
    assert "ReadSchema: struct<layer:string,sample_id:string>" in plan
    assert "Inner" not in plan


def test_top_entities_per_sample_shuffles_once(spark, awkward_tables):
    assert count_shuffles(analyses.top_entities_per_sample(spark, awkward_tables)) == 1


def test_compute_amounts_is_lazy(spark, awkward_tables):
    error_col = F.raise_error("read").cast("string")
    unreadable_df = Tables(spark, awkward_tables).measurements.withColumn(
        "sample_id", error_col
    )
    assert count_shuffles(compute_amounts(unreadable_df)) == 1


def test_subject_values_filters_samples_before_aggregating_replicates(
    spark, awkward_tables
):
    tables = Tables(spark, awkward_tables)
    df = subject_values(
        compute_levels(tables.measurements),
        tables.samples,
        tables.subjects.select("subject_id"),
    )
    plan_tree = physical_plan(df).split("\n\n")[0]
    assert plan_tree.rindex("HashAggregate") < plan_tree.index("LeftSemi")


def test_filter_by_keys_pushes_down_range_filter_for_large_key_sets(spark, tmp_path):
    spark.range(10_000).write.parquet(str(tmp_path / "stored"))
    filtered_df = filter_by_keys(
        spark.read.parquet(str(tmp_path / "stored")), "id", spark.range(5000, 8000, 2)
    )
    assert "GreaterThanOrEqual(id,5000), LessThanOrEqual(id,7998)" in physical_plan(
        filtered_df
    )
    assert sorted(row.id for row in filtered_df.collect()) == list(range(5000, 8000, 2))


def test_scatter_sample_applies_group_limit_before_shuffle(spark, awkward_tables):
    assert re.search(
        r"row_number\(\), 5, Partial",
        physical_plan(analyses.scatter_sample(spark, awkward_tables)),
    )


@pytest.mark.parametrize(
    "stage", [stages.cast_or_drop_cell, stages.cast_or_drop_row, stages.explode_aligned]
)
def test_parsing_uses_no_python_udfs(spark, awkward_tables, stage):
    assert not re.search(
        "Python|Pandas|Arrow", physical_plan(stage(spark, awkward_tables))
    )
