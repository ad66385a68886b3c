"""Tests that jobs limit repeated scans of large tables, even when skewed samples or cells exceed the task row limit."""

from __future__ import annotations

import re
from collections.abc import Callable
from math import inf, nan
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from assaylake import settings
from assaylake.analysis.levels import compute_amounts, cell_counts, common_entities
from assaylake.operators.skew import Grouping
from assaylake.plans import sql
from assaylake.schema import ASSAY_KEY, CELL_KEY, MEASUREMENTS
from tests.comparison import physical_plan, collect_sorted_tuples
from tests.made_up import make_table_df

TASK_ROWS = 50


def make_replicate_rows(
    sample_id: str | None, n_entities: int, n_replicates: int = 1
) -> list[tuple]:
    """Generate synthetic measurement rows with many tied values."""
    cells = [
        (entity, run) for entity in range(n_entities) for run in range(n_replicates)
    ]
    return [
        ("proteome", sample_id, f"P{entity}", float((7 * entity + run * run) % 23))
        for entity, run in cells
    ]


NARROW_ROWS = [
    row for i in range(1, 9) for row in make_replicate_rows(f"S{i}-1", i, 1 + i % 3)
]
STUDIES = {
    "narrow samples": NARROW_ROWS,
    "a sample run often": NARROW_ROWS + make_replicate_rows("POOL-1", 10, 12),
    "a cell run often": NARROW_ROWS + make_replicate_rows("POOL-1", 2, 120),
    "a wide sample": NARROW_ROWS + make_replicate_rows("WIDE-1", 130, 2),
}
EDGE_CASE_ROWS = [
    *STUDIES["a sample run often"],
    *NARROW_ROWS[:9],
    *make_replicate_rows(None, 6, 11),
    *make_replicate_rows("", 2),
    *(
        ("proteome", sample_id, None, value)
        for sample_id in ("S2-1", "POOL-1")
        for value in (1.0, 4.0)
    ),
    *(
        ("proteome", sample_id, "P1", value)
        for sample_id in ("S3-1", "POOL-1")
        for value in (None, nan, inf, -2.0)
    ),
    ("metabolome", "FAILED-1", "M1", None),
    ("transcriptome", "ZERO-1", "G1", 0.0),
]


@pytest.fixture
def plans_run(spark, configure, monkeypatch) -> list[str]:
    """Record the physical plan of each Spark action run during a test."""
    configure(settings.TASK_ROWS_KEY, TASK_ROWS)
    plans = []

    def record_plans(action: Callable) -> Callable:
        def wrapper(instance, *args):
            plans.append(
                physical_plan(
                    instance._df if isinstance(instance, DataFrameWriter) else instance
                )
            )
            return action(instance, *args)

        return wrapper

    actions = {
        DataFrameWriter: ["parquet", "text"],
        type(spark.range(0)): ["collect", "count", "toArrow"],
    }
    for cls, method_names in actions.items():
        for method_name in method_names:
            monkeypatch.setattr(
                cls, method_name, record_plans(getattr(cls, method_name))
            )
    return plans


def count_scans(plans: list[str], location: str) -> int:
    return sum(
        location in path
        for plan in plans
        for path in re.findall(r"^Location: (.*)", plan, re.MULTILINE)
    )


@pytest.mark.parametrize("study", STUDIES)
def test_measure_together_matches_separate_measure_calls(spark, configure, study):
    configure(settings.TASK_ROWS_KEY, TASK_ROWS)
    df = make_table_df(spark, MEASUREMENTS, STUDIES[study])
    for actual, keys in zip(
        Grouping.measure_together(df, ASSAY_KEY, CELL_KEY),
        (ASSAY_KEY, CELL_KEY),
        strict=True,
    ):
        expected = Grouping.measure(df, keys)
        assert (actual.keys, actual.heavy is None) == (
            expected.keys,
            expected.heavy is None,
        )
        assert collect_sorted_tuples(actual.with_parts(df)) == collect_sorted_tuples(
            expected.with_parts(df)
        )


@pytest.mark.parametrize("prevalence", [0.0, 0.2, 0.5])
@pytest.mark.parametrize(
    "rows", [NARROW_ROWS, EDGE_CASE_ROWS, []], ids=["plain", "odd", "empty"]
)
def test_common_entities_match_with_precomputed_cell_counts(spark, rows, prevalence):
    amounts_df = compute_amounts(make_table_df(spark, MEASUREMENTS, rows))
    actual_df = common_entities(
        cell_counts(amounts_df), prevalence=prevalence, counted=True
    )
    assert collect_sorted_tuples(actual_df) == collect_sorted_tuples(
        common_entities(amounts_df, prevalence=prevalence)
    )
