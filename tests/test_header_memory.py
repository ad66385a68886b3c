"""Tests that headers that compress well in Parquet but are large in memory are not concentrated in one task."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from assaylake import settings
from assaylake.ingest.headers import with_labels
from assaylake.workspace import materialize
from tests.comparison import physical_plan
from tests.made_up import make_df

HEADER_WIDTH = 200
TWO_HEADER_BUDGET_BYTES = 8000


def make_panel_labels(number: int) -> list[str]:
    return [f"P{number}", *(f"G{gene}" for gene in range(1, HEADER_WIDTH))]


def materialize_headers(
    spark: SparkSession, file_panels: list[tuple[int | None, int]]
) -> DataFrame:
    file_ids, panel_numbers = zip(*file_panels)
    return materialize(
        make_df(
            spark, file_id=file_ids, labels=list(map(make_panel_labels, panel_numbers))
        )
    )


def find_operators_reading_labels(df: DataFrame) -> set[str]:
    return set(re.findall(r"\) (\w+).*\nInput.*\blabels#", physical_plan(df)))


def collect_line_labels(df: DataFrame) -> list[tuple]:
    return sorted(map(tuple, df.select("file_id", "line_no", "labels").collect()))


@pytest.mark.parametrize("line_no", [2, 5000])
def test_oversized_headers_are_not_broadcast_regardless_of_compression(
    spark, configure, line_no
):
    configure(settings.BROADCAST_BYTES_KEY, TWO_HEADER_BUDGET_BYTES)
    headers_df = materialize_headers(spark, [(i, i) for i in range(8)])
    labelled_df = with_labels(
        make_df(spark, file_id=range(9), line_no=[line_no] * 9), headers_df
    )
    actual = sorted((row.file_id, row.labels) for row in labelled_df.collect())
    assert actual == [*((i, make_panel_labels(i)) for i in range(8)), (8, None)]
    assert find_operators_reading_labels(labelled_df) & {
        "Exchange",
        "BroadcastExchange",
    } == {"Exchange"}


def test_distinct_header_check_does_not_sort_or_shuffle_labels(
    spark, configure, monkeypatch
):
    configure(settings.BROADCAST_BYTES_KEY, TWO_HEADER_BUDGET_BYTES)
    headers_df = materialize_headers(spark, [(i, i) for i in range(8)])
    operators = set()
    original_parquet = DataFrameWriter.parquet

    def spy_parquet(writer: DataFrameWriter, path: str) -> None:
        operators.update(find_operators_reading_labels(writer._df))
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    with_labels(make_df(spark, file_id=[0], line_no=[2]), headers_df)
    assert operators and not operators & {"Sort", "Exchange"}


def test_with_labels_avoids_shuffle_for_few_distinct_headers(spark, configure):
    headers_df = materialize_headers(
        spark, [(0, 0), (None, 1), *((i, i % 2) for i in range(8))]
    )
    lines_df = make_df(spark, file_id=range(9), line_no=[2] * 9)
    expected = collect_line_labels(lines_df.join(headers_df, "file_id", "left"))
    configure(settings.BROADCAST_BYTES_KEY, TWO_HEADER_BUDGET_BYTES)
    labelled_df = with_labels(lines_df, headers_df)
    assert collect_line_labels(
        labelled_df
    ) == expected and ") Exchange" not in physical_plan(labelled_df)
