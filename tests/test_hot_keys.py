"""Tests that skew-aware operators match plain joins and window functions while keeping partitions small."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from assaylake import settings
from assaylake.operators import ordered, quantiles
from assaylake.operators.skew import Grouping, lookup, reduce_colocated
from assaylake.plans import sql
from assaylake.workspace import materialize
from tests.comparison import assert_same_rows, physical_plan, collect_sorted_tuples
from tests.made_up import make_df, write_tables


@pytest.fixture(scope="module")
def values() -> pd.DataFrame:
    """Build skewed data: a hot key with many ties, a hot key with a constant value, and keys with one to four rows."""
    rng = np.random.default_rng(3)
    keys = (
        ["hot"] * 400
        + ["constant"] * 101
        + ["", "b", "b", "c", "c", "c", "d", "d", "d", "d"]
    )
    pdf = pd.DataFrame(
        {"key": keys, "id": rng.permutation(len(keys)), "x": rng.normal(size=len(keys))}
    )
    return pdf.assign(x=pdf.x.round(1).where(pdf.key != "constant", 2.5))


@pytest.fixture(scope="module")
def rows(spark, values):
    return materialize(spark.createDataFrame(values).repartition(4))


def max_partition_size(df) -> int:
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


def test_sampling_detects_hot_keys(spark, configure):
    configure(settings.TASK_ROWS_KEY, 10_000)
    df = spark.range(300_000).select(
        F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id") % 100).alias("key")
    )
    split_counts = dict(
        Grouping.measure(df, ["key"]).with_parts(df).distinct().collect()
    )
    assert 9 <= split_counts.pop(-1) <= 12 and set(split_counts.values()) == {1}
    assert Grouping.measure(df.where("key >= 0"), ["key"]).heavy is None


def test_sampling_by_value_distinguishes_high_cardinality_from_duplicates(
    spark, configure
):
    configure(settings.TASK_ROWS_KEY, 10_000)
    df = spark.range(200_000).selectExpr(
        "id % 2 = 0 AS is_wide", "if(id % 2 = 0, id, id % 500) AS item"
    )
    split_counts = dict(
        Grouping.measure(df, ["is_wide"], ["item"])
        .with_parts(df)
        .drop("item")
        .distinct()
        .collect()
    )
    assert 9 <= split_counts[True] <= 12 and split_counts[False] == 1


def test_reduce_colocated_splits_groups_still_skewed_after_aggregation(
    spark, configure
):
    configure(settings.TASK_ROWS_KEY, 100)
    configure("spark.sql.adaptive.enabled", "false")
    df = spark.range(4000).selectExpr("floor(id / 5000) AS key", "id AS item", "1 AS n")
    reduced_df = reduce_colocated(df, ["key", "item"], ["key"], n=F.sum)
    assert reduced_df.count() == 4000 and max_partition_size(reduced_df) < 2000


@pytest.fixture(scope="module")
def one_wide_sample(tmp_path_factory) -> str:
    """Write a wide sample (most entities, many ties), a highly replicated sample, and several narrow samples."""
    rng = np.random.default_rng(7)
    cells = [("WIDE-1", f"G{n}") for n in range(701)] + [
        ("OFTEN-1", f"G{n % 3}") for n in range(300)
    ]
    cells += [
        (f"S{width}-1", f"G{n}") for width in (1, 2, 3, 5, 11) for n in range(width)
    ]
    rows = [("transcriptome", *cell, float(rng.integers(-3, 60))) for cell in cells]
    return write_tables(
        tmp_path_factory.mktemp("wide"),
        measurements=[*rows, ("proteome", "WIDE-1", "G1", None)],
    )


def test_lookup_broadcasts_by_byte_size_not_row_count(spark, rows, configure):
    configure(settings.BROADCAST_BYTES_KEY, 10_000)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    small_rows_df = make_df(spark, key=["a", None] * 50)
    large_row_df = make_df(spark, key=["a"], x=[{"y": ["z" * 100] * 100}])
    assert "Broadcast" in physical_plan(lookup(rows, small_rows_df, ["key"]))
    assert "Broadcast" not in physical_plan(lookup(rows, large_row_df, ["key"]))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_matches_plain_join(spark, rows, either_size, how):
    lookup_df = make_df(
        spark, key=["hot", "hot", "b", "", "unused"], label=[1, 2, 3, None, 5]
    )
    assert_same_rows(
        lookup(rows, lookup_df, ["key"], how), rows.join(lookup_df, "key", how)
    )


def test_lookup_distributes_duplicate_rows_across_partitions(
    spark, as_if_huge, configure
):
    configure("spark.sql.adaptive.enabled", "false")
    duplicates_df = spark.range(4000, numPartitions=40).select(
        F.floor(F.col("id") / 5000).alias("key")
    )
    joined_df = lookup(
        duplicates_df,
        spark.range(5).select(F.col("id").cast("int").alias("key")),
        ["key"],
    )
    assert "SortMergeJoin Inner" in physical_plan(joined_df)
    assert joined_df.count() == 4000 and max_partition_size(joined_df) < 2000


def test_two_stage_aggregation_matches_plain_group_by(rows, either_size):
    keyed_df = rows.withColumn("bucket", F.col("id") % 3)
    reduced_df = reduce_colocated(
        keyed_df, ["key", "bucket"], ["key"], x=F.sum, id=F.max
    )
    assert_same_rows(
        reduced_df,
        keyed_df.groupBy("key", "bucket").agg(
            F.sum("x").alias("x"), F.max("id").alias("id")
        ),
    )


def test_window_columns_span_segment_boundaries(rows, values, either_size):
    x = F.col("x")
    actual_df = ordered.with_window_columns(
        rows,
        Grouping.measure(rows, ["key"]),
        ["id"],
        total=ordered.running_sum(x),
        least=ordered.running_min(x),
        place=ordered.row_number(),
        size=ordered.group_size(),
        first=ordered.first_value(x),
        before=ordered.previous_value(x),
        after=ordered.next_value(x),
    )
    groups = values.sort_values("id").groupby("key").x
    expected_pdf = values.assign(
        total=groups.cumsum(),
        least=groups.cummin(),
        place=groups.cumcount() + 1,
        size=groups.transform("size"),
        first=groups.transform("first"),
        before=groups.shift(1),
        after=groups.shift(-1),
    )
    assert_same_rows(actual_df, expected_pdf)


def test_tied_values_get_mean_rank(rows, values, either_size):
    actual_df = ordered.with_mean_ranks(
        rows, Grouping.measure(rows, ["key"]), x_rank="x", id_rank="id"
    )
    groups = values.groupby("key")
    assert_same_rows(
        actual_df, values.assign(x_rank=groups.x.rank(), id_rank=groups.id.rank())
    )


def test_median_and_mad_are_exact(rows, values, either_size):
    actual_df = quantiles.with_median_and_mad(
        rows, Grouping.measure(rows, ["key"]), "x"
    )
    groups = values.groupby("key").x
    deviations = (values.x - groups.transform("median")).abs().groupby(values.key)
    expected_pdf = values.assign(
        n_values=groups.transform("size"),
        median=groups.transform("median"),
        mad=deviations.transform("median"),
    )
    assert_same_rows(actual_df, expected_pdf)


def test_order_statistics_are_exact_with_narrow_brackets(spark, configure):
    configure(settings.TASK_ROWS_KEY, 5000)
    rng = np.random.default_rng(5)
    groups = {
        "skewed": rng.lognormal(0, 4, 60_001),
        "sorted": np.arange(40_000.0),
        "two values": np.repeat([1.0, 2.0], 15_000),
        "light": np.array([3.0, 1.0]),
    }
    keys = np.repeat(list(groups), [len(group) for group in groups.values()])
    df = materialize(
        make_df(
            spark,
            key=[*keys, "only null"],
            x=[*np.concatenate(list(groups.values())), None],
        )
    )
    low, high = quantiles.tail_ranks(1)
    ranks = {
        "low": low,
        "lower": quantiles.LOWER_MIDDLE,
        "upper": quantiles.UPPER_MIDDLE,
        "high": high,
    }
    actual_df = quantiles.order_statistics(
        df, Grouping.measure(df, ["key"]), F.col("x"), **ranks
    )
    expected = []
    for key, group in sorted(groups.items()):
        n, k = len(group), -(-len(group) // 100)
        expected.append((key, n, *np.sort(group)[[k - 1, (n - 1) // 2, n // 2, n - k]]))
    assert collect_sorted_tuples(actual_df) == expected


def test_order_statistics_raises_when_rank_is_outside_bracket(rows, as_if_huge):
    invalid_rank = quantiles.Rank(0.1, quantiles.LOWER_MIDDLE.of_size)
    with pytest.raises(PySparkException, match="outside its bracket"):
        quantiles.order_statistics(
            rows, Grouping.measure(rows, ["key"]), F.col("x"), middle=invalid_rank
        ).collect()
