"""Tests comparing graph, search and matrix operators with brute force on input shapes the studies do not cover."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from assaylake import settings
from assaylake.errors import NotConverged
from assaylake.operators.graph import connected_components, pagerank_by_component
from assaylake.operators.principal_axes import compute_principal_axes
from assaylake.operators.vectors import as_lists
from assaylake.workspace import materialize
from tests import brute_force
from tests.made_up import make_df


@pytest.fixture
def generator() -> np.random.Generator:
    return np.random.default_rng(11)


def make_vectors_df(spark, matrix: np.ndarray):
    ids = [f"v{i}" for i in range(len(matrix))]
    return make_df(
        spark,
        id=ids,
        group=["all"] * len(ids),
        values=pa.array(matrix.tolist(), from_pandas=True),
    )


def test_connected_components_match_brute_force_after_multiple_contractions(
    spark, configure, generator
):
    configure(settings.TASK_ROWS_KEY, 150)
    chain_nodes = generator.permutation(1500).tolist()
    star_edges = [(2000, leaf) for leaf in range(2001, 3000)]
    edges = [
        *zip(chain_nodes, chain_nodes[1:]),
        *star_edges,
        (5000, 5001),
        (5001, 5000),
        (7000, 7000),
    ]
    actual = connected_components(
        spark.createDataFrame(edges, "a long, b long")
    ).toPandas()
    assert actual.node.is_unique
    assert sorted(actual.groupby("component").node.agg(sorted)) == sorted(
        map(sorted, brute_force.components(edges))
    )


def test_connected_components_distinguish_node_ids_differing_after_null_byte(spark):
    edges = [
        (f"\0{chain}{i}", f"\0{chain}{i + 1}") for chain in "xy" for i in range(20)
    ]
    components_df = connected_components(
        spark.createDataFrame(edges, "a string, b string")
    )
    assert [
        row["count"] for row in components_df.groupBy("component").count().collect()
    ] == [21, 21]


def test_join_based_pagerank_matches_linear_system_solution(spark, configure):
    configure(settings.TASK_ROWS_KEY, 8)
    edges = [(0, 1), (1, 2), (2, 3), (1, 4), (1, 5), (4, 5), (10, 11), (11, 12)]
    edges_df = spark.createDataFrame(
        [(a, b, a // 10) for a, b in edges], "a int, b int, component int"
    )
    weights = dict(pagerank_by_component(edges_df, damping=0.3).collect())
    expected = brute_force.pagerank(edges, damping=0.3)
    assert {
        node: weight / len(weights) for node, weight in weights.items()
    } == pytest.approx(expected, abs=1e-10)


@pytest.mark.parametrize("n_rows, width", [(200, 40), (300, 21_000)])
def test_pca_scores_match_svd_at_any_width_with_close_eigenvalues(
    spark, generator, n_rows, width
):
    signal = generator.normal(size=(n_rows, 2)) @ generator.normal(size=(2, width))
    matrix = signal + generator.normal(size=signal.shape)
    matrix -= matrix.mean(axis=0)
    vectors_df = materialize(
        make_df(spark, group=["all"] * n_rows, values=as_lists(matrix)).coalesce(2)
    )
    axes = compute_principal_axes(
        vectors_df, "group", {"all": width}, {"all": 3}, max_passes=20
    )["all"]
    u, singular_values, _ = np.linalg.svd(matrix, full_matrices=False)
    np.testing.assert_allclose(axes.variances, singular_values[:3] ** 2 / n_rows)
    np.testing.assert_allclose(
        np.abs(matrix @ axes.directions),
        np.abs(u[:, :3] * singular_values[:3]),
        atol=1e-8,
    )


def test_pca_raises_when_not_converged(spark, generator):
    with pytest.raises(NotConverged):
        compute_principal_axes(
            make_vectors_df(spark, generator.random((99, 99))),
            "group",
            {"all": 99},
            {"all": 3},
            max_passes=1,
        )


def test_pca_drops_zero_variance_axes(spark):
    rank_one_df = make_vectors_df(spark, np.outer([-1.0, 0.0, 1.0], [3.0, -4.0, 0.0]))
    zeros_df = make_vectors_df(spark, np.zeros((2, 2))).withColumn(
        "group", F.lit("flat")
    )
    axes = compute_principal_axes(
        rank_one_df.union(zeros_df),
        "group",
        {"all": 3, "flat": 2},
        {"all": 3, "flat": 3},
    )
    np.testing.assert_allclose(
        axes["all"].directions, [[-0.6], [0.8], [0.0]], atol=1e-12
    )
    assert axes["flat"].directions.shape == (2, 0)
