"""Test the sharded graph search against a brute-force all-pairs comparison."""

from __future__ import annotations

from math import inf, nan

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from assaylake.llm import embedding_audit, embedding_duplicates, queries
from assaylake.llm.embedding_duplicates import near_duplicate_embeddings
from assaylake.llm.embedding_index import GraphSettings, build_index
from assaylake.llm.proximity_graph import (
    build_graph,
    greedy_search,
    find_medoid,
    robust_prune,
)
from tests.brute_force import components
from tests.llm.corpus import collect_by_id
from tests.made_up import make_df

RESULT_COLUMNS = ("n_links", "component_id", "kept")


@pytest.fixture
def random() -> np.random.Generator:
    return np.random.default_rng(5)


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def make_vectors_at_cosine(
    vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    noise = rng.normal(size=vectors.shape)
    return cosine * vectors + np.sqrt(1 - cosine**2) * l2_normalize(
        noise - np.vecdot(noise, vectors)[:, None] * vectors
    )


def brute_force(
    vectors: np.ndarray, labels: np.ndarray
) -> dict[int, tuple[int, int, bool]]:
    adjacency = (l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.93) & (
        labels[:, None] == labels
    )
    groups = components(list(map(tuple, np.argwhere(np.triu(adjacency)).tolist())))
    return {
        node: (adjacency[node].sum() - 1, min(group), node == min(group))
        for group in groups
        for node in group
    }


def table(spark, vectors: np.ndarray, labels: np.ndarray):
    return make_df(
        spark, vec_id=np.arange(len(vectors)), embedding=list(vectors), label=labels
    )


def test_robust_prune_drops_occluded_neighbour():
    angles = np.array([0, 0.1, 0.2, -0.3])
    points = np.stack([np.cos(angles), np.sin(angles)], axis=1)
    assert robust_prune(
        points, np.array([0]), np.array([[3, 2, 1, 0, 1]]), 3, alpha=1.2
    ).tolist() == [[1, 3, 4]]


def test_greedy_search_from_medoid_finds_nearest_neighbour(random):
    points = l2_normalize(random.normal(size=(800, 32))).astype(np.float32)
    graph = build_graph(points, degree=16, beam=24, alpha=1.2, seed=0)
    neighbours = greedy_search(
        points,
        graph,
        make_vectors_at_cosine(points, 0.93, random),
        np.full((800, 1), find_medoid(points)),
        beam=24,
    )
    assert np.mean(neighbours[:, 0] == np.arange(800)) >= 0.95


def test_index_has_bounded_overlapping_shards_and_one_primary_shard_per_vector(
    spark, random
):
    collinear_vectors = np.outer(2.0 ** np.arange(-75, 75), random.normal(size=8))
    vectors = np.vstack([random.normal(size=(150, 8)), collinear_vectors])
    nodes = make_df(
        spark,
        node=np.arange(300),
        space=[0] * 300,
        weight=[1] * 300,
        vector=list(vectors),
    )
    index = build_index(nodes, GraphSettings(shard_size=100)).toPandas()
    assert index.groupby("shard").size().max() <= 100
    assert index.groupby("node").size().min() >= 2
    assert sorted(index[index.is_home].node) == [*range(300)]


def test_handles_pairs_at_threshold_and_cluster_larger_than_shard(
    spark, either_size, random
):
    base = l2_normalize(random.normal(size=(400, 32)))
    dense_cluster = make_vectors_at_cosine(np.tile(base[-1], (300, 1)), 0.995, random)
    above = make_vectors_at_cosine(base[:100], 0.93 + 1e-9, random)
    below = make_vectors_at_cosine(base[100:200], 0.93 - 1e-9, random)
    vectors = np.vstack(
        [base, above, below, dense_cluster, np.tile(base[-2], (50, 1)), base[:20]]
    )
    labels = (np.arange(len(vectors)) >= len(vectors) - 20) * 1
    result = near_duplicate_embeddings(
        table(spark, vectors, labels), graph=GraphSettings(shard_size=256)
    )
    actual = collect_by_id(result.rows, *RESULT_COLUMNS)
    expected = brute_force(vectors, labels)
    for node, (n_links, component, _) in actual.items():
        assert (
            n_links <= expected[node][0] and expected[component][1] == expected[node][1]
        )
    assert np.mean([actual[node] == expected[node] for node in range(100)]) >= 0.9
    assert all(actual[node] == expected[node] for node in range(500, len(vectors)))
    recalls = [
        actual[node][0] / expected[node][0]
        for node in range(900)
        if expected[node][0] and node != 398
    ]
    assert result.recall == pytest.approx(np.mean(recalls))


def test_raises_when_recall_is_below_target(spark, random, monkeypatch):
    monkeypatch.setattr(embedding_duplicates, "_ATTEMPTS", 1)
    base = l2_normalize(random.normal(size=(150, 32)))
    df = table(
        spark,
        np.vstack([base, make_vectors_at_cosine(base, 0.931, random)]),
        np.zeros(300, int),
    )
    with pytest.raises(RuntimeError, match="recall"):
        near_duplicate_embeddings(df, graph=GraphSettings(shard_size=60, overlap=1))


def test_audit_covers_rare_links_missed_by_initial_sample(spark, random, monkeypatch):
    monkeypatch.setattr(embedding_duplicates, "_ATTEMPTS", 1)
    base = l2_normalize(random.normal(size=(800, 64)))
    df = table(
        spark,
        np.vstack([base, make_vectors_at_cosine(base[:15], 0.931, random)]),
        np.zeros(815, int),
    )
    with pytest.raises(RuntimeError, match="recall"):
        near_duplicate_embeddings(
            df, graph=GraphSettings(shard_size=80, overlap=1), audited=8
        )


def test_small_label_groups_do_not_mask_low_recall_in_large_group(
    spark, random, monkeypatch
):
    monkeypatch.setattr(embedding_duplicates, "_ATTEMPTS", 1)
    base = l2_normalize(random.normal(size=(1000, 32)))
    labels = np.maximum(np.arange(1000) // 25, 5)
    df = table(
        spark,
        np.vstack([base, make_vectors_at_cosine(base, 0.931, random)]),
        np.tile(labels, 2),
    )
    with pytest.raises(RuntimeError, match="recall"):
        near_duplicate_embeddings(df, graph=GraphSettings(shard_size=60, overlap=1))


def test_recall_is_none_without_links(spark):
    assert (
        near_duplicate_embeddings(table(spark, np.eye(4), np.zeros(4, int))).recall
        is None
    )


def test_audit_sample_scales_with_label_size_and_is_exact_across_blocks(
    spark, random, monkeypatch
):
    monkeypatch.setattr(embedding_audit, "_VECTORS_PER_BLOCK", 500)
    n = 30_000
    vectors = l2_normalize(random.normal(size=(30_000, 8)))
    nodes = make_df(
        spark, node=np.arange(n), space=[0] * n, weight=[1] * n, vector=list(vectors)
    )
    ground_truth = embedding_audit.audit_links(nodes, 0.93, at_least=8).truth.toPandas()
    assert len(ground_truth) == pytest.approx(n / 50, rel=0.15)
    assert list(ground_truth.expected) == [
        (vectors @ vectors[node] >= 0.93).sum() - 1 for node in ground_truth.node
    ]


def test_pairs_at_threshold_share_shard_with_hundreds_of_clusters(spark, random):
    base = l2_normalize(random.normal(size=(2000, 64)))
    vectors = np.vstack([base, make_vectors_at_cosine(base, 0.93, random)])
    nodes = make_df(
        spark,
        node=np.arange(4000),
        space=[0] * 4000,
        weight=[1] * 4000,
        vector=list(vectors),
    )
    shards = dict(
        build_index(nodes, GraphSettings(shard_size=80))
        .where("is_home")
        .select("node", "shards")
        .collect()
    )
    assert (
        np.mean(
            [
                not set(shards[node]).isdisjoint(shards[node + 2000])
                for node in range(2000)
            ]
        )
        >= 0.95
    )


def test_handles_edge_case_rows(spark):
    rows = [
        *((vec_id, [1.0, 2.0], "a") for vec_id in (3, 3, 9, None)),
        (1, [1e300, 2e300], "a"),
        (2, [1.0, 2.0, 0.0], "a"),
        (4, [1.0, 2.0], "b"),
        *((10 + n, [1.0, 2.0], None) for n in range(2)),
        *(
            (20 + n, invalid, "a")
            for n, invalid in enumerate(
                [None, [], [0.0, 0.0], [1.0, None], [1.0, nan], [1.0, inf]] * 2
            )
        ),
    ]
    ids, vectors, labels = zip(*rows)
    df = make_df(spark, vec_id=ids, embedding=pa.array(vectors), label=labels)
    df = df.withColumns(
        {
            name: F.lit("own")
            for name in ("node", "vector", "space", "identity", *RESULT_COLUMNS)
        }
    )
    singletons = {vec_id: (0, vec_id, True) for vec_id in ids if vec_id is not None}
    duplicates = {1: (2, 1, True), 3: (2, 1, False), 9: (2, 1, False)}
    assert (
        collect_by_id(near_duplicate_embeddings(df).rows, *RESULT_COLUMNS)
        == singletons | duplicates
    )
    assert near_duplicate_embeddings(df.limit(0)).rows.collect() == []


def test_matches_brute_force_on_realistic_embeddings(spark, tables):
    embeddings = pd.read_parquet(f"{tables}/embeddings.parquet").sort_values("vec_id")
    expected = brute_force(
        np.stack(embeddings.embedding).astype(float), embeddings.label.to_numpy()
    )
    assert (
        collect_by_id(queries.near_duplicate_vectors(spark, tables), *RESULT_COLUMNS)
        == expected
    )
