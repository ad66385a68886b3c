"""Connected components and PageRank of an undirected graph, given as edges ``a, b``."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assaylake import settings
from assaylake.operators.skew import Grouping, lookup, with_group_aggregates
from assaylake.workspace import materialize, materialize_and_release

_PAGERANK_TOLERANCE = 1e-13


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return every edge in both directions."""
    return edges.unionByName(edges.withColumns({"a": F.col("b"), "b": F.col("a")}))


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` in ``edges`` with its ``component``, labelled by one of the component's nodes.

    Randomised contraction (Boegeholz, Brand and Todor, 2020) merges every node into its minimum-hash
    neighbour, with a new seed per iteration. Each iteration shrinks any graph, including long chains,
    by a constant factor. Once the edge count is within the per-task row limit, one task solves the rest.
    """
    max_task_rows = settings.get_max_task_rows(edges.sparkSession)
    edges = materialize(edges.select("a", "b"))
    merge_maps = []
    while not merge_maps or edges.count() > max_task_rows:
        merge_maps.append(
            materialize(_choose_merge_targets(edges, seed=len(merge_maps)))
        )
        edges = materialize_and_release(edges, _contract_edges(edges, merge_maps[-1]))
    components = edges.groupBy().applyInArrow(
        _local_connected_components, merge_maps[0].schema
    )
    for merge_map in reversed(merge_maps):
        roots = materialize(components).toDF("component", "root")
        components = lookup(merge_map, roots, ["component"], "left").select(
            "node", F.coalesce("root", "component").alias("component")
        )
    return components


def label_components_by_min_node(edges: DataFrame) -> DataFrame:
    """Return each ``node`` in ``edges`` with its ``component``, labelled by the component's smallest node."""
    components = materialize(connected_components(edges))
    with_min_node = with_group_aggregates(
        components, ["component"], F.min("node").alias("smallest")
    )
    return with_min_node.select("node", F.col("smallest").alias("component"))


def find_component_roots(a: np.ndarray, b: np.ndarray, n_nodes: int) -> np.ndarray:
    """Return the smallest node reachable from each node of an in-memory graph."""
    root = np.arange(n_nodes)
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root[root] != root).any():
            root = root[root]
    return root


def pagerank_by_component(edges: DataFrame, damping: float) -> DataFrame:
    """Return each ``node`` with its PageRank ``weight``, normalized to a mean of 1.

    ``edges`` must contain each edge once, with its ``component``. This normalization makes a component's
    weights independent of the rest of the graph, so components that fit in one task are solved locally
    and only larger ones need iterative joins.
    """
    directed_edges = materialize(symmetrize_edges(edges))
    grouping = Grouping.measure(directed_edges, ["component"])
    schema = f"node {dict(directed_edges.dtypes)['a']}, weight double"

    def rank_component(component: pa.Table) -> pa.Table:
        return _local_pagerank(component, damping)

    if grouping.heavy is None:
        return directed_edges.groupBy("component").applyInArrow(rank_component, schema)
    light_edges, heavy_edges = grouping.split(directed_edges)
    heavy_ranks = _distributed_pagerank(
        materialize(heavy_edges.select("a", "b")), damping
    )
    return (
        light_edges.groupBy("component")
        .applyInArrow(rank_component, schema)
        .unionByName(heavy_ranks)
    )


def _choose_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    candidates = symmetrize_edges(edges).select(
        F.col("a").alias("node"), F.explode(F.array("a", "b")).alias("to")
    )
    return candidates.groupBy("node").agg(
        F.min_by("to", F.xxhash64(F.lit(seed), "to")).alias("component")
    )


def _contract_edges(edges: DataFrame, merge_map: DataFrame) -> DataFrame:
    for endpoint in ("a", "b"):
        edges = lookup(edges, merge_map.toDF(endpoint, f"new_{endpoint}"), [endpoint])
    endpoints = [
        F.least("new_a", "new_b").alias("a"),
        F.greatest("new_a", "new_b").alias("b"),
    ]
    return edges.where(F.col("new_a") != F.col("new_b")).select(*endpoints).distinct()


def _index_nodes(edges: pa.Table) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Dictionary-encode the edge endpoints, returning the indices of ``a`` and ``b`` and the distinct nodes."""
    endpoints = pa.concat_arrays(
        [*edges["a"].chunks, *edges["b"].chunks]
    ).dictionary_encode()
    a, b = np.split(endpoints.indices.to_numpy(), 2)
    return a, b, endpoints.dictionary


def _local_connected_components(edges: pa.Table) -> pa.Table:
    a, b, nodes = _index_nodes(edges)
    return pa.table(
        {"node": nodes, "component": nodes.take(find_component_roots(a, b, len(nodes)))}
    )


def _local_pagerank(directed_edges: pa.Table, damping: float) -> pa.Table:
    a, b, nodes = _index_nodes(directed_edges)
    degree = np.bincount(a)
    weight = np.ones(len(nodes))
    for _ in range(math.ceil(math.log(_PAGERANK_TOLERANCE, damping))):
        weight = 1 - damping + damping * np.bincount(b, (weight / degree)[a])
    return pa.table({"node": nodes, "weight": weight})


def _distributed_pagerank(directed_edges: DataFrame, damping: float) -> DataFrame:
    """Run power iteration with momentum, which is valid for undirected graphs and converges much faster."""
    momentum = (damping / (1 + math.sqrt(1 - damping**2))) ** 2
    weight = F.col("weight")
    prev_weight = F.col("earlier")
    base_weight = F.col("plain")
    initial_weights = [F.lit(1.0).alias("weight"), F.lit(1.0).alias("earlier")]
    state = materialize(
        directed_edges.groupBy("a").agg(F.count("*").alias("degree"), *initial_weights)
    )
    while True:
        contributions = (
            lookup(directed_edges, state, ["a"])
            .groupBy(F.col("b").alias("a"))
            .agg(
                (1 - damping + damping * F.sum(weight / F.col("degree"))).alias("plain")
            )
        )
        updates = {
            "weight": base_weight + momentum * (base_weight - prev_weight),
            "earlier": weight,
        }
        state = materialize_and_release(
            state, state.join(contributions, "a").withColumns(updates).drop("plain")
        )
        relative_change = F.abs(weight - prev_weight) / F.greatest(weight, F.lit(1.0))
        if state.agg(F.max(relative_change)).first()[0] < 100 * _PAGERANK_TOLERANCE:
            return state.select(F.col("a").alias("node"), "weight")
