"""Group near-duplicate embeddings using range search over a sharded proximity graph.

Every distinct vector is a query. It searches each shard that contains it, starting from the shard's medoid and
its own node, and is then forwarded to the other shards containing its matches until no unvisited shard
remains. Each link is counted once, in the home shard of the endpoint with the larger id. Tasks emit links only
as counts and a spanning forest, so a dense cluster of near-duplicates is never materialized as pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assaylake.llm.embedding_audit import audit_links
from assaylake.llm.embedding_index import GraphSettings, build_index, unit_vectors
from assaylake.llm.frames import deduplicate_by_id
from assaylake.llm.proximity_graph import (
    build_neighbour_matrix,
    find_medoid,
    range_search,
    filter_by_cosine,
)
from assaylake.operators.graph import find_component_roots, label_components_by_min_node
from assaylake.operators.skew import explode_part_ids, lookup, repartition_for_compute
from assaylake.workspace import materialize

_QUERIES_PER_TASK = 2048
_QUERIES_PER_BATCH = 256
_ATTEMPTS = 3

# A result row either reports a node's partial link count and a connected node, or forwards it to another shard.
_SEARCH_RESULT_SCHEMA = pa.schema(
    [(name, pa.int64()) for name in ("node", "n_links", "connected", "shard", "entry")]
)


@dataclass(frozen=True)
class EmbeddingGroups:
    rows: DataFrame
    """``vec_id``, ``n_links``, ``component_id`` (the component's smallest id) and ``kept`` (true for that id)."""
    recall: float | None
    """Mean per-vector link recall from the audit, or None if an all-pairs comparison found no links."""


def near_duplicate_embeddings(
    embeddings: DataFrame,
    threshold: float = 0.93,
    graph: GraphSettings = GraphSettings(),
    min_recall: float = 0.9,
    audited: int = 2048,
) -> EmbeddingGroups:
    """Link rows with the same ``label`` whose ``embedding`` cosine similarity is at least ``threshold``.

    Every link is verified in double precision. Recall is audited by brute force on 2% of each label's vectors,
    with a minimum of about ``audited``; where links are rare, the sample grows, up to the whole label.
    If any recall lower bound is below ``min_recall`` (see ``RecallAudit.recall``), the index is rebuilt with more
    overlap and a wider beam. The job fails after three unsuccessful attempts.

    Rows with a null label or a null, zero or non-finite vector are never linked.
    Vectors of different dimensions are not compared. Exact duplicates link to each other. Rows with a null
    ``vec_id`` are dropped, and the rest are deduplicated by id.
    """
    vectors_df = _prepare_vectors(
        deduplicate_by_id(
            embeddings.select("vec_id", "label", "embedding"), "vec_id", "embedding"
        )
    )
    duplicate_groups = vectors_df.where(F.col("identity").isNotNull()).groupBy(
        "identity", "space"
    )
    nodes = materialize(
        duplicate_groups.agg(
            F.min("vec_id").alias("node"),
            F.count("*").alias("weight"),
            F.first("vector").alias("vector"),
        )
    )
    audit = audit_links(nodes, threshold, audited)
    for _ in range(_ATTEMPTS):
        links = _search_index(build_index(nodes, graph), nodes, threshold, graph.beam)
        link_counts = materialize(
            links.groupBy("node").agg(F.sum("n_links").alias("found"))
        )
        recall, worst_recall = audit.recall(link_counts, graph.shard_size)
        if worst_recall is None or worst_recall >= min_recall:
            components = label_components_by_min_node(
                links.select(F.col("node").alias("a"), F.col("connected").alias("b"))
            )
            return EmbeddingGroups(
                _join_results_to_rows(
                    vectors_df, nodes, link_counts.join(components, "node")
                ),
                recall,
            )
        graph = replace(graph, overlap=graph.overlap + 1, beam=2 * graph.beam)
    raise RuntimeError(
        f"the index reached a recall of {worst_recall:.3f} only; raise its overlap or shard size"
    )


def _prepare_vectors(embeddings: DataFrame) -> DataFrame:
    """Assign each vector a blocking key (``space``) and, if it is linkable, a content hash (``identity``)."""
    vector = F.col("embedding")
    is_finite = F.forall(
        vector, lambda value: F.abs(value.cast("double")) < float("inf")
    )
    can_link = (
        F.col("label").isNotNull()
        & is_finite
        & F.exists(vector, lambda value: value != 0)
    )
    content_hash = F.struct(
        *(
            F.xxhash64(F.lit(seed), "label", vector).alias(f"hash_{seed}")
            for seed in (0, 1)
        )
    )
    return embeddings.select(
        F.col("vec_id").cast("long"),
        F.when(can_link, content_hash).alias("identity"),
        F.xxhash64("label", F.array_size(vector)).alias("space"),
        vector.alias("vector"),
    )


def _join_results_to_rows(
    vectors_df: DataFrame, nodes: DataFrame, node_results: DataFrame
) -> DataFrame:
    results_by_hash = nodes.join(node_results, "node", "left").select(
        "identity",
        (F.col("weight") - 1 + F.coalesce("found", F.lit(0))).alias("n_links"),
        F.coalesce("component", "node").alias("component"),
    )
    unlinkable_df = vectors_df.where(F.col("identity").isNull()).select("vec_id")
    matched_df = lookup(
        vectors_df.where(F.col("identity").isNotNull()),
        materialize(results_by_hash),
        ["identity"],
    )
    component = F.coalesce("component", "vec_id")
    return matched_df.unionByName(unlinkable_df, allowMissingColumns=True).select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component.alias("component_id"),
        (component == F.col("vec_id")).alias("kept"),
    )


def _search_index(
    index: DataFrame, nodes: DataFrame, threshold: float, beam: int
) -> DataFrame:
    """Search all shards, returning rows of a ``node``, a partial ``n_links`` count and one ``connected`` node."""

    def search(queries: pa.Table, shard: pa.Table) -> pa.Table:
        results = _search_shard(queries, shard, threshold, beam) if len(queries) else []
        return pa.concat_tables(
            [_SEARCH_RESULT_SCHEMA.empty_table(), *results], promote_options="default"
        )

    def search_local(shard: pa.Table) -> pa.Table:
        return search(shard.append_column("entry", shard["node"]), shard)

    schema = ", ".join(f"{name} long" for name in _SEARCH_RESULT_SCHEMA.names)
    visited = index.select("node", "shard")
    round_results = [
        materialize(
            repartition_for_compute(index, ["shard"])
            .groupBy("shard")
            .applyInArrow(search_local, schema)
        )
    ]
    while True:
        requests = (
            round_results[-1]
            .where("shard is not null")
            .groupBy("node", "shard")
            .agg(F.min("entry").alias("entry"))
        )
        pending = materialize(requests.join(visited, ["node", "shard"], "left_anti"))
        if pending.isEmpty():
            return reduce(DataFrame.union, round_results).where("shard is null")
        visited = visited.union(pending.drop("entry"))
        # Salt the queries and replicate hot shards across tasks to mitigate skew.
        salt_counts = materialize(
            pending.groupBy("shard").agg(
                F.ceil(F.count("*") / _QUERIES_PER_TASK).alias("n_parts")
            )
        )
        forwarded_queries = lookup(pending, salt_counts, ["shard"]).join(
            nodes.select("node", "weight", "vector"), "node"
        )
        salted_dfs = (
            forwarded_queries.withColumn("part", F.pmod(F.xxhash64("node"), "n_parts")),
            index.join(salt_counts, "shard").withColumn(
                "part", explode_part_ids(F.col("n_parts"))
            ),
        )
        keys = ["shard", "part"]
        queries, shards = (
            repartition_for_compute(df.drop("n_parts"), keys).groupBy(*keys)
            for df in salted_dfs
        )
        round_results.append(
            materialize(queries.cogroup(shards).applyInArrow(search, schema))
        )


def _search_shard(
    queries: pa.Table, shard: pa.Table, threshold: float, beam: int
) -> Iterator[pa.Table]:
    shard = shard.sort_by("node")
    ids = shard["node"].to_numpy()
    points_f64 = unit_vectors(shard["vector"])
    points = points_f64.astype(np.float32)
    sources, targets = _flatten_lists(shard["neighbours"])
    in_shard = np.isin(targets, ids)
    graph = build_neighbour_matrix(
        sources[in_shard], np.searchsorted(ids, targets[in_shard]), len(ids), len(ids)
    )
    # Also expand points slightly below the threshold, since a path between two matches may pass through them.
    expansion_threshold = threshold - (1 - threshold) - 1e-4
    for start in range(0, len(queries), _QUERIES_PER_BATCH):
        batch = queries.slice(start, _QUERIES_PER_BATCH)
        query_vectors = unit_vectors(batch["vector"])
        entry_points = np.stack(
            np.broadcast_arrays(
                find_medoid(points), np.searchsorted(ids, batch["entry"])
            ),
            axis=1,
        )
        is_candidate = range_search(
            points,
            graph,
            query_vectors.astype(np.float32),
            entry_points,
            beam,
            expansion_threshold,
        )
        is_linked = filter_by_cosine(
            is_candidate & (batch["node"].to_numpy()[:, None] != ids),
            query_vectors,
            points_f64,
            threshold,
        )
        yield _count_shard_links(is_linked, batch, shard)
        yield from _forward_queries(is_linked, batch, shard)


def _count_shard_links(
    is_linked: np.ndarray, queries: pa.Table, shard: pa.Table
) -> pa.Table:
    """Count the links owned by this shard at both endpoints, and connect the endpoints with a spanning forest."""
    query_ids = queries["node"].to_numpy()
    point_ids = shard["node"].to_numpy()
    query_idx, point_idx = np.nonzero(
        is_linked & shard["is_home"].to_numpy() & (query_ids[:, None] < point_ids)
    )
    nodes, node_idx = np.unique(
        np.concatenate([query_ids, point_ids]), return_inverse=True
    )
    sources = node_idx[query_idx]
    targets = node_idx[len(query_ids) + point_idx]
    n_links = np.zeros(len(nodes), np.int64)
    np.add.at(n_links, sources, shard["weight"].to_numpy()[point_idx])
    np.add.at(n_links, targets, queries["weight"].to_numpy()[query_idx])
    roots = nodes[find_component_roots(sources, targets, len(nodes))]
    return pa.table({"node": nodes, "n_links": n_links, "connected": roots}).filter(
        n_links > 0
    )


def _forward_queries(
    is_linked: np.ndarray, queries: pa.Table, shard: pa.Table
) -> Iterator[pa.Table]:
    """Forward each query to the other shards containing its matches, using one match as the entry point."""
    point_idx, shard_ids = _flatten_lists(shard["shards"])
    is_remote_match = is_linked.any(axis=0)[point_idx] & (
        shard_ids != shard["shard"][0].as_py()
    )
    for target_shard in np.unique(shard_ids[is_remote_match]):
        shared_points = point_idx[shard_ids == target_shard]
        query_idx = np.flatnonzero(is_linked[:, shared_points].any(axis=1))
        entry_ids = shard["node"].take(
            shared_points[is_linked[np.ix_(query_idx, shared_points)].argmax(axis=1)]
        )
        yield pa.table(
            {
                "node": queries["node"].take(query_idx),
                "shard": np.full(len(query_idx), target_shard),
                "entry": entry_ids,
            }
        )


def _flatten_lists(lists: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    return pc.list_parent_indices(lists).to_numpy(), pc.list_flatten(lists).to_numpy()
