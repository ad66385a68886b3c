"""Build a distributed proximity graph by indexing overlapping, clustered shards and merging their edges."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from assaylake.llm.arrays import (
    to_list_array,
    list_array_to_matrix,
    mix64,
    lengths_to_offsets,
)
from assaylake.llm.proximity_graph import build_graph
from assaylake.operators.skew import explode_part_ids, lookup, repartition_for_compute
from assaylake.workspace import materialize

_MAX_CLUSTERS = 512
# More clusters separate similar pairs more often, so the overlap increases by one at each of these cluster counts.
# The last step covers shards so large that their clusters may be split again, which compounds the recall loss.
_OVERLAP_STEPS = (32, 128, _MAX_CLUSTERS)
_CLUSTERING_ROUNDS = 3
_ASSIGNED_PER_TASK = 8192
_SAMPLING_BUCKETS = 1 << 40


@dataclass(frozen=True)
class GraphSettings:
    """Index build and search parameters. More overlap and a wider beam improve recall at the cost of runtime."""

    shard_size: int = 2048
    overlap: int = 2
    """Minimum number of nearest clusters each vector is assigned to; increased when there are many clusters."""
    sample_per_cluster: int = 32
    """Number of vectors sampled per cluster to fit the centres. All vectors are still indexed."""
    degree: int = 16
    alpha: float = 1.2
    beam: int = 24
    seed: int = 0


def unit_vectors(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """L2-normalize vectors in double precision. They must be finite, non-zero and of equal dimension."""
    vectors = list_array_to_matrix(column).astype(np.float64)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def build_index(nodes: DataFrame, settings: GraphSettings) -> DataFrame:
    """Index a materialized table of ``node``, ``space``, ``weight`` and ``vector``. Edges never cross spaces.

    Returns one row per node and ``shard``, with the node's ``neighbours`` merged across all its ``shards``.
    ``is_home`` is true in exactly one shard per node.
    """
    assignments = _assign_shards(nodes, settings)

    def build_shard_graph(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("node")
        points = unit_vectors(shard["vector"]).astype(np.float32)
        edges = build_graph(
            points, settings.degree, settings.beam, settings.alpha, settings.seed
        )
        is_valid = edges < len(points)
        neighbours = to_list_array(
            shard["node"].to_numpy()[edges[is_valid]],
            lengths_to_offsets(is_valid.sum(axis=1)),
        )
        return shard.append_column("neighbours", neighbours)

    schema = f"{assignments.schema.toNullable().toDDL()}, neighbours array<long>"
    shard_graphs = (
        repartition_for_compute(assignments, ["shard"])
        .groupBy("shard")
        .applyInArrow(build_shard_graph, schema)
    )
    node_window = Window.partitionBy("node")
    merged_neighbours = F.array_distinct(
        F.flatten(F.collect_list("neighbours").over(node_window))
    )
    return materialize(
        shard_graphs.withColumns(
            {
                "neighbours": merged_neighbours,
                "shards": F.collect_list("shard").over(node_window),
            }
        )
    )


def _assign_shards(nodes: DataFrame, settings: GraphSettings) -> DataFrame:
    """Start with one shard per space and split oversized shards into overlapping clusters until each fits in a task."""
    assignments = nodes.select(
        F.col("space").alias("shard"),
        F.lit(True).alias("is_home"),
        "node",
        "weight",
        "vector",
    )
    overlap = settings.overlap + sum(
        (_n_clusters(settings.overlap, settings) >= step).cast("int")
        for step in _OVERLAP_STEPS
    )
    n_parts = F.ceil(F.col("n") / _ASSIGNED_PER_TASK)
    sample_key = F.pmod(
        F.xxhash64("node", "shard", F.lit(settings.seed)), F.lit(_SAMPLING_BUCKETS)
    )

    def fit_centres(sample: pa.Table) -> pa.Table:
        sample = sample.sort_by("draw")
        centres = _cluster_centres(
            unit_vectors(sample["vector"]), sample["n_clusters"][0].as_py()
        )
        return sample.select(["shard", "n", "overlap"])[:1].append_column(
            "centres", pa.array([centres.ravel()])
        )

    def assign_clusters(rows: pa.Table, shard_centres: pa.Table) -> pa.Table:
        vectors = unit_vectors(rows["vector"])
        cosines = (
            vectors
            @ list_array_to_matrix(shard_centres["centres"])
            .reshape(-1, vectors.shape[1])
            .T
        )
        # Vectors with the same direction tie on every centre; a tiny deterministic jitter distributes them evenly.
        cosines += (
            1e-12
            * mix64(
                mix64(rows["node"].to_numpy())[:, None]
                + mix64(np.arange(cosines.shape[1]))
            )
            / 2.0**64
        )
        nearest = np.argsort(-cosines, axis=1)[:, : shard_centres["overlap"][0].as_py()]
        row_idx, cluster_rank = np.indices(nearest.shape).reshape(2, -1)
        rows = rows.drop_columns("part").take(row_idx)
        shard_ids = mix64(
            mix64(rows["shard"].to_numpy()) + nearest.ravel().astype(np.uint64)
        ).view(np.int64)
        is_home = rows["is_home"].to_numpy() & (cluster_rank == 0)
        return rows.set_column(0, "shard", [shard_ids]).set_column(
            1, "is_home", [is_home]
        )

    while True:
        shard_sizes = assignments.groupBy("shard").agg(F.count("*").alias("n"))
        oversized_shards = materialize(
            shard_sizes.where(F.col("n") > settings.shard_size)
        )
        if oversized_shards.isEmpty():
            return assignments
        rows_to_split = lookup(assignments, oversized_shards, ["shard"]).withColumns(
            {
                "overlap": overlap,
                "n_clusters": _n_clusters(overlap, settings),
                "draw": sample_key,
            }
        )
        sample = rows_to_split.where(
            F.col("draw") / _SAMPLING_BUCKETS
            < settings.sample_per_cluster * F.col("n_clusters") / F.col("n")
        )
        centres = sample.groupBy("shard").applyInArrow(
            fit_centres, "shard long, n long, overlap int, centres array<double>"
        )
        replicated_centres = materialize(centres).select(
            "shard", explode_part_ids(n_parts).alias("part"), "overlap", "centres"
        )
        salted_rows = rows_to_split.select(
            *assignments.columns, (F.col("draw") % n_parts).alias("part")
        )
        cogrouped = salted_rows.groupBy("shard", "part").cogroup(
            replicated_centres.groupBy("shard", "part")
        )
        unchanged_rows = lookup(assignments, oversized_shards, ["shard"], "left_anti")
        assignments = materialize(
            unchanged_rows.unionByName(
                cogrouped.applyInArrow(assign_clusters, assignments.schema)
            )
        )


def _n_clusters(overlap: Column | int, settings: GraphSettings) -> Column:
    """Return the cluster count for ``n`` vectors, targeting a mean cluster size below half the shard size."""
    return F.least(
        F.ceil(2 * overlap * (F.col("n") / settings.shard_size + 1)),
        F.lit(_MAX_CLUSTERS),
    )


def _cluster_centres(sample: np.ndarray, n_clusters: int) -> np.ndarray:
    """Run a few k-medoids iterations, initialized with the first vectors of a shuffled sample.

    Medoids are actual data points, so they stay inside a dense cluster and split it in a single pass.
    """
    centres = sample[:n_clusters].copy()
    for _ in range(_CLUSTERING_ROUNDS):
        nearest = np.argmax(sample @ centres.T, axis=1)
        for cluster in np.unique(nearest):
            members = sample[nearest == cluster]
            centres[cluster] = members[np.argmax(members @ members.sum(axis=0))]
    return centres
