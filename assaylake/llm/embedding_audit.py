"""Estimate similarity search recall against brute-force ground truth for a sample of vectors."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assaylake.llm.embedding_index import unit_vectors
from assaylake.operators.skew import explode_part_ids, lookup, repartition_for_compute
from assaylake.workspace import materialize

_MIN_SAMPLE_FRACTION = 1 / 50
_SAMPLE_GROWTH_FACTOR = 4
# Number of linked vectors needed to estimate a recall of 0.9 with a standard error of at most 0.015.
_MIN_LINKED_NODES = 400
_VECTORS_PER_BLOCK = 8192
_QUERIES_PER_BATCH = 256
_SAMPLING_BUCKETS = 1 << 40

_LINK_COUNTS_SCHEMA = pa.schema(
    [(name, pa.int64()) for name in ("space", "node", "n_links")]
)


@dataclass(frozen=True)
class RecallAudit:
    truth: DataFrame
    """Ground truth: each sampled ``node`` that has links, with its ``space`` and ``expected`` link count."""
    spaces: DataFrame
    """One row per ``space``, with its node count ``n`` and sampling fraction ``share``."""

    def recall(
        self, link_counts: DataFrame, shard_size: int
    ) -> tuple[float | None, float | None]:
        """Return the mean per-node recall and the minimum per-space lower bound (recall minus two standard errors).

        Spaces with few linked nodes were audited in full. They are pooled into two groups: those that fit
        in one shard and those that were split. Both values are None if there are no true links.
        """
        node_recall = F.coalesce("found", F.lit(0)) / F.col("expected")
        n_linked = F.col("linked")
        recall = F.col("recall")
        fraction = F.col("share")
        group_stats = (
            self.truth.join(link_counts, "node", "left")
            .groupBy("space")
            .agg(F.count("*").alias("linked"), F.sum(node_recall).alias("got"))
            .join(self.spaces, "space")
            .groupBy(
                F.when(n_linked >= _MIN_LINKED_NODES, F.col("space")),
                F.col("n") > shard_size,
            )
            .agg(
                F.sum("got").alias("got"),
                F.sum(n_linked).alias("linked"),
                F.min(fraction).alias("share"),
            )
            .withColumn("recall", F.col("got") / n_linked)
        )
        std_error = F.sqrt(
            F.greatest(recall * (1 - recall), F.lit(0.0)) * (1 - fraction) / n_linked
        )
        return tuple(
            group_stats.agg(
                F.sum(F.col("got") / fraction) / F.sum(n_linked / fraction),
                F.min(recall - 2 * std_error),
            ).first()
        )


def audit_links(nodes: DataFrame, threshold: float, at_least: int) -> RecallAudit:
    """Count exact links for a 2% sample of each space, or for about ``at_least`` nodes if that is more.

    Recall cannot be estimated for a space if too few sampled nodes have links. Its sample grows until
    it contains enough linked nodes or covers the whole space.
    """
    fraction = F.col("share")
    max_fraction = F.lit(1.0)
    initial_fraction = F.least(
        F.greatest(at_least / F.col("n"), F.lit(_MIN_SAMPLE_FRACTION)), max_fraction
    )
    next_fraction = F.when(F.col("count") >= _MIN_LINKED_NODES, fraction).otherwise(
        F.least(_SAMPLE_GROWTH_FACTOR * fraction, max_fraction)
    )
    space_sizes = nodes.groupBy("space").agg(F.count("*").alias("n")).where("n > 1")
    spaces = materialize(
        space_sizes.withColumns({"done": F.lit(0.0), "share": initial_fraction})
    )
    round_counts = []
    while True:
        round_counts.append(
            materialize(
                _count_exact_links(nodes, spaces.where("done < share"), threshold)
            )
        )
        ground_truth = reduce(DataFrame.union, round_counts)
        space_stats = spaces.join(
            ground_truth.groupBy("space").count(), "space", "left"
        )
        spaces = materialize(
            space_stats.select(
                "space", "n", fraction.alias("done"), next_fraction.alias("share")
            )
        )
        if spaces.where("done < share").isEmpty():
            return RecallAudit(ground_truth, spaces.drop("done"))


def _count_exact_links(
    nodes: DataFrame, spaces: DataFrame, threshold: float
) -> DataFrame:
    """Count links for nodes sampled between ``done`` and ``share`` by blockwise comparison with their whole space."""

    def count_tile_links(tile: pa.Table) -> pa.Table:
        queries = tile.filter(pc.field("asks"))
        points = tile.filter(~pc.field("asks"))
        if not len(queries) or not len(points):
            return _LINK_COUNTS_SCHEMA.empty_table()
        ids = points["node"].to_numpy()
        weights = points["weight"].to_numpy()
        vectors = unit_vectors(points["vector"])
        counts = []
        for start in range(0, len(queries), _QUERIES_PER_BATCH):
            batch = queries.slice(start, _QUERIES_PER_BATCH)
            is_similar = unit_vectors(batch["vector"]) @ vectors.T >= threshold
            counts.append(
                (is_similar & (batch["node"].to_numpy()[:, None] != ids)) @ weights
            )
        n_links = np.concatenate(counts)
        return pa.table(
            [queries["space"], queries["node"], n_links], schema=_LINK_COUNTS_SCHEMA
        ).filter(n_links > 0)

    members = lookup(nodes, spaces, ["space"])
    sample_key = (
        F.pmod(F.xxhash64("node"), F.lit(_SAMPLING_BUCKETS)) / _SAMPLING_BUCKETS
    )
    n_rows = F.ceil(F.col("n") * (F.col("share") - F.col("done")) / _VECTORS_PER_BLOCK)
    n_columns = F.ceil(F.col("n") / _VECTORS_PER_BLOCK)
    block_hash = F.xxhash64("node", "space")
    node_cols = ["space", "node", "weight", "vector"]
    query_df = members.where(
        (F.col("done") <= sample_key) & (sample_key < F.col("share"))
    ).select(
        *node_cols,
        F.lit(True).alias("asks"),
        F.pmod(block_hash, n_rows).alias("row"),
        explode_part_ids(n_columns).alias("column"),
    )
    candidate_df = members.select(
        *node_cols,
        F.lit(False).alias("asks"),
        explode_part_ids(n_rows).alias("row"),
        F.pmod(block_hash, n_columns).alias("column"),
    )
    tile_keys = ["space", "row", "column"]
    tiles = repartition_for_compute(
        query_df.unionByName(candidate_df), tile_keys
    ).groupBy(*tile_keys)
    partial_counts = tiles.applyInArrow(
        count_tile_links,
        ", ".join(f"{name} long" for name in _LINK_COUNTS_SCHEMA.names),
    )
    return partial_counts.groupBy("space", "node").agg(
        F.sum("n_links").alias("expected")
    )
