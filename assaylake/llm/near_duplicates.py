"""Near-duplicate detection using MinHash LSH with tensored banding (Andoni and Indyk, 2006).

Each document gets two small sets of *half keys*, each a hash of a few minhashes. Every combination of a
left and a right half is the key of one hash table, so m * m tables need only as many minhashes as m bands.

Buckets are never expanded into all pairs. Identical shingle sets are deduplicated first. Each bucket
member is then verified against the most central member, which connects duplicates in linear time.
A bucket whose members all land in one group needs no further checks. Distinct groups that still share a
bucket go through an exact similarity join, so the result is equivalent to verifying every colliding pair.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assaylake.llm.arrays import mix64, matrix_to_list_array
from assaylake.llm.frames import Columns, annotate, deduplicate_by_id, filter_by_ids
from assaylake.llm.shingles import (
    SIGNATURE_SCHEMA,
    JaccardThreshold,
    ShingleSets,
    find_cross_group_candidates,
    verified,
)
from assaylake.llm.texts import Texts
from assaylake.operators.graph import label_components_by_min_node
from assaylake.operators.skew import lookup, salted_join
from assaylake.workspace import materialize, materialize_with_cleanup


@dataclass(frozen=True)
class TensoredBands:
    """LSH banding scheme with two sets of ``n_halves`` half keys, each hashing ``rows_per_half`` minhashes."""

    n_halves: int
    rows_per_half: int = 3

    @classmethod
    def for_threshold(
        cls, threshold: float, miss_rate: float = 1e-5, rows_per_half: int = 3
    ) -> TensoredBands:
        """Choose the fewest half keys that keep the false negative rate at ``threshold`` within ``miss_rate``."""
        half_mismatch_prob = max(1 - threshold**rows_per_half, miss_rate)
        return cls(
            math.ceil(math.log(miss_rate / 2, half_mismatch_prob)), rows_per_half
        )

    def half_keys(self, shingle_sets: ShingleSets) -> np.ndarray:
        """Compute the half keys of each shingle set. Left keys are even and right keys are odd."""
        nonempty = np.flatnonzero(shingle_sets.sizes)
        hashes = (shingle_sets.hashes >> np.uint64(16)).astype(np.uint32)
        starts = shingle_sets.offsets[nonempty]
        half_indices = np.arange(2 * self.n_halves)
        multipliers = (
            mix64(np.arange(1, len(half_indices) * self.rows_per_half + 1)).astype(
                np.uint32
            )
            | 1
        )
        minhashes = np.array(
            [
                np.minimum.reduceat(hashes * multiplier, starts)
                for multiplier in multipliers
            ]
        )
        keys = mix64(half_indices[:, None])
        for row in minhashes.reshape(
            self.rows_per_half, len(half_indices), len(nonempty)
        ):
            keys = mix64(keys + row)
        result = np.zeros((len(shingle_sets.sizes), len(half_indices)), np.int64)
        result[nonempty] = keys.T.view(np.int64) & -2 | (half_indices >= self.n_halves)
        return result


def near_duplicate_groups(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    bands: TensoredBands | None = None,
) -> DataFrame:
    """Return each ``doc_id`` with ``n_shingles``, the ``component_id`` of its group, and a ``kept`` flag.

    Documents are linked if the Jaccard similarity of their word shingles is at least ``threshold``,
    verified on the full sets. Each group is identified by its smallest id, and that document is kept.
    Text without words (including null and empty text) is never linked. Rows with a null id are dropped,
    and the rest are deduplicated by id.
    """
    jaccard, bands = JaccardThreshold.at_least(
        threshold
    ), bands or TensoredBands.for_threshold(threshold)
    docs = deduplicate_by_id(docs.select(F.col("doc_id").cast("long"), "text"))
    return materialize_with_cleanup(
        lambda: _find_groups(docs, jaccard, shingle_words, bands)
    )


def _find_groups(
    docs: DataFrame, jaccard: JaccardThreshold, shingle_words: int, bands: TensoredBands
) -> DataFrame:
    sketches = materialize(_compute_sketches(docs, shingle_words, bands))
    by_fingerprint = sketches.where("size > 0").groupBy("identity")
    canonical_docs = materialize(
        by_fingerprint.agg(
            F.min("doc_id").alias("original"), F.count("*").alias("n")
        ).where("n > 1")
    )
    sketches = lookup(sketches, canonical_docs, ["identity"], "left").withColumn(
        "node", F.coalesce("original", "doc_id")
    )

    pairs = materialize(
        _star_candidate_pairs(sketches.where("node = doc_id and size > 0"))
    )
    candidate_ids = materialize(
        pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    )
    shingle_sets = materialize(
        _compute_shingle_sets(filter_by_ids(docs, candidate_ids), shingle_words)
    )
    groups = materialize(
        label_components_by_min_node(verified(pairs, shingle_sets, jaccard))
    )
    unresolved = materialize(
        _find_unresolved_docs(pairs.where("has_others"), candidate_ids, groups)
    )
    if not unresolved.isEmpty():
        cross_group_pairs = materialize(
            find_cross_group_candidates(
                lookup(shingle_sets, unresolved, ["doc_id"]), jaccard
            )
        )
        if not cross_group_pairs.isEmpty():
            groups = materialize(
                label_components_by_min_node(
                    verified(cross_group_pairs, shingle_sets, jaccard).union(groups)
                )
            )

    component = F.coalesce("component", "node")
    return lookup(sketches, groups, ["node"], "left").select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        component.alias("component_id"),
        (component == F.col("doc_id")).alias("kept"),
    )


def _compute_sketches(
    docs: DataFrame, shingle_words: int, bands: TensoredBands
) -> DataFrame:
    """Compute each document's half keys, and its shingle set's ``size`` and 128-bit fingerprint (``identity``)."""

    def sketch(texts: Texts) -> Columns:
        shingle_sets = ShingleSets.of(texts, shingle_words)
        packed = shingle_sets.as_bytes()
        fingerprints = np.stack(
            [
                packed.hashes(packed.offsets[:-1], packed.offsets[1:], seed)
                for seed in (0, 1)
            ],
            axis=1,
        )
        return [
            list(map(bytes, fingerprints)),
            shingle_sets.sizes,
            matrix_to_list_array(bands.half_keys(shingle_sets)),
        ]

    return annotate(
        docs, "identity binary, size long, halves array<long>", sketch
    ).drop("text")


def _compute_shingle_sets(docs: DataFrame, shingle_words: int) -> DataFrame:
    def encode_shingles(texts: Texts) -> Columns:
        shingle_sets = ShingleSets.of(texts, shingle_words)
        return [shingle_sets.outlines(), shingle_sets.as_bytes().to_arrow()]

    return annotate(docs, f"{SIGNATURE_SCHEMA}, shingles binary", encode_shingles).drop(
        "text"
    )


def _star_candidate_pairs(sketches: DataFrame) -> DataFrame:
    """Pair the centre ``a`` of each LSH bucket with every other member ``b``.

    Table keys collide only if both halves do, so keys are built from shared halves only. The centre
    is the member with the most frequent half keys, which is typically the original document.
    ``has_others`` flags pairs from a bucket of three or more, where not all pairs are emitted.
    """
    half_keys = sketches.select("doc_id", F.explode("halves").alias("half"))
    shared_keys = materialize(
        half_keys.groupBy("half").agg(F.count("*").alias("n")).where("n > 1")
    )
    is_left = F.col("half") % 2 == 0
    keys_by_doc = materialize(
        salted_join(half_keys, shared_keys, ["half"])
        .groupBy("doc_id")
        .agg(
            F.collect_list(F.when(is_left, F.col("half"))).alias("lefts"),
            F.collect_list(F.when(~is_left, F.col("half"))).alias("rights"),
            (
                F.sum("n") + F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) / (1 << 20)
            ).alias("centrality"),
        )
    )
    members = (
        keys_by_doc.withColumn("left", F.explode("lefts"))
        .withColumn("right", F.explode("rights"))
        .select(F.xxhash64("left", "right").alias("bucket"), "doc_id", "centrality")
    )
    centres = members.groupBy("bucket").agg(
        F.max_by("doc_id", "centrality").alias("a"), F.count("*").alias("n")
    )
    pairs = salted_join(members, materialize(centres.where("n > 1")), ["bucket"]).where(
        "a != doc_id"
    )
    return pairs.groupBy("a", F.col("doc_id").alias("b")).agg(
        (F.max("n") > 2).alias("has_others")
    )


def _find_unresolved_docs(
    pairs: DataFrame, candidate_ids: DataFrame, groups: DataFrame
) -> DataFrame:
    """Return ``doc_id`` and ``group`` for documents whose group shares a bucket with another group."""
    labelled = candidate_ids.join(groups.toDF("doc_id", "group"), "doc_id", "left")
    members = materialize(labelled.withColumn("group", F.coalesce("group", "doc_id")))
    for side in ("a", "b"):
        pairs = lookup(pairs, members.toDF(side, f"group_{side}"), [side])
    unresolved_groups = pairs.where("group_a != group_b").select(
        F.explode(F.array("group_a", "group_b")).alias("group")
    )
    return lookup(
        members, materialize(unresolved_groups.distinct()), ["group"], "left_semi"
    )
