"""Word shingle sets and exact Jaccard similarity checks."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from assaylake.llm.arrays import (
    enumerate_segments,
    mix64,
    ngram_hashes,
    lengths_to_offsets,
    matrix_to_list_array,
    segment_sums,
    is_group_start,
)
from assaylake.llm.frames import map_batches
from assaylake.llm.texts import Texts
from assaylake.operators.skew import explode_part_ids, lookup, salted_join
from assaylake.workspace import materialize

SIGNATURE_SCHEMA = "outline struct<size: long, parity: array<long>>"

_PARITY_WORDS = 16
_TILE_DOCUMENTS = 256


@dataclass(frozen=True)
class ShingleSets:
    """Sorted, distinct shingle hashes per text. Text ``i`` has ``hashes[offsets[i]:offsets[i + 1]]``."""

    hashes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: Texts, n_words: int) -> ShingleSets:
        """Build shingles of ``n_words`` ASCII-lowercased words. A text with fewer words yields one shingle."""
        word_hashes, text_ids = texts.ascii_lower().words()
        hashes, ngram_starts = ngram_hashes(word_hashes, text_ids, n_words)
        word_counts = np.bincount(text_ids, minlength=len(texts))
        short_ids = np.flatnonzero((word_counts > 0) & (word_counts < n_words))
        segment, pos = enumerate_segments(word_counts[short_ids])
        positional_hashes = mix64(
            word_hashes[lengths_to_offsets(word_counts)[short_ids][segment] + pos]
            + pos.astype(np.uint64)
        )
        insert_at = np.searchsorted(text_ids[ngram_starts], short_ids)
        hashes = np.insert(
            hashes,
            insert_at,
            segment_sums(
                positional_hashes, lengths_to_offsets(word_counts[short_ids]), np.uint64
            ),
        )
        text_ids = np.insert(text_ids[ngram_starts], insert_at, short_ids)
        text_range = np.arange(len(texts) + 1)
        for start, end in pairwise(np.searchsorted(text_ids, text_range).tolist()):
            hashes[start:end].sort()
        is_distinct = is_group_start(text_ids, hashes)
        return cls(
            hashes[is_distinct], np.searchsorted(text_ids[is_distinct], text_range)
        )

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def as_bytes(self) -> Texts:
        return Texts(self.hashes.view(np.uint8), 8 * self.offsets)

    def outlines(self) -> pa.StructArray:
        """Return each set's signature: its size and a bitmap of the hash buckets with an odd shingle count.

        The Hamming distance of two bitmaps is a lower bound on the size of the sets' symmetric
        difference (Sandes et al., 2020).
        """
        n_bits = 64 * _PARITY_WORDS
        buckets = np.repeat(np.arange(len(self.sizes)) * n_bits, self.sizes) + (
            self.hashes.view(np.int64) & n_bits - 1
        )
        is_odd = (
            np.bincount(buckets, minlength=len(self.sizes) * n_bits).astype(np.uint8)
            & 1
        )
        parity = matrix_to_list_array(
            np.packbits(is_odd).view(np.int64).reshape(-1, _PARITY_WORDS)
        )
        return pa.StructArray.from_arrays([self.sizes, parity], ["size", "parity"])


@dataclass(frozen=True)
class JaccardThreshold:
    """Minimum Jaccard similarity, stored as the fraction ``shared / of`` so boundary comparisons are exact."""

    shared: int
    of: int

    @classmethod
    def at_least(cls, threshold: float) -> JaccardThreshold:
        if not 0 < threshold <= 1:
            raise ValueError("the similarity threshold must be above 0 and at most 1")
        return cls(*Fraction(threshold).limit_denominator(10**6).as_integer_ratio())

    def reached(self, overlap: Column | int, total_size: Column | int) -> Column | bool:
        """Return whether two sets meet the threshold, given their intersection size and the sum of their sizes."""
        return overlap * self.of >= (total_size - overlap) * self.shared

    def possible(self, a: Column, b: Column) -> Column:
        """Return false only if two signatures (structs of ``size`` and ``parity``) rule out meeting the threshold."""
        hamming_distance = sum(
            F.bit_count(a["parity"][i].bitwiseXOR(b["parity"][i]))
            for i in range(_PARITY_WORDS)
        )
        total_size = a["size"] + b["size"]
        size_filter = self.reached(F.least(a["size"], b["size"]), total_size)
        return size_filter & (
            hamming_distance.cast("long") * (self.of + self.shared)
            <= total_size * (self.of - self.shared)
        )


def verified(pairs: DataFrame, sets: DataFrame, jaccard: JaccardThreshold) -> DataFrame:
    """Filter materialized pairs ``a, b`` to those whose full shingle sets meet the threshold.

    The join key ``a`` may be heavily skewed. Signatures are compared first to avoid shuffling
    full sets for pairs that cannot match.
    """

    def filter_similar_pairs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            is_similar = []
            for pair in zip(batch["shingles_a"], batch["shingles_b"]):
                merged = np.sort(
                    np.concatenate(
                        [np.frombuffer(side.as_buffer(), np.uint64) for side in pair]
                    )
                )
                is_similar.append(
                    jaccard.reached(
                        np.count_nonzero(merged[1:] == merged[:-1]), len(merged)
                    )
                )
            yield batch.select(["a", "b"]).filter(pa.array(is_similar, pa.bool_()))

    def select_side(side: str, column: str) -> DataFrame:
        return sets.select("doc_id", column).toDF(side, f"{column}_{side}")

    with_signatures = lookup(
        lookup(pairs, select_side("a", "outline"), ["a"]),
        select_side("b", "outline"),
        ["b"],
    )
    pairs = with_signatures.where(
        jaccard.possible(F.col("outline_a"), F.col("outline_b"))
    ).select("a", "b")
    pairs = salted_join(pairs, select_side("a", "shingles"), ["a"]).join(
        select_side("b", "shingles"), "b"
    )
    return map_batches(pairs, filter_similar_pairs, "a long, b long")


def find_cross_group_candidates(
    sets: DataFrame, jaccard: JaccardThreshold
) -> DataFrame:
    """Use prefix filtering to find candidate pairs ``a, b``, a superset of all similar cross-group pairs.

    ``sets`` is a materialized table of ``doc_id``, ``group``, ``outline`` and ``shingles``. With shingles
    sorted by ascending frequency, the overlap of two sets is bounded by the shorter suffix starting at
    their first common shingle, so only a set's rarest shingles need indexing (Xiao et al., 2008).
    Shingles confined to one group sort first. This prunes documents that only share a passage.
    """

    def explode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, packed in Texts.of(batch["shingles"]).blocks():
                row_indices = np.repeat(np.arange(len(packed)), packed.lengths // 8)
                rows = batch[block].drop_columns("shingles").take(row_indices)
                yield rows.append_column(
                    "shingle", pa.array(packed.data.view(np.int64))
                )

    sets_with_size = sets.select("doc_id", "group", "outline.size", "shingles")
    shingles = map_batches(
        sets_with_size,
        explode_shingles,
        "doc_id long, group long, size long, shingle long",
    )
    is_cross_group = (F.min("group") < F.max("group")).alias("crosses")
    shingle_counts = shingles.groupBy("shingle").agg(
        F.count("*").alias("n"), is_cross_group
    )
    frequency_window = Window.partitionBy("doc_id").orderBy(
        F.desc("n"), F.desc("shingle")
    )
    prefixes = materialize(
        salted_join(
            shingles,
            materialize(shingle_counts.where("crosses").drop("crosses")),
            ["shingle"],
        )
        .withColumn("left", F.row_number().over(frequency_window).cast("long"))
        .where(F.col("left") * jaccard.of >= F.col("size") * jaccard.shared)
        .join(sets.select("doc_id", "outline"), "doc_id")
        .select("shingle", F.struct("doc_id", "group", "left", "outline").alias("doc"))
    )
    return _generate_candidate_pairs(prefixes, jaccard)


def _generate_candidate_pairs(
    prefixes: DataFrame, jaccard: JaccardThreshold
) -> DataFrame:
    """Pair each shingle's documents with a tiled self-join that skips pairs within its largest group."""
    size = F.col("doc.outline.size")
    posting_stats = materialize(
        prefixes.groupBy("shingle", "doc.group")
        .agg(F.count("*").alias("n"), F.min(size).alias("least_size"))
        .groupBy("shingle")
        .agg(
            F.max(F.struct("n", "group"))["group"].alias("largest_group"),
            F.min("least_size").alias("least_size"),
            F.ceil(F.sum("n") / _TILE_DOCUMENTS).alias("n_tiles"),
            F.count("*").alias("n_groups"),
        )
        .where("n_groups > 1")
    )
    postings = lookup(prefixes, posting_stats, ["shingle"])
    postings = postings.where(
        jaccard.reached(F.col("doc.left"), size + F.col("least_size"))
    )
    outside_largest_group = F.col("doc.group") != F.col("largest_group")
    all_tiles = explode_part_ids(F.col("n_tiles")).alias("tile")
    replicated = postings.where(outside_largest_group).select(
        "shingle", all_tiles, F.col("doc").alias("a")
    )
    tile = F.pmod(F.xxhash64("doc.doc_id"), "n_tiles").alias("tile")
    salted = postings.select(
        "shingle",
        tile,
        F.col("doc").alias("b"),
        outside_largest_group.alias("also_visits"),
    )
    a, b = F.col("a"), F.col("b")
    return (
        replicated.join(salted, ["shingle", "tile"])
        .where(
            (a["group"] != b["group"])
            & (~F.col("also_visits") | (a["doc_id"] < b["doc_id"]))
        )
        .where(
            jaccard.reached(
                F.least(a["left"], b["left"]),
                a["outline"]["size"] + b["outline"]["size"],
            )
        )
        .where(jaccard.possible(a["outline"], b["outline"]))
        .select(a["doc_id"].alias("a"), b["doc_id"].alias("b"))
        .distinct()
    )
