from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from assaylake.llm import queries
from assaylake.llm.arrays import enumerate_segments
from assaylake.llm.packing import assemble_sequences, chunk_documents, pack_chunks
from assaylake.llm.packing_plan import (
    PackingPlan,
    best_fit_decreasing,
    fit_pattern_counts,
    nonnegative_least_squares,
    compute_pattern_counts,
)
from tests.llm.corpus import EDGE_CASE_TEXTS_BY_ID
from tests.made_up import make_df

histograms = st.lists(
    st.sampled_from([0, 0, 0, 1, 2, 7, 40]), min_size=1, max_size=24
).map(lambda counts: np.array([0, *counts]))


def assert_gapless(packed_pdf: pd.DataFrame, capacity: int) -> None:
    packed_pdf = packed_pdf.sort_values(["sequence_id", "offset"])
    ends = packed_pdf.groupby("sequence_id").length.cumsum()
    assert (packed_pdf.offset == ends - packed_pdf.length).all() and (
        ends <= capacity
    ).all()
    assert packed_pdf.sequence_id.unique().tolist() == [
        *range(packed_pdf.sequence_id.nunique())
    ]


def expected_pieces(texts: dict[int, str], library_ids, capacity: int) -> list[tuple]:
    chunks = []
    for doc_id in sorted(texts):
        ids = [*library_ids(texts[doc_id]), 0]
        for chunk_index, end in enumerate(reversed(range(len(ids), 0, -capacity))):
            chunks.append(
                (
                    doc_id,
                    chunk_index,
                    max(end - capacity, 0),
                    ids[max(end - capacity, 0) : end],
                )
            )
    return chunks


def test_least_squares_satisfies_optimality_conditions():
    rng = np.random.default_rng(0)
    rows = rng.integers(30, size=(3, 20))
    entries = rng.integers(1, 4, (3, 20))
    target = rng.integers(50, size=30)
    matrix = np.zeros((30, 20))
    np.add.at(matrix, (rows, np.arange(20)), entries)
    x = nonnegative_least_squares(rows, entries, target)
    gradient = matrix.T @ (matrix @ x - target)
    assert (
        (x == 0).any()
        and (x >= 0).all()
        and (gradient > -0.1).all()
        and np.abs(gradient[x > 0]).max() < 0.1
    )


@settings(deadline=None, max_examples=40)
@given(histograms)
def test_packing_plan_places_all_chunks_without_gaps(histogram):
    lengths, ranks = enumerate_segments(histogram)
    sequence_id, offset = PackingPlan.of(compute_pattern_counts(histogram)).place(
        lengths, ranks
    )
    assert_gapless(
        pd.DataFrame({"sequence_id": sequence_id, "offset": offset, "length": lengths}),
        len(histogram) - 1,
    )


@settings(deadline=None)
@given(histograms)
def test_histogram_best_fit_matches_per_chunk_best_fit(histogram):
    free_space = []
    for length in enumerate_segments(histogram)[0][::-1]:
        if candidates := [space for space in free_space if space >= length]:
            free_space[free_space.index(min(candidates))] -= length
        else:
            free_space.append(len(histogram) - 1 - length)
    assert best_fit_decreasing(histogram).total() == len(free_space)


@pytest.mark.parametrize("scale", [1, 10**6])
def test_fitted_patterns_cover_most_chunks_with_minimal_padding(scale):
    lengths = np.random.default_rng(1).lognormal(6.5, 1, 50_000).astype(int)
    histogram = np.bincount(lengths % 2048 + 1, minlength=2049) * scale
    min_sequences = histogram @ np.arange(2049) / 2048
    assert fit_pattern_counts(histogram).total() > 0.98 * min_sequences
    assert compute_pattern_counts(histogram).total() < 1.001 * min_sequences


def test_chunks_packs_and_assembles_edge_case_rows(
    odd, empty, tokenizer_file, library_ids
):
    packed_df = pack_chunks(
        chunk_documents(odd, tokenizer_file, end_id=0, capacity=64), 64
    ).cache()
    chunks = sorted(packed_df.select("doc_id", "piece", "start", "ids").collect())
    assert chunks == expected_pieces(EDGE_CASE_TEXTS_BY_ID, library_ids, 64)
    assert_gapless(packed_df.toPandas(), 64)
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    assert all(
        sequences[row.sequence_id][row.offset :][: row.length] == row.ids
        for row in packed_df.collect()
    )
    assert sorted(pack_chunks(packed_df.repartition(7), 64).collect()) == sorted(
        packed_df.collect()
    )
    assert (
        pack_chunks(
            chunk_documents(empty, tokenizer_file, end_id=0, capacity=64), 64
        ).collect()
        == []
    )


def test_rejects_oversized_and_null_length_chunks(spark):
    with pytest.raises(ValueError, match="2 pieces"):
        pack_chunks(
            make_df(spark, doc_id=[1, 2, 3], piece=[0, 0, 0], length=[9, None, 8]),
            capacity=8,
        )


def test_packing_on_realistic_corpus(spark, tables, labelled, library_ids):
    packed_pdf = queries.packed_pieces(spark, tables).toPandas()
    chunks = expected_pieces(dict(labelled.text), library_ids, 2048)
    expected = [
        [*metadata, len(ids), zlib.crc32(np.array(ids, "<u4"))]
        for *metadata, ids in chunks
    ]
    assert (
        sorted(
            packed_pdf[["doc_id", "piece", "start", "length", "ids_crc32"]]
            .to_numpy()
            .tolist()
        )
        == expected
    )
    assert_gapless(packed_pdf, 2048)
    assert packed_pdf.sequence_id.nunique() <= packed_pdf.length.sum() // 2048 + 2
