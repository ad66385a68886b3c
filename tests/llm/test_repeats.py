"""Check suffix ordering against a naive sort, and repeat removal against a brute-force set of all windows."""

from __future__ import annotations

import hashlib
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from assaylake.llm import queries
from assaylake.llm.prefix_free import Triggers, argsort_suffixes
from assaylake.llm.repeats import remove_repeats
from assaylake.llm.texts import BLOCK_BYTES, Texts
from tests.comparison import physical_plan
from tests.llm.corpus import (
    EDGE_CASE_TEXTS_BY_ID,
    assert_passes_other_columns_through,
    collect_by_id,
    make_documents,
    generate_text,
)

repetitive_texts = st.lists(
    st.sampled_from([b"a", b"b", b"abaab", b"the cat ", b"aaaaaaaa"]), max_size=30
).map(b"".join)


def brute_force(
    texts: dict[int, str], length: int
) -> dict[int, tuple[list[tuple[int, int]], bytes]]:
    seen, result = set(), {}
    for doc_id in sorted(texts):
        data = texts[doc_id].encode()
        removed = np.zeros(len(data), bool)
        for start in range(len(data) - length + 1):
            if data[start : start + length] in seen:
                removed[start : start + length] = True
            seen.add(data[start : start + length])
        boundaries = np.flatnonzero(
            np.diff(removed, prepend=False, append=False)
        ).tolist()
        result[doc_id] = (
            list(zip(boundaries[::2], boundaries[1::2])),
            np.frombuffer(data, np.uint8)[~removed].tobytes(),
        )
    return result


@settings(deadline=None)
@given(
    st.one_of(repetitive_texts, st.binary(min_size=30, max_size=200)),
    st.integers(5, 30),
)
def test_every_window_contains_a_complete_trigger(text, length):
    triggers = Triggers.within(length)
    trigger_starts = triggers.starts(Texts.of([text]))
    for start in range(len(text) - length + 1):
        assert (
            (trigger_starts >= start)
            & (trigger_starts + triggers.width <= start + length)
        ).any()


@settings(deadline=None)
@given(st.lists(repetitive_texts, min_size=1, max_size=4), st.integers(1, 8))
def test_prefix_free_parsing_builds_correct_suffix_array(strings, gap):
    texts = Texts.of(strings)
    suffixes = [text[start:] for text in strings for start in range(len(text))]
    order = argsort_suffixes(texts, np.arange(len(suffixes)), Triggers(gap))
    assert [suffixes[position] for position in order] == sorted(suffixes)


def test_repeats_require_100_bytes_and_never_span_document_boundaries(spark):
    below_min = generate_text(1, 40)[:99]
    at_min = generate_text(2, 40)[:100]
    split_passage = generate_text(3, 60)[:120]
    texts = [
        f"<{below_min}>",
        f"[{below_min}]",
        f"<{at_min}>",
        f"[{at_min}]",
        split_passage[:60],
        split_passage[60:],
        split_passage,
        "z" * 150,
    ]
    actual = collect_by_id(remove_repeats(make_documents(spark, texts)), "removed")
    assert actual == {
        0: [],
        1: [],
        2: [],
        3: [(1, 101)],
        4: [],
        5: [],
        6: [],
        7: [(1, 150)],
    }


@pytest.mark.parametrize("length", [12, 100])
def test_handles_duplicates_near_duplicates_and_frequent_passage(
    spark, either_size, length
):
    rng = Random(0)
    original = generate_text(1, 200)
    passage = generate_text(2, 40, "de")
    texts = [original] * 40 + [
        f"{generate_text(seed, seed % 30)} {passage} {generate_text(-seed, seed % 7)}"
        for seed in range(120)
    ]
    texts += [
        original[:position] + "x" + original[position + rng.randrange(3) :]
        for position in range(0, len(original), 25)
    ]
    ids = rng.sample(range(-500, 500), len(texts))
    actual = collect_by_id(
        remove_repeats(make_documents(spark, texts, doc_id=ids), length),
        "removed",
        "kept_bytes",
    )
    assert actual == brute_force(dict(zip(ids, texts)), length)


def test_detects_repeats_across_block_boundaries_in_long_document(spark):
    long_text = generate_text(7, 110_000)
    texts = [
        long_text,
        *(long_text[2 * BLOCK_BYTES - shift :][:100] for shift in (100, 99, 50, 1, 0)),
    ]
    actual = collect_by_id(
        remove_repeats(
            make_documents(spark, texts).coalesce(1).sortWithinPartitions("doc_id")
        ),
        "n_removed",
    )
    assert actual == {0: 0, **dict.fromkeys(range(1, 6), 100)}


def test_whole_characters_option_preserves_valid_utf8(spark):
    passage = generate_text(1, 40)
    deduplicated_df = remove_repeats(
        make_documents(spark, [f"é{passage}😀", f"©{passage}😁"]), whole_characters=True
    )
    assert collect_by_id(deduplicated_df, "kept_bytes")[1].decode() == "©😁"


def test_handles_edge_case_rows(odd, empty):
    deduplicated_df = remove_repeats(odd).cache()
    assert collect_by_id(deduplicated_df, "removed", "kept_bytes") == brute_force(
        EDGE_CASE_TEXTS_BY_ID, 100
    )
    assert collect_by_id(deduplicated_df, "text")[-5] is None
    assert_passes_other_columns_through(deduplicated_df, "n_bytes")
    assert remove_repeats(empty).collect() == []


def test_realistic_corpus_matches_brute_force_and_shuffles_texts_once(
    spark, tables, labelled
):
    expected = {
        doc_id: (
            len(labelled.text[doc_id].encode()) - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, (spans, kept_bytes) in brute_force(dict(labelled.text), 100).items()
    }
    result_df = queries.repeated_passages(spark, tables)
    assert {
        row.doc_id: (row.n_removed, row.n_spans, row.kept_sha256)
        for row in result_df.collect()
    } == expected
    assert "ReusedExchange" in physical_plan(result_df)
