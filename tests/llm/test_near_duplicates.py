"""Test near-duplicate grouping against a brute-force all-pairs comparison."""

from __future__ import annotations

from itertools import combinations
from random import Random

import numpy as np
import pytest

from assaylake.llm import near_duplicates, queries
from assaylake.llm.near_duplicates import TensoredBands, near_duplicate_groups
from assaylake.llm.shingles import ShingleSets
from assaylake.llm.texts import Texts
from tests.brute_force import components
from tests.llm.corpus import EDGE_CASE_TEXTS_BY_ID, collect_by_id, make_documents

RESULT_COLUMNS = ("n_shingles", "component_id", "kept")


def brute_force(
    texts: dict[int, str], threshold_pct: int
) -> dict[int, tuple[int, int, bool]]:
    shingles = {}
    for doc_id, text in texts.items():
        tokens = text.encode().lower().split()
        shingles[doc_id] = {
            b" ".join(tokens[i : i + 5])
            for i in range(max(len(tokens) - 4, bool(tokens)))
        }
    edges = [(doc_id, doc_id) for doc_id in shingles]
    for (id_a, set_a), (id_b, set_b) in combinations(shingles.items(), 2):
        if set_a and 100 * min(len(set_a), len(set_b)) >= threshold_pct * max(
            len(set_a), len(set_b)
        ):
            overlap = len(set_a & set_b)
            edges += [(id_a, id_b)] * (
                100 * overlap >= threshold_pct * (len(set_a) + len(set_b) - overlap)
            )
    return {
        node: (len(shingles[node]), min(group), node == min(group))
        for group in components(edges)
        for node in group
    }


def words(prefix: str, start: int, end: int) -> str:
    return " ".join(f"{prefix}{i}" for i in range(start, end))


def apply_random_edits(text: str, n_edits: int, rng: Random) -> str:
    tokens = text.split()
    for index in rng.sample(range(len(tokens)), n_edits):
        tokens[index] = f"edit{rng.random()}"
    return " ".join(tokens)


def test_tensored_lsh_collision_rate_matches_theory():
    bands = TensoredBands(n_halves=4)
    texts = [
        words(f"p{pair}x", start, start + 64)
        for pair in range(1500)
        for start in (0, 20)
    ]
    keys = bands.half_keys(ShingleSets.of(Texts.of(texts), 5)).reshape(-1, 2, 2, 4)
    collides = (keys[:, 0] == keys[:, 1]).any(axis=2).all(axis=1)
    assert np.mean(collides) == pytest.approx((1 - (1 - 0.5**3) ** 4) ** 2, abs=0.03)
    assert TensoredBands.for_threshold(0.85) == TensoredBands(
        n_halves=13, rows_per_half=3
    )


def test_handles_threshold_boundaries_transitive_chains_and_large_buckets(
    spark, either_size
):
    rng = Random(1)
    texts = [
        words("at", 0, 104),
        words("at", 0, 89),
        words("below", 0, 104),
        words("below", 0, 88),
    ]
    texts += [words("chain", 6 * step, 6 * step + 104) for step in range(30)]
    texts += [words("copy", 0, 50).upper(), *[words("copy", 0, 50)] * 60]
    texts += [apply_random_edits(words("loose", 0, 110), 2, rng) for _ in range(120)]
    texts += [
        f"{words('passage', 0, 60)} {words(f'own{n}x', 0, 3 + n % 25)}"
        for n in range(150)
    ]
    ids = rng.sample(range(1000), len(texts))
    expected = brute_force(dict(zip(ids, texts)), 85)
    assert (
        expected[ids[0]][1] == expected[ids[1]][1]
        and expected[ids[2]][1] != expected[ids[3]][1]
    )
    assert (
        collect_by_id(
            near_duplicate_groups(make_documents(spark, texts, doc_id=ids), 0.85),
            *RESULT_COLUMNS,
        )
        == expected
    )


def test_large_buckets_are_not_expanded_into_all_pairs(spark, monkeypatch):
    rng = Random(2)
    original_verify = near_duplicates.verified
    pair_counts = []

    def count_and_verify(pairs, *args):
        pair_counts.append(pairs.count())
        return original_verify(pairs, *args)

    monkeypatch.setattr(near_duplicates, "verified", count_and_verify)
    texts = [apply_random_edits(words("near", 0, 200), 1, rng) for _ in range(1000)]
    texts += [
        f"{words('passage', 0, 60)} {words(f'own{n}x', 0, 25)}" for n in range(1000)
    ]
    assert (
        near_duplicate_groups(make_documents(spark, texts)).where("kept").count()
        == 1001
    )
    assert sum(pair_counts) < 10 * len(texts)


def test_handles_edge_case_rows(odd, empty):
    assert collect_by_id(near_duplicate_groups(odd), *RESULT_COLUMNS) == brute_force(
        EDGE_CASE_TEXTS_BY_ID, 80
    )
    assert near_duplicate_groups(empty).collect() == []


def test_matches_brute_force_on_realistic_corpus(spark, tables, labelled):
    assert collect_by_id(
        queries.near_duplicate_documents(spark, tables), *RESULT_COLUMNS
    ) == brute_force(dict(labelled.text), 85)
