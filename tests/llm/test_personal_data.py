"""All addresses and numbers in these tests are synthetic."""

from __future__ import annotations

import hashlib
import re
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from assaylake.llm import personal_data, queries
from assaylake.llm import tagger as network
from assaylake.llm.personal_data import (
    find_personal_data,
    redact_personal_data,
    train_tagger,
)
from assaylake.llm.personal_patterns import KINDS, find_pattern_spans
from assaylake.llm.texts import Texts
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_passes_other_columns_through,
    collect_by_id,
    make_documents,
    generate_text,
)

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+){3}",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
_TEXT_FRAGMENTS = [
    *"@.-+ (a_",
    "@b.c",
    "1.",
    "255.",
    "256",
    "0007",
    "4111111111111111",
    "4111 1111",
    "+1 (202) 555-0143",
]


def reference_spans(text: str) -> list[tuple[str, int, int]]:
    def is_valid(kind: str, value: str) -> bool:
        digits = [int(digit) for digit in re.findall("[0-9]", value)][::-1]
        luhn = sum(digits[::2]) + sum(
            2 * digit - 9 * (digit > 4) for digit in digits[1::2]
        )
        if kind == "ip":
            return max(map(int, value.split("."))) <= 255
        if kind == "card":
            return 16 <= len(digits) <= 19 and luhn % 10 == 0
        return kind == "email" or 8 <= len(digits) <= 15

    matches = (
        (kind, match)
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
    )
    return [
        (kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])
    ]


def fill_template(template: str, rng: Random) -> str:
    return re.sub(
        "[#~]",
        lambda m: (
            rng.choice("12")
            if m[0] == "#"
            else generate_text(rng.random(), 1).strip(",.")
        ),
        template,
    )


@pytest.fixture(scope="module")
def tagger(spark):
    rng, templates = Random(0), [
        "~.##@~.example",
        "###.##.#.##",
        "#" * 16,
        "+1 (###) 555-####",
        "~",
    ]
    texts, labels = [], []
    for seed in range(500):
        prefix = f"{generate_text(seed, 12)} "
        value = fill_template(templates[seed % 5], rng)
        texts.append(f"{prefix}{value} {generate_text(seed + 1, 12)}")
        span = {"start": len(prefix), "end": len(prefix + value)}
        labels.append([{"kind": kind, **span} for kind in KINDS[seed % 5 :][:1]])
    return train_tagger(make_documents(spark, texts, marked=labels), F.col("marked"))


@settings(deadline=None, max_examples=500)
@given(st.lists(st.sampled_from(_TEXT_FRAGMENTS), max_size=14).map("".join))
def test_optimized_patterns_match_reference(text):
    assert find_pattern_spans(text) == reference_spans(text)


def test_long_runs_take_linear_time():
    assert find_pattern_spans(
        f"{'a' * 200_000} @ {'1' * 200_000}.1.1.1 {'0' * 9000}1.1.1.1"
    ) == [("ip", 400_010, 409_017)]


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    model = network.init_tagger(1, network.TaggerConfig(hidden=3, features=2))
    symbols = rng.integers(4, size=(4, 1))
    tags = np.array([[0], [1], [2], [0]])
    paths = np.indices([3] * 4).reshape(4, -1)

    def compute_loss() -> float:
        scores = network.compute_emissions(model, symbols)[:, :, 0].astype(float)

        def score_path(path: np.ndarray) -> np.ndarray:
            return np.take_along_axis(scores, path, 1).sum(axis=0) + model.transitions[
                path[:-1], path[1:]
            ].sum(axis=0)

        emission_loss = (
            np.log(np.exp(scores).sum(axis=1)).sum()
            - np.take_along_axis(scores, tags, 1).sum()
        )
        return (
            np.log(np.exp(score_path(paths)).sum())
            - score_path(tags).item()
            + emission_loss
        )

    for weight, gradient in zip(model, network.compute_gradients(model, symbols, tags)):
        step = 0.003 * rng.normal(size=weight.shape)
        weight += step
        loss_plus = compute_loss()
        weight -= 2 * step
        assert loss_plus - compute_loss() == pytest.approx(
            2 * np.sum(gradient * step), rel=0.02, abs=1e-5
        )
        weight += step


def test_viterbi_matches_exhaustive_search():
    rng = np.random.default_rng(1)
    scores = rng.normal(size=(5, 3, 200))
    transitions = rng.normal(size=(3, 3))
    scores[:, 0] += np.linspace(0, 8, 200)
    paths = np.indices([3] * 5).reshape(5, -1)
    path_scores = (
        scores[np.arange(5)[:, None], paths].sum(axis=0)
        + transitions[paths[:-1], paths[1:]].sum(axis=0)[:, None]
    )
    assert (
        network.decode_best_paths(np.dsplit(scores, 4), transitions)
        == paths[:, path_scores.argmax(axis=0)]
    ).all()


def test_merges_overlapping_windows_where_tags_match():
    paths = np.array([[0, 0, 0, 1, 2, 2, 0, 0], [1, 2, 2, 2, 2, 0, 0, 0]])
    assert network.merge_window_paths(paths, overlap=4).tolist() == [
        0,
        0,
        0,
        1,
        2,
        2,
        2,
        2,
        2,
        0,
        0,
        0,
    ]


def test_tagger_detects_held_out_formats_missed_by_patterns_across_window_boundaries(
    spark, tagger
):
    rng = Random(1)
    templates = list(
        zip(
            KINDS,
            [
                "~ [at] ~.example",
                "##[.]#[.]###[.]#",
                "4111 1111 1111 1112",
                "(###) 555-####",
            ],
        )
    )
    texts, expected = [], []
    for start in range(280, 400):
        kind, template = templates[start % 4]
        value = fill_template(template, rng)
        texts.append(
            f"{generate_text(start, 100, 'fr')[: start - 1]} {value} {generate_text(start, 70)}"
        )
        expected.append(([], [(kind, start, start + len(value))]))
    actual = collect_by_id(
        find_personal_data(make_documents(spark, texts), tagger), "base_spans", "spans"
    )
    assert (
        np.mean([actual[doc_id] == spans for doc_id, spans in enumerate(expected)])
        >= 0.9
    )


def test_tagged_national_phone_numbers_require_at_least_seven_digits(monkeypatch):
    # These numbers are synthetic.
    phones = ["555-0143", "55 50 14 30", "612 345 678", "(02) 555-0143", "2025550143"]
    non_phones = ["555 014", "612345678"]
    tagged_spans = [
        (row, KINDS.index("phone"), 5, 5 + len(value))
        for row, value in enumerate(phones + non_phones)
    ]
    monkeypatch.setattr(personal_data, "find_spans", lambda *_: tagged_spans)
    _, actual = personal_data._find_all_spans(
        Texts.of([f"call {value} now" for value in phones + non_phones]), None
    )
    assert actual == [[("phone", 5, 5 + len(value))] for value in phones] + [[], []]


def test_redacts_pii_and_preserves_other_numbers(spark, tagger):
    clean_text = "On 2024-03-05 at 10:30, version 1.2.3 of example.org cost $1,299.50 (order 1234567), says @the."
    texts = [
        clean_text,
        "é an.12@the.example or +1 (202) 555-0143, from 10.0.0.12 and 4111111111111111.",
        None,
    ]
    actual = collect_by_id(
        redact_personal_data(make_documents(spark, texts), tagger), "text", "n_redacted"
    )
    assert actual == {
        0: (clean_text, 0),
        1: ("é <EMAIL> or <PHONE>, from <IP> and <CARD>.", 4),
        2: (None, 0),
    }


def test_handles_edge_case_rows(odd, empty, tagger):
    result_df = find_personal_data(odd, tagger).cache()
    assert result_df.select("spans").collect() == [([],)] * len(EDGE_CASE_TEXTS)
    assert_passes_other_columns_through(result_df, "spans")
    empty_corpus_tagger = train_tagger(empty, schedule=network.TaggerConfig(steps=3))
    assert find_personal_data(empty, empty_corpus_tagger).collect() == []


def test_pii_detection_on_realistic_corpus(spark, tables, labelled):
    rows = queries.personal_data_spans(spark, tables).collect()
    assert sorted(row.doc_id for row in rows) == list(labelled.index)
    for row in rows:
        text = labelled.text[row.doc_id]
        base_spans = [
            f"{kind}:{start}:{end}" for kind, start, end in reference_spans(text)
        ]
        assert (
            row.base_sha256 == hashlib.sha256(",".join(base_spans).encode()).hexdigest()
        )
        assert [row[f"n_{kind}"] for kind in KINDS] == [
            sum(span.startswith(kind) for span in base_spans) for kind in KINDS
        ]
        card_spans = {
            f"card:{match.start()}:{match.end()}"
            for match in re.finditer(r"(?<![0-9] )\b[0-9]{16}\b", text)
        }
        assert {*base_spans, *card_spans} <= set(row.spans.split(","))
        assert re.search("[0-9]{4}|@|[0-9][.][0-9]+[.][0-9]", text) or not row.spans
