"""Detect and redact PII: email addresses, IP addresses, card numbers and phone numbers.

Strict regexes match the standard formats. A character-level tagger also runs on every text to catch what
they miss, such as a mistyped card number or a phone number without a country code. It is trained on
labelled spans, either annotated manually or generated by running the regexes over the corpus.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from random import Random

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assaylake.llm.frames import (
    Columns,
    annotate,
    map_batches,
    iter_text_blocks,
    collect_training_sample,
    text_or_empty,
)
from assaylake.llm.personal_patterns import (
    KINDS,
    Span,
    is_plausible,
    generate_hard_negative,
    find_pattern_spans,
    augment_value,
)
from assaylake.llm.tagger import (
    OUTSIDE,
    TaggerConfig,
    Tagger,
    find_spans,
    fit_tagger,
    encode_symbols,
)
from assaylake.llm.texts import Texts
from assaylake.workspace import materialize

_SPANS_TYPE = "array<struct<kind: string, start: int, end: int>>"
_EXAMPLE_SCHEMA = pa.schema(
    [(name, pa.string()) for name in ("kind", "before", "text", "after")]
)
_BLOCK_BYTES = 1 << 21
_CONTEXT_LENGTH = 16
_NEGATIVE_EXAMPLE_LENGTH = 48
_TRAINING_PIECES = 20_000
_SEPARATORS = (" ",) * 6 + (". ", ", ", ": ", "\n")


def train_tagger(
    docs: DataFrame,
    labels: Column | None = None,
    max_examples: int = 4000,
    schedule: TaggerConfig = TaggerConfig(),
) -> Tagger:
    """Train a tagger on ``text`` and its ``labels``, an array of (``kind``, ``start``, ``end``) structs.

    Rows with null labels are ignored. If ``labels`` is omitted, the regexes label all texts, skipping the
    Luhn check for card numbers. Samples up to ``max_examples`` spans with context, and up to as many
    negative snippets from texts without spans. Training mixes these with augmented spans and hard
    negatives. The tagger does not learn kinds that have no examples.
    """
    use_pattern_labels = labels is None

    def generate_examples(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block, texts in iter_text_blocks(batches):
            if use_pattern_labels:
                labelled_spans = _find_pattern_spans(texts, check_digit=False)
            else:
                labelled_spans = [
                    [Span(**label) for label in row_labels]
                    for row_labels in block["labels"].to_pylist()
                ]
            block_examples = [
                example
                for pair in zip(texts.strings(), labelled_spans)
                for example in _extract_examples(*pair)
            ]
            yield pa.RecordBatch.from_struct_array(
                pa.array(block_examples, pa.struct(_EXAMPLE_SCHEMA))
            )

    text = text_or_empty().alias("text")
    texts = (
        docs.select(text)
        if use_pattern_labels
        else docs.where(labels.isNotNull()).select(text, labels.alias("labels"))
    )
    examples = materialize(
        map_batches(
            texts,
            generate_examples,
            "kind string, before string, text string, after string",
        )
    )
    positives, negatives = (
        collect_training_sample(
            examples.where(condition),
            max_examples,
            max_bytes=256 * max_examples,
            seed=schedule.seed,
        )
        for condition in ("kind is not null", "kind is null")
    )
    symbols, tags = _build_training_stream(
        positives.to_pylist(), negatives["text"].to_pylist(), Random(schedule.seed)
    )
    return fit_tagger(symbols, tags, len(KINDS), schedule)


def find_personal_data(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Add ``base_spans`` (regex matches in ``text``) and ``spans`` (regex matches plus tagger predictions).

    Both are sorted by kind (in ``KINDS`` order) and start, with offsets in code points. A predicted span
    is included if it is plausible and overlaps no base span. Null or empty text has no spans, and
    duplicate rows get identical spans.
    """
    return annotate(
        docs,
        f"base_spans {_SPANS_TYPE}, spans {_SPANS_TYPE}",
        lambda texts: _find_all_spans(texts, tagger),
        _BLOCK_BYTES,
    )


def redact_personal_data(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Replace each span in ``text`` with a placeholder such as ``<EMAIL>``, and add the span count ``n_redacted``.

    Overlapping spans share one placeholder. Text without spans, including null text, is unchanged.
    """

    def redact_block(texts: Texts) -> Columns:
        _, all_spans = _find_all_spans(texts, tagger)
        redacted = [
            _redact(texts.string(row), spans) if spans else None
            for row, spans in enumerate(all_spans)
        ]
        return [
            pa.StructArray.from_arrays(
                [pa.array(redacted, pa.string()), list(map(len, all_spans))],
                ["text", "n"],
            )
        ]

    return annotate(
        docs, "n_redacted struct<text: string, n: long>", redact_block, _BLOCK_BYTES
    ).withColumns(
        {
            "text": F.coalesce("n_redacted.text", "text"),
            "n_redacted": F.col("n_redacted.n"),
        }
    )


def _find_pattern_spans(texts: Texts, check_digit: bool = True) -> list[list[Span]]:
    # Every match contains a digit or "@", so skip texts that have neither.
    digit_or_at_counts = texts.count(
        (texts.data - np.uint8(ord("0")) < 10) | (texts.data == ord("@"))
    )
    return [
        find_pattern_spans(texts.string(row), check_digit) if n else []
        for row, n in enumerate(digit_or_at_counts.tolist())
    ]


def _find_all_spans(
    texts: Texts, tagger: Tagger
) -> tuple[list[list[Span]], list[list[Span]]]:
    base_spans = _find_pattern_spans(texts)
    code_points, offsets = texts.code_points()
    base_mask = np.zeros(len(code_points), bool)
    for offset, spans in zip(offsets, base_spans):
        for span in spans:
            base_mask[offset + span.start : offset + span.end] = True
    predicted_spans: dict[int, list[Span]] = {}
    for row, kind, start, end in find_spans(
        tagger, encode_symbols(code_points), offsets
    ):
        if not base_mask[offsets[row] + start : offsets[row] + end].any():
            predicted_spans.setdefault(row, []).append(Span(KINDS[kind], start, end))
    all_spans = list(base_spans)
    for row, spans in predicted_spans.items():
        text = texts.string(row)
        plausible_spans = [span for span in spans if is_plausible(text, span)]
        all_spans[row] = sorted(
            base_spans[row] + plausible_spans,
            key=lambda span: (KINDS.index(span.kind), span.start),
        )
    return base_spans, all_spans


def _redact(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for span in sorted(spans, key=lambda span: span.start):
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"<{span.kind.upper()}>"]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])


def _extract_examples(
    text: str, labels: list[Span]
) -> Iterator[tuple[str | None, str, str, str]]:
    """Yield each non-overlapping span with its context, or one negative snippet if the text has no spans."""
    spans = sorted(labels, key=lambda span: span.start)
    if not spans and text:
        start = zlib.crc32(text[-_NEGATIVE_EXAMPLE_LENGTH:].encode()) % len(text)
        yield None, "", text[start : start + _NEGATIVE_EXAMPLE_LENGTH], ""
    prev_ends = [0, *(span.end for span in spans)]
    next_starts = [*(span.start for span in spans[1:]), len(text)]
    for (kind, start, end), prev_end, next_start in zip(spans, prev_ends, next_starts):
        if kind in KINDS and prev_end <= start < end <= next_start:
            yield kind, text[max(prev_end, start - _CONTEXT_LENGTH) : start], text[
                start:end
            ], text[end : min(next_start, end + _CONTEXT_LENGTH)]


def _build_training_stream(
    positives: list[dict], negatives: list[str], rng: Random
) -> tuple[np.ndarray, np.ndarray]:
    """Return symbols and BIO tags for a random mix of examples, augmented examples and hard negatives."""
    words = " ".join(negatives).split() or ["word"]
    segments: list[tuple[str, str | None]] = []
    for _ in range(_TRAINING_PIECES):
        draw = rng.random()
        if draw < 0.45 and positives:
            kind, before, value, after = rng.choice(positives).values()
            value = (
                augment_value(kind, value, rng) or value
                if rng.random() < 0.5
                else value
            )
            segments += (
                [(before, None), (value, kind), (after, None)]
                if rng.random() < 0.5
                else [(value, kind)]
            )
        else:
            segments.append(
                (
                    (
                        generate_hard_negative(words, rng)
                        if draw < 0.85
                        else rng.choice(negatives or words)
                    ),
                    None,
                )
            )
        segments.append((rng.choice(_SEPARATORS), None))
    tags = []
    for segment, kind in segments:
        begin_tag = 2 * KINDS.index(kind) + 1 if kind else OUTSIDE
        tags += (
            [begin_tag, *[begin_tag + 1] * (len(segment) - 1)]
            if kind
            else [OUTSIDE] * len(segment)
        )
    code_points, _ = Texts.of([segment for segment, _ in segments]).code_points()
    return encode_symbols(code_points), np.array(tags)
