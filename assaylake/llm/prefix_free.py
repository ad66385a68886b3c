"""Suffix sorting with prefix-free parsing (Boucher et al., 2019).

A rolling hash selects some windows of the text as *triggers*. A *phrase* extends from just after the
start of one trigger to the end of the next. Phrase suffixes that contain their closing trigger form a
prefix-free set, so two text suffixes can be compared by the dictionary rank of their phrase suffixes,
with ties broken by the rest of their parses. Repetitive text has a small dictionary and a short parse.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from assaylake.llm.texts import Texts

_HASHED_BYTES = 4
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class Triggers:
    """Selects trigger windows: those whose minimum rolling hash is the first or last (closed syncmers).

    Like hash-modulo sampling, this depends only on the window's content, but it also guarantees
    a trigger in any ``gap`` consecutive windows.
    """

    gap: int

    @classmethod
    def within(cls, length: int) -> Triggers:
        """Return the sparsest scheme that guarantees a complete trigger in every string of ``length`` bytes."""
        if length <= _HASHED_BYTES:
            raise ValueError(f"repeats must be longer than {_HASHED_BYTES} bytes")
        return cls((length + 1 - _HASHED_BYTES) // 2)

    @property
    def width(self) -> int:
        return self.gap + _HASHED_BYTES

    def starts(self, texts: Texts) -> np.ndarray:
        if len(texts.data) < self.width:
            return np.zeros(0, np.int64)
        data = np.ascontiguousarray(texts.data)
        hashes = (
            np.ndarray(len(data) - _HASHED_BYTES + 1, "<u4", data, strides=(1,))
            * _HASH_MULTIPLIER
        )
        min_hashes, span = hashes, 1
        while span <= self.gap:
            step = min(span, self.gap + 1 - span)
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            span = span + step
        starts = np.flatnonzero(
            (hashes[: len(min_hashes)] == min_hashes)
            | (hashes[self.gap :] == min_hashes)
        )
        return starts[starts + self.width <= texts.offsets[1:][texts.owners(starts)]]


@dataclass(frozen=True)
class Parse:
    """Ordered phrases of a batch of texts. Each phrase ends with a trigger, except the last one of a text."""

    starts: np.ndarray
    ends: np.ndarray
    owners: np.ndarray

    @classmethod
    def of(cls, texts: Texts, triggers: Triggers) -> Parse:
        trigger_starts = triggers.starts(texts)
        bounds = np.searchsorted(trigger_starts, texts.offsets)
        return cls(
            starts=np.insert(trigger_starts + 1, bounds[:-1], texts.offsets[:-1]),
            ends=np.insert(
                trigger_starts + triggers.width, bounds[1:], texts.offsets[1:]
            ),
            owners=np.repeat(np.arange(len(texts)), np.diff(bounds) + 1),
        )


def argsort_suffixes(
    texts: Texts, positions: np.ndarray, triggers: Triggers
) -> np.ndarray:
    """Return the indices that sort the suffixes at ``positions``. Each suffix extends to the end of its text."""
    parse = Parse.of(texts, triggers)
    _, first_idx, phrase_ranks = np.unique(
        _to_padded_strings(texts, parse.starts, parse.ends), True, True
    )
    phrase_idx = np.searchsorted(parse.starts, positions, "right") - 1

    # The dictionary is deduplicated, so a phrase's suffixes are sorted once for all of its occurrences.
    stride = triggers.gap + triggers.width + 1
    keys, key_idx = np.unique(
        phrase_ranks[phrase_idx] * stride + parse.ends[phrase_idx] - positions,
        return_inverse=True,
    )
    ends = parse.ends[first_idx[keys // stride]]
    _, dictionary_ranks = np.unique(
        _to_padded_strings(texts, ends - keys % stride, ends), return_inverse=True
    )

    next_suffix_ranks = _rank_next_suffixes(phrase_ranks, parse.owners)
    return np.argsort(
        dictionary_ranks[key_idx] * (len(phrase_ranks) + 1)
        + next_suffix_ranks[phrase_idx]
    )


def extract_windows(texts: Texts, starts: np.ndarray, width: int) -> np.ndarray:
    """Return a matrix with ``width`` bytes per start offset, zero-padded past the end of the last text."""
    return sliding_window_view(
        np.concatenate([texts.data, np.zeros(width, np.uint8)]), width
    )[starts]


def _rank_next_suffixes(phrase_ranks: np.ndarray, text_idx: np.ndarray) -> np.ndarray:
    """Return the rank of the parse suffix following each phrase, computed by prefix doubling."""
    sentinel = len(phrase_ranks)
    next_idx = np.full(sentinel + 1, sentinel)
    non_final_idx = np.flatnonzero(text_idx[1:] == text_idx[:-1])
    next_idx[non_final_idx] = non_final_idx + 1
    ranks = np.append(phrase_ranks + 1, 0)
    jump = next_idx
    while (jump < sentinel).any():
        _, ranks = np.unique(ranks * (sentinel + 1) + ranks[jump], return_inverse=True)
        jump = jump[jump]
    return ranks[next_idx[:-1]]


def _to_padded_strings(
    texts: Texts, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Convert spans to fixed-width, zero-padded byte strings."""
    width = int((ends - starts).max(initial=1))
    windows = extract_windows(texts, starts, width)
    windows *= np.tri(width + 1, width, -1, np.uint8).take(ends - starts, axis=0)
    return windows.view(f"S{width}").ravel()
