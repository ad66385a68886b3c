"""Rule-based quality filtering using text statistics and a likelihood ratio against trusted text.

Tokens (words and punctuation runs) and their bigrams are hashed into buckets. One multinomial over the
buckets is fitted on the trusted documents and another on the full corpus (Xie et al., 2023). A document's
score is their log ratio averaged over its features, which normalizes for document length.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assaylake.llm.arrays import mix64, ngram_hashes, is_duplicated
from assaylake.llm.frames import Columns, annotate, bucket_counts
from assaylake.llm.texts import Texts

STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_SYMBOLS = b"#*$%&|<>"
_WINDOW_WORDS = 3


def fit_log_ratios(
    docs: DataFrame, is_trusted: Column, n_buckets: int = 1 << 14, prior: float = 2.0
) -> np.ndarray:
    """Estimate each bucket's log ratio of trusted to corpus-wide probability in a single scan.

    ``is_trusted`` selects the target rows; null is treated as false. ``prior`` pseudo-counts smooth
    the ratios of rare buckets towards one. If there is no trusted text, all ratios are one.
    """

    def extract_buckets(texts: Texts) -> np.ndarray:
        return _hash_features(texts, n_buckets)[0]

    other_counts, trusted_counts = bucket_counts(
        docs, F.when(is_trusted, 1).otherwise(0), 2, n_buckets, extract_buckets
    )
    total_counts = other_counts + trusted_counts
    expected_counts = total_counts * (trusted_counts.sum() / max(total_counts.sum(), 1))
    return np.log((trusted_counts + prior) / (expected_counts + prior))


def apply_quality_rules(
    docs: DataFrame,
    log_ratios: np.ndarray,
    min_log_ratio: float = -0.4,
    min_words: int = 50,
    max_repeat_percent: int = 50,
) -> DataFrame:
    """Add ``text`` statistics, ``log_ratio``, and the ``base_failed`` and ``kept`` flags to each row.

    Words are split on ASCII whitespace. ``word_chars`` counts their code points and ``n_symbols`` the
    characters ``#*$%&|<>``. ``n_dup_lines`` counts non-blank lines that duplicate an earlier line, and
    ``n_repeat_words`` the words in trigrams that occur more than once. ``base_failed`` flags too few
    words or too many repeated words; other documents are kept if ``log_ratio >= min_log_ratio``.
    Null or empty text gets zero for all counts and the log ratio. Duplicate rows get the same result.
    """

    def compute_metrics(texts: Texts) -> Columns:
        buckets, text_idx = _hash_features(texts, len(log_ratios))
        log_ratio_sum = np.bincount(text_idx, log_ratios[buckets], len(texts))
        return [
            *_compute_statistics(texts),
            log_ratio_sum / np.maximum(np.bincount(text_idx, minlength=len(texts)), 1),
        ]

    stats_schema = ", ".join(f"{name} long" for name in STATISTICS)
    n_words = F.col("n_words")
    base_failed = (n_words < min_words) | (
        100 * F.col("n_repeat_words") > max_repeat_percent * n_words
    )
    return annotate(
        docs, f"{stats_schema}, log_ratio double", compute_metrics
    ).withColumns(
        {
            "base_failed": base_failed,
            "kept": ~base_failed & (F.col("log_ratio") >= min_log_ratio),
        }
    )


def _hash_features(texts: Texts, n_buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket and text index of every token and token bigram."""
    data = texts.data
    in_word = (
        ((data | 32) - np.uint8(97) < 26) | (data - np.uint8(48) < 10) | (data > 127)
    )
    char_classes = (~texts.is_space()).view(np.uint8) + in_word.view(np.uint8)
    starts, ends = texts.runs(char_classes)
    tokens = texts.hashes(starts, ends)
    text_idx = texts.owners(starts)
    bigrams, bigram_starts = ngram_hashes(tokens, text_idx, 2)
    buckets = (np.concatenate([tokens, bigrams]) >> np.uint64(32)) * np.uint64(
        n_buckets
    ) >> np.uint64(32)
    return buckets.view(np.int64), np.concatenate([text_idx, text_idx[bigram_starts]])


def _compute_statistics(texts: Texts) -> list[np.ndarray]:
    non_space = ~texts.is_space()
    starts, ends = texts.runs(non_space)
    text_idx = texts.owners(starts)
    ngrams, ngram_starts = ngram_hashes(
        texts.hashes(starts, ends), text_idx, _WINDOW_WORDS
    )
    repeat_starts = ngram_starts[is_duplicated(ngrams ^ mix64(text_idx[ngram_starts]))]
    in_repeat = np.zeros(len(starts), bool)
    in_repeat[repeat_starts[:, None] + np.arange(_WINDOW_WORDS)] = True
    return [
        np.bincount(text_idx, minlength=len(texts)),
        texts.count(non_space & texts.starts_character()),
        texts.count(
            np.logical_or.reduce([texts.data == symbol for symbol in _SYMBOLS])
        ),
        _count_duplicate_lines(texts, starts),
        np.bincount(text_idx[in_repeat], minlength=len(texts)),
    ]


def _count_duplicate_lines(texts: Texts, word_starts: np.ndarray) -> np.ndarray:
    starts, ends = texts.runs(texts.data != ord("\n"))
    has_word = np.searchsorted(word_starts, starts) < np.searchsorted(word_starts, ends)
    starts, ends = starts[has_word], ends[has_word]
    text_idx = texts.owners(starts)
    _, first_idx = np.unique(
        texts.hashes(starts, ends) ^ mix64(text_idx), return_index=True
    )
    return np.bincount(np.delete(text_idx, first_idx), minlength=len(texts))
