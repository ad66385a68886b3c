"""Language identification that combines a text model with source metadata.

    P(language | row) ~ P(text | language) P(declared | language) P(language | suffix, site, host)

The first factor is a naive Bayes model over byte trigrams. The others are estimated from the corpus
itself: each row contributes its text-only posterior as a soft vote, and votes are summed per declared
language and per domain suffix, site and host. Each of those three levels is smoothed towards its
parent, so an unseen host backs off to its site and an unseen site to its suffix. Priors exclude the
row's own vote (leave-one-out). The likelihood dominates for long texts; short ones rely on the priors.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import starmap

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from assaylake.llm.arrays import (
    list_array_to_matrix,
    matrix_to_list_array,
    segment_sums,
    softmax,
)
from assaylake.llm.frames import (
    ROW,
    Columns,
    annotate,
    bucket_counts,
    map_batches,
    iter_text_blocks,
    unwrap,
    wrap_except_text,
)
from assaylake.llm.texts import Texts
from assaylake.operators.skew import lookup
from assaylake.workspace import materialize

UNDETERMINED = "und"

_BUCKET_BITS = 15
_BUCKETS = 1 << _BUCKET_BITS
_NO_LETTERS_BUCKET = 0
_SMOOTHING = 0.1
_HOST_LEVELS = ("suffix", "site", "host")
_PREDICTION_FIELDS = {
    "text": StringType(),
    "language": StringType(),
    "confidence": DoubleType(),
}

# Byte lookup table: lowercases ASCII letters, preserves non-ASCII bytes and maps everything else to zero.
_LETTERS = np.array(
    [
        byte | 32 if bytes([byte]).isalpha() else byte * (byte > 127)
        for byte in range(256)
    ],
    np.uint32,
)


@dataclass(frozen=True)
class TextModel:
    """Per-language log-likelihood ratios of each trigram bucket against a uniform baseline.

    The baseline represents all languages not seen in training, so its log ratio is zero.
    """

    languages: tuple[str, ...]
    log_ratios: np.ndarray

    def log_likelihoods(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Return a text-by-language log-likelihood matrix (``und`` last) and a mask of texts with letters."""
        padded = texts.between_blanks()
        buckets = _trigram_buckets(padded)
        scores = [
            segment_sums(ratios.take(buckets), padded.offsets, np.float64)
            for ratios in self.log_ratios
        ]
        # Each byte appears in three trigrams; divide by 3 to avoid overweighting the text against the priors.
        return (
            np.stack([*scores, np.zeros(len(texts))], axis=1) / 3,
            padded.count(buckets != _NO_LETTERS_BUCKET) > 0,
        )


@dataclass(frozen=True)
class FusionSettings:
    """Settings that control how source metadata is weighted against the text model."""

    prior_strength: float = 5.0
    """Pseudocount, in rows, given to the parent distribution when smoothing a level."""
    declaration_trust: float = 0.9
    """Prior probability that a declared language is correct, before observing the corpus."""
    min_confidence: float = 0.5

    def posterior(
        self,
        log_likelihoods: np.ndarray,
        level_votes: Sequence[np.ndarray],
        declared: np.ndarray,
        declared_votes: np.ndarray,
    ) -> np.ndarray:
        """Combine text likelihoods with each row's ``level_votes``, ordered from corpus level to host level.

        ``declared`` is a one-hot mask of the declared language; ``declared_votes`` sums the votes of rows declaring it.
        """
        text_posterior = softmax(log_likelihoods)

        def smooth(votes: np.ndarray, parent: np.ndarray) -> np.ndarray:
            weights = (
                np.maximum(votes - text_posterior, 0) + self.prior_strength * parent
            )
            return weights / weights.sum(axis=1, keepdims=True)

        corpus_prior = prior = smooth(
            level_votes[0], np.full(text_posterior.shape, 1 / text_posterior.shape[1])
        )
        for votes in level_votes[1:]:
            prior = smooth(votes, prior)
        trust = self.declaration_trust * declared.any(axis=1, keepdims=True)
        declared_prior = smooth(
            declared_votes, trust * declared + (1 - trust) * corpus_prior
        )
        return softmax(
            log_likelihoods + np.log(prior) + np.log(declared_prior / corpus_prior)
        )


def fit_text_model(
    docs: DataFrame, language: Column, max_languages: int = 200
) -> TextModel:
    """Fit a trigram model on texts with a known ``language``. Raise ValueError if ``max_languages`` is exceeded."""
    labelled = docs.select("text", language_code(language).alias("language")).where(
        F.col("language").isNotNull()
    )
    languages = sorted(
        row[0]
        for row in labelled.select("language")
        .distinct()
        .limit(max_languages + 1)
        .collect()
    )
    if len(languages) > max_languages:
        raise ValueError(f"the labels name more than {max_languages} languages")

    def hash_trigrams(texts: Texts) -> np.ndarray:
        return _trigram_buckets(texts.between_blanks())

    counts = bucket_counts(
        labelled,
        _language_index(F.col("language"), languages),
        len(languages),
        _BUCKETS,
        hash_trigrams,
    )
    counts[:, _NO_LETTERS_BUCKET] = 0
    log_ratios = np.log(
        (counts + _SMOOTHING) / (counts.mean(axis=1, keepdims=True) + _SMOOTHING)
    )
    log_ratios[:, _NO_LETTERS_BUCKET] = 0
    return TextModel(tuple(languages), log_ratios)


def identify_languages(
    df: DataFrame,
    model: TextModel,
    host: Column | None = None,
    declared: Column | None = None,
    fusion: FusionSettings = FusionSettings(),
) -> DataFrame:
    """Add the most likely ``language`` of each ``text``, its posterior ``confidence``, and a ``kept`` flag.

    ``host`` is a hostname or other source identifier, and ``declared`` is a language tag; if either is
    null, only the remaining signals are used. Text without letters (including null and empty text) is
    ``und`` with confidence 0, and text that matches no trained language is also ``und``. ``kept`` is
    false for both, and for rows below ``min_confidence``. Ties are broken alphabetically. Duplicate
    rows each contribute a vote and get the same result.
    """
    broadcast_model = df.sparkSession.sparkContext.broadcast(model)
    labels = [*model.languages, UNDETERMINED]
    null_string = F.lit(None).cast("string")
    features = wrap_except_text(
        df,
        host=F.coalesce(F.lower(null_string if host is None else host), F.lit("")),
        declared=_language_index(
            language_code(null_string if declared is None else declared),
            model.languages,
        ),
    )
    votes = materialize(_aggregate_votes(features.drop(ROW), broadcast_model))
    votes_by_declared = np.zeros((len(labels), len(labels)))
    for declared_index, candidate, total in (
        votes.groupBy("declared", "candidate").sum("votes").collect()
    ):
        votes_by_declared[declared_index, candidate] = total
    corpus_votes = votes_by_declared.sum(axis=0)
    votes_by_declared[-1] = 0

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, texts in iter_text_blocks(batches):
            log_likelihoods, has_letters = broadcast_model.value.log_likelihoods(texts)
            declared_indices = block["declared"].to_numpy()
            level_votes = [
                corpus_votes,
                *(
                    list_array_to_matrix(block[f"{level}_votes"])
                    for level in _HOST_LEVELS
                ),
            ]
            declared_mask = declared_indices[:, None] == np.arange(len(labels))
            posterior = fusion.posterior(
                log_likelihoods,
                level_votes,
                declared_mask,
                votes_by_declared[declared_indices],
            )
            language = pa.array(labels).take(
                np.where(has_letters, posterior.argmax(axis=1), len(labels) - 1)
            )
            confidence = posterior.max(axis=1) * has_letters
            yield pa.record_batch(
                [block[ROW], block["text"], language, confidence],
                [ROW, *_PREDICTION_FIELDS],
            )

    zero_votes = F.array_repeat(F.lit(0.0), len(labels))
    predictions = (
        lookup(features, _votes_by_host(votes), ["host"], "left")
        .withColumns(
            {
                f"{level}_votes": F.coalesce(f"{level}_votes", zero_votes)
                for level in _HOST_LEVELS
            }
        )
        .transform(
            map_batches,
            predict,
            StructType(
                [
                    features.schema[ROW],
                    *starmap(StructField, _PREDICTION_FIELDS.items()),
                ]
            ),
        )
        .withColumn(
            "kept",
            (F.col("language") != UNDETERMINED)
            & (F.col("confidence") >= fusion.min_confidence),
        )
    )
    return unwrap(predictions, *_PREDICTION_FIELDS, "kept")


def language_code(tag: Column) -> Column:
    """Extract the lowercase language code from a tag such as ``pt-BR``; null if missing or undetermined."""
    code = F.regexp_extract(F.lower(tag.cast("string")), r"^\s*([a-z]+)", 1)
    return F.when(~code.isin("", UNDETERMINED), code)


def _language_index(code: Column, languages: Sequence[str]) -> Column:
    """Return the zero-based index of ``code`` in ``languages``, or -1 if absent."""
    position = F.array_position(F.lit(list(languages)).cast("array<string>"), code)
    return F.coalesce(position, F.lit(0)) - 1


def _aggregate_votes(features: DataFrame, model: Broadcast[TextModel]) -> DataFrame:
    """Sum the text-only posteriors of each ``candidate`` language by host and declared language."""

    def compute_votes(texts: Texts) -> Columns:
        log_likelihoods, has_letters = model.value.log_likelihoods(texts)
        return [matrix_to_list_array(softmax(log_likelihoods) * has_letters[:, None])]

    return (
        annotate(features, "vote array<double>", compute_votes)
        .select("host", "declared", F.posexplode("vote").alias("candidate", "votes"))
        .groupBy("host", "declared", "candidate")
        .agg(F.sum("votes").alias("votes"))
    )


def _votes_by_host(votes: DataFrame) -> DataFrame:
    """Return one row per host with suffix-, site- and host-level vote arrays, indexed by candidate.

    The suffix is the hostname's last label and the site is its last two. A name without a dot has neither.
    """
    votes = votes.where(F.col("host") != "").withColumns(
        {
            "suffix": F.regexp_extract("host", r"\.([^.]+)$", 1),
            "site": F.regexp_extract("host", r"[^.]+\.[^.]+$", 0),
        }
    )

    def aggregate_level(level: str, *parent_levels: str) -> DataFrame:
        totals = (
            votes.where(F.col(level) != "")
            .groupBy(level, *parent_levels, "candidate")
            .agg(F.sum("votes").alias("votes"))
        )
        sorted_votes = F.sort_array(F.collect_list(F.struct("candidate", "votes")))[
            "votes"
        ]
        return materialize(
            totals.groupBy(level, *parent_levels).agg(
                sorted_votes.alias(f"{level}_votes")
            )
        )

    hosts = aggregate_level("host", "site", "suffix")
    for level in ("site", "suffix"):
        hosts = lookup(hosts, aggregate_level(level), [level], "left").drop(level)
    return materialize(hosts)


def _trigram_buckets(padded: Texts) -> np.ndarray:
    """Return the hash bucket of the trigram centred on each byte, or bucket 0 for non-letter bytes."""
    letters = _LETTERS.take(padded.data)
    trigrams = letters << 8
    trigrams[1:] |= letters[:-1] << 16
    trigrams[:-1] |= letters[1:]
    buckets = trigrams * np.uint32(0x9E3779B1) >> (32 - _BUCKET_BITS)
    return (np.maximum(buckets, 1) * (letters > 0)).astype(np.intp)
