"""A fastText-style text classifier using averaged subword embeddings (Joulin et al., 2017).

Words, word bigrams and character n-grams are hashed into a shared embedding table. A document is
represented by the mean of its embeddings, which a softmax layer maps to label probabilities. Both
layers are trained by stochastic gradient descent on a bounded sample; scoring runs over all documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assaylake.llm.arrays import ngram_hashes, segment_sums, softmax
from assaylake.llm.frames import annotate, collect_training_sample, text_or_empty
from assaylake.llm.texts import Texts

_CHARACTER_NGRAMS = (3, 4)
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)

# Two embedding rows are reserved. The first is a zero vector for positions where no n-gram starts. The
# second is shared by all bigrams of identical words, so repetition is detected even for unseen words.
_NOTHING, _SAME_WORD_TWICE = 0, 1


@dataclass(frozen=True)
class TrainingConfig:
    """Model hyperparameters and size limits for the training sample."""

    max_documents: int = 3000
    max_bytes: int = 16 << 20
    steps: int = 9000
    learning_rate: float = 2.0
    bucket_bits: int = 18
    dimension: int = 8
    seed: int = 0


@dataclass(frozen=True)
class Classifier:
    embeddings: np.ndarray
    output: np.ndarray

    def log_odds_by_bucket(self) -> np.ndarray:
        """Return each bucket's log-odds of label 1. The output layer is linear, so it can precede averaging."""
        return self.embeddings @ (self.output[:, 1] - self.output[:, 0])


def train_classifier(
    docs: DataFrame, label: Column, config: TrainingConfig = TrainingConfig()
) -> Classifier:
    """Train a classifier to predict a 0/1 ``label`` from ``text``, on a sample limited by ``config``.

    Rows with a null or any other label are ignored, and duplicate rows count once. If no rows are
    labelled, the classifier scores every text 0.5.
    """
    labelled = docs.where(label.isin(0, 1)).select(
        text_or_empty().alias("text"), label.cast("int").alias("label")
    )
    sample = collect_training_sample(
        labelled, config.max_documents, config.max_bytes, config.seed
    )
    return fit_classifier(Texts.of(sample["text"]), sample["label"].to_numpy(), config)


def score_quality(
    docs: DataFrame, classifier: Classifier, threshold: float = 0.7
) -> DataFrame:
    """Add ``score``, the probability of label 1, and ``predicted``: 1 if ``score >= threshold``, else 0.

    Null, empty or blank ``text`` maps to the zero vector and scores 0.5. Duplicate rows get the same score.
    """
    log_odds = docs.sparkSession.sparkContext.broadcast(classifier.log_odds_by_bucket())
    scored = annotate(
        docs, "score double", lambda texts: [predict_scores(texts, log_odds.value)]
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def predict_scores(texts: Texts, log_odds_by_bucket: np.ndarray) -> np.ndarray:
    log_odds_sum = np.zeros(len(texts))
    n_features = np.zeros(len(texts))
    for buckets, offsets in _hash_features(
        texts, len(log_odds_by_bucket).bit_length() - 1
    ):
        log_odds_sum += segment_sums(
            log_odds_by_bucket.take(buckets), offsets, np.float64
        )
        n_features += segment_sums(
            (buckets != _NOTHING).view(np.uint8), offsets, np.uint32
        )
    return softmax(
        np.stack(
            [np.zeros(len(texts)), log_odds_sum / np.maximum(n_features, 1)], axis=1
        )
    )[:, 1]


def fit_classifier(
    texts: Texts, labels: np.ndarray, config: TrainingConfig
) -> Classifier:
    """Fit by SGD with one document per step, shuffled epochs and linear learning rate decay to zero."""
    rng = np.random.default_rng(config.seed)
    shape = (1 << config.bucket_bits, config.dimension)
    embeddings = np.zeros(shape, np.float32)
    output = rng.normal(size=(config.dimension, 2)).astype(np.float32)
    bags = [
        bag
        for _, block in texts.blocks()
        for bag in _iter_feature_bags(block, config.bucket_bits)
    ]
    epochs = [
        rng.permutation(len(bags)) for _ in range(0, config.steps, max(len(bags), 1))
    ]
    for step, text_idx in enumerate(np.concatenate(epochs)[: config.steps]):
        buckets, weights = bags[text_idx]
        vectors = embeddings.take(buckets, axis=0)
        mean = weights @ vectors
        error = -softmax(mean @ output)
        error[labels[text_idx]] += 1
        error *= config.learning_rate * (1 - step / config.steps)
        # Averaging shrinks the update as the feature count grows; normalize to compensate for document length.
        embeddings[buckets] = vectors + np.outer(
            weights / max(weights @ weights, 1e-9) ** 0.5, output @ error
        )
        output += np.outer(mean, error) / (1 + mean @ mean) / config.dimension
    return Classifier(embeddings, output)


def _iter_feature_bags(
    texts: Texts, bucket_bits: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each text's distinct feature buckets and their relative frequencies."""
    features = list(_hash_features(texts, bucket_bits))
    for i in range(len(texts)):
        text_buckets = np.concatenate(
            [buckets[offsets[i] : offsets[i + 1]] for buckets, offsets in features]
        )
        buckets, counts = np.unique(
            text_buckets[text_buckets != _NOTHING], return_counts=True
        )
        yield buckets, (counts / max(counts.sum(), 1)).astype(np.float32)


def _hash_features(
    texts: Texts, bucket_bits: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each feature type, yield the bucket indices of all texts and each text's start offset."""

    def to_buckets(hashes: np.ndarray) -> np.ndarray:
        return np.maximum(
            hashes.astype(np.uint32, copy=False) >> (32 - bucket_bits),
            _SAME_WORD_TWICE + 1,
        )

    text_range = np.arange(len(texts) + 1)
    words, text_idx = texts.words()
    yield to_buckets(words), np.searchsorted(text_idx, text_range)
    bigrams, starts = ngram_hashes(words, text_idx, 2)
    is_repeat = words[starts] == words[starts + 1]
    yield np.where(is_repeat, _SAME_WORD_TWICE, to_buckets(bigrams)), np.searchsorted(
        text_idx[starts], text_range
    )

    characters, offsets = texts.between_blanks().code_points()
    characters = np.maximum(
        np.append(characters, np.zeros(max(_CHARACTER_NGRAMS), np.uint32)), ord(" ")
    )
    n_chars = offsets[-1]
    in_word = characters != ord(" ")
    hashes = (
        characters[:n_chars] * _HASH_MULTIPLIER + characters[1 : n_chars + 1]
    ) * _HASH_MULTIPLIER
    within_word = np.ones(n_chars, bool)
    for n in range(3, max(_CHARACTER_NGRAMS) + 1):
        hashes = (hashes + characters[n - 1 : n_chars + n - 1]) * _HASH_MULTIPLIER
        within_word &= in_word[n - 2 : n_chars + n - 2]
        if n in _CHARACTER_NGRAMS:
            yield to_buckets(hashes) * within_word, offsets
