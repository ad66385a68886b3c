"""Tokenize texts, caching each word's token ids for reuse across texts."""

from __future__ import annotations

import json
import os
import re
import zlib
from collections.abc import Callable
from itertools import pairwise
from pathlib import Path
from typing import Generic, TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from assaylake.llm.arrays import to_list_array, lengths_to_offsets, concat_ranges
from assaylake.llm.texts import Texts

T = TypeVar("T")

# Larger than the default block size, since larger blocks have more repeated words to deduplicate.
ENCODING_BLOCK_BYTES = 1 << 20

_ID_LIST_TYPE = pa.list_(pa.int32())
_LATIN_WORD = re.compile(rb" ?(?:[A-Za-z]|\xc3[^\x97\xb7])+")

# Byte-level vocabularies map visible Latin-1 bytes to themselves and the rest to code points from 256 up.
_INVISIBLE_BYTES = [*range(33), *range(127, 161), 173]
_BYTE_SYMBOLS = [
    256 + _INVISIBLE_BYTES.index(byte) if byte in _INVISIBLE_BYTES else byte
    for byte in range(256)
]


def get_vocabulary_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def compute_checksums(ids: np.ndarray, offsets: np.ndarray) -> list[int]:
    """Return the CRC-32 of each segment of ``ids``, serialized as little-endian unsigned 32-bit integers."""
    unsigned = ids.astype("<u4")
    return [
        zlib.crc32(unsigned[start:end]) for start, end in pairwise(offsets.tolist())
    ]


def find_word_offsets(texts: Texts) -> np.ndarray:
    """Return word boundary offsets at which the byte-level pre-tokenizer regex is guaranteed to split.

    No regex match extends from a visible character into whitespace, from a letter into punctuation,
    or from a single newline into a letter, and no match depends on context across such a boundary.
    Each word can therefore be encoded independently.
    """
    data = texts.data
    is_letter = (data | 32) - np.uint8(97) < 26
    ends_letter = is_letter.copy()
    ends_letter[1:] |= (data[:-1] == 0xC3) & (data[1:] | 32 != 0xB7)
    ends_visible = (data > 32) & (data < 127)
    ends_visible[1:] |= ((data >= 0xC3) & (data <= 0xDF))[:-1]
    ends_visible[2:] |= ((data == 0xE0) | ((data >= 0xE4) & (data <= 0xEF)))[:-2]
    is_punctuation = (data >= ord("!")) & (data <= ord("/"))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (ends_visible[:-1] & texts.is_space()[1:]) | (
        ends_letter[:-1] & is_punctuation[1:]
    )
    is_boundary[2:-1] |= ends_visible[:-2] & (data[1:-1] == ord("\n")) & is_letter[2:]
    is_boundary[texts.offsets] = True
    return np.flatnonzero(is_boundary)


class WordCache:
    """Encodes texts word by word, caching token ids in a fixed-size hash table.

    One 64-bit hash selects a word's slot and a second serves as its fingerprint. A collision evicts
    the existing entry, and the whole cache is cleared when the token id buffer is full.
    """

    def __init__(
        self, encode_word: Callable[[bytes], list[int]], slot_bits: int = 21
    ) -> None:
        self._encode_word = encode_word
        self._slots = np.zeros(
            1 << slot_bits, [("check", "u8"), ("start", "i4"), ("length", "i4")]
        )
        self._ids = np.empty(4 << slot_bits, np.int32)
        self._used = 0

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of all texts, and each text's offset into them."""
        word_offsets = find_word_offsets(texts)
        words = Texts(texts.data, word_offsets).to_arrow().dictionary_encode()
        entries = self._look_up(words.dictionary)
        ids_by_word = to_list_array(
            self._ids[concat_ranges(entries["start"], entries["length"])],
            lengths_to_offsets(entries["length"]),
        )
        ids = ids_by_word.take(words.indices)
        return ids.values.to_numpy(), ids.offsets.to_numpy()[
            np.searchsorted(word_offsets, texts.offsets)
        ].astype(np.int64)

    def _look_up(self, words: pa.Array) -> np.ndarray:
        packed = Texts.of(words)
        slot_indices, fingerprints = (
            packed.hashes(packed.offsets[:-1], packed.offsets[1:], seed)
            for seed in (0, 1)
        )
        slot_indices = slot_indices.view(np.int64) & len(self._slots) - 1
        entries = self._slots.take(slot_indices)
        misses = np.flatnonzero(entries["check"] != fingerprints)
        new_ids = pa.array(
            map(self._encode_word, words.take(misses).to_numpy(zero_copy_only=False)),
            _ID_LIST_TYPE,
        )
        if self._used + len(new_ids.values) > len(self._ids):
            self._slots[:], self._used = 0, 0
            # A word has at most one token per byte, so all ids are guaranteed to fit on the retry.
            self._ids = np.empty(max(len(self._ids), len(packed.data)), np.int32)
            return self._look_up(words)
        entries["check"] = fingerprints
        entries["start"][misses] = self._used + new_ids.offsets.to_numpy()[:-1]
        entries["length"][misses] = new_ids.value_lengths()
        self._slots[slot_indices[misses]] = entries[misses]
        self._ids[self._used : self._used + len(new_ids.values)] = new_ids.values
        self._used += len(new_ids.values)
        return entries


class WorkerLocal(Generic[T]):
    """A value that is lazily initialized once per Python worker and reused across tasks."""

    def __init__(
        self, spark: SparkSession, factory: Callable[..., T], *args: object
    ) -> None:
        self._build = factory
        # Each worker deserializes a broadcast once, so the list inside it persists across tasks.
        self._shared = spark.sparkContext.broadcast((args, []))

    def get(self) -> T:
        args, cache = self._shared.value
        if not cache:
            cache.append(self._build(*args))
        return cache[0]


class LibraryEncoder:
    """An encoder backed by a Hugging Face ``tokenizers`` file, read on the driver and broadcast to executors.

    Token ids match ``Tokenizer.encode(text, add_special_tokens=False)``, without truncation or padding.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._encoder = WorkerLocal(
            spark, _load_encoder, Path(path).read_text(encoding="utf-8")
        )

    def encode(self, texts: Texts, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of all texts with ``end_id`` after each text, and each text's offset into them."""
        ids, offsets = self._encoder.get()(texts)
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))


def _load_encoder(definition: str) -> Callable[[Texts], tuple[np.ndarray, np.ndarray]]:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenize = tokenizer.model.tokenize

    def encode_word(word: bytes) -> list[int]:
        if _LATIN_WORD.fullmatch(word):
            # The word is a single pre-token, so skip pre-tokenization and apply the BPE merges directly.
            return [
                token.id
                for token in tokenize(word.decode("latin-1").translate(_BYTE_SYMBOLS))
            ]
        return tokenizer.encode(word.decode(), add_special_tokens=False).ids

    def encode_texts(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        ids = [
            np.array(tokenizer.encode(text, add_special_tokens=False).ids, np.int32)
            for text in texts.strings()
        ]
        return np.concatenate(ids), lengths_to_offsets(
            [len(sequence) for sequence in ids]
        )

    return (
        WordCache(encode_word).encode
        if _uses_byte_level_split(tokenizer)
        else encode_texts
    )


def _uses_byte_level_split(tokenizer: Tokenizer) -> bool:
    """Return whether the tokenizer applies the byte-level pre-tokenizer regex to unmodified text."""
    pre_tokenizer_config = (
        json.loads(tokenizer.pre_tokenizer.__getstate__())
        if tokenizer.pre_tokenizer
        else {}
    )
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        tokenizer.normalizer is None
        and pre_tokenizer_config.items()
        >= {"type": "ByteLevel", "use_regex": True, "add_prefix_space": False}.items()
        and not any(
            token.lstrip or token.rstrip or token.single_word for token in added_tokens
        )
        and len(find_word_offsets(Texts.of([token.content for token in added_tokens])))
        == len(added_tokens) + 1
    )
