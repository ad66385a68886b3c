"""Byte-level byte-pair encoding (BPE) and decoding, implemented as tree reductions.

Encodings form a monoid: the encodings of two adjacent strings determine that of their concatenation. A token
sequence is the encoding of its bytes if and only if every adjacent pair, encoded in isolation, yields
the same two tokens (van Antwerpen and Neubeck, 2024). So when a re-encoded window around the boundary
keeps its first and last tokens, every pair outside it is unchanged and no further re-encoding is needed.
"""

from __future__ import annotations

import base64
import hashlib
import sys
from collections.abc import Mapping
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from assaylake.llm.arrays import to_list_array, enumerate_segments, lengths_to_offsets
from assaylake.llm.frames import Columns, annotate
from assaylake.llm.texts import Texts
from assaylake.llm.tokenization import ENCODING_BLOCK_BYTES, WorkerLocal, WordCache

# Pre-tokenization pattern used by the byte-level 50k vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

Tokens = tuple[bytes, ...]

_CACHE_SIZE = 1 << 17
_MAX_CACHE_KEY_BYTES = 32
_DECODING_FAN_IN = 256
_DECODING_ROWS = 256


class Codec:
    """BPE encoder and decoder backed by a merge-rank table, where a token's rank is also its id."""

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        self._ranks = ranks
        self._split = regex.compile(SPLIT_PATTERN).findall
        self._words = WordCache(self._encode_word)
        self._short_half = lru_cache(_CACHE_SIZE)(self.reduce)
        self._seam = lru_cache(_CACHE_SIZE)(self.merge)
        tokens_by_id = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            map(tokens_by_id.get, range(max(tokens_by_id) + 1)), pa.binary()
        )

    def encode(self, texts: Texts) -> pa.ListArray:
        return to_list_array(*self._words.encode(texts))

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to bytes, using a tree reduction that concatenates adjacent nodes."""
        nodes = self._tokens.take(ids.flatten())
        counts = ids.value_lengths().fill_null(0).to_numpy()
        while (counts != 1).any():
            n_parents = np.maximum(-(-counts // _DECODING_FAN_IN), 1)
            row_idx, parent_idx = enumerate_segments(n_parents)
            child_offsets = np.append(
                lengths_to_offsets(counts)[row_idx] + parent_idx * _DECODING_FAN_IN,
                len(nodes),
            )
            nodes = pc.binary_join(to_list_array(nodes, child_offsets), b"")
            counts = n_parents
        return nodes

    def reduce(self, piece: bytes) -> Tokens:
        """Recursively encode both halves of a piece and join the results."""
        if len(piece) <= 2:
            return self._seam(piece)
        encode_half = (
            self._short_half if len(piece) <= _MAX_CACHE_KEY_BYTES else self.reduce
        )
        middle = len(piece) // 2
        return self.join(encode_half(piece[:middle]), encode_half(piece[middle:]))

    def join(self, left: Tokens, right: Tokens) -> Tokens:
        """Join two encodings by re-encoding a boundary window, doubling each side until its edge token is stable."""
        if not left or not right:
            return left + right
        n_left = n_right = 1
        while True:
            window = b"".join(left[-n_left:] + right[:n_right])
            tokens = (
                self._seam(window)
                if len(window) <= _MAX_CACHE_KEY_BYTES
                else self.merge(window)
            )
            if n_left < len(left) and tokens[0] != left[-n_left]:
                n_left *= 2
            elif n_right < len(right) and tokens[-1] != right[n_right - 1]:
                n_right *= 2
            else:
                return left[:-n_left] + tokens + right[n_right:]

    def merge(self, window: bytes) -> Tokens:
        """Apply BPE merges to a window's bytes, lowest-ranked pair first and leftmost on a tie."""
        get_rank = self._ranks.get
        missing_rank = sys.maxsize
        tokens = [window[i : i + 1] for i in range(len(window))]
        pair_ranks = [
            get_rank(window[i : i + 2], missing_rank) for i in range(len(window) - 1)
        ]
        while pair_ranks and (min_rank := min(pair_ranks)) != missing_rank:
            i = pair_ranks.index(min_rank)
            tokens[i] += tokens.pop(i + 1)
            del pair_ranks[i]
            if i:
                pair_ranks[i - 1] = get_rank(tokens[i - 1] + tokens[i], missing_rank)
            if i < len(pair_ranks):
                pair_ranks[i] = get_rank(tokens[i] + tokens[i + 1], missing_rank)
        return tuple(tokens)

    def _encode_word(self, word: bytes) -> list[int]:
        ranks, ids = self._ranks, []
        for piece in map(str.encode, self._split(word.decode())):
            ids += (
                [ranks[piece]]
                if piece in ranks
                else map(ranks.__getitem__, self.reduce(piece))
            )
        return ids


def load_codec(spark: SparkSession, path: str) -> WorkerLocal[Codec]:
    """Load a codec from a vocabulary file with one base64-encoded token and its rank per line."""
    return WorkerLocal(spark, Codec, read_ranks(path))


def read_ranks(path: str) -> dict[bytes, int]:
    lines = map(bytes.split, filter(None, Path(path).read_bytes().splitlines()))
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(
            f"{path} is not a byte-level vocabulary: some single bytes have no rank"
        )
    return ranks


def encode(docs: DataFrame, codec: WorkerLocal[Codec]) -> DataFrame:
    """Tokenize ``text`` into an ``ids`` column, encoding each split-pattern match separately.

    There are no special tokens. Null or empty text produces an empty list.
    """
    return annotate(
        docs,
        "ids array<int>",
        lambda texts: [codec.get().encode(texts)],
        ENCODING_BLOCK_BYTES,
    )


def decode_tokens(ids: Column | str, codec: WorkerLocal[Codec]) -> Column:
    """Decode a column of token ids to bytes. Null is treated as an empty list; an out-of-range id fails the job."""

    def decode(id_lists: pa.Array) -> pa.Array:
        starts = range(0, len(id_lists), _DECODING_ROWS)
        return pa.concat_arrays(
            [
                codec.get().decode(id_lists.slice(start, _DECODING_ROWS))
                for start in starts
            ]
        )

    return F.arrow_udf(decode, "binary")(ids)


def round_trip_digests(docs: DataFrame, codec: WorkerLocal[Codec]) -> DataFrame:
    """Encode and decode each text, adding digests for comparing encoder implementations.

    Adds ``n_tokens``, ``ids_sha256`` (over the space-separated decimal ids) and ``decoded_sha256``.
    """

    def compute_digests(texts: Texts) -> Columns:
        ids = codec.get().encode(texts)
        id_strings = pa.array(np.arange(ids.values.to_numpy().max(initial=0) + 1)).cast(
            pa.string()
        )
        serialized_ids = pc.binary_join(
            to_list_array(id_strings.take(ids.values), ids.offsets), " "
        )
        return [
            np.diff(ids.offsets),
            _sha256(serialized_ids),
            _sha256(codec.get().decode(ids)),
        ]

    return annotate(
        docs,
        "n_tokens long, ids_sha256 string, decoded_sha256 string",
        compute_digests,
        ENCODING_BLOCK_BYTES,
    )


def _sha256(values: pa.Array) -> list[str]:
    return [hashlib.sha256(value.as_buffer()).hexdigest() for value in values]
