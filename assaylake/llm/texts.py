"""Texts packed into one byte array, so each NumPy call is vectorized over thousands of documents."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from assaylake.llm.arrays import mix64, lengths_to_offsets, concat_ranges, segment_sums

# Small enough for a block's temporary arrays to fit in the CPU cache.
BLOCK_BYTES = 1 << 18

_LONG_SPAN = 256
_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


@dataclass(frozen=True)
class Texts:
    """Packed UTF-8 texts, where text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(
        cls, column: pa.Array | pa.ChunkedArray | Sequence[str | bytes | None]
    ) -> Texts:
        """Create a view of a string or binary column, treating nulls as empty texts."""
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        elif not isinstance(column, pa.Array):
            column = pa.array(column, pa.large_binary())
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets_buffer, data_buffer = column.buffers()
        offsets = np.frombuffer(
            offsets_buffer, np.int64, len(column) + 1, 8 * column.offset
        )
        return cls(
            np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def to_arrow(self) -> pa.Array:
        buffers = [
            None,
            pa.py_buffer(self.offsets.astype(np.int32)),
            pa.py_buffer(self.data),
        ]
        return pa.Array.from_buffers(pa.binary(), len(self), buffers)

    def string(self, index: int) -> str:
        return (
            self.data[self.offsets[index] : self.offsets[index + 1]].tobytes().decode()
        )

    def strings(self) -> Iterator[str]:
        return map(self.string, range(len(self)))

    def blocks(self, size: int = BLOCK_BYTES) -> Iterator[tuple[slice, Texts]]:
        """Yield ``(row slice, block)`` for consecutive blocks of about ``size`` bytes, never splitting a text."""
        start = 0
        while start < len(self):
            end = min(
                int(np.searchsorted(self.offsets, self.offsets[start] + size)),
                len(self),
            )
            offsets = self.offsets[start : end + 1]
            yield slice(start, end), Texts(
                self.data[offsets[0] : offsets[-1]], offsets - offsets[0]
            )
            start = end

    def stretches(
        self, overlap: int, size: int = 2 * BLOCK_BYTES
    ) -> Iterator[tuple[int, Texts]]:
        """Yield the start offset of each overlapping chunk of ``data``, and all texts clipped to that chunk."""
        for start in range(0, len(self.data), size):
            chunk = self.data[start : start + size + overlap]
            yield start, Texts(chunk, np.clip(self.offsets - start, 0, len(chunk)))

    def excerpts(self, starts: np.ndarray, ends: np.ndarray) -> Texts:
        """Copy possibly overlapping spans of ``data`` into separate texts."""
        return Texts(
            self.data[concat_ranges(starts, ends - starts)],
            lengths_to_offsets(ends - starts),
        )

    def owners(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each byte position. ``positions`` must be ascending."""
        return np.repeat(
            np.arange(len(self)), np.diff(np.searchsorted(positions, self.offsets))
        )

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Count the bytes selected by ``mask`` in each text."""
        return segment_sums(mask.view(np.uint8), self.offsets, np.uint32).astype(
            np.int64
        )

    def is_space(self) -> np.ndarray:
        """Return a mask of ASCII whitespace bytes: space, and tab through carriage return."""
        return (self.data == 32) | (self.data - np.uint8(9) < 5)

    def starts_character(self) -> np.ndarray:
        return self.data & 0xC0 != 0x80

    def code_points(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the Unicode code points of all texts, and each text's offset into them."""
        points = np.frombuffer(self.data.tobytes().decode().encode("utf-32-le"), "<u4")
        return points, lengths_to_offsets(self.count(self.starts_character()))

    def runs(self, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the starts and ends of maximal runs of bytes with the same nonzero label within each text."""
        is_boundary = np.ones(len(labels) + 1, bool)
        is_boundary[1:-1] = labels[1:] != labels[:-1]
        is_boundary[self.offsets] = True
        mask = labels.astype(bool, copy=False)
        return (
            np.flatnonzero(mask & is_boundary[:-1]),
            np.flatnonzero(mask & is_boundary[1:]) + 1,
        )

    def words(self) -> tuple[np.ndarray, np.ndarray]:
        """Split on ASCII whitespace and return each word's hash and text index."""
        starts, ends = self.runs(~self.is_space())
        return self.hashes(starts, ends), self.owners(starts)

    def ascii_lower(self) -> Texts:
        is_upper = self.data - np.uint8(65) < 26
        return Texts(self.data + is_upper.view(np.uint8) * np.uint8(32), self.offsets)

    def between_blanks(self) -> Texts:
        """Pad each text with a leading and a trailing space."""
        positions = np.repeat(self.offsets, 2)[1:-1]
        return Texts(
            np.insert(self.data, positions, 32),
            self.offsets + 2 * np.arange(len(self) + 1),
        )

    def hashes(self, starts: np.ndarray, ends: np.ndarray, seed: int = 0) -> np.ndarray:
        """Compute a 64-bit hash of each span, vectorized across spans eight bytes at a time."""
        lengths = ends - starts
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        u64_view = np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))
        result = mix64(lengths + (seed + 1 << 32))
        for span in np.flatnonzero(lengths > _LONG_SPAN):
            result[span] = xxhash.xxh3_64_intdigest(
                self.data[starts[span] : ends[span]], seed
            )
        spans = np.flatnonzero(lengths <= _LONG_SPAN)
        state = result[spans]
        pos = starts[spans]
        remaining = lengths[spans]
        while len(spans):
            if remaining.min() > 8:
                state = mix64(state ^ u64_view[pos])
            else:
                result[spans] = state = mix64(
                    state
                    ^ (u64_view[pos] & _LOW_BYTE_MASKS.take(remaining, mode="clip"))
                )
                active = np.flatnonzero(remaining > 8)
                spans = spans[active]
                state = state[active]
                pos = pos[active]
                remaining = remaining[active]
            pos, remaining = pos + 8, remaining - 8
        return result
