"""A batch of texts stored in a single byte array."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from cohortspark.llm.kernels.arrays import (
    hash_pairs,
    mix64,
    counts_to_offsets,
    ragged_indices,
)


class WordSpans(NamedTuple):
    """The byte span of every word, with per-text offsets into the span arrays."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


class Texts(NamedTuple):
    """Concatenated texts, where text ``n`` is ``data[offsets[n]:offsets[n + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, array: pa.Array) -> "Texts":
        array = array.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = array.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(array) + 1, 8 * array.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def arrow(self) -> pa.LargeBinaryArray:
        buffers = [
            None,
            pa.py_buffer(self.offsets.astype(np.int64)),
            pa.py_buffer(self.data),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self.offsets) - 1, buffers)

    def words(self) -> WordSpans:
        """Split each text into words on ASCII whitespace (space, and tab through carriage return)."""
        is_word_byte = (self.data != 0x20) & (self.data - 0x09 > 0x0D - 0x09)
        is_start = is_word_byte.copy()
        is_end = is_word_byte.copy()
        is_start[1:] &= ~is_word_byte[:-1]
        is_end[:-1] &= ~is_word_byte[1:]
        text_bounds = self.offsets[
            (self.offsets > 0) & (self.offsets < len(is_word_byte))
        ]
        is_start[text_bounds], is_end[text_bounds - 1] = (
            is_word_byte[text_bounds],
            is_word_byte[text_bounds - 1],
        )
        starts = np.flatnonzero(is_start)
        return WordSpans(
            starts, np.flatnonzero(is_end) + 1, starts.searchsorted(self.offsets)
        )

    def numbers(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Dictionary-encode sorted, disjoint spans. Two spans share an id if and only if their bytes are equal."""
        with_gaps = Texts(
            self.data, np.append(np.column_stack([starts, ends]), len(self.data))
        ).arrow()
        return (
            with_gaps.take(np.arange(0, 2 * len(starts), 2))
            .dictionary_encode()
            .indices.to_numpy()
        )

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return a 64-bit hash of each non-empty span. Hashes are stable across batches."""
        uint64_view = eight_byte_view(self.data)

        def read_block(start: np.ndarray, end: np.ndarray) -> np.ndarray:
            return uint64_view[start] << (8 * np.maximum(8 - (end - start), 0)).view(
                np.uint64
            )

        lengths = ends - starts
        hashes = hash_pairs(mix64(read_block(starts, ends)), lengths.view(np.uint64))
        long_spans = np.flatnonzero(lengths > 8)
        parents, block_indices = ragged_indices((lengths[long_spans] - 1) // 8)
        span_ids = long_spans[parents]
        tail_hashes = mix64(
            read_block(starts[span_ids] + 8 * (block_indices + 1), ends[span_ids])
        )
        np.add.at(hashes, span_ids, mix64(tail_hashes + block_indices.view(np.uint64)))
        return hashes

    def without(
        self, rows: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> "Texts":
        """Return the texts with the given sorted, disjoint spans removed. ``rows`` holds each span's text index."""
        segment_lengths = np.diff(
            np.column_stack([starts, ends]).ravel(), prepend=0, append=len(self.data)
        )
        keep_mask = np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
        lengths = np.diff(self.offsets)
        np.subtract.at(lengths, rows, ends - starts)
        return Texts(self.data[keep_mask], counts_to_offsets(lengths))


def eight_byte_view(data: np.ndarray) -> np.ndarray:
    """Return the eight bytes starting at each position as a little-endian uint64, zero-padded past the end."""
    return np.ndarray(
        len(data) + 1,
        "<u8",
        np.concatenate([data, np.zeros(8, np.uint8)]),
        strides=(1,),
    )
