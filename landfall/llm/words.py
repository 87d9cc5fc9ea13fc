"""Vectorized tokenization of text batches into arrays of word offsets and 64-bit hashes."""

import numpy as np
import pyarrow as pa
import xxhash

from landfall.llm.batches import (
    to_binary_array,
    to_byte_buffer,
    sizes_to_offsets,
    concat_ranges,
)

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN = 0x9E3779B97F4A7C15
_FIRST = 0xBF58476D1CE4E5B9
_SECOND = 0x94D049BB133111EB
_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
_SHORT_WORD_BYTES = 32


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    mixed = values ^ (values >> 30)
    mixed *= _FIRST
    mixed ^= mixed >> 27
    mixed *= _SECOND
    mixed ^= mixed >> 31
    return mixed


def combine(left: np.ndarray, right: np.ndarray | int) -> np.ndarray:
    """Combine each pair of hashes into one order-sensitive hash."""
    return mix64(left * _GOLDEN + right)


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` hashes using recursive doubling."""
    if width == 1:
        return hashes
    if width % 2:
        return combine(window_hashes(hashes, width - 1)[:-1], hashes[width - 1 :])
    half_hashes = window_hashes(hashes, width // 2)
    return combine(half_hashes[: -(width // 2)], half_hashes[width // 2 :])


class Words:
    """An array of texts tokenized on ASCII whitespace.

    Words are indexed across the whole batch: text ``i`` has words ``first[i]`` up to but excluding
    ``first[i + 1]``, and word ``w`` is ``data[starts[w]:ends[w]]``.
    """

    def __init__(self, texts: pa.Array) -> None:
        data, offsets = to_byte_buffer(texts)
        self.data = np.insert(data, offsets[1:], ord(" "))
        is_space = (self.data == ord(" ")) | ((self.data >= 0x09) & (self.data <= 0x0D))
        boundaries = np.flatnonzero(np.diff(is_space, prepend=True))
        self.starts = boundaries[0::2].copy()
        self.ends = boundaries[1::2].copy()
        self._text_starts = offsets + np.arange(len(offsets))
        self.first = np.searchsorted(self.starts, self._text_starts)
        self.counts = np.diff(self.first)

    def __len__(self) -> int:
        return len(self.starts)

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def sum_by_text(self, values: np.ndarray) -> np.ndarray:
        """Sum per-word integers or flags for each text."""
        return np.diff(sizes_to_offsets(values)[self.first])

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of each ``width``-word window that fits within a single text."""
        return concat_ranges(self.first[:-1], np.maximum(self.counts - width + 1, 0))

    def hashes(self) -> np.ndarray:
        """Return a hash of each word that depends only on its bytes."""
        sizes = self.ends - self.starts
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data), "<u8", padded, strides=(1,))

        def read_chunk(indices: np.ndarray | slice, offset: int) -> np.ndarray:
            masks = _LOW_BYTE_MASKS[np.minimum(sizes[indices] - offset, 8)]
            return uint64_view[self.starts[indices] + offset] & masks

        hashes = mix64(read_chunk(slice(None), 0))
        for offset in range(8, _SHORT_WORD_BYTES, 8):
            active_indices = np.flatnonzero(sizes > offset)
            hashes[active_indices] = combine(
                hashes[active_indices], read_chunk(active_indices, offset)
            )
        for i in np.flatnonzero(sizes > _SHORT_WORD_BYTES):
            hashes[i] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[i] : self.ends[i]]
            )
        return combine(hashes, sizes.astype(np.uint64))

    def strings(self, indices: np.ndarray) -> pa.Array:
        """Return the words at ``indices`` as an Arrow string array."""
        sizes = self.ends[indices] - self.starts[indices]
        word_bytes = self.data[concat_ranges(self.starts[indices], sizes)]
        return to_binary_array(word_bytes, sizes_to_offsets(sizes)).cast(pa.string())

    def texts_without(self, drop_mask: np.ndarray) -> pa.Array:
        """Return the texts with the flagged words and their trailing whitespace removed."""
        text_ends = self._text_starts[1:] - 1
        next_starts = np.append(self.starts, len(self.data))[1:]
        drop_sizes = (
            np.minimum(next_starts, text_ends[self.owners()]) - self.starts
        ) * drop_mask
        remaining_bytes = np.delete(
            self.data,
            np.concatenate([text_ends, concat_ranges(self.starts, drop_sizes)]),
        )
        sizes = text_ends - self._text_starts[:-1] - self.sum_by_text(drop_sizes)
        return to_binary_array(remaining_bytes, sizes_to_offsets(sizes)).cast(
            pa.string()
        )
