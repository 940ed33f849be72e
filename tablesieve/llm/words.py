"""Vectorised word splitting and hashing for batches of texts, without a Python object per word."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

from tablesieve.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    concat_ranges,
    to_offsets,
)

# Translation tables that map word bytes to 1: any non-whitespace byte, or only letters, digits and non-ASCII.
NON_SPACE = bytes(not bytes([byte]).isspace() for byte in range(256))
ALPHANUMERIC = bytes(bytes([byte]).isalnum() or byte > 0x7F for byte in range(256))

# The constants of the SplitMix64 generator.
_GOLDEN, _FIRST_MIX, _SECOND_MIX = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)

_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection on uint64 in which every input bit affects every output bit."""
    values = values ^ (values >> 30)
    values *= _FIRST_MIX
    values ^= values >> 27
    values *= _SECOND_MIX
    values ^= values >> 31
    return values


def hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the hash of every sliding window of ``width`` values, indexed by start position."""
    n_windows = max(len(hashes) - width + 1, 0)
    combined = hashes[:n_windows].copy()
    for offset in range(1, width):
        combined *= _GOLDEN
        combined += hashes[offset : offset + n_windows]
    return mix_hash64(combined)


def hash_windows_at(hashes: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    """Compute ``hash_windows`` for the given start positions only."""
    combined = np.zeros(len(starts), np.uint64)
    for offset in range(width):
        combined *= _GOLDEN
        combined += hashes[starts + offset]
    return mix_hash64(combined)


@dataclass(frozen=True)
class Words:
    """The ASCII-lowercased words of a batch of texts. Text ``i`` starts at word index ``offsets[i]``.

    ``edges`` holds the start and end byte offsets of each word in ``content``, where one space precedes each text.
    """

    content: bytes
    edges: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, word_byte_table: bytes = NON_SPACE) -> "Words":
        """Split each full text into words. Null texts produce no words."""
        flat_bytes, bounds = flatten_bytes(texts)
        text_slices = [
            flat_bytes[start:stop]
            for start, stop in zip(
                bounds[:-1].tolist(), bounds[1:].tolist(), strict=True
            )
        ]
        content = b" ".join([b"", *text_slices, b" " * 8]).lower()
        in_word = np.frombuffer(content.translate(word_byte_table), np.bool_)
        word_bounds = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        return cls(
            content,
            word_bounds,
            np.searchsorted(word_bounds[::2], bounds + np.arange(len(bounds))),
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each full word, computed in eight-byte chunks."""
        starts = self.edges[::2]
        lengths = self.edges[1::2] - self.edges[::2]
        uint64_view = np.ndarray(len(self.content) - 7, "<u8", self.content, strides=1)

        def hash_chunks(
            positions: np.ndarray, remaining_bytes: np.ndarray
        ) -> np.ndarray:
            chunks = (
                uint64_view[positions] & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
            )
            return mix_hash64(chunks + remaining_bytes.view(np.uint64) * _GOLDEN)

        hashes = hash_chunks(starts, lengths)
        long_indices = np.flatnonzero(lengths > 8)
        n_tail_chunks = (lengths[long_indices] - 1) // 8
        chunk_offsets = 8 * concat_ranges(1, n_tail_chunks)
        tail_hashes = hash_chunks(
            np.repeat(starts[long_indices], n_tail_chunks) + chunk_offsets,
            np.repeat(lengths[long_indices], n_tail_chunks) - chunk_offsets,
        )
        hashes[long_indices] += np.add.reduceat(
            tail_hashes, to_offsets(n_tail_chunks)[:-1]
        )
        return hashes

    def spelled(self, indices: np.ndarray) -> pa.Array:
        """Return the bytes of the words at the given indices."""
        words_and_separators = to_binary_array(
            np.frombuffer(self.content, np.uint8),
            np.append(self.edges, len(self.content)),
        )
        return words_and_separators.take(2 * indices)

    def ngrams(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of all n-grams of ``width`` words within each text, and the per-text offsets."""
        ngram_counts = np.maximum(self.counts - width + 1, 0)
        return hash_windows(self.hashes, width)[
            concat_ranges(self.offsets[:-1], ngram_counts)
        ], to_offsets(ngram_counts)

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Like ``ngrams``, but a text with 1 to ``width - 1`` words produces a single shingle."""
        hashes, offsets = self.ngrams(width)
        counts = self.counts
        is_short = (counts > 0) & (counts < width)
        short_indices = np.flatnonzero(is_short)
        short_hashes = np.zeros(len(short_indices), np.uint64)
        for count in np.unique(counts[short_indices]):
            mask = counts[short_indices] == count
            short_hashes[mask] = hash_windows_at(
                self.hashes, self.offsets[short_indices[mask]], count
            )
        return np.insert(
            hashes, offsets[short_indices], short_hashes
        ), offsets + to_offsets(is_short)
