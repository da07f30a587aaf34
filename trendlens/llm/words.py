"""Vectorized tokenization of texts into 64-bit word hashes, without a Python object per word."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from trendlens.llm.batches import sizes_to_offsets, concat_utf8, concat_ranges

_SPACE = ord(" ")
_LOWERCASE_TABLE = bytes(range(256)).lower()
# Byte translation tables that lowercase A-Z and map word delimiters to spaces.
_WHITESPACE_SPLIT_TABLE = bytes(
    _SPACE if 0x09 <= byte <= 0x0D else byte for byte in _LOWERCASE_TABLE
)
_PUNCTUATION_SPLIT_TABLE = bytes(
    byte if byte >= 0x80 or chr(byte).isalnum() else _SPACE for byte in _LOWERCASE_TABLE
)
_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)
# The increment and the two multipliers of the SplitMix64 generator.
_STEP, _FIRST, _SECOND = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)


class HashedWords(NamedTuple):
    """Flattened word hashes for a batch of texts. Text `i` has `hashes[bounds[i] : bounds[i + 1]]`."""

    hashes: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def text_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each word position."""
        return np.searchsorted(self.bounds, positions, side="right") - 1


def tokenize_on_whitespace(texts: pa.Array) -> HashedWords:
    """Split on ASCII whitespace, lowercase A-Z and hash each word. Punctuation stays attached."""
    return _tokenize_and_hash(texts, _WHITESPACE_SPLIT_TABLE)


def tokenize_alphanumeric(texts: pa.Array) -> HashedWords:
    """Lowercase, split on non-alphanumeric ASCII characters and hash each word."""
    return _tokenize_and_hash(pc.utf8_lower(texts), _PUNCTUATION_SPLIT_TABLE)


def ngram_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the hash of each n-gram of `width` words, indexed by its start position."""
    count = max(len(hashes) - width + 1, 0)
    combined = np.full(count, width, np.uint64)
    for shift in range(width):
        combined *= _STEP
        combined += hashes[shift : shift + count]
    return mix64(combined)


def mix64(values: np.ndarray, salt: np.ndarray | None = None) -> np.ndarray:
    """Apply the SplitMix64 finalizer, optionally salted, so each bit depends on all input bits."""
    mixed = values.copy() if salt is None else values + salt.astype(np.uint64) * _STEP
    mixed ^= mixed >> 30
    mixed *= _FIRST
    mixed ^= mixed >> 27
    mixed *= _SECOND
    mixed ^= mixed >> 31
    return mixed


def _tokenize_and_hash(texts: pa.Array, translation_table: bytes) -> HashedWords:
    buffer, text_bounds = concat_utf8(texts, b" ")
    buffer = buffer.translate(translation_table) + b" " * 8
    in_word = np.frombuffer(buffer, np.uint8) != _SPACE
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
    starts = boundaries[::2]
    lengths = boundaries[1::2] - boundaries[::2]

    # Words are read eight bytes at a time, and most fit in a single read.
    uint64_view = np.ndarray(len(buffer) - 7, "<u8", buffer, strides=(1,))
    hashes = mix64(
        uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)], -lengths
    )
    long_indices = np.flatnonzero(lengths > 8)
    extra_reads = (lengths[long_indices] - 1) // 8
    word_indices = np.repeat(long_indices, extra_reads)
    offsets = 8 * concat_ranges(1, extra_reads)
    tail_chunks = (
        uint64_view[starts[word_indices] + offsets]
        & _LOW_BYTE_MASKS[np.minimum(lengths[word_indices] - offsets, 8)]
    )
    hashes[long_indices] += np.add.reduceat(
        mix64(tail_chunks, offsets), sizes_to_offsets(extra_reads)[:-1]
    )
    return HashedWords(hashes, np.searchsorted(starts, text_bounds))
