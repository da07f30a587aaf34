"""Parity sketches of shingle sets, used to bound Jaccard similarity.

A sketch is an array of cells. Each shingle is XORed into the cell selected by its hash, so shingles
shared by two sets cancel out. The Hamming distance between two sketches (the number of differing
cells) is therefore a lower bound on the size of the sets' symmetric difference.
"""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa

from trendlens.llm.words import ngram_hashes, mix64, tokenize_on_whitespace


@dataclass(frozen=True)
class SimilarityRule:
    """Two texts match if their shingle sets have a Jaccard similarity >= `min_similarity`."""

    shingle_words: int = 5
    min_similarity: Fraction = Fraction(4, 5)

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.min_similarity <= 1:
            raise ValueError(
                "a shingle needs a word, and the similarity must be in (0, 1]"
            )
        object.__setattr__(self, "min_similarity", Fraction(str(self.min_similarity)))

    def max_difference(self, combined_sizes: np.ndarray | int) -> np.ndarray | int:
        """Return the maximum symmetric difference for two matching sets of this combined size."""
        numerator, denominator = self.min_similarity.as_integer_ratio()
        return combined_sizes * (denominator - numerator) // (denominator + numerator)

    def reach(self, size: int) -> int:
        """Return the maximum symmetric difference between a set of this size and any match."""
        numerator, denominator = self.min_similarity.as_integer_ratio()
        return size * (denominator - numerator) // numerator

    def bands(self, size: int) -> range:
        """Return the size bands of a set and its larger matches. Band `b` ends below `2**b`."""
        return range(size.bit_length(), (size + self.reach(size)).bit_length() + 1)

    def spare_cells(self, band: int) -> int:
        """Return the number of extra cells emitted per set so that frequent ones can be skipped."""
        min_reach = self.reach(2 ** (band - 1))
        return min(min_reach, 32 + min_reach // 4)


def build_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's sorted, distinct shingle hashes (at most one if under `width` words)."""
    words = tokenize_on_whitespace(texts)
    shingles = ngram_hashes(words.hashes, width)
    shingle_sets = []
    for start, end in zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist()):
        if end - start >= width:
            hashes = np.sort(shingles[start : end - width + 1])
            shingle_sets.append(
                np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])
            )
        else:
            shingle_sets.append(
                ngram_hashes(words.hashes[start:end], max(end - start, 1))
            )
    return shingle_sets


def sketch_cell_signatures(
    shingles: np.ndarray, band: int, rule: SimilarityRule
) -> np.ndarray:
    """Hash the parity and index of the most populated cells in a sketch with 64-bit cells.

    A matching set differs in at most `reach` cells. All sets in a band use the same cell ordering,
    so by the pigeonhole principle two matching sets share more than `spare_cells` signatures.
    """
    n_spare = rule.spare_cells(band)
    n_cells = (rule.reach(2**band - 1) + n_spare + 1) * 6 // 5
    cell_indices = ((shingles >> 32) * np.uint64(n_cells) >> 32).view(np.int64)
    counts = np.bincount(cell_indices, minlength=n_cells)
    # Shingles are sorted, so each cell is a contiguous range whose parity comes from prefix XORs.
    prefix_xor = np.zeros(len(shingles) + 1, np.uint64)
    np.bitwise_xor.accumulate(shingles, out=prefix_xor[1:])
    ends = counts.cumsum()
    signatures = (
        mix64(prefix_xor[ends] ^ prefix_xor[ends - counts], np.arange(n_cells)) >> 6
    )
    ranked = np.sort(np.minimum(counts, 63).view(np.uint64) << 58 | signatures)
    return ranked[-(rule.reach(len(shingles)) + n_spare + 1) :]


def build_bit_sketches(
    shingle_sets: list[np.ndarray], rule: SimilarityRule
) -> np.ndarray:
    """Build a sketch with one-bit cells per set, wide enough that differences rarely cancel out."""
    n_words = rule.reach(max(map(len, shingle_sets))) // 4 + 1
    sketches = np.empty((len(shingle_sets), n_words), np.uint64)
    for sketch, shingles in zip(sketches, shingle_sets):
        cell_indices = ((shingles >> 32) * np.uint64(64 * n_words) >> 32).view(np.int64)
        sketch[:] = np.packbits(
            np.bincount(cell_indices, minlength=64 * n_words) & 1
        ).view(np.uint64)
    return sketches


def hamming_distances(sketches: np.ndarray, sketch: np.ndarray) -> np.ndarray:
    """Return the bitwise Hamming distance from `sketch` to each row of `sketches`."""
    return np.bitwise_count(sketches ^ sketch).sum(axis=1, dtype=np.int64)


def symmetric_difference_size(left: np.ndarray, right: np.ndarray) -> int:
    """Count the shingles that appear in exactly one of the two sets."""
    merged = np.concatenate([left, right])
    merged.sort()
    return len(merged) - 2 * np.count_nonzero(merged[1:] == merged[:-1])
