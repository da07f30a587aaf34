"""Smith-Waterman local alignment of word sequences."""

from typing import NamedTuple

import numpy as np

# Per-word match score, mismatch penalty and gap (insertion or deletion) penalty.
MATCH, MISMATCH, GAP = 2, 1, 1


class Alignment(NamedTuple):
    """An alignment's score and its word span [`start`, `end`) in the passage."""

    score: int
    start: int
    end: int


def align(
    query: np.ndarray, passage: np.ndarray, min_score: int = 1
) -> Alignment | None:
    """Return the best local alignment of `query` with `passage`, or None if below `min_score`."""
    score, query_end, end = _find_best_cell(query, passage)
    if score < min_score:
        return None
    _, _, length = _find_best_cell(query[:query_end][::-1], passage[:end][::-1])
    return Alignment(score, end - length, end)


def _find_best_cell(query: np.ndarray, passage: np.ndarray) -> tuple[int, int, int]:
    """Return the alignment matrix's maximum score and the row and column where it first occurs.

    Only one row is kept in memory. Gaps within a row are vectorized as a cumulative maximum over
    scores offset by the linear gap penalty.
    """
    gap_offsets = GAP * np.arange(len(passage))
    row = np.zeros(len(passage) + 1, np.int64)
    best = (0, 0, 0)
    for row_idx, word in enumerate(query, start=1):
        diagonal = row[:-1] + np.where(passage == word, MATCH, -MISMATCH)
        scores = np.maximum(np.maximum(diagonal, row[1:] - GAP), 0)
        row[1:] = np.maximum.accumulate(scores + gap_offsets) - gap_offsets
        col_idx = int(row.argmax())
        if row[col_idx] > best[0]:
            best = (int(row[col_idx]), row_idx, col_idx)
    return best
