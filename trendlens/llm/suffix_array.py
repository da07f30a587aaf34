"""Suffix-array detection of substrings repeated across pages."""

import numpy as np

from trendlens.llm.batches import find_run_starts


def suffix_array(tokens: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Sort suffixes by their first `depth` tokens using prefix doubling (Manber and Myers).

    Returns the start positions in sorted order and a 1-based dense rank per position. Suffixes with
    the same first `depth` tokens share a rank. A suffix sorts before any longer one it prefixes.
    """
    keys, prefix_length = tokens, 1
    while True:
        order = np.argsort(keys)
        is_run_start = np.zeros(len(keys), np.int64)
        is_run_start[find_run_starts(keys[order])] = 1
        ranks = np.empty_like(is_run_start)
        ranks[order] = is_run_start.cumsum()
        if prefix_length >= depth or is_run_start.all():
            return order, ranks
        step = min(prefix_length, depth - prefix_length)
        keys = ranks * (len(ranks) + 1)
        keys[:-step] += ranks[step:]
        prefix_length += step


def max_shared_page_counts(
    tokens: np.ndarray,
    page_ids: np.ndarray,
    min_length: int,
    external_counts: np.ndarray | int = 0,
) -> np.ndarray:
    """For each token, return the highest page count of a covering substring of `min_length` or more.

    `page_ids` gives each token's page. Each page must end in a unique sentinel token so that repeats
    cannot cross page boundaries. Longer repeats are covered by their `min_length` windows, and a
    window's occurrences form one interval of the suffix array. `external_counts` gives, by window
    start position, the number of pages outside this input that contain the window.
    """
    order, ranks = suffix_array(tokens, min_length)
    rank_page_keys = np.sort(ranks[order] << 32 | page_ids[order])
    by_window = (
        np.bincount(rank_page_keys[find_run_starts(rank_page_keys)] >> 32).astype(
            np.int32
        )[ranks]
        + external_counts
    )
    by_token = by_window.copy()
    for shift in range(1, min(min_length, len(tokens))):
        np.maximum(by_token[shift:], by_window[:-shift], out=by_token[shift:])
    return by_token
