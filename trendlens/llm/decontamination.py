"""Detect benchmark contamination in training text, including edited copies of test items.

Matching uses seed-and-extend, with rare word n-grams of the items as seeds. A passage that shares
two seeds with an item at roughly the expected distance is scored by Smith-Waterman alignment. Case
and ASCII punctuation are ignored. Seeds are spread across each item, so a verbatim excerpt long
enough to count as a match is detected regardless of how common its words are or how many items
share it. An edited copy that retains only one of its item's seeds is not detected.

The seed index is broadcast for a map-side join, so the corpus is never shuffled. A benchmark too
large for one broadcast is joined in blocks.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from trendlens.llm.alignment import GAP, MATCH, MISMATCH, align
from trendlens.llm.batches import (
    block_slices,
    sizes_to_offsets,
    find,
    sizes_to_segment_ids,
    concat_ranges,
    build_record_batch,
    find_run_starts,
    find_runs,
    to_spark_schema,
    split_text_batches,
    sanitize_text,
    text_slices,
)
from trendlens.llm.words import HashedWords, ngram_hashes, tokenize_alphanumeric, mix64

BENCHMARK_BLOCK_BYTES = 8 * 2**20

# Word frequencies use a fixed-size table, indexed by this many leading bits of the word hash.
_FREQUENCY_BITS = 18
# Smoothing term added to the total word count, so that no word in a tiny corpus looks common.
_PRIOR_WORDS = 100_000
# Always keep this many of an item's rarest n-grams as seeds, however common they are.
_MIN_SEEDS = 4
_HITS_NEEDED = 2
# Seed hits and the words of candidate items are processed in chunks of about this size.
_STEP_SIZE = 2**19

_FREQUENCIES = pa.schema({"slot": pa.int32(), "count": pa.int64()})
_MATCH = pa.schema(
    {
        "item_id": pa.int64(),
        "score": pa.int64(),
        "similarity": pa.float64(),
        "start_word": pa.int64(),
        "end_word": pa.int64(),
    }
)


@dataclass(frozen=True)
class MatchRule:
    """Thresholds for selecting seeds and accepting matches.

    A seed is an n-gram of `seed_words` words. It is rare if its probability of occurring by chance
    at a given corpus position is below `max_seed_chance`.

    A passage matches if it reaches `min_similarity` of the item's maximum score, or the score of
    `sure_words` matching words. In either case it must reach the score of `min_words` matching
    words, or of the entire item if that is shorter. An item shorter than a seed never matches.
    """

    seed_words: int = 3
    max_seed_chance: float = 1e-6
    min_similarity: float = 0.5
    min_words: int = 8
    sure_words: int = 13

    def min_score(self, item_words: int) -> int:
        """Return the minimum alignment score needed to match an item of this length."""
        required_words = max(
            self.min_words, min(self.min_similarity * item_words, self.sure_words)
        )
        return math.ceil(MATCH * min(required_words, item_words))


def find_contamination(
    documents: DataFrame, benchmark: DataFrame, rule: MatchRule = MatchRule()
) -> DataFrame:
    """Return one row per matching document (doc_id, text) and benchmark item (item_id, text).

    Each row has `doc_id`, `item_id`, the best alignment's `score`, its `similarity` (1 for a full
    verbatim copy) and its span in the document, from `start_word` up to `end_word`. Null and empty
    texts never match, null ids are preserved, duplicate items count once, and duplicate documents
    are each reported. The result is empty if either input is empty.
    """
    match_dfs = [
        documents.select("doc_id", F.explode_outer(matches).alias("match"))
        for matches in _build_matchers(documents, benchmark, rule)
    ]
    matches_df = reduce(DataFrame.union, match_dfs).filter(F.col("match").isNotNull())
    return matches_df.select("doc_id", "match.*")


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, rule: MatchRule = MatchRule()
) -> DataFrame:
    """Drop the documents that `find_contamination` would flag and return the rest unchanged."""
    matchers = _build_matchers(documents, benchmark, rule, first_only=True)
    is_clean = [F.size(matches) == 0 for matches in matchers]
    return reduce(DataFrame.where, is_clean, documents)


def _build_matchers(
    documents: DataFrame,
    benchmark: DataFrame,
    rule: MatchRule,
    first_only: bool = False,
) -> Iterator[Column]:
    """Yield one array column per benchmark block, holding each document's matches in that block."""
    frequencies = _compute_word_frequencies(documents)
    items_df = benchmark.select(
        F.col("item_id").cast("long"), sanitize_text("text").alias("text")
    )
    total_bytes = items_df.agg(F.sum(F.octet_length("text") + 8)).first()[0] or 1
    n_blocks = math.ceil(total_bytes / BENCHMARK_BLOCK_BYTES)
    for block_id in range(n_blocks):
        block_df = items_df.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == block_id
        )
        index = _build_seed_index(block_df.distinct().toArrow(), frequencies, rule)
        yield _build_matcher(documents, index, rule, first_only)


def _compute_word_frequencies(documents: DataFrame) -> np.ndarray:
    """Return the smoothed relative frequency of corpus words in each hash slot."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(2**_FREQUENCY_BITS, np.int64)
        for block in split_text_batches(batches):
            slots = _leading_bits(
                tokenize_alphanumeric(block["text"]).hashes, _FREQUENCY_BITS
            )
            counts += np.bincount(slots, minlength=len(counts))
        slots = np.flatnonzero(counts)
        yield build_record_batch(_FREQUENCIES, slot=slots, count=counts[slots])

    totals = (
        documents.select(sanitize_text("text").alias("text"))
        .mapInArrow(count_words, to_spark_schema(_FREQUENCIES))
        .groupBy("slot")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )
    counts = np.ones(2**_FREQUENCY_BITS)
    counts[totals["slot"].to_numpy()] = totals["count"].to_numpy()
    return counts / (totals["count"].to_numpy().sum() + _PRIOR_WORDS)


@dataclass(frozen=True)
class _SeedIndex:
    """Inverted index from distinct seeds, sorted by hash, to deduplicated item texts and their ids.

    Seeds that occur in the same items at the same relative offsets form a group (`seed_stretches`)
    and share one posting list. The `holder_*` arrays store the postings, sorted by item. A seed's
    position in an item is its offset plus the posting's shift.
    """

    item_ids: list[list[int | None]]
    item_words: np.ndarray
    item_bounds: np.ndarray
    seeds: np.ndarray
    seed_stretches: np.ndarray
    seed_offsets: np.ndarray
    holder_items: np.ndarray
    holder_stretches: np.ndarray
    holder_shifts: np.ndarray
    hits_needed: np.ndarray
    may_be_seed: np.ndarray

    def passages(self, words: HashedWords, ngram_size: int) -> Iterator[list[int]]:
        """Yield [text, item, start, end, score upper bound] for passages with enough seed hits."""
        occurrences = np.sort(
            words.hashes << 32 | np.arange(len(words.hashes), dtype=np.uint64)
        )
        for texts, items, diagonals, hit_counts in self._item_hits(words, ngram_size):
            lengths = self.item_bounds[items + 1] - self.item_bounds[items]
            is_new_pair = (np.diff(texts, prepend=0) != 0) | (
                np.diff(items, prepend=0) != 0
            )
            first, sizes = find_runs(
                np.cumsum(is_new_pair | (np.diff(diagonals, prepend=0) > lengths))
            )
            has_enough_hits = (
                np.add.reduceat(hit_counts, first) >= self.hits_needed[items[first]]
            )
            first, last = first[has_enough_hits], (first + sizes - 1)[has_enough_hits]
            texts = texts[first]
            items = items[first]
            lengths = lengths[first]
            starts = np.maximum(diagonals[first] - lengths, words.bounds[texts])
            ends = np.minimum(diagonals[last] + 2 * lengths, words.bounds[texts + 1])
            for chunk in block_slices(lengths, _STEP_SIZE):
                spans = items[chunk], starts[chunk], ends[chunk]
                upper_bounds = self._score_ceilings(occurrences, *spans)
                yield from np.column_stack(
                    [texts[chunk], *spans, upper_bounds]
                ).tolist()

    def _item_hits(self, words: HashedWords, ngram_size: int) -> Iterator[np.ndarray]:
        """Yield sorted (text, item, diagonal, hit count) columns, one chunk of items at a time."""
        ngrams = ngram_hashes(words.hashes, ngram_size)
        slots = _leading_bits(ngrams, len(self.may_be_seed).bit_length() - 1)
        positions = np.flatnonzero(self.may_be_seed[slots])
        is_seed, seed_indices = find(self.seeds, ngrams[positions])
        positions = positions[is_seed]

        # A hit's diagonal is the position where a verbatim copy of the item would start.
        diagonals = positions - self.seed_offsets[seed_indices]
        columns = np.array(
            [self.seed_stretches[seed_indices], words.text_at(positions), diagonals]
        )
        columns = columns[:, np.lexsort(columns[::-1])]
        unique_indices, hit_counts = find_runs(
            np.diff(columns, prepend=0).any(axis=0).cumsum()
        )
        seed_groups, texts, diagonals = columns[:, unique_indices]

        first = np.searchsorted(seed_groups, self.holder_stretches)
        counts = (
            np.searchsorted(seed_groups, self.holder_stretches, side="right") - first
        )
        offsets = sizes_to_offsets(find_runs(self.holder_items)[1])
        for chunk in block_slices(np.add.reduceat(counts, offsets[:-1]), _STEP_SIZE):
            postings = np.arange(offsets[chunk.start], offsets[chunk.stop])
            hit_indices = concat_ranges(first[postings], counts[postings])
            posting_indices = np.repeat(postings, counts[postings])
            item_diagonals = (
                diagonals[hit_indices] - self.holder_shifts[posting_indices]
            )
            columns = np.array(
                [
                    texts[hit_indices],
                    self.holder_items[posting_indices],
                    item_diagonals,
                    hit_counts[hit_indices],
                ]
            )
            yield columns[:, np.lexsort(columns[2::-1])]

    def _score_ceilings(
        self,
        occurrences: np.ndarray,
        items: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
    ) -> np.ndarray:
        """Return score upper bounds, assuming every item word present in the passage aligns.

        `occurrences` is sorted, and packs 32 bits of each word's hash above the word's position.
        """
        lengths = self.item_bounds[items + 1] - self.item_bounds[items]
        segment_ids = sizes_to_segment_ids(lengths)
        keys = self.item_words[concat_ranges(self.item_bounds[items], lengths)] << 32
        left, right = (
            np.searchsorted(
                occurrences, keys | positions.astype(np.uint64)[segment_ids]
            )
            for positions in (starts, ends)
        )
        word_scores = np.where(right > left, MATCH, -min(MISMATCH, GAP))
        # Shift each item's prefix sums below all earlier ones to reset the running minimum.
        prefix_sums = word_scores.cumsum() - segment_ids * np.abs(word_scores).sum()
        local_scores = prefix_sums - np.minimum.accumulate(prefix_sums - word_scores)
        return np.maximum.reduceat(local_scores, sizes_to_offsets(lengths)[:-1])


def _build_seed_index(
    items: pa.Table, frequencies: np.ndarray, rule: MatchRule
) -> _SeedIndex:
    items = items.sort_by("item_id").group_by("text", use_threads=False)
    items = items.aggregate([("item_id", "list")])
    words = tokenize_alphanumeric(items["text"].combine_chunks())
    positions = concat_ranges(
        words.bounds[:-1], np.maximum(words.counts - rule.seed_words + 1, 0)
    )
    ngrams = ngram_hashes(words.hashes, rule.seed_words)
    positions = positions[np.argsort(ngrams[positions], kind="stable")]
    word_probs = frequencies[_leading_bits(words.hashes, _FREQUENCY_BITS)]
    ngram_probs = np.prod(
        [word_probs[positions + shift] for shift in range(rule.seed_words)], axis=0
    )
    is_rare = ngram_probs < rule.max_seed_chance
    is_rare[_find_rarest_per_section(words, positions, ngram_probs, rule)] = True

    # Deduplicate n-grams within each item: the first occurrence is enough to locate the passage.
    first_indices = np.union1d(
        find_run_starts(ngrams[positions]), find_run_starts(words.text_at(positions))
    )
    positions, ngram_probs = positions[first_indices], ngram_probs[first_indices]
    item_indices = words.text_at(positions)
    is_seed = np.logical_or.reduceat(is_rare, first_indices)
    rarity_order = np.lexsort([ngram_probs, item_indices])
    is_seed[rarity_order[concat_ranges(0, np.bincount(item_indices)) < _MIN_SEEDS]] = (
        True
    )
    positions, item_indices = positions[is_seed], item_indices[is_seed]
    filter_bits = max(20, (8 * len(positions)).bit_length())
    may_be_seed = np.zeros(2**filter_bits, bool)
    may_be_seed[_leading_bits(ngrams[positions], filter_bits)] = True

    starts, posting_counts = find_runs(ngrams[positions])
    offsets = positions - words.bounds[item_indices]
    shifts = offsets - np.repeat(offsets[starts], posting_counts)
    posting_list_hashes = np.add.reduceat(
        mix64(mix64(item_indices.astype(np.uint64) + 1), shifts), starts
    )
    _, representatives, seed_groups = np.unique(
        posting_list_hashes, return_index=True, return_inverse=True
    )
    postings = concat_ranges(starts[representatives], posting_counts[representatives])
    postings = postings[np.argsort(item_indices[postings], kind="stable")]
    return _SeedIndex(
        item_ids=items["item_id_list"].to_pylist(),
        item_words=words.hashes,
        item_bounds=words.bounds,
        seeds=ngrams[positions[starts]],
        seed_stretches=seed_groups,
        seed_offsets=offsets[starts],
        holder_items=item_indices[postings],
        holder_stretches=np.repeat(seed_groups, posting_counts)[postings],
        holder_shifts=shifts[postings],
        hits_needed=np.minimum(np.bincount(item_indices), _HITS_NEEDED),
        may_be_seed=may_be_seed,
    )


def _find_rarest_per_section(
    words: HashedWords, positions: np.ndarray, ngram_probs: np.ndarray, rule: MatchRule
) -> np.ndarray:
    """Return indices into `positions` of the rarest n-grams in each section of an item.

    Sections are sized so that the shortest excerpt that counts as a match contains a full section.
    """
    min_match_words = [
        math.ceil(rule.min_score(count) / MATCH) for count in words.counts.tolist()
    ]
    section_sizes = np.maximum(
        (np.array(min_match_words, np.int64) - rule.seed_words + 2) // 2, 1
    )
    item_indices = words.text_at(positions)
    section_starts = (
        positions
        - (positions - words.bounds[item_indices]) % section_sizes[item_indices]
    )
    order = np.lexsort([ngram_probs, section_starts])
    return order[concat_ranges(0, find_runs(section_starts[order])[1]) < _HITS_NEEDED]


def _build_matcher(
    documents: DataFrame, index: _SeedIndex, rule: MatchRule, first_only: bool
) -> Column:
    broadcast_index = documents.sparkSession.sparkContext.broadcast(vars(index))

    @F.arrow_udf(ArrayType(to_spark_schema(_MATCH)))
    def match_items(texts: pa.Array) -> pa.Array:
        seed_index = _SeedIndex(**broadcast_index.value)
        word_blocks = (
            tokenize_alphanumeric(texts[row_slice]) for row_slice in text_slices(texts)
        )
        match_blocks = (
            _matches(block, seed_index, rule, first_only) for block in word_blocks
        )
        return pa.array(
            [matches for block in match_blocks for matches in block],
            pa.list_(pa.struct(_MATCH)),
        )

    return match_items(sanitize_text("text"))


def _matches(
    words: HashedWords, index: _SeedIndex, rule: MatchRule, first_only: bool
) -> list[list[tuple]]:
    """Return each text's highest-scoring match per item, keeping the first on ties.

    With `first_only`, skip further alignments for a text once it has a match.
    """
    best_matches: list[dict[int | None, tuple]] = [{} for _ in words.counts]
    for text_index, item_index, start, end, upper_bound in index.passages(
        words, rule.seed_words
    ):
        if first_only and best_matches[text_index]:
            continue
        item_words = index.item_words[
            index.item_bounds[item_index] : index.item_bounds[item_index + 1]
        ]
        min_score = rule.min_score(len(item_words))
        alignment = upper_bound >= min_score and align(
            item_words, words.hashes[start:end], min_score
        )
        if not alignment:
            continue
        offset = start - int(words.bounds[text_index])
        similarity = alignment.score / (MATCH * len(item_words))
        match = (
            alignment.score,
            similarity,
            alignment.start + offset,
            alignment.end + offset,
        )
        for item_id in index.item_ids[item_index]:
            if (
                item_id not in best_matches[text_index]
                or alignment.score > best_matches[text_index][item_id][0]
            ):
                best_matches[text_index][item_id] = match
    return [
        [(item_id, *match) for item_id, match in matches.items()]
        for matches in best_matches
    ]


def _leading_bits(hashes: np.ndarray, n_bits: int) -> np.ndarray:
    return (hashes >> (64 - n_bits)).view(np.int64)
