"""Language model scoring with Stupid Backoff (Brants et al., 2007), as a partitioned hash join.

1. Hash documents into blocks, and explode each block into its distinct n-grams.
2. Partition the n-grams by hash. Each partition aggregates its shard of the count table and joins
   it to the n-grams requested by the blocks.
3. Send the counts back to each block, score its words and sum the scores per document.

Each row packs all n-grams of one (block, partition) pair, at a few bytes per n-gram. N-grams are
deduplicated within a block, so even the most frequent one causes little partition skew. No n-gram
is pruned. The join key is the partition plus a 40-bit hash, so at any scale about one lookup in a
million hits a collision and includes another n-gram's count.
"""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from trendlens.llm.batches import (
    sizes_to_segment_ids,
    concat_ranges,
    find_run_starts,
    to_spark_schema,
    build_arrow_table,
    sanitize_text,
    total_text_bytes,
)
from trendlens.llm.words import ngram_hashes, tokenize_alphanumeric
from trendlens.session import shuffle_partitions

_KEY_BITS = 40

_NGRAMS_SCHEMA = pa.schema(
    {
        "partition": pa.int64(),
        "block": pa.int64(),
        "gaps": pa.binary(),
        "counts": pa.binary(),
    }
)
_COUNTS_SCHEMA = pa.schema(
    {"block": pa.int64(), "partition": pa.int64(), "counts": pa.binary()}
)
_SCORES_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_words": pa.int64(),
        "n_unknown": pa.int64(),
        "log10_score": pa.float64(),
    }
)


def compute_backoff_scores(
    documents: DataFrame,
    corpus: DataFrame | None = None,
    order: int = 3,
    discount: float = 0.4,
    block_bytes: int = 3 * 2**20,
) -> DataFrame:
    """Score the full text of each row (doc_id, text) against the n-gram counts of a corpus.

    Without a `corpus`, scoring is leave-one-out: each row is scored against all other rows, so its
    own words never inflate its score. A word's score is the relative frequency of its longest known
    n-gram of at most `order` words, multiplied by `discount` for each backoff step from the
    available context. An out-of-vocabulary word scores `discount / (corpus words + 1)` before those
    discounts. Case and ASCII punctuation are ignored. A task uses about 50 times `block_bytes` of
    memory; larger blocks produce fewer, larger rows.

    Returns `doc_id`, `n_words`, `n_unknown`, `log10_score` (summed over the words) and `perplexity`
    (the inverse geometric mean of the word scores, which are not probabilities). A text that is
    null or has no words gets a score of 0 and a null perplexity. Duplicate rows and rows with null
    ids are scored like any other document.
    """
    if order < 1 or not 0 < discount <= 1:
        raise ValueError("order must be at least 1, and discount in (0, 1]")
    is_own_corpus = corpus is None
    texts_df = documents.select(
        F.col("doc_id").cast("long"), sanitize_text("text").alias("text")
    )
    text_bytes = total_text_bytes(texts_df)
    corpus_bytes = 0 if is_own_corpus else total_text_bytes(corpus)
    n_partitions = min(
        _parts(texts_df, text_bytes + corpus_bytes, block_bytes), 2 ** (63 - _KEY_BITS)
    )
    hasher = _NgramHasher(order, n_partitions)

    def explode_ngrams(
        blocks: GroupedData, needs_lookup: bool, is_corpus: bool
    ) -> DataFrame:
        schema = to_spark_schema(_NGRAMS_SCHEMA)
        return blocks.applyInArrow(
            lambda block: _partition_ngrams(block, hasher, needs_lookup, is_corpus),
            schema,
        )

    def score_block(block: pa.Table, ngram_counts: pa.Table) -> pa.Table:
        return _score_block(
            block, ngram_counts, hasher, discount, leave_own_out=is_own_corpus
        )

    blocks = _group_by_block(texts_df, _parts(texts_df, text_bytes, block_bytes))
    ngrams_df = explode_ngrams(blocks, needs_lookup=True, is_corpus=is_own_corpus)
    if not is_own_corpus:
        corpus_texts = corpus.select(
            F.col("doc_id").cast("long"), sanitize_text("text").alias("text")
        )
        corpus_texts = _group_by_block(
            corpus_texts, _parts(corpus_texts, corpus_bytes, block_bytes)
        )
        ngrams_df = ngrams_df.union(
            explode_ngrams(corpus_texts, needs_lookup=False, is_corpus=True)
        )
    counts_df = ngrams_df.groupBy("partition").applyInArrow(
        _count_and_join, to_spark_schema(_COUNTS_SCHEMA)
    )
    scores_df = blocks.cogroup(counts_df.groupBy("block")).applyInArrow(
        score_block, to_spark_schema(_SCORES_SCHEMA)
    )
    mean_log_score = F.try_divide("log10_score", "n_words")
    return scores_df.withColumn("perplexity", F.pow(F.lit(10.0), -mean_log_score))


def _parts(df: DataFrame, total_bytes: int, block_bytes: int) -> int:
    return max(
        shuffle_partitions(df.sparkSession), math.ceil(total_bytes / block_bytes)
    )


def _group_by_block(texts_df: DataFrame, n_blocks: int) -> GroupedData:
    block_id = F.pmod(F.xxhash64("doc_id", "text"), F.lit(n_blocks))
    return texts_df.withColumn("block", block_id).groupBy("block")


class _NgramHasher(NamedTuple):
    """Builds n-gram keys: partition id, then a 40-bit hash. Key 0 holds the total word count."""

    order: int
    partitions: int

    def keys(self, block: pa.Table) -> tuple[np.ndarray, list[np.ndarray]]:
        """Return each text's word count and, for each n-gram length, all keys in text order."""
        words = tokenize_alphanumeric(block["text"].combine_chunks())
        word_positions = concat_ranges(0, words.counts)
        keys = []
        for context_len in range(self.order):
            hashes = ngram_hashes(words.hashes, context_len + 1)[
                word_positions[context_len:] >= context_len
            ]
            partition = (hashes >> _KEY_BITS) * np.uint64(self.partitions) >> (
                64 - _KEY_BITS
            )
            keys.append(
                np.maximum(partition << _KEY_BITS | hashes & (2**_KEY_BITS - 1), 1)
            )
        return words.counts, keys


def _partition_ngrams(
    block: pa.Table, hasher: _NgramHasher, needs_lookup: bool, is_corpus: bool
) -> pa.Table:
    """Deduplicate a block's n-grams and pack their delta-encoded keys into one row per partition.

    With `needs_lookup`, the block requests their corpus counts. With `is_corpus`, its own
    occurrences contribute to those counts.
    """
    n_words, keys = hasher.keys(block)
    keys, occurrences = np.unique(
        np.concatenate([np.uint64([0]), *keys]), return_counts=True
    )
    occurrences[0] = n_words.sum()
    starts = find_run_starts(keys >> _KEY_BITS)
    deltas = np.diff(keys, prepend=keys[:1])
    deltas[starts] = keys[starts] & (2**_KEY_BITS - 1)
    return build_arrow_table(
        _NGRAMS_SCHEMA,
        partition=keys[starts] >> _KEY_BITS,
        block=[block["block"][0].as_py() if needs_lookup else None] * len(starts),
        gaps=[_compress_ints(chunk) for chunk in np.split(deltas, starts[1:])],
        counts=[
            _compress_ints(chunk)
            for chunk in np.split(occurrences * is_corpus, starts[1:])
        ],
    )


def _count_and_join(ngrams: pa.Table) -> pa.Table:
    """Sum this partition's n-gram counts and return each requesting block's counts in key order."""
    keys = [
        _decompress_ints(compressed).cumsum()
        for compressed in ngrams["gaps"].to_pylist()
    ]
    counts = np.concatenate(
        [_decompress_ints(compressed) for compressed in ngrams["counts"].to_pylist()]
    )
    _, key_indices = np.unique(np.concatenate(keys), return_inverse=True)
    count_table = np.bincount(key_indices, weights=counts)
    block_counts = np.split(
        count_table[key_indices], np.cumsum([len(chunk) for chunk in keys])[:-1]
    )
    result = ngrams.select(["block", "partition"])
    result = result.append_column(
        "counts", pa.array(map(_compress_ints, block_counts), pa.binary())
    )
    return result.drop_null()


def _score_block(
    block: pa.Table,
    ngram_counts: pa.Table,
    hasher: _NgramHasher,
    discount: float,
    leave_own_out: bool,
) -> pa.Table:
    n_words, keys = hasher.keys(block)
    doc_indices = sizes_to_segment_ids(n_words)
    word_positions = concat_ranges(0, n_words)
    compressed = ngram_counts.sort_by("partition")["counts"].to_pylist()
    totals = np.concatenate([_decompress_ints(chunk) for chunk in compressed])
    _, key_indices = np.unique(np.concatenate(keys), return_inverse=True)

    def get_corpus_counts(context_len: int, key_indices: np.ndarray) -> np.ndarray:
        """Return the corpus count of the n-gram ending at each word, or 0 where there is none."""
        counts = np.zeros(len(doc_indices))
        has_context = word_positions >= context_len
        counts[has_context] = totals[key_indices + 1]
        if leave_own_out:
            doc_ngram_keys = doc_indices[has_context] * len(totals) + key_indices
            _, inverse, own_counts = np.unique(
                doc_ngram_keys, return_inverse=True, return_counts=True
            )
            counts[has_context] -= own_counts[inverse]
        return counts

    context_counts = totals[0] - n_words[doc_indices] * leave_own_out
    scores = 1 / (context_counts + 1)
    for context_len, indices in enumerate(
        np.split(key_indices, np.cumsum([len(chunk) for chunk in keys])[:-1])
    ):
        counts = get_corpus_counts(context_len, indices)
        scores[word_positions >= context_len] *= discount
        np.divide(
            counts,
            context_counts,
            out=scores,
            where=(counts > 0) & (context_counts > 0),
        )
        if not context_len:
            n_unknown = np.bincount(doc_indices[counts == 0], minlength=len(n_words))
        context_counts = np.roll(counts, 1)
    return build_arrow_table(
        _SCORES_SCHEMA,
        doc_id=block["doc_id"].combine_chunks(),
        n_words=n_words,
        n_unknown=n_unknown,
        log10_score=np.bincount(doc_indices, np.log10(scores), len(n_words)),
    )


def _compress_ints(numbers: np.ndarray) -> bytes:
    """Compress non-negative integers. Byte shuffling makes small values compress best."""
    numbers = numbers.astype("<u8")
    byte_width = (int(numbers.max()).bit_length() + 7) // 8 or 1
    byte_planes = numbers.view(np.uint8).reshape(-1, 8)[:, :byte_width].T
    return bytes([byte_width]) + zstandard.compress(byte_planes.tobytes(), level=1)


def _decompress_ints(compressed: bytes) -> np.ndarray:
    byte_planes = np.frombuffer(zstandard.decompress(compressed[1:]), np.uint8).reshape(
        compressed[0], -1
    )
    numbers = np.zeros((byte_planes.shape[1], 8), np.uint8)
    numbers[:, : len(byte_planes)] = byte_planes.T
    return numbers.view("<i8").ravel()
