"""Language identification using prediction by partial matching (PPM).

Each language has a byte-level context tree. A byte is encoded in the longest context in which it
was seen during training, with an escape cost for each longer context (method C, with exclusion).
Models are not updated during encoding. The language with the shortest code length is predicted.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlens.algorithms.skew import lookup_join
from trendlens.llm.batches import (
    sizes_to_offsets,
    find,
    concat_utf8,
    coalesce_batches,
    build_record_batch,
    release_memory,
    find_runs,
    to_spark_schema,
    split_text_batches,
    sanitize_text,
    text_slices,
)
from trendlens.sources.scratch import ScratchSpace

UNDETERMINED = "und"
# Number of bytes counted or encoded at a time, regardless of text length.
WINDOW_BYTES = 3 * 2**20
# Small batches are coalesced to this size before they are split by language and counted.
_COUNTING_BYTES = 8 * 2**20

_COUNTS = pa.schema({"lang": pa.string(), "gram": pa.int64(), "count": pa.int64()})
_PREDICTION = pa.schema(
    {"lang_pred": pa.string(), "score": pa.float64(), "bits_per_byte": pa.float64()}
)


class _ContextTreeLevel(NamedTuple):
    """One level of a context tree. Each n-gram packs a context and its next byte into an integer."""

    grams: np.ndarray
    gram_bits: np.ndarray
    contexts: np.ndarray
    escape_bits: np.ndarray


@dataclass(frozen=True)
class LanguageModels:
    """Trained context trees by language, each with levels from depth 0 to `order`."""

    order: int
    trees: dict[str, list[_ContextTreeLevel]]

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Return the code length in bits for each text (row) and language (column)."""
        bits = np.zeros((len(texts), len(self.trees)))
        for grams, sizes in _iter_byte_ngrams(texts, self.order):
            encoded = pa.array(grams).dictionary_encode()
            unique_grams = encoded.dictionary.to_numpy()
            indices = encoded.indices.to_numpy().astype(np.intp)
            rows = np.flatnonzero(sizes)
            starts = sizes_to_offsets(sizes)[rows]
            for column, tree in enumerate(self.trees.values()):
                bits[rows, column] += np.add.reduceat(
                    _compute_code_lengths(tree, unique_grams)[indices], starts
                )
        return bits


def train_language_models(
    documents: DataFrame, order: int = 3, max_nodes: int = 1_000_000
) -> LanguageModels:
    """Train one model per language on the full `text` of every row with a non-null `lang`.

    `order` is the maximum context length in bytes, up to 6. Rows are not deduplicated. The models
    are broadcast to every executor, so they are pruned to `max_nodes` nodes in total. Nodes are
    ranked by relative frequency within their language to avoid favoring high-resource languages.
    Languages with no text are skipped, so an empty input produces no models.
    """
    if not 0 <= order <= 6:
        raise ValueError("order must be between 0 and 6")

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in coalesce_batches(batches, _COUNTING_BYTES):
            for lang in batch["lang"].unique():
                for lang_batch in split_text_batches(
                    [batch.filter(pc.equal(batch["lang"], lang))]
                ):
                    for grams, _ in _iter_byte_ngrams(lang_batch["text"], order):
                        unique_grams, counts = np.unique(grams, return_counts=True)
                        langs = pa.repeat(lang.as_py(), len(unique_grams))
                        yield build_record_batch(
                            _COUNTS, lang=langs, gram=unique_grams, count=counts
                        )

    suffixes = [
        F.col("gram").bitwiseAND(256 ** (depth + 1) - 1) for depth in range(order + 1)
    ]
    gram_counts = (
        documents.filter(F.col("lang").isNotNull())
        .select("lang", sanitize_text("text").alias("text"))
        .mapInArrow(count_ngrams, to_spark_schema(_COUNTS))
        .groupBy("lang", "gram")
        .agg(F.sum("count").alias("count"))
        .select("lang", F.posexplode(F.array(suffixes)).alias("depth", "gram"), "count")
        .groupBy("lang", "depth", "gram")
        .agg(F.sum("count").alias("count"))
    )
    with ScratchSpace(documents.sparkSession, "grams") as scratch:
        nodes = (
            _select_top_nodes(scratch.save(gram_counts), max_nodes)
            .toArrow()
            .sort_by("gram")
        )
    languages = sorted(nodes["lang"].unique().to_pylist())
    trees = {
        lang: _build_context_tree(nodes.filter(pc.field("lang") == lang), order)
        for lang in languages
    }
    return LanguageModels(order, trees)


def predict_language(
    spark: SparkSession, models: LanguageModels, text: Column | str
) -> Column:
    """Return a struct column with the language prediction for the full text.

    `lang_pred` is the language with the shortest code length, with ties broken by name. `score` is
    its posterior probability, and `bits_per_byte` its normalized code length. The result is
    (`und`, 0, null) if the text is null or has no letters, or if no models were trained.
    """
    broadcast_trees = spark.sparkContext.broadcast(
        {lang: [tuple(level) for level in tree] for lang, tree in models.trees.items()}
    )
    order = models.order

    @F.arrow_udf(to_spark_schema(_PREDICTION))
    def predict(texts: pa.Array) -> pa.Array:
        local_models = LanguageModels(order, broadcast_trees.value)
        predictions = [
            _predict(local_models, texts[rows]) for rows in text_slices(texts)
        ]
        release_memory()
        return pa.concat_arrays(predictions)

    return predict(sanitize_text(text))


def filter_by_language_confidence(
    documents: DataFrame,
    models: LanguageModels,
    min_score: float = 0.65,
    max_bits_per_byte: float = 8.0,
) -> DataFrame:
    """Return the unmodified rows whose `text` is confidently classified as a trained language.

    Drops texts with no letters, texts that are ambiguous between languages, and texts that no model
    encodes in under `max_bits_per_byte`, such as those in unseen scripts.
    """
    prediction = predict_language(documents.sparkSession, models, "text")
    is_confident = (prediction["score"] >= min_score) & (
        prediction["bits_per_byte"] < max_bits_per_byte
    )
    return documents.filter(is_confident)


def _select_top_nodes(nodes: DataFrame, max_nodes: int) -> DataFrame:
    """Return the top `max_nodes` nodes by relative frequency within their language.

    A frequency histogram locates the cutoff, so only about `max_nodes` nodes need to be sorted.
    """
    if nodes.count() <= max_nodes:
        return nodes
    lang_sizes = (
        nodes.filter(F.col("depth") == 0)
        .groupBy("lang")
        .agg(F.sum("count").alias("bytes"))
    )
    frequency = F.col("count") / F.col("bytes")
    binned = lookup_join(nodes, lang_sizes, ["lang"]).withColumn(
        "grade", F.floor(-8 * F.log2(frequency))
    )
    bins, counts = zip(*sorted(binned.groupBy("grade").count().collect()))
    cutoff = next(
        bin_id for bin_id, total in zip(bins, accumulate(counts)) if total >= max_nodes
    )
    # A node is at most as frequent as its suffix, so this ordering never leaves orphaned nodes.
    ranked = binned.filter(F.col("grade") <= cutoff).orderBy(
        frequency.desc(), "depth", "lang", "gram"
    )
    return ranked.limit(max_nodes).select(nodes.columns)


def _predict(models: LanguageModels, texts: pa.Array) -> pa.StructArray:
    labels = np.array([*models.trees, UNDETERMINED], object)
    best_idx = np.full(len(texts), -1)
    score = np.zeros(len(texts))
    bits_per_byte = np.zeros(len(texts))
    has_letter = pc.match_substring_regex(texts, r"\p{L}").to_numpy(
        zero_copy_only=False
    )
    if models.trees and has_letter.any():
        texts = texts.filter(has_letter)
        bits = models.code_lengths(texts)
        min_bits = bits.min(axis=1)
        best_idx[has_letter] = bits.argmin(axis=1)
        score[has_letter] = 1 / np.exp2(min_bits[:, None] - bits).sum(axis=1)
        bits_per_byte[has_letter] = min_bits / pc.binary_length(texts).to_numpy()
    bits_per_byte = pa.array(bits_per_byte, mask=best_idx < 0)
    batch = build_record_batch(
        _PREDICTION,
        lang_pred=labels[best_idx],
        score=score,
        bits_per_byte=bits_per_byte,
    )
    return batch.to_struct_array()


def _iter_byte_ngrams(
    texts: pa.Array, order: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each window's byte n-grams of length `order + 1` and the n-gram count per text.

    Each text is left-padded with spaces, and context is preserved across window boundaries.
    """
    padding = order + 1
    buffer, offsets = concat_utf8(texts, b" " * padding)
    uint64_view = np.ndarray(len(buffer), ">u8", buffer[1:] + b" " * 8, strides=(1,))
    # The segments between these boundaries alternate between text and padding.
    boundaries = np.stack([offsets - padding, offsets], axis=1).ravel()[1:]
    is_text = np.tile([True, False], len(texts))
    for start in range(0, len(buffer), WINDOW_BYTES):
        end = start + WINDOW_BYTES
        sizes = np.diff(boundaries.clip(start, end))
        grams = (uint64_view[start:end] >> (64 - 8 * padding))[
            np.repeat(is_text, sizes)
        ]
        yield grams.view(np.int64), sizes[::2]


def _build_context_tree(nodes: pa.Table, order: int) -> list[_ContextTreeLevel]:
    """Build a context tree of code lengths from n-gram counts.

    A context with `n` observations of `q` distinct bytes has escape probability `q / (n + q)`.
    Those bytes are then excluded from the shorter context. This shortens every remaining code by
    the same number of bits, so the saving is subtracted from the escape cost.
    """
    tree: list[_ContextTreeLevel] = []
    for depth in range(order + 1):
        level = nodes.filter(pc.field("depth") == depth)
        grams = level["gram"].to_numpy()
        counts = level["count"].to_numpy()
        starts, num_symbols = find_runs(grams >> 8)
        can_escape = num_symbols < 256
        totals = np.add.reduceat(counts, starts) + num_symbols * can_escape
        if tree:
            _, suffix_indices = find(tree[-1].grams, grams & (256**depth - 1))
            excluded_prob = np.add.reduceat(
                np.exp2(-tree[-1].gram_bits[suffix_indices]), starts
            )
        else:
            excluded_prob = num_symbols / 256
        escape_bits = np.log2(
            np.where(can_escape, totals / num_symbols * (1 - excluded_prob), 1)
        )
        gram_bits = np.log2(np.repeat(totals, num_symbols) / counts)
        tree.append(
            _ContextTreeLevel(grams, gram_bits, grams[starts] >> 8, escape_bits)
        )
    return tree


def _compute_code_lengths(
    tree: list[_ContextTreeLevel], grams: np.ndarray
) -> np.ndarray:
    """Return the code length of each n-gram's last byte, backing off from the longest context."""
    bits = np.zeros(len(grams))
    pending = np.arange(len(grams))
    for depth in reversed(range(len(tree))):
        known_grams, gram_bits, contexts, escape_bits = tree[depth]
        suffixes = grams[pending] & (256 ** (depth + 1) - 1)
        has_gram, indices = find(known_grams, suffixes)
        bits[pending[has_gram]] += gram_bits[indices]
        pending = pending[~has_gram]
        has_context, indices = find(contexts, suffixes[~has_gram] >> 8)
        bits[pending[has_context]] += escape_bits[indices]
    bits[pending] += 8
    return bits
