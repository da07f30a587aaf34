"""Pack documents into fixed-capacity training sequences using best-two-fit bin packing.

`tokenize_and_chunk` splits documents into chunks that fit a sequence, `pack_chunks` assigns each
chunk a sequence and offset, and `assemble_sequences` concatenates the token ids of each sequence.
"""

import math
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlens.llm.batches import (
    sizes_to_offsets,
    coalesce_batches,
    sizes_to_segment_ids,
    concat_ranges,
    build_record_batch,
    to_spark_schema,
    build_arrow_table,
    sanitize_text,
)
from trendlens.llm.tokenization import WORD_DEDUP_BATCH_BYTES, TextEncoder
from trendlens.sources.scratch import ScratchSpace

_CHUNKS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "piece": pa.int32(),
        "start": pa.int64(),
        "length": pa.int64(),
        "ids": pa.binary(),
    }
)
_PLACEMENTS_SCHEMA = pa.schema(
    {"number": pa.int64(), "sequence_id": pa.int64(), "offset": pa.int64()}
)


def tokenize_and_chunk(
    documents: DataFrame, tokenizer_path: str, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each full `text`, append `end_id` and split into chunks of up to `capacity` tokens.

    Returns `doc_id`, `piece` (zero-based chunk index), `start` (token offset in the document),
    `length` and `ids` (little-endian uint32 token ids). Only a document's last chunk can be shorter
    than `capacity`. A null or empty text produces only `end_id`. Each row is treated as a separate
    document, including duplicate rows and rows with a null id.
    """
    tokenizer_definition = Path(tokenizer_path).read_text(encoding="utf-8")
    broadcast_tokenizer = documents.sparkSession.sparkContext.broadcast(
        tokenizer_definition
    )

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in coalesce_batches(batches, WORD_DEDUP_BATCH_BYTES):
            encoder = encoder or TextEncoder(broadcast_tokenizer.value)
            doc_ids = batch["doc_id"]
            for token_ids, counts in encoder.encode(batch["text"]):
                token_ids = np.insert(token_ids, np.cumsum(counts), end_id)
                yield _split_into_chunks(
                    doc_ids[: len(counts)], token_ids, counts + 1, capacity
                )
                doc_ids = doc_ids[len(counts) :]

    texts = documents.select(
        F.col("doc_id").cast("long"), sanitize_text("text").alias("text")
    )
    return texts.mapInArrow(tokenize, to_spark_schema(_CHUNKS_SCHEMA))


def pack_chunks(
    chunks: DataFrame, capacity: int, pieces_per_shard: int = 50_000
) -> DataFrame:
    """Assign a `sequence_id` and `offset` to each chunk with a `length` of 1 to `capacity` tokens.

    Chunks within a sequence are contiguous from offset 0. Chunks are hash-partitioned into shards
    that are packed independently, which costs about one partially filled sequence per shard.
    Packing uses only lengths, so chunks of equal length are interchangeable and the other columns
    stay in Spark. Existing `sequence_id` and `offset` columns are overwritten. Both are null for
    rows whose length is null or out of range.
    """
    rows = chunks.drop("sequence_id", "offset").select(F.struct("*").alias("row"))
    rows = ScratchSpace(chunks.sparkSession, "pieces").save_numbered(rows, "number")
    num_chunks = rows.count()
    num_shards = max(1, math.ceil(num_chunks / pieces_per_shard))

    def pack_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("number")
        bin_ids, offsets = best_two_fit(shard["length"].to_numpy(), capacity)
        sequence_ids = bin_ids * num_shards + shard["shard"][0].as_py()
        row_numbers = shard["number"].to_numpy()
        return build_arrow_table(
            _PLACEMENTS_SCHEMA,
            number=row_numbers,
            sequence_id=sequence_ids,
            offset=offsets,
        )

    placements = (
        rows.select("number", "row.length")
        .filter(F.col("length").between(1, capacity))
        .withColumn("shard", F.pmod(F.xxhash64("number"), F.lit(num_shards)))
        .groupBy("shard")
        .applyInArrow(pack_shard, to_spark_schema(_PLACEMENTS_SCHEMA))
    )
    return rows.join(placements, "number", "left").select(
        "row.*", "sequence_id", "offset"
    )


def assemble_sequences(packed_chunks: DataFrame) -> DataFrame:
    """Concatenate chunks by `sequence_id`, returning `length`, `ids`, `doc_ids` and `offsets`."""
    chunks = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids")))
    token_ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    return (
        packed_chunks.groupBy("sequence_id")
        .agg(F.sum("length").alias("length"), chunks.alias("pieces"))
        .select(
            "sequence_id",
            "length",
            token_ids.alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )


def best_two_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each chunk's bin index and offset using best-two-fit (Friesen and Langston, 1991).

    Bins are filled one at a time with the longest chunks that fit. If space remains, the shortest
    chunk is swapped for the best-fitting pair of unpacked chunks, if their total length is greater.
    """
    histogram = _LengthHistogram(lengths, capacity)
    bins: list[list[int]] = []
    while histogram.longest(capacity):
        contents, free_space = [], capacity
        while length := histogram.longest(free_space):
            contents.append(histogram.take(length))
            free_space -= length
        # Swapping out a bin's only chunk would just defer a chunk that is hard to pack.
        if free_space and len(contents) > 1:
            pair = histogram.best_pair(free_space + contents[-1])
            if sum(pair) > contents[-1]:
                histogram.put_back(contents.pop())
                contents.extend(map(histogram.take, pair))
        bins.append(contents)

    packed_lengths = np.array(
        [length for contents in bins for length in contents], np.int64
    )
    bin_sizes = np.array([len(contents) for contents in bins], np.int64)
    global_offsets = sizes_to_offsets(packed_lengths)
    offsets = global_offsets[:-1] - np.repeat(
        global_offsets[sizes_to_offsets(bin_sizes)[:-1]], bin_sizes
    )
    packed_indices = np.empty(len(lengths), np.int64)
    packed_indices[np.argsort(lengths, kind="stable")] = np.argsort(
        packed_lengths, kind="stable"
    )
    return sizes_to_segment_ids(bin_sizes)[packed_indices], offsets[packed_indices]


class _LengthHistogram:
    """Counts of unpacked chunks by length. Bit `n` of `_present` is set if any have length `n`."""

    def __init__(self, lengths: np.ndarray, capacity: int) -> None:
        self._counts = np.bincount(lengths, minlength=capacity + 1)
        self._present = sum(
            1 << length for length in np.flatnonzero(self._counts).tolist()
        )

    def longest(self, limit: int) -> int:
        """Return the largest available length up to `limit`, or 0 if there is none."""
        return max((self._present & ((2 << limit) - 1)).bit_length() - 1, 0)

    def take(self, length: int) -> int:
        self._counts[length] -= 1
        if not self._counts[length]:
            self._present ^= 1 << length
        return length

    def put_back(self, length: int) -> None:
        self._counts[length] += 1
        self._present |= 1 << length

    def best_pair(self, limit: int) -> tuple[int, ...]:
        """Return the length pair with the largest sum up to `limit`; on ties, the most balanced."""
        lengths = np.flatnonzero(self._counts[:limit])
        shorter = lengths[: np.searchsorted(lengths, limit // 2, side="right")][::-1]
        longer = lengths[np.searchsorted(lengths, limit - shorter, side="right") - 1]
        sums = np.where(
            (longer > shorter) | (self._counts[shorter] > 1), longer + shorter, 0
        )
        if not sums.any():
            return ()
        best_idx = sums.argmax()
        return int(longer[best_idx]), int(shorter[best_idx])


def _split_into_chunks(
    doc_ids: pa.Array, token_ids: np.ndarray, counts: np.ndarray, capacity: int
) -> pa.RecordBatch:
    chunks_per_document = -(-counts // capacity)
    doc_idx = sizes_to_segment_ids(chunks_per_document)
    chunk_idx = concat_ranges(0, chunks_per_document)
    lengths = np.minimum(counts[doc_idx] - chunk_idx * capacity, capacity)
    return build_record_batch(
        _CHUNKS_SCHEMA,
        doc_id=doc_ids.take(doc_idx),
        piece=chunk_idx,
        start=chunk_idx * capacity,
        length=lengths,
        ids=[
            chunk.tobytes()
            for chunk in np.split(token_ids.astype("<u4"), np.cumsum(lengths)[:-1])
        ],
    )
