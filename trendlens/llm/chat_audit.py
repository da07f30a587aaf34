"""Digests of formatted conversations, used to verify that formatting is lossless."""

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlens.llm.batches import rows_to_record_batch, to_spark_schema

_ROWS_PER_BATCH = 10_000
_DIGESTS_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
    }
)


def compute_conversation_digests(decoded_df: DataFrame) -> DataFrame:
    """Compute one digest row per conversation from the output of `chat.decode_conversations`.

    `turns_sha256` hashes every turn's role and text, each followed by a newline. `loss_chars` and
    `loss_sha256` are the length and hash of the text selected by the loss mask. SHA-256 cannot be
    parallelized, so a conversation's decoded parts are hashed incrementally, one at a time.
    """

    def digest_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        digests = (
            _compute_digest(*group)
            for group in groupby(rows, key=itemgetter("conv_id"))
        )
        while digest_rows := list(islice(digests, _ROWS_PER_BATCH)):
            yield rows_to_record_batch(_DIGESTS_SCHEMA, digest_rows)

    lines = F.transform(
        "turns", lambda turn: F.concat_ws("\n", turn.role, turn.text, F.lit(""))
    )
    return (
        decoded_df.select(
            "conv_id",
            "section",
            "part",
            F.size("turns").alias("n_turns"),
            F.array_join(lines, "").alias("transcript"),
            "loss_text",
            F.length("formatted").alias("formatted_chars"),
        )
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "section", "part")
        .mapInArrow(digest_batches, to_spark_schema(_DIGESTS_SCHEMA))
    )


def _compute_digest(conv_id: int | None, parts: Iterable[dict]) -> tuple:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for part in parts:
        turns_hash.update(part["transcript"].encode())
        loss_hash.update(part["loss_text"].encode())
        n_turns += part["n_turns"]
        loss_chars += len(part["loss_text"])
        formatted_chars += part["formatted_chars"]
    return (
        conv_id,
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
    )
