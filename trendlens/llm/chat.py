"""Format conversations as token ids and loss masks for training.

Each role and text is escaped and encoded separately, with special token ids inserted between them.
As a result, no token crosses a turn boundary, and content cannot inject a special token id or a
control string. The loss mask is derived from prefix sums of the segment lengths.
"""

import base64
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlens.llm.batches import (
    rows_to_record_batch,
    sizes_to_offsets,
    to_spark_schema,
    sanitize_text,
)

# Standard pre-tokenization pattern for byte-level BPE.
_PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# The encoder is slow on long unbroken runs, so split long text, at word boundaries if possible.
_MAX_SEGMENT_CHARS = 10_000
_SEGMENT_PATTERN = re.compile(
    rf".{{1,{_MAX_SEGMENT_CHARS}}}(?:\Z|(?<=\S)(?= \S))|.{{{_MAX_SEGMENT_CHARS}}}",
    re.DOTALL,
)
_CHARS_PER_BATCH = 2**21

_FORMATTED_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "section": pa.int64(),
        "part": pa.int32(),
        "input_ids": pa.list_(pa.int32()),
        "loss_mask": pa.list_(pa.bool_()),
    }
)
_DECODED_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "section": pa.int64(),
        "part": pa.int32(),
        "turns": pa.list_(pa.struct({"role": pa.string(), "text": pa.string()})),
        "loss_text": pa.string(),
        "formatted": pa.string(),
    }
)


@dataclass(frozen=True)
class ChatTemplate:
    """Layout of a turn: `turn_start`, `role_start`, the role, `role_end`, the text and `turn_end`.

    The four control strings are special tokens, assigned the first ids after the vocabulary. The
    loss mask covers the texts of `learned_roles`, plus their end-of-turn tokens if `learn_turn_end`
    is set.
    """

    turn_start: str = "<s>"
    role_start: str = "[INST]"
    role_end: str = "[/INST]"
    turn_end: str = "</s>"
    learned_roles: tuple[str, ...] = ("assistant",)
    learn_turn_end: bool = False

    def __post_init__(self) -> None:
        valid_controls = {
            token for token in self.controls if len(token) > 1 and "\\" not in token
        }
        if len(valid_controls) < len(self.controls):
            raise ValueError(
                "control strings must differ, have two characters and no backslash"
            )

    @property
    def controls(self) -> tuple[str, ...]:
        """The control strings in the order of their ids."""
        return self.turn_start, self.role_start, self.role_end, self.turn_end


class ChatCodec:
    """Encodes turns as token ids and decodes them, using a template and byte-level BPE ranks."""

    def __init__(self, ranks: dict[bytes, int], template: ChatTemplate) -> None:
        self._template = template
        self._first_reserved = max(ranks.values()) + 1
        special_tokens = {
            token: i for i, token in enumerate(template.controls, self._first_reserved)
        }
        self._encoding = tiktoken.Encoding(
            "chat",
            pat_str=_PRETOKENIZE_PATTERN,
            mergeable_ranks=ranks,
            special_tokens=special_tokens,
        )
        control_patterns = [
            f"{re.escape(token[0])}(?={re.escape(token[1:])})"
            for token in template.controls
        ]
        self._needs_backslash = re.compile("|".join([r"\\", *control_patterns]))

    def escape(self, text: str) -> str:
        """Double each backslash and insert one after the first character of each control string."""
        return self._needs_backslash.sub(r"\g<0>\\", text)

    @staticmethod
    def unescape(text: str) -> str:
        """Undo `escape`."""
        return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)

    def assemble(self, turns: list[tuple[str, str]]) -> tuple[np.ndarray, np.ndarray]:
        """Encode (role, text) turns and return their token ids and loss mask."""
        turn_start, role_start, role_end, turn_end = self._first_reserved + np.arange(4)
        segments = []
        for role, text in turns:
            role_ids = self._encode(role)
            text_ids = self._encode(text)
            segments += [
                [turn_start, role_start],
                role_ids,
                [role_end],
                text_ids,
                [turn_end],
            ]
        offsets = sizes_to_offsets([len(segment) for segment in segments])
        is_learned = np.array(
            [role in self._template.learned_roles for role, _ in turns]
        )
        mask_deltas = np.zeros(offsets[-1] + 1, np.int8)
        mask_deltas[offsets[3::5][is_learned]] += 1
        mask_deltas[offsets[4::5][is_learned] + self._template.learn_turn_end] -= 1
        ids = np.concatenate(segments, dtype=np.int32, casting="unsafe")
        return ids, mask_deltas.cumsum()[:-1] > 0

    def turns(self, ids: np.ndarray) -> list[tuple[str, str]]:
        """Decode token ids back into (role, text) turns."""
        special_positions = np.flatnonzero(ids >= self._first_reserved).reshape(-1, 4)
        return [
            (
                self.content(ids[role_start + 1 : role_end]),
                self.content(ids[role_end + 1 : end]),
            )
            for _, role_start, role_end, end in special_positions.tolist()
        ]

    def content(self, ids: np.ndarray) -> str:
        """Decode the token ids of complete segments into unescaped text."""
        return self.unescape(self.formatted(ids))

    def formatted(self, ids: np.ndarray) -> str:
        """The text of ids as the model sees it, with control strings and escapes."""
        return self._encoding.decode(ids.tolist())

    def _encode(self, content: str) -> list[int]:
        escaped = self.escape(content)
        if len(escaped) <= _MAX_SEGMENT_CHARS:
            return self._encoding.encode_ordinary(escaped)
        encoded_chunks = map(
            self._encoding.encode_ordinary, _SEGMENT_PATTERN.findall(escaped)
        )
        return [token for chunk in encoded_chunks for token in chunk]


def format_conversations(
    turns: DataFrame,
    ranks_path: str,
    template: ChatTemplate = ChatTemplate(),
    section_turns: int = 256,
    part_chars: int = 2**20,
) -> DataFrame:
    """Apply the chat template to rows (conv_id, turn, role, text) and tokenize them.

    Returns `conv_id`, `section`, `part`, `input_ids` and `loss_mask`. A typical conversation fits
    in one row. A long one spans several rows, ordered by `section` and `part`: each range of
    `section_turns` turn numbers is a section that can be processed independently, and a part ends
    with the turn that reaches `part_chars`. Turns are never split or dropped.

    Turns are sorted by `turn` (nulls last), then by role and text. Duplicate rows are kept. A null
    role or text is treated as empty. Rows with a null `conv_id` form a single conversation.
    """
    broadcast_ranks = _broadcast_ranks(turns, ranks_path)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec, rows, buffered_chars = None, [], 0
        for key, part_turns in _parts(batches, part_chars):
            codec = codec or ChatCodec(broadcast_ranks.value, template)
            rows.append((*key, *codec.assemble(part_turns)))
            buffered_chars += sum(len(text) + 100 for _, text in part_turns)
            if buffered_chars >= _CHARS_PER_BATCH:
                yield rows_to_record_batch(_FORMATTED_SCHEMA, rows)
                rows, buffered_chars = [], 0
        yield rows_to_record_batch(_FORMATTED_SCHEMA, rows)

    section = F.coalesce(F.expr(f"turn div {int(section_turns)}"), F.lit(2**63 - 1))
    return (
        turns.select(
            F.col("conv_id").cast("long"),
            section.alias("section"),
            "turn",
            sanitize_text("role").alias("role"),
            sanitize_text("text").alias("text"),
        )
        .repartition("conv_id", "section")
        .sortWithinPartitions(
            "conv_id", "section", F.asc_nulls_last("turn"), "role", "text"
        )
        .mapInArrow(encode_batches, to_spark_schema(_FORMATTED_SCHEMA))
    )


def decode_conversations(
    formatted_df: DataFrame, ranks_path: str, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Decode each output row of `format_conversations` using only its token ids and loss mask.

    Returns the key columns, `turns` (role, text), the unescaped `loss_text` selected by the mask,
    and the full `formatted` text decoded from the ids.
    """
    broadcast_ranks = _broadcast_ranks(formatted_df, ranks_path)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = None
        for batch in batches:
            codec = codec or ChatCodec(broadcast_ranks.value, template)
            rows = []
            buffered_chars = 0
            keys = zip(
                *(batch[name].to_pylist() for name in ("conv_id", "section", "part"))
            )
            for key, ids, mask in zip(keys, batch["input_ids"], batch["loss_mask"]):
                ids = ids.values.to_numpy()
                mask = mask.values.to_numpy(zero_copy_only=False)
                text = codec.formatted(ids)
                rows.append((*key, codec.turns(ids), codec.content(ids[mask]), text))
                buffered_chars += len(text)
                if buffered_chars >= _CHARS_PER_BATCH:
                    yield rows_to_record_batch(_DECODED_SCHEMA, rows)
                    rows, buffered_chars = [], 0
            yield rows_to_record_batch(_DECODED_SCHEMA, rows)

    return formatted_df.select(_FORMATTED_SCHEMA.names).mapInArrow(
        decode_batches, to_spark_schema(_DECODED_SCHEMA)
    )


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a BPE vocabulary from a file with one base64-encoded token and its rank per line."""
    lines = map(bytes.split, Path(path).read_bytes().splitlines())
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def _broadcast_ranks(df: DataFrame, path: str) -> Broadcast:
    return df.sparkSession.sparkContext.broadcast(read_ranks(path))


def _parts(
    batches: Iterator[pa.RecordBatch], part_chars: int
) -> Iterator[tuple[tuple, list]]:
    """Split sorted rows into parts, yielding each (conv_id, section, part) key and its turns."""
    columns = ("conv_id", "section", "role", "text")
    rows = (
        row
        for batch in batches
        for row in zip(*(batch[name].to_pylist() for name in columns))
    )
    for key, section_rows in groupby(rows, key=itemgetter(0, 1)):
        part_index, turns, n_chars = 0, [], 0
        for _, _, role, text in section_rows:
            if n_chars >= part_chars:
                yield (*key, part_index), turns
                part_index, turns, n_chars = part_index + 1, [], 0
            turns.append((role, text))
            n_chars += len(role) + len(text) + 1
        yield (*key, part_index), turns
