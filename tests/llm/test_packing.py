"""Tests that tokenization and packing preserve all tokens and keep the sequence count low."""

import math
import random
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import create_documents_df, generate_words, table
from tests.support import assert_same_rows, collect_rows
from trendlens.llm.packing import (
    assemble_sequences,
    best_two_fit,
    pack_chunks,
    tokenize_and_chunk,
)
from trendlens.llm.queries import packed_sequences
from trendlens.llm.tokenization import TextEncoder, tokenizer_file

FRAGMENTS = [
    *"aZ9 \t\n\x0b\x1c\xa0.,!'()<|ÉßÿÞ×µİΣ\u0301日🌱",
    "'s",
    "The",
    "<|endoftext|>",
]

hypothesis_settings = settings(
    deadline=None, database=None, derandomize=True, max_examples=200
)


@pytest.fixture(scope="module")
def vocabulary():
    return tokenizer_file("word_bpe_49k.json")


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def encoders(request):
    tokenizer_json = Path(tokenizer_file(request.param)).read_text()
    encoder = TextEncoder(tokenizer_json)
    assert encoder.works_by_word == request.param.startswith("word")
    return encoder, Tokenizer.from_str(tokenizer_json)


def compute_reference_chunks(tokenizer_path, rows, capacity):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for chunk_index, start in enumerate(range(0, len(ids), capacity)):
            chunk = ids[start : start + capacity]
            yield doc_id, chunk_index, start, len(chunk), chunk.tobytes()


def assert_contiguous(sequence_ids, offsets, lengths, capacity):
    end_offsets = {}
    for sequence_id, offset, length in sorted(zip(sequence_ids, offsets, lengths)):
        assert offset == end_offsets.get(sequence_id, 0)
        end_offsets[sequence_id] = offset + length
    assert max(end_offsets.values(), default=0) <= capacity


@hypothesis_settings
@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), min_size=1
    )
)
@example(texts=["", " ".join(f"a{chr(code)} {chr(code)}." for code in range(0x250))])
def test_encoder_matches_reference_tokenizer(encoders, texts):
    encoder, tokenizer = encoders
    ((ids, counts),) = encoder.encode(pa.array(texts))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [
        text_ids.tolist() for text_ids in np.split(ids, counts.cumsum()[:-1])
    ] == expected


def test_best_two_fit_replaces_shortest_chunk_with_two_shorter_chunks():
    # First-fit decreasing needs three bins: 5 + 4, 4 + 3 + 2, and 2.
    bins, offsets = best_two_fit(np.array([5, 4, 4, 3, 2, 2]), 10)
    assert (bins.tolist(), offsets.tolist()) == ([0, 1, 1, 0, 0, 1], [0, 0, 4, 5, 8, 8])


@hypothesis_settings
@given(lengths=st.lists(st.integers(1, 30), max_size=80))
def test_bins_are_contiguous_and_cannot_be_merged(lengths):
    bins, offsets = best_two_fit(np.array(lengths, np.int64), 30)
    assert_contiguous(bins, offsets, lengths, 30)
    loads = np.sort(np.bincount(bins, lengths))
    assert len(loads) < 2 or loads[0] + loads[1] > 30


def test_packing_preserves_all_tokens_of_edge_case_documents(spark, vocabulary):
    rng = random.Random(4)
    texts = [" ".join(generate_words(rng, rng.randint(1, 20))) for _ in range(200)]
    rows = [
        *enumerate([*texts, None, "", "a " * 63, "a " * 64, "é" * 30_000]),
        (0, texts[0]),
    ]
    rows.append((None, "no id"))
    chunks_df = tokenize_and_chunk(
        create_documents_df(spark, rows), vocabulary, capacity=64, end_id=1
    )
    packed_df = pack_chunks(chunks_df, 64, pieces_per_shard=100)
    packed_rows = collect_rows(packed_df)
    assert_same_rows(
        [row[:5] for row in packed_rows],
        list(compute_reference_chunks(vocabulary, rows, 64)),
    )

    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    assert all(len(row.ids) == 4 * row.length <= 4 * 64 for row in sequences.values())
    for *_, length, ids, sequence_id, offset in packed_rows:
        assert sequences[sequence_id].ids[4 * offset : 4 * (offset + length)] == ids


def test_packing_preserves_extra_columns_and_leaves_invalid_lengths_unassigned(spark):
    chunks_df = table(
        spark, "length int, offset string", [(n, "old") for n in (4, 6, 0, 11, None)]
    )
    packed_df = pack_chunks(chunks_df, 10)
    assert_same_rows(
        collect_rows(packed_df.select("length", "offset", "number")),
        [(6, 0, "extra"), (4, 6, "extra")]
        + [(n, None, "extra") for n in (0, 11, None)],
    )


def test_empty_input_returns_no_chunks(spark, vocabulary):
    assert (
        pack_chunks(
            tokenize_and_chunk(create_documents_df(spark, []), vocabulary, 8, 1), 8
        ).collect()
        == []
    )


def test_packing_is_near_optimal_on_sample_documents(spark, sample_dir, vocabulary):
    rows = collect_rows(
        pq.read_table(f"{sample_dir}/documents.parquet", columns=["doc_id", "text"])
    )
    expected = [
        (*chunk[:4], zlib.crc32(chunk[4]))
        for chunk in compute_reference_chunks(vocabulary, rows, 4096)
    ]
    packed_rows = collect_rows(packed_sequences(spark, sample_dir))
    assert_same_rows([row[:5] for row in packed_rows], expected)
    _, _, _, lengths, _, sequence_ids, offsets = zip(*packed_rows)
    assert_contiguous(sequence_ids, offsets, lengths, 4096)
    assert len(set(sequence_ids)) <= math.ceil(sum(lengths) / 4096) + 1
