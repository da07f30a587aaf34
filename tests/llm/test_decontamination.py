"""Test benchmark contamination detection. Items, documents and edits are synthetic."""

import random

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    create_documents_df,
    apply_random_edits,
    generate_words,
    table,
)
from tests.support import assert_same_rows, collect_rows
from trendlens.llm import decontamination
from trendlens.llm.alignment import align
from trendlens.llm.decontamination import (
    MatchRule,
    drop_contaminated,
    find_contamination,
)
from trendlens.llm.queries import benchmark_contamination

QUESTION = "A train leaves the station at noon and runs ninety miles east before it stops for coal"


def items(spark, rows):
    return table(spark, "item_id long, text string", rows)


def compute_reference_alignment_score(item, passage):
    best_score, prev_row = 0, [0] * (len(passage) + 1)
    for item_word in item:
        row = [0]
        for i, passage_word in enumerate(passage):
            diagonal_score = prev_row[i] + (2 if item_word == passage_word else -1)
            row.append(max(0, diagonal_score, prev_row[i + 1] - 1, row[i] - 1))
        best_score, prev_row = max(best_score, *row), row
    return best_score


@settings(deadline=None, database=None, derandomize=True, max_examples=300)
@given(*[st.lists(st.integers(0, 4), max_size=25)] * 2)
def test_alignment_score_and_span_match_full_matrix_reference(item, passage):
    alignment = align(np.array(item), np.array(passage))
    assert (alignment.score if alignment else 0) == compute_reference_alignment_score(
        item, passage
    )
    assert not alignment or alignment.score == compute_reference_alignment_score(
        item, passage[alignment.start : alignment.end]
    )


@pytest.mark.parametrize("block_bytes", [2**20, 700])
def test_edited_copy_scores_match_brute_force_alignment(
    spark, monkeypatch, block_bytes
):
    monkeypatch.setattr(decontamination, "BENCHMARK_BLOCK_BYTES", block_bytes)
    rng = random.Random(2)
    benchmark_items = [generate_words(rng, rng.randint(20, 50)) for _ in range(10)]
    texts = [generate_words(rng, 80) for _ in range(60)]
    for text, item in zip(texts, benchmark_items * 4):
        position = rng.randint(0, 80)
        text[position:position] = apply_random_edits(
            rng, item, rng.randint(0, len(item) // 5)
        )
    expected = [
        (doc_id, item_id, score)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(benchmark_items)
        if (score := compute_reference_alignment_score(item, text))
        >= MatchRule().min_score(len(item))
    ]
    corpus_df = create_documents_df(spark, enumerate(map(" ".join, texts)))
    matches_df = find_contamination(
        corpus_df, items(spark, enumerate(map(" ".join, benchmark_items)))
    )
    assert len(expected) == 40
    assert_same_rows(
        collect_rows(matches_df.select("doc_id", "item_id", "score")), expected
    )


@pytest.fixture(scope="module")
def odd_tables(spark):
    first_fragment = QUESTION[:27]
    second_fragment = QUESTION[27:59]
    doc_rows = [
        (1, f"Quiz:\n{QUESTION.upper().replace(' ', ', ')}!"),
        (2, "filler " * 200_000 + QUESTION.replace("ninety", "some forty")),
        (3, f"{QUESTION} {'filler ' * 99} {QUESTION}"),
        (3, f"{QUESTION} {'filler ' * 99} {QUESTION}"),
        (None, "say tiny little item"),
        *enumerate(
            [first_fragment, second_fragment, None, "", "too short", "tiny little"],
            start=4,
        ),
    ]
    benchmark_rows = [
        (1, QUESTION),
        (1, QUESTION),
        (None, "Tiny little item"),
        (3, None),
        (4, "too short"),
    ]
    return create_documents_df(spark, doc_rows), items(spark, benchmark_rows)


def test_handles_edge_case_documents_and_items(odd_tables):
    assert_same_rows(
        collect_rows(find_contamination(*odd_tables)),
        [
            (1, 1, 34, 1.0, 1, 18),
            (2, 1, 30, 30 / 34, 200_000, 200_018),
            (None, None, 6, 1.0, 1, 4),
        ]
        + [(3, 1, 34, 1.0, 0, 17)] * 2,
    )


def test_keeps_uncontaminated_rows_unchanged(odd_tables):
    clean_df = odd_tables[0].filter("doc_id >= 4")
    assert_same_rows(
        collect_rows(drop_contaminated(*odd_tables)), collect_rows(clean_df)
    )


def test_detects_item_with_high_document_frequency(spark):
    corpus_df = create_documents_df(
        spark, [(n, f"number {n} {QUESTION}") for n in range(5000)]
    )
    assert find_contamination(corpus_df, items(spark, [(1, QUESTION)])).count() == 5000


def test_detects_all_long_excerpts_regardless_of_word_frequency(spark):
    rng = random.Random(4)
    common_words = [f"common{n}" for n in range(30)]
    item = [*(f"rare{n}" for n in range(12)), *common_words]
    excerpts = [item[start : start + 13] for start in range(len(item) - 12)]
    shuffled_texts = [rng.sample(common_words, 30) for _ in range(2000)]
    corpus_df = create_documents_df(
        spark, enumerate(map(" ".join, excerpts + shuffled_texts))
    )
    matches_df = find_contamination(corpus_df, items(spark, [(1, " ".join(item))]))
    assert sorted(row.doc_id for row in matches_df.collect()) == list(
        range(len(excerpts))
    )


@pytest.mark.parametrize("block_bytes", [2**20, 20_000])
def test_shared_passage_matches_every_item_containing_it(
    spark, monkeypatch, block_bytes
):
    monkeypatch.setattr(decontamination, "BENCHMARK_BLOCK_BYTES", block_bytes)
    rng = random.Random(6)
    passage = generate_words(rng, 200)
    questions = [[f"q{item_id}x{n}" for n in range(10)] for item_id in range(60)]
    benchmark_items = [
        question[: n % 3] + passage + question[n % 3 :]
        for n, question in enumerate(questions)
    ]
    texts = [
        passage,
        passage[90:103],
        apply_random_edits(rng, passage[:60], 6),
        passage[90:102],
    ]
    scores = [compute_reference_alignment_score(passage, text) for text in texts]
    assert scores[:2] == [400, 26]
    corpus_df = create_documents_df(spark, enumerate(map(" ".join, texts)))
    benchmark_df = items(spark, enumerate(map(" ".join, benchmark_items)))
    matches_df = find_contamination(corpus_df, benchmark_df).select(
        "doc_id", "item_id", "score"
    )
    expected = [
        (doc_id, item_id, scores[doc_id])
        for doc_id in range(3)
        for item_id in range(60)
    ]
    assert_same_rows(collect_rows(matches_df), expected)
    assert [
        row.doc_id for row in drop_contaminated(corpus_df, benchmark_df).collect()
    ] == [3]


def test_empty_inputs_return_no_matches(spark, odd_tables):
    corpus_df, benchmark_df = odd_tables
    assert (
        find_contamination(create_documents_df(spark, []), benchmark_df).collect() == []
    )
    assert drop_contaminated(corpus_df, items(spark, [])).count() == corpus_df.count()


def test_flags_exactly_the_sample_documents_containing_an_item(spark, sample_dir):
    doc_rows = collect_rows(
        pq.read_table(f"{sample_dir}/documents.parquet", columns=["doc_id", "text"])
    )
    benchmark_rows = collect_rows(pq.read_table(f"{sample_dir}/benchmark.parquet"))

    def normalize_text(text):
        return "".join(filter(str.isalpha, text.casefold()))

    doc_rows, benchmark_rows = (
        [(row_id, normalize_text(text)) for row_id, text in rows]
        for rows in (doc_rows, benchmark_rows)
    )
    expected = [
        (doc_id, item_id)
        for doc_id, text in doc_rows
        for item_id, item in benchmark_rows
        if item in text
    ]
    matches_df = benchmark_contamination(spark, sample_dir).select("doc_id", "item_id")
    assert expected and sorted(collect_rows(matches_df)) == expected
