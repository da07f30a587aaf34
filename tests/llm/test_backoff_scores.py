"""Test Stupid Backoff scores against a recursive reference implementation."""

import math
import random
import re
from collections import Counter

import pytest

from tests.llm.corpus import create_documents_df, apply_random_edits, generate_words
from tests.support import assert_same_rows, collect_rows
from trendlens.llm.backoff_scores import compute_backoff_scores


def tokenize_words(text):
    return tuple(re.findall("[a-z0-9\x80-\U0010ffff]+", (text or "").lower()))


def count_ngrams(text, order):
    words = tokenize_words(text)
    return Counter(
        words[end - n : end]
        for end in range(1, len(words) + 1)
        for n in range(min(end, order) + 1)
    )


def compute_reference_scores(rows, corpus, order, leave_own_out):
    counts = sum((count_ngrams(text, order) for _, text in corpus), Counter())

    def score_ngram(ngram, held_out_counts):
        if count := counts[ngram] - held_out_counts[ngram]:
            return count / (counts[ngram[:-1]] - held_out_counts[ngram[:-1]])
        return 0.4 * (
            score_ngram(ngram[1:], held_out_counts)
            if len(ngram) > 1
            else 1 / (counts[()] - held_out_counts[()] + 1)
        )

    for doc_id, text in rows:
        words, held_out_counts = tokenize_words(text), (
            count_ngrams(text, order) if leave_own_out else Counter()
        )
        ngrams = [words[max(end - order, 0) : end] for end in range(1, len(words) + 1)]
        log10_score = math.fsum(
            math.log10(score_ngram(ngram, held_out_counts)) for ngram in ngrams
        )
        oov_count = sum(counts[word,] == held_out_counts[word,] for word in words)
        yield doc_id, len(words), oov_count, log10_score, (
            10 ** (-log10_score / len(words)) if words else None
        )


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    texts = [generate_words(rng, rng.randint(1, 80), 40) for _ in range(60)]
    texts += [
        apply_random_edits(rng, texts[0], 3),
        generate_words(rng, 70_000),
        ["w1"] * 70_000,
    ]
    doc_rows = list(
        enumerate([*map(" ".join, texts), None, "", "?!", "W1, w2. ÉTÉ", "été"])
    )
    return [*doc_rows, doc_rows[3], (None, "w1 w2 w3")]


@pytest.mark.parametrize("order", [1, 3, 5])
def test_leave_one_out_scores_match_reference(spark, rows, order):
    scores_df = compute_backoff_scores(
        create_documents_df(spark, rows), order=order, block_bytes=30_000
    )
    assert_same_rows(
        collect_rows(scores_df),
        list(compute_reference_scores(rows, rows, order, leave_own_out=True)),
    )


@pytest.mark.parametrize("corpus_size", [0, 30])
def test_scores_documents_against_separate_corpus(spark, rows, corpus_size):
    corpus, eval_rows = rows[:corpus_size], rows[25:]
    scores_df = compute_backoff_scores(
        create_documents_df(spark, eval_rows), create_documents_df(spark, corpus)
    )
    assert_same_rows(
        collect_rows(scores_df),
        list(compute_reference_scores(eval_rows, corpus, 3, leave_own_out=False)),
    )


def test_score_matches_hand_computed_value(spark):
    corpus_df = create_documents_df(
        spark, [(1, "the cat sat"), (2, "the cat ran"), (3, "dog sat")]
    )
    (result,) = compute_backoff_scores(
        create_documents_df(spark, [(9, "The cat sat dog")]), corpus_df
    ).collect()
    assert 10**result.log10_score == pytest.approx(
        2 / 8 * 2 / 2 * 1 / 2 * (0.4 * 0.4 * 1 / 8)
    )


def test_empty_input_returns_no_scores(spark):
    assert compute_backoff_scores(create_documents_df(spark, [])).collect() == []
