"""Test PPM code lengths against a byte-by-byte reference coder. Training texts are synthetic."""

import math
import tracemalloc
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import create_documents_df, table
from tests.support import assert_same_rows, collect_rows
from trendlens.llm import language_id
from trendlens.llm.language_id import (
    filter_by_language_confidence,
    train_language_models,
    predict_language,
)
from trendlens.llm.queries import document_languages

ORDER = 3
TRAINING_ROWS = [
    ("en", "the cat and the dog walk through the garden with their mother"),
    ("en", "the weather is rather nice this morning"),
    ("en", "the weather is rather nice this morning"),
    ("de", "die Katze und der Hund gehen über die schöne Straße zur Schule"),
    ("de", "x"),
    ("de", ""),
    ("de", None),
    ("none", None),
    (None, "zzz zzz zzz"),
]


def create_labelled_df(spark, rows):
    return table(spark, "lang string, text string", rows)


def compute_reference_code_length(lang, text):
    """Compute the PPM code length byte by byte, using escape method C with exclusion."""
    context_counts = defaultdict(Counter)
    for data in (
        b" " * ORDER + (train_text or "").encode()
        for label, train_text in TRAINING_ROWS
        if label == lang
    ):
        for end in range(ORDER, len(data)):
            for depth in range(ORDER + 1):
                context_counts[data[end - depth : end]][data[end]] += 1

    def compute_probability(context, byte, excluded):
        if context is None:
            return 1 / (256 - len(excluded))
        counts = context_counts[context]
        backoff_context = context[1:] if context else None
        total = sum(
            count for symbol, count in counts.items() if symbol not in excluded
        ) + len(counts)
        if byte in counts:
            return counts[byte] / total
        escape_prob = len(counts) / total if counts else 1
        return escape_prob * compute_probability(
            backoff_context, byte, excluded | set(counts)
        )

    data = b" " * ORDER + text.encode()
    positions = range(ORDER, len(data))
    return -sum(
        math.log2(compute_probability(data[n - ORDER : n], data[n], set()))
        for n in positions
    )


@pytest.fixture(scope="module")
def models(spark):
    return train_language_models(create_labelled_df(spark, TRAINING_ROWS), ORDER)


@pytest.mark.parametrize("window_bytes", [1, 7, language_id.WINDOW_BYTES])
def test_code_lengths_match_reference(spark, monkeypatch, window_bytes):
    monkeypatch.setattr(language_id, "WINDOW_BYTES", window_bytes)
    models = train_language_models(create_labelled_df(spark, TRAINING_ROWS), ORDER)
    texts = ["the other garden", "", "über die Katzen", "日本\x00語", "t", "zzz"]
    expected = [
        [compute_reference_code_length(lang, text) for lang in ("de", "en")]
        for text in texts
    ]
    assert list(models.trees) == ["de", "en"]
    np.testing.assert_allclose(models.code_lengths(pa.array(texts)), expected)


def test_peak_memory_is_bounded_for_large_text(models):
    text = pa.array(["the weather " * 4_000_000])
    tracemalloc.start()
    try:
        models.code_lengths(text)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 5 * text.nbytes


@pytest.mark.parametrize("max_nodes", [40, 10**6])
def test_next_byte_probabilities_sum_to_one(spark, max_nodes):
    models = train_language_models(
        create_labelled_df(spark, TRAINING_ROWS), max_nodes=max_nodes
    )
    for context in (b"", b"the", b" ga", b"qqq"):
        extended_bits = models.code_lengths(
            pa.array([context + bytes([byte]) for byte in range(256)])
        )
        context_bits = models.code_lengths(pa.array([context]))
        np.testing.assert_allclose(np.exp2(context_bits - extended_bits).sum(axis=0), 1)


def predicted(spark, models, texts):
    df = create_documents_df(spark, enumerate(texts))
    df = df.select("doc_id", predict_language(spark, models, "text").alias("found"))
    return [
        (row.found.lang_pred, round(row.found.score, 2)) for row in sorted(df.collect())
    ]


def test_handles_edge_case_texts_and_scores_long_text_in_full(spark, models):
    long_text = "the weather " * 100_000 + "die Katze und der Hund " * 200_000
    texts = [None, "", "12 ?!", "the mother", "the mother", long_text]
    assert predicted(spark, models, texts) == [("und", 0)] * 3 + [("en", 1)] * 2 + [
        ("de", 1)
    ]


def test_detects_minority_language_with_imbalanced_training_data(spark):
    english = TRAINING_ROWS[0][1]
    german = TRAINING_ROWS[3][1]
    training_df = create_labelled_df(
        spark, [("en", " ".join([english] * 1000)), ("de", german)]
    )
    models = train_language_models(training_df, max_nodes=120)
    assert (
        sum(len(level.grams) for tree in models.trees.values() for level in tree) == 120
    )
    assert [lang for lang, _ in predicted(spark, models, [english, german])] == [
        "en",
        "de",
    ]


def test_tie_picks_first_language_and_untrained_model_returns_undetermined(spark):
    identical_models = train_language_models(
        create_labelled_df(spark, [("b", "same"), ("a", "same")])
    )
    assert predicted(spark, identical_models, ["some"]) == [("a", 0.5)]
    assert predicted(
        spark, train_language_models(create_labelled_df(spark, [])), ["some"]
    ) == [("und", 0)]
    assert predicted(spark, identical_models, []) == []


def test_keeps_only_rows_in_trained_languages(spark, models):
    input_df = create_documents_df(
        spark, enumerate(["the garden", "die Schule", None, "1 2", "日本語の文章です"])
    )
    assert_same_rows(
        collect_rows(filter_by_language_confidence(input_df, models)),
        collect_rows(input_df.where("doc_id < 2")),
    )


def test_accuracy_on_held_out_sample_documents(spark, sample_dir):
    sample_pdf = pq.read_table(f"{sample_dir}/documents.parquet").to_pandas()
    result_pdf = document_languages(spark, sample_dir).toPandas().merge(sample_pdf)
    assert result_pdf.held_out.tolist() == [
        zlib.crc32(b"%d" % doc_id) % 4 == 2 for doc_id in result_pdf.doc_id
    ]
    assert (result_pdf.lang_pred == result_pdf.lang)[result_pdf.held_out].mean() >= 0.98
    assert len(result_pdf) == len(sample_pdf) and result_pdf.score.between(0, 1).all()
