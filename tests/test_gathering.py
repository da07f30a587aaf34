"""Tests that fan-out joins return complete results and expand rows only after the shuffle."""

import pytest

from tests.support import NOW, assert_same_rows, create_df, post, collect_rows
from tests.test_physical_plans import explain_plan
from trendlens.algorithms import skew
from trendlens.models.categories import predict_categories
from trendlens.models.similarity import related_words


def assert_same_without_shuffling_joined_rows(monkeypatch, build_query, expr_prefix):
    """Assert that results are unchanged when only part of the table can be broadcast.

    The plan must also have no shuffle between the partial and final sums.
    """
    expected = collect_rows(build_query())
    monkeypatch.setattr(skew, "BROADCAST_BYTES", 400)
    result_df = build_query()
    plan_text = explain_plan(result_df, "simple")
    assert (
        "Exchange"
        not in plan_text[
            plan_text.index(f"sum({expr_prefix}") : plan_text.index(
                f"partial_sum({expr_prefix}"
            )
        ]
    )
    assert_same_rows(collect_rows(result_df), expected)


def test_category_scores_are_not_shuffled(spark, monkeypatch):
    training_posts = [
        post(f"common word{n}", category=f"kind{n % 3}") for n in range(12)
    ]
    posts_df = create_df(
        spark, training_posts + [post(f"common word{n} again", None) for n in range(14)]
    )
    assert_same_without_shuffling_joined_rows(
        monkeypatch, lambda: predict_categories(posts_df, NOW), "evidence"
    )


def test_related_word_weight_products_are_not_shuffled(spark, monkeypatch):
    posts_df = create_df(
        spark, [post(f"word{n % 5} term{n % 7} name{n % 4}") for n in range(30)]
    )
    keywords_df = create_df(
        spark, [{"keyword": k} for k in ("word1", "Word1!", "term2")], "keyword string"
    )
    assert_same_without_shuffling_joined_rows(
        monkeypatch, lambda: related_words(posts_df, keywords_df, k=20), "(weight"
    )
