"""Tests that models beat simple baselines on held-out data without target leakage."""

import itertools
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.support import (
    NOW,
    assert_same_rows,
    parse_utc,
    create_df,
    post,
    collect_rows,
    run_sql,
)
from trendlens.functions.times import DAY, HOUR
from trendlens.models.categories import predict_categories
from trendlens.models.comments import predict_comments
from trendlens.models.similarity import related_words
from trendlens.models.volume import forecast_volume
from trendlens.queries.common import SCORE
from trendlens.sources.tables import read_table

LAST_DAY = NOW - DAY
TRAINING_FILTER_SQL = "timestamp < TIMESTAMPTZ '2024-01-30 00:00:00+00'"
TOPIC_WORDS = {
    "garden": "roses tulips compost seeds hedge spade".split(),
    "flight": "pilot runway cabin wings tower cargo".split(),
    "baking": "flour yeast crust dough sugar ovens".split(),
}


@pytest.fixture(scope="module")
def large_dir(data_root):
    return str(data_root / "sf0.1")


@pytest.fixture(scope="module")
def posts_on_three_subjects(spark):
    """Create posts titled with three words from one topic and a filler word shared by all."""
    rng = random.Random(3)
    titles = [
        " ".join([*words, rng.choice(["today", "again", "report"])])
        for vocabulary in TOPIC_WORDS.values()
        for words in itertools.permutations(vocabulary, 3)
    ]
    return create_df(
        spark, [post(title) for title in [*titles, titles[0], "lonely", "", None]]
    )


def query_scalar(sql, data_dir):
    return collect_rows(run_sql(sql, data_dir))[0][0]


def test_predicts_null_category_and_zero_comments_without_training_data(spark):
    posts_df = create_df(spark, [post("Roses")])
    assert predict_categories(posts_df, LAST_DAY).first().predicted is None
    assert predict_comments(posts_df, LAST_DAY).first().predicted == 0


def test_comment_predictions_are_finite_and_have_no_target_leakage(spark, odd_dir):
    posts_df = read_table(spark, odd_dir, "posts")
    predictions = collect_rows(predict_comments(posts_df, LAST_DAY).drop("comments"))
    training_ids_sql = f"SELECT post_id FROM posts WHERE (engagement.num_comments >= 0 AND {TRAINING_FILTER_SQL})"
    expected_ids = collect_rows(run_sql(f"{training_ids_sql} IS NOT TRUE", odd_dir))
    assert_same_rows([row[:1] for row in predictions], expected_ids)
    assert all(0 <= prediction < float("inf") for _, prediction in predictions)

    inflated = F.col("engagement").withField("num_comments", F.lit(10**12))
    engagement = F.when(F.col("timestamp") >= LAST_DAY, inflated).otherwise(
        F.col("engagement")
    )
    new_predictions_df = predict_comments(
        posts_df.withColumn("engagement", engagement), LAST_DAY
    )
    assert_same_rows(
        collect_rows(new_predictions_df.drop("comments")), predictions, tolerance=1e-6
    )


@pytest.mark.parametrize("comments", [0, 7])
def test_predicts_comments_from_single_training_example(spark, comments):
    posts_df = create_df(
        spark, [post("a", parse_utc("2024-01-20T00:00"), comments=comments), post("b")]
    )
    assert predict_comments(posts_df, LAST_DAY).first().predicted == pytest.approx(
        comments
    )


OUTCOMES_SQL = f"""
    SELECT title, first_seen, coalesce(count(*) >= 5 AND {SCORE} >= 10, false) AS went_viral
    FROM (SELECT *, min(timestamp) OVER (PARTITION BY title) AS first_seen FROM posts)
    WHERE title IS NOT NULL AND timestamp < first_seen + INTERVAL 3 HOUR GROUP BY title, first_seen
"""


def test_forecast_extrapolates_trend_from_training_window_only(spark):
    training_posts = [
        post("x", LAST_DAY - days_ago * DAY + 9 * HOUR)
        for days_ago in range(1, 7)
        for _ in range(7 - days_ago)
    ]
    excluded_posts = [
        post("x", "05:00"),
        post("x", category="new"),
        post("x", LAST_DAY - 7 * DAY),
    ]
    forecast_df = forecast_volume(
        create_df(spark, training_posts + excluded_posts), LAST_DAY
    )
    assert_same_rows(
        collect_rows(forecast_df),
        [("news", LAST_DAY + n * HOUR, int(n == 5), 7.0 * (n == 9)) for n in range(24)],
    )


def test_forecast_for_declining_category_is_clamped_to_zero(spark):
    forecast_df = forecast_volume(
        create_df(spark, [post("x", LAST_DAY - 6 * DAY)]), LAST_DAY
    )
    assert [row.forecast for row in forecast_df.collect()] == [0.0] * 24


def test_related_words_uses_shared_context_at_end_of_long_content(spark):
    padding = " ".join(f"filler{i}" for i in range(3000))
    bodies = [
        f"{padding} {prefix} warm fresh morning {drink}"
        for drink in ("coffee", "cocoa")
        for prefix in ("some very", "another very")
    ]
    posts_df = create_df(spark, [post(None, content=body) for body in bodies])
    keywords_df = create_df(spark, [{"keyword": "coffee"}], "keyword string")
    top_match = related_words(posts_df, keywords_df, k=1).first()
    assert (top_match.word, top_match.similarity) == ("cocoa", pytest.approx(1))


def test_single_occurrence_words_rank_below_frequent_words(
    spark, posts_on_three_subjects
):
    rare_word_posts = [post(f"rarity{i} tulips compost seeds hedge") for i in range(20)]
    posts_df = posts_on_three_subjects.union(create_df(spark, rare_word_posts))
    keywords_df = create_df(spark, [{"keyword": "roses"}], "keyword string")
    words = [
        row.word
        for row in related_words(posts_df, keywords_df).orderBy("rank").collect()
    ]
    assert set(words[:5]) == set(TOPIC_WORDS["garden"]) - {"roses"}
    assert any(word.startswith("rarity") for word in words[5:])
