"""Tests for scoring and keyword rules against hand-calculated results for a small set of posts."""

import pytest

from tests.support import (
    NOW,
    assert_same_rows,
    parse_utc,
    create_df,
    post,
    collect_rows,
)
from trendlens.functions.aggregates import partial_sum
from trendlens.functions.scoring import ScoringConfig
from trendlens.functions.words import KeywordRule
from trendlens.operators import keywords, summaries, trends
from trendlens.operators.posts import recent_posts


@pytest.fixture(scope="module")
def posts(spark):
    def make_posts(count: int, *fields: object) -> list[dict]:
        return [post(*fields) for _ in range(count)]

    half_hours = ("21:00", "21:30", "22:00", "22:30", "23:00")
    return create_df(
        spark,
        [
            *[post("Solar grid record", time, 425, 10) for time in half_hours],
            post("Solar grid record", "20:59:59", 9999, 0),
            *make_posts(4, "solar grid record", "23:30", 1000, 0),
            *make_posts(5, "Chip deal with rivals", "23:00", 175, 10),
            *make_posts(4, "Rain, rain rain", "23:00:00.9", 25, 10),
            post("Rain, rain rain", "23:00:01.1", 25, 10),
            *make_posts(5, "A new app", "22:00", -10, 0),
            *make_posts(5, "Mute poll", "22:00", 900, None),
        ],
    )


def test_status_thresholds_are_inclusive(posts):
    ranked_df = trends.rank_trends(trends.detect_trends(recent_posts(posts, NOW)))
    metrics_df = ranked_df.select(
        "title", "mentions", "total_score", "trend_score", "status", "velocity"
    )
    assert collect_rows(metrics_df) == [
        ("Solar grid record", 5, 2125, 10.0, "viral", 2.5),
        ("Chip deal with rivals", 5, 875, 5.0, "rising", 5.0),
        ("Rain, rain rain", 5, 125, 2.0, "emerging", 18000.0),
        ("A new app", 5, -50, 0.55, "normal", 5.0),
        ("Mute poll", 5, 4500, None, "normal", 5.0),
    ]


def test_keywords_count_occurrences_and_keep_punctuation(posts):
    top_keywords_df = keywords.top_keywords(
        keywords.keyword_counts(recent_posts(posts, NOW)), k=9
    )
    assert collect_rows(top_keywords_df) == [
        (1, "rain", 10, 250),
        (2, "grid", 9, 6125),
        (3, "record", 9, 6125),
        (4, "solar", 9, 6125),
        (5, "chip", 5, 875),
        (6, "deal", 5, 875),
        (7, "mute", 5, 4500),
        (8, "poll", 5, 4500),
        (9, "rain,", 5, 125),
    ]


def test_keyword_counts_from_topic_aggregates_match_counts_from_posts(posts):
    topics_df = trends.topic_metrics(
        posts, also=[partial_sum("engagement.score").alias("score")]
    )
    counts_df = keywords.topic_keyword_counts(topics_df)
    assert_same_rows(
        collect_rows(counts_df), collect_rows(keywords.keyword_counts(posts))
    )


def test_timeline_is_sorted_by_hour(posts):
    assert collect_rows(summaries.hourly_timeline(posts, NOW)) == [
        ("2024-01-30 20:00", 1, 9999),
        ("2024-01-30 21:00", 2, 850),
        ("2024-01-30 22:00", 12, 5300),
        ("2024-01-30 23:00", 15, 5425),
    ]


def test_categories_are_sorted_by_count_desc_with_nulls_last_on_ties(spark):
    categories = ["b", "b", None, "a", "B", ""]
    counts_df = summaries.category_distribution(
        create_df(spark, [post("x", category=category) for category in categories])
    )
    assert collect_rows(counts_df) == [("b", 2), ("", 1), ("B", 1), ("a", 1), (None, 1)]


def test_lookback_keeps_future_posts_and_drops_null_timestamps(spark):
    posts_df = create_df(
        spark, [post("future", parse_utc("2024-02-05T00:00")), post("undated", None)]
    )
    assert collect_rows(recent_posts(posts_df, NOW).select("title")) == [("future",)]


def test_weights_thresholds_and_min_mentions_are_configurable(posts):
    scoring = ScoringConfig(
        per_upvote=1, per_mention=0, per_comment=0, viral_from=4, rising_from=2
    )
    trends_df = trends.detect_trends(
        recent_posts(posts, NOW), min_mentions=4, scoring=scoring
    )
    assert collect_rows(
        trends.leaderboard(trends_df, 2).select("title", "trend_score", "status")
    ) == [
        ("solar grid record", 4.0, "viral"),
        ("Solar grid record", 2.125, "rising"),
    ]


def test_short_stop_words_are_filtered_when_min_length_is_lowered(spark):
    posts_df = create_df(spark, [post("A new app for the car")])

    def extract_keywords(rule: KeywordRule) -> set[str]:
        return {row.word for row in keywords.keyword_counts(posts_df, rule).collect()}

    assert extract_keywords(KeywordRule(min_length=1)) == {"app", "car"}
    assert extract_keywords(KeywordRule(min_length=3, stop_words=[])) == {
        "new",
        "app",
        "for",
        "the",
        "car",
    }


def test_score_overflow_does_not_affect_other_topics(spark):
    rows = [
        post("absurd", score=2**63 - 1),
        post("absurd"),
        post("sane", score=1000, comments=0),
    ]
    trends_df = trends.detect_trends(create_df(spark, rows), min_mentions=1)
    assert_same_rows(
        collect_rows(trends_df.select("title", "total_score", "trend_score")),
        [("absurd", None, None), ("sane", 1000, 4.15)],
    )


def test_duplicate_posts_inflate_trend_score(spark):
    duplicate_posts = [
        post(
            "Echo",
            score=100 * n,
            comments=10,
            url="same",
            collected_at=parse_utc(f"22:0{n}"),
        )
        for n in range(1, 6)
    ]
    unique_posts = [
        post("Real", score=100, comments=10, url=f"own{n}") for n in range(5)
    ]
    assert_same_rows(
        collect_rows(
            trends.repeat_inflation(create_df(spark, duplicate_posts + unique_posts))
        ),
        [
            ("Echo", 5, 7.5, "rising", 1, 2.3, None),
            ("Real", 5, 3.5, "emerging", 5, 3.5, "emerging"),
        ],
    )
