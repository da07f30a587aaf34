"""Trend detection. A topic is an exact title; a trend is a topic meeting the mention threshold."""

from collections.abc import Sequence
from datetime import datetime
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendlens.algorithms.ranking import top_k, top_k_per_group
from trendlens.algorithms.skew import null_safe_join
from trendlens.functions.aggregates import (
    exact_sum,
    merge_partial_sums,
    finalize_sum,
    partial_sum,
)
from trendlens.functions.scoring import (
    DEFAULT_SCORING,
    STATUSES,
    ScoringConfig,
    span_hours,
    velocity,
)
from trendlens.functions.times import hours_before, utc_date
from trendlens.functions.words import normalize_text
from trendlens.operators.posts import deduplicate_posts, filter_not_null, recent_posts
from trendlens.settings import MIN_MENTIONS

TOTAL_COLUMNS = ("mentions", "total_score", "total_comments")


def engagement_totals() -> list[Column]:
    """Return the aggregate expressions over posts used to compute a trend score."""
    return [
        F.count("*").alias("mentions"),
        exact_sum("engagement.score").alias("total_score"),
        exact_sum("engagement.num_comments").alias("total_comments"),
    ]


def engagement_subtotals() -> list[Column]:
    """Return `engagement_totals` as partial aggregates, to be combined by `merged_totals`."""
    return [
        F.count("*").alias("mentions"),
        partial_sum("engagement.score").alias("total_score"),
        partial_sum("engagement.num_comments").alias("total_comments"),
    ]


def merged_totals(where: Column | None = None) -> list[Column]:
    """Merge `engagement_subtotals` into `engagement_totals`, optionally filtered by `where`."""
    mentions, score, comments = (
        F.col(name) if where is None else F.when(where, F.col(name))
        for name in TOTAL_COLUMNS
    )
    return [
        F.sum(mentions).alias("mentions"),
        finalize_sum(merge_partial_sums(score)).alias("total_score"),
        finalize_sum(merge_partial_sums(comments)).alias("total_comments"),
    ]


def topic_metrics(
    posts: DataFrame, within: Sequence[str] = (), also: Sequence[Column] = ()
) -> DataFrame:
    """Aggregate engagement, reach and time span per title.

    `within` adds grouping columns and `also` adds aggregate expressions.

    Skewed titles are partially aggregated before the shuffle. The two collected arrays grow with
    the number of distinct sources and subreddits, not with the number of posts.
    """
    mentions, total_score, total_comments = engagement_totals()
    return posts.groupBy("title", *within).agg(
        mentions,
        total_score,
        F.avg("engagement.score").alias("avg_score"),
        total_comments,
        F.avg("engagement.upvote_ratio").alias("avg_upvote_ratio"),
        F.sort_array(F.collect_set("source")).alias("sources"),
        F.sort_array(F.collect_set("subreddit")).alias("subreddits"),
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
        *also,
    )


def filter_significant_topics(
    topics: DataFrame, min_mentions: int | Column = MIN_MENTIONS
) -> DataFrame:
    """Return the topics with at least `min_mentions` mentions."""
    return topics.filter(F.col("mentions") >= min_mentions)


def with_score(
    topics: DataFrame, scoring: ScoringConfig = DEFAULT_SCORING
) -> DataFrame:
    """Add `trend_score` and `status`, computed from the `engagement_totals` columns."""
    score = scoring.score(
        F.col("total_score"), F.col("mentions"), F.col("total_comments")
    )
    scored_topics = topics.withColumn("trend_score", score)
    return scored_topics.withColumn("status", scoring.status(F.col("trend_score")))


def with_velocity(topics: DataFrame) -> DataFrame:
    """Add `time_diff_hours` (`first_seen` to `last_seen`) and `velocity` (mentions per hour)."""
    with_span = topics.withColumn(
        "time_diff_hours", span_hours("first_seen", "last_seen")
    )
    return with_span.withColumn(
        "velocity", velocity(F.col("mentions"), F.col("time_diff_hours"))
    )


def score_topics(
    metrics: DataFrame, scoring: ScoringConfig = DEFAULT_SCORING
) -> DataFrame:
    """Add score, time span, velocity and status to the output of `topic_metrics`."""
    return with_velocity(with_score(metrics, scoring)).select(
        *metrics.columns, "trend_score", "time_diff_hours", "velocity", "status"
    )


def detect_trends(
    posts: DataFrame,
    min_mentions: int = MIN_MENTIONS,
    scoring: ScoringConfig = DEFAULT_SCORING,
) -> DataFrame:
    """Return the trends in `posts` with all their metrics, in no particular order."""
    return score_topics(
        filter_significant_topics(topic_metrics(posts), min_mentions), scoring
    )


def rank_trends(trends: DataFrame) -> DataFrame:
    """Sort trends by descending score, breaking ties by title."""
    return trends.orderBy(*_trend_sort_order())


def leaderboard(trends: DataFrame, k: int = 10) -> DataFrame:
    """Return the top `k` trends with their key metrics."""
    key_metrics = trends.select(
        "title", "trend_score", "mentions", "status", "velocity"
    )
    return top_k(key_metrics, k, *_trend_sort_order())


def category_leaderboards(
    posts: DataFrame,
    k: int = 10,
    min_mentions: int = MIN_MENTIONS,
    scoring: ScoringConfig = DEFAULT_SCORING,
) -> DataFrame:
    """Return the top `k` trends per category and UTC day."""
    topics = (
        filter_not_null(posts, "timestamp", "title")
        .groupBy(utc_date("timestamp").alias("day"), "category", "title")
        .agg(*engagement_totals())
    )
    trends = with_score(filter_significant_topics(topics, min_mentions), scoring)
    trends = trends.drop("total_score", "total_comments")
    return top_k_per_group(trends, ["day", "category"], k, *_trend_sort_order())


def normalized_trends(
    posts: DataFrame,
    min_mentions: int = MIN_MENTIONS,
    scoring: ScoringConfig = DEFAULT_SCORING,
) -> DataFrame:
    """Detect trends, merging titles that differ only in case, punctuation or whitespace.

    `title` is the topic's most frequent variant and `spellings` is the number of variants.
    """
    topics = (
        posts.groupBy("title")
        .agg(*engagement_subtotals())
        .groupBy(normalize_text("title").alias("topic"))
        .agg(
            F.min_by("title", F.struct(-F.col("mentions"), "title")).alias("title"),
            F.count("*").alias("spellings"),
            *merged_totals(),
        )
    )
    trends = with_score(filter_significant_topics(topics, min_mentions), scoring)
    # A filter on `topic` would be pushed down, running the regex per post instead of per title.
    return trends.filter(normalize_text("title") != "").drop(
        "total_score", "total_comments"
    )


def repeat_inflation(
    posts: DataFrame,
    min_mentions: int = MIN_MENTIONS,
    scoring: ScoringConfig = DEFAULT_SCORING,
) -> DataFrame:
    """Compare each trend before and after deduplicating posts to their latest record.

    Each time a collector refetches a post, its mention and full engagement are counted again.
    `distinct_status` is null for topics that reach the threshold only because of these duplicates.
    """

    def score_by_title(df: DataFrame) -> DataFrame:
        topics = with_score(df.groupBy("title").agg(*engagement_totals()), scoring)
        return topics.drop("total_score", "total_comments")

    post_records = posts.select("post_id", "url", "collected_at", "title", "engagement")
    deduped_scores = score_by_title(deduplicate_posts(post_records)).select(
        "title",
        F.col("mentions").alias("distinct_posts"),
        F.col("trend_score").alias("distinct_score"),
        F.when(F.col("mentions") >= min_mentions, F.col("status")).alias(
            "distinct_status"
        ),
    )
    joined = null_safe_join(
        filter_significant_topics(score_by_title(posts), min_mentions),
        deduped_scores,
        ["title"],
        "left",
    )
    return joined.fillna(0, subset=["distinct_posts"])


def top_posts(
    posts: DataFrame, k: int = 3, min_mentions: int = MIN_MENTIONS
) -> DataFrame:
    """Return the `k` highest-scoring posts per trend, breaking ties by earliest timestamp."""
    candidates = posts.select(
        "title", "post_id", "url", "engagement.score", "timestamp"
    )
    top_ranked = top_k_per_group(
        candidates, ["title"], k, F.desc("score"), "timestamp", "post_id"
    )
    trends = filter_significant_topics(
        posts.groupBy("title").agg(F.count("*").alias("mentions")), min_mentions
    )
    return top_ranked.drop("timestamp").join(trends, "title")


def sweep_settings(
    posts: DataFrame,
    as_of: datetime,
    windows: Sequence[int] = (1, 3, 6, 24, 168),
    thresholds: Sequence[int] = (3, 5, 10),
    scoring: ScoringConfig = DEFAULT_SCORING,
) -> DataFrame:
    """Count trends by status for each combination of lookback window and mention threshold.

    The posts are scanned and shuffled once, with one set of aggregates per window.
    """

    def build_window_totals(hours: int) -> Column:
        in_window = F.col("timestamp") >= hours_before(as_of, hours)
        return F.struct(
            F.lit(hours).alias("window_hours"),
            F.count_if(in_window).alias("mentions"),
            exact_sum(F.when(in_window, F.col("engagement.score"))).alias(
                "total_score"
            ),
            exact_sum(F.when(in_window, F.col("engagement.num_comments"))).alias(
                "total_comments"
            ),
        )

    windows, thresholds = sorted(set(windows)), sorted(set(thresholds))
    topics = (
        recent_posts(posts, as_of, windows[-1])
        .groupBy("title")
        .agg(F.array(*map(build_window_totals, windows)).alias("totals"))
        .select(F.inline("totals"))
        .withColumn("min_mentions", F.explode(F.lit(thresholds)))
    )
    trends = with_score(
        filter_significant_topics(topics, F.col("min_mentions")), scoring
    )
    param_grid = [
        F.struct(
            F.lit(hours).alias("window_hours"), F.lit(threshold).alias("min_mentions")
        )
        for hours, threshold in product(windows, thresholds)
    ]
    # Add a placeholder row per combination so those with no trends still appear in the result.
    placeholders = posts.sparkSession.range(1, numPartitions=1).select(
        F.inline(F.array(*param_grid))
    )
    return (
        trends.unionByName(placeholders, allowMissingColumns=True)
        .groupBy("window_hours", "min_mentions")
        .agg(
            F.count("status").alias("trends"),
            *[
                F.count_if(F.col("status") == status).alias(status)
                for status in STATUSES
            ],
            F.zeroifnull(F.sum("mentions")).alias("covered_posts"),
        )
    )


def _trend_sort_order() -> list[Column]:
    return [F.desc_nulls_last("trend_score"), F.asc_nulls_last("title")]
