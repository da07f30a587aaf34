"""Queries that run each streaming job over a table until all available data is processed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlens.operators.feed import batch_receipts
from trendlens.plans.ingest import start_ingest
from trendlens.queries.common import (
    FEED_LINES,
    IS_ACTIVE,
    KEYWORD_METRICS,
    LATEST_UPDATES,
    POST_KEYWORDS,
    SCORE,
    SNAPSHOT_SETTINGS,
    STATUS,
    VELOCITY,
    create_scratch_store,
)
from trendlens.queries.history import HOURLY_RUNS
from trendlens.queries.volume import HOURLY_TIMELINE_SQL
from trendlens.settings import Settings
from trendlens.sources.scratch import new_scratch_path
from trendlens.sources.tables import read_table, replay_table, stream_table
from trendlens.streaming import live_tables
from trendlens.streaming.analysis import start_analysis

REPLAY_BATCHES = 3


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed into an empty store and count inserted and quarantined rows per batch."""
    store = create_scratch_store(spark)
    start_ingest(stream_table(spark, data_dir, "post_feed"), store).awaitTermination()
    return batch_receipts(store.posts.read(), store.quarantine.read())


STREAM_INGEST_SQL = f"""
SELECT batch_id, count(document) AS inserted, count(*) - inserted AS quarantined,
       coalesce(sum(score), 0)::BIGINT AS total_score
FROM {FEED_LINES} GROUP BY batch_id
"""


def stream_analysis(
    spark: SparkSession, data_dir: str, settings: Settings = SNAPSHOT_SETTINGS
) -> DataFrame:
    """Store posts in micro-batches, run detection after each, and return the final run's trends."""
    store = create_scratch_store(spark)
    posts_stream = replay_table(spark, data_dir, "posts", REPLAY_BATCHES)
    start_analysis(posts_stream, store, settings).awaitTermination()
    final_as_of = store.posts.read().agg(F.max("collected_at")).scalar()
    latest_trends_df = store.trends.read().filter(F.col("detected_at") == final_as_of)
    return latest_trends_df.select(
        "topic",
        "mentions",
        "total_score",
        "total_comments",
        "trend_score",
        "status",
        "detected_at",
    )


STREAM_ANALYSIS_SQL = f"""
SELECT title AS topic, count(*) AS mentions, sum(engagement.score)::BIGINT AS total_score,
       sum(engagement.num_comments)::BIGINT AS total_comments, {SCORE} AS trend_score,
       {STATUS} AS status, (SELECT max(collected_at) FROM posts) AS detected_at
FROM posts WHERE timestamp >= (SELECT max(collected_at) FROM posts) - INTERVAL 3 HOUR
GROUP BY title HAVING mentions >= 5
"""


def stream_timeline(
    spark: SparkSession, data_dir: str, settings: Settings = SNAPSHOT_SETTINGS
) -> DataFrame:
    """Incrementally update the 24-hour timeline as posts arrive."""
    posts_stream = stream_table(spark, data_dir, "posts")
    return live_tables.Timeline(
        spark, new_scratch_path(spark, "timeline"), settings
    ).catch_up(posts_stream)


STREAM_TIMELINE_SQL = HOURLY_TIMELINE_SQL


def stream_distributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update post counts per source and per category as posts arrive."""
    posts_stream = stream_table(spark, data_dir, "posts")
    return live_tables.Distributions(
        spark, new_scratch_path(spark, "distributions")
    ).catch_up(posts_stream)


STREAM_DISTRIBUTIONS_SQL = """
SELECT dimension, label, count(*) AS count,
       coalesce(sum(engagement.score), 0)::BIGINT AS total_engagement
FROM (
    SELECT 'source' AS dimension, source AS label, engagement FROM posts
    UNION ALL
    SELECT 'category', category, engagement FROM posts)
GROUP BY dimension, label
"""


def stream_sliding_trends(
    spark: SparkSession, data_dir: str, settings: Settings = SNAPSHOT_SETTINGS
) -> DataFrame:
    """Score topics over sliding windows with a one-hour slide as posts arrive."""
    posts_stream = stream_table(spark, data_dir, "posts")
    return live_tables.SlidingTrends(
        spark, new_scratch_path(spark, "trends"), settings
    ).catch_up(posts_stream)


STREAM_SLIDING_TRENDS_SQL = f"""
SELECT run_at AS window_end, title, mentions, trend_score, status
FROM {HOURLY_RUNS} WHERE mentions >= 5
"""


def stream_keyword_counts(
    spark: SparkSession, data_dir: str, settings: Settings = SNAPSHOT_SETTINGS
) -> DataFrame:
    """Incrementally update the top keywords per hour as posts arrive."""
    posts_stream = stream_table(spark, data_dir, "posts")
    return live_tables.HourlyKeywords(
        spark, new_scratch_path(spark, "words"), settings
    ).catch_up(posts_stream)


STREAM_KEYWORD_COUNTS_SQL = f"""
SELECT hour_start,
       row_number() OVER (PARTITION BY hour_start ORDER BY count(*) DESC, word)::INT AS rank,
       word, {KEYWORD_METRICS}
FROM (SELECT *, date_trunc('hour', timestamp) AS hour_start FROM {POST_KEYWORDS})
WHERE timestamp IS NOT NULL GROUP BY hour_start, word QUALIFY rank <= 50
"""


def stream_distinct_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the post stream so that each post is emitted once."""
    posts_stream = stream_table(spark, data_dir, "posts")
    distinct_df = live_tables.DistinctPosts(
        spark, new_scratch_path(spark, "distinct")
    ).catch_up(posts_stream)
    return distinct_df.select("post_key", "post_id", "title", "timestamp")


def stream_topic_bursts(
    spark: SparkSession, data_dir: str, settings: Settings = SNAPSHOT_SETTINGS
) -> DataFrame:
    """Sessionize incoming posts into bursts of activity per topic."""
    posts_stream = stream_table(spark, data_dir, "posts")
    return live_tables.TopicBursts(
        spark, new_scratch_path(spark, "bursts"), settings
    ).catch_up(posts_stream)


STREAM_TOPIC_BURSTS_SQL = f"""
WITH instants AS (
    SELECT title, timestamp, count(*) AS posts,
           timestamp - lag(timestamp) OVER (PARTITION BY title ORDER BY timestamp) AS pause
    FROM posts WHERE title IS NOT NULL AND timestamp IS NOT NULL GROUP BY title, timestamp),
bursts AS (
    SELECT *, sum(CASE WHEN pause > INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
              OVER (PARTITION BY title ORDER BY timestamp) AS burst
    FROM instants)
SELECT title, min(timestamp) AS first_seen, max(timestamp) AS last_seen,
       sum(posts)::BIGINT AS mentions, {VELOCITY} AS velocity
FROM bursts GROUP BY title, burst HAVING mentions >= 5
"""


def stream_trend_upserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert streaming updates into a trend store, handling duplicate and out-of-order records."""
    updates_stream = stream_table(spark, data_dir, "trend_updates")
    trends_df = live_tables.TrendUpserts(
        spark, new_scratch_path(spark, "upserts")
    ).catch_up(updates_stream)
    return trends_df.select(
        "topic", "update_id", "mentions", "trend_score", "status", "detected_at"
    )


STREAM_TREND_UPSERTS_SQL = f"""
SELECT topic, update_id, mentions, trend_score, status, detected_at FROM {LATEST_UPDATES}
"""


def stream_active_trend_posts(
    spark: SparkSession, data_dir: str, settings: Settings = SNAPSHOT_SETTINGS
) -> DataFrame:
    """Join incoming posts to active trends and emit the matches with their trend ID and status."""
    live_table = live_tables.ActiveTrendPosts(
        spark,
        new_scratch_path(spark, "active-posts"),
        settings,
        read_trends=lambda: read_table(spark, data_dir, "trending_topics"),
    )
    return live_table.catch_up(stream_table(spark, data_dir, "posts"))


STREAM_ACTIVE_TREND_POSTS_SQL = f"""
WITH active AS (
    SELECT topic, trend_id, status FROM trending_topics WHERE {IS_ACTIVE}
    QUALIFY row_number() OVER (PARTITION BY topic ORDER BY detected_at DESC, trend_id DESC) = 1)
SELECT post_id, title, timestamp, trend_id, status FROM posts JOIN active ON title = topic
"""
