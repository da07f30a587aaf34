"""Queries for detecting, scoring and ranking trending topics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlens.operators import trend_store, trends
from trendlens.queries.common import (
    AS_OF,
    IN_LOOKBACK,
    RECENT_TOPICS,
    RECENT_TRENDS,
    SCORE,
    SNAPSHOT_SETTINGS,
    STATUS,
    TOPIC_METRICS,
    read_lookback_posts,
)
from trendlens.settings import Settings
from trendlens.sources.tables import read_table


def _detect_recent_trends(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    posts_df = read_lookback_posts(spark, data_dir, settings)
    return trends.detect_trends(posts_df, settings.min_mentions, settings.scoring)


def _score_recent_topics(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    metrics_df = trends.topic_metrics(read_lookback_posts(spark, data_dir, settings))
    return trends.score_topics(metrics_df, settings.scoring)


def _arrays_to_strings(topics_df: DataFrame) -> DataFrame:
    return topics_df.withColumns(
        {name: F.array_join(name, ",") for name in ("sources", "subreddits")}
    )


def ranked_trends(
    spark: SparkSession, data_dir: str, settings: Settings = SNAPSHOT_SETTINGS
) -> DataFrame:
    """Return all trends in the lookback window with their metrics, highest score first."""
    return trends.rank_trends(
        _arrays_to_strings(_detect_recent_trends(spark, data_dir, settings))
    )


RANKED_TRENDS_SQL = f"""
SELECT * FROM {RECENT_TRENDS} ORDER BY trend_score DESC NULLS LAST, title NULLS LAST
"""


def trend_leaderboard(
    spark: SparkSession, data_dir: str, settings: Settings = SNAPSHOT_SETTINGS
) -> DataFrame:
    """Return the top 10 trends by score in the lookback window."""
    return trends.leaderboard(_detect_recent_trends(spark, data_dir, settings))


TREND_LEADERBOARD_SQL = f"""
SELECT row_number() OVER (ORDER BY trend_score DESC NULLS LAST, title NULLS LAST)::INT AS rank,
       title, trend_score, mentions, status, velocity
FROM {RECENT_TRENDS} QUALIFY rank <= 10
"""


def topic_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate all-time engagement, reach and time span per title."""
    return _arrays_to_strings(
        trends.topic_metrics(read_table(spark, data_dir, "posts"))
    )


TOPIC_METRICS_SQL = f"SELECT title, {TOPIC_METRICS} FROM posts GROUP BY title"


def trend_score(
    spark: SparkSession, data_dir: str, settings: Settings = SNAPSHOT_SETTINGS
) -> DataFrame:
    """Return each title's score and totals in the lookback window, with no mention threshold."""
    return _score_recent_topics(spark, data_dir, settings).select(
        "title", *trends.TOTAL_COLUMNS, "trend_score"
    )


TREND_SCORE_SQL = f"""
SELECT title, mentions, total_score, total_comments, trend_score FROM {RECENT_TOPICS}
"""


def trend_velocity(
    spark: SparkSession, data_dir: str, settings: Settings = SNAPSHOT_SETTINGS
) -> DataFrame:
    """Return the mention velocity of each title in the lookback window."""
    return _score_recent_topics(spark, data_dir, settings).select(
        "title", "mentions", "first_seen", "last_seen", "time_diff_hours", "velocity"
    )


TREND_VELOCITY_SQL = f"""
SELECT title, mentions, first_seen, last_seen, time_diff_hours, velocity FROM {RECENT_TOPICS}
"""


def trend_status(
    spark: SparkSession, data_dir: str, settings: Settings = SNAPSHOT_SETTINGS
) -> DataFrame:
    """Assign each title in the lookback window a status based on its trend score."""
    return _score_recent_topics(spark, data_dir, settings).select(
        "title", "trend_score", "status"
    )


TREND_STATUS_SQL = f"SELECT title, trend_score, status FROM {RECENT_TOPICS}"


def significant_trends(
    spark: SparkSession, data_dir: str, settings: Settings = SNAPSHOT_SETTINGS
) -> DataFrame:
    """Return the titles in the lookback window that meet the mention threshold."""
    return _detect_recent_trends(spark, data_dir, settings).select(
        "title", "mentions", "trend_score", "status"
    )


SIGNIFICANT_TRENDS_SQL = (
    f"SELECT title, mentions, trend_score, status FROM {RECENT_TRENDS}"
)


def trend_records(
    spark: SparkSession, data_dir: str, settings: Settings = SNAPSHOT_SETTINGS
) -> DataFrame:
    """Return the records that a detection run would upsert, without writing them."""
    trends_df = _detect_recent_trends(spark, data_dir, settings)
    return _arrays_to_strings(trend_store.trend_records(trends_df, settings.as_of))


TREND_RECORDS_SQL = (
    f"SELECT title AS topic, *, {AS_OF} AS detected_at FROM {RECENT_TRENDS}"
)


def category_leaderboards(
    spark: SparkSession, data_dir: str, settings: Settings = SNAPSHOT_SETTINGS
) -> DataFrame:
    """Return the top 10 trends by score per category and day."""
    return trends.category_leaderboards(
        read_table(spark, data_dir, "posts"),
        min_mentions=settings.min_mentions,
        scoring=settings.scoring,
    )


CATEGORY_LEADERBOARDS_SQL = f"""
WITH trends AS (
    SELECT timestamp::DATE AS day, category, title, count(*) AS mentions, {SCORE} AS trend_score
    FROM posts WHERE timestamp IS NOT NULL AND title IS NOT NULL
    GROUP BY day, category, title HAVING mentions >= 5)
SELECT day, category,
       row_number() OVER (
           PARTITION BY day, category ORDER BY trend_score DESC NULLS LAST, title)::INT AS rank,
       title, mentions, trend_score, {STATUS} AS status
FROM trends QUALIFY rank <= 10
"""


def normalized_trends(
    spark: SparkSession, data_dir: str, settings: Settings = SNAPSHOT_SETTINGS
) -> DataFrame:
    """Detect trends in the lookback window, ignoring case, punctuation and whitespace in titles."""
    posts_df = read_lookback_posts(spark, data_dir, settings)
    return trends.normalized_trends(posts_df, settings.min_mentions, settings.scoring)


NORMALIZED_TRENDS_SQL = rf"""
WITH spelled AS (
    SELECT *, count(*) OVER (PARTITION BY title) AS copies,
           trim(regexp_replace(lower(title), '[^\pL\pM\pN]+', ' ', 'g'), ' ') AS topic
    FROM posts WHERE {IN_LOOKBACK})
SELECT topic, first(s.title ORDER BY copies DESC, s.title) AS title,
       count(DISTINCT s.title) AS spellings, count(*) AS mentions, {SCORE} AS trend_score,
       {STATUS} AS status
FROM spelled s WHERE topic <> '' GROUP BY topic HAVING mentions >= 5
"""


def repeat_inflation(
    spark: SparkSession, data_dir: str, settings: Settings = SNAPSHOT_SETTINGS
) -> DataFrame:
    """Compare each current trend's metrics before and after deduplicating posts."""
    posts_df = read_lookback_posts(spark, data_dir, settings)
    return trends.repeat_inflation(posts_df, settings.min_mentions, settings.scoring)


REPEAT_INFLATION_SQL = f"""
WITH last_sightings AS (
    SELECT * FROM posts WHERE {IN_LOOKBACK}
    QUALIFY url IS NULL OR row_number() OVER (
        PARTITION BY url ORDER BY collected_at DESC NULLS LAST, post_id DESC) = 1),
once AS (
    SELECT title, count(*) AS mentions, {SCORE} AS trend_score,
           CASE WHEN mentions >= 5 THEN {STATUS} END AS status
    FROM last_sightings GROUP BY title)
SELECT t.title, t.mentions, t.trend_score, t.status, coalesce(once.mentions, 0) AS distinct_posts,
       once.trend_score AS distinct_score, once.status AS distinct_status
FROM {RECENT_TRENDS} t LEFT JOIN once ON once.title IS NOT DISTINCT FROM t.title
"""


def trend_top_posts(
    spark: SparkSession, data_dir: str, settings: Settings = SNAPSHOT_SETTINGS
) -> DataFrame:
    """Return the top 3 posts by score for each trend in the lookback window."""
    posts_df = read_lookback_posts(spark, data_dir, settings)
    return trends.top_posts(posts_df, min_mentions=settings.min_mentions)


TREND_TOP_POSTS_SQL = f"""
SELECT title,
       row_number() OVER (
           PARTITION BY title ORDER BY engagement.score DESC NULLS LAST, timestamp, post_id
       )::INT AS rank,
       post_id, url, engagement.score AS score, count(*) OVER (PARTITION BY title) AS mentions
FROM posts WHERE {IN_LOOKBACK} AND title IS NOT NULL
QUALIFY rank <= 3 AND mentions >= 5
"""


def settings_sweep(
    spark: SparkSession, data_dir: str, settings: Settings = SNAPSHOT_SETTINGS
) -> DataFrame:
    """Count trends by status for each combination of lookback window and mention threshold."""
    posts_df = read_table(spark, data_dir, "posts")
    return trends.sweep_settings(posts_df, settings.as_of, scoring=settings.scoring)


SETTINGS_SWEEP_SQL = f"""
WITH windows AS (SELECT unnest([1, 3, 6, 24, 168]) AS window_hours),
settings AS (SELECT window_hours, unnest([3, 5, 10]) AS min_mentions FROM windows),
topics AS (
    SELECT window_hours, count(*) AS mentions, {SCORE} AS trend_score, {STATUS} AS status
    FROM posts JOIN windows ON timestamp >= {AS_OF} - to_hours(window_hours)
    GROUP BY window_hours, title)
SELECT s.window_hours, min_mentions, count(status) AS trends,
       count(*) FILTER (status = 'viral') AS viral, count(*) FILTER (status = 'rising') AS rising,
       count(*) FILTER (status = 'emerging') AS emerging,
       count(*) FILTER (status = 'normal') AS normal,
       coalesce(sum(mentions), 0)::BIGINT AS covered_posts
FROM settings s LEFT JOIN topics t ON t.window_hours = s.window_hours AND mentions >= min_mentions
GROUP BY s.window_hours, min_mentions
"""
