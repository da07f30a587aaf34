"""Queries for loading, filtering and validating posts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlens.functions.aggregates import sum_or_zero
from trendlens.operators import feed, posts, summaries
from trendlens.plans.ingest import ingest
from trendlens.plans.transfer import export_latest_posts
from trendlens.queries.common import (
    FEED_LINES,
    IN_LOOKBACK,
    SNAPSHOT_SETTINGS,
    read_lookback_posts,
    create_scratch_store,
)
from trendlens.settings import Settings
from trendlens.sources.inbox import write_to_inbox
from trendlens.sources.scratch import new_scratch_path
from trendlens.sources.tables import read_table


def load_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the feed into a flat, typed table, skipping malformed lines."""
    return feed.parse_posts(read_table(spark, data_dir, "post_feed")).select(
        "line_id",
        "source",
        "subreddit",
        "title",
        "content",
        "url",
        "author",
        "timestamp",
        "engagement.*",
        "category",
        "collected_at",
    )


LOAD_POSTS_SQL = f"""
SELECT * EXCLUDE (batch_id, received_at, document) FROM {FEED_LINES} WHERE document IS NOT NULL
"""


def ingest_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the feed through an inbox, then aggregate the stored posts by date."""
    store = create_scratch_store(spark, data_dir)
    inbox_path = new_scratch_path(spark, "inbox")
    write_to_inbox(read_table(spark, data_dir, "post_feed"), inbox_path)
    ingest(inbox_path, store, layout="feed")
    posts_by_date = store.posts.read().groupBy("post_date")
    return posts_by_date.agg(
        F.count("*").alias("stored_posts"),
        F.count("batch_id").alias("added_posts"),
        sum_or_zero("engagement.score").alias("total_score"),
    )


INGEST_POSTS_SQL = f"""
SELECT timestamp::DATE AS post_date, count(*) AS stored_posts,
       count(*) FILTER (added) AS added_posts, coalesce(sum(score), 0)::BIGINT AS total_score
FROM (
    SELECT timestamp, engagement.score AS score, false AS added FROM posts
    UNION ALL
    SELECT timestamp, score, true FROM {FEED_LINES} WHERE document IS NOT NULL)
GROUP BY post_date
"""


def feed_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fields and JSON types in the feed, and when each was first and last received."""
    return feed.schema_drift(read_table(spark, data_dir, "post_feed"))


FEED_SCHEMA_DRIFT_SQL = f"""
WITH lines AS (SELECT received_at, document FROM {FEED_LINES}),
members AS (
    SELECT received_at, key AS field, type FROM lines, json_each(document)
    UNION ALL
    SELECT received_at, 'engagement.' || key, type FROM lines, json_each(document, '$.engagement')
    WHERE json_type(document, '$.engagement') = 'OBJECT'
    UNION ALL
    SELECT received_at, '$', 'UNREADABLE' FROM lines WHERE document IS NULL)
SELECT field,
       CASE WHEN type = 'VARCHAR' THEN 'string'
            WHEN type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(type) END AS kind,
       count(*) AS lines, min(received_at) AS first_received, max(received_at) AS last_received
FROM members GROUP BY field, kind
"""


def recent_posts(
    spark: SparkSession, data_dir: str, settings: Settings = SNAPSHOT_SETTINGS
) -> DataFrame:
    """Return the posts in the lookback window with the engagement struct flattened."""
    return posts.flatten_engagement(
        read_lookback_posts(spark, data_dir, settings)
    ).select(
        "post_id",
        "source",
        "subreddit",
        "title",
        "timestamp",
        "score",
        "comments",
        "upvote_ratio",
    )


_ENGAGEMENT = """engagement.score AS score, engagement.num_comments AS comments,
    engagement.upvote_ratio AS upvote_ratio"""

RECENT_POSTS_SQL = f"""
SELECT post_id, source, subreddit, title, timestamp, {_ENGAGEMENT} FROM posts WHERE {IN_LOOKBACK}
"""


def flatten_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each post's engagement struct into top-level columns."""
    flattened_df = posts.flatten_engagement(read_table(spark, data_dir, "posts"))
    return flattened_df.select("post_id", "score", "comments", "upvote_ratio")


FLATTEN_ENGAGEMENT_SQL = f"SELECT post_id, {_ENGAGEMENT} FROM posts"


def recent_count(
    spark: SparkSession, data_dir: str, settings: Settings = SNAPSHOT_SETTINGS
) -> DataFrame:
    """Count the posts in the lookback window."""
    posts_df = read_table(spark, data_dir, "posts")
    return summaries.recent_count(posts_df, settings.as_of, settings.window_hours)


RECENT_COUNT_SQL = f"SELECT count(*) AS posts FROM posts WHERE {IN_LOOKBACK}"


def latest_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the latest record for each post and return it with its score gain."""
    latest_df = export_latest_posts(
        create_scratch_store(spark, data_dir), new_scratch_path(spark, "latest")
    )
    return latest_df.select(
        "post_id",
        "url",
        "title",
        "collected_at",
        "engagement.score",
        "sightings",
        "score_gain",
    )


LATEST_POSTS_SQL = """
SELECT post_id, url, title, collected_at, engagement.score AS score,
       count(*) OVER post AS sightings,
       engagement.score - first_value(engagement.score) OVER post AS score_gain
FROM posts
WINDOW post AS (
    PARTITION BY url, CASE WHEN url IS NULL THEN post_id END
    ORDER BY collected_at NULLS FIRST, post_id
    ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
QUALIFY post_id = last_value(post_id) OVER post
"""


def post_field_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing, invalid and duplicate values that distort trend scores, per source."""
    return posts.audit_fields(read_table(spark, data_dir, "posts"))


POST_FIELD_AUDIT_SQL = """
SELECT source, count(*) AS posts,
       count(*) FILTER (title IS NULL OR replace(title, ' ', '') = '') AS no_title,
       count(*) FILTER (timestamp IS NULL) AS undated,
       count(*) FILTER (timestamp > collected_at) AS future_dated,
       count(*) FILTER (score IS NULL) AS no_score,
       count(*) FILTER (num_comments IS NULL OR num_comments < 0) AS bad_comments,
       count(*) FILTER (isnan(upvote_ratio) OR upvote_ratio < 0 OR upvote_ratio > 1) AS bad_ratio,
       count(url) - count(DISTINCT url) AS repeated
FROM (SELECT *, engagement.* FROM posts) GROUP BY source
"""
