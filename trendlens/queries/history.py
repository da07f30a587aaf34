"""Queries for trend history and the freshness and completeness of stored detections."""

from pyspark.sql import DataFrame, SparkSession

from trendlens.operators import schedule, trend_history, trend_store
from trendlens.queries.common import (
    AS_OF,
    IN_LOOKBACK,
    IS_ACTIVE,
    SCORE,
    IN_RUN_WINDOW,
    SNAPSHOT_SETTINGS,
    STATUS,
)
from trendlens.settings import Settings
from trendlens.sources.tables import read_table

# Mentions, score and status per title for each simulated run on the hour.
HOURLY_RUNS = f"""(
    SELECT title, date_trunc('hour', timestamp) + to_hours(ahead) AS run_at, count(*) AS mentions,
           {SCORE} AS trend_score, CASE WHEN mentions >= 5 THEN {STATUS} END AS status
    FROM (SELECT *, unnest([1, 2, 3]) AS ahead FROM posts)
    WHERE title IS NOT NULL AND timestamp IS NOT NULL GROUP BY title, run_at)"""


def trend_status_changes(
    spark: SparkSession, data_dir: str, settings: Settings = SNAPSHOT_SETTINGS
) -> DataFrame:
    """Return when each topic appears, changes status and disappears in simulated hourly runs."""
    posts_df = read_table(spark, data_dir, "posts")
    return trend_history.status_changes(
        posts_df, settings.window_hours, settings.min_mentions, settings.scoring
    )


TREND_STATUS_CHANGES_SQL = f"""
WITH runs AS {HOURLY_RUNS},
earlier AS (SELECT title, run_at + INTERVAL 1 HOUR AS run_at, status FROM runs)
SELECT title, run_at, coalesce(earlier.status, 'none') AS old_status,
       coalesce(runs.status, 'none') AS new_status, coalesce(runs.mentions, 0) AS mentions
FROM runs FULL JOIN earlier USING (title, run_at) WHERE old_status <> new_status
"""


def trend_lifecycle(
    spark: SparkSession, data_dir: str, settings: Settings = SNAPSHOT_SETTINGS
) -> DataFrame:
    """Return each trend's first and last detection times, peak and duration."""
    posts_df = read_table(spark, data_dir, "posts")
    return trend_history.lifecycles(
        posts_df, settings.window_hours, settings.min_mentions, settings.scoring
    )


TREND_LIFECYCLE_SQL = f"""
WITH detections AS (
    SELECT *, run_at - to_hours(row_number() OVER (PARTITION BY title ORDER BY run_at)) AS wave,
           max(trend_score) OVER (PARTITION BY title) AS best
    FROM {HOURLY_RUNS} WHERE mentions >= 5)
SELECT title, min(run_at) AS first_detected, max(run_at) AS last_detected, count(*) AS runs,
       count(*) FILTER (trend_score >= 10) AS viral_runs, count(DISTINCT wave) AS waves,
       max(trend_score) AS peak_score, min(run_at) FILTER (trend_score = best) AS peak_at
FROM detections GROUP BY title
"""


def first_detection(
    spark: SparkSession, data_dir: str, settings: Settings = SNAPSHOT_SETTINGS
) -> DataFrame:
    """Return each topic's earliest possible detection time and peak rolling mention count."""
    posts_df = read_table(spark, data_dir, "posts")
    return trend_history.first_detection(
        posts_df, settings.window_hours, settings.min_mentions
    )


FIRST_DETECTION_SQL = """
WITH levels AS (
    SELECT title, timestamp, count(*) OVER (
        PARTITION BY title ORDER BY timestamp RANGE INTERVAL 3 HOUR PRECEDING) AS level
    FROM posts WHERE title IS NOT NULL AND timestamp IS NOT NULL)
SELECT title, min(timestamp) AS first_seen, min(timestamp) FILTER (level >= 5) AS detectable_at,
       max(level) AS peak_mentions, first(timestamp ORDER BY level DESC, timestamp) AS peak_at
FROM levels GROUP BY title HAVING peak_mentions >= 5
"""


def topic_timelines(
    spark: SparkSession, data_dir: str, settings: Settings = SNAPSHOT_SETTINGS
) -> DataFrame:
    """Return a gap-filled hourly timeline of the last 24 hours for each active trend."""
    trends_df = read_table(spark, data_dir, "trending_topics")
    return trend_store.topic_timelines(
        trends_df, read_table(spark, data_dir, "posts"), settings.as_of
    )


TOPIC_TIMELINES_SQL = f"""
WITH grid AS (
    SELECT DISTINCT topic, {AS_OF} - to_hours(unnest(range(1, 25))) AS hour_start
    FROM trending_topics WHERE topic IS NOT NULL AND {IS_ACTIVE})
SELECT topic, hour_start, count(post_id) AS mentions,
       coalesce(sum(engagement.score), 0)::BIGINT AS total_score,
       sum(count(post_id)) OVER (PARTITION BY topic ORDER BY hour_start)::BIGINT AS running_mentions
FROM grid LEFT JOIN posts ON title = topic AND date_trunc('hour', timestamp) = hour_start
GROUP BY topic, hour_start
"""


def stale_trends(
    spark: SparkSession, data_dir: str, settings: Settings = SNAPSHOT_SETTINGS
) -> DataFrame:
    """Return stored viral or rising trends that no longer meet the detection threshold."""
    return trend_store.stale_trends(
        read_table(spark, data_dir, "trending_topics"),
        read_table(spark, data_dir, "posts"),
        settings.as_of,
        settings.window_hours,
        settings.min_mentions,
    )


STALE_TRENDS_SQL = f"""
SELECT trend_id, topic, status, detected_at, count(*) FILTER ({IN_LOOKBACK}) AS current_mentions,
       max(timestamp) AS last_post_at
FROM trending_topics LEFT JOIN posts ON posts.title IS NOT DISTINCT FROM topic
WHERE status IN ('viral', 'rising')
GROUP BY trend_id, topic, status, detected_at HAVING current_mentions < 5
"""


def status_at_posting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trend status of each post's title as of the post's timestamp."""
    updates_df = read_table(spark, data_dir, "trend_updates")
    return trend_store.status_at_posting(
        read_table(spark, data_dir, "posts"), updates_df
    )


STATUS_AT_POSTING_SQL = """
SELECT post_id, update_id, detected_at, status
FROM posts p
LEFT JOIN trend_updates u ON coalesce(u.topic, u.title) = p.title AND detected_at <= timestamp
QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY detected_at DESC, update_id DESC) = 1
"""


def late_post_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the posts and trends each scheduled run missed because of late-arriving posts."""
    posts_df = read_table(spark, data_dir, "posts")
    return schedule.late_post_impact(
        posts_df, read_table(spark, data_dir, "run_schedule")
    )


LATE_POST_IMPACT_SQL = f"""
WITH topics AS (
    SELECT run_id, count(*) AS mentions, count(*) FILTER (collected_at > as_of) AS late
    FROM posts JOIN run_schedule ON {IN_RUN_WINDOW} GROUP BY run_id, title)
SELECT run_id, coalesce(sum(mentions), 0)::BIGINT AS window_posts,
       coalesce(sum(late), 0)::BIGINT AS late_posts,
       count(*) FILTER (mentions - late >= min_mentions) AS trends_found,
       count(*) FILTER (mentions >= min_mentions) - trends_found AS trends_missed
FROM run_schedule LEFT JOIN topics USING (run_id) GROUP BY run_id
"""
