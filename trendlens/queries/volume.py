"""Queries for post volume by time, source and category."""

from pyspark.sql import DataFrame, SparkSession

from trendlens.operators import summaries
from trendlens.queries.common import AS_OF, SNAPSHOT_SETTINGS
from trendlens.settings import Settings
from trendlens.sources.tables import read_table


def hourly_timeline(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = SNAPSHOT_SETTINGS,
    hours: int = summaries.TIMELINE_HOURS,
) -> DataFrame:
    """Return the post count and total score per hourly bucket over the last `hours` hours."""
    return summaries.hourly_timeline(
        read_table(spark, data_dir, "posts"), settings.as_of, hours
    )


HOURLY_TIMELINE_SQL = f"""
SELECT strftime(timestamp, '%Y-%m-%d %H:00') AS hour, count(*) AS count,
       coalesce(sum(engagement.score), 0)::BIGINT AS total_score
FROM posts WHERE timestamp >= {AS_OF} - INTERVAL 24 HOUR GROUP BY hour ORDER BY hour
"""


def source_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the all-time post count and total score per source."""
    return summaries.source_distribution(read_table(spark, data_dir, "posts"))


SOURCE_DISTRIBUTION_SQL = """
SELECT source, count(*) AS count, coalesce(sum(engagement.score), 0)::BIGINT AS total_engagement
FROM posts GROUP BY source
"""


def category_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the all-time post count per category, in descending order."""
    return summaries.category_distribution(read_table(spark, data_dir, "posts"))


CATEGORY_DISTRIBUTION_SQL = """
SELECT category, count(*) AS count FROM posts
GROUP BY category ORDER BY count DESC, category NULLS LAST
"""


def source_category_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate posts into a cube over day, source and category, for cross-filtered charts."""
    return summaries.source_category_totals(read_table(spark, data_dir, "posts"))


SOURCE_CATEGORY_TOTALS_SQL = """
SELECT ['day+source+category', 'day+source', 'day+category', 'day', 'source+category', 'source',
        'category', 'all'][grouping(day, source, category) + 1] AS level,
       day, source, category, count(*) AS count, count(DISTINCT title) AS topics,
       coalesce(sum(engagement.score), 0)::BIGINT AS total_engagement
FROM (SELECT *, timestamp::DATE AS day FROM posts)
GROUP BY CUBE (day, source, category) HAVING count(*) > 0
"""


def volume_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the z-score of each category's hourly volume against its preceding 24 hours."""
    return summaries.volume_spikes(read_table(spark, data_dir, "posts"))


VOLUME_SPIKES_SQL = """
WITH hours AS (
    SELECT category, date_trunc('hour', timestamp) AS hour_start, count(*) AS count
    FROM posts WHERE timestamp IS NOT NULL GROUP BY category, hour_start),
baselines AS (
    SELECT h.category, h.hour_start, h.count, coalesce(b.count, 0) AS earlier
    FROM (SELECT *, unnest(range(1, 25)) AS back FROM hours WHERE count >= 5) h
    LEFT JOIN hours b ON b.category IS NOT DISTINCT FROM h.category
                     AND b.hour_start = h.hour_start - to_hours(back))
SELECT category, hour_start, count, avg(earlier) AS baseline_mean,
       stddev_pop(earlier) AS baseline_stddev,
       CASE WHEN min(earlier) < max(earlier)
            THEN (count - baseline_mean) / baseline_stddev END AS spike
FROM baselines GROUP BY category, hour_start, count
"""
