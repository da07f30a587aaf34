"""Queries for author concentration and topic spread across sources and subreddits."""

from pyspark.sql import DataFrame, SparkSession

from trendlens.operators import spread
from trendlens.queries.common import SNAPSHOT_SETTINGS
from trendlens.settings import Settings
from trendlens.sources.tables import read_table


def cross_source_spread(
    spark: SparkSession, data_dir: str, settings: Settings = SNAPSHOT_SETTINGS
) -> DataFrame:
    """Return each topic's origin source and the delay before it appeared on each other source."""
    return spread.cross_source_spread(
        read_table(spark, data_dir, "posts"), settings.min_mentions
    )


CROSS_SOURCE_SPREAD_SQL = """
WITH sightings AS (
    SELECT title, source, count(*) AS mentions, min(timestamp) AS first_seen
    FROM posts WHERE title IS NOT NULL AND source IS NOT NULL AND timestamp IS NOT NULL
    GROUP BY title, source)
SELECT *, row_number() OVER arrivals::INT AS arrival, first(source) OVER arrivals AS origin,
       (floor(epoch(first_seen)) - floor(epoch(first(first_seen) OVER arrivals)))::BIGINT
           AS delay_seconds
FROM sightings
WHERE title IN (
    SELECT title FROM sightings GROUP BY title HAVING sum(mentions) >= 5 AND count(*) >= 2)
WINDOW arrivals AS (PARTITION BY title ORDER BY first_seen, source)
"""


def author_concentration(
    spark: SparkSession, data_dir: str, settings: Settings = SNAPSHOT_SETTINGS
) -> DataFrame:
    """Measure how concentrated each topic's mentions are among its authors."""
    return spread.author_concentration(
        read_table(spark, data_dir, "posts"), settings.min_mentions
    )


AUTHOR_CONCENTRATION_SQL = """
WITH shares AS (
    SELECT title, author, count(*) AS posts,
           count(*) / sum(count(*)) OVER (PARTITION BY title) AS share
    FROM posts WHERE title IS NOT NULL AND author IS NOT NULL GROUP BY title, author)
SELECT title, sum(posts)::BIGINT AS mentions, count(*) AS authors,
       first(author ORDER BY posts DESC, author) AS top_author, max(share) AS top_share,
       sum(share * share) AS concentration
FROM shares GROUP BY title HAVING mentions >= 5
"""


def subreddit_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute topic overlap (Jaccard index) between subreddits, to help choose which to collect."""
    return spread.subreddit_overlap(read_table(spark, data_dir, "posts"))


SUBREDDIT_OVERLAP_SQL = """
WITH carried AS (
    SELECT subreddit, title, count(*) OVER (PARTITION BY subreddit) AS topics
    FROM posts WHERE subreddit IS NOT NULL AND title IS NOT NULL GROUP BY subreddit, title)
SELECT a.subreddit AS subreddit_a, b.subreddit AS subreddit_b, count(*) AS shared,
       a.topics AS topics_a, b.topics AS topics_b,
       shared / (a.topics + b.topics - shared) AS overlap
FROM carried a JOIN carried b ON a.title = b.title AND a.subreddit < b.subreddit
GROUP BY a.subreddit, b.subreddit, a.topics, b.topics
"""


def subreddit_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank subreddits by the topics they originate that spread to influential subreddits."""
    return spread.subreddit_influence(read_table(spark, data_dir, "posts"))
