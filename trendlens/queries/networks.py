"""Keyword co-occurrence graph and headline clustering queries."""

from pyspark.sql import DataFrame, SparkSession

from trendlens.operators import stories
from trendlens.operators.keyword_graph import KeywordGraph
from trendlens.operators.keyword_history import latest_keywords
from trendlens.queries.common import (
    POST_KEYWORDS,
    SNAPSHOT_SETTINGS,
    read_lookback_posts,
)
from trendlens.settings import Settings
from trendlens.sources.tables import read_table


def _build_keyword_graph(
    spark: SparkSession, data_dir: str, settings: Settings
) -> KeywordGraph:
    return KeywordGraph(read_table(spark, data_dir, "posts"), rule=settings.keywords)


def keyword_pairs(
    spark: SparkSession, data_dir: str, settings: Settings = SNAPSHOT_SETTINGS
) -> DataFrame:
    """Return keyword pairs that co-occur in titles, with their lift."""
    return _build_keyword_graph(spark, data_dir, settings).pairs()


KEYWORD_PAIRS_SQL = f"""
WITH held AS (
    SELECT post_id, word, count(*) OVER (PARTITION BY word) AS posts
    FROM {POST_KEYWORDS} GROUP BY post_id, word)
SELECT a.word AS word_a, b.word AS word_b, count(*) AS together, a.posts AS posts_a,
       b.posts AS posts_b,
       count(*) * (SELECT count(DISTINCT post_id) FROM held) / (a.posts * b.posts) AS lift
FROM held a JOIN held b ON a.post_id = b.post_id AND a.word < b.word
GROUP BY a.word, b.word, a.posts, b.posts HAVING together >= 5
"""


def keyword_centrality(
    spark: SparkSession, data_dir: str, settings: Settings = SNAPSHOT_SETTINGS
) -> DataFrame:
    """Rank keywords by centrality in the co-occurrence graph."""
    return _build_keyword_graph(spark, data_dir, settings).centrality()


def keyword_hops(
    spark: SparkSession, data_dir: str, settings: Settings = SNAPSHOT_SETTINGS
) -> DataFrame:
    """Return the words reachable from the latest run's keywords, with their minimum hop count."""
    seed_keywords_df = latest_keywords(read_table(spark, data_dir, "keyword_history"))
    return _build_keyword_graph(spark, data_dir, settings).hops_from(seed_keywords_df)


def keyword_communities(
    spark: SparkSession, data_dir: str, settings: Settings = SNAPSHOT_SETTINGS
) -> DataFrame:
    """Detect communities of keywords that frequently co-occur in titles."""
    return _build_keyword_graph(spark, data_dir, settings).communities()


def story_clusters(
    spark: SparkSession, data_dir: str, settings: Settings = SNAPSHOT_SETTINGS
) -> DataFrame:
    """Cluster near-duplicate headlines into stories so their mentions are counted together."""
    return stories.story_clusters(
        read_table(spark, data_dir, "posts"), rule=settings.keywords
    )


def story_trends(
    spark: SparkSession, data_dir: str, settings: Settings = SNAPSHOT_SETTINGS
) -> DataFrame:
    """Detect trends in the lookback window, treating near-duplicate headlines as one story."""
    posts_df = read_lookback_posts(spark, data_dir, settings)
    return stories.story_trends(
        posts_df, settings.min_mentions, settings.scoring, rule=settings.keywords
    )
