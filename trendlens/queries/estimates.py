"""Approximate metrics computed from sketches in a single pass with little shuffling."""

from pyspark.sql import DataFrame, SparkSession

from trendlens.operators import sketches
from trendlens.queries.common import SNAPSHOT_SETTINGS
from trendlens.settings import Settings
from trendlens.sources.tables import read_table


def approx_topic_reach(
    spark: SparkSession, data_dir: str, settings: Settings = SNAPSHOT_SETTINGS
) -> DataFrame:
    """Estimate the number of distinct authors and posts per topic."""
    return sketches.topic_reach(
        read_table(spark, data_dir, "posts"), settings.min_mentions
    )


def approx_rolling_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct topic and author counts over a rolling 24-hour window for each hour."""
    return sketches.rolling_topics(read_table(spark, data_dir, "posts"))


def approx_frequent_keywords(
    spark: SparkSession, data_dir: str, settings: Settings = SNAPSHOT_SETTINGS
) -> DataFrame:
    """Find heavy hitters (over 0.1% of keyword occurrences), regardless of vocabulary size."""
    return sketches.frequent_keywords(
        read_table(spark, data_dir, "posts"), rule=settings.keywords
    )


def approx_engagement_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of score, comment count and collection delay per source."""
    return sketches.engagement_quantiles(read_table(spark, data_dir, "posts"))
