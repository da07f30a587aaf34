"""Sessionize posts into bursts: periods in which a title recurs with only short gaps."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlens.algorithms.sequences import merge_spans
from trendlens.functions.times import to_microseconds, time_bucket, utc_date
from trendlens.operators.posts import filter_not_null
from trendlens.operators.trends import filter_significant_topics, with_velocity
from trendlens.settings import MIN_MENTIONS

MAX_BURST_GAP = timedelta(minutes=30)


def extend_bursts(
    known: DataFrame, posts: DataFrame, max_pause: timedelta = MAX_BURST_GAP
) -> DataFrame:
    """Merge `posts` into the `known` bursts and return all bursts per affected `day` and title.

    Bursts are split at midnight UTC. Posts in the same `max_pause` time bucket always share a
    burst, so they are pre-aggregated before the shuffle. Even a hot title has one row per bucket.
    """
    keys = ["day", "title"]
    posts = filter_not_null(posts, "timestamp", "title").withColumn(
        "day", utc_date("timestamp")
    )
    new_bursts = (
        posts.groupBy(*keys, time_bucket("timestamp", max_pause).alias("slot"))
        .agg(
            F.min("timestamp").alias("first_seen"),
            F.max("timestamp").alias("last_seen"),
            F.count("*").alias("mentions"),
        )
        .drop("slot")
    )
    affected_bursts = known.join(posts.select(keys).distinct(), keys, "left_semi")
    return _merge_bursts(new_bursts.unionByName(affected_bursts), keys, max_pause)


def merge_bursts_across_days(
    bursts: DataFrame, max_pause: timedelta = MAX_BURST_GAP
) -> DataFrame:
    """Merge bursts that were split at midnight."""
    return _merge_bursts(bursts, ["title"], max_pause)


def filter_significant_bursts(
    bursts: DataFrame, min_mentions: int = MIN_MENTIONS
) -> DataFrame:
    """Keep bursts with at least `min_mentions` mentions and add their velocity."""
    return with_velocity(filter_significant_topics(bursts, min_mentions)).drop(
        "time_diff_hours"
    )


def _merge_bursts(
    bursts: DataFrame, keys: list[str], max_pause: timedelta
) -> DataFrame:
    spans = bursts.select(
        *keys,
        F.unix_micros("first_seen").alias("start"),
        F.unix_micros("last_seen").alias("end"),
        F.col("mentions").alias("size"),
    )
    return merge_spans(spans, keys, to_microseconds(max_pause)).select(
        *keys,
        F.timestamp_micros("start").alias("first_seen"),
        F.timestamp_micros("end").alias("last_seen"),
        F.col("size").alias("mentions"),
    )
