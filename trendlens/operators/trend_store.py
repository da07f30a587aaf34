"""Upserts and queries for the trend store, which keeps each topic's latest detection (no TTL)."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendlens.algorithms.sequences import as_of_join
from trendlens.algorithms.skew import lookup_join, null_safe_join, salted_join
from trendlens.functions.aggregates import sum_or_zero
from trendlens.functions.ids import stable_id
from trendlens.functions.scoring import ACTIVE_STATUSES
from trendlens.functions.times import (
    EPOCH,
    HOUR,
    as_utc,
    epoch_hour,
    to_epoch_hour,
    hour_start,
    hours_before,
)
from trendlens.operators.posts import posts_between
from trendlens.schemas import TRENDS_SCHEMA
from trendlens.settings import MIN_MENTIONS, WINDOW_HOURS

ACTIVE_HOURS = 24


def trend_records(trends: DataFrame, detected_at: datetime | Column) -> DataFrame:
    """Prepare detected trends for storage by adding `detected_at` and the title as `topic` key."""
    timestamp = (
        F.lit(as_utc(detected_at)) if isinstance(detected_at, datetime) else detected_at
    )
    return trends.select(
        F.col("title").alias("topic"), "*", timestamp.alias("detected_at")
    )


def latest_updates(updates: DataFrame) -> DataFrame:
    """Return the latest update per topic by `update_id`. A null topic falls back to the title."""
    keyed = _with_topic_key(updates)
    latest = F.max_by(F.struct(*keyed.columns), "update_id")
    return keyed.groupBy("topic").agg(latest.alias("last")).select("last.*")


def build_upsert_rows(
    stored_trends: DataFrame, records: DataFrame, updated_at: datetime
) -> DataFrame:
    """Build the rows to write when upserting `records`, which must have one row per topic.

    Each row replaces all stored rows for its topic and reuses their minimum `trend_id`, so links
    to a trend stay valid across updates. Only `topic` and `trend_id` are read from the store.
    """
    stored_ids = stored_trends.select("topic", "trend_id")
    matched = null_safe_join(
        stored_ids, records.select("topic"), ["topic"], "left_semi"
    )
    existing_ids = matched.groupBy("topic").agg(F.min("trend_id").alias("trend_id"))
    upserts = null_safe_join(records, existing_ids, ["topic"], "left").withColumns(
        {
            "trend_id": F.coalesce("trend_id", new_trend_id()),
            "updated_at": F.lit(as_utc(updated_at)),
        }
    )
    return upserts.select(TRENDS_SCHEMA.names)


def new_trend_id() -> Column:
    """Generate a deterministic `trend_id` for a newly inserted topic."""
    return stable_id(F.lit("trend"), F.col("topic"))


def is_active(as_of: datetime, hours: int = ACTIVE_HOURS) -> Column:
    """Return whether a stored trend is viral or rising and was detected in the last `hours`."""
    is_recent = F.col("detected_at") >= hours_before(as_of, hours)
    return F.col("status").isin(*ACTIVE_STATUSES) & is_recent


def active_trends(
    stored_trends: DataFrame, as_of: datetime, hours: int = ACTIVE_HOURS
) -> DataFrame:
    """Return the stored trends that satisfy `is_active`."""
    return stored_trends.filter(is_active(as_of, hours))


def tag_active_posts(
    posts: DataFrame, stored_trends: DataFrame, as_of: datetime
) -> DataFrame:
    """Return posts about active trends, with the latest detection's `trend_id` and `status`."""
    latest = F.max(F.struct("detected_at", "trend_id", "status"))
    tags = (
        active_trends(stored_trends, as_of)
        .filter(F.col("topic").isNotNull())
        .groupBy(F.col("topic").alias("title"))
        .agg(latest.alias("latest"))
        .select("title", "latest.trend_id", "latest.status")
    )
    return lookup_join(posts, tags, ["title"])


def stale_trends(
    stored_trends: DataFrame,
    posts: DataFrame,
    as_of: datetime,
    hours: int = WINDOW_HOURS,
    min_mentions: int = MIN_MENTIONS,
) -> DataFrame:
    """Return stored trends still marked viral or rising that a new run would no longer detect."""
    activity = posts.groupBy(F.col("title").alias("topic")).agg(
        F.count_if(F.col("timestamp") >= hours_before(as_of, hours)).alias(
            "current_mentions"
        ),
        F.max("timestamp").alias("last_post_at"),
    )
    candidates = stored_trends.filter(F.col("status").isin(*ACTIVE_STATUSES))
    candidates = candidates.select("trend_id", "topic", "status", "detected_at")
    return (
        salted_join(candidates, activity, ["topic"], "left")
        .fillna(0, subset=["current_mentions"])
        .filter(F.col("current_mentions") < min_mentions)
    )


def topic_timelines(
    stored_trends: DataFrame, posts: DataFrame, as_of: datetime, hours: int = 24
) -> DataFrame:
    """Return zero-filled hourly mentions per active topic for the last `hours` complete hours."""
    end = to_epoch_hour(as_of)
    start = end - hours
    topics = (
        active_trends(stored_trends, as_of)
        .filter(F.col("topic").isNotNull())
        .select("topic")
    )
    grid = topics.distinct().withColumn(
        "hour", F.explode(F.sequence(F.lit(start), F.lit(end - 1)))
    )
    activity = (
        posts_between(posts, EPOCH + start * HOUR, EPOCH + end * HOUR)
        .groupBy(
            F.col("title").alias("topic"),
            epoch_hour("timestamp").cast("int").alias("hour"),
        )
        .agg(
            F.count("*").alias("mentions"),
            sum_or_zero("engagement.score").alias("total_score"),
        )
    )
    cumulative_window = Window.partitionBy("topic").orderBy("hour")
    return (
        grid.join(activity, ["topic", "hour"], "left")
        .fillna(0, subset=["mentions", "total_score"])
        .select(
            "topic",
            hour_start(F.col("hour")).alias("hour_start"),
            "mentions",
            "total_score",
            F.sum("mentions").over(cumulative_window).alias("running_mentions"),
        )
    )


def status_at_posting(posts: DataFrame, updates: DataFrame) -> DataFrame:
    """As-of join each post to the update in effect for its title at posting time, if any."""
    versions = _with_topic_key(updates).select(
        F.col("topic").alias("title"), "detected_at", "update_id", "status"
    )
    events = posts.select("post_id", "title", "timestamp")
    matched = as_of_join(
        events, versions, key="title", at="timestamp", valid_from="detected_at"
    )
    return matched.select("post_id", "update_id", "detected_at", "status")


def _with_topic_key(updates: DataFrame) -> DataFrame:
    return updates.withColumn("topic", F.coalesce("topic", "title"))
