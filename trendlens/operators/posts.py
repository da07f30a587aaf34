"""Filter, deduplicate and audit posts."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlens.functions.times import as_utc, hours_before, utc_date
from trendlens.settings import WINDOW_HOURS


def filter_not_null(posts: DataFrame, *columns: str) -> DataFrame:
    """Drop posts with a null in any of `columns`. Unlike `dropna`, this allows filter pushdown."""
    for name in columns:
        posts = posts.filter(F.col(name).isNotNull())
    return posts


def posts_between(
    posts: DataFrame, start: datetime, end: datetime | None = None
) -> DataFrame:
    """Return the posts from `start` (inclusive) to `end` (exclusive).

    If there is a `post_date` column, the bounds are also applied to it for partition pruning.
    """
    start, end = as_utc(start), end and as_utc(end)
    time_filter = F.col("timestamp") >= start
    partition_filter = F.col("post_date") >= utc_date(F.lit(start))
    if end is not None:
        time_filter &= F.col("timestamp") < end
        partition_filter &= F.col("post_date") <= utc_date(F.lit(end))
    return posts.filter(
        time_filter & partition_filter if "post_date" in posts.columns else time_filter
    )


def recent_posts(
    posts: DataFrame, as_of: datetime, hours: float = WINDOW_HOURS
) -> DataFrame:
    """Return posts in the lookback window. It has no upper bound, so future-dated posts count."""
    return posts_between(posts, hours_before(as_of, hours))


def flatten_engagement(posts: DataFrame) -> DataFrame:
    """Flatten the `engagement` struct into the columns `score`, `comments` and `upvote_ratio`."""
    return posts.withColumns(
        {
            "score": F.col("engagement.score"),
            "comments": F.col("engagement.num_comments"),
            "upvote_ratio": F.col("engagement.upvote_ratio"),
        }
    ).drop("engagement")


def with_post_key(posts: DataFrame) -> DataFrame:
    """Add the deduplication key `post_key`, built from `url` or, if that is null, `post_id`."""
    url_key = F.concat(F.lit("url:"), "url")
    id_key = F.concat(F.lit("id:"), "post_id")
    return posts.withColumn("post_key", F.coalesce(url_key, id_key))


def deduplicate_posts(posts: DataFrame) -> DataFrame:
    """Return the latest full record per post, with its record count (`sightings`) and `score_gain`.

    This uses an aggregation rather than a window, so a post collected millions of times is
    partially aggregated before the shuffle.
    """
    collection_order = F.struct("collected_at", "post_id")
    return (
        with_post_key(posts)
        # This is a sort-based aggregation and URLs share prefixes, so a leading hash speeds it up.
        .groupBy(F.xxhash64("post_key"), "post_key")
        .agg(
            F.max_by(F.struct(*posts.columns), collection_order).alias("last"),
            F.min_by("engagement.score", collection_order).alias("first_score"),
            F.count("*").alias("sightings"),
        )
        .select(
            "last.*",
            "sightings",
            F.try_subtract("last.engagement.score", "first_score").alias("score_gain"),
        )
    )


def audit_fields(posts: DataFrame) -> DataFrame:
    """Count posts with missing values, invalid values or duplicate URLs per source."""
    comments = F.col("engagement.num_comments")
    quality_checks = {
        "no_title": F.col("title").isNull() | (F.trim("title") == ""),
        "undated": F.col("timestamp").isNull(),
        "future_dated": F.col("timestamp") > F.col("collected_at"),
        "no_score": F.col("engagement.score").isNull(),
        "bad_comments": comments.isNull() | (comments < 0),
        "bad_ratio": ~F.col("engagement.upvote_ratio").between(0, 1),
    }
    return posts.groupBy("source").agg(
        F.count("*").alias("posts"),
        *[
            F.count_if(is_invalid).alias(name)
            for name, is_invalid in quality_checks.items()
        ],
        (F.count("url") - F.count_distinct("url")).alias("repeated"),
    )
