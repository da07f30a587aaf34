"""Approximate aggregations using mergeable sketches, where exact ones need too large a shuffle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendlens.functions.times import epoch_hour, hour_start, whole_seconds_between
from trendlens.functions.words import DEFAULT_RULE, KeywordRule
from trendlens.operators.keywords import keyword_tokens
from trendlens.operators.posts import filter_not_null
from trendlens.operators.trends import filter_significant_topics
from trendlens.settings import MIN_MENTIONS

# With 2^14 registers, a distinct count has a standard error of 0.8%. Small sets stay exact.
DISTINCT_PRECISION = 14
# This sketch size keeps the quantile rank error below 0.04% with 99% confidence.
QUANTILE_SKETCH_SIZE = 8192
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# Per-task sketches are first merged in this many groups, so no single task receives them all.
MERGE_GROUPS = 256


def topic_reach(posts: DataFrame, min_mentions: int = MIN_MENTIONS) -> DataFrame:
    """Estimate the number of distinct authors and distinct posts per topic."""
    topics = (
        filter_not_null(posts, "title")
        .groupBy("title")
        .agg(
            F.count("*").alias("mentions"),
            F.hll_sketch_estimate(_distinct_sketch("author")).alias("authors"),
            F.hll_sketch_estimate(_distinct_sketch("url")).alias("distinct_posts"),
        )
    )
    return filter_significant_topics(topics, min_mentions)


def rolling_topics(posts: DataFrame, hours: int = 24) -> DataFrame:
    """Estimate distinct titles and authors over the trailing `hours`, for each hour with a post.

    Each hour is sketched once, so overlapping windows replicate sketches rather than posts.
    """
    hour = F.col("hour")
    return (
        filter_not_null(posts, "timestamp")
        .groupBy(epoch_hour("timestamp").alias("hour"))
        .agg(
            F.count("*").alias("posts"),
            _distinct_sketch("title").alias("topics"),
            _distinct_sketch("author").alias("authors"),
        )
        .withColumn("last_hour", F.explode(F.sequence(hour, hour + hours - 1)))
        .groupBy("last_hour")
        .agg(
            F.max(hour).alias("hour"),
            F.sum("posts").alias("posts"),
            F.hll_sketch_estimate(F.hll_union_agg("topics")).alias("topics"),
            F.hll_sketch_estimate(F.hll_union_agg("authors")).alias("authors"),
        )
        .filter(hour == F.col("last_hour"))
        .select(hour_start(hour).alias("hour_start"), "posts", "topics", "authors")
    )


def frequent_keywords(
    posts: DataFrame, inverse_support: int = 1000, rule: KeywordRule = DEFAULT_RULE
) -> DataFrame:
    """Return the heavy hitters: keywords with more than 1 / `inverse_support` of all occurrences.

    The sketch size is independent of the vocabulary. It never underestimates, and overestimates
    by less than a quarter of the threshold, so there are no false negatives.
    """
    max_tracked = 10 * inverse_support
    sketch = F.call_function(
        "approx_top_k_accumulate", F.col("word"), F.lit(max_tracked)
    )
    merged = F.call_function(
        "approx_top_k_combine", F.col("sketch"), F.lit(max_tracked)
    )
    top_items = F.call_function(
        "approx_top_k_estimate", F.col("sketch"), F.lit(2 * inverse_support)
    )
    return (
        keyword_tokens(posts.select("title"), rule)
        .withColumn("group", _merge_group())
        .groupBy("group")
        .agg(sketch.alias("sketch"), F.count("*").alias("total"))
        # Group by a constant so that empty input returns no rows instead of raising an error.
        .groupBy(F.lit("all"))
        .agg(merged.alias("sketch"), F.sum("total").alias("total"))
        .select(F.inline(top_items).alias("word", "frequency"), "total")
        .filter(F.col("frequency") * inverse_support > F.col("total"))
    )


def engagement_quantiles(posts: DataFrame) -> DataFrame:
    """Estimate p50, p90 and p99 of score, comment count and collection delay per source."""
    metrics = posts.select(
        "source",
        "engagement.score",
        "engagement.num_comments",
        whole_seconds_between("timestamp", "collected_at").alias("delay_seconds"),
    )
    quantiles = [
        F.kll_sketch_get_quantile_bigint("sketch", F.lit(rank)).alias(name)
        for name, rank in QUANTILES.items()
    ]
    return (
        metrics.unpivot("source", None, "metric", "value")
        .filter(F.col("value").isNotNull())
        .withColumn("group", _merge_group())
        .groupBy("source", "metric", "group")
        .agg(F.kll_sketch_agg_bigint("value", QUANTILE_SKETCH_SIZE).alias("sketch"))
        .groupBy("source", "metric")
        .agg(F.kll_merge_agg_bigint("sketch", QUANTILE_SKETCH_SIZE).alias("sketch"))
        .select(
            "source",
            "metric",
            F.kll_sketch_get_n_bigint("sketch").alias("n"),
            *quantiles
        )
    )


def _distinct_sketch(column: str) -> Column:
    """Build an HLL sketch of a column, hashing values first because HLL skips empty strings."""
    hashed = F.when(F.col(column).isNotNull(), F.xxhash64(column))
    return F.hll_sketch_agg(hashed, DISTINCT_PRECISION)


def _merge_group() -> Column:
    return F.pmod(F.spark_partition_id(), F.lit(MERGE_GROUPS))
