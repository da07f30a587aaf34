"""Topic spread across sources, authors and subreddits.

Posts are pre-aggregated to one row per title and source, author or subreddit. Per-title window
partitions and arrays therefore scale with the number of sources or subreddits, not post volume.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendlens.algorithms.pairs import count_pairs
from trendlens.algorithms.skew import lookup_join
from trendlens.functions.aggregates import sum_or_zero
from trendlens.functions.times import whole_seconds_between
from trendlens.graphs.pagerank import pagerank
from trendlens.operators.posts import filter_not_null
from trendlens.operators.trends import filter_significant_topics
from trendlens.settings import MIN_MENTIONS
from trendlens.sources.scratch import ScratchSpace


def cross_source_spread(
    posts: DataFrame, min_mentions: int = MIN_MENTIONS
) -> DataFrame:
    """Return each multi-source topic's origin and its propagation delay to each source."""
    title_window = Window.partitionBy("title").orderBy("first_seen", "source")
    full_window = title_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    has_spread = (F.count("*").over(full_window) >= 2) & (
        F.sum("mentions").over(full_window) >= min_mentions
    )
    delay = whole_seconds_between(
        F.first("first_seen").over(title_window), "first_seen"
    )
    return (
        filter_not_null(posts, "title", "source", "timestamp")
        .groupBy("title", "source")
        .agg(F.count("*").alias("mentions"), F.min("timestamp").alias("first_seen"))
        .withColumns(
            {
                "arrival": F.row_number().over(title_window),
                "origin": F.first("source").over(title_window),
                "delay_seconds": delay,
                "has_spread": has_spread,
            }
        )
        .filter("has_spread")
        .drop("has_spread")
    )


def author_concentration(
    posts: DataFrame, min_mentions: int = MIN_MENTIONS
) -> DataFrame:
    """Measure how concentrated each topic's posts are among its authors.

    `concentration` is the Herfindahl index (sum of squared author shares): 1 for a single author.
    """
    count = F.col("count")
    topics = (
        filter_not_null(posts, "title", "author")
        .groupBy("title", "author")
        .count()
        .groupBy("title")
        .agg(
            F.sum(count).alias("mentions"),
            F.count("*").alias("authors"),
            F.min_by("author", F.struct(-count, "author")).alias("top_author"),
            (F.max(count) / F.sum(count)).alias("top_share"),
            (F.sum(count**2) / F.sum(count) ** 2).alias("concentration"),
        )
    )
    return filter_significant_topics(topics, min_mentions)


def subreddit_overlap(posts: DataFrame) -> DataFrame:
    """Return the shared topic count and Jaccard similarity of each overlapping subreddit pair."""
    baskets = ScratchSpace(posts.sparkSession, "overlap").save(
        filter_not_null(posts, "title", "subreddit")
        .groupBy("title")
        .agg(F.sort_array(F.collect_set("subreddit")).alias("items"))
        .groupBy("items")
        .agg(F.count("*").alias("weight"))
    )
    topic_counts = (
        baskets.select(F.explode("items").alias("subreddit"), "weight")
        .groupBy("subreddit")
        .agg(F.sum("weight").alias("topics"))
    )
    pairs = count_pairs(baskets).toDF("subreddit_a", "subreddit_b", "shared")
    for side in "ab":
        join_key = f"subreddit_{side}"
        pairs = lookup_join(
            pairs, topic_counts.toDF(join_key, f"topics_{side}"), [join_key]
        )
    union_size = F.col("topics_a") + F.col("topics_b") - F.col("shared")
    return pairs.withColumn("overlap", F.col("shared") / union_size)


def subreddit_influence(posts: DataFrame, damping: float = 0.85) -> DataFrame:
    """Score subreddits by how often their topics spread to other influential subreddits.

    Each topic a subreddit adopts adds an edge to the subreddit where it first appeared.
    `influence` is the PageRank of the resulting weighted graph.
    """
    scratch = ScratchSpace(posts.sparkSession, "influence")
    title_window = Window.partitionBy("title").orderBy("first_seen", "subreddit")
    edges = scratch.save(
        filter_not_null(posts, "title", "subreddit", "timestamp")
        .groupBy("title", "subreddit")
        .agg(F.min("timestamp").alias("first_seen"))
        .withColumn("origin", F.first("subreddit").over(title_window))
        .groupBy("subreddit", "origin")
        .count()
    )
    is_follower = F.col("subreddit") != F.col("origin")
    ranks = pagerank(
        edges.filter(is_follower).toDF("source", "target", "weight"), scratch, damping
    )
    return (
        edges.groupBy("subreddit")
        .agg(
            sum_or_zero(F.when(~is_follower, F.col("count"))).alias("started"),
            sum_or_zero(F.when(is_follower, F.col("count"))).alias("followed"),
        )
        .join(ranks.toDF("subreddit", "influence"), "subreddit", "left")
        .fillna(1 - damping, subset=["influence"])
    )
