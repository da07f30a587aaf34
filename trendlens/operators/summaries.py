"""Post volume by hour, source and category."""

from datetime import datetime
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendlens.functions.aggregates import (
    merge_partial_sums,
    finalize_sum_or_zero,
    partial_sum,
    sum_or_zero,
)
from trendlens.functions.times import format_hour, epoch_hour, hour_start, utc_date
from trendlens.operators.posts import filter_not_null, recent_posts
from trendlens.session import shuffle_partitions

TIMELINE_HOURS = 24


def recent_count(posts: DataFrame, as_of: datetime, hours: float) -> DataFrame:
    """Return a single row with the number of `posts` in the lookback window."""
    return recent_posts(posts, as_of, hours).agg(F.count("*").alias("posts"))


def hourly_totals(posts: DataFrame) -> DataFrame:
    """Return the post count and total score for each hour with a post. Supports streaming."""
    return (
        posts.groupBy(epoch_hour("timestamp").alias("hour"))
        .agg(
            F.count("*").alias("count"),
            sum_or_zero("engagement.score").alias("total_score"),
        )
        .withColumn("hour", format_hour(F.col("hour")))
    )


def hourly_timeline(
    posts: DataFrame, as_of: datetime, hours: int = TIMELINE_HOURS
) -> DataFrame:
    """Return `hourly_totals` for the lookback window, oldest first."""
    return hourly_totals(recent_posts(posts, as_of, hours)).orderBy("hour")


def source_distribution(posts: DataFrame) -> DataFrame:
    """Return the post count and total score per source."""
    return posts.groupBy("source").agg(*_volume_aggregates())


def category_distribution(posts: DataFrame) -> DataFrame:
    """Return the post count per category, largest first."""
    return _order_by_count_desc(posts.groupBy("category").count())


def sources_from_totals(totals: DataFrame) -> DataFrame:
    """Compute `source_distribution` from rows with a `count` and a partial sum of `score`."""
    return totals.groupBy("source").agg(*_merged_volume_aggregates())


def categories_from_totals(totals: DataFrame) -> DataFrame:
    """Compute `category_distribution` from pre-aggregated rows with a `count`."""
    return _order_by_count_desc(
        totals.groupBy("category").agg(F.sum("count").alias("count"))
    )


def distributions(posts: DataFrame) -> DataFrame:
    """Count posts and sum scores per source and per category in one pass. Supports streaming."""
    labels = F.stack(F.lit(2), F.lit("source"), "source", F.lit("category"), "category")
    return (
        posts.select("source", "category", "engagement.score")
        .select(labels.alias("dimension", "label"), "score")
        .groupBy("dimension", "label")
        .agg(*_volume_aggregates("score"))
    )


def source_category_totals(posts: DataFrame) -> DataFrame:
    """Aggregate posts, distinct titles and score for all grouping sets of day, source and category.

    `level` names a row's grouping set. A cube would shuffle every title once per level for the
    distinct count. Instead, each title's rows (one per day, source and category) are sorted and
    the first row of each group is flagged. Titles can then be dropped: every level sums the flag
    counts from the finest grain, and no task has to hold the distinct titles of each level.
    """
    dimensions = ("day", "source", "category")
    # Every subset of the three dimensions is a prefix of one of their rotations.
    sort_orders = [dimensions[i:] + dimensions[:i] for i in range(len(dimensions))]
    first_row_flags, levels = {}, []
    for size in range(len(dimensions) + 1):
        for group_cols in combinations(dimensions, size):
            order = next(
                order for order in sort_orders if set(order[:size]) == set(group_cols)
            )
            group_key = F.struct(F.lit(True), *group_cols)
            previous_key = F.lag(group_key).over(
                Window.partitionBy("title").orderBy(*order)
            )
            flag_col = "_".join(["topics", *group_cols])
            first_row_flags[flag_col] = F.col(
                "title"
            ).isNotNull() & ~group_key.eqNullSafe(previous_key)
            labels = [
                F.when(F.lit(name in group_cols), F.col(name)).alias(name)
                for name in dimensions
            ]
            level = F.lit("+".join(group_cols) or "all").alias("level")
            levels.append(F.struct(level, *labels, F.col(flag_col).alias("topics")))
    count, engagement = _merged_volume_aggregates()
    topic_counts = [
        F.count_if(flag_col).alias(flag_col) for flag_col in first_row_flags
    ]
    return (
        posts.withColumn("day", utc_date("timestamp"))
        .groupBy(*dimensions, "title")
        .agg(
            F.count("*").alias("count"), partial_sum("engagement.score").alias("score")
        )
        # Prevent AQE from coalescing partitions: sorting takes many times the rows' shuffle size.
        .repartition(shuffle_partitions(posts.sparkSession), "title")
        .withColumns(first_row_flags)
        .groupBy(*dimensions)
        .agg(count, merge_partial_sums("score").alias("score"), *topic_counts)
        .select(F.inline(F.array(*levels)), "count", "score")
        .groupBy("level", *dimensions)
        .agg(count, F.sum("topics").alias("topics"), engagement)
    )


def volume_spikes(
    posts: DataFrame, baseline_hours: int = 24, min_count: int = 5
) -> DataFrame:
    """Compute the z-score of each category's hourly volume against the preceding `baseline_hours`.

    Hours without posts count as 0 without being materialized. The sums are exact decimals, so a
    constant baseline has a standard deviation of exactly 0 and a null `spike`.
    """
    baseline_window = (
        Window.partitionBy("category").orderBy("hour").rangeBetween(-baseline_hours, -1)
    )
    count = F.col("count").cast("decimal(14,0)")
    total = F.zeroifnull(F.sum(count).over(baseline_window))
    sum_squares = F.zeroifnull(F.sum(count * count).over(baseline_window))
    z_score = F.try_divide(F.col("count") - F.col("baseline_mean"), "baseline_stddev")
    return (
        filter_not_null(posts, "timestamp")
        .groupBy("category", epoch_hour("timestamp").alias("hour"))
        .count()
        .select(
            "category",
            hour_start(F.col("hour")).alias("hour_start"),
            "count",
            (total.cast("double") / baseline_hours).alias("baseline_mean"),
            (
                F.sqrt(sum_squares * baseline_hours - total * total) / baseline_hours
            ).alias("baseline_stddev"),
        )
        .filter(F.col("count") >= min_count)
        .withColumn("spike", z_score)
    )


def _volume_aggregates(score_col: str = "engagement.score") -> list[Column]:
    return [
        F.count("*").alias("count"),
        sum_or_zero(score_col).alias("total_engagement"),
    ]


def _merged_volume_aggregates() -> list[Column]:
    engagement = finalize_sum_or_zero(merge_partial_sums("score"))
    return [F.sum("count").alias("count"), engagement.alias("total_engagement")]


def _order_by_count_desc(categories: DataFrame) -> DataFrame:
    return categories.orderBy(F.desc("count"), F.asc_nulls_last("category"))
