"""Forecast hourly post volume per category for one day."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendlens.functions.times import (
    DAY,
    EPOCH,
    HOUR,
    epoch_hour,
    to_epoch_hour,
    hour_start,
)
from trendlens.operators.posts import filter_not_null, posts_between

# Weight of the category's own trend and hourly profile in the forecast. The remainder goes to the
# pooled trend and profile of all categories, which are less sensitive to single-topic bursts.
CATEGORY_PROFILE_WEIGHT = 0.3


def forecast_volume(
    posts: DataFrame, day_start: datetime, training_days: int = 6
) -> DataFrame:
    """Return `forecast` and `actual` post counts per category for 24 clock hours from `day_start`.

    The forecast extrapolates the linear trend of the daily training totals by one day and
    distributes the result according to the hourly profile of the training posts.
    """
    first_hour = to_epoch_hour(day_start)
    start = EPOCH + first_hour * HOUR
    hour_offset = epoch_hour("timestamp") - first_hour
    is_training = hour_offset < 0
    day_weight = _trend_weight(F.floor(hour_offset / 24), training_days)
    counts = (
        posts_between(
            filter_not_null(posts, "category"), start - training_days * DAY, start + DAY
        )
        .groupBy("category", F.pmod(hour_offset, F.lit(24)).cast("int").alias("hour"))
        .agg(
            F.count_if(~is_training).alias("actual"),
            F.count_if(is_training).alias("seen"),
            F.zeroifnull(F.sum(F.when(is_training, day_weight))).alias("trend"),
        )
    )
    grid = (
        counts.groupBy("category")
        .agg(
            F.sum("seen").alias("category_seen"), F.sum("trend").alias("category_trend")
        )
        .filter(F.col("category_seen") > 0)
        .withColumn("hour", F.explode(F.sequence(F.lit(0), F.lit(23))))
    )
    category_forecast = F.col("seen") * _growth_factor(
        F.col("category_trend"), F.col("category_seen")
    )
    pooled_forecast = F.col("category_seen") * F.col("per_post_seen")
    return (
        grid.join(counts, ["category", "hour"], "left")
        .join(F.broadcast(_pooled_hourly_profile(counts)), "hour", "left")
        .fillna(0)
        .select(
            "category",
            hour_start(F.col("hour") + first_hour).alias("hour_start"),
            "actual",
            (
                CATEGORY_PROFILE_WEIGHT * category_forecast
                + (1 - CATEGORY_PROFILE_WEIGHT) * pooled_forecast
            ).alias("forecast"),
        )
    )


def _pooled_hourly_profile(counts: DataFrame) -> DataFrame:
    """Return the expected posts per training post for each hour of the day (at most 24 rows)."""
    global_window = Window.partitionBy()
    training_count = F.sum("seen").over(global_window)
    trend = F.sum("trend").over(global_window)
    return (
        counts.groupBy("hour")
        .agg(F.sum("seen").alias("seen"), F.sum("trend").alias("trend"))
        .select(
            "hour",
            (
                F.try_divide("seen", training_count)
                * _growth_factor(trend, training_count)
            ).alias("per_post_seen"),
        )
    )


def _growth_factor(trend: Column, training_count: Column) -> Column:
    return F.greatest(F.try_divide(trend, training_count), F.lit(0.0))


def _trend_weight(day_offset: Column, training_days: int) -> Column:
    """Return the weight of a training day (-1, -2, ...) in the least-squares forecast for day 0."""
    if training_days == 1:
        return F.lit(1.0)
    mean_offset = -(training_days + 1) / 2
    sum_of_squares = training_days * (training_days**2 - 1) / 12
    return 1 / training_days - (day_offset - mean_offset) * mean_offset / sum_of_squares
