"""Trend status changes and lifecycles over the full post history."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendlens.algorithms.sequences import running_total
from trendlens.functions.scoring import DEFAULT_SCORING, ScoringConfig
from trendlens.functions.times import HOUR, epoch_hour, hour_start, to_microseconds
from trendlens.operators.posts import filter_not_null
from trendlens.operators.trends import (
    engagement_subtotals,
    merged_totals,
    filter_significant_topics,
    with_score,
)
from trendlens.settings import MIN_MENTIONS, WINDOW_HOURS

NOT_DETECTED = "none"


def status_changes(
    posts: DataFrame,
    hours: int = WINDOW_HOURS,
    min_mentions: int = MIN_MENTIONS,
    scoring: ScoringConfig = DEFAULT_SCORING,
) -> DataFrame:
    """Return the hourly runs in which each title appears, changes status or disappears."""
    status = F.when(F.col("mentions") >= min_mentions, F.col("status")).otherwise(
        NOT_DETECTED
    )
    title_window = Window.partitionBy("title").orderBy("run")
    return (
        _hourly_runs(posts, hours, min_mentions, scoring)
        .withColumn("new_status", status)
        .withColumn(
            "old_status", F.lag("new_status", default=NOT_DETECTED).over(title_window)
        )
        .filter(F.col("new_status") != F.col("old_status"))
        .withColumn("run_at", hour_start(F.col("run")))
        .select("title", "run_at", "old_status", "new_status", "mentions")
    )


def lifecycles(
    posts: DataFrame,
    hours: int = WINDOW_HOURS,
    min_mentions: int = MIN_MENTIONS,
    scoring: ScoringConfig = DEFAULT_SCORING,
) -> DataFrame:
    """Summarize each trend's first and last detection, wave count and peak across hourly runs.

    A wave is a streak of consecutive runs that detect the trend.
    """
    previous_run = F.lag("run").over(Window.partitionBy("title").orderBy("run"))
    score = F.col("trend_score")
    peak_run = F.min_by("run", F.when(score.isNotNull(), F.struct(-score, "run")))
    return (
        filter_significant_topics(
            _hourly_runs(posts, hours, min_mentions, scoring), min_mentions
        )
        .withColumn("opens_wave", ~previous_run.eqNullSafe(F.col("run") - 1))
        .groupBy("title")
        .agg(
            hour_start(F.min("run")).alias("first_detected"),
            hour_start(F.max("run")).alias("last_detected"),
            F.count("*").alias("runs"),
            F.count_if(F.col("status") == "viral").alias("viral_runs"),
            F.count_if("opens_wave").alias("waves"),
            F.max(score).alias("peak_score"),
            hour_start(peak_run).alias("peak_at"),
        )
    )


def first_detection(
    posts: DataFrame, hours: int = WINDOW_HOURS, min_mentions: int = MIN_MENTIONS
) -> DataFrame:
    """Return each title's earliest possible detection time and its peak lookback window.

    Each post emits +1 at its timestamp and -1 just after it leaves the lookback window, which
    turns a sliding-window count into a running total.
    """
    expires_at = F.timestamp_micros(
        F.unix_micros("timestamp") + to_microseconds(hours * HOUR) + 1
    )
    deltas = F.stack(F.lit(2), "timestamp", F.lit(1), expires_at, F.lit(-1))
    events = filter_not_null(posts, "timestamp", "title").select(
        "title", deltas.alias("at", "change")
    )
    window_mentions = F.col("total")
    return (
        running_total(events, key="title", at="at", amount="change")
        .groupBy("title")
        .agg(
            F.min("at").alias("first_seen"),
            F.min(F.when(window_mentions >= min_mentions, F.col("at"))).alias(
                "detectable_at"
            ),
            F.max(window_mentions).alias("peak_mentions"),
            F.min_by("at", F.struct(-window_mentions, "at")).alias("peak_at"),
        )
        .filter(F.col("detectable_at").isNotNull())
    )


def _hourly_runs(
    posts: DataFrame, hours: int, min_mentions: int, scoring: ScoringConfig
) -> DataFrame:
    """Compute metrics per title and hourly `run` for titles with at least `min_mentions` overall.

    The first run after a title leaves the window is included with 0 mentions. Posts are
    pre-aggregated by title and hour; all later steps share a single shuffle by title.
    """
    hour, run = F.col("hour"), F.col("run")
    runs = (
        filter_not_null(posts, "timestamp", "title")
        .groupBy("title", epoch_hour("timestamp").alias("hour"))
        .agg(*engagement_subtotals())
        .withColumn("all_mentions", F.sum("mentions").over(Window.partitionBy("title")))
        .filter(F.col("all_mentions") >= min_mentions)
        .withColumn("run", F.explode(F.sequence(hour + 1, hour + hours + 1)))
        .groupBy("title", "run")
        .agg(*merged_totals(where=run <= hour + hours))
        .fillna(0, subset=["mentions"])
    )
    return with_score(runs, scoring)
