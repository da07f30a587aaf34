"""Track the top keywords across runs. Each distinct `timestamp` identifies one run."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendlens.algorithms.sequences import merge_spans
from trendlens.functions.ids import stable_id
from trendlens.functions.times import as_utc, floor_div, epoch_hour

# A keyword's streaks are first computed in parallel within chunks of this many runs.
RUNS_PER_CHUNK = 10_000


def keyword_records(
    keywords: DataFrame, run_at: datetime | Column, run_name: str | Column
) -> DataFrame:
    """Convert a run's keywords to history records. `run_name` makes their `entry_id` unique."""
    run_timestamp = F.lit(as_utc(run_at)) if isinstance(run_at, datetime) else run_at
    renamed = keywords.withColumnRenamed("word", "keyword")
    return renamed.select(
        _entry_id(run_name).alias("entry_id"), "*", run_timestamp.alias("timestamp")
    )


def is_from_run(run_name: str) -> Column:
    """Return a predicate that matches the history rows written by the named run."""
    return F.col("entry_id").eqNullSafe(_entry_id(run_name))


def _entry_id(run_name: str | Column) -> Column:
    return stable_id(F.lit(run_name), F.col("keyword"))


def latest_keywords(history: DataFrame) -> DataFrame:
    """Return the distinct keywords of the latest run."""
    latest_run = history.agg(F.max("timestamp")).scalar()
    return history.filter(F.col("timestamp") == latest_run).select("keyword").distinct()


def rank_changes(history: DataFrame) -> DataFrame:
    """Compare keyword ranks between consecutive runs, including keywords that entered or left."""
    rank_window = Window.partitionBy("run_at").orderBy(F.desc("frequency"))
    entries = _entries_with_run_number(history).withColumn(
        "rank", F.rank().over(rank_window)
    )
    previous_entries = entries.filter(F.col("next_run_at").isNotNull()).select(
        F.col("next_run_at").alias("run_at"),
        "keyword",
        F.col("rank").alias("previous_rank"),
    )
    rank = F.col("rank")
    previous_rank = F.col("previous_rank")
    movement = (
        F.when(previous_rank.isNull(), "entered")
        .when(rank.isNull(), "left")
        .when(rank < previous_rank, "up")
        .when(rank > previous_rank, "down")
        .otherwise("same")
    )
    return (
        entries.select("run_at", "keyword", "frequency", "rank")
        .join(previous_entries, ["run_at", "keyword"], "full")
        .withColumn("movement", movement)
    )


def keyword_streak_stats(history: DataFrame) -> DataFrame:
    """Summarise each keyword's runs, latest and peak frequency, and longest consecutive streak."""
    streaks = _entries_with_run_number(history).select(
        "keyword",
        floor_div(F.col("run_number"), RUNS_PER_CHUNK).alias("stretch"),
        F.col("run_number").alias("start"),
        F.col("run_number").alias("end"),
        F.lit(1).alias("size"),
    )
    streaks = merge_spans(streaks, ["keyword", "stretch"], gap=1)
    # Only streaks at a chunk boundary can span chunks, so only those are regrouped for merging.
    at_boundary = (
        F.least(F.col("start") % RUNS_PER_CHUNK, (F.col("end") + 1) % RUNS_PER_CHUNK)
        == 0
    )
    streaks = streaks.withColumn("stretch", F.when(~at_boundary, F.col("stretch")))
    streaks = merge_spans(streaks, ["keyword", "stretch"], gap=1)
    longest_streaks = streaks.groupBy("keyword").agg(
        F.max("size").alias("longest_streak")
    )
    return (
        _deduplicate_entries(history)
        .groupBy("keyword")
        .agg(
            F.count("*").alias("runs"),
            F.min("run_at").alias("first_run"),
            F.max("run_at").alias("last_run"),
            F.max_by("frequency", "run_at").alias("latest_frequency"),
            F.max("frequency").alias("peak_frequency"),
        )
        .join(longest_streaks, "keyword")
    )


def _deduplicate_entries(history: DataFrame) -> DataFrame:
    """Return one row per run and keyword, even if a run was appended twice."""
    grouped = history.groupBy(F.col("timestamp").alias("run_at"), "keyword")
    return grouped.agg(F.max("frequency").alias("frequency"))


def _entries_with_run_number(history: DataFrame) -> DataFrame:
    """Return the deduplicated entries with their `run_number` and the next run's timestamp.

    Runs are numbered within each clock hour, so the unpartitioned window sorts only one summary
    row per hour, regardless of the number of runs.
    """
    runs = history.select(F.col("timestamp").alias("run_at")).distinct()
    runs = runs.withColumn("hour", epoch_hour("run_at"))
    global_window = Window.orderBy("hour")
    hourly_offsets = (
        runs.groupBy("hour")
        .agg(F.count("*").alias("runs"), F.min("run_at").alias("first_run"))
        .select(
            "hour",
            (F.sum("runs").over(global_window) - F.col("runs")).alias("runs_before"),
            F.lead("first_run").over(global_window).alias("first_run_after"),
        )
    )
    hour_window = Window.partitionBy("hour").orderBy("run_at")
    numbered_runs = runs.join(hourly_offsets, "hour").select(
        "run_at",
        (F.col("runs_before") + F.row_number().over(hour_window)).alias("run_number"),
        F.coalesce(F.lead("run_at").over(hour_window), "first_run_after").alias(
            "next_run_at"
        ),
    )
    # The history compresses so well that, without the hint, Spark could pick it as the build side.
    return _deduplicate_entries(history).join(
        numbered_runs.hint("shuffle_hash"), "run_at"
    )
