"""Backfill a schedule of detection runs over the post history in a single pass."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendlens.algorithms.skew import lookup_join
from trendlens.functions.scoring import DEFAULT_SCORING, ScoringConfig
from trendlens.functions.times import (
    HOUR,
    floor_div,
    to_microseconds,
    from_epoch_micros,
)
from trendlens.functions.words import DEFAULT_RULE, KeywordRule
from trendlens.operators.keywords import (
    keyword_subtotals,
    merge_keyword_subtotals,
    top_keywords,
)
from trendlens.operators.posts import posts_between
from trendlens.operators.trends import (
    score_topics,
    filter_significant_topics,
    topic_metrics,
)
from trendlens.settings import KEYWORDS_PER_RUN
from trendlens.sources.scratch import ScratchSpace

MIN_SLOT_MICROS = to_microseconds(HOUR) // 4
# Slot width grows by this factor at each level of the hierarchy.
SLOTS_PER_PARENT = 16


class LookbackWindows:
    """A schedule's lookback windows, binned into time slots to turn range joins into equi-joins.

    A run's window is the half-open interval [`as_of` - `window_hours`, `as_of`). It is covered by
    wide slots in the middle and progressively narrower ones near the boundaries. This keeps the
    slot count low for any window length, and candidate posts fall at most 15 minutes outside the
    window. Times are in epoch microseconds.
    """

    def __init__(self, schedule: DataFrame) -> None:
        duration = F.col("window_hours").cast("bigint") * to_microseconds(HOUR)
        self._runs = schedule.filter(duration > 0).withColumns(
            {"start": F.unix_micros("as_of") - duration, "end": F.unix_micros("as_of")}
        )
        start, end, max_duration = self._runs.agg(
            F.min("start"), F.max("end"), F.max(duration)
        ).first()
        self._span = (from_epoch_micros(start or 0), from_epoch_micros(end or 0))
        self._widths = [1]
        while self._widths[-1] * SLOTS_PER_PARENT * MIN_SLOT_MICROS < (
            max_duration or 0
        ):
            self._widths.append(self._widths[-1] * SLOTS_PER_PARENT)

    def posts(self, posts: DataFrame, *columns: str) -> DataFrame:
        """Select `post_id`, `columns` and event time `at` for posts in the schedule's range."""
        event_time = F.unix_micros("timestamp").alias("at")
        return posts_between(posts, *self._span).select("post_id", *columns, event_time)

    def snap(self, df: DataFrame, time_col: str = "at") -> DataFrame:
        """Floor `time_col` to the nearest hour or window boundary, preserving window membership."""
        boundaries = (
            self._runs.select(F.explode(F.array("start", "end")).alias("edge"))
            .groupBy(floor_div(F.col("edge"), to_microseconds(HOUR)).alias("hour"))
            .agg(F.collect_set("edge").alias("edges"))
        )
        df = df.withColumn("hour", floor_div(F.col(time_col), to_microseconds(HOUR)))
        last_boundary = F.array_max(
            F.filter("edges", lambda edge: edge <= F.col(time_col))
        )
        return (
            lookup_join(df, boundaries, ["hour"], "left")
            .withColumn(
                time_col,
                F.coalesce(last_boundary, F.col("hour") * to_microseconds(HOUR)),
            )
            .drop("hour", "edges")
        )

    def candidates(self, df: DataFrame) -> DataFrame:
        """Join each row to every run that shares a slot with it, adding the run's settings."""
        row_slots = [
            _slot_key(n, floor_div(F.col("at"), n * MIN_SLOT_MICROS))
            for n in self._widths
        ]
        run_slots = [self._cover(width) for width in self._widths]
        runs = self._runs.select("*", F.inline(F.concat(*run_slots)))
        return lookup_join(
            df.select("*", F.inline(F.array(row_slots))), runs, ["width", "slot"]
        )

    def join(self, df: DataFrame) -> DataFrame:
        """Join each row to every run whose window contains it, adding the run's settings."""
        return self.candidates(df).filter(_is_in_window())

    def _cover(self, width: int) -> Column:
        """Return a run's slots of the given width that no parent slot already covers.

        `width` is in units of `MIN_SLOT_MICROS`.
        """

        def contained_slot_range(size: int) -> tuple[Column, Column]:
            first = floor_div(F.col("start"), MIN_SLOT_MICROS)
            last = floor_div(F.col("end") - 1, MIN_SLOT_MICROS)
            return floor_div(first + size - 1, size), floor_div(last + 1, size) - 1

        def is_needed(slot: Column) -> Column:
            parents = (
                contained_slot_range(width * SLOTS_PER_PARENT)
                if width < self._widths[-1]
                else (1, 0)
            )
            return slot.between(first, last) & ~floor_div(
                slot, SLOTS_PER_PARENT
            ).between(*parents)

        first, last = contained_slot_range(width)
        boundary_slots = F.array_union(
            F.sequence(first, first + SLOTS_PER_PARENT),
            F.sequence(last - SLOTS_PER_PARENT, last),
        )
        return F.transform(
            F.filter(boundary_slots, is_needed), lambda slot: _slot_key(width, slot)
        )


def _slot_key(width: int, number: Column) -> Column:
    return F.struct(F.lit(width).cast("bigint").alias("width"), number.alias("slot"))


def _is_in_window() -> Column:
    return (F.col("at") >= F.col("start")) & (F.col("at") < F.col("end"))


def last_detections(
    posts: DataFrame, schedule: DataFrame, scoring: ScoringConfig = DEFAULT_SCORING
) -> DataFrame:
    """Return each title's metrics, `run_id` and `as_of` from the latest run that detects it.

    The result matches the state of the trend store after replaying the runs sequentially. The
    latest run depends only on mention counts, so other metrics are computed only for its window.
    """
    windows = LookbackWindows(schedule)
    run_cols = ("as_of", "run_id", "start", "end")
    interval_counts = (
        windows.snap(windows.posts(posts, "title")).groupBy("title", "at").count()
    )
    run_counts = (
        windows.join(interval_counts)
        .groupBy("title", *run_cols, "min_mentions")
        .agg(F.sum("count").alias("mentions"))
    )
    latest_runs = ScratchSpace(posts.sparkSession, "schedule").save(
        filter_significant_topics(run_counts, F.col("min_mentions"))
        .groupBy("title")
        .agg(F.max(F.struct(*run_cols)).alias("run"))
        .select("title", "run.*")
    )
    candidates = windows.posts(
        posts, "title", "source", "subreddit", "timestamp", "engagement"
    )
    window_posts = lookup_join(candidates, latest_runs, ["title"]).filter(
        _is_in_window()
    )
    return score_topics(
        topic_metrics(window_posts, within=["run_id", "as_of"]), scoring
    )


def scheduled_keywords(
    posts: DataFrame,
    schedule: DataFrame,
    k: int = KEYWORDS_PER_RUN,
    rule: KeywordRule = DEFAULT_RULE,
) -> DataFrame:
    """Return the top `k` keywords for each run.

    Titles are tokenized once and pre-aggregated per interval between window boundaries. Only these
    partial counts are replicated across overlapping runs.
    """
    windows = LookbackWindows(schedule)
    binned_posts = windows.snap(windows.posts(posts, "title", "engagement"))
    run_subtotals = windows.join(keyword_subtotals(binned_posts, rule, within=["at"]))
    run_cols = ["run_id", "as_of"]
    return top_keywords(
        merge_keyword_subtotals(run_subtotals, within=run_cols), k, within=run_cols
    )


def late_post_impact(posts: DataFrame, schedule: DataFrame) -> DataFrame:
    """Count the posts and trends each run missed because of late-arriving data."""
    windows = LookbackWindows(schedule)
    mentions = F.col("mentions")
    min_mentions = F.col("min_mentions")
    is_detected = mentions - F.col("late") >= min_mentions
    # A post is late for runs ending at or before `missing_until`, the instant before collection.
    arrivals = windows.posts(posts, "title", "collected_at")
    arrivals = arrivals.withColumn("missing_until", F.unix_micros("collected_at") - 1)
    binned_posts = windows.snap(windows.snap(arrivals), "missing_until")
    late_count = F.when(
        F.col("missing_until") >= F.col("end"), F.col("count")
    ).otherwise(0)
    impact = (
        windows.join(binned_posts.groupBy("title", "at", "missing_until").count())
        .groupBy("run_id", "min_mentions", "title")
        .agg(F.sum("count").alias("mentions"), F.sum(late_count).alias("late"))
        .groupBy("run_id")
        .agg(
            F.sum(mentions).alias("window_posts"),
            F.sum("late").alias("late_posts"),
            F.count_if(is_detected).alias("trends_found"),
            F.count_if(~is_detected & (mentions >= min_mentions)).alias(
                "trends_missed"
            ),
        )
    )
    return schedule.select("run_id").join(impact, "run_id", "left").fillna(0)
