"""Tables maintained by streaming queries over posts or trend updates.

Small results are overwritten after each micro-batch. Large ones are written incrementally.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable
from datetime import datetime
from functools import partial
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from trendlens.algorithms.skew import deduplicate_within_batches
from trendlens.functions.times import (
    EPOCH,
    HOUR,
    epoch_hour,
    to_epoch_hour,
    hour_start,
    utc_date,
)
from trendlens.operators import summaries
from trendlens.operators.bursts import (
    extend_bursts,
    merge_bursts_across_days,
    filter_significant_bursts,
)
from trendlens.operators.keywords import keyword_counts, top_keywords
from trendlens.operators.posts import filter_not_null, posts_between, with_post_key
from trendlens.operators.trend_store import latest_updates, tag_active_posts
from trendlens.operators.trends import (
    engagement_totals,
    filter_significant_topics,
    with_score,
)
from trendlens.schemas import KEYED_POSTS_SCHEMA, TREND_UPDATES_SCHEMA
from trendlens.settings import Settings
from trendlens.sources.written import KeyedTable, Table
from trendlens.streaming.runner import start_foreach_batch_query


class LiveTable(ABC):
    """Base class for a streaming table, stored under `path` alongside its query checkpoint.

    Supports a single writer process and any number of concurrent readers.

    Attributes:
        source: Name of the input table to stream from.
        schema: Schema of the stored table.
        keys: Optional key columns on which each batch is upserted.
        version: Optional version column. Upserts skip rows with a lower version than is stored.
        partition_by: Optional partition column.
        mode: Streaming output mode. In `complete` mode, each batch overwrites the table.
        small_state: Whether the streaming state holds only a few rows.
    """

    source: ClassVar[str] = "posts"
    schema: ClassVar[StructType | str]
    keys: ClassVar[tuple[str, ...]] = ()
    version: ClassVar[str | None] = None
    partition_by: ClassVar[str | None] = None
    mode: ClassVar[str] = "append"
    small_state: ClassVar[bool] = False

    def __init__(
        self, spark: SparkSession, path: str, settings: Settings | None = None
    ) -> None:
        schema = (
            StructType.fromDDL(self.schema)
            if isinstance(self.schema, str)
            else self.schema
        )
        self._settings = settings or Settings()
        self._checkpoint = f"{path}/checkpoint"
        table_factory = (
            partial(KeyedTable, keys=self.keys, version=self.version)
            if self.keys
            else Table
        )
        self._table = table_factory(
            spark, f"{path}/table", schema, partition_by=self.partition_by
        )

    def follow(self, stream_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start or resume the streaming query. See `start_foreach_batch_query` for `every`."""
        output_df = self._from_stream(stream_df)
        checkpoint_path = self._checkpoint
        return start_foreach_batch_query(
            output_df, self._write, checkpoint_path, every, self.mode, self.small_state
        )

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all available input and return the updated table."""
        self.follow(stream_df).awaitTermination()
        return self.read()

    def read(self) -> DataFrame:
        """Return the table as of the last committed batch."""
        return self._table.read()

    @abstractmethod
    def _from_stream(self, stream_df: DataFrame) -> DataFrame:
        """Apply the transformations that run in the streaming query."""

    def _from_batch(self, batch_df: DataFrame) -> DataFrame:
        """Transform a micro-batch of the query's output before it is written."""
        return batch_df

    def _write(self, batch_df: DataFrame, number: int) -> None:
        commit_name = f"batch-{number}"
        if self._table.log.find(commit_name):
            # Spark only saves state as rows are consumed, so run the replayed batch to a noop sink.
            batch_df.write.format("noop").mode("append").save()
            return
        write_fn = (
            self._table.replace if self.mode == "complete" else self._table.append
        )
        write_fn(self._from_batch(batch_df), commit_name)


class Timeline(LiveTable):
    """Post count and total score per clock hour. Each batch upserts only the changed hours.

    The timeline covers the last 24 hours, with the start rounded down to the hour. Its oldest
    bucket can therefore include posts from before the lookback window, which `hourly_timeline`
    excludes. All other rows match, as does the oldest when read exactly on the hour.
    """

    schema = "hour string, count bigint, total_score bigint"
    keys = ("hour",)
    mode = "update"
    small_state = True

    def read(self) -> DataFrame:
        """Return the non-empty hourly buckets in the reader's lookback window, oldest first."""
        start_hour = f"{self._first_hour():%Y-%m-%d %H:00}"
        return super().read().filter(F.col("hour") >= start_hour).orderBy("hour")

    def _from_stream(self, stream_df: DataFrame) -> DataFrame:
        return summaries.hourly_totals(posts_between(stream_df, self._first_hour()))

    def _first_hour(self) -> datetime:
        return (
            EPOCH
            + (to_epoch_hour(self._settings.now()) - summaries.TIMELINE_HOURS) * HOUR
        )


class Distributions(LiveTable):
    """All-time post count and total score per source and per category."""

    schema = "dimension string, label string, count bigint, total_engagement bigint"
    mode = "complete"
    small_state = True

    def _from_stream(self, stream_df: DataFrame) -> DataFrame:
        return summaries.distributions(stream_df)


class SlidingTrends(LiveTable):
    """Trends over sliding lookback windows, one ending on each hour boundary."""

    schema = "window_end timestamp, title string, mentions bigint, trend_score double, status string"
    keys = ("window_end", "title")
    mode = "update"

    def _from_stream(self, stream_df: DataFrame) -> DataFrame:
        settings = self._settings
        window = F.window("timestamp", f"{settings.window_hours} hours", "1 hour")
        topics_df = (
            filter_not_null(stream_df, "title")
            .groupBy(window, "title")
            .agg(*engagement_totals())
        )
        trends_df = with_score(
            filter_significant_topics(topics_df, settings.min_mentions),
            settings.scoring,
        )
        return trends_df.withColumn("window_end", F.col("window.end"))


class HourlyKeywords(LiveTable):
    """Hourly keyword counts. All are stored, since late data can move any word into the top N."""

    schema = (
        "hour_start timestamp, word string, frequency bigint, total_engagement bigint"
    )
    keys = ("hour_start", "word")
    mode = "update"

    def read(self) -> DataFrame:
        """Return the top keywords for each hour."""
        return top_keywords(
            super().read(), self._settings.keywords_per_run, ["hour_start"]
        )

    def _from_stream(self, stream_df: DataFrame) -> DataFrame:
        posts_df = filter_not_null(stream_df, "timestamp")
        posts_df = posts_df.withColumn(
            "hour_start", hour_start(epoch_hour("timestamp"))
        )
        return keyword_counts(posts_df, self._settings.keywords, within=["hour_start"])


class DistinctPosts(LiveTable):
    """Posts deduplicated by `post_key`, stored with the key and all original columns."""

    schema = KEYED_POSTS_SCHEMA

    def _from_stream(self, stream_df: DataFrame) -> DataFrame:
        return deduplicate_within_batches(
            with_post_key(stream_df), "post_key"
        ).dropDuplicates(["post_key"])


class TopicBursts(LiveTable):
    """Bursts of posts per title.

    The table serves as the state store and retains small bursts, because a late post can merge any
    two. A session window without a watermark would rewrite every session after each batch. Bursts
    are partitioned by day and merged across midnight on read, so a batch touches only its own days.
    """

    schema = "title string, first_seen timestamp, last_seen timestamp, mentions bigint, day date"
    keys = ("day", "title")
    partition_by = "day"

    def read(self) -> DataFrame:
        """Return the bursts that meet the `min_mentions` threshold, with their velocity."""
        return filter_significant_bursts(
            merge_bursts_across_days(super().read()), self._settings.min_mentions
        )

    def _from_stream(self, stream_df: DataFrame) -> DataFrame:
        return filter_not_null(
            stream_df.select("title", "timestamp"), "title", "timestamp"
        )

    def _from_batch(self, batch_df: DataFrame) -> DataFrame:
        affected_days = (
            batch_df.select(utc_date("timestamp").cast("string")).distinct().collect()
        )
        return extend_bursts(
            self._table.read([day for (day,) in affected_days]), batch_df
        )


class TrendUpserts(LiveTable):
    """The latest update per topic by `update_id`, regardless of arrival order."""

    source = "trend_updates"
    schema = TREND_UPDATES_SCHEMA
    keys = ("topic",)
    version = "update_id"

    def _from_stream(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select(TREND_UPDATES_SCHEMA.names)

    def _from_batch(self, batch_df: DataFrame) -> DataFrame:
        return latest_updates(batch_df)


class ActiveTrendPosts(LiveTable):
    """A feed of posts that match active trends.

    `read_trends` is called for each micro-batch. Unless `as_of` is set, the current time is also
    refreshed per batch, so a trend expires 24 hours after detection.
    """

    schema = "post_id string, title string, timestamp timestamp, trend_id string, status string"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        settings: Settings | None = None,
        *,
        read_trends: Callable[[], DataFrame],
    ) -> None:
        super().__init__(spark, path, settings)
        self._read_trends = read_trends

    def _from_stream(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select("post_id", "title", "timestamp")

    def _from_batch(self, batch_df: DataFrame) -> DataFrame:
        return tag_active_posts(batch_df, self._read_trends(), self._settings.now())
