"""Post storage, partitioned by UTC date, with running totals updated on every append."""

import math
from collections.abc import Callable, Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlens import schemas
from trendlens.algorithms.skew import lookup_join
from trendlens.functions.aggregates import merge_partial_sums, partial_sum
from trendlens.functions.times import as_utc, utc_date
from trendlens.session import shuffle_partitions
from trendlens.sources.write_log import WRITE_COLUMN, Write, WriteLog
from trendlens.sources.written import Table, unique_write_name

ROWS_PER_FILE = 1_000_000


class CompactedDate(NamedTuple):
    """Compaction statistics for one date partition. `post_date` is None for undated posts."""

    post_date: str | None
    rows_before: int
    files_before: int
    rows_after: int
    files_after: int

    def __str__(self) -> str:
        return (
            f"{self.post_date or 'undated'}: {self.rows_before} posts in {self.files_before} "
            f"files, now {self.rows_after} in {self.files_after}"
        )


class _PostTotalsTable(Table):
    """Post count and total score by source and category, committed through the posts' write log."""

    _root = "totals/"

    def __init__(self, spark: SparkSession, log: WriteLog) -> None:
        super().__init__(spark, log.path, schemas.POST_TOTALS_SCHEMA)
        self.log = log

    def count(self, posts: DataFrame, writes: list[Write]) -> None:
        """Aggregate and stage the totals for uncommitted post writes."""
        self._put(_aggregate_post_totals(posts, WRITE_COLUMN), writes)

    def tidy(self) -> None:
        """Merge the totals of recent writes."""
        self._merge_newest(self._root)

    def newest(self) -> int:
        """Return the sequence number of the latest write, or 0 if there is none."""
        return max((write.number for write in self.log.current(self._root)), default=0)

    def _combine(
        self, writes: dict[str, list[Write]], initial: DataFrame | None = None
    ) -> DataFrame:
        grouped = super()._combine(writes).groupBy("source", "category")
        return grouped.agg(
            F.sum("count").alias("count"), merge_partial_sums("score").alias("score")
        )


class PostTable(Table):
    """Posts partitioned by UTC date and sorted by timestamp for efficient lookback queries."""

    sort_by = ("timestamp",)

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        initial: Callable[[], DataFrame] | None = None,
    ) -> None:
        super().__init__(
            spark, path, schemas.STORED_POSTS_SCHEMA, initial, partition_by="post_date"
        )
        self._totals = _PostTotalsTable(spark, self.log)

    def since(self, start: datetime) -> DataFrame:
        """Return posts at or after `start`, pruning earlier date partitions."""
        start = as_utc(start)
        start_date = start.date().isoformat()
        # Years after 9999 are written with a plus sign.
        dates = [
            day
            for day in self.partitions()
            if day and (day >= start_date or day[0] == "+")
        ]
        return self.read(dates).filter(F.col("timestamp") >= start)

    def totals(self) -> DataFrame:
        """Return all-time subtotals by `source` and `category`, including archived posts."""
        totals = self._totals.read()
        if self._initial is None or self.log.find("initial-totals"):
            return totals
        return totals.unionByName(_aggregate_post_totals(self._initial()))

    def version(self) -> int:
        """Return a version number that increases whenever posts are added."""
        return self._totals.newest()

    def append(self, df: DataFrame, name: str) -> None:
        """Append posts and their totals in one atomic commit."""
        if not self.log.find(name):
            write = self.log.start(name)
            self._add(df.withColumn(WRITE_COLUMN, F.lit(write.label)), [write])
            for part in self._folders_of([write]):
                self._merge_newest(part)
            self._totals.tidy()

    def append_batches(self, df: DataFrame, name_col: Column) -> int:
        """Append a backlog in one pass, assigning each row to the write named by `name_col`.

        Returns the number of new writes. Merging them is deferred until a compaction.
        """
        df = df.withColumn("_name", name_col)
        names = sorted(row["_name"] for row in df.select("_name").distinct().collect())
        writes = [self.log.start(name) for name in names if not self.log.find(name)]
        if writes:
            labels = self._spark.createDataFrame(
                [(write.name, write.label) for write in writes], ["_name", WRITE_COLUMN]
            )
            self._add(
                lookup_join(df, labels, ["_name"]).hint("rebalance", "_name"), writes
            )
        return len(writes)

    def count_initial(self) -> None:
        """Materialize the totals of the initial posts so that `totals` need not rescan them."""
        if self._initial is not None:
            self._totals.append(
                _aggregate_post_totals(self._initial()), "initial-totals"
            )

    def adopt_initial(self) -> None:
        """Copy the initial posts into the table."""
        self.count_initial()
        super().adopt_initial()

    def date_sizes(self, dates: Sequence[str | None] | None = None) -> DataFrame:
        """Return the number of `rows` and data `files` for each `post_date`."""
        post_files = self.read(dates).select(
            "post_date", F.input_file_name().alias("file")
        )
        by_date = post_files.groupBy("post_date", "file").count().groupBy("post_date")
        return by_date.agg(F.sum("count").alias("rows"), F.count("*").alias("files"))

    def compact(self, dates: Sequence[str | None] | None = None) -> list[CompactedDate]:
        """Compact the given date partitions (default: all), skipping those already compact.

        Superseded files are deleted only if this instance wrote them.
        """

        def collect_sizes() -> dict[str | None, tuple[int, int]]:
            sizes_df = self.date_sizes(dates).selectExpr(
                "string(post_date)", "rows", "files"
            )
            return {
                day: (n_rows, n_files) for day, n_rows, n_files in sizes_df.collect()
            }

        self.adopt_initial()
        before = after = collect_sizes()
        target_files = {
            day: math.ceil(n_rows / ROWS_PER_FILE)
            for day, (n_rows, _) in before.items()
        }
        if to_compact := {
            day: n_files
            for day, n_files in target_files.items()
            if n_files < before[day][1]
        }:
            plan = self._spark.createDataFrame(
                list(to_compact.items()), "post_date string, files int"
            )
            plan = plan.withColumn("post_date", F.col("post_date").cast("date"))
            df = lookup_join(self.read(to_compact), plan, ["post_date"])
            n_partitions = max(
                shuffle_partitions(self._spark), sum(to_compact.values())
            )
            bucket = F.pmod(F.xxhash64("post_id"), F.col("files"))
            self.replace(
                df.repartition(n_partitions, "post_date", bucket),
                unique_write_name("compact"),
                to_compact,
            )
            self.remove_replaced(list(to_compact))
            after = collect_sizes()
        return [
            CompactedDate(day, *before[day], *after[day])
            for day in sorted(before, key=str)
        ]

    def remove_replaced(self, dates: Sequence[str | None]) -> None:
        """Delete superseded data that this instance wrote to the given date partitions."""
        for part in self._parts(dates):
            self.log.prune(part, at_once=True)

    def superseded(self) -> list[str]:
        """Return the directories of superseded or aborted writes, for both posts and totals."""
        return super().superseded() + self._totals.superseded()

    def _add(self, df: DataFrame, writes: list[Write]) -> None:
        self._put(df, writes)
        self._totals.count(self._scan(self._folders_of(writes)), writes)
        for write in writes:
            self.log.finish(write)

    def _conform(self, df: DataFrame, *extra_cols: str) -> DataFrame:
        if "batch_id" not in df.columns:
            df = df.withColumn("batch_id", F.lit(None))
        return super()._conform(
            df.withColumn("post_date", utc_date("timestamp")), *extra_cols
        )


def _aggregate_post_totals(posts: DataFrame, *group_cols: str) -> DataFrame:
    return posts.groupBy("source", "category", *group_cols).agg(
        F.count("*").alias("count"), partial_sum("engagement.score").alias("score")
    )
