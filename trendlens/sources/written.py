"""Parquet tables with atomic, idempotent writes identified by name."""

import uuid
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from trendlens.algorithms.skew import null_safe_join
from trendlens.sources.write_log import WRITE_COLUMN, Write, WriteLog

# Once a partition has this many writes, its most recent ones are merged.
MAX_WRITES = 16

# Spark's partition directory value for nulls.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class Table:
    """A table supporting append and overwrite. A write is skipped if its name is already committed.

    With `partition_by`, each partition has its own directory and is listed, merged and overwritten
    independently. Partition values are passed as strings. `initial` loads the table's initial
    rows, which are read in place until an overwrite requires copying them into the table.
    """

    sort_by: Sequence[str] = ()
    _root = ""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        initial: Callable[[], DataFrame] | None = None,
        partition_by: str | None = None,
    ) -> None:
        self.log = WriteLog(spark, path)
        self.partition_by = [partition_by] if partition_by else []
        self._spark = spark
        self._schema = schema
        self._initial = initial

    def read(self, partitions: Iterable[str | None] | None = None) -> DataFrame:
        """Return a snapshot of the table; later writes are not visible in the result.

        If `partitions` is given, only those are listed and read. Initial rows are not filtered.
        """
        writes = {part: self.log.current(part) for part in self._parts(partitions)}
        return self._combine(writes, self._initial_rows(writes))

    def partitions(self) -> list[str | None]:
        """List the partition values that have a directory."""
        names = self.log.folder.names(f"{self.partition_by[0]}=*")
        values = [name.partition("=")[2] for name in names]
        return [None if value == _NULL_PARTITION else value for value in values]

    def written_as(self, name: str) -> DataFrame:
        """Read the rows of the named committed write. Valid only until that write is merged."""
        write = self.log.find(name)
        return self._scan(self._folders_of([write] if write else [])).drop(WRITE_COLUMN)

    def append(self, df: DataFrame, name: str) -> None:
        """Append rows to the table."""
        if write := self._write(df, name):
            for part in self._folders_of([write]):
                self._merge_newest(part)

    def replace(
        self, df: DataFrame, name: str, partitions: Iterable[str | None] | None = None
    ) -> None:
        """Overwrite `partitions` (default: all) with `df`, which may be derived from this table."""
        if self.partition_by:
            self.adopt_initial()
        self._write(df, name, since=0, parts=self._parts(partitions))

    def revise(
        self, since: Write, transform: Callable[[DataFrame], DataFrame], name: str
    ) -> None:
        """Rewrite `since`, any writes merged with it, and all later writes using `transform`."""
        writes = [
            write
            for write in self.log.current(self._root)
            if write.number >= since.number
        ]
        df = transform(self._combine({self._root: writes}))
        self._write(df, name, writes[0].since, [self._root])

    def adopt_initial(self) -> None:
        """Copy the initial rows of a partitioned table into it."""
        if self._initial is not None:
            self._write(self._initial(), "initial")

    def compact(self) -> None:
        """Rewrite the table as a single write of evenly sized files."""
        self.replace(
            self.read().hint("rebalance", *self.partition_by),
            unique_write_name("compact"),
        )

    def superseded(self) -> list[str]:
        """Return superseded or aborted write directories, safe to delete once readers finish."""
        log, parts = self.log, self._parts(None)
        return [
            log.path_of(write, part) for part in parts for write in log.superseded(part)
        ]

    def _parts(self, partitions: Iterable[str | None] | None) -> list[str]:
        if not self.partition_by:
            return [self._root]
        values = self.partitions() if partitions is None else partitions
        return [
            f"{self.partition_by[0]}={value or _NULL_PARTITION}/" for value in values
        ]

    def _folders_of(self, writes: list[Write]) -> dict[str, list[Write]]:
        """Group the given writes by the partition directories in which they have data."""
        if not self.partition_by:
            existing = [
                write
                for write in writes
                if self.log.folder.has(self._root + write.subfolder)
            ]
            return {self._root: existing}
        writes_by_part: dict[str, list[Write]] = {}
        for write in writes:
            for name in self.log.folder.parent_names(
                f"{self.partition_by[0]}=*/{write.subfolder}"
            ):
                writes_by_part.setdefault(f"{name}/", []).append(write)
        return writes_by_part

    def _initial_rows(self, writes: dict[str, list[Write]]) -> DataFrame | None:
        if self._initial is None or (self.partition_by and self.log.find("initial")):
            return None
        is_overwritten = any(
            write.since == 0 for part_writes in writes.values() for write in part_writes
        )
        return None if is_overwritten else self._conform(self._initial())

    def _combine(
        self, writes: dict[str, list[Write]], initial: DataFrame | None = None
    ) -> DataFrame:
        """Build a snapshot by applying the given writes on top of any initial rows."""
        if initial is not None and not any(writes.values()):
            return initial
        df = self._scan(writes).drop(WRITE_COLUMN)
        return df if initial is None else initial.unionByName(df)

    def _scan(self, writes: dict[str, list[Write]]) -> DataFrame:
        paths = [
            self.log.path_of(write, part)
            for part, part_writes in writes.items()
            for write in part_writes
        ]
        schema = StructType([*self._schema, StructField(WRITE_COLUMN, StringType())])
        reader = self._spark.read.schema(schema)
        if paths:
            reader = reader.option("basePath", self.log.folder.path_of(self._root))
        return reader.parquet(*paths).select(schema.names)

    def _conform(self, df: DataFrame, *extra_cols: str) -> DataFrame:
        casts = [
            f"cast(`{field.name}` as {field.dataType.simpleString()})"
            for field in self._schema
        ]
        return df.selectExpr(*casts, *extra_cols)

    def _write(
        self,
        df: DataFrame,
        name: str,
        since: int | None = None,
        parts: Sequence[str] = (),
        before: Write | None = None,
    ) -> Write | None:
        """Write and commit `df`, superseding earlier writes in `parts` from `since` onward."""
        if self.log.find(name):
            return None
        with self.log.begin(name, since, before) as write:
            self._put(df.withColumn(WRITE_COLUMN, F.lit(write.label)), [write])
            for part in parts:
                self.log.folder.make(part + write.subfolder)
        for part in parts:
            self.log.prune(part)
        return write

    def _put(self, df: DataFrame, writes: list[Write]) -> None:
        """Stage data for uncommitted writes. `WRITE_COLUMN` must hold each row's write label."""
        df = self._conform(df, WRITE_COLUMN)
        partition_cols = [*self.partition_by, WRITE_COLUMN]
        if len(partition_cols) == len(writes) == 1:
            df.drop(WRITE_COLUMN).write.parquet(self.log.path_of(writes[0], self._root))
        else:
            writer = df.sortWithinPartitions(
                *partition_cols, *self.sort_by
            ).write.partitionBy(partition_cols)
            writer.parquet(self.log.folder.path_of(self._root), mode="append")

    def _merge_newest(self, part: str) -> None:
        """Merge a partition's recent writes once their count reaches `MAX_WRITES`.

        The latest write is excluded because its job may still read it. Merging stops at a write
        that spans more writes than all newer ones combined, so write amplification is logarithmic.
        """
        candidates = self.log.current(part)
        if len(candidates) < MAX_WRITES:
            return
        candidates, to_merge, latest = (
            candidates[:-3],
            candidates[-3:-1],
            candidates[-1],
        )
        while (
            candidates
            and candidates[-1].number - candidates[-1].since
            <= to_merge[-1].number - to_merge[0].since
        ):
            to_merge.insert(0, candidates.pop())
        df = self._combine({part: to_merge}).hint("rebalance")
        self._write(
            df, unique_write_name("merge"), to_merge[0].since, [part], before=latest
        )


class KeyedTable(Table):
    """A merge-on-read table for frequent upserts: `append` writes only the changed keys.

    Reads return the rows from the latest write for each key. If a `version` column is set, the
    highest version takes precedence regardless of write order.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        version: str | None = None,
        initial: Callable[[], DataFrame] | None = None,
        partition_by: str | None = None,
    ) -> None:
        super().__init__(spark, path, schema, initial, partition_by)
        self._keys = keys
        self._version = [version] if version else []

    def all_versions(self) -> DataFrame:
        """Scan the table without deduplicating by key. The result may include superseded rows."""
        writes = {part: self.log.current(part) for part in self._parts(None)}
        return super()._combine(writes, self._initial_rows(writes))

    def _combine(
        self, writes: dict[str, list[Write]], initial: DataFrame | None = None
    ) -> DataFrame:
        if max(map(len, writes.values()), default=0) + (initial is not None) <= 1:
            return super()._combine(writes, initial)
        # The oldest write holds most rows, so anti-join it on changed keys instead of ranking it.
        if initial is None and not self._version:
            initial = super()._combine(
                {part: part_writes[:1] for part, part_writes in writes.items()}
            )
            writes = {part: part_writes[1:] for part, part_writes in writes.items()}
        changes_df = latest_df = self._scan(writes)
        if max(map(len, writes.values())) > 1:
            sort_order = map(F.desc, [*self._version, WRITE_COLUMN])
            window = Window.partitionBy(*self._keys).orderBy(*sort_order)
            latest_df = changes_df.withColumn("_age", F.rank().over(window)).filter(
                F.col("_age") == 1
            )
        latest_df = latest_df.select(self._schema.names)
        if initial is None:
            return latest_df
        unchanged_df = null_safe_join(
            initial, changes_df.select(*self._keys), self._keys, "left_anti"
        )
        return unchanged_df.unionByName(latest_df)


def unique_write_name(prefix: str) -> str:
    """Generate a unique write name with the given prefix."""
    return f"{prefix}-{uuid.uuid4().hex}"
