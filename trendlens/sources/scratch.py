"""Working space in the shared folder that `spark.checkpoint.dir` names."""

import atexit
import tempfile
import uuid
from contextlib import suppress
from functools import cache
from typing import Self

from py4j.protocol import Py4JError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlens.sources.folders import Folder


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return an unused directory path that is accessible to all executors."""
    return f"{_shared_root(spark).rstrip('/')}/{_unique_name(label)}"


class ScratchSpace:
    """Temporary storage for a job's intermediate tables.

    Materializing a table truncates its lineage, protects it from executor loss, and gives Spark
    size statistics for planning the next step. Tables are deleted when the `with` block exits. If
    a job's result still depends on them, omit the block; they are then deleted at process exit.

    `max_files` limits the number of tasks that run each table's final stage and write its output.
    """

    def __init__(
        self, spark: SparkSession, label: str, max_files: int | None = None
    ) -> None:
        self.max_files = max_files
        self._spark = spark
        self._label = label
        self._folder = Folder(spark, _shared_root(spark))
        self._saved: dict[DataFrame, str] = {}
        atexit.register(self._remove_all)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        atexit.unregister(self._remove_all)
        self._remove_all()

    def save(self, df: DataFrame) -> DataFrame:
        """Materialize `df` as Parquet and read it back in the same session."""
        name = _unique_name(self._label)
        output_df = df.coalesce(self.max_files) if self.max_files else df
        output_df.write.parquet(self._folder.path_of(name))
        saved_df = df.sparkSession.read.schema(df.schema).parquet(
            self._folder.path_of(name)
        )
        self._saved[saved_df] = name
        return saved_df

    def save_numbered(self, df: DataFrame, id_col: str) -> DataFrame:
        """Materialize `df` with a unique row ID. The IDs are stable only once written."""
        return self.save(df.withColumn(id_col, F.monotonically_increasing_id()))

    def save_bucketed(
        self, df: DataFrame, n_buckets: int, keys: list[str]
    ) -> DataFrame:
        """Materialize `df` bucketed by `keys`, so joins on those keys do not shuffle it.

        Input partitioned to match the buckets produces one file per bucket. Spark requires a
        catalog table for bucketed writes, so one is registered and dropped once it is resolved.
        """
        spark = df.sparkSession
        name = _unique_name(self._label)
        table_name = f"t{uuid.uuid4().hex}"
        writer = df.write.bucketBy(n_buckets, keys).option(
            "path", self._folder.path_of(name)
        )
        writer.saveAsTable(table_name, format="parquet")
        try:
            saved_df = spark.table(table_name)
        finally:
            spark.sql(f"DROP TABLE {table_name}")
        self._saved[saved_df] = name
        return saved_df

    def advance(self, previous_df: DataFrame | None, next_df: DataFrame) -> DataFrame:
        """Save the next iteration's state, and delete the previous state if it was saved here."""
        saved_df = self.save(next_df)
        if previous_df in self._saved:
            self._folder.remove(self._saved.pop(previous_df))
        return saved_df

    def read(self, *tables: DataFrame) -> DataFrame:
        """Read saved tables that share a schema in a single scan, using the job's session."""
        paths = [self._folder.path_of(self._saved[table]) for table in tables]
        return self._spark.read.schema(tables[0].schema).parquet(*paths)

    def _remove_all(self) -> None:
        # If the JVM has already exited, leave cleanup to the shared directory's retention policy.
        with suppress(Py4JError, OSError):
            while self._saved:
                self._folder.remove(self._saved.popitem()[1])


def _unique_name(label: str) -> str:
    return f"trendlens-{label}-{uuid.uuid4().hex}"


def _shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return _local_root()


@cache
def _local_root() -> str:
    return tempfile.mkdtemp(prefix="trendlens-")
