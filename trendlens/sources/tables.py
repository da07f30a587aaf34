"""Readers for input tables, each a `<name>.parquet` file or directory in a data directory."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from trendlens.schemas import TABLE_SCHEMAS
from trendlens.sources.folders import Folder
from trendlens.sources.scratch import new_scratch_path
from trendlens.sources.store import open_table, table_path

# Limit the micro-batch size per core so that a restart during a backlog loses little work.
BATCH_BYTES_PER_CORE = 512 * 2**20
REPLAY_FILES_PER_BATCH = 4


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema. `data_dir` may also be a store holding the table."""
    return open_table(spark, data_dir, name)


def create_file_stream_reader(
    spark: SparkSession, max_bytes: float = math.inf
) -> DataStreamReader:
    """Create a file stream reader with a batch size limit. An oversized file gets its own batch."""
    byte_limit = min(
        max_bytes, spark.sparkContext.defaultParallelism * BATCH_BYTES_PER_CORE
    )
    # By default Spark ignores a file that is a week older than the newest one it has seen.
    return spark.readStream.options(
        maxFileAge="36500d", maxBytesPerTrigger=int(byte_limit) + 1
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, max_bytes: float = math.inf
) -> DataFrame:
    """Stream a table in place, reading its existing files and then new files as they arrive."""
    path = table_path(data_dir, name)
    if Folder(spark, data_dir).has_file(f"{name}.parquet"):
        # The file source accepts a directory or glob pattern, but not a plain file path.
        path = f"{data_dir.rstrip('/')}/{{{name}.parquet}}"
    return (
        create_file_stream_reader(spark, max_bytes)
        .schema(TABLE_SCHEMAS[name])
        .parquet(path)
    )


def replay_table(
    spark: SparkSession, data_dir: str, name: str, min_batches: int
) -> DataFrame:
    """Replay a table as a stream, for jobs that act after each micro-batch.

    The default batch size limit is lowered if needed to produce roughly `min_batches` batches.
    A stream cannot split a file across batches, so a single-file table is first rewritten as
    multiple files.
    """
    if Folder(spark, data_dir).has_file(f"{name}.parquet"):
        df = read_table(spark, data_dir, name)
        data_dir = new_scratch_path(spark, "replay")
        rows_per_file = math.ceil(df.count() / (min_batches * REPLAY_FILES_PER_BATCH))
        df.write.option("maxRecordsPerFile", rows_per_file).parquet(
            table_path(data_dir, name)
        )
    bytes_per_batch = Folder(spark, data_dir).size_of(f"{name}.parquet") / min_batches
    return stream_table(
        spark, data_dir, name, bytes_per_batch * (1 + 1 / REPLAY_FILES_PER_BATCH)
    )
