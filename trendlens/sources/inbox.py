"""The inbox: a landing directory where collectors write batches of posts as JSON files.

In the `posts` layout, each line is one post and each file is one batch, identified by a hash of its
path. In the `feed` layout, each line is a feed record with the post in its `payload`; any other
line falls back to the `posts` layout, so a malformed record is quarantined with its raw text. Both
layouts are read as raw lines with the post feed schema.

Files must be written atomically and never modified. Names that begin with `_` or `.` are ignored,
so a collector can write under such a name and then rename.
"""

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from trendlens.functions.documents import is_json_object, parse_strict_json
from trendlens.schemas import POST_FEED_SCHEMA
from trendlens.sources.tables import create_file_stream_reader

LAYOUTS = ("posts", "feed")


def read_inbox(spark: SparkSession, path: str, layout: str = "posts") -> DataFrame:
    """Read all inbox lines as a batch DataFrame, for analysis without ingesting them."""
    return _load_lines(spark.read, path, layout)


def stream_inbox(spark: SparkSession, path: str, layout: str = "posts") -> DataFrame:
    """Read inbox lines as a streaming DataFrame."""
    return _load_lines(create_file_stream_reader(spark), path, layout)


def write_to_inbox(lines_df: DataFrame, path: str) -> None:
    """Append feed rows, such as a backlog or repaired quarantine lines, to a `feed` inbox."""
    lines_df.select(POST_FEED_SCHEMA.names).write.json(
        path, mode="append", timestampFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
    )


def _load_lines(
    reader: DataFrameReader | DataStreamReader, path: str, layout: str
) -> DataFrame:
    if layout not in LAYOUTS:
        raise ValueError(f"an inbox layout is one of {LAYOUTS}, not {layout!r}")
    lines_df = reader.text(path).select(
        F.lit(None).cast("bigint").alias("line_id"),
        F.xxhash64("_metadata.file_path").alias("batch_id"),
        F.col("_metadata.file_modification_time").alias("received_at"),
        F.col("value").alias("payload"),
    )
    return _unwrap_records(lines_df) if layout == "feed" else lines_df


def _unwrap_records(lines_df: DataFrame) -> DataFrame:
    raw_line = F.col("payload")
    record = F.when(
        is_json_object(raw_line), parse_strict_json(raw_line, POST_FEED_SCHEMA)
    )
    is_feed_record = (
        F.col("record.batch_id").isNotNull() | F.col("record.payload").isNotNull()
    )
    resolved_record = F.when(is_feed_record, F.col("record")).otherwise(
        F.struct(*POST_FEED_SCHEMA.names)
    )
    # The explode blocks predicate pushdown, which would re-parse the line for each later filter.
    parsed_df = lines_df.withColumn("record", F.explode_outer(F.array(record)))
    return parsed_df.select(
        [resolved_record[name].alias(name) for name in POST_FEED_SCHEMA.names]
    )
