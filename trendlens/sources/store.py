"""Persistent tables maintained by the collection and detection jobs."""

from collections.abc import Callable
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession

from trendlens import schemas
from trendlens.sources.folders import Folder
from trendlens.sources.post_table import PostTable
from trendlens.sources.written import KeyedTable, Table

# Maps table names in a data directory to their names in the store.
_STORE_TABLE_NAMES = {
    "posts": "posts",
    "trending_topics": "trends",
    "keyword_history": "keywords",
}


class Store:
    """The posts, trends, keyword history, quarantine and receipts tables under one directory.

    If `start_from` is set, posts, trends and keyword history are seeded from the tables in that
    data directory, which are read in place. `compact` copies them into the store permanently.
    """

    def __init__(
        self, spark: SparkSession, path: str, start_from: str | None = None
    ) -> None:
        def make_loader(name: str) -> Callable[[], DataFrame] | None:
            return (
                cache(partial(open_table, spark, start_from, name))
                if start_from
                else None
            )

        self.spark = spark
        self.path = path
        self.posts = PostTable(spark, f"{path}/posts", make_loader("posts"))
        self.trends = KeyedTable(
            spark,
            f"{path}/trends",
            schemas.TRENDS_SCHEMA,
            ["topic"],
            initial=make_loader("trending_topics"),
        )
        self.keywords = Table(
            spark,
            f"{path}/keywords",
            schemas.KEYWORD_HISTORY_SCHEMA,
            make_loader("keyword_history"),
        )
        self.quarantine = Table(spark, f"{path}/quarantine", schemas.POST_FEED_SCHEMA)
        self.receipts = Table(spark, f"{path}/receipts", schemas.RECEIPTS_SCHEMA)

    @property
    def tables(self) -> tuple[Table, ...]:
        """All tables in the store, starting with posts."""
        return self.posts, self.trends, self.keywords, self.quarantine, self.receipts

    def checkpoint_path(self, job_name: str) -> str:
        """Return the checkpoint location for a streaming job that writes to this store."""
        return f"{self.path}/checkpoints/{job_name}"


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in a data directory."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def open_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read `<name>.parquet` from `folder`, or the corresponding table if `folder` is a store."""
    if name in _STORE_TABLE_NAMES:
        root = Folder(spark, folder)
        if not root.has(f"{name}.parquet") and any(
            map(root.has, _STORE_TABLE_NAMES.values())
        ):
            return getattr(Store(spark, folder), _STORE_TABLE_NAMES[name]).read()
    return spark.read.schema(schemas.TABLE_SCHEMAS[name]).parquet(
        table_path(folder, name)
    )
