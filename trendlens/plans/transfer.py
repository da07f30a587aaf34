"""Import existing tables into a store and export its data for downstream consumers."""

from pyspark.sql import DataFrame

from trendlens.operators.posts import deduplicate_posts
from trendlens.sources.json_files import write_json_tables
from trendlens.sources.store import Store
from trendlens.sources.tables import read_table


def import_tables(store: Store, data_dir: str, write_name: str = "import") -> None:
    """Append posts and keywords and upsert trends from `data_dir`. Idempotent per `write_name`."""
    store.posts.append(read_table(store.spark, data_dir, "posts"), write_name)
    store.trends.append(
        read_table(store.spark, data_dir, "trending_topics"), write_name
    )
    store.keywords.append(
        read_table(store.spark, data_dir, "keyword_history"), write_name
    )


def export_latest_posts(store: Store, output: str) -> DataFrame:
    """Write each post's latest full record to a new date-partitioned table and return the table."""
    latest_posts = deduplicate_posts(store.posts.read())
    latest_posts.write.partitionBy(*store.posts.partition_by).parquet(output)
    return store.spark.read.schema(latest_posts.schema).parquet(output)


def export_store(store: Store, output: str) -> None:
    """Write all trends and keywords as JSON to new `trends` and `keywords` subdirectories."""
    tables = {"trends": store.trends.read(), "keywords": store.keywords.read()}
    write_json_tables(store.spark, tables, output)
