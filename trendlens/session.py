"""Spark session helpers. The library uses the caller's session and leaves its config unchanged."""

import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession


def get_session(app_name: str = "trendlens") -> SparkSession:
    """Get or create the CLI's Spark session. Master and resources come from `spark-submit`."""
    return (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.session.timeZone", "UTC")
        # Spark's default timestamp encoding has no statistics, so time filters could not skip data.
        .config("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")
        .getOrCreate()
    )


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently to make use of idle cores.

    Returns their results in order. If any fails, the others finish before its error is raised.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def with_spark_conf(df: DataFrame, overrides: Mapping[str, str]) -> DataFrame:
    """Rebind a DataFrame to a copy of its session with config overrides applied.

    The overrides apply only to queries built on the returned DataFrame.
    """
    original_session = df.sparkSession
    new_session = original_session.newSession()
    inherited_conf = new_session.conf.getAll
    for key, value in {**original_session.conf.getAll, **overrides}.items():
        # A session may list application-level configs, such as memory, that it cannot modify.
        is_modifiable = not key.startswith("spark.") or new_session.conf.isModifiable(
            key
        )
        if is_modifiable and inherited_conf.get(key) != value:
            new_session.conf.set(key, value)
    if not df.isStreaming:
        # A union uses the session of its left input, and the empty input is optimized away.
        return new_session.read.schema(df.schema).parquet().limit(0).union(df)
    view_name = f"stream_{uuid.uuid4().hex}"
    df.createGlobalTempView(view_name)
    try:
        return new_session.table(
            f"{new_session.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        original_session.catalog.dropGlobalTempView(view_name)
