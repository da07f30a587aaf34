"""Helpers for running `foreachBatch` queries with exactly-once writes."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from trendlens.functions.times import from_epoch_micros
from trendlens.session import with_spark_conf

# Used unless the session sets its own values.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_SMALL_STATE = {"spark.sql.shuffle.partitions": "4"}


def start_foreach_batch_query(
    df: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    checkpoint_path: str,
    trigger_interval: str | None = None,
    output_mode: str = "append",
    small_state: bool = False,
) -> StreamingQuery:
    """Start a query in an isolated session, passing each micro-batch and its ID to `write_batch`.

    After a restart, Spark may replay the last batch with the same ID, so `write_batch` must derive
    its write names from that ID to be idempotent. With a `trigger_interval` such as `"30 seconds"`,
    the query keeps running; otherwise it processes all available data and stops. `small_state`
    limits the query to a few state store partitions.
    """
    conf = df.sparkSession.conf
    state_conf = {
        key: conf.get(key, default) for key, default in _STATE_DEFAULTS.items()
    }
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return (
        with_spark_conf(df, state_conf | (_SMALL_STATE if small_state else {}))
        .writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint_path)
        .trigger(**trigger)
        .foreachBatch(write_batch)
        .start()
    )


def get_max_timestamp(df: DataFrame, column: str) -> datetime | None:
    """Return the maximum timestamp in `column`, or None, as a replay-safe reference time."""
    max_micros = df.agg(F.unix_micros(F.max(column))).first()[0]
    return None if max_micros is None else from_epoch_micros(max_micros)
