"""Message passing along edges, the step shared by the iterative graph algorithms."""

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from trendlens.algorithms.skew import HotKeys
from trendlens.session import shuffle_partitions, with_spark_conf

# Use the minimum task size until all cores are busy, then grow tasks to EDGES_PER_TASK before
# adding more.
MIN_EDGES_PER_TASK = 50_000
EDGES_PER_TASK = 2_000_000


def prepare_for_iteration(edges: DataFrame) -> DataFrame:
    """Return the edges in a separate session tuned for many similar iterations of known size.

    Re-planning and recompiling each iteration would cost more than it saves. Every task adds
    driver overhead, so the session uses a few large partitions and disables automatic broadcast
    joins. Use `ScratchSpace.read` to load a saved result back into the caller's session.
    """
    spark = edges.sparkSession
    size = edges.count() + 1
    active_cores = min(
        spark.sparkContext.defaultParallelism, math.ceil(size / MIN_EDGES_PER_TASK)
    )
    num_waves = math.ceil(size / (active_cores * EDGES_PER_TASK))
    num_partitions = min(shuffle_partitions(spark), num_waves * active_cores)
    conf = {
        "spark.sql.shuffle.partitions": str(num_partitions),
        "spark.sql.files.minPartitionNum": str(num_partitions),
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.codegen.useIdInClassName": "false",
        # Otherwise shuffle files from every iteration stay on disk until the driver runs GC.
        "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    }
    return with_spark_conf(edges, conf)


@contextmanager
def messages(edges: DataFrame) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that joins one row per `node` to that node's outgoing edges.

    The edges are partitioned, sorted and cached once to avoid shuffling them on each iteration.
    """
    edges = edges.withColumnRenamed("source", "node")
    hot_keys = HotKeys(edges, ["node"])
    join_keys = hot_keys.salted_keys
    cached_edges = (
        hot_keys.scatter(edges)
        .repartition(*join_keys)
        .sortWithinPartitions(*join_keys)
        .persist()
    )
    try:
        yield lambda nodes: cached_edges.join(
            hot_keys.replicate(nodes).hint("merge"), join_keys
        )
    finally:
        cached_edges.unpersist()
