"""Breadth-first search."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlens.graphs.messages import prepare_for_iteration, messages
from trendlens.sources.scratch import ScratchSpace


def find_nearest_seeds(
    edges: DataFrame, seeds: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Return every `node` reachable from the seeds, with its `nearest` seed and distance in `hops`.

    Each seed row has a `node` and its name in `nearest`; ties are broken by the smallest name.
    This is a multi-source BFS: only frontier nodes send messages, and each node is written once.
    """
    initial_frontier = seeds.select("node", F.lit(0).alias("hops"), "nearest")
    levels = [scratch.save(initial_frontier.distinct())]
    with messages(prepare_for_iteration(edges)) as send:
        while not levels[-1].isEmpty():
            frontier = (
                send(levels[-1])
                .groupBy(F.col("target").alias("node"))
                .agg(
                    (F.min("hops") + 1).alias("hops"), F.min("nearest").alias("nearest")
                )
                .join(scratch.read(*levels), "node", "left_anti")
            )
            levels.append(scratch.save(frontier))
    return scratch.read(*levels)
