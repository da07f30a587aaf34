"""Connected components and community detection on undirected graphs.

Both are multilevel algorithms: each level's clusters are contracted into the next level's nodes.
"""

from itertools import count
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from trendlens.algorithms.pairs import both_ways
from trendlens.algorithms.skew import HotKeys, salted_join
from trendlens.graphs.messages import prepare_for_iteration, messages
from trendlens.sources.scratch import ScratchSpace

# Only some nodes may move per iteration; otherwise two neighbours could swap communities forever.
MOVE_FRACTION = 0.75


class _LevelStats(NamedTuple):
    """A graph's node count, total edge weight and modularity with singleton communities."""

    nodes: int
    weight: float
    modularity: float


def connected_components(edges: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Assign a connected component `label` to every `node` in the edge list.

    At each level, every node takes as its label the minimum of itself and its neighbours under a
    new pseudo-random ordering. Even a long path converges in a logarithmic number of levels, and
    converged components drop out. The first level orders by node ID, which immediately resolves
    any component whose nodes are all adjacent to its minimum node.
    """
    level_labels: list[DataFrame] = []
    graph = prepare_for_iteration(edges)
    while not level_labels or not graph.isEmpty():
        candidates = graph.select(
            "source", F.explode(F.array("source", "target")).alias("label")
        )
        sort_key = (
            F.xxhash64(F.lit(len(level_labels)), "label")
            if level_labels
            else F.col("label")
        )
        min_label = F.min_by("label", sort_key)
        labels = candidates.groupBy(F.col("source").alias("node")).agg(
            min_label.alias("label")
        )
        level_labels.append(scratch.save(labels))
        contracted = _contract_graph(graph, level_labels[-1]).filter(
            F.col("source") != F.col("target")
        )
        graph = scratch.advance(graph, contracted)
    return _compose_labels(level_labels, scratch)


def communities(
    edges: DataFrame, scratch: ScratchSpace, tolerance: float = 1e-3
) -> DataFrame:
    """Assign a community `label` to every `node` in the edge list using the Louvain method.

    At each level, nodes move to the neighbouring community with the highest modularity gain.
    Iterations and levels stop once the gain is below `tolerance`, and a level that lowers
    modularity is discarded. Final communities are connected, and no node with a neighbour is left
    as a singleton.
    """
    level_labels: list[DataFrame] = []
    graph = original_graph = prepare_for_iteration(edges)
    stats = _compute_level_stats(graph)
    if not stats.nodes:
        return edges.selectExpr("source as node", "source as label")
    while True:
        labels = _move_nodes(graph, stats, scratch, tolerance)
        graph = scratch.save(_contract_graph(graph, labels))
        prev_stats = stats
        stats = _compute_level_stats(graph)
        if stats.modularity > prev_stats.modularity or not level_labels:
            level_labels.append(labels)
        if stats.modularity < prev_stats.modularity + tolerance:
            return _split_disconnected_communities(
                original_graph, _compose_labels(level_labels, scratch), scratch
            )


def _split_disconnected_communities(
    edges: DataFrame, labels: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Split communities into connected components; merge singletons along their heaviest edge."""
    hot_keys = HotKeys(edges, ["source"])
    labelled = hot_keys.join(edges, labels.toDF("source", "own"))
    reversed_edges = labelled.selectExpr(
        "target as source", "source as target", "weight", "own as other"
    )
    links = hot_keys.join(reversed_edges, labels.toDF("source", "own")).filter(
        "source != target"
    )
    links = scratch.save(
        links.selectExpr("source", "target", "weight", "own = other as is_inside")
    )
    best_neighbour = F.max_by("target", F.struct("weight", "target")).alias("b")
    by_node = links.groupBy(F.col("source").alias("a"))
    singletons = by_node.agg(
        best_neighbour, F.max("is_inside").alias("is_held")
    ).filter("not is_held")
    singleton_edges = both_ways(singletons.withColumn("together", F.lit(1)))
    community_edges = links.filter("is_inside").drop("is_inside").union(singleton_edges)
    return connected_components(scratch.save(community_edges), scratch)


def _compute_level_stats(edges: DataFrame) -> _LevelStats:
    weight = F.col("weight").cast("double")
    num_nodes, total, internal, sum_squares = (
        edges.groupBy("source")
        .agg(
            F.sum(
                F.when(F.col("source") == F.col("target"), weight).otherwise(0)
            ).alias("inside"),
            F.sum(weight).alias("strength"),
        )
        .agg(
            F.count("*"),
            F.sum("strength"),
            F.sum("inside"),
            F.sum(F.col("strength") ** 2),
        )
        .first()
    )
    return (
        _LevelStats(num_nodes, total, internal / total - sum_squares / total**2)
        if num_nodes
        else _LevelStats(0, 0, 0)
    )


def _move_nodes(
    edges: DataFrame, stats: _LevelStats, scratch: ScratchSpace, tolerance: float
) -> DataFrame:
    """Run the Louvain local moving phase for one level, starting from singleton communities.

    A node's `strength` is its weighted degree, and a community's `volume` is the total strength of
    its members. The gain from joining a community is the node's edge weight to it minus the weight
    expected by chance. Simultaneous moves can cancel out, so the move fraction is halved after an
    iteration without improvement. The phase ends when the remaining gain of the nodes allowed to
    move is below `tolerance`.
    """
    nodes = scratch.save(
        edges.groupBy(F.col("source").alias("node"))
        .agg(F.sum("weight").alias("strength"))
        .withColumn("label", F.col("node"))
    )
    links = edges.filter(F.col("source") != F.col("target"))
    links = salted_join(
        links, nodes.selectExpr("node as target", "strength"), ["target"]
    )

    other_volume = F.col("volume") - F.when(
        F.col("is_own"), F.col("strength")
    ).otherwise(0)
    gain = (
        F.zeroifnull("weight") - F.col("strength") / stats.weight * other_volume
    ) / stats.weight
    candidate = F.struct(gain.alias("gain"), "is_own", F.xxhash64("label"), "label")
    candidate_aggs = [
        F.max(candidate).alias("best"),
        F.max(F.when(F.col("is_own"), candidate)).alias("own"),
    ]
    # Each edge counts at both endpoints, so a move raises modularity by twice the node's gain.
    metrics = [
        F.sum("own.gain").alias("reached"),
        F.sum(2 * (F.col("best.gain") - F.col("own.gain"))).alias("left"),
    ]
    move_fraction = MOVE_FRACTION
    best_score = -1.0
    checkpoint = None
    with messages(links) as send:
        for iteration in count():
            volumes = nodes.groupBy("label").agg(F.sum("strength").alias("volume"))
            members = HotKeys(nodes, ["label"], known_rows=stats.nodes).join(
                nodes, volumes
            )
            neighbour_labels = send(members.drop("strength")).selectExpr(
                "target as node", "strength", "label", "volume", "weight"
            )
            current_labels = members.withColumn("is_own", F.lit(True))
            can_move = (
                F.pmod(F.xxhash64(F.lit(iteration), "node"), F.lit(2**32))
                < move_fraction * 2**32
            )
            label = F.when(can_move, F.col("best.label")).otherwise(F.col("own.label"))
            observation = Observation()
            nodes = checkpoint = scratch.advance(
                checkpoint,
                neighbour_labels.unionByName(current_labels, allowMissingColumns=True)
                .groupBy("node", "strength", "label", "volume")
                .agg(F.sum("weight").alias("weight"), F.max("is_own").alias("is_own"))
                .groupBy("node", "strength")
                .agg(*candidate_aggs)
                .observe(observation, *metrics)
                .select("node", "strength", label.alias("label")),
            )
            if observation.get["reached"] < best_score + tolerance:
                move_fraction /= 2
            best_score = max(best_score, observation.get["reached"])
            if move_fraction * observation.get["left"] < tolerance:
                return nodes


def _contract_graph(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Contract an undirected graph by merging nodes with the same label and summing weights."""
    hot_keys = HotKeys(edges, ["source"])
    labels = labels.selectExpr("node as source", "label")

    def relabel_and_reverse(graph: DataFrame) -> DataFrame:
        return hot_keys.join(graph, labels).selectExpr(
            "target as source", "label as target", "weight"
        )

    relabelled = relabel_and_reverse(relabel_and_reverse(edges))
    return relabelled.groupBy("source", "target").agg(F.sum("weight").alias("weight"))


def _compose_labels(level_labels: list[DataFrame], scratch: ScratchSpace) -> DataFrame:
    """Map each original node to its label at the last level that contains its cluster."""
    labels = level_labels[-1]
    for finer in reversed(level_labels[:-1]):
        coarser = labels.selectExpr("node as label", "label as final")
        joined = salted_join(finer, coarser, ["label"], "left")
        labels = scratch.save(
            joined.select("node", F.coalesce("final", "label").alias("label"))
        )
    return scratch.read(labels).select("node", "label")
