"""Weighted PageRank."""

import itertools

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendlens.graphs.messages import prepare_for_iteration, messages
from trendlens.sources.scratch import ScratchSpace

ITERATIONS_PER_CHECKPOINT = 6

# Ranks at the start of a checkpoint interval and after each of its iterations.
_RANK_COLUMNS = [f"rank_{step}" for step in range(ITERATIONS_PER_CHECKPOINT + 1)]


def pagerank(
    edges: DataFrame,
    scratch: ScratchSpace,
    damping: float = 0.85,
    tolerance: float = 1e-3,
) -> DataFrame:
    """Compute the `rank` of every `node` in the edge list to within relative error `tolerance`.

    A node's rank is 1 - `damping`, plus `damping` times its incoming contributions. Each node
    distributes its rank in proportion to its outgoing edge weights. The error bound holds once an
    iteration changes no rank by more than `tolerance` * (1 - `damping`).
    """
    edges = prepare_for_iteration(edges)
    endpoints = edges.select("source", "weight").unionByName(
        edges.select(F.col("target").alias("source")), allowMissingColumns=True
    )
    nodes = scratch.save(
        endpoints.groupBy("source").agg(F.sum("weight").alias("outflow"))
    )
    # Null-weight self-loops carry each node's state columns into the next iteration.
    self_loops = nodes.selectExpr("source", "source as target")
    ranks = nodes.select(
        F.col("source").alias("node"), "outflow", F.lit(1.0).alias("rank")
    )
    checkpoint = None
    with messages(edges.unionByName(self_loops, allowMissingColumns=True)) as send:
        while True:
            state = ranks.withColumnRenamed("rank", _RANK_COLUMNS[0])
            for prev_col, next_col in itertools.pairwise(_RANK_COLUMNS):
                state = _update_ranks(
                    send(state), state.drop("node").columns, prev_col, next_col, damping
                )
            checkpoint = scratch.advance(checkpoint, state)
            rank, max_delta = _extrapolate(checkpoint)
            if max_delta <= tolerance * (1 - damping):
                return scratch.read(checkpoint).select("node", rank.alias("rank"))
            ranks = checkpoint.select("node", "outflow", rank.alias("rank"))


def _update_ranks(
    rank_messages: DataFrame,
    state_cols: list[str],
    prev_col: str,
    next_col: str,
    damping: float,
) -> DataFrame:
    state_aggs = [
        F.max(F.when(F.col("weight").isNull(), F.col(name))).alias(name)
        for name in state_cols
    ]
    contributions = F.zeroifnull(
        F.sum(F.col(prev_col) * F.col("weight") / F.col("outflow"))
    )
    return rank_messages.groupBy(F.col("target").alias("node")).agg(
        *state_aggs, (1 - damping + damping * contributions).alias(next_col)
    )


def _extrapolate(iterates: DataFrame) -> tuple[Column, float]:
    """Return the best rank estimate from the saved iterates and its maximum per-node delta.

    The update is linear, so a weighted mean of iterations is also a valid iteration. The mean that
    minimizes the residual (reduced rank extrapolation) converges much faster than the last iterate
    alone. To guarantee convergence, it is used only if its L1 residual is the smaller of the two.
    """
    deltas = [
        f"({next_col} - {prev_col})"
        for prev_col, next_col in itertools.pairwise(_RANK_COLUMNS)
    ]
    dot_products = [
        f"zeroifnull(sum({a} * {b}))" for a, b in itertools.product(deltas, deltas)
    ]
    gram = np.array(iterates.selectExpr(*dot_products).first()).reshape(len(deltas), -1)
    ridge = (1e-13 * gram.trace() or 1.0) * np.eye(len(deltas))
    weights = np.linalg.solve(gram + ridge, np.ones(len(deltas)))

    def weighted_mean(terms: list[str]) -> Column:
        return sum(
            F.expr(term) * float(w / weights.sum()) for term, w in zip(terms, weights)
        )

    mean_delta = F.abs(weighted_mean(deltas))
    last_delta = F.abs(F.expr(deltas[-1]))
    norms = [
        F.zeroifnull(agg(c)) for c in (mean_delta, last_delta) for agg in (F.sum, F.max)
    ]
    mean_l1, mean_max, last_l1, last_max = iterates.agg(*norms).first()
    if mean_l1 < last_l1:
        return weighted_mean(_RANK_COLUMNS[1:]), mean_max
    return F.col(_RANK_COLUMNS[-1]), last_max
