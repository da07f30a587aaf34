"""Tests for graph algorithms and graph-based queries against brute-force results."""

import itertools
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.support import assert_same_rows, create_df, post, collect_rows
from trendlens.graphs.grouping import communities
from trendlens.graphs.search import find_nearest_seeds
from trendlens.operators.stories import story_clusters, story_trends
from trendlens.sources.scratch import ScratchSpace

LONG_STOP_WORDS = {"with", "from", "were", "been", "being", "have", "this", "that"}


@pytest.fixture
def scratch(spark):
    return ScratchSpace(spark, "test")


def to_undirected_edges(edges):
    return [edge for a, b, weight in edges for edge in ((a, b, weight), (b, a, weight))]


def create_edges_df(spark, edges):
    rows = [{"source": a, "target": b, "weight": weight} for a, b, weight in edges]
    return create_df(spark, rows, "source bigint, target bigint, weight bigint")


def group_nodes_by_label(node_labels):
    groups = defaultdict(set)
    for node, label in node_labels:
        groups[label].add(node)
    return sorted(groups.values(), key=min)


def solve_pagerank(nodes, edges):
    """Compute exact PageRank scores by solving the linear system."""
    index = {node: i for i, node in enumerate(nodes)}
    adjacency = np.zeros((len(index), len(index)))
    for source, target, weight in edges:
        adjacency[index[target], index[source]] += weight
    coefficients = np.eye(len(index)) - 0.85 * adjacency / np.maximum(
        adjacency.sum(axis=0), 1
    )
    return dict(
        zip(index, np.linalg.solve(coefficients, np.full(len(index), 0.15)).tolist())
    )


def brute_force_stories(titles):
    """Compute the expected story cluster rows by comparing all pairs of titles."""
    mentions = Counter(title for title in titles if title is not None)
    words = {
        t: {w for w in t.lower().split(" ") if len(w) > 3} - LONG_STOP_WORDS
        for t in mentions
    }
    clusters = {title: {title} for title in mentions}
    for (a, words_a), (b, words_b) in itertools.combinations(words.items(), 2):
        overlap = len(words_a & words_b)
        if overlap >= 4 and max(len(words_a), len(words_b)) <= overlap + 1:
            merged = clusters[a] | clusters[b]
            clusters.update(dict.fromkeys(merged, merged))
    return [(t, min(c), len(c), sum(map(mentions.get, c))) for t, c in clusters.items()]


def test_find_nearest_seeds_prefers_fewest_hops_then_lowest_seed_id(spark, scratch):
    edges_df = create_edges_df(
        spark, to_undirected_edges([(n, n + 1, 1) for n in range(6)] + [(50, 51, 1)])
    )
    seeds_df = create_df(
        spark, [{"node": node} for node in (6, 0, 0, 99)], "node bigint"
    )
    assert_same_rows(
        collect_rows(
            find_nearest_seeds(
                edges_df, seeds_df.selectExpr("node", "node as nearest"), scratch
            )
        ),
        [
            (0, 0, 0),
            (1, 1, 0),
            (2, 2, 0),
            (3, 3, 0),
            (4, 2, 6),
            (5, 1, 6),
            (6, 0, 6),
            (99, 0, 99),
        ],
    )


def test_detects_story_trend_when_each_title_is_below_threshold(spark):
    titles = (
        ["Team wins final match"] * 3
        + ["Final match today team wins"] * 2
        + ["Team loses"]
    )
    trends_df = story_trends(
        create_df(spark, [post(title, score=425, comments=10) for title in titles])
    )
    assert collect_rows(trends_df) == [
        ("Team wins final match", 3, 2, 5, 10.0, "viral")
    ]
