"""Tests for physical plan properties that determine performance at scale."""

import contextlib
import io
import re

import pytest

from tests.support import NOW, create_df, post
from trendlens.graphs.messages import prepare_for_iteration, messages
from trendlens.operators.keyword_graph import KeywordGraph
from trendlens.operators.posts import recent_posts
from trendlens.queries.catalog import all_queries
from trendlens.session import with_spark_conf
from trendlens.sources.post_table import PostTable


def explain_plan(df, mode="formatted") -> str:
    with contextlib.redirect_stdout(io.StringIO()) as buffer:
        df.explain(mode)
    return buffer.getvalue()


@pytest.fixture
def plan(spark, sample_dir):
    return lambda name: explain_plan(all_queries()[name](spark, sample_dir))


def count_operators(plan_text: str, operator: str) -> int:
    return len(re.findall(rf"^\(\d+\) {operator}\b", plan_text, re.MULTILINE))


@pytest.mark.parametrize(
    "name",
    [
        "ranked_trends",
        "top_keywords",
        "hourly_timeline",
        "settings_sweep",
        "late_post_impact",
    ],
)
def test_pushes_down_timestamp_filter_and_prunes_content_column(plan, name):
    plan_text = plan(name)
    assert re.search(r"PushedFilters: .*GreaterThanOrEqual\(timestamp", plan_text)
    assert "content:string" not in plan_text


def test_prunes_unused_nested_engagement_fields(plan):
    assert "struct<title:string,engagement:struct<score:bigint>>" in plan(
        "keyword_counts"
    )


def test_lookback_filter_prunes_older_partitions(spark, tmp_path):
    table = PostTable(spark, str(tmp_path))
    table.append(create_df(spark, [post("Solar")]), "first")
    plan_text = explain_plan(recent_posts(table.read(), NOW))
    assert re.search(r"PartitionFilters: .*post_date#\d+ >= 2024-01-30", plan_text)


@pytest.mark.parametrize(
    ("name", "shuffles"),
    {
        "load_posts": 0,
        "title_tokens": 0,
        "translate_titles": 0,
        "trend_report": 0,
        "top_stored_trends": 0,
        "topic_metrics": 1,
        "trend_leaderboard": 1,
        "top_keywords": 1,
        "rising_keywords": 1,
        "settings_sweep": 2,
        "trend_lifecycle": 2,
        "trend_status_changes": 2,
        "cross_source_spread": 2,
    }.items(),
)
def test_plan_has_one_scan_expected_shuffles_and_no_python_udfs(plan, name, shuffles):
    plan_text = plan(name)
    assert (
        count_operators(plan_text, "Scan parquet"),
        count_operators(plan_text, "Exchange"),
    ) == (1, shuffles)
    assert "Python" not in plan_text


@pytest.mark.parametrize(
    "name", ["trend_top_posts", "subreddit_keywords", "category_leaderboards"]
)
def test_top_n_per_group_applies_partial_limit_before_shuffle(plan, name):
    assert re.search(r"row_number\(\), \d+, Partial", plan(name))


@pytest.mark.parametrize(
    "name",
    [
        "dashboard_stats",
        "glossary_gaps",
        "late_post_impact",
        "status_at_posting",
        "stale_trends",
    ],
)
def test_plan_has_no_cartesian_product_or_nested_loop_join(plan, name):
    assert not re.search("CartesianProduct|NestedLoopJoin", plan(name))


def test_graph_iteration_does_not_shuffle_edges(spark):
    edges_df = spark.range(200_000).selectExpr("id % 1000 as source", "id as target")
    with messages(prepare_for_iteration(edges_df)) as send_messages:
        plan_text = explain_plan(
            send_messages(spark.range(1000).toDF("node")), "simple"
        )
    assert "Exchange" not in plan_text[: plan_text.index("InMemoryTableScan")]


def test_subtotals_do_not_group_by_both_title_and_level(plan):
    grouping_keys = re.findall(
        r"^Keys \[\d+\]: (.*)", plan("source_category_totals"), re.MULTILINE
    )
    assert grouping_keys and not [
        keys for keys in grouping_keys if "title#" in keys and "level#" in keys
    ]


def test_graph_iteration_avoids_broadcast_and_uses_one_partition_per_core(spark):
    cores = spark.sparkContext.defaultParallelism
    edges_df = spark.range(500_000 * cores).selectExpr(
        "id % 1000 as source", "id as target"
    )
    edges_df = prepare_for_iteration(
        with_spark_conf(edges_df, {"spark.sql.shuffle.partitions": str(20 * cores)})
    )
    joined_df = edges_df.join(spark.range(1000).toDF("source"), "source")
    assert "Broadcast" not in explain_plan(joined_df)
    assert joined_df.rdd.getNumPartitions() == cores


def test_keyword_centrality_avoids_broadcast(spark):
    graph = KeywordGraph(
        create_df(spark, [post("solar power plant") for _ in range(5)])
    )
    assert "Broadcast" not in explain_plan(graph.centrality())
