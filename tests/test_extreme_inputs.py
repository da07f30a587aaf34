"""Tests for unusually large rows and configuration values."""

from datetime import timedelta

import pytest

from tests.odd_tables import generate_edge_case_rows
from tests.support import (
    NOW,
    append_parquet_file,
    assert_matches_sql,
    create_df,
    post,
    collect_rows,
)
from trendlens.functions.times import DAY
from trendlens.models.categories import predict_categories
from trendlens.operators.keyword_graph import KeywordGraph
from trendlens.operators.schedule import LookbackWindows
from trendlens.operators.stories import story_clusters
from trendlens.plans.detection import run_detection
from trendlens.queries.catalog import all_queries, get_reference_sql
from trendlens.schemas import RUN_SCHEDULE_SCHEMA
from trendlens.settings import Settings
from trendlens.sources.store import Store
from trendlens.sources.tables import read_table

# A title with this many distinct words yields over a billion word pairs.
HUGE_TITLE = " ".join(f"word{i}" for i in range(50_000))


def test_keyword_graph_pairs_only_frequent_words_in_huge_title(spark):
    posts = [post(HUGE_TITLE)] + [post("word49999 word0") for _ in range(4)]
    pairs_df = KeywordGraph(create_df(spark, posts)).pairs()
    assert collect_rows(pairs_df) == [("word0", "word49999", 5, 5, 5, 1.0)]


def test_story_clustering_does_not_truncate_huge_titles(spark):
    suffixes = ["", " once", " twice more"]
    stories_df = story_clusters(
        create_df(spark, [post(HUGE_TITLE + suffix) for suffix in suffixes])
    )
    sizes = {
        row.title.removeprefix(HUGE_TITLE): row.story_titles
        for row in stories_df.collect()
    }
    assert sizes == {"": 2, " once": 2, " twice more": 1}


def test_category_prediction_does_not_truncate_huge_titles(spark):
    labels = {"roses": "garden", "tulips": "garden", "runway": "flight"}
    posts = [
        post(title, NOW - 2 * DAY, category=category)
        for title, category in labels.items()
    ]
    posts += [
        post("pilot", NOW - 2 * DAY, category="flight"),
        post(f"{HUGE_TITLE} roses"),
    ]
    assert (
        predict_categories(create_df(spark, posts), NOW - DAY).first().predicted
        == "garden"
    )


@pytest.mark.parametrize(
    "name", ["analysis_backfill", "keyword_backfill", "late_post_impact"]
)
def test_huge_negative_and_overlapping_lookback_windows_match_sql(
    spark, tmp_path, name
):
    append_parquet_file(tmp_path, "posts", generate_edge_case_rows()["posts"])
    runs = [
        {"run_id": n, "as_of": NOW - n * timedelta(seconds=151), "window_hours": hours}
        for n, hours in enumerate([3, -1, 1] * 30 + [2**31 - 1])
    ]
    append_parquet_file(
        tmp_path, "run_schedule", [run | {"min_mentions": 5} for run in runs]
    )
    query = all_queries()[name]
    assert_matches_sql(query(spark, str(tmp_path)), get_reference_sql(query), tmp_path)


def test_long_lookback_windows_do_not_degrade_to_cross_join(spark, sample_dir):
    long_window_runs = [
        {"as_of": as_of, "window_hours": 365 * 24} for as_of in (NOW, NOW - 7 * DAY) * 3
    ]
    schedule_df = read_table(spark, sample_dir, "run_schedule")
    windows = LookbackWindows(
        schedule_df.union(create_df(spark, long_window_runs, RUN_SCHEDULE_SCHEMA))
    )
    posts_df = windows.posts(read_table(spark, sample_dir, "posts"))
    assert windows.candidates(posts_df).count() <= 1.1 * windows.join(posts_df).count()


@pytest.fixture(scope="module")
def overflow_dir(tmp_path_factory):
    """Write scores whose total fits in 64 bits but whose first title/hour subtotal overflows."""
    data_dir = tmp_path_factory.mktemp("overflow")
    overflow_posts = [post("Huge", "21:10", score) for score in (2**63 - 1, 10)]
    append_parquet_file(
        data_dir,
        "posts",
        overflow_posts + [post("huge", "22:10", score) for score in (-100, 7, None)],
    )
    run = {"run_id": 1, "as_of": NOW, "window_hours": 3, "min_mentions": 5}
    append_parquet_file(data_dir, "run_schedule", [run])
    return str(data_dir)


@pytest.mark.parametrize(
    "name",
    [
        "source_distribution",
        "source_category_totals",
        "stream_distributions",
        "keyword_counts",
        "keyword_backfill",
    ],
)
def test_total_is_correct_when_subtotals_overflow(spark, overflow_dir, name):
    totals_df = all_queries()[name](spark, overflow_dir).select("total_engagement")
    assert set(collect_rows(totals_df)) == {(2**63 - 84,)}


def test_keyword_total_is_correct_when_title_totals_overflow(
    spark, overflow_dir, tmp_path
):
    store = Store(spark, str(tmp_path))
    store.posts.append(read_table(spark, overflow_dir, "posts"), "all")
    report = run_detection(store, Settings(as_of=NOW, min_mentions=2))
    assert [entry.total_engagement for entry in report.keywords] == [2**63 - 84]
    totals = dict(collect_rows(store.trends.read().select("topic", "total_score")))
    assert totals == {"Huge": None, "huge": -93}
