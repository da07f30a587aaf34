"""Maintenance of a long-running store: per-batch I/O cost, compaction and retention."""

import json
import os
from datetime import timedelta
from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql import functions as F

from tests.support import (
    NOW,
    Stopped,
    assert_same_rows,
    create_df,
    post,
    collect_rows,
    stop_at_write,
)
from tests.test_jobs import read_json_documents
from trendlens.functions.times import DAY, HOUR
from trendlens.plans.cycle import run_cycle, start_cycle
from trendlens.plans.dashboard import PANELS, Dashboard
from trendlens.plans.detection import run_detection
from trendlens.plans.requests import Request, build_responses, write_responses
from trendlens.plans.retention import archive_old_posts
from trendlens.schemas import GLOSSARY_SCHEMA
from trendlens.settings import Settings
from trendlens.sources import written
from trendlens.sources.folders import Folder
from trendlens.sources.inbox import stream_inbox
from trendlens.sources.post_table import PostTable
from trendlens.sources.store import Store
from trendlens.sources.tables import read_table

SETTINGS = Settings(as_of=NOW)


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))


def add_posts(store, write_name, *posts):
    store.posts.append(create_df(store.spark, list(posts)).coalesce(1), write_name)


def write_inbox_file(inbox_dir, title, posted=NOW - HOUR, mtime=NOW):
    """Write an inbox file containing five synthetic posts with the same title."""
    inbox_dir.mkdir(exist_ok=True)
    file = inbox_dir / f"{title.split()[0]}.json"
    file.write_text(
        f"{json.dumps({'title': title, 'timestamp': posted.isoformat()})}\n" * 5
    )
    os.utime(file, (mtime.timestamp(),) * 2)


def read_titles(table):
    return sorted(title for (title,) in collect_rows(table.read().select("title")))


def test_lookback_file_system_calls_do_not_grow_with_old_batches(spark, store):
    def count_file_system_calls():
        with mock.patch.object(
            Folder, "_locate", autospec=True, side_effect=Folder._locate
        ) as spy:
            recent_df = store.posts.since(NOW - 3 * HOUR)
        assert len(recent_df.inputFiles()) == recent_df.count() == 1
        return spy.call_count

    add_posts(store, "first", post("old", NOW - 9 * DAY), post("new"))
    baseline_calls = count_file_system_calls()
    old_df = create_df(spark, [post(f"old{i}", NOW - 9 * DAY) for i in range(40)])
    assert store.posts.append_batches(old_df, F.col("title")) == 40
    assert count_file_system_calls() == baseline_calls


def test_auto_compaction_merges_small_writes_without_rewriting_large_ones(
    store, monkeypatch
):
    monkeypatch.setattr(written, "MAX_WRITES", 4)
    add_posts(store, "other-day", post("other", NOW - 9 * DAY))
    other_day_files = store.posts.read(["2024-01-22"]).inputFiles()
    oldest_writes = set()
    for batch_id in range(12):
        add_posts(store, f"batch-{batch_id}", post(f"{batch_id:02}"))
        current_writes = store.posts.log.current("post_date=2024-01-30/")
        oldest_writes.add(current_writes[0])
        assert (
            len(current_writes) < 4
            and store.posts.written_as(f"batch-{batch_id}").count() == 1
        )
    add_posts(store, "batch-0", post("again"))

    assert read_titles(store.posts) == [
        *(f"{batch_id:02}" for batch_id in range(12)),
        "other",
    ]
    assert (
        len(oldest_writes) <= 4
        and store.posts.read(["2024-01-22"]).inputFiles() == other_day_files
    )
    assert collect_rows(store.posts.totals().select("count", "score.low")) == [
        (13, 130)
    ]


def test_detection_upserts_only_detected_trends_and_preserves_others(
    spark, tmp_path, odd_dir
):
    store = Store(spark, str(tmp_path), start_from=odd_dir)
    as_of = NOW + 400 * DAY
    add_posts(store, "comet", *[post("Comet", as_of) for _ in range(5)])
    for name in ("first", "second"):
        run_detection(store, Settings(as_of=as_of), name)
        assert collect_rows(store.trends.written_as(name).select("topic")) == [
            ("Comet",)
        ]
    other_trends_df = store.trends.read().filter(~F.col("topic").eqNullSafe("Comet"))
    assert_same_rows(
        collect_rows(other_trends_df),
        collect_rows(read_table(spark, odd_dir, "trending_topics")),
    )
    assert store.trends.read().count() == other_trends_df.count() + 1


def test_dashboard_counts_old_posts_without_scanning_them(store):
    add_posts(
        store, "both", post("old", NOW - 9 * DAY), post("new"), post("undated", None)
    )
    panels = build_responses(store, PANELS, NOW)
    files = [file for panel_df in panels.values() for file in panel_df.inputFiles()]
    assert all("post_date=2024-01-30" in file or "/totals/" in file for file in files)
    assert collect_rows(panels["sources"]) == [("forum", 3, 30)]
    assert panels["stats"].first().total_documents == 3


def test_cycle_rerun_with_new_files_persists_reported_results(store, tmp_path):
    def run_once():
        return run_cycle(
            str(tmp_path / "inbox"), store, str(tmp_path / "dashboard"), SETTINGS
        )

    for title in ("First story", "Second story"):
        write_inbox_file(tmp_path / "inbox", title)
        report = run_once().detected
    assert read_titles(store.trends) == [trend.title for trend in report.trends]
    expected_keywords = [("story", 10), ("first", 5), ("second", 5)]
    assert [
        (entry.keyword, entry.frequency) for entry in report.keywords
    ] == expected_keywords
    assert_same_rows(
        collect_rows(store.keywords.read().select("keyword", "frequency")),
        expected_keywords,
    )

    writes_before = [table.log.current() for table in store.tables]
    assert run_once().detected == report
    assert [table.log.current() for table in store.tables] == writes_before


def test_old_file_does_not_rewind_as_of_time_after_cycle_restart(
    spark, store, tmp_path
):
    inbox_dir = tmp_path / "inbox"
    output_dir = str(tmp_path / "dashboard")
    for file_args in (("Fresh news",), ("Stale news", NOW - 2 * DAY, NOW - 2 * DAY)):
        write_inbox_file(inbox_dir, *file_args)
        lines_df = stream_inbox(spark, str(inbox_dir))
        start_cycle(
            lines_df, Store(spark, store.path), output_dir, Settings()
        ).awaitTermination()
    (stats,) = read_json_documents(f"{Dashboard(spark, output_dir).current()}/stats")
    assert (stats["last_update"], stats["total_documents"]) == (
        "2024-01-31T00:00:00",
        10,
    )
    assert collect_rows(store.trends.read().select("topic", "detected_at")) == [
        ("Fresh news", NOW)
    ]


def test_requests_apply_parameters_without_modifying_store(spark, store, tmp_path):
    posts = [
        post(title, score=score) for title, score in [("sun up", 900), ("rain", 1)] * 5
    ]
    add_posts(store, "all", *posts, post("old", NOW - 3 * DAY))
    run_detection(store, SETTINGS)
    paths_before = sorted(Path(store.path).rglob("*"))
    requests = {
        "best": Request("trending", limit=1),
        "week": Request("timeline", hours=168),
    }
    glossary_df = create_df(
        spark, [{"term": "sun", "translation": "soleil"}], GLOSSARY_SCHEMA
    )
    write_responses(store, requests, NOW, str(tmp_path / "out"), glossary_df)

    assert [trend["topic"] for trend in read_json_documents(tmp_path / "out/best")] == [
        "sun up"
    ]
    assert [hour["count"] for hour in read_json_documents(tmp_path / "out/week")] == [
        1,
        10,
    ]
    (display_row,) = read_json_documents(tmp_path / "out/best-display")
    assert (
        display_row["rank"],
        display_row["headline"],
        display_row["interactions"],
    ) == (1, "Soleil up", "4.5K")
    assert sorted(Path(store.path).rglob("*")) == paths_before
    with pytest.raises(ValueError, match="takes no hours"):
        Request("trending", hours=3)


def test_compaction_rewrites_only_selected_partitions_and_recovers_from_failure(store):
    for name in "abc":
        add_posts(store, name, post(name), post(name, NOW - 9 * DAY), post(name, None))
    rows_before = collect_rows(store.posts.read())
    other_day_files = store.posts.read(["2024-01-22"]).inputFiles()
    with stop_at_write("posts"), pytest.raises(Stopped):
        store.posts.compact(["2024-01-30", None])
    assert_same_rows(collect_rows(store.posts.read()), rows_before)

    report = store.posts.compact(["2024-01-30", None])
    assert report == [("2024-01-30", 3, 3, 3, 1), (None, 3, 3, 3, 1)]
    assert (
        len(list(Path(store.path).glob("posts/post_date=2024-01-30/*/*.parquet"))) == 1
    )
    assert store.posts.read(["2024-01-22"]).inputFiles() == other_day_files
    add_posts(store, "a", post("again"))
    assert_same_rows(collect_rows(store.posts.read()), rows_before)
    add_posts(store, "d", post("d"))
    assert store.posts.read().count() == 10


def test_superseded_files_from_other_processes_are_listed_but_not_deleted(spark, store):
    for name in "ab":
        add_posts(store, name, post(name))
    reopened_table = Store(spark, store.path).posts
    reopened_table.compact()
    assert read_titles(reopened_table) == ["a", "b"]
    assert [Path(path).is_dir() for path in reopened_table.superseded()] == [True, True]


def test_retention_archives_old_and_late_posts_once_and_preserves_dashboard(
    spark, store, tmp_path
):
    archive = PostTable(spark, str(tmp_path / "archive"))
    cutoff = NOW - DAY - HOUR
    before_cutoff = cutoff - timedelta(microseconds=1)
    add_posts(store, "first", post("old", NOW - 9 * DAY), post("older", before_cutoff))
    add_posts(
        store, "second", post("bound", cutoff), post("new"), post("undated", None)
    )
    panels_before = {
        name: collect_rows(df)
        for name, df in build_responses(store, PANELS, NOW).items()
    }
    for failure_dir in ("archive", "posts"):
        with stop_at_write(failure_dir), pytest.raises(Stopped):
            archive_old_posts(store, archive, NOW - HOUR)
    assert [archive_old_posts(store, archive, NOW - HOUR) for _ in range(2)] == [2, 0]
    assert {
        name: collect_rows(df)
        for name, df in build_responses(store, PANELS, NOW).items()
    } == panels_before

    add_posts(store, "third", post("late", NOW - 9 * DAY))
    assert archive_old_posts(store, archive, NOW - HOUR) == 1
    assert read_titles(archive) == ["late", "old", "older"]
    assert read_titles(store.posts) == ["bound", "new", "undated"]
    assert build_responses(store, PANELS, NOW)["stats"].first().total_documents == 6
