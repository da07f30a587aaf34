"""Tests for jobs that write to the store, including recovery from a failure at any write."""

import json
from dataclasses import replace
from pathlib import Path

import pytest

from tests.support import (
    NOW,
    Stopped,
    assert_same_rows,
    create_df,
    post,
    collect_rows,
    stop_at_write,
)
from trendlens.functions.times import DAY
from trendlens.plans.backfill import backfill_keywords, backfill_trends
from trendlens.plans.cycle import run_cycle
from trendlens.plans.dashboard import Dashboard
from trendlens.plans.detection import apply_updates, run_detection
from trendlens.plans.ingest import ingest
from trendlens.plans.transfer import export_store
from trendlens.schemas import KEYWORD_HISTORY_SCHEMA, TRENDS_SCHEMA
from trendlens.settings import Settings
from trendlens.sources.inbox import write_to_inbox
from trendlens.sources.store import Store
from trendlens.sources.tables import read_table

SETTINGS = Settings(as_of=NOW)


@pytest.fixture
def store(spark, tmp_path, odd_dir):
    return Store(spark, str(tmp_path / "store"), start_from=odd_dir)


@pytest.fixture
def empty_store(spark, tmp_path):
    return Store(spark, str(tmp_path / "empty"))


def read_json_documents(directory: Path | str) -> list[dict]:
    def reject_constant(constant: str) -> None:
        raise AssertionError(f"{constant} is not JSON")

    content = b"".join(
        file.read_bytes() for file in sorted(Path(directory).glob("*.json"))
    )
    return [
        json.loads(line, parse_constant=reject_constant)
        for line in content.splitlines()
    ]


def assert_same_tables(first: Store, second: Store, *tables: str) -> None:
    for name in tables:
        assert_same_rows(
            *[collect_rows(getattr(store, name).read()) for store in (first, second)]
        )


def test_ingest_processes_each_file_once_and_keeps_duplicate_posts(
    empty_store, tmp_path
):
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    # All lines, including the truncated one, are synthetic.
    line = json.dumps({"title": "Solar", "timestamp": "2024-01-30T22:00:00"})
    (inbox / "1.json").write_text(f"{line}\n{line}\n{line[:9]}\n")
    assert ingest(str(inbox), empty_store) == (2, 1)
    assert ingest(str(inbox), empty_store) == (0, 0)
    (inbox / "2.json").write_text(line)
    assert ingest(str(inbox), empty_store) == (1, 0)

    posts = empty_store.posts.read().collect()
    assert (
        len({row.post_id for row in posts}) == 3
        and len({row.batch_id for row in posts}) == 2
    )
    assert [row.payload for row in empty_store.quarantine.read().collect()] == [
        line[:9]
    ]


def test_detection_upserts_trends_and_preserves_unmatched_topics(spark, empty_store):
    def make_posts(title, timestamp, count):
        return [post(title, timestamp) for _ in range(count)]

    yesterday_posts = make_posts("Old news", NOW - DAY, 5) + make_posts(
        "Solar grid", NOW - DAY, 5
    )
    empty_store.posts.append(create_df(spark, yesterday_posts), "yesterday")
    run_detection(empty_store, replace(SETTINGS, as_of=NOW - DAY))
    original_ids = dict(
        collect_rows(empty_store.trends.read().select("topic", "trend_id"))
    )

    today_posts = (
        make_posts("Solar grid", "22:00", 7)
        + make_posts("Chip", "22:00", 5)
        + make_posts("Rare", "22:00", 1)
    )
    empty_store.posts.append(create_df(spark, today_posts), "today")
    report = run_detection(empty_store, SETTINGS)

    assert report.posts == 13
    assert [trend.title for trend in report.trends] == ["Solar grid", "Chip"]
    assert [entry.keyword for entry in report.keywords] == [
        "grid",
        "solar",
        "chip",
        "rare",
    ]
    trends_df = empty_store.trends.read()
    history_df = empty_store.keywords.read()
    assert_same_rows(
        collect_rows(trends_df.select("topic", "mentions", "sources", "updated_at")),
        [
            ("Old news", 5, ["forum"], NOW - DAY),
            ("Solar grid", 7, ["forum"], NOW),
            ("Chip", 5, ["forum"], NOW),
        ],
    )
    assert original_ids.items() < set(
        collect_rows(trends_df.select("topic", "trend_id"))
    )
    assert (
        history_df.count() == history_df.select("entry_id").distinct().count() == 3 + 4
    )


def test_detection_writes_nothing_for_empty_lookback_window(store):
    assert run_detection(store, replace(SETTINGS, as_of=NOW + 400 * DAY)) == (0, [], [])
    assert store.trends.log.current() == store.keywords.log.current() == []


def test_apply_updates_is_idempotent_and_keeps_ids_unique(spark, store, odd_dir):
    updates_df = read_table(spark, odd_dir, "trend_updates")
    apply_updates(store, updates_df, SETTINGS, "first")
    first_run_rows = collect_rows(store.trends.read())
    apply_updates(store, updates_df, SETTINGS, "second")
    assert_same_rows(collect_rows(store.trends.read()), first_run_rows)
    assert len({trend_id for trend_id, *_ in first_run_rows} - {None}) == len(
        first_run_rows
    )


def test_cycle_matches_clean_run_after_failure_at_each_write(
    spark, store, tmp_path, odd_dir
):
    inbox = str(tmp_path / "inbox")
    output_dir = str(tmp_path / "dashboard")
    write_to_inbox(read_table(spark, odd_dir, "post_feed"), inbox)
    run_cycle(inbox, store, str(tmp_path / "clean-dashboard"), SETTINGS, "feed")

    def restart_cycle() -> Store:
        restarted_store = Store(spark, str(tmp_path / "stopped"), start_from=odd_dir)
        run_cycle(inbox, restarted_store, output_dir, SETTINGS, "feed")
        return restarted_store

    tables = ("posts", "quarantine", "receipts", "trends", "keywords")
    for completed_writes in range(len(tables) + 1):
        injected_failure = stop_at_write(*tables[completed_writes:], "dashboard")
        with injected_failure, pytest.raises(Exception, match=Stopped.MESSAGE):
            restart_cycle()
        assert Dashboard(spark, output_dir).current() is None
    assert_same_tables(restart_cycle(), store, *tables)
    (stats,) = read_json_documents(f"{Dashboard(spark, output_dir).current()}/stats")
    assert stats["total_documents"] == store.posts.read().count()


def test_failed_backfill_preserves_existing_tables_and_resumes(
    spark, store, tmp_path, odd_dir
):
    schedule_df = read_table(spark, odd_dir, "run_schedule")
    interrupted_store = Store(spark, str(tmp_path / "stopped"), start_from=odd_dir)
    for backfill, table in (
        (backfill_trends, "trends"),
        (backfill_keywords, "keywords"),
    ):
        with stop_at_write(table), pytest.raises(Stopped):
            backfill(interrupted_store, schedule_df, SETTINGS)
        assert_same_tables(interrupted_store, store, table)

        expected_df = backfill(store, schedule_df, SETTINGS)
        for _ in range(2):
            backfill(interrupted_store, schedule_df, SETTINGS)
        actual_df = getattr(interrupted_store, table).read()
        assert_same_rows(
            collect_rows(actual_df), collect_rows(expected_df.select(actual_df.columns))
        )
        assert (
            actual_df.select(actual_df.columns[0]).distinct().count()
            == actual_df.count()
            > 0
        )


def test_dashboard_refresh_replaces_previous_snapshot(spark, store, tmp_path):
    output_dir = str(tmp_path / "dashboard")
    Dashboard(spark, output_dir).refresh(store, NOW - DAY)
    Dashboard(spark, output_dir).refresh(store, NOW)
    panels = {
        panel.name: read_json_documents(panel)
        for panel in Path(Dashboard(spark, output_dir).current()).iterdir()
        if panel.is_dir()
    }
    assert panels.keys() == {
        "stats",
        "trending",
        "keywords",
        "timeline",
        "sources",
        "categories",
    }
    assert panels["stats"][0]["last_update"] == "2024-01-31T00:00:00"
    assert [trend["rank"] for trend in panels["trending"]] == list(range(1, 11))
    assert all(
        trend.keys() == {"rank", *TRENDS_SCHEMA.names} for trend in panels["trending"]
    )
    hours = [entry["hour"] for entry in panels["timeline"]]
    assert hours == sorted(hours)


def test_exported_documents_are_strict_json_with_every_field(store, tmp_path):
    export_store(store, str(tmp_path / "export"))
    for table, schema in (
        ("trends", TRENDS_SCHEMA),
        ("keywords", KEYWORD_HISTORY_SCHEMA),
    ):
        exported = read_json_documents(tmp_path / "export" / table)
        assert len(exported) == getattr(store, table).read().count()
        assert all(list(document) == schema.names for document in exported)
