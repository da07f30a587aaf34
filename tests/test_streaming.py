"""Streaming results match batch results regardless of micro-batch boundaries and restarts."""

from functools import partial
from unittest import mock

import pytest

from tests.odd_tables import generate_edge_case_rows
from tests.support import (
    NOW,
    Stopped,
    append_parquet_file,
    assert_same_rows,
    parse_utc,
    create_df,
    post,
    collect_rows,
    run_sql,
    stop_at_write,
)
from trendlens import settings
from trendlens.functions.times import HOUR
from trendlens.operators.summaries import hourly_timeline
from trendlens.plans.cycle import start_cycle
from trendlens.plans.dashboard import Dashboard
from trendlens.plans.ingest import start_ingest
from trendlens.queries import streams
from trendlens.schemas import POSTS_SCHEMA, TRENDS_SCHEMA
from trendlens.settings import Settings
from trendlens.sources import tables
from trendlens.sources.store import Store
from trendlens.sources.tables import read_table, replay_table, stream_table
from trendlens.streaming import live_tables
from trendlens.streaming.analysis import start_analysis
from trendlens.streaming.runner import start_foreach_batch_query

SETTINGS = Settings(as_of=NOW)


def run_with_restarts(spark, data_dir, source, failure_dir, start_query):
    """Stream the edge-case rows in three batches, restarting the query for each.

    The second batch fails before its write to `failure_dir` is committed. The third fails after
    its write, but before Spark commits the batch to the checkpoint. Both are then retried.
    """
    rows = generate_edge_case_rows()[source]

    def run_query():
        start_query(stream_table(spark, str(data_dir), source)).awaitTermination()

    append_parquet_file(data_dir, source, rows[0::3])
    run_query()
    for batch_id, finished in ((1, False), (2, True)):
        append_parquet_file(data_dir, source, rows[batch_id::3])
        injected_failure = stop_at_write(failure_dir, finished=finished)
        with injected_failure, pytest.raises(Exception, match=Stopped.MESSAGE):
            run_query()
        run_query()


def assert_rows_match_sql(actual_df, sql, data_dir):
    expected = run_sql(sql, data_dir)
    assert expected.num_rows > 0
    assert_same_rows(
        collect_rows(actual_df.select(expected.column_names)), collect_rows(expected)
    )


def sum_receipts_by_batch(store):
    receipts_df = store.receipts.read()
    return (
        receipts_df.groupBy("batch_id")
        .sum(*receipts_df.columns[1:])
        .toDF(*receipts_df.columns)
    )


@pytest.mark.parametrize(
    ("kind", "sql"),
    [
        pytest.param(kind, sql, id=kind.__name__)
        for kind, sql in {
            live_tables.Timeline: streams.STREAM_TIMELINE_SQL,
            live_tables.Distributions: streams.STREAM_DISTRIBUTIONS_SQL,
            live_tables.SlidingTrends: streams.STREAM_SLIDING_TRENDS_SQL,
            live_tables.HourlyKeywords: streams.STREAM_KEYWORD_COUNTS_SQL,
            live_tables.TopicBursts: streams.STREAM_TOPIC_BURSTS_SQL,
            live_tables.TrendUpserts: streams.STREAM_TREND_UPSERTS_SQL,
            live_tables.ActiveTrendPosts: streams.STREAM_ACTIVE_TREND_POSTS_SQL,
        }.items()
    ],
)
def test_live_table_recovers_from_failures(spark, tmp_path, odd_dir, kind, sql):
    open_table = partial(kind, spark, str(tmp_path / "live"), SETTINGS)
    if kind is live_tables.ActiveTrendPosts:
        open_table = partial(
            open_table,
            read_trends=lambda: read_table(spark, odd_dir, "trending_topics"),
        )
    run_with_restarts(
        spark, tmp_path, kind.source, "table", lambda df: open_table().follow(df)
    )
    assert_rows_match_sql(open_table().read(), sql, odd_dir)


def test_distinct_posts_deduplicates_and_keeps_rows_intact(spark, tmp_path, odd_dir):
    open_table = partial(live_tables.DistinctPosts, spark, str(tmp_path / "live"))
    run_with_restarts(
        spark, tmp_path, "posts", "table", lambda df: open_table().follow(df)
    )
    emitted_df = open_table().read()
    keys_sql = "SELECT DISTINCT coalesce('url:' || url, 'id:' || post_id) AS post_key FROM posts"
    assert_rows_match_sql(emitted_df, keys_sql, odd_dir)
    assert (
        emitted_df.select(POSTS_SCHEMA.names)
        .exceptAll(read_table(spark, odd_dir, "posts"))
        .isEmpty()
    )
    assert_rows_match_sql(
        streams.stream_distinct_posts(spark, odd_dir), keys_sql, odd_dir
    )


def test_ingest_recovers_from_failures(spark, tmp_path, odd_dir):
    open_store = partial(Store, spark, str(tmp_path / "store"))
    run_with_restarts(
        spark, tmp_path, "post_feed", "posts", lambda df: start_ingest(df, open_store())
    )
    store = open_store()
    assert_rows_match_sql(
        sum_receipts_by_batch(store), streams.STREAM_INGEST_SQL, odd_dir
    )
    post_ids_df = store.posts.read().select("post_id").distinct()
    assert post_ids_df.count() + store.quarantine.read().count() == len(
        generate_edge_case_rows()["post_feed"]
    )


def test_analysis_recovers_from_failures(spark, tmp_path, odd_dir):
    def start_query(posts_df):
        return start_analysis(posts_df, Store(spark, str(tmp_path / "store")), SETTINGS)

    run_with_restarts(spark, tmp_path, "posts", "keywords", start_query)
    store = Store(spark, str(tmp_path / "store"))
    assert_rows_match_sql(store.trends.read(), streams.STREAM_ANALYSIS_SQL, odd_dir)
    assert_rows_match_sql(store.posts.read(), "SELECT post_id FROM posts", odd_dir)
    history_df = store.keywords.read()
    assert (
        history_df.count() == history_df.select("entry_id").distinct().count() == 3 * 50
    )


def test_live_cycle_recovers_from_failures(spark, tmp_path, odd_dir):
    open_store = partial(Store, spark, str(tmp_path / "store"), start_from=odd_dir)
    output_dir = str(tmp_path / "dashboard")
    run_with_restarts(
        spark,
        tmp_path,
        "post_feed",
        "trends",
        lambda lines_df: start_cycle(lines_df, open_store(), output_dir, SETTINGS),
    )
    store = open_store()
    assert_rows_match_sql(
        sum_receipts_by_batch(store), streams.STREAM_INGEST_SQL, odd_dir
    )
    write_names = [f"ingest-{batch_id}" for batch_id in range(3)]
    assert [write.name for write in store.keywords.log.current()] == write_names
    assert all(map(store.trends.log.find, write_names))
    stats = spark.read.json(f"{Dashboard(spark, output_dir).current()}/stats").first()
    assert stats.total_documents == store.posts.read().count()


def test_uses_rocksdb_state_store_without_modifying_session(spark, tmp_path, odd_dir):
    conf_before = spark.conf.getAll
    table = live_tables.SlidingTrends(spark, str(tmp_path))
    query = table.follow(stream_table(spark, odd_dir, "posts"))
    query.awaitTermination()
    assert "rocksdbPutCount" in query.lastProgress.stateOperators[0].customMetrics
    assert spark.conf.getAll == conf_before


def test_timeline_window_uses_reader_as_of_time(spark, tmp_path):
    append_parquet_file(
        tmp_path, "posts", [post("Solar", "01:30"), post("Solar", "02:10")]
    )
    open_table = partial(live_tables.Timeline, spark, str(tmp_path / "live"))
    assert (
        open_table(SETTINGS)
        .catch_up(stream_table(spark, str(tmp_path), "posts"))
        .count()
        == 2
    )
    later_timeline = open_table(Settings(as_of=parse_utc("2024-01-31T02:05")))
    assert collect_rows(later_timeline.read()) == [("2024-01-30 02:00", 1, 10)]


def test_analysis_is_empty_when_collected_at_is_null(spark, tmp_path):
    append_parquet_file(
        tmp_path, "posts", [post("Solar grid", collected_at=None) for _ in range(6)]
    )
    assert streams.stream_analysis(spark, str(tmp_path)).collect() == []


def test_late_post_merges_two_bursts_in_running_query(spark, tmp_path):
    times = ["10:00", "10:00", "11:00", "11:00", "11:30:00.000001"]
    append_parquet_file(tmp_path, "posts", [post("Solar grid", time) for time in times])
    bursts = live_tables.TopicBursts(spark, str(tmp_path / "live"))
    query = bursts.follow(
        stream_table(spark, str(tmp_path), "posts"), every="100 milliseconds"
    )
    try:
        query.processAllAvailable()
        assert bursts.read().collect() == []
        append_parquet_file(tmp_path, "posts", [post("Solar grid", "10:30")])
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_rows(bursts.read()) == [
        ("Solar grid", parse_utc("10:00"), parse_utc("11:00"), 5, 5.0)
    ]


def test_burst_update_reads_and_writes_only_affected_day_partitions(spark, tmp_path):
    old_posts = [post("Old", "2024-01-20T10:00") for _ in range(5)]
    append_parquet_file(
        tmp_path, "posts", old_posts + [post("Solar", "23:50") for _ in range(4)]
    )
    bursts = live_tables.TopicBursts(spark, str(tmp_path / "live"))
    bursts.catch_up(stream_table(spark, str(tmp_path), "posts"))
    append_parquet_file(
        tmp_path, "posts", [post("Solar", "23:55"), post("Solar", "2024-01-31T00:20")]
    )
    with mock.patch.object(
        live_tables, "extend_bursts", wraps=live_tables.extend_bursts
    ) as spy:
        bursts_df = bursts.catch_up(stream_table(spark, str(tmp_path), "posts"))
    assert {file.split("/")[-3] for file in spy.call_args[0][0].inputFiles()} == {
        "day=2024-01-30"
    }
    assert len(list(tmp_path.glob("live/table/day=2024-01-20/write=*"))) == 1
    assert_same_rows(
        collect_rows(bursts_df.select("title", "mentions")), [("Old", 5), ("Solar", 6)]
    )


def test_trend_expires_while_query_is_running(spark, tmp_path, monkeypatch):
    trends_df = create_df(
        spark,
        [{"topic": "Solar", "status": "viral", "detected_at": NOW}],
        TRENDS_SCHEMA,
    )
    monkeypatch.setattr(settings, "clock", lambda: NOW + 23 * HOUR)
    append_parquet_file(tmp_path, "posts", [post("Solar", "10:00")])
    table = live_tables.ActiveTrendPosts(
        spark, str(tmp_path / "live"), read_trends=lambda: trends_df
    )
    query = table.follow(
        stream_table(spark, str(tmp_path), "posts"), every="100 milliseconds"
    )
    try:
        query.processAllAvailable()
        monkeypatch.setattr(settings, "clock", lambda: NOW + 25 * HOUR)
        append_parquet_file(tmp_path, "posts", [post("Solar", "11:00")])
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_rows(table.read().select("timestamp")) == [(parse_utc("10:00"),)]


def test_timeline_includes_full_oldest_hour_when_as_of_is_mid_hour(spark, tmp_path):
    as_of = parse_utc("2024-01-31T02:30")
    timeline = live_tables.Timeline(
        spark, str(tmp_path / "live"), Settings(as_of=as_of)
    )
    for times in (["01:59", "02:10", "02:40"], ["03:00"]):
        append_parquet_file(tmp_path, "posts", [post("Solar", time) for time in times])
        hourly_rows = collect_rows(
            timeline.catch_up(stream_table(spark, str(tmp_path), "posts"))
        )
    assert hourly_rows == [("2024-01-30 02:00", 2, 20), ("2024-01-30 03:00", 1, 10)]
    batch_timeline_df = hourly_timeline(
        read_table(spark, str(tmp_path), "posts"), as_of
    )
    assert collect_rows(batch_timeline_df) == [
        ("2024-01-30 02:00", 1, 10),
        hourly_rows[1],
    ]
    assert spark.read.parquet(str(tmp_path / "live/table/write=*-batch-1")).count() == 1


def test_replay_respects_batch_byte_limit(spark, tmp_path, monkeypatch):
    for _ in range(6):
        append_parquet_file(tmp_path, "posts", [post("Solar")])
    monkeypatch.setattr(tables, "BATCH_BYTES_PER_CORE", 1)
    posts_df = replay_table(spark, str(tmp_path), "posts", min_batches=2)
    batch_sizes = []
    checkpoint_dir = str(tmp_path / "progress")
    start_foreach_batch_query(
        posts_df, lambda df, _: batch_sizes.append(df.count()), checkpoint_dir
    ).awaitTermination()
    assert batch_sizes == [1] * 6


def test_starting_stream_does_not_modify_caller_session(spark, tmp_path, odd_dir):
    posts_df = stream_table(spark, odd_dir, "posts")
    with mock.patch.object(spark.conf, "set") as spy:
        live_tables.Distributions(spark, str(tmp_path)).catch_up(posts_df)
    spy.assert_not_called()
