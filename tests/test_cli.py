"""Tests for the CLI and settings loading."""

import json
from pathlib import Path

import pytest

from tests.support import NOW, parse_utc
from tests.test_upkeep import write_inbox_file
from trendlens import cli
from trendlens.queries.catalog import all_queries
from trendlens.settings import Settings, load_settings
from trendlens.sources.store import Store

AS_OF_ARGS = ("--as-of", "2024-01-31T00:00:00")


@pytest.fixture
def run(spark, monkeypatch, capsys):
    monkeypatch.setattr(cli, "get_session", lambda: spark)

    def run_command(*args: object) -> str:
        cli.main([str(arg) for arg in args])
        return capsys.readouterr().out

    return run_command


def test_example_config_matches_defaults():
    example_path = Path(__file__).parent.parent / "settings.example.toml"
    assert load_settings(str(example_path), as_of=NOW) == Settings(as_of=NOW)


def test_options_override_config_file(tmp_path):
    config_path = tmp_path / "settings.toml"
    config_path.write_text(
        "as_of = 2024-01-31T01:00:00+01:00\nwindow_hours = 6\nmin_mentions = 9\n"
        "[keywords]\nstop_words = ['solar']\n"
    )
    settings = load_settings(str(config_path), min_mentions=2, window_hours=None)
    assert (settings.as_of, settings.window_hours, settings.min_mentions) == (NOW, 6, 2)
    assert settings.keywords.stop_words == ("solar",)


@pytest.mark.parametrize(
    "text", ["window_hours = 0", "window = 3", "as_of = 'soon'", "= ="]
)
def test_invalid_settings_fail_fast(run, tmp_path, text):
    (tmp_path / "settings.toml").write_text(text)
    with pytest.raises(SystemExit):
        run(
            "detect",
            "--store",
            tmp_path / "store",
            "--config",
            tmp_path / "settings.toml",
        )
    assert not (tmp_path / "store").exists()


def test_list_shows_all_queries_with_descriptions(run):
    lines = [line.split(maxsplit=1) for line in run("list").splitlines()]
    assert [name for name, _ in lines] == list(all_queries())
    assert all(description.endswith(".") for _, description in lines)


def test_query_applies_settings(run, spark, tmp_path, odd_dir):
    output_dir = tmp_path / "result"
    run(
        "query",
        "ranked_trends",
        "--data",
        odd_dir,
        *AS_OF_ARGS,
        "--min-mentions",
        99,
        "--save",
        output_dir,
    )
    assert spark.read.parquet(str(output_dir)).count() == 1
    assert "forum" in run("query", "source_distribution", "--data", odd_dir)


def test_store_commands_end_to_end(run, spark, tmp_path, odd_dir):
    store_args = ("--store", tmp_path / "store")
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    record = {
        "title": "Comet sighted",
        "timestamp": "2024-01-30T23:00:00Z",
        "engagement": {"score": 10**6, "num_comments": 1},
    }
    (inbox / "1.json").write_text(f"{json.dumps(record)}\n" * 5)

    run("import", *store_args, "--data", odd_dir, "--name", "archive")
    run("backfill", *store_args, "--data", odd_dir, "--name", "january")
    run("upsert", *store_args, "--data", odd_dir, "--name", "backlog")
    assert "5 posts inserted" in run("ingest", *store_args, "--inbox", inbox)
    run("compact", *store_args)
    assert "1. 'Comet sighted': viral" in run("detect", *store_args, *AS_OF_ARGS)
    refresh_dir = run(
        "serve", *store_args, "--output", tmp_path / "dashboard", *AS_OF_ARGS
    ).strip()
    assert Path(refresh_dir, "trending").is_dir()
    cycle_output = run(
        "cycle",
        *store_args,
        "--inbox",
        inbox,
        "--output",
        tmp_path / "dashboard",
        *AS_OF_ARGS,
    )
    assert "0 posts inserted" in cycle_output
    run("export", *store_args, "--output", tmp_path / "export")
    run("latest", *store_args, "--output", tmp_path / "latest")

    assert Store(spark, str(tmp_path / "store")).posts.read().count() == 905
    assert (
        spark.read.parquet(str(tmp_path / "latest")).filter("url = 'hot'").count() == 1
    )
    exported_df = spark.read.json(str(tmp_path / "export" / "trends"))
    assert exported_df.filter("topic = 'Comet sighted'").count() == 1


def test_streaming_commands_process_data_directory(run, spark, tmp_path, odd_dir):
    for table, expected_text in (
        ("timeline", "2024-01-30 22:00"),
        ("active-trend-posts", "trend_id"),
    ):
        output_args = ("--output", tmp_path / table, "--as-of", "2024-01-31T20:00")
        assert expected_text in run("follow", table, "--data", odd_dir, *output_args)
    run("analyze", "--data", odd_dir, "--store", tmp_path / "store")
    assert Store(spark, str(tmp_path / "store")).trends.read().count() > 0


def test_queries_and_requests_reflect_ingested_posts_and_detected_trends(
    run, spark, tmp_path, odd_dir
):
    store_args = ("--store", tmp_path / "store")
    inbox = tmp_path / "inbox"
    write_inbox_file(inbox, "Comet sighted")
    write_inbox_file(inbox, "Quake felt")
    write_inbox_file(inbox, "Early bird", posted=parse_utc("10:00"))
    run("ingest", *store_args, "--inbox", inbox)
    run("detect", *store_args, *AS_OF_ARGS)

    assert "Quake felt" in run("query", "ranked_trends", *store_args, *AS_OF_ARGS)
    top_trend_output = run("query", "top_stored_trends", *store_args, "--limit", 1)
    assert "Comet sighted" in top_trend_output and "Quake felt" not in top_trend_output
    assert "2024-01-30 10:00" in run(
        "query", "hourly_timeline", *store_args, *AS_OF_ARGS
    )
    assert "2024-01-30 10:00" not in run(
        "query", "hourly_timeline", *store_args, *AS_OF_ARGS, "--hours", 6
    )

    glossary_args = ("--glossary", f"{odd_dir}/glossary.parquet")
    refresh_dir = run(
        "serve", *store_args, "--output", tmp_path / "dashboard", *glossary_args
    ).strip()
    assert spark.read.json(f"{refresh_dir}/trending-display").count() == 2
    archive_args = ("--archive", tmp_path / "archive", "--hours", 6)
    assert "5 posts archived" in run("retain", *store_args, *archive_args, *AS_OF_ARGS)
    assert "post_date=2024-01-30" in run("superseded", *store_args)
    run("answer", "sources", *store_args, "--output", tmp_path / "answer")
    assert spark.read.json(str(tmp_path / "answer" / "sources")).first()["count"] == 15


@pytest.mark.parametrize(
    ("query", "option"),
    [
        ("hourly_timeline", "--window-hours"),
        ("source_distribution", "--min-mentions"),
        ("ranked_trends", "--limit"),
    ],
)
def test_query_rejects_unsupported_option(run, capsys, odd_dir, query, option):
    with pytest.raises(SystemExit):
        run("query", query, "--data", odd_dir, option, 6)
    assert f"does not use {option}" in capsys.readouterr().err
