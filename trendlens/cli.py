"""Find trending topics and keywords in social posts."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame

from trendlens.plans.backfill import backfill_keywords, backfill_trends
from trendlens.plans.cycle import run_cycle, start_cycle
from trendlens.plans.dashboard import Dashboard
from trendlens.plans.detection import apply_updates, run_detection
from trendlens.plans.ingest import ingest, start_ingest
from trendlens.plans.requests import REQUEST_TYPES, Request, write_responses
from trendlens.plans.retention import archive_old_posts
from trendlens.plans.transfer import export_latest_posts, export_store, import_tables
from trendlens.queries.catalog import UnusedOption, all_queries, run_query
from trendlens.schemas import GLOSSARY_SCHEMA
from trendlens.session import get_session
from trendlens.settings import Settings, load_settings
from trendlens.sources.inbox import LAYOUTS, stream_inbox
from trendlens.sources.post_table import PostTable
from trendlens.sources.store import Store
from trendlens.sources.tables import read_table, stream_table
from trendlens.streaming import live_tables
from trendlens.streaming.analysis import start_analysis


def _import(args: argparse.Namespace) -> None:
    """Import posts, trends and keyword history from a data folder into a store."""
    import_tables(_open_store(args), args.data, args.name)


def _ingest(args: argparse.Namespace) -> None:
    """Append new inbox files to the post store."""
    store = _open_store(args)
    if args.every:
        lines = stream_inbox(store.spark, args.inbox, args.layout)
        start_ingest(lines, store, args.every).awaitTermination()
    else:
        print(ingest(args.inbox, store, args.layout))


def _detect(args: argparse.Namespace) -> None:
    """Detect and store trends and top keywords for the lookback window."""
    print(run_detection(_open_store(args), args.settings))


def _serve(args: argparse.Namespace) -> None:
    """Publish the six dashboard responses as JSON."""
    dashboard = Dashboard(get_session(), args.output, _glossary(args))
    print(dashboard.refresh(_open_store(args), args.settings.as_of))


def _answer(args: argparse.Namespace) -> None:
    """Run one read request against a store and write the response as JSON."""
    try:
        requests = {args.question: Request(args.question, args.limit, args.hours)}
    except ValueError as error:
        args.refuse(str(error))
    write_responses(
        _open_store(args), requests, args.settings.as_of, args.output, _glossary(args)
    )


def _cycle(args: argparse.Namespace) -> None:
    """Ingest, detect and serve, in that order."""
    cycle_args = (_open_store(args), args.output, args.settings)
    glossary = _glossary(args)
    if args.every:
        lines = stream_inbox(get_session(), args.inbox, args.layout)
        start_cycle(lines, *cycle_args, args.every, glossary).awaitTermination()
    else:
        print(*run_cycle(args.inbox, *cycle_args, args.layout, glossary), sep="\n")


def _upsert(args: argparse.Namespace) -> None:
    """Upsert trend updates from a data folder into the trend store."""
    updates = read_table(get_session(), args.data, "trend_updates")
    apply_updates(_open_store(args), updates, args.settings, args.name)


def _backfill(args: argparse.Namespace) -> None:
    """Backfill trends and keyword history by replaying a data folder's run schedule."""
    store = _open_store(args)
    schedule = read_table(get_session(), args.data, "run_schedule")
    backfill_trends(store, schedule, args.settings, args.name)
    backfill_keywords(store, schedule, args.settings, args.name)


def _export(args: argparse.Namespace) -> None:
    """Export the stored trends and keywords as JSON documents."""
    export_store(_open_store(args), args.output)


def _latest(args: argparse.Namespace) -> None:
    """Export a deduplicated copy of the post store with the latest record for each post."""
    export_latest_posts(_open_store(args), args.output)


def _compact(args: argparse.Namespace) -> None:
    """Compact all stored tables, or only the post partitions for the given dates."""
    posts, *other_tables = _open_store(args).tables
    print(*posts.compact(args.dates), sep="\n")
    for table in [] if args.dates else other_tables:
        table.compact()


def _retain(args: argparse.Namespace) -> None:
    """Archive posts older than the retention period."""
    store = _open_store(args)
    archive = PostTable(get_session(), args.archive)
    archived_count = archive_old_posts(
        store, archive, args.settings.as_of, **_get_provided_args(args, "hours")
    )
    print(f"{archived_count} posts archived")


def _superseded(args: argparse.Namespace) -> None:
    """List a store's superseded folders; only their writer cleans them up automatically."""
    for table in _open_store(args).tables:
        for path in table.superseded():
            print(path)


def _analyze(args: argparse.Namespace) -> None:
    """Stream posts from a data folder into a store, running detection after each micro-batch."""
    posts = stream_table(get_session(), args.data, "posts")
    start_analysis(
        posts, _open_store(args), args.settings, args.every
    ).awaitTermination()


def _follow(args: argparse.Namespace) -> None:
    """Update a live table as files arrive in a data folder."""
    spark = get_session()
    table_cls = _LIVE_TABLES[args.table]
    if table_cls is live_tables.ActiveTrendPosts:
        read_trends = partial(
            read_table, spark, args.trends or args.data, "trending_topics"
        )
        table = table_cls(spark, args.output, args.settings, read_trends=read_trends)
    elif args.trends:
        args.refuse(f"{args.table} does not use --trends")
    else:
        table = table_cls(spark, args.output, args.settings)
    table.follow(
        stream_table(spark, args.data, table_cls.source), args.every
    ).awaitTermination()
    table.read().show(truncate=60)


def _query(args: argparse.Namespace) -> None:
    """Run a built-in query against a data folder or a store."""
    options = _get_provided_args(
        args, "limit", "hours", "as_of", "window_hours", "min_mentions"
    )
    try:
        result = run_query(
            args.query, get_session(), args.data, args.settings, **options
        )
    except UnusedOption as error:
        args.refuse(f"{args.query} does not use --{str(error).replace('_', '-')}")
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(truncate=60)


def _list(_: argparse.Namespace) -> None:
    """List the built-in queries."""
    for name, query in all_queries().items():
        print(f"{name:<28} {inspect.getdoc(query)}")


def _open_store(args: argparse.Namespace) -> Store:
    return Store(get_session(), args.store)


def _glossary(args: argparse.Namespace) -> DataFrame | None:
    return (
        get_session().read.schema(GLOSSARY_SCHEMA).parquet(args.glossary)
        if args.glossary
        else None
    )


def _get_provided_args(args: argparse.Namespace, *names: str) -> dict[str, object]:
    return {
        name: getattr(args, name) for name in names if getattr(args, name) is not None
    }


def _count(text: str) -> int:
    if int(text) < 0:
        raise argparse.ArgumentTypeError("cannot be negative")
    return int(text)


def _parse_post_date(text: str) -> str | None:
    return None if text == "undated" else date.fromisoformat(text).isoformat()


_LIVE_TABLES = {
    "timeline": live_tables.Timeline,
    "distributions": live_tables.Distributions,
    "sliding-trends": live_tables.SlidingTrends,
    "hourly-keywords": live_tables.HourlyKeywords,
    "distinct-posts": live_tables.DistinctPosts,
    "topic-bursts": live_tables.TopicBursts,
    "trend-upserts": live_tables.TrendUpserts,
    "active-trend-posts": live_tables.ActiveTrendPosts,
}

_ARGUMENTS = {
    "query": {
        "choices": all_queries(),
        "metavar": "QUERY",
        "help": "a name that `list` shows",
    },
    "table": {"choices": _LIVE_TABLES, "help": "the table to keep"},
    "question": {"choices": REQUEST_TYPES, "help": "what to ask"},
    "--data --store": {"required": True, "help": "folder of input tables, or a store"},
    "--trends": {
        "help": "store or data folder with the trends (default: the data folder)"
    },
    "--archive": {"required": True, "help": "folder of the archived posts"},
    "--glossary": {
        "help": "Parquet table of terms; adds the display table of the trends"
    },
    "--dates": {
        "nargs": "+",
        "type": _parse_post_date,
        "help": "dates such as 2024-01-30, or 'undated'",
    },
    "--limit": {"type": _count, "help": "how many entries to keep; 0 keeps all"},
    "--hours": {"type": _count, "help": "how many hours to cover (default: 24)"},
    "--store": {"required": True, "help": "folder of the stored tables"},
    "--data": {"required": True, "help": "folder of input tables, each <name>.parquet"},
    "--inbox": {"required": True, "help": "folder of JSON batches"},
    "--layout": {
        "choices": LAYOUTS,
        "default": "posts",
        "help": "what a line of the inbox is",
    },
    "--output": {"required": True, "help": "folder to write to"},
    "--save": {
        "help": "write the whole result to this new Parquet folder instead of showing it"
    },
    "--name": {
        "required": True,
        "help": "name of this job; a rerun under it repeats no write",
    },
    "--every": {
        "help": "keep running, with a batch at this interval, such as '30 seconds'"
    },
    "--config": {"help": "TOML file with settings; the options below win over it"},
    "--as-of": {
        "type": datetime.fromisoformat,
        "help": "the run's time (default: now), in UTC",
    },
    "--window-hours": {
        "type": int,
        "help": f"look-back (default: {Settings.window_hours})",
    },
    "--min-mentions": {
        "type": int,
        "help": f"posts per trend (default: {Settings.min_mentions})",
    },
}

_SETTINGS = ("--config", "--as-of", "--window-hours", "--min-mentions")
_PUBLISHING = ("--output", "--glossary")

_COMMANDS = {
    "import": (_import, ("--store", "--data", "--name")),
    "ingest": (_ingest, ("--store", "--inbox", "--layout", "--every")),
    "detect": (_detect, ("--store", *_SETTINGS)),
    "serve": (_serve, ("--store", *_PUBLISHING, *_SETTINGS)),
    "answer": (
        _answer,
        ("question", "--store", "--limit", "--hours", *_PUBLISHING, *_SETTINGS),
    ),
    "cycle": (
        _cycle,
        ("--store", "--inbox", "--layout", "--every", *_PUBLISHING, *_SETTINGS),
    ),
    "upsert": (_upsert, ("--store", "--data", "--name", *_SETTINGS)),
    "backfill": (_backfill, ("--store", "--data", "--name", *_SETTINGS)),
    "export": (_export, ("--store", "--output")),
    "latest": (_latest, ("--store", "--output")),
    "compact": (_compact, ("--store", "--dates")),
    "retain": (_retain, ("--store", "--archive", "--hours", *_SETTINGS)),
    "superseded": (_superseded, ("--store",)),
    "analyze": (_analyze, ("--store", "--data", "--every", *_SETTINGS)),
    "follow": (
        _follow,
        ("table", "--data", "--trends", "--output", "--every", *_SETTINGS),
    ),
    "query": (
        _query,
        ("query", "--data --store", "--limit", "--hours", "--save", *_SETTINGS),
    ),
    "list": (_list, ()),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    parser = argparse.ArgumentParser(prog="trendlens", description=__doc__)
    parser.add_argument(
        "--verbose", action="store_true", help="log the report of every step"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (handler, arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(handler=handler, refuse=subparser.error)
        for argument in arguments:
            subparser.add_argument(*argument.split(), **_ARGUMENTS[argument])
    args = parser.parse_args(argv)
    if "config" in args:
        try:
            args.settings = load_settings(
                args.config,
                as_of=args.as_of,
                window_hours=args.window_hours,
                min_mentions=args.min_mentions,
            )
        except (OSError, TypeError, ValueError) as error:
            parser.error(f"bad settings: {error}")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("trendlens").setLevel(
        logging.INFO if args.verbose else logging.WARNING
    )
    args.handler(args)
