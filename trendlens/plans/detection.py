"""Detection step: score topics in the lookback window, upsert trends and append top keywords."""

import hashlib
import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from trendlens.functions.aggregates import partial_sum, sum_or_zero
from trendlens.functions.times import hours_before
from trendlens.operators.keyword_history import is_from_run, keyword_records
from trendlens.operators.keywords import top_keywords, topic_keyword_counts
from trendlens.operators.serving import top_stored_keywords
from trendlens.operators.trend_store import (
    build_upsert_rows,
    latest_updates,
    trend_records,
)
from trendlens.operators.trends import (
    leaderboard,
    score_topics,
    filter_significant_topics,
    topic_metrics,
)
from trendlens.session import run_concurrently
from trendlens.settings import Settings
from trendlens.sources.scratch import ScratchSpace
from trendlens.sources.store import Store

logger = logging.getLogger(__name__)

REPORT_TREND_LIMIT = 10
REPORT_KEYWORD_LIMIT = 20


class DetectionReport(NamedTuple):
    """Summary of a detection run: post count, top trends and top keywords."""

    posts: int
    trends: list[Row]
    keywords: list[Row]

    def __str__(self) -> str:
        trend_lines = [
            f"{trend.rank:>4}. {trend.title!r}: {trend.status}, score {trend.trend_score}, "
            f"{trend.mentions} mentions, {trend.velocity:.1f} per hour"
            for trend in self.trends
        ]
        keyword_lines = [
            f"{row.rank:>4}. {row.keyword!r}: {row.frequency}" for row in self.keywords
        ]
        return "\n".join(
            [
                f"{self.posts} posts",
                "Top trends",
                *trend_lines,
                "Top keywords",
                *keyword_lines,
            ]
        )


def run_name(settings: Settings) -> str:
    """Return a deterministic run name. The same `as_of` and settings identify the same run."""
    digest = hashlib.sha256(repr(settings).encode()).hexdigest()[:12]
    return f"run-{settings.as_of:%Y%m%dT%H%M%S}-{digest}"


def run_detection(
    store: Store, settings: Settings, write_name: str | None = None
) -> DetectionReport:
    """Run detection over the stored posts. An empty lookback window leaves the store unchanged.

    The posts are scanned once: trends, keywords and the report all derive from per-title totals.
    Rerunning with the same `write_name` (or the same settings, if omitted) skips completed writes.
    If posts were added since an unnamed run, rerunning it replaces its earlier output.
    """
    run_id = write_name or run_name(settings)
    write_name = write_name or f"{run_id}-{store.posts.version()}"
    posts = store.posts.since(hours_before(settings.as_of, settings.window_hours))
    score = partial_sum("engagement.score").alias("score")
    report = DetectionReport(0, [], [])
    with ScratchSpace(store.spark, "detection") as scratch:
        topics = scratch.save(topic_metrics(posts, also=[score]))
        if post_count := topics.agg(sum_or_zero("mentions")).first()[0]:
            top_trends, keywords = run_concurrently(
                store.spark,
                lambda: _store_trends(
                    store, topics.drop("score"), settings, write_name
                ),
                lambda: _store_keywords(store, topics, settings, run_id, write_name),
            )
            report = DetectionReport(post_count, top_trends, keywords)
    logger.info("detection %s: %s", write_name, report)
    return report


def upsert_trends(
    store: Store, records: DataFrame, settings: Settings, write_name: str
) -> None:
    """Upsert one record per topic into the trend store. Only those topics are written."""
    store.trends.append(
        build_upsert_rows(store.trends.all_versions(), records, settings.as_of),
        write_name,
    )


def apply_updates(
    store: Store, updates: DataFrame, settings: Settings, write_name: str
) -> None:
    """Upsert the latest update for each topic from a backlog into the trend store."""
    with ScratchSpace(store.spark, "updates") as scratch:
        upsert_trends(
            store, scratch.save(latest_updates(updates)), settings, write_name
        )


def append_keywords(
    store: Store, counts: DataFrame, settings: Settings, write_name: str
) -> None:
    """Append a run's most frequent keywords to the keyword history."""
    keywords = top_keywords(counts, settings.keywords_per_run)
    store.keywords.append(
        keyword_records(keywords, settings.as_of, write_name), write_name
    )


def _store_trends(
    store: Store, topics: DataFrame, settings: Settings, write_name: str
) -> list[Row]:
    trends = score_topics(
        filter_significant_topics(topics, settings.min_mentions), settings.scoring
    )
    top_trends = leaderboard(trends, REPORT_TREND_LIMIT).collect()
    if top_trends:
        upsert_trends(
            store, trend_records(trends, settings.as_of), settings, write_name
        )
    return top_trends


def _store_keywords(
    store: Store, topics: DataFrame, settings: Settings, run_id: str, write_name: str
) -> list[Row]:
    counts = topic_keyword_counts(topics, settings.keywords)
    records = keyword_records(
        top_keywords(counts, settings.keywords_per_run), settings.as_of, run_id
    )

    def replace_run_records(history: DataFrame) -> DataFrame:
        return history.filter(~is_from_run(run_id)).union(
            records.select(history.columns)
        )

    if previous_write := write_name != run_id and store.keywords.log.find(
        run_id, as_prefix=True
    ):
        store.keywords.revise(previous_write, replace_run_records, write_name)
    else:
        store.keywords.append(records, write_name)
    stored_records = (
        store.keywords.read()
        if previous_write
        else store.keywords.written_as(write_name)
    )
    run_records = stored_records.filter(
        (F.col("timestamp") == settings.as_of) & is_from_run(run_id)
    )
    return top_stored_keywords(run_records, REPORT_KEYWORD_LIMIT).collect()
