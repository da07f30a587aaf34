"""Detection and backfill queries. Each writes to a scratch store and reads the result back."""

from pyspark.sql import DataFrame, SparkSession

from trendlens.operators.keywords import keyword_counts
from trendlens.operators.trend_store import active_trends
from trendlens.plans import backfill, detection
from trendlens.plans.cycle import run_cycle
from trendlens.queries.common import (
    AS_OF,
    FEED_LINES,
    IN_LOOKBACK,
    IS_ACTIVE,
    KEYWORD_METRICS,
    LATEST_UPDATES,
    POST_KEYWORDS,
    RECENT_TRENDS,
    SCORE,
    IN_RUN_WINDOW,
    SNAPSHOT_SETTINGS,
    STATUS,
    read_lookback_posts,
    create_scratch_store,
)
from trendlens.queries.keywords import KEYWORD_RECORDS_SQL
from trendlens.settings import Settings
from trendlens.sources.inbox import write_to_inbox
from trendlens.sources.scratch import new_scratch_path
from trendlens.sources.tables import read_table

# The trend store after upserting the rows of `fresh`, which the enclosing query must define.
_MERGED_STORE = """(
    SELECT * FROM fresh
    UNION ALL BY NAME
    SELECT * FROM trending_topics s ANTI JOIN fresh f ON s.topic IS NOT DISTINCT FROM f.topic)"""


def analysis_run(
    spark: SparkSession, data_dir: str, settings: Settings = SNAPSHOT_SETTINGS
) -> DataFrame:
    """Run detection once to update trends and keywords, and return the stored trends."""
    store = create_scratch_store(spark, data_dir)
    detection.run_detection(store, settings)
    return store.trends.read().select(
        "topic",
        "mentions",
        "total_score",
        "total_comments",
        "first_seen",
        "last_seen",
        "trend_score",
        "velocity",
        "status",
        "detected_at",
        "updated_at",
    )


ANALYSIS_RUN_SQL = f"""
WITH fresh AS (
    SELECT * EXCLUDE (sources, subreddits), title AS topic, {AS_OF} AS detected_at,
           {AS_OF} AS updated_at
    FROM {RECENT_TRENDS})
SELECT topic, mentions, total_score, total_comments, first_seen, last_seen, trend_score, velocity,
       status, detected_at, updated_at
FROM {_MERGED_STORE}
"""


def append_keywords(
    spark: SparkSession, data_dir: str, settings: Settings = SNAPSHOT_SETTINGS
) -> DataFrame:
    """Append the lookback window's top keywords to the keyword history and return the history."""
    store = create_scratch_store(spark, data_dir)
    counts_df = keyword_counts(
        read_lookback_posts(spark, data_dir, settings), settings.keywords
    )
    detection.append_keywords(store, counts_df, settings, detection.run_name(settings))
    return store.keywords.read().drop("entry_id")


APPEND_KEYWORDS_SQL = f"""
SELECT keyword, frequency, total_engagement, timestamp FROM keyword_history
UNION ALL {KEYWORD_RECORDS_SQL}
"""


def upsert_trends(
    spark: SparkSession, data_dir: str, settings: Settings = SNAPSHOT_SETTINGS
) -> DataFrame:
    """Upsert pending updates into the trend store and return the stored trends."""
    store = create_scratch_store(spark, data_dir)
    updates_df = read_table(spark, data_dir, "trend_updates")
    detection.apply_updates(store, updates_df, settings, "backlog")
    return store.trends.read().select(
        "topic",
        "title",
        "mentions",
        "total_score",
        "first_seen",
        "trend_score",
        "velocity",
        "status",
        "detected_at",
        "updated_at",
    )


UPSERT_TRENDS_SQL = f"""
WITH fresh AS (SELECT *, {AS_OF} AS updated_at FROM {LATEST_UPDATES})
SELECT topic, title, mentions, total_score, first_seen, trend_score, velocity, status, detected_at,
       updated_at
FROM {_MERGED_STORE}
"""


def collect_detect_serve(
    spark: SparkSession, data_dir: str, settings: Settings = SNAPSHOT_SETTINGS
) -> DataFrame:
    """Ingest the feed, run detection, publish the dashboard and return the active trends."""
    store = create_scratch_store(spark, data_dir)
    inbox_path = new_scratch_path(spark, "inbox")
    write_to_inbox(read_table(spark, data_dir, "post_feed"), inbox_path)
    run_cycle(
        inbox_path, store, new_scratch_path(spark, "dashboard"), settings, layout="feed"
    )
    active_df = active_trends(store.trends.read(), settings.as_of)
    return active_df.select("topic", "mentions", "trend_score", "status", "detected_at")


COLLECT_DETECT_SERVE_SQL = f"""
WITH stored_posts AS (
    SELECT title, timestamp, engagement FROM posts
    UNION ALL
    SELECT title, timestamp, struct_pack(score, upvote_ratio, num_comments)
    FROM {FEED_LINES} WHERE document IS NOT NULL),
fresh AS (
    SELECT title AS topic, count(*) AS mentions, {SCORE} AS trend_score, {STATUS} AS status,
           {AS_OF} AS detected_at
    FROM stored_posts WHERE {IN_LOOKBACK} GROUP BY title HAVING mentions >= 5)
SELECT topic, mentions, trend_score, status, detected_at FROM {_MERGED_STORE} WHERE {IS_ACTIVE}
"""


def analysis_backfill(
    spark: SparkSession, data_dir: str, settings: Settings = SNAPSHOT_SETTINGS
) -> DataFrame:
    """Rebuild the trend store by replaying the run schedule, and return it."""
    schedule_df = read_table(spark, data_dir, "run_schedule")
    return backfill.backfill_trends(
        create_scratch_store(spark, data_dir), schedule_df, settings
    ).select(
        "topic",
        "run_id",
        "detected_at",
        "mentions",
        "first_seen",
        "last_seen",
        "trend_score",
        "status",
    )


ANALYSIS_BACKFILL_SQL = f"""
SELECT title AS topic, run_id, as_of AS detected_at, count(*) AS mentions,
       min(timestamp) AS first_seen, max(timestamp) AS last_seen, {SCORE} AS trend_score,
       {STATUS} AS status
FROM posts JOIN run_schedule ON {IN_RUN_WINDOW}
GROUP BY title, run_id, as_of, min_mentions HAVING mentions >= min_mentions
QUALIFY row_number() OVER (PARTITION BY title ORDER BY as_of DESC, run_id DESC) = 1
"""


def keyword_backfill(
    spark: SparkSession, data_dir: str, settings: Settings = SNAPSHOT_SETTINGS
) -> DataFrame:
    """Rebuild the keyword history by replaying the run schedule, and return it."""
    schedule_df = read_table(spark, data_dir, "run_schedule")
    history_df = backfill.backfill_keywords(
        create_scratch_store(spark, data_dir), schedule_df, settings
    )
    return history_df.select(
        "run_id", "rank", "keyword", "frequency", "total_engagement", "timestamp"
    )


KEYWORD_BACKFILL_SQL = f"""
SELECT run_id, row_number() OVER (PARTITION BY run_id ORDER BY count(*) DESC, word)::INT AS rank,
       word AS keyword, {KEYWORD_METRICS}, as_of AS timestamp
FROM {POST_KEYWORDS} JOIN run_schedule ON {IN_RUN_WINDOW}
GROUP BY run_id, as_of, word QUALIFY rank <= 50
"""
