"""Routine store operations: the streaming cycle, read requests, compaction and retention."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendlens.algorithms.skew import lookup_join
from trendlens.functions.aggregates import sum_or_zero
from trendlens.functions.times import DAY, epoch_hour
from trendlens.plans.cycle import start_cycle
from trendlens.plans.dashboard import Dashboard
from trendlens.plans.detection import run_detection
from trendlens.plans.ingest import store_lines
from trendlens.plans.requests import Request, write_responses
from trendlens.plans.retention import archive_old_posts
from trendlens.queries.common import (
    AS_OF,
    FEED_LINES,
    IN_LOOKBACK,
    IS_KEYWORD,
    SCORE,
    SNAPSHOT_SETTINGS,
    create_scratch_store,
)
from trendlens.queries.streams import REPLAY_BATCHES
from trendlens.settings import Settings
from trendlens.sources.post_table import PostTable
from trendlens.sources.scratch import new_scratch_path
from trendlens.sources.tables import read_table, replay_table
from trendlens.streaming.runner import get_max_timestamp

REQUESTS = (
    Request("trending"),
    Request("trending", limit=0),
    Request("keywords"),
    Request("keywords", limit=100),
    Request("timeline"),
    Request("timeline", hours=168),
)

# DDL schema of the label and amount fields for each response type.
_ENTRIES = {
    "trending": "topic string, trend_score double",
    "keywords": "keyword string, frequency bigint",
    "timeline": "hour string, count bigint",
    "sources": "source string, count bigint",
    "categories": "category string, count bigint",
}
_CYCLE_STATE = (
    "panel string, label string, count bigint, trend_score double, as_of timestamp"
)

# The posts after the feed has been ingested.
_ALL_POSTS = f"""(
    SELECT title, source, category, timestamp, engagement FROM posts
    UNION ALL
    SELECT title, source, category, timestamp, struct_pack(score, upvote_ratio, num_comments)
    FROM {FEED_LINES} WHERE document IS NOT NULL)"""


def _read_published_json(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return (
        spark.read.schema(schema).option("timeZone", "UTC").json(path, mode="FAILFAST")
    )


def stream_cycle(
    spark: SparkSession, data_dir: str, settings: Settings = SNAPSHOT_SETTINGS
) -> DataFrame:
    """Ingest, detect and publish for each micro-batch of the feed, and return the final state."""
    store = create_scratch_store(spark, data_dir)
    output_path = new_scratch_path(spark, "dashboard")
    feed_stream = replay_table(spark, data_dir, "post_feed", REPLAY_BATCHES)
    glossary_df = read_table(spark, data_dir, "glossary")
    start_cycle(
        feed_stream, store, output_path, settings, glossary=glossary_df
    ).awaitTermination()
    refresh_path = Dashboard(spark, output_path).current()
    if refresh_path is None:
        return spark.createDataFrame([], _CYCLE_STATE)

    stats_schema = "total_documents bigint, recent_data bigint, last_update timestamp"
    stats_df = _read_published_json(spark, f"{refresh_path}/stats", stats_schema)
    as_of = get_max_timestamp(stats_df, "last_update")
    panels = {"stats": stats_df.drop("last_update").unpivot([], None, "label", "count")}
    for panel in ("timeline", "sources", "categories"):
        panels[panel] = _read_published_json(
            spark, f"{refresh_path}/{panel}", _ENTRIES[panel]
        )
    panel_dfs = [
        df.select(F.lit(panel), "*", F.lit(None)) for panel, df in panels.items()
    ]
    last_batch = max(
        commit
        for commit in store.receipts.log.current()
        if commit.since == commit.number
    )
    detected_df = store.trends.written_as(last_batch.name).selectExpr(
        "'detected' as panel", "topic as label", "mentions as count", "trend_score"
    )
    return reduce(DataFrame.union, panel_dfs, detected_df).withColumn(
        "as_of", F.lit(as_of)
    )


STREAM_CYCLE_SQL = f"""
WITH clock AS (SELECT max(received_at) AS as_of FROM post_feed HAVING count(*) > 0),
stored AS (SELECT *, (FROM clock) - timestamp AS age FROM {_ALL_POSTS}),
state AS (
    SELECT 'detected' AS panel, title AS label, count(*) AS count, {SCORE} AS trend_score
    FROM stored WHERE age <= INTERVAL 3 HOUR GROUP BY title HAVING count(*) >= 5
    UNION ALL
    SELECT 'timeline', strftime(timestamp, '%Y-%m-%d %H:00') AS hour, count(*), NULL
    FROM stored WHERE age <= INTERVAL 24 HOUR GROUP BY hour
    UNION ALL SELECT 'sources', source, count(*), NULL FROM stored GROUP BY source
    UNION ALL SELECT 'categories', category, count(*), NULL FROM stored GROUP BY category
    UNION ALL SELECT 'stats', 'total_documents', count(*), NULL FROM stored
    UNION ALL
    SELECT 'stats', 'recent_data', count(*), NULL FROM stored WHERE age <= INTERVAL 1 HOUR)
SELECT *, (FROM clock) AS as_of FROM state WHERE EXISTS (FROM clock)
"""


def serve_requests(
    spark: SparkSession, data_dir: str, settings: Settings = SNAPSHOT_SETTINGS
) -> DataFrame:
    """Ingest the feed, run detection, serve six read requests as JSON and return the response rows."""
    store = create_scratch_store(spark, data_dir)
    output_path = new_scratch_path(spark, "answers")
    store_lines(read_table(spark, data_dir, "post_feed"), store, "feed")
    run_detection(store, settings)
    requests = {f"request-{index}": request for index, request in enumerate(REQUESTS)}
    write_responses(store, requests, settings.as_of, output_path)

    def read_response(name: str, request: Request) -> DataFrame:
        response_df = _read_published_json(
            spark, f"{output_path}/{name}", f"rank int, {_ENTRIES[request.question]}"
        )
        rank_col, label_col, amount_col = response_df.columns
        if request.question == "timeline":
            rank_col = F.row_number().over(Window.orderBy(label_col))
        columns = (
            F.lit(str(request)),
            rank_col,
            label_col,
            F.col(amount_col).cast("double"),
        )
        return response_df.select(*columns).toDF("request", "rank", "label", "amount")

    return reduce(DataFrame.union, [read_response(*item) for item in requests.items()])


SERVE_REQUESTS_SQL = f"""
WITH fresh AS (
    SELECT title AS topic, {SCORE} AS trend_score
    FROM {_ALL_POSTS} WHERE {IN_LOOKBACK} GROUP BY title HAVING count(*) >= 5),
trending AS (
    SELECT row_number() OVER (
               ORDER BY isnan(trend_score) NULLS LAST, trend_score DESC, topic NULLS LAST) AS rank,
           topic, CASE WHEN isfinite(trend_score) THEN trend_score ELSE 0 END
    FROM (
        FROM fresh
        UNION ALL
        SELECT topic, trend_score
        FROM trending_topics s ANTI JOIN fresh f ON s.topic IS NOT DISTINCT FROM f.topic)),
run_keywords AS (
    SELECT word, count(*) AS frequency
    FROM (
        SELECT unnest(string_split(lower(title), ' ')) AS word
        FROM {_ALL_POSTS} WHERE {IN_LOOKBACK})
    WHERE {IS_KEYWORD} GROUP BY word ORDER BY frequency DESC, word LIMIT 50),
keywords AS (
    SELECT row_number() OVER (ORDER BY frequency DESC, keyword) AS rank, *
    FROM (SELECT keyword, frequency FROM keyword_history UNION ALL FROM run_keywords)),
hours AS (
    SELECT date_trunc('hour', timestamp) AS start, strftime(start, '%Y-%m-%d %H:00') AS hour,
           count(*) AS posts
    FROM {_ALL_POSTS} GROUP BY start)
SELECT request, rank::INT AS rank, label, amount::DOUBLE AS amount
FROM (
    SELECT 'trending', * FROM trending WHERE rank <= 20
    UNION ALL SELECT 'trending?limit=0', * FROM trending
    UNION ALL SELECT 'keywords', * FROM keywords WHERE rank <= 30
    UNION ALL SELECT 'keywords?limit=100', * FROM keywords WHERE rank <= 100
    UNION ALL
    SELECT 'timeline', row_number() OVER (ORDER BY start), hour, posts
    FROM hours WHERE start >= {AS_OF} - INTERVAL 24 HOUR
    UNION ALL
    SELECT 'timeline?hours=168', row_number() OVER (ORDER BY start), hour, posts
    FROM hours WHERE start >= {AS_OF} - INTERVAL 168 HOUR
) entries(request, rank, label, amount)
"""


def store_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append posts in hourly batches, compact, replay the batches and return the stored posts."""
    posts_df = read_table(spark, data_dir, "posts")
    post_table = create_scratch_store(spark).posts
    batch_key = F.concat_ws("_", F.lit("collected"), epoch_hour("collected_at"))
    post_table.append_batches(posts_df, batch_key)
    post_table.compact()
    post_table.append_batches(posts_df, batch_key)
    return lookup_join(
        post_table.read(), post_table.date_sizes(), ["post_date"]
    ).select(
        "post_id",
        "post_date",
        *("source", "subreddit", "title", "content", "url", "author", "timestamp"),
        "engagement.*",
        "category",
        "collected_at",
        F.col("files").alias("date_files"),
    )


STORE_COMPACTION_SQL = """
SELECT post_id, timestamp::DATE AS post_date, source, subreddit, title, content, url, author,
       timestamp, engagement.*, category, collected_at,
       ceil(count(*) OVER (PARTITION BY timestamp::DATE) / 1000000)::BIGINT AS date_files
FROM posts
"""


def post_retention(
    spark: SparkSession, data_dir: str, settings: Settings = SNAPSHOT_SETTINGS
) -> DataFrame:
    """Archive old posts on two consecutive days and return live and archived totals."""
    store = create_scratch_store(spark, data_dir)
    archive = PostTable(spark, new_scratch_path(spark, "archive"))
    for as_of in (settings.as_of - DAY, settings.as_of):
        archive_old_posts(store, archive, as_of)
    is_live = F.col("is_live")
    score = F.col("engagement.score")
    return (
        store.posts.read()
        .withColumn("is_live", F.lit(True))
        .union(archive.read().withColumn("is_live", F.lit(False)))
        .groupBy("source", "category")
        .agg(
            F.count_if(is_live).alias("live_posts"),
            F.count_if(~is_live).alias("archived_posts"),
            sum_or_zero(F.when(is_live, score)).alias("live_engagement"),
            sum_or_zero(F.when(~is_live, score)).alias("archived_engagement"),
        )
    )


POST_RETENTION_SQL = f"""
SELECT source, category, count(*) FILTER (NOT is_old) AS live_posts,
       count(*) FILTER (is_old) AS archived_posts,
       coalesce(sum(engagement.score) FILTER (NOT is_old), 0)::BIGINT AS live_engagement,
       coalesce(sum(engagement.score) FILTER (is_old), 0)::BIGINT AS archived_engagement
FROM (SELECT *, coalesce(timestamp < {AS_OF} - INTERVAL 24 HOUR, false) AS is_old FROM posts)
GROUP BY source, category
"""
