"""Shared query helpers: default settings, scratch stores and SQL fragments."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from trendlens.operators.posts import recent_posts
from trendlens.settings import Settings
from trendlens.sources.scratch import new_scratch_path
from trendlens.sources.store import Store
from trendlens.sources.tables import read_table

# Queries default to a fixed `as_of` so their results are reproducible.
SNAPSHOT_SETTINGS = Settings(as_of=datetime(2024, 1, 31, tzinfo=UTC))


def read_lookback_posts(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    """Read the posts in the detection lookback window defined by `settings`."""
    return recent_posts(
        read_table(spark, data_dir, "posts"), settings.as_of, settings.window_hours
    )


def create_scratch_store(spark: SparkSession, data_dir: str | None = None) -> Store:
    """Create a store in scratch space, seeded from `data_dir` if given and empty otherwise."""
    return Store(spark, new_scratch_path(spark, "store"), start_from=data_dir)


AS_OF = "TIMESTAMPTZ '2024-01-31 00:00:00+00'"

IN_LOOKBACK = f"timestamp >= {AS_OF} - INTERVAL 3 HOUR"

IN_RUN_WINDOW = "timestamp >= as_of - to_hours(window_hours) AND timestamp < as_of"

IS_ACTIVE = (
    f"status IN ('viral', 'rising') AND detected_at >= {AS_OF} - INTERVAL 24 HOUR"
)

IS_KEYWORD = """(length(word) > 3
    AND word NOT IN ('with', 'from', 'were', 'been', 'being', 'have', 'this', 'that'))"""

# Posts exploded to one row per keyword occurrence in the title.
POST_KEYWORDS = f"""(
    SELECT * FROM (SELECT *, unnest(string_split(lower(title), ' ')) AS word FROM posts)
    WHERE {IS_KEYWORD})"""

KEYWORD_METRICS = (
    "count(*) AS frequency, sum(engagement.score)::BIGINT AS total_engagement"
)

SCORE = """((4 * try_cast(sum(engagement.score) AS BIGINT)::HUGEINT + 150 * count(*)
    + 15 * try_cast(sum(engagement.num_comments) AS BIGINT)::HUGEINT)::DOUBLE / 1000)"""

STATUS = """CASE WHEN trend_score >= 10 THEN 'viral' WHEN trend_score >= 5 THEN 'rising'
    WHEN trend_score >= 2 THEN 'emerging' ELSE 'normal' END"""

SPAN_HOURS = "((floor(epoch(last_seen)) - floor(epoch(first_seen))) / 3600)"

VELOCITY = f"CASE WHEN {SPAN_HOURS} > 0 THEN mentions / {SPAN_HOURS} ELSE mentions END"

TOPIC_METRICS = """count(*) AS mentions,
    sum(engagement.score)::BIGINT AS total_score, avg(engagement.score) AS avg_score,
    sum(engagement.num_comments)::BIGINT AS total_comments,
    avg(engagement.upvote_ratio) AS avg_upvote_ratio,
    coalesce(string_agg(DISTINCT source, ',' ORDER BY source), '') AS sources,
    coalesce(string_agg(DISTINCT subreddit, ',' ORDER BY subreddit), '') AS subreddits,
    min(timestamp) AS first_seen, max(timestamp) AS last_seen"""

# Metrics for every title in the lookback window, followed by the subset that qualifies as trends.
RECENT_TOPICS = f"""(
    SELECT title, {TOPIC_METRICS}, {SCORE} AS trend_score, {SPAN_HOURS} AS time_diff_hours,
           {VELOCITY} AS velocity, {STATUS} AS status
    FROM posts WHERE {IN_LOOKBACK} GROUP BY title)"""

RECENT_TRENDS = f"(SELECT * FROM {RECENT_TOPICS} WHERE mentions >= 5)"

LATEST_UPDATES = """(
    SELECT * REPLACE (coalesce(topic, title) AS topic) FROM trend_updates u
    QUALIFY row_number() OVER (
        PARTITION BY coalesce(u.topic, u.title) ORDER BY update_id DESC) = 1)"""


def _json_timestamp_sql(field: str) -> str:
    iso_pattern = r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)?"
    field_sql = f"(document ->> '$.{field}')"
    return f"CASE WHEN {field_sql} SIMILAR TO '{iso_pattern}' THEN try_cast({field_sql} AS TIMESTAMPTZ) END"


def _json_metric_sql(field: str, sql_type: str) -> str:
    json_path = f"'$.engagement.{field}'"
    return f"""CASE WHEN json_type(document, {json_path}) IN ('BIGINT', 'UBIGINT', '{sql_type}')
        THEN try_cast(document ->> {json_path} AS {sql_type}) END"""


# DuckDB accepts NaN, Infinity and trailing commas, which are not valid JSON.
_IS_STANDARD_JSON = r"""NOT regexp_matches(
    regexp_replace(payload, '"([^"\\]|\\.)*"', '""', 'g'), '(?i)nan|inf|,\s*[]}]')"""

# All feed lines parsed into typed columns; `document` is null for malformed lines.
FEED_LINES = f"""(
    SELECT *, document ->> '$.source' AS source, document ->> '$.subreddit' AS subreddit,
           document ->> '$.title' AS title, document ->> '$.content' AS content,
           document ->> '$.url' AS url, document ->> '$.author' AS author,
           {_json_timestamp_sql("timestamp")} AS timestamp, {_json_metric_sql("score", "BIGINT")} AS score,
           {_json_metric_sql("upvote_ratio", "DOUBLE")} AS upvote_ratio,
           {_json_metric_sql("num_comments", "BIGINT")} AS num_comments,
           document ->> '$.category' AS category, {_json_timestamp_sql("collected_at")} AS collected_at
    FROM (
        SELECT line_id, batch_id, received_at,
               CASE WHEN json_type(try_cast(payload AS JSON)) = 'OBJECT' AND {_IS_STANDARD_JSON}
                    THEN payload END AS document
        FROM post_feed))"""
