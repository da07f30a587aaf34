"""Dashboard queries over the stored tables."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlens.operators import serving, translation, trend_store
from trendlens.plans.dashboard import Dashboard
from trendlens.plans.transfer import export_store
from trendlens.queries.common import (
    AS_OF,
    IS_ACTIVE,
    SNAPSHOT_SETTINGS,
    create_scratch_store,
)
from trendlens.queries.volume import HOURLY_TIMELINE_SQL
from trendlens.schemas import KEYWORD_HISTORY_SCHEMA, TRENDS_SCHEMA
from trendlens.settings import Settings
from trendlens.sources.json_files import read_documents
from trendlens.sources.scratch import new_scratch_path
from trendlens.sources.tables import read_table

_STORED_TABLES = ("posts", "trending_topics", "keyword_history")
_STATS = (
    "total_documents",
    "total_trends",
    "active_trends",
    "recent_data",
    "keywords_count",
)
# Maps each chart to its (label, amount) field names.
_CHARTS = {
    "trending": ("topic", "trend_score"),
    "keywords": ("keyword", "frequency"),
    "timeline": ("hour", "count"),
    "sources": ("source", "count"),
    "categories": ("category", "count"),
}


def _finite_or_zero_sql(column: str) -> str:
    return f"CASE WHEN isfinite({column}) THEN {column} ELSE 0 END"


def dashboard_stats(
    spark: SparkSession, data_dir: str, settings: Settings = SNAPSHOT_SETTINGS
) -> DataFrame:
    """Return summary counts of table rows, active trends and posts in the last hour."""
    tables = [read_table(spark, data_dir, name) for name in _STORED_TABLES]
    return serving.dashboard_stats(*tables, settings.as_of)


DASHBOARD_STATS_SQL = f"""
SELECT (SELECT count(*) FROM posts) AS total_documents,
       (SELECT count(*) FROM trending_topics) AS total_trends,
       (SELECT count(*) FROM trending_topics WHERE {IS_ACTIVE}) AS active_trends,
       (SELECT count(*) FROM posts WHERE timestamp >= {AS_OF} - INTERVAL 1 HOUR) AS recent_data,
       (SELECT count(*) FROM keyword_history) AS keywords_count,
       {AS_OF} AS last_update
"""


def store_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count of each stored table and the number of active alerts."""
    tables = [read_table(spark, data_dir, name) for name in (*_STORED_TABLES, "alerts")]
    return serving.store_stats(*tables)


STORE_STATS_SQL = """
SELECT (SELECT count(*) FROM posts) AS total_raw_data,
       (SELECT count(*) FROM trending_topics) AS total_trends,
       (SELECT count(*) FROM keyword_history) AS total_keywords,
       (SELECT count(*) FROM alerts WHERE status = 'active') AS active_alerts
"""


def top_stored_trends(spark: SparkSession, data_dir: str, limit: int = 20) -> DataFrame:
    """Return the top `limit` stored trends by score, regardless of age."""
    return serving.top_stored_trends(
        read_table(spark, data_dir, "trending_topics"), limit
    ).select(
        "rank",
        "trend_id",
        "topic",
        "mentions",
        "total_score",
        "trend_score",
        "velocity",
        "status",
        "detected_at",
    )


TOP_STORED_TRENDS_SQL = f"""
WITH ranked AS (
    SELECT *, row_number() OVER (
        ORDER BY isnan(trend_score) NULLS LAST, trend_score DESC, topic NULLS LAST, trend_id
    )::INT AS rank
    FROM trending_topics)
SELECT rank, trend_id, topic, mentions, total_score, {_finite_or_zero_sql("trend_score")} AS trend_score,
       {_finite_or_zero_sql("velocity")} AS velocity, status, detected_at
FROM ranked WHERE rank <= 20
"""


def top_stored_keywords(
    spark: SparkSession, data_dir: str, limit: int = 30
) -> DataFrame:
    """Return the top `limit` keyword history records by frequency."""
    return serving.top_stored_keywords(
        read_table(spark, data_dir, "keyword_history"), limit
    )


TOP_STORED_KEYWORDS_SQL = """
SELECT row_number() OVER (ORDER BY frequency DESC, keyword, timestamp DESC, entry_id)::INT AS rank,
       entry_id, keyword, frequency, total_engagement, timestamp
FROM keyword_history QUALIFY rank <= 30
"""


def active_trends(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = SNAPSHOT_SETTINGS,
    hours: int = trend_store.ACTIVE_HOURS,
) -> DataFrame:
    """Return stored viral or rising trends detected in the last `hours` hours."""
    trends_df = read_table(spark, data_dir, "trending_topics")
    active_df = trend_store.active_trends(trends_df, settings.as_of, hours)
    return active_df.select(
        "trend_id", "topic", "status", "mentions", "trend_score", "detected_at"
    )


ACTIVE_TRENDS_SQL = f"""
SELECT trend_id, topic, status, mentions, trend_score, detected_at
FROM trending_topics WHERE {IS_ACTIVE}
"""


def sanitize_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored trend metrics, replacing non-finite values (invalid in JSON) with 0."""
    return serving.sanitize_metrics(
        read_table(spark, data_dir, "trending_topics")
    ).select(
        "trend_id",
        "topic",
        "mentions",
        "total_score",
        "avg_score",
        "avg_upvote_ratio",
        "trend_score",
        "time_diff_hours",
        "velocity",
        "status",
    )


SANITIZE_METRICS_SQL = f"""
SELECT trend_id, topic, mentions, total_score, {_finite_or_zero_sql("avg_score")} AS avg_score,
       {_finite_or_zero_sql("avg_upvote_ratio")} AS avg_upvote_ratio, {_finite_or_zero_sql("trend_score")} AS trend_score,
       {_finite_or_zero_sql("time_diff_hours")} AS time_diff_hours, {_finite_or_zero_sql("velocity")} AS velocity, status
FROM trending_topics
"""


def dashboard_refresh(
    spark: SparkSession, data_dir: str, settings: Settings = SNAPSHOT_SETTINGS
) -> DataFrame:
    """Publish the six dashboard panels as JSON and return all published records."""
    dashboard = Dashboard(spark, new_scratch_path(spark, "dashboard"))
    refresh_path = dashboard.refresh(
        create_scratch_store(spark, data_dir), settings.as_of
    )

    def read_panel(panel: str, schema: str) -> DataFrame:
        panel_df = spark.read.schema(schema).json(
            f"{refresh_path}/{panel}", mode="FAILFAST"
        )
        return panel_df.select(F.lit(panel).alias("panel"), "*")

    stats_df = read_panel("stats", ", ".join(f"{name} double" for name in _STATS))
    chart_dfs = [
        read_panel(panel, f"{label_col} string, {amount_col} double")
        for panel, (label_col, amount_col) in _CHARTS.items()
    ]
    return reduce(
        DataFrame.union, chart_dfs, stats_df.unpivot("panel", None, "label", "amount")
    )


DASHBOARD_REFRESH_SQL = f"""
SELECT 'stats' AS panel, label, amount::DOUBLE AS amount
FROM (UNPIVOT ({DASHBOARD_STATS_SQL}) ON {", ".join(_STATS)} INTO NAME label VALUE amount)
UNION ALL SELECT 'trending', topic, trend_score FROM ({TOP_STORED_TRENDS_SQL}) WHERE rank <= 10
UNION ALL SELECT 'keywords', keyword, frequency FROM ({TOP_STORED_KEYWORDS_SQL})
UNION ALL SELECT 'timeline', hour, count FROM ({HOURLY_TIMELINE_SQL})
UNION ALL SELECT 'sources', source, count(*) FROM posts GROUP BY source
UNION ALL SELECT 'categories', category, count(*) FROM posts GROUP BY category
"""


def export_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export trends and keyword history as JSON and read the exported documents back."""
    output_path = new_scratch_path(spark, "export")
    export_store(create_scratch_store(spark, data_dir), output_path)
    trends_df = read_documents(spark, f"{output_path}/trends", TRENDS_SCHEMA).select(
        F.lit("trends"), "trend_id", "topic", "mentions", "trend_score", "detected_at"
    )
    keywords_df = read_documents(
        spark, f"{output_path}/keywords", KEYWORD_HISTORY_SCHEMA
    ).select(
        F.lit("keywords"), "entry_id", "keyword", "frequency", F.lit(None), "timestamp"
    )
    documents_df = trends_df.union(keywords_df)
    return documents_df.toDF(
        "collection", "doc_id", "label", "amount", "trend_score", "time_text"
    )


EXPORT_JSON_SQL = f"""
SELECT * EXCLUDE (moment),
       replace(strftime(moment, '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '') AS time_text
FROM (
    SELECT 'trends' AS collection, trend_id AS doc_id, topic AS label, mentions AS amount,
           {_finite_or_zero_sql("trend_score")} AS trend_score, detected_at AS moment
    FROM trending_topics
    UNION ALL
    SELECT 'keywords', entry_id, keyword, frequency, NULL, timestamp FROM keyword_history)
"""


def translate_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Translate each post title word by word using the glossary."""
    titles_df = read_table(spark, data_dir, "posts").selectExpr(
        "post_id", "title as translated"
    )
    return translation.translate(
        titles_df, "translated", read_table(spark, data_dir, "glossary")
    )


def _translations_sql(texts: str) -> str:
    """Build SQL that maps each non-empty `text` from the `texts` query to its `translated` form."""
    return f"""(
    WITH pieces AS (
        SELECT text, unnest(runs) AS term, generate_subscripts(runs, 1) AS position
        FROM (SELECT DISTINCT text, regexp_extract_all(lower(text), '(?s)[a-z0-9_]+|.') AS runs
              FROM ({texts})))
    SELECT text, string_agg(coalesce(translation, term), '' ORDER BY position) AS joined,
           upper(left(joined, 1)) || substr(joined, 2) AS translated
    FROM pieces LEFT JOIN glossary USING (term) GROUP BY text)"""


TRANSLATE_TITLES_SQL = f"""
SELECT post_id, coalesce(t.translated, title) AS translated
FROM posts LEFT JOIN {_translations_sql("SELECT title AS text FROM posts")} t ON text = title
"""


def trend_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored trends with a translated headline, status label and formatted metrics."""
    trends_df = read_table(spark, data_dir, "trending_topics")
    return translation.trend_report(trends_df, read_table(spark, data_dir, "glossary"))


TREND_REPORT_SQL = f"""
WITH figures AS (
    SELECT trend_id, status, coalesce(nullif(title, ''), topic) AS text,
           coalesce(mentions, 0) AS mentions, coalesce(total_score, 0)::HUGEINT AS total,
           {_finite_or_zero_sql("trend_score")} AS score, {_finite_or_zero_sql("velocity")} AS speed
    FROM trending_topics)
SELECT trend_id, coalesce(translated, text) AS headline,
       CASE status WHEN 'rising' THEN 'en hausse' WHEN 'emerging' THEN 'émergent'
            ELSE status END AS status_label,
       CASE WHEN score = 0 THEN 'N/A'
            ELSE score::VARCHAR::DECIMAL(38, 2)::VARCHAR END AS score_text,
       mentions,
       CASE WHEN total >= 1000000 THEN ((total + 50000) // 100000)::BIGINT * 0.1 || 'M'
            WHEN total >= 1000 THEN ((total + 50) // 100)::BIGINT * 0.1 || 'K'
            ELSE total::VARCHAR END AS interactions,
       CASE WHEN speed <> 0 THEN speed::VARCHAR::DECIMAL(38, 1) || '/h' END AS velocity_text
FROM figures LEFT JOIN {_translations_sql("SELECT text FROM figures")} USING (text)
"""


def glossary_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most frequent title words missing from the glossary."""
    posts_df = read_table(spark, data_dir, "posts")
    return translation.glossary_gaps(posts_df, read_table(spark, data_dir, "glossary"))


GLOSSARY_GAPS_SQL = """
WITH words AS (SELECT unnest(regexp_extract_all(lower(title), '[a-z0-9_]+')) AS word FROM posts)
SELECT row_number() OVER (ORDER BY count(*) DESC, word)::INT AS rank, word, count(*) AS frequency,
       count(*) / (SELECT count(*) FROM words) AS share
FROM words WHERE word NOT IN (SELECT term FROM glossary) GROUP BY word QUALIFY rank <= 100
"""
