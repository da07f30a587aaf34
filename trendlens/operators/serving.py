"""Dashboard queries over the stored tables."""

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlens.algorithms.ranking import rank_all, top_k
from trendlens.functions.aggregates import sum_or_zero
from trendlens.functions.display import finite_column
from trendlens.functions.times import as_utc, hours_before
from trendlens.operators.trend_store import is_active


def sanitize_metrics(df: DataFrame) -> DataFrame:
    """Replace null, NaN and infinite values with 0 in every top-level floating-point column."""
    return df.select(*map(finite_column, df.schema))


def top_stored_trends(stored_trends: DataFrame, limit: int = 20) -> DataFrame:
    """Return the highest-scoring stored trends, regardless of age, with sanitized metrics.

    A NaN score ranks below every number. A limit of 0 returns all rows.
    """
    score = F.col("trend_score")
    order = (
        score.isNull(),
        F.isnan(score),
        score.desc(),
        F.asc_nulls_last("topic"),
        "trend_id",
    )
    return sanitize_metrics(
        top_k(stored_trends, limit, *order)
        if limit
        else rank_all(stored_trends, *order)
    )


def top_stored_keywords(keyword_history: DataFrame, limit: int = 30) -> DataFrame:
    """Return the highest-frequency keyword history rows. A keyword can appear once per run.

    A limit of 0 returns all rows.
    """
    order = (F.desc("frequency"), "keyword", F.desc("timestamp"), "entry_id")
    return (
        top_k(keyword_history, limit, *order)
        if limit
        else rank_all(keyword_history, *order)
    )


def store_stats(
    posts: DataFrame,
    stored_trends: DataFrame,
    keyword_history: DataFrame,
    alerts: DataFrame,
) -> DataFrame:
    """Return a single row with the table row counts and the number of active alerts."""
    return _combine_single_rows(
        posts.agg(F.count("*").alias("total_raw_data")),
        stored_trends.agg(F.count("*").alias("total_trends")),
        keyword_history.agg(F.count("*").alias("total_keywords")),
        alerts.filter(F.col("status") == "active").agg(
            F.count("*").alias("active_alerts")
        ),
    )


def dashboard_stats(
    posts: DataFrame,
    stored_trends: DataFrame,
    keyword_history: DataFrame,
    as_of: datetime,
    totals: DataFrame | None = None,
) -> DataFrame:
    """Return a single row with counts of table rows, active trends and posts in the last hour.

    If `totals` is given, its `count` column must cover all posts, and `posts` only needs to
    contain the last hour.
    """
    recent = F.count_if(F.col("timestamp") >= hours_before(as_of, 1)).alias(
        "recent_data"
    )
    if totals is None:
        post_stats = [posts.agg(recent, F.count("*").alias("total_documents"))]
    else:
        post_stats = [
            posts.agg(recent),
            totals.agg(sum_or_zero("count").alias("total_documents")),
        ]
    counts = _combine_single_rows(
        *post_stats,
        stored_trends.agg(
            F.count("*").alias("total_trends"),
            F.count_if(is_active(as_of)).alias("active_trends"),
        ),
        keyword_history.agg(F.count("*").alias("keywords_count")),
    )
    return counts.select(
        "total_documents",
        "total_trends",
        "active_trends",
        "recent_data",
        "keywords_count",
        F.lit(as_utc(as_of)).alias("last_update"),
    )


def _combine_single_rows(*dfs: DataFrame) -> DataFrame:
    """Combine single-row DataFrames with disjoint columns into one row."""
    unioned = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)
    return unioned.agg(*[F.max(name).alias(name) for name in unioned.columns])
