"""Tests that sketch estimates stay within error bounds, even on high-cardinality data."""

import bisect

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.support import NOW, collect_rows, run_sql
from trendlens.queries import estimates
from trendlens.queries.keywords import KEYWORD_COUNTS_SQL


@pytest.fixture(scope="module")
def crowded_dir(spark, tmp_path_factory):
    """Write posts whose word, author and score cardinalities far exceed sketch capacity."""
    data_dir = tmp_path_factory.mktemp("crowded")
    row_id = F.col("id")
    word_id = F.floor(F.exp(F.pmod(F.hash(row_id), F.lit(9000)) / 1000))
    unique_title = F.concat(F.lit("word"), word_id, F.lit(" rare"), row_id)
    posts_df = spark.range(200_000).select(
        row_id.cast("string").alias("post_id"),
        F.when(row_id % 3 == 0, "forum").alias("source"),
        F.when(row_id % 3 == 0, "hot").otherwise(unique_title).alias("title"),
        (row_id % 50_021).cast("string").alias("author"),
        row_id.cast("string").alias("url"),
        F.timestamp_seconds(int(NOW.timestamp()) - row_id).alias("timestamp"),
        F.lit(NOW).alias("collected_at"),
        F.struct(F.hash(row_id).cast("bigint").alias("score")).alias("engagement"),
    )
    pq.write_table(
        posts_df.toArrow(), data_dir / "posts.parquet", row_group_size=10_000
    )
    return str(data_dir)


@pytest.fixture(params=["sample", "odd", "crowded"])
def data_dir(request):
    return request.getfixturevalue(f"{request.param}_dir")


def assert_counts_close(actual, expected):
    """Compare (key, exact count, *estimates) rows, allowing estimates to differ by 5% or by 1."""
    assert sorted(row[:2] for row in actual) == sorted(row[:2] for row in expected)
    for estimated, exact in zip(sorted(actual), sorted(expected)):
        assert estimated[2:] == pytest.approx(exact[2:], rel=0.05, abs=1)


def test_topic_reach(spark, data_dir):
    exact_sql = """SELECT title, count(*), count(DISTINCT author), count(DISTINCT url) FROM posts
        WHERE title IS NOT NULL GROUP BY title HAVING count(*) >= 5"""
    approx_df = estimates.approx_topic_reach(spark, data_dir)
    assert_counts_close(
        collect_rows(approx_df), collect_rows(run_sql(exact_sql, data_dir))
    )


def test_rolling_topics(spark, data_dir):
    exact_sql = """SELECT hour, count(*), count(DISTINCT title), count(DISTINCT author)
        FROM (SELECT DISTINCT date_trunc('hour', timestamp) AS hour FROM posts)
        JOIN posts ON timestamp >= hour - INTERVAL 23 HOUR AND timestamp < hour + INTERVAL 1 HOUR
        GROUP BY hour"""
    approx_df = estimates.approx_rolling_topics(spark, data_dir)
    assert_counts_close(
        collect_rows(approx_df), collect_rows(run_sql(exact_sql, data_dir))
    )


def test_frequent_keywords(spark, data_dir):
    exact_counts = {
        word: count
        for word, count, _ in collect_rows(run_sql(KEYWORD_COUNTS_SQL, data_dir))
    }
    total = sum(exact_counts.values())
    approx_rows = collect_rows(estimates.approx_frequent_keywords(spark, data_dir))
    words = [word for word, _, _ in approx_rows]
    assert len(words) == len(set(words)) > 0
    assert set(words) >= {
        word for word, count in exact_counts.items() if count > total / 1000
    }
    for word, frequency, reported_total in approx_rows:
        assert reported_total == total
        assert exact_counts[word] >= total / 2000 >= abs(frequency - exact_counts[word])


def test_engagement_quantiles(spark, data_dir):
    sorted_values_sql = """SELECT source, metric, list(value ORDER BY value) FROM (
        UNPIVOT (SELECT source, engagement.*,
                        (floor(epoch(collected_at)) - floor(epoch(timestamp)))::BIGINT
                            AS delay_seconds
                 FROM posts)
        ON COLUMNS('score|num_comments|delay_seconds') INTO NAME metric VALUE value)
        GROUP BY source, metric"""
    values_by_group = {
        row[:2]: row[2] for row in collect_rows(run_sql(sorted_values_sql, data_dir))
    }
    approx_rows = collect_rows(estimates.approx_engagement_quantiles(spark, data_dir))
    assert len(approx_rows) == len(values_by_group)
    for source, metric, count, *quantiles in approx_rows:
        values = values_by_group[source, metric]
        assert count == len(values) and quantiles == sorted(quantiles)
        for probability, quantile in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = bisect.bisect_left(values, quantile) + 1
            max_rank = bisect.bisect(values, quantile)
            tolerance = 0.002 * count + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= probability * count <= max_rank + tolerance
            )
