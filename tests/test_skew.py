"""Tests that skew helpers return complete results and distribute hot keys across tasks."""

import itertools
import random
from collections import Counter
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from tests.support import NOW, assert_same_rows, create_df, collect_rows
from trendlens.algorithms import skew
from trendlens.algorithms.sequences import merge_spans


def generate_skewed_events(count: int, seed: int) -> list[dict]:
    """Generate events skewed toward one hot key and one timestamp within that key."""
    rng = random.Random(seed)
    timestamps = [
        None,
        *[NOW] * 30,
        *(NOW + timedelta(seconds=20 * n) for n in range(-30, 30)),
    ]
    return [
        {
            "id": event_id,
            "key": rng.choice(["hot", "hot", None, "warm", f"cold{event_id // 4}"]),
            "at": rng.choice(timestamps),
        }
        for event_id in range(count)
    ]


EVENTS_SCHEMA = "id bigint, key string, at timestamp"


def test_salting_splits_hot_key_into_bounded_buckets(spark):
    df = spark.range(600_000).withColumn(
        "key", F.when(F.col("id") % 3 > 0, F.col("id"))
    )
    hot_keys = skew.HotKeys(df, ["key"])
    max_bucket_size = (
        hot_keys.scatter(df)
        .groupBy(*hot_keys.salted_keys)
        .count()
        .agg(F.max("count"))
        .first()[0]
    )
    assert max_bucket_size < 1.1 * skew.ROWS_PER_PART


def test_skips_salting_without_hot_keys(spark):
    df = spark.range(1000)
    hot_keys = skew.HotKeys(df, ["id"])
    assert not hot_keys and hot_keys.salted_keys == ["id"]
    assert hot_keys.scatter(df) is df and hot_keys.replicate(df) is df


def test_deduplicates_within_batches_without_losing_keys(spark):
    df = spark.range(9000, numPartitions=2).withColumn(
        "key", F.expr("if(id % 3 = 0, null, id)")
    )
    key_counts = Counter(
        row.key for row in skew.deduplicate_within_batches(df, "key").collect()
    )
    assert key_counts == {None: 2} | {key: 1 for key in range(9000) if key % 3}


def test_merges_nested_spans_and_spans_within_max_gap(spark):
    spans = [(0, 100), (10, 20), (10, 20), (105, 110), (116, 120)]
    rows = [{"key": "a", "start": start, "end": end, "size": 1} for start, end in spans]
    merged_df = merge_spans(
        create_df(spark, rows, "key string, start int, end int, size int"), ["key"], 5
    )
    assert_same_rows(collect_rows(merged_df), [("a", 0, 110, 4), ("a", 116, 120, 1)])
