"""Explicit table schemas. Nothing is inferred, so a malformed batch cannot change a column type."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _fields(**types: DataType) -> list[StructField]:
    return [StructField(name, data_type) for name, data_type in types.items()]


ENGAGEMENT_SCHEMA = StructType(
    _fields(score=LongType(), upvote_ratio=DoubleType(), num_comments=LongType())
)

# A raw post as delivered by a collector.
POST_DOCUMENT_SCHEMA = StructType(
    _fields(
        source=StringType(),
        subreddit=StringType(),
        title=StringType(),
        content=StringType(),
        url=StringType(),
        author=StringType(),
        timestamp=TimestampType(),
        engagement=ENGAGEMENT_SCHEMA,
        category=StringType(),
        collected_at=TimestampType(),
    )
)

POSTS_SCHEMA = StructType(_fields(post_id=StringType()) + POST_DOCUMENT_SCHEMA.fields)

# batch_id is null for posts that were not ingested through the inbox.
STORED_POSTS_SCHEMA = StructType(
    POSTS_SCHEMA.fields + _fields(batch_id=LongType(), post_date=DateType())
)

# score is a partial sum split into high and low parts, as produced by `functions.aggregates`.
POST_TOTALS_SCHEMA = StructType(
    _fields(
        source=StringType(),
        category=StringType(),
        count=LongType(),
        score=StructType(_fields(high=LongType(), low=LongType())),
    )
)

KEYED_POSTS_SCHEMA = StructType(POSTS_SCHEMA.fields + _fields(post_key=StringType()))

POST_FEED_SCHEMA = StructType(
    _fields(
        line_id=LongType(),
        batch_id=LongType(),
        received_at=TimestampType(),
        payload=StringType(),
    )
)

RECEIPTS_SCHEMA = StructType(
    _fields(
        batch_id=LongType(),
        inserted=LongType(),
        quarantined=LongType(),
        total_score=LongType(),
    )
)

# The record that a detection run produces for each trend.
TREND_RECORD_SCHEMA = StructType(
    _fields(
        topic=StringType(),
        title=StringType(),
        mentions=LongType(),
        total_score=LongType(),
        avg_score=DoubleType(),
        total_comments=LongType(),
        avg_upvote_ratio=DoubleType(),
        sources=ArrayType(StringType()),
        subreddits=ArrayType(StringType()),
        first_seen=TimestampType(),
        last_seen=TimestampType(),
        trend_score=DoubleType(),
        time_diff_hours=DoubleType(),
        velocity=DoubleType(),
        status=StringType(),
        detected_at=TimestampType(),
    )
)

TRENDS_SCHEMA = StructType(
    _fields(trend_id=StringType())
    + TREND_RECORD_SCHEMA.fields
    + _fields(updated_at=TimestampType())
)

TREND_UPDATES_SCHEMA = StructType(
    _fields(update_id=LongType()) + TREND_RECORD_SCHEMA.fields
)

KEYWORD_HISTORY_SCHEMA = StructType(
    _fields(
        entry_id=StringType(),
        keyword=StringType(),
        frequency=LongType(),
        total_engagement=LongType(),
        timestamp=TimestampType(),
    )
)

ALERTS_SCHEMA = StructType(_fields(alert_id=StringType(), status=StringType()))

GLOSSARY_SCHEMA = StructType(_fields(term=StringType(), translation=StringType()))

RUN_SCHEDULE_SCHEMA = StructType(
    _fields(
        run_id=LongType(),
        as_of=TimestampType(),
        window_hours=IntegerType(),
        min_mentions=IntegerType(),
    )
)

# Input table schemas, keyed by table name in the data directory.
TABLE_SCHEMAS = {
    "posts": POSTS_SCHEMA,
    "post_feed": POST_FEED_SCHEMA,
    "trending_topics": TRENDS_SCHEMA,
    "trend_updates": TREND_UPDATES_SCHEMA,
    "keyword_history": KEYWORD_HISTORY_SCHEMA,
    "alerts": ALERTS_SCHEMA,
    "glossary": GLOSSARY_SCHEMA,
    "run_schedule": RUN_SCHEDULE_SCHEMA,
}
