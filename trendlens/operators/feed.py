"""Parse and audit the post feed, where each line's `payload` should be one post as a JSON object."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from trendlens.functions.aggregates import sum_or_zero
from trendlens.functions.documents import (
    is_json_object,
    extract_fields_as_text,
    extract_object_entries,
    parse_iso_time,
    parse_strict_json,
    tag_strings,
)
from trendlens.schemas import POST_DOCUMENT_SCHEMA

# Timestamps are read as strings and parsed separately: the JSON reader would also accept numbers,
# and would interpret a timestamp without a time zone in the session time zone.
_TIME_FIELDS = ("timestamp", "collected_at")
_PAYLOAD_SCHEMA = StructType(
    [
        StructField(field.name, StringType()) if field.name in _TIME_FIELDS else field
        for field in POST_DOCUMENT_SCHEMA
    ]
)
_TEXT_FIELDS = [
    field.name for field in POST_DOCUMENT_SCHEMA if field.dataType == StringType()
]
# Only payloads that may contain a number in a string field need the slower extraction path.
_NON_STRING_VALUE_PATTERN = (
    rf'"(?:{"|".join(_TEXT_FIELDS)}|\w*+\\u00[\w\\]*+)"\s*:\s*[-\d\[{{]'
)
# First bytes of a number, array or object read as a string. Overflow is read as `"Infinity"`.
_VALUE_START_BYTES = list(b'-0123456789[{"')


def parse_posts(lines: DataFrame) -> DataFrame:
    """Parse well-formed lines, replacing `payload` with typed post columns.

    Missing or malformed fields become null; the post itself is kept.
    """
    payload = F.col("payload")
    # A regex search costs more than parsing the payload, so check each field's prefix first.
    prefix_checks = [
        F.ascii(f"post.{name}").isin(_VALUE_START_BYTES) for name in _TEXT_FIELDS
    ]
    may_contain_number = reduce(or_, prefix_checks) & payload.rlike(
        _NON_STRING_VALUE_PATTERN
    )
    raw_text_cols = {
        name: F.coalesce(F.get("texts", i), name) for i, name in enumerate(_TEXT_FIELDS)
    }
    return (
        lines.filter(is_json_object(payload))
        .withColumn("post", parse_strict_json(payload, _PAYLOAD_SCHEMA))
        .withColumn(
            "texts",
            F.when(may_contain_number, extract_fields_as_text(payload, _TEXT_FIELDS)),
        )
        .select("*", "post.*")
        .withColumns(
            raw_text_cols | {name: parse_iso_time(F.col(name)) for name in _TIME_FIELDS}
        )
        .drop("payload", "post", "texts")
    )


def malformed_lines(lines: DataFrame) -> DataFrame:
    """Return the lines that `parse_posts` rejects, with their raw payload."""
    return lines.filter(~is_json_object(F.col("payload")))


def batch_receipts(inserted: DataFrame, quarantined: DataFrame) -> DataFrame:
    """Count inserted posts and quarantined lines, and sum the post scores, per `batch_id`."""
    outcomes = inserted.select(
        "batch_id", F.lit(True).alias("readable"), "engagement.score"
    )
    outcomes = outcomes.unionByName(
        quarantined.select("batch_id", F.lit(False).alias("readable")),
        allowMissingColumns=True,
    )
    return outcomes.groupBy("batch_id").agg(
        F.count_if("readable").alias("inserted"),
        F.count_if(~F.col("readable")).alias("quarantined"),
        sum_or_zero("score").alias("total_score"),
    )


def schema_drift(lines: DataFrame) -> DataFrame:
    """Report the line count and first and last received times per payload field and JSON type.

    The keys of `engagement` are listed as `engagement.<key>`. Malformed lines are counted under
    the field `$`.
    """
    payload = F.col("payload")
    members = F.when(
        is_json_object(payload), extract_object_entries(tag_strings(payload))
    )
    malformed_marker = F.array(_field_struct(F.lit("$"), F.lit("unreadable")))
    fields = F.array_distinct(F.flatten(F.transform(members, _extract_fields)))
    return (
        lines.select("received_at", F.inline(F.coalesce(fields, malformed_marker)))
        .groupBy("field", "kind")
        .agg(
            F.count("*").alias("lines"),
            F.min("received_at").alias("first_received"),
            F.max("received_at").alias("last_received"),
        )
    )


def _extract_fields(member: Column) -> Column:
    top_level = F.array(_field_struct(member["key"], member["kind"]))
    nested = F.transform(
        extract_object_entries(member["value"]),
        lambda metric: _field_struct(
            F.concat(F.lit("engagement."), metric["key"]), metric["kind"]
        ),
    )
    is_engagement = (member["key"] == "engagement") & (member["kind"] == "object")
    return F.when(is_engagement, F.concat(top_level, nested)).otherwise(top_level)


def _field_struct(name: Column, json_type: Column) -> Column:
    return F.struct(name.alias("field"), json_type.alias("kind"))
