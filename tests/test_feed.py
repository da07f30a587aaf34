"""Tests for feed parsing. All payloads, including the malformed ones, are synthetic."""

import json
import random

import pytest

from tests.support import assert_same_rows, parse_utc, create_df, collect_rows
from trendlens.operators import feed
from trendlens.plans.ingest import ingest
from trendlens.schemas import POST_FEED_SCHEMA
from trendlens.sources.inbox import write_to_inbox, read_inbox
from trendlens.sources.store import Store
from trendlens.sources.tables import read_table


def create_feed_df(spark, payloads):
    rows = [
        {"line_id": line_id, "payload": payload}
        for line_id, payload in enumerate(payloads)
    ]
    return create_df(spark, rows, POST_FEED_SCHEMA)


def parse_feed_column(spark, payloads, column):
    posts_df = feed.parse_posts(create_feed_df(spark, payloads)).orderBy("line_id")
    return [value for (value,) in collect_rows(posts_df.select(column))]


def is_object(payload: str) -> bool:
    def reject_constant(constant: str) -> None:
        raise ValueError(constant)

    try:
        return isinstance(json.loads(payload, parse_constant=reject_constant), dict)
    except ValueError:
        return False


def test_payload_validation_matches_strict_json_parser(spark):
    rng = random.Random(7)
    valid_json = '{"title": "a \\"b\\" \\u00e9", "engagement": {"score": -1.5e3}, "x": [true, null]}'
    tokens = [*"{}[]\",:\\' \n\t0e-/", "", "NaN", "},{", '"_checksum":1,']
    payloads = [valid_json[:end] for end in range(len(valid_json) + 1)]
    payloads += [valid_json + token for token in tokens] + [
        token + valid_json for token in tokens
    ]
    payloads += [
        '{"a": 1, "a": {"b": 1, "b": 2}}',
        '{"_checksum": [1]}',
        "{},{}",
        "{}]",
        "[{}]",
    ]
    for _ in range(3000):
        offset = rng.randrange(len(valid_json))
        payloads.append(
            valid_json[:offset]
            + rng.choice(tokens)
            + valid_json[offset + rng.randint(0, 2) :]
        )

    feed_df = create_feed_df(spark, payloads)
    valid_ids = {row.line_id for row in feed.parse_posts(feed_df).collect()}
    malformed_ids = {row.line_id for row in feed.malformed_lines(feed_df).collect()}
    assert {payloads[line_id] for line_id in valid_ids} == set(
        filter(is_object, payloads)
    )
    assert malformed_ids == set(range(len(payloads))) - valid_ids


@pytest.mark.parametrize(
    ("template", "column", "cases"),
    [
        (
            '{"engagement": {"score": %s, "num_comments": 3}, "title": "kept"}',
            "engagement.score",
            {
                "17": 17,
                "-9223372036854775808": -(2**63),
                "9223372036854775808": None,
                "12.0": None,
                "1e2": None,
                '"17"': None,
                '""': None,
                "true": None,
                '{"score": 1}': None,
                "[1]": None,
            },
        ),
        (
            '{"engagement": {"upvote_ratio": %s, "num_comments": 3}, "title": "kept"}',
            "engagement.upvote_ratio",
            {"1": 1.0, "2.5e-1": 0.25, '"0.5"': None, '"NaN"': None, "null": None},
        ),
        (
            '{"timestamp": %s, "engagement": {"num_comments": 3}, "title": "kept"}',
            "timestamp",
            {
                '"2024-01-30T10:00:00"': parse_utc("10:00"),
                '"2024-01-30T10:00:00.123456789Z"': parse_utc("10:00:00.123456"),
                '"2024-01-30T10:00:00-03:30"': parse_utc("13:30"),
                '"2024-01-30T10:00:00+0100"': parse_utc("09:00"),
                '"2024-03-10T02:30:00"': parse_utc("2024-03-10T02:30"),
                '"2024-01-30T25:00:00"': None,
                '"2024-01-30T10:00:00+99:00"': None,
                '"2024-01-30T10:00:00\\n"': None,
                '"2024-01-30"': None,
                '"now"': None,
                "1706608800": None,
            },
        ),
        (
            '{"author": %s, "engagement": {"num_comments": 3}, "title": "kept"}',
            "author",
            {
                '" \\u00e9\\n"': " é\n",
                "7": "7",
                "false": "false",
                '{"a":[1]}': '{"a":[1]}',
                "1.50": "1.50",
                "1e3": "1e3",
                "-0": "-0",
                "1e400": "1e400",
                "-1E+400": "-1E+400",
                '"1.50 a day"': "1.50 a day",
                "12345678901234567890.123456789": "12345678901234567890.123456789",
                '[1.50,"n2.50 \\"s",{"n":-1E+400},true]': '[1.50,"n2.50 \\"s",{"n":-1E+400},true]',
            },
        ),
    ],
    ids=["integer", "number", "time", "text"],
)
def test_invalid_field_parses_as_null_without_affecting_others(
    spark, template, column, cases
):
    payloads = [template % value for value in cases]
    assert parse_feed_column(spark, payloads, column) == list(cases.values())
    assert set(parse_feed_column(spark, payloads, "title")) == {"kept"}
    assert set(parse_feed_column(spark, payloads, "engagement.num_comments")) == {3}


def test_schema_drift_reports_quoted_values_as_strings(spark):
    payloads = [
        '{"a": "17", "b": 17, "c": "{}", "d": "true", "e": "say \\"x\\" \\\\", "s": null}',
        '{"a": "x", "a": "y", "engagement": {"k": [], "k": {}}}',
        '{"engagement": "{\\"score\\": 1}"}',
        json.dumps({"a": '\\"' * 50_000}),
        "{}",
        None,
    ]
    drift_df = feed.schema_drift(create_feed_df(spark, payloads)).select(
        "field", "kind", "lines"
    )
    assert_same_rows(
        collect_rows(drift_df),
        [
            ("a", "string", 3),
            ("b", "number", 1),
            ("c", "string", 1),
            ("d", "string", 1),
            ("e", "string", 1),
            ("s", "null", 1),
            ("engagement", "object", 1),
            ("engagement", "string", 1),
            ("engagement.k", "array", 1),
            ("engagement.k", "object", 1),
            ("$", "unreadable", 1),
        ],
    )


def test_feed_inbox_round_trip_preserves_rows(spark, tmp_path, odd_dir):
    feed_df = read_table(spark, odd_dir, "post_feed")
    write_to_inbox(feed_df, str(tmp_path))
    assert_same_rows(
        collect_rows(read_inbox(spark, str(tmp_path), "feed")), collect_rows(feed_df)
    )


def test_reads_plain_json_lines_without_store(spark, tmp_path):
    (tmp_path / "batch.json").write_text('{"title": "Solar"}\r\n{"title":')
    (tmp_path / "_unfinished.json").write_text('{"title": "Not yet"}')
    posts_df = feed.parse_posts(read_inbox(spark, str(tmp_path)))
    assert collect_rows(posts_df.select("title")) == [("Solar",)]
    with pytest.raises(ValueError, match="layout"):
        read_inbox(spark, str(tmp_path), "xml")


def test_ingest_quarantines_malformed_record_and_loads_valid_record(spark, tmp_path):
    record = json.dumps({"line_id": 1, "batch_id": 2, "payload": '{"title": "Solar"}'})
    (tmp_path / "inbox").mkdir()
    (tmp_path / "inbox" / "batch.json").write_text(f"{record[:40]}\n{record}\n")
    store = Store(spark, str(tmp_path / "store"))
    assert ingest(str(tmp_path / "inbox"), store, "feed") == (1, 1)
    assert collect_rows(store.posts.read().select("title", "batch_id")) == [
        ("Solar", 2)
    ]
    assert collect_rows(store.quarantine.read().select("payload")) == [(record[:40],)]
