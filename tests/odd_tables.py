"""Small synthetic tables of edge-case rows for tests.

The data covers nulls in all nullable fields, ties, boundary values, pre-epoch and future
timestamps, and unusual text. Most columns are skewed, with one hot value in a third of the rows.
"""

import json
import random
from datetime import timedelta
from pathlib import Path

from tests.support import NOW, append_parquet_file, parse_utc
from trendlens.schemas import TABLE_SCHEMAS

NAN, INF = float("nan"), float("inf")
HOT_TITLE = "Solar grid record with storage"
WORDS = "solar grid record storage rain, chip deal rivals this that a new élan 東京タワー 🌱🌱🌱".split()
EDGE_CASE_TITLES = [
    None,
    "",
    "   ",
    "?!",
    "solar GRID record, with storage!",
    "Rain rain rain  rain",
    'tab\there "quoted" \\ line\nend',
    "no break café café",
    "🌱🌱🌱🌱 ～～～～",
    "a_b 42 $1 NEW",
    " ".join(f"long{number}" for number in range(70)),
]
MICROSECOND = timedelta(microseconds=1)
EDGE_CASE_TIMESTAMPS = [
    None,
    parse_utc("1970-01-01T00:00"),
    parse_utc("1969-12-31T23:59:59.5"),
    parse_utc("2024-03-10T02:30"),
    NOW + timedelta(hours=30),
    *(
        NOW - timedelta(hours=hours) - step * MICROSECOND
        for hours in (0, 0.5, 1, 3, 6, 24, 27, 168)
        for step in (0, 1)
    ),
]
# Payloads that are intentionally malformed, or are valid JSON but not an object.
MALFORMED_PAYLOADS = [
    None,
    "",
    "null",
    "[]",
    "429",
    "timed out",
    '{"title": "cut',
    '{"a": 1} x',
    "{}{}",
]


def write_edge_case_tables(data_dir: Path, seed: int = 1, num_files: int = 2) -> None:
    """Write each edge-case table as `num_files` Parquet files."""
    for table_name, rows in generate_edge_case_rows(seed).items():
        for file_index in range(num_files):
            append_parquet_file(data_dir, table_name, rows[file_index::num_files])


def write_empty_tables(data_dir: Path) -> None:
    """Write an empty Parquet file for each table."""
    for table_name in TABLE_SCHEMAS:
        append_parquet_file(data_dir, table_name, [])


def generate_edge_case_rows(seed: int = 1) -> dict[str, list[dict]]:
    """Generate edge-case rows for each table, keyed by table name."""
    generator = _RowGenerator(seed)
    feed = [generator.feed_line(number) for number in range(150)]
    updates = [{"update_id": number, **generator.trend()} for number in range(150)]
    generator.random.shuffle(updates)
    return {
        "posts": [
            {"post_id": f"p{number}", **generator.post()} for number in range(900)
        ],
        "post_feed": feed + feed[:9],
        "trending_topics": [
            {
                "trend_id": f"t{number}",
                "updated_at": parse_utc("12:00"),
                **generator.trend(),
            }
            for number in range(120)
        ],
        "trend_updates": updates + updates[:25],
        "keyword_history": [generator.history_entry(number) for number in range(200)],
        "alerts": [
            {"alert_id": f"a{number}", "status": status}
            for number, status in enumerate(
                ["active", "active", "Active", "active ", None]
            )
        ],
        "glossary": [
            {"term": term, "translation": translation}
            for term, translation in {
                "solar": "grid",
                "grid": "réseau $1 \\",
                "a": "à",
                "new": "",
                "caf": "BAR",
                "Rain": "never",
                "rain": "été",
                "chip deal": "never",
            }.items()
        ],
        "run_schedule": [
            {
                "run_id": run_id,
                "as_of": as_of,
                "window_hours": hours,
                "min_mentions": min_mentions,
            }
            for run_id, as_of, hours, min_mentions in [
                (7, NOW, 3, 5),
                (2, NOW, 24, 10),
                (3, parse_utc("21:00"), 6, 3),
                (9, parse_utc("22:17:05.25"), 1, 1),
                (4, parse_utc("1970-01-01T00:30"), 1, 2),
                (5, parse_utc("2023-05-01T00:00"), 3, 5),
                (6, NOW, 0, 0),
            ]
        ],
    }


class _RowGenerator:
    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)
        self._titles = EDGE_CASE_TITLES + [
            " ".join(self.random.choices(WORDS, k=self.random.randint(1, 9)))
            for _ in range(40)
        ]

    def post(self) -> dict:
        engagement = {
            "score": self._pick(10, None, -7, 0, 425, 3000),
            "upvote_ratio": self._pick(
                0.5, None, 0.0, 1.0, -0.1, 80.0, *[0.75] * 20, NAN
            ),
            "num_comments": self._pick(1, None, -1, 0, 40),
        }
        title = self._title()
        return {
            "source": self._pick("forum", None, "", "Forum", "forum ", "wire"),
            "subreddit": self._pick("news", None, "", *"abcdefghi"),
            "title": title,
            "content": self._pick(None, "", self._title()),
            "url": self._pick(
                "hot", None, "", "p1", *[f"u{self.random.randrange(300)}"] * 9
            ),
            "author": self._pick("bot", None, "", f"user{self.random.randrange(40)}"),
            "timestamp": self._time(),
            "engagement": (
                None if title == "?!" or self.random.random() < 0.05 else engagement
            ),
            "category": self._pick("energy", None, "", "Energy", "weather"),
            "collected_at": self._pick(
                NOW, None, parse_utc("21:00"), parse_utc("23:10")
            ),
        }

    def feed_line(self, number: int) -> dict:
        document = self.post()
        document["timestamp"] = self._pick(
            "2024-01-30T22:00:00",
            "2024-01-30T23:59:59.999999Z",
            "2024-01-31T01:30:00.5+05:30",
            "2024-01-30T17:00:00-08:00",
            "2024-02-30T00:00:00",
            "2024-01-30",
            "2024-01-30 22:00:00",
            1706652000,
            None,
        )
        document["collected_at"] = self._pick("2024-01-30T23:00:00", "soon", None)
        overrides = self._pick(
            {},
            {
                "engagement": {
                    "score": "17",
                    "upvote_ratio": 1,
                    "num_comments": 12.5,
                    "x": [1],
                }
            },
            {
                "engagement": {
                    "score": 2**63,
                    "upvote_ratio": "NaN",
                    "num_comments": 2**63 - 1,
                }
            },
            {"engagement": '{"score": 1}', "Title": True},
            {"engagement": [], "author": 7, "url": {"a": [1, None]}, "": None},
        )
        payload = json.dumps(document | overrides, indent=self._pick(None, None, 1))
        return {
            "line_id": number,
            "batch_id": self._pick(1, number // 10),
            "received_at": NOW - number * timedelta(seconds=1, microseconds=1),
            "payload": (
                MALFORMED_PAYLOADS[number]
                if number < len(MALFORMED_PAYLOADS)
                else payload
            ),
        }

    def trend(self) -> dict:
        def sample_metric() -> float | None:
            return self._pick(
                12.5, None, NAN, INF, -INF, 0.0, -0.001, 1.005, 1.15, -2.25, 1e15
            )

        topic = self._title()
        return {
            "topic": self._pick(topic, topic, topic, None),
            "title": self._pick(topic, None, "", self._title()),
            "mentions": self._pick(5, None, 80),
            "total_score": self._pick(
                999, None, -5000, 1000, 1150, 999_999, 10**6, 2**63 - 1
            ),
            "total_comments": self._pick(3, None),
            "sources": self._pick(["wire", "forum"], [], None),
            "subreddits": self._pick(["news"], [None], None),
            "status": self._pick(
                "viral", "rising", "rising", "emerging", "normal", "Viral", None
            ),
            **{
                name: sample_metric()
                for name in ("avg_score", "avg_upvote_ratio", "time_diff_hours")
            },
            **{name: sample_metric() for name in ("trend_score", "velocity")},
            **{
                name: self._time()
                for name in ("first_seen", "last_seen", "detected_at")
            },
        }

    def history_entry(self, number: int) -> dict:
        return {
            "entry_id": f"e{number}",
            "keyword": self._pick("solar", "", "unused", "Solar", *WORDS),
            "frequency": self.random.randint(1, 6),
            "total_engagement": self._pick(5, None, -3),
            "timestamp": NOW
            - timedelta(minutes=25) * self._pick(0, *range(1, 12), 500),
        }

    def _pick(self, hot_value: object, *other_values: object) -> object:
        return (
            hot_value
            if self.random.random() < 1 / 3
            else self.random.choice(other_values)
        )

    def _title(self) -> str | None:
        return self._pick(HOT_TITLE, *self._titles)

    def _time(self) -> object:
        recent = NOW - timedelta(seconds=self.random.expovariate(1 / 20_000))
        return self._pick(
            recent, recent, parse_utc("22:00"), self.random.choice(EDGE_CASE_TIMESTAMPS)
        )
