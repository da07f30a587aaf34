"""Helpers for building small test tables and comparing results."""

import itertools
import math
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from trendlens.schemas import POSTS_SCHEMA, TABLE_SCHEMAS
from trendlens.sources.folders import Folder

NOW = datetime(2024, 1, 31, tzinfo=UTC)

_post_counter = itertools.count(1)


def parse_utc(text: str) -> datetime:
    """Parse an ISO timestamp as UTC. Time-only values default to the day before `NOW`."""
    iso_timestamp = text if "-" in text else f"2024-01-30T{text}"
    return datetime.fromisoformat(iso_timestamp).replace(tzinfo=UTC)


def post(
    title: str | None,
    time: str | datetime | None = "22:00",
    score: int | None = 10,
    comments: int | None = 1,
    upvote_ratio: float | None = 0.5,
    **overrides: object,
) -> dict:
    """Build a post record with a unique ID. Extra keyword arguments add or override fields."""
    timestamp = parse_utc(time) if isinstance(time, str) else time
    return {
        "post_id": f"{next(_post_counter):024x}",
        "source": "forum",
        "subreddit": "news",
        "category": "news",
        "title": title,
        "timestamp": timestamp,
        "collected_at": timestamp,
        "engagement": {
            "score": score,
            "upvote_ratio": upvote_ratio,
            "num_comments": comments,
        },
        **overrides,
    }


def create_df(
    spark: SparkSession, rows: list[dict], schema: StructType | str = POSTS_SCHEMA
) -> DataFrame:
    """Create a DataFrame from dictionaries, filling missing fields with null."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(schema)), schema
    )


def append_parquet_file(data_dir: Path, table_name: str, rows: list[dict]) -> None:
    """Append rows to a table in `data_dir` as a single Parquet file."""
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    table = pa.Table.from_pylist(rows, to_arrow_schema(TABLE_SCHEMAS[table_name]))
    # Write to a temporary file and rename it so a running stream never reads a partial file.
    pq.write_table(table, table_dir / "_arriving")
    (table_dir / "_arriving").rename(
        table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
    )


class Stopped(Exception):
    """Raised to simulate a killed job."""

    MESSAGE = "stopped by the test"


@contextmanager
def stop_at_write(*folders: str, finished: bool = False) -> Iterator[None]:
    """Fail a job just before it commits a write to one of `folders`, or just after if `finished`."""
    original_touch = Folder.touch

    def touch_with_failure(folder: Folder, name: str) -> None:
        should_fail = Path(folder.path).name in folders
        if finished or not should_fail:
            original_touch(folder, name)
        if should_fail:
            raise Stopped(Stopped.MESSAGE)

    with mock.patch.object(Folder, "touch", touch_with_failure):
        yield


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples with timezone-aware timestamps."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(zip(*(column.to_pylist() for column in table.columns)))


def run_sql(sql: str, data_dir: str | Path) -> pa.Table:
    """Run SQL in DuckDB against the tables in `data_dir`."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in TABLE_SCHEMAS:
            path = Path(data_dir) / f"{name}.parquet"
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {name} AS FROM read_parquet('{files}')"
                )
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(
    actual: list[tuple], expected: list[tuple], tolerance: float = 1e-9
) -> None:
    """Assert that rows match in any order. Floats use a relative tolerance, and NaN equals NaN."""

    def sort_key(row: tuple) -> tuple:
        non_float_values = [
            repr(_normalize_to_utc(value))
            for value in row
            if not isinstance(value, float)
        ]
        return non_float_values, [
            f"{value:.6g}" for value in row if isinstance(value, float)
        ]

    def values_match(a: object, b: object) -> bool:
        if isinstance(a, float) and isinstance(b, float):
            is_close = math.isclose(a, b, rel_tol=tolerance, abs_tol=1e-12)
            return is_close or (math.isnan(a) and math.isnan(b))
        if isinstance(a, dict) and isinstance(b, dict):
            return a.keys() == b.keys() and all(
                values_match(a[key], b[key]) for key in a
            )
        return a == b

    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        assert len(actual_row) == len(expected_row) and all(
            map(values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str | Path) -> None:
    """Assert that the DataFrame's column names, types and rows match the reference SQL result."""
    actual = result_df.toArrow()
    expected = run_sql(sql, data_dir)
    assert (
        actual.schema.names == expected.schema.names
    ), f"{actual.schema} != {expected.schema}"
    assert (
        actual.schema.types == expected.schema.types
    ), f"{actual.schema} != {expected.schema}"
    assert_same_rows(collect_rows(actual), collect_rows(expected))


def _normalize_to_utc(value: object) -> object:
    return value.astimezone(UTC) if isinstance(value, datetime) else value
