"""Tests for formatting, translating and sorting dashboard data."""

from datetime import UTC, datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.support import assert_matches_sql, create_df, collect_rows
from trendlens.functions.display import compact_count, format_fixed_point
from trendlens.functions.times import iso_text
from trendlens.operators import serving
from trendlens.operators.translation import translate
from trendlens.queries.dashboard import TRANSLATE_TITLES_SQL, translate_titles
from trendlens.schemas import TRENDS_SCHEMA

NAN, INF = float("nan"), float("inf")

hypothesis_settings = settings(
    max_examples=8, deadline=None, database=None, derandomize=True
)


def apply_column_function(spark, column_fn, values, data_type):
    df = create_df(spark, [{"value": value} for value in values], f"value {data_type}")
    return [result for (result,) in collect_rows(df.select(column_fn(F.col("value"))))]


def test_compact_count_rounds_half_up(spark):
    cases = {
        -5000: "-5000",
        999: "999",
        1000: "1.0K",
        1149: "1.1K",
        1150: "1.2K",
        999_999: "1000.0K",
        1_000_000: "1.0M",
        3_450_000: "3.5M",
    }
    assert apply_column_function(spark, compact_count, cases, "bigint") == list(
        cases.values()
    )


@hypothesis_settings
@given(numbers=st.lists(st.floats(-1e12, 1e12), min_size=100))
@example(numbers=[1.005, 2.675, -0.004, -0.005, 1e-300, 1234567.125, -0.0])
def test_format_fixed_point_rounds_shortest_decimal_repr(spark, numbers):
    expected = [
        f"{Decimal(repr(number)).quantize(Decimal('0.01'), ROUND_HALF_UP):z}"
        for number in numbers
    ]
    assert (
        apply_column_function(
            spark, lambda col: format_fixed_point(col, 2), numbers, "double"
        )
        == expected
    )


def test_format_fixed_point_uses_shortest_repr_for_large_numbers(spark):
    cases = {
        2e23: "200000000000000000000000.00",
        -1e23: "-100000000000000000000000.00",
        2.0**53: "9007199254740992.00",
        2.0**63: "9223372036854776000.00",
        1.2345678901234567e19: "12345678901234567000.00",
    }
    assert apply_column_function(
        spark, lambda col: format_fixed_point(col, 2), cases, "double"
    ) == list(cases.values())


@hypothesis_settings
@given(moments=st.lists(st.datetimes(), min_size=100))
@example(
    moments=[datetime(1969, 12, 31, 23, 59, 59, 500_000), datetime(2024, 3, 10, 2, 30)]
)
def test_iso_text_matches_python_isoformat(spark, moments):
    timestamps = [dt.replace(tzinfo=UTC) for dt in moments]
    assert apply_column_function(spark, iso_text, timestamps, "timestamp") == [
        dt.isoformat() for dt in moments
    ]


def test_small_glossary_translation_matches_sql_on_edge_cases(spark, odd_dir):
    assert_matches_sql(translate_titles(spark, odd_dir), TRANSLATE_TITLES_SQL, odd_dir)


def test_top_stored_trends_ranks_before_replacing_non_finite_scores(spark):
    scores = {"null": None, "nan": NAN, "low": -INF, "five": 5.0, "high": INF}
    trends_df = create_df(
        spark,
        [{"trend_id": k, "trend_score": v} for k, v in scores.items()],
        TRENDS_SCHEMA,
    )

    def collect_top_trends(limit):
        return collect_rows(
            serving.top_stored_trends(trends_df, limit).select(
                "trend_id", "trend_score"
            )
        )

    expected = [("high", 0.0), ("five", 5.0), ("low", 0.0), ("nan", 0.0), ("null", 0.0)]
    assert collect_top_trends(4) == expected[:4]
    assert collect_top_trends(0) == expected
    with pytest.raises(ValueError, match="at least 1"):
        collect_top_trends(-1)
