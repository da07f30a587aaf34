"""Skew-resistant time series operations: running totals, as-of joins and interval merging.

A window sends all rows of a key to one task, so hot keys are split into time buckets instead.
Each bucket gets a carry-forward row aggregating all earlier buckets, so that it can be processed
independently.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendlens.algorithms.skew import HotKeys
from trendlens.functions.times import MINUTE, time_bucket

_TIME_BUCKET_COL = "_slice"
_VERSION_COL = "_version"


def running_total(df: DataFrame, key: str, at: str, amount: str) -> DataFrame:
    """Return the cumulative sum of `amount` as `total` for each key and non-null timestamp.

    A timestamp with several input rows may appear several times, each with the same total.
    """
    hot_keys = HotKeys(df, [key])
    deltas_df = df.filter(F.col(at).isNotNull()).withColumn(
        _TIME_BUCKET_COL, _hot_key_time_bucket(hot_keys, at)
    )
    if hot_keys:
        # Time buckets cannot split rows with the same timestamp, so pre-aggregate them for hot keys.
        hot_df = deltas_df.filter(hot_keys.parts() > 1)
        cold_df = deltas_df.filter(hot_keys.parts() == 1)
        agg_df = hot_df.groupBy(key, _TIME_BUCKET_COL, at).agg(
            F.sum(amount).alias(amount)
        )
        deltas_df = _union_by_name(
            cold_df,
            _union_by_name(
                agg_df, _compute_carry_forward_rows(hot_df, key, amount, F.sum)
            ),
        )
    cumulative_window = Window.partitionBy(key, _TIME_BUCKET_COL).orderBy(
        F.asc_nulls_first(at)
    )
    totals_df = deltas_df.select(
        key, at, F.sum(amount).over(cumulative_window).alias("total")
    )
    return totals_df.filter(F.col(at).isNotNull())


def as_of_join(
    df: DataFrame, versions_df: DataFrame, key: str, at: str, valid_from: str
) -> DataFrame:
    """Left join each row to the latest version of its key with `valid_from` <= `at`.

    Ties on `valid_from` go to the greatest version, comparing the other columns from left to right.
    Null keys and timestamps never match. Every row is returned once, with or without a match.
    """
    version_cols = [
        valid_from,
        *(name for name in versions_df.columns if name not in (key, valid_from)),
    ]
    hot_keys = HotKeys(df.select(key).union(versions_df.select(key)), [key])
    probe_df = df.withColumns(
        {_TIME_BUCKET_COL: _hot_key_time_bucket(hot_keys, at), "_is_row": F.lit(True)}
    )
    changes_df = (
        versions_df.dropna(subset=[key, valid_from])
        .groupBy(key, F.col(valid_from).alias(at))
        .agg(F.max(F.struct(*version_cols)).alias(_VERSION_COL))
        .withColumn(_TIME_BUCKET_COL, _hot_key_time_bucket(hot_keys, at))
    )
    partition_cols = [key, _TIME_BUCKET_COL]
    if hot_keys:
        changes_df = _union_by_name(
            changes_df,
            _compute_carry_forward_rows(
                _union_by_name(probe_df, changes_df), key, _VERSION_COL, F.max
            ),
        )
        # Time buckets cannot split rows with the same timestamp, so salt buckets that are still hot.
        hot_buckets = HotKeys(probe_df.filter(hot_keys.parts() > 1), partition_cols)
        probe_df = hot_buckets.scatter(probe_df)
        changes_df = hot_buckets.replicate(changes_df)
        partition_cols = hot_buckets.salted_keys
    cumulative_window = Window.partitionBy(*partition_cols).orderBy(
        F.asc_nulls_first(at)
    )
    return (
        _union_by_name(probe_df, changes_df)
        .withColumn(_VERSION_COL, F.max(_VERSION_COL).over(cumulative_window))
        .filter("_is_row")
        .select(*df.columns, f"{_VERSION_COL}.*")
    )


def merge_spans(spans_df: DataFrame, keys: Sequence[str], gap: int) -> DataFrame:
    """Merge each key's intervals that overlap or are at most `gap` apart.

    The input has integer columns `start`, `end` and `size`; sizes are summed. The output has the
    same columns, so callers pre-merge within time buckets to limit the intervals per key.
    """
    window_spec = Window.partitionBy(*keys).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans_df.withColumn("_opens", F.col("start") > prev_max_end + gap)
        .withColumn("_merged", F.count_if("_opens").over(window_spec))
        .groupBy(*keys, "_merged")
        .agg(
            F.min("start").alias("start"),
            F.max("end").alias("end"),
            F.sum("size").alias("size"),
        )
        .drop("_merged")
    )


def _hot_key_time_bucket(hot_keys: HotKeys, at: str) -> Column:
    """Return the one-minute bucket for hot keys, and null (a single bucket) for other keys."""
    return F.when(hot_keys.parts() > 1, time_bucket(at, MINUTE))


def _compute_carry_forward_rows(
    bucketed_df: DataFrame, key: str, value_col: str, agg_func: Callable[[str], Column]
) -> DataFrame:
    """Return one row per hot-key bucket, with `value_col` aggregated over all earlier buckets.

    These rows have no timestamp.
    """
    preceding_window = (
        Window.partitionBy(key)
        .orderBy(_TIME_BUCKET_COL)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        bucketed_df.filter(F.col(_TIME_BUCKET_COL).isNotNull())
        .groupBy(key, _TIME_BUCKET_COL)
        .agg(agg_func(value_col).alias(value_col))
        .withColumn(value_col, agg_func(value_col).over(preceding_window))
    )


def _union_by_name(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
    return left_df.unionByName(right_df, allowMissingColumns=True)
