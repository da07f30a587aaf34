"""Top-k selection and global ranking."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendlens.algorithms.skew import lookup_join
from trendlens.sources.scratch import ScratchSpace

# Spark row IDs hold the partition ID, followed by this many bits for the index in that partition.
_ROW_INDEX_BITS = 33


def top_k(df: DataFrame, k: int, *order_by: Column | str) -> DataFrame:
    """Return the top `k` rows with a 1-based `rank` column.

    Each task keeps its local top `k`, and only the global top `k` are ranked.
    """
    _validate_limit(k)
    rank = F.row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(k).select(rank.alias("rank"), "*")


def rank_all(df: DataFrame, *order_by: Column | str) -> DataFrame:
    """Sort all rows and add a 1-based `rank` without shuffling them to a single partition.

    Rows are range-partitioned, sorted and numbered within each partition. Only the partition
    row counts go through a global window, which computes each partition's rank offset.
    """
    numbered_df = ScratchSpace(df.sparkSession, "ranks").save_numbered(
        df.orderBy(*order_by), "_number"
    )
    numbered_df = numbered_df.withColumn(
        "_range", F.shiftright("_number", _ROW_INDEX_BITS)
    )
    offset = F.sum("count").over(Window.orderBy("_range")) - F.col("count")
    offsets_df = (
        numbered_df.groupBy("_range").count().select("_range", offset.alias("_before"))
    )
    rank = F.col("_before") + F.col("_number") % 2**_ROW_INDEX_BITS + 1
    ranked_df = lookup_join(numbered_df, offsets_df, ["_range"]).select(
        rank.alias("rank"), *df.columns
    )
    return ranked_df.orderBy("rank")


def top_k_per_group(
    df: DataFrame, group_cols: Sequence[str], k: int, *order_by: Column | str
) -> DataFrame:
    """Return the top `k` rows per group: group columns, 1-based `rank`, then the other columns.

    Spark applies the rank limit before the shuffle (for `k` up to
    `spark.sql.optimizer.windowGroupLimitThreshold`), so even a huge group shuffles at most `k`
    rows per task.
    """
    _validate_limit(k)
    rank = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    other_cols = [name for name in df.columns if name not in group_cols]
    return df.select(*group_cols, rank.alias("rank"), *other_cols).filter(
        F.col("rank") <= k
    )


def _validate_limit(k: int) -> None:
    if k < 1:
        raise ValueError(f"a top list needs a length of at least 1, not {k}")
