"""Data skew mitigation: hot-key detection, salting and broadcast joins.

The skew-aware joins run a Spark job to measure their input before building a plan, so pass
DataFrames that are cheap to read twice: scans, or results materialized in scratch space.
"""

from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A key with more rows than this is hot, and is split into salt buckets of at most this size.
ROWS_PER_PART = 25_000
# Caps both the number of salted keys and the salt buckets per key. Any group left unsplit by
# these caps therefore holds at most 1 / MAX_PARTS of all rows.
MAX_PARTS = 8192
BROADCAST_BYTES = 32 * 2**20

_SALT = "_salt"


class HotKeys:
    """Detect keys with too many rows for one task and split them by salting.

    Keys are counted by their 64-bit hash, so the counting pass shuffles little data and collects
    at most `MAX_PARTS` hashes. It is skipped if `known_rows`, the input row count, is too small
    for any key to be hot. If no key is hot, the instance is falsy and salting is a no-op.
    """

    def __init__(
        self, df: DataFrame, keys: Sequence[str], known_rows: int | None = None
    ) -> None:
        self._hash = F.xxhash64(*keys)
        may_have_hot_keys = known_rows is None or known_rows > ROWS_PER_PART
        self._hashes_by_parts = self._count(df) if may_have_hot_keys else {}
        self.salted_keys = [*keys, _SALT] if self else list(keys)

    def __bool__(self) -> bool:
        return bool(self._hashes_by_parts)

    def parts(self) -> Column:
        """Return the number of salt buckets for each row's key, which is 1 unless the key is hot."""
        hash_groups = self._hashes_by_parts.items()
        return F.coalesce(
            *[F.when(self._hash.isin(hashes), n) for n, hashes in hash_groups], F.lit(1)
        )

    def scatter(self, df: DataFrame) -> DataFrame:
        """Assign each row to one of its key's salt buckets.

        The salt is a hash of the whole row rather than a random number, so a task retried after
        executor loss sends every row to the same partition. Rows should include a unique ID.
        """
        if not self:
            return df
        return df.withColumn(
            _SALT, F.pmod(F.xxhash64(*df.columns), self.parts()).cast("int")
        )

    def replicate(self, df: DataFrame) -> DataFrame:
        """Replicate each row across all of its key's salt buckets."""
        if not self:
            return df
        return df.withColumn(_SALT, F.explode(F.sequence(F.lit(0), self.parts() - 1)))

    def join(self, df: DataFrame, table: DataFrame, how: str = "inner") -> DataFrame:
        """Perform a `salted_join` using the hot keys already detected."""
        joined_df = null_safe_join(
            self.scatter(df), self.replicate(table), self.salted_keys, how
        )
        return joined_df.drop(_SALT)

    def _count(self, df: DataFrame) -> dict[int, list[int]]:
        """Return the hot-key hashes grouped by salt bucket count, which is a power of two."""
        log2_buckets = F.ceil(F.log2(F.col("count") / ROWS_PER_PART))
        return dict(
            df.groupBy(self._hash.alias("hash"))
            .count()
            .filter(F.col("count") > ROWS_PER_PART)
            .orderBy(F.desc("count"))
            .limit(MAX_PARTS)
            .groupBy(
                F.least(F.pow(F.lit(2), log2_buckets), F.lit(MAX_PARTS)).cast("int")
            )
            .agg(F.collect_list("hash"))
            .collect()
        )


def salted_join(
    df: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `df` to a table of any size with few rows per key, salting the hot keys of `df`.

    Null join keys match each other. `how` is `inner`, `left`, `left_semi` or `left_anti`.
    """
    return HotKeys(df, keys).join(df, table, how)


def lookup_join(
    df: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Use a broadcast join if `table` is small enough, otherwise fall back to `salted_join`."""
    if fits_broadcast(table, BROADCAST_BYTES):
        return null_safe_join(df, F.broadcast(table), keys, how)
    return salted_join(df, table, keys, how)


def deduplicate_within_batches(df: DataFrame, key: str) -> DataFrame:
    """Keep one row per key within each Arrow batch, without a shuffle or any state.

    Streaming deduplication does no partial aggregation before its shuffle, so all duplicates of a
    hot key would go to one task. After this step, that task gets one row per key per batch.
    """

    def keep_first_per_key(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(pc.index_in(batch[key].unique(), batch[key]))

    return df.mapInArrow(keep_first_per_key, df.schema)


def fits_broadcast(table: DataFrame, max_bytes: int) -> bool:
    """Return whether the JSON-serialized size of `table` is at most `max_bytes`."""
    return (table.agg(F.sum(json_bytes())).first()[0] or 0) <= max_bytes


def json_bytes() -> Column:
    """Return each row's JSON-serialized size in bytes."""
    return F.octet_length(F.to_json(F.struct("*")))


def null_safe_join(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner or left join on same-named key columns using null-safe equality."""
    right_keys = {key: f"_right_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(right_key)) for key, right_key in right_keys.items()
    ]
    return left_df.join(right_df.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )
