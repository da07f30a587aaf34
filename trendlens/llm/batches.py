"""Helpers for converting between Spark columns, Arrow batches and NumPy arrays."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from trendlens.session import with_spark_conf

# Text is processed in blocks of about this size to keep each task's arrays small.
BLOCK_BYTES = 2 * 2**20


def sanitize_text(column: Column | str) -> Column:
    """Replace nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(column), F.lit(""))


def total_text_bytes(documents: DataFrame) -> int:
    """Return the total size of the `text` column in bytes."""
    return documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0


def with_small_arrow_batches(df: DataFrame) -> DataFrame:
    """Return the DataFrame in a cloned session that limits Arrow batches to `BLOCK_BYTES`.

    The JVM allocates each batch off-heap, outside Spark's memory limits, and the process tends to
    retain the memory used by large batches.
    """
    return with_spark_conf(
        df, {"spark.sql.execution.arrow.maxBytesPerBatch": str(BLOCK_BYTES)}
    )


def to_spark_schema(schema: pa.Schema) -> StructType:
    """Convert an Arrow schema to a Spark schema."""
    return from_arrow_schema(schema)


def build_record_batch(schema: pa.Schema, **columns: Iterable) -> pa.RecordBatch:
    """Build a record batch from the given columns, filling missing schema fields with nulls."""
    n_rows = len(next(iter(columns.values())))
    arrays = [
        (
            pa.array(columns[field.name], field.type)
            if field.name in columns
            else pa.nulls(n_rows, field.type)
        )
        for field in schema
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def build_arrow_table(schema: pa.Schema, **columns: Iterable) -> pa.Table:
    """Like `build_record_batch`, but return an Arrow table."""
    return pa.Table.from_batches([build_record_batch(schema, **columns)])


def rows_to_record_batch(schema: pa.Schema, rows: list[tuple]) -> pa.RecordBatch:
    """Build a record batch from row tuples whose values are in schema order."""
    columns = zip(*rows) if rows else [[]] * len(schema)
    return build_record_batch(schema, **dict(zip(schema.names, columns)))


def block_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split rows into contiguous blocks, each no larger than `limit` plus its last row."""
    starts = find_run_starts(sizes_to_offsets(sizes)[:-1] // limit).tolist()
    return map(slice, starts, [*starts[1:], len(sizes)])


def text_slices(texts: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[slice]:
    """Return `block_slices` based on the byte length of each text."""
    return block_slices(pc.binary_length(texts).to_numpy(), limit)


def split_text_batches(
    batches: Iterable[pa.RecordBatch], limit: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into blocks by the byte size of their `text` column."""
    for batch in batches:
        for row_slice in text_slices(batch["text"], limit):
            yield batch[row_slice]
        release_memory()


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], limit: int
) -> Iterator[pa.RecordBatch]:
    """Merge consecutive batches up to `limit` bytes. Oversized batches pass through unchanged."""
    buffer, buffered_bytes = [], 0

    def flush() -> pa.RecordBatch:
        nonlocal buffer, buffered_bytes
        pending, buffer, buffered_bytes = buffer, [], 0
        return pa.concat_batches(pending) if len(pending) > 1 else pending[0]

    for batch in batches:
        if buffer and buffered_bytes + batch.nbytes > limit:
            yield flush()
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= limit:
            yield flush()
    if buffer:
        yield flush()


def release_memory() -> None:
    """Release freed Arrow and NumPy memory to the OS so long-lived workers do not retain it."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def concat_utf8(texts: pa.Array, prefix: bytes) -> tuple[bytes, np.ndarray]:
    """Prepend `prefix` to each text and return the concatenated UTF-8 bytes and their offsets."""
    binary_type = pa.large_binary()
    prefixed = pc.binary_join_element_wise(
        pa.scalar(prefix, binary_type),
        texts.cast(binary_type),
        pa.scalar(b"", binary_type),
    )
    offsets = sizes_to_offsets(pc.binary_length(prefixed).to_numpy())
    return prefixed.buffers()[2].slice(0, int(offsets[-1])).to_pybytes(), offsets


def sizes_to_offsets(sizes: Iterable[int]) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def sizes_to_segment_ids(sizes: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the sizes of contiguous segments."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and sizes."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start.nonzero()[0]


def find_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal values."""
    starts = find_run_starts(values)
    return starts, np.diff(starts, append=len(values))


def find(sorted_values: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Binary search a sorted array. Return a mask of the keys found and their indices in it."""
    indices = np.searchsorted(sorted_values, keys)
    found = indices < len(sorted_values)
    found[found] = sorted_values[indices[found]] == keys[found]
    return found, indices[found]
