"""Test coalescing of small Arrow batches."""

import pyarrow as pa
import pytest

from trendlens.llm.batches import sizes_to_offsets, coalesce_batches


@pytest.mark.parametrize(
    ("sizes", "expected"),
    [([], []), ([0], [0]), ([5, 5, 1], [10, 1]), ([4, 4, 4, 30, 2, 3], [8, 4, 30, 5])],
)
def test_coalesces_batches_in_order_up_to_limit(sizes, expected):
    source_batch = pa.record_batch({"n": pa.array(range(sum(sizes)), pa.int8())})
    batches = [
        source_batch.slice(start, size)
        for start, size in zip(sizes_to_offsets(sizes), sizes)
    ]
    merged = list(coalesce_batches(batches, limit=10))
    assert [len(batch) for batch in merged] == expected
    assert [
        row for batch in merged for row in batch.to_pylist()
    ] == source_batch.to_pylist()
