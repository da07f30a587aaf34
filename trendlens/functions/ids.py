"""Deterministic, content-based identifiers."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def stable_id(*cols: Column) -> Column:
    """Hash `cols` to a deterministic ID of 24 hex digits, so task retries write the same IDs."""
    text = F.to_json(F.array(*[col.cast("string") for col in cols]))
    return F.left(F.sha2(text, 256), F.lit(24))


def hash_text(text: Column | str) -> Column:
    """Hash text to 16 bytes, to avoid repeating a long string on every per-word row."""
    return F.unhex(F.left(F.sha2(text, 256), F.lit(32)))
