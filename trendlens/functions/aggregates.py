"""Exact, overflow-safe sums of engagement metrics.

Engagement is untrusted input, so extreme values can overflow a 64-bit running sum even when the
final total fits. The high and low 32-bit halves are therefore summed separately and combined once
at the end, which is much cheaper than summing decimals. A final total that overflows is null.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_SPLIT_BASE = 2**32


def partial_sum(value: Column | str) -> Column:
    """Sum 64-bit integers into a (high, low) struct that can be merged or finalized later."""
    return _pack_high_low(*_sum_high_low(value))


def merge_partial_sums(partial: Column | str) -> Column:
    """Aggregate a column of partial sums into one partial sum."""
    return _pack_high_low(*map(F.try_sum, _unpack_high_low(partial)))


def finalize_sum(partial: Column | str) -> Column:
    """Convert a partial sum to a bigint; return null if it has no values or overflows."""
    return _combine_high_low(*_unpack_high_low(partial))


def finalize_sum_or_zero(partial: Column | str) -> Column:
    """Like `finalize_sum`, but return 0 if there are no values."""
    return _combine_high_low_or_zero(*_unpack_high_low(partial))


def exact_sum(value: Column | str) -> Column:
    """Return the sum of the non-null integers, or null if there are none."""
    return _combine_high_low(*_sum_high_low(value))


def sum_or_zero(value: Column | str) -> Column:
    """Return the sum of the non-null integers, or 0 if there are none."""
    return _combine_high_low_or_zero(*_sum_high_low(value))


def _sum_high_low(value: Column | str) -> list[Column]:
    base = F.lit(_SPLIT_BASE)
    return [F.try_sum(F.call_function(name, value, base)) for name in ("div", "mod")]


def _pack_high_low(high: Column, low: Column) -> Column:
    return F.struct(high.alias("high"), low.alias("low"))


def _unpack_high_low(partial: Column | str) -> list[Column]:
    partial = F.col(partial) if isinstance(partial, str) else partial
    return [partial["high"], partial["low"]]


def _combine_high_low(high: Column, low: Column) -> Column:
    decimal_sum = high.cast("decimal(19,0)") * _SPLIT_BASE + low
    return F.when(high == 0, low).otherwise(decimal_sum.try_cast("bigint"))


def _combine_high_low_or_zero(high: Column, low: Column) -> Column:
    return F.when(F.isnull(high), 0).otherwise(_combine_high_low(high, low))
