"""Number and label formatting for the dashboard."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StructField

# French display labels, listed only where they differ from the status name.
STATUS_LABELS = {"rising": "en hausse", "emerging": "émergent"}


def finite_or_zero(number: Column) -> Column:
    """Replace null, NaN and infinite values with 0. (Spark orders NaN above infinity.)"""
    return F.when(F.abs(number) < float("inf"), number).otherwise(0.0)


def finite_column(field: StructField) -> Column:
    """Return the field's column, applying `finite_or_zero` if it is floating point."""
    if not isinstance(field.dataType, DoubleType | FloatType):
        return F.col(field.name)
    return finite_or_zero(F.col(field.name)).cast(field.dataType).alias(field.name)


def format_fixed_point(number: Column, decimals: int) -> Column:
    """Format a finite double to `decimals` places with HALF_UP rounding and no negative zero."""
    small_text = F.regexp_replace(
        F.format_string(f"%.{decimals}f", number), r"^-(?=[0.]+$)", ""
    )
    large_text = F.concat(_format_large_double(number), F.lit(f"{0:.{decimals}f}"[1:]))
    return F.when(F.abs(number) < 2.0**53, small_text).otherwise(large_text)


def _format_large_double(number: Column) -> Column:
    """Format a large double with the fewest digits that round-trip. Java 17 often prints more."""
    candidates = [
        F.format_string(f"%.{places}e", F.abs(number)) for places in (14, 15, 16)
    ]
    lossless = [
        F.when(text.cast("double") == F.abs(number), text) for text in candidates[:-1]
    ]
    parts = F.split(F.coalesce(*lossless, candidates[-1]), "e")
    digits = F.rpad(F.translate(parts[0], ".", ""), parts[1].cast("int") + 1, "0")
    return F.concat(F.when(number < 0, "-").otherwise(""), digits)


def compact_count(count: Column) -> Column:
    """Format an integer as `999`, `1.2K` or `3.4M`. Uses decimals so 1,150 rounds to `1.2K`."""

    def format_scaled(unit: int, suffix: str) -> Column:
        scaled = (count.cast("decimal(19,0)") / unit).cast("decimal(20,1)")
        return F.concat(scaled.cast("string"), F.lit(suffix))

    return (
        F.when(count >= 1_000_000, format_scaled(1_000_000, "M"))
        .when(count >= 1_000, format_scaled(1_000, "K"))
        .otherwise(count.cast("string"))
    )


def status_label(status: Column) -> Column:
    """Return the display label for a status, falling back to the status itself."""
    labels = [F.when(status == name, label) for name, label in STATUS_LABELS.items()]
    return F.coalesce(*labels, status)


def capitalize_first(text: Column) -> Column:
    """Uppercase the first character and leave the rest unchanged."""
    return F.concat(F.upper(F.left(text, F.lit(1))), F.substr(text, F.lit(2)))
