"""Transform dirty, long-tailed numeric columns into finite model features."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def log1p_positive_part(number: Column) -> Column:
    """Return ln(1 + number), or 0 if the number is negative or null."""
    return F.log1p(F.greatest(number.cast("double"), F.lit(0.0)))


def log1p_negative_part(number: Column) -> Column:
    """Return ln(1 - number), or 0 if the number is positive or null."""
    return log1p_positive_part(-number.cast("double"))


def is_missing(value: Column) -> Column:
    """Return 1 if the value is null, otherwise 0."""
    return value.isNull().cast("double")
