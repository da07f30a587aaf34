"""Read and write directories of standards-compliant JSON documents."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType, TimestampType

from trendlens.functions.display import finite_column
from trendlens.functions.times import iso_text
from trendlens.session import run_concurrently


def write_documents(rows: DataFrame, path: str) -> None:
    """Write rows to a new directory as JSON Lines.

    Non-finite numbers are replaced, timestamps become ISO 8601 strings in UTC, and nulls are kept.
    """

    def format_column(field: StructField) -> Column:
        return (
            iso_text(field.name).alias(field.name)
            if _is_timestamp(field)
            else finite_column(field)
        )

    rows.select(*map(format_column, rows.schema)).write.json(
        path, ignoreNullFields=False
    )


def write_json_tables(
    spark: SparkSession, tables: Mapping[str, DataFrame], path: str
) -> None:
    """Write tables concurrently with `write_documents`, each to a subdirectory named after it."""
    write_actions = [
        partial(write_documents, df, f"{path}/{name}") for name, df in tables.items()
    ]
    run_concurrently(spark, *write_actions)


def read_documents(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read documents written from rows with the given schema, keeping timestamps as strings."""
    fields = [
        StructField(field.name, StringType()) if _is_timestamp(field) else field
        for field in schema
    ]
    return spark.read.schema(StructType(fields)).json(
        path, mode="FAILFAST", allowNonNumericNumbers=False
    )


def _is_timestamp(field: StructField) -> bool:
    return isinstance(field.dataType, TimestampType)
