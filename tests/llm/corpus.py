"""Helpers for building small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import create_df

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "block count host lang_pred match number part rank root row score section shard tokens words"
).split()


def table(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a multi-partition DataFrame from tuples, with extra columns to test name collisions."""
    column_names = [column.split()[0] for column in schema.split(", ")]
    df = create_df(
        spark, [dict(zip(column_names, row)) for row in rows], schema
    ).repartition(3)
    return df.withColumns(
        {
            name: F.lit("extra")
            for name in CONFLICTING_COLUMN_NAMES
            if name not in column_names
        }
    )


def create_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a documents DataFrame from (doc_id, text) tuples."""
    return table(spark, "doc_id long, text string", rows)


def generate_words(
    rng: random.Random, num_words: int, vocab_size: int = 5000
) -> list[str]:
    """Generate random words from a skewed distribution: a few are frequent and many are rare."""
    return [f"w{int(vocab_size ** rng.random())}" for _ in range(num_words)]


def apply_random_edits(
    rng: random.Random, words: list[str], num_edits: int
) -> list[str]:
    """Return a copy of `words` with `num_edits` random substitutions, insertions or deletions."""
    edited = list(words)
    for _ in range(num_edits):
        position = rng.randrange(len(edited) or 1)
        num_deleted, num_inserted = rng.choice([(1, 1), (0, 1), (1, 0)])
        edited[position : position + num_deleted] = [
            f"edit{rng.randrange(10**6)}"
        ] * num_inserted
    return edited
