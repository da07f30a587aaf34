"""Four-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the previous stage's output. Outputs are checkpointed as Parquet under
`spark.checkpoint.dir` and read back, so losing an executor never recomputes an earlier stage.

All stages process full texts of any length and return empty output for empty input. The first
three only filter rows: retained rows are unchanged, including extra columns of any name.
Texts are sent to Python in small batches, so executor memory does not grow with partition size.
"""

from pyspark.sql import DataFrame, SparkSession

from trendlens.llm.batches import with_small_arrow_batches
from trendlens.llm.decontamination import drop_contaminated
from trendlens.llm.jaccard_join import drop_near_duplicates
from trendlens.llm.language_id import (
    filter_by_language_confidence,
    train_language_models,
)
from trendlens.llm.queries import packing_manifest
from trendlens.llm.tables import read_corpus_table
from trendlens.sources.scratch import ScratchSpace


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that are confidently classified as one of the corpus languages.

    Drops texts that are null, empty, contain no letters or tie between languages. Rows with a null
    `lang` are excluded from training but still classified, so a corpus with no `lang` labels
    returns no rows. Duplicate rows are either all kept or all dropped.
    """
    docs = with_small_arrow_batches(docs)
    return filter_by_language_confidence(docs, train_language_models(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate groups of documents connected by 80% Jaccard similarity on five-word shingles.

    Keeps one row with the lowest `doc_id` per group, even if that row is duplicated. Rows with
    null or blank text or a null `doc_id` never match and are always kept.
    """
    return drop_near_duplicates(with_small_arrow_batches(docs))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a copy of an item from the `benchmark` table.

    Matching uses only the text, so duplicate rows are either all kept or all dropped. Null and
    empty texts are kept, and an empty benchmark removes nothing.
    """
    return drop_contaminated(
        with_small_arrow_batches(docs), read_corpus_table(spark, sf_dir, "benchmark")
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a 4,096-token sequence.

    A null or empty text yields only the end token. Every row is packed, including duplicates and
    rows with a null `doc_id`. Equal-length chunks are interchangeable. Extra columns are dropped.
    """
    return packing_manifest(with_small_arrow_batches(docs))


STAGES = [
    ("language_id", identify_languages),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir` and return the final output."""
    scratch = ScratchSpace(spark, "corpus")
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = scratch.advance(docs, stage(spark, docs, sf_dir))
    return scratch.read(docs)
