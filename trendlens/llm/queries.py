"""Queries that run the corpus operators on a data directory's tables with production settings."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlens.llm.backoff_scores import compute_backoff_scores
from trendlens.llm.chat import format_conversations, decode_conversations
from trendlens.llm.chat_audit import compute_conversation_digests
from trendlens.llm.decontamination import find_contamination
from trendlens.llm.html_extraction import extract_main_text
from trendlens.llm.jaccard_join import find_similar_groups
from trendlens.llm.language_id import train_language_models, predict_language
from trendlens.llm.licenses import STATEMENTS, scan_licenses
from trendlens.llm.packing import pack_chunks, tokenize_and_chunk
from trendlens.llm.parity_sketch import SimilarityRule
from trendlens.llm.tables import read_corpus_table
from trendlens.llm.tokenization import tokenizer_file
from trendlens.llm.top_k import quantize, top_k_search
from trendlens.llm.url_filter import (
    ALLOW,
    BLOCK,
    ListedRule,
    classify_urls,
    match_listed_rule,
    mine_rules,
)

SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT_ID = 1
URL_RULES = (
    ListedRule(BLOCK, "net", "/"),
    ListedRule(ALLOW, "example.net", "/en/"),
    ListedRule(BLOCK, "example.com", "/de/"),
    ListedRule(ALLOW, "org", "/fr/"),
)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    return extract_main_text(read_corpus_table(spark, data_dir, "pages"))


def formatting_audit(turns: DataFrame) -> DataFrame:
    """Format conversations, decode them from the token ids and masks, and compute digests."""
    vocab_path = tokenizer_file("byte_bpe_50k.tiktoken")
    return compute_conversation_digests(
        decode_conversations(format_conversations(turns, vocab_path), vocab_path)
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked.

    Rules are mined from URLs with a known verdict. That verdict comes from a listed rule, falling
    back to the `labels` row for the page id, where toxic or low-quality content counts as blocked.
    """
    pages = read_corpus_table(spark, data_dir, "pages")
    is_bad = F.bool_or((F.col("quality") == 0) | (F.col("toxic") == 1))
    labels = read_corpus_table(spark, data_dir, "labels")
    labels = labels.groupBy(F.col("doc_id").alias("page_id")).agg(
        is_bad.alias("is_bad")
    )
    is_blocked = F.coalesce(
        match_listed_rule("url", URL_RULES)["verdict"] == BLOCK, "is_bad"
    )
    labelled_urls = pages.join(labels, "page_id", "left").select(
        "url", is_blocked.alias("blocked")
    )
    return classify_urls(pages, URL_RULES, mine_rules(labelled_urls))


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents (Jaccard similarity >= 0.9 on three-word shingles)."""
    rule = SimilarityRule(shingle_words=3, min_similarity=Fraction(9, 10))
    return find_similar_groups(read_corpus_table(spark, data_dir, "documents"), rule)


def document_fluency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a word trigram model built from all other documents."""
    return compute_backoff_scores(read_corpus_table(spark, data_dir, "documents"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find documents that contain a benchmark item, with the matched item and its position."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return find_contamination(
        documents, read_corpus_table(spark, data_dir, "benchmark")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document. A quarter are `held_out` from training."""
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4
    documents = read_corpus_table(spark, data_dir, "documents")
    documents = documents.withColumn("held_out", fold.eqNullSafe(2))
    models = train_language_models(documents.filter(~F.col("held_out")))
    predictions = documents.withColumn(
        "prediction", predict_language(spark, models, "text")
    )
    return predictions.select("doc_id", "held_out", "prediction.*")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the `packing_manifest` for all documents."""
    return packing_manifest(read_corpus_table(spark, data_dir, "documents"))


def packing_manifest(documents: DataFrame) -> DataFrame:
    """Return each document chunk's position in the training sequences and its token id checksum."""
    vocab_path = tokenizer_file("word_bpe_49k.json")
    chunks = tokenize_and_chunk(
        documents, vocab_path, SEQUENCE_TOKENS, END_OF_DOCUMENT_ID
    )
    return pack_chunks(
        chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 5 inner-product matches for every 50th embedding, after quantizing to 1/256."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    vectors = embeddings.select("vec_id", quantize("embedding", 256).alias("vector"))
    return top_k_search(vectors, is_query=F.col("vec_id") % 50 == 0, k=5)


NEAREST_VECTORS_SQL = """
WITH vectors AS MATERIALIZED (
    SELECT row_number() OVER () AS number, vec_id,
           list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE vec_id IS NOT NULL
      AND len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scores AS (
    SELECT q.number, q.vec_id AS query_id, c.vec_id,
           list_inner_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.number <> c.number
    WHERE q.vec_id % 50 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY number ORDER BY score DESC, vec_id))::INT AS rank,
       vec_id, score
FROM scores QUALIFY rank <= 5
"""


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the license labels of every document.

    The base columns cover verbatim occurrences of the short license statements. `labels` also
    includes all matching templates, and `score` is the highest containment, or 0 with no match.
    """

    def concat_labels(matches_col: str) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(f"{matches_col}.label")), ",")

    def is_base_match(match: Column) -> Column:
        is_statement = match["notice"].isin(
            [statement.notice for statement in STATEMENTS]
        )
        return is_statement & (F.size(match["places"]) > 0)

    positions = F.flatten("base.places")
    scanned = scan_licenses(read_corpus_table(spark, data_dir, "documents"))
    return scanned.withColumn("base", F.filter("matches", is_base_match)).select(
        "doc_id",
        "n_words",
        F.size(positions).cast("long").alias("n_base"),
        F.array_min(positions).alias("first_word"),
        F.array_max(positions).alias("last_word"),
        concat_labels("base").alias("base_labels"),
        concat_labels("matches").alias("labels"),
        F.coalesce(F.array_max("matches.containment"), F.lit(0.0)).alias("score"),
    )
