"""Find words that occur in similar contexts.

Each word is represented by a vector of context words, weighted by positive pointwise mutual
information (PPMI), and vectors are compared by cosine similarity. Unlike a trained embedding, this
needs only aggregations and joins, and no model has to fit in memory.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendlens.algorithms.gathering import gather_join
from trendlens.algorithms.pairs import REACH, both_ways, count_neighbours
from trendlens.algorithms.ranking import top_k_per_group
from trendlens.algorithms.skew import lookup_join
from trendlens.functions.words import DEFAULT_RULE, KeywordRule, normalize_text
from trendlens.sources.scratch import ScratchSpace

# Context counts are raised to this power to reduce PMI's bias towards rare contexts.
CONTEXT_SMOOTHING = 0.75
# The co-occurrence count and the shared context count at which the shrinkage weight is 0.5.
COOCCURRENCE_SHRINKAGE = 2
CONTEXT_SHRINKAGE = 10


def related_words(
    posts: DataFrame,
    keywords: DataFrame,
    k: int = 10,
    rule: KeywordRule = DEFAULT_RULE,
    max_distance: int = REACH,
) -> DataFrame:
    """Return the `k` words in titles and bodies with the most similar contexts to each `keyword`.

    A word's contexts are the keywords within `max_distance` positions. There is no minimum count,
    so a word seen once can be returned. Because its `similarity` may be high by chance, words are
    ranked by a `score` that discounts similarities based on few `shared_contexts`.

    Words are compared only with the query keywords, and only if they share a context. Until
    ranking, words are identified by 64-bit hashes, which are much cheaper to join and group on.
    """
    scratch = ScratchSpace(posts.sparkSession, "similarity")
    texts = posts.select(
        F.explode(F.array("title", "content")).alias("text")
    ).distinct()
    words = F.filter(F.split(normalize_text("text"), " "), rule.accepts)
    texts = scratch.save(texts.select(words.alias("words")))
    vectors = scratch.save(
        _context_weights(_count_cooccurrences(texts, max_distance, scratch), scratch)
    )
    vocabulary = texts.select(F.explode("words").alias("word")).distinct()
    norms = scratch.save(
        vectors.groupBy("id")
        .agg(F.sqrt(F.sum(F.col("weight") ** 2)).alias("length"))
        .join(vocabulary.withColumn("id", F.xxhash64("word")), "id")
    )
    queries = keywords.select("keyword", F.xxhash64("keyword").alias("own"))
    queries = scratch.save(
        queries.withColumn("word", normalize_text("keyword")).join(norms, "word")
    )
    query_vectors = lookup_join(vectors, queries, ["id"]).selectExpr(
        "own", "context", "weight / length as share"
    )
    dot_products = (
        gather_join(vectors, scratch.save(query_vectors), "context", "id", scratch)
        .groupBy("id", "own")
        .agg(
            F.sum(F.col("weight") * F.col("share")).alias("product"),
            F.count("*").alias("shared_contexts"),
        )
        .join(norms.hint("shuffle_hash"), "id")
    )
    query_lookup = queries.selectExpr("own", "keyword", "id as own_id").distinct()
    candidates = lookup_join(dot_products, query_lookup, ["own"]).filter(
        F.col("id") != F.col("own_id")
    )
    similarities = candidates.selectExpr(
        "keyword",
        "word",
        "least(product / length, 1d) as similarity",
        "shared_contexts",
    )
    score = F.col("similarity") * _shrinkage_weight(
        "shared_contexts", CONTEXT_SHRINKAGE
    )
    scored = similarities.withColumn("score", score)
    # Round the score so floating-point error from the summation order cannot decide ties.
    return top_k_per_group(scored, ["keyword"], k, F.rint(score * 1e12).desc(), "word")


def _count_cooccurrences(
    texts: DataFrame, max_distance: int, scratch: ScratchSpace
) -> DataFrame:
    """Count co-occurrences of each word `id` and `context` across the distinct texts."""
    hashed_words = texts.select(
        F.transform("words", lambda word: F.xxhash64(word)).alias("items")
    )
    return both_ways(scratch.save(count_neighbours(hashed_words, max_distance))).toDF(
        "id", "context", "count"
    )


def _context_weights(cooccurrences: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Weight each (word, context) pair by PMI with shrinkage, keeping only positive weights."""
    totals = scratch.save(
        cooccurrences.groupBy("id").agg(F.sum("count").alias("total"))
    )
    smoothed_count = F.col("total") ** CONTEXT_SMOOTHING
    context_probs = totals.select(
        F.col("id").alias("context"),
        (smoothed_count / totals.agg(F.sum(smoothed_count)).scalar()).alias("chance"),
    )
    pmi = F.log(F.col("count") / F.col("total") / F.col("chance"))
    return (
        gather_join(
            cooccurrences, scratch.save(context_probs), "context", "id", scratch
        )
        .join(totals.hint("shuffle_hash"), "id")
        .select(
            "id",
            "context",
            (pmi * _shrinkage_weight("count", COOCCURRENCE_SHRINKAGE)).alias("weight"),
        )
        .filter(F.col("weight") > 0)
    )


def _shrinkage_weight(count_col: str, shrinkage: int) -> Column:
    return F.col(count_col) / (F.col(count_col) + shrinkage)
