"""Predict a post's category from its title.

The model is naive Bayes over title keywords. It is stored as a sparse table of observed (word,
category) pairs, so neither the vocabulary nor the set of categories has to fit in memory.
"""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendlens.algorithms.gathering import gather_join
from trendlens.algorithms.skew import lookup_join, salted_join
from trendlens.functions.ids import hash_text
from trendlens.functions.times import as_utc
from trendlens.functions.words import DEFAULT_RULE, KeywordRule, normalize_text
from trendlens.operators.posts import filter_not_null
from trendlens.sources.scratch import ScratchSpace

# Each word is smoothed with a pseudocount equal to its total weight plus this constant, distributed
# across categories in proportion to their share of the overall word weight.
SMOOTHING = 2.0


def predict_categories(
    posts: DataFrame, train_before: datetime, rule: KeywordRule = DEFAULT_RULE
) -> DataFrame:
    """Train on categorised posts before `train_before` and classify all other titled posts."""
    scratch = ScratchSpace(posts.sparkSession, "categories")
    is_training = F.col("category").isNotNull() & (
        F.col("timestamp") < as_utc(train_before)
    )
    titled_posts = filter_not_null(posts, "title").withColumn(
        "text", F.lower(F.upper("title"))
    )
    train_df = titled_posts.filter(is_training).groupBy("text", "category").count()
    inference_df = titled_posts.filter(~is_training.eqNullSafe(True)).select(
        "post_id", "category", "text"
    )

    model = scratch.save(_train(_words(train_df, rule), scratch))
    inference_df = inference_df.withColumn("key", hash_text("text"))
    words = scratch.save(
        _words(inference_df.select("key", "text").distinct(), rule).drop("text")
    )
    predictions = _classify(words, model, scratch)
    return salted_join(inference_df.drop("text"), predictions, ["key"], "left").drop(
        "key"
    )


def _words(texts: DataFrame, rule: KeywordRule) -> DataFrame:
    """Explode each text into one row per distinct keyword, plus a null-word row for the text."""
    words = F.array_append(rule.keyword_set(normalize_text("text")), F.lit(None))
    return texts.withColumn("word", F.explode(words))


def _train(words: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Compute the category's `log_prior` and the word's `evidence` per (word, category) pair.

    Evidence is the log-likelihood ratio against a category that never used the word, so unobserved
    pairs need no row. The null word has no evidence and provides the fallback: the most frequent
    category, which no category without a matching word can outscore.
    """
    counts = scratch.save(
        words.groupBy("word", "category")
        # The square root stops a frequently repeated title from dominating its words' weights.
        .agg(F.sum(F.sqrt("count")).alias("weight"))
    )
    is_word = F.col("word").isNotNull()
    category_stats = counts.groupBy("category").agg(
        F.log(F.sum(F.when(~is_word, F.col("weight")))).alias("log_prior"),
        F.sum(F.when(is_word, F.col("weight"))).alias("words"),
    )
    category_share = (
        F.col("words") / counts.filter(is_word).agg(F.sum("weight")).scalar()
    )
    smoothing = (
        F.sum("weight").over(Window.partitionBy("word")) + SMOOTHING
    ) * category_share
    evidence = lookup_join(counts.filter(is_word), category_stats, ["category"]).select(
        "word",
        "category",
        "log_prior",
        F.log1p(F.col("weight") / smoothing).alias("evidence"),
    )
    fallback_category = (
        category_stats.orderBy(F.desc("log_prior"), "category").limit(1).drop("words")
    )
    return evidence.unionByName(fallback_category, allowMissingColumns=True)


def _classify(words: DataFrame, model: DataFrame, scratch: ScratchSpace) -> DataFrame:
    # Null join keys never match, so replace them with a space, which cannot be a keyword.
    words, model = (df.fillna({"word": " "}) for df in (words, model))
    score = F.max("log_prior") + F.zeroifnull(F.sum("evidence"))
    return (
        gather_join(words, model, "word", "key", scratch)
        .groupBy("key", "category")
        .agg(score.alias("score"))
        .groupBy("key")
        .agg(
            F.min_by("category", F.struct(-F.col("score"), "category")).alias(
                "predicted"
            )
        )
    )
