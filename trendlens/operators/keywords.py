"""Count keywords and phrases in post titles."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendlens.algorithms.ranking import top_k, top_k_per_group
from trendlens.algorithms.skew import lookup_join
from trendlens.functions.aggregates import merge_partial_sums, finalize_sum, partial_sum
from trendlens.functions.times import hours_before, utc_date
from trendlens.functions.words import DEFAULT_RULE, KeywordRule, split_words
from trendlens.operators.posts import filter_not_null, recent_posts
from trendlens.settings import KEYWORDS_PER_RUN, WINDOW_HOURS


def title_tokens(posts: DataFrame, rule: KeywordRule = DEFAULT_RULE) -> DataFrame:
    """Return one row per title token, with its 1-based `position` and an `is_keyword` flag."""
    tokens = posts.select(
        "*", F.posexplode(split_words("title")).alias("offset", "word")
    )
    return tokens.select(
        "post_id",
        (F.col("offset") + 1).alias("position"),
        "word",
        rule.accepts(F.col("word")).alias("is_keyword"),
        "timestamp",
        "engagement.score",
    )


def keyword_tokens(df: DataFrame, rule: KeywordRule = DEFAULT_RULE) -> DataFrame:
    """Explode each title into one row per keyword occurrence, stored in the `word` column."""
    words = df.withColumn("word", F.explode(split_words("title")))
    return words.filter(rule.accepts(F.col("word")))


def keyword_counts(
    posts: DataFrame, rule: KeywordRule = DEFAULT_RULE, within: Sequence[str] = ()
) -> DataFrame:
    """Count each keyword's occurrences and sum the post scores, once per occurrence."""
    counts = keyword_subtotals(posts, rule, within)
    return counts.withColumn("total_engagement", finalize_sum("score")).drop("score")


def keyword_subtotals(
    posts: DataFrame, rule: KeywordRule = DEFAULT_RULE, within: Sequence[str] = ()
) -> DataFrame:
    """Compute each keyword's `frequency` and partial `score` sum for `merge_keyword_subtotals`."""
    return (
        keyword_tokens(posts.select(*within, "title", "engagement.score"), rule)
        .groupBy(*within, "word")
        .agg(F.count("*").alias("frequency"), partial_sum("score").alias("score"))
    )


def merge_keyword_subtotals(
    subtotals: DataFrame, within: Sequence[str] = ()
) -> DataFrame:
    """Roll up finer-grained `keyword_subtotals` into the equivalent of `keyword_counts`."""
    return subtotals.groupBy(*within, "word").agg(
        F.sum("frequency").alias("frequency"),
        finalize_sum(merge_partial_sums("score")).alias("total_engagement"),
    )


def topic_keyword_counts(
    topics: DataFrame, rule: KeywordRule = DEFAULT_RULE
) -> DataFrame:
    """Compute `keyword_counts` from per-title `mentions` and partial `score` sums, not raw posts."""
    words = keyword_tokens(topics, rule)
    return merge_keyword_subtotals(words.withColumnRenamed("mentions", "frequency"))


def top_keywords(
    counts: DataFrame, k: int = KEYWORDS_PER_RUN, within: Sequence[str] = ()
) -> DataFrame:
    """Return the `k` most frequent keywords, overall or within each group."""
    order = (F.desc("frequency"), "word")
    return (
        top_k_per_group(counts, within, k, *order)
        if within
        else top_k(counts, k, *order)
    )


def rising_keywords(
    posts: DataFrame,
    as_of: datetime,
    hours: int = WINDOW_HOURS,
    baseline_hours: int = 24,
    min_recent: int = 5,
    rule: KeywordRule = DEFAULT_RULE,
) -> DataFrame:
    """Compare each keyword's hourly rate in the lookback window with the preceding baseline.

    The baseline count uses add-one smoothing so that a new word has a finite `growth`.
    """
    is_recent = F.col("timestamp") >= hours_before(as_of, hours)
    growth = (F.col("recent") / hours) / ((F.col("baseline") + 1) / baseline_hours)
    return (
        keyword_tokens(recent_posts(posts, as_of, hours + baseline_hours), rule)
        .groupBy("word")
        .agg(
            F.count_if(is_recent).alias("recent"),
            F.count_if(~is_recent).alias("baseline"),
        )
        .filter(F.col("recent") >= min_recent)
        .withColumn("growth", growth)
    )


def daily_phrases(
    posts: DataFrame, k: int = 50, rule: KeywordRule = DEFAULT_RULE
) -> DataFrame:
    """Return the `k` most frequent keyword bigrams per UTC day, with their distinct title counts.

    Posts are first aggregated by day and title. Each title's bigrams are sorted, and the title is
    counted only when a bigram differs from the previous one, avoiding a count-distinct shuffle.
    """
    keywords = F.transform(
        split_words("title"), lambda word: F.when(rule.accepts(word), word)
    )
    bigrams = F.zip_with(
        "keywords",
        F.slice("keywords", 2, F.size("keywords")),
        lambda first, second: F.concat(first, F.lit(" "), second),
    )
    previous_phrase = F.get("phrases", F.col("offset") - 1)
    counts = (
        filter_not_null(posts, "timestamp")
        .groupBy(utc_date("timestamp").alias("day"), "title")
        .agg(F.count("*").alias("mentions"))
        .withColumn("keywords", keywords)
        .select(
            "day", "mentions", F.sort_array(F.array_compact(bigrams)).alias("phrases")
        )
        .select("*", F.posexplode_outer("phrases").alias("offset", "phrase"))
        .filter(F.col("phrase").isNotNull())
        .groupBy("day", "phrase")
        .agg(
            F.sum("mentions").alias("frequency"),
            F.count_if(~previous_phrase.eqNullSafe(F.col("phrase"))).alias("titles"),
        )
    )
    return top_k_per_group(counts, ["day"], k, F.desc("frequency"), "phrase")


def distinctive_keywords(
    posts: DataFrame, k: int = 20, rule: KeywordRule = DEFAULT_RULE
) -> DataFrame:
    """Return each category's top `k` keywords by frequency times its share of the word's total."""
    counts = keyword_counts(filter_not_null(posts, "category"), rule, ["category"])
    frequency = F.col("frequency").cast("double")
    weighted = (
        counts.drop("total_engagement")
        .withColumn("overall", F.sum("frequency").over(Window.partitionBy("word")))
        .withColumn("weight", frequency * frequency / F.col("overall"))
    )
    return top_k_per_group(weighted, ["category"], k, F.desc("weight"), "word")


def keyword_topics(history: DataFrame, posts: DataFrame, k: int = 5) -> DataFrame:
    """Return the `k` most mentioned titles containing each stored keyword, with mention shares."""
    tokens = (
        posts.groupBy("title")
        .agg(F.count("*").alias("mentions"))
        .withColumn("keyword", F.explode(F.array_distinct(split_words("title"))))
    )
    matched_titles = lookup_join(
        tokens, history.select("keyword").distinct(), ["keyword"], "left_semi"
    )
    totals = matched_titles.groupBy("keyword").agg(F.sum("mentions").alias("total"))
    return (
        top_k_per_group(matched_titles, ["keyword"], k, F.desc("mentions"), "title")
        .join(totals, "keyword")
        .withColumn("share", F.col("mentions") / F.col("total"))
        .drop("total")
    )
