"""Cluster near-duplicate headlines into stories."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendlens.algorithms.pairs import both_ways
from trendlens.algorithms.skew import salted_join
from trendlens.functions.scoring import DEFAULT_SCORING, ScoringConfig
from trendlens.functions.words import DEFAULT_RULE, KeywordRule
from trendlens.graphs.grouping import connected_components
from trendlens.operators.posts import filter_not_null
from trendlens.operators.trends import (
    engagement_subtotals,
    merged_totals,
    filter_significant_topics,
    with_score,
)
from trendlens.settings import MIN_MENTIONS
from trendlens.sources.scratch import ScratchSpace

MIN_SHARED_KEYWORDS = 4

# A fingerprint is two independent 64-bit hashes, which makes collisions negligible even across
# trillions of sets.
_HASH_HALVES = ("high", "low")


def story_clusters(
    posts: DataFrame,
    min_shared: int = MIN_SHARED_KEYWORDS,
    rule: KeywordRule = DEFAULT_RULE,
) -> DataFrame:
    """Assign each title to a story, named after the story's lexicographically first title.

    Two titles are linked if they share at least `min_shared` keywords and each has at most one
    that the other lacks. A story is a connected component of the resulting graph.
    """
    counts = (
        filter_not_null(posts, "title")
        .groupBy("title")
        .agg(F.count("*").alias("mentions"))
    )
    titles = _with_story_label(counts, min_shared, rule)
    stories = titles.groupBy("label").agg(
        F.min("title").alias("story"),
        F.count("*").alias("story_titles"),
        F.sum("mentions").alias("story_mentions"),
    )
    return salted_join(titles.drop("mentions"), stories, ["label"]).drop("label")


def story_trends(
    posts: DataFrame,
    min_mentions: int = MIN_MENTIONS,
    scoring: ScoringConfig = DEFAULT_SCORING,
    min_shared: int = MIN_SHARED_KEYWORDS,
    rule: KeywordRule = DEFAULT_RULE,
) -> DataFrame:
    """Detect trends by grouping posts by story instead of by exact title.

    `title` is the story's most frequent variant. If `title_mentions` is below `min_mentions`,
    exact-title detection would miss the story entirely.
    """
    totals = (
        filter_not_null(posts, "title").groupBy("title").agg(*engagement_subtotals())
    )
    stories = (
        _with_story_label(totals, min_shared, rule)
        .groupBy("label")
        .agg(
            F.min_by("title", F.struct(-F.col("mentions"), "title")).alias("title"),
            F.max("mentions").alias("title_mentions"),
            F.count("*").alias("wordings"),
            *merged_totals(),
        )
    )
    trends = with_score(filter_significant_topics(stories, min_mentions), scoring)
    return trends.drop("label", "total_score", "total_comments")


def _with_story_label(
    titles: DataFrame, min_shared: int, rule: KeywordRule
) -> DataFrame:
    """Add a `label` column identifying each title's story. Expects one row per title."""
    scratch = ScratchSpace(titles.sparkSession, "stories")
    nodes = scratch.save_numbered(titles, "node")
    labels = connected_components(
        scratch.save(_links(nodes, min_shared, rule, scratch)), scratch
    )
    label = F.coalesce("label", "node").alias("label")
    return scratch.save(
        nodes.join(labels, "node", "left").select(*titles.columns, label)
    )


def _links(
    titles: DataFrame, min_shared: int, rule: KeywordRule, scratch: ScratchSpace
) -> DataFrame:
    """Build enough edges to connect each story without pairwise title comparisons.

    A title's blocking keys are its full keyword set and each leave-one-out subset. Two titles
    match if and only if they share a key. Each title in a block is linked to one representative,
    so a block of n titles produces O(n) edges rather than O(n^2).
    """
    omitted_word = F.col("left_out")
    subset_size = F.size("words") - omitted_word.isNotNull().cast("int")
    blocking_keys = scratch.save(
        titles.select("node", rule.keyword_set("title").alias("words"))
        .withColumns({half: _set_hash(F.col("words"), half) for half in _HASH_HALVES})
        .withColumn("left_out", F.explode(F.array_append("words", F.lit(None))))
        .filter(subset_size >= min_shared)
        .select(
            "node",
            *[
                F.col(half).bitwiseXOR(_word_hash(omitted_word, half)).alias(half)
                for half in _HASH_HALVES
            ],
        )
    )
    blocks = (
        blocking_keys.groupBy(*_HASH_HALVES)
        .agg(F.min("node").alias("first"), F.count("*").alias("titles"))
        .filter(F.col("titles") > 1)
    )
    edges = salted_join(blocking_keys, blocks, _HASH_HALVES).filter(
        F.col("node") != F.col("first")
    )
    return both_ways(edges.groupBy("first", "node").count().toDF("a", "b", "together"))


def _word_hash(word: Column, seed: str) -> Column:
    return F.when(word.isNotNull(), F.xxhash64(F.lit(seed), word)).otherwise(0)


def _set_hash(words: Column, seed: str) -> Column:
    """XOR the word hashes together, so a word can be removed by XOR-ing its hash again."""
    zero = F.lit(0).cast("bigint")
    return F.aggregate(
        words, zero, lambda acc, word: acc.bitwiseXOR(_word_hash(word, seed))
    )
