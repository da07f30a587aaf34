"""Build and analyse the co-occurrence graph of keywords in post titles."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendlens.algorithms.pairs import both_ways, count_pairs
from trendlens.algorithms.skew import lookup_join, salted_join
from trendlens.functions.words import DEFAULT_RULE, KeywordRule
from trendlens.graphs.grouping import communities
from trendlens.graphs.pagerank import pagerank
from trendlens.graphs.search import find_nearest_seeds
from trendlens.sources.scratch import ScratchSpace


class KeywordGraph:
    """Graph of keywords that co-occur in at least `min_support` posts, counted once per post.

    Words in fewer posts than that cannot have an edge, so they are pruned before pairs are
    generated. This does not affect the result and keeps even very long titles of rare words cheap.
    The remaining words get integer IDs, which are much cheaper to pair and shuffle than strings.
    """

    def __init__(
        self, posts: DataFrame, min_support: int = 5, rule: KeywordRule = DEFAULT_RULE
    ) -> None:
        self._scratch = ScratchSpace(posts.sparkSession, "keyword-graph")
        self._titles = self._scratch.save_numbered(
            posts.groupBy("title")
            .agg(F.count("*").alias("weight"))
            .select("weight", rule.keyword_set("title").alias("words")),
            "title_id",
        )
        title_words = self._titles.select(
            "title_id", "weight", F.explode("words").alias("word")
        )
        counts = title_words.groupBy("word").agg(F.sum("weight").alias("posts"))
        frequent_words = counts.filter(F.col("posts") >= min_support)
        self._words = self._scratch.save(frequent_words.withColumn("node", _word_id()))
        baskets = (
            lookup_join(title_words, self._words.drop("posts"), ["word"])
            .groupBy("title_id", "weight")
            .agg(F.collect_list("node").alias("items"))
        )
        self._pairs = count_pairs(baskets).filter(F.col("together") >= min_support)

    def pairs(self) -> DataFrame:
        """Return each edge with its `lift`, the ratio of observed to expected co-occurrences."""
        pairs = self._pairs
        for endpoint in "ab":
            words = self._words.select("node", F.struct("word", "posts"))
            pairs = lookup_join(
                pairs, words.toDF(endpoint, f"at_{endpoint}"), [endpoint]
            )
        first = F.least("at_a", "at_b")
        second = F.greatest("at_a", "at_b")
        titles_with_keywords = self._titles.filter(F.size("words") > 0)
        total_posts = titles_with_keywords.agg(F.sum("weight").cast("double")).scalar()
        count_product = first["posts"].cast("double") * second["posts"]
        return pairs.select(
            first["word"].alias("word_a"),
            second["word"].alias("word_b"),
            "together",
            first["posts"].alias("posts_a"),
            second["posts"].alias("posts_b"),
            (F.col("together") * total_posts / count_product).alias("lift"),
        )

    def centrality(self) -> DataFrame:
        """Return the degree, weighted degree and PageRank of each keyword that has an edge."""
        edges = self._edges()
        ranks = pagerank(edges, self._scratch).withColumnRenamed("rank", "centrality")
        return self._linked_words(edges).join(ranks, "node").drop("node")

    def hops_from(self, keywords: DataFrame) -> DataFrame:
        """Return the seed words in the `keyword` column and every word reachable from them.

        `nearest` is the seed keyword that is the fewest `hops` away.
        """
        seeds = keywords.selectExpr(
            "keyword as word", "0 as hops", "keyword as nearest"
        ).distinct()
        seed_nodes = seeds.join(self._words, "word").select("node", "nearest")
        reachable = find_nearest_seeds(self._edges(), seed_nodes, self._scratch).filter(
            F.col("hops") > 0
        )
        return seeds.unionByName(
            reachable.join(self._words, "node").select(seeds.columns)
        )

    def communities(self) -> DataFrame:
        """Assign linked keywords to communities, each named for its top word by weighted degree."""
        edges = self._edges()
        # The square root stops the edges of one frequently repeated title from dominating. Integer
        # weights sum exactly, regardless of order.
        damped_edges = edges.withColumn("weight", F.ceil(10 * F.sqrt("weight")))
        labels = communities(damped_edges, self._scratch)
        words = self._scratch.save(
            self._linked_words(edges).join(labels, "node").drop("node")
        )
        community_stats = words.groupBy("label").agg(
            F.min_by("word", F.struct(-F.col("strength"), "word")).alias("community"),
            F.count("*").alias("community_words"),
            F.sum("strength").alias("community_strength"),
        )
        return salted_join(words, community_stats, ["label"]).drop("label")

    def _edges(self) -> DataFrame:
        return self._scratch.save(both_ways(self._pairs))

    def _linked_words(self, edges: DataFrame) -> DataFrame:
        degrees = edges.groupBy(F.col("source").alias("node")).agg(
            F.count("*").alias("links"), F.sum("weight").alias("strength")
        )
        # Both sides of this and later joins have one row per word, so broadcasting saves nothing.
        return (
            self._words.drop("posts").join(degrees.hint("merge"), "node").hint("merge")
        )


def _word_id() -> Column:
    """Assign each word a unique ID that, like the communities, is independent of partitioning."""
    collision_index = F.row_number().over(
        Window.partitionBy(F.hash("word")).orderBy("word")
    )
    return collision_index.cast("bigint") * 2**32 + F.hash("word")
