"""URL filtering with allowlist/blocklist rules and association rules mined from labels.

FP-growth finds frequent token itemsets among URLs labelled as blocked. Itemsets with enough support
and confidence become rules, which are matched against URLs through an inverted index.
"""

import math
from collections import defaultdict
from collections.abc import Collection, Sequence
from itertools import combinations
from typing import NamedTuple

import pyarrow as pa
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlens.llm.urls import url_host, url_path, url_tokens
from trendlens.session import shuffle_partitions
from trendlens.sources.scratch import ScratchSpace

ALLOW, BLOCK = "allow", "block"


class ListedRule(NamedTuple):
    """An allow or block rule for a host and all its subdomains, on paths that start with `path`."""

    verdict: str
    host: str
    path: str


class MinedRule(NamedTuple):
    """An association rule that blocks URLs containing all of `tokens` (ordered rarest first).

    `support` is the number of matching blocked URLs, and `confidence` is their fraction of all
    matching labelled URLs. `twins` holds groups of equivalent tokens, which occur in exactly the
    same labelled URLs. Each group starts with one of `tokens`, and any member can substitute for it.
    """

    tokens: tuple[str, ...]
    support: int
    confidence: float
    twins: tuple[tuple[str, ...], ...] = ()

    @property
    def choices(self) -> list[tuple[str, ...]]:
        """Each token grouped with its equivalents. A URL matches if it has one from each group."""
        groups = {group[0]: group for group in self.twins}
        return [groups.get(token, (token,)) for token in self.tokens]


def match_listed_rule(url: Column | str, rules: Sequence[ListedRule]) -> Column:
    """Return a struct of `rule` and `verdict` for the longest matching listed rule, or null.

    Ties go to the rule listed first.
    """
    host = F.concat(F.lit("."), url_host(url))
    path = url_path(url)
    matches = [
        F.when(
            host.endswith(f".{rule.host}") & path.startswith(rule.path),
            F.struct(F.lit(rule.host + rule.path), F.lit(rule.verdict)),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    ]
    return F.coalesce(*matches, F.lit(None)).cast(
        "struct<rule: string, verdict: string>"
    )


def mine_rules(
    labelled_urls: DataFrame,
    min_support: float = 0.005,
    min_count: int = 10,
    min_confidence: float = 0.95,
    basket_tokens: int = 8,
) -> list[MinedRule]:
    """Mine all rules from rows of `url` and boolean `blocked`, sorted by descending confidence.

    A rule has any number of tokens, matches at least `min_support` of the blocked rows and at least
    `min_count` of them, and contains no shorter rule. Tokens that occur in exactly the same rows are
    mined as one item and returned as a rule's `twins`. Regardless of row count, the number of
    candidates is at most the average number of itemsets per blocked URL times `2 / min_support`.
    `basket_tokens` only splits the work (see `_CandidateItemsetMiner`) and does not affect results.

    Unlabelled rows are ignored, null URLs have no tokens, and duplicate rows are counted separately.
    Returns no rules if there are no blocked rows.
    """
    spark = labelled_urls.sparkSession
    rows = labelled_urls.filter(F.col("blocked").isNotNull())
    rows = rows.select(url_tokens("url").alias("tokens"), "blocked")
    with ScratchSpace(spark, "urls") as scratch:
        rows = scratch.save_numbered(rows, "number")
        support_threshold = math.ceil(
            max(min_count, min_support * rows.filter("blocked").count(), 1)
        )
        grouped_tokens = _count_support(
            rows, F.col("tokens"), support_threshold
        ).groupBy("support", "rows", "fingerprint")
        token_stats = grouped_tokens.agg(
            F.array_sort(F.collect_list("key")).alias("keys")
        ).collect()
        equivalents = {
            row.keys[0]: tuple(row.keys) for row in token_stats if len(row.keys) > 1
        }
        frequency_order = {row.keys[0]: (row.rows, row.keys[0]) for row in token_stats}
        itemset_stats = {(row.keys[0],): row for row in token_stats}
        rules, frontier, miner = [], {}, None
        while itemset_stats:
            # Only low-confidence itemsets are extended; track each with its allowed-row count.
            previous_frontier, frontier = frontier, {}
            for items, row in itemset_stats.items():
                n_allowed = row.rows - row.support
                if row.support / row.rows >= min_confidence:
                    rule_equivalents = tuple(
                        equivalents[token] for token in items if token in equivalents
                    )
                    rules.append(
                        MinedRule(
                            items, row.support, row.support / row.rows, rule_equivalents
                        )
                    )
                # A token that excludes no allowed rows would be redundant in any longer rule.
                elif all(
                    n_allowed < previous_frontier[subset]
                    for subset in _parts(items)
                    if subset
                ):
                    frontier[frozenset(items)] = n_allowed
            if len(frontier) < 2:
                break
            if miner is None:
                baskets = scratch.save(
                    _build_baskets(rows, [token for (token,) in frontier])
                )
                miner = _CandidateItemsetMiner(
                    baskets, support_threshold, basket_tokens
                )
            candidates = [
                tuple(sorted(items, key=frequency_order.get))
                for items in miner.extend(frontier)
            ]
            if not candidates:
                break
            matched_indices = _matching_rule_indices(
                spark, [list(zip(items)) for items in candidates], F.col("tokens")
            )
            itemset_stats = {
                candidates[row.key]: row
                for row in _count_support(
                    rows, matched_indices, support_threshold
                ).collect()
            }

    return sorted(
        rules, key=lambda rule: (-rule.confidence, -rule.support, rule.tokens)
    )


def classify_urls(
    pages: DataFrame,
    listed_rules: Sequence[ListedRule],
    mined_rules: Sequence[MinedRule],
) -> DataFrame:
    """Classify each (page_id, url) row, returning `page_id`, `host`, `path`, `rule` and `verdict`.

    A matching listed rule takes precedence and is reported in `rule`. Otherwise a URL is blocked if
    a mined rule matches. In either case, `mined_rule` and `confidence` describe the first matching
    mined rule, with `|` between equivalent tokens. A null URL or one without `://` matches no rule
    and is allowed. Duplicate rows are preserved, and no shuffle is required.
    """
    spark = pages.sparkSession
    rule_lookup = spark.createDataFrame(
        [
            (index, " ".join(map("|".join, rule.choices)), rule.confidence)
            for index, rule in enumerate(mined_rules)
        ],
        "number int, mined_rule string, confidence double",
    )
    matched_indices = _matching_rule_indices(
        spark, [rule.choices for rule in mined_rules], url_tokens("url")
    )
    parsed_urls = pages.select(
        "page_id",
        url_host("url").alias("host"),
        url_path("url").alias("path"),
        match_listed_rule("url", listed_rules).alias("listed"),
        F.array_min(matched_indices).alias("number"),
    )
    mined_verdict = F.when(F.col("number").isNotNull(), BLOCK).otherwise(ALLOW)
    verdict = F.coalesce("listed.verdict", mined_verdict).alias("verdict")
    return parsed_urls.join(F.broadcast(rule_lookup), "number", "left").select(
        "page_id", "host", "path", "listed.rule", verdict, "mined_rule", "confidence"
    )


def _count_support(rows: DataFrame, keys: Column, support_threshold: int) -> DataFrame:
    """Return each frequent `key` with its blocked-row count (`support`) and total count (`rows`).

    Keys that occur in the same rows have the same `fingerprint`.
    """
    return (
        rows.select(F.explode_outer(keys).alias("key"), "blocked", "number")
        .groupBy("key")
        .agg(
            F.count_if("blocked").alias("support"),
            F.count("*").alias("rows"),
            F.bit_xor(F.xxhash64("number")).alias("fingerprint"),
        )
        .filter(F.col("key").isNotNull() & (F.col("support") >= support_threshold))
    )


def _build_baskets(rows: DataFrame, tokens: list[str]) -> DataFrame:
    """Build a sorted `items` basket for each blocked row, restricted to the given tokens."""
    basket = F.array_sort(F.filter("tokens", lambda token: token.isin(tokens)))
    return rows.filter("blocked").select(basket.alias("items"))


class _CandidateItemsetMiner:
    """Generates a superset of the itemsets that occur in at least `support_threshold` baskets.

    FP-growth takes time exponential in basket size, so baskets longer than `basket_tokens` are mined
    level-wise. A frequent itemset has at least half its support in either the short or long baskets.
    """

    def __init__(
        self, baskets: DataFrame, support_threshold: int, basket_tokens: int
    ) -> None:
        is_long = F.size("items") > basket_tokens
        n_short, n_long = baskets.agg(F.count_if(~is_long), F.count_if(is_long)).first()
        self._needed_long = math.ceil(support_threshold / 2)
        self._long = baskets.filter(is_long) if n_long >= self._needed_long else None
        self._short_by_size = defaultdict(set)
        short_threshold = support_threshold - min(n_long, self._needed_long - 1)
        if n_short >= short_threshold:
            fp_growth = FPGrowth(
                minSupport=(short_threshold - 0.5) / n_short,
                numPartitions=shuffle_partitions(baskets.sparkSession),
            )
            for items, _ in fp_growth.fit(
                baskets.filter(~is_long)
            ).freqItemsets.collect():
                self._short_by_size[len(items)].add(frozenset(items))

    def extend(self, itemsets: Collection[frozenset]) -> list[frozenset]:
        """Given k-itemsets, return the candidate (k+1)-itemsets with all k-subsets among them."""
        prefixes = [sorted(items) for items in itemsets]
        candidates = set(self._short_by_size[len(prefixes[0]) + 1])
        if self._long is not None:
            spark = self._long.sparkSession
            matched_indices = _matching_rule_indices(
                spark, [list(zip(items)) for items in prefixes], F.col("items")
            )
            last_items = [(index, items[-1]) for index, items in enumerate(prefixes)]
            extensions = (
                self._long.groupBy("items")
                .count()
                .withColumn("start", F.explode_outer(matched_indices))
                .join(
                    F.broadcast(
                        spark.createDataFrame(last_items, "start int, last string")
                    ),
                    "start",
                )
                .withColumn("item", F.explode("items"))
                .filter(F.col("item") > F.col("last"))
                .groupBy("start", "item")
                .agg(F.sum("count").alias("support"))
                .filter(F.col("support") >= self._needed_long)
            )
            candidates.update(
                frozenset([*prefixes[row.start], row.item])
                for row in extensions.collect()
            )
        return [
            items
            for items in candidates
            if all(subset in itemsets for subset in _parts(items))
        ]


def _matching_rule_indices(
    spark: SparkSession, rules: Sequence[Sequence[tuple[str, ...]]], tokens: Column
) -> Column:
    """Return the indices of the rules for which `tokens` contains a member of every token group.

    Each rule is indexed under every token in its first group.
    """
    inverted_index = defaultdict(list)
    for rule_index, (first_group, *other_groups) in enumerate(rules):
        for token in first_group:
            inverted_index[token].append((rule_index, other_groups))
    broadcast_index = spark.sparkContext.broadcast(dict(inverted_index))

    @F.arrow_udf("array<int>")
    def match_rules(token_arrays: pa.Array) -> pa.Array:
        postings = broadcast_index.value

        def find_matches(token_set: frozenset) -> list[int]:
            candidates = (
                posting for token in token_set for posting in postings.get(token, ())
            )
            return list(
                {
                    rule_index
                    for rule_index, other_groups in candidates
                    if not any(map(token_set.isdisjoint, other_groups))
                }
            )

        return pa.array(
            [
                find_matches(frozenset(row_tokens))
                for row_tokens in token_arrays.to_pylist()
            ],
            pa.list_(pa.int32()),
        )

    return match_rules(tokens)


def _parts(items: Collection[str]) -> list[frozenset]:
    """Return all subsets with exactly one item removed."""
    return [frozenset(subset) for subset in combinations(items, len(items) - 1)]
