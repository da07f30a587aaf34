"""Tests for static and mined URL filtering rules. All URLs and labels are synthetic."""

import itertools
import random
import re
from collections import Counter

import pytest

from tests.llm.corpus import table
from tests.support import assert_same_rows, collect_rows
from trendlens.llm.queries import URL_RULES, url_verdicts
from trendlens.llm.url_filter import MinedRule, classify_urls, mine_rules

PAGES = "page_id long, url string"
LABELLED = "url string, blocked boolean"


def generate_urls(seed, count):
    """Yield (url, blocked) pairs, blocking all "casino" hosts and "free" hosts with a "pills" path."""
    rng = random.Random(seed)
    for index in range(count):
        host = rng.sample(["casino", "free", "news", "shop", "wiki", "blog", "city"], 2)
        path = rng.choice(["pills", "sport", "books"])
        url = f"https://{'-'.join(host)}.example/{path}/{index}"
        yield url, "casino" in host or ("free" in host and path == "pills")


@pytest.fixture(scope="module")
def examples():
    return [
        *generate_urls(1, 600),
        (None, True),
        ("no scheme", True),
        ("http://news.example", None),
    ]


@pytest.fixture(scope="module")
def mined(spark, examples):
    return mine_rules(table(spark, LABELLED, examples))


def test_mined_rules_match_brute_force(examples, mined):
    total_counts = Counter()
    blocked_counts = Counter()
    for url, is_blocked in examples[:-3]:
        _, *host, path = re.findall("[a-z]+", url)
        tokens = [*(f"host:{word}" for word in host), f"path:{path}"]
        for size in (1, 2, 3):
            for itemset in map(frozenset, itertools.combinations(tokens, size)):
                total_counts[itemset] += 1
                blocked_counts[itemset] += is_blocked
    candidates = [
        itemset
        for itemset in total_counts
        if blocked_counts[itemset] >= max(10, 0.95 * total_counts[itemset])
    ]
    minimal_rules = {
        itemset: blocked_counts[itemset]
        for itemset in candidates
        if not any(other < itemset for other in candidates)
    }
    assert {frozenset(rule.tokens): rule.support for rule in mined} == minimal_rules
    assert minimal_rules.keys() == {
        frozenset(["host:casino"]),
        frozenset(["host:free", "path:pills"]),
    }


def test_mined_rules_classify_unseen_urls(spark, mined):
    urls, labels = zip(*generate_urls(2, 200))
    verdicts_df = classify_urls(
        table(spark, PAGES, enumerate(urls)), [], mined
    ).orderBy("page_id")
    assert tuple(row.verdict == "block" for row in verdicts_df.collect()) == labels


def test_rule_count_is_bounded_for_duplicate_long_urls(spark):
    words = ["".join(letters) for letters in itertools.product("abcdef", repeat=3)]
    rows = [(f"http://spam.example/{'/'.join(words)}", True)] * 50 + [
        ("http://a.example/", False)
    ]
    assert 0 < len(mine_rules(table(spark, LABELLED, rows))) <= 8


@pytest.mark.parametrize("basket_tokens", [0, 3])
def test_mined_rules_are_independent_of_basket_size(
    spark, examples, mined, basket_tokens
):
    assert (
        mine_rules(table(spark, LABELLED, examples), basket_tokens=basket_tokens)
        == mined
    )


def test_mining_finds_rule_despite_higher_confidence_noise_tokens(spark):
    noise_tokens = [f"decoy{letter}" for letter in "abcdefghijkl"]
    rows = [(f"http://free.example/pills/{'/'.join(noise_tokens)}", True)] * 20
    for prefix in ("free.example", "a.example/pills"):
        rows += [(f"http://{prefix}/{'/'.join(noise_tokens)}", False)] * 5
    rows += [(f"http://a.example/{token}", False) for token in noise_tokens]
    rows += [("http://free.example/", False), ("http://a.example/pills", False)] * 40
    (rule,) = mine_rules(table(spark, LABELLED, rows))
    assert rule == MinedRule(("host:free", "path:pills"), 20, 1.0)


def test_tokens_that_always_cooccur_block_individually(spark):
    rows = [("http://best-casino.example/", True), ("http://news.example/", False)] * 20
    rules = mine_rules(table(spark, LABELLED, rows))
    urls = [
        f"http://{host}.example/" for host in ("best", "casino", "best-casino", "news")
    ]
    verdicts_df = classify_urls(
        table(spark, PAGES, enumerate(urls)), [], rules
    ).orderBy("page_id")
    expected = [("block", "host:best|host:casino")] * 3 + [("allow", None)]
    assert [(row.verdict, row.mined_rule) for row in verdicts_df.collect()] == expected


@pytest.mark.parametrize("basket_tokens", [8, 0])
def test_mined_rule_can_require_many_tokens(spark, basket_tokens):
    def build_url(segments):
        return f"http://site.example/{'/'.join(segments)}"

    words = ["a", "b", "c", "d", "e-f"]
    rows = [(build_url(words), True)] * 20
    rows += [
        (build_url(subset), False) for subset in itertools.combinations(words, 4)
    ] * 5
    (rule,) = mine_rules(table(spark, LABELLED, rows), basket_tokens=basket_tokens)
    assert rule[:3] == (tuple(f"path:{word}" for word in "abcde"), 20, 1.0)
    pages_df = table(
        spark, PAGES, enumerate(map(build_url, ["abcde", "abcdf", "abcd", "bcdef"]))
    )
    verdicts_df = classify_urls(pages_df, [], [rule]).orderBy("page_id")
    assert [row.verdict for row in verdicts_df.collect()] == [
        "block",
        "block",
        "allow",
        "allow",
    ]


@pytest.mark.parametrize("rows", [[], [("http://a.example/", False)] * 20])
def test_mining_returns_no_rules_without_blocked_examples(spark, rows):
    assert mine_rules(table(spark, LABELLED, rows)) == []
    assert classify_urls(table(spark, PAGES, []), URL_RULES, []).collect() == []


def test_longest_matching_static_rule_takes_precedence_over_mined_rules(spark):
    cases = {
        "http://A.Example.NET/de/x?q#f": ("a.example.net", "/de/x", "net/", "block"),
        "x://casino.example.net/en/": (
            "casino.example.net",
            "/en/",
            "example.net/en/",
            "allow",
        ),
        "http://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://example.net?/en/": ("example.net", "", None, "allow"),
        "http://example.com/de/\n": (
            "example.com",
            "/de/\n",
            "example.com/de/",
            "block",
        ),
        "http://org/fr/a://b": ("org", "/fr/a://b", "org/fr/", "allow"),
        "http://CASINO.É:80#/fr/": ("casino.É:80", "", None, "block"),
        "http://a.net/"
        + "x/" * 100_000: ("a.net", "/" + "x/" * 100_000, "net/", "block"),
        "casino.net/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rows = [*enumerate(cases), (0, next(iter(cases))), (None, None)]
    verdicts_df = classify_urls(
        table(spark, PAGES, rows), URL_RULES, [MinedRule(("host:casino",), 9, 1.0)]
    )
    assert_same_rows(
        [row[:5] for row in collect_rows(verdicts_df)],
        [(page_id, *cases[url]) for page_id, url in rows],
    )


def test_all_sample_pages_are_classified(spark, sample_dir):
    verdicts = url_verdicts(spark, sample_dir).toPandas()
    assert len(verdicts) == spark.read.parquet(f"{sample_dir}/pages.parquet").count()
    assert (
        set(verdicts.verdict) == {"allow", "block"}
        and verdicts.mined_rule.notna().any()
    )
