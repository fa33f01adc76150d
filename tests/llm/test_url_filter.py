"""Tests for URL rule mining and classification against a brute-force reference, using synthetic URLs."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import combinations

from scoreloom.llm import queries
from scoreloom.llm.corpus import FIXED_URL_RULES
from scoreloom.llm.url_filter import MiningConfig, classify_urls, mine_url_rules
from tests.comparing import assert_same_rows, make_df, get_physical_plan
from tests.llm.texts import with_clashes

EXAMPLE_SCHEMA = "url string, unwanted boolean"


def test_mined_rules_and_verdicts_match_brute_force(either):
    rng, examples = random.Random(0), []
    for i in range(400):
        host, words = rng.choice(["shop", "news", "spam"]), rng.sample(
            ["free", "win", "a", "b", "c", "d"], 3
        )
        unwanted = (
            host == "spam" or {"free", "win"} <= set(words)
        ) and rng.random() < 0.95
        tokens = sorted(
            [f"host:{host}", "host:example", *(f"path:{word}" for word in words)]
        )
        examples.append(
            (f"http://{host}.example/{'-'.join(words).upper()}/{i}", unwanted, tokens)
        )
    labeled_itemsets = [
        (itemset, unwanted)
        for _, unwanted, tokens in examples
        for size in (1, 2, 3)
        for itemset in combinations(tokens, size)
    ]
    counts = Counter(itemset for itemset, _ in labeled_itemsets)
    unwanted_counts = Counter(
        itemset for itemset, unwanted in labeled_itemsets if unwanted
    )
    candidates = [
        itemset
        for itemset in counts
        if unwanted_counts[itemset] >= 20
        and unwanted_counts[itemset] / counts[itemset] >= 0.85
    ]
    rules = [
        itemset
        for itemset in candidates
        if not any(set(other) < set(itemset) for other in candidates)
    ]
    assert sorted(rules) == [("host:spam",), ("path:free", "path:win")]

    urls_df = with_clashes(make_df(either, examples, EXAMPLE_SCHEMA))
    rules_df = mine_url_rules(
        urls_df, mining=MiningConfig(min_support=0.05, min_confidence=0.85)
    )
    expected = [
        (list(rule), unwanted_counts[rule] / 400, unwanted_counts[rule] / counts[rule])
        for rule in rules
    ]
    assert_same_rows(
        rules_df.select("tokens", "support", "confidence").collect(), expected
    )
    expected_blocked = [
        (url,)
        for url, _, tokens in examples
        if any(set(rule) <= set(tokens) for rule in rules)
    ]
    assert_same_rows(
        classify_urls(urls_df, rules_df)
        .where("verdict = 'block'")
        .select("url")
        .collect(),
        expected_blocked,
    )


def test_applies_longest_matching_fixed_rule_and_allows_edge_case_urls(spark):
    cases = [
        (
            "HTTP://A.Example.NET/en/x?y=/z#w",
            "a.example.net",
            "/en/x",
            "example.net/en/",
            "allow",
        ),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("http://badexample.net/en/", "badexample.net", "/en/", "net/", "block"),
        ("http://net/", "net", "/", "net/", "block"),
        ("http://a.net?/", "a.net", "", None, "allow"),
        ("x://É.planet/a\nb://c", "É.planet", "/a\nb://c", None, "allow"),
        ("http://example.com:80/de/", "example.com:80", "/de/", None, "allow"),
        ("example.net/", "", "", None, "allow"),
        *[(None, "", "", None, "allow")] * 2,
    ]
    urls_df = with_clashes(make_df(spark, cases, "url string"))
    empty_rules_df = mine_url_rules(make_df(spark, [], EXAMPLE_SCHEMA))
    classified_df = classify_urls(urls_df, empty_rules_df, FIXED_URL_RULES)
    assert_same_rows(
        classified_df.select("url", "host", "path", "rule", "verdict").collect(), cases
    )
    assert classify_urls(urls_df.limit(0), empty_rules_df).isEmpty()


def test_mines_rule_of_distant_tokens_in_long_urls(spark):
    rng = random.Random(1)
    words = [f"w{i:02}" for i in range(22)]
    rows = []
    for _ in range(300):
        path_tokens = rng.sample(words, 15)
        rows.append(
            (
                f"http://1/{'/'.join(path_tokens)}",
                {"w00", "w10", "w21"} <= set(path_tokens),
            )
        )
    rules_df = mine_url_rules(
        make_df(spark, rows, EXAMPLE_SCHEMA),
        mining=MiningConfig(min_support=0.2, min_confidence=1.0),
    )
    assert [row.tokens for row in rules_df.collect()] == [
        ["path:w00", "path:w10", "path:w21"]
    ]


def test_mines_long_rule_variants_for_tokens_that_always_cooccur(spark):
    subsets = [subset for size in range(7) for subset in combinations("abcdef", size)]
    rows = [
        (
            "http://1/" + "/".join(subset).replace("a", "a/z"),
            set("abcde") <= set(subset),
        )
        for subset in subsets
    ]
    rules_df = mine_url_rules(make_df(spark, rows * 5, EXAMPLE_SCHEMA))
    expected = [
        ([f"path:{word}" for word in rule], 2 / 64, 1.0) for rule in ("abcde", "bcdez")
    ]
    assert_same_rows(
        rules_df.select("tokens", "support", "confidence").collect(), expected
    )
    cases = [("http://1/z/b/c/d/e", "block"), ("http://1/a/z/b/c/d", "allow")]
    assert_same_rows(
        classify_urls(make_df(spark, cases, "url string"), rules_df)
        .select("url", "verdict")
        .collect(),
        cases,
    )


def test_avoids_combinatorial_explosion_on_frequent_long_urls(spark):
    long_url = "http://a.example/" + "/".join(f"w{i}" for i in range(3000))
    mixed_label_url = long_url.replace("w", "v")
    rows = [
        (long_url, True),
        ("http://a.example/", False),
        (mixed_label_url, True),
        (mixed_label_url, False),
    ] * 9
    urls_df = make_df(spark, [*rows, (None, True), (long_url, None)], EXAMPLE_SCHEMA)
    verdicts = (
        classify_urls(urls_df, mine_url_rules(urls_df))
        .select("url", "verdict")
        .distinct()
        .collect()
    )
    assert dict(verdicts) == {
        long_url: "block",
        mixed_label_url: "allow",
        "http://a.example/": "allow",
        None: "allow",
    }


def test_query_classifies_every_page_without_python_udfs(spark, tiny_dir):
    verdicts_df = queries.url_verdicts(spark, tiny_dir)
    assert not re.search("Python|Pandas|Arrow", get_physical_plan(verdicts_df))
    n_pages = spark.read.parquet(f"{tiny_dir}/pages.parquet").count()
    assert verdicts_df.where("verdict IN ('allow', 'block')").count() == n_pages
