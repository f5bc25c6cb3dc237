import random
import re
from collections import Counter
from dataclasses import replace
from itertools import combinations
from math import comb

import pytest

from candlemill.llm.queries import URL_LIST
from candlemill.llm.url_rules import (
    ALLOW,
    BLOCK,
    ListRule,
    MiningConfig,
    classify_urls,
    mine_rules,
)
from tests.llm.support import row_multiset, get_executed_plan, random_text, table

LABELLED = "url string, blocked boolean"
PAGES = "page_id long, url string"
MINING = MiningConfig(min_support=0.02, min_count=5, min_confidence=0.9)


def make_synthetic_urls(seed, count):
    """Yield (url, blocked) pairs, blocking URLs that contain `casino` or both `free` and `pills`."""
    rng = random.Random(seed)
    for _ in range(count):
        site = rng.choice(["news", "casino", "free", "shop"])
        topic = rng.choice(["pills", "books", "maps", "tea"])
        url = f"https://{site}.example.{rng.choice(['org', 'edu'])}/{topic}/{rng.randrange(999)}"
        yield url, site == "casino" or (site, topic) == ("free", "pills")


def token_sets(url):
    host, path = url.removeprefix("https://").split("/", 1)
    path, _, query = path.partition("?")
    parts = {"host": host, "path": path, "query": query}
    tokens = sorted(
        {f"{n}:{w}" for n, part in parts.items() for w in re.findall("[a-z]+", part)}
    )
    return [itemset for size in (1, 2, 3) for itemset in combinations(tokens, size)]


@pytest.fixture(scope="module")
def labelled():
    return [
        (url, blocked != (i % 40 == 0))
        for i, (url, blocked) in enumerate(make_synthetic_urls(0, 800))
    ]


@pytest.fixture(scope="module")
def mined(spark, labelled):
    edge_case_rows = [(None, True), ("", True), (labelled[0][0], None)]
    return mine_rules(table(spark, labelled + edge_case_rows, LABELLED), MINING)


def test_mined_rules_match_brute_force(labelled, mined):
    total_counts = Counter(
        itemset for url, _ in labelled for itemset in token_sets(url)
    )
    blocked_counts = Counter(
        itemset for url, blocked in labelled if blocked for itemset in token_sets(url)
    )
    min_count = max(
        MINING.min_count, MINING.min_support * sum(blocked for _, blocked in labelled)
    )
    expected = {
        itemset: (n, n / total_counts[itemset])
        for itemset, n in blocked_counts.items()
        if n >= min_count
    }
    actual = {
        tuple(row.tokens): (row.n_blocked, row.confidence) for row in mined.collect()
    }
    assert actual == {
        itemset: stats
        for itemset, stats in expected.items()
        if stats[1] >= MINING.min_confidence
    }


def test_classifies_held_out_urls_without_python_udfs(spark, mined):
    classified_df = classify_urls(
        table(spark, list(make_synthetic_urls(1, 300)), LABELLED),
        mined,
        keep=["blocked"],
    )
    assert set(row_multiset(classified_df, "blocked", "verdict")) == {
        (True, BLOCK),
        (False, ALLOW),
    }
    assert not re.search("Python|Pandas|Arrow", get_executed_plan(classified_df))


def test_applies_longest_matching_list_rule_and_handles_edge_case_urls(spark, mined):
    long_path = "/" + random_text(1, 5000).replace(" ", "/") + "/pills"
    cases = [
        ("https://casino.com/x", "casino.com", "/x", "com/", ALLOW),
        (
            "http://A.Example.COM/en/1?q=/x#y",
            "a.example.com",
            "/en/1",
            "example.com/en/",
            BLOCK,
        ),
        (
            "x://m.www.example.com/en/",
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
            ALLOW,
        ),
        ("http://myexample.com/en/", "myexample.com", "/en/", "com/", ALLOW),
        ("http://net/es/\n", "net", "/es/\n", "net/es/", BLOCK),
        ("http://É.net/FR/", "É.net", "/FR/", None, ALLOW),
        ("http://a.net:80/fr/", "a.net:80", "/fr/", None, ALLOW),
        ("http://a.com?to=http://a.net/es/", "a.com", "", None, ALLOW),
        ("http://tie.org/", "tie.org", "/", "tie.org/", BLOCK),
        (f"http://free.org{long_path}", "free.org", long_path, None, BLOCK),
        *[(url, "", "", None, ALLOW) for url in (None, "", "casino.net/es/")],
    ] * 2
    rules = [*URL_LIST, ListRule(ALLOW, "tie.org"), ListRule(BLOCK, "tie.org")]
    classified_df = classify_urls(
        table(spark, [(None, case[0]) for case in cases], PAGES), mined, rules
    )
    assert row_multiset(classified_df, "host", "path", "rule", "verdict") == Counter(
        case[1:] for case in cases
    )


def test_frequent_url_with_many_tokens_is_mined_without_truncation(spark):
    url = "https://example.org/" + "/".join(
        a + b for a in "abcdefgh" for b in "abcdefgh"
    )
    rules_df = mine_rules(table(spark, [(url, True)] * 20, LABELLED))
    assert rules_df.where("size(tokens) = 1").count() == 66
    assert rules_df.count() == 66 + comb(66, 2) + comb(66, 3)


@pytest.mark.parametrize("basket_tokens", [1, 12, 30])
def test_rules_for_long_and_short_urls_match_brute_force(spark, basket_tokens):
    rng = random.Random(0)
    words = [a + b for a in "abcde" for b in "abcdefgh"]
    # Synthetic URLs, labelled as blocked when they contain both `free` and `aff`.
    labelled = []
    for i in range(600):
        site = rng.choice(["free", "shop"])
        query = rng.choice(["aff", "page"])
        slug = "-".join(
            rng.sample(words, rng.choice([2, 9, 14])) + random_text(i, 9).split()
        )
        blocked = (site, query) == ("free", "aff")
        labelled.append((f"https://{site}.example.org/{slug}?{query}=1", blocked))
    config = replace(MINING, min_support=0.05, basket_tokens=basket_tokens)
    rules_df = mine_rules(table(spark, labelled, LABELLED), config)

    total_counts = Counter(
        itemset for url, _ in labelled for itemset in token_sets(url)
    )
    blocked_counts = Counter(
        itemset for url, blocked in labelled if blocked for itemset in token_sets(url)
    )
    min_count = config.min_support * sum(blocked for _, blocked in labelled)
    expected = [
        (itemset, n, n / total_counts[itemset])
        for itemset, n in blocked_counts.items()
        if n >= min_count
    ]
    actual = [
        (tuple(row.tokens), row.n_blocked, row.confidence) for row in rules_df.collect()
    ]
    assert sorted(actual) == sorted(
        rule for rule in expected if rule[2] >= config.min_confidence
    )
    assert ("host:free", "query:aff") in {tokens for tokens, _, _ in actual}


def test_empty_inputs_return_no_rules_and_no_rows(spark, mined):
    empty_rules_df = mine_rules(table(spark, [], LABELLED))
    pages_df = table(spark, [(1, "http://casino.org/")], PAGES)
    assert row_multiset(classify_urls(pages_df, empty_rules_df), "verdict") == {
        (ALLOW,): 1
    }
    assert classify_urls(table(spark, [], PAGES), mined).collect() == []
