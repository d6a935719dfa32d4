"""Tests for URL filtering: static rules against hand-computed results, mined rules against brute-force enumeration."""

import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from roadledger.llm import queries
from roadledger.llm.url_filter import classify_urls, mine_block_rules
from roadledger.session import create_small_dataframe
from tests.llm.corpus import rows


def make_labelled_table(spark, examples):
    return create_small_dataframe(spark, examples, "url string, blocked boolean")


def pages(spark, urls):
    return create_small_dataframe(
        spark, list(enumerate(urls)), "page_id long, url string"
    )


def test_classifies_urls_with_listed_rules(spark):
    expected = {
        "https://WWW.Example.ORG/es/Uno?x=/en/1": (
            "www.example.org",
            "/es/Uno",
            "example.org/es/",
            "block",
        ),
        "http://example.org/en/17#top": (
            "example.org",
            "/en/17",
            "example.org/en/1",
            "block",
        ),
        "http://example.org/en/27": ("example.org", "/en/27", "org/", "allow"),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "http://example.org?to=http://a.com/de/": ("example.org", "", None, "allow"),
        "http://com/de/\nx": ("com", "/de/\nx", "com/de/", "block"),
        "http://a.com/DE/": ("a.com", "/DE/", None, "allow"),
        "http://É.telecom/de/": ("É.telecom", "/de/", None, "allow"),
        "://a.com/fr/"
        + "x/" * 50_000: ("a.com", "/fr/" + "x/" * 50_000, "com/fr/", "allow"),
        "a.com/de/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    result_df = classify_urls(
        pages(spark, expected),
        mine_block_rules(make_labelled_table(spark, [])),
        queries.LISTED_RULES,
    )
    assert [row[1:5] for row in rows(result_df)] == list(expected.values())


@pytest.mark.parametrize("longest_rule", [3, 8])
def test_mined_rules_are_minimal_high_confidence_itemsets(spark, longest_rule):
    rng, letters = random.Random(3), "abcdefg"
    baskets = [set(rng.sample(letters, rng.randint(1, 5))) for _ in range(400)]
    blocked = [
        ("a" in items and rng.random() < 0.97)
        or {"b", "c"} <= items
        or {"d", "e", "f"} <= items
        for items in baskets
    ]
    expected = {}
    for itemset in (
        set(combo)
        for size in range(1, longest_rule + 1)
        for combo in combinations(letters, size)
    ):
        labels = [label for items, label in zip(baskets, blocked) if itemset <= items]
        if sum(labels) >= max(5, 0.9 * len(labels)) and not any(
            set(rule) < itemset for rule in expected
        ):
            expected[tuple(sorted(itemset))] = sum(labels), sum(labels) / len(labels)
    examples = [
        ("x:///" + "/".join(items), label) for items, label in zip(baskets, blocked)
    ]
    rules = mine_block_rules(
        make_labelled_table(spark, [*examples, (None, True), ("x:///a", None)]),
        longest_rule=longest_rule,
    )
    actual = {
        tuple(token[-1] for token in rule.tokens): (rule.support, rule.confidence)
        for rule in rules.collect()
    }
    assert actual == expected and {("a",), ("b", "c"), ("d", "e", "f")} <= actual.keys()


def test_mines_rule_from_least_predictive_tokens_in_long_urls(spark):
    padding = "x:///" + "/".join("abcdefghijklmnopqrstuvwxyz")
    examples = [
        (f"{padding}/free/prizes", True),
        (f"{padding}/free", False),
        (f"{padding}/prizes", False),
    ] * 6
    examples += [("x:///free", False), ("x:///prizes", False)] * 100
    rules = mine_block_rules(make_labelled_table(spark, examples)).drop("index_token")
    assert rows(rules) == [(["path:free", "path:prizes"], 6, 1.0)]


def test_mined_rules_classify_unseen_urls_and_listed_rules_take_precedence(
    spark, task_size
):
    long_url = "http://long.net/" + "/".join(
        f"{first}{second}" for first in "pqrstuvw" for second in "pqrstuvw"
    )
    examples = [("http://free.net/prizes", True)] * 6 + [(long_url, True)] * 2500
    examples += [
        ("http://free.net/books", False),
        ("http://school.net/prizes", False),
    ] * 400
    rules = mine_block_rules(make_labelled_table(spark, examples))
    urls = [
        "http://m.FREE.io/9/prizes",
        "http://free.org/prizes",
        "http://free.io/news",
        long_url,
    ]
    df = pages(spark, urls).withColumns(
        {"verdict": F.lit("old"), "best": F.lit(None).cast("int")}
    )
    result_df = classify_urls(
        df.union(df.limit(1)),
        rules,
        queries.LISTED_RULES,
        carry=["page_id", "verdict", "best"],
    )
    assert rows(result_df.select("page_id", "best", "verdict")) == [
        *[(0, None, "block")] * 2,
        (1, None, "allow"),
        (2, None, "allow"),
        (3, None, "block"),
    ]
    assert result_df.filter("page_id = 0").first().mined_rule == "host:free path:prizes"


def test_pages_inherit_document_labels(spark):
    urls = [f"http://a.net/en/{doc_id}.html" for doc_id in range(5)]
    urls += ["http://casino.net/", f"http://a/{10**30}", None]
    labels = [(0, 1, 0), (1, 0, 0), (2, 1, 0), (2, 1, 1), (3, None, None), (None, 0, 1)]
    labels = create_small_dataframe(
        spark, labels, "doc_id long, quality int, toxic int"
    )
    actual = dict(queries.label_urls(pages(spark, urls), labels).collect())
    assert [actual[url] for url in urls] == [
        False,
        True,
        True,
        None,
        None,
        True,
        None,
        None,
    ]
