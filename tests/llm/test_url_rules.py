"""Tests for URL rule mining and matching. All URLs are synthetic."""

import math
import random
import re
from collections import Counter
from dataclasses import replace
from itertools import combinations

import pytest
from pyspark.sql.functions import lit

from tablecraft.llm.jobs import LISTED_URLS, label_urls, url_verdicts
from tablecraft.llm.url_rules import (
    ALLOW,
    BLOCK,
    MinedRule,
    MiningConfig,
    judge_urls,
    mine_rules,
)
from tests.llm.corpus import read_sample_rows
from tests.support import assert_rows, get_physical_plan

LABELLED_URLS_SCHEMA = "url string, blocked boolean"


def reference_url_parts(url):
    remainder = (url or "").partition("://")[2].partition("#")[0]
    host_and_path, _, query = remainder.partition("?")
    host, slash, path = host_and_path.partition("/")
    return host.encode().lower().decode(), slash + path, query


def reference_url_tokens(url):
    parts = zip(("host", "path", "query"), reference_url_parts(url))
    return {
        f"{name}:{word}"
        for name, part in parts
        for word in re.findall(r"[^\W_]+", part.lower())
    }


def reference_mined_rules(rows, config):
    """Count all token itemsets and return every rule meeting minimum support and confidence, unpruned."""
    counts = Counter()
    for url, blocked in rows:
        tokens = sorted(reference_url_tokens(url))
        for size in range(1, config.max_tokens + 1):
            counts.update((itemset, blocked) for itemset in combinations(tokens, size))
    min_count = max(config.min_urls, math.ceil(config.min_support * len(rows)))
    rules = [
        MinedRule(
            itemset,
            BLOCK if blocked else ALLOW,
            count,
            count + counts[itemset, not blocked],
        )
        for (itemset, blocked), count in counts.items()
        if count >= min_count
    ]
    confident_rules = [
        rule for rule in rules if rule.confidence >= config.min_confidence
    ]
    return sorted(
        confident_rules,
        key=lambda r: (-r.confidence, -r.agreeing, len(r.tokens), r.tokens),
    )


def reference_verdict(url, listed_urls, rules):
    (host, path, _), tokens = reference_url_parts(url), reference_url_tokens(url)
    for entry in sorted(listed_urls, key=len, reverse=True):
        domain, _, path_prefix = entry.partition("/")
        if f".{host}".endswith(f".{domain}") and path.startswith(f"/{path_prefix}"):
            return host, path, entry, listed_urls[entry], None, None
    for rule in rules:
        if tokens.issuperset(rule.tokens):
            return (
                host,
                path,
                None,
                rule.verdict,
                " ".join(rule.tokens),
                rule.confidence,
            )
    return host, path, None, ALLOW, None, None


def generate_labelled_urls(rng, count):
    """Yield (url, blocked) pairs, blocking casino and free-stuff/pills URLs, with 5% label noise."""
    for _ in range(count):
        site = rng.choice(["news", "casino", "free-stuff", "shop", "wiki"])
        section = rng.choice(["pills", "books", "en"])
        url = f"https://{site}.example.org/{section}/{rng.randrange(10**6)}"
        blocked = site == "casino" or (site, section) == ("free-stuff", "pills")
        yield url + rng.choice(["", "?ref=x", "#top"]), blocked != (rng.random() < 0.05)


def test_longest_matching_entry_takes_precedence(table):
    cases = {
        "https://WWW.Example.COM/en/A?x#y": (
            "www.example.com",
            "/en/A",
            "www.example.com/en/",
        ),
        "http://a.www.example.com/en/": (
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
        ),
        "http://awww.example.com/en/1": (
            "awww.example.com",
            "/en/1",
            "example.com/en/",
        ),
        "http://notexample.com/en/1": ("notexample.com", "/en/1", "com/"),
        "http://example.com/EN/": ("example.com", "/EN/", "com/"),
        "http://example.com?/en/": ("example.com", "", None),
        "http://example.com:80/en/": ("example.com:80", "/en/", None),
        "://net/es/x://com/": ("net", "/es/x://com/", "net/es/"),
        "http://İÉ.NET/fr/a\nb#c": ("İÉ.net", "/fr/a\nb", "net/fr/"),
        "http://internet/fr/": ("internet", "/fr/", None),
        f"http://{'a.' * 200_000}net/fr/": (f"{'a.' * 200_000}net", "/fr/", "net/fr/"),
        "example.com/en/": ("", "", None),
        "": ("", "", None),
        None: ("", "", None),
    }
    result = judge_urls(
        table([[url] for url in [*cases, *cases]], "url string"), LISTED_URLS
    )
    expected = [
        (url, *match, LISTED_URLS.get(match[2], ALLOW)) for url, match in cases.items()
    ]
    assert_rows(result.select("url", "host", "path", "rule", "verdict"), expected * 2)
    assert "Exchange" not in get_physical_plan(result)


def test_longer_host_breaks_ties_between_equal_length_entries(table):
    urls = table([["http://a.org/x/y"]], "url string")
    assert judge_urls(urls, {"org/x/": ALLOW, "a.org/": BLOCK}).first().rule == "a.org/"
    with pytest.raises(ValueError, match="allow or block"):
        judge_urls(urls, {"org/": "maybe"})


def test_mined_verdicts_match_brute_force(table, many_slices):
    rng = random.Random(21)
    config = MiningConfig(min_support=0.03)
    train_rows = list(generate_labelled_urls(rng, 900))
    test_rows = list(generate_labelled_urls(rng, 400))
    rules = mine_rules(
        table(
            [*train_rows, ("https://casino.example.org/", None)], LABELLED_URLS_SCHEMA
        ),
        config,
    )
    all_rules = reference_mined_rules(train_rows, config)
    assert set(rules) < set(all_rules)
    assert not any("host:example" in rule.tokens for rule in rules)

    result = judge_urls(table(test_rows, LABELLED_URLS_SCHEMA), {}, rules).collect()
    assert_rows(
        result, [(*row, *reference_verdict(row[0], {}, all_rules)) for row in test_rows]
    )
    assert sum((row.verdict == BLOCK) == row.blocked for row in result) > 0.9 * len(
        test_rows
    )


def test_mined_rules_are_independent_of_long_url_threshold(table):
    rng = random.Random(22)
    config = MiningConfig(min_support=0.03)
    paths = [rng.sample("abcdefghi", rng.randint(1, 8)) for _ in range(500)]
    labels = [{"a", "b", "c"} <= set(path) or rng.random() < 0.2 for path in paths]
    rows = [
        (f"http://org/{'/'.join(path)}", blocked)
        for path, blocked in zip(paths, labels)
    ]
    all_rules = reference_mined_rules(rows, config)
    expected = [
        rule
        for rank, rule in enumerate(all_rules)
        if not any(
            set(higher_ranked.tokens) < set(rule.tokens)
            for higher_ranked in all_rules[:rank]
        )
    ]
    assert max(len(rule.tokens) for rule in expected) == config.max_tokens
    for size in (0, 7, 12):
        assert (
            mine_rules(
                table(rows, LABELLED_URLS_SCHEMA), replace(config, basket_tokens=size)
            )
            == expected
        )


def test_mines_rule_from_most_frequent_tokens_of_long_urls(table):
    def make_url(path, param_prefix):
        return f"http://org/{path}?" + "&".join(f"{param_prefix}{n}" for n in range(40))

    labels = {"free/pills": True, "free/books": False, "dear/pills": False}
    rows = [
        (make_url(path, prefix), blocked)
        for path, blocked in labels.items()
        for prefix in "xyz"
    ] * 5
    rules = mine_rules(table(rows, LABELLED_URLS_SCHEMA))
    assert MinedRule(("path:free", "path:pills"), BLOCK, 15, 15) in rules


def test_frequent_long_url_yields_one_rule_per_token_with_exact_counts(table):
    long_url = "http://spam.org/" + "/".join(f"w{n}" for n in range(2_000))
    rows = (
        [(long_url, True)] * 30
        + [("http://good.org/", False)] * 200
        + [(None, False)] * 20
    )
    rules = mine_rules(table(rows, LABELLED_URLS_SCHEMA))
    assert len(rules) == 2_000 + 3
    assert rules[-1] == MinedRule(("host:org",), ALLOW, 200, 230)
    result = judge_urls(table(set(rows), LABELLED_URLS_SCHEMA), {}, rules)
    assert all((row.verdict == BLOCK) == row.blocked for row in result.collect())


@pytest.mark.parametrize(
    "rows", [[], [(None, None), ("", True), ("http://a.org/", False)]]
)
def test_insufficient_labels_allow_all_urls_and_preserve_extra_columns(table, rows):
    extra_cols = ["tokens", "query", "items", "row", "count", "Verdict"]
    urls = table(rows, LABELLED_URLS_SCHEMA).select(
        "*", *(lit("own").alias(name) for name in extra_cols)
    )
    assert mine_rules(urls) == []
    result = judge_urls(urls, {}).select(*extra_cols)
    assert_rows(result, [["own"] * 5 + [ALLOW]] * len(rows))


def test_joins_labels_on_doc_id_in_url_path(table):
    paths = ["1.html", "2/?x=1", "3#4", "4", "5", "9" * 30]
    pages = table(
        [[None], *([f"http://a.org/7/{path}"] for path in paths)], "url string"
    )
    labels = [
        (1, 0, None),
        (2, 1, 1),
        (2, 1, 0),
        (3, 1, None),
        (4, None, None),
        (None, 0, 1),
    ]
    labelled_df = label_urls(
        pages, table(labels, "doc_id long, quality int, toxic int")
    )
    assert_rows(labelled_df.drop("url"), [(1, True), (2, True), (3, False), (4, None)])


def test_job_matches_reference_on_sample_data(spark, sample_dir):
    pages = read_sample_rows(sample_dir, "pages", "page_id", "url")
    labels = read_sample_rows(sample_dir, "labels", "doc_id", "quality", "toxic")
    blocked_by_id = {
        str(doc_id): quality == 0 or toxic == 1 for doc_id, quality, toxic in labels
    }
    url_doc_ids = [
        (url, re.findall(r"\d+", reference_url_parts(url)[1])[-1]) for _, url in pages
    ]
    rules = reference_mined_rules(
        [
            (url, blocked_by_id[doc_id])
            for url, doc_id in url_doc_ids
            if doc_id in blocked_by_id
        ],
        MiningConfig(),
    )
    expected = [
        (page_id, *reference_verdict(url, LISTED_URLS, rules)) for page_id, url in pages
    ]
    assert any(row[-1] for row in expected)
    assert_rows(url_verdicts(spark, sample_dir), expected)
