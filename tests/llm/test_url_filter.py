"""Tests for URL filtering. All URLs are synthetic."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from dimlake.llm.queries import SITE_RULES, url_verdicts
from dimlake.llm.url_filter import SiteRule, Vocabulary, classify_urls
from tests.llm.support import collect_by_id, read_corpus_rows
from tests.support import to_multiset, frame, physical_plan

# Maps each URL to its expected (host, path, rule, verdict).
CASES = {
    "http://A.Example.ORG/es/x?y": (
        "a.example.org",
        "/es/x",
        "example.org/es/",
        "block",
    ),
    "http://example.org/en/12#z": (
        "example.org",
        "/en/12",
        "example.org/en/1",
        "block",
    ),
    "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
    "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
    "http://casino.org/": ("casino.org", "/", "org/", "allow"),
    "http://casino.org": ("casino.org", "", None, "block"),
    "http://a.org:80/": ("a.org:80", "/", None, "allow"),
    "x://É.com/de/\n?u=http://b.org/": ("É.com", "/de/\n", "com/de/", "block"),
    "http://a.com?/de/": ("a.com", "", None, "allow"),
    "http://sussex.net/free/specialist": (
        "sussex.net",
        "/free/specialist",
        None,
        "allow",
    ),
    "http://a.net/free/free-FREE": ("a.net", "/free/free-FREE", None, "allow"),
    "http://free.net/?q=bets24": ("free.net", "/", None, "block"),
    "http://a.net/%43asino": ("a.net", "/%43asino", None, "block"),
    "casino": ("", "", None, "block"),
    "example.org/es/": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}


def pages(spark, urls):
    return frame(spark, "url string", [(url,) for url in urls])


def count_matching_terms(url, terms):
    return sum(bool(re.search(f"(?<![a-z]){term}(?![a-z])", url)) for term in terms)


def test_site_rules_take_precedence_over_term_matches(spark):
    rows_by_url = collect_by_id(classify_urls(pages(spark, CASES), SITE_RULES))
    assert {url: row[1:5] for url, row in rows_by_url.items()} == CASES


def test_overlapping_term_counts_match_brute_force(spark):
    rng = random.Random(0)
    vocabulary = Vocabulary(
        strict=["aba", "b-b"], soft=["a", "ab", "ba", "a-b"], soft_limit=3
    )
    urls = {"".join(rng.choices("aabb-/1", k=k % 16)) for k in range(2000)}
    for url, row in collect_by_id(
        classify_urls(pages(spark, urls), vocabulary=vocabulary)
    ).items():
        n_strict = count_matching_terms(url, vocabulary.strict)
        n_soft = count_matching_terms(url, vocabulary.soft)
        assert row[-3:] == (
            "block" if n_strict or n_soft >= 3 else "allow",
            n_strict,
            n_soft,
        )


def test_rule_tie_break_prefers_longer_host_then_block(spark):
    rules = [SiteRule("block", "net", "/ab"), SiteRule("allow", "a.net", "/")]
    rules += [SiteRule("block", "b.net"), SiteRule("allow", "B.net")]
    result = classify_urls(
        pages(spark, ["x://a.net/ab", "x://b.net"]), rules, Vocabulary([], [])
    )
    assert to_multiset(result, "rule", "verdict") == Counter(
        [("a.net/", "allow"), ("b.net", "block")]
    )
    with pytest.raises(ValueError):
        SiteRule("maybe", "net")


def test_handles_long_urls_duplicates_conflicting_columns_and_empty_input(spark):
    url = "http://" + "a." * 200_000 + "net/" + "b/" * 200_000 + "casino"
    input_df = pages(spark, [url, url]).withColumns(
        {"host": F.lit(1), "judgement": F.lit(2)}
    )
    actual = to_multiset(
        classify_urls(input_df, SITE_RULES), F.length("host"), "judgement", "verdict"
    )
    assert actual == Counter({(400_003, 2, "block"): 2})
    assert classify_urls(pages(spark, [])).count() == 0


def test_query_matches_brute_force_without_shuffle(spark, corpus_dir):
    result = url_verdicts(spark, corpus_dir)
    vocabulary = Vocabulary()
    rows_by_id = collect_by_id(result)
    for page in read_corpus_rows(corpus_dir, "pages"):
        url = page["url"]
        host, path = re.search("://([^/?#]*)([^?#]*)", url).groups()
        matching_rules = [
            (rule.host + rule.path, rule.verdict)
            for rule in SITE_RULES
            if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
        ]
        is_flagged = (
            count_matching_terms(url, vocabulary.strict)
            or count_matching_terms(url, vocabulary.soft) > 1
        )
        term_verdict = "block" if is_flagged else "allow"
        expected = max(
            matching_rules, key=lambda rule: len(rule[0]), default=(None, term_verdict)
        )
        assert rows_by_id[page["page_id"]][1:5] == (host, path, *expected)
    assert "Exchange" not in physical_plan(result)
