"""Tests for URL filtering by host rules and weighted vocabulary. All URLs are synthetic."""

import random
import re

import pyarrow as pa
import pytest

from attrhouse.llm.queries import URL_RULES
from attrhouse.llm.urls import DEFAULT_VOCABULARY, UrlRule, UrlVocabulary, classify_urls
from tests.helpers import collect_sorted_rows
from tests.llm.corpora import table, with_conflicting_columns


def pages(spark, urls):
    return table(spark, enumerate(urls), page_id=pa.int64(), url=pa.string())


def test_applies_longest_matching_rule_and_falls_back_to_vocabulary(spark):
    long_host = "a." * 50_000 + "net"
    cases = [
        (None, "", "", None, "allow"),
        (None, "", "", None, "allow"),
        ("example.com/en/", "", "", None, "allow"),
        ("http://example.com", "example.com", "", None, "allow"),
        ("http://example.com?to=/en/", "example.com", "", None, "allow"),
        (
            "http://M.Example.COM/en/1#x",
            "m.example.com",
            "/en/1",
            "example.com/en/",
            "block",
        ),
        (
            "x://a.www.example.com/en/",
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        ("http://myexample.com/en/", "myexample.com", "/en/", "com/", "allow"),
        ("http://example.com/EN/xxx", "example.com", "/EN/xxx", "com/", "allow"),
        ("http://net/es/\n?u=http://b.com/", "net", "/es/\n", "net/es/", "block"),
        ("http://É.net:80/es/", "É.net:80", "/es/", None, "allow"),
        ("http://free-bets.example.org/", "free-bets.example.org", "/", None, "block"),
        (f"://{long_host}/fr/", long_host, "/fr/", "net/fr/", "block"),
    ]
    pages_df = with_conflicting_columns(pages(spark, [case[0] for case in cases]))
    classified_df = classify_urls(pages_df, URL_RULES)
    actual = collect_sorted_rows(
        classified_df, "page_id", "url", "host", "path", "rule", "verdict", "found"
    )
    assert actual == [(page_id, *case, "theirs") for page_id, case in enumerate(cases)]


def test_rule_length_ties_prefer_longer_host_then_later_rule(spark):
    rules = [
        UrlRule("block", "a.org", "/"),
        UrlRule("allow", "a.org", "/"),
        UrlRule("block", "org", "/x/"),
    ]
    classified_df = classify_urls(pages(spark, ["http://a.org/x/"]), rules)
    assert collect_sorted_rows(classified_df, "rule", "verdict") == [
        ("a.org/", "allow")
    ]
    with pytest.raises(ValueError, match="allow or block"):
        classify_urls(pages(spark, []), [UrlRule("deny", "org", "/")])


@pytest.mark.parametrize(
    ("url", "verdict"),
    [
        ("http://example.org/XXX", "block"),
        ("http://example.org/%78xx7", "block"),
        ("http://essex.example.org/specialist/alphabets", "allow"),
        ("http://casino.example.org/casino/casino", "allow"),
        ("http://example.org/adult-education", "allow"),
        ("http://example.org/free-live-music", "allow"),
        ("http://casino.example.org/?bonus=1", "block"),
    ],
)
def test_blocks_on_one_strict_term_or_multiple_high_weight_soft_terms(url, verdict):
    assert DEFAULT_VOCABULARY.judge(url)[0] == verdict


def test_automaton_matches_per_term_regex_search():
    soft_terms = dict.fromkeys(["a", "ab", "b-a", "aba", "ba"], 0.5)
    vocabulary = UrlVocabulary(["bb"], soft_terms)
    rng = random.Random(1)
    for _ in range(2000):
        url = "".join(rng.choices("aabb-/1é", k=rng.randrange(12)))
        hits = {
            term
            for term in [*soft_terms, "bb"]
            if re.search(f"(?<![abé]){term}(?![abé])", url)
        }
        assert vocabulary.judge(url)[1:3] == ("bb" in hits, len(hits - {"bb"}))
    assert UrlVocabulary([], {}).judge("anything") == ("allow", 0, 0, 0)
