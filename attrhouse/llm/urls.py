"""Allow or block URLs using host rules and a weighted vocabulary."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple
from urllib.parse import unquote

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from attrhouse.functions.columns import ColumnOrName
from attrhouse.llm.texts import sanitize_text, unwrap_rows
from attrhouse.llm.workers import arrow_column

ALLOW, BLOCK = "allow", "block"

# Terms for which a single match indicates an adult, gambling, pharmacy-spam or malicious site.
STRICT_TERMS = (
    *("porn", "porno", "pornography", "xxx", "hentai", "camgirls", "sexcam"),
    *("onlinecasino", "online-casino", "sportsbook"),
    *("viagra", "cialis", "warez", "keygen"),
)
# Terms that also have benign uses, mapped to their risk weights.
SOFT_TERMS = {
    **dict.fromkeys(
        ["adult", "sex", "sexy", "nude", "nudes", "erotic", "escort", "nsfw"], 0.75
    ),
    **dict.fromkeys(
        ["casino", "bet", "bets", "betting", "gambling", "poker", "jackpot"], 0.75
    ),
    **dict.fromkeys(["spam", "scam", "phishing", "malware", "payday"], 0.75),
    **dict.fromkeys(["ads", "adserver", "affiliate", "popup", "track", "tracker"], 0.5),
    **dict.fromkeys(
        ["dating", "webcam", "slots", "pills", "crack", "torrent", "replica"], 0.5
    ),
    **dict.fromkeys(
        ["free", "cheap", "bonus", "win", "hot", "live", "click", "farm", "x"], 0.25
    ),
}

_VERDICT_TYPE = pa.struct(
    {
        "rule": pa.string(),
        "verdict": pa.string(),
        "strict_hits": pa.int32(),
        "soft_hits": pa.int32(),
        "soft_weight": pa.float64(),
    }
)


class UrlRule(NamedTuple):
    """An allow or block rule for a lowercase host and its subdomains, scoped to a path prefix."""

    verdict: str
    host: str
    path: str


@dataclass(frozen=True)
class UrlVocabulary:
    """Terms and thresholds for blocking URLs.

    A URL is blocked by any strict term, or by at least ``min_soft_hits`` distinct soft terms whose
    total weight reaches ``min_soft_weight``.
    """

    strict: Sequence[str]
    soft: Mapping[str, float]
    min_soft_hits: int = 2
    min_soft_weight: float = 1.0

    def judge(self, url: str) -> tuple[str, int, int, float]:
        """Return the verdict, distinct strict and soft term counts, and total soft term weight."""
        terms = self._terms_in(unquote(url).lower())
        weights = [self.soft[term] for term in sorted(terms - self._strict)]
        strict_hits = len(terms) - len(weights)
        soft_weight = float(sum(weights))
        is_suspicious = (
            len(weights) >= self.min_soft_hits and soft_weight >= self.min_soft_weight
        )
        return (
            BLOCK if strict_hits or is_suspicious else ALLOW,
            strict_hits,
            len(weights),
            soft_weight,
        )

    def _terms_in(self, text: str) -> set[str]:
        """Return the terms that occur in the text with no letter immediately before or after."""
        padded = f" {text} "
        return {
            term
            for end_index, (term, length) in (
                self._automaton.iter(padded) if self._automaton else ()
            )
            if not padded[end_index - length].isalpha()
            and not padded[end_index + 1].isalpha()
        }

    @cached_property
    def _strict(self) -> frozenset[str]:
        return frozenset(self.strict)

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for term in (*self.strict, *self.soft):
            normalized_term = term.strip().lower()
            automaton.add_word(normalized_term, (term, len(normalized_term)))
        automaton.make_automaton()
        return automaton


DEFAULT_VOCABULARY = UrlVocabulary(STRICT_TERMS, SOFT_TERMS)


def url_host(url: ColumnOrName = "url") -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``.

    Returns an empty string if the URL has no ``://``.
    """
    host = F.regexp_extract(sanitize_text(url), "://([^/?#]*)", 1)
    return F.translate(host, ascii_uppercase, ascii_lowercase)


def url_path(url: ColumnOrName = "url") -> Column:
    """Extract the path up to ``?`` or ``#``, or an empty string if the URL has no ``://``."""
    return F.regexp_extract(sanitize_text(url), "://[^/?#]*([^?#]*)", 1)


def classify_urls(
    pages_df: DataFrame,
    rules: Sequence[UrlRule] = (),
    vocabulary: UrlVocabulary = DEFAULT_VOCABULARY,
) -> DataFrame:
    """Classify the ``url`` column, adding ``host``, ``path``, ``rule`` and ``verdict``.

    The matching rule with the longest combined host and path takes precedence; ties go to the
    longer host, then the later rule. If no rule matches, ``rule`` is null and the vocabulary
    determines the verdict. Vocabulary matching is a single case-insensitive pass over the full
    percent-decoded URL, and adds ``strict_hits``, ``soft_hits`` and ``soft_weight``. Null and empty
    URLs are allowed. Each row is classified independently, including duplicates.
    """
    if invalid_rules := [rule for rule in rules if rule.verdict not in (ALLOW, BLOCK)]:
        raise ValueError(f"A rule must allow or block: {invalid_rules[0]}")
    rules_by_host: dict[str, dict[str, UrlRule]] = {}
    for rule in rules:
        rules_by_host.setdefault(rule.host, {})[rule.path] = rule
    max_labels = max((host.count(".") + 1 for host in rules_by_host), default=0)

    def classify_url(url: str, host: str, path: str) -> tuple:
        labels = host.rsplit(".", max_labels)
        domains = (".".join(labels[start:]) for start in range(len(labels)))
        candidates = (
            rule
            for domain in domains
            for rule in rules_by_host.get(domain, {}).values()
        )
        matching_rules = (rule for rule in candidates if path.startswith(rule.path))
        rule = max(matching_rules, key=lambda r: len(r.host + r.path), default=None)
        verdict, *hits = vocabulary.judge(url)
        return (
            (rule.host + rule.path, rule.verdict, *hits)
            if rule
            else (None, verdict, *hits)
        )

    def classify_batch(urls: pa.Array, hosts: pa.Array, paths: pa.Array) -> pa.Array:
        results = map(
            classify_url, urls.to_pylist(), hosts.to_pylist(), paths.to_pylist()
        )
        return pa.array(list(results), _VERDICT_TYPE)

    schema = "rule STRING, verdict STRING, strict_hits INT, soft_hits INT, soft_weight DOUBLE"
    url_parts = {"host": F.col("host"), "path": F.col("path")}
    classification = arrow_column(
        classify_batch, schema, sanitize_text("row.url"), *url_parts.values()
    )
    classified_df = (
        pages_df.select(F.struct("*").alias("row"))
        .withColumns({"host": url_host("row.url"), "path": url_path("row.url")})
        .withColumn("found", classification)
    )
    return unwrap_rows(
        classified_df,
        **url_parts,
        **{name: F.col("found")[name] for name in _VERDICT_TYPE.names},
    )
