"""Language identification for web pages, combining four sources of evidence with Bayes' rule.

    P(language | page)  ∝  P(text | language) · P(declared | language) · P(language | host)

The text likelihood comes from a trigram model. The other two factors, the reliability of each
declared language and the language distribution of each host, are estimated by summing the pages'
text-only posteriors. Priors are smoothed hierarchically: host towards domain, domain towards suffix
(TLD), and suffix towards the crawl-wide prior, weighted towards the language of a country-code TLD.
"""

import json
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from html import unescape
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from attrhouse.llm.texts import normalize_texts, sanitize_text, unwrap_rows
from attrhouse.llm.urls import url_host
from attrhouse.llm.workers import Batches, arrow_column, map_batches
from attrhouse.operators.skew import HotKeys, salted_join
from attrhouse.session import materialize

UNDETERMINED = "und"

TRIGRAM_BITS = 16
# Together with the number of trigram buckets, this caps the model size at 64 MB.
MAX_LANGUAGES = 256
# Interpolation weight for smoothing each language's trigram distribution towards the overall mean.
POOLED_WEIGHT = 0.05
# Strength of the parent level's prior, as a pseudocount of pages.
PRIOR_PAGES = 10.0
# Prior weights for the declared language and the TLD, which observed pages can outweigh.
DECLARATION_WEIGHT = 0.9
SUFFIX_WEIGHT = 0.6

# TLDs grouped by the dominant language of their sites.
SUFFIXES_BY_LANGUAGE = {
    "de": ("de", "at", "ch", "li"),
    "en": ("uk", "us", "au", "nz", "ie", "gov", "edu"),
    "es": ("es", "mx", "ar", "cl", "pe", "ve"),
    "fr": ("fr", "mc", "sn", "re"),
    "it": ("it", "sm"),
    "ja": ("jp",),
    "nl": ("nl",),
    "pl": ("pl",),
    "pt": ("pt", "br"),
    "ru": ("ru", "su"),
    "zh": ("cn", "tw", "hk"),
}

# Matches comments, boilerplate elements and all other tags. An unclosed comment or boilerplate
# element matches to the end of the input.
_MARKUP_PATTERN = r"(?is)<(?:!--.*?(?:-->|\z)|(script|style|nav|footer|aside)\b.*?(?:</\1\s*>|\z)|[^<>]*+>)"
# Capture the primary language subtag from <html lang>, falling back to a content-language <meta>.
_DECLARATION_PATTERNS = (
    r"""(?i)<html\b[^<>]*?[\s:]lang\s*=\s*["']?\s*([a-z]{2,3})(?![a-z])""",
    r"""(?i)<meta\b(?=[^<>]*?content-language)[^<>]*?\scontent\s*=\s*["']?([a-z]{2,3})(?![a-z])""",
)
# Second-level public suffixes under country-code TLDs, as in example.co.uk.
_SECOND_LEVEL_SUFFIX_PATTERN = r"\.(ac|co|com|edu|gov|ne|net|or|org)\.[a-z]{2}$"
_VOTE_COLUMNS = ("suffix_votes", "domain_votes", "host_votes", "vote")


@dataclass(frozen=True)
class LanguageModel:
    """The log-probability of each hashed byte trigram (rows) in each language (columns)."""

    languages: Sequence[str]
    log_probabilities: np.ndarray

    @classmethod
    def train(cls, docs: DataFrame) -> "LanguageModel":
        """Train on trigram counts from the full ``text`` of every row with a non-null ``lang``."""
        labelled = docs.select("lang", sanitize_text().alias("text")).where(
            "lang IS NOT NULL"
        )
        if labelled.select("lang").distinct().count() > MAX_LANGUAGES:
            raise ValueError(
                f"A model can tell at most {MAX_LANGUAGES} languages apart"
            )
        partial = map_batches(
            labelled, _count_trigrams, "lang STRING, bucket BIGINT, n BIGINT"
        )
        totals = partial.groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow()
        languages, language_idx = np.unique(
            totals["lang"].to_numpy(), return_inverse=True
        )
        counts = np.zeros((2**TRIGRAM_BITS, len(languages)), np.float32)
        counts[totals["bucket"].to_numpy(), language_idx] = totals["n"].to_numpy()
        if not len(languages):
            return cls([UNDETERMINED], np.zeros((len(counts), 1), np.float32))
        probs = counts / counts.sum(axis=0)
        smoothed = (1 - POOLED_WEIGHT) * probs + POOLED_WEIGHT * probs.mean(
            axis=1, keepdims=True
        )
        # Trigrams unseen in every language contribute nothing to any score.
        return cls(languages.tolist(), np.log(np.where(smoothed > 0, smoothed, 1)))

    def log_likelihoods(self, texts: pa.Array) -> np.ndarray:
        """Return log-likelihoods with one row per text and one column per language.

        Scores are divided by three because each byte appears in three trigrams.
        """
        scores = [
            self.log_probabilities[buckets].T.astype(np.float64) @ counts
            for buckets, counts in map(_trigram_counts, normalize_texts(texts))
        ]
        return np.reshape(scores, (-1, len(self.languages))) / 3


def parse_pages(pages: DataFrame) -> DataFrame:
    """Replace ``url`` and ``html`` with the visible ``text``, ``host`` and ``declared_language``.

    Malformed HTML is parsed on a best-effort basis. A missing text or host becomes an empty string,
    and a missing language declaration becomes null.
    """

    def unescape_html(texts: pa.Array) -> pa.Array:
        return pa.array([unescape(text) for text in texts.to_pylist()], pa.string())

    html = sanitize_text("html")
    # Strip numeric references of over eight digits too: no code point is that large, and Python
    # refuses to parse very long integers.
    visible_text = F.regexp_replace(html, f"{_MARKUP_PATTERN}|&#[0-9]{{9,}}", " ")
    declared = (
        F.get(F.regexp_extract_all(html, F.lit(pattern)), 0)
        for pattern in _DECLARATION_PATTERNS
    )
    hostname = F.substring_index(F.substring_index(url_host(), "@", -1), ":", 1)
    columns = {
        "text": arrow_column(unescape_html, "STRING", visible_text),
        "host": F.rtrim(hostname, F.lit(".")),
        "declared_language": F.lower(F.coalesce(*declared)),
    }
    return pages.withColumns(columns).drop("url", "html")


def identify_languages(
    pages: DataFrame,
    model: LanguageModel,
    suffixes: Mapping[str, Sequence[str]] = SUFFIXES_BY_LANGUAGE,
) -> DataFrame:
    """Predict each page's ``language`` from its ``text``, ``host`` and ``declared_language``.

    Drops ``text`` and also adds ``confidence``, the posterior probability of the prediction, and
    ``text_language``, the prediction from the full text alone (null for null or empty text). A null
    or empty text, host or declaration is ignored and the remaining evidence is used, falling back
    to the most common language across all rows. Ties are broken alphabetically, and an untrained
    model predicts ``und``. Every row is counted and returned, including duplicates.
    """
    evidence = materialize(_compute_page_evidence(pages, model))
    crawl_prior, declaration_likelihoods = _compute_crawl_statistics(
        evidence, model.languages
    )

    df = salted_join(
        evidence, _aggregate_host_votes(evidence, len(model.languages)), ["host"]
    )
    df = df.withColumn("prior", _country_prior(crawl_prior, model.languages, suffixes))
    for level_col, child_col in pairwise(_VOTE_COLUMNS):
        df = df.withColumn("prior", _smooth_votes(level_col, child_col))
        df = df.withColumn("prior", _normalize("prior"))

    declared = _array_literal(declaration_likelihoods)[_declared_index(model.languages)]
    log_context = F.zip_with(
        "prior", declared, lambda prior, likelihood: F.log(prior * likelihood)
    )
    df = df.withColumn(
        "joint", F.zip_with(log_context, "log_likelihood", lambda a, b: a + b)
    )
    df = df.withColumn("best", F.array_max("joint"))
    normalizer = F.aggregate(
        "joint", F.lit(0.0), lambda acc, x: acc + F.exp(x - F.col("best"))
    )

    def argmax_language(scores_col: str) -> Column:
        position = F.array_position(scores_col, F.array_max(scores_col))
        return F.lit(list(model.languages))[position - 1]

    return unwrap_rows(
        df,
        language=argmax_language("joint"),
        confidence=1 / normalizer,
        text_language=F.when(F.array_max("vote") > 0, argmax_language("vote")),
    )


def _compute_page_evidence(pages: DataFrame, model: LanguageModel) -> DataFrame:
    """Score each page. ``vote`` is the text-only posterior, or zeros if there is no evidence."""
    broadcast_model = pages.sparkSession.sparkContext.broadcast(model)

    def score_texts(texts: pa.Array) -> pa.Array:
        scores = broadcast_model.value.log_likelihoods(texts)
        votes = np.exp(scores - scores.max(axis=1, keepdims=True))
        votes *= scores.any(axis=1, keepdims=True) / votes.sum(axis=1, keepdims=True)
        offsets = np.arange(len(scores) + 1) * scores.shape[1]
        columns = [
            pa.ListArray.from_arrays(offsets, matrix.ravel())
            for matrix in (scores, votes)
        ]
        return pa.StructArray.from_arrays(columns, ["log_likelihood", "vote"])

    text_scores = arrow_column(
        score_texts, "log_likelihood ARRAY<DOUBLE>, vote ARRAY<DOUBLE>", sanitize_text()
    )
    return pages.select(
        F.struct("*").dropFields("text").alias("row"),
        sanitize_text("host").alias("host"),
        F.substring_index(sanitize_text("host"), ".", -1).alias("suffix"),
        "declared_language",
        text_scores.alias("weighed"),
    ).select("row", "host", "suffix", "declared_language", "weighed.*")


def _aggregate_host_votes(evidence: DataFrame, n_langs: int) -> DataFrame:
    """Return one row per host with vote totals at the host, domain and suffix levels."""
    domain = F.when(
        F.col("host").rlike(_SECOND_LEVEL_SUFFIX_PATTERN),
        F.substring_index("host", ".", -3),
    )
    hosts = materialize(
        evidence.groupBy("host", "suffix")
        .agg(_sum_arrays("vote", n_langs).alias("host_votes"))
        .withColumn("domain", domain.otherwise(F.substring_index("host", ".", -2)))
    )
    votes = hosts
    for level in ("domain", "suffix"):
        sums = hosts.groupBy(level).agg(
            _sum_arrays("host_votes", n_langs).alias(f"{level}_votes")
        )
        votes = salted_join(
            votes, materialize(sums), [level], hot=HotKeys(hosts, [level])
        )
    return materialize(votes.drop("domain", "suffix"))


def _country_prior(
    crawl_prior: np.ndarray,
    languages: Sequence[str],
    suffixes: Mapping[str, Sequence[str]],
) -> Column:
    """Return the crawl-wide prior, weighted towards the language of the page's TLD, if any."""
    suffix_cases = (
        F.when(F.col("suffix").isin(*suffixes.get(language, ())), idx)
        for idx, language in enumerate(languages)
    )
    prior_idx = F.coalesce(*suffix_cases, F.lit(len(languages)))
    suffix_priors = (1 - SUFFIX_WEIGHT) * crawl_prior + SUFFIX_WEIGHT * np.eye(
        len(languages)
    )
    return _array_literal(np.vstack([suffix_priors, crawl_prior]))[prior_idx]


def _smooth_votes(level_col: str, child_col: str) -> Column:
    """Smooth a level's votes by adding the parent level's ``prior`` as pseudocounts.

    Votes of the page's own group, ``child_col``, are subtracted to avoid double counting them.
    """
    sibling_votes = F.zip_with(
        level_col, child_col, lambda total, child: F.abs(total - child)
    )
    smoothed = F.zip_with(
        sibling_votes, "prior", lambda votes, prior: votes + PRIOR_PAGES * prior
    )
    return F.when(F.col("host") != "", smoothed).otherwise(F.col("prior"))


def _compute_crawl_statistics(
    evidence: DataFrame, languages: Sequence[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate P(language) and P(declared | language).

    The latter has a first row for no declaration, followed by one row per declared language.
    """
    n_langs = len(languages)
    votes = np.zeros((n_langs + 1, n_langs))
    by_declared = evidence.groupBy(_declared_index(languages)).agg(
        _sum_arrays("vote", n_langs)
    )
    for declared_idx, sums in by_declared.collect():
        votes[declared_idx] = sums
    totals = votes.sum(axis=0) + PRIOR_PAGES / n_langs
    confusion_prior = (
        DECLARATION_WEIGHT * np.eye(n_langs) + (1 - DECLARATION_WEIGHT) / n_langs
    )
    confusion = votes[1:] + PRIOR_PAGES * confusion_prior
    return totals / totals.sum(), np.vstack(
        [np.ones(n_langs), confusion / confusion.sum(axis=0)]
    )


def _declared_index(languages: Sequence[str]) -> Column:
    """Return the declared language's 1-based index, or 0 if missing or unknown to the model."""
    return F.zeroifnull(
        F.array_position(F.lit(list(languages)), F.col("declared_language"))
    )


def _sum_arrays(array_col: str, size: int) -> Column:
    return F.array(*(F.sum(F.col(array_col)[idx]) for idx in range(size)))


def _normalize(array_col: str) -> Column:
    return F.aggregate(
        array_col,
        F.lit(0.0),
        lambda acc, x: acc + x,
        lambda total: F.transform(array_col, lambda x: x / total),
    )


def _array_literal(values: np.ndarray) -> Column:
    """Embed a vector or matrix as a single literal in the query plan."""
    data_type = "ARRAY<" * values.ndim + "DOUBLE" + ">" * values.ndim
    return F.from_json(F.lit(json.dumps(values.tolist())), data_type)


def _trigram_counts(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return trigram hash buckets and counts for the space-padded words of a normalized text."""
    codes = np.frombuffer(
        b" %b " % text.translate(None, b"0123456789"), np.uint8
    ).astype(np.uint32)
    trigrams = (codes[:-2] << 16 | codes[1:-1] << 8 | codes[2:])[
        codes[1:-1] != ord(" ")
    ]
    return np.unique(
        trigrams * np.uint32(0x9E3779B1) >> (32 - TRIGRAM_BITS), return_counts=True
    )


def _count_trigrams(batches: Batches) -> Batches:
    totals = defaultdict(lambda: np.zeros(2**TRIGRAM_BITS, np.int64))
    for batch in batches:
        for language, text in zip(
            batch["lang"].to_pylist(), normalize_texts(batch["text"])
        ):
            buckets, counts = _trigram_counts(text)
            totals[language][buckets] += counts
    for language, counts in totals.items():
        buckets = np.flatnonzero(counts)
        labels = pa.repeat(language, len(buckets))
        yield pa.record_batch({"lang": labels, "bucket": buckets, "n": counts[buckets]})
