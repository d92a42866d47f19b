"""Detect and redact credentials using only built-in Spark functions.

Regex patterns detect secrets with known formats. For other secrets, each long run of a character
class is a candidate, and is flagged if any sliding window reaches the entropy of random text in
that class. Each window step updates two character counts. An allow-list suppresses false positives
from entropy detection; it never suppresses pattern matches.
"""

import math
import re
import string
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from attrhouse.functions.columns import ColumnOrName
from attrhouse.llm.texts import sanitize_text

ENTROPY_KIND = "entropy"
REDACTED = "[REDACTED]"

Measure = Callable[[Column], Column]


@dataclass(frozen=True)
class SecretPattern:
    """A known secret format. Capture ``group`` must have at least ``min_length`` characters."""

    kind: str
    regex: str
    group: int = 0
    min_length: int = 1

    def accepts(self, match: Column) -> Column:
        """Return whether a regex match is long enough to count as a secret."""
        return (
            F.length(F.regexp_extract(match, self.regex, self.group)) >= self.min_length
        )


@dataclass(frozen=True)
class CharacterClass:
    """An alphabet whose runs are flagged if any ``window`` reaches ``min_bits`` per character."""

    alphabet: str
    window: int
    min_bits: float

    @property
    def regex(self) -> str:
        """Regex matching maximal runs of at least ``window`` characters."""
        char_pattern = f"[{re.escape(self.alphabet)}]"
        return f"(?<!{char_pattern}){char_pattern}{{{self.window},}}"


# Assignments to credential-like names, cloud access key IDs, and long hexadecimal strings.
PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_length=12,
    ),
    SecretPattern("access", "AKIA[A-Z0-9]{14,}"),
    SecretPattern("hex", "[0-9a-f]{16,}"),
)

# Random windows average 3.5 and 4.25 bits; the thresholds are about two standard deviations lower.
CHARACTER_CLASSES = (
    CharacterClass(string.hexdigits, window=24, min_bits=3.1),
    CharacterClass(
        string.ascii_letters + string.digits + "+/_-", window=24, min_bits=4.0
    ),
)

# Entropy candidates matching any of these patterns are ignored.
ALLOW_LIST = (
    "^[0-9+/_-]+$",  # numbers and dates
    "^[A-Z+/_-]+$",  # uppercase words
    "^(?!.*([0-9]|[A-Z]{2}))",  # other words, paths and camel-case names
    "^(?!.*[A-Za-z][0-9]+[A-Za-z])(?:[A-Za-z0-9]*+[/_-]){3}",  # slugs and paths with numbers
    r"^\p{XDigit}{8}(-\p{XDigit}{4}){3}-\p{XDigit}{12}$",  # UUIDs
    "^sha(1|256|384|512)-",  # integrity digests
    "(?i:example|placeholder|changeme|abcdefghij|0123456789)",  # placeholders and sequences
)


@dataclass(frozen=True)
class SecretScanner:
    """Column functions that scan full texts of any length. Null and empty texts have no secrets.

    Rows are scanned independently, so there is no shuffle and duplicate rows are preserved.
    """

    patterns: Sequence[SecretPattern] = PATTERNS
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES
    allow_list: Sequence[str] = ALLOW_LIST

    def spans(self, text: ColumnOrName = "text") -> Column:
        """Return detected secrets as an array of ``kind``, ``start`` and ``end`` structs.

        Offsets are zero-based code points, with ``end`` exclusive. Matches of one pattern are
        leftmost and non-overlapping; spans of different kinds may overlap. Spans are sorted by
        start, then by pattern order, with entropy matches last.
        """
        return _let(
            sanitize_text(text), lambda sanitized: self._spans(sanitized, F.length)
        )

    def redact(self, text: ColumnOrName = "text", marker: str = REDACTED) -> Column:
        """Replace secrets with ``marker``, merging overlapping spans. Nulls are preserved."""

        def redact_text(sanitized: Column) -> Column:
            spans = self._spans(sanitized, F.octet_length)
            return _let(
                spans, lambda byte_spans: _replace_spans(sanitized, byte_spans, marker)
            )

        return F.when(F.isnotnull(text), _let(sanitize_text(text), redact_text))

    def _spans(self, text: Column, length_fn: Measure) -> Column:
        detectors = [
            (pattern.kind, pattern.regex, pattern.accepts) for pattern in self.patterns
        ]
        detectors += [
            (ENTROPY_KIND, charset.regex, self._is_random(charset))
            for charset in self.classes
        ]
        kinds = [kind for kind, _, _ in detectors]
        span_arrays = [
            _find_matches(text, regex, predicate, kinds.index(kind), length_fn)
            for kind, regex, predicate in detectors
        ]
        distinct_spans = _let(
            F.sort_array(F.concat(*span_arrays)),
            lambda spans: F.filter(
                spans, lambda span, i: ~span.eqNullSafe(F.get(spans, i - 1))
            ),
        )
        return F.transform(
            distinct_spans,
            lambda span: _struct(
                kind=F.lit(kinds)[span["kind"]], start=span["start"], end=span["end"]
            ),
        )

    def _is_random(self, charset: CharacterClass) -> Callable[[Column], Column]:
        allow_regex = (
            "|".join(f"(?:{pattern})" for pattern in self.allow_list) or "(?!)"
        )
        return lambda candidate: F.when(candidate.rlike(allow_regex), False).otherwise(
            peak_entropy(candidate, charset.alphabet, charset.window)
            >= charset.min_bits
        )


def peak_entropy(candidate: Column, alphabet: str, window: int) -> Column:
    """Return the candidate's maximum sliding-window Shannon entropy, in bits per character.

    The candidate must be a run of characters from ``alphabet``. With counts c, a window of w
    characters has log2(w) - sum(c * log2(c)) / w bits. Each step removes one character, adds one,
    and updates the sum for those two counts. Returns null for a run shorter than the window.
    """
    terms = [count * math.log2(count) if count else 0.0 for count in range(window + 1)]
    deltas = F.lit([0.0, *(higher - lower for lower, higher in zip(terms, terms[1:]))])

    def slide_window(state: Column, step: Column) -> Column:
        # Symbol 0 is a sentinel for the outgoing character while the first window fills.
        counts = state["counts"]
        outgoing = step["leaving"]
        incoming = step["entering"]
        incoming_count = counts[incoming] + _indicator(incoming != outgoing)
        total = (
            state["total"]
            + deltas[incoming_count]
            - deltas[F.greatest(counts[outgoing], F.lit(0))]
        )
        new_counts = F.transform(
            counts,
            lambda n, i: n + _indicator(i == incoming) - _indicator(i == outgoing),
        )
        min_total = F.when(step["full"], F.least(state["least"], total))
        return _struct(counts=new_counts, total=total, least=min_total)

    def build_steps(symbols: Column) -> Column:
        return F.transform(
            symbols,
            lambda symbol, i: _struct(
                entering=symbol,
                leaving=F.coalesce(F.get(symbols, i - window), F.lit(0)),
                full=i >= window - 1,
            ),
        )

    symbols = F.transform(
        F.split(candidate, ""), lambda char: F.instr(F.lit(alphabet), char)
    )
    initial_state = _struct(
        counts=F.array_repeat(F.lit(0), len(alphabet) + 1),
        total=F.lit(0.0),
        least=F.lit(None).cast("double"),
    )
    min_total = F.aggregate(_let(symbols, build_steps), initial_state, slide_window)[
        "least"
    ]
    # Round off floating-point drift so a window exactly at the threshold matches at any position.
    return F.round(math.log2(window) - min_total / window, 9)


def _find_matches(
    text: Column,
    regex: str,
    predicate: Callable[[Column], Column],
    kind: int,
    length_fn: Measure,
) -> Column:
    """Return ``start``, ``kind`` and ``end`` for each regex match that satisfies ``predicate``.

    Spark provides the matches and the gaps between them; offsets are their cumulative lengths.
    """

    def build_spans(matches: Column) -> Column:
        gaps = F.slice(F.split(text, regex), 1, F.size(matches))
        lengths = F.zip_with(
            gaps, matches, lambda gap, match: length_fn(gap) + length_fn(match)
        )
        spans = F.zip_with(
            matches,
            _prefix_scan(lengths, lambda acc, x: acc + x),
            lambda match, end: F.when(
                predicate(match),
                _struct(start=end - length_fn(match), kind=F.lit(kind), end=end),
            ),
        )
        return F.when(F.size(matches) > 0, F.array_compact(spans)).otherwise(F.array())

    return _let(F.regexp_extract_all(text, F.lit(regex), 0), build_spans)


def _replace_spans(text: Column, spans: Column, marker: str) -> Column:
    """Replace sorted spans with ``marker``, slicing by byte offset to avoid counting characters."""

    def extract_unredacted_segments(text_bytes: Column) -> Column:
        starts = F.concat(F.array(F.lit(0)), _prefix_scan(spans["end"], F.greatest))
        ends = F.array_append(spans["start"], F.length(text_bytes))
        return F.zip_with(
            starts,
            ends,
            lambda start, end: F.when(
                start <= end,
                F.substring(text_bytes, start + 1, end - start).cast("string"),
            ),
        )

    redacted = F.array_join(
        _let(text.cast("binary"), extract_unredacted_segments), marker
    )
    return F.when(F.size(spans) > 0, redacted).otherwise(text)


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute running sums or maxima of non-negative values (Hillis-Steele scan, O(n log n))."""

    def scan_step(acc: Column, step: Column) -> Column:
        offset = F.pow(2, step).cast("int")
        zero = F.lit(0)
        return F.transform(
            acc,
            lambda value, i: combine(F.coalesce(F.get(acc, i - offset), zero), value),
        )

    def scan(array: Column) -> Column:
        return F.aggregate(
            F.sequence(F.lit(0), F.log2(F.size(array)).cast("int")), array, scan_step
        )

    return _let(values, scan)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even with repeated or nested references."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def _struct(**fields: Column) -> Column:
    return F.struct(*(value.alias(name) for name, value in fields.items()))


def _indicator(condition: Column) -> Column:
    return condition.cast("int")
