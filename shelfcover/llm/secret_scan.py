"""Detect credentials using known regex patterns and character entropy.

All checks are row-level column expressions, so a scan is a single pass with no shuffle.
"""

from __future__ import annotations

import math
import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_position,
    array_repeat,
    array_sort,
    char,
    col,
    concat,
    concat_ws,
    least,
    length,
    lit,
    log2,
    overlay,
    regexp_extract,
    regexp_extract_all,
    sequence,
    signum,
    size,
    split,
    struct,
    substr,
    transform,
    when,
    zip_with,
)

from shelfcover.llm.corpus import select_texts


@dataclass(frozen=True)
class PatternRule:
    """A regex for a known secret format. Capture `group` needs at least `min_length` characters."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


@dataclass(frozen=True)
class EntropyRule:
    """Flags runs of an ASCII character class in which any `window` reaches `min_bits` of entropy."""

    kind: str
    characters: str
    window: int
    min_bits: float

    def __post_init__(self) -> None:
        if not 1 < self.window < 128:
            raise ValueError("a window has 2 to 127 characters")


PATTERN_RULES = (
    PatternRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_length=8,
    ),
    PatternRule("access", r"AKIA[A-Z0-9]{12,}"),
    PatternRule("hex", r"[0-9a-f]{32,}"),
)

# A random 24-character string has about 3.45 bits of entropy per character in hex, 4.25 in Base64.
ENTROPY_RULES = (
    EntropyRule("entropy_hex", "[0-9A-Fa-f]", window=24, min_bits=3.0),
    EntropyRule("entropy_base64", "[A-Za-z0-9+/_-]", window=24, min_bits=4.0),
)

# Common high-entropy false positives: words and identifiers without digits, plain numbers,
# UUIDs, integrity hashes, placeholders and sequential characters.
ALLOWLIST_PATTERNS = (
    r"^[^0-9]*$",
    r"^[0-9]*$",
    r"^\p{XDigit}{8}(-\p{XDigit}{4}){3}-\p{XDigit}{12}$",
    r"^sha(1|256|384|512)-",
    r"(?i)example|placeholder|changeme",
    r"(?i)abcdefghij|0123456789",
)

# Sums of count * log2(count) use fixed-point arithmetic to avoid drift as the window slides.
_FIXED_POINT_SCALE = 2**32


def scan(
    docs: DataFrame,
    pattern_rules: Sequence[PatternRule] = PATTERN_RULES,
    alphabets: Sequence[EntropyRule] = ENTROPY_RULES,
    allowed: Sequence[str] = ALLOWLIST_PATTERNS,
) -> DataFrame:
    """Return each row's `doc_id` and secret `spans`: structs of `kind`, `start`, `end` and `bits`.

    Offsets are in code points, with exclusive ends. Matches are leftmost and can overlap only
    across kinds. Spans are sorted by start, then by rule order. `bits` is the highest entropy of
    any window in a run, or null for pattern matches. Entropy matches that contain an `allowed`
    pattern are suppressed; the allowlist never applies to pattern rules.

    Rows are scanned independently, including duplicates and rows with a null id. Null and empty
    texts have no spans, and long texts are not truncated.
    """
    text = col("text")
    span_arrays = [_find_pattern_spans(text, rule) for rule in pattern_rules]
    span_arrays += [_find_high_entropy_spans(text, rule, allowed) for rule in alphabets]
    kinds = lit([rule.kind for rule in (*pattern_rules, *alphabets)])

    def sort_key(span: Column) -> Column:
        return span.start.cast("long") * len(span_arrays) + array_position(
            kinds, span.kind
        )

    spans = array_sort(
        concat(*span_arrays), lambda a, b: signum(sort_key(a) - sort_key(b)).cast("int")
    )
    return select_texts(docs).select("doc_id", spans.alias("spans"))


def format_spans(spans: Column) -> Column:
    """Format spans as comma-separated `kind:start:end` entries."""
    return array_join(
        transform(spans, lambda s: concat_ws(":", s.kind, s.start, s.end)), ","
    )


def peak_entropy(text: Column, window: int) -> Column:
    """Return the maximum Shannon entropy, in bits per character, over sliding windows of `text`.

    `text` must be ASCII and at least `window` characters long. A window's entropy is
    log2(n) - sum(c log2 c) / n over its character counts c. Each step updates two counts, so it
    takes constant time. The counts are stored as character codes in a string indexed by ASCII code.
    """
    terms = lit(
        [round(c * math.log2(c or 1) * _FIXED_POINT_SCALE) for c in range(window + 2)]
    )

    def update_count(state: Column, code: Column, delta: int) -> Column:
        def apply_delta(count: Column) -> Column:
            total = state.total + terms[count + delta] - terms[count]
            counts = overlay(state.counts, char(count + delta), code, 1)
            return struct(counts.alias("counts"), total.alias("total"))

        return _let(F.ascii(substr(state.counts, code, lit(1))), apply_delta)

    def track_min(state: Column, current_min: Column) -> Column:
        return struct(
            state.alias("state"), least(current_min, state.total).alias("least")
        )

    def find_min_total(codes: Column) -> Column:
        def slide_window(acc: Column, index: Column) -> Column:
            after_add = update_count(acc.state, codes[index], 1)
            after_remove = _let(
                after_add, lambda state: update_count(state, codes[index - window], -1)
            )
            return _let(after_remove, lambda state: track_min(state, acc.least))

        empty_state = struct(
            lit("\0" * 127).alias("counts"), lit(0).cast("long").alias("total")
        )
        initial_state = aggregate(
            F.slice(codes, 1, window),
            empty_state,
            lambda s, code: update_count(s, code, 1),
        )
        remaining_indices = F.filter(
            sequence(lit(0), size(codes) - 1), lambda index: index >= window
        )
        return aggregate(
            remaining_indices,
            _let(initial_state, lambda s: track_min(s, s.total)),
            slide_window,
        ).least

    min_total = _let(
        transform(split(text, ""), lambda character: F.ascii(character)), find_min_total
    )
    return math.log2(window) - min_total / (window * _FIXED_POINT_SCALE)


def _find_pattern_spans(text: Column, rule: PatternRule) -> Column:
    def has_min_length(match: Column) -> Column:
        group = regexp_extract(match.value, rule.pattern, rule.group)
        return length(group if rule.group else match.value) >= rule.min_length

    matches = F.filter(_find_matches(text, rule.pattern), has_min_length)
    return transform(matches, lambda match: _build_span(rule.kind, match, lit(None)))


def _find_high_entropy_spans(
    text: Column, rule: EntropyRule, allowed: Sequence[str]
) -> Column:
    runs = _find_matches(text, f"{rule.characters}{{{rule.window},}}")
    if allowed:
        allowlist_regex = "|".join(f"(?:{pattern})" for pattern in allowed)
        runs = F.filter(runs, lambda run: ~run.value.rlike(allowlist_regex))
    spans = transform(
        runs,
        lambda run: _build_span(rule.kind, run, peak_entropy(run.value, rule.window)),
    )
    return F.filter(spans, lambda span: span.bits >= rule.min_bits)


def _build_span(kind: str, match: Column, bits: Column) -> Column:
    return struct(
        lit(kind).alias("kind"),
        (match.end - length(match.value)).alias("start"),
        match.end.alias("end"),
        bits.cast("double").alias("bits"),
    )


def _find_matches(text: Column, pattern: str) -> Column:
    """Return each match's `value` and `end` offset, a prefix sum of match and gap lengths."""

    def add_end_offsets(values: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(values))
        lengths = zip_with(gaps, values, lambda gap, value: length(gap) + length(value))
        ends = when(size(values) > 0, _let(lengths, _prefix_sums)).otherwise(array())
        return zip_with(
            values, ends, lambda v, end: struct(v.alias("value"), end.alias("end"))
        )

    return _let(regexp_extract_all(text, lit(pattern), 0), add_end_offsets)


def _prefix_sums(numbers: Column) -> Column:
    """Compute prefix sums by recursive doubling. Appending each sum would copy the array each time."""

    def add_shifted(sums: Column, level: Column) -> Column:
        shifted = concat(array_repeat(lit(0), F.pow(2, level).cast("int")), sums)
        return zip_with(sums, F.slice(shifted, 1, size(sums)), operator.add)

    levels = sequence(lit(0), log2(size(numbers)).cast("int"))
    return aggregate(levels, numbers, add_shifted)


def _let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once. Spark doesn't reuse subexpressions in lambdas."""
    return transform(array(value), func)[0]
