"""Tests for secret detection against reference regexes and brute-force window entropy."""

import random
import re
from collections import Counter
from hashlib import sha256
from math import log2

import pytest
from pyspark.sql.functions import col

from shelfcover.llm import queries
from shelfcover.llm.secret_scan import peak_entropy, scan
from tests.llm.support import (
    make_corpus,
    edge_case_rows,
    uses_python_worker,
    assert_same_rows,
    read_sample_rows,
)

# These are synthetic test values, not real credentials.
FAKE_BASE64_SECRET = "q7Zp2LmX9vKd4RtY8wBn3HsJ6cFg"
FAKE_HEX_SECRET = "9F3A71C5E08B24D6A9173FBE5C"
FRAGMENTS = [
    *(
        "password",
        "ToKeN",
        "api_key",
        "APIKEY",
        "secret",
        "paſswd",
        "AKIA",
        "AKIA" + "Z9" * 6,
    ),
    *(
        " ",
        "=",
        " : ",
        '"',
        "'",
        "\n",
        "é🙂",
        "short",
        "made.up-value",
        "c0ffee" * 3,
        "Q" * 11,
    ),
]

REFERENCE_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 16),
    "hex": (r"[0-9a-f]+", 0, 32),
}


def reference_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def scan_spans(spark, text, **options):
    return [
        span[:3]
        for span in scan(make_corpus(spark, [(1, text)], 1), **options).first().spans
    ]


def test_pattern_spans_match_reference_regexes(spark):
    rng = random.Random(0)
    rows = [(n, "".join(rng.choices(FRAGMENTS, k=60))) for n in range(400)]
    rows += [*edge_case_rows(), (400, "🙂 token=made-up-1 " * 20_000)]
    result_df = scan(make_corpus(spark, rows), alphabets=())
    assert not uses_python_worker(result_df)
    spans = [
        (row.doc_id, [span[:3] for span in row.spans]) for row in result_df.collect()
    ]
    assert sorted(spans, key=repr) == sorted(
        ((n, reference_spans(t)) for n, t in rows), key=repr
    )


def test_sliding_window_entropy_matches_brute_force(spark):
    def entropy(window):
        return -sum(n / 12 * log2(n / 12) for n in Counter(window).values())

    rng = random.Random(1)
    rows = [
        (n, "".join(rng.choices("ab+/Z09_xyz"[: 1 + n % 11], k=12 + n)))
        for n in range(60)
    ]
    for text, bits in (
        make_corpus(spark, rows).select("text", peak_entropy(col("text"), 12)).collect()
    ):
        windows = (text[start : start + 12] for start in range(len(text) - 11))
        assert bits == pytest.approx(max(map(entropy, windows)), abs=1e-8)


def test_entropy_detects_secrets_missed_by_patterns(spark):
    padded = "x" * 50_000 + FAKE_BASE64_SECRET
    assert scan_spans(spark, f"é {FAKE_HEX_SECRET} {padded} {'1A' * 20}") == [
        ("entropy_hex", 2, 28),
        ("entropy_base64", 29, 29 + len(padded)),
    ]


def test_allowlist_suppresses_entropy_matches_but_not_pattern_matches(spark):
    text = f"sha256-{FAKE_BASE64_SECRET} secret: {FAKE_BASE64_SECRET}EXAMPLE"
    assert [kind for kind, *_ in scan_spans(spark, text)] == ["assign"]
    assert len(scan_spans(spark, text, allowed=())) == 3


def test_handles_empty_input(spark):
    assert scan(make_corpus(spark, [])).isEmpty()


def test_sample_corpus_counts_and_digests_match_reference(spark, sample_dir):
    def summarize(row):
        spans = reference_spans(row["text"])
        counts = Counter(kind for kind, *_ in spans)
        serialized = ",".join(":".join(map(str, span)) for span in spans).encode()
        return (
            row["doc_id"],
            *(counts[kind] for kind in REFERENCE_PATTERNS),
            sha256(serialized).hexdigest(),
        )

    result_df = queries.secret_spans(spark, sample_dir).drop("spans")
    assert_same_rows(result_df, map(summarize, read_sample_rows(sample_dir)))
