"""Tests for longest previous factors and passage deduplication against brute force."""

import random
import re
from collections import Counter
from hashlib import sha256
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfcover.llm import queries
from shelfcover.llm.passages import PassageDedupConfig, remove_repeated_passages
from shelfcover.llm.suffixes import longest_previous_factors, sort_suffixes
from tests.llm.support import (
    make_corpus,
    edge_case_rows,
    random_text,
    assert_same_rows,
    read_sample_rows,
)


def brute_force_dedup(rows, length, keep_first):
    """Yield (doc ID, size, removed spans, kept bytes). IDs must be distinct and ascending."""
    contents = [(doc_id, (text or "").encode()) for doc_id, text in rows]

    def iter_windows(content):
        return (
            content[start : start + length]
            for start in range(len(content) - length + 1)
        )

    counts = Counter(w for _, content in contents for w in iter_windows(content))
    seen = set()
    for doc_id, content in contents:
        removal_mask = bytearray(len(content))
        for start, window in enumerate(iter_windows(content)):
            if window in seen if keep_first else counts[window] > 1:
                removal_mask[start : start + length] = b"x" * length
            if keep_first:
                seen.add(window)
        kept = bytes(
            byte
            for byte, removed in zip(content, removal_mask, strict=True)
            if not removed
        )
        yield doc_id, len(content), [
            run.span() for run in re.finditer(b"x+", removal_mask)
        ], kept


def collect_removal_results(docs, config):
    rows = remove_repeated_passages(docs, config).orderBy("doc_id").collect()
    return [
        (row.doc_id, row.n_bytes, list(map(tuple, row.spans)), row.kept) for row in rows
    ]


@settings(deadline=None, database=None)
@given(st.lists(st.sampled_from([0, 97, 255]), min_size=8, max_size=80).map(bytes))
def test_longest_previous_factors(content):
    prefixes = [content[start : start + 8] for start in range(len(content) - 7)]
    suffix_array, lcp = sort_suffixes(
        np.frombuffer(content, np.uint8), np.arange(len(prefixes)), 8
    )
    assert [prefixes[start] for start in suffix_array] == sorted(prefixes)
    assert longest_previous_factors(suffix_array, lcp).tolist() == [
        max(
            (len(commonprefix([prefixes[start], other])) for other in prefixes[:start]),
            default=0,
        )
        for start in suffix_array
    ]


@pytest.mark.parametrize("keep_first", [True, False])
@pytest.mark.parametrize(("length", "max_variants"), [(7, 256), (40, 256), (40, 1)])
def test_passage_removal_matches_brute_force(spark, keep_first, length, max_variants):
    rng = random.Random(length)
    parts = [random_text(n, n) for n in range(1, 14)] + [
        "a" * 45,
        "ab" * 30,
        "é🙂" * 9,
        "\0" * 41,
    ]

    def make_text():
        return "".join(
            rng.choice(parts)[rng.randrange(4) :] for _ in range(rng.randrange(6))
        )

    rows = [(n, make_text() + random_text(100 + n, n % 9)) for n in range(120)]
    rows += [
        (200, "z" * length),
        (201, "y" * (length + 1)),
        (202, rows[7][1]),
        (203, rows[7][1]),
    ]
    actual = collect_removal_results(
        make_corpus(spark, rows), PassageDedupConfig(length, keep_first, max_variants)
    )
    assert actual == list(brute_force_dedup(rows, length, keep_first))


def test_matches_do_not_cross_document_boundaries(spark):
    rows = [(1, "abcd"), (2, "efgh"), (3, "cdef"), (4, "-abcd-")]
    actual = collect_removal_results(make_corpus(spark, rows, 1), PassageDedupConfig(4))
    assert [kept for *_, kept in actual] == [b"abcd", b"efgh", b"cdef", b"--"]


def test_whole_characters_option_preserves_utf8_boundaries(spark):
    # In UTF-8, é and ũ share a suffix; é and è share a prefix, as do the two emoji.
    rows = [(1, "éabcdé 🙂"), (2, "ũabcdè"), (3, "🙃"), (4, "bcdé")]
    actual = collect_removal_results(
        make_corpus(spark, rows, 1), PassageDedupConfig(3, whole_characters=True)
    )
    assert [(spans, kept.decode()) for *_, spans, kept in actual] == [
        ([], "éabcdé 🙂"),
        ([(2, 6)], "ũè"),
        ([], "🙃"),
        ([(0, 5)], ""),
    ]


def test_handles_edge_case_rows(spark):
    tail = random_text(9004, 30_000)[-150:]
    rows = [*edge_case_rows(), (9100, tail), (5, random_text(9009, 30))]
    actual = collect_removal_results(make_corpus(spark, rows), PassageDedupConfig(100))
    assert len(actual) == len(rows)
    assert {doc_id: kept for doc_id, _, spans, kept in actual if spans} == {
        5: b"",
        9100: b"",
    }


def test_removes_repeats_within_and_across_long_documents(spark):
    long_text = random_text(1, 50_000)
    rows = [
        (1, "<" + "word " * 200_000 + ">"),
        (2, long_text),
        (3, f"({long_text[100_000:290_000]})"),
    ]
    actual = collect_removal_results(
        make_corpus(spark, rows), PassageDedupConfig(keep_first=False)
    )
    assert [row[2] for row in actual] == [
        [(1, 1_000_001)],
        [(100_000, 290_000)],
        [(1, 190_001)],
    ]


def test_handles_empty_input(spark):
    assert collect_removal_results(make_corpus(spark, []), PassageDedupConfig()) == []


def test_sample_corpus_digests_match_brute_force(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    rows = sorted((row["doc_id"], row["text"]) for row in read_sample_rows(data_dir))
    expected = [
        (doc_id, size, size - len(kept), len(spans), sha256(kept).hexdigest())
        for doc_id, size, spans, kept in brute_force_dedup(rows, 400, keep_first=False)
    ]
    assert_same_rows(queries.repeated_passages(spark, data_dir), expected)
