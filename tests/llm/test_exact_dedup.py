"""Tests for exact deduplication across batches with the digest index."""

import pytest

from shelfcover.llm.exact_dedup import DigestIndex, filter_unseen_digests
from shelfcover.sources.storage import create_literal_df
from tests.llm.support import (
    make_corpus,
    edge_case_rows,
    uses_python_worker,
    assert_same_rows,
)
from tests.support import get_executed_plan

DEDUP_COLUMNS = ("doc_id", "keep_id", "group_size", "kept")


def test_deduplicates_against_earlier_batches(spark, root):
    first_batch = make_corpus(spark, [(1, "a"), (2, "a"), (3, "A"), (4, "a ")])
    decisions = DigestIndex.open(root, buckets=4).add(first_batch)
    expected = [(1, 2, 2, False), (2, 2, 2, True), (3, 3, 1, True), (4, 4, 1, True)]
    assert_same_rows(decisions.select(*DEDUP_COLUMNS), expected)
    assert not uses_python_worker(decisions)

    second_batch = make_corpus(spark, [(5, "a"), (6, "b"), (7, "b")])
    expected = [(5, 2, 1, False), (6, 7, 2, False), (7, 7, 2, True)]
    for _ in range(2):
        decisions = DigestIndex.open(root).add(second_batch)
        assert_same_rows(decisions.select(*DEDUP_COLUMNS), expected)
        assert spark.read.parquet(root.path).count() == 4


def test_anti_join_does_not_shuffle_bucketed_index(spark, root):
    index = DigestIndex.open(root)
    index.add(make_corpus(spark, [(n, str(n)) for n in range(50)]))
    with index.registered() as table_name:
        plan = get_executed_plan(
            filter_unseen_digests(
                create_literal_df(spark, [(b"x",)], "digest binary"), table_name
            )
        )
    assert "SortMergeJoin" in plan and "LeftAnti" in plan
    assert "Bucketed: true" in plan and plan.count("Exchange") == 1


def test_rejects_mismatched_bucket_count(root):
    DigestIndex.open(root, buckets=4)
    with pytest.raises(ValueError, match="4 buckets"):
        DigestIndex.open(root, buckets=8)


def test_handles_edge_case_rows_and_empty_batch(spark, root):
    index = DigestIndex.open(root)
    assert index.add(make_corpus(spark, [])).isEmpty()
    singletons = [
        (n, n, 1, True)
        for n in (9003, 9004, 9005, 9007, 9007, None, -(2**63), 2**63 - 1)
    ]
    assert_same_rows(
        index.add(make_corpus(spark, edge_case_rows())).select(*DEDUP_COLUMNS),
        [
            *singletons,
            (9001, 9002, 2, False),
            (9002, 9002, 2, True),
            *[(9006, 9006, 2, True)] * 2,
        ],
    )
