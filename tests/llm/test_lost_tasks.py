"""Tests that results are unchanged when tasks fail after producing output and are retried."""

from pathlib import Path

import pytest
from pyspark import TaskContext

from shelfcover.llm import backoff, queries
from shelfcover.llm.exact_dedup import DigestIndex
from shelfcover.llm.language import LanguageProfiles
from shelfcover.llm.near_dedup import cluster_near_duplicates
from shelfcover.llm.passages import PassageDedupConfig, remove_repeated_passages
from shelfcover.llm.token_store import read_tokens, write_tokens
from shelfcover.llm.vocabulary import resolve_tokenizer_path
from tests.llm.support import make_corpus, random_text, assert_same_rows
from tests.llm.test_near_dedup import brute_force_classes
from tests.llm.test_passages import brute_force_dedup, collect_removal_results
from tests.llm.test_token_store import expected_rows

ROWS = [
    (n, f"{random_text(n % 4, 60)} {random_text(100 + n % 8, 1)}") for n in range(12)
]


@pytest.fixture
def docs(spark):
    return make_corpus(spark, [(*row, "en") for row in ROWS], 2)


@pytest.fixture
def lose_tasks(docs, monkeypatch):
    """Return a callable that makes each `mapInArrow` task fail once, after yielding all rows."""
    original_map_in_arrow = type(docs).mapInArrow

    def map_with_failure(df, func, schema):
        def fail_first_attempt(batches):
            yield from func(batches)
            if TaskContext.get().attemptNumber() == 0:
                raise RuntimeError("this failure is made up for the test")

        return original_map_in_arrow(df, fail_first_attempt, schema)

    return lambda: monkeypatch.setattr(type(docs), "mapInArrow", map_with_failure)


def test_token_files_from_failed_attempts_are_ignored(spark, docs, root, lose_tasks):
    tokenizer_path = resolve_tokenizer_path(queries.TOKENIZER)
    lose_tasks()
    write_tokens(docs, root, tokenizer_path, 1)
    manifest_count = spark.read.parquet((root / "manifest").path).count()
    assert len(list(Path(root.path).glob("*.bin"))) == 2 * manifest_count
    assert_same_rows(read_tokens(root), expected_rows(spark, tokenizer_path, ROWS, 1))


def test_retries_do_not_double_count_ngrams(docs, lose_tasks):
    expected = backoff.score_documents(docs, order=2).collect()
    lose_tasks()
    assert_same_rows(backoff.score_documents(docs, order=2), map(tuple, expected))


def test_retries_do_not_change_near_duplicate_clusters(docs, lose_tasks):
    lose_tasks()
    assert_same_rows(
        cluster_near_duplicates(docs).drop("text_hash"), brute_force_classes(ROWS)
    )


def test_retries_do_not_cause_passage_self_matches(docs, lose_tasks):
    lose_tasks()
    assert collect_removal_results(docs, PassageDedupConfig(40)) == list(
        brute_force_dedup(ROWS, 40, keep_first=True)
    )


def test_retries_do_not_duplicate_digest_index_entries(spark, docs, root, lose_tasks):
    lose_tasks()
    index = DigestIndex.open(root)
    accepted_df = LanguageProfiles.learn(docs).accept(docs, 0.0)
    assert_same_rows(
        index.add(accepted_df).filter("kept").select("doc_id"),
        [(n,) for n in range(4, 12)],
    )
    with index.registered() as table_name:
        assert spark.table(table_name).count() == 8
