"""Invalid UTF-8 must not fail a job. It is read as U+FFFD, or as is by byte-level operators."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, make_valid_utf8

from shelfcover.llm import backoff, bpe, passages, queries, secret_scan, token_store
from shelfcover.llm.exact_dedup import DigestIndex
from shelfcover.llm.language import LanguageProfiles
from shelfcover.llm.near_dedup import cluster_near_duplicates
from shelfcover.llm.vocabulary import resolve_tokenizer_path
from shelfcover.sources.storage import (
    create_literal_df,
    materialize,
    create_scratch_folder,
)
from tests.llm.support import random_text, assert_same_rows

# Synthetic data: a Latin-1 letter, invalid bytes, a truncated sequence, a surrogate and a password.
INVALID_UTF8_SUFFIXES = (
    b"caf\xe9 au lait",
    b"\xff",
    b"\xfe",
    b"\xe2\x82 password=made-up-1",
    b"\xed\xa0\x80 x",
)
CONTENTS = [
    f"{random_text(0, 40)} ".encode() + suffix for suffix in INVALID_UTF8_SUFFIXES
]


@pytest.fixture(scope="module")
def broken(spark):
    df = create_literal_df(
        spark, enumerate(CONTENTS), "doc_id long, text binary"
    ).coalesce(1)
    text = col("text").cast("string")
    return materialize(df.withColumns({"text": text, "lang": lit("en")}))


def languages(docs_df):
    return (
        LanguageProfiles.learn(docs_df)
        .identify(docs_df)
        .withColumn("score", F.round("score", 4))
    )


def round_trip(docs_df):
    return bpe.round_trip(docs_df, resolve_tokenizer_path(queries.TOKENIZER))


def stored_tokens(docs_df):
    store_dir = create_scratch_folder(docs_df.sparkSession)
    token_store.write_tokens(
        docs_df,
        store_dir,
        resolve_tokenizer_path(queries.TOKENIZER),
        queries.EOS_TOKEN_ID,
    )
    return token_store.read_tokens(store_dir)


def classes(docs_df):
    return cluster_near_duplicates(docs_df).drop("text_hash")


@pytest.mark.parametrize(
    "operator",
    [
        languages,
        round_trip,
        stored_tokens,
        backoff.score_documents,
        classes,
        secret_scan.scan,
    ],
)
def test_invalid_utf8_is_read_as_replacement_character(broken, operator):
    sanitized_df = broken.withColumn("text", make_valid_utf8("text"))
    assert_same_rows(operator(broken), map(tuple, operator(sanitized_df).collect()))


def test_language_filter_preserves_raw_bytes(broken):
    accepted_df = LanguageProfiles.learn(broken).accept(broken, 0.5)
    assert_same_rows(
        accepted_df.select("doc_id", col("text").cast("binary")), enumerate(CONTENTS)
    )


def test_exact_and_passage_dedup_compare_raw_bytes(broken, root):
    assert DigestIndex.open(root).add(broken).filter("kept").count() == len(CONTENTS)
    assert_same_rows(
        passages.remove_repeated_passages(broken).select("doc_id", "kept"),
        enumerate(CONTENTS),
    )
