"""Test prefix-based BPE encoding against rank-based merging and the tokenizers library."""

import random
import struct
from hashlib import sha256
from itertools import pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shelfcover.llm import bpe, queries
from shelfcover.llm.vocabulary import resolve_tokenizer_path
from shelfcover.sources.storage import create_literal_df
from tests.llm.support import (
    make_corpus,
    edge_case_rows,
    assert_same_rows,
    read_sample_rows,
)

EDGE_CASE_TEXTS = [
    "It's <|endoftext|>we'LL<|startoftext|> <|ENDOFTEXT|> a</w> 1234 ''s",
    "a" * 5001 + " " + "!" * 777,
    "x ́y z\u0085 　  two  spaces \n\n end ",
]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def path(request):
    return resolve_tokenizer_path(request.param)


@pytest.fixture(scope="module")
def codec(spark, path):
    return bpe.BytePairCodec.load(spark, path)


@pytest.fixture(scope="module")
def library(codec):
    return Tokenizer.from_str(codec.definition)


def reference_token_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def apply_merges_by_rank(tokens, merges):
    ranks = {
        (left, right): (rank, token) for rank, (left, right, token) in enumerate(merges)
    }
    while candidates := [
        (ranks[pair], i) for i, pair in enumerate(pairwise(tokens)) if pair in ranks
    ]:
        (_, token), i = min(candidates)
        tokens[i : i + 2] = [token]
    return tokens


def test_prefix_encoder_matches_rank_merging_on_random_vocabularies():
    rng = random.Random(1)
    for _ in range(200):
        pairs = {}
        while len(pairs) < 25:
            vocab_size = 3 + len(pairs)
            pairs.setdefault(
                (rng.randrange(vocab_size) // 2, rng.randrange(vocab_size) // 2),
                vocab_size,
            )
        merges = [(*pair, token) for pair, token in pairs.items()]
        encoder = bpe.PrefixEncoder({"0": 0, "1": 1, "2": 2}, merges)
        for length in range(30):
            word = "".join(rng.choices("00112", k=length))
            assert encoder.encode(word) == apply_merges_by_rank(
                list(map(int, word)), merges
            )


@settings(deadline=None, max_examples=200, database=None)
@given(st.lists(st.text() | st.text(" \n\t'sS1.é́Σ<|>"), max_size=4))
def test_encode_matches_reference_on_arbitrary_text(codec, library, texts):
    ids, offsets = codec.encode(pa.array(texts, pa.string()))
    actual = [ids[start:end].tolist() for start, end in pairwise(offsets)]
    assert actual == [reference_token_ids(library, text) for text in texts]


def test_encode_and_decode_match_reference_on_edge_cases(spark, path, library):
    rows = [*enumerate(EDGE_CASE_TEXTS), *edge_case_rows()]
    expected = [(doc_id, reference_token_ids(library, text)) for doc_id, text in rows]
    encoded_df = bpe.encode(make_corpus(spark, rows, 1), path)
    assert_same_rows(encoded_df, expected)
    assert_same_rows(
        bpe.decode(encoded_df, path),
        [
            (doc_id, library.decode(ids, skip_special_tokens=False))
            for doc_id, ids in expected
        ],
    )


def test_decode_skips_invalid_token_ids(spark, path, library):
    rows = [(1, None), (2, [None, 500, -4, 10**6, 600]), (3, [700])]
    encoded_df = create_literal_df(spark, rows, "doc_id long, ids array<int>").coalesce(
        1
    )
    expected = [(1, ""), (2, library.decode([500, 600])), (3, library.decode([700]))]
    assert_same_rows(bpe.decode(encoded_df, path), expected)


def test_empty_table(spark, path):
    assert bpe.round_trip(make_corpus(spark, []), path).isEmpty()


def test_round_trip_digests_match_reference_on_sample_corpus(spark, sample_dir):
    tokenizer = bpe.BytePairCodec.load(
        spark, resolve_tokenizer_path(queries.TOKENIZER)
    ).tokenizer

    def compute_digests(row):
        ids = reference_token_ids(tokenizer, row["text"])
        decoded = tokenizer.decode(ids, skip_special_tokens=False).encode()
        packed = struct.pack(f"<{len(ids)}I", *ids)
        return (
            row["doc_id"],
            len(ids),
            sha256(packed).hexdigest(),
            sha256(decoded).hexdigest(),
        )

    assert_same_rows(
        queries.bpe_round_trip(spark, sample_dir),
        map(compute_digests, read_sample_rows(sample_dir)),
    )
