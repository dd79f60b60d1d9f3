"""Round-trip tests for Elias-Fano sequences and token files."""

import io
import struct
import zlib
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfcover.llm import queries
from shelfcover.llm.elias_fano import EliasFano
from shelfcover.llm.token_store import ShardReader, read_tokens, write_tokens
from shelfcover.llm.vocabulary import WordEncoder, resolve_tokenizer_path
from tests.llm.support import (
    make_corpus,
    edge_case_rows,
    random_text,
    assert_same_rows,
    read_sample_rows,
)


@pytest.fixture(scope="module")
def path():
    return resolve_tokenizer_path(queries.TOKENIZER)


def expected_rows(spark, tokenizer_path, rows, end_id):
    tokenizer = WordEncoder.load(spark, tokenizer_path).tokenizer
    rows = sorted(rows, key=lambda row: (row[0] is not None, row[0], row[1] or ""))
    encodings = tokenizer.encode_batch(
        [text or "" for _, text in rows], add_special_tokens=False
    )
    sequences = [[*encoding.ids, end_id] for encoding in encodings]
    offsets = accumulate(map(len, sequences), initial=0)
    return [
        (doc_id, offset, len(ids), struct.pack(f"<{len(ids)}I", *ids))
        for (doc_id, _), ids, offset in zip(rows, sequences, offsets, strict=False)
    ]


def serialize_values(values):
    stream = io.BytesIO()
    EliasFano.encode(values).write(stream)
    return stream.getvalue()


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 2**64 - 1)) | st.lists(st.integers(0, 9), max_size=600))
def test_elias_fano_round_trip(values):
    sequence = EliasFano.read(io.BytesIO(serialize_values(sorted(values))))
    assert sequence.select(range(len(values))).tolist() == sorted(values)


def test_encoded_offsets_use_near_optimal_space():
    lengths = np.random.default_rng(0).integers(1, 2000, 50_000)
    lengths[777] = 10**7
    end_offsets = np.cumsum(lengths)
    assert (
        EliasFano.encode(end_offsets).select(range(len(end_offsets))) == end_offsets
    ).all()
    assert (
        8 * len(serialize_values(end_offsets)) / len(end_offsets)
        < np.log2(lengths.mean()) + 2.5
    )


def test_rejects_decreasing_values_and_out_of_range_indices():
    with pytest.raises(ValueError, match="decrease"):
        EliasFano.encode([2, 1])
    with pytest.raises(IndexError):
        EliasFano.encode([1, 2]).select([2])


@pytest.mark.parametrize("end_id", [1, 70_000])
def test_edge_case_rows_round_trip_in_order(spark, root, path, end_id):
    rows = [(7 * n - 100, random_text(n, n)) for n in range(50)] + edge_case_rows()
    write_tokens(
        make_corpus(spark, rows), root, path, end_id, shard_tokens=end_id * 1000
    )
    (root / "tokens-of-a-lost-task.bin").write_text("never listed")
    assert_same_rows(read_tokens(root), expected_rows(spark, path, rows, end_id))
    with pytest.raises(FileExistsError):
        write_tokens(make_corpus(spark, rows), root, path, end_id)


def test_reads_single_document_without_spark(spark, root, path):
    rows = [(3 * n, random_text(n, 5)) for n in range(700)]
    write_tokens(make_corpus(spark, rows), root, path, 1)
    entry = spark.read.parquet((root / "manifest").path).orderBy("start").first()
    shard = ShardReader.open(root.uri(), entry.name)
    doc_index = shard.place_of(150)
    ids, _ = shard.read(range(doc_index, doc_index + 1))
    assert ids.astype("<u4").tobytes() == expected_rows(spark, path, rows, 1)[50][3]
    assert ids.itemsize == 2
    with pytest.raises(KeyError):
        shard.place_of(151)


@pytest.mark.parametrize("rows", [[], [(None, None)]])
def test_handles_empty_input_and_null_doc_id(spark, root, path, rows):
    write_tokens(make_corpus(spark, rows), root, path, 1)
    assert_same_rows(read_tokens(root), expected_rows(spark, path, rows, 1))


def test_sample_corpus_checksums_match_reference(spark, sample_dir, path):
    rows = [(row["doc_id"], row["text"]) for row in read_sample_rows(sample_dir)]
    expected = [
        (*metadata, zlib.crc32(ids))
        for *metadata, ids in expected_rows(spark, path, rows, 1)
    ]
    assert_same_rows(queries.stored_tokens(spark, sample_dir), expected)
