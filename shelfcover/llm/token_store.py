"""Store token ids as binary training files with Elias-Fano encoded document boundaries.

A store is a directory of shards plus a Parquet `manifest` that lists them in order. Each shard has:

    NAME.bin   concatenated little-endian token ids, 2 bytes each if all ids fit, otherwise 4
    NAME.idx   a header, then the document boundaries and document ids, both Elias-Fano encoded

Tasks write shards under unique names, and a shard is committed only once the manifest lists it.
Files left by failed or duplicate task attempts are therefore never read.
"""

from __future__ import annotations

import struct
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain
from typing import NamedTuple
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from shelfcover.llm.arrays import lengths_to_offsets, pack
from shelfcover.llm.corpus import sanitize_utf8, select_texts
from shelfcover.llm.elias_fano import EliasFano
from shelfcover.llm.tasks import Batches, map_batches, text_slices
from shelfcover.llm.vocabulary import SLICE_BYTES, WordEncoder
from shelfcover.session import get_shuffle_partitions
from shelfcover.sources.storage import Location

# Header fields: magic bytes, bytes per token id, null document id count, minimum document id.
_HEADER = struct.Struct("<8sIIq")
_MAGIC_BYTES = b"TOKENEF1"

_MANIFEST_SCHEMA = (
    "name string, place long, first_doc_id long, n_documents long, n_tokens long"
)
_DOCUMENTS_PER_READ = 256


class _EncodedSlice(NamedTuple):
    doc_ids: pa.Array
    ids: np.ndarray
    lengths: np.ndarray


def write_tokens(
    docs: DataFrame,
    store: Location,
    tokenizer_path: str,
    eos_token_id: int,
    shard_tokens: int = 2**26,
) -> None:
    """Encode all texts with the tokenizers library and write a new store, sorted by `doc_id`.

    Every document ends with `eos_token_id`, so a null or empty text produces only that token. Null
    ids sort first. Rows with the same id are all written, ordered by text. Empty input produces a
    store with no shards. Shards roll over at a document boundary soon after `shard_tokens` tokens.
    """
    if (store / "manifest").exists():
        raise FileExistsError(f"{store.path} already holds tokens")
    encoder = WordEncoder.load(store.spark, tokenizer_path)
    broadcast_encoder = store.spark.sparkContext.broadcast(encoder)
    uri = store.make_folder().uri()
    byte_width = (
        2 if max(encoder.tokenizer.get_vocab_size() - 1, eos_token_id) < 2**16 else 4
    )

    def encode_batch(batch: pa.RecordBatch) -> _EncodedSlice:
        ids, offsets = broadcast_encoder.value.encode(batch["text"])
        ids_with_eos = np.insert(
            ids.astype(f"<u{byte_width}"), offsets[1:], eos_token_id
        )
        return _EncodedSlice(
            pa.concat_arrays([batch["doc_id"]]), ids_with_eos, np.diff(offsets) + 1
        )

    def write_shards(batches: Batches) -> Batches:
        slices = map(encode_batch, text_slices(batches, min(SLICE_BYTES, shard_tokens)))
        for shard_index, first_slice in enumerate(slices):
            yield _write_shard(
                uri, shard_index, chain([first_slice], slices), shard_tokens
            )

    sorted_docs = (
        select_texts(docs)
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
    )
    end_offset = F.sum("n_tokens").over(Window.orderBy("first_doc_id", "place"))
    shards = map_batches(sanitize_utf8(sorted_docs), write_shards, _MANIFEST_SCHEMA)
    manifest = shards.withColumn("start", end_offset - col("n_tokens")).drop("place")
    manifest.write.parquet((store / "manifest").path)


def read_tokens(store: Location) -> DataFrame:
    """Return each document's `doc_id`, global `start` offset, `n_tokens` and `packed_ids`.

    Token ids are returned as little-endian 32-bit integers, regardless of their width on disk.
    """
    uri = store.uri()

    def read_shards(batches: Batches) -> Batches:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            shard = ShardReader.open(uri, entry["name"])
            for start in range(0, len(shard), _DOCUMENTS_PER_READ):
                doc_indices = range(start, min(start + _DOCUMENTS_PER_READ, len(shard)))
                ids, offsets = shard.read(doc_indices)
                yield pa.record_batch(
                    {
                        "doc_id": shard.doc_ids(doc_indices),
                        "start": entry["start"] + offsets[:-1],
                        "n_tokens": np.diff(offsets),
                        "packed_ids": pack(ids.astype("<u4"), offsets - offsets[0]),
                    }
                )

    manifest = store.spark.read.parquet((store / "manifest").path)
    repartitioned = manifest.repartition(get_shuffle_partitions(store.spark))
    return map_batches(
        repartitioned,
        read_shards,
        "doc_id long, start long, n_tokens long, packed_ids binary",
    )


@dataclass(frozen=True)
class ShardReader:
    """Random access to one shard, without Spark. Only its index is held in memory."""

    uri: str
    width: int
    unnamed: int
    least_id: int
    boundaries: EliasFano
    id_steps: EliasFano

    @classmethod
    def open(cls, store_uri: str, name: str) -> ShardReader:
        """Load the index of a shard listed in the manifest."""
        fs, path = FileSystem.from_uri(f"{store_uri}/{name}.idx")
        with fs.open_input_stream(path) as index_file:
            magic, *header = _HEADER.unpack(index_file.read(_HEADER.size))
            if magic != _MAGIC_BYTES:
                raise ValueError(f"{path} is no token index")
            sequences = EliasFano.read(index_file), EliasFano.read(index_file)
        return cls(f"{store_uri}/{name}.bin", *header, *sequences)

    def __len__(self) -> int:
        return len(self.boundaries) - 1

    def place_of(self, doc_id: int) -> int:
        """Return the index within the shard of the first document with `doc_id`."""
        index = bisect_left(self.id_steps, doc_id - self.least_id)
        if (
            index == len(self.id_steps)
            or self.id_steps[index] != doc_id - self.least_id
        ):
            raise KeyError(doc_id)
        return self.unnamed + index

    def doc_ids(self, doc_indices: range) -> pa.Array:
        """Return the ids of a contiguous range of documents."""
        non_null_indices = (
            np.arange(max(doc_indices.start, self.unnamed), doc_indices.stop)
            - self.unnamed
        )
        ids = self.id_steps.select(non_null_indices).view(np.int64) + self.least_id
        return pa.concat_arrays(
            [pa.nulls(len(doc_indices) - len(ids), pa.int64()), pa.array(ids)]
        )

    def read(self, doc_indices: range) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of a contiguous range of documents and their offsets in the shard."""
        offsets = self.boundaries.select(
            range(doc_indices.start, doc_indices.stop + 1)
        ).astype(np.int64)
        n_tokens = int(offsets[-1] - offsets[0])
        fs, path = FileSystem.from_uri(self.uri)
        with fs.open_input_file(path) as data_file:
            content = data_file.read_at(
                n_tokens * self.width, int(offsets[0]) * self.width
            )
        return np.frombuffer(content, f"<u{self.width}", n_tokens), offsets


def _write_shard(
    uri: str, shard_index: int, slices: Iterator[_EncodedSlice], target_tokens: int
) -> pa.RecordBatch:
    """Write slices until the shard is full and return its manifest row."""
    name = f"tokens-{uuid4().hex}"
    fs, path = FileSystem.from_uri(f"{uri}/{name}")
    doc_ids, lengths, n_tokens = [], [], 0
    with fs.open_output_stream(f"{path}.bin") as data_file:
        for encoded in slices:
            data_file.write(encoded.ids)
            doc_ids.append(encoded.doc_ids)
            lengths.append(encoded.lengths)
            n_tokens += len(encoded.ids)
            if n_tokens >= target_tokens:
                break

    all_ids = pa.concat_arrays(doc_ids)
    non_null_ids = all_ids.drop_null().to_numpy()
    min_id = int(non_null_ids[0]) if len(non_null_ids) else 0
    with fs.open_output_stream(f"{path}.idx") as index_file:
        index_file.write(
            _HEADER.pack(_MAGIC_BYTES, encoded.ids.itemsize, all_ids.null_count, min_id)
        )
        EliasFano.encode(lengths_to_offsets(np.concatenate(lengths))).write(index_file)
        EliasFano.encode((non_null_ids - min_id).view(np.uint64)).write(index_file)
    return pa.record_batch(
        {
            "name": [name],
            "place": [shard_index],
            "first_doc_id": all_ids[:1],
            "n_documents": [len(all_ids)],
            "n_tokens": [n_tokens],
        }
    )
