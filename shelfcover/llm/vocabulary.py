"""Load pretrained tokenizer files and encode texts with a per-word cache."""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterable
from functools import cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from shelfcover.llm.arrays import (
    index_words,
    lengths_to_offsets,
    pack,
    splitmix64,
    split_words,
    unpack,
)
from shelfcover.sources.storage import Location

# Size limits for the text a task encodes at once and for each worker's token id cache.
SLICE_BYTES = 4 * 2**20
_CACHE_BYTES = 56 * 2**20
_WORD_BATCH_SIZE = 512
_NUM_HASH_SLOTS = 2**22

_SINGLE_SPACE_PATTERN = re.compile(r"(?<=\S)(?= \S)")
_PROBE_TEXT = "It's  two words,\n\tand 12 more. "


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in `folder`, defaulting to the local `TOKENIZER_DIR`."""
    return f"{folder or 'file:' + os.path.abspath(os.environ['TOKENIZER_DIR'])}/{name}"


class IdCache:
    """Caches packed token ids by word. When full, it evicts the newer half, which holds rarer words."""

    def __init__(self, max_bytes: int) -> None:
        self._max_bytes = max_bytes
        columns = {"word": pa.string(), "ids": pa.binary(), "slot": pa.int32()}
        self._known = pa.schema(columns).empty_table()

    def look_up(
        self, words: pa.Array, encode: Callable[[pa.Array], pa.Array]
    ) -> pa.Array:
        """Return the packed token ids of distinct `words`, calling `encode` for cache misses."""
        if self._known.nbytes > self._max_bytes:
            batches = self._known.to_batches()
            self._known = pa.Table.from_batches(
                batches[: len(batches) // 2], self._known.schema
            )
        # Only compare cache entries that share a hash slot with a requested word.
        slots = _hash_to_slots(words)
        slot_mask = np.zeros(_NUM_HASH_SLOTS, bool)
        slot_mask[slots] = True
        candidates = self._known.filter(slot_mask[self._known["slot"].to_numpy()])
        word_indices = pc.index_in(candidates["word"], words)
        hits = word_indices.drop_null().to_numpy()
        misses = np.delete(np.arange(len(words)), hits)
        new_words = words.take(misses)
        new_ids = encode(new_words)
        entries = pa.table({"word": new_words, "ids": new_ids, "slot": slots[misses]})
        self._known = pa.concat_tables([self._known, entries])
        packed_ids = pa.concat_arrays(
            [*candidates["ids"].filter(word_indices.is_valid()).chunks, new_ids]
        )
        return packed_ids.take(np.concatenate([hits, misses]).argsort())


def pack_ids(
    words: pa.Array, encode: Callable[[list[str]], Iterable[list[int]]]
) -> pa.Array:
    """Encode each word and pack its token ids into a single binary value."""
    packed = [pa.array([], pa.binary())]
    for batch in iter_word_batches(words):
        id_lists = list(encode(batch))
        ids = np.fromiter(chain.from_iterable(id_lists), np.uint32)
        packed.append(pack(ids, lengths_to_offsets(list(map(len, id_lists)))))
    return pa.concat_arrays(packed)


def iter_word_batches(words: pa.Array) -> Iterable[list[str]]:
    """Yield words in small batches to limit the number of live Python objects."""
    for start in range(0, len(words), _WORD_BATCH_SIZE):
        yield words.slice(start, _WORD_BATCH_SIZE).to_numpy(
            zero_copy_only=False
        ).tolist()


class WordEncoder:
    """Encodes text word by word, calling the tokenizers library only on cache misses.

    Words are delimited by whitespace, so tokens must not cross word boundaries. An instance is
    small until first use, so it can be broadcast; each worker then maintains its own cache.
    """

    def __init__(self, definition: str) -> None:
        self.definition = definition
        self._words = IdCache(_CACHE_BYTES)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> WordEncoder:
        """Load an encoder from a file in the tokenizers library's JSON format."""
        return cls(Location(spark, path).read_text())

    @cached_property
    def tokenizer(self) -> Tokenizer:
        """The underlying tokenizer, with truncation and padding disabled."""
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        full_text_ids, *per_word_ids = (
            tokenizer.encode(text, add_special_tokens=False).ids
            for text in (_PROBE_TEXT, *_SINGLE_SPACE_PATTERN.split(_PROBE_TEXT))
        )
        if full_text_ids != sum(per_word_ids, []):
            raise ValueError("this tokenizer forms tokens across words")
        return tokenizer

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated uint32 token ids of all texts and each text's start offset."""
        words, indices, word_offsets = self._split(texts)
        ids, id_offsets = unpack(
            self._words.look_up(words, self._learn).take(indices), np.uint32
        )
        return ids, id_offsets[word_offsets]

    def encode_words(self, words: list[str]) -> Iterable[list[int]]:
        """Return the token ids of each word, including any attached punctuation."""
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        encodings = self.tokenizer.encode_batch_fast(words, add_special_tokens=False)
        return (encoding.ids for encoding in encodings)

    def _split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        if not any(self.encode_words([" \t\n\v\f\r"])):
            return split_words(texts)
        words_with_spaces = [
            _SINGLE_SPACE_PATTERN.split(text) for text in texts.to_pylist()
        ]
        return index_words(pa.array(words_with_spaces, pa.list_(pa.string())))

    def _learn(self, words: pa.Array) -> pa.Array:
        return pack_ids(words, self.encode_words)


def _hash_to_slots(words: pa.Array) -> np.ndarray:
    """Hash each word to a slot using its length and its first and last eight bytes."""
    content, offsets = unpack(words, np.uint8)
    padded = np.concatenate([content, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(content) + 1, "<u8", padded, strides=1)
    starts = offsets[:-1]
    lengths = np.diff(offsets).astype(np.uint64)
    excess_bits = 8 * (8 - np.minimum(lengths, 8))
    head, tail = (
        uint64_view[pos] << excess_bits
        for pos in (starts, np.maximum(starts, offsets[1:] - 8))
    )
    return (splitmix64(splitmix64(head + lengths) ^ tail) % _NUM_HASH_SLOTS).astype(
        np.int32
    )
