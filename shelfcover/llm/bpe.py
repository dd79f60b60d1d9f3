"""Byte-pair encoding (BPE) using dynamic programming over prefixes, and decoding.

A token sequence is the encoding of its text if and only if each adjacent pair is the encoding of
its own text. Every prefix of a word therefore has a unique last token: the suffix token that is
compatible with the last token of the preceding text. An Aho-Corasick automaton finds the candidate
suffixes, and backtracking recovers the ids. Running time is linear in the word length.

The tokenizers library only normalises and pre-tokenizes the text; its BPE encoder is not used.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import cached_property, lru_cache
from math import inf

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col

from shelfcover.llm.arrays import index_words, pack, unpack
from shelfcover.llm.corpus import sanitize_utf8, select_texts
from shelfcover.llm.tasks import Batches, map_batches, text_slices
from shelfcover.llm.vocabulary import (
    SLICE_BYTES,
    IdCache,
    WordEncoder,
    iter_word_batches,
    pack_ids,
)

# Code point offset for a word's last symbol when the vocabulary has an end-of-word suffix.
_WORD_END_MARKER = 0x200

# Prefix marking a piece as a special token. Byte-level pieces never contain a space.
_SPECIAL = " "

_PIECE_CACHE_BYTES = 40 * 2**20


def encode(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Tokenize each row and return `doc_id` and `ids`.

    The ids match the tokenizers library with no special tokens added. Special token strings in the
    text map to their ids. Null and empty texts produce no ids, nothing is truncated, and duplicate
    rows and rows with a null `doc_id` are encoded normally.
    """

    def build_columns(
        _: BytePairCodec, ids: np.ndarray, offsets: np.ndarray
    ) -> dict[str, pa.Array]:
        return {"ids": _to_list_array(ids, offsets)}

    return _encode_documents(docs, tokenizer_path, build_columns, "ids array<int>")


def decode(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode (`doc_id`, `ids`) rows into `doc_id` and `text`, keeping special tokens.

    A null list decodes to an empty string. Null and out-of-vocabulary token ids are skipped.
    """
    spark = encoded.sparkSession
    codec = spark.sparkContext.broadcast(BytePairCodec.load(spark, tokenizer_path))

    def decode_batches(batches: Batches) -> Batches:
        for batch in batches:
            yield batch.select(["doc_id"]).append_column(
                "text", codec.value.decode(batch["ids"])
            )

    ids = coalesce("ids", array()).cast("array<int>").alias("ids")
    input_df = encoded.select(col("doc_id").cast("long"), ids)
    return map_batches(input_df, decode_batches, "doc_id long, text string")


def round_trip(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Encode and decode in one pass to show each text as a model would receive it.

    Returns `doc_id`, `n_tokens`, `packed_ids` (little-endian, 32 bits each) and `decoded`.
    """

    def build_columns(
        codec: BytePairCodec, ids: np.ndarray, offsets: np.ndarray
    ) -> dict[str, pa.Array]:
        return {
            "n_tokens": pa.array(np.diff(offsets)),
            "packed_ids": pack(ids.astype("<u4", copy=False), offsets),
            "decoded": codec.decode(_to_list_array(ids, offsets)),
        }

    schema = "n_tokens long, packed_ids binary, decoded string"
    return _encode_documents(docs, tokenizer_path, build_columns, schema)


class PrefixEncoder:
    """BPE encoder built from symbol ids and (left, right, merged) id triples in rank order."""

    def __init__(
        self, symbol_ids: Mapping[str, int], merges: Sequence[tuple[int, int, int]]
    ) -> None:
        self._ranks = {
            (left, right): rank for rank, (left, right, _) in enumerate(merges)
        }
        self._origins = dict.fromkeys(symbol_ids.values(), (-1, None, None))
        token_strings = {token: symbol for symbol, token in symbol_ids.items()}
        for rank, (left, right, token) in enumerate(merges):
            if (
                token in self._origins
                or left not in self._origins
                or right not in self._origins
            ):
                raise ValueError(
                    "each token must come from one merge of earlier tokens"
                )
            self._origins[token] = (rank, left, right)
            # Skip unreachable tokens, which are always pre-empted by an earlier merge.
            if (
                left in token_strings
                and right in token_strings
                and self._stay_apart(left, right, rank)
            ):
                token_strings[token] = token_strings[left] + token_strings[right]

        self._suffixes = ahocorasick.Automaton()
        for token, token_string in token_strings.items():
            self._suffixes.add_word(token_string, (token, len(token_string)))
        self._suffixes.make_automaton()
        self._compatible = lru_cache(maxsize=2**17)(self._stay_apart)

    def encode(self, symbols: str) -> list[int]:
        """Return the token ids produced by applying merges in rank order, leftmost first."""
        is_compatible = self._compatible
        last_tokens: list[tuple[int, int] | None] = [None] * len(symbols)
        for end, match in self._suffixes.iter(symbols):
            if last_tokens[end] is None:
                prev_end = end - match[1]
                if prev_end < 0 or is_compatible(last_tokens[prev_end][0], match[0]):
                    last_tokens[end] = match

        ids, end = [], len(symbols) - 1
        while end >= 0:
            token, length = last_tokens[end]
            ids.append(token)
            end -= length
        return ids[::-1]

    def _stay_apart(self, left: int, right: int, rank_limit: float = inf) -> bool:
        """Return True if no merge ranked before `rank_limit` crosses the two tokens' boundary.

        Merges next to the boundary are undone in reverse order. For each pair this exposes, one of
        its tokens must be consumed by a merge on its own side before the pair's merge would apply.
        """
        while self._ranks.get((left, right), inf) >= rank_limit:
            left_rank, _, inner_left = self._origins[left]
            right_rank, inner_right, _ = self._origins[right]
            if left_rank > right_rank:
                rank_limit, left = left_rank, inner_left
            elif right_rank >= 0:
                rank_limit, right = right_rank + 1, inner_right
            else:
                return True
        return False


class BytePairCodec(WordEncoder):
    """Byte-level BPE codec for vocabularies with or without an end-of-word suffix.

    Most new words differ from known ones only in case or punctuation, so pre-tokenized pieces are
    cached as well as whole words.
    """

    def __init__(self, definition: str) -> None:
        super().__init__(definition)
        self._pieces = IdCache(_PIECE_CACHE_BYTES)

    def encode_words(self, words: list[str]) -> Iterable[list[int]]:
        """Yield the token ids of each word using `PrefixEncoder`."""
        for pieces in map(self._pieces_of, words):
            yield [token for ids in self._encode_pieces(pieces) for token in ids]

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each id list to text, joining with spaces if the tokenizer has no decoder."""
        values = ids.values.fill_null(-1).to_numpy()
        in_vocab = (values >= 0) & (values < len(self._spellings))
        offsets = ids.offsets.to_numpy()
        offsets = offsets - np.searchsorted(np.flatnonzero(~in_vocab), offsets)
        tokens = pa.ListArray.from_arrays(
            offsets, self._spellings.take(values[in_vocab])
        )
        if self.tokenizer.decoder is None:
            return pc.binary_join(tokens, " ")
        return pa.array(
            [self.tokenizer.decoder.decode(row.as_py()) for row in tokens], pa.string()
        )

    def _learn(self, words: pa.Array) -> pa.Array:
        list_type = pa.list_(pa.string())
        piece_lists = [
            pa.array(list(map(self._pieces_of, batch)), list_type)
            for batch in iter_word_batches(words)
        ]
        pieces, indices, offsets = index_words(
            pa.concat_arrays([pa.array([], list_type), *piece_lists])
        )
        piece_ids = self._pieces.look_up(
            pieces, lambda uncached: pack_ids(uncached, self._encode_pieces)
        )
        ids, id_offsets = unpack(piece_ids.take(indices), np.uint32)
        return pack(ids, id_offsets[offsets])

    def _pieces_of(self, word: str) -> list[str]:
        pieces = []
        for part in self._special_pattern.split(word):
            if part in self._specials:
                pieces.append(_SPECIAL + part)
            else:
                pieces += [
                    piece for piece, _ in self._pre_tokenize(self._normalize(part))
                ]
        return pieces

    def _encode_pieces(self, pieces: list[str]) -> Iterable[list[int]]:
        encode = self._prefixes.encode
        word_end_offset = self._word_end
        for piece in pieces:
            if piece[0] == _SPECIAL:
                yield [self._specials[piece[1:]]]
            else:
                yield encode(piece[:-1] + chr(ord(piece[-1]) + word_end_offset))

    @cached_property
    def _prefixes(self) -> PrefixEncoder:
        model = json.loads(self.definition)["model"]
        unsupported_options = (
            "dropout",
            "continuing_subword_prefix",
            "byte_fallback",
            "ignore_merges",
        )
        is_byte_level = "ByteLevel" in str(self.tokenizer.pre_tokenizer)
        if (
            "merges" not in model
            or any(map(model.get, unsupported_options))
            or not is_byte_level
        ):
            raise ValueError("only plain byte-level BPE is supported")
        vocab = model["vocab"]
        suffix = model.get("end_of_word_suffix")
        symbol_ids = {
            token: token_id for token, token_id in vocab.items() if len(token) == 1
        }
        if suffix:
            symbol_ids |= {
                chr(ord(symbol) + _WORD_END_MARKER): vocab[symbol + suffix]
                for symbol in symbol_ids
            }
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        return PrefixEncoder(
            symbol_ids, [(vocab[a], vocab[b], vocab[a + b]) for a, b in pairs]
        )

    @cached_property
    def _word_end(self) -> int:
        return _WORD_END_MARKER if self.tokenizer.model.end_of_word_suffix else 0

    @cached_property
    def _normalize(self) -> Callable[[str], str]:
        return (
            str
            if self.tokenizer.normalizer is None
            else self.tokenizer.normalizer.normalize_str
        )

    @cached_property
    def _pre_tokenize(self) -> Callable[[str], list[tuple[str, tuple[int, int]]]]:
        return self.tokenizer.pre_tokenizer.pre_tokenize_str

    @cached_property
    def _specials(self) -> dict[str, int]:
        added_tokens = self.tokenizer.get_added_tokens_decoder()
        return {token.content: token_id for token_id, token in added_tokens.items()}

    @cached_property
    def _special_pattern(self) -> re.Pattern[str]:
        longest_first = sorted(self._specials, key=len, reverse=True)
        return re.compile(f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})")

    @cached_property
    def _spellings(self) -> pa.Array:
        token_ids = range(self.tokenizer.get_vocab_size())
        return pa.array(map(self.tokenizer.id_to_token, token_ids), pa.string())


def _to_list_array(ids: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(offsets, ids.view(np.int32))


def _encode_documents(
    docs: DataFrame,
    tokenizer_path: str,
    build_columns: Callable[
        [BytePairCodec, np.ndarray, np.ndarray], dict[str, pa.Array]
    ],
    schema: str,
) -> DataFrame:
    spark = docs.sparkSession
    codec = spark.sparkContext.broadcast(BytePairCodec.load(spark, tokenizer_path))

    def encode_batches(batches: Batches) -> Batches:
        for batch in text_slices(batches, SLICE_BYTES):
            columns = build_columns(codec.value, *codec.value.encode(batch["text"]))
            yield pa.record_batch({"doc_id": batch["doc_id"], **columns})

    return map_batches(
        sanitize_utf8(select_texts(docs)), encode_batches, f"doc_id long, {schema}"
    )
