"""Tests that encoder caching avoids repeated work without changing token IDs."""

import pyarrow as pa

from shelfcover.llm import bpe, vocabulary


def test_piece_is_encoded_once_regardless_of_case_and_punctuation(spark, monkeypatch):
    codec = bpe.BytePairCodec.load(
        spark, vocabulary.resolve_tokenizer_path("word_bpe_49k.json")
    )
    original_encode = bpe.PrefixEncoder.encode
    calls = []

    def encode_spy(self, symbols):
        calls.append(symbols)
        return original_encode(self, symbols)

    monkeypatch.setattr(bpe.PrefixEncoder, "encode", encode_spy)
    for text in ("sorbet Sorbet sorbet,", "SORBET, Sorbet,"):
        ids, _ = codec.encode(pa.array([text]))
        assert (
            ids.tolist() == codec.tokenizer.encode(text, add_special_tokens=False).ids
        )
    assert len(calls) == 2


def test_cache_handles_hash_collisions_and_overflow():
    cache = vocabulary.IdCache(max_bytes=2000)
    for start in (0, 10, 20, 5, 30, 0):
        words = pa.array(
            ["", "é", *(f"12345678{n:02d}12345678" for n in range(start, start + 20))]
        )
        actual = cache.look_up(words, lambda misses: misses.cast(pa.binary()))
        assert actual == words.cast(pa.binary())
