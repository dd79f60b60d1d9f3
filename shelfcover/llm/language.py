"""Language identification with hyperdimensional profiles.

Each letter has a random +1/-1 vector. A trigram's vector is the product of its letters' vectors,
each rotated by its position, and a profile is the sum of trigram vectors. A text is assigned the
language whose prototype (the profile of all its training text) has the highest cosine similarity to
the text's profile. Trigrams are weighted by the square root of their count so that repeated lines
do not dominate.

See Joshi, Halseth and Kanerva, "Language Geometry using Random Indexing" (2016).
"""

from __future__ import annotations

import json
import sys
import unicodedata
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, posexplode, struct

from shelfcover.llm.arrays import splitmix64
from shelfcover.llm.corpus import sanitize_utf8, select_texts
from shelfcover.llm.tasks import Batches, map_batches, text_slices
from shelfcover.sources.storage import Location

UNDETERMINED = "und"

_LETTER_PATTERN = regex.compile(r"\p{L}")
_CODE_BITS = 21
_CHUNK_SIZE = 2**20
_COUNTS_SCHEMA = "lang string, trigram long, count long"
_PREDICTIONS_SCHEMA = "doc_id long, lang_pred string, score double"

# Batch size limits for counting trigrams, computing profiles and expanding trigrams into vectors.
_COUNT_SLICE_BYTES = 2 * 2**20
_PROFILE_BYTES, _PROFILE_ROWS = 2**18, 64
_TRIGRAM_BATCH_SIZE = 256


@dataclass(frozen=True)
class LanguageProfiles:
    """Language classifier holding sorted `languages` and a unit-norm prototype for each."""

    languages: tuple[str, ...]
    prototypes: np.ndarray

    @classmethod
    def learn(
        cls, docs: DataFrame, dimensions: int = 2048, max_languages: int = 1000
    ) -> LanguageProfiles:
        """Train on the full `text` of every row with a non-null `lang`, including duplicates.

        `max_languages` limits the data collected and broadcast; exceeding it raises `ValueError`.
        """
        if dimensions < 256 or dimensions % 64:
            raise ValueError("dimensions must be a multiple of 64, and 256 at least")

        def compute_partial_profiles(batches: Batches) -> Batches:
            for batch in batches:
                for language, rows in _split_by_language(batch):
                    weights = np.sqrt(rows["count"].to_numpy())[None]
                    vector = bundle_trigrams(
                        rows["trigram"].to_numpy(), weights, dimensions
                    )
                    yield pa.record_batch({"lang": [language], "vector": list(vector)})

        labelled_docs = select_texts(docs, col("lang").cast("string")).filter(
            col("lang").isNotNull()
        )
        counts = (
            map_batches(sanitize_utf8(labelled_docs), _count_trigrams, _COUNTS_SCHEMA)
            .groupBy("lang", "trigram")
            .agg(F.sum("count").alias("count"))
        )
        profiles = (
            map_batches(
                counts, compute_partial_profiles, "lang string, vector array<double>"
            )
            .select("lang", posexplode("vector").alias("dimension", "value"))
            .groupBy("lang", "dimension")
            .agg(F.sum("value").alias("value"))
            .limit(max_languages * dimensions + 1)
            .toArrow()
            .sort_by([("lang", "ascending"), ("dimension", "ascending")])
        )
        if len(profiles) > max_languages * dimensions:
            raise ValueError(f"there are more than {max_languages} languages")
        vectors = profiles["value"].to_numpy().reshape(-1, dimensions)
        return cls(
            tuple(profiles["lang"].unique().to_pylist()),
            _l2_normalize(vectors).astype(np.float32),
        )

    @classmethod
    def load(cls, file: Location) -> LanguageProfiles:
        """Load profiles written by `save`."""
        prototypes = json.loads(file.read_text())
        return cls(tuple(prototypes), np.array(list(prototypes.values()), np.float32))

    def save(self, file: Location) -> None:
        """Save to a new JSON file so later batches are classified consistently without labels."""
        prototypes = dict(zip(self.languages, self.prototypes.tolist(), strict=True))
        file.publish_text(json.dumps(prototypes))

    def identify(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id`, `lang_pred` and `score` (cosine similarity, clipped at 0) for each row.

        Predictions use the full text and no other column. Ties go to the language that sorts first.
        Null texts and texts without letters get `und` with score 0, as do all texts if the model
        has no languages.
        """
        broadcast_model = docs.sparkSession.sparkContext.broadcast(self)

        def classify_batches(batches: Batches) -> Batches:
            for batch in batches:
                languages, scores = broadcast_model.value.classify(batch)
                yield pa.record_batch(
                    [batch["doc_id"], languages, scores], ["id", "lang", "score"]
                )

        return map_batches(
            sanitize_utf8(select_texts(docs)), classify_batches, _PREDICTIONS_SCHEMA
        )

    def accept(self, docs: DataFrame, min_score: float) -> DataFrame:
        """Filter to rows with an identified language scoring at least `min_score`.

        All columns are preserved. A model with no languages cannot reject a text by language, so
        it keeps every row whose text contains a letter.
        """
        if not self.languages:
            return docs.filter(
                col("text").cast("string").rlike(_LETTER_PATTERN.pattern)
            )
        broadcast_model = docs.sparkSession.sparkContext.broadcast(self)

        def filter_batches(batches: Batches) -> Batches:
            for batch in batches:
                languages, scores = broadcast_model.value.classify(batch)
                is_identified = pc.not_equal(languages, UNDETERMINED)
                yield batch.select(["row"]).filter(
                    pc.and_(is_identified, pa.array(scores >= min_score))
                )

        input_df = sanitize_utf8(select_texts(docs, struct("*").alias("row")))
        return map_batches(
            input_df, filter_batches, input_df.select("row").schema.toDDL()
        ).select("row.*")

    def classify(self, batch: pa.RecordBatch) -> tuple[pa.Array, np.ndarray]:
        """Return the predicted language and score for each `text` in the batch."""
        label_indices = np.full(len(batch), len(self.languages))
        scores = np.zeros(len(batch))
        offset = 0
        for rows in (
            text_slices([batch], _PROFILE_BYTES, _PROFILE_ROWS)
            if self.languages
            else ()
        ):
            texts = rows["text"].to_pylist()
            similarities = (
                _l2_normalize(compute_profiles(texts, self.prototypes.shape[1]))
                @ self.prototypes.T
            )
            rows_with_letters = np.flatnonzero(
                [_LETTER_PATTERN.search(text) is not None for text in texts]
            )
            label_indices[offset + rows_with_letters] = similarities[
                rows_with_letters
            ].argmax(axis=1)
            scores[offset + rows_with_letters] = (
                similarities[rows_with_letters].max(axis=1).clip(0, 1)
            )
            offset += len(rows)
        return pa.array([*self.languages, UNDETERMINED]).take(label_indices), scores


def trigram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct letter trigrams within words and their counts, ignoring case.

    Each trigram is three code points packed into an integer, with 0 marking a word boundary. Long
    texts are processed in chunks.
    """
    padded = f" {text.lower()} "
    trigrams, counts = np.unique(
        _extract_trigrams(padded[: _CHUNK_SIZE + 2]), return_counts=True
    )
    for start in range(_CHUNK_SIZE, len(padded), _CHUNK_SIZE):
        chunk_trigrams = _extract_trigrams(padded[start : start + _CHUNK_SIZE + 2])
        chunk_trigrams, chunk_counts = np.unique(chunk_trigrams, return_counts=True)
        trigrams, inverse_indices = np.unique(
            np.append(trigrams, chunk_trigrams), return_inverse=True
        )
        counts = np.bincount(inverse_indices, np.append(counts, chunk_counts)).astype(
            np.int64
        )
    return trigrams, counts


def compute_profiles(texts: Sequence[str], dimensions: int) -> np.ndarray:
    """Compute one profile per text, expanding each distinct trigram into a vector only once."""
    trigrams, counts = zip(*map(trigram_counts, texts), strict=True)
    unique_trigrams, col_indices = np.unique(
        np.concatenate(trigrams), return_inverse=True
    )
    row_indices = np.repeat(
        np.arange(len(texts)), [len(text_trigrams) for text_trigrams in trigrams]
    )
    weights = np.zeros((len(texts), len(unique_trigrams)), np.float32)
    weights[row_indices, col_indices] = np.sqrt(np.concatenate(counts))
    return bundle_trigrams(unique_trigrams, weights, dimensions)


def bundle_trigrams(
    trigrams: np.ndarray, weights: np.ndarray, dimensions: int
) -> np.ndarray:
    """Return the weighted sum of the trigram vectors for each row of `weights`."""
    bit_sums = np.zeros((len(weights), dimensions), weights.dtype)
    for start in range(0, len(trigrams), _TRIGRAM_BATCH_SIZE):
        batch = slice(start, start + _TRIGRAM_BATCH_SIZE)
        bit_sums += weights[:, batch] @ bind_trigrams(
            trigrams[batch], dimensions
        ).astype(weights.dtype)
    return weights.sum(axis=1, keepdims=True) - 2 * bit_sums


def bind_trigrams(trigrams: np.ndarray, dimensions: int) -> np.ndarray:
    """Return each trigram's vector as bits, where 1 encodes -1 so XOR acts as multiplication.

    Letter vectors are hashed from code points, which supports any script without a lookup table.
    """
    lanes = np.arange(1, dimensions // 64 + 1, dtype=np.uint64) << _CODE_BITS
    packed_vectors = np.zeros((len(trigrams), len(lanes)), np.uint64)
    for position in range(3):
        codes = (trigrams >> position * _CODE_BITS & 2**_CODE_BITS - 1).astype(
            np.uint64
        )
        packed_vectors ^= np.roll(splitmix64(codes[:, None] | lanes), position, axis=1)
    return np.unpackbits(packed_vectors.view(np.uint8), axis=1)


def _extract_trigrams(text: str) -> np.ndarray:
    codes = _letter_codes()[np.frombuffer(text.encode("utf-32-le"), "<u4")].astype(
        np.int64
    )
    trigrams = codes[:-2] << 2 * _CODE_BITS | codes[1:-1] << _CODE_BITS | codes[2:]
    return trigrams[codes[1:-1] > 0]


def _count_trigrams(batches: Batches) -> Batches:
    for batch in text_slices(batches, _COUNT_SLICE_BYTES):
        for language, rows in _split_by_language(batch):
            trigrams, counts = trigram_counts(" ".join(rows["text"].to_pylist()))
            labels = pa.repeat(language, len(counts))
            yield pa.record_batch(
                {"lang": labels, "trigram": trigrams, "count": counts}
            )


def _split_by_language(batch: pa.RecordBatch) -> list[tuple[str, pa.RecordBatch]]:
    labels = batch["lang"]
    return [
        (lang, batch.filter(pc.equal(labels, lang)))
        for lang in labels.unique().to_pylist()
    ]


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


@cache
def _letter_codes() -> np.ndarray:
    """Build a code point lookup table that keeps letters and combining marks and zeroes others."""
    codes = range(sys.maxunicode + 1)
    is_word_char = (unicodedata.category(chr(code))[0] in "LM" for code in codes)
    return np.fromiter(is_word_char, bool) * np.arange(len(codes), dtype=np.int32)
