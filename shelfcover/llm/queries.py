"""Queries that run each operator on a full table with production settings.

`data_dir` contains `documents.parquet` and `embeddings.parquet`. For operators that produce texts,
ids or spans, the query returns their sizes and digests so that runs can be compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, lower, octet_length, sha2, size

from shelfcover.llm import backoff, bpe, mixing, passages, secret_scan, token_store
from shelfcover.llm.exact_dedup import DigestIndex
from shelfcover.llm.language import LanguageProfiles
from shelfcover.llm.near_dedup import cluster_near_duplicates
from shelfcover.llm.neighbours import VectorIndex
from shelfcover.llm.vocabulary import resolve_tokenizer_path
from shelfcover.sources.storage import create_scratch_folder

TOKENIZER = "word_bpe_49k.json"
EOS_TOKEN_ID = 1
MIX_CONFIG = mixing.MixConfig(volume=1.5, max_epochs=2)
MIX_WEIGHTS = (3, 1, 2)


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the document corpus from `data_dir`."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def backoff_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a leave-one-out trigram model."""
    return backoff.score_documents(read_documents(spark, data_dir))


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the digests of its token ids and decoded text."""
    return bpe.round_trip(
        read_documents(spark, data_dir), resolve_tokenizer_path(TOKENIZER)
    ).select(
        "doc_id",
        "n_tokens",
        sha2("packed_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled from each document for a mix 1.5 times the size of the corpus."""
    sizes = mixing.document_sizes(read_documents(spark, data_dir))
    targets = mixing.compute_source_targets(
        sizes, mixing.cyclic_weights(sizes, MIX_WEIGHTS), MIX_CONFIG
    )
    return mixing.count_sampled_words(
        sizes, targets, mixing.build_mix(sizes, targets, MIX_CONFIG)
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter from training to measure accuracy."""
    docs = read_documents(spark, data_dir)
    held_out = (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
    predictions = LanguageProfiles.learn(docs.filter(~held_out)).identify(docs)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether the document is retained."""
    return cluster_near_duplicates(read_documents(spark, data_dir)).drop("text_hash")


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the retained document with the same text, using a new digest index."""
    decisions = DigestIndex.open(create_scratch_folder(spark)).add(
        read_documents(spark, data_dir)
    )
    digest = lower(F.hex("digest")).alias("text_sha256")
    return decisions.select("doc_id", "keep_id", "group_size", "kept", digest)


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret counts per pattern and all spans, including entropy matches."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    pattern_kinds = [rule.kind for rule in secret_scan.PATTERN_RULES]
    return secret_scan.scan(read_documents(spark, data_dir)).select(
        "doc_id",
        *[
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in pattern_kinds
        ],
        sha2(secret_scan.format_spans(filter_spans(*pattern_kinds)), 256).alias(
            "base_sha256"
        ),
        secret_scan.format_spans(col("spans")).alias("spans"),
    )


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token files, then read back each document's offset and checksum."""
    store = create_scratch_folder(spark)
    docs = read_documents(spark, data_dir)
    token_store.write_tokens(
        docs, store, resolve_tokenizer_path(TOKENIZER), EOS_TOKEN_ID
    )
    checksum = crc32("packed_ids").alias("ids_crc32")
    return token_store.read_tokens(store).select(
        "doc_id", "start", "n_tokens", checksum
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for every 20th vector, excluding self-matches."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return VectorIndex.build(vectors).search(vectors.filter(col("vec_id") % 20 == 0))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document stats after removing every occurrence of repeated 400-byte substrings."""
    config = passages.PassageDedupConfig(length=400, keep_first=False)
    return passages.remove_repeated_passages(
        read_documents(spark, data_dir), config
    ).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - octet_length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )
