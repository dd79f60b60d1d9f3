"""Pipeline that turns raw documents into a tokenised training mix.

Each stage takes the Spark session, the previous stage's output, and the source table directory.
All stages except the last preserve the input schema. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, sha2

from shelfcover.llm import bpe, mixing
from shelfcover.llm.corpus import DOCUMENT_KEY, select_documents
from shelfcover.llm.exact_dedup import DigestIndex
from shelfcover.llm.language import LanguageProfiles
from shelfcover.llm.near_dedup import cluster_near_duplicates
from shelfcover.llm.queries import MIX_CONFIG, MIX_WEIGHTS, TOKENIZER, read_documents
from shelfcover.llm.vocabulary import resolve_tokenizer_path
from shelfcover.sources.storage import ScratchSpace, materialize, create_scratch_folder

# Twice the spread of the cosine similarity between a language prototype and unrelated text.
MIN_LANGUAGE_SCORE = 0.045


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that match a language profile trained on the labelled rows.

    Documents with null text or no letters are dropped. If no row is labelled, that is the only
    filter applied. A missing label does not exclude a row, and labels are never modified.
    """
    return LanguageProfiles.learn(docs).accept(docs, MIN_LANGUAGE_SCORE)


def drop_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by text, keeping the row with the highest id. Null text is treated as empty."""
    return _select_kept_documents(
        docs, DigestIndex.open(create_scratch_folder(spark)).add(docs)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest id in each near-duplicate cluster."""
    return _select_kept_documents(docs, cluster_near_duplicates(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero, one or two times to match the target source mix.

    Documents are not truncated, so a source may exceed its target by less than one document.
    Documents with no words are never sampled.
    """
    sizes = mixing.document_sizes(docs)
    targets = mixing.compute_source_targets(
        sizes, mixing.cyclic_weights(sizes, MIX_WEIGHTS), MIX_CONFIG
    )
    chunks = mixing.build_mix(sizes, targets, MIX_CONFIG)
    return select_documents(docs, chunks.filter(col("first_word") == 0))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return `doc_id`, `n_tokens`, `packed_ids` and the decoded text's SHA-256 for each row."""
    encoded = bpe.round_trip(docs, resolve_tokenizer_path(TOKENIZER))
    return encoded.withColumn("decoded_sha256", sha2("decoded", 256)).drop("decoded")


STAGES = [
    ("language_id", identify_languages),
    ("exact_dedup", drop_exact_duplicates),
    ("near_dedup", drop_near_duplicates),
    ("source_mix", mix_sources),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, writing each stage's output to Parquet and reading it back."""
    (_, first_stage), *middle_stages, (_, last_stage) = STAGES
    with ScratchSpace(spark) as scratch:
        docs = scratch.store(first_stage(spark, read_documents(spark, sf_dir), sf_dir))
        for _, stage in middle_stages:
            docs = scratch.advance(docs, stage(spark, docs, sf_dir))
        return materialize(last_stage(spark, docs, sf_dir))


def _select_kept_documents(docs: DataFrame, dedup_results: DataFrame) -> DataFrame:
    return select_documents(
        docs, dedup_results.filter("kept").select(*DOCUMENT_KEY).distinct()
    )
