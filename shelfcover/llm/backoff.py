"""Document scoring with a Stupid Backoff word n-gram model.

A word's score is the count of the n-gram ending at that word divided by the count of its context.
For an unseen n-gram, the model backs off to the (n-1)-gram score multiplied by a fixed factor. See
Brants et al., "Large Language Models in Machine Translation" (EMNLP 2007).
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, try_divide

from shelfcover.llm import ngrams
from shelfcover.llm.ngrams import Block, PartitionLayout
from shelfcover.llm.tasks import staging
from shelfcover.operators.merge import union_all
from shelfcover.sources.storage import materialize


def score_documents(
    docs: DataFrame,
    order: int = 3,
    factor: float = 0.4,
    training: DataFrame | None = None,
    block_bytes: int = ngrams.BLOCK_BYTES,
) -> DataFrame:
    """Return `doc_id`, `n_words`, `n_unseen`, `log10_score` and `perplexity` for each row.

    Counts come from `training` if given, otherwise from `docs` using leave-one-out: a row's own
    n-grams are excluded, but those of its duplicates still count. N-grams are never pruned and do
    not cross document boundaries, so the first words use a shorter context. An out-of-vocabulary
    word is counted as unseen and scored as if it had occurred `factor` times.

    A null or empty text has no words, score 0 and null perplexity. Null ids are preserved.
    """
    if order < 1 or not 0 < factor <= 1:
        raise ValueError(
            "the order must be positive, and the factor above 0 and at most 1"
        )
    with staging(docs.sparkSession) as scratch:
        corpora = [docs] if training is None else [docs, training]
        blocks, *training_blocks = (
            scratch.store(ngrams.build_word_blocks(c, block_bytes)) for c in corpora
        )
        word_counts = [ngrams.corpus_size(df)[1] for df in (blocks, *training_blocks)]
        layout = PartitionLayout.for_words(docs.sparkSession, sum(word_counts))

        def compute_counts(n: int) -> DataFrame:
            joined = ngrams.join_counts(
                blocks, partial(_count_ngrams, n), layout, *training_blocks
            )
            return scratch.store(joined.withColumn("order", lit(n)))

        counts = union_all(compute_counts(n) for n in range(1, order + 1))
        model = _BackoffModel(
            order, factor, word_counts[-1], leave_own_out=training is None
        )
        schema = "doc_id long, n_words long, n_unseen long, log10_score double"
        scores = materialize(
            ngrams.map_blocks_with_counts(blocks, counts, layout, model.score, schema)
        )
    return scores.withColumn(
        "perplexity", F.pow(10.0, -try_divide("log10_score", "n_words"))
    )


def _count_ngrams(order: int, block: Block) -> tuple[np.ndarray, np.ndarray]:
    return np.unique(block.ngrams(order)[block.places >= order - 1], return_counts=True)


@dataclass(frozen=True)
class _BackoffModel:
    order: int
    factor: float
    corpus_words: int
    leave_own_out: bool

    def score(self, block: Block, count_table: pa.Table) -> pa.RecordBatch:
        total_words = self.corpus_words - block.lengths * self.leave_own_out
        counts = self._counts(block, count_table, 1)
        unseen = counts == 0
        scores = (
            np.where(unseen, self.factor, counts)
            / np.maximum(total_words, 1)[block.owners]
        )
        for order in range(2, self.order + 1):
            context_counts = np.roll(counts, 1)
            counts = self._counts(block, count_table, order)
            scores[block.places >= order - 1] *= self.factor
            np.divide(counts, context_counts, out=scores, where=counts > 0)

        def sum_by_document(values: np.ndarray, dtype: type) -> np.ndarray:
            return np.bincount(block.owners, values, len(block.lengths)).astype(dtype)

        return pa.record_batch(
            {
                "doc_id": block.documents["doc_id"],
                "n_words": block.lengths,
                "n_unseen": sum_by_document(unseen, np.int64),
                "log10_score": sum_by_document(np.log10(scores), np.float64),
            }
        )

    def _counts(self, block: Block, count_table: pa.Table, order: int) -> np.ndarray:
        """Return the count of the n-gram ending at each word, or 0 if the context is too short."""
        has_context = block.places >= order - 1
        keys, key_indices = np.unique(
            block.ngrams(order)[has_context], return_inverse=True
        )
        ngram_counts = ngrams.unpack_counts(
            count_table.filter(pc.equal(count_table["order"], order))
        )[key_indices]
        if self.leave_own_out:
            doc_ngram_pairs = block.owners[has_context] * len(keys) + key_indices
            _, pair_indices, pair_counts = np.unique(
                doc_ngram_pairs, return_inverse=True, return_counts=True
            )
            ngram_counts -= pair_counts[pair_indices]
        counts = np.zeros(len(has_context), np.int64)
        counts[has_context] = ngram_counts
        return counts
