"""Exact deduplication against a persistent index of SHA-256 digests.

The index is a Parquet table, bucketed and sorted by digest. Each batch is aggregated to one row per
digest, and a sort-merge anti-join with the index finds the new digests to append. Only the batch's
digests are shuffled; the index and the texts never are.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, pmod, sha2, unhex

from shelfcover.llm.corpus import DOCUMENT_KEY, select_keyed_texts
from shelfcover.operators.merge import null_safe_join
from shelfcover.session import get_shuffle_partitions
from shelfcover.sources.storage import Location, ScratchSpace, materialize


@dataclass(frozen=True)
class DigestIndex:
    """Persistent mapping from each text's `digest` to the `keep_id` of its canonical document.

    Only one job may write to an index at a time.
    """

    location: Location
    buckets: int

    @classmethod
    def open(cls, location: Location, buckets: int | None = None) -> DigestIndex:
        """Open the index at `location`, creating it if it does not exist.

        The bucket count is fixed at creation and defaults to the session's shuffle partition count.
        It sets the parallelism of every later join, so choose it for the index's eventual size.
        """
        buckets_file = location / "_buckets"
        if not buckets_file.exists():
            buckets_file.publish_text(
                str(buckets or get_shuffle_partitions(location.spark))
            )
        stored_buckets = int(buckets_file.read_text())
        if buckets not in (None, stored_buckets):
            raise ValueError(
                f"{location.path} has {stored_buckets} buckets, not {buckets}"
            )
        return cls(location, stored_buckets)

    def add(self, docs: DataFrame) -> DataFrame:
        """Add a batch to the index and map each row to its canonical document.

        Texts must match exactly; null is treated as empty. An indexed text keeps its existing
        canonical document, and a new text uses its largest `doc_id` (null sorts lowest). Duplicate
        rows are each counted and get the same result. The operation is idempotent, even when
        retried after a partial failure. An empty batch returns no rows.

        Returns the document key, `keep_id`, `group_size` (rows in this batch with the same text),
        `kept` and `digest`.
        """
        digest = unhex(sha2("text", 256)).alias("digest")
        doc_digests = materialize(
            select_keyed_texts(docs).select(*DOCUMENT_KEY, digest)
        )
        with self.registered() as table_name, ScratchSpace(
            docs.sparkSession
        ) as scratch:
            groups = scratch.store(
                doc_digests.groupBy("digest").agg(
                    F.max("doc_id").alias("keep_id"), count("*").alias("group_size")
                )
            )
            bucket = pmod(F.hash("digest"), lit(self.buckets))
            new_entries = filter_unseen_digests(groups, table_name).select(
                "digest", "keep_id"
            )
            new_entries.repartition(bucket).write.insertInto(table_name)

            index_df = docs.sparkSession.table(table_name).hint("merge")
            canonical_ids = materialize(groups.drop("keep_id").join(index_df, "digest"))
        is_canonical = col("doc_id").eqNullSafe(col("keep_id")).alias("kept")
        return null_safe_join(doc_digests, canonical_ids, ["digest"]).select(
            *DOCUMENT_KEY, "keep_id", "group_size", is_canonical, "digest"
        )

    @contextmanager
    def registered(self) -> Iterator[str]:
        """Temporarily register the index as a catalog table and yield its name.

        Spark can only read bucketing metadata from a catalog.
        """
        spark = self.location.spark
        table_name = f"digest_index_{uuid4().hex}"
        spark.sql(
            f"CREATE TABLE {table_name} (digest binary, keep_id bigint) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS "
            "LOCATION {path}",
            path=self.location.path,
        )
        try:
            yield table_name
        finally:
            spark.sql(f"DROP TABLE {table_name}")


def filter_unseen_digests(digests: DataFrame, table_name: str) -> DataFrame:
    """Return the rows whose `digest` is not in the registered index."""
    return digests.join(
        digests.sparkSession.table(table_name).hint("merge"), "digest", "left_anti"
    )
