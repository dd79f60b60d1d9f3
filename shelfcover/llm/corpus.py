"""Shared schema conventions and helpers for document tables.

A document is a row with an integer `doc_id` and a `text`. Null text is treated as empty. Operators
select the columns they need before adding their own, so extra columns cannot cause name collisions.
Invalid UTF-8 bytes are read as U+FFFD, except by the two operators that compare raw bytes: exact
deduplication and passage removal.

Ids should be unique and non-null, but this is not required: results are keyed by `DOCUMENT_KEY`,
a composite of the id and a hash of the text, and null is treated like any other id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    lit,
    make_valid_utf8,
    row_number,
    struct,
    to_json,
    xxhash64,
)

from shelfcover.functions.text import quoted_col

DOCUMENT_KEY = ("doc_id", "text_hash")


def select_texts(docs: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select `doc_id` as a long, `text` with nulls replaced by empty strings, and `extra_cols`."""
    return docs.select(
        col("doc_id").cast("long"), _text_or_empty().alias("text"), *extra_cols
    )


def select_keyed_texts(docs: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select the `select_texts` columns plus `text_hash`, which completes the document key."""
    return select_texts(
        docs, xxhash64(_text_or_empty()).alias("text_hash"), *extra_cols
    )


def sanitize_utf8(df: DataFrame) -> DataFrame:
    """Replace invalid UTF-8 bytes in `text` with U+FFFD.

    Spark does not validate these bytes, and a single one would fail the task that decodes it.
    """
    return df.withColumn("text", make_valid_utf8("text"))


def select_documents(docs: DataFrame, selected_keys: DataFrame) -> DataFrame:
    """Return the matching document, with all its columns, for each row of `selected_keys`.

    Documents that share a key are deduplicated, keeping the row whose other columns sort first.
    The texts are shuffled only once because the join reuses the window's partitioning.
    """
    non_text_cols = [quoted_col(name) for name in docs.columns if name != "text"]
    keyed_docs = select_keyed_texts(
        docs, struct("*").alias("row"), to_json(struct(*non_text_cols)).alias("rest")
    )
    join_key = concat_ws(":", *DOCUMENT_KEY).alias("key")
    return (
        keyed_docs.select(join_key, "rest", "row")
        .withColumn(
            "place", row_number().over(Window.partitionBy("key").orderBy("rest"))
        )
        .filter(col("place") == 1)
        .join(selected_keys.select(join_key), "key")
        .select("row.*")
    )


def _text_or_empty() -> Column:
    return coalesce(col("text").cast("string"), lit(""))
