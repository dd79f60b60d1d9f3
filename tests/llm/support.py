"""Helpers for building and checking small test corpora. All texts here are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from shelfcover.sources.storage import create_literal_df

COLUMNS = "doc_id long, text string, lang string, source string"

# Names that collide with the columns that the operators create.
CONFLICTING_COLUMNS = (
    "text_hash digest keep_id kept size block key row rest place score spans start node class "
    "count ranges ids n_tokens weight target _group _slice _other_doc_id row.text"
).split()


def make_corpus(
    spark: SparkSession, rows: Iterable[tuple], num_partitions: int = 3
) -> DataFrame:
    """Build a corpus from (id, text, lang, source) tuples or prefixes, plus conflicting columns."""
    padded_rows = [(*row, None, None)[:4] for row in rows]
    extra_columns = {name: lit("extra") for name in CONFLICTING_COLUMNS}
    return (
        create_literal_df(spark, padded_rows, COLUMNS)
        .withColumns(extra_columns)
        .repartition(num_partitions)
    )


def random_text(seed: int, num_words: int, vocab_size: int = 10**6) -> str:
    """Generate a text of random alphabetic words."""
    rng = random.Random(seed)
    digits_to_letters = str.maketrans("0123456789", "aetnosirhd")
    return " ".join(
        str(rng.randrange(vocab_size)).translate(digits_to_letters)
        for _ in range(num_words)
    )


def edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return null, empty and very long texts; null, extreme and reused ids; and a duplicate row."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\n"),
        (9004, random_text(9004, 30_000)),
        (9005, "Größe ΟΔΟΣ İ ﬁn 漢字かな 🙂 é a b \x00 \x1f"),
        (9006, random_text(9006, 30)),
        (9006, random_text(9006, 30)),
        (9007, random_text(9007, 30)),
        (9007, random_text(9008, 30)),
        (None, random_text(9009, 30)),
        (-(2**63), "least"),
        (2**63 - 1, "greatest"),
    ]


def split_words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


def assert_same_rows(actual: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that the rows match, ignoring order."""
    assert sorted(map(tuple, actual.collect()), key=repr) == sorted(expected, key=repr)


def read_sample_rows(data_dir: str, table_name: str = "documents") -> list[dict]:
    """Read a sample table without Spark."""
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def uses_python_worker(df: DataFrame) -> bool:
    """Return whether the physical plan has an operator that runs in a Python worker."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return re.search("Python|Pandas|Arrow|ExistingRDD", plan) is not None
