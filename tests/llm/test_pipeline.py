"""Per-stage and end-to-end tests for the corpus pipeline."""

from collections import Counter

import pytest

import corpus_pipeline
from shelfcover.llm.corpus import select_keyed_texts, select_documents
from shelfcover.session import settings
from shelfcover.sources.storage import materialize
from tests.llm.support import make_corpus, edge_case_rows, random_text, read_sample_rows
from tests.support import get_executed_plan


def count_doc_ids(df):
    return Counter(row.doc_id for row in df.select("doc_id").collect())


def test_each_stage_processes_previous_stage_output(spark):
    rows = [(n, random_text(n, 100), "en", "ab"[n % 2]) for n in range(20)]
    rows += [
        (30, rows[0][1], "en", "a"),
        (31, rows[1][1] + " more", None, "b"),
        (32, "123", "en"),
    ]
    edge_cases = [
        row
        for row in edge_case_rows()
        if row[0] in (None, 9001, 9002, 9003, 9004, 9006, 9007)
    ]
    docs = make_corpus(spark, rows + edge_cases)
    columns = docs.columns
    id_counts = {"input": count_doc_ids(docs)}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = materialize(stage(spark, docs, "unused"))
        id_counts[name] = count_doc_ids(docs)

    assert id_counts["input"] - id_counts["language_id"] == Counter(
        [32, 9001, 9002, 9003]
    )
    assert id_counts["language_id"] - id_counts["exact_dedup"] == Counter([0, 9006])
    assert id_counts["exact_dedup"] - id_counts["near_dedup"] == Counter([31])
    assert set(id_counts["source_mix"]) <= set(id_counts["near_dedup"])
    assert all(id_counts["source_mix"][n] == 2 for n in range(1, 20))
    assert id_counts["bpe"] == id_counts["source_mix"]


def test_select_documents_shuffles_each_join_side_once(spark):
    docs = materialize(make_corpus(spark, edge_case_rows()))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        selected_df = select_documents(docs, materialize(select_keyed_texts(docs)))
        assert get_executed_plan(selected_df).count("Exchange") == 2
    assert count_doc_ids(selected_df) == count_doc_ids(docs)


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_empty_input(spark, name, stage):
    assert stage(spark, make_corpus(spark, []), "unused").isEmpty()


def test_full_pipeline_deduplicates_documents_by_text(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    texts = {row["doc_id"]: row["text"] for row in read_sample_rows(data_dir)}
    id_counts = count_doc_ids(corpus_pipeline.run(spark, data_dir))
    assert set(id_counts.values()) == {1, 2}
    assert (
        len(texts) / 2 < len(id_counts) == len({texts[doc_id] for doc_id in id_counts})
    )
