"""Test each corpus pipeline stage against its input, and resuming an interrupted run."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from starcast.llm.corpus import read_table
from starcast.session import create_local_df
from tests.helpers import assert_rows_equal, data_dir
from tests.llm import test_simhash
from tests.llm.samples import EDGE_CASE_DOCUMENTS, documents
from tests.llm.test_exact_dedup import group_by_digest
from tests.llm.test_mixing import count_words
from tests.llm.test_sentence_pieces import variant


def run_and_check_pipeline(spark, input_dir, output_dir):
    """Run the pipeline, check each stage after the first against its input, and return the first stage's output."""
    tokenised = (
        corpus_pipeline.run(spark, input_dir, str(output_dir)).toArrow().to_pylist()
    )
    stage_dfs = [
        spark.read.parquet(f"{output_dir}/{name}/attempt-0001")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(
        df.dtypes == spark.read.parquet(f"{input_dir}/documents.parquet").dtypes
        for df in stage_dfs
    )
    quality_filtered, exact_deduped, near_deduped, mixed = (
        df.collect() for df in stage_dfs
    )

    assert_rows_equal(
        exact_deduped,
        [group[-1] for group in group_by_digest(quality_filtered).values()],
    )
    assert_rows_equal(
        near_deduped,
        {first for *_, first in test_simhash.cluster_rows_brute_force(exact_deduped)},
    )
    assert len(quality_filtered) > len(exact_deduped) > len(near_deduped)
    assert set(mixed) <= set(near_deduped) and 1 < max(Counter(mixed).values()) <= 3
    sizes = [count_words(row.text) for row in near_deduped]
    assert 0 <= sum(sizes) - sum(count_words(row.text) for row in mixed) < max(sizes)
    _, reference_tokeniser = variant("as stored")
    expected = [
        (row.doc_id, reference_tokeniser.encode(row.text, add_bos=True, add_eos=True))
        for row in mixed
    ]
    assert_rows_equal([(row["doc_id"], row["ids"]) for row in tokenised], expected)
    return quality_filtered


def write_corpus(spark, folder, rows):
    documents(spark, rows).write.parquet(f"{folder}/documents.parquet")
    create_local_df(spark, [], "doc_id long, quality int").write.parquet(
        f"{folder}/labels.parquet"
    )
    return str(folder)


def test_processes_sample_corpus_with_injected_near_duplicates(spark, tmp_path):
    docs_df, labels_df = (
        read_table(spark, data_dir("sf0.01"), name) for name in ("documents", "labels")
    )
    edits = {
        "doc_id": F.col("doc_id") + 10**9,
        "text": F.concat("text", F.lit(" Edited.")),
    }
    docs_df.union(docs_df.filter("n_chars > 8000").withColumns(edits)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    retained_ids = {
        row.doc_id
        for row in run_and_check_pipeline(spark, str(tmp_path), tmp_path / "out")
    }
    outcomes = Counter(
        (row.quality, row.doc_id in retained_ids) for row in labels_df.collect()
    )
    assert (
        outcomes[1, False] <= 0.02 * outcomes[1, True]
        and outcomes[0, True] <= 0.1 * outcomes[0, False]
    )


def test_processes_edge_case_documents_without_labels(spark, tmp_path):
    input_dir = write_corpus(spark, tmp_path, EDGE_CASE_DOCUMENTS)
    assert len(run_and_check_pipeline(spark, input_dir, tmp_path / "out")) == len(
        EDGE_CASE_DOCUMENTS
    )


def test_resumed_run_skips_completed_stages_on_empty_corpus(
    spark, tmp_path, monkeypatch
):
    input_dir = write_corpus(spark, tmp_path, [])
    output_dir = tmp_path / "out"
    stages = corpus_pipeline.STAGES
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages[:3])
    corpus_pipeline.run(spark, input_dir, str(output_dir))
    # Simulate partial output from a run interrupted during the fourth stage.
    (output_dir / "mixing" / "attempt-0001").mkdir(parents=True)
    (output_dir / "mixing" / "attempt-0001" / "part-0.parquet").write_text("cut off")

    completed_stages = [
        (name, lambda *_: pytest.fail("ran again")) for name, _ in stages[:3]
    ]
    monkeypatch.setattr(corpus_pipeline, "STAGES", completed_stages + stages[3:])
    assert corpus_pipeline.run(spark, input_dir, str(output_dir)).collect() == []
