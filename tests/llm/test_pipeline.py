"""Tests for the corpus pipeline, from raw documents to token IDs."""

from pathlib import Path

import corpus_pipeline
from metricloom.llm import bpe
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    to_row_counts,
    replace_words,
    generate_text,
)
from tests.llm.test_quality import LABELS, RATED_DOCUMENTS


def test_each_stage_removes_only_its_target_content(spark, corpus):
    original = generate_text(1001, 200)
    benchmark_text = generate_text(1002, 30)
    long_text = generate_text(1003, 60_000)
    injected_rows = [
        (1000, original),
        (1000, original),
        (1001, replace_words(original, 1, 2)),
        (None, original),
        (1002, f"{generate_text(1004, 80)} {benchmark_text}"),
        # A fictional email address.
        (1003, f"{long_text} ana@example.org"),
        *EDGE_CASE_DOCUMENTS[:3],
    ]
    data_dir = corpus(
        documents=[*RATED_DOCUMENTS, *injected_rows],
        labels=LABELS,
        benchmark=[(1, benchmark_text)],
    )
    rows = bpe.decode(
        corpus_pipeline.run(spark, data_dir), bpe.Tokenizer.load()
    ).collect()
    expected = [
        *RATED_DOCUMENTS[2::3],
        (1000, original),
        (1003, f"{long_text} [EMAIL]"),
    ]
    assert sorted((row.doc_id, row.decoded.decode()) for row in rows) == expected


def test_redaction_recomputes_character_count(spark, frame):
    documents = frame([(1, "see 10.0.0.1"), (2, None)]).selectExpr(
        "*", "12L AS n_chars"
    )
    redacted_df = corpus_pipeline.redact_personal_data(spark, documents, "")
    assert redacted_df.dtypes == documents.dtypes
    assert dict(redacted_df.select("text", "n_chars").collect()) == {
        "see [IP]": 8,
        None: None,
    }


def test_run_on_empty_input_cleans_up_checkpoints_and_preserves_config(spark, corpus):
    session = spark.newSession()
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    existing_paths = set(checkpoint_dir.iterdir())
    original_value = session.conf.get(config_key)
    assert corpus_pipeline.run(session, corpus()).collect() == []
    assert [
        path.name.split("-")[0]
        for path in set(checkpoint_dir.iterdir()) - existing_paths
    ] == ["tokens"]
    assert session.conf.get(config_key) == original_value


def test_blank_documents_are_dropped_only_by_quality_filter(spark, corpus, frame):
    documents = frame(EDGE_CASE_DOCUMENTS[:3])
    data_dir = corpus(benchmark=[(1, generate_text(1, 30))])
    for _, stage in corpus_pipeline.STAGES[1:-1]:
        assert to_row_counts(stage(spark, documents, data_dir)) == to_row_counts(
            documents
        )
    assert corpus_pipeline.keep_good_documents(spark, documents, data_dir).isEmpty()
