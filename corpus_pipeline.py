"""Corpus preprocessing pipeline: filter, deduplicate, decontaminate, redact and tokenize.

Each stage takes (spark, docs, sf_dir), where ``sf_dir`` is the input table directory, and processes
the previous stage's full output. All stages except the last preserve the document schema.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metricloom.llm import bpe, pii, quality
from metricloom.llm.decontamination import drop_contaminated
from metricloom.llm.frames import temporary_tables
from metricloom.llm.jaccard_join import drop_near_duplicates
from metricloom.llm.queries import read_table, with_token_digests
from metricloom.sources.folders import scratch_folder, create_work_folder


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality and toxic documents using a classifier trained on ``labels``.

    Documents with no words, including null and empty texts, are also dropped. Long texts are not
    truncated, and duplicate rows get the same score. Empty input gives empty output, and extra
    columns are preserved regardless of name.
    """
    grades = quality.grades_from_labels(read_table(spark, sf_dir, "labels"))
    return quality.filter_by_quality(docs, quality.fit_quality_model(docs, grades))


def keep_one_of_each_class(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, including identical rows, keeping the smallest id.

    Null and empty texts never count as duplicates, long texts are not truncated, and null ids sort
    last. Empty input gives empty output, and extra columns are preserved regardless of name.
    """
    return drop_near_duplicates(docs)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a ``benchmark`` item.

    Null and empty texts are kept, long texts are not truncated, and duplicate rows are kept or
    dropped together. Empty input gives empty output, and extra columns are preserved regardless
    of name.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars`` if present.

    Null and empty texts are unchanged, long texts are not truncated, and no rows are dropped.
    Empty input gives empty output, and extra columns are preserved regardless of name.
    """
    redacted = pii.redact_personal_data(docs, pii.fit_span_model(docs))
    if "n_chars" not in docs.columns:
        return redacted
    return redacted.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ids, with digests for verifying the ids and the decoded text.

    Null and empty texts have no tokens, long texts are not truncated, and no rows are dropped.
    Empty input gives empty output, and extra columns are dropped.
    """
    texts = docs.select("doc_id", "text")
    return with_token_digests(bpe.encode(texts, bpe.Tokenizer.load(), and_decode=True))


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", keep_one_of_each_class),
    ("decontamination", drop_benchmark_text),
    ("personal_data", redact_personal_data),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``. Only the final output is retained in the shared folder."""
    docs = read_table(spark, sf_dir, "documents")
    with scratch_folder(spark) as scratch:
        folders = [
            *(scratch / name for name, _ in STAGES[:-1]),
            create_work_folder(spark, "tokens"),
        ]
        for (_, stage), folder in zip(STAGES, folders, strict=True):
            with temporary_tables(spark):
                docs = folder.write(stage(spark, docs, sf_dir))
    return docs
