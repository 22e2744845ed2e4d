"""Queries that run each corpus operator with standard settings on the full tables in a folder.

To keep results compact, texts, spans and token ids are summarized as counts and digests.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from metricloom.llm import bpe, pii, quality
from metricloom.llm.chat import render_speaker_perspectives
from metricloom.llm.decontamination import find_contamination
from metricloom.llm.divergence import audit_sources
from metricloom.llm.embedding_dedup import embedding_components
from metricloom.llm.extraction import extract_main_text
from metricloom.llm.jaccard_join import jaccard_clusters
from metricloom.llm.licenses import scan_licenses
from metricloom.llm.pii_labelers import KINDS
from metricloom.llm.repeats import remove_duplicate_substrings
from metricloom.llm.sharding import assign_shards, compute_shard_id

NUM_SHARDS = 8


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read the Parquet table at ``<folder>/<table>.parquet``."""
    return spark.read.parquet(f"{folder}/{table}.parquet")


def shard_assignment(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's shard and slot with eight shards, and its shard after adding a ninth.

    ``size`` is the text length in bytes plus one for a separator. Null text counts as zero bytes.
    """
    text_bytes_expr = "binary(coalesce(text, ''))"
    document_stats = read_table(spark, folder, "documents").selectExpr(
        "doc_id",
        f"length({text_bytes_expr}) + 1L AS size",
        f"crc32({text_bytes_expr}) AS text_crc32",
        "'key' AS law",
    )
    return assign_shards(document_stats, NUM_SHARDS).withColumn(
        "grown_shard", compute_shard_id("doc_id", NUM_SHARDS + 1)
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and summarize the matched items."""
    tables = (read_table(spark, folder, table) for table in ("documents", "benchmark"))
    matched_positions = "array_distinct(flatten(transform(spans, span -> sequence(span.start, span.end - 1))))"
    return find_contamination(*tables).selectExpr(
        "doc_id",
        "n_words",
        f"bigint(size({matched_positions})) AS n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(sort_array(CAST(item_ids AS array<string>)), ','), 256) AS items_sha256",
        "size(spans) > 0 AS contaminated",
    )


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's detected licenses, with every notice and its wording differences."""
    scanned = scan_licenses(read_table(spark, folder, "documents"))
    return scanned.select("doc_id", "licenses", "notices")


def quality_grades(spark: SparkSession, folder: str) -> DataFrame:
    """Train on ``labels`` and return each document's expected grade and probability of being clean."""
    documents = read_table(spark, folder, "documents")
    ratings = quality.grades_from_labels(read_table(spark, folder, "labels"))
    graded = quality.grade_documents(
        documents, quality.fit_quality_model(documents, ratings)
    )
    return graded.select(
        "doc_id", "score", "expected_grade", "tail_probability", "kept"
    )


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vector's matches and component within its label, at cosine similarity >= 0.98."""
    return embedding_components(read_table(spark, folder, "embeddings"))


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's matches and cluster, at Jaccard threshold 0.8 on five-word shingles."""
    return jaccard_clusters(read_table(spark, folder, "documents"))


def chat_perspectives(spark: SparkSession, folder: str) -> DataFrame:
    """Render and mask each conversation once per participant."""
    return render_speaker_perspectives(read_table(spark, folder, "conversations"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's PII spans as ``kind:start:end``, with counts and a digest of base spans."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    detections = pii.find_personal_data(documents, pii.fit_span_model(documents))
    counts = (
        F.expr(
            f"bigint(size(filter(spans, span -> span.kind = '{kind.name}'))) AS n_{kind.name}"
        )
        for kind in KINDS
        if kind.is_base
    )
    digest = F.sha2(_format_spans("filter(spans, span -> span.is_base)"), 256).alias(
        "base_sha256"
    )
    return detections.select(
        "doc_id", *counts, digest, _format_spans("spans").alias("spans")
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each document after removing 50-byte substrings found in an earlier document."""
    return remove_duplicate_substrings(
        read_table(spark, folder, "documents")
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count, with digests of the token ids and the decoded text."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    return with_token_digests(
        bpe.encode(documents, bpe.Tokenizer.load(), and_decode=True)
    ).drop("token_ids")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract each page's main text as a single line, with its length in code points."""
    extracted = extract_main_text(read_table(spark, folder, "pages"), separator=" ")
    return extracted.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars"
    )


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """Return each source's divergence from others in its language and its 200 most distinctive terms."""
    return audit_sources(read_table(spark, folder, "documents"))


def with_token_digests(encoded: DataFrame) -> DataFrame:
    """Return each document's token ids and count, with digests of the ids and the decoded text."""
    return encoded.selectExpr(
        "doc_id",
        "token_ids",
        "bigint(size(token_ids)) AS n_tokens",
        "sha2(array_join(CAST(token_ids AS array<string>), ' '), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def _format_spans(spans_expr: str) -> Column:
    label_expr = "concat_ws(':', span.kind, span.start, span.end)"
    return F.expr(f"array_join(transform({spans_expr}, span -> {label_expr}), ',')")
