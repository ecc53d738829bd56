"""Corpus operators with production settings, each called as ``query(spark, data_dir)``.

``data_dir`` contains ``documents``, ``embeddings`` and ``labels`` as ``<table>.parquet``. Large
outputs, such as token ids, are reported as checksums.
"""

from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ovenroute.llm import (
    embeddings,
    jaccard,
    licenses,
    lines,
    mixing,
    packing,
    pii,
    pii_patterns,
    quality,
    token_files,
)
from ovenroute.llm.tokenizing import Vocabulary
from ovenroute.llm.toxicity import ToxicityModel
from ovenroute.sources.scratch import new_scratch_path

SOURCE_WEIGHTS = (5, 2, 1)


def read_table(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def packing_vocabulary() -> Vocabulary:
    return Vocabulary.load("word_bpe_49k.json", end_id=1)


def token_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all documents as Simple-8b token files, then read them back and report checksums."""
    output_path = output_dir or new_scratch_path(spark)
    vocabulary = Vocabulary.load("byte_bpe_50k.json", end_id=2)
    token_files.write_token_files(read_table(spark, data_dir), output_path, vocabulary)
    return token_files.read_token_files(spark, output_path).selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 4096-token sequences and return each piece's sequence and offset."""
    return packing.pack_documents(
        read_table(spark, data_dir), packing_vocabulary()
    ).selectExpr(
        "doc_id",
        "piece",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "sequence_id",
        "offset",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quality metrics and failed rules for each document."""
    base_rules = F.lit([rule.name for rule in quality.BASE_RULES])
    return quality.evaluate_quality(read_table(spark, data_dir)).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        F.arrays_overlap("failed_rules", base_rules).alias("base_failed"),
        "kept",
        F.array_join("failed_rules", ",").alias("failed_rules"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how many times each document is sampled, with source weights cycling 5, 2, 1."""
    return mixing.plan_mix(read_table(spark, data_dir), SOURCE_WEIGHTS).select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "source"
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove exact and near-duplicate lines from the documents, keeping the first occurrence."""
    return lines.dedup_lines(read_table(spark, data_dir))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose four-word shingle sets have a Jaccard similarity of at least 0.85."""
    return jaccard.jaccard_groups(read_table(spark, data_dir), words=4, threshold=0.85)


def duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group embeddings with a cosine similarity of at least 0.95, keeping the first per group."""
    return embeddings.dedup_embeddings(
        read_table(spark, data_dir, "embeddings"), threshold=0.95
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans and the number of pattern matches of each kind."""
    documents = read_table(spark, data_dir)
    detections = pii.find_personal_data(documents, pii.train_tagger(documents))

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        strings = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(strings, ",")

    return detections.select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in pii_patterns.KINDS
        ),
        F.sha2(format_spans(filter_spans(*pii_patterns.KINDS)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("spans")).alias("spans"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity, holding out a quarter of the labels from training."""
    documents = read_table(spark, data_dir)
    held_out = F.expr("coalesce(crc32(CAST(doc_id AS STRING)) % 4 = 2, false)")
    model = ToxicityModel.fit(
        documents, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    return model.score(documents).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        F.expr("int(score >= 0.3D) AS predicted"),
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses detected in each document and the highest confidence score."""
    return licenses.scan_licenses(read_table(spark, data_dir)).selectExpr(
        "doc_id",
        "n_words",
        "CAST(size(phrases) AS BIGINT) AS n_base",
        "array_min(phrases.start) AS first_word",
        "array_max(phrases.start) AS last_word",
        "array_join(sort_array(array_distinct(phrases.label)), ',') AS base_labels",
        "array_join(sort_array(array_union(phrases.label, detections.label)), ',') AS labels",
        "greatest(array_max(detections.confidence), IF(size(phrases) > 0, 0.25D, 0)) AS score",
    )


QUERIES = (
    quality_verdicts,
    deduplicated_lines,
    similar_documents,
    duplicate_embeddings,
    personal_data,
    toxicity_scores,
    license_findings,
    source_mix,
    packed_sequences,
    token_stream,
)


def similar_documents_sql() -> str:
    """Return DuckDB SQL that reproduces :func:`similar_documents` by comparing all pairs."""
    return (resources.files(__package__) / "sql" / "similar_documents.sql").read_text(
        "utf-8"
    )
