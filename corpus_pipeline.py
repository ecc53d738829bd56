"""Pipeline that turns raw documents into packed training sequences.

    spark-submit corpus_pipeline.py <folder with documents.parquet> <output folder>

Each stage takes ``(spark, docs, sf_dir)``. Its output is written to Parquet and read back by the
next stage, so losing an executor only recomputes part of one stage and an interrupted run can be
resumed. All stages but the last preserve their input columns, and empty input gives empty output.
"""

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ovenroute.dataset import Dataset
from ovenroute.llm import jaccard, lines, mixing, packing, quality
from ovenroute.llm.queries import SOURCE_WEIGHTS, packing_vocabulary, read_table
from ovenroute.session import build_session
from ovenroute.sources.namespace import Namespace
from ovenroute.sources.scratch import Workspace


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that fail a quality rule, including those with null or empty text."""
    return quality.filter_by_quality(docs)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate identical or similar lines, keeping the first, and drop documents left blank.

    Rows with a null id are dropped. For duplicate ids, only the row whose text sorts last is kept.
    """
    deduped_df = lines.drop_duplicate_lines(docs).filter(F.col("text").rlike(r"\S"))
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate group (Jaccard 0.8 on five-word shingles)."""
    return jaccard.drop_near_duplicates(docs, words=5, threshold=0.8)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row up to three times to match the source weights, which cycle 5, 2, 1."""
    return mixing.mix_documents(docs, SOURCE_WEIGHTS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the token ids of every row, including repeated rows, into 4096-token sequences."""
    packed_df = packing.pack_documents(docs, packing_vocabulary())
    return packed_df.withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("line_dedup", remove_repeated_lines),
    ("jaccard_join", remove_near_duplicates),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table and return the packed segments.

    With ``output_dir``, each stage's output is saved there as a table named after the stage, and
    stages already completed for the same source files are skipped. Without it, each intermediate
    result is released once the next is written.
    """
    docs = read_table(spark, sf_dir)
    workspace = Workspace(spark)
    source_fingerprint = output_dir and Dataset(spark, sf_dir).fingerprint("documents")
    for name, stage in STAGES:
        if output_dir:
            table = Namespace(spark, output_dir).table(name)
            if table.notes.get("source") != source_fingerprint:
                table.replace(stage(spark, docs, sf_dir), source=source_fingerprint)
            docs = table.read()
        else:
            docs = workspace.store(stage(spark, docs, sf_dir))
            workspace.release(keep_latest=1)
    return docs


if __name__ == "__main__":
    if len(sys.argv) != 3:
        sys.exit(__doc__)
    run(build_session(), *sys.argv[1:])
