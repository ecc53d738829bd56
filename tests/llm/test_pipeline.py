"""End-to-end tests of the pipeline on synthetic data and of every query on empty tables."""

from random import Random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from ovenroute.llm import queries
from ovenroute.plans.parallel import run_concurrently
from ovenroute.sources.namespace import Namespace
from tests.llm.corpora import (
    make_documents_df,
    apply_random_edits,
    make_edge_case_rows,
    generate_text,
)


def test_each_stage_drops_expected_records_and_rerun_skips_completed_stages(
    spark, tmp_path, monkeypatch
):
    rng = Random(13)
    footer = generate_text(rng, 12)
    clean_texts = [
        f"{generate_text(rng, 60)}\n{generate_text(rng, 60)}" for _ in range(40)
    ]
    rows = [
        (n, f"{text}\n{footer}", "rare" if n < 4 else None)
        for n, text in enumerate(clean_texts)
    ]
    near_duplicate = apply_random_edits(rng, clean_texts[7].replace("\n", " "), 1)
    rows += [
        (50, "buy now " * 60),
        (51, clean_texts[5]),
        (52, near_duplicate),
        rows[9],
        (None, clean_texts[3]),
    ]
    rows += [row for row in make_edge_case_rows() if len(row[1] or "") < 1000]
    df = make_documents_df(spark, rows).withColumn("n_chars", F.lit(0).cast("long"))
    df.write.parquet(str(tmp_path / "documents.parquet"))

    output_dir = str(tmp_path / "output")
    chunks = corpus_pipeline.run(spark, str(tmp_path), output_dir).collect()
    stage_dfs = [
        Namespace(spark, output_dir).read(name)
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(stage_df.dtypes == df.dtypes for stage_df in stage_dfs)
    ids = [
        sorted(row.doc_id for row in stage_df.fillna(-1).collect())
        for stage_df in stage_dfs
    ]
    assert ids[:3] == [
        sorted([-1, *range(40), 9, 51, 52]),
        [*range(40), 52],
        [*range(40)],
    ]
    deduplicated_rows = (
        stage_dfs[2].orderBy("doc_id").select("text", "n_chars").collect()
    )
    assert deduplicated_rows == [
        (text, len(text)) for text in [rows[0][1], *clean_texts[1:]]
    ]
    assert ids[3][:12] == sorted([0, 1, 2, 3] * 3) and len(ids[3]) == 40
    assert sorted(chunk.doc_id for chunk in chunks) == ids[3]

    failing_stages = [(name, pytest.fail) for name, _ in corpus_pipeline.STAGES]
    monkeypatch.setattr(corpus_pipeline, "STAGES", failing_stages)
    assert corpus_pipeline.run(spark, str(tmp_path), output_dir).collect() == chunks


def test_queries_return_no_rows_for_empty_tables(spark, tmp_path):
    schemas = {
        "documents": "doc_id BIGINT, text STRING, source STRING",
        "embeddings": "vec_id BIGINT, embedding ARRAY<FLOAT>",
        "labels": "doc_id BIGINT, toxic INT",
    }
    for name, schema in schemas.items():
        spark.createDataFrame([], schema).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
    all_queries = [corpus_pipeline.run, *queries.QUERIES]
    jobs = [
        lambda query=query: query(spark, str(tmp_path)).collect()
        for query in all_queries
    ]
    assert run_concurrently(spark, jobs) == [[]] * 11
