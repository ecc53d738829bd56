"""Tests for queries with exact expected results, run on the sample tables."""

import zlib
from itertools import accumulate

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from ovenroute.llm import queries
from ovenroute.llm.tokenizing import Vocabulary


@pytest.fixture(scope="module")
def texts(sample_dir) -> dict[int, str]:
    rows = (
        pq.read_table(f"{sample_dir}/documents.parquet").sort_by("doc_id").to_pylist()
    )
    return {row["doc_id"]: row["text"] or "" for row in rows}


def encode_texts(vocabulary: Vocabulary, texts: dict[int, str]) -> list[np.ndarray]:
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    encodings = tokenizer.encode_batch(list(texts.values()), add_special_tokens=False)
    return [
        np.array([*encoding.ids, vocabulary.end_id], "<u4") for encoding in encodings
    ]


def test_similar_documents_match_reference_sql(spark, sample_dir):
    with duckdb.connect() as connection:
        connection.register(
            "documents", pq.read_table(f"{sample_dir}/documents.parquet")
        )
        expected = connection.sql(queries.similar_documents_sql()).fetchall()
    assert sorted(queries.similar_documents(spark, sample_dir).collect()) == sorted(
        expected
    )


def test_token_stream_matches_whole_document_tokenization(spark, sample_dir, texts):
    token_ids = encode_texts(Vocabulary.load("byte_bpe_50k.json", end_id=2), texts)
    counts = list(map(len, token_ids))
    expected = zip(
        texts, accumulate(counts, initial=0), counts, map(zlib.crc32, token_ids)
    )
    assert sorted(queries.token_stream(spark, sample_dir).collect()) == list(expected)


def test_packing_uses_near_minimal_sequence_count(spark, sample_dir, texts):
    expected = [
        (doc_id, chunk_index, 4096 * chunk_index, len(chunk), zlib.crc32(chunk))
        for doc_id, token_ids in zip(
            texts, encode_texts(queries.packing_vocabulary(), texts)
        )
        for chunk_index, chunk in enumerate(
            np.split(token_ids, range(4096, len(token_ids), 4096))
        )
    ]
    chunks = queries.packed_sequences(spark, sample_dir).collect()
    assert sorted(chunk[:5] for chunk in chunks) == expected
    min_sequences = sum(chunk.length for chunk in chunks) / 4096
    assert len({chunk.sequence_id for chunk in chunks}) <= 1.002 * min_sequences + 1
