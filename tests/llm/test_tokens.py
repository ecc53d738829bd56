"""Reference and round-trip tests for tokenization, Simple-8b token files and sequence packing."""

import zlib
from collections import Counter, defaultdict
from functools import cache
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models

from ovenroute.llm import packing, queries, simple8b, token_files, tokenizing
from ovenroute.llm.token_format import TokenFileReader
from ovenroute.llm.tokenizing import Vocabulary
from tests.llm.corpora import make_documents_df, make_edge_case_rows, generate_text

TOKENIZER_FILES = ["byte_bpe_50k.json", "word_bpe_49k.json"]
TEXT_FRAGMENTS = [*" \n\t\r.,!'#1aBé \u0085 　́￿😀\x1c", "  ", "'s", "<|endoftext|>"]
ROWS = [
    (37 * n % 101, generate_text(Random(n), n * n // 8)) for n in range(100)
] + make_edge_case_rows()
hypothesis_settings = settings(
    deadline=None, database=None, max_examples=300, derandomize=True
)


@cache
def loaded(name: str) -> tuple[Vocabulary, Tokenizer]:
    vocabulary = Vocabulary.load(name, end_id=2)
    return vocabulary, Tokenizer.from_str(vocabulary.definition)


def reference_token_ids(name: str, text: str | None) -> list[int]:
    return [*loaded(name)[1].encode(text or "", add_special_tokens=False).ids, 2]


def unpack_token_ids(packed_ids: bytes) -> list[int]:
    return np.frombuffer(packed_ids, "<u4").tolist()


@pytest.mark.parametrize("name", TOKENIZER_FILES)
@hypothesis_settings
@given(
    st.lists(
        st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join), min_size=1
    )
)
def test_per_word_encoding_matches_reference_tokenizer(name, texts):
    ids, counts = loaded(name)[0].encode(pa.array(texts, pa.string()))
    expected = [reference_token_ids(name, text) for text in texts]
    assert (ids.tolist(), counts.tolist()) == (
        sum(expected, []),
        list(map(len, expected)),
    )


def test_word_cache_eviction_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(tokenizing, "_REMEMBERED_WORDS", 50)
    for _, text in ROWS[:40]:
        assert loaded(TOKENIZER_FILES[1])[0].encode(pa.array([text]))[
            0
        ].tolist() == reference_token_ids(TOKENIZER_FILES[1], text)


def test_encodes_full_text_when_tokenizer_merges_across_spaces():
    tokenizer = Tokenizer(models.BPE({"e": 0, " ": 1, "e ": 2, "o": 3}, [("e", " ")]))
    assert Vocabulary(tokenizer.to_str(), 9).encode(pa.array(["e o"]))[0].tolist() == [
        2,
        3,
        9,
    ]


def test_special_tokens_can_be_encoded_as_plain_text():
    vocabulary = Vocabulary.load(TOKENIZER_FILES[0], 2, specials_as_text=True)
    assert 50256 not in vocabulary.encode(pa.array(["a <|endoftext|>"]))[0]


@hypothesis_settings
@given(st.lists(st.tuples(st.integers(0, 64), st.integers(1, 700)), max_size=8))
def test_simple8b_round_trips_in_full_and_per_block(runs):
    values = np.array(
        [(1 << bits) - 1 for bits, count in runs for _ in range(count)], np.uint64
    )
    words, words_per_block = simple8b.encode(values)
    assert np.array_equal(simple8b.decode(words), values)
    for block_index, block in enumerate(
        np.split(words, np.cumsum(words_per_block))[:-1]
    ):
        assert np.array_equal(
            simple8b.decode(block), values[block_index * 1024 :][:1024]
        )


@pytest.mark.parametrize("selector", range(15))
def test_each_selector_fills_one_word(selector):
    values = np.full(
        simple8b.COUNTS[selector], (1 << int(simple8b.WIDTHS[selector])) - 1
    )
    assert [word >> 60 for word in simple8b.encode(values)[0].tolist()] == [selector]


def test_token_files_contain_all_documents_sorted_by_id(spark, tmp_path):
    output_dir = str(tmp_path / "token files")
    token_files.write_token_files(
        make_documents_df(spark, ROWS),
        output_dir,
        loaded(TOKENIZER_FILES[0])[0],
        20_000,
    )
    first_file, *other_files = sorted(Path(output_dir).glob("*.s8b"))
    # Simulate a partial file left by a failed task.
    Path(output_dir, "00000000-000000-lost.s8b").write_bytes(
        first_file.read_bytes()[:100]
    )

    actual = token_files.read_token_files(spark, output_dir).orderBy("start").collect()
    expected = sorted(ROWS, key=lambda row: (row[0] is not None, row[0]))
    assert [(row.doc_id, unpack_token_ids(row.ids)) for row in actual] == [
        (doc_id, reference_token_ids(TOKENIZER_FILES[0], text))
        for doc_id, text in expected
    ]
    assert [row.start for row in actual] == [
        0,
        *np.cumsum([row.n_tokens for row in actual[:-1]]),
    ]
    assert len(other_files) > 2

    reader = TokenFileReader(pa.OSFile(str(first_file)))
    assert (
        reader.ids(1000, 3100).tolist()
        == unpack_token_ids(b"".join(row.ids for row in actual))[1000:3100]
    )
    with pytest.raises(ValueError, match="not a complete"):
        TokenFileReader(pa.BufferReader(first_file.read_bytes()[:-8]))


def test_assign_bins_pairs_large_items_and_uses_best_fit_for_small_items():
    bins, offsets = packing.assign_bins([7, 6, 5, 4, 4, 3, 1], capacity=10)
    assert (bins, offsets) == ([0, 1, 2, 1, 2, 0, 2], [0, 0, 0, 6, 5, 7, 9])


@hypothesis_settings
@given(st.lists(st.integers(34, 100), max_size=8))
def test_large_item_matching_is_optimal(lengths):
    def count_min_bins(sizes: list[int]) -> int:
        if not sizes:
            return 0
        first, *rest = sizes
        rest_after_pairing = [
            rest[:n] + rest[n + 1 :]
            for n, size in enumerate(rest)
            if first + size <= 100
        ]
        return 1 + min(map(count_min_bins, [rest, *rest_after_pairing]))

    assert len(set(packing.assign_bins(lengths, 100)[0])) == count_min_bins(lengths)


@pytest.mark.parametrize("pool_bytes", [200_000, 1 << 24])
def test_packed_sequences_are_contiguous_nearly_full_and_lossless(spark, pool_bytes):
    packed_df = packing.pack_documents(
        make_documents_df(spark, ROWS), loaded(TOKENIZER_FILES[1])[0], 1024, pool_bytes
    )
    chunks = packed_df.orderBy("sequence_id", "offset").collect()
    expected = [
        (str(doc_id), start // 1024, start, ids[start : start + 1024])
        for doc_id, ids in (
            (doc_id, reference_token_ids(TOKENIZER_FILES[1], text))
            for doc_id, text in ROWS
        )
        for start in range(0, len(ids), 1024)
    ]
    actual = [
        (str(row.doc_id), row.piece, row.start, unpack_token_ids(row.ids))
        for row in chunks
    ]
    assert sorted(actual) == sorted(expected)
    sequences = defaultdict(bytes)
    for chunk in chunks:
        assert 4 * chunk.offset == len(sequences[chunk.sequence_id])
        assert 4 * chunk.length == len(chunk.ids)
        sequences[chunk.sequence_id] += chunk.ids
    assert max(map(len, sequences.values())) <= 4 * 1024
    assert len(sequences) <= 1.03 * sum(chunk.length for chunk in chunks) / 1024
    assembled_df = packing.assemble_sequences(packed_df).select("sequence_id", "ids")
    assert dict(assembled_df.collect()) == sequences


def test_token_stream_reports_checksums_of_written_tokens(spark, tmp_path):
    make_documents_df(spark, [(5, "b"), (1, None)]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert sorted(queries.token_stream(spark, str(tmp_path)).collect()) == [
        (1, 0, 1, zlib.crc32(b"\2\0\0\0")),
        (
            5,
            1,
            2,
            zlib.crc32(
                np.array(reference_token_ids(TOKENIZER_FILES[0], "b"), "<u4").tobytes()
            ),
        ),
    ]


@pytest.fixture(params=[70, None])
def crowded(request, spark):
    """Return a skewed DataFrame (a third of its rows are identical), its hot key and all its rows."""
    rows = [
        (n, f"text {n}") if n % 3 else (request.param, "the same")
        for n in range(100, 30_100)
    ]
    return make_documents_df(spark, rows), request.param, rows


def test_skewed_duplicates_are_balanced_across_packing_pools(crowded):
    skewed_df, _, rows = crowded
    chunks = packing.pack_documents(
        skewed_df, loaded(TOKENIZER_FILES[1])[0], 64, 400_000
    ).collect()
    assert Counter(chunk.doc_id for chunk in chunks) == Counter(
        doc_id for doc_id, _ in rows
    )
    pool_sizes = Counter(chunk.sequence_id >> 32 for chunk in chunks)
    assert len(pool_sizes) > 5 and max(pool_sizes.values()) < 1.2 * len(rows) / len(
        pool_sizes
    )


def test_skewed_duplicates_are_split_across_write_tasks(spark, crowded, tmp_path):
    skewed_df, hot_key, rows = crowded
    skewed_df.write.parquet(str(tmp_path / "table"))
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    output_dir = str(tmp_path / "tokens")
    source_df = session.read.parquet(str(tmp_path / "table"))
    token_files.write_token_files(source_df, output_dir, loaded(TOKENIZER_FILES[0])[0])

    files = sorted(Path(output_dir).glob("*.s8b"))
    ids_per_file = [
        TokenFileReader(pa.OSFile(str(file))).doc_ids.to_pylist() for file in files
    ]
    assert sum(ids_per_file, []) == sorted(
        (row[0] for row in rows), key=lambda doc_id: doc_id or 0
    )
    assert max(doc_ids.count(hot_key) for doc_ids in ids_per_file) < len(rows) / 5
