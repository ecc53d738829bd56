"""Read and write a corpus as a single stream of token ids in Simple-8b files with a manifest.

Each task attempt writes uniquely named files, and Spark commits the manifest that lists them, so
orphaned files from a lost executor are never read. The folder must be on a file system that Arrow
can also access: a shared mount, HDFS, S3, GCS or Azure.
"""

from collections.abc import Iterator
from functools import partial
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from ovenroute.llm.frames import select_salted_texts
from ovenroute.llm.ragged import to_binary
from ovenroute.llm.tasks import map_partitions, slice_batches
from ovenroute.llm.token_format import TokenFileReader, TokenFileWriter
from ovenroute.llm.tokenizing import SLICE_BYTES, Vocabulary
from ovenroute.sources.files import HadoopFileSystem

_MANIFEST_SCHEMA = "file STRING, n_tokens BIGINT"


def write_token_files(
    documents_df: DataFrame,
    folder: str,
    vocabulary: Vocabulary,
    tokens_per_file: int = 1 << 26,
) -> None:
    """Tokenize each text and write the token ids to a new ``folder`` in ascending ``doc_id`` order.

    Documents are never split across files; a file rolls over soon after ``tokens_per_file`` tokens.
    Null or empty texts produce only the end-of-document token. Rows with a null id come first. Rows
    with duplicate ids are all written, ordered by text, or by a hash salt if there are thousands of
    them, which spreads them across tasks. Empty input produces an empty manifest.
    """
    folder = HadoopFileSystem(documents_df.sparkSession, folder).qualified(folder)
    partitioned_df = select_salted_texts(documents_df).repartitionByRange(
        "doc_id", "salt"
    )
    sorted_df = partitioned_df.sortWithinPartitions("doc_id", "salt", "text")
    write_partition = partial(_write_range, folder, vocabulary, tokens_per_file)
    map_partitions(sorted_df, write_partition, _MANIFEST_SCHEMA).write.parquet(
        f"{folder}/manifest"
    )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per document: ``doc_id``, global ``start`` offset, ``n_tokens`` and ``ids``.

    ``ids`` is a binary column of little-endian unsigned 32-bit integers.
    """
    folder = HadoopFileSystem(spark, folder).qualified(folder)
    manifest_df = spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{folder}/manifest")
    files_df = manifest_df.selectExpr(
        "file", "sum(n_tokens) OVER (ORDER BY file) - n_tokens AS start"
    )
    return map_partitions(
        files_df.repartition(max(manifest_df.count(), 1)),
        partial(_read_files, folder),
        "doc_id BIGINT, start BIGINT, n_tokens BIGINT, ids BINARY",
    )


def _write_range(
    folder: str,
    vocabulary: Vocabulary,
    tokens_per_file: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[dict]:
    fs, path = _resolve_filesystem(folder)
    fs.create_dir(path)
    chunks = slice_batches(batches, min(SLICE_BYTES, tokens_per_file))
    for file_index, chunk in enumerate(chunks):
        # File names sort in token stream order.
        file_name = (
            f"{TaskContext.get().partitionId():08d}-{file_index:06d}-{uuid4().hex}.s8b"
        )
        with fs.open_output_stream(f"{path}/{file_name}") as stream:
            writer = TokenFileWriter(stream)
            while chunk is not None:
                writer.append(chunk["doc_id"], *vocabulary.encode(chunk["text"]))
                chunk = (
                    next(chunks, None) if writer.n_tokens < tokens_per_file else None
                )
            writer.finish()
        yield {"file": [file_name], "n_tokens": [writer.n_tokens]}


def _read_files(folder: str, batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    fs, path = _resolve_filesystem(folder)
    for entry in (entry for batch in batches for entry in batch.to_pylist()):
        with fs.open_input_file(f"{path}/{entry['file']}") as file:
            reader = TokenFileReader(file)
            for doc_slice, token_ids in reader.stretches():
                yield {
                    "doc_id": reader.doc_ids[doc_slice],
                    "start": entry["start"] + reader.starts[doc_slice],
                    "n_tokens": reader.counts[doc_slice],
                    "ids": to_binary(token_ids, reader.counts[doc_slice]),
                }


def _resolve_filesystem(folder: str) -> tuple[FileSystem, str]:
    """Resolve a fully qualified Hadoop path to an Arrow file system and path."""
    if folder.startswith("file:"):
        return LocalFileSystem(), folder.removeprefix("file:")
    return FileSystem.from_uri(folder.replace("s3a://", "s3://", 1))
