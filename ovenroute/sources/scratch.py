"""Scratch storage in the cluster's shared checkpoint directory, which survives executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ovenroute.sources.files import HadoopFileSystem

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a session on a single machine may do without the setting; it gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="ovenroute-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path in the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/ovenroute-{uuid4().hex}"


class Workspace:
    """Context manager that stores intermediate tables in the checkpoint directory until exit.

    Writing to Parquet truncates lineage like ``checkpoint``, but also gives Spark accurate size
    statistics. A checkpoint keeps an estimate that compounds with every join in an iterative job.
    ``compression`` defaults to the session's codec.
    """

    def __init__(self, spark: SparkSession, compression: str | None = None):
        self._compression = compression
        self._shared = get_checkpoint_dir(spark)
        self._files = HadoopFileSystem(spark, self._shared)
        self._folders: list[str] = []

    def __enter__(self) -> "Workspace":
        return self

    def __exit__(self, *_) -> None:
        self.release()

    def store(self, rows: DataFrame, partition_by: str | None = None) -> DataFrame:
        """Materialize ``rows`` to a new directory, deleted on application exit at the latest."""
        path = self._files.new_path(self._shared)
        self._folders.append(path)
        rows.write.parquet(
            path, partitionBy=partition_by, compression=self._compression
        )
        self._files.remove_own(path, at_exit=True)
        return rows.sparkSession.read.schema(rows.schema).parquet(path)

    def store_measuring(
        self, rows: DataFrame, /, **aggregates: str
    ) -> tuple[DataFrame, dict]:
        """Materialize ``rows`` and compute SQL aggregate metrics in the same pass."""
        observation = Observation()
        metrics = [F.expr(f"{sql} AS {name}") for name, sql in aggregates.items()]
        return self.store(rows.observe(observation, *metrics)), observation.get

    def release(self, keep_latest: int = 0) -> None:
        """Delete all intermediate tables except the ``keep_latest`` most recent."""
        while len(self._folders) > keep_latest:
            self._files.remove_own(self._folders.pop(0))


def materialize(rows: DataFrame) -> DataFrame:
    """Store ``rows`` in the checkpoint directory until the application exits."""
    return Workspace(rows.sparkSession).store(rows)


def materialize_with_metrics(
    rows: DataFrame, /, **aggregates: str
) -> tuple[DataFrame, dict]:
    """Materialize ``rows`` and compute SQL aggregate metrics in the same pass."""
    return Workspace(rows.sparkSession).store_measuring(rows, **aggregates)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` on the executors within the block. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files as soon as each query in the block finishes.

    Otherwise they remain until garbage collection and accumulate across materialized steps.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_KEY)
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        if previous_value != "true":
            spark.conf.set(_SHUFFLE_CLEANUP_KEY, previous_value)
