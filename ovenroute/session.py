"""SparkSession creation and configuration."""

from pyspark.sql import SparkSession

_DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    # Capturing the Python call site of every column expression makes plan building much slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Jobs reuse more small plans than fit in Spark's default 100-entry codegen cache.
    "spark.sql.codegen.cache.maxEntries": "1000",
}


def build_session(master: str | None = None, conf: dict | None = None) -> SparkSession:
    """Get or create a SparkSession. If ``master`` is omitted, defer to ``spark-submit``.

    The library does not depend on these settings and works with any SparkSession.
    """
    builder = SparkSession.builder.appName("ovenroute").config(
        map=_DEFAULT_SPARK_CONF | (conf or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def with_shuffle_partitions(
    spark: SparkSession, shuffle_partitions: int
) -> SparkSession:
    """Return a new session with the config of ``spark`` and the given shuffle partition count."""
    session = spark.newSession()
    for key, value in spark.conf.getAll.items() - session.conf.getAll.items():
        if session.conf.isModifiable(key) or not key.startswith("spark."):
            session.conf.set(key, value)
    session.conf.set("spark.sql.shuffle.partitions", shuffle_partitions)
    return session
