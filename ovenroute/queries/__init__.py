"""Query entry points: each ``query(spark, data_dir)`` returns a DataFrame.

``data_dir`` contains the source tables as ``<table>.parquet``. Queries with exact results have a
DuckDB reference implementation in ``sql/<query>.sql``, which the tests compare them against.
"""

import inspect
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame

from ovenroute.queries import (
    deliveries,
    ingredients,
    models,
    money,
    orders,
    quality,
    streams,
    tables,
)

TOPICS = (tables, quality, orders, deliveries, ingredients, money, streams, models)


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all query functions keyed by name, in topic order."""
    return {
        name: function
        for module in TOPICS
        for name, function in vars(module).items()
        if inspect.isfunction(function) and function.__module__ == module.__name__
        if not name.startswith("_")
    }


def expected_sql(query_name: str) -> str | None:
    """Return the query's DuckDB reference statement over the source tables, or None if absent."""
    sql_dir = resources.files(__name__) / "sql"
    if not (sql_dir / f"{query_name}.sql").is_file():
        return None
    shared_ctes = (
        (sql_dir / "shared_definitions.sql").read_text(encoding="utf-8").rstrip()
    )
    query_sql = (sql_dir / f"{query_name}.sql").read_text(encoding="utf-8")
    if query_sql.startswith("WITH "):
        return f"{shared_ctes},\n{query_sql.removeprefix('WITH ')}"
    return f"{shared_ctes}\n{query_sql}"
