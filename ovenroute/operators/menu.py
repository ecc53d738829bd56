"""Recipe and topping lookups for order lines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ovenroute.functions.constants import list_constant
from ovenroute.functions.text import id_list
from ovenroute.operators.grouping import summarise
from ovenroute.operators.joins import join_lookup

# Spark map lookups are linear scans, so a join is preferable above this many entries.
INLINE_TOPPINGS = 1_000
MAX_INLINE_CHARS = 500_000


def get_recipe_topping_ids(recipes: DataFrame) -> DataFrame:
    """Return each ``pizza_id`` with its recipe's distinct topping ids as ``recipe_ids``."""
    return recipes.select(
        "pizza_id", F.array_distinct(id_list("toppings")).alias("recipe_ids")
    )


class ToppingMap:
    """Adds a map of topping ids to names to each row, so that id arrays need not be exploded.

    A small topping table is inlined in the plan as a literal, which avoids a shuffle. A larger one
    is joined to the distinct id arrays, and the map for each array is joined back to the rows.
    """

    def __init__(self, toppings: DataFrame):
        self._toppings = toppings.select("topping_name", "topping_id")
        self._entries = None
        entries = [row.asDict() for row in self._toppings.take(INLINE_TOPPINGS + 1)]
        if len(entries) <= INLINE_TOPPINGS and len(repr(entries)) <= MAX_INLINE_CHARS:
            self._entries = list_constant(
                entries, f"array<{self._toppings.schema.simpleString()}>"
            )

    def attach(self, rows: DataFrame, ids: str) -> DataFrame:
        """Add a ``topping_map`` column, sorted by name and then by id.

        The map contains at least the known toppings in ``ids``, a SQL array expression.
        """
        if self._entries is None:
            rows = self._join_entries(rows, ids)
        else:
            rows = rows.withColumn("entries", F.sort_array(self._entries))
        map_expr = F.expr("map_from_arrays(entries.topping_id, entries.topping_name)")
        return rows.withColumn("topping_map", map_expr).drop("entries")

    def _join_entries(self, rows: DataFrame, ids: str) -> DataFrame:
        keyed_rows = rows.withColumn("id_list", F.expr(f"CAST({ids} AS STRING)"))
        exploded_ids = keyed_rows.selectExpr(
            "id_list", f"explode({ids}) AS topping_id"
        ).distinct()
        entries_by_list = summarise(
            join_lookup(exploded_ids, self._toppings, "topping_id"),
            "id_list",
            entries="sort_array(collect_list(struct(topping_name, topping_id)))",
        )
        joined = join_lookup(keyed_rows, entries_by_list, "id_list", "left").drop(
            "id_list"
        )
        return joined.withColumn("entries", F.expr("coalesce(entries, array())"))


def known_topping_ids_sql(ids: str) -> str:
    """Return SQL for the distinct ``ids`` present in the row's ``topping_map``, in map order."""
    return f"array_intersect(map_keys(topping_map), {ids})"
