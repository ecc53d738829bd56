"""Customers' tastes: segments of similar customers, and pizzas that they may like to try.

A customer is described by the pizzas that they have ordered and by no others, so the menu may have
any size, and the customers stay distributed.
"""

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ovenroute.functions.constants import time_literal
from ovenroute.operators.baskets import count_pairs
from ovenroute.operators.grouping import summarise
from ovenroute.operators.joins import broadcast_if_small, join_with_auto_broadcast
from ovenroute.sources.schemas import BIGINT, build_schema
from ovenroute.sources.scratch import materialize, materialize_with_metrics

# What a pizza says about another is halved when this many customers have tried it.
_PRIOR_CUSTOMERS = 20


def segment_customers(
    lines: DataFrame,
    names: DataFrame,
    segments: int = 5,
    min_pizzas: int = 5,
    seed: int = 0,
) -> DataFrame:
    """Cluster customers with at least ``min_pizzas`` by the share of each pizza, with k-means."""
    menu = names.selectExpr(
        "pizza_id", "row_number() OVER (ORDER BY pizza_id) - 1 AS place"
    )
    placed = join_with_auto_broadcast(
        lines.filter("customer_id IS NOT NULL"), menu, "pizza_id"
    )
    customers = summarise(
        summarise(placed, "customer_id", "place", ordered="count(*)"),
        "customer_id",
        pizzas="sum(ordered)",
        mix="sort_array(collect_list(struct(place, ordered)))",
    ).filter(f"pizzas >= {min_pizzas:d}")
    # SQL has no function for a sparse vector, but this is the form in which Parquet holds one.
    sparse = f"""named_struct('type', 0Y, 'size', {names.count()}, 'indices', mix.place,
                              'values', transform(mix.ordered, n -> n / pizzas)) AS features"""
    stored, counted = materialize_with_metrics(
        customers.selectExpr("customer_id", "pizzas", sparse), customers="count(*)"
    )
    if not counted["customers"]:
        return stored.selectExpr("customer_id", "pizzas", "0 AS segment")
    layout = build_schema(customer_id=BIGINT, pizzas=BIGINT, features=VectorUDT())
    profiles = lines.sparkSession.read.schema(layout).parquet(
        *sorted(stored.inputFiles())
    )
    # The block solver fails if there are fewer different profiles than segments.
    kmeans = KMeans(
        k=segments,
        predictionCol="segment",
        solver="row",
        maxIter=50,
        tol=1e-3,
        seed=seed,
    )
    return (
        kmeans.fit(profiles)
        .transform(profiles)
        .select("customer_id", "pizzas", "segment")
    )


def recommend_pizzas(
    lines: DataFrame, names: DataFrame, cutoff: date, top: int = 3
) -> DataFrame:
    """The ``top`` untried pizzas for each customer, learned from all orders before ``cutoff``.

    A pizza's score is the share of all customers who have tried it, plus the pull of each pizza
    that this customer has tried. A pizza counts once for a customer, so a marketplace account
    weighs as much as anyone else. Customers who have tried the same pizzas are scored once.
    """
    known = lines.filter(
        f"customer_id IS NOT NULL AND order_time < {time_literal(cutoff)}"
    )
    training = join_with_auto_broadcast(known, names.select("pizza_id"), "pizza_id")
    tried = summarise(training, "customer_id", ids="sort_array(collect_set(pizza_id))")
    customers, counted = materialize_with_metrics(
        tried.withColumn("basket", F.expr("md5(CAST(ids AS STRING))")),
        all="greatest(count(*), 1)",
    )
    baskets = materialize(summarise(customers, "basket", "ids", weight="count(*)"))
    members = baskets.selectExpr("basket", "weight", "explode(ids) AS pizza_id")
    reach = summarise(members, "pizza_id", reach="sum(weight)")
    menu = materialize(
        names.join(reach, "pizza_id", "left").selectExpr(
            *("pizza_id", "reach", f"coalesce(reach, 0) / {counted['all']} AS share"),
            "row_number() OVER (ORDER BY reach DESC, pizza_id) AS rank",
        )
    )

    pulls = members.join(
        broadcast_if_small(materialize(_compute_item_affinities(baskets, menu))),
        "pizza_id",
    )
    pulled = materialize(summarise(pulls, "basket", "rank", pull="sum(pull)"))
    # However many of the most popular pizzas are tried or pulled down, this leaves enough others.
    lowered = pulled.filter("pull < 0").select("basket")
    passed = summarise(
        members.select("basket").union(lowered), "basket", pizzas="count(*)"
    )
    popular = passed.selectExpr(
        "basket", f"explode(sequence(1, int(pizzas) + {top:d}))", "0L"
    )
    ruled_out = join_with_auto_broadcast(members, menu, "pizza_id").selectExpr(
        "basket", "rank", "bigint(NULL)"
    )
    candidates = summarise(
        pulled.union(popular).union(ruled_out),
        *("basket", "rank"),
        pull="sum(pull)",
        is_new="count(pull) = count(*)",
    )
    place = F.expr(
        "row_number() OVER (PARTITION BY basket ORDER BY share + pull / 1e6 DESC, rank)"
    )
    best = join_with_auto_broadcast(
        candidates.filter("is_new"), menu, "rank"
    ).withColumn("place", place)
    listed = "collect_list(struct(place, pizza_id))"
    lists = materialize(
        summarise(best.filter(f"place <= {top:d}"), "basket", best=listed)
    )
    return join_with_auto_broadcast(customers, lists, "basket").selectExpr(
        "customer_id", "inline(best)"
    )


def _compute_item_affinities(baskets: DataFrame, menu: DataFrame) -> DataFrame:
    """For each ``pizza_id``, a row for every other that its customers have tried: its ``rank`` on
    the menu, and as the ``pull`` how much likelier than usual they are to, in millionths.
    """
    pairs = count_pairs(baskets).selectExpr(
        "weight", "stack(2, a, b, b, a) AS (pizza_id, other)"
    )
    others = menu.selectExpr("pizza_id AS other", "share", "rank")
    pull = (
        f"bigint(1e6 * (weight - reach * share) / (reach + {_PRIOR_CUSTOMERS})) AS pull"
    )
    both = join_with_auto_broadcast(
        join_with_auto_broadcast(pairs, others, "other"),
        menu.drop("share", "rank"),
        "pizza_id",
    )
    return both.selectExpr("pizza_id", "rank", pull)
