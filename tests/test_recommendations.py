"""Recommended products against a plain search and against plain popularity."""

from __future__ import annotations

from collections import Counter, defaultdict

from pyspark.sql import functions as F

from cartflow.operators.baskets import recommended_products
from cartflow.plans import inputs


def known_lines(spark, folder):
    """(part, order, user, product) of all orders with a customer and a part."""
    heads = {(r.order_id, r.user_id, r.eval_set.strip().lower()) for r in inputs.orders(spark, folder).collect()
             if r.user_id is not None and r.eval_set is not None}
    products = defaultdict(set)
    for r in inputs.lines(spark, folder).where("product_id IS NOT NULL").collect():
        products[r.order_id].add(r.product_id)
    return {(part, order, user, p) for order, user, part in heads for p in products[order]}


def plain_search(own, ranking, k=10):
    return {(user, i + 1, p) for user, held in own.items()
            for i, p in enumerate([p for p in ranking if p not in held][:k])}


def test_recommendations(spark, sf01):
    every = known_lines(spark, sf01)
    known = {row[1:] for row in every if row[0] != "test"}
    own = defaultdict(set)
    for _, user, product in known:
        own[user].add(product)
    orders = Counter(p for _, _, p in known)
    distinct_orders = Counter(p for _, p in {(o, p) for o, _, p in known})
    buyers = Counter(p for held in own.values() for p in held)
    found = {tuple(r) for r in recommended_products(inputs.orders(spark, sf01), inputs.lines(spark, sf01)).collect()}
    assert found == plain_search(own, sorted(buyers, key=lambda p: (-buyers[p], -orders[p], p)))

    held_out = {(user, product) for part, _, user, product in every if part == "test"}
    hits = sum((user, p) in held_out for user, _, p in found)
    popular = plain_search(own, sorted(distinct_orders, key=lambda p: (-distinct_orders[p], p)))
    assert hits >= 0.9 * sum((user, p) in held_out for user, _, p in popular)


def test_odd_customers(spark):
    orders = spark.createDataFrame(
        [(1, 1, "prior"), (2, 2, "Train "), (3, 3, "test"), (4, None, "prior"), (1, 1, "prior"), (5, 4, None)],
        "order_id long, user_id long, eval_set string")
    lines = spark.createDataFrame(
        [(1, p) for p in (1, 2, 3, 4)] + [(2, 3), (2, None), (2, 3), (3, 9), (4, 8), (5, 7)], "order_id long, product_id long")
    found = recommended_products(orders, lines).orderBy("user_id", "rank").collect()
    # Customer 1 holds everything that is sold; 3 and 4 have no known order.
    assert [tuple(r) for r in found] == [(2, 1, 1), (2, 2, 2), (2, 3, 4)]
    assert recommended_products(orders.where(F.lit(False)), lines).count() == 0
