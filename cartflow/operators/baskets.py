"""What customers buy together, and what they buy again."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from cartflow.session import dealt

#: Pairs of a larger order are formed in several groups, each with about this many products on one side.
BASKET_SLICE = 256

#: Histories are compared up to this many purchases of a product.
MOST_TIMES = 6
#: Products in a smaller share of orders than one in two to this power are alike.
RAREST = 14
#: Weight of the overall rate, in observations, when a kind of history is rare.
PRIOR_WEIGHT = 20.0


def bought_together(silver: DataFrame, k: int = 10) -> DataFrame:
    """For every product the ``k`` products that share most orders with it.

    Ties go to the lower id. Every order and product counts. Pairs are formed
    once, from the lower to the higher id, and counted where they are formed;
    a large order is cut into slices so that no task holds all of its pairs.
    A product that is always bought alone has no row.
    """
    items = silver.select("order_id", "product_id").distinct()
    sizes = items.groupBy("order_id").agg(F.ceil(F.count("*") / BASKET_SLICE).cast("int").alias("slices"))
    sliced = items.join(sizes, "order_id")
    one = sliced.select(F.struct("order_id", F.pmod(F.hash("product_id"), "slices").alias("number")).alias("slice"),
                        F.col("product_id").alias("low"))
    other = (sliced.select("order_id", F.col("product_id").alias("high"),
                           F.explode(F.sequence(F.lit(0), F.col("slices") - 1)).alias("number"))
             .select(F.struct("order_id", "number").alias("slice"), "high"))
    # One key for both, or the slices of an order would stay in one task.
    pairs = (dealt(one, "slice").join(other, "slice").where("low < high")
             .groupBy("low", "high").agg(F.count("*").alias("orders_together")))
    best = Window.partitionBy("product_id").orderBy(F.desc("orders_together"), "companion_id")

    def first(product: str, companion: str) -> DataFrame:
        """The best companions on one side of the pairs; a task sorts each pair once."""
        side = pairs.select(F.col(product).alias("product_id"), F.col(companion).alias("companion_id"), "orders_together")
        return side.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).drop("rank")

    top = (first("low", "high").unionByName(first("high", "low"))
           .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k))
    orders = items.groupBy("product_id").agg(F.count("*").alias("orders"))
    every = sizes.agg(F.count("*").alias("every"))
    confidence = F.col("orders_together") / F.col("orders")
    return (top.join(orders, "product_id")
            .join(orders.select(F.col("product_id").alias("companion_id"), F.col("orders").alias("companion_orders")),
                  "companion_id")
            .crossJoin(every)
            .select("product_id", F.col("rank").cast("int").alias("rank"), "companion_id", "orders_together",
                    confidence.alias("confidence"),
                    (confidence / (F.col("companion_orders") / F.col("every"))).alias("lift")))


def _headers(orders: DataFrame) -> DataFrame:
    """Orders of a known customer with the part of the export that they belong to, each once."""
    return (orders.select("order_id", "user_id", F.lower(F.trim("eval_set", F.lit(" \t\n\r\f\v"))).alias("part"))
            .where("order_id IS NOT NULL AND user_id IS NOT NULL AND part IS NOT NULL")
            .distinct())


def recommended_products(orders: DataFrame, lines: DataFrame, k: int = 10) -> DataFrame:
    """For every customer ``k`` products that they never bought, those that most customers bought first.

    A recommended product is a first purchase, so products are ordered by how
    many customers ever bought them (then by orders, then by id): loyal
    customers who order a product again and again do not lift it. Only prior
    and train orders count. Customers with few products left get fewer.

    Nobody is joined with the catalogue: the customer's own products, sorted by
    their place in that order, leave gaps, and the first ``k`` places in the
    gaps are the answer. A task holds one customer's different products at most.
    """
    known = _headers(orders).where("part IN ('prior', 'train')").select("order_id", "user_id").distinct()
    bought = lines.select("order_id", "product_id").where("product_id IS NOT NULL").distinct()
    own = known.join(bought, "order_id").groupBy("user_id", "product_id").agg(F.count("*").alias("orders"))
    products = own.groupBy("product_id").agg(F.count("*").alias("buyers"), F.sum("orders").alias("orders"))
    # One row a product: small enough for one task at any number of orders.
    places = products.select("product_id", F.row_number().over(
        Window.orderBy(F.desc("buyers"), F.desc("orders"), "product_id")).alias("place"))
    held = own.join(places, "product_id").select("user_id", "place")
    end = held.select("user_id").distinct().crossJoin(places.agg((F.max("place") + 1).alias("place")))
    sorted_own = Window.partitionBy("user_id").orderBy("place")
    # ``free``: places before the gap that the customer does not hold either.
    gaps = (held.unionByName(end)
            .select("user_id", "place", F.coalesce(F.lag("place").over(sorted_own), F.lit(0)).alias("previous"),
                    F.row_number().over(sorted_own).alias("number"))
            .withColumn("free", F.col("previous") - F.col("number") + 1)
            .where((F.col("place") > F.col("previous") + 1) & (F.col("free") < k)))
    steps = F.sequence(F.lit(1), F.least(F.col("place") - F.col("previous") - 1, F.lit(k) - F.col("free")))
    return (gaps.select("user_id", "previous", "free", F.explode(steps).alias("step"))
            .select("user_id", (F.col("free") + F.col("step")).cast("int").alias("rank"),
                    (F.col("previous") + F.col("step")).alias("place"))
            .join(places, "place").select("user_id", "rank", "product_id"))


def reorder_probabilities(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Chance that each test order holds each product that its customer bought before.

    Products are alike if the customer bought them equally often and all
    customers about equally often. The chance is the share of train orders
    that held a product of this kind again, drawn towards the overall share
    where few did. Without train orders it is the share of the customer's
    prior orders with the product.
    Lines of test orders are never read.
    """
    heads = _headers(orders)
    bought = lines.select("order_id", "product_id").where("product_id IS NOT NULL").distinct()
    prior = heads.where("part = 'prior'")
    times = prior.join(bought, "order_id").groupBy("user_id", "product_id").agg(F.count("*").alias("times"))
    customers = prior.groupBy("user_id").agg(F.count("*").alias("orders"))
    popular = times.groupBy("product_id").agg(F.sum("times").alias("sold"))
    rarity = F.least(F.floor(-F.log2(F.col("sold") / F.col("every"))), F.lit(RAREST))
    history = (times.join(customers, "user_id").join(popular, "product_id")
               .crossJoin(customers.agg(F.sum("orders").alias("every")))
               .select("user_id", "product_id", (F.col("times") / F.col("orders")).alias("share"),
                       F.least("times", F.lit(MOST_TIMES)).alias("often"), rarity.alias("rarity")))
    kind = ["often", "rarity"]

    again = bought.withColumn("again", F.lit(1))
    seen = (heads.where("part = 'train'").select("order_id", "user_id").join(history, "user_id")
            .join(again, ["order_id", "product_id"], "left")
            .groupBy(*kind).agg(F.count("*").alias("n"), F.count("again").alias("held")))
    overall = seen.agg((F.sum("held") / F.sum("n")).alias("overall"))
    chance = ((F.coalesce("held", F.lit(0)) + F.col("overall") * PRIOR_WEIGHT)
              / (F.coalesce("n", F.lit(0)) + PRIOR_WEIGHT))
    return (heads.where("part = 'test'").select("order_id", "user_id").join(history, "user_id")
            .join(seen, kind, "left").crossJoin(overall)
            .select("order_id", "user_id", "product_id", F.coalesce(chance, "share").alias("reorder_probability")))
