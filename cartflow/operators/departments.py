"""Sales by department and aisle of the product catalogue, with subtotals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from cartflow.config import FLAT_PRICE
from cartflow.session import dealt

ALL, MISSING = "all", "missing"


def department_sales(silver: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Orders, customers, lines, reorders and revenue by aisle, by department and in total.

    ``catalogue`` has one row a product: product_id, department, aisle, price.
    Products or names that it lacks are ``missing``, and a price that it lacks
    is the flat one. Distinct counts are exact on every level, so those of
    aisles need not add up. Without lines there are no rows.
    """
    lines = silver.join(catalogue, "product_id", "left")
    price = F.when(F.col("price").isNull() | F.isnan("price"), F.lit(FLAT_PRICE)).otherwise(F.col("price"))
    name = lambda c: F.coalesce(F.col(c), F.lit(MISSING)).alias(c)
    named = lines.select(name("department"), name("aisle"), "order_id", "user_id", "reordered", price.alias("price"))
    # One row an order and aisle: the levels below multiply these and not the lines.
    order = ["department", "aisle", "order_id", "user_id"]
    orders = dealt(named, *order).groupBy(*order).agg(
        F.count("*").alias("lines"), F.sum(F.col("reordered").cast("long")).alias("reorders"), F.sum("price").alias("revenue"))
    levels = orders.groupingSets([["department", "aisle"], ["department"], []], "department", "aisle").agg(
        F.grouping_id().alias("merged"), F.count_distinct("order_id").alias("total_orders"),
        F.count_distinct("user_id").alias("unique_users"), F.sum("lines").alias("total_product_events"),
        F.sum("reorders").alias("total_reorders"), F.sum("revenue").alias("revenue")).where("total_orders > 0")

    def label(c: str, merged_from: int) -> Column:
        return F.when(F.col("merged") >= merged_from, F.lit(ALL)).otherwise(F.col(c)).alias(c)

    # The result has a row an aisle, few enough for one task to divide them by the total.
    total = F.max(F.when(F.col("merged") == 3, F.col("revenue"))).over(Window.partitionBy())
    return levels.select(
        F.when(F.col("merged") == 3, "total").when(F.col("merged") == 1, "department").otherwise("aisle").alias("level"),
        label("department", 3), label("aisle", 1), "total_orders", "unique_users", "total_product_events",
        "total_reorders", "revenue", F.try_divide("revenue", total).alias("revenue_share"))
