"""Gold aggregates of silver order lines.

Distinct counts are exact. With two distinct counts in one aggregate Spark
rewrites the plan with ``Expand`` and first groups by the key plus the counted
value, which spreads a hot product over many tasks instead of one.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, functions as F

from cartflow.functions.ratios import rounded_ratio


def _lines() -> F.Column:
    return F.count(F.lit(1))


def _reorders() -> F.Column:
    return F.coalesce(F.sum(F.col("reordered").cast("long")), F.lit(0)).cast("long")


def product_metrics(silver: DataFrame) -> DataFrame:
    """Per product: distinct orders and users, reorders, lines, reorder rate."""
    agg = silver.groupBy("product_id").agg(
        F.count_distinct("order_id").alias("total_orders"),
        F.count_distinct("user_id").alias("unique_users"),
        _reorders().alias("total_reorders"),
        _lines().alias("total_product_events"),
    )
    return with_product_rates(agg)


def with_product_rates(counts: DataFrame) -> DataFrame:
    """The product table from its counts."""
    return counts.withColumn(
        "reorder_rate", rounded_ratio(F.col("total_reorders"), F.col("total_product_events"), 4)
    )


def customer_metrics(silver: DataFrame) -> DataFrame:
    """Per customer: distinct orders, lines, reorders, cart size, reorder rate."""
    agg = silver.groupBy("user_id").agg(
        F.count_distinct("order_id").alias("total_orders"),
        _lines().alias("total_products"),
        _reorders().alias("total_reorders"),
    )
    return with_customer_rates(agg)


def with_customer_rates(counts: DataFrame) -> DataFrame:
    """The customer table from its counts."""
    return counts.select(
        "user_id", "total_orders", "total_products", "total_reorders",
        rounded_ratio(F.col("total_products"), F.col("total_orders"), 2).alias("avg_cart_size"),
        rounded_ratio(F.col("total_reorders"), F.col("total_products"), 4).alias("reorder_rate"),
    )


def hourly_metrics(silver: DataFrame) -> DataFrame:
    """Per hour of day over the whole period (at most 24 rows).

    Unsorted, so KPIs built on it carry no sort; the stored table and the
    charts order it by hour themselves.
    """
    agg = silver.groupBy("order_hour_of_day").agg(
        F.count_distinct("order_id").alias("total_orders"),
        _lines().alias("total_products"),
        _reorders().alias("total_reorders"),
        F.count_distinct("user_id").alias("unique_users"),
    )
    return with_hourly_rates(agg)


def with_hourly_rates(counts: DataFrame) -> DataFrame:
    """The hourly table from its counts."""
    return counts.withColumn(
        "reorder_rate", rounded_ratio(F.col("total_reorders"), F.col("total_products"), 4)
    )


def approx_product_reach(silver: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Per product: estimated distinct customers (HyperLogLog++) and exact lines.

    The sketch merges map-side, so a hot product costs one small register
    array per task instead of a shuffle of its (product, user) pairs. At
    ``rsd`` 0.02 a sketch has 4,096 registers (about 3 KB per product and
    task), and two standard errors stay under 4%.
    """
    return silver.groupBy("product_id").agg(
        F.approx_count_distinct("user_id", rsd).alias("approx_unique_users"),
        _lines().alias("total_product_events"),
    )


def approx_unique_customers(silver: DataFrame, rsd: float = 0.005) -> DataFrame:
    """Estimated distinct customers and the exact silver row count."""
    return silver.agg(
        F.approx_count_distinct("user_id", rsd).alias("approx_unique_customers"),
        _lines().alias("silver_rows"),
    )


def gold_reconciliation(silver: DataFrame, product: DataFrame, customer: DataFrame,
                        hourly: DataFrame) -> DataFrame:
    """Line totals of each gold table against the silver row count."""
    def total(df: DataFrame, name: str, col: str) -> DataFrame:
        return df.agg(F.coalesce(F.sum(col), F.lit(0)).cast("long").alias("line_total")).select(
            F.lit(name).alias("table_name"), "line_total"
        )

    totals = reduce(DataFrame.unionByName, [
        total(product, "product_metrics", "total_product_events"),
        total(customer, "customer_metrics", "total_products"),
        total(hourly, "hourly_metrics", "total_products"),
    ])
    rows = silver.agg(_lines().alias("silver_rows"))
    return totals.crossJoin(rows).withColumn("matches", F.col("line_total") == F.col("silver_rows"))
