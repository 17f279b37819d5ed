"""Business KPIs and rankings read from the gold tables.

Each KPI is a one-row or small DataFrame, so a report is a plan of small
aggregates over the gold tables and never a loop over collected rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window, functions as F

from cartflow.config import FLAT_PRICE
from cartflow.functions.ratios import safe_ratio
from cartflow.functions.text import count_text, entity_label, money_text, percent_text
from cartflow.operators.quality import quality_lookup


def _sum0(col: str) -> Column:
    return F.coalesce(F.sum(col), F.lit(0)).cast("long")


def hourly_revenue(hourly: DataFrame, price: float = FLAT_PRICE) -> DataFrame:
    """Estimated revenue per hour: line count times a flat price."""
    return hourly.select(
        "order_hour_of_day", "total_products",
        (F.col("total_products") * F.lit(price)).cast("double").alias("estimated_revenue"),
    )


def product_revenue(product: DataFrame, price: float = FLAT_PRICE) -> DataFrame:
    """Estimated revenue per product: line count times a flat price."""
    return product.select(
        "product_id", "total_product_events",
        (F.col("total_product_events") * F.lit(price)).cast("double").alias("estimated_revenue"),
    )


def kpi_totals(hourly: DataFrame) -> DataFrame:
    """Orders, lines and reorders summed over the hourly table, 0 when empty.

    Orders add per-hour distinct counts, so an order under two hours counts twice.
    """
    return hourly.agg(
        _sum0("total_orders").alias("total_orders"),
        _sum0("total_products").alias("total_products"),
        _sum0("total_reorders").alias("total_reorders"),
    )


def unique_customers(customer: DataFrame) -> DataFrame:
    """Distinct customers of the customer table, 0 when empty."""
    return customer.agg(F.count_distinct("user_id").cast("long").alias("unique_customers"))


def revenue_and_order_value(hourly: DataFrame, price: float = FLAT_PRICE) -> DataFrame:
    """Total estimated revenue and the average order value, unrounded.

    The integer line total is multiplied by the price once, so the result does
    not depend on how the hourly rows are partitioned.
    """
    totals = kpi_totals(hourly)
    revenue = (F.col("total_products") * F.lit(price)).cast("double")
    return totals.select(
        revenue.alias("estimated_revenue"),
        safe_ratio(revenue, F.col("total_orders")).alias("avg_order_value"),
    )


def overall_reorder_rate(hourly: DataFrame) -> DataFrame:
    """Total reorders over total lines, a ratio of sums, unrounded."""
    return kpi_totals(hourly).select(
        safe_ratio(F.col("total_reorders"), F.col("total_products")).alias("reorder_rate")
    )


def product_flow_rates(hourly: DataFrame, days: float = 1.0) -> DataFrame:
    """Lines per second, minute, hour and day over ``days`` days."""
    n = kpi_totals(hourly).select(F.col("total_products").cast("double").alias("n"))
    return n.select(
        (F.col("n") / F.lit(86400.0 * days)).alias("products_per_second"),
        (F.col("n") / F.lit(1440.0 * days)).alias("products_per_minute"),
        (F.col("n") / F.lit(24.0 * days)).alias("products_per_hour"),
        (F.col("n") / F.lit(float(days))).alias("products_per_day"),
    )


def reorder_mix(hourly: DataFrame) -> DataFrame:
    """Two rows: reordered lines and first-time lines."""
    totals = kpi_totals(hourly).select(
        F.col("total_reorders").alias("Reordered"),
        (F.col("total_products") - F.col("total_reorders")).alias("First-Time"),
    )
    return totals.unpivot([], ["Reordered", "First-Time"], "Type", "Count").select(
        "Type", F.col("Count").cast("long").alias("Count")
    )


def hourly_volume(hourly: DataFrame) -> DataFrame:
    """(hour, lines) in ascending hour order."""
    return hourly.select("order_hour_of_day", "total_products").orderBy("order_hour_of_day")


def cart_size_vs_reorder(customer: DataFrame) -> DataFrame:
    """Cart size, reorder rate and lines of every customer."""
    return customer.select("user_id", "avg_cart_size", "reorder_rate", "total_products")


def peak_hour(hourly: DataFrame) -> DataFrame:
    """The hour with the most lines; the lowest hour wins a tie; none when empty."""
    return hourly.orderBy(F.desc("total_products"), F.asc("order_hour_of_day")).limit(1).select(
        "order_hour_of_day", "total_products"
    )


def _ranked(df: DataFrame, measure: str, id_col: str, k: int) -> DataFrame:
    """The top ``k`` rows by ``measure`` desc, id asc, numbered 1 to k.

    ``orderBy().limit(k)`` plans as ``TakeOrderedAndProject``: every task keeps
    its own best k and only those reach the final merge. The rank is then
    numbered over the k rows alone.
    """
    top = df.orderBy(F.desc(measure), F.asc(id_col)).limit(k)
    w = Window.orderBy(F.desc(measure), F.asc(id_col))
    return top.withColumn("rank", F.row_number().over(w).cast("int"))


def top_products(product: DataFrame, k: int = 5, price: float = FLAT_PRICE) -> DataFrame:
    """The ``k`` products with the most lines, with revenue and a display name."""
    ranked = _ranked(product, "total_product_events", "product_id", k)
    return ranked.select(
        "product_id", "total_orders", "unique_users", "total_reorders", "total_product_events",
        "reorder_rate",
        (F.col("total_product_events") * F.lit(price)).cast("double").alias("estimated_revenue"),
        entity_label("Product", F.col("product_id")).alias("product_name"),
        "rank",
    )


def top_customers(customer: DataFrame, k: int = 25) -> DataFrame:
    """The ``k`` customers with the most lines, with a display name."""
    ranked = _ranked(customer, "total_products", "user_id", k)
    return ranked.select(
        "user_id", "total_orders", "total_products", "total_reorders", "avg_cart_size",
        "reorder_rate", entity_label("Customer", F.col("user_id")).alias("customer_name"), "rank",
    )


def entity_labels(product: DataFrame, customer: DataFrame) -> DataFrame:
    """Display names of every product and customer."""
    products = product.select(
        F.lit("product").alias("entity"), F.col("product_id").alias("id"),
        entity_label("Product", F.col("product_id")).alias("label"),
    )
    customers = customer.select(
        F.lit("customer").alias("entity"), F.col("user_id").alias("id"),
        entity_label("Customer", F.col("user_id")).alias("label"),
    )
    return products.unionByName(customers)


def headline_counts(hourly: DataFrame, customer: DataFrame) -> DataFrame:
    """One row of totals, distinct customers and the busiest hour, from gold tables."""
    peak = hourly.agg(_busiest_hour().alias("peak_hour"))
    return kpi_totals(hourly).crossJoin(unique_customers(customer)).crossJoin(peak)


def headline_counts_of_lines(silver: DataFrame) -> DataFrame:
    """The same row and ``silver_record_count`` straight from order lines, in one pass over them.

    Grouping sets count the lines of each order and hour and, beside them, those
    of each customer; both become at most 25 rows before they become one.
    """
    lines, reorders = F.count(F.lit(1)).alias("lines"), F.sum(F.col("reordered").cast("long")).alias("reorders")
    groups = silver.groupingSets(
        [[F.col("order_hour_of_day"), F.col("order_id")], [F.col("user_id")]], "order_hour_of_day", "order_id", "user_id",
    ).agg(F.grouping("user_id").alias("by_hour"), lines, reorders)
    hourly = groups.groupBy("by_hour", "order_hour_of_day").agg(
        F.count(F.lit(1)).alias("groups"), F.sum("lines").alias("lines"), F.sum("reorders").alias("reorders"))
    of_hours = lambda c: F.when(F.col("by_hour") == 1, F.col(c))
    return hourly.select(
        "order_hour_of_day", of_hours("groups").alias("total_orders"), of_hours("lines").alias("total_products"),
        of_hours("reorders").alias("total_reorders"), F.when(F.col("by_hour") == 0, F.col("groups")).alias("customers"),
    ).agg(
        _sum0("total_orders").alias("total_orders"), _sum0("total_products").alias("total_products"),
        _sum0("total_reorders").alias("total_reorders"), _sum0("customers").alias("unique_customers"),
        _busiest_hour().alias("peak_hour"), _sum0("total_products").alias("silver_record_count"))


def _busiest_hour() -> Column:
    """The hour with the most lines, of equals the earliest; rows without a line count are passed over."""
    order = F.struct((-F.col("total_products")).alias("n"), F.col("order_hour_of_day").alias("h"))
    return F.min_by(F.col("order_hour_of_day"), F.when(F.col("total_products").isNotNull(), order))


def executive_summary(hourly: DataFrame, customer: DataFrame, figures: DataFrame,
                      price: float = FLAT_PRICE, days: float = 1.0) -> DataFrame:
    """Every overview figure in one row, from gold tables and one row of quality figures."""
    return summary_of_counts(headline_counts(hourly, customer), figures, price, days)


def summary_of_counts(counts: DataFrame, figures: DataFrame, price: float = FLAT_PRICE, days: float = 1.0) -> DataFrame:
    """Every overview figure in one row.

    ``counts`` is a row of headline counts and ``figures`` one with
    ``bronze_record_count`` and the three ``null_*_count`` columns, from a
    quality run or from the quality log; one of them has ``silver_record_count``.
    """
    revenue = (F.col("total_products") * F.lit(price)).cast("double")
    return counts.crossJoin(figures).select(
        "total_orders", "total_products", "total_reorders", "unique_customers",
        revenue.alias("estimated_revenue"),
        safe_ratio(revenue, F.col("total_orders")).alias("avg_order_value"),
        safe_ratio(F.col("total_reorders"), F.col("total_products")).alias("reorder_rate"),
        (F.col("total_products") / F.lit(86400.0 * days)).alias("products_per_second"),
        (F.col("total_products") / F.lit(float(days))).cast("double").alias("products_per_day"),
        "peak_hour",
        F.col("bronze_record_count").cast("long").alias("bronze_record_count"),
        F.col("silver_record_count").cast("long").alias("silver_record_count"),
        (F.col("bronze_record_count") - F.col("silver_record_count")).cast("long")
        .alias("duplicate_record_count"),
        (F.col("null_order_id_count") + F.col("null_user_id_count") + F.col("null_product_id_count"))
        .cast("long").alias("null_records"),
        safe_ratio(F.col("silver_record_count"), F.col("bronze_record_count")).alias("valid_rate"),
    )


def formatted_kpis(summary: DataFrame) -> DataFrame:
    """Report text of the headline figures of an executive summary row."""
    return summary.select(
        count_text(F.col("total_orders")).alias("total_orders_text"),
        count_text(F.col("total_products")).alias("total_products_text"),
        money_text(F.col("estimated_revenue")).alias("revenue_text"),
        percent_text(F.col("reorder_rate")).alias("reorder_rate_text"),
        percent_text(F.col("valid_rate")).alias("valid_rate_text"),
    )


def dashboard(product: DataFrame, customer: DataFrame, hourly: DataFrame, quality: DataFrame) -> DataFrame:
    """Every figure of the dashboard from the gold tables and the current quality rows.

    One row per figure: (report, label, value, text), where only the headline
    has text and no value. An empty gold table leaves out its series.
    """
    def rows(report: str, df: DataFrame, label: str, value: str) -> DataFrame:
        return df.select(F.lit(report).alias("report"), F.col(label).cast("string").alias("label"),
                         F.col(value).cast("double").alias("value"), F.lit(None).cast("string").alias("text"))

    summary = executive_summary(hourly, customer, quality_lookup(quality))
    overview = summary.select(*(F.col(c).cast("double").alias(c) for c in summary.columns))
    headline = formatted_kpis(summary)
    return reduce(DataFrame.unionByName, [
        rows("overview", overview.unpivot([], overview.columns, "label", "value"), "label", "value"),
        headline.unpivot([], headline.columns, "label", "text").select(
            F.lit("headline").alias("report"), "label", F.lit(None).cast("double").alias("value"), "text"),
        rows("hourly_volume", hourly, "order_hour_of_day", "total_products"),
        rows("top_products", top_products(product, 25), "product_name", "total_product_events"),
        rows("top_customers", top_customers(customer), "customer_name", "total_products"),
        rows("reorder_mix", reorder_mix(hourly), "Type", "Count"),
        rows("quality", quality, "metric_name", "metric_value"),
    ])
