"""Shared reads of the raw input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartflow.operators import cleaning, metrics
from cartflow.sources.files import read_input


def bronze(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The bronze_events input table."""
    return read_input(spark, tables_dir, "bronze_events")


def silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver rows of the bronze table (without the processing stamp)."""
    return cleaning.silver_set(bronze(spark, tables_dir))


def hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly gold metrics of the silver rows."""
    return metrics.hourly_metrics(silver(spark, tables_dir))


def product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product gold metrics of the silver rows."""
    return metrics.product_metrics(silver(spark, tables_dir))


def customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer gold metrics of the silver rows."""
    return metrics.customer_metrics(silver(spark, tables_dir))


def orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shop_orders input table (order headers)."""
    return read_input(spark, tables_dir, "shop_orders")


def lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The order_lines input table."""
    return read_input(spark, tables_dir, "order_lines")


def messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The order_messages input table (topic records)."""
    return read_input(spark, tables_dir, "order_messages")


def quality_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality_log input table (rows of earlier quality runs)."""
    return read_input(spark, tables_dir, "quality_log")
