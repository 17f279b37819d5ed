"""Named producer queries: joining the shop's exports into order events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from cartflow.config import DEFAULT_REPLAY_LIMIT
from cartflow.operators import baskets, events
from cartflow.plans import inputs, jobs
from cartflow.plans.lake import fresh_lake
from cartflow.plans.silver import JOINED_EVENTS_SQL
from cartflow.sources.files import input_path, read_table


def join_order_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order lines joined to their headers as nine-field events."""
    return events.join_order_lines(inputs.lines(spark, tables_dir), inputs.orders(spark, tables_dir))


def first_order_events(spark: SparkSession, tables_dir: str,
                       n: int | None = DEFAULT_REPLAY_LIMIT) -> DataFrame:
    """The first ``n`` joined events in replay order (all for 0 or None)."""
    return events.first_joined_events(inputs.lines(spark, tables_dir), inputs.orders(spark, tables_dir), n)


def orphan_order_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order ids of lines without a header, with their line counts."""
    return events.orphan_order_lines(inputs.lines(spark, tables_dir), inputs.orders(spark, tables_dir))


def replay_order_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish every joined event to a record folder; return the records as text.

    The whole join is published (no replay limit), keyed by order id, with key
    and value stored as UTF-8 bytes.
    """
    lake = fresh_lake(spark, "replay_order_events")
    topic_path = lake.path("topic", "order_events")
    jobs.replay_job(
        spark, input_path(tables_dir, "shop_orders"), input_path(tables_dir, "order_lines"),
        topic_path, limit=None,
    )
    published = read_table(spark, topic_path)
    return published.select(
        F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value")
    )


JOIN_ORDER_LINES_SQL = JOINED_EVENTS_SQL

FIRST_ORDER_EVENTS_SQL = f"""SELECT * FROM ({JOINED_EVENTS_SQL}) e
ORDER BY order_id ASC NULLS FIRST, add_to_cart_order ASC NULLS FIRST, product_id ASC NULLS FIRST,
         user_id ASC NULLS FIRST, order_number ASC NULLS FIRST, order_dow ASC NULLS FIRST,
         order_hour_of_day ASC NULLS FIRST, days_since_prior_order ASC NULLS FIRST,
         reordered ASC NULLS FIRST
LIMIT {DEFAULT_REPLAY_LIMIT}"""

ORPHAN_ORDER_LINES_SQL = """SELECT order_id, count(*)::BIGINT AS lines FROM order_lines l
WHERE NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.order_id = l.order_id)
GROUP BY order_id"""


def exports_to_gold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fill an empty lake from the order exports; rows and order lines of each stored stage."""
    return jobs.first_full_run(spark, input_path(tables_dir, "shop_orders"), input_path(tables_dir, "order_lines"),
                               fresh_lake(spark, "exports_to_gold"))


def reorder_prediction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chance that each test order holds each product that its customer bought before."""
    return baskets.reorder_probabilities(inputs.orders(spark, tables_dir), inputs.lines(spark, tables_dir))


def product_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten products for every customer that they never bought, likeliest first."""
    return baskets.recommended_products(inputs.orders(spark, tables_dir), inputs.lines(spark, tables_dir))
