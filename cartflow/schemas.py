"""Schemas of the inputs, the layer tables and the topic records."""

from __future__ import annotations

from pyspark.sql import types as T

# The nine fields of an order event, in their stored order.
EVENT_FIELDS = [
    "order_id",
    "user_id",
    "product_id",
    "order_number",
    "order_dow",
    "order_hour_of_day",
    "days_since_prior_order",
    "add_to_cart_order",
    "reordered",
]

# One order line is identified by this key in silver.
LINE_KEY = ["order_id", "product_id", "add_to_cart_order"]

EVENT_SCHEMA = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("order_number", T.IntegerType()),
        T.StructField("order_dow", T.IntegerType()),
        T.StructField("order_hour_of_day", T.IntegerType()),
        T.StructField("days_since_prior_order", T.DoubleType()),
        T.StructField("add_to_cart_order", T.IntegerType()),
        T.StructField("reordered", T.IntegerType()),
    ]
)

BRONZE_SCHEMA = T.StructType(
    EVENT_SCHEMA.fields + [T.StructField("ingestion_timestamp", T.TimestampType())]
)

SILVER_SCHEMA = T.StructType(
    BRONZE_SCHEMA.fields + [T.StructField("silver_processed_timestamp", T.TimestampType())]
)

# Order headers as exported by the shop.
ORDERS_SCHEMA = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("eval_set", T.StringType()),
        T.StructField("order_number", T.IntegerType()),
        T.StructField("order_dow", T.IntegerType()),
        T.StructField("order_hour_of_day", T.IntegerType()),
        T.StructField("days_since_prior_order", T.DoubleType()),
    ]
)

# Order lines (one product in one cart) as exported by the shop.
ORDER_LINES_SCHEMA = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("add_to_cart_order", T.IntegerType()),
        T.StructField("reordered", T.IntegerType()),
    ]
)

# Records of the event topic, with the columns a Kafka source yields.
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

#: Order lines with the time of their order.
ORDER_HISTORY_SCHEMA = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("add_to_cart_order", T.IntegerType()),
    T.StructField("ordered_at", T.TimestampType()),
])

#: What monitoring keeps of each topic record.
RECORD_LOG_SCHEMA = T.StructType([
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("value_bytes", T.IntegerType()),
])

QUALITY_SCHEMA = T.StructType(
    [
        T.StructField("metric_name", T.StringType()),
        T.StructField("metric_value", T.LongType()),
        T.StructField("pipeline_name", T.StringType()),
        T.StructField("pipeline_layer", T.StringType()),
        T.StructField("quality_status", T.StringType()),
        T.StructField("created_at", T.StringType()),
    ]
)

PRODUCT_METRICS_SCHEMA = T.StructType(
    [
        T.StructField("product_id", T.LongType()),
        T.StructField("total_orders", T.LongType()),
        T.StructField("unique_users", T.LongType()),
        T.StructField("total_reorders", T.LongType()),
        T.StructField("total_product_events", T.LongType()),
        T.StructField("reorder_rate", T.DoubleType()),
    ]
)

CUSTOMER_METRICS_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("total_orders", T.LongType()),
        T.StructField("total_products", T.LongType()),
        T.StructField("total_reorders", T.LongType()),
        T.StructField("avg_cart_size", T.DoubleType()),
        T.StructField("reorder_rate", T.DoubleType()),
    ]
)

HOURLY_METRICS_SCHEMA = T.StructType(
    [
        T.StructField("order_hour_of_day", T.IntegerType()),
        T.StructField("total_orders", T.LongType()),
        T.StructField("total_products", T.LongType()),
        T.StructField("total_reorders", T.LongType()),
        T.StructField("unique_users", T.LongType()),
        T.StructField("reorder_rate", T.DoubleType()),
    ]
)

# Schemas of the raw input tables, by table name.
INPUT_SCHEMAS = {
    "shop_orders": ORDERS_SCHEMA,
    "order_lines": ORDER_LINES_SCHEMA,
    "order_messages": MESSAGE_SCHEMA,
    "bronze_events": BRONZE_SCHEMA,
    "quality_log": QUALITY_SCHEMA,
}

# The columns of the product catalogue that sales reports use.
PART_SCHEMA = T.StructType([
    T.StructField("p_partkey", T.LongType()),
    T.StructField("p_brand", T.StringType()),
    T.StructField("p_type", T.StringType()),
    T.StructField("p_retailprice", T.DoubleType()),
])
