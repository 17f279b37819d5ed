"""A hand-written bronze table of nineteen rows, one case per row.

The rows are made up for the tests; the last one stands for an unparseable
message (every field null).
"""

from __future__ import annotations

import datetime as dt

from cartflow.schemas import BRONZE_SCHEMA

STAMP = dt.datetime(2026, 3, 10, 12, 0, 0)

# order_id, user_id, product_id, order_number, order_dow, order_hour_of_day,
# days_since_prior_order, add_to_cart_order, reordered
ROWS = [
    (1, 10, 100, 1, 0, 0, None, 1, 0),      # kept: lower bounds and a null gap
    (1, 10, 200, 1, 0, 0, None, 2, 0),      # kept
    (1, 10, 200, 1, 0, 0, None, 2, 0),      # exact duplicate
    (2, 10, 100, 2, 6, 23, 7.0, 1, 1),      # kept: upper bounds
    (2, 10, 100, 2, 6, 23, 7.0, 2, 1),      # kept: same product at another cart position
    (2, 10, 300, 2, 6, 23, 7.0, 3, 0),      # kept
    (3, None, 100, 1, 3, 23, None, 1, 0),   # null user sharing a key with the next row
    (3, 20, 100, 1, 3, 23, None, 1, 0),     # kept
    (4, 20, 200, 2, 4, 9, -1.0, 1, 1),      # conflicting duplicate that loses
    (4, 20, 200, 2, 4, 9, -1.0, 1, 0),      # kept: a negative gap is allowed
    (None, 30, 100, 1, 1, 9, None, 1, 0),   # null order
    (5, 30, None, 1, 1, 9, None, 1, 0),     # null product
    (6, 30, 100, 0, 1, 9, None, 1, 0),      # order number 0
    (7, 30, 100, 1, 7, 9, None, 1, 0),      # weekday 7
    (8, 30, 100, 1, 1, 24, None, 1, 0),     # hour 24
    (9, 30, 100, 1, 1, 9, None, 0, 0),      # cart position 0
    (10, 30, 100, 1, 1, 9, None, 1, 2),     # flag 2
    (11, 30, 100, 1, None, 9, None, 1, 0),  # null fails a range rule
    (None, None, None, None, None, None, None, None, None),  # unparseable message
]


def bronze_fixture(spark):
    return spark.createDataFrame([r + (STAMP,) for r in ROWS], BRONZE_SCHEMA)


def empty_bronze(spark):
    return spark.createDataFrame([], BRONZE_SCHEMA)
