"""Encoding and decoding of topic records."""

from __future__ import annotations

import json
import math
from collections import Counter

from pyspark.sql import functions as F

from cartflow.operators import events
from cartflow.plans import inputs
from cartflow.schemas import EVENT_FIELDS
from tests.plain_decode import decode


def _key(row):
    return tuple("nan" if isinstance(v, float) and math.isnan(v) else v for v in row)


def test_payload_cases(spark):
    # Made-up payloads covering each decoding rule.
    cases = {
        '{"order_id":1,"user_id":10,"product_id":100,"order_number":1,"order_dow":0,'
        '"order_hour_of_day":0,"days_since_prior_order":null,"add_to_cart_order":1,"reordered":0}':
            (1, 10, 100, 1, 0, 0, None, 1, 0),
        '{"order_id":1}': (1,) + (None,) * 8,
        '{"order_id":1,"extra":"x"}': (1,) + (None,) * 8,
        '{"Order_ID":1,"user_id":2}': (None, 2) + (None,) * 7,
        '{"order_id":"1","user_id":1.0,"product_id":true,"order_number":3000000000}': (None,) * 9,
        '{"days_since_prior_order":7}': (None,) * 6 + (7.0, None, None),
        '{"order_id":1': (None,) * 9,
        'plain text': (None,) * 9,
        '[{"order_id":1}]': (None,) * 9,
        'null': (None,) * 9,
        '': (None,) * 9,
        '{"order_id":1}{"order_id":2}': (None,) * 9,
        '{"order_id":1} trailing': (None,) * 9,
        '{"order_id":1}]': (None,) * 9,
        '{"order_id":1},{"order_id":2}': (None,) * 9,
        "{'order_id':1}": (None,) * 9,
        '{"order_id":1}],"x":[1': (None,) * 9,
        '{"order_id":1}],"events":[{"order_id":2}': (None,) * 9,
        '{"order_id":1}]}': (None,) * 9,
        '{\n  "reordered": 1,\n  "order_id": 5\n}': (5,) + (None,) * 7 + (1,),
    }
    df = spark.createDataFrame([(v.encode(),) for v in cases] + [(None,)], "value binary")
    got = [tuple(r) for r in events.decode_order_messages(df).collect()]
    assert got == list(cases.values()) + [(None,) * 9]
    nan_row = spark.createDataFrame([(b'{"days_since_prior_order":NaN}',)], "value binary")
    assert math.isnan(events.decode_order_messages(nan_row).first().days_since_prior_order)


def test_decode_matches_plain_python(spark, sf01):
    messages = inputs.messages(spark, sf01)
    spark_rows = Counter(_key(tuple(r)) for r in events.decode_order_messages(messages).collect())
    python_rows = Counter(_key(decode(r.value)) for r in messages.select("value").collect())
    assert spark_rows == python_rows


def test_encode_then_decode_gives_the_event_back(spark, sf01):
    bronze = inputs.bronze(spark, sf01)
    encoded = events.encode_order_events(bronze)
    assert encoded.columns == ["key", "value"]
    back = events.decode_order_messages(encoded.select(F.col("value").cast("binary").alias("value")))
    want = Counter(
        _key(tuple(None if isinstance(v, float) and math.isnan(v) else v for v in r))
        for r in bronze.select(*EVENT_FIELDS).collect())
    assert Counter(_key(tuple(r)) for r in back.collect()) == want
    first = encoded.first()
    assert list(json.loads(first.value)) == EVENT_FIELDS
    nulls = encoded.where(F.col("key").isNull()).count()
    assert nulls == bronze.where(F.col("order_id").isNull()).count()


def test_unparsed_records_are_exactly_the_all_null_decodes(spark, sf01):
    messages = inputs.messages(spark, sf01)
    want = sum(1 for r in messages.select("value").collect() if decode(r.value) == (None,) * 9)
    assert events.unparsed_messages(messages).count() == want


def test_replay_publishes_the_join(spark, sf001):
    from cartflow.plans import producer
    records = producer.replay_order_events(spark, sf001)
    joined = producer.join_order_lines(spark, sf001)
    assert records.count() == joined.count()
    sample = json.loads(records.where(F.col("value").contains('"order_id"')).first().value)
    assert list(sample) == EVENT_FIELDS
