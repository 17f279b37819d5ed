"""Random bronze tables through the cleaning step, against plain Python."""

from __future__ import annotations

import datetime as dt
import math

from hypothesis import HealthCheck, given, settings, strategies as st

from cartflow.operators import cleaning
from cartflow.schemas import BRONZE_SCHEMA
from tests.compare import normalized_rows

T0 = dt.datetime(2026, 3, 2)

small_id = st.one_of(st.none(), st.integers(-1, 3))
gap = st.one_of(st.none(), st.just(float("nan")), st.sampled_from([-1.0, 0.0, 7.0, 30.0]))
row = st.tuples(
    small_id, small_id, small_id,
    st.one_of(st.none(), st.integers(-1, 3)),      # order_number
    st.one_of(st.none(), st.integers(-1, 7)),      # order_dow
    st.one_of(st.none(), st.sampled_from([0, 5, 23, 24])),
    gap,
    st.one_of(st.none(), st.integers(0, 2)),       # add_to_cart_order
    st.one_of(st.none(), st.integers(0, 2)),       # reordered
    st.integers(0, 5).map(lambda s: T0 + dt.timedelta(seconds=s)),
)


def passes(r) -> bool:
    o, u, p, n, d, h, _, c, re, _ = r
    return (o is not None and u is not None and p is not None and n is not None and n > 0
            and d is not None and 0 <= d <= 6 and h is not None and 0 <= h <= 23
            and c is not None and c > 0 and re in (0, 1))


def sort_key(r):
    """Survivor order: ascending, nulls last, NaN above every number."""
    key = []
    for v in (r[1], r[3], r[4], r[5], r[6], r[8], r[9]):
        if v is None:
            key.append((2, 0))
        elif isinstance(v, float) and math.isnan(v):
            key.append((1, 0))
        else:
            key.append((0, v))
    return key


def plain_silver(rows):
    best = {}
    for r in rows:
        if not passes(r):
            continue
        k = (r[0], r[2], r[7])
        if k not in best or sort_key(r) < sort_key(best[k]):
            best[k] = r
    return list(best.values())


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(row, min_size=0, max_size=40))
def test_silver_matches_plain_python(spark, rows):
    df = spark.createDataFrame(rows, BRONZE_SCHEMA)
    got = normalized_rows([tuple(r) for r in cleaning.silver_set(df).collect()])
    assert got == normalized_rows(plain_silver(rows))
    rejects = cleaning.silver_rejects(df).count()
    assert rejects == sum(1 for r in rows if not passes(r))


FIELDS = ["order_id", "user_id", "product_id", "order_number", "order_dow",
          "order_hour_of_day", "days_since_prior_order", "add_to_cart_order", "reordered"]
json_value = st.one_of(
    st.none(), st.booleans(), st.integers(-(2 ** 63), 2 ** 63 - 1), st.integers(-10, 10),
    st.integers(2 ** 31 - 2, 2 ** 31 + 2), st.floats(allow_nan=False, allow_infinity=False, width=32),
    st.sampled_from([2.0, -1.5, 0.0]), st.text(max_size=3), st.just([1]),
)
field_name = st.one_of(st.sampled_from(FIELDS), st.sampled_from(["User_ID", "ORDER_ID", "extra", "é"]))


@st.composite
def payload(draw):
    """A made-up record value: a JSON object, sometimes broken or not an object."""
    import json
    obj = draw(st.dictionaries(field_name, json_value, max_size=10))
    text = json.dumps(obj, indent=draw(st.sampled_from([None, 2])))
    kind = draw(st.sampled_from(["object", "object", "object", "nan", "cut", "array", "null", "empty"]))
    if kind == "nan":
        text = text[:-1] + (", " if obj else "") + '"days_since_prior_order": NaN}'
    elif kind == "cut":
        text = text[: max(1, len(text) // 2)]
    elif kind == "array":
        text = f"[{text}]"
    elif kind == "null":
        text = "null"
    elif kind == "empty":
        text = ""
    return text.encode()


@settings(max_examples=30, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(payload(), min_size=1, max_size=30))
def test_decode_matches_plain_python(spark, values):
    from cartflow.operators import events
    from tests.plain_decode import decode
    df = spark.createDataFrame([(v,) for v in values], "value binary")
    got = normalized_rows([tuple(r) for r in events.decode_order_messages(df).collect()])
    assert got == normalized_rows([decode(v) for v in values])
