"""A plain-Python decoder of event values, to check the Spark decoder against."""

from __future__ import annotations

import json
import math

INT32 = ("order_number", "order_dow", "order_hour_of_day", "add_to_cart_order", "reordered")
INT64 = ("order_id", "user_id", "product_id")
FIELDS = ["order_id", "user_id", "product_id", "order_number", "order_dow",
          "order_hour_of_day", "days_since_prior_order", "add_to_cart_order", "reordered"]


def decode(value: bytes | None) -> tuple:
    if value is None:
        return (None,) * 9
    try:
        obj = json.loads(value.decode("utf-8"))
    except (ValueError, UnicodeDecodeError):
        return (None,) * 9
    if not isinstance(obj, dict):
        return (None,) * 9
    out = []
    for name in FIELDS:
        v = obj.get(name)
        if name == "days_since_prior_order":
            ok = isinstance(v, (int, float)) and not isinstance(v, bool)
            out.append(float(v) if ok else None)
            continue
        bits = 31 if name in INT32 else 63
        ok = isinstance(v, int) and not isinstance(v, bool) and -(2 ** bits) <= v < 2 ** bits
        out.append(v if ok else None)
    return tuple(out)


def same(a: tuple, b: tuple) -> bool:
    """Row equality with NaN equal to NaN."""
    for x, y in zip(a, b):
        if isinstance(x, float) and isinstance(y, float) and math.isnan(x) and math.isnan(y):
            continue
        if x != y:
            return False
    return True
