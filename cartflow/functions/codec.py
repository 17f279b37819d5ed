"""Wire format of order events on the topic: key text and JSON value."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql import types as T

from cartflow.schemas import EVENT_FIELDS, EVENT_SCHEMA


def event_key(order_id: Column) -> Column:
    """The record key: the order id as decimal text, null for a null id."""
    return order_id.cast("string")


def event_json(df: DataFrame) -> Column:
    """The record value: a JSON object of the nine event fields, in order.

    Every field is written, a null as ``null``; a NaN gap is written as null
    as well, since JSON has no NaN.
    """
    fields = [
        F.when(~F.isnan("days_since_prior_order"), F.col("days_since_prior_order"))
        .alias("days_since_prior_order")
        if name == "days_since_prior_order"
        else df[name].alias(name)
        for name in EVENT_FIELDS
    ]
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})


def decode_event_value(value: Column) -> Column:
    """Parse a record value into the event struct.

    The value is read as UTF-8 and parsed against the nine fields by exact
    name; a field of the wrong type or out of range is null while the others
    keep their values. A value that is not one JSON object as a whole (null,
    empty, cut off, an array, plain text, an object with anything after it)
    gives a null struct or a struct of nulls.

    Spark's parser stops after the first object of a text. The value is
    therefore parsed as the middle one of three array elements, between two
    that carry its hash: only a single whole object leaves exactly these three.
    """
    text = value.cast("string")
    mark = F.xxhash64(text)
    guard = F.concat(F.lit('{"order_id":'), mark.cast("string"), F.lit("}"))
    framed = F.concat(F.lit('{"events":['), guard, F.lit(","), text, F.lit(","), guard, F.lit("]}"))
    schema = T.StructType([T.StructField("events", T.ArrayType(EVENT_SCHEMA))])
    events = F.from_json(framed, schema, {"mode": "PERMISSIVE", "allowSingleQuotes": "false"})["events"]
    whole = F.filter(F.array(events), lambda e: (F.size(e) == 3) & (F.get(e, 0)["order_id"] == mark)
                     & (F.get(e, 2)["order_id"] == mark))
    return F.get(F.get(whole, 0), 1)


def event_columns(value: Column) -> Column:
    """The nine event fields of a record value as columns of a ``select``.

    As a generator, the parse runs once a record: filters on the fields stay
    above it instead of repeating it for every condition.
    """
    return F.inline(F.array(decode_event_value(value)))


def text_or_null(raw: Column, empty_is_null: bool = False) -> Column:
    """Binary as UTF-8 text; optionally an empty key reads as null."""
    text = raw.cast("string")
    if empty_is_null:
        return F.when(F.length(raw) > 0, text)
    return text
