"""Order events: join, shape, limit, encode and decode, topic checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from cartflow.functions.codec import event_columns, event_json, event_key, text_or_null
from cartflow.schemas import EVENT_FIELDS
from cartflow.session import dealt, shared_root


def join_order_lines(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Inner-join order lines to their headers: one nine-field event per line.

    Lines without a header vanish, a repeated header repeats its lines, and a
    null order id never matches. Nothing is checked or corrected beyond
    turning a NaN gap into null. Both inputs are large, so the join is left to
    the planner: a shuffle join on ``order_id``, turned into a broadcast by
    adaptive execution only when the header side proves small at run time.
    Lines are dealt by order first, so that a task gets a fixed share of them.
    """
    header = orders.select(
        "order_id", "user_id", "order_number", "order_dow", "order_hour_of_day",
        F.when(~F.isnan("days_since_prior_order"), F.col("days_since_prior_order"))
        .alias("days_since_prior_order"),
    )
    line = lines.select("order_id", "product_id", "add_to_cart_order", "reordered")
    return dealt(line, "order_id").join(header, "order_id", "inner").select(*EVENT_FIELDS)


# Sort order of the replay limit: the line key first, then the other fields.
REPLAY_ORDER = [
    "order_id", "add_to_cart_order", "product_id", "user_id", "order_number",
    "order_dow", "order_hour_of_day", "days_since_prior_order", "reordered",
]


def first_order_events(events: DataFrame, n: int | None) -> DataFrame:
    """The first ``n`` events in replay order; ``None`` or 0 keeps them all.

    With a limit, sort plus limit plans as a top-k (``TakeOrderedAndProject``):
    each task keeps its best ``n`` rows, so no full sort runs. For a large
    ``n`` over a large join, ``first_joined_events`` cuts the inputs first.
    """
    ordered = events.orderBy(*[F.col(c).asc_nulls_first() for c in REPLAY_ORDER])
    return ordered.limit(n) if n else ordered


def replay_cutoff(lines: DataFrame, orders: DataFrame, n: int, max_rounds: int = 20) -> int | None:
    """The order id below which the first ``n`` joined events in replay order lie.

    The replay order starts with ``order_id``, so the first ``n`` events are
    those of the smallest order ids. Joined events per order are counted from
    the per-order line and header counts, a table about as large as the
    number of orders, checkpointed once; an approximate quantile of order ids
    gives a candidate cut-off, which is checked against the exact count and
    widened until it holds ``n`` events. Returns None only when the whole
    join has at most ``n`` events. Null order ids never join and are ignored.
    """
    shared_root(lines.sparkSession)  # checkpoint() below writes to the shared folder
    per_line = lines.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        F.count(F.lit(1)).alias("lines"))
    per_header = orders.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        F.count(F.lit(1)).alias("headers"))
    per_order = per_line.join(per_header, "order_id").select(
        "order_id", (F.col("lines") * F.col("headers")).alias("events")
    ).checkpoint()
    total = per_order.agg(F.coalesce(F.sum("events"), F.lit(0))).first()[0]
    if total <= n:
        return None
    fraction = n / total
    # Quantile summaries grow with 1 / error, so the error has a floor of
    # 1e-4. A target below twice the floor is raised to it; the cut-off then
    # keeps at most 0.03% of the orders, a small join, and the exact check
    # below guarantees it holds n events.
    error = max(1e-4, min(0.01, fraction / 10))
    q = min(1.0, max(fraction, 2 * error))
    for _ in range(max_rounds):
        # An integer cut-off, so the check and the final filter agree exactly.
        cutoff = int(per_order.approxQuantile("order_id", [q], error)[0])
        held = per_order.where(F.col("order_id") <= F.lit(cutoff)).agg(F.sum("events")).first()[0] or 0
        if held >= n:
            return cutoff
        if q >= 1.0:
            break
        q = min(1.0, q * 2)
    # Not settled by the quantiles: the largest id keeps every order.
    return per_order.agg(F.max("order_id")).first()[0]


def first_joined_events(lines: DataFrame, orders: DataFrame, n: int | None) -> DataFrame:
    """The first ``n`` joined events in replay order, joining only what they need.

    Instead of a top-k over the whole join (every task would keep ``n`` rows
    for one final merge), both inputs are cut at ``replay_cutoff`` first; the
    filter reaches both Parquet scans, and the top-k runs over a little more
    than ``n`` events.
    """
    if not n:
        return first_order_events(join_order_lines(lines, orders), n)
    cutoff = replay_cutoff(lines, orders, n)
    if cutoff is None:
        # The whole join holds at most n events: all of them, sorted.
        return first_order_events(join_order_lines(lines, orders), None)
    keep = F.col("order_id") <= F.lit(cutoff)
    return first_order_events(join_order_lines(lines.where(keep), orders.where(keep)), n)


def encode_order_events(events: DataFrame) -> DataFrame:
    """Topic records of events: key is the order id as text, value the JSON event."""
    return events.select(event_key(F.col("order_id")).alias("key"), event_json(events).alias("value"))


def decode_order_messages(messages: DataFrame) -> DataFrame:
    """Parse topic records into the nine-field event; bad records give all nulls."""
    return messages.select(event_columns(F.col("value")))


def record_texts(messages: DataFrame) -> DataFrame:
    """Partition, offset and the key and value as text (empty key as null)."""
    return messages.select(
        "partition", "offset",
        text_or_null(F.col("key"), empty_is_null=True).alias("key_text"),
        text_or_null(F.col("value")).alias("value_text"),
    )


def topic_peek(messages: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` records with the smallest (partition, offset), decoded to text."""
    return record_texts(messages.orderBy("partition", "offset").limit(n)).orderBy(
        "partition", "offset"
    )


def unparsed_messages(messages: DataFrame) -> DataFrame:
    """Records whose value yields no event field at all, for quarantine."""
    decoded = messages.select("partition", "offset", "key", "value", event_columns(F.col("value")))
    return record_texts(decoded.where(F.coalesce(*[F.col(c).cast("string") for c in EVENT_FIELDS]).isNull()))


def republished_messages(messages: DataFrame) -> DataFrame:
    """Groups of records with byte-identical key and value at several offsets.

    ``groupBy`` treats null as equal to null, and binary columns compare byte
    for byte. The first copy is the record with the smallest (partition,
    offset), found with ``min`` over a struct inside the same aggregate, so
    one shuffle, with map-side combining, does all the work.
    """
    grouped = messages.groupBy("key", "value").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min(F.struct("partition", "offset")).alias("first"),
    )
    return grouped.where(F.col("copies") >= 2).select(
        text_or_null(F.col("key")).alias("key_text"),
        text_or_null(F.col("value")).alias("value_text"),
        "copies",
        F.col("first.partition").alias("first_partition"),
        F.col("first.offset").alias("first_offset"),
    )


def orphan_order_lines(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Order ids of lines that have no header row, with their line counts.

    Lines are counted per order id first (partial aggregation before the
    shuffle), then an anti join against the distinct header ids drops every
    id that has a header. A null id never matches, so it is reported too.
    """
    per_order = lines.groupBy("order_id").agg(F.count(F.lit(1)).alias("lines"))
    header_ids = orders.select("order_id").where(F.col("order_id").isNotNull()).distinct()
    return per_order.join(header_ids, "order_id", "left_anti")


def window_first(df: DataFrame, keys: list[str], order: list) -> DataFrame:
    """Keep the first row of each ``keys`` group under ``order``."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).where("_rank = 1").drop("_rank")
