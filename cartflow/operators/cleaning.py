"""Silver rules, deduplication, rejects and incremental merge.

Silver keeps bronze rows that pass eight rules and then one row per order
line ``(order_id, product_id, add_to_cart_order)``. Rules run before the
deduplication, so an invalid row can never displace its valid twin, and the
filters reach the Parquet scan as pushed predicates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from cartflow.functions.clock import run_clock
from cartflow.operators.events import window_first
from cartflow.schemas import LINE_KEY

# Survivor order among rows of one order line: the first by these columns,
# ascending with nulls last (NaN sorts above every number in Spark).
SURVIVOR_ORDER = [
    "user_id", "order_number", "order_dow", "order_hour_of_day",
    "days_since_prior_order", "reordered",
]


def required_keys_rule() -> Column:
    """Order, customer and product id are all present; any value passes."""
    return F.col("order_id").isNotNull() & F.col("user_id").isNotNull() & F.col("product_id").isNotNull()


# The rules below are filter predicates: a null comparison filters the row
# out, and plain comparisons reach the Parquet scan as pushed filters.

def positive_rule() -> Column:
    """Order number and cart position are positive; null fails."""
    return (F.col("order_number") > 0) & (F.col("add_to_cart_order") > 0)


def ranges_rule() -> Column:
    """Weekday 0 to 6 and hour 0 to 23, inclusive; null fails."""
    return F.col("order_dow").between(0, 6) & F.col("order_hour_of_day").between(0, 23)


def domain_rule() -> Column:
    """The reordered flag is 0 or 1; null fails."""
    return F.col("reordered").isin(0, 1)


def silver_rule() -> Column:
    """All eight silver rules."""
    return required_keys_rule() & positive_rule() & ranges_rule() & domain_rule()


def filter_required_keys(df: DataFrame) -> DataFrame:
    """Rows whose order, customer and product ids are all present."""
    return df.where(required_keys_rule())


def filter_positive(df: DataFrame) -> DataFrame:
    """Rows with a positive order number and cart position."""
    return df.where(positive_rule())


def filter_ranges(df: DataFrame) -> DataFrame:
    """Rows with weekday 0 to 6 and hour 0 to 23."""
    return df.where(ranges_rule())


def filter_domain(df: DataFrame) -> DataFrame:
    """Rows whose reordered flag is 0 or 1."""
    return df.where(domain_rule())


def survivor_order(df: DataFrame) -> list[Column]:
    """Sort keys that pick the surviving row of an order line."""
    names = SURVIVOR_ORDER + (["ingestion_timestamp"] if "ingestion_timestamp" in df.columns else [])
    return [F.col(c).asc_nulls_last() for c in names]


def dedup_order_lines(df: DataFrame, key: list[str] = LINE_KEY) -> DataFrame:
    """One row per order line key, the survivor fixed by ``SURVIVOR_ORDER``.

    Null key parts group together. ``row_number() == 1`` over the key plans
    as a partial ``WindowGroupLimit`` before the shuffle, so each task already
    keeps one row per key and a hot key is cut down before it is exchanged.
    """
    return window_first(df, key, survivor_order(df))


def silver_orders(bronze: DataFrame, clock: Column | None = None) -> DataFrame:
    """The silver table: rule-passing bronze rows, one per order line, stamped."""
    return stamped(silver_set(bronze), clock)


def stamped(silver: DataFrame, clock: Column | None = None) -> DataFrame:
    """Silver rows with the time of their processing."""
    return silver.withColumn("silver_processed_timestamp", run_clock(clock))


def silver_set(bronze: DataFrame) -> DataFrame:
    """Silver rows without the processing stamp, for the gold and KPI reads."""
    return dedup_order_lines(bronze.where(silver_rule()))


def reject_rules() -> list[tuple[str, Column]]:
    """Rule names of the rejects table and their broken-rule tests, in test order."""
    return [
        ("null_order_id", F.col("order_id").isNull()),
        ("null_user_id", F.col("user_id").isNull()),
        ("null_product_id", F.col("product_id").isNull()),
        ("order_number", ~F.coalesce(F.col("order_number") > 0, F.lit(False))),
        ("order_dow", ~F.coalesce(F.col("order_dow").between(0, 6), F.lit(False))),
        ("order_hour_of_day", ~F.coalesce(F.col("order_hour_of_day").between(0, 23), F.lit(False))),
        ("add_to_cart_order", ~F.coalesce(F.col("add_to_cart_order") > 0, F.lit(False))),
        ("reordered", ~F.coalesce(F.col("reordered").isin(0, 1), F.lit(False))),
    ]


def reject_reason() -> Column:
    """The first rule a row breaks, or null when it passes all of them."""
    expr = None
    for name, broken in reject_rules():
        expr = F.when(broken, F.lit(name)) if expr is None else expr.when(broken, F.lit(name))
    return expr


def silver_rejects(bronze: DataFrame) -> DataFrame:
    """Bronze rows that fail a rule, repeats kept, with the first rule broken."""
    return bronze.withColumn("reject_reason", reject_reason()).where(
        F.col("reject_reason").isNotNull()
    )


def merge_into_silver(silver: DataFrame, incoming_bronze: DataFrame,
                      clock: Column | None = None) -> DataFrame:
    """Upsert late bronze rows into a stored silver table.

    New order-line keys are inserted; an existing key's row is replaced when
    an incoming row wins under the survivor rule. Only incoming rows that pass
    the rules compete. Stored rows whose key no candidate touches pass through
    unsorted; the touched keys are ranked together with the candidates using
    the rebuild's survivor order, so the result equals a rebuild over all
    bronze rows, and a rerun of the merge changes nothing (a stored row wins a
    full tie). The candidate keys are few next to silver, so adaptive
    execution can broadcast them and silver is not shuffled for the lookup.
    """
    stamp = run_clock(clock)
    candidates = (
        incoming_bronze.where(silver_rule())
        .withColumn("silver_processed_timestamp", stamp)
    )
    touched = candidates.select(*LINE_KEY).distinct().withColumn("_touched", F.lit(True))
    tagged = silver.join(touched, LINE_KEY, "left")
    untouched = tagged.where(F.col("_touched").isNull()).drop("_touched")
    contested = tagged.where(F.col("_touched").isNotNull()).drop("_touched")
    resolved = best_of_lines(contested, candidates)
    return untouched.unionByName(resolved).select(*silver.columns)


def best_of_lines(stored: DataFrame, candidates: DataFrame) -> DataFrame:
    """The surviving row of each line of two silver tables; of equal rows the stored one."""
    both = stored.withColumn("_incoming", F.lit(False)).unionByName(candidates.withColumn("_incoming", F.lit(True)))
    return window_first(both, LINE_KEY, survivor_order(stored) + [F.col("_incoming").asc()]).drop("_incoming")


def survivor_key_sql(alias: str, with_ingestion: bool = True) -> str:
    """SQL struct that orders rows of one line by the survivor rule.

    Each survivor column becomes the pair (is null, value), so a smaller
    struct is the better row: nulls last, NaN above every number.
    """
    names = SURVIVOR_ORDER + (["ingestion_timestamp"] if with_ingestion else [])
    parts = ", ".join(f"'{c}_missing', {alias}.{c} IS NULL, '{c}', {alias}.{c}" for c in names)
    return f"named_struct({parts})"


def merge_statement(target: str, source_view: str) -> str:
    """``MERGE INTO`` of deduplicated candidates into a silver table.

    A stored row is replaced only when the candidate for its line beats it
    under the survivor rule (a full tie keeps the stored row), and new lines
    are inserted. For table formats with MERGE support, such as Delta.
    """
    on = " AND ".join(f"t.{c} = s.{c}" for c in LINE_KEY)
    return (
        f"MERGE INTO {target} AS t USING {source_view} AS s ON {on} "
        f"WHEN MATCHED AND {survivor_key_sql('s')} < {survivor_key_sql('t')} THEN UPDATE SET * "
        f"WHEN NOT MATCHED THEN INSERT *"
    )


def merge_candidates(incoming_bronze: DataFrame, clock: Column | None = None) -> DataFrame:
    """Rule-passing incoming rows, one per line (the best), stamped for silver."""
    return silver_orders(incoming_bronze, clock)
