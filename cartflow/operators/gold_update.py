"""Gold tables brought up to date from the order lines that changed.

A change is the lines of all touched orders, before and after. Such orders are
complete on both sides, so their lines, reorders and distinct orders add up to
exact differences per product, customer or hour. A customer counts as new to a
product only if no other order holds the pair: those few pairs are looked up
in silver, which is scanned for them but neither shuffled nor aggregated.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, functions as F

from cartflow.operators import metrics


@dataclass(frozen=True)
class GoldTable:
    """Key and count columns of a gold table, and how its rates follow from them."""

    key: str
    lines: str
    with_rates: Callable[[DataFrame], DataFrame]
    counts_users: bool = True

    @property
    def counts(self) -> list[str]:
        return ["total_orders", self.lines, "total_reorders"] + ["unique_users"] * self.counts_users


GOLD_TABLES = {
    "product_metrics": GoldTable("product_id", "total_product_events", metrics.with_product_rates),
    "customer_metrics": GoldTable("user_id", "total_products", metrics.with_customer_rates, counts_users=False),
    "hourly_metrics": GoldTable("order_hour_of_day", "total_products", metrics.with_hourly_rates),
}


def signed_lines(before: DataFrame, after: DataFrame) -> DataFrame:
    """Lines of the touched orders: 1 for those that hold now, -1 for those that held before."""
    names = ["order_id", "user_id", "product_id", "order_hour_of_day", "reordered"]
    return after.select(*names, F.lit(1).alias("sign")).unionByName(before.select(*names, F.lit(-1).alias("sign")))


def _presence() -> Column:
    """1 if something is there now only, -1 if before only, 0 if both."""
    return (F.max(F.col("sign") > 0).cast("long") - F.max(F.col("sign") < 0).cast("long"))


def moved_users(lines: DataFrame, key: str) -> DataFrame:
    """(key, user, moved) for users who came to or went from a key within the touched orders."""
    return (lines.select(F.col(key).alias("key"), F.col("user_id").alias("user"), "sign")
            .groupBy("key", "user").agg(_presence().alias("moved")).where("moved <> 0"))


def held_elsewhere(moved: DataFrame, silver: DataFrame, touched_orders: DataFrame, key: str) -> DataFrame:
    """Those pairs of ``moved`` that an order outside the touched ones holds as well."""
    pairs = silver.select(F.col(key).alias("key"), F.col("user_id").alias("user"), "order_id")
    return (pairs.join(moved, ["key", "user"], "left_semi").join(touched_orders, "order_id", "left_anti")
            .select("key", "user").distinct())


def count_changes(lines: DataFrame, table: GoldTable, moved: DataFrame | None = None) -> DataFrame:
    """Per key of a gold table, by how much each count differs; ``moved`` are users new to or gone from a key."""
    by_order = lines.groupBy(table.key, "order_id").agg(
        F.sum("sign").alias("lines"), F.sum(F.col("sign") * F.col("reordered")).alias("reorders"), _presence().alias("orders"))
    changes = by_order.groupBy(table.key).agg(
        F.sum("orders").alias("total_orders"), F.sum("lines").alias(table.lines), F.sum("reorders").alias("total_reorders"))
    if moved is None:
        return changes
    users = moved.groupBy(F.col("key").alias(table.key)).agg(F.sum("moved").alias("unique_users"))
    return changes.join(users, table.key, "left").fillna(0, ["unique_users"])


def changed_counts(gold: DataFrame, changes: DataFrame, table: GoldTable) -> DataFrame:
    """The counts of a gold table after ``changes``, beside the old ones (``old_`` columns, null for a new key)."""
    old = gold.select(table.key, *(F.col(c).alias(f"old_{c}") for c in table.counts))
    new = [(F.coalesce(F.col(f"old_{c}"), F.lit(0)) + F.coalesce(F.col(c), F.lit(0))).alias(c) for c in table.counts]
    return old.join(changes, table.key, "full_outer").select(table.key, *new, *(f"old_{c}" for c in table.counts))


def updated_table(counts: DataFrame, table: GoldTable, columns: list[str]) -> DataFrame:
    """The gold table from its counts; a key without lines is gone."""
    return table.with_rates(counts.where(F.col(table.lines) > 0).select(table.key, *table.counts)).select(*columns)


def change_report(counts: DataFrame, name: str, table: GoldTable) -> DataFrame:
    """One row for each gold row that was added, removed or updated."""
    gone, old_lines = F.col(table.lines) == 0, F.col(f"old_{table.lines}")
    kind = F.when(old_lines.isNull(), "added").when(gone, "removed").otherwise("updated")
    differs = F.lit(False)
    for c in table.counts:
        differs = differs | ~F.col(c).eqNullSafe(F.col(f"old_{c}"))
    return counts.where(differs & ~(gone & old_lines.isNull())).select(
        F.lit(name).alias("table_name"), F.col(table.key).cast("long").alias("entity_id"), kind.alias("change"),
        "total_orders", F.col(table.lines).alias("line_count"),
        (F.col(table.lines) - F.coalesce(old_lines, F.lit(0))).alias("lines_added"))
