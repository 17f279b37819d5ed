"""Silver and gold kept up to date with bronze at the cost of what changed.

Silver lies in folders by a hash of ``order_id``. Late rows touch some orders;
only the folders of orders that really change are written again, and the gold
tables move by the difference. An update that is cut off leaves its mark, and
the next run then rebuilds both from bronze.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from cartflow.config import SILVER_BUCKETS
from cartflow.operators import cleaning, gold_update
from cartflow.schemas import BRONZE_SCHEMA, LINE_KEY, SILVER_SCHEMA
from cartflow.session import run_dir
from cartflow.sources.files import overwrite_partitions, overwrite_table, path_exists, read_table, remove_own

BUCKET_PREFIX = "order_bucket_of_"


def order_bucket(buckets: int) -> Column:
    return F.pmod(F.xxhash64("order_id"), F.lit(buckets)).cast("int")


def bucket_column(stored: DataFrame) -> str | None:
    """The column by which a stored silver table is laid out; its name tells the number of buckets."""
    return next((c for c in stored.columns if c.startswith(BUCKET_PREFIX)), None)


def read_silver(spark: SparkSession, path: str) -> DataFrame:
    """The silver columns of a stored table, whatever its layout."""
    return read_table(spark, path, schema=SILVER_SCHEMA).select(*SILVER_SCHEMA.fieldNames())


def write_bucketed_silver(bronze: DataFrame, path: str, buckets: int = SILVER_BUCKETS, clock: Column | None = None) -> None:
    """Build silver from all of ``bronze``, laid out by order bucket.

    Rows are dealt by bucket once; the lines of an order share one, so they
    are deduplicated there and written without another shuffle. Choose
    ``buckets`` so that one holds a few hundred megabytes.
    """
    name = f"{BUCKET_PREFIX}{buckets}"
    dealt = bronze.where(cleaning.silver_rule()).withColumn(name, order_bucket(buckets)).repartition(name)
    kept = cleaning.dedup_order_lines(dealt, [name, *LINE_KEY])
    overwrite_table(cleaning.stamped(kept, clock).select(*SILVER_SCHEMA.fieldNames(), name), path, partition_by=[name])


def merge_changes(spark: SparkSession, silver_path: str, incoming: DataFrame, folder: str,
                  clock: Column | None = None) -> tuple[DataFrame, DataFrame] | None:
    """Merge bronze rows into bucketed silver, with ``folder`` for work tables; None if nothing changes.

    Returns the lines of all changed orders before and after. Buckets without
    such an order are not read for the merge, and their files stay as they are.
    """
    stored = spark.read.parquet(silver_path)
    bucket = bucket_column(stored)
    buckets = int(bucket.removeprefix(BUCKET_PREFIX))
    candidates = cleaning.silver_orders(incoming.select(*BRONZE_SCHEMA.fieldNames()), clock).withColumn(bucket, order_bucket(buckets))
    overwrite_table(candidates, f"{folder}/candidates")
    candidates = spark.read.parquet(f"{folder}/candidates")

    # Stored lines in the buckets of the candidates: partitions that the scan is limited to.
    touching = stored.where(F.col(bucket).isin([r[0] for r in candidates.select(bucket).distinct().collect()]))
    before = touching.join(candidates.select("order_id").distinct(), "order_id", "left_semi")
    merged = cleaning.best_of_lines(before, candidates)
    both = merged.withColumn("now", F.lit(True)).unionByName(before.withColumn("now", F.lit(False)))
    return replace_orders(spark, silver_path, both, folder)


def replace_orders(spark: SparkSession, silver_path: str, both: DataFrame, folder: str) -> tuple[DataFrame, DataFrame] | None:
    """Write the buckets of orders that change; ``both`` has their old lines and, with ``now`` set, the new ones.

    Returns the lines of changed orders before and after, or None if none changes.
    """
    stored = spark.read.parquet(silver_path)
    bucket = bucket_column(stored)
    overwrite_table(both.select(*stored.columns, "now"), f"{folder}/touched")
    touched = spark.read.parquet(f"{folder}/touched")
    # An order changed if some row of it stands on one side only.
    changed = (touched.groupBy(*stored.columns).agg(F.count("*").alias("sides")).where("sides = 1")
               .select("order_id", bucket).distinct())
    overwrite_table(changed, f"{folder}/orders")
    orders = spark.read.parquet(f"{folder}/orders")
    numbers = [r[0] for r in orders.select(bucket).distinct().collect()]
    if not numbers:
        return None
    lines = touched.join(orders, ["order_id", bucket], "left_semi")
    before, after = lines.where("NOT now").drop("now"), lines.where("now").drop("now")
    unchanged = stored.where(F.col(bucket).isin(numbers)).join(orders, ["order_id", bucket], "left_anti")
    overwrite_partitions(unchanged.unionByName(after).select(*stored.columns), silver_path, bucket, numbers)
    return before, after


def update_gold(spark: SparkSession, silver_path: str, gold_paths: dict[str, str], before: DataFrame, after: DataFrame,
                report_path: str, folder: str) -> None:
    """Move the stored gold tables by a change of silver, and store which gold rows changed."""
    lines = gold_update.signed_lines(before, after)
    silver, orders = spark.read.parquet(silver_path), lines.select("order_id").distinct()
    reports = []
    for name, table in gold_update.GOLD_TABLES.items():
        moved = None
        if table.counts_users:
            # Stored first: from the size of the files Spark sees whether it can send the pairs to every task.
            overwrite_table(gold_update.moved_users(lines, table.key), f"{folder}/{name}-users")
            moved = spark.read.parquet(f"{folder}/{name}-users")
            moved = moved.join(gold_update.held_elsewhere(moved, silver, orders, table.key), ["key", "user"], "left_anti")
        gold = read_table(spark, gold_paths[name])
        counts = gold_update.changed_counts(gold, gold_update.count_changes(lines, table, moved), table)
        overwrite_table(counts, f"{folder}/{name}")
        counts = spark.read.parquet(f"{folder}/{name}")
        new = gold_update.updated_table(counts, table, gold.columns)
        overwrite_table(new.orderBy(table.key).coalesce(1) if name == "hourly_metrics" else new, gold_paths[name])
        reports.append(gold_update.change_report(counts, name, table))
    overwrite_table(reduce(DataFrame.unionByName, reports), report_path)


@contextmanager
def work_folder(spark: SparkSession) -> Iterator[str]:
    """A new folder in the shared one for the tables of one update, removed when it is over."""
    folder = run_dir(spark, "silver-update")
    try:
        yield folder
    finally:
        remove_own(spark, folder)


class UpdateMark:
    """A one-row table beside silver that says whether an update is under way."""

    def __init__(self, spark: SparkSession, silver_path: str) -> None:
        self.spark, self.path = spark, f"{silver_path.rstrip('/')}.update"

    def set(self, under_way: bool) -> None:
        overwrite_table(self.spark.range(1).select(F.lit(under_way).alias("under_way")), self.path)

    def is_set(self) -> bool:
        """Also true if the mark itself was cut off while being written."""
        if not path_exists(self.spark, self.path):
            return False
        rows = self.spark.read.schema("under_way boolean").parquet(self.path).collect()
        return not rows or rows[0].under_way
