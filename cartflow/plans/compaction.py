"""Few large bronze files instead of the many small ones that ingestion leaves.

Ingestion keeps its folder and checkpoint to itself. Closed days are copied
into a second folder, and a catalog view joins the two at one date: up to it
rows come from the copies, after it from ingestion's own files. Replacing the
view moves that date in one step, so whoever reads bronze by the view's name
finds every row once at any moment. A run that dies leaves the view as it was,
and the next one writes its days again.

A day is closed once bronze holds a later one: ingestion stamps each batch with
its own clock, one batch after the other, so nothing is added to it any more.
The small files of copied days stay for jobs that still read them, until the
lake's retention removes them.
"""

from __future__ import annotations

import datetime
import math

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql import types as T

from cartflow.schemas import BRONZE_SCHEMA

DAY = "ingestion_date"
UNTIL = "compacted_until"
FILE_BYTES = 128 * 1024 * 1024
STORED_SCHEMA = T.StructType([*BRONZE_SCHEMA.fields, T.StructField(DAY, T.DateType())])
REPORT_SCHEMA = f"{DAY} date, closed boolean, row_count long, files_before long, files_after long"


def compacted_until(spark: SparkSession, view: str) -> datetime.date | None:
    """The last day that readers of ``view`` get from large files."""
    if not spark.catalog.tableExists(view):
        return None
    found = {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {view}").collect()}
    return datetime.date.fromisoformat(found[UNTIL]) if UNTIL in found else None


def _after(until: datetime.date | None) -> str:
    return f"({DAY} > DATE'{until}' OR {DAY} IS NULL)" if until else "true"


def _switch_view(spark: SparkSession, view: str, bronze_path: str, days_path: str, until: datetime.date | None) -> None:
    columns = ", ".join(STORED_SCHEMA.fieldNames())
    query = f"SELECT {columns} FROM parquet.`{bronze_path}` WHERE {_after(until)}"
    properties = ""
    if until:
        properties = f"TBLPROPERTIES ('{UNTIL}' = '{until}')"
        query += f" UNION ALL SELECT {columns} FROM parquet.`{days_path}` WHERE {DAY} <= DATE'{until}'"
    spark.sql(f"CREATE OR REPLACE VIEW {view} {properties} AS {query}")


def day_files(spark: SparkSession, bronze_path: str, days_path: str, until: datetime.date | None) -> DataFrame:
    """Rows, data files and their bytes for each day that the view shows; reads no data column."""
    def files(path: str, where: str) -> DataFrame:
        return (spark.read.schema(STORED_SCHEMA).parquet(path).where(where)
                .groupBy(DAY, "_metadata.file_path", "_metadata.file_size").agg(F.count("*").alias("rows")))

    found = files(bronze_path, _after(until))
    if until:
        found = found.unionByName(files(days_path, f"{DAY} <= DATE'{until}'"))
    return found.groupBy(DAY).agg(F.sum("rows").alias("rows"), F.count("*").alias("files"), F.sum("file_size").alias("bytes"))


def compact_bronze_job(spark: SparkSession, bronze_path: str, days_path: str, view: str,
                       file_bytes: int = FILE_BYTES) -> DataFrame:
    """Copy newly closed days of bronze into files of about ``file_bytes`` and let ``view`` read those.

    Bronze must lie in folders by ``ingestion_date``, as ingestion with
    ``partition_by_date`` leaves it. Each day is read and written without a
    shuffle. Returns one row a day: whether it is closed, its rows, and the
    files that hold them before and after.
    """
    until = compacted_until(spark, view)
    before = {r[DAY]: r for r in day_files(spark, bronze_path, days_path, until).collect()}
    dates = sorted(day for day in before if day is not None)
    fresh = [day for day in dates[:-1] if until is None or day > until]
    for day in fresh:
        rows = spark.read.schema(STORED_SCHEMA).parquet(bronze_path).where(F.col(DAY) == F.lit(day)).drop(DAY)
        (rows.coalesce(math.ceil(before[day].bytes / file_bytes))
         .write.mode("overwrite").parquet(f"{days_path.rstrip('/')}/{DAY}={day}"))
    if before and (fresh or not spark.catalog.tableExists(view)):
        until = fresh[-1] if fresh else until
        _switch_view(spark, view, bronze_path, days_path, until)
    after = day_files(spark, bronze_path, days_path, until).collect()
    report = [(r[DAY], r[DAY] is not None and r[DAY] < dates[-1], r.rows, before[r[DAY]].files, r.files)
              for r in after if r[DAY] in before]
    return spark.createDataFrame(report, REPORT_SCHEMA)
