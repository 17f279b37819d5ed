"""A sink for update-mode streaming results without a transactional table.

Each micro-batch writes its updated rows into its own folder
``<path>/batch_id=<n>``, replacing that folder, so a batch retried after a
failure rewrites the same folder instead of adding rows twice. The current
table is, per key, the row of the highest batch id; an update-mode
aggregate emits a key whenever its value changes, so that row is the current
value. With a Delta or Kafka sink the same rows would be merged by key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql import types as T

from cartflow.sources.files import path_exists

BATCH_COLUMN = "batch_id"


def batch_writer(path: str, fmt: str = "parquet"):
    """A ``foreachBatch`` function writing each batch's rows to its own folder."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.format(fmt).mode("overwrite").save(f"{path.rstrip('/')}/{BATCH_COLUMN}={batch_id}")
    return write


def read_latest(spark: SparkSession, path: str, keys: list[str], schema: T.StructType,
                fmt: str = "parquet") -> DataFrame:
    """The current rows of a batch-folder table: per key, the latest batch's row.

    ``max_by`` over the batch id is a plain aggregate with map-side combining,
    so a hot key does not gather its history in one task. Without any batch
    written the result is empty.
    """
    full = T.StructType(schema.fields + [T.StructField(BATCH_COLUMN, T.LongType())])
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    log = spark.read.format(fmt).schema(full).option("basePath", path).load(path)
    values = [f.name for f in schema.fields if f.name not in keys]
    if not keys:
        latest = log.agg(F.max_by(F.struct(*values), F.col(BATCH_COLUMN)).alias("v"))
        return latest.where(F.col("v").isNotNull()).select("v.*")
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col(BATCH_COLUMN)).alias("v"))
    return latest.select(*keys, "v.*").select(*[f.name for f in schema.fields])
