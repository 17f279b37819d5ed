"""Table and file sources and sinks."""

from __future__ import annotations

import csv
import uuid
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession, functions as F
from pyspark.sql import types as T

from cartflow.schemas import INPUT_SCHEMAS


def input_path(tables_dir: str, name: str) -> str:
    """Path of the input table ``name`` in a folder of ``<name>.parquet`` files."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_input(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one raw input table with its declared schema."""
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(input_path(tables_dir, name))


def read_table(spark: SparkSession, path: str, fmt: str = "parquet",
               schema: T.StructType | None = None, **options: str) -> DataFrame:
    """Read the current snapshot of a stored table by path."""
    reader = spark.read.format(fmt).options(**options)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def overwrite_table(df: DataFrame, path: str, fmt: str = "parquet",
                    partition_by: list[str] | None = None, **options: str) -> str:
    """Replace the table at ``path`` with ``df`` and return the path.

    Never overwrite a path the same plan reads from: Parquet folders are not
    transactional, so write a new table and switch readers to it instead.
    """
    writer = df.write.format(fmt).mode("overwrite").options(**options)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return path


def overwrite_partitions(df: DataFrame, path: str, column: str, values: list) -> None:
    """Replace the partitions ``values`` of a Parquet table with the rows of ``df``; the others keep their files.

    A partition for which ``df`` has no row is emptied.
    """
    seen = Observation("partitions")
    (df.repartition(column).observe(seen, F.collect_set(column).alias("filled"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(column).parquet(path))
    nothing = df.sparkSession.createDataFrame([], df.drop(column).schema)
    for value in set(values) - set(seen.get["filled"] or []):
        nothing.write.mode("overwrite").parquet(f"{path.rstrip('/')}/{column}={value}")


def publish_table(df: DataFrame, table: str, root: str, fmt: str = "parquet") -> str:
    """Write ``df`` to a new folder under ``root``, then point the catalog table ``table`` at it.

    Whoever reads the table by name sees the old version or the whole new one.
    Returns the new folder. With a shared metastore this holds for all sessions.
    """
    spark = df.sparkSession
    location = f"{root.rstrip('/')}/{table.split('.')[-1]}/{uuid.uuid4().hex}"
    df.write.format(fmt).save(location)
    if spark.catalog.tableExists(table):
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{location}'")
        spark.catalog.refreshTable(table)
    else:
        spark.catalog.createTable(table, path=location, source=fmt)
    return location


def csv_scan(spark: SparkSession, path: str, schema: T.StructType, **options: str) -> DataFrame:
    """Read CSV with a header against a declared schema.

    The header must carry the schema's column names (``enforceSchema`` off), so
    a file with reordered or renamed columns fails instead of binding columns
    by position.
    """
    return (
        spark.read.options(header="true", enforceSchema="false", **options)
        .schema(schema)
        .csv(path)
    )


def csv_export(df: DataFrame, path: str, single_file: bool = False) -> str:
    """Write ``df`` as a CSV folder with a header row, replacing the folder.

    ``single_file`` collapses the output to one part, which makes the final
    write serial; leave it off for large tables.
    """
    out = df.coalesce(1) if single_file else df
    out.write.mode("overwrite").option("header", "true").csv(path)
    return path


def _filesystem(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system."""
    fs, jpath = _filesystem(spark, path)
    return bool(fs.exists(jpath))


def remove_own(spark: SparkSession, path: str) -> None:
    """Delete a folder that the calling run made itself."""
    fs, jpath = _filesystem(spark, path)
    fs.delete(jpath, True)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder on its file system."""
    fs, jpath = _filesystem(spark, path)
    return bool(fs.exists(jpath) and fs.getFileStatus(jpath).isDirectory())


def _listing(spark: SparkSession, folder: str) -> list[tuple[str, bool]]:
    """(name, is_file) of the entries of ``folder`` via the Hadoop file system."""
    fs, jpath = _filesystem(spark, folder)
    if not fs.exists(jpath) or not fs.getFileStatus(jpath).isDirectory():
        raise FileNotFoundError(f"no such folder: {folder}")
    return [(st.getPath().getName(), st.isFile()) for st in fs.listStatus(jpath)]


def _first_line(spark: SparkSession, path: str) -> str:
    """The header line of one file, read from its first bytes only."""
    fs, jpath = _filesystem(spark, path)
    jvm = spark.sparkContext._jvm
    stream = fs.open(jpath)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        return reader.readLine() or ""
    finally:
        stream.close()


def union_parts(parts: list[DataFrame], columns: list[str] | None = None) -> DataFrame:
    """UNION ALL of ``parts``, matching columns by name; missing ones are null.

    ``columns`` fixes the order of the result.
    """
    if not parts:
        raise ValueError("no parts to combine")
    combined = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    return combined.select(*columns) if columns else combined


def folder_scan(spark: SparkSession, folder: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a report folder holding CSV or Parquet parts.

    Top-level ``*.csv`` files win; without any, the ``*.parquet`` files are
    read. A missing folder, or one with neither, raises. CSV parts may order
    their columns differently, so each distinct header is scanned on its own
    and the scans are combined by column name; with a ``schema`` the values
    are cast to it and the result takes its column order.
    """
    entries = [name for name, is_file in _listing(spark, folder) if is_file]
    csv_files = sorted(n for n in entries if n.endswith(".csv"))
    if csv_files:
        return _scan_csv_parts(spark, folder, csv_files, schema)
    if any(n.endswith(".parquet") for n in entries):
        reader = spark.read.option("pathGlobFilter", "*.parquet").option("mergeSchema", "true")
        df = reader.parquet(folder)
        return _conform(df, schema)
    raise FileNotFoundError(f"no CSV or Parquet parts in {folder}")


def _scan_csv_parts(spark: SparkSession, folder: str, files: list[str],
                    schema: T.StructType | None) -> DataFrame:
    by_header: dict[tuple[str, ...], list[str]] = {}
    for name in files:
        path = f"{folder.rstrip('/')}/{name}"
        header = tuple(next(csv.reader([_first_line(spark, path).lstrip("\ufeff")]), []))
        by_header.setdefault(header, []).append(path)
    scans = []
    for header, paths in by_header.items():
        # Every column as text first; the declared types are applied after the
        # union so all parts convert the same way.
        text_schema = T.StructType([T.StructField(c.strip(), T.StringType()) for c in header])
        scans.append(spark.read.option("header", "true").schema(text_schema).csv(paths))
    return _conform(union_parts(scans), schema)


def _conform(df: DataFrame, schema: T.StructType | None) -> DataFrame:
    if schema is None:
        return df
    return df.select(
        *[
            (F.col(f.name) if f.name in df.columns else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in schema.fields
        ]
    )
